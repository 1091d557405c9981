"""Tests for HTML block parsing, labeller gradients, and text extraction from held-out synthetic pages."""

import numpy as np
import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.layouts import ARTICLE, FIRST_PARAGRAPH, LAYOUTS, SECOND_PARAGRAPH
from trendspark.llm import block_labeller
from trendspark.llm.block_examples import LayoutGenerator, build_training_examples
from trendspark.llm.block_labeller import init_weights, loss_and_gradients
from trendspark.llm.html_blocks import BlockParser
from trendspark.llm.html_extraction import LabellerSettings, extract_main_text
from trendspark.llm.tables import PAGES
from trendspark.llm.tag_paths import find_frequent_features


@pytest.fixture(scope="module")
def labeller():
    settings = LabellerSettings()
    examples = build_training_examples([], settings.composed_pages, 0)
    return block_labeller.train_labeller(examples, settings.units, settings.epochs, 0)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a <b>b</b><i>c</i>\n\t d<br>e<p>f", ["a bc d e", "f"]),
        ("f&amp;g&nbsp;&#233;&#x1F600; &lt;p&gt;", ["f&g é\U0001f600 <p>"]),
        (
            "<title>t</title><style>p{}</style><SCRIPT>x='</p>'</script ><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<div title='a>b'>1 < 2</div></div></span>x<svg><text>y</text></svg><svg/>z<p hidden>h</p>",
            ["1 < 2", "xz"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        ("a<script>never closed<p>b", ["a"]),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", ["A�"]),
        ("<a " * 50_000, []),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"]),
    ],
    ids=range(9),
)
def test_parses_html_into_text_blocks(page, texts):
    assert [block.text for block in BlockParser().blocks(page)] == texts


def test_block_path_points_to_element_enclosing_all_its_text():
    blocks = BlockParser().blocks(
        "<div class='topBar x-y'><p><b>open<p><a>four</a> word<p><i id=ad>c</i></div>d"
    )
    ancestors = [("p", ()), ("div", (("top", "bar"), ("x", "y"))), ("", ())]
    paths = [
        [(element.tag, element.names) for element in block.path.outwards()]
        for block in blocks
    ]
    assert paths == [
        [("b", ()), *ancestors],
        ancestors,
        [("i", (("ad",),)), *ancestors],
        ancestors[-1:],
    ]
    assert blocks[1].link_share == pytest.approx(4 / 9)


def test_gradients_match_finite_differences():
    pages, labels = zip(*build_training_examples([], 3, seed=1))
    features = find_frequent_features(
        [block.path for block in blocks] for blocks in pages * 2
    )
    rng = np.random.default_rng(0)
    batch = (block_labeller.Pages.of(pages, features), np.concatenate(labels))
    weights = {
        name: rng.normal(0, 0.3, param.shape)
        for name, param in init_weights(3, len(features), rng).items()
    }
    for name, gradient in loss_and_gradients(weights, *batch)[1].items():
        step = rng.normal(0, 1e-6, gradient.shape)
        plus, minus = (
            loss_and_gradients(weights | {name: weights[name] + s}, *batch)
            for s in (step, -step)
        )
        assert (plus[0] - minus[0]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def extract_content_texts(labeller, page):
    blocks = BlockParser().blocks(page)
    (content_mask,) = block_labeller.label_blocks(labeller, [blocks])
    return [block.text for block, is_content in zip(blocks, content_mask) if is_content]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert extract_content_texts(labeller, LAYOUTS[layout]) == ARTICLE


def test_unknown_wrappers_do_not_affect_extraction(labeller):
    words = [
        "".join("xzq"[digit] for digit in digits) for digits in np.ndindex(*[3] * 7)
    ]
    for wrappers in (
        "".join(f"<div class={word}>" for word in words),
        f"<div class='{' '.join(words)}'>",
    ):
        assert (
            extract_content_texts(labeller, wrappers + LAYOUTS["semantic"]) == ARTICLE
        )


def test_labeller_accuracy_on_held_out_text(labeller):
    generator = LayoutGenerator([generate_text(i, 80) for i in range(50)], seed=9)
    parser = BlockParser()
    pages, labels = zip(*(generator.example(parser) for _ in range(300)))
    assert (
        np.mean(
            np.concatenate(block_labeller.label_blocks(labeller, pages))
            == np.concatenate(labels)
        )
        > 0.97
    )


def test_extract_main_text_returns_full_text_for_every_row(spark):
    paragraphs = [" ".join(generate_text(i, 1 + i % 40).split()) for i in range(5000)]
    long_page = f"<nav><a>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Imprint</footer>"
    article = f"New bridge\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    cases = [
        (1, long_page, "\n".join(paragraphs)),
        (2, None, ""),
        (3, "", ""),
        (4, "<nav><a>Home</a></nav>", ""),
    ]
    cases += [(page_id, LAYOUTS["semantic"], article) for page_id in (5, 5, None)]
    pages = spark.createDataFrame(
        [(page_id, None, page) for page_id, page, _ in cases], PAGES.schema
    )
    extracted = extract_main_text(
        with_conflicting_columns(pages.selectExpr("*", "1 AS text", "'x' AS n_chars"))
    )
    actual = [
        (row["page_id"], row["text"], row["n_chars"]) for row in extracted.collect()
    ]
    assert actual == [(page_id, text, len(text)) for page_id, _, text in cases]
