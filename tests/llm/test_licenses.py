"""Tests for license scanning against a brute-force sliding-window search."""

import math
import random
import re

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from trendspark.llm.license_templates import COMMON_LICENSES, LICENSE_FIELDS, Template
from trendspark.llm.licenses import (
    Catalogue,
    ScanSettings,
    TemplateIndex,
    scan_licenses,
)


def shingles(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def max_containment(template, text):
    target = set(shingles(template))
    ngrams = shingles(text)
    window = math.ceil(1.25 * len(shingles(template)))
    return max(
        len(target & set(ngrams[start : start + window]))
        for start in range(len(ngrams))
    ) / len(target)


@pytest.mark.parametrize("n_words", [3, 8, 15, 28, 54, 250])
def test_index_matches_brute_force_across_offsets_and_edits(n_words):
    rng = random.Random(n_words)
    template = [f"clause{i}" for i in range(n_words)]
    texts = []
    for i in range(120):
        words = list(template)
        for _ in range(rng.randint(0, 1 + n_words // 9)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["other"] * rng.randint(
                1, 3
            )
        texts.append(
            f"{generate_text(i, i * 3)} {' '.join(words)} {generate_text(-i, i % 7)}"
        )

    index = TemplateIndex([Template("made-up", " ".join(template))], ScanSettings())
    actual = [
        max((match.containment for match in matches), default=None)
        for matches in index.matches(pa.array(texts))
    ]
    containments = [max_containment(" ".join(template), text) for text in texts]
    assert actual == [
        containment if containment >= 0.8 else None for containment in containments
    ]
    assert 10 < actual.count(None) < 110


def test_each_template_matches_only_its_own_license():
    texts = [
        f"{generate_text(n, n)} {text.upper()} {generate_text(1, 5)}"
        for n, (_, text) in enumerate(COMMON_LICENSES)
    ]
    actual = TemplateIndex(COMMON_LICENSES, ScanSettings()).matches(pa.array(texts))
    assert [[match.license for match in matches] for matches in actual] == [
        [name] for name, _ in COMMON_LICENSES
    ]
    assert [matches[0].first_word for matches in actual] == list(range(len(texts)))


def test_scan_licenses_covers_full_text_of_every_row(spark):
    rows = [
        (1, generate_text(1, 30_000) + "\n// Released under the\n// “MIT License”."),
        (
            2,
            "Text: CC BY-NC 4.0. Images: all rights reserved. Maps: all rights reserved.",
        ),
        (
            3,
            "All rights are reserved for those with a license, under the law of the MIT campus.",
        ),
    ]
    scanned = scan_licenses(
        with_conflicting_columns(documents(spark, rows + edge_case_rows()))
    ).collect()
    assert [
        (row["doc_id"], row["licenses"], len(row["matches"])) for row in scanned
    ] == [
        (1, ["MIT"], 1),
        (2, ["All-Rights-Reserved", "CC-BY-NC-4.0"], 3),
        *((row[0], [], 0) for row in [rows[2], *edge_case_rows()]),
    ]


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError, match="at least 3 words"):
        TemplateIndex([Template("MIT", "MIT License")], ScanSettings())


def test_detects_short_notices_and_prefers_longer_matches():
    templates = COMMON_LICENSES + LICENSE_FIELDS
    mit, mit_0 = (
        next(text for name, text in templates if name == license_id)
        for license_id in ("MIT", "MIT-0")
    )
    expected = {text: [name] for name, text in LICENSE_FIELDS} | {
        "Licensed under MIT.": ["MIT"],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"],
        '{"license": "ISC"} and parts released under Apache-2.0': ["ISC", "Apache-2.0"],
        mit + " " + mit_0[mit_0.index("THE SOFTWARE IS") :]: ["MIT"],
        "A license from MIT is no notice.": [],
    }
    actual = Catalogue(templates, ScanSettings()).matches(pa.array(list(expected)))
    assert [[match.license for match in matches] for matches in actual] == list(
        expected.values()
    )
    assert all(
        templates[match.template].license == match.license
        for matches in actual
        for match in matches
    )
