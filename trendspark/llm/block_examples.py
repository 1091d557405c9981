"""Weakly supervised training data for the block labeller, with no manual annotation.

Pages whose markup identifies the article are labelled from that markup. Their text is also inserted into synthetic
layouts, many with missing or misleading markup, so that the labeller also learns to use nesting, wording, links
and context.
"""

import html
import random
from collections.abc import Sequence
from itertools import compress, takewhile

from trendspark.llm.html_blocks import Block, BlockParser, Element

Example = tuple[list[Block], list[bool]]
"""A page's blocks and their labels, which are True for article content."""

# Selectors for each page section: tag names, and dot-prefixed tokens from class, id or role attributes.
_SECTION_SELECTORS = {
    "article": "article main .article .main .content .post .entry .story",
    "header": "header .header .masthead .topbar",
    "menu": "nav menu .nav .navbar .navigation .menu .breadcrumb .breadcrumbs .pagination .share .social .tags",
    "sidebar": "aside .sidebar .aside .complementary .related .widget .recommended",
    "notice": "dialog .cookie .cookies .consent .notice .banner .popup .modal .alert .dialog",
    "advert": ".ad .ads .advert .advertisement .sponsor .sponsored .promo",
    "form": "form button label search .newsletter .subscribe .signup .login .search",
    "comments": ".comment .comments .reply .replies .discussion",
    "footer": "footer .footer .contentinfo .copyright .legal",
}
_ARTICLE_SELECTORS = frozenset(_SECTION_SELECTORS["article"].split())
_BOILERPLATE_SELECTORS = (
    frozenset(" ".join(_SECTION_SELECTORS.values()).split()) - _ARTICLE_SELECTORS
)
_NEUTRAL_TAGS = ("div", "div", "section")
_NEUTRAL_CLASSES = "container wrapper row col inner box block page section left right top bottom site item text".split()

# Prefixes and suffixes that make a class name describe an element's contents or topic rather than its role.
_QUALIFIERS = "has with without no show hide use tag category template".split()
_STATES = "open closed on off enabled disabled visible free layout".split()
# Suffixes that name a subcomponent without changing its role.
_PARTS = "list area box wrap wrapper container item body inner section block slot text content main".split()

# Common boilerplate text.
_LINK_TEXTS = [
    "Home",
    "News",
    "About us",
    "Contact",
    "Log in",
    "Shop",
    "Help",
    "Privacy policy",
    "Share",
    "Next",
]
_PHRASES = {
    "header": [
        "Welcome to our site",
        "Skip to content",
        "News and opinion since {year}",
    ],
    "sidebar": ["Related articles", "Most read", "You may also like", "Categories"],
    "notice": [
        "We use cookies to improve your experience. By continuing to browse this site you accept our cookie policy.",
        "This website stores cookies on your device. See our privacy policy for details.",
        "Please enable JavaScript or update your browser.",
    ],
    "advert": [
        "Advertisement",
        "Sponsored: buy now and save 20% on your first order!",
        "Click here for a free trial",
    ],
    "form": [
        "Subscribe to our newsletter",
        "Your email address",
        "Sign up for updates",
        "Search this site",
    ],
    "comments": ["Comments", "12 comments", "Leave a reply", "Join the discussion"],
    "footer": [
        "© {year} {name}. All rights reserved.",
        "Copyright {year} {name}",
        "Powered by {name}",
        "Imprint",
    ],
}
_FILLER_SENTENCES = (
    "The council met on Tuesday to discuss the plan, which had been delayed for more than a year.",
    "Researchers found that the effect was smaller than they had expected, although it did not disappear.",
    "When the river rose in the spring, most of the families moved their animals to higher ground.",
    "It is not hard to see why the method became popular, since it needs no special equipment.",
)
# Private-use sentinel character that tags synthetic article text so its label survives block parsing.
_ARTICLE_FLAG = ""


def label_by_markup(blocks: Sequence[Block]) -> list[bool]:
    """Label article blocks from their markup. Return all False if the markup is missing or ambiguous."""
    cache = {None: frozenset()}
    paths = [_get_path_selectors(block.path, cache) for block in blocks]
    target_selectors = (
        {"article"} if any("article" in path for path in paths) else _ARTICLE_SELECTORS
    )
    matches = [not path.isdisjoint(target_selectors) for path in paths]
    allowed = [{"header", ".header"} if "h1" in path else set() for path in paths]
    labels = [
        matched and path & _BOILERPLATE_SELECTORS <= exempt
        for path, matched, exempt in zip(paths, matches, allowed)
    ]
    article_len, matched_len = (
        sum(len(block.text) for block in compress(blocks, mask))
        for mask in (labels, matches)
    )
    return labels if 2 * article_len > matched_len else [False] * len(blocks)


def _get_path_selectors(
    path: Element, cache: dict[Element | None, frozenset[str]]
) -> frozenset[str]:
    """Return the section selectors matched along a path, memoizing ancestor results in ``cache``."""
    for element in reversed(
        list(takewhile(lambda element: element not in cache, path.outwards()))
    ):
        selectors = {
            element.tag,
            *(f".{word}" for name in element.names for word in name),
        }
        cache[element] = cache[element.parent] | selectors & (
            _ARTICLE_SELECTORS | _BOILERPLATE_SELECTORS
        )
    return cache[path]


def build_training_examples(
    pages: Sequence[str], n_synthetic: int, seed: int
) -> list[Example]:
    """Return markup-labelled pages, augmented copies, and ``n_synthetic`` layouts built from their article text."""
    parser = BlockParser()
    labelled = [
        (blocks, labels)
        for blocks in map(parser.blocks, pages)
        if any(labels := label_by_markup(blocks))
    ]
    article_texts = [
        block.text
        for blocks, labels in labelled
        for block, label in zip(blocks, labels)
        if label
    ]
    generator = LayoutGenerator(article_texts, seed)
    synthetic = [generator.example(parser) for _ in range(n_synthetic)]
    return (
        labelled
        + _augment_with_random_texts(
            labelled, synthetic or labelled, random.Random(seed)
        )
        + synthetic
    )


def _augment_with_random_texts(
    examples: Sequence[Example], sources: Sequence[Example], rng: random.Random
) -> list[Example]:
    """Replace block texts with random samples, so the model learns that clear markup outweighs any wording."""
    texts = [block.text for blocks, _ in sources for block in blocks]
    return [
        ([block._replace(text=rng.choice(texts)) for block in blocks], labels)
        for blocks, labels in examples
    ]


class LayoutGenerator:
    """Generates random HTML pages from the given article text."""

    def __init__(self, texts: Sequence[str], seed: int):
        self._sources = [
            [text.replace(_ARTICLE_FLAG, "?") for text in texts] or _FILLER_SENTENCES
        ] * 3 + [_FILLER_SENTENCES]
        self._random = random.Random(seed)
        # Add text made of random tokens so the model cannot identify articles by vocabulary.
        self._sources.append(
            [" ".join(self._made_up() for _ in range(20)) + "." for _ in range(2000)]
        )
        self._prose = _FILLER_SENTENCES
        self._marked = True

    def example(self, parser: BlockParser) -> Example:
        """Generate a labelled page. The main area and outer boilerplate each have full semantic markup or none."""
        self._prose, self._marked = self._random.choice(self._sources), self._chance(
            0.6
        )
        selector = (
            self._random.choice(["article"] * 4 + _SECTION_SELECTORS["article"].split())
            if self._marked
            else ""
        )
        article = self._element(
            selector,
            self._article(),
            self._misleading(self._marked and self._chance(0.2)),
        )
        if selector not in ("", "main", ".main", ".content") and self._chance(0.5):
            # Text next to an explicitly marked-up article is boilerplate even without a selector of its own.
            posts = self._posts()
            article += posts if "<li>" in posts else self._element("", posts)
        before = self._some("sidebar", "advert", chance=0.25)
        main_area = self._columns(
            before, article + self._some("comments"), self._some("sidebar")
        )
        for _ in range(self._random.randint(0, 2)):
            wrapper_selector = (
                self._random.choice(["main", ".main", ".content", "", ""])
                if self._marked
                else ""
            )
            classes = self._misleading(
                self._chance(0.5), any_word=selector in ("article", "main")
            )
            main_area = self._element(wrapper_selector, main_area, classes)
        self._marked ^= self._chance(0.25)
        before = self._some("notice", "header", "menu", "advert")
        after = self._some("form", "menu", "footer", "notice")
        page = self._columns(before, main_area, after)
        if self._chance(0.15):
            page = self._element(
                self._random.choice(["", "", "form"]),
                page,
                self._misleading(self._chance(0.5)),
            )
        blocks = parser.blocks(page if self._chance(0.1) else f"<html><body>{page}")
        labels = [_ARTICLE_FLAG in block.text for block in blocks]
        return [
            block._replace(text=block.text.replace(_ARTICLE_FLAG, ""))
            for block in blocks
        ], labels

    def _article(self) -> str:
        parts = (
            [f"<h1>{_ARTICLE_FLAG}{self._words(2, 12)}</h1>"]
            if self._chance(0.8)
            else []
        )
        if parts and self._chance(0.25):
            parts = [self._wrap("header", parts[0])]
        parts += [
            self._article_part()
            for _ in range(self._random.choice((1, 1, 2, 3, 5, 8, 14, 30)))
        ]
        return "".join(parts) + self._some("menu", "comments", "footer", chance=0.2)

    def _article_part(self) -> str:
        template_weights = {
            "<p>{long}</p>": 12,
            "<p>{short}</p>": 2,
            "<p>{long} <a>{short}</a>.</p>": 2,
            "<p><b>{long}</b></p>": 1,
            "<div>{long}</div>": 1,
            "<h2>{short}</h2><p>{long}</p>": 2,
            "<section><h3>{short}</h3><p><em>{long}</em></p></section>": 1,
            "<ul><li>{short}<li>{short}</ul><ol><li>{long}</ol>": 1,
            "<blockquote><p>{long}</p></blockquote>": 1,
            "<pre><code>{short}</code></pre><figure><figcaption>{short}</figcaption></figure>": 0.5,
            "<table><tr><th>{short}<tr><td>{short}<td>{short}</table>": 0.5,
            # Inside a marked-up article, even bare links and menu- or footer-like text count as content.
            "<p>{stock}</p>": self._marked * 2,
            "<p>{short} | {short} | {short}</p>": self._marked,
            "<p><a>{short}</a></p>": self._marked / 2,
        }
        (template,) = self._random.choices(
            list(template_weights), list(template_weights.values())
        )
        phrase = self._random.choice(
            self._stock(self._random.choice(list(_PHRASES))).split(". ")
        )
        texts = {
            "long": self._words(15, 60),
            "short": self._words(1, 9),
            "stock": phrase,
        }
        inline_boilerplate = self._some(
            "advert", "sidebar", "form", "notice", chance=0.04
        )
        return (
            template.format(
                **{name: _ARTICLE_FLAG + text for name, text in texts.items()}
            )
            + inline_boilerplate
        )

    def _some(self, *roles: str, chance: float = 0.5) -> str:
        return "".join(
            self._wrap(role, self._furniture(role))
            for role in roles
            if self._chance(chance)
        )

    def _furniture(self, role: str) -> str:
        if role == "menu":
            return self._links(2)
        phrase = self._stock(role)
        if role == "sidebar":
            teaser = self._random.choice(
                ["<p>{}</p>", "<p>{}</p>", "<article><p>{}</p></article>"]
            )
            links = (
                f"<h3>{phrase}</h3>{self._links(9)}"
                if self._chance(0.7) or not self._marked
                else ""
            )
            return links + teaser.format(self._words(5, 60)) * self._marked
        if role == "comments":
            if self._marked and self._chance(0.5):
                # Sites often mark up each comment as a separate article.
                nested_templates = self._wrap(role, "<p>{}</p>"), self._wrap(
                    "article", "<p>{}</p>"
                )
                return self._posts("<article><p>{}</p></article>", *nested_templates)
            posts = [
                (self._words(1, 2), self._words(4, 70))
                for _ in range(self._random.randint(1, 4))
            ]
            comments = (
                f"<div>{author} says:<p>{text}</p><a>Reply</a></div>"
                for author, text in posts
            )
            return f"<h3>{phrase}</h3>" + "".join(comments)
        text = self._words(1, 60) if self._marked and self._chance(0.5) else phrase
        templates = (
            "{}",
            "<p>{}</p>",
            "<p>{}</p>" + self._links(2),
            "<h2><a>{}</a></h2>",
        )
        return self._random.choice(
            templates + ("<h1>{}</h1>",) * (role == "header")
        ).replace("{}", text, 1)

    def _posts(self, *extra_templates: str) -> str:
        template = self._random.choice(
            ["<p>{}</p>", "<li>{}</li>", "<li><p>{}</p></li>", *extra_templates]
        )
        posts = "".join(
            template.format(self._words(4, 70))
            for _ in range(self._random.randint(1, 4))
        )
        return (
            self._element(self._random.choice(["ol", "ul"]), posts)
            if "<li>" in template
            else posts
        )

    def _stock(self, role: str) -> str:
        return self._random.choice(_PHRASES[role]).format(
            year=self._random.randint(1995, 2030), name=self._words(1, 3)
        )

    def _links(self, max_words: int) -> str:
        use_presets = self._chance(0.5)
        indices = range(self._random.randint(1, 6))
        links = [
            (
                self._random.choice(_LINK_TEXTS)
                if use_presets
                else self._words(1, max_words)
            )
            for _ in indices
        ]
        if self._chance(0.5):
            return " | ".join(f"<a>{text}</a>" for text in links)
        return "<ul>" + "".join(f"<li><a>{text}</a></li>" for text in links) + "</ul>"

    def _columns(self, *parts: str) -> str:
        if self._chance(0.88):
            return "".join(parts)
        return (
            "<table><tr><td>"
            + self._random.choice(["<td>", "<tr><td>"]).join(parts)
            + "</table>"
        )

    def _wrap(self, role: str, content: str) -> str:
        return self._element(
            (
                self._random.choice(_SECTION_SELECTORS[role].split())
                if self._marked
                else ""
            ),
            content,
        )

    def _element(
        self, selector: str, content: str, extra_classes: Sequence[str] = ()
    ) -> str:
        """Wrap ``content`` in an element that uses ``selector`` as its tag or as the basis of a class name."""
        classes = [
            self._random.choice(_NEUTRAL_CLASSES),
            self._made_up(),
            f"{self._random.choice(_QUALIFIERS)}-x",
        ]
        classes = [
            *self._random.sample(classes, self._random.randint(0, 2)),
            *extra_classes,
        ]
        if selector.startswith("."):
            word = selector[1:]
            suffix = self._random.choice(_PARTS)
            random_token = self._made_up()
            concatenated = (
                word + self._random.choice([suffix, random_token])
                if len(word) > 5
                else word
            )
            prefix = self._random.choice(
                [random_token, "main", "post", *_NEUTRAL_CLASSES[-6:]]
            )
            variants = (
                f"{word}-{suffix}",
                f"{word}-{random_token}",
                f"{prefix}-{word}",
                concatenated,
            )
            classes.append(word if self._chance(0.4) else self._random.choice(variants))
        tag = selector if selector.isalpha() else self._random.choice(_NEUTRAL_TAGS)
        return f'<{tag} class="{" ".join(classes)}">{content}</{tag}>'

    def _misleading(self, enabled: bool, any_word: bool = False) -> list[str]:
        """If ``enabled``, generate a class name that contains a boilerplate keyword but does not denote boilerplate.

        ``any_word`` also allows arbitrary prefixes, for wrappers around an explicitly marked-up article.
        """
        role = self._random.choice(
            ["sidebar", "sidebar", "comments", *list(_SECTION_SELECTORS)[1:]]
        )
        word = self._random.choice(
            [role, *_SECTION_SELECTORS[role].replace(".", "").split()[:4]]
        )
        variants = [
            f"{self._random.choice(_QUALIFIERS)}-{word}",
            f"{word}-{self._random.choice(_STATES)}",
        ]
        if any_word:
            prefix = self._random.choice([self._made_up(), "content", "page", "and"])
            variants += [
                f"{prefix}-{word}-{self._random.choice(_PARTS)}",
                f"{self._made_up()}-{word}",
            ]
        return [self._random.choice(variants)] if enabled else []

    def _made_up(self) -> str:
        """Generate a random token, used to make the labeller robust to out-of-vocabulary names."""
        return "".join(self._random.choices("bcdfghjklm", k=6))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _words(self, min_words: int, max_words: int) -> str:
        words = []
        while len(words) < min_words:
            words += self._random.choice(self._prose).split(maxsplit=max_words)[
                :max_words
            ]
        return html.escape(
            " ".join(words[: self._random.randint(min_words, max_words)])
        )
