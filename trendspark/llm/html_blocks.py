"""Parse an HTML page into leaf text blocks, each with its tag path.

Real pages contain unclosed elements and duplicate end tags, so the parser accepts any input and runs in linear time.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS - {"button", "label"}, {"p"}),
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    "li": {"p", "li"},
}

# Matches comments, raw text elements, tags and declarations. If unterminated, each extends to the end of the page.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?[a-z](?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    |[!?][^>]*(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_TAG_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MAX_CACHE_SIZE = 100_000


class Element:
    """An HTML element with its parent, its tag and its class, id and role ``names``, each split into words.

    A path is represented by its innermost element, so paths share prefixes and use linear memory at any depth.
    """

    __slots__ = ("parent", "tag", "names", "depth")

    def __init__(
        self, parent: "Element | None", tag: str, names: tuple[tuple[str, ...], ...]
    ):
        self.parent = parent
        self.tag = tag
        self.names = names
        self.depth = parent.depth + 1 if parent else 0

    def outwards(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``path`` is the innermost element that contains all of its text.
    ``levels_up`` is the number of ancestors it does not share with the previous block.
    """

    text: str
    path: Element
    link_share: float
    levels_up: int


class _Tag(NamedTuple):
    name: str
    closes: bool
    opens: bool
    is_block: bool
    hides: bool
    names: tuple[tuple[str, ...], ...]


class _OpenElement(NamedTuple):
    name: str
    path: Element
    hidden: bool
    block_depth: int


class BlockParser:
    """Splits pages into blocks. Tags and paths are cached because they repeat across the pages of a site."""

    def __init__(self):
        self._tags: dict[str, _Tag] = {}
        self._paths: dict[tuple, Element] = {}
        self._root = Element(None, "", ())

    def blocks(self, page: str) -> list[Block]:
        """Return visible text blocks in document order, with character references decoded and whitespace collapsed."""
        if len(self._tags) + len(self._paths) > _MAX_CACHE_SIZE:
            self._tags, self._paths = {}, {}
        stack = [_OpenElement("", self._root, False, 0)]
        open_counts = defaultdict(int)
        blocks, fragments, n_link_chars = [], [], 0
        # Track the deepest element containing all of the block's text, and the minimum depth since the last text.
        container, container_depth, levels_up, min_depth = None, 0, 0, 0

        def close_elements_from(depth: int) -> int:
            for element in stack[depth:]:
                open_counts[element.name] -= 1
            del stack[depth:]
            return min(min_depth, depth - 1)

        parts = _MARKUP.split(page)
        # A sentinel <hr> tag flushes the last block.
        for text, raw_tag in zip(parts[::3], [*parts[2::3], "hr"]):
            if text and not stack[-1].hidden:
                fragments.append(_unescape_html(text) if "&" in text else text)
                if fragments[-1].strip():
                    if container is None:
                        container = stack[-1]
                        container_depth = len(stack) - 1
                        levels_up = len(stack) - 1 - min_depth
                    elif min_depth < container_depth:
                        container = stack[min_depth]
                        container_depth = min_depth
                    min_depth = len(stack) - 1
                    n_link_chars += (
                        len(fragments[-1].strip()) if open_counts["a"] else 0
                    )
            if raw_tag is None:
                continue
            name, closes, opens, is_block, is_hidden, names = self._tags.get(
                raw_tag
            ) or self._read_tag(raw_tag)
            if is_block and container is not None:
                block_text = " ".join("".join(fragments).split())
                blocks.append(
                    Block(
                        block_text,
                        container.path,
                        min(n_link_chars / len(block_text), 1.0),
                        levels_up,
                    )
                )
                fragments, n_link_chars, container = [], 0, None
            if name == "br":
                fragments.append(" ")
            elif closes and open_counts[name]:
                depth = len(stack) - 1
                while stack[depth].name != name:
                    depth -= 1
                min_depth = close_elements_from(depth)
            elif opens:
                while is_block and stack[
                    stack[-1].block_depth
                ].name in _IMPLICITLY_CLOSED_TAGS.get(name, ()):
                    min_depth = close_elements_from(stack[-1].block_depth)
                parent = stack[-1]
                path_key = parent.path, name, names
                path = self._paths.get(path_key) or self._paths.setdefault(
                    path_key, Element(*path_key)
                )
                stack.append(
                    _OpenElement(
                        name,
                        path,
                        parent.hidden or is_hidden,
                        len(stack) if is_block else parent.block_depth,
                    )
                )
                open_counts[name] += 1
        return blocks

    def _read_tag(self, raw_tag: str) -> _Tag:
        name_match = _TAG_NAME.match(raw_tag)
        name = name_match[1].lower()
        closes = raw_tag.startswith("/")
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_tag, name_match.end())
        }
        # Ignore page-level classes such as has-sidebar, which say nothing about individual blocks.
        raw_names = (
            ""
            if name in ("html", "body")
            else " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        )
        names = tuple(
            filter(
                None,
                (
                    tuple(map(str.lower, _NAME_WORD.findall(token)))
                    for token in raw_names.split()
                ),
            )
        )
        is_hidden = (
            name in _UNRENDERED_TAGS
            or "hidden" in attrs
            or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
        )
        is_self_closing = name in _UNRENDERED_TAGS and raw_tag.endswith("/")
        opens = not (closes or is_self_closing or name in _VOID_TAGS or name == "head")
        return self._tags.setdefault(
            raw_tag, _Tag(name, closes, opens, name in _BLOCK_TAGS, is_hidden, names)
        )


def _unescape_html(text: str) -> str:
    # Truncate numeric references to avoid Python's integer parsing limit. Eight digits already exceed Unicode's range.
    return html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
