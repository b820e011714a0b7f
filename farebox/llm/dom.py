"""Lenient HTML parser that builds trees of block and text nodes, stored as arrays in document order."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cache
from html import unescape
from operator import attrgetter
from typing import NamedTuple

import numpy as np

KINDS, HINTS = 17, 6
TEXT, ROOT, PARAGRAPH, TITLE, HEADING, ARTICLE, SECTION, BOX, LIST, ITEM = range(10)
TABLE, CELL, CHROME, HEADER, FORM, QUOTE, INLINE = range(10, KINDS)
NO_HINT, CONTENT_HINT, HEADER_HINT, MIXED_HINT, BOILERPLATE_HINT, HIDDEN = range(HINTS)

# In labelled pages, this attribute marks an element's text as content ("1") or non-content ("0").
LABEL_ATTRIBUTE = "data-content"

# HTML block elements by kind. All other elements are inline, except custom elements (hyphenated names) that appear
# between blocks.
_BLOCK_TAGS_BY_KIND = {
    PARAGRAPH: "p",
    TITLE: "h1",
    HEADING: "h2 h3 h4 h5 h6 hgroup",
    ARTICLE: "article main",
    SECTION: "section",
    BOX: "div center address details summary",
    LIST: "ul ol dl",
    ITEM: "li dt dd",
    TABLE: "table thead tbody tfoot tr",
    CELL: "td th caption",
    CHROME: "nav aside footer menu dialog",
    HEADER: "header",
    FORM: "form fieldset legend button select option label",
    QUOTE: "blockquote pre figure figcaption",
}
_KIND_BY_TAG = {
    tag: kind for kind, tags in _BLOCK_TAGS_BY_KIND.items() for tag in tags.split()
}
# Tags that this parser treats as void elements. The break tags also act as line breaks.
_BREAK_TAGS = {"br", "hr", "html", "head", "body"}
_VOID_TAGS = _BREAK_TAGS | set(
    "area base col embed img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE)
    for tag in "script style title textarea noscript template iframe svg canvas video audio object".split()
}
# Elements that are implicitly closed by a block start tag.
_TEXT_BLOCK_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
# Maps a start tag to the open elements it implicitly closes and the ancestors that limit the scope of the search.
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
    "option": (("option",), ("select",)),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names with these prefixes describe the surrounding layout rather than the element, e.g. "has-sidebar".
_LAYOUT_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|no|without|tag|category)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits; eight digits already exceed the maximum code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True)
class _Node:
    parent: int
    depth: int
    kind: int
    hint: int
    name: int
    label: int
    end: int
    chars: int = 0
    link_chars: int = 0


class ElementAttributes(NamedTuple):
    """An element's parsed attributes: the ``words`` in its class, id and role, and the ``hint`` derived from them."""

    words: tuple[str, ...] = ()
    hint: int = NO_HINT

    only_id: bool = False
    """Whether the id is the only boilerplate signal. This is weak evidence, as an id is often just a section title."""

    label: int | None = None


class _OpenElement(NamedTuple):
    """An unclosed element with its node index, or the enclosing node's index if it has no node of its own."""

    tag: str
    node: int
    in_link: bool


class DomForest:
    """The DOM nodes of multiple pages. The subtree of node ``n`` is ``range(n, end[n])``; only leaves have text.

    Inline elements only become nodes if their attributes mark them as boilerplate, hidden or labelled.
    """

    def __init__(self, pages: Iterable[str], lexicon: Mapping[str, int] | None = None):
        """Parse ``pages``. ``lexicon`` maps known words in class names, ids and roles to hints."""
        nodes: list[_Node] = []
        self.names = [ElementAttributes()]

        @cache
        def intern_attributes(attributes: str) -> tuple[int, ElementAttributes]:
            self.names.append(_parse_attributes(attributes, lexicon or {}))
            return len(self.names) - 1, self.names[-1]

        self._parts = [
            _PageParser(nodes, intern_attributes).read(page) for page in pages
        ]
        columns = (
            np.array(list(map(attrgetter(*_Node.__slots__), nodes)), np.int64)
            .reshape(-1, len(_Node.__slots__))
            .T
        )
        (
            self.parent,
            self.depth,
            self.kind,
            self.hint,
            self.name,
            self.label,
            self.end,
        ) = columns[:-2]
        self.chars, self.link_chars = columns[-2:]
        self.page = np.cumsum(self.kind == ROOT) - 1

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def under(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node, or any of its ancestors, is set in ``mask``."""
        return (
            np.cumsum(mask)
            > np.cumsum(np.bincount(self.end[mask], minlength=len(mask) + 1))[:-1]
        )

    def texts(self, mask: np.ndarray) -> list[str]:
        """Return each page's text from the leaves in ``mask``, collapsing whitespace and block breaks to one space."""
        mask = mask.tolist()
        page_texts = (
            "".join(text for leaf, text in parts if leaf is None or mask[leaf])
            for parts in self._parts
        )
        return [" ".join(text.split()) for text in page_texts]


class _PageParser:
    """Parses one page and appends its nodes to ``nodes``. Runs in linear time, even on malformed HTML."""

    def __init__(
        self,
        nodes: list[_Node],
        intern_attributes: Callable[[str], tuple[int, ElementAttributes]],
    ):
        self._nodes = nodes
        self._named = intern_attributes
        nodes.append(_Node(-1, 0, ROOT, NO_HINT, 0, 0, len(nodes) + 1))
        self._stack = [_OpenElement("", len(nodes) - 1, False)]
        # Stack indices of the open elements by tag, and of the open blocks. Each list starts with the root's index.
        self._places: dict[str, list[int]] = defaultdict(lambda: [0])
        self._blocks = [0]
        self._parts: list[tuple[int | None, str]] = []
        self._run: int | None = None

    def read(self, page: str) -> list[tuple[int | None, str]]:
        """Parse the page into ``(leaf index, text)`` pairs in document order. Whitespace-only parts have no leaf."""
        page, pos, unclosed_tags = _LONG_CHAR_REF_PATTERN.sub(r"&#\1", page), 0, set()
        while markup := _MARKUP_PATTERN.search(page, pos):
            self._text(page[pos : markup.start()])
            pos, (is_end_tag, tag, attributes) = markup.end(), markup.groups()
            tag = (tag or "").lower()
            if tag and tag not in _SKIPPED_TAG_END_PATTERNS:
                self._tag(tag, attributes, bool(is_end_tag))
            elif (
                tag
                and not is_end_tag
                and tag not in unclosed_tags
                and not (tag == "svg" and attributes.endswith("/"))
            ):
                end_match = _SKIPPED_TAG_END_PATTERNS[tag].search(page, pos)
                if not end_match:
                    unclosed_tags.add(tag)
                pos = (
                    end_match.end()
                    if end_match
                    else len(page) if tag in ("script", "style") else pos
                )
        self._text(page[pos:])
        self._close(1)
        self._nodes[self._stack[0].node].end = len(self._nodes)
        return self._parts

    def _text(self, raw_text: str) -> None:
        text, parent = unescape(raw_text), self._stack[-1]
        if n_chars := len(text.strip()):
            if (
                self._run != len(self._nodes) - 1
                or self._nodes[-1].parent != parent.node
            ):
                self._run = self._add(TEXT)
            self._nodes[-1].chars += n_chars
            self._nodes[-1].link_chars += n_chars * parent.in_link
        if text:
            self._parts.append((self._run if n_chars else None, text))

    def _tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        kind = _KIND_BY_TAG.get(
            tag,
            BOX if "-" in tag and self._is_between_blocks(tag, is_end_tag) else INLINE,
        )
        if kind != INLINE or tag in _BREAK_TAGS:
            self._parts.append((None, " "))
        if kind != INLINE:
            self._run = None
        if is_end_tag:
            # An inline end tag cannot close elements outside its enclosing block.
            if self._places[tag][-1] > (self._blocks[-1] if kind == INLINE else 0):
                self._close(self._places[tag][-1])
        elif tag not in _VOID_TAGS:
            self._close_implied(tag, kind)
            self._open(tag, kind, attributes)

    def _is_between_blocks(self, tag: str, is_end_tag: bool) -> bool:
        if is_end_tag:
            return self._places[tag][-1] <= self._blocks[-1]
        return (
            self._run is None
            and self._stack[self._blocks[-1]].tag not in _TEXT_BLOCK_TAGS
        )

    def _open(self, tag: str, kind: int, attributes: str) -> None:
        (attrs_index, attrs), parent = self._named(attributes), self._stack[-1]
        # Inside code blocks, class names are for syntax highlighting, so ignore their hints.
        hint = (
            NO_HINT
            if attrs.hint != HIDDEN
            and (self._places["pre"][-1] or self._places["code"][-1])
            else attrs.hint
        )
        is_node = kind != INLINE or hint >= BOILERPLATE_HINT or attrs.label is not None
        node = (
            self._add(kind, hint, attrs_index, attrs.label) if is_node else parent.node
        )
        if kind != INLINE:
            self._blocks.append(len(self._stack))
        self._places[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, node, parent.in_link or tag == "a"))

    def _close_implied(self, tag: str, kind: int) -> None:
        if (kind not in (INLINE, FORM) or tag == "form") and self._stack[
            self._blocks[-1]
        ].tag in _TEXT_BLOCK_TAGS:
            self._close(self._blocks[-1])
        if tag in _IMPLICIT_CLOSE_RULES:
            sibling, boundary = (
                max(self._places[other][-1] for other in tags)
                for tags in _IMPLICIT_CLOSE_RULES[tag]
            )
            if sibling > boundary:
                self._close(sibling)

    def _close(self, stack_index: int) -> None:
        """Close the element at ``stack_index`` and all of its open descendants."""
        while len(self._stack) > stack_index:
            element = self._stack.pop()
            self._places[element.tag].pop()
            self._nodes[element.node].end = len(self._nodes)
            if self._blocks[-1] == len(self._stack):
                self._blocks.pop()

    def _add(
        self,
        kind: int,
        hint: int = NO_HINT,
        attrs_index: int = 0,
        label: int | None = None,
    ) -> int:
        parent_index = self._stack[-1].node
        parent = self._nodes[parent_index]
        node_index = len(self._nodes)
        label = parent.label if label is None else label
        self._nodes.append(
            _Node(
                parent_index,
                parent.depth + 1,
                kind,
                hint,
                attrs_index,
                label,
                node_index + 1,
            )
        )
        return node_index


def _parse_attributes(attributes: str, lexicon: Mapping[str, int]) -> ElementAttributes:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }

    def extract_words(*names: str) -> list[str]:
        text = _LAYOUT_CLASS_PATTERN.sub(
            "", " ".join(values.get(name, "") for name in names)
        )
        return [word.lower() for word in _NAME_PART_PATTERN.findall(text)]

    class_words = extract_words("class", "role", "itemprop")
    words = (*class_words, *extract_words("id"))
    hints = set(map(lexicon.get, words))
    hint_conditions = {
        HIDDEN: "hidden" in values
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")),
        BOILERPLATE_HINT: BOILERPLATE_HINT in hints and CONTENT_HINT not in hints,
        MIXED_HINT: hints & {BOILERPLATE_HINT, MIXED_HINT},
        CONTENT_HINT: CONTENT_HINT in hints,
        HEADER_HINT: "header" in words,
    }
    hint = next((hint for hint, matched in hint_conditions.items() if matched), NO_HINT)
    only_id = MIXED_HINT <= hint < HIDDEN and all(
        lexicon.get(word, NO_HINT) < MIXED_HINT for word in class_words
    )
    return ElementAttributes(
        words, hint, only_id, {"0": 0, "1": 1}.get(values.get(LABEL_ATTRIBUTE))
    )
