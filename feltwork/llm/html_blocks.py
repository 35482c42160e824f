"""Parse HTML into blocks of visible text, each with its root-to-leaf tag path.

Crawled pages are often malformed. Like a browser, the parser tolerates missing or unmatched end tags and ignores
markup inside scripts and comments. It runs in time linear in the page size, regardless of nesting depth or errors.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Sequence
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Container elements, block-level elements, and elements whose content is never part of the body text.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main nav section td".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | set(
    """address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li menu ol p pre summary
    table tbody tfoot th thead tr ul""".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I)
    for tag in (
        "iframe",
        "noembed",
        "noframes",
        "noscript",
        "script",
        "style",
        "textarea",
        "title",
    )
}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody", "caption"},
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LEAF_TAGS = HEADING_TAGS | {"p"}
_CONTROL_TAGS = frozenset("button input select textarea".split())
# Class name tokens that identify an ad, including inline ads within a paragraph.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsored".split()
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"?|'[^']*'?)?[^>=]*)*)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.S,
)
_NEXT_TAG = re.compile(r"\s*<(\w*)|")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes like ``tag-cookies`` or ``has-sidebar`` describe an element's topic or contents, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag)-\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python rejects integers with thousands of digits, and anything over seven digits is outside the Unicode range anyway.
_LONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.A)


@dataclass(eq=False)
class TagPath:
    """A group of ``n_elements`` elements that share a chain of tags and ``names`` (class, id and role tokens).

    ``n_controls`` counts the buttons and form fields they directly contain. ``part`` is ``article`` anywhere inside an
    article, and otherwise the tag of the nearest enclosing container.
    """

    parent: TagPath | None
    tag: str
    names: frozenset[str] = frozenset()
    part: str = ""
    n_elements: int = 0
    n_controls: int = 0
    children: dict[tuple, TagPath] = field(default_factory=dict, repr=False)


class Block(NamedTuple):
    """Decoded, whitespace-normalised text, of which about ``n_linked`` characters are inside links."""

    path: TagPath
    text: str
    n_linked: int


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    silent: bool
    number: int = 0


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's tag paths, parents first, and its text blocks in document order.

    Ancestors of a headline get separate paths; otherwise a page of bare ``div`` elements would collapse into one path.
    If a lower-level heading is the real headline, it is treated as ``h1``, and any earlier ``h1`` as the site masthead.
    Each of these cases needs an extra parsing pass.
    """
    parser = _parse_html(html, _BlockParser())
    if headline_number := _find_fallback_headline(parser.title, parser.headings):
        parser = _parse_html(html, _BlockParser(headline_number))
    if any(
        path.n_elements > count
        for path, count in Counter(parser.titled.values()).items()
    ):
        parser = _parse_html(html, _BlockParser(parser.headline, parser.titled))
    return parser.paths, parser.blocks


def _find_fallback_headline(
    title: str, headings: Sequence[tuple[str, _OpenElement]]
) -> int:
    """Return the element number of the longest heading that is a prefix or suffix of the page title.

    Return 0 unless it is longer than every ``h1`` in the content area and no ``h1`` is in an ``article`` or ``main``.
    """
    in_content = (
        item for item in headings if item[1].path.part not in ("aside", "footer", "nav")
    )
    candidates = (
        item
        for item in in_content
        if item[1].tag == "h1" or title.startswith(item[0]) or title.endswith(item[0])
    )
    _, longest = max(
        candidates,
        key=lambda item: (len(item[0]), item[1].tag == "h1"),
        default=("", None),
    )
    has_article_h1 = any(
        element.tag == "h1" and element.path.part in ("article", "main")
        for _, element in headings
    )
    return (
        longest.number if longest and longest.tag != "h1" and not has_article_h1 else 0
    )


def _parse_html(html: str, parser: _BlockParser) -> _BlockParser:
    pos = int(html.startswith("\N{BYTE ORDER MARK}"))
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            parser.add_text(html[pos : match.start()])
        pos, (closing_slash, tag, raw_attrs) = match.end(), match.groups("")
        tag = tag.lower()
        if tag in _CONTROL_TAGS and not closing_slash:
            parser.stack[-1].path.n_controls += 1
        if closing_slash:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            if not raw_attrs.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                if tag == "title" and not parser.title:
                    parser.title = " ".join(
                        _decode_entities(html[pos : end_match.start()]).split()
                    )
                pos = end_match.end()
        elif tag:
            # A div without attributes has no names, so identify it by the tag of its first child.
            parser.open(
                tag,
                raw_attrs,
                (
                    _NEXT_TAG.match(html, pos)[1]
                    if tag == "div" and not raw_attrs
                    else None
                ),
            )
    parser.add_text(html[pos:])
    parser.end_block()
    return parser


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


class _BlockParser:
    """Tracks the open elements and the current block. Inline elements are skipped unless they hide their content.

    ``titled`` collects the element numbers of headline ancestors. A second pass receives them as ``apart`` and gives
    them separate paths.
    """

    def __init__(
        self, headline_number: int = 0, headline_ancestors: Container[int] = ()
    ) -> None:
        self.headline = headline_number
        self.apart = headline_ancestors
        self.titled = {}
        self.n_opened = 0
        self.title, self.headings = "", []
        self.paths = [TagPath(None, "body", n_elements=1)]
        self.blocks = []
        self.stack = [_OpenElement("", self.paths[0], False)]
        self.n_open = Counter()
        self.parts = []
        self.n_linked = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        if not self.stack[-1].silent:
            self.parts.append(_decode_entities(text))
            self.n_linked += len(self.parts[-1].strip()) + 1 if self.in_link else 0

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append(
                    Block(self.stack[-1].path, text, min(self.n_linked, len(text)))
                )
                if self.stack[-1].tag in HEADING_TAGS:
                    self.headings.append((text, self.stack[-1]))
            self.parts, self.n_linked = [], 0

    def open(self, tag: str, raw_attrs: str, first_child_tag: str | None) -> None:
        attrs = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        hidden = tag in _NON_TEXT_TAGS or (
            tag not in ("html", "body") and bool(attrs) and _is_hidden(tag, attrs)
        )
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._end_implied(tag)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a":
            is_heading_anchor = self.stack[-1].tag in HEADING_TAGS and attrs.get(
                "href", ""
            ).startswith("#")
            self.in_link = "href" in attrs and not is_heading_anchor
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS
            or ((hidden or self.n_open[tag]) and not raw_attrs.endswith("/"))
        ):
            parent, self.n_opened = self.stack[-1], self.n_opened + 1
            effective_tag = "h1" if self.n_opened == self.headline else tag
            if tag == "h1" and self.n_opened < self.headline:
                effective_tag = "div"
                attrs = {"class": "masthead"}
            if effective_tag == "h1":
                self._note_titled()
            path = (
                self._step(parent.path, effective_tag, attrs, first_child_tag)
                if tag in _BLOCK_TAGS
                else parent.path
            )
            self.stack.append(
                _OpenElement(tag, path, hidden or parent.silent, self.n_opened)
            )
            self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a" or tag == "li" or tag in CONTAINER_TAGS:
            self.in_link = False
        if tag in _BLOCK_TAGS:
            self.end_block()
        n_remaining = max(self.n_open[tag] - 1, 0)
        while self.n_open[tag] > n_remaining:
            self.n_open[self.stack.pop().tag] -= 1

    def _note_titled(self) -> None:
        for element in reversed(self.stack):
            if element.number in self.titled:
                return
            self.titled[element.number] = element.path

    def _end_implied(self, tag: str) -> None:
        while (
            open_tag := self.stack[-1].tag
        ) in _LEAF_TAGS or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(open_tag)

    def _step(
        self,
        parent: TagPath,
        tag: str,
        attrs: dict[str, str],
        first_child_tag: str | None,
    ) -> TagPath:
        # Heading ids and long ids are title slugs, which say nothing about the element's role in the page.
        id_tokens = (
            _NAME_WORD.findall(attrs.get("id", "")) if tag not in _LEAF_TAGS else []
        )
        tokens = _NAME_WORD.findall(
            _MODIFIER_CLASS.sub("", attrs.get("class", ""))
            + " "
            + attrs.get("role", "")
        )
        is_slug = len(id_tokens) > (2 if tag == "section" else 3)
        names = frozenset(map(str.lower, tokens if is_slug else tokens + id_tokens))
        tag = "main" if attrs.get("role") == "main" else tag
        key = (
            tag,
            names,
            attrs.get("class"),
            first_child_tag in _BLOCK_TAGS and first_child_tag,
            self.n_opened in self.apart,
        )
        if key not in parent.children:
            container_tag = (
                parent.tag
                if parent.tag in CONTAINER_TAGS and parent.part != "article"
                else parent.part
            )
            parent.children[key] = TagPath(parent, tag, names, container_tag)
            self.paths.append(parent.children[key])
        parent.children[key].n_elements += 1
        return parent.children[key]


def _is_hidden(tag: str, attrs: dict[str, str]) -> bool:
    """Return whether an element is hidden. Inline ads count as hidden because they have no tag path to filter on."""
    if tag not in _BLOCK_TAGS and not ADVERT_NAMES.isdisjoint(
        re.split(r"[\s_-]", attrs.get("class", "").lower())
    ):
        return True
    hidden_style = _HIDDEN_STYLE.search(attrs.get("style", ""))
    return bool(hidden_style) or "hidden" in attrs or attrs.get("aria-hidden") == "true"
