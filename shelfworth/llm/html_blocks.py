"""Parse a page's visible text into blocks, each with a hash of the element subtree that contains it."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
           | [!?/] [^>]* (?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")

_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_CONTENTLESS_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has.)(?<!with.)(?<!no.)(?<!tag.)(?<!category.)"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor\w*)(?![a-z])"
)
_PAGE_HEADER_PATTERN = re.compile(
    r"""(?:^|[\s"']|(?:site|main|global).)header(?![a-z])"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class _Element:
    """A block element, with its nearest enclosing ``article`` and nearest boilerplate element (``marked_by``)."""

    tag: str
    parent: _Element | None = None
    article: _Element | None = None
    marked_by: _Element | None = None
    content: list[str] = field(default_factory=list)
    subtree: int = 0

    @property
    def may_be_layout(self) -> bool:
        """Whether this element could be a layout wrapper around the main content, even if marked as boilerplate."""
        return self.tag == "form" or self.tag not in _BOILERPLATE_TAGS


def page_blocks(html: str) -> list[tuple[str | None, int, bool]]:
    """Return a page's blocks in document order as ``(text, subtree, central)`` tuples.

    ``subtree`` hashes the tags and text of the block's element and its descendants, plus its parent's tag.
    ``central`` flags blocks in the page's longest ``article`` or ``main``, falling back to the element with the most
    paragraph text. ``text`` is None for blocks excluded by markup: boilerplate, or anything outside the main article.
    A form or a class such as ``sidebar-left`` that wraps the page or its article is treated as layout, so its content
    is not excluded. A teaser article next to a longer text with the page's headline is not used as the main article.

    Malformed HTML never raises: unclosed elements end with their parent or the page; unmatched end tags are ignored.
    """
    blocks = _BlockParser().read(html)
    _unmark_page_wrappers(blocks)
    article_chars, container_chars = Counter(), Counter()
    for text, element in blocks:
        if not element.marked_by:
            article_chars[element.article] += len(text)
            container_chars[element.parent] += len(text)
    non_article_chars = article_chars.pop(None, 0)
    article_chars = article_chars or _find_wrapped_articles(blocks, non_article_chars)
    article = max(
        article_chars,
        key=lambda elem: (elem.tag == "article", article_chars[elem]),
        default=None,
    )
    if (
        article is None
        or _max_competing_text_length(blocks, article, container_chars)
        > article_chars[article]
    ):
        container = max(container_chars, key=container_chars.get, default=None)
        return [
            (None if elem.marked_by else text, elem.subtree, elem.parent is container)
            for text, elem in blocks
        ]
    central_mask = [
        elem.article is article and elem.marked_by is article.marked_by
        for _, elem in blocks
    ]
    return [
        (text if central else None, elem.subtree, central)
        for (text, elem), central in zip(blocks, central_mask)
    ]


def _unmark_page_wrappers(blocks: list[tuple[str, _Element]]) -> None:
    """Clear the boilerplate mark from elements that wrap the page.

    A wrapper contains the page's headline, nested boilerplate and more text than all unmarked blocks combined.
    """
    lengths = Counter()
    with_headline = set()
    with_boilerplate = set()
    for text, element in blocks:
        if element.marked_by:
            with_boilerplate.add(element.marked_by.parent.marked_by)
        if element.marked_by and element.tag == "h1":
            with_headline.add(element.marked_by)
        else:
            lengths[element.marked_by] += len(text)
    wrappers = {
        elem
        for elem in with_headline & with_boilerplate
        if elem.may_be_layout and lengths[elem] > lengths[None]
    }
    if wrappers and not any(
        element.tag == "h1" and not element.marked_by for _, element in blocks
    ):
        for element in (
            elem
            for _, block_element in blocks
            for elem in (block_element, block_element.article)
        ):
            if element and element.marked_by in wrappers:
                element.marked_by = None


def _max_competing_text_length(
    blocks: list[tuple[str, _Element]], article: _Element, lengths: Counter[_Element]
) -> int:
    """Return the maximum text length next to a headline outside ``article``, or 0 if it has its own headline."""
    headlines = [(text, element) for text, element in blocks if element.tag == "h1"]
    if any(element.article is article for _, element in headlines):
        return 0
    return max(
        (
            lengths[elem.parent] - len(text)
            for text, elem in headlines
            if not elem.marked_by
        ),
        default=0,
    )


def _find_wrapped_articles(
    blocks: list[tuple[str, _Element]], unmarked_chars: int
) -> dict[_Element, int]:
    """Return the lengths of articles inside layout wrappers that have a headline and exceed ``unmarked_chars``."""
    lengths, with_headline = Counter(), set()
    for text, element in blocks:
        article, wrapper = element.article, element.marked_by
        if article and wrapper is article.marked_by and wrapper.may_be_layout:
            lengths[article] += len(text)
            if element.tag == "h1":
                with_headline.add(article)
    return {
        article: chars
        for article, chars in lengths.items()
        if article in with_headline and chars > unmarked_chars
    }


class _BlockParser:
    """HTML parser that tracks open block elements. Inline elements are tracked only to skip boilerplate text."""

    def __init__(self) -> None:
        self.element = _Element("")
        self.open_tags: Counter[str] = Counter()
        self.run: list[str] = []
        self.blocks: list[tuple[str, _Element]] = []
        self.muted_by = ""
        self.muted_in = None
        self.muted_depth = 0

    def read(self, html: str) -> list[tuple[str, _Element]]:
        tokens = _MARKUP_PATTERN.split(html.removeprefix("﻿"))
        self.run.append(_decode_charrefs(tokens[0]))
        for closing_slash, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if closing_slash:
                self.end(tag.lower())
            elif tag:
                self.start(tag.lower(), attributes)
            if text and not self.muted_depth:
                self.run.append(_decode_charrefs(text))
        self.end_block()
        while self.element is not None:
            self.close()
        return self.blocks

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self.element.tag == "p"
                or self.element.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.close()
            if tag not in _CONTENTLESS_TAGS:
                self.open(tag, attributes)
        elif tag == "br":
            self.run.append(" ")
        elif tag in _CONTENTLESS_TAGS or attributes.endswith("/"):
            return
        elif self.muted_depth:
            self.muted_depth += tag == self.muted_by
        elif _is_boilerplate(tag, attributes, in_article=True):
            self.muted_by, self.muted_in, self.muted_depth = tag, self.element, 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            target_depth = self.open_tags[tag] - 1
            while self.open_tags[tag] > target_depth >= 0:
                self.close()
        elif self.muted_depth and tag == self.muted_by:
            self.muted_depth -= 1

    def open(self, tag: str, attributes: str) -> None:
        parent = self.element
        in_article = parent.article is not None
        # Treat a nested article as a comment on the enclosing article.
        is_comment = tag == "article" and in_article and parent.article.tag == tag
        # Some sites wrap the whole page in a form, so <main> does not inherit the boilerplate mark.
        self.element = _Element(
            tag, parent, parent.article, None if tag == "main" else parent.marked_by
        )
        if is_comment or _is_boilerplate(tag, attributes, in_article):
            self.element.marked_by = self.element
        if tag in ("article", "main"):
            self.element.article = self.element
        self.open_tags[tag] += 1

    def close(self) -> None:
        element = self.element
        parent = self.element.parent
        serialized = "\n".join(
            [parent.tag if parent else "", element.tag, *element.content]
        )
        element.subtree = int.from_bytes(
            blake2b(serialized.encode(), digest_size=8).digest(), "little", signed=True
        )
        if parent:
            parent.content.append(f"\t{element.subtree}")
        if element is self.muted_in:
            self.muted_depth = 0
        self.open_tags[element.tag] -= 1
        self.element = parent

    def end_block(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            self.blocks.append((text, self.element))
            self.element.content.append(text)
        self.run.clear()


def _decode_charrefs(text: str) -> str:
    """Decode character references, truncating decimal ones to eight digits (already outside the Unicode range)."""
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    for name, value in (
        _ATTRIBUTE_PATTERN.findall(attributes.lower()) if attributes else ()
    ):
        if name in ("class", "id", "role"):
            if _BOILERPLATE_NAME_PATTERN.search(value) or (
                not in_article and _PAGE_HEADER_PATTERN.search(value)
            ):
                return True
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            return True
    return False
