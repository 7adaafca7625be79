"""Split an HTML page into text blocks and extract structural features for each block."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import chain
from typing import NamedTuple

# Tags grouped by their role in text extraction.
ROOT_TAGS = frozenset("body html".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset("blockquote p pre".split())
ITEM_TAGS = frozenset("caption dd dt figcaption li td th".split())
ITEM_CONTAINER_TAGS = frozenset("dl figure ol table tbody tfoot thead tr ul".split())
ARTICLE_TAGS = frozenset("article main".split())
LANDMARK_TAGS = frozenset("aside dialog footer header menu nav".split())
SECTION_TAGS = frozenset(
    """address article body center details div fieldset form hgroup hr html main section
    summary""".split()
)
BLOCK_TAGS = (
    PARAGRAPH_TAGS | ITEM_TAGS | ITEM_CONTAINER_TAGS | LANDMARK_TAGS | SECTION_TAGS
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Keywords in a class, id or role attribute that indicate an element's purpose.
ADVERT_WORDS = frozenset("ad ads adsbygoogle advert advertisement".split())
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """adv alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer
    gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo rail recommended related replies reply search share side sidebar signup
    social sponsor sponsored subscribe tags toolbar topbar widget""".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Headings that introduce a comments or related-links section.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |reader )?comments|\d+ (comment|replies|responses)|comments \(\d+\)"
    r"|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)

# Minimum text alongside a headline for it to count as an article rather than a site banner.
_MIN_ARTICLE_BLOCKS = 3
_MIN_ARTICLE_CHARS = 300

# Unterminated markup matches to the end of the page, which keeps the scan linear.
_MARKUP = re.compile(
    r"""<!-- .*? (?: --> | \Z )
      | < (script|style|textarea|title) (?=[\s/>]) [^>]*+ (?<!/) .*? (?: </\1 [^>]*+ >? | \Z )
      | < (/?) ([a-z][^\s/>]*+) ( (?: [^>=]++ | = \s*+ (?: "[^"]*+" | '[^']*+' )? )*+ ) >?
      | <[!?/] [^>]*+ >?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as has-comments or tag-social describe an element but not its role.
_MODIFIER = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)-\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, and eight already exceed any code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Number of ancestors compared when computing the distance between two blocks.
PATH_DEPTH = 4

BLOCK_TYPE = """STRUCT<text: STRING, link_share: DOUBLE, is_paragraph: BOOLEAN,
    is_headline: BOOLEAN, in_furniture: BOOLEAN, in_article: BOOLEAN, beside_article: BOOLEAN,
    in_body: BOOLEAN, path: ARRAY<INT>>"""


class Block(NamedTuple):
    """A text block and its structural features.

    The *body* is the element with the most non-link text, and the *article* is the content element
    enclosing it. ``in_furniture`` flags boilerplate. ``path`` holds the indices of the block's
    element and its nearest ancestors.
    """

    text: str
    link_share: float
    is_paragraph: bool
    is_headline: bool
    in_furniture: bool
    in_article: bool
    beside_article: bool
    in_body: bool
    path: tuple[int, ...]


@dataclass(eq=False)
class _Element:
    """A block-level element, indexed in pre-order. Its subtree spans ``path[0]`` to ``last``."""

    tag: str
    parent: _Element | None
    path: tuple[int, ...]
    last: int
    is_furniture: bool = False
    is_content: bool = False
    in_content: bool = False
    has_content: bool = False
    has_headline: bool = False
    prose: int = 0

    def holds(self, other: _Element) -> bool:
        return self.path[0] <= other.path[0] <= self.last

    def lineage(self) -> Iterator[_Element]:
        element = self
        while element:
            yield element
            element = element.parent


def read_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    return _build_blocks(_ParsedPage(html))


def read_examples(html: str) -> list[tuple[Block, bool]]:
    """Return ``(block, is_content)`` training examples labelled from the page's markup.

    Each block appears twice: unchanged, and with the content and boilerplate hints removed. The
    result is empty if the markup identifies no article.
    """
    page = _ParsedPage(html)
    blocks = _build_blocks(page)
    if not any(
        block.in_article and text[0].in_content
        for block, text in zip(blocks, page.texts)
    ):
        return []
    labels = [not (block.in_furniture or block.beside_article) for block in blocks]
    for element in page.elements:
        element.is_furniture = element.is_content = element.has_content = False
    return [*zip(blocks, labels), *zip(_build_blocks(page), labels)]


def _build_blocks(page: _ParsedPage) -> list[Block]:
    _mark_boilerplate(page.elements)
    body = _find_body(page.texts) or page.elements[0]
    content_elements = [element for element in body.lineage() if element.is_content]
    article = max(
        content_elements,
        key=lambda el: (el.tag == "article", el.has_headline),
        default=None,
    )
    if not (article or body.has_headline):
        article = _find_parent_with_headline(body, page.elements)
    headline = _find_headline(
        [element for element, _, _ in page.texts], article or body
    )
    blocks = []
    for element, text, link_chars in page.texts:
        is_headline = element is headline
        in_article = bool(article) and article.holds(element)
        blocks.append(
            Block(
                text=text,
                link_share=link_chars / len(text),
                is_paragraph=element.tag in PARAGRAPH_TAGS,
                is_headline=is_headline,
                # An article's own header is boilerplate, except for its headline.
                in_furniture=element.is_furniture and not (is_headline and in_article),
                in_article=in_article,
                beside_article=bool(article) and not in_article and not is_headline,
                in_body=body.holds(element),
                path=element.path,
            )
        )
    return blocks


class _ParsedPage:
    """A page parsed into block-level ``elements`` and (element, text, link length) ``texts``."""

    def __init__(self, html: str) -> None:
        self.current = _Element("html", None, (0,), 0)
        self.elements, self.texts = [self.current], []
        self.open, self.parts = Counter(), []
        self.link_chars, self.link_owner = 0, None
        self.silenced = None
        self.silenced_open = Counter()

        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing_slash, tag, raw_attrs = markup.groups()
            if tag and not closing_slash:
                self._start_tag(tag.lower(), raw_attrs)
            if tag and (closing_slash or raw_attrs[-2:] in ("/", " /", '"/', "'/")):
                self._end_tag(tag.lower())
        self._add_text(html[position:])
        self._end_text()
        while self.current.parent:
            self._leave()

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attrs)}
        if self.silenced:
            self.silenced_open[tag] += 1
        elif tag not in VOID_TAGS and (
            tag in IGNORED_TAGS or (attrs and _is_hidden_or_advert(tag, attrs))
        ):
            self.silenced, self.silenced_open = tag, Counter([tag])
        elif tag == "a":
            self.link_owner = self.current if "href" in attrs else None
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCK_TAGS:
            self._end_text()
            if self.current.tag == "p" or {tag, self.current.tag} <= ITEM_TAGS:
                self._leave()
            if tag not in VOID_TAGS:
                self._enter(tag, attrs)

    def _end_tag(self, tag: str) -> None:
        if self.silenced and self.silenced_open[tag]:
            self.silenced_open[tag] -= 1
            self.silenced = self.silenced if self.silenced_open[self.silenced] else None
        elif self.open[tag]:
            self.silenced = None
            self._end_text()
            while self._leave().tag != tag:
                pass
        elif tag == "a":
            self.link_owner = None

    def _add_text(self, raw: str) -> None:
        if raw and not self.silenced:
            text = (
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self.parts.append(text)
            self.link_chars += len(text.strip()) if self.link_owner else 0

    def _enter(self, tag: str, attrs: dict[str, str]) -> None:
        index = len(self.elements)
        words = _tokenize_attributes(attrs) if attrs and tag not in ROOT_TAGS else set()
        element = _Element(
            tag, self.current, (index, *self.current.path)[:PATH_DEPTH], index
        )
        # Treat a nested article as a comment on the outer one.
        is_boilerplate_tag = (
            tag in LANDMARK_TAGS
            or tag == "form"
            or (tag == "article" and self.open[tag] > 0)
        )
        element.is_furniture = is_boilerplate_tag or bool(words & BOILERPLATE_WORDS)
        element.is_content = tag in ARTICLE_TAGS or bool(words & CONTENT_WORDS)
        element.has_headline = tag == "h1"
        self.elements.append(element)
        self.open[tag] += 1
        self.current = element

    def _leave(self) -> _Element:
        closed, parent = self.current, self.current.parent
        parent.last = closed.last
        parent.prose += closed.prose
        parent.has_headline |= closed.has_headline
        parent.has_content |= closed.has_content or closed.is_content
        self.link_owner = None if self.link_owner is closed else self.link_owner
        self.open[closed.tag] -= 1
        self.current = parent
        return closed

    def _end_text(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            link_chars = min(self.link_chars, len(text))
            self.texts.append((self.current, text, link_chars))
            self.current.prose += len(text) - link_chars
            if self.current.tag in HEADING_TAGS and _BOILERPLATE_HEADING.fullmatch(
                text
            ):
                parent = self.current.parent
                parent.is_furniture |= not (
                    parent.prose or parent.is_content or self.current.has_headline
                )
        self.parts, self.link_chars = [], 0


def _tokenize_attributes(attrs: dict[str, str]) -> set[str]:
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role", "itemprop"))
    return {word.lower() for word in _NAME_PARTS.findall(_MODIFIER.sub("", names))}


def _is_hidden_or_advert(tag: str, attrs: dict[str, str]) -> bool:
    """Return whether an element is hidden or is an inline advert.

    Root elements never count as hidden, since a whole page is only hidden until its scripts run.
    """
    if tag in ("ins", "span") and _tokenize_attributes(attrs) & ADVERT_WORDS:
        return True
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    return is_hidden and tag not in ROOT_TAGS


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Propagate each element's boilerplate and content flags to its descendants.

    A form, or an element with a name like ``sidebar-left``, is treated as a page wrapper rather
    than boilerplate if it contains the headline and most of the page's non-link text.
    """
    for element in elements[1:]:
        wraps_page = element.has_headline and 2 * element.prose > elements[0].prose
        if wraps_page and element.tag not in LANDMARK_TAGS:
            element.is_furniture = False
        element.is_furniture |= element.parent.is_furniture
        element.in_content = element.is_content or element.parent.in_content


def _find_headline(text_elements: list[_Element], scope: _Element) -> _Element | None:
    """Return the headline element for ``scope``, if any.

    Prefer the first h1 inside it, then its leading heading if it is an article, then the last
    non-boilerplate h1 before it.
    """
    in_scope = [element for element in text_elements if scope.holds(element)]
    preceding = (
        element for element in reversed(text_elements) if element.last < scope.path[0]
    )
    candidates = chain(
        (element for element in in_scope if element.tag == "h1"),
        (
            element
            for element in in_scope[:1]
            if element.tag in HEADING_TAGS and scope.tag == "article"
        ),
        (
            element
            for element in preceding
            if element.tag == "h1" and not element.is_furniture
        ),
    )
    return next(candidates, None)


def _find_parent_with_headline(
    body: _Element, elements: list[_Element]
) -> _Element | None:
    """Return the non-root parent of ``body`` if it has an h1 child, making ``body`` a section."""
    parent = body.parent
    has_h1_child = any(
        element.tag == "h1" and element.parent is parent for element in elements
    )
    return parent if has_h1_child and parent.tag not in ROOT_TAGS else None


def _find_body(texts: list[tuple[_Element, str, int]]) -> _Element | None:
    """Return the element that directly contains the most non-link text.

    An article with its own headline takes priority, followed by elements inside content markup.
    """
    char_counts, n_blocks = Counter(), Counter()
    h1_parents = {element.parent for element, _, _ in texts if element.tag == "h1"}
    for element, text, link_chars in texts:
        if not element.is_furniture and (chars := len(text) - link_chars):
            container = element
            for _ in range(2 * PATH_DEPTH):
                is_wrapper = (
                    container.prose == chars or container.tag in ITEM_CONTAINER_TAGS
                )
                is_boundary = not container.parent or container.tag in ARTICLE_TAGS
                if is_boundary or not (is_wrapper or container.tag in PARAGRAPH_TAGS):
                    break
                container = container.parent
            char_counts[container] += chars
            n_blocks[container] += 1

    def score_container(container: _Element) -> tuple[bool, bool, int]:
        has_headline = container.has_headline and container.tag not in ROOT_TAGS
        is_long = (
            char_counts[container] >= _MIN_ARTICLE_CHARS
            and n_blocks[container] >= _MIN_ARTICLE_BLOCKS
        )
        is_article = (
            has_headline
            and container in h1_parents
            and is_long
            and not container.has_content
        )
        return (
            is_article,
            container.in_content,
            char_counts[container] * (3 if has_headline else 1),
        )

    return max(char_counts, key=score_container, default=None)
