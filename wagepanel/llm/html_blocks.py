"""Parse an HTML page into text blocks annotated with their position in the DOM tree."""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

# Region labels inferred from a block's enclosing markup. FURNITURE means boilerplate.
FURNITURE, UNMARKED, ARTICLE = -1, 0, 1

# Standard HTML tags, grouped by how they affect text extraction.
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike"
    " strong sub sup time tt u var".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_GROUPING = frozenset("blockquote dl figure ol table tbody thead tr ul".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_ENDS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and common class/id keywords that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " search share sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Class names like "has-sidebar" describe the page, not the element.
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Length threshold that separates a site name and tagline from a headline and article body.
_MIN_ARTICLE_CHARS = 400

# Used to truncate long numeric character references. Eight digits already exceed the Unicode range,
# and thousands would exceed Python's integer string conversion limit.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A run of text between two block-level tags.

    ``container`` is the ID of the block element's parent, skipping list, table and quote wrappers.
    ``distance`` is the tree distance from the previous block, and ``fork`` is the depth of their
    lowest common ancestor. ``furniture`` and ``article`` are the IDs of the nearest enclosing
    boilerplate element and ``<article>`` respectively, or 0 if there is none.
    """

    text: str
    tag: str
    region: int
    link_share: float
    container: int
    distance: int
    fork: int
    furniture: int
    article: int

    @property
    def prose_chars(self) -> float:
        """Number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


class _Element(NamedTuple):
    """An open element. Inline children inherit all fields except ``tag`` and ``breaks``."""

    tag: str
    breaks: bool = True
    block_tag: str = ""
    number: int = 0
    container: int = 0
    depth: int = 0
    region: int = UNMARKED
    furniture: int = 0
    article: int = 0
    heads_article: bool = False
    linked: bool = False
    unread: bool = False


def split_blocks(html: str) -> list[Block]:
    """Extract visible text blocks, decoding character references and collapsing whitespace."""
    page = _parse_html(html)
    if wrapper_ids := _wrappers(page.blocks, page.outer_furniture):
        page = _parse_html(html, wrapper_ids)
    return _narrow_to_articles_with_headlines(page.blocks)


def _parse_html(html: str, wrapper_ids: Collection[int] = ()) -> "_BlockReader":
    reader = _BlockReader(wrapper_ids)
    reader.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    reader.close()
    reader.end_block()
    return reader


def _wrappers(blocks: Sequence[Block], parent_ids: Mapping[int, int]) -> set[int]:
    """Return the IDs of elements marked as boilerplate that contain a headline and most of the prose.

    Examples include a page-wide form, a "content-sidebar-wrap" element and an unclosed header.
    """
    if any(block.region == ARTICLE for block in blocks):
        return set()
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.furniture] += block.prose_chars
    candidate_ids = _with_ancestors(
        (block.furniture for block in blocks if block.tag == "h1"), parent_ids
    )
    best_id = max(
        sorted(candidate_ids), key=lambda element_id: prose_chars[element_id], default=0
    )
    contains_article = prose_chars[best_id] > max(
        _MIN_ARTICLE_CHARS, 2 * prose_chars[0]
    )
    return _with_ancestors([best_id], parent_ids) if contains_article else set()


def _with_ancestors(
    element_ids: Iterable[int], parent_ids: Mapping[int, int]
) -> set[int]:
    visited = set()
    for element_id in element_ids:
        while element_id and element_id not in visited:
            visited.add(element_id)
            element_id = parent_ids[element_id]
    return visited


def _narrow_to_articles_with_headlines(blocks: list[Block]) -> list[Block]:
    """Restrict the ARTICLE region to ``<article>`` elements with a headline, if there are any.

    This overrides the labels from broader containers, teasers and replies.
    """
    article_ids = {
        block.article
        for block in blocks
        if (block.tag, block.region) == ("h1", ARTICLE)
    }
    if not article_ids or 0 in article_ids:
        return blocks
    return [
        (
            block
            if block.article in article_ids
            else block._replace(region=min(block.region, UNMARKED))
        )
        for block in blocks
    ]


class _BlockReader(HTMLParser):
    """HTML parser that tracks open elements and tolerates unmatched start and end tags.

    Element IDs follow document order. Boilerplate markers on ``wrapper_ids`` elements are ignored.
    """

    def __init__(self, wrapper_ids: Collection[int]):
        super().__init__()
        self.blocks: list[Block] = []
        self.outer_furniture: dict[int, int] = {}
        self._wrappers = wrapper_ids
        self._stack = [_Element("")]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked_chars = self._n_elements = self._last_depth = self._shallowest = 0

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag not in _INLINE and tag not in _SKIPPED_TAGS:
            while self._stack[-1].block_tag in ("p", *_IMPLIED_ENDS.get(tag, ())):
                self.handle_endtag(self._stack[-1].block_tag)
        element = self._child(tag, {name: value or "" for name, value in attrs})
        if element.breaks:
            self.end_block()
        self._stack.append(element)
        self._open[tag] += 1

    def handle_endtag(self, tag):
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if self._stack[-1].breaks:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            self._shallowest = min(self._shallowest, self._stack[-1].depth)

    def handle_data(self, data):
        if not self._stack[-1].unread:
            self._parts.append(data)
            self._linked_chars += len(data.strip()) if self._stack[-1].linked else 0

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...]>`` as browsers do, where the base class would fail."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text into a new block, unless it is blank."""
        if text := " ".join("".join(self._parts).split()):
            current = self._stack[-1]
            link_density = min(self._linked_chars / len(text), 1.0)
            lca_depth = self._shallowest
            distance = self._last_depth + current.depth - 2 * lca_depth
            position = (
                current.container,
                distance,
                lca_depth,
                current.furniture,
                current.article,
            )
            self.blocks.append(
                Block(text, current.block_tag, current.region, link_density, *position)
            )
            self._last_depth = self._shallowest = current.depth
        self._parts, self._linked_chars = [], 0

    def _child(self, tag: str, attributes: dict[str, str]) -> _Element:
        self._n_elements += 1
        parent = self._stack[-1]
        element_id = self._n_elements
        is_skipped = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        tokens = _tokenize_attributes(attributes)
        is_boilerplate = (
            _is_boilerplate(tag, tokens) and element_id not in self._wrappers
        )
        region = _classify_region(tag, tokens, is_boilerplate, parent)
        if tag in _INLINE and (is_skipped or region >= parent.region):
            return parent._replace(
                tag=tag, breaks=False, linked=in_link, unread=is_skipped
            )
        if is_skipped:
            return parent._replace(tag=tag, breaks=False, block_tag=tag, unread=True)
        if is_boilerplate:
            self.outer_furniture[element_id] = parent.furniture
        is_article_header = parent.region == ARTICLE and (
            tag == "header" or "header" in tokens
        )
        return _Element(
            tag=tag,
            block_tag=tag,
            number=parent.number if tag in _GROUPING else element_id,
            container=parent.number,
            depth=parent.depth + 1,
            region=region,
            furniture=element_id if is_boilerplate else parent.furniture,
            article=element_id if tag == "article" else parent.article,
            heads_article=parent.heads_article or is_article_header,
            linked=in_link,
        )


def _is_boilerplate(tag: str, tokens: set[str]) -> bool:
    has_keyword = tag not in ("html", "body", "main") and not tokens.isdisjoint(
        _BOILERPLATE_WORDS
    )
    return has_keyword or tag in _BOILERPLATE_TAGS


def _classify_region(
    tag: str, tokens: set[str], is_boilerplate: bool, parent: _Element
) -> int:
    """Return the region label. Boilerplate is inherited, except by ``main`` and article headlines."""
    if tag in ("html", "body"):
        return parent.region
    if tag == "main" or (parent.heads_article and tag in ("h1", "h2")):
        return ARTICLE
    if parent.region == FURNITURE or is_boilerplate:
        return FURNITURE
    return ARTICLE if tag == "article" or tokens & _ARTICLE_WORDS else parent.region


def _tokenize_attributes(attributes: dict[str, str]) -> set[str]:
    values = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    return (
        set(map(str.lower, _NAME_PART.findall(_MODIFIER.sub("", values))))
        if values
        else set()
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
