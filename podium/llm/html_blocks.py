"""Split an HTML page into text blocks, each annotated with its container and markup flags."""

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Bit flags for `Block.marks`. FURNITURE means the markup identifies the block as boilerplate.
IN_MAIN = 1
IN_ARTICLE = 2
FURNITURE = 4
MOSTLY_LINKS = 8
DECLARED_CONTENT = IN_MAIN | IN_ARTICLE

# HTML tags, grouped by how their content is handled.
_RAW_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADINGS | set(
    "p li ul ol dl dt dd blockquote pre table caption thead tbody tfoot tr th figure figcaption "
    "hgroup header address details summary html head body".split()
)
_CONTAINER_TAGS = {
    "article",
    "main",
    "section",
    "div",
    "center",
    "fieldset",
    "form",
    "td",
}
_BOILERPLATE_TAGS = {"nav", "footer", "aside", "menu", "dialog"}
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_IGNORED_TAGS = {
    "template",
    "svg",
    "button",
    "select",
    "object",
    "video",
    "audio",
    "canvas",
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = {"li", "dt", "dd", "tr", "td", "th", "a"}

# Keywords in class names, ids and roles that commonly distinguish boilerplate from the article.
_HEADER_KEYWORDS = {"header", "masthead", "banner"}
_ARTICLE_KEYWORDS = {"article", "post", "entry", "story"}
_COMMENT_KEYWORDS = {"comment", "comments", "reply", "replies"}
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar "
    "footer contentinfo copyright sidebar complementary widget related share social "
    "notice cookie cookies consent alert popup modal newsletter subscribe signup login".split()
)
# Class and id fragments specific to a page, not its template: "has-ads", "tag-menu", "post-12".
_NAME_NOISE_RE = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]\S*|[-_]\d+|\d{3,}"
)

_ATTRIBUTES_PATTERN = r"""(?:=\s*"[^"]*"?|=\s*'[^']*'?|[^>])*+"""
_MARKUP_RE = re.compile(
    rf"<(?:({_RAW_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|!--.*?(?:-->|\Z)|[!?][^>]*>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_IDENTIFYING_ATTRIBUTE_RE = re.compile(r"\s(?:class|id|role)\s*=", re.IGNORECASE)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_RE = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A run of text between block-level tags.

    `box` is a hash of the block's container path, stable across pages that share a template.
    """

    text: str
    box: int
    marks: int


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors.

    Forms and elements with boilerplate keywords are only provisionally flagged as `suspect`. The
    flag is cleared if the element turns out to contain an `<h1>` or `<main>`.
    """

    tag: str = ""
    box: int = 0
    declared: int = 0
    in_header: bool = False
    in_heading: bool = False
    in_link: bool = False
    furniture: bool = False
    suspect: bool = False
    unseen: bool = False

    @property
    def marks(self) -> int:
        is_headline = self.in_heading and self.declared
        is_boilerplate = (
            self.furniture or self.suspect or (self.in_header and not is_headline)
        )
        return self.declared | FURNITURE * is_boilerplate


class _ElementStack:
    """The stack of open elements at the current parse position. Tolerates unbalanced tags."""

    def __init__(self, element_cache: dict):
        self.stack = [_Element()]
        self._known = element_cache
        self._counts = Counter()
        self._bare_children = Counter()

    def close(self, tag: str) -> None:
        while self._counts.get(tag):
            self._counts[closed_tag := self.stack.pop().tag] -= 1
            if closed_tag == tag:
                return

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _CLOSED_BY_SIBLING and self.stack[-1].tag == tag:
            self.close(tag)
        depth = ancestor_idx = len(self.stack)
        while (
            tag in ("h1", "main")
            and self.stack[ancestor_idx := ancestor_idx - 1].suspect
        ):
            self.stack[ancestor_idx] = self.stack[ancestor_idx]._replace(suspect=False)
        # Outside main/article content, identify containers with no class, id or role by position.
        is_anonymous = tag in _CONTAINER_TAGS and not (
            self.stack[-1].declared or _IDENTIFYING_ATTRIBUTE_RE.search(attributes)
        )
        self._bare_children[depth] += is_anonymous
        self._bare_children[depth + 1] = 0
        key = (
            self.stack[-1],
            tag,
            attributes,
            is_anonymous * self._bare_children[depth],
        )
        self.stack.append(
            self._known.get(key) or self._known.setdefault(key, _create_element(*key))
        )
        self._counts[tag] += 1


def extract_blocks(html: str, element_cache: dict) -> Iterator[Block]:
    """Yield visible blocks in document order, with entities decoded and whitespace collapsed.

    `element_cache` memoizes parsed elements across pages, since most of them recur.
    """
    elements = _ElementStack(element_cache)
    fragments = []
    link_chars = 0
    start_element = elements.stack[0]
    # Append a sentinel <hr> to flush the final block.
    for text, _, closing, tag, attributes in _iter_markup_groups(
        [*_MARKUP_RE.split(html), None, "", "hr", ""]
    ):
        current = elements.stack[-1]
        if text and not current.unseen and (fragments or not text.isspace()):
            start_element = start_element if fragments else current
            link_chars += len(text) * current.in_link
            fragments.append(_decode_entities(text) if "&" in text else text)
        if not tag:
            continue
        tag = tag.lower()
        is_block = tag in _BLOCK_TAGS or tag == "hr"
        if is_block and fragments:
            if block_text := " ".join("".join(fragments).split()):
                mostly_links = 2 * link_chars > len(block_text)
                yield Block(
                    block_text,
                    start_element.box,
                    start_element.marks | MOSTLY_LINKS * mostly_links,
                )
            fragments, link_chars = [], 0
        if tag == "br" and fragments:
            fragments.append(" ")
        elif closing:
            elements.close(tag)
        elif tag not in _VOID_TAGS and (is_block or not attributes.endswith("/")):
            elements.open(tag, attributes)


def _iter_markup_groups(parts: list) -> Iterator[tuple]:
    """Group `_MARKUP_RE.split` output into tuples of text and the four capture groups after it."""
    return zip(*[iter(parts)] * 5, strict=True)


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1", text) if "&#" in text else text)


def _create_element(
    parent: _Element, tag: str, attribute_text: str, position: int
) -> _Element:
    matches = _ATTRIBUTE_RE.findall(attribute_text.lower())
    attributes = {name: "".join(values) for name, *values in matches}
    role = attributes.get("role", "")
    classes = attributes.get("class", "")
    names = _NAME_NOISE_RE.sub("", f"{classes} {attributes.get('id', '')} {role}")
    use_keywords = tag not in _HEADINGS and tag not in ("html", "body", "main")
    words = set(re.findall("[a-z]+", names)) if use_keywords else set()
    is_comment = bool(words & _COMMENT_KEYWORDS)
    is_suspect = bool(words & _BOILERPLATE_KEYWORDS)
    is_article = "article" in (tag, role) or attributes.get("itemprop") == "articlebody"
    is_header = bool(words & _HEADER_KEYWORDS) and not words & _ARTICLE_KEYWORDS
    is_block = tag in _BLOCK_TAGS
    is_container = is_block and (tag not in _PROSE_TAGS or (words and classes))
    signature = repr((tag, names.split(), position))
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )
    return _Element(
        tag=tag,
        box=zlib.crc32(signature.encode(), parent.box) if is_container else parent.box,
        declared=parent.declared
        | IN_MAIN * ("main" in (tag, role))
        | IN_ARTICLE * is_article,
        in_header=parent.in_header or tag == "header" or (is_block and is_header),
        in_heading=parent.in_heading or tag in _HEADINGS,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        furniture=parent.furniture
        or tag in _BOILERPLATE_TAGS
        or (is_block and is_comment),
        suspect=parent.suspect or tag == "form" or is_suspect,
        unseen=parent.unseen
        or tag in _IGNORED_TAGS
        or hidden
        or (is_suspect and not is_block),
    )
