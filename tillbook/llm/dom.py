"""Parse a web page into a tree of layout nodes and a list of text blocks, tolerating malformed HTML like a browser."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

# HTML elements, grouped by how they affect text extraction.
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol "
    "search section table td th ul".split()
)
_PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template textarea title "
    "video".split()
)
# Start tag -> open elements that it implicitly closes, in addition to `<p>`.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role tokens that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe topbar widget".split()
)
# Tokens indicating that a name describes the page layout (e.g. `has-sidebar`) rather than the element itself.
_LAYOUT_WORDS = frozenset("has layout no with without wrap wrapper".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_TRUNCATED_MARKUP_PATTERN = re.compile(r"<[a-zA-Z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A container, or a paragraph with class, id or role tokens. Plain paragraphs belong to the enclosing node."""

    path: int
    """A hash of the tags, attribute tokens and positions from the root. A site's nodes are merged on this path."""
    parent: int
    is_aside: bool = False
    may_wrap: bool = False
    """Whether this kind of element commonly wraps a whole page, such as a form or a `with-sidebar` div."""
    is_main: bool = False
    in_article: bool = False
    has_title: bool = False
    chars: int = 0
    link_chars: int = 0
    style: list[str] = field(default_factory=list)
    """The child labels in order, with consecutive duplicates collapsed."""
    seen: dict[str, int] = field(default_factory=dict)


class Page(HTMLParser):
    """A parsed page. `nodes` lists parents before children; `blocks` lists (node index, text) in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [Node(path=0, parent=-1)]
        self.blocks: list[tuple[int, str]] = []
        # Stack of open elements, each with the index of the node that owns its text, or None if the text is skipped.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._owner, self._in_link = 0, False
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
        if not _TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        attributes = dict(attrs)
        tokens = _tokenize_attributes(attributes) if attrs else []
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if tag in _CONTAINER_TAGS or tag in _PARAGRAPH_TAGS:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLICIT_END_TAGS.get(tag, ()):
                self._pop()
            self._push(
                tag,
                (
                    None
                    if is_hidden
                    else self._node_for(tag, tokens, attributes.get("role"))
                ),
            )
        elif tag not in ("html", "head", "body"):
            self._in_link |= tag == "a"
            if (
                is_hidden
                or tag in _IGNORED_TAGS
                or not _BOILERPLATE_WORDS.isdisjoint(tokens)
                and not self._open_tags["pre"]
            ):
                self._push(tag, None)
            elif self._open_tags[tag]:
                self._push(tag, self._open[-1][1])

    def handle_endtag(self, tag: str) -> None:
        if tag in _CONTAINER_TAGS or tag in _PARAGRAPH_TAGS:
            self._end_block()
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        node_index = self._open[-1][1]
        if node_index is not None:
            self._owner = node_index
            self._pieces.append(data)
            if self._in_link:
                self.nodes[node_index].link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as HTML specifies. The base class may raise an error instead."""
        return self.parse_bogus_comment(i, report)

    def _node_for(self, tag: str, tokens: list[str], role: str | None) -> int | None:
        node_index = self._open[-1][1]
        if node_index is None:
            return None
        parent = self.nodes[node_index]
        label = ".".join([tag, *tokens])
        if parent.style[-1:] != [label]:
            parent.style.append(label)
        if tag in _CONTAINER_TAGS or tokens:
            position = parent.seen[label] = parent.seen.get(label, 0) + (
                tag in _CONTAINER_TAGS
            )
            is_header = (
                tag == "header" or "header" in tokens
            ) and not parent.in_article
            node = Node(
                xxh3_64_intdigest(
                    f"{label} {position}".encode(errors="replace"), parent.path
                )
                >> 1,
                node_index,
            )
            node.is_main = "main" in (tag, role)
            node.in_article = (
                parent.in_article or node.is_main or "article" in (tag, role)
            )
            node.may_wrap = not is_header and (
                tag == "form" or tag == "div" and not _LAYOUT_WORDS.isdisjoint(tokens)
            )
            node.is_aside = (
                is_header
                or tag in _BOILERPLATE_TAGS
                or not _BOILERPLATE_WORDS.isdisjoint(tokens)
            )
            node_index = len(self.nodes)
            self.nodes.append(node)
        self.nodes[node_index].has_title |= tag == "h1"
        return node_index

    def _push(self, tag: str, node_index: int | None) -> None:
        self._open.append((tag, node_index))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append((self._owner, text))
            self.nodes[self._owner].chars += len(text)
            self._in_link = False
        self._pieces.clear()

    def credits(self) -> list[float]:
        """Score each node's own text from 0 to 1 by how likely it is to be article content, using only the markup.

        A subtree marked as boilerplate scores 0, unless it wraps most of the page including the article (or the
        title, if no article is marked). Text outside a marked article also scores 0. On a page without a marked
        article, the score is one minus the node's link density.
        """
        nodes = self.nodes
        wraps_article = [
            node.is_main or node.in_article and node.has_title for node in nodes
        ]
        wraps_title = [node.has_title for node in nodes]
        subtree_chars = [node.chars for node in nodes]
        for index in range(len(nodes) - 1, 0, -1):
            wraps_article[nodes[index].parent] |= wraps_article[index]
            wraps_title[nodes[index].parent] |= wraps_title[index]
            subtree_chars[nodes[index].parent] += subtree_chars[index]
        is_excluded = [False] * len(nodes)
        for index, node in enumerate(nodes):
            contains_article = (
                wraps_article[index]
                if wraps_article[0]
                else node.may_wrap and wraps_title[index]
            )
            is_wrapper = (
                contains_article and 2 * subtree_chars[index] > subtree_chars[0]
            )
            is_excluded[index] = (
                is_excluded[node.parent] or node.is_aside and not is_wrapper
            )
        content_nodes = [
            node for node, excluded in zip(nodes, is_excluded) if not excluded
        ]
        article_nodes = [node for node in content_nodes if node.in_article]
        has_enough_article_text = 3 * sum(node.chars for node in article_nodes) > sum(
            node.chars for node in content_nodes
        )
        if has_enough_article_text or any(
            node.is_main or node.has_title for node in article_nodes
        ):
            return [
                float(node.in_article and not excluded)
                for node, excluded in zip(nodes, is_excluded)
            ]
        return [
            0.0 if excluded else max(1 - node.link_chars / max(node.chars, 1), 0.0)
            for node, excluded in zip(nodes, is_excluded)
        ]


def _tokenize_attributes(attributes: dict[str, str | None]) -> list[str]:
    """Split an element's class, id and role into lowercase tokens. Digits are dropped as they vary between pages."""
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return [token.lower() for token in _NAME_TOKEN_PATTERN.findall(attribute_text)]
