"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and few links; menus and link lists are the opposite. Every element gets
a link-adjusted density, and a density sum over its children. The element with the highest sum is content,
and the lowest density on the path from the body to it is the threshold for any additional content.

Semantic markup takes precedence over density: elements marked as menus, adverts or comments are always
excluded, and an ``article`` that contains the densest content is selected in full.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import make_text_udf

# HTML tags by category: void (no end tag), inline, non-content (not rendered as text), and boilerplate.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Non-content elements closed only by their own end tag. The others also close with their enclosing block.
_OPAQUE_TAGS = frozenset("iframe noscript script style template textarea title".split())

# Open elements that each start tag implicitly closes. Any block also closes an open paragraph or heading.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"tr", "td", "th"}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related share sidebar social sponsor sponsored subscribe".split()
)
# Classes with these prefixes describe the element's context rather than its role, as in "has-sidebar".
_LAYOUT_PREFIXES = ("has-", "with-", "no-", "category-", "tag-")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url``, the main ``text`` of its ``html``, and the text length ``n_chars``.

    Null, empty and contentless pages produce empty text. Rows are processed independently with no shuffle, so
    ids and URLs may be null or duplicated. Empty input returns no rows, and other columns are ignored.
    """
    extract_udf = make_text_udf(pages.sparkSession, _extract_text_batch, "string")
    extracted = pages.select("page_id", "url", extract_udf("html").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the content blocks in document order, one per line, with entities decoded and whitespace collapsed.

    Ties in density sum are broken by document order.
    """
    parser = _PageParser()
    # Python rejects integers with thousands of digits. Truncating to eight still exceeds the maximum code point.
    parser.feed(
        _OVERLONG_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], html)
    )
    parser.close()
    _compute_text_density(parser.nodes)
    for node in _content(parser.nodes[0]):
        node.chosen = True
    for node in parser.nodes[1:]:
        is_link_list = node.links > 1 and node.link_chars > 0.8 * node.chars
        node.chosen = (
            (node.chosen or node.parent.chosen)
            and not node.furniture
            and not is_link_list
        )
    return "\n".join(node.text for node in parser.nodes if node.chosen and node.text)


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    sources = pages.cast(pa.binary()).fill_null(b"").to_pylist()
    return pa.array(
        [main_text(source.decode("utf-8-sig", errors="replace")) for source in sources],
        pa.string(),
    )


@dataclass(slots=True, eq=False)
class _Node:
    """A block element, or a run of ``text`` with its inline elements. The counts cover the whole subtree."""

    tag: str
    parent: "_Node | None"
    furniture: bool = False
    text: str = ""
    children: list["_Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    densest: "_Node | None" = None
    chosen: bool = False


class _PageParser(HTMLParser):
    """Parses a page into ``nodes`` in document order, body first, tolerating unclosed and unmatched tags."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [_Node("body", None)]
        self._open = self.nodes[:]
        self._open_tags: Counter[str] = Counter()
        self._run = _Node("", None)
        self._parts: list[str] = []
        self._in_link = False
        self._skipped_tag = ""
        self._open_in_skipped: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._skipped_tag and (
            self._skipped_tag in _NON_CONTENT_TAGS
            or tag in _INLINE_TAGS
            or tag in _VOID_TAGS
        ):
            self._open_in_skipped[tag] += 1
        elif tag in _NON_CONTENT_TAGS or (
            tag in _INLINE_TAGS
            and tag not in _VOID_TAGS
            and self._is_furniture(tag, attrs)
        ):
            self._skipped_tag, self._open_in_skipped = tag, Counter([tag])
        elif tag in _INLINE_TAGS:
            is_link = tag == "a" and not _is_named_anchor(attrs)
            self._run.tags += 1
            self._run.links += is_link
            self._in_link |= is_link
        elif tag not in ("html", "head", "body"):
            self._end_run()
            if tag not in _VOID_TAGS:
                self._open_block(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._skipped_tag and self._open_in_skipped[tag]:
            self._open_in_skipped[tag] -= 1
            if not self._open_in_skipped[self._skipped_tag]:
                self._skipped_tag = ""
        elif self._skipped_tag in _OPAQUE_TAGS:
            return
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._end_run()
            while self._close_block() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._skipped_tag:
            self._parts.append(data)
            self._run.link_chars += len(" ".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections, which raise an error in older versions of the parser."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_run()

    def _open_block(self, tag: str, attrs: list) -> None:
        while (
            (open_tag := self._open[-1].tag) == "p"
            or open_tag in _HEADING_TAGS
            or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self._close_block()
        node = _Node(tag, None, self._is_furniture(tag, attrs))
        self._attach(node)
        self._open.append(node)
        self._open_tags[tag] += 1
        if node.furniture and (
            tag == "main" or (tag == "h1" and self._open_tags["article"])
        ):
            # Ancestors of these tags wrap the page (e.g. a page-wide form), even if marked as boilerplate.
            for wrapper in takewhile(
                lambda ancestor: ancestor.furniture, reversed(self._open)
            ):
                wrapper.furniture = False

    def _close_block(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _end_run(self) -> None:
        self._skipped_tag = ""
        if self._parts or self._run.tags:
            self._run.text = " ".join("".join(self._parts).split())
            self._run.chars = len(self._run.text)
            self._attach(self._run)
            self._run, self._parts = _Node("", None), []

    def _attach(self, node: _Node) -> None:
        node.parent = self._open[-1]
        node.furniture |= node.parent.furniture
        node.parent.children.append(node)
        self.nodes.append(node)

    def _is_furniture(self, tag: str, attrs: list) -> bool:
        markers = {tag} & _BOILERPLATE_TAGS
        for name, value in attrs:
            if (
                name in ("class", "id", "role")
                and value
                and not self._describes_wording(tag, name, value)
            ):
                role_labels = (
                    label
                    for label in value.lower().split()
                    if not label.startswith(_LAYOUT_PREFIXES)
                )
                markers |= _BOILERPLATE_KEYWORDS.intersection(
                    re.findall("[a-z]+", " ".join(role_labels))
                )
            elif name == "hidden" or (
                name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                return True
        # A header inside an article contains its title, so it is not boilerplate.
        return bool(markers - {"header"} if self._open_tags["article"] else markers)

    def _describes_wording(self, tag: str, name: str, value: str) -> bool:
        """Return whether an attribute is syntax highlighting or a heading slug, and so does not indicate a role."""
        in_heading = tag in _HEADING_TAGS or (
            tag in _INLINE_TAGS and self._open[-1].tag in _HEADING_TAGS
        )
        return self._open_tags["pre"] > 0 or (
            in_heading and name == "id" and value.lower() not in _BOILERPLATE_KEYWORDS
        )


def _is_named_anchor(attrs: list) -> bool:
    """Return whether an ``a`` element is an in-page anchor rather than a link."""
    attributes = dict(attrs)
    return "href" not in attributes and ("name" in attributes or "id" in attributes)


def _compute_text_density(nodes: list[_Node]) -> None:
    """Compute each node's counts, density, density sum and ``densest`` descendant, bottom-up and in place."""
    body = nodes[0]
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.links += node.links
    page_link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            num_tags = max(node.tags, 1)
            link_penalty = (
                node.chars * node.link_chars / max(node.chars - node.link_chars, 1)
            )
            log_base = math.log(link_penalty + page_link_ratio * node.chars + math.e)
            inverse_link_ratio = (
                node.chars / max(node.link_chars, 1) * num_tags / max(node.links, 1)
            )
            node.density = (
                node.chars / num_tags * math.log(inverse_link_ratio, log_base)
            )
        eligible = [child for child in node.children if not child.furniture]
        node.density_sum = sum(child.density for child in eligible)
        node.densest = max(
            [node, *(child.densest for child in eligible)],
            key=lambda candidate: candidate.density_sum,
        )


def _content(body: _Node) -> Iterator[_Node]:
    """Yield the roots of the subtrees that contain the main content."""
    path = [body.densest]
    while path[-1].parent:
        path.append(path[-1].parent)
    # The densest node is either inside the article or, for a short article, wraps it and its siblings.
    child_articles = [
        child
        for child in body.densest.children
        if child.tag == "article" and not child.furniture
    ]
    articles = [node for node in path if node.tag == "article"] or child_articles
    if 4 * sum(article.chars for article in articles) >= max(body.densest.chars, 1):
        yield from articles
        return
    threshold = min(node.density for node in path)
    stack = [body]
    while stack:
        node = stack.pop()
        yield node.densest
        stack += [
            child
            for child in node.children
            if child.density >= threshold and not child.furniture
        ]
    # Include titles that precede the content's container, as they are too short to reach the threshold.
    for node, parent in zip(path, path[1:]):
        yield from (
            child
            for child in parent.children[: parent.children.index(node)]
            if child.tag == "h1"
        )
