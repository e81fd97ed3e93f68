"""Main text of web pages by tree scoring.

A page is read into a tree. Every paragraph passes points to its ancestors, for its length and its
commas; links inside count against it. The container with the most points per linked text is the
article, and siblings that score or read like it are kept with it. Where the page marks its article, all of
that element is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.shipping import ship_with_tasks
from forkcast.sources.tables import table_path

ship_with_tasks(__name__)

# Elements that never hold the article's text.
DROPPED = {
    "script", "style", "noscript", "template", "head", "title", "nav", "header", "footer", "aside", "button",
    "select", "textarea", "input", "iframe", "object", "svg", "canvas", "dialog", "menu", "audio", "video",
}
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
# Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# An open element of the second kind ends where one of the first begins.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "html"}

# Names of page parts around an article, matched as whole words of class, id and role.
FURNITURE = re.compile(
    r"(?<![a-z])(ads?|advert\w*|sponsor\w*|banner|promo\w*|cookies?|consent|gdpr|notice|popup|modal|newsletter|"
    r"subscri\w*|sidebar|side-?bar|widget|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|comments?|"
    r"commentlist|disqus|replies|respond|related|recommend\w*|share|sharing|social|toolbar|login|search|complementary|"
    r"contentinfo)(?![a-z])"
)
# Comment threads, as a whole class, id or role.
THREAD = re.compile(r"(?<!\S)(comments?|replies|respond|disqus)([-_]?(list|area|section|thread|wrapper|container))?(?!\S)")
# Names of these say nothing about the page around the article.
NEVER_FURNITURE = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
# Beside the best container, these belong to its text unless they are mostly links.
TEXT_PARTS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "dl", "table", "figure"}
# Points of a heading and a short paragraph.
LEAST_ARTICLE = 3.0


class _Node:
    __slots__ = ("tag", "parent", "children", "dropped", "furniture", "points", "chars", "linked")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool, furniture: str | None = None) -> None:
        self.tag, self.parent, self.dropped, self.furniture = tag, parent, dropped, furniture
        self.children: list[_Node | str] = []
        self.points, self.chars, self.linked = 0.0, 0, 0


class _Tree(HTMLParser):
    """Builds the tree; unclosed and misplaced tags are repaired the way browsers do in common cases."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = _Node("#root", None, False)
        self.opened: Counter[str] = Counter()

    def _close(self, tags: set[str], stop: set[str]) -> None:
        if not any(self.opened[tag] for tag in tags):
            return  # or each stray end tag would climb all the way up
        node = self.open
        while node.parent is not None and node.tag not in stop:
            if node.tag in tags:
                while self.open is not node.parent:
                    self.opened[self.open.tag] -= 1
                    self.open = self.open.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"p"}, SCOPES | {"td", "th", "li"})
        if tag in ENDS_BEFORE:
            self._close(ENDS_BEFORE[tag], SCOPES)
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        # A form is furniture, unless some site software wrapped it around the whole page.
        furniture = tag == "form" or (tag not in NEVER_FURNITURE and named and FURNITURE.search(named))
        node = _Node(tag, self.open, tag in DROPPED or hidden, named if furniture else None)
        self.open.children.append(node)
        if tag not in VOID:
            self.open = node
            self.opened[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"body", "html"} - {tag} if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)


def _drop_furniture(root: _Node) -> _Node | None:
    """Drop the parts named as furniture, unless they hold or belong to the article; returns its element.

    A name can also tell what stands beside or in an element, such as "has-sidebar" on the wrapper of a
    page. What holds the main article element is no furniture, or on a page without one, what holds most of
    the paragraph points; nor are sections of the article that are not mostly links. Comments can outgrow
    an article, so they are only kept where there is hardly any text besides them.
    """
    order: list[tuple[_Node, bool]] = []
    stack = [(root, False)]
    while stack:
        node, within = stack.pop()
        within = within or node.furniture is not None
        order.append((node, within))
        stack.extend((c, within) for c in node.children if isinstance(c, _Node) and not c.dropped)
    points: dict[_Node, float] = {}
    chars: dict[_Node, int] = {}
    linked: dict[_Node, int] = {}
    outside = 0.0
    for node, within in reversed(order):  # children before parents
        below = [c for c in node.children if isinstance(c, _Node) and not c.dropped]
        texts = [c for c in node.children if isinstance(c, str)]
        length = sum(len(t.strip()) for t in texts)
        own = 1 + _commas(texts) + length / 100 if length and node.tag != "a" else 0.0
        outside += 0.0 if within else own
        points[node] = 0.0 if node.tag == "a" else own + sum(points[c] for c in below)
        chars[node] = length + sum(chars[c] for c in below)
        linked[node] = chars[node] if node.tag == "a" else sum(linked[c] for c in below)

    # Comments and teasers can be article elements too; the main one stands outside furniture, or is the longest.
    articles = [x for x in order if x[0].tag == "article"] or [x for x in order if x[0].tag == "main"]
    main = max(articles, key=lambda x: (not x[1], points[x[0]]), default=(None, False))[0]
    holders, node = set(), main
    while node is not None:
        holders.add(node)
        node = node.parent
    in_article = {main} if main else set()
    for node, _ in order:  # parents before children
        if node.parent in in_article:
            in_article.add(node)
        if node.furniture is None or node in holders:
            continue
        thread = THREAD.search(node.furniture) is not None
        section = node.tag == "section" and node in in_article and not thread and 2 * linked[node] <= chars[node]
        most = main is None and 2 * points[node] > points[root] and not (thread and outside >= LEAST_ARTICLE)
        node.dropped = not section and not most
    return main


def _commas(texts: list[str]) -> int:
    return sum(t.count(",") + t.count("，") + t.count("、") for t in texts)


def _blocks(node: _Node) -> list[str]:
    """Texts of the blocks below a node, in page order, white space collapsed."""
    found: list[str] = []
    parts: list[str] = []

    def end_block() -> None:
        if text := " ".join("".join(parts).split()):
            found.append(text)
        parts.clear()

    stack: list[_Node | str | None] = [node]
    while stack:
        item = stack.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            parts.append(item)
        elif item.tag == "br":
            parts.append(" ")
        elif not item.dropped:
            if item.tag in BLOCKS:
                end_block()
                stack.append(None)
            stack.extend(reversed(item.children))
    end_block()
    return found


def _score(root: _Node) -> list[_Node]:
    """Give every container its points; returns the nodes that got any."""
    # Each node with the block it is in, and whether it is linked there.
    order, stack = [], [(root, root, False)]
    while stack:
        node, block, linked = stack.pop()
        if node.tag in BLOCKS:
            block, linked = node, False
        linked = linked or node.tag == "a"
        order.append((node, block, linked))
        stack.extend((c, block, linked) for c in node.children if isinstance(c, _Node) and not c.dropped)
    for node, block, linked in reversed(order):  # children before parents
        texts = [c for c in node.children if isinstance(c, str)]
        own = sum(len(t.strip()) for t in texts)
        node.chars += own
        node.linked = node.chars if node.tag == "a" else node.linked
        if own and not linked and block.parent is not None:
            points = 1 + _commas(texts) + own / 100
            holder, share = block.parent if block.tag not in ("article", "main", "section", "div", "body", "td") else block, 1.0
            while holder is not None and share > 0.1:
                holder.points += points * share
                holder, share = holder.parent, share / 2
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
    return [n for n, _, _ in order if n.points > 0 and n.parent is not None]


def _link_density(node: _Node) -> float:
    return node.linked / node.chars if node.chars else 0.0


def main_text(page: str | None) -> str:
    """The article of one HTML page: its blocks in page order, two line breaks between them."""
    if not page:
        return ""
    tree = _Tree()
    tree.feed(page)
    tree.close()
    article = _drop_furniture(tree.root)
    scored = _score(tree.root)
    if not scored:
        return "\n\n".join(_blocks(tree.root))
    value = {id(n): n.points * (1 - _link_density(n)) for n in scored}
    best = max(scored, key=lambda n: value[id(n)])
    within = best
    while within is not None and within is not article:
        within = within.parent
    kept = [within or best]
    if within is None and best.parent is not None and best.tag not in ("article", "main", "body"):
        limit = max(10.0, value[id(best)] * 0.2)
        kept = [
            n
            for n in best.parent.children
            if isinstance(n, _Node)
            and not n.dropped
            and (
                n is best
                or value.get(id(n), 0.0) >= limit
                or (n.tag in TEXT_PARTS and _link_density(n) < 0.25)
            )
        ]
    return "\n\n".join(text for n in kept for text in _blocks(n))


def extract_text(pages: DataFrame, *, html_column: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every page as column ``into``; all other columns but the HTML are kept.

    A null or empty page, and a page of nothing but furniture, gives an empty text. Character
    references are decoded, white space inside a block becomes one space, and nothing else of the
    article is changed or cut. Cut-off pages are read as far as they go.
    """

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype="object")

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_column, into)]
    return pages.select(*kept, texts(F.col(html_column).cast("string")).alias(into))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page, with its length in characters."""
    texts = extract_text(spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
