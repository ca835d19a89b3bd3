"""Main text of web pages by composite text density.

A page is read into a tree without the parts that never hold an article's
text (menus, footers, scripts and the like). Every node gets a density: its
characters per tag, lowered by the share of characters that are links. The
container of the article is the node whose children's densities sum up
highest. The lowest density on the path from there to the body is the
threshold that blocks of links must reach to count as text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import read_raw

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that interrupt a line of text.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
# Elements whose whole content is left out.
SKIPPED = frozenset(
    """audio button canvas datalist embed head iframe input map noscript object script select style svg template textarea
    title video""".split()
)
# Elements left out unless they hold the article, as a form around the whole page does.
ASIDE = frozenset("aside dialog footer form menu nav search".split())
# Words in a class, id or role that mark a part as something else than the article.
MARKS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice popup promo
    related replies search share sharing sidebar signup skyscraper social sponsor sponsored subscribe toolbar widget""".split()
)
# Shorter texts beside the article, in characters, are slogans and labels.
SENTENCE = 60
PROSE = frozenset("blockquote p pre".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Marks that are headers of the page, unless they stand in the article.
HEADERS = frozenset("banner header masthead".split())
# Elements closed by the start of a sibling, and where the search for an open one ends.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("article aside blockquote body div dl form main ol section table td th ul".split())
# Elements whose end tag closes all that is still open inside.
CLOSING = SCOPES | frozenset("aside footer form header nav".split())
# Names such as has-sidebar or no-comments tell of other parts of the page.
CAPITAL = re.compile("(?<=[a-z])(?=[A-Z])")
NAME = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S*|([a-z]+)")


class Node:
    __slots__ = ("tag", "parent", "parts", "skipped", "marked", "article", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False, marked: bool = False, article: bool = False):
        self.tag, self.parent, self.skipped, self.marked, self.article = tag, parent, skipped, marked, article
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


class Tree(HTMLParser):
    """The page as nodes, in page order. Unclosed and wrongly nested tags are repaired."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None)
        self.nodes = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._close_first({"p"}, SCOPES)
        if tag in CLOSED_BY:
            self._close_first(CLOSED_BY[tag], SCOPES - CLOSED_BY[tag])
        names = " ".join(CAPITAL.sub("-", value).lower() for name, value in attrs if name in ("class", "id", "role") and value)
        # A paragraph named related-work is about that, one named related is not part of the article.
        words = set(names.split() if tag in PROSE or tag in HEADINGS else NAME.findall(names))
        article = tag in ("article", "main")
        marked = not article and (tag in ASIDE or self._marked(tag, words))
        node = Node(tag, self.open, self.open.skipped or tag in SKIPPED, marked, article and not words & MARKS)
        self.open.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close_first({tag}, SCOPES if tag not in CLOSING else frozenset())

    def handle_data(self, data):
        self.open.parts.append(data)

    def _close_first(self, tags, until):
        node = self.open
        while node.parent is not None:
            if node.tag in tags:
                self.open = node.parent
                return
            if node.tag in until:
                return
            node = node.parent

    def _marked(self, tag, words):
        if (tag == "header" or words & HEADERS) and not self._in_article():
            return True
        return bool(words & MARKS)

    def _in_article(self):
        node = self.open
        while node is not None and node.tag not in ("article", "main"):
            node = node.parent
        return node is not None


def _skip_marked(nodes: list[Node]) -> None:
    """Skip the marked parts, but none that holds the article.

    That is a part with a longer article than any outside the marked parts, or,
    on a page without one outside, a part with over half of the text that is no link.
    """
    text, clean, longest = ({id(node): 0 for node in nodes} for _ in range(3))
    for node in reversed(nodes):
        if node.skipped or node.tag == "a":
            continue
        key, up = id(node), id(node.parent)
        own = sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        text[key], clean[key] = text[key] + own, clean[key] + own
        if node.article:
            longest[key] = max(longest[key], clean[key])
        if node.parent is not None:
            text[up] += text[key]
            clean[up] += 0 if node.marked else clean[key]
            longest[up] = max(longest[up], longest[key])
    inside: set[int] = set()
    outside = 0
    for node in nodes:
        if node.marked or id(node.parent) in inside:
            inside.add(id(node))
        elif node.article:
            outside = max(outside, clean[id(node)])
    for node in nodes:
        key = id(node)
        holds = longest[key] > outside or (outside == 0 and 2 * text[key] > text[id(nodes[0])])
        node.skipped |= (node.marked and not holds) or (node.parent is not None and node.parent.skipped)


def _weigh(nodes: list[Node]) -> None:
    """Fill in characters, tags and density of every node; children come after their parents in the list."""
    for node in reversed(nodes):
        if node.skipped:
            continue
        node.chars += sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        node.tags += 1
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    body = nodes[0]
    linked = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.chars:
            links, plain = max(node.link_chars, 1), max(node.chars - node.link_chars, 1)
            base = log(node.chars * links / plain + linked * node.chars + e)
            ratio = node.chars / links * node.tags / max(node.link_tags, 1)
            node.density = node.chars / node.tags * log(max(ratio, 1.0) + 1) / log(base + e - 1)


def _text_root(nodes: list[Node]) -> Node:
    """The part of the page to read; what is no text of the article in it gets skipped.

    An article element around the densest subtree is read whole. Otherwise,
    beside the path from that subtree to the body only headings, paragraphs and
    parts with a sentence stay, however short their lines are next to the
    densest ones. Within what stays, blocks of links go that are less dense than
    the threshold, the lowest density on the path.
    """
    best = max(nodes, key=lambda n: 0.0 if n.skipped else sum(part.density for part in n.parts if isinstance(part, Node)))
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    for node in path:
        if node.tag == "article":
            return node
    threshold = min(node.density for node in path)
    line, told = {id(node): 0 for node in nodes}, set()
    for node in reversed(nodes):
        if node.skipped:
            continue
        key, up = id(node), id(node.parent)
        line[key] += sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        if line[key] >= SENTENCE and 2 * node.link_chars <= node.chars:
            told.add(key)
        if node.parent is not None:
            line[up] += 0 if node.tag in BLOCKS or node.tag == "a" else line[key]
            if key in told:
                told.add(up)
    on_path, above = set(map(id, path)), set(map(id, path[1:]))
    for node in nodes:
        if id(node) in on_path or node.tag in HEADINGS:
            continue
        links = 2 * node.link_chars > node.chars
        if id(node.parent) in above and (node.tag in BLOCKS or links and not _has_own_text(node.parent)):
            node.skipped |= id(node) not in told and (links or node.tag not in PROSE)
        elif node.tag in BLOCKS and links:
            node.skipped |= node.density < threshold
    return path[-1]


def _has_own_text(node: Node) -> bool:
    """Whether links in the node stand within its text rather than beside each other."""
    return sum(len(part.strip()) for part in node.parts if isinstance(part, str)) > node.link_chars


def _blocks(node: Node, blocks: list[list[str]]) -> None:
    """Collect the text below a node, a new list for every block; without recursion, as pages nest deeply."""
    stack: list[Node | str | None] = [node]
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif not part.skipped:
            if part.tag == "br":
                blocks[-1].append(" ")
            block = part.tag in BLOCKS
            stack += [None] * block + part.parts[::-1] + [None] * block


def main_text(html: str | None) -> str:
    """The article's text, one line per block; empty for NULL and for a page without text.

    Character references are decoded, and white space within a block becomes
    one space. Every page is read by itself, so repeated ones give the same text.
    """
    nodes = Tree(html or "").nodes
    _skip_marked(nodes)
    _weigh(nodes)
    blocks: list[list[str]] = [[]]
    _blocks(_text_root(nodes), blocks)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract(html: Column) -> Column:
    """:func:`main_text` of a column."""
    return F.pandas_udf(lambda pages: pd.Series([main_text(page) for page in pages], dtype=object), "string")(html)


def extract_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_raw(spark, source_dir, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
