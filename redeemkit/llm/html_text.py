"""The main text of web pages, by composite text density.

A page is read into a tree of blocks.  Parts that are never article text are
left out: scripts, styles, forms, and blocks marked as navigation, header,
footer, sidebar, notice, advert or reader comments.  A class, id or role alone
never takes out a block that holds the page's article element or most of its
text outside links, since wrappers are often named after something else in
them ("with-sidebar").  For every other node the density is its characters per tag, lowered where much of the text is in links.
The node whose children's densities have the largest sum is the centre of the
article.  The least density on the path from there up to the body is the
threshold: from each ancestor's other children, those with at least that
density and a share of text outside links belong to the article too.

Character references are decoded, white space inside a block is one space,
and blocks are joined by line feeds in page order.  A missing or empty page
has an empty text; unclosed and stray tags are tolerated.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Generator, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm.texts import read_texts, text_or_empty

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
#: A tag's attributes up to its end; an end inside quotation marks doesn't count.
ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
ruby s samp small span strike strong sub sup time tt u var wbr""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSED_BY_BLOCK = HEADINGS | {"p"}
#: Elements, and words in the class, id or role of an element, that hold no article text.
NOT_ARTICLE = frozenset("""head nav header footer aside form script style textarea title noscript template iframe
button select option svg canvas object dialog menu xmp""".split())
NOT_ARTICLE_MARKS = frozenset("""ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner
nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside complementary contentinfo cookie
cookies consent notice notices alert popup modal overlay newsletter subscribe signup login search share sharing social
related recommended recommendations widget comment comments disqus respond replies pagination pager toolbar""".split())
#: Parts of a name that tell what is or isn't around an element, not what it is.
ABOUT_OTHERS = re.compile(r"(?<![a-z])(?:with|without|has|no)[-_]+[a-z]+|[a-z]+[-_]+free(?![a-z])")
#: At most this share of a neighbouring block may be link text.
LINKED_SHARE = 0.5


class Node:
    __slots__ = ("tag", "parent", "children", "dropped", "marks", "chars", "linked", "tags", "link_tags", "density", "sum",
                 "in_article", "titled")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False, marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.dropped, self.marks = tag, parent, dropped, marks
        self.in_article = parent is not None and (parent.in_article or parent.tag in ("article", "main"))
        self.children: list[Node | str] = []  # texts and nodes in page order


def is_dropped(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether nothing in the element can be article text; a header within an article may have its title."""
    if tag in NOT_ARTICLE:
        return not (tag == "header" and in_article)
    return bool(attributes) and tag not in ("body", "html") and HIDDEN.search(attributes) is not None


def marks_of(tag: str, attributes: str) -> frozenset[str]:
    """Words in the element's class, id or role for something other than an article.

    Only elements that hold others count: a heading's id is often made from its text.
    """
    if tag in ("body", "html") or tag in CLOSED_BY_BLOCK or tag in INLINE:
        return frozenset()
    words = " ".join(["".join(found) for found in MARKS.findall(attributes)]).lower() if attributes else ""
    marks = NOT_ARTICLE_MARKS.intersection(re.split(r"[^a-z]+", ABOUT_OTHERS.sub(" ", words)))
    return marks | {"header"} if tag == "header" else marks


def tokens(page: str) -> Generator[tuple[str, str, str, int, int], int | None, None]:
    """(slash, lower-case name, attributes, start, end) of each tag; names of comments and the like are empty.

    Takes time in proportion to the page.  After a quotation mark that is never
    closed, marks no longer count; after a tag that is never closed, all is text.
    A place that is sent in is where the next tag is looked for.
    """
    at, quotes = page.find("<"), True
    while at >= 0:
        found = TAG.match(page, at)
        if found:
            rest = ATTRIBUTES.match(page, found.end()) if quotes else None
            quotes = quotes and rest is not None
            end = rest.end() if rest else page.find(">", found.end()) + 1
        elif page.startswith("<!--", at):
            end = page.find("-->", at + 4) + 3
            end = len(page) if end < 3 else end
        elif page[at + 1:at + 2] in ("!", "?"):
            end = page.find(">", at) + 1
        else:
            at = page.find("<", at + 1)
            continue
        if not end:
            return
        jump = yield (found[1], found[2].lower(), page[found.end():end - 1], at, end) if found else ("", "", "", at, end)
        at = page.find("<", jump or end)


def parse(page: str) -> Node:
    """The tree of the page's elements that can hold article text, marked ones included."""
    root = node = Node("html", None)
    opened: Counter[str] = Counter()  # how many elements around the current place have each name
    at, end, found = 0, len(page), tokens(page)
    jump = None

    def leave(inner: Node, outer: Node) -> Node:
        while inner is not outer:
            opened[inner.tag] -= 1
            inner = inner.parent
        return outer

    while (token := next(found, None) if jump is None else found.send(jump)) is not None:
        closing, tag, attributes, start, after = token
        jump = None
        if start > at and not node.dropped:
            node.children.append(page[at:start])
        at = after
        if not tag:
            continue
        if closing:
            match = node if opened[tag] else None
            while match is not None and match.tag != tag:
                # An inline element's end can't close the block around it.
                match = None if tag in INLINE and match.tag not in INLINE else match.parent
            if match is not None and match.parent is not None:
                node = leave(node, match.parent)
            continue
        if tag in RAW:
            close = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
            jump = at = close.end() if close else end
            continue
        if tag in VOID:
            if not node.dropped:
                node.children.append(" " if tag in ("br", "wbr") else "" if tag != "hr" else "\0")
            continue
        if tag not in INLINE:  # a block ends an open paragraph, a list item or cell the one before
            ended = {tag} if tag in ("li", "td", "th", "tr", "dt", "dd", "option") else CLOSED_BY_BLOCK
            above = node
            while above is not None and (above.tag in INLINE or above.tag in CLOSED_BY_BLOCK):
                if above.tag in ended and above.parent is not None:
                    node = leave(node, above.parent)
                    break
                above = above.parent
            if tag in ended and node.tag == tag and tag not in CLOSED_BY_BLOCK and node.parent:
                node = leave(node, node.parent)
        child = Node(tag, node)
        child.dropped = node.dropped or is_dropped(tag, attributes, child.in_article)
        child.marks = marks_of(tag, attributes)
        if not child.dropped:
            node.children.append(child)
        if attributes.endswith("/") and tag not in INLINE:
            continue
        opened[tag] += 1
        node = child
    if at < end and not node.dropped:
        node.children.append(page[at:])
    return root


def in_order(root: Node) -> list[Node]:
    """All nodes, parents before their children, without recursion."""
    nodes = [root]
    for node in nodes:
        nodes += [child for child in node.children if isinstance(child, Node)]
    return nodes


def count_text(root: Node) -> list[Node]:
    """Set each node's numbers of characters and tags, in all and in links."""
    nodes = in_order(root)
    for node in reversed(nodes):
        below = [child for child in node.children if isinstance(child, Node)]
        own = sum([len(child.split()) and len(child.strip()) for child in node.children if isinstance(child, str)])
        node.chars = own + sum([child.chars for child in below])
        node.linked = node.chars if node.tag == "a" else sum([child.linked for child in below])
        node.tags = sum([child.tags + 1 for child in below])
        node.link_tags = sum([child.link_tags + (child.tag == "a") for child in below])
        node.titled = node.tag in HEADINGS or any([child.titled for child in below])
    return nodes


def drop_marked(root: Node) -> None:
    """Take out marked elements, except those that hold the article or most of the text outside links."""
    nodes = count_text(root)
    if not any([node.marks for node in nodes]):
        return
    articles = [node for node in nodes if node.tag in ("article", "main")]
    # Reader comments can be article elements too; their marks count if the page has others.
    articles = [node for node in articles if node.tag == "main" or not node.marks] or articles
    holders: set[int] = set()
    for node in articles:
        while node is not None and id(node) not in holders:
            holders.add(id(node))
            node = node.parent
    most = (root.chars - root.linked) / 2
    for node in nodes:
        node.children = [child for child in node.children if isinstance(child, str) or not child.marks
                         or id(child) in holders or child.chars - child.linked > most
                         or child.in_article and child.titled and child.marks == {"header"}]


def measure(root: Node) -> list[Node]:
    """Set each node's counts, density and sum of its children's densities."""
    nodes = count_text(root)
    body = nodes[0]
    overall = body.linked / max(body.chars, 1)
    for node in reversed(nodes):
        free = max(node.chars - node.linked, 1)
        base = math.log(node.chars / free * node.linked + overall * node.chars + math.e)
        weight = node.chars * max(node.tags, 1) / (max(node.linked, 1) * max(node.link_tags, 1))
        node.density = (node.chars / max(node.tags, 1) * math.log(max(weight, 1) + 1e-9, base) if node.linked
                        else node.chars / max(node.tags, 1))
        node.sum = sum([child.density for child in node.children if isinstance(child, Node)]) or node.density
    return nodes


def article_nodes(root: Node) -> set[int]:
    """Ids of the nodes whose whole text belongs to the article."""
    nodes = measure(root)
    centre = max(nodes, key=lambda node: node.sum)
    while centre.tag in INLINE or centre.tag in CLOSED_BY_BLOCK:  # a paragraph isn't alone in its article
        centre = centre.parent or root
        if centre is root:
            break
    chosen, threshold, node = {id(centre)}, centre.density, centre
    while node.parent is not None:
        if node.tag in ("article", "main"):
            chosen.add(id(node))
            break
        path, node = node, node.parent
        threshold = min(threshold, node.density)
        chosen.update(id(child) for child in node.children if isinstance(child, Node) and child is not path
                      and child.density >= threshold and child.linked <= LINKED_SHARE * child.chars)
    return chosen


def main_text(page: str) -> str:
    """The article's blocks, one on each line."""
    root = parse(page)
    drop_marked(root)
    chosen = article_nodes(root)
    parts: list[str] = []
    stack: list[tuple[Node | str, bool]] = [(root, False)]
    while stack:
        item, inside = stack.pop()
        if isinstance(item, str):
            if inside:
                parts.append(item)
            continue
        inside = inside or id(item) in chosen
        edge = [] if item.tag in INLINE else [("\0", True)]
        stack += edge + [(child, inside) for child in reversed(item.children)] + edge
    blocks = [" ".join(html.unescape(block).split()) for block in "".join(parts).split("\0")]
    return "\n".join([block for block in blocks if block])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of each page."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.replace("\0", " ")) for page in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                  ["page_id", "url", "text"])
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        text_or_empty("html").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string")


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    return extract_main_text(read_texts(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
