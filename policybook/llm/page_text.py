"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, adjusted so
that text inside links counts against it. The density sum of an element adds
up its children's densities, and is largest for the element that directly
holds the article's paragraphs. On the way from there to the body, or to the
page's <main> or <article>, the elements beside the path are judged: those as
dense as a threshold belong to the text, and so do headlines, leads and further
paragraphs. Columns of links don't. The threshold is the lowest density met so far on
the path from that element to the body.

Menus, page headers and footers, sidebars, notices, adverts, forms, scripts,
styles and reader comments are left out before densities are computed. An
element that holds the page's <main> or longest <article> stays, whatever its
name, and on a page without them one that holds most of the text: layouts name
wrappers after the parts beside the article. An element with adverts or comments
anywhere in its name goes too, unless it holds most of the text around it.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from policybook.llm.batches import rows

#: Elements that are never part of an article, with everything in them.
LEFT_OUT = frozenset("head script style noscript template title nav footer aside form button select textarea "
                     "iframe object embed svg math canvas audio video dialog menu".split())
#: Those of them that may be wrapped around an article all the same; a head without an end tag holds the whole page.
WRAPPERS = frozenset(["head", "form"])
#: Parts of a page that are never wrapped around its article, however long they are.
_APART = r"ads?|adsby[^\W_]*|advert[^\W_]*|sponsor[^\W_]*|cookies?|consent|comments?|respond|disqus"
_OTHER = (_APART + r"|promo[^\W_]*|banner|sidebar|side|menu|nav[^\W_]*|breadcrumbs?|header|masthead|footer|notice|notification|alert|popup|modal|"
          r"subscribe|signup|login|search|share|sharing|social|newsletter|related|recommended|widget|complementary|contentinfo|pagination|pager")
#: Words that such a name may have besides; any other word makes it the name of something else, like ``has-sidebar``.
_BESIDES = (r"site|main|primary|secondary|global|top|bottom|left|right|upper|lower|inner|outer|area|box|bar|block|section|container|wrap|"
            r"wrapper|list|links?|items?|buttons?|icons?|posts|form|body|text|title|slot|unit|\d+")
#: Whole names (a class, id or role) that mark an element as something other than the article.
MARKED_OUT = re.compile(rf"(?:(?:{_BESIDES})[_-]+)*(?:{_OTHER})(?:[_-]+(?:{_OTHER}|{_BESIDES}))*", re.I)
MARKED_APART = re.compile(rf"(?:(?:{_BESIDES}|readers?|users?|visitors?|posts?|article|entry|story|wp|google)[_-]+)*(?:{_APART})(?:[_-]+(?:{_OTHER}|{_BESIDES}))*", re.I)
#: Names that speak of adverts or comments among other words, like ``comments-open``.
MENTIONS_APART = re.compile(rf"(?:.*[_-])?(?:{_APART})(?:[_-].*)?", re.I)
HEADINGS = frozenset("h1 h2 h3".split())
#: Characters outside links from which an element after the text is a part of it, not a closing line of the page.
PARAGRAPH = 80
#: Elements that hold text without a block of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not markup, up to their end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
#: Elements that a new start tag ends, and the elements this never reaches past.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
HELD_BY = frozenset("body article section main div table ul ol dl blockquote td th aside form".split())

#: A comment, declaration or tag. Where quotes don't close, a tag ends at the next ``>``.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>)|[^>]*+)>", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Node:
    __slots__ = ("tag", "parent", "children", "names", "out", "held", "plain", "chars", "tags", "link_chars", "link_tags", "density", "density_sum")

    def __init__(self, tag: str, parent: Node | None, names: list[str]):
        self.tag, self.parent, self.names, self.out, self.plain = tag, parent, names, False, 0
        self.held = parent is not None and (parent.held or parent.tag in ("article", "main"))
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0


def parse(page: str) -> tuple[Node, list[Node]]:
    """The page's element tree, forgiving of missing end tags, and its nodes in page order."""
    root = node = Node("body", None, [])
    nodes, at, last = [root], 0, page.rfind(">") + 1
    opened = Counter()  # open elements by tag, so that a stray tag need not look for them

    def leave(until: Node) -> Node:
        """Closes all open elements up to ``until`` and gives its parent."""
        up = node
        while up is not until:
            opened[up.tag] -= 1
            up = up.parent
        opened[until.tag] -= 1
        return until.parent

    while found := _TAG.search(page, at, last):
        if found.start() > at:
            node.children.append(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            if opened[tag] > 0:
                up = node
                while up.tag != tag:
                    up = up.parent
                node = leave(up)
            continue
        if tag in ("html", "body"):
            continue
        ended = ENDED_BY.get(tag) or (None if tag in INLINE else {"p"})
        if ended and any(opened[name] > 0 for name in ended):
            up, outermost, holders = node, None, HELD_BY - ended
            while up is not None and up.tag not in holders:
                if up.tag in ended:
                    outermost = up
                up = up.parent
            if outermost is not None:
                node = leave(outermost)
        child = Node(tag, node, [name for found in _NAMES.findall(attributes) for name in "".join(found).split()] if attributes else [])
        node.children.append(child)
        nodes.append(child)
        if tag in RAW:
            end = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            node = child
            opened[tag] += 1
    if at < len(page):
        node.children.append(page[at:])
    return root, nodes


def leave_out(nodes: list[Node]) -> None:
    """Marks the elements outside the article, each with everything in it."""
    apart = set()  # comments and teasers are often articles of their own
    for node in nodes:
        if node.parent in apart or node.tag in LEFT_OUT and node.tag not in WRAPPERS or any(map(MARKED_APART.fullmatch, node.names)):
            apart.add(node)
    for node in reversed(nodes):
        if node.tag != "a":
            node.plain = sum(len(c.strip()) if isinstance(c, str) else c.plain * (c not in apart or node in apart) for c in node.children)
    holders = [n for n in nodes if n.tag == "main" and n.plain]
    if articles := [n for n in nodes if n.tag == "article" and n.plain and n not in apart]:
        holders.append(max(articles, key=lambda n: n.plain))
    around = set()
    for node in holders:
        while node is not None and node not in around:
            around.add(node)
            node = node.parent
    for node in nodes[1:]:
        most = not holders and node not in apart and 2 * node.plain > nodes[0].plain
        mentions = 2 * node.plain <= node.parent.plain and any(map(MENTIONS_APART.fullmatch, node.names))
        node.out = node.parent.out or (mentions or _other(node)) and not (node in around or most)


def _other(node: Node) -> bool:
    """Whether an element is marked as a part of the page outside the article."""
    if node.tag in LEFT_OUT:
        return True
    if node.tag in ("article", "main"):
        return False
    if node.tag != "header" and not any(map(MARKED_OUT.fullmatch, node.names)):
        return False
    if node.tag == "header" or "header" in node.names:
        return not node.held  # an article's own header holds its headline
    return True


def measure(nodes: list[Node]) -> None:
    """Densities of all elements, children before parents."""
    for node in reversed(nodes):
        if node.out:
            continue
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
            elif not child.out:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags + (child.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    body = nodes[0]
    linked = body.link_chars / max(1, body.chars)
    for node in nodes:
        if not node.out and node.chars:
            plain = max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + linked * node.chars + math.e)
            ratio = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
            node.density = node.chars / max(1, node.tags) * math.log(ratio + 1) / math.log(base + 1)
    for node in nodes:
        node.density_sum = sum(c.density for c in node.children if not isinstance(c, str))


def article(nodes: list[Node]) -> Node:
    """The element that holds the page's main text; what doesn't belong to the text in it is marked as out."""
    best = max((n for n in nodes if not n.out), key=lambda n: n.density_sum)
    if not best.density_sum:
        return nodes[0]
    path, up = [best], best.parent
    while up is not None:
        path.append(up)
        up = up.parent
    named = [i for i, n in enumerate(path) if n.tag in ("article", "main")]
    top = named[-1] if named else 0
    threshold = best.density
    for i, (inner, outer) in enumerate(zip(path, path[1:]), 1):
        threshold = min(threshold, inner.density)
        before, within = True, bool(named) and i <= named[-1]
        for child in outer.children:
            if child is inner:
                before = False
            elif not isinstance(child, str) and not child.out and child.chars:
                linked = 2 * child.link_chars > child.chars
                if within:
                    child.out = linked and child.link_tags > 2 and child.density < threshold
                elif named or linked or not (child.density >= threshold or _belongs(child, before)):
                    child.out = True
                else:
                    top = i
    return path[top]


def _belongs(node: Node, before: bool) -> bool:
    """Whether an element before or after the text is its headline, lead or another paragraph."""
    if node.chars - node.link_chars >= PARAGRAPH:
        return True
    return before and (node.tag in HEADINGS or any(not isinstance(c, str) and c.tag in HEADINGS for c in node.children))


def text_of(top: Node) -> str:
    """Text of an element: one line per block, white space inside a block as one space."""
    blocks: list[list[str]] = [[]]
    stack: list[Node | str | None] = [top]
    while stack:
        item = stack.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif item.tag == "br":
            blocks[-1].append(" ")
        elif not item.out:
            block = item.tag not in INLINE
            if block:
                blocks.append([])
                stack.append(None)
            stack.extend(reversed(item.children))
    lines = (" ".join(entities.unescape("".join(parts)).split()) for parts in blocks if parts)
    return "\n".join(line for line in lines if line)


def main_text(page: str | None) -> str:
    """Main text of one page; empty for an empty or null page."""
    if not page:
        return ""
    _, nodes = parse(page)
    leave_out(nodes)
    measure(nodes)
    return text_of(article(nodes))


def extract_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Main text of every page: the ``keep`` columns, ``text`` and ``n_chars`` (code points).

    Reads whole pages. A page that is null, empty or without text gives an
    empty text; repeated rows stay.
    """
    schema = pages.select(*keep).withColumns({"text": F.lit("").cast("string"), "n_chars": F.lit(0).cast("long")}).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rows(batch):
                texts = [main_text(page) for page in part.column(part.num_columns - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=[*keep, "text", "n_chars"])

    return pages.select(*keep, F.col(html).alias("_html")).mapInArrow(extract, schema)
