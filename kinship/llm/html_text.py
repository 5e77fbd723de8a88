"""Main text of web pages by wrapper induction.

Pages of one host are made from one template. Each page's element tree, with
repeated siblings folded into one, is aligned with the tree of the host's first
page by simple tree matching. Text that fills an aligned place on nearly all
pages of the host belongs to the template; other text is content, in the same
place too. Elements that declare another purpose (menus, forms, adverts,
comments) never hold content, and an article element always does.

A purpose may be declared by a class, id or role. On the elements that hold the
page or its articles such names tell of the layout ("right-sidebar") or of a
state ("comments-open"), so they count for nothing there.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.llm.texts import slices
from kinship.session import stage, tidy

# A quote opens a value only behind an equals sign.
INSIDE_TAG = r"(?:[^<>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg\b{INSIDE_TAG}(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|iframe|object|svg|textarea|select|title|annotation|annotation-xml)(?![a-z-]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{INSIDE_TAG})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
EMPTY = frozenset("area base col embed hr img input link meta param source track".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
INLINE |= frozenset("math semantics mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder munderover mstyle mpadded".split())
SPACES = {"br", "td", "th", "wbr"}
# An opening tag of the first kind ends an open element of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "body": {"head"}}
CONTENT_TAGS = {"article", "main"}
UNNAMED_TAGS = CONTENT_TAGS | {"html", "body"}
OTHER_TAGS = frozenset("head nav footer aside form button dialog menu".split())
# Names count as a whole, with what is often put before and behind them. Inside an article,
# those that may as well name a part of it (a menu of dishes, a notice) do not count.
BEFORE = r"(?:(?:site|page|main|top|left|right|primary|secondary|post|entry|article)[-_]?)?"
BEHIND = r"(?:[-_]?(?:box|bar|area|section|list|links?|posts?|form|container|wrapper|wrap|block|inner|widget|buttons?|icons?|menu|unit|slot|[0-9]+))*"
ALWAYS_OTHER = re.compile(
    rf"{BEFORE}(?:ads?|advert\w*|sponsor(?:s|ed)?|promos?|cookies?|consent|popup|modal|newsletter|subscribe|nav|navigation|breadcrumbs?|pagination|sidebar"
    rf"|related[-_](?:posts?|articles?|links|stories)|recommend(?:ed|ations)|share|sharing|social[-_](?:share|links|media|icons|buttons)"
    rf"|comments?|replies|respond|disqus|footer|masthead|contentinfo|complementary){BEHIND}",
    re.I,
)
OTHER_OUTSIDE = re.compile(rf"{BEFORE}(?:menu|notice|alert|banner|form|search|login|signup|reply|copyright|widget|related|social|header){BEHIND}", re.I)

# A text is template when it fills a place on this share of a host's pages, of which there are enough.
TEMPLATE_SHARE = 0.9
TEMPLATE_PAGES = 5


class Place:
    """An element of a folded tree: its path of labels and what its purpose says (1 content, -1 other, 0 nothing).

    ``named`` tells that its class, id or role declares another purpose (1 only
    outside of articles, 2 anywhere), and ``layout`` that this does not count, as the
    page's articles lie inside. The path is the name of the place above and its own,
    both as hashes, so it has one length at any depth.
    """

    __slots__ = ("path", "tag", "above", "named", "layout", "purpose")

    def __init__(self, path: str, tag: str = "", above: Place | None = None, named: int = 0):
        self.path, self.tag, self.above, self.named, self.layout, self.purpose = path, tag, above, named, False, 0

    def settle(self) -> None:
        """Set the purpose, once the whole page is read and the element above is settled."""
        parent = self.above.purpose
        if parent < 0 or self.tag in OTHER_TAGS or (self.tag == "header" and parent == 0) or (self.named > (parent > 0) and not self.layout):
            self.purpose = -1
        else:
            self.purpose = 1 if self.tag in CONTENT_TAGS else parent


def _named(tag: str, attributes: list[tuple[str, ...]]) -> int:
    """Whether a class, id or role declares another purpose than content: 0 no, 1 outside of articles, 2 anywhere."""
    if tag in UNNAMED_TAGS:
        return 0
    names = [name for n, a, b, c in attributes if n.lower() in ("class", "id", "role") for name in (a or b or c).split()]
    return 2 if any(map(ALWAYS_OTHER.fullmatch, names)) else int(any(map(OTHER_OUTSIDE.fullmatch, names)))


def _path(above: str, label: str) -> str:
    """The path of an element with this label below the one at ``above``."""
    parent = above[-16:]
    return f"{parent}/{xxhash.xxh64_hexdigest(parent + label)}"


def parse(source: str) -> tuple[list[str], list[tuple[Place, str]]]:
    """The folded element tree of a page, as paths in order of first sight, and its text blocks in page order."""
    paths: dict[str, None] = {}
    blocks: list[tuple[Place, str]] = []
    stack, run, at = [("", Place(""))], [], 0
    places: list[Place] = []
    own_article = False

    def flush() -> None:
        if text := " ".join(html.unescape("".join(run)).split()):
            blocks.append((stack[-1][1], text))
        run.clear()

    for m in TOKEN.finditer(source):
        run.append(source[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in INLINE:
            continue
        if tag in SPACES:
            run.append(" ")
        elif m["close"]:
            if any(t == tag for t, _ in stack):
                flush()
                while stack.pop()[0] != tag:
                    pass
        elif tag:
            flush()
            if stack[-1][0] == "p" or stack[-1][0] in ENDS.get(tag, ()):
                stack.pop()
            above = stack[-1][1]
            attributes = ATTRIBUTE.findall(m["attributes"])
            names = "".join(f".{a or b or c}" for n, a, b, c in attributes if n.lower() == "class")
            place = Place(_path(above.path, tag + names), tag, above, _named(tag, attributes))
            places.append(place)
            paths[place.path] = None
            if tag in CONTENT_TAGS:
                around = [p for _, p in stack if p.named]
                # After an article of the page itself, those in named elements are comments or teasers.
                if tag == "main" or not own_article:
                    for p in around:
                        p.layout = True
                own_article |= tag == "article" and not around and not any(t in OTHER_TAGS for t, _ in stack)
            if tag not in EMPTY:
                stack.append((tag, place))
    run.append(source[at:])
    flush()
    for place in places:
        place.settle()
    return list(paths), blocks


def heaviest_chain(items: list[tuple[int, int, str]]) -> list[str]:
    """The names with the largest sum of weights whose positions rise, of (position, weight, name)."""
    ends: list[tuple] = []  # the best chain that ends at each position; positions and sums both rise
    for position, weight, name in items:
        i = bisect_left(ends, (position,))
        total, before = (weight + ends[i - 1][1], ends[i - 1]) if i else (weight, None)
        j = i
        while j < len(ends) and ends[j][1] <= total:
            j += 1
        ends[i:j] = [(position, total, name, before)]
    chain, link = [], ends[-1] if ends else None
    while link:
        chain.append(link[2])
        link = link[3]
    return chain[::-1]


@lru_cache(maxsize=20_000)
def align(page: tuple[str, ...], reference: tuple[str, ...]) -> list[str]:
    """Simple tree matching: the paths of the largest set of equal elements that keeps parents and order.

    A tree is the list of its paths, each after its parent's. Trees of any depth
    are matched from the leaves up, and the matches are then read from the root down.
    """
    place = {path: i for i, path in enumerate(reference)}
    below: dict[str, list[tuple[int, int, str]]] = {}
    best: dict[str, list[str]] = {}
    sizes: dict[str, int] = {}
    for path in reversed(page):
        if path in place:
            own = path[-16:]
            best[own] = heaviest_chain(below.pop(own, [])[::-1])
            sizes[path] = 1 + sum(sizes[p] for p in best[own])
            below.setdefault(path[:-17], []).append((place[path], sizes[path], path))
    matched, left = [], heaviest_chain(below.pop("", [])[::-1])[::-1]
    while left:
        matched.append(path := left.pop())
        left += reversed(best[path[-16:]])
    return matched


def _parsed(pages: DataFrame) -> DataFrame:
    """``key``, ``url``, ``host``, folded ``tree`` and text ``blocks`` of every page, without declared other parts."""

    def run(batches):
        for rows, sources in slices(batches, "html"):
            trees, blocks = [], []
            for source in sources:
                tree, found = parse(source.decode())
                trees.append(tree)
                blocks.append([{"path": p.path, "purpose": p.purpose, "text": t} for p, t in found if p.purpose >= 0])
            block = pa.struct({"path": pa.string(), "purpose": pa.int32(), "text": pa.string()})
            made = [pa.array(trees, pa.list_(pa.string())), pa.array(blocks, pa.list_(block))]
            yield pa.RecordBatch.from_arrays([rows.column("key"), rows.column("url"), rows.column("host"), *made], ["key", "url", "host", "tree", "blocks"])

    kind = pages.schema["key"].dataType.simpleString()
    return pages.mapInArrow(run, f"key {kind}, url string, host string, tree array<string>, blocks array<struct<path:string,purpose:int,text:string>>")


def _aligned(batches):
    for rows in batches:
        pairs = zip(rows.column("tree").to_pylist(), rows.column("reference").to_pylist())
        matched = pa.array([align(tuple(a), tuple(b)) for a, b in pairs], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([rows.column("host"), rows.column("tree"), matched], ["host", "tree", "matched"])


@tidy
def template_places(parsed: DataFrame) -> DataFrame:
    """For each host, the blocks (``template``: path and text hash) that fill their place on nearly all of its pages.

    Every page counts. Only paths and text hashes travel, summed up before
    they do, so a host with most of the pages is no larger than another.
    """
    texts = F.expr("transform(array_distinct(blocks.path), p -> struct(p as path, transform(filter(blocks, b -> b.path = p), b -> xxhash64(b.text)) as texts))")
    facts = stage(parsed.where("host != ''").select("host", "tree", F.explode(texts).alias("at")).groupBy("host", "tree", "at").agg(F.count("*").alias("n")))
    trees = facts.groupBy("host", "tree").agg(F.sum("n").alias("n"))
    reference = trees.groupBy("host").agg(F.max_by("tree", F.struct("n", "tree")).alias("reference"))
    matched = trees.join(reference, "host").select("host", "tree", "reference").mapInArrow(_aligned, "host string, tree array<string>, matched array<string>")
    filled = facts.join(matched, ["host", "tree"]).where("array_contains(matched, at.path)").groupBy("host", "at").agg(F.sum("n").alias("n"))
    shares = filled.groupBy("host", "at.path").agg(F.max("n").alias("most"), F.sum("n").alias("pages"), F.max_by("at.texts", "n").alias("texts"))
    constant = shares.where((F.col("pages") >= TEMPLATE_PAGES) & (F.col("most") >= TEMPLATE_SHARE * F.col("pages")))
    blocks = constant.select("host", "path", F.explode("texts").alias("text"))
    return blocks.groupBy("host").agg(F.collect_set(F.struct("path", "text")).alias("template"))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Main text of every page: ``key``, ``url``, ``text`` and ``n_chars`` (code points).

    Blocks are joined by line breaks in page order. Null, empty and text-free
    pages give an empty text; pages without a host have no template, so only
    declared purposes count for them. Repeated rows stay.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    parsed = _parsed(pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), F.col(source).alias("html")))
    content = F.expr("filter(blocks, b -> b.purpose = 1 or template is null or not array_contains(template, struct(b.path as path, xxhash64(b.text) as text))).text")
    text = F.array_join(content, "\n")
    out = parsed.drop("tree").join(template_places(parsed), "host", "left").select(F.col("key").alias(key), F.col("url").alias(url), text.alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))
