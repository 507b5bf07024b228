"""Extract the main text of web pages with a style tree for each site.

Pages of one site share their frame. Their trees are merged into one: a node is
an element's place among the elements around it, with its classes. A node is
important when pages differ in it, in how it is laid out or in what it says;
entropy over the site's pages measures both. Branches of low importance (menus,
banners, notices) are removed from every page of the site. Elements whose tag,
role or whole class name says that they are no article text go on every site, also
on one with too few pages to compare. A class name that only contains such a word
(``related-work``, ``has-sidebar``) decides nothing: there the style tree does.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsroll.llm.arrow import add_columns
from obsroll.llm.saved import saved

MIN_IMPORTANCE = 0.6
# Fewer pages than this have no frame to compare.
MIN_PAGES = 5
# How much each layout of a node counts for its importance, against what it says.
LAYOUT_WEIGHT = 0.1
# Elements nested deeper than this are judged with the one around them at this depth.
MAX_DEPTH = 32

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|svg|annotation-xml|annotation|iframe|object|title|textarea|select)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[/!?a-z][^>]*+>""",
    re.S | re.I | re.X,
)
_ATTRIBUTE = re.compile(r"""(?i)\b(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr"
    # Formulas.
    " math maction merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup"
    " mtable mtd mtext mtr munder munderover semantics".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An element that ends where the next of these begins.
_ENDS = {
    "p": None,
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
}
# Elements, roles and class words that mark something other than article text.
_ASIDE_TAGS = set("nav footer aside form button dialog menu head".split())
_ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert form menu".split())
_ADVERT_WORDS = set("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion".split())
_ASIDE_WORDS = _ADVERT_WORDS | set(
    "banner menu nav navbar navigation breadcrumb breadcrumbs"
    " sidebar footer masthead comment comments disqus cookie cookies consent gdpr notice notices popup modal newsletter subscribe"
    " signup login share sharing social related recommended widget pagination".split()
)
# Words that say where or in what shape an element stands, not what it is.
_PLACE_WORDS = set("area bar bottom box container left list right section site slot top wrapper".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _marked(words: set[str], marks: set[str]) -> bool:
    """Whether a class name consists of marks, and perhaps of words for a place."""
    return bool(words & marks) and words <= marks | _PLACE_WORDS


def _named(attributes: str, name: str, in_article: bool) -> tuple[str, bool]:
    """An element's name in the tree, and whether it is marked as no article text.

    Inside a line of text only adverts and hidden parts are marked by class.
    """
    aside = name in _ASIDE_TAGS or (name == "header" and not in_article)
    if not attributes:
        return name, aside
    said = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)}
    words, own = ({w.lower() for w in _WORD.findall(said.get(k, ""))} for k in ("class", "id"))
    marks = _ADVERT_WORDS if name in _INLINE else _ASIDE_WORDS
    aside |= (_marked(words, marks) or _marked(own, marks)) and name not in ("html", "body", "article", "main")
    aside |= said.get("role", "").lower() in _ASIDE_ROLES or "hidden" in said
    aside |= said.get("aria-hidden") == "true" and name not in _INLINE
    aside |= "display:none" in said.get("style", "").replace(" ", "").lower()
    return ".".join([name, *sorted(words | own)]), aside


class _Open(NamedTuple):
    """An element that is not closed yet."""

    tag: str
    aside: bool  # it or one above is set aside
    in_article: bool
    node: int
    depth: int


class Page:
    """The blocks of a page in order, as ``(node, text)``.

    A node is a hash of the site and of the names from the page's root down.
    ``children`` has the names of each node's child elements, and ``above`` the
    node itself and those around it that may be removed: not the page's own
    frame, nor what is named as its article.
    """

    def __init__(self, html: str, site: str = ""):
        root = _Open("", False, False, _hash(site), 0)
        self.blocks: list[tuple[int, str]] = []
        self.children: dict[int, list[str]] = {root.node: []}
        self.above: dict[int, tuple[int, ...]] = {root.node: ()}
        stack = [root]
        tags: Counter[str] = Counter()  # of the stack
        text: list[str] = []
        at = 0

        def flush() -> None:
            if text:
                if words := unescape("".join(text)).split():
                    self.blocks.append((stack[-1].node, " ".join(words)))
                text.clear()

        def close() -> None:
            tags[stack.pop().tag] -= 1

        for tag in _TAG.finditer(html):
            if tag.start() > at and not stack[-1].aside:
                text.append(html[at : tag.start()])
            at = tag.end()
            name = (tag["name"] or "").lower()
            if not name:
                continue
            inline = name in _INLINE
            if name in _VOID:
                if not inline:
                    text.append(" ")
                continue
            if not inline:
                flush()
            if tag["close"]:
                # An inline end tag closes nothing beyond the block it stands in.
                while tags[name] and (not inline or stack[-1].tag in _INLINE):
                    found = stack[-1].tag == name
                    close()
                    if found:
                        break
                continue
            if inline:
                # Of the elements inside a line, only what is set aside matters.
                if stack[-1].tag in _INLINE or (tag["attributes"] and _named(tag["attributes"], name, True)[1]):
                    stack.append(stack[-1]._replace(tag=name, aside=True))
                    tags[name] += 1
                continue
            while stack[-1].tag in _ENDS and ((ends := _ENDS[stack[-1].tag]) is None or name in ends):
                close()
            around = stack[-1]
            label, aside = _named(tag["attributes"], name, around.in_article)
            node = around.node
            if around.depth < MAX_DEPTH:
                self.children[node].append(label)
                node = _hash(f"{node}/{label}")
                if node not in self.above:
                    frame = name in ("html", "body", "article", "main")
                    self.above[node] = self.above[around.node] if frame else (*self.above[around.node], node)
                    self.children[node] = []
            stack.append(_Open(name, aside or around.aside, around.in_article or name in ("article", "main"), node, around.depth + 1))
            tags[name] += 1
        if not stack[-1].aside:
            text.append(html[at:])
        flush()


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def low_importance(pages: DataFrame, host: str, html: str, min_importance: float, min_pages: int) -> DataFrame:
    """Per ``host`` the keys of the nodes (``removed``) whose branches its pages do without.

    Pages of a host with the same blocks count as one, so an article that was
    copied or fetched again is no frame.
    """

    def start():
        def make(columns: list[pa.Array]) -> list[list]:
            out: list[list] = [[], [], []]
            for name, source in zip(columns[0].to_pylist(), columns[1].to_pylist(), strict=True):
                page, said, blocks = Page(source or "", name), set(), xxhash.xxh64()
                for place, text in page.blocks:
                    blocks.update(f"{place}\n{text}\n".encode("utf-8", "replace"))
                    says = _hash(text)
                    said.update((node, says) for node in page.above[place])
                layouts = {node: _hash("/".join(page.children[node])) for node in {node for node, _ in said}}
                out[0].append([{"node": n, "kind": 0, "value": v} for n, v in layouts.items()])
                out[1].append([{"node": n, "kind": 1, "value": v} for n, v in said])
                out[2].append(blocks.intdigest() - (1 << 63))
            return out

        return make

    kind = "array<struct<node: bigint, kind: int, value: bigint>>"
    rows = pages.select(F.col(host).alias("host"), F.col(html).alias("html"))
    found = add_columns(rows, ["host", "html"], f"layouts {kind}, texts {kind}, blocks bigint", start, drop="html")
    once = found.groupBy("host", "blocks").agg(F.min("layouts").alias("layouts"), F.min("texts").alias("texts"))
    seen = once.select("host", F.explode(F.concat("layouts", "texts")).alias("s")).groupBy("host", "s.node", "s.kind", "s.value").count()
    layout, text = F.col("kind") == 0, F.col("kind") == 1
    # Every page with a node has one layout of it, so their counts add up to its pages.
    nodes = seen.groupBy("host", "node").agg(
        F.sum(F.when(layout, F.col("count"))).alias("pages"),
        F.count(F.when(layout, 1)).alias("layouts"),
        F.sum(F.when(layout, F.col("count") * F.log("count"))).alias("layout_logs"),
        F.avg(F.when(text, F.log("count"))).alias("text_entropy"),
    )
    # Entropies to the base of the number of pages: 0 to 1.
    scale = F.log("pages")
    looks = 1 - F.col("layout_logs") / F.col("pages") / scale
    says = 1 - F.col("text_entropy") / scale
    weight = F.least(F.lit(0.5), LAYOUT_WEIGHT * (F.col("layouts") - 1))
    importance = weight * looks + (1 - weight) * says
    low = nodes.where((F.col("pages") >= min_pages) & (importance < min_importance))
    return low.groupBy("host").agg(F.collect_list("node").alias("removed"))


def main_text(
    pages: DataFrame, host: Column, html: str = "html", min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``pages`` with ``main_text`` in place of ``html``; all rows and other columns stay.

    White space in a block becomes one space, and blocks are joined in page
    order by one space. Null, empty or frame-only pages have an empty text.
    Pages with a null ``host`` are judged by their own marks alone.
    """
    named = pages.withColumn("__host", F.coalesce(host, F.lit("")))
    removed = saved(low_importance(named.where("__host <> ''"), "__host", html, min_importance, min_pages), "site-nodes")
    joined = named.join(removed.select(F.col("host").alias("__site"), F.col("removed").alias("__removed")), F.col("__host") == F.col("__site"), "left")

    def start():
        def make(columns: list[pa.Array]) -> list[list]:
            texts = []
            for name, source, low in zip(*(c.to_pylist() for c in columns), strict=True):
                page, low = Page(source or "", name), set(low or ())
                kept = {place: low.isdisjoint(above) for place, above in page.above.items()}
                texts.append(" ".join(text for place, text in page.blocks if kept[place]))
            return [texts]

        return make

    return add_columns(joined, ["__host", html, "__removed"], "main_text string", start, drop=html).drop("__host", "__site", "__removed")
