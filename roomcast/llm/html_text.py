"""Main text of web pages by the maximum-scoring run of page tokens."""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.sources.tables import read_table

# How many different pages the weights are learned from at most; equal rows are drawn together.
MAX_SAMPLE = 400
# How many kinds of tokens get a weight of their own.
MAX_KINDS = 1000
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|select|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'<>]|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^<>]*(?:>|(?=<))""", re.DOTALL | re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# A new block ends an open paragraph; a new item, row or cell ends the one before.
ENDS_BEFORE = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
               "th": ("td", "th"), "option": ("option",)}
CONTAINERS = frozenset(("ul", "ol", "dl", "table", "div", "section", "article", "main", "body"))
ARTICLE = frozenset(("article", "main"))
ASIDE = frozenset("nav aside footer form button dialog menu head".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Whole names only: "content-sidebar-wrap" or "has-sidebar" name what stands around or beside a sidebar.
ROLES = re.compile(
    r"(?:(?:site|page|global|top|bottom|left|right|primary|secondary|main|mobile|post|entry|article|cookie|blog|user)[_-]+)?"
    r"(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|popup|promo|promotions?|related|replies|share|sharing|sidebar|social|"
    r"sponsor|sponsored|sponsors|subscribe|toolbar|widgets?|complementary|contentinfo|search|alert)"
    r"(?:[_-]+(?:area|banner|bar|block|box|buttons?|container|form|icons|items?|links|list|menu|notice|posts|articles|"
    r"section|signup|slot|unit|widget|\d+))?", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.IGNORECASE)
DEFAULT_WEIGHTS = {"word": 1.0, "link word": -1.0}
UNSEEN_TAG = -2.0


@dataclass
class Block:
    """A stretch of text without a block boundary; element is the number of the innermost element around it.

    aside tells whether any enclosing element is an aside, aside_in_article
    whether one inside the innermost article is.
    """

    text: str
    kinds: list[str]
    element: int
    in_article: bool
    aside: bool
    aside_in_article: bool


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", *ARTICLE) or not attributes:
        return False
    values = {name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)}
    if "hidden" in values and values["hidden"].lower() != "until-found":
        return True
    if values.get("aria-hidden", "").lower() == "true" or NOT_DISPLAYED.search(values.get("style", "")):
        return True
    if tag in HEADINGS:
        return False
    # The id of an inline element is a place to link to, often within a heading.
    named = ("class", "role") if tag in INLINE else ("class", "role", "id")
    return any(ROLES.fullmatch(name) for key in named for name in values.get(key, "").split())


def _with_wrapped_article(blocks: list[Block]) -> list[Block]:
    """Unmark the article if all of it stands in an aside and it is longer than the rest of the page's text.

    What the article contains is then judged by the elements inside it alone.
    """
    if any(b.in_article and not b.aside for b in blocks):
        return blocks
    wrapped = [b for b in blocks if b.in_article and not b.aside_in_article]
    if sum(len(b.text) for b in wrapped) > sum(len(b.text) for b in blocks if not b.aside):
        for block in wrapped:
            block.aside = False
    return blocks


@dataclass
class Elements:
    """A page's elements, numbered in the order in which they open; 0 is the page itself.

    parents holds the number of the element around each, last the highest number within each.
    """

    parents: list[int]
    last: list[int]

    def around(self, first: int, end: int) -> int:
        """The innermost element that holds both given ones."""
        found = min(first, end)
        while self.last[found] < max(first, end):
            found = self.parents[found]
        return found

    def holds(self, outer: int, inner: int) -> bool:
        return outer <= inner <= self.last[outer]


def page_blocks(page: str) -> tuple[list[Block], Elements]:
    """The page's blocks in order, without scripts, styles and comments, and its elements.

    kinds lists the block's tokens: the tags opened since the block before, then
    one entry for each word. Unclosed and wrongly nested elements end with the
    element around them. Time and memory grow with the page's length alone,
    however deep its elements are nested.
    """
    blocks, parts, tags = [], [], []
    elements = Elements([0], [0])
    # Open elements: tag, number, place of the innermost container, in an article, in an aside, in one of the article.
    stack: list[tuple[str, int, int, bool, bool, bool]] = [("", 0, 0, False, False, False)]
    opened: dict[str, list[int]] = defaultdict(list)  # places in the stack by tag
    at = 0

    def finish() -> None:
        nonlocal parts, tags
        text = " ".join(html.unescape("".join([p for p, _ in parts])).split())
        if text:
            words = [("link word" if linked else "word") for p, linked in parts for _ in p.split()]
            blocks.append(Block(text, tags + words, stack[-1][1], *stack[-1][3:]))
            tags = []
        parts = []

    def close(to: int) -> None:
        while len(stack) > to:
            tag, number, *_ = stack.pop()
            opened[tag].pop()
            elements.last[number] = len(elements.parents) - 1

    for match in TOKEN.finditer(page):
        if match.start() > at:
            parts.append((page[at:match.start()], bool(opened["a"])))
        at = match.end()
        if match.group(3) is None:
            continue
        tag, closing = match.group(3).lower(), match.group(2) == "/"
        if not closing:
            tags.append(tag)
        if tag == "br":
            parts.append((" ", False))
        if tag not in INLINE:
            finish()
        if closing:
            if opened[tag]:
                close(opened[tag][-1])
            continue
        if tag not in INLINE:
            ended = max(opened[t][-1] if opened[t] else 0 for t in (*ENDS_BEFORE.get(tag, ()), "p"))
            if ended > stack[-1][2]:
                close(ended)
        if tag not in VOID:
            _, around, container, in_article, in_aside, in_article_aside = stack[-1]
            aside = _is_aside(tag, match.group(4), in_article)
            opened[tag].append(len(stack))
            stack.append((tag, len(elements.parents), len(stack) if tag in CONTAINERS else container,
                          in_article or tag in ARTICLE, in_aside or aside,
                          tag not in ARTICLE and (in_article_aside or aside)))
            elements.parents.append(around)
            elements.last.append(0)
    parts.append((page[at:], bool(opened["a"])))
    finish()
    close(1)
    elements.last[0] = len(elements.parents) - 1
    return _with_wrapped_article(blocks), elements


def _token_counts(page: str) -> tuple[Counter, Counter]:
    """Tokens inside and outside the article of a page that marks it; none of a page that doesn't."""
    inside, outside = Counter(), Counter()
    blocks, _ = page_blocks(page)
    if any(b.in_article for b in blocks):
        for block in blocks:
            (inside if block.in_article and not block.aside else outside).update(block.kinds)
    return inside, outside


def learned_weights(inside: Counter, outside: Counter) -> dict[str, float]:
    """Log-odds of each kind of token in the article against the rest of the page.

    Pages that mark their article label themselves. Words always count for
    the article and tags against it, if only a little.
    """
    if not inside or not outside:
        return dict(DEFAULT_WEIGHTS)
    n_in, n_out = inside.total() + 1, outside.total() + 1
    weights = {k: math.log((inside[k] + 1) / n_in) - math.log((outside[k] + 1) / n_out) for k in inside | outside}
    return {k: max(w, 0.1) if k == "word" else min(w, -0.1) for k, w in weights.items()} | {
        "word": max(weights.get("word", 1.0), 0.1)}


def best_run(scores: list[float]) -> tuple[int, int]:
    """First and end of the run with the largest sum, the earliest among equals; (0, 0) if no sum is positive."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str, weights: dict[str, float]) -> str:
    """The article's blocks, one a line, without menus, notices, adverts, forms, comments and the like.

    Where most of the best run's text stands in what the page marks as its
    article, the text is that article. Otherwise it is the run itself, with the
    short blocks next to it that hold no links and stand in the same element;
    a heading belongs to what follows it.
    """
    blocks, elements = page_blocks(page)
    blocks = [b for b in blocks if not b.aside]
    start, end = best_run([sum(weights.get(k, UNSEEN_TAG) for k in b.kinds) for b in blocks])
    run = blocks[start:end]
    # A page too short to outweigh its tags has no run: only what it marks as its article counts.
    if 2 * sum(len(b.text) for b in run if b.in_article) >= sum(len(b.text) for b in run):
        return "\n".join([b.text for b in blocks if b.in_article])
    region = elements.around(min(b.element for b in run), max(b.element for b in run))
    if end - start == 1:  # the element that a lone paragraph shares with a block next to it
        beside = blocks[max(start - 1, 0):start] + blocks[end:end + 1]
        while region and not any(elements.holds(region, b.element) for b in beside):
            region = elements.parents[region]

    def joins(block: Block) -> bool:
        return elements.holds(region, block.element) and "link word" not in block.kinds

    last = end
    while start > 0 and joins(blocks[start - 1]):
        start -= 1
    while end < len(blocks) and joins(blocks[end]):
        end += 1
    while end > last and not HEADINGS.isdisjoint(blocks[end - 1].kinds):
        end -= 1
    return "\n".join([b.text for b in blocks[start:end]])


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Token counts of a batch of pages: kind, inside and outside of articles."""
    for batch in batches:
        inside, outside = Counter(), Counter()
        for page in batch["html"]:
            for total, found in zip((inside, outside), _token_counts(page)):
                total.update(found)
        kinds = sorted(inside | outside)
        yield pd.DataFrame({"kind": pd.Series(kinds, dtype=object), "inside": [inside[k] for k in kinds], "outside": [outside[k] for k in kinds]})


def sampled_weights(pages: DataFrame) -> dict[str, float]:
    """Token weights from the ``MAX_SAMPLE`` pages with the smallest hashes; only hashes and counts leave the executors."""
    drawn = pages.where("html is not null").select("html", F.xxhash64("page_id", "html").alias("drawn"))
    last = drawn.select("drawn").distinct().orderBy("drawn").limit(MAX_SAMPLE).agg(F.max("drawn")).first()[0]
    if last is None:
        return dict(DEFAULT_WEIGHTS)
    # Of the tags, only names that HTML or many pages use matter: a page may invent any number of them.
    counts = drawn.where(F.col("drawn") <= last).select("html").mapInPandas(
        _counted, "kind string, inside long, outside long").groupBy("kind").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).orderBy(
        F.desc(F.col("inside") + F.col("outside")), "kind").limit(MAX_KINDS).collect()
    return learned_weights(Counter({r.kind: r.inside for r in counts if r.inside}),
                           Counter({r.kind: r.outside for r in counts if r.outside}))


def _extracted(weights: dict[str, float]):
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p or "", weights) for p in pages], dtype=object)

    return extracted


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, html and others) with the article's text in a column ``main_text``.

    The token weights are learned from a bounded sample of the pages
    themselves. White space within a block becomes one space; blocks are joined
    by line ends. A null page, or one without an article, has an empty text.
    A column ``main_text`` that the table has already is replaced.
    """
    weights = sampled_weights(pages)
    return pages.withColumn("main_text", _extracted(weights)("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
