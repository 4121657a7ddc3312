"""Main text of web pages, without what a site repeats on its pages.

Each page becomes a list of blocks of text, and its words, in page order, one
stream.  The streams of a site's pages are joined, and their suffixes sorted by
their first ``RUN`` words: suffixes that begin alike stand together, which shows
on how many distinct pages every run of words is.  Outside the article, blocks
covered by runs on a tenth of the pages, and three at least, are boilerplate and go;
other runs stay, as do passages that one page quotes from another.  Pages with the
same words count as one.

What markup says comes first: text in menus, headers, footers, forms, adverts,
reader comments and the like is never part of the result.  Where a page marks its
article, the article is the result, even if other pages quote it.  Only notices that a
site also puts into its articles go: blocks of ``RUN`` words and more whose runs stand
around the articles of half of the pages, and that begin alike in a tenth of the
articles, three at least each time.  A headline that other pages link to stays, since
only its own article has it; so does a line that articles alone share.

Sites with many pages are worked on in groups of about ``GROUP_PAGES``, with runs
counted over the whole site.  NULL or
empty html gives an empty text.  Repeated rows each get their text.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm.words import covered, pieces, run_keys, span_keys, split_words
from quantlake.session import work_path

RUN = 8
GROUP_PAGES = 500
# Boilerplate is on one in so many of a site's distinct pages, and on so many at least.
ONE_IN = 10
LEAST_PAGES = 3
# What stands around articles is on more pages, and articles need better proof.
AROUND_ONE_IN = 2
# Elements whose text is not shown or does not belong to an article.
HIDDEN = frozenset("script style noscript template head title svg math iframe object canvas audio video".split())
ASIDE = frozenset("nav header footer aside button select textarea label legend dialog menu".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# End tags may be left out: a start tag ends the nearest open element of the second
# set, unless one of the third lies between them.
_CELLS, _GROUPS = frozenset({"td", "th"}), frozenset({"thead", "tbody", "tfoot", "caption", "colgroup"})
_TABLE, _LISTS = frozenset({"table"}), frozenset("ul ol menu dl table article section blockquote".split())
_ENDS_P = BLOCKS - _CELLS - _GROUPS - {"tr", "body", "html", "legend"}
IMPLIED_ENDS = (
    (_ENDS_P, frozenset({"p"}), frozenset("button table td th caption object".split())),
    (frozenset({"li"}), frozenset({"li"}), _LISTS),
    (frozenset({"dd", "dt"}), frozenset({"dd", "dt"}), _LISTS),
    (_CELLS, _CELLS, _TABLE),
    (frozenset({"tr"}), frozenset({"tr", "caption"}), _TABLE),
    (_GROUPS, _GROUPS, _TABLE),
    (frozenset({"option", "optgroup"}), frozenset({"option"}), frozenset({"select", "datalist"})),
)
# Names in class, id or role that mark such parts.  A name may join several of these
# words, or add a word for a shape or place; others, like has-sidebar, tell of the layout.
_MARK = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|disqus|footer|masthead|menu|modal|"
         r"nav[^\W_]*|newsletter|notices?|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)")
_SHAPE = r"(?:area|articles?|bar|box|buttons?|form|items?|links?|lists?|main|posts?|section|signup|site|slot|unit|\d+)"
MARKS = re.compile(rf"(?<!\S)(?:{_SHAPE}[_-]+)*{_MARK}(?:[_-]+(?:{_MARK}|{_SHAPE}))*(?!\S)", re.IGNORECASE)
ARTICLE = frozenset({"article", "main"})
# Where text stands: outside, in an article inside a marked element, in the main
# element, in another article, in a form outside all of these.
OUTSIDE, WRAPPED, MAIN, IN_ARTICLE, IN_FORM = range(5)
SPACE = re.compile(r"\s+")


class Blocks(HTMLParser):
    """Collects (text, where it stands) for every block of shown text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, int]] = []
        self.depth: Counter[str] = Counter()  # how many elements of each name are open
        self.has_article = False
        self.blocks: list[tuple[str, int]] = []
        self.text: list[str] = []
        self.frame: list[str] = []  # text shown in menus, adverts and the like

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end_block()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        for starts, ends, between in IMPLIED_ENDS:
            if tag in starts:
                self._end_nearest(ends, between)
        _, dropped, marked, place = self.open[-1] if self.open else ("", False, False, OUTSIDE)
        named = {k: v or "" for k, v in attrs}
        # A header inside an article is its heading.
        aside = tag in ASIDE and not (tag == "header" and place not in (OUTSIDE, IN_FORM))
        hidden = tag in HIDDEN or "hidden" in named or named.get("aria-hidden") == "true"
        marked |= tag not in ("html", "body", *ARTICLE) and any(MARKS.search(named.get(k, "")) for k in ("class", "id", "role"))
        # A marked element may still hold the article; one inside the article does not.
        if place in (OUTSIDE, IN_FORM, MAIN) and "article" in (tag, named.get("role")):
            place, marked, self.has_article = WRAPPED if marked else IN_ARTICLE, False, True
        elif place in (OUTSIDE, IN_FORM) and "main" in (tag, named.get("role")):
            place, marked, self.has_article = MAIN, False, True
        elif place in (WRAPPED, IN_ARTICLE):
            dropped |= marked
        if tag == "form":
            # Some sites put the whole page into a form.
            dropped, place = (dropped, IN_FORM) if place in (OUTSIDE, IN_FORM) else (True, place)
        self.depth[tag] += 1
        self.open.append((tag, dropped or aside or hidden, marked, place))

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._end_block()
        self._end_nearest(frozenset({tag}))

    def _end_nearest(self, tags, between=frozenset()):
        """End the innermost open element named in ``tags``, with all inside it, unless
        it lies beyond one named in ``between``."""
        if not any(self.depth[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self.depth.subtract(element[0] for element in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in between:
                return

    def handle_data(self, data):
        if not (self.open and (self.open[-1][1] or self.open[-1][2])):
            self.text.append(data)
        elif self.open[-1][0] not in HIDDEN:
            self.frame.append(data)

    def _end_block(self):
        self.frame.append(" ")
        text = SPACE.sub(" ", "".join(self.text)).strip()
        self.text.clear()
        if text:
            self.blocks.append((text, self.open[-1][3] if self.open else OUTSIDE))


def page_blocks(html: str | None) -> tuple[list[tuple[str, bool]], str]:
    """(text, in article) for every block of shown text, and the text around them.
    Articles in marked elements are teasers if the page has another article, or more
    text outside them.  The text of forms counts only on pages that have no article and
    no other text."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    frame = SPACE.sub(" ", "".join(parser.frame)).strip()
    if not parser.has_article and all(place == IN_FORM for _, place in parser.blocks):
        return [(text, False) for text, _ in parser.blocks], frame
    parser.blocks = [block for block in parser.blocks if block[1] != IN_FORM]
    size = [sum(len(text) for text, place in parser.blocks if place == p) for p in range(4)]
    if size[WRAPPED] and not size[IN_ARTICLE] and size[WRAPPED] >= (size[MAIN] or size[OUTSIDE]):
        return [(text, place != OUTSIDE) for text, place in parser.blocks], frame
    return [(text, place > WRAPPED) for text, place in parser.blocks if place != WRAPPED], frame


class Content(NamedTuple):
    """``text`` of the article, or None if the page marks none; the ``blocks`` outside it;
    a ``number`` that only pages with the same words share, None without words; and the
    text that stands around the article or, without one, in menus and the like."""

    text: str | None
    blocks: list[str]
    number: int | None
    frame: str


def page_content(html: str | None) -> Content:
    blocks, frame = page_blocks(html)
    if not blocks:
        return Content("", [], None, frame)
    words = " ".join(text for text, _ in blocks)
    article, outside = ([text for text, inside in blocks if inside == x] for x in (True, False))
    return Content("\n".join(article) if article else None, outside,
                   int.from_bytes(hashlib.blake2b(words.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True),
                   " ".join([frame, *outside]) if article else frame)


def enough(pages: int, one_in: int = ONE_IN) -> int:
    """On how many of a site's distinct pages a run must be to count as boilerplate."""
    return max(LEAST_PAGES, -(-pages // one_in))


def shared_runs(tokens: np.ndarray, page: np.ndarray, run: int = RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs of ``run`` tokens within a page start, equal runs together; where in
    this order each distinct run begins; and how many pages have it.  ``page`` ascends.

    Doubling gives every suffix a rank by its first 1, 2, 4, ... tokens; ranks
    of two overlapping halves cover any length between.
    """
    n, none = len(tokens), np.zeros(0, np.int64)
    if n < run:
        return none, none, none
    rank, length = np.unique(tokens, return_inverse=True)[1].astype(np.int64) + 1, 1
    while length < run:
        step = min(length, run - length)
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:]
        rank = np.unique(rank * (n + 2) + after, return_inverse=True)[1].astype(np.int64) + 1
        length += step
    whole = np.flatnonzero(page[:n - run + 1] == page[run - 1:])
    suffixes = whole[np.argsort(rank[whole], kind="stable")]
    if not len(suffixes):
        return none, none, none
    new = np.append(True, np.diff(rank[suffixes]) != 0)
    begins = np.flatnonzero(new)
    return suffixes, begins, np.add.reduceat((new | np.append(True, np.diff(page[suffixes]) != 0)).astype(np.int64), begins)


def repeated_runs(tokens: np.ndarray, page: np.ndarray, run: int = RUN, least: int = 2) -> np.ndarray:
    """Which positions of the joined streams lie in a run of ``run`` tokens that
    ``least`` distinct pages have."""
    suffixes, begins, pages = shared_runs(tokens, page, run)
    return covered(suffixes[np.repeat(pages >= least, np.diff(np.append(begins, len(suffixes))))], run, len(tokens))


def _tokens(pages: Iterable[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word of the pages' blocks, the same everywhere, and its page."""
    words = split_words(pa.array(["\n".join(blocks) for blocks in pages], pa.large_string()))
    return span_keys(words.data, words.starts, words.ends), words.owner


def _without(pages: Iterable[Sequence[str]], repeated: np.ndarray) -> list[str]:
    """Each page's blocks but those whose words are all repeated."""
    total, at, out = np.concatenate([[0], np.cumsum(repeated)]), 0, []
    for blocks in pages:
        kept = []
        for text in blocks:
            size = text.count(" ") + 1
            if total[at + size] - total[at] < size:
                kept.append(text)
            at += size
        out.append("\n".join(kept))
    return out


def site_texts(articles: Sequence[str | None], blocks: Sequence[Sequence[str]], numbers: Sequence[int | None]) -> list[str]:
    """The main text of each page of a whole site, from the pages' contents."""
    distinct = {number: page for number, page in zip(numbers, blocks, strict=True) if number is not None}
    tokens, page = _tokens(distinct.values())
    cleaned = dict(zip(distinct, _without(distinct.values(), repeated_runs(tokens, page, RUN, enough(len(distinct)))), strict=True))
    return [cleaned[number] if article is None else article for article, number in zip(articles, numbers, strict=True)]


def first_runs(articles: Iterable[str | None]) -> list[np.ndarray]:
    """For each article, the keys of the first ``RUN`` words of its blocks that have so many."""
    begins = [[" ".join(words[:RUN]) for block in (text or "").split("\n") if len(words := block.split(" ", RUN)) >= RUN]
              for text in articles]
    keys = run_keys(_tokens(begins)[0], RUN)[::RUN].view(np.int64)
    return np.split(keys, np.cumsum([len(b) for b in begins])[:-1])


def without_notices(articles: Sequence[str], around: np.ndarray, notices: np.ndarray) -> list[str]:
    """The articles without blocks that begin with a run of ``notices`` and whose words
    all lie in runs of ``around``."""
    blocks = [text.split("\n") for text in articles]
    tokens, block = _tokens([b] for text in blocks for b in text)
    keys = run_keys(tokens, RUN).view(np.int64)
    whole = block[:len(keys)] == block[RUN - 1:]
    covers = covered(np.flatnonzero(whole & np.isin(keys, around)), RUN, len(tokens))
    n = sum(map(len, blocks))
    drop = np.bincount(block[covers], minlength=n) == np.bincount(block, minlength=n)
    begins = np.flatnonzero(np.append(True, np.diff(block) != 0)[:len(keys)] & whole & np.isin(keys, notices))
    drop &= np.isin(np.arange(n), block[begins])
    dropped = iter(drop.tolist())
    return ["\n".join([b for b in text if not next(dropped)]) for text in blocks]


def main_texts(pages: list[str | None]) -> list[str]:
    """The main text of each of a site's pages."""
    if not pages:
        return []
    articles, blocks, numbers, frames = zip(*map(page_content, pages), strict=True)
    texts = site_texts(articles, blocks, numbers)
    distinct: dict[int, str] = {}
    begins: dict[int, np.ndarray] = {}
    for number, frame, begin in zip(numbers, frames, first_runs(articles), strict=True):
        if number is not None:
            distinct[number], begins[number] = min(frame, distinct.get(number, frame)), np.unique(begin)
    tokens, page = _tokens([frame] for frame in distinct.values())
    suffixes, starts, count = shared_runs(tokens, page)
    around = run_keys(tokens, RUN)[suffixes[starts[count >= enough(len(distinct), AROUND_ONE_IN)]]].view(np.int64)
    runs, count = np.unique(np.concatenate([np.zeros(0, np.int64), *begins.values()]), return_counts=True)
    cleaned = iter(without_notices([a for a in articles if a is not None], around, runs[count >= enough(len(distinct))]))
    return [text if article is None else next(cleaned) for text, article in zip(texts, articles, strict=True)]


def _parse(source: DataFrame) -> DataFrame:
    """``source`` with the contents of its pages in place of their html, and how the
    blocks of their articles begin."""
    kind = source.schema["page_id"].dataType.simpleString()
    names = ["page_id", "url", "host", *Content._fields, "begins"]
    types = pa.string(), pa.list_(pa.string()), pa.int64(), pa.string()

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            contents = [page_content(html.as_py()) for html in batch.column("html")]
            columns = [pa.array([c[i] for c in contents], t) for i, t in enumerate(types)]
            begins = pa.array(first_runs(c.text for c in contents), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:3]), *columns, begins], names)

    return source.mapInArrow(run, f"page_id {kind}, url string, host string, text string, blocks array<string>, number long, "
                                  "frame string, begins array<long>")


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``.  Pages without a
    host in their address are one site.  Other columns are not used."""
    host = F.coalesce(F.lower(F.regexp_extract(pages[url], r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#\s]*)", 1)), F.lit(""))
    source = pages.select(pages[key].alias("page_id"), pages[url].alias("url"), pages[html].cast("string").alias("html"), host.alias("host"))
    spark, folder = pages.sparkSession, work_path(pages.sparkSession, "page-contents")
    contents = _parse(source).withColumn("row", F.monotonically_increasing_id())
    contents.write.option("compression", "zstd").parquet(f"{folder}/pages")
    contents = spark.read.schema(contents.schema).parquet(f"{folder}/pages")
    # Stored, so that Spark knows how small it is before it plans the joins.
    sites = _stored(contents.groupBy("host").agg(
        F.ceil(F.count("*") / GROUP_PAGES).alias("groups"), F.count_if(F.col("text").isNull()).alias("open")), f"{folder}/sites")
    done = _articles(contents, sites, folder)
    # The other text of a site needs a comparison only if a page marks no article.
    sites = sites.where("open > 0").select(F.col("host").alias("site"), "groups")
    if sites.isEmpty():
        return done
    compared = contents.join(sites, contents.host == sites.site).drop("site")
    form = f"page_id {contents.schema['page_id'].dataType.simpleString()}, url string, text string"

    def whole(site: pd.DataFrame) -> pd.DataFrame:
        articles, blocks, numbers = (_plain(site[c]) for c in ("text", "blocks", "number"))
        texts = site_texts(articles, blocks, numbers)
        return _rows(site, [t if a is None else None for t, a in zip(texts, articles, strict=True)])

    # As text, since pandas rounds long numbers in a column with NULLs.
    small = compared.where("groups = 1").withColumn("number", F.col("number").cast("string")).groupBy("host").applyInPandas(
        whole, form).where("text is not null")
    return done.unionByName(small).unionByName(_large_sites(compared.where("groups > 1"), folder, form))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _articles(contents: DataFrame, sites: DataFrame, folder: str) -> DataFrame:
    """Texts of the pages that mark an article, without the notices in them.  Every site's
    pages are compared by what stands around their articles; only articles with a block
    that begins like a notice are then read again."""
    form = f"page_id {contents.schema['page_id'].dataType.simpleString()}, url string, text string"
    marked = contents.where("text is not null")
    frames = contents.where("number is not null").groupBy("host", "number").agg(F.array(F.min("frame")).alias("blocks"))
    around = _stored(_site_runs(frames.join(sites.select("host", "groups"), "host"), f"{folder}/frames", AROUND_ONE_IN), f"{folder}/around")
    begins = marked.select("row", "host", "number", F.explode("begins").alias("run")).join(around, ["host", "run"])
    notices = begins.groupBy("host", "run").agg(F.count_distinct("number").alias("pages"), F.first("site_pages").alias("site_pages"))
    notices = _stored(notices.where(_enough(ONE_IN)).select("host", "run", F.lit(True).alias("notice")), f"{folder}/notices")
    if notices.isEmpty():
        return marked.select("page_id", "url", "text")
    rows = _stored(begins.join(notices, ["host", "run"]).select("row").distinct(), f"{folder}/rows")

    def clean(group: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        runs = known["run"].to_numpy(np.int64)
        return _rows(group, without_notices(_plain(group["text"]), runs, runs[known["notice"].to_numpy(bool)]))

    placed = marked.join(rows, "row", "left_semi").join(sites.select("host", "groups"), "host").select(
        "page_id", "url", "text", "host", F.pmod(F.xxhash64("row"), "groups").alias("part"))
    known = around.join(notices, ["host", "run"], "left").select("host", "run", F.coalesce("notice", F.lit(False)).alias("notice"), _parts())
    cleaned = placed.groupBy("host", "part").cogroup(known.groupBy("host", "part")).applyInPandas(clean, form)
    return marked.join(rows, "row", "left_anti").select("page_id", "url", "text").unionByName(cleaned)


def _enough(one_in: int) -> Column:
    """``enough`` for rows with ``pages`` and ``site_pages``."""
    return F.col("pages") >= F.greatest(F.lit(LEAST_PAGES), F.ceil(F.col("site_pages") / one_in))


def _parts() -> Column:
    """One row for each group of a site."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part")


def _plain(column: pd.Series) -> list:
    """Strings, lists and None, which pandas may hold as NaN."""
    return [x if isinstance(x, str) else list(x) if isinstance(x, np.ndarray) else None for x in column]


def _rows(pages: pd.DataFrame, texts: list[str | None]) -> pd.DataFrame:
    """Plain objects, as Spark does not take pandas' strings when they come in chunks."""
    return pages[["page_id", "url"]].astype(object).assign(text=pd.Series(texts, pages.index, object))


def _site_runs(distinct: DataFrame, folder: str, one_in: int = ONE_IN) -> DataFrame:
    """The runs that enough of a site's distinct pages have, at most ``one_in`` times as
    many as an average page has, with the site's ``groups`` and number of distinct pages.
    Runs are counted in groups of pages and summed over the site."""
    def count(group: pd.DataFrame) -> pd.DataFrame:
        tokens, page = _tokens(group["blocks"])
        suffixes, begins, pages = shared_runs(tokens, page)
        runs = run_keys(tokens, RUN)[suffixes[begins]] if len(begins) else np.zeros(0, np.uint64)
        host = np.full(len(runs), group["host"].iloc[0], object)
        return pd.DataFrame({"host": pd.Series(host, dtype=object), "run": runs.view(np.int64), "pages": pages})

    sizes = _stored(distinct.groupBy("host").agg(F.count("*").alias("site_pages"), F.first("groups").alias("groups")), f"{folder}/sizes")
    counted = (distinct.withColumn("part", F.pmod("number", "groups")).groupBy("host", "part")
               .applyInPandas(count, "host string, run long, pages long").groupBy("host", "run").agg(F.sum("pages").alias("pages")))
    return counted.where(F.col("pages") >= LEAST_PAGES).join(sizes, "host").where(_enough(one_in)).select(
        "host", "run", "site_pages", "groups")


def _large_sites(contents: DataFrame, folder: str, form: str) -> DataFrame:
    """Texts of the pages without an article on sites of several groups.  The runs on
    enough pages go back to every group."""
    distinct = contents.where("number is not null").groupBy("host", "number").agg(
        F.first("blocks").alias("blocks"), F.first("groups").alias("groups"))
    repeated = _site_runs(distinct, folder).select("host", "run", _parts())
    placed = contents.where("text is null").select(
        "page_id", "url", "blocks", "host", F.pmod(F.xxhash64("page_id", "url"), "groups").alias("part"))

    def clean(group: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        tokens, page = _tokens(group["blocks"])
        found = np.flatnonzero(np.isin(run_keys(tokens, RUN).view(np.int64), known["run"].to_numpy(np.int64)))
        found = found[page[found] == page[found + RUN - 1]]
        return _rows(group, _without(group["blocks"], covered(found, RUN, len(tokens))))

    return placed.groupBy("host", "part").cogroup(repeated.groupBy("host", "part")).applyInPandas(clean, form)


def page_text_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
