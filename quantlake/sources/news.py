"""News sources: queued article messages, news-search results, feed entries
and article files."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.functions.parse import article_id, iso_to_utc, rfc2822_to_utc
from quantlake.functions.text import API_KEYWORDS, RSS_KEYWORDS, cut, strip_html, tag_symbol
from quantlake.operators.cleaning import strip

ARTICLE_COLUMNS = ["id", "title", "content", "source", "symbol", "ts", "url"]


def _blank_to_null(c):
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(""))


def normalize_news_messages(messages: DataFrame, keep_raw_time: bool = False) -> DataFrame:
    """Defaults for missing fields (title and content '', source ``unknown``,
    symbol ``GENERAL``, url ''), the ISO event time in UTC or else the arrival
    time, and a stable id when none is given."""
    x = messages.select(
        "id", F.coalesce("title", F.lit("")).alias("title"), F.coalesce("content", F.lit("")).alias("content"),
        F.coalesce(_blank_to_null("source"), F.lit("unknown")).alias("source"),
        F.coalesce(_blank_to_null("symbol"), F.lit("GENERAL")).alias("symbol"),
        F.coalesce(iso_to_utc("timestamp"), F.col("arrival_ts")).alias("ts"),
        F.coalesce("url", F.lit("")).alias("url"), "arrival_ts", F.col("timestamp").alias("_raw_ts"))
    x = x.withColumn("id", F.coalesce(_blank_to_null("id"), article_id("source", "title", "ts")))
    cols = [*ARTICLE_COLUMNS, "arrival_ts"] + (["_raw_ts"] if keep_raw_time else [])
    return x.select(*cols)


def articles_from_api(results: DataFrame, source_names: Mapping[str, str] | None = None) -> DataFrame:
    """News-search results to article messages: content is ``title. description``
    trimmed and cut to 2,000; source is the mapped name of the source id, else
    its name, else the id title-cased; time is the ISO publish time or else the
    fetch time; the symbol comes from the title."""
    title = F.coalesce(F.col("title"), F.lit(""))
    content = cut(strip(F.concat(title, F.lit(". "), F.coalesce(F.col("description"), F.lit("")))), 2000)
    sid = F.coalesce(_blank_to_null(F.col("source.id")), F.lit("unknown"))
    mapped = F.lit(None).cast("string")
    if source_names:
        mapped = F.element_at(F.create_map(*[F.lit(x) for kv in source_names.items() for x in kv]), sid)
    source = F.coalesce(mapped, _blank_to_null(F.col("source.name")), F.initcap(F.regexp_replace(sid, "-", " ")))
    x = results.select(title.alias("title"), content.alias("content"), source.alias("source"),
                       F.coalesce(iso_to_utc("publishedAt"), F.col("fetched_at")).alias("ts"),
                       tag_symbol(title, API_KEYWORDS).alias("symbol"), F.coalesce("url", F.lit("")).alias("url"))
    return x.withColumn("id", article_id("source", "title", "ts")).select(*ARTICLE_COLUMNS)


def articles_from_rss(entries: DataFrame, max_entries: int = 15, min_chars: int = 20) -> DataFrame:
    """Feed entries to article messages: the first ``max_entries`` of each fetch,
    HTML stripped, entries whose content is under ``min_chars`` dropped, the
    RFC 2822 publish (else update) time or the fetch time, the symbol from
    title and summary, and the feed as source."""
    x = entries.filter(F.col("entry_pos") < max_entries)
    title = strip_html(F.col("title"))
    summary = strip_html(F.coalesce(_blank_to_null("summary"), _blank_to_null("description"), F.lit("")))
    x = x.select("feed_url", "entry_pos", "fetched_at", "link", "published", "updated",
                 title.alias("title"), summary.alias("_summary"))
    content = strip(F.concat(F.col("title"), F.lit(". "), F.col("_summary")))
    link = strip(F.regexp_replace(strip(F.coalesce("link", F.lit(""))), r"^web:", ""))
    when = F.coalesce(_blank_to_null("published"), _blank_to_null("updated"))
    x = (x.withColumn("_content", content).filter(F.length("_content") >= min_chars)
         .select(F.col("title"), cut(F.col("_content"), 2000).alias("content"), F.col("feed_url").alias("source"),
                 tag_symbol(F.concat(F.col("title"), F.lit(" "), F.col("_summary")), RSS_KEYWORDS).alias("symbol"),
                 F.coalesce(rfc2822_to_utc(when), F.col("fetched_at")).alias("ts"), link.alias("url"),
                 "entry_pos"))
    return x.withColumn("id", article_id("source", "title", "ts")).select(*ARTICLE_COLUMNS, "entry_pos")


def news_batch(api_results: DataFrame, entries: DataFrame, per_feed: int = 5) -> DataFrame:
    """One batch from both sources, concatenated without deduplication; the
    feeds give their first ``per_feed`` entries of each fetch and every symbol
    is GENERAL."""
    api = articles_from_api(api_results).withColumn("origin", F.lit("api"))
    rss = articles_from_rss(entries, max_entries=per_feed).drop("entry_pos").withColumn("origin", F.lit("rss"))
    return api.unionByName(rss).withColumn("symbol", F.lit("GENERAL"))


def is_stale(max_age_seconds: int = 172_800, raw_time: str = "_raw_ts", processed_at: str = "arrival_ts"):
    """Whether an article's parsed time is more than ``max_age_seconds`` before
    ``processed_at``; unparseable, missing and future times are not stale."""
    age = F.unix_micros(F.col(processed_at)) - F.unix_micros(iso_to_utc(raw_time))
    return F.coalesce(age > F.lit(max_age_seconds * 1_000_000), F.lit(False))


def filter_fresh(news: DataFrame, max_age_seconds: int = 172_800, raw_time: str = "_raw_ts",
                 processed_at: str = "arrival_ts") -> DataFrame:
    """Drop stale articles."""
    return news.filter(~is_stale(max_age_seconds, raw_time, processed_at))


def prepare_text(news: DataFrame, max_len: int = 2000) -> DataFrame:
    """The text to score: ``batch_text`` = title + ' ' + content, or
    ``No content`` when blank; ``stream_text`` = title + '. ' + content cut to
    ``max_len`` characters."""
    batch = F.concat(F.col("title"), F.lit(" "), F.col("content"))
    return news.withColumn("batch_text", F.when(strip(batch) == "", F.lit("No content")).otherwise(batch)).withColumn(
        "stream_text", cut(F.concat(F.col("title"), F.lit(". "), F.col("content")), max_len))


def tag_symbols(news: DataFrame) -> DataFrame:
    """Symbol tags under both keyword lists: the search list on the title, the
    feed list on title and content."""
    return news.select("id", "arrival_ts", "title", tag_symbol(F.col("title"), API_KEYWORDS).alias("symbol_api"),
                       tag_symbol(F.concat(F.col("title"), F.lit(" "), F.col("content")), RSS_KEYWORDS)
                       .alias("symbol_rss"))


# Text tables keep quotes, line breaks and blanks.  NULL is written \N, so that it
# differs from empty text; an unquoted empty field is NULL, too.
DELIMITED = {"header": True, "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False}


def _as_array(opening: str, closing: str):
    """Encloses the JSON rows of a partition in one array, one row a line.  Rows stay in
    Arrow's memory, so that no task holds more than one batch of them."""
    def enclose(batches):
        yield pa.RecordBatch.from_pydict({"value": [opening]})
        comma = ""
        for batch in batches:
            rows = batch.column("value")
            for part in (rows[:1], rows[1:]):
                if len(part):
                    yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(comma, part, "")], ["value"])
                    comma = ","
        yield pa.RecordBatch.from_pydict({"value": [closing]})
    return enclose


def write_news_files(news: DataFrame, root: str) -> dict[str, str]:
    """Write articles as CSV, TSV, JSON arrays and enveloped JSON arrays under
    ``root``; returns the folder of each kind.  Every JSON file holds one array."""
    paths = {"csv": f"{root}/news.csv", "tsv": f"{root}/news.tsv", "json_array": f"{root}/news_array.json",
             "json_envelope": f"{root}/news_envelope.json"}
    for kind, sep in (("csv", ","), ("tsv", "\t")):
        news.write.options(**DELIMITED, quoteAll=True, sep=sep).csv(paths[kind])
    lines = news.select(F.to_json(F.struct(*news.columns), {"ignoreNullFields": "false"}).alias("value"))
    for kind, opening, closing in (("json_array", "[", "]"), ("json_envelope", '{"data": [', "]}")):
        lines.mapInArrow(_as_array(opening, closing), "value string").write.text(paths[kind])
    return paths


def read_news_files(spark: SparkSession, path: str) -> DataFrame:
    """Articles from ``.json`` (an array, a ``{"data": [...]}`` envelope or a
    single object), ``.csv`` or ``.tsv`` files; any other kind fails."""
    lower = path.lower().rstrip("/")
    if lower.endswith(".json"):
        raw = spark.read.option("multiLine", True).json(path)
        if "data" in raw.columns and raw.schema["data"].dataType.typeName() == "array":
            return raw.select(F.explode("data").alias("a")).select("a.*")
        return raw
    for ending, sep in ((".csv", ","), (".tsv", "\t")):
        if lower.endswith(ending):
            return spark.read.options(**DELIMITED, multiLine=True, sep=sep).csv(path)
    raise ValueError(f"unsupported news file kind: {path}")
