"""Which symbols each article mentions, by ticker or by name, for symbol tables of any size.

A text is turned into all runs of as many words as some ticker or name has, and these
runs are joined with the symbols.  The work grows with the texts and not with texts times
symbols, and a table of symbols too large for one machine is joined by shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
FIELDS = {"symbol": "in_tag", "title": "in_title", "content": "in_content"}


def words_of(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def symbol_terms(symbols: DataFrame) -> DataFrame:
    """The words of every symbol's ticker, as written, and of its name in lower case."""
    terms = F.explode(F.array(
        F.struct(F.lit("ticker").alias("kind"), words_of(F.col("ticker")).alias("words")),
        F.struct(F.lit("name").alias("kind"), words_of(F.lower("name")).alias("words"))))
    return (symbols.select("symbol_id", "ticker", terms.alias("t")).where(F.size("t.words") > 0)
            .select("symbol_id", "ticker", "t.kind", F.size("t.words").alias("n"), F.concat_ws(" ", "t.words").alias("term")))


def runs_of(words: Column, n: int) -> Column:
    """All runs of ``n`` consecutive words."""
    starts = F.sequence(F.lit(1), F.size(words) - (n - 1))
    return F.when(F.size(words) >= n, F.transform(starts, lambda i: F.concat_ws(" ", F.slice(words, i, n)))).otherwise(
        F.array().cast("array<string>"))


def word_runs(words: Column, lengths: list[int]) -> Column:
    """All runs of the given numbers of words, each once."""
    return F.array_distinct(F.flatten(F.array(*[runs_of(words, n) for n in lengths] or [runs_of(words, 1)])))


def link_news(articles: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row per article id and symbol mentioned in any article of that id, telling
    whether it occurs in the ``symbol``, ``title`` or ``content`` of one of them.

    All words of a ticker must stand in a field in their own case, or all words of a name
    in any case, one after the other, whatever separates them."""
    terms = symbol_terms(symbols)
    # Few numbers: how many words tickers and names have.
    lengths = {"ticker": [], "name": []}
    for row in terms.select("kind", "n").distinct().orderBy("kind", "n").collect():
        lengths[row["kind"]].append(row["n"])
    found = F.explode(F.array(*[
        F.struct(F.lit(field).alias("field"), F.lit(kind).alias("kind"), word_runs(F.col(f"{field}_{kind}"), n).alias("runs"))
        for field in FIELDS for kind, n in lengths.items()]))
    split = [words_of(F.lower(f) if kind == "name" else F.col(f)).alias(f"{f}_{kind}") for f in FIELDS for kind in lengths]
    runs = (articles.select("id", *split).select("id", found.alias("f"))
            .select("id", "f.field", "f.kind", F.explode("f.runs").alias("term")))
    return runs.join(terms.drop("n"), ["kind", "term"]).groupBy("id", "symbol_id").agg(
        F.first("ticker").alias("ticker"),
        *[F.bool_or(F.col("field") == field).alias(name) for field, name in FIELDS.items()])
