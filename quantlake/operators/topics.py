"""Trending words and phrases of the news."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def trending_topics(news: DataFrame, top: int = 20, base_days: int = 7) -> DataFrame:
    """Per day of arrival, the ``top`` terms whose share of the day's articles rose
    most above their share of the ``base_days`` days before.

    Articles are counted per day and term before any window runs, so a window
    sees at most one row per day for a term."""
    articles = news.select(F.to_date("arrival_ts").alias("day"),
                           F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("content", F.lit(""))).alias("_text"))
    number = F.unix_date("day")
    before = Window.orderBy(number).rangeBetween(-base_days, -1)  # one row per day
    totals = (articles.groupBy("day").agg(F.count(F.lit(1)).alias("_all"))
              .withColumn("_base_all", F.sum("_all").over(before)))
    words = F.col("_words")
    # The last word has no follower: its pair is NULL and left out.
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    terms = F.array_distinct(F.array_compact(F.concat(words, pairs)))
    counts = (articles.withColumn("_words", F.regexp_extract_all(F.lower("_text"), F.lit(WORD), F.lit(0)))
              .select("day", F.explode(terms).alias("term"))
              .groupBy("day", "term").agg(F.count(F.lit(1)).alias("n_articles")))
    earlier = Window.partitionBy("term").orderBy(number).rangeBetween(-base_days, -1)
    base = F.coalesce(F.sum("n_articles").over(earlier), F.lit(0))
    shares = (counts.withColumn("_base", base).join(totals, "day")
              .withColumn("share", F.col("n_articles") / F.col("_all"))
              .withColumn("base_share", F.coalesce(F.col("_base") / F.col("_base_all"), F.lit(0.0)))
              .withColumn("rise", F.col("share") - F.col("base_share")).filter(F.col("rise") > 0))
    steepest = Window.partitionBy("day").orderBy(F.desc("rise"), F.desc("n_articles"), "term")
    return (shares.withColumn("rank", F.row_number().over(steepest)).filter(F.col("rank") <= top)
            .select("day", "rank", "term", "n_articles", "share", "base_share", "rise"))
