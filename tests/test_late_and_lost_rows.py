"""No row is lost: numbering across partitions, files that arrive out of order,
and columns missing from an export."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quantlake.operators.series import number_rows
from quantlake.plans import jobs
from quantlake.sources.tables import read_table
from quantlake.streaming import news
from quantlake.streaming.runner import run_available, write_batch


def test_numbering_keeps_every_row(spark):
    # Several slices, and a column that the counting of rows alone would not read.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    n = 400_000
    rows = (spark.range(n, numPartitions=9).select(F.sha2(F.col("id").cast("string"), 256).alias("name"),
                                                   F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("other")))
    got = number_rows(rows, ["name"]).agg(
        F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank"), F.count_distinct("name"),
        F.max(F.length("other"))).first()
    spark.conf.unset(setting)
    assert tuple(got) == (n, n, 1, n, n, 89)


def _stream_files(spark, folder, frames):
    """One file for each frame, streamed one by one in that order."""
    for i, frame in enumerate(frames):
        frame.coalesce(1).write.parquet(f"{folder}/in/{i}")
    return (spark.readStream.schema(frames[0].schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(f"{folder}/in"))


def _run(spark, stream, folder):
    run_available(stream, lambda batch, i: write_batch(batch, f"{folder}/out", i), f"{folder}/ckpt")
    return spark.read.parquet(f"{folder}/out").collect()


def test_late_articles_are_kept_and_copies_go(spark, tmp_path):
    noon = datetime(2024, 3, 5, 12)

    def article(i, title, hours):
        at = noon + timedelta(hours=hours)
        return (str(i), title, "text", "s", "GENERAL", at, "u", at)

    frames = [[article(i, f"title {i}", 0) for i in range(5)], [article(9, "title 9", 50)],
              [article(10 + i, f"late {i}", -30) for i in range(5)] + [article(20, "title 1", -3), article(21, "title 2", -40)]]
    stream = _stream_files(spark, str(tmp_path), [spark.createDataFrame(f, news.NEWS_SCHEMA) for f in frames])
    kept = sorted(int(r.id) for r in _run(spark, news.dedup_news_stream(stream), str(tmp_path)))
    assert kept == [0, 1, 2, 3, 4, 9, 10, 11, 12, 13, 14, 21]


def test_late_facts_are_counted(spark, tmp_path):
    def facts(first, day):
        return spark.createDataFrame(
            [(first + i, "ABC", datetime(2024, 3, day, 9, i), 0.5, "POSITIVE", "t") for i in range(10)],
            "sentiment_id long, ticker string, ts timestamp, sentiment_score double, sentiment_label string, text_snippet string")

    stream = _stream_files(spark, str(tmp_path), [facts(0, 9), facts(10, 20), facts(20, 9)])
    updates = _run(spark, news.running_daily_sentiment_stream(stream), str(tmp_path))
    assert len(updates) == 30 and max(r.daily_count for r in updates if r.day.day == 9) == 20


def test_missing_column_is_named(spark, tiny_dir, tmp_path):
    read_table(spark, tiny_dir, "ohlcv_daily").drop("volume").write.parquet(str(tmp_path / "ohlcv_daily.parquet"))
    with pytest.raises(ValueError, match="volume"):
        jobs.load_daily_bars_job(spark, str(tmp_path))


def test_one_state_holds_all_days_of_a_year(spark, tmp_path):
    rows = [(i, "ABC", datetime(2024, 1, 1) + timedelta(days=i % 90), 0.5, "POSITIVE", None) for i in range(180)]
    facts = spark.createDataFrame(
        rows, "sentiment_id long, ticker string, ts timestamp, sentiment_score double, sentiment_label string, text_snippet string")
    query = (news.running_daily_sentiment_stream(_stream_files(spark, str(tmp_path), [facts])).writeStream.format("noop")
             .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    query.awaitTermination()
    states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert max(states) == 1
