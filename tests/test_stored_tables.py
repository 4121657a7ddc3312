"""Stored tables: splits, run records, dated extracts and news files come back as
they were written.  All rows and texts here are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quantlake.plans import jobs
from quantlake.sources import news as news_sources
from quantlake.sources.sinks import write_splits
from quantlake.sources.tables import read_splits


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_splits_come_back_as_saved(spark, tmp_path, kind):
    saved = spark.createDataFrame(
        [("A", datetime(2024, 1, 1, 0, 0, 0, 123456), "train", 0.1 + 0.2), ("A", datetime(2024, 1, 2), "val", None),
         ("B", datetime(2024, 1, 1), "train", -1e-17)], "ticker string, ts timestamp, split string, close double")
    write_splits(saved, f"{tmp_path}/{kind}", kind)  # no test rows: that data set exists, empty
    got = read_splits(spark, str(tmp_path))
    assert got.dtypes == saved.dtypes
    assert rows_of(got, *saved.columns) == rows_of(saved, *saved.columns)
    assert rows_of(read_splits(spark, str(tmp_path), ["B"]), "ticker") == [("B",)]


def test_missing_split_fails_by_name(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/parquet/split=train")
    spark.range(1).write.csv(f"{tmp_path}/csv/split=val")
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        read_splits(spark, str(tmp_path))


def test_both_formats_hold_the_training_set(spark, tiny_dir):
    as_parquet, as_csv = (jobs.read_splits_job(spark, tiny_dir, kind=kind) for kind in ("parquet", "csv"))
    assert as_parquet.dtypes == as_csv.dtypes and as_parquet.count() > 0
    assert as_parquet.count() == as_csv.count() == as_parquet.intersectAll(as_csv).count()


def test_snapshot_rerun_replaces_only_its_date(spark, tiny_dir, tmp_path):
    path = f"{tmp_path}/snapshots"
    sizes = [jobs.export_price_snapshot_job(spark, tiny_dir, date, path).count()
             for date in ("2025-01-01", "2025-01-02", "2025-01-01")]
    assert sizes[0] == sizes[1] == sizes[2] > 0
    assert spark.read.parquet(path).count() == 2 * sizes[0]


def test_run_records_are_appended(spark, tiny_dir, tmp_path):
    path = f"{tmp_path}/runs"
    once = jobs.record_runs_job(spark, tiny_dir, path).count()
    runs = jobs.record_runs_job(spark, tiny_dir, path)
    assert runs.count() == 2 * once > 0
    record = runs.first()
    assert record["params"] == {"model": record["model"], "symbol": record["ticker"]} and record["is_baseline"]


def test_news_files_keep_every_character(spark, tmp_path):
    titles = ['Shares "rally", again', "Two\nlines\tand a tab", "  blanks  ", "", None, 'ends in a backslash\\', '"', "tăng"]
    news = spark.createDataFrame([(str(i), t, "x") for i, t in enumerate(titles)], "id string, title string, content string")
    for kind, path in news_sources.write_news_files(news, str(tmp_path)).items():
        got = news_sources.read_news_files(spark, path)
        assert rows_of(got, *news.columns) == rows_of(news, *news.columns), kind


def test_single_article_and_unknown_kinds(spark, tmp_path):
    (tmp_path / "one.json").write_text(json.dumps({"id": "1", "title": "Only\none"}, indent=1))
    assert rows_of(news_sources.read_news_files(spark, f"{tmp_path}/one.json"), "id", "title") == [("1", "Only\none")]
    with pytest.raises(ValueError, match="unsupported"):
        news_sources.read_news_files(spark, f"{tmp_path}/one.xml")


def test_news_job_returns_every_article_in_each_kind(spark, tiny_dir):
    got = jobs.read_news_files_job(spark, tiny_dir)
    articles = jobs.normalize_news_messages_job(spark, tiny_dir).select("id", "title", "content")
    for kind in ("csv", "tsv", "json_array", "json_envelope"):
        of_kind = got.filter(F.col("file_kind") == kind).select("id", "title", "content")
        assert of_kind.count() == articles.count() == of_kind.intersectAll(articles).count(), kind


def test_rejected_bars_are_the_messages_with_a_reason(spark, tiny_dir):
    cleaned = jobs.clean_bar_messages_job(spark, tiny_dir)
    assert cleaned.filter("reject_reason IS NOT NULL").count() > 0


def test_json_arrays_hold_one_row_a_line(spark, tmp_path):
    """No line, and so no string in memory, grows with the number of rows."""
    news = spark.range(50).selectExpr("cast(id as string) id", "repeat('x', 100) title").coalesce(1)
    paths = news_sources.write_news_files(news, str(tmp_path))
    for kind in ("json_array", "json_envelope"):
        assert spark.read.text(paths[kind]).selectExpr("max(length(value))").first()[0] < 200
        assert rows_of(news_sources.read_news_files(spark, paths[kind]), "id", "title") == rows_of(news, "id", "title")
