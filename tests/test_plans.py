"""Physical plans: filters reach the scan, columns are pruned, no row-at-a-time
Python UDF runs, and series work shuffles the full data only once."""

from __future__ import annotations

import re

import pytest

from quantlake.operators import indicators
from quantlake.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_columns_are_pruned(no_aqe, small_dir):
    df = jobs.bars_for_symbols_job(no_aqe, small_dir)
    scans = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line and "symbol_id" in line]
    assert scans and not any("created_at" in scan for scan in scans)


@pytest.mark.parametrize("name", ["technical_indicators", "clean_bar_messages", "run_backtests", "preprocess",
                                  "normalize_news_messages", "align_prices"])
def test_no_row_at_a_time_python(no_aqe, small_dir, name):
    plan = plan_text(getattr(jobs, f"{name}_job")(no_aqe, small_dir))
    assert "BatchEvalPython" not in plan


def test_indicators_shuffle_the_full_data_once(no_aqe, small_dir):
    plan = plan_text(indicators.indicators(jobs.daily_series_of(no_aqe, small_dir)))
    lines = plan.splitlines()
    repartitions = [i for i, line in enumerate(lines) if "REPARTITION_BY_COL" in line]
    unfiltered = [i for i in repartitions if not re.search(r"Filter \(?\(?_block#\d+L < _last_block", lines[i + 1])]
    assert len(unfiltered) == 1, "only the main layout shuffle may carry every row"
