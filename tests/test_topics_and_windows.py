"""Trending terms, newest feature windows and quantiles of large groups, against
plain Python.  All rows and texts here are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from quantlake.operators.forecast import latest_windows
from quantlake.operators.series import exact_quantiles
from quantlake.operators.topics import trending_topics


def test_trending_terms_of_a_small_week(spark):
    days = [datetime(2024, 3, 1, 9), datetime(2024, 3, 2, 9), datetime(2024, 3, 9, 23, 59)]
    news = spark.createDataFrame(
        [(days[0], "Rate cut", "rate cut!"), (days[0], "Oil", None), (days[1], "RATE-cut", "Oil"), (days[2], "oil", "")],
        "arrival_ts timestamp, title string, content string")
    got = {(str(r["day"]), r["term"]): (r["rank"], r["n_articles"], r["share"], r["base_share"])
           for r in trending_topics(news).collect()}
    assert got[("2024-03-01", "rate cut")] == (5, 1, 0.5, 0.0)
    assert got[("2024-03-01", "cut")][0] == 1 and ("2024-03-01", "cut rate") in got
    assert got[("2024-03-02", "cut oil")] == (1, 1, 1.0, 0.0)
    assert got[("2024-03-02", "rate")][2:] == (1.0, 0.5)
    # Seven days before 9 March reach back to the 2nd, where every article had "oil".
    assert not [k for k in got if k[0] == "2024-03-09"]


def test_newest_window_ends_at_the_newest_row(spark):
    start = datetime(2024, 1, 1)
    rows = [(t, start + timedelta(days=i), [float(i), 1.0]) for t, n in (("A", 30), ("B", 5), ("C", 4)) for i in range(n)]
    df = spark.createDataFrame(rows, "ticker string, ts timestamp, features array<double>")
    got = {r["ticker"]: [f[0] for f in r["window"]] for r in latest_windows(df, 5).collect()}
    assert got == {"A": [25.0, 26.0, 27.0, 28.0, 29.0], "B": [0.0, 1.0, 2.0, 3.0, 4.0]}


@pytest.mark.parametrize("accuracy", [200, 10_000])
def test_quantiles_of_groups_beyond_the_accuracy(spark, accuracy):
    rng = random.Random(3)
    groups = {"spread": [rng.gauss(0, 1) for _ in range(20_001)], "ties": [float(rng.randint(0, 3)) for _ in range(9_000)],
              "constant": [0.0] * 5_000, "tail": [10.0 ** rng.uniform(-9, 9) for _ in range(3_002)], "two": [1.0, 2.0]}
    df = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g string, x double").repartition(7)
    qs = [0.0, 0.05, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r["_q"] for r in exact_quantiles(df, ["g"], "x", qs, accuracy=accuracy).collect()}
    for g, xs in groups.items():
        assert got[g] == pytest.approx(np.quantile(xs, qs).tolist(), rel=1e-12, abs=1e-15), g
