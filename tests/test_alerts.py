"""Alerts against a plain walk over all updates.  Users, prices and scores are made up."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quantlake.streaming import alerts

SCHEMA = "kind string, ticker string, event_ts timestamp, event_id long, value double"


def walk(updates, rules):
    """Every firing, found by following each rule through all updates."""
    found = []
    for kind, ticker, threshold, position in rules:
        held = False
        for u in sorted((u for u in updates if u[:2] == (kind, ticker)), key=lambda u: u[2:4]):
            holds = u[4] is not None and (u[4] > threshold if kind == "price" else u[4] < threshold)
            if holds and not held:
                found.append((kind, position, u[3]))
            held = holds
    return sorted(found)


def test_alerts_fire_once_per_crossing_and_go_on_after_a_restart(spark, tmp_path):
    rng = random.Random(2)
    start = datetime(2024, 1, 1)
    updates = [(rng.choice(["price", "sentiment"]), rng.choice("ABC"), start + timedelta(hours=i // 3), i,
                rng.choice([None, -1.0, -0.5, 0.0, 1.0, 2.0, 3.0])) for i in range(400)]
    portfolios = spark.createDataFrame([(1, "ann"), (1, "ann")], "portfolio_id long, user_id string")
    positions = spark.createDataFrame([(10, 1, " a", 1.0), (11, 1, "B", 0.5), (11, 1, "B", 0.5), (12, 9, "C", 2.0), (13, 1, "D", 1.0),
                                       (14, 1, None, 1.0), (15, 1, "A", None)],
                                      "position_id long, portfolio_id long, ticker string, average_price double")
    rules = alerts.holding_rules(portfolios, positions)
    plain = [(kind, ticker, price if kind == "price" else -0.5, position) for kind in ("price", "sentiment")
             for position, ticker, price in ((10, "A", 1.0), (11, "B", 0.5), (11, "B", 0.5), (12, "C", 2.0), (15, "A", float("inf")))]
    folder, root = str(tmp_path / "updates"), str(tmp_path / "alerts")
    for first, last in ((0, 150), (150, 300), (300, 400), (400, 400)):  # the last run finds nothing new
        if first < last:
            spark.createDataFrame(updates[first:last], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        got = alerts.trigger_alerts(spark, spark.readStream.schema(SCHEMA).parquet(folder), rules, root).collect()
        assert sorted((r.kind, r.position_id, r.event_id) for r in got) == walk(updates[:last], plain)
    assert {r.user_id for r in got if r.position_id == 12} == {None}
    messages = alerts.read_alert_messages(spark, root).collect()
    assert len(messages) == len(got) and {m.channel for m in messages} == {"alert:ann", "alert:"}
    assert {json.loads(m.payload)["event_id"] for m in messages} == {r.event_id for r in got}


def test_small_blocks_and_late_updates(spark):
    start = datetime(2024, 1, 1)
    rows = [("price", "A", start + timedelta(minutes=i), i, float(i % 4)) for i in range(50)]
    updates = spark.createDataFrame(rows, SCHEMA)
    got = {r.event_id: r.previous for r in alerts.with_previous(updates, None, block_rows=3).collect()}
    assert got == {i: float((i - 1) % 4) if i else None for i in range(50)}
    newest = updates.filter("event_id = 20").withColumn("batch", F.lit(0))
    late = {r.event_id: r.previous for r in alerts.with_previous(updates, newest).collect()}
    assert late == {i: float((i - 1) % 4) for i in range(21, 50)}


def test_moves_meet_only_thresholds_near_them(spark):
    """The same alerts as from comparing all pairs, with a fiftieth of the comparisons."""
    rng = random.Random(5)
    special = [float("inf"), float("-inf"), float("nan"), None, 0.0, -0.0, 1e300, -1e300, 5e-324, 50.0]
    values = [50 + rng.uniform(-1, 1) for _ in range(300)] + special + [rng.choice(special) for _ in range(60)]
    start = datetime(2024, 1, 1)
    rows = [(kind, "A", start + timedelta(minutes=i), i, v, values[i - 1] if i else None)
            for kind in ("price", "sentiment") for i, v in enumerate(values)]
    updates = spark.createDataFrame(rows, f"{SCHEMA}, previous double")
    thresholds = [*(i / 2 for i in range(200)), *special, 50.0]
    rules = spark.createDataFrame([(k, "A", i, "ann", t) for k in ("price", "sentiment") for i, t in enumerate(thresholds)],
                                  "kind string, ticker string, position_id long, user_id string, threshold double")
    every = updates.join(rules, ["kind", "ticker"]).filter(
        "if(kind = 'price', value > threshold and coalesce(previous <= threshold, true),"
        " value < threshold and coalesce(previous >= threshold, true))")
    want = sorted((r.kind, r.position_id, r.event_id) for r in every.collect())
    assert sorted((r.kind, r.position_id, r.event_id) for r in alerts.fired(updates, rules).collect()) == want
    steady = updates.filter("event_id between 1 and 299")
    met = alerts.crossings(steady, rules.select("kind", "ticker", "threshold").distinct())
    assert met.count() < steady.count() * len(thresholds) / 50
