import math

import numpy as np
import pytest

from quantlake.llm import hard_negatives as hn


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, score int, v int, down int")


def by_hand(rows, width, k=5):
    """All scores of all anchors, sorted."""
    kept = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
            if label is not None and v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, q) in kept.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v, strict=True)), i) for i, (_, v) in kept.items() if i != a)
        for positive, p in [x for x in scored if kept[x[1]][0] == label][:k]:
            fit = [(n, i) for n, i in scored if kept[i][0] != label and 80 * -positive <= 100 * -n <= 100 * -positive]
            out |= {(a, p, rank, i, -positive, -n) for rank, (n, i) in enumerate(fit[:k], 1)}
    return out


@pytest.mark.parametrize("width", [3, 64, 70])
def test_matches_comparison_of_all_rows(spark, width, monkeypatch):
    monkeypatch.setattr(hn, "CELL_ANCHORS", 7)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(6, width))
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 6] + 0.4 * rng.normal(size=width)).tolist(), 1, 2, 3) for i in range(300)]
    rows += [(i, i % 3, rows[10][2], 1, 2, 3) for i in range(300, 330)]
    rows += [(400, None, rows[0][2], 1, 2, 3), (410, 1, None, 1, 2, 3), (420, 1, [math.nan] * width, 1, 2, 3),
             (430, 1, [None] * width, 1, 2, 3), (440, 1, [1.0], 1, 2, 3), (450, 1, [0.0] * width, 1, 2, 3)]
    df = frame(spark, rows + rows[:20])
    got = [tuple(r) for r in hn.hard_negatives(df, df.vec_id % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 300
    assert set(got) == by_hand(rows, width)


def test_same_result_when_cells_are_in_many_tasks(spark):
    rng = np.random.default_rng(4)
    rows = [(i, i % 3, (1 + rng.normal(size=8)).tolist(), 1, 2, 3) for i in range(120)]
    df = frame(spark, rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {tuple(r) for r in hn.hard_negatives(df, df.vec_id % 10 == 0).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == by_hand(rows, 8) and got


def test_empty_and_single_tables(spark):
    df = frame(spark, [(0, 1, [0.5, 0.1], 1, 2, 3)])
    assert hn.hard_negatives(df, df.vec_id % 10 == 0).count() == 0
    assert hn.hard_negatives(df.limit(0), df.vec_id % 10 == 0).count() == 0


def test_bounds_hold_every_score_and_rule_most_rows_out():
    rng = np.random.default_rng(3)
    rows = np.floor(256 * rng.normal(size=(2000, 64)) / 8)
    anchors = rows[:20]
    low, high = hn.score_bounds(anchors, hn.encode(rows))
    scores = anchors @ rows.T
    assert ((low <= scores) & (scores <= high)).all()
    assert (high < 0.8 * np.diag(scores)[:, None]).mean() > 0.5
