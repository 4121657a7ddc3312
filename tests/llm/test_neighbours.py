import numpy as np

from quantlake.llm import neighbours


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")


def exact(rows, k):
    sound = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows
             if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in sound:
        if q % 20 == 0:
            near = sorted((-(sound[q] * v).sum(), i) for i, v in sound.items() if i != q)[:k]
            out[q] = [(i, -s) for s, i in near]
    return out


def test_small_tables_are_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist(), 0) for i in range(70)]
    rows += [(i, rows[3][1], 0) for i in range(100, 170)]
    rows += [(200, None, 0), (220, [0.0] * 8, 0), (240, [float("nan")] * 8, 0), (260, [None] * 8, 0), (280, [1.0], 0)]
    df = frame(spark, rows)
    got = {}
    for r in neighbours.nearest(df, df.vec_id % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    want = exact(rows, 20)
    assert got.keys() == want.keys()
    for q, near in want.items():
        assert [i for i, _ in got[q]] == [i for i, _ in near]
        assert np.allclose([s for _, s in got[q]], [s for _, s in near], atol=1e-12)
    assert neighbours.nearest(df.limit(0), df.vec_id % 20 == 0).count() == 0


def test_forest_finds_most_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 8)) * 3
    rows = [(i, (centres[i % 30] + rng.normal(size=8)).tolist(), 0) for i in range(3000)]
    df = frame(spark, rows)
    found = {}
    for r in neighbours.nearest(df, df.vec_id % 20 == 0, leaf_size=100).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    want = exact(rows, 20)
    assert np.mean([len(found[q] & {i for i, _ in near}) / 20 for q, near in want.items()]) >= 0.9
