"""Hard negatives for contrastive training: rows of other labels that score nearly
as high with an anchor as its positives do.

Vectors are turned into integers, and a score is the integer inner product with the
anchor.  To compute few of these, every row also keeps one bit for each axis of a
random rotation: the sign of the rotated vector there.  These signs, as a vector of
length one, are the row's code.  With the row are stored its alignment, the inner
product of vector and code, and the length of what the code leaves over.

For an anchor, bit counts give its inner product with a code, and times the
alignment this estimates the score.  The rest of the score is an inner product with
what the code leaves over, which by the Cauchy-Schwarz inequality lies in a known
interval.  Only rows whose interval reaches the wanted scores, and the best that are
sure to be among them, are scored.  The result is therefore exact.

Anchors and rows meet in the cells of a grid, each of a bounded number of anchors and
rows, and a cell reports only its best rows for each anchor.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantlake.session import cut_lineage

POSITIVES = 5
NEGATIVES = 5
LOWEST_PERCENT = 80
STEPS = 256
CELL_ROWS = 100_000
CELL_ANCHORS = 4_000
QUERY_BITS = 6
SEED = 7
_AT_ONCE = 1 << 20


@lru_cache(maxsize=4)
def rotation(width: int, seed: int = SEED) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """The last axis as 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    words[..., :packed.shape[-1]] = packed
    return words.view(np.uint64)


class Coded(NamedTuple):
    """Signs of the rotated vectors, inner product of each vector and its code,
    length of the rest, and length of the vector."""

    signs: np.ndarray
    alignment: np.ndarray
    rest: np.ndarray
    length: np.ndarray


def encode(vectors: np.ndarray) -> Coded:
    turned = vectors @ rotation(vectors.shape[1])
    alignment, length = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]), np.linalg.norm(turned, axis=1)
    return Coded(pack_bits(turned > 0), alignment, np.sqrt(np.maximum(length**2 - alignment**2, 0)), length)


def score_bounds(anchors: np.ndarray, rows: Coded) -> tuple[np.ndarray, np.ndarray]:
    """The interval in which each anchor's score with each row lies.

    The rotated anchor is rounded to a few bits an axis, so that its inner product
    with the codes is a sum of bit counts; what rounding leaves over widens the interval.
    """
    width = anchors.shape[1]
    turned = anchors @ rotation(width)
    least = turned.min(axis=1, keepdims=True)
    step = np.maximum(turned.max(axis=1, keepdims=True) - least, 1e-9) / ((1 << QUERY_BITS) - 1)
    levels = np.rint((turned - least) / step).astype(np.int64)
    rounded = least + step * levels
    ones = np.bitwise_count(rows.signs).sum(axis=1, dtype=np.int64)
    weighted = np.zeros((len(anchors), len(ones)))
    for bit in range(QUERY_BITS):
        plane = pack_bits(levels >> bit & 1)
        for word in range(plane.shape[1]):
            weighted += np.bitwise_count(plane[:, None, word] & rows.signs[:, word]) * float(1 << bit)
    with_code = (2 * (least * ones + step * weighted) - rounded.sum(axis=1, keepdims=True)) / np.sqrt(width)
    off = np.linalg.norm(turned - rounded, axis=1, keepdims=True)
    length = np.linalg.norm(turned, axis=1, keepdims=True)
    across = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(with_code) - off, 0)**2, 0))
    around = rows.alignment * off + rows.rest * across + 1e-9 * length * rows.length + 1e-6
    return rows.alignment * with_code - around, rows.alignment * with_code + around


def kth(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of each row, or minus infinity."""
    return np.partition(values, -k, axis=1)[:, -k, None] if values.shape[1] >= k else np.full((len(values), 1), -np.inf)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _search(same_label: bool, k: int, lowest: int):
    """Compare the anchors and rows of one cell.  Each anchor has a list of positives,
    whose scores limit what is wanted; a NULL score sets no limit."""

    def run(asked: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(rows):
            vectors, ids, labels = _matrix(rows["v"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            signs = np.frombuffer(b"".join(rows["signs"].to_pylist()), np.uint64).reshape(len(rows), -1)
            coded = Coded(signs, *[rows[x].to_numpy() for x in ("alignment", "rest", "length")])
            anchors, own, own_label = _matrix(asked["q"]), asked["anchor_id"].to_numpy(), asked["anchor_label"].to_numpy()
            positives = asked["positives"].to_pylist()
            some = max(1, _AT_ONCE // len(rows))
            for a in range(0, len(asked), some):
                low, high = score_bounds(anchors[a:a + some].astype(float), coded)
                fit = ((own_label[a:a + some, None] == labels) == same_label) & (own[a:a + some, None] != ids)
                for j in range(max(map(len, positives[a:a + some]))):
                    wanted = [p[j] if j < len(p) else None for p in positives[a:a + some]]
                    top = np.array([[np.nan if p is None else np.inf if p["score"] is None else p["score"]] for p in wanted])
                    least = np.where(np.isinf(top), -np.inf, top * lowest / 100)
                    sure = fit & (low >= least) & (high <= top)
                    enough = np.maximum(least, kth(np.where(sure, low, -np.inf), k))
                    at, row = np.nonzero(fit & (high >= enough - 1e-6) & (low <= top))
                    score = np.einsum("ij,ij->i", anchors[a + at], vectors[row])
                    top, least = top[at, 0], least[at, 0]
                    good = np.isinf(top) | ((100 * score >= np.nan_to_num(top * lowest)) & (score <= top))
                    at, row, score = at[good], row[good], score[good]
                    order = np.lexsort((ids[row], -score, at))
                    at, row, score = at[order], row[order], score[order]
                    first = np.arange(len(at)) - np.searchsorted(at, at) < k
                    out += [(own[a + i], wanted[i]["id"], wanted[i]["score"], r, s) for i, r, s in zip(
                        at[first].tolist(), ids[row[first]].tolist(), score[first].tolist(), strict=True)]
        columns = zip(*out, strict=True) if out else [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns],
                        ["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest_percent: int = LOWEST_PERCENT, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels that score at most as high as the positive
    and at least ``lowest_percent`` of it.  Ties go to the smaller id.

    Each component x becomes floor(256 x).  Labels are integers.  Rows take no part if
    their id, label, vector or a component is NULL, a component is not finite, or the
    vector is of another length than most.  Of rows that share an id, the one with the
    smallest label and vector counts.  Other columns of ``vectors`` are not used.
    """
    given = vectors.select(vectors[key].cast("long").alias("vec_id"), vectors[label].cast("long").alias("label"),
                           vectors[vector].cast("array<double>").alias("v"), is_anchor.alias("is_anchor"))
    sound = given.where("vec_id is not null and label is not null and size(v) > 0 and "
                        "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    widths = sound.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    whole = F.transform("v", lambda x: F.floor(x * STEPS).cast("long")).alias("v")
    single = (sound.where(F.size("v") == widths["width"]).select("vec_id", "label", whole, "is_anchor").groupBy("vec_id")
              .agg(F.min(F.struct("label", "v", "is_anchor")).alias("row")).select("vec_id", "row.*"))

    def code(batches):
        for batch in batches:
            if batch.num_rows:
                coded = encode(batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1).astype(float))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([x.tobytes() for x in coded.signs], pa.binary()),
                     *map(pa.array, coded[1:])], [*batch.schema.names, *Coded._fields])

    rows = cut_lineage(single.mapInArrow(code, "vec_id long, label long, v array<long>, is_anchor boolean, signs binary, "
                                               "alignment double, rest double, length double"))
    anchors = rows.where("is_anchor").select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("v").alias("q"))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    across = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-size["rows"] // CELL_ROWS))
    down = max(1, -(-size["anchors"] // CELL_ANCHORS))

    def dealt_to(key: str, cells: int) -> Column:
        # An int like the exploded numbers: Spark sends equal keys of two types to different tasks.
        return F.pmod(F.xxhash64(key), F.lit(cells)).cast("int")

    dealt = (rows.drop("is_anchor").withColumn("across", dealt_to("vec_id", across))
             .withColumn("down", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))))

    def search(asked: DataFrame, same_label: bool, k: int) -> DataFrame:
        asked = (asked.withColumn("down", dealt_to("anchor_id", down))
                 .withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))))
        found = asked.groupBy("across", "down").cogroup(dealt.groupBy("across", "down")).applyInArrow(
            _search(same_label, k, lowest_percent),
            "anchor_id long, positive_id long, positive_score long, found_id long, score long")
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    no_limit = F.expr("array(struct(cast(null as long) as id, cast(null as long) as score))")
    near = search(anchors.withColumn("positives", no_limit), True, positives)
    limits = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    return search(anchors.join(limits, "anchor_id"), False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negatives_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector among all others.  Every seventh row
    first moves to the next label, so that some near rows have another label."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", moved)
    return hard_negatives(vectors, vectors.vec_id % 100 == 0)
