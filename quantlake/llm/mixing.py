"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source gets a target, a number of words: the wanted total is shared by
weight, a source is repeated at most ``most_passes`` times, and what such a
source cannot take is shared among the others.

The total is then dealt in blocks of equal length.  Each block goes to the
source with the highest quotient weight / (2 * blocks so far + 1), and each
source's blocks go to its shards the same way, so every shard has a whole number
of blocks to fill.  A shard is about ``SHARD_ROWS`` documents, which the seed puts
in order.  It takes whole passes first and then the blocks that come first in this
order, so documents stay whole but for the one in which a shard's last block
ends; of that, the mix takes the beginning.  The same input and seed give the same mix.

NULL text has no words and takes none.  A NULL source is a source of its own.
Repeated rows are documents of their own, each with its own share.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm.words import WORD, pieces, split_words
from quantlake.session import cut_lineage

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 64
SHARD_ROWS = 2000
SEED = 17


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most_passes: float = MOST_PASSES) -> list[float]:
    """Words wanted from each source; their sum is ``total`` if the sources can give it."""
    out, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size and weights[i]]
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most_passes * sizes[i]]
        for i in full or open_:
            out[i] = float(most_passes * sizes[i]) if full else weights[i] * unit
        total -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def sainte_lague(weights: Sequence[float], seats: int) -> list[int]:
    """Seats for each weight by highest quotient weight / (2 * seats + 1), ties to
    the earlier one.  Starting from rounded shares, which the rule gives for
    nearly the same number of seats, only the difference is dealt one by one."""
    total = float(sum(weights))
    if total <= 0:
        return [0] * len(weights)
    won = [max(0, int(np.ceil(w * seats / total - 0.5))) for w in weights]
    missing = seats - sum(won)
    step = 1 if missing > 0 else -1

    def quotient(i: int) -> tuple[float, int]:
        return (-weights[i] / (2 * won[i] + 1), i) if step > 0 else (weights[i] / (2 * won[i] - 1), -i)

    queue = [quotient(i) for i, w in enumerate(weights) if w > 0 and (step > 0 or won[i])]
    heapq.heapify(queue)
    for _ in range(abs(missing)):
        i = abs(heapq.heappop(queue)[1])
        won[i] += step
        if step > 0 or won[i]:
            heapq.heappush(queue, quotient(i))
    return won


def draw_documents(sizes: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """How often to take each of a shard's documents whole, and how many words from
    the start of one more copy, so that the sum is ``wanted``.  Only one is cut."""
    total = int(sizes.sum())
    passes, rest = divmod(wanted, total) if total else (0, 0)
    extra = np.clip(rest - (np.cumsum(sizes) - sizes), 0, sizes)
    whole = (extra == sizes) & (sizes > 0)
    return np.where(sizes > 0, passes, 0) + whole, np.where(whole, 0, extra)


def mix(docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float] = WEIGHTS,
        total_share: float = TOTAL_SHARE, most_passes: int = MOST_PASSES, block: int = BLOCK_WORDS,
        seed: int = SEED, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """What the mix takes from every row of ``docs``.

    ``weights`` maps sources to weights, or is a cycle of weights for the sources
    in code point order, NULL last.  Returns ``doc_id``, ``size`` (its words),
    ``source_size``, ``target`` (both of its source), ``passes`` (whole copies),
    ``extra`` (words from the start of one more copy) and ``taken`` (words in all).  The per-source totals pass through the driver;
    there is one row for each source.
    """
    sized = cut_lineage(docs.select(
        docs[key].alias("doc_id"), docs[source].cast("string").alias("source"),
        F.coalesce(F.regexp_count(docs[text].cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    totals = sorted(((r.source, r.size, r.n) for r in sized.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    names, sizes = [r[0] for r in totals], [r[1] for r in totals]
    by_source = ([weights.get(s, 0) for s in names] if isinstance(weights, Mapping)
                 else [weights[i % len(weights)] for i in range(len(names))])
    wanted = targets(sizes, by_source, total_share * sum(sizes), most_passes)
    blocks = sainte_lague(wanted, round(sum(wanted) / block))
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(s, size, -(-n // SHARD_ROWS), float(w), b) for (s, size, n), w, b in zip(totals, wanted, blocks, strict=True)],
        "name string, source_size long, shards long, target double, blocks long")
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "order", F.xxhash64("doc_id", "size", F.lit(seed))).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), "shards"))

    def share(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        quota = sainte_lague(shards["words"].tolist(), int(shards["blocks"].iloc[0]))
        return shards.assign(quota=quota)[["name", "shard", "quota"]]

    quotas = (placed.groupBy("name", "shard", "blocks").agg(F.sum("size").alias("words"))
              .groupBy("name").applyInPandas(share, "name string, shard long, quota long"))

    def draw(rows: pd.DataFrame, quota: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "doc_id", "size"])
        n = rows["size"].to_numpy()
        passes, extra = draw_documents(n, min(int(quota["quota"].iloc[0]) * block, most_passes * int(n.sum())))
        return rows.assign(passes=passes, extra=extra, taken=passes * n + extra)[
            ["doc_id", "size", "source_size", "target", "passes", "extra", "taken"]]

    rows = placed.select("doc_id", "size", "source_size", "target", "order", "name", "shard")
    id_type = sized.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("name", "shard").cogroup(quotas.groupBy("name", "shard")).applyInPandas(
        draw, f"doc_id {id_type}, size long, source_size long, target double, passes long, extra long, taken long")


def apply_mix(docs: DataFrame, mixed: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``: a row for
    each whole copy, and one for the beginning of a document that is cut.  Rows
    that share a key share one decision."""
    # Longer than every column of ``docs``, so these names are free.
    free = 1 + max(map(len, docs.columns))
    doc_id, copies, passes, extra = (name.ljust(free, "_") for name in ("id", "copies", "passes", "extra"))
    plan = mixed.where("taken > 0").groupBy(F.col("doc_id").alias(doc_id)).agg(F.max(F.struct("passes", "extra")).alias(copies))
    joined = docs.join(plan, docs[key].eqNullSafe(plan[doc_id])).select(
        *[docs[c] for c in docs.columns], plan[copies]["passes"].alias(passes), plan[copies]["extra"].alias(extra))

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            passes, extra = (batch.column(i).to_numpy() for i in (-2, -1))
            batch = batch.select(list(range(batch.num_columns - 2)))
            yield batch.take(pa.array(np.repeat(np.arange(len(passes)), passes)))
            some = np.flatnonzero(extra)
            if len(some):
                column = batch.column(text).take(pa.array(some))
                cut = pa.array(_beginnings(column, extra[some]), column.type)
                yield batch.take(pa.array(some)).set_column(batch.schema.get_field_index(text), text, cut)

    return joined.mapInArrow(run, docs.schema)


def _beginnings(column: pa.Array, words: np.ndarray) -> list[str]:
    """Each text up to the end of so many words."""
    w = split_words(column)
    body = w.data.tobytes()
    return [body[w.starts[first]:w.ends[first + n - 1]].decode() for first, n in zip(w.first, words, strict=False)]


def mixing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from every
    document, with sources weighing 5, 2, 1 in turn."""
    mixed = mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "passes", "extra")
