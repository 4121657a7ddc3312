"""Ordered per-series processing that never puts a whole series in one task.

Indicators, fills, splits and backtests are defined over the rows of each
series (ticker) in time order.  A plain ``Window.partitionBy("ticker")`` sends
every row of a ticker to one task, so one very long or hot series becomes one
huge task.  ``layout`` instead numbers the rows of each series and cuts the
series into blocks of ``block_rows`` positions:

1. Rows are counted per series and time chunk (a month by default).  This is a
   small aggregate with map-side combining; a running sum over the chunk counts
   of each series gives every chunk its first position.  The counts table has
   one row per series and chunk, so its size depends on the time span, not on
   how many rows a chunk holds.
2. Knowing its first position, every chunk goes, in one shuffle hash-partitioned
   by (series, block), to the blocks ``_block = _pos div block_rows`` its rows
   own, and to the next block when its rows fall in the last ``halo``
   positions of a block.  There each row gets its global 0-based position
   ``_pos`` = chunk offset + rank inside the chunk; rows a block does not need
   are dropped.  Halo copies are flagged ``_own = false``, so bounded
   look-back frames of up to ``halo + 1`` rows are exact inside each block.

Windows then use ``Window.partitionBy(*keys, "_block").orderBy("_pos")``; all
such windows share one exchange and one sort.  Quantities that run over the
whole series (running sums, maxima, last non-null values) add a carry from
earlier blocks, computed on a table of one row per block.  Series shorter than
``block_rows`` are one block with no copies.  The result is the same for any
block size; tests check this with tiny blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.session import cut_lineage

BLOCK_ROWS = 1 << 16
POS, BLOCK, OWN, N_SERIES, LAST_BLOCK = "_pos", "_block", "_own", "_n_series", "_last_block"
LAYOUT_COLUMNS = (POS, BLOCK, OWN, N_SERIES, LAST_BLOCK)


def layout(df: DataFrame, keys: Sequence[str] = ("ticker",), order: Sequence[str] = ("ts",),
           halo: int = 0, block_rows: int = BLOCK_ROWS, chunk: str = "month") -> DataFrame:
    """Add ``_pos``, ``_block``, ``_own`` and ``_n_series`` (rows in the series)
    to ``df``; see the module docstring.

    The chunk offsets come from a small aggregate; each chunk's rows are then
    sent, in one shuffle on (series, block), to every block they can belong to
    (as owner or halo copy) and numbered there.  ``keys`` and ``order``
    together must be unique.  ``order[0]`` must be a timestamp; ``chunk`` (a
    ``date_trunc`` unit) should hold many rows, so that the offsets stay small,
    but fewer than a block: a month suits series with up to one row a minute.
    ``halo`` must not exceed ``block_rows``.
    """
    keys, order = list(keys), list(order)
    if halo > block_rows:
        raise ValueError("halo must not exceed block_rows")
    base = df.withColumn("_chunk", F.date_trunc(chunk, F.col(order[0])))
    counts = base.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    b = F.lit(block_rows)
    offsets = (counts
               .withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .withColumn(N_SERIES, F.sum("_n").over(Window.partitionBy(*keys)))
               .withColumn(LAST_BLOCK, F.floor((F.col(N_SERIES) - 1) / b))
               .withColumn("_blocks", F.sequence(F.floor(F.col("_off") / b),
                                                 F.floor((F.col("_off") + F.col("_n") - 1 + halo) / b)))
               .drop("_n"))
    x = base.join(offsets, [*keys, "_chunk"]).withColumn(BLOCK, F.explode("_blocks")).drop("_blocks")
    x = x.repartition(*keys, BLOCK)
    # _last_block depends only on the series; naming it here lets filters on it
    # (see before_last_block) run before the shuffle.
    in_chunk = Window.partitionBy(*keys, BLOCK, "_chunk", LAST_BLOCK).orderBy(*order)
    x = x.withColumn(POS, F.col("_off") + F.row_number().over(in_chunk) - F.lit(1)).drop("_chunk", "_off")
    start = F.col(BLOCK) * b
    x = x.filter((F.col(POS) >= start - halo) & (F.col(POS) < start + b))
    return x.withColumn(OWN, F.col(POS) >= start)


def ordered(keys: Sequence[str]) -> Window:
    """Rows of one block in series order."""
    return Window.partitionBy(*keys, BLOCK).orderBy(POS)


def trailing(keys: Sequence[str], n: int) -> Window:
    """This row and up to ``n - 1`` earlier rows."""
    return ordered(keys).rowsBetween(-(n - 1), 0)


def strictly_before(keys: Sequence[str], n: int) -> Window:
    """Up to ``n`` rows strictly before this row."""
    return ordered(keys).rowsBetween(-n, -1)


def owned(df: DataFrame) -> DataFrame:
    """Drop halo copies and the layout columns."""
    return df.filter(F.col(OWN)).drop(*LAYOUT_COLUMNS)


def before_last_block(x: DataFrame) -> DataFrame:
    """Rows of every block except each series' last: the only blocks whose
    summaries later blocks need.  The condition uses columns fixed before the
    layout's shuffle, so Spark filters before shuffling; series that fit in
    one block contribute nothing."""
    return x.filter(F.col(BLOCK) < F.col(LAST_BLOCK))


def after_first_block(x: DataFrame) -> DataFrame:
    """Rows of every block except the first: the blocks whose summaries earlier
    blocks need for carries that look forward in time."""
    return x.filter(F.col(BLOCK) > 0)


def carry(df: DataFrame, keys: Sequence[str], sums: dict | None = None, maxes: dict | None = None,
          last_before: dict | None = None, first_after: dict | None = None,
          source: DataFrame | None = None, derive=None) -> DataFrame:
    """Whole-series quantities for every row of ``df`` (a layout frame).

    * ``sums``        {out: column}: running sum up to and including the row
    * ``maxes``       {out: column}: running maximum up to and including the row
    * ``last_before`` {out: column}: struct(pos, value) of the nearest non-null
      value at or before the row
    * ``first_after`` {out: column}: the same at or after the row

    Each is the block-local window value combined with a carry from earlier
    (or later) blocks.  The block summaries are computed from ``source``
    (default ``df``), the bare layout frame, on which the function ``derive``
    recreates any input column that ``df`` computed with window functions.
    Only blocks that other blocks need are summarised, and they are selected
    before ``derive`` runs.
    """
    keys = list(keys)
    sums, maxes = sums or {}, maxes or {}
    last_before, first_after = last_before or {}, first_after or {}
    if not (sums or maxes or last_before or first_after):
        return df
    own = F.col(OWN)
    upto = ordered(keys).rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy(*keys, BLOCK).orderBy(F.col(POS).desc()).rowsBetween(Window.unboundedPreceding, 0)

    def tagged(c):
        return F.when(own & F.col(c).isNotNull(), F.struct(F.col(POS).alias("pos"), F.col(c).alias("value")))

    def pair(c):
        return F.struct(F.col(POS).alias("pos"), F.col(c).alias("value"))

    local = {}
    for out, c in sums.items():
        local[out] = F.sum(F.when(own, F.col(c))).over(upto)
    for out, c in maxes.items():
        local[out] = F.max(F.when(own, F.col(c))).over(upto)
    for out, c in last_before.items():
        local[out] = F.last(tagged(c), ignorenulls=True).over(upto)
    for out, c in first_after.items():
        local[out] = F.last(tagged(c), ignorenulls=True).over(back)
    x = df.select("*", *[v.alias(k) for k, v in local.items()])

    src = source if source is not None else df

    def prepared(blocks: DataFrame) -> DataFrame:
        # Whole blocks are removed before ``derive`` runs, so its windows are unaffected.
        return derive(blocks) if derive else blocks

    forward = [F.sum(c).alias(o) for o, c in sums.items()] + [F.max(c).alias(o) for o, c in maxes.items()] + [
        F.max_by(pair(c), F.when(F.col(c).isNotNull(), F.col(POS))).alias(o) for o, c in last_before.items()]
    if forward:
        blocks = prepared(before_last_block(src)).filter(own).groupBy(*keys, BLOCK).agg(*forward)
        upto_b = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, 0)
        cum = ([F.sum(o).over(upto_b).alias(f"_c_{o}") for o in sums] +
               [F.max(o).over(upto_b).alias(f"_c_{o}") for o in maxes] +
               [F.last(o, ignorenulls=True).over(upto_b).alias(f"_c_{o}") for o in last_before])
        # The totals up to block b are the carry of block b + 1.
        carries = blocks.select(*keys, (F.col(BLOCK) + 1).alias(BLOCK), *cum)
        x = x.join(carries, [*keys, BLOCK], "left")
    if first_after:
        later_src = prepared(after_first_block(src)).filter(own).groupBy(*keys, BLOCK).agg(*[
            F.min_by(pair(c), F.when(F.col(c).isNotNull(), F.col(POS))).alias(o) for o, c in first_after.items()])
        from_b = Window.partitionBy(*keys).orderBy(F.col(BLOCK).desc()).rowsBetween(Window.unboundedPreceding, 0)
        later = later_src.select(*keys, (F.col(BLOCK) - 1).alias(BLOCK), *[
            F.last(o, ignorenulls=True).over(from_b).alias(f"_c_{o}") for o in first_after])
        x = x.join(later, [*keys, BLOCK], "left")
    for out in sums:
        x = x.withColumn(out, F.col(out) + F.coalesce(F.col(f"_c_{out}"), F.lit(0)))
    for out in maxes:
        x = x.withColumn(out, F.greatest(F.col(out), F.col(f"_c_{out}")))
    for out in [*last_before, *first_after]:
        x = x.withColumn(out, F.coalesce(F.col(out), F.col(f"_c_{out}")))
    return x.drop(*[f"_c_{o}" for o in local])


def number_rows(df: DataFrame, order: Sequence[str], out: str = "rank") -> DataFrame:
    """``df`` with ``out``, the 1-based position of each row in ``order``,
    computed without a one-partition window.

    A range-partitioned sort leaves every partition holding one contiguous,
    sorted slice of the data.  Each row records its partition and its place in
    it; the slices are counted, and a running sum over the counts (one row per
    partition, so bounded by the partition count, never by the data) gives
    every slice its first position, broadcast back to the rows.

    The rows are stored with their partition and place before they are counted:
    sorted again, they could be cut into other slices, and rows would then be
    lost or share a number.
    """
    part, local, size, start = "_part", "_local", "_size", "_start"
    pid = F.spark_partition_id().cast("long")
    placed = cut_lineage(df.orderBy(*order).select(
        "*", pid.alias(part), (F.monotonically_increasing_id() - F.shiftleft(pid, 33)).alias(local)))
    starts = placed.groupBy(part).agg(F.count(F.lit(1)).alias(size)).select(
        part, (F.sum(size).over(Window.orderBy(part)) - F.col(size)).alias(start))
    return placed.join(F.broadcast(starts), part).select(
        (F.col(start) + F.col(local) + 1).cast("long").alias(out), *df.columns)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                    out: str = "_q", accuracy: int = 10_000, salts: int = 8) -> DataFrame:
    """Interpolated quantiles ``qs`` of the non-NULL ``value`` per group of
    ``keys``, as one array column ``out`` (the same numbers as Spark's exact
    ``percentile``), without holding a group's values in one task.

    Approximate quantiles, whose rank error is at most ``1 / accuracy`` of the
    group, first enclose each wanted value in a narrow range.  Then every task
    merges its rows: equal values inside a range become one row with a count, and
    all rows between two ranges become another.  Only these few rows are shuffled
    and counted up to the wanted ranks.  Groups of up to ``accuracy`` rows skip the
    ranges.  Where the ranges can't be broadcast, ``salts`` tasks share a group.
    Groups without a value are absent.
    """
    keys, v, n = list(keys), F.col(value), F.col("_n")
    margin = 5.0 / accuracy
    edges = [max(q - margin, 0.0) for q in qs] + [min(q + margin, 1.0) for q in qs]
    values = df.filter(v.isNotNull()).select(*keys, value)
    bounds = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                       F.percentile_approx(v, edges, accuracy).alias("_edges"))
    bounds = bounds.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    low, high = ([F.col("_edges")[i] for i in side] for side in (range(len(qs)), range(len(qs), 2 * len(qs))))
    near = reduce(or_, [(v >= a) & (v <= b) for a, b in zip(low, high)], n <= accuracy)
    gap = reduce(add, [(v > b).cast("int") for b in high])
    merged = (values.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(salts))).join(bounds, [*keys, "_salt"])
              .groupBy(*keys, "_n", F.when(near, v).alias("_near"), F.when(~near, gap).alias("_gap"))
              .agg(F.min(v).alias(value), F.count(F.lit(1)).alias("_c")))
    upto = F.col("_upto")
    ranked = merged.withColumn("_upto", F.sum("_c").over(Window.partitionBy(*keys).orderBy(value)))

    def at(rank):
        return F.max(F.when((upto > rank) & (upto - F.col("_c") <= rank), v))

    found = []
    for q in qs:
        rank = F.lit(float(q)) * (n - 1)
        lo, hi = F.floor(rank), F.ceil(rank)
        found.append(F.when(lo == hi, at(lo)).otherwise((hi - rank) * at(lo) + (rank - lo) * at(hi)))
    return ranked.groupBy(*keys, "_n").agg(F.array(*found).alias(out)).select(*keys, out)
