"""Removal of long strings that occur more than once in a corpus, byte by byte.

A suffix is ordered only through its first ``WINDOW`` bytes, and suffixes with equal
ones are exactly the repeated strings.  They are found by a radix sort that starts with
the most significant digit: each pass compares more bytes than the one before, splits
groups of suffixes that differ there, and drops suffixes that are alone in their group.

The first digit is long, and neighbouring suffixes share it.  Of all places where a
string of ``FIRST_DIGIT`` bytes begins inside a window, the one whose hash is least is
the window's anchor.  It depends on the window alone, so equal windows have equal
anchors at equal distances.  A run of suffixes with one anchor travels as one row, with
a key of the bytes that all of them contain and a key of the bytes that any contains:

* If no other row has the first key, none of its suffixes repeats.
* If another row has both keys, all of its suffixes repeat.  Where others share only the
  first key, one of the equal rows goes on, so that these still find it.
* Otherwise the run goes on and is split, down to single suffixes at the last pass,
  where both keys are of the whole window.

Only the last digit tells suffixes of a run apart, and few runs get there.  Every pass is
one aggregate over keys and one join back to the documents.  Texts are shuffled once,
and the same shuffled copy serves the later passes and the removal.

Whether a string repeats is judged on the texts as they came in, within and across
documents.  NULL text is an empty text.  Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm.words import mix, pieces, rolling_keys, span_keys, text_bytes

WINDOW = 200
# Suffixes in a row at each pass, and whether the pass tells rows with equal first keys
# apart by their second.  The first number is how many places a window has for its anchor.
PASSES = ((100, False), (100, True), (5, False), (1, True))
_STEP = 1 << 18
_PLACE = np.uint64((1 << 20) - 1)
_OWNER = np.uint64(0xA24BAED4963EE407)


class Suffixes(NamedTuple):
    """Runs of suffixes: the anchor of each run, and where its first and last one start."""

    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, which: np.ndarray) -> Suffixes:
        return Suffixes(*[x[which] for x in self])


def least_of(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every ``n`` consecutive values."""
    size = 1
    while 2 * size <= n:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (n - size)], values[n - size:])


def anchored(data: np.ndarray, offsets: np.ndarray, window: int, places: int) -> Suffixes:
    """All suffixes of at least ``window`` bytes, in runs that have one anchor.

    The runs of a text do not depend on what stands around it: every pass meets the
    texts in other batches, and finds its runs again by the bytes they cover."""
    found, digit = [], window - places + 1
    for begin in range(0, len(data) - window + 1, _STEP):
        part = data[begin:begin + _STEP + window - 1]
        keys = rolling_keys(part, digit) & ~_PLACE
        anchor = (least_of(keys | np.arange(len(keys), dtype=np.uint64), places) & _PLACE).astype(np.int64) + begin
        start = np.arange(begin, begin + len(anchor))
        bounds = np.clip(offsets, begin, begin + len(anchor))
        inside = start + window <= np.repeat(offsets[1:], np.diff(bounds))
        anchor, start = anchor[inside], start[inside]
        new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
        found.append((anchor[new], start[new], np.append(start[new[1:] - 1], start[-1:])))
    if not found:
        return Suffixes(*np.zeros((3, 0), np.int64))
    anchor, first, last = map(np.concatenate, zip(*found, strict=True))
    # A run that began in one part of the data may go on in the next.
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
    return Suffixes(anchor[new], first[new], np.append(last[new[1:] - 1], last[-1:]))


def split(runs: Suffixes, size: int) -> Suffixes:
    """The same suffixes in runs of at most ``size``, cut at fixed distances from the anchor."""
    most, least = (runs.anchor - runs.first) // size, (runs.anchor - runs.last) // size
    n = most - least + 1
    block = np.repeat(np.cumsum(n) - n + most, n) - np.arange(n.sum())
    anchor, first, last = (np.repeat(x, n) for x in runs)
    return Suffixes(anchor, np.maximum(first, anchor - block * size - size + 1), np.minimum(last, anchor - block * size))


def run_keys(data: np.ndarray, runs: Suffixes, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the bytes that all suffixes of a full run contain, and of those that any
    suffix of this run contains."""
    start = runs.anchor - (runs.anchor - runs.last) // size * size
    order = np.argsort(start, kind="stable")
    common = np.zeros(len(start), np.uint64)
    common[order] = span_keys(data, start[order], start[order] + window - size + 1, 3)
    return common, span_keys(data, runs.first, runs.last + window, 4)


def _among(keys: np.ndarray, owner: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each key is in the list of its document."""
    lists = lists.fill_null([]) if lists.null_count else lists
    of = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    listed = lists.flatten().to_numpy().view(np.uint64)
    return np.isin(mix(keys + owner.astype(np.uint64) * _OWNER), mix(listed + of.astype(np.uint64) * _OWNER))


def _descend(batch: pa.RecordBatch, window: int, passes: int):
    """Repeat the passes made so far on a batch of texts.  Returns the texts, the runs
    known to repeat, and the undecided ones with the keys of the next pass."""
    data, offsets = text_bytes(batch.column("text"))
    runs, repeated = anchored(data, offsets, window, PASSES[0][0]), []
    for turn, (size, by_whole) in enumerate(PASSES):
        runs = split(runs, size)
        keys = run_keys(data, runs, size, window)
        if turn == passes:
            return data, offsets, repeated, runs, keys
        owner = np.searchsorted(offsets, runs.first, side="right") - 1
        listed = keys[1] if by_whole else keys[0]
        repeated.append(runs.take(_among(listed, owner, batch.column(f"repeated{turn}"))))
        runs = runs.take(_among(listed, owner, batch.column(f"open{turn}")))
    return data, offsets, repeated, runs, None


def _rows(docs: DataFrame, window: int, passes: int) -> DataFrame:
    """Both keys of every undecided run, with its document."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        if passes:
            batches = (b.filter(b.column(f"open{passes - 1}").is_valid()) for b in batches)
        for batch in pieces(batches, "text"):
            _, offsets, _, runs, (common, whole) = _descend(batch, window, passes)
            owner = np.searchsorted(offsets, runs.first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(owner)), pa.array(common.view(np.int64)), pa.array(whole.view(np.int64))],
                ["doc", "common", "whole"])

    return docs.mapInArrow(run, "doc long, common long, whole long")


def _decide(rows: DataFrame, turn: int) -> DataFrame:
    """For each document the keys of its runs that repeat, and of those that go on."""
    if PASSES[turn][1]:
        groups = rows.groupBy("common", "whole").agg(F.count("*").alias("n"), F.min("doc").alias("first"))
        on, repeated, open_ = ["key", "whole"], F.col("n") > 1, (F.col("n") == 1) | (F.col("doc") == F.col("first"))
    else:
        groups = rows.groupBy("common").agg(F.count("*").alias("n"), F.min("whole").alias("first"), F.max("whole").alias("last"))
        groups, on = groups.where("n > 1"), ["key"]
        repeated, open_ = F.col("first") == F.col("last"), F.col("first") != F.col("last")
    # Joined by another form of the key, both sides are shuffled for the join itself,
    # and Spark can split a key that very many documents have.
    key = F.bitwise_not("common").alias("key")
    found = rows.select("doc", key, *on[1:]).join(groups.select(key, *groups.columns[1:]), on)
    listed = F.col("whole") if PASSES[turn][1] else F.bitwise_not("key")
    return found.groupBy("doc").agg(F.collect_set(F.when(repeated, listed)).alias(f"repeated{turn}"),
                                    F.collect_set(F.when(open_, listed)).alias("open"))


def drop_repeated_strings(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its key, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches)
    and ``kept``, the remaining bytes.  A stretch may begin or end inside a character.

    Every byte goes that lies in a string of ``window`` bytes which also starts somewhere
    else.  Other columns of ``docs`` are not used.
    """
    source = docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))
    source = source.withColumn("doc", F.xxhash64("doc_id", "text"))
    known = source
    for turn in range(len(PASSES)):
        decided = _decide(_rows(known, window, turn), turn)
        open_ = F.when(F.size("open") > 0, F.col("open")).alias(f"open{turn}")
        known = known.join(decided.select("doc", f"repeated{turn}", open_), "doc", "left")
    return _remove(known, window)


def _remove(docs: DataFrame, window: int) -> DataFrame:
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets, repeated, _, _ = _descend(batch, window, len(PASSES))
            first, last = (np.concatenate([getattr(x, name) for x in repeated]) for name in ("first", "last"))
            order = np.argsort(first)
            first, end = first[order], np.maximum.accumulate(last[order] + window)
            owner = np.searchsorted(offsets, first, side="right") - 1
            new = np.flatnonzero(np.append(True, (first[1:] > end[:-1]) | (owner[1:] != owner[:-1]))[:len(first)])
            first, end, owner = first[new], np.append(end[new[1:] - 1], end[-1:]), owner[new]
            spans = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            removed = np.append(0, np.cumsum(end - first))[spans]
            kept = []
            for i in range(batch.num_rows):
                a, b = spans[i], spans[i + 1]
                cuts = zip([offsets[i], *end[a:b]], [*first[a:b], offsets[i + 1]], strict=True)
                kept.append(b"".join(data[x:y].tobytes() for x, y in cuts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(spans)),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def byte_repeats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes that also start elsewhere: bytes
    before, bytes and stretches removed, and a digest of the bytes kept."""
    kept = drop_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
