"""Removal of long passages that an earlier document already has.

A window is ``WINDOW`` consecutive words of one document.  A word is removed when
a window covering it also stands in a document with a smaller key.

Comparing all windows would shuffle the whole corpus many times over, so
recompression finds the few that can repeat.  Starting from the words, rounds
of naming replace runs of one word, then pairs of neighbours, by new symbols.
A symbol's name depends only on what it stands for, on every machine, and which
neighbours pair up depends only on their names.  Equal passages therefore get
equal symbols, except where a symbol depends on words beyond the passage; that
reach is tracked with every symbol.  The last round names whole documents.

1. Documents with the same whole-document name are copies: only the first of
   them goes on, and the others are removed whole.
2. Spark counts in how many documents each symbol of the last pair round occurs.
   A window can repeat only if every symbol whose reach lies inside it occurs in
   two documents or more.  Windows with no such symbol stay candidates.
3. Candidate windows are named by their own words and compared across documents.

Whether a window repeats is decided on all documents as they came in.  NULL text
has no words.  Rows without a key are kept whole and remove nothing; rows that
share a key must have the same text, and do not remove from each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm.words import Words, covered, mix, pieces, run_keys, span_keys, split_words
from quantlake.session import work_path

WINDOW = 50
PAIR_ROUNDS = 7
# Symbols are counted by this many bits of their names; equal bits by chance only add candidates.
_NAME_BITS = np.uint64(48)
_PAIR, _OWNER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xA24BAED4963EE407)


class Symbols(NamedTuple):
    """Names of consecutive symbols, the first word of each and the word after
    its last, the words ``lo:hi`` it depends on, and its document."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    owner: np.ndarray


def name_runs(keys: np.ndarray, owner: np.ndarray) -> Symbols:
    """One symbol for each run of equal words.  It depends on both neighbours."""
    starts = np.ones(len(keys), bool)
    starts[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    start = np.flatnonzero(starts)
    stop = np.append(start[1:], len(keys))
    name = mix(keys[start] + (stop - start - 1).astype(np.uint64) * _OWNER)
    return Symbols(name, start, stop, start - 1, stop + 1, owner[start])


def name_pairs(s: Symbols, turn: int) -> Symbols:
    """Replace each left symbol followed by a right one.  A name's own bits make
    it left or right, so a left symbol that stays single depends on the one
    after it, a right one on the one before.  At the end of a document it depends
    on the end, which no window contains."""
    if len(s.name) < 2:
        return s
    left = mix(s.name + np.uint64(turn)) >> np.uint64(63) == 1
    same = s.owner[1:] == s.owner[:-1]
    joined = np.append(left[:-1] & ~left[1:] & same, False)
    second = np.append(False, joined[:-1])
    name, stop, lo, hi = s.name.copy(), s.stop.copy(), s.lo.copy(), s.hi.copy()
    after = np.append(np.where(same, s.hi[1:], s.stop[:-1] + 1), s.stop[-1] + 1)
    before = np.append(s.start[0] - 1, np.where(same, s.lo[:-1], s.start[1:] - 1))
    alone = left & ~joined
    hi[alone] = np.maximum(hi, after)[alone]
    alone = ~left & ~second
    lo[alone] = np.minimum(lo, before)[alone]
    at = np.flatnonzero(joined)
    name[at] = mix(s.name[at] * _PAIR + s.name[at + 1] + np.uint64(turn))
    stop[at], hi[at] = s.stop[at + 1], s.hi[at + 1]
    return Symbols(*[x[~second] for x in (name, s.start, stop, lo, hi, s.owner)])


def compress(keys: np.ndarray, owner: np.ndarray, window: int = WINDOW, rounds: int = PAIR_ROUNDS) -> Symbols:
    """The symbols of the last round that fit into a window with their reach,
    their names shortened for counting."""
    symbols = name_runs(keys, owner)
    for turn in range(rounds):
        symbols = name_pairs(symbols, turn)
    fit = symbols.hi - symbols.lo <= window
    symbols = symbols._replace(name=symbols.name >> (np.uint64(64) - _NAME_BITS))
    return Symbols(*[x[fit] for x in symbols])


def window_starts(w: Words, window: int) -> np.ndarray:
    """First word of every window of every text."""
    per_text = np.maximum(w.counts - window + 1, 0)
    return np.arange(per_text.sum()) + np.repeat(w.first[:-1] - np.cumsum(per_text) + per_text, per_text)


def symbols_inside(s: Symbols, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The range of symbols whose reach lies in each window; both ends of the
    reach rise from symbol to symbol."""
    first = np.searchsorted(s.lo, starts, side="left")
    return first, np.maximum(first, np.searchsorted(s.hi, starts + window, side="right"))


def document_keys(keys: np.ndarray, w: Words, seed: int) -> np.ndarray:
    """A name for the word sequence of each text."""
    position = (np.arange(len(keys)) - np.repeat(w.first[:-1], w.counts)).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys + mix(position + np.uint64(seed))))])
    return mix(sums[w.first[1:]] - sums[w.first[:-1]] + w.counts.astype(np.uint64))


def _lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    ends = np.searchsorted(owner, np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _describe(docs: DataFrame, window: int) -> DataFrame:
    """Of every document: its whole name in two parts, the names of its symbols,
    and ``open``: whether some window contains none of them."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            w = split_words(batch.column("text"))
            keys = span_keys(w.data, w.starts, w.ends)
            symbols, starts = compress(keys, w.owner, window), window_starts(w, window)
            first, last = symbols_inside(symbols, starts, window)
            is_open = np.zeros(batch.num_rows, bool)
            is_open[w.owner[starts[first == last]]] = True
            order = np.lexsort((symbols.name, symbols.owner))
            name, owner = symbols.name[order], symbols.owner[order]
            new = np.append(True, (name[1:] != name[:-1]) | (owner[1:] != owner[:-1]))[:len(name)]
            long_enough = new & (w.counts[owner] >= window)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(w.counts, pa.int64()),
                 *[pa.array(document_keys(keys, w, seed).view(np.int64)) for seed in (1, 2)],
                 _lists(name[long_enough], owner[long_enough], batch.num_rows), pa.array(is_open)],
                ["doc_id", "n_words", "whole1", "whole2", "names", "open"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, n_words long, whole1 long, whole2 long, names array<long>, open boolean")


def _candidates(docs: DataFrame, window: int) -> DataFrame:
    """Name, in two parts, and start of every window all of whose symbols are
    among the document's ``names``; documents without ``names`` have none.

    They are left out here and not in the join before, so that its shuffle of
    the texts is the same one that the removal reads again.
    """

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in pieces((b.filter(b.column("names").is_valid()) for b in batches), "text"):
            w = split_words(batch.column("text"))
            keys, owner = span_keys(w.data, w.starts, w.ends), w.owner
            symbols, starts = compress(keys, owner, window), window_starts(w, window)
            names = batch.column("names")
            of = np.repeat(np.arange(batch.num_rows), np.diff(names.offsets.to_numpy()))
            shared = mix(names.flatten().to_numpy().view(np.uint64) + of.astype(np.uint64) * _OWNER)
            single = ~np.isin(mix(symbols.name + symbols.owner.astype(np.uint64) * _OWNER), shared)
            singles = np.concatenate([[0], np.cumsum(single)])
            first, last = symbols_inside(symbols, starts, window)
            starts = starts[singles[first] == singles[last]]
            text = owner[starts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)),
                 pa.array(run_keys(keys, window, 1)[starts].view(np.int64)),
                 pa.array((run_keys(keys, window, 2)[starts] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                 pa.array(starts - w.first[text], pa.int32())], ["doc_id", "window1", "window2", "start"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, window1 long, window2 int, start int")


def drop_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by spaces, for every row of ``docs``.  Other columns are not used."""
    source = docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "repeats")
    _describe(source, window).where("n_words >= %d and doc_id is not null" % window).write.parquet(path)
    described = spark.read.parquet(path)
    whole = ["whole1", "whole2"]
    firsts = described.groupBy(*whole).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copied = firsts.where("copies > 1").select(*whole, "first_id")
    copies = described.join(copied, whole).where("doc_id > first_id").select("doc_id").distinct()
    unique = described.select("doc_id", "names", "open").join(copies, "doc_id", "left_anti")

    symbols = unique.select("doc_id", F.explode("names").alias("name"))
    shared = symbols.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    some = symbols.join(shared, "name").select("doc_id", "name")
    open_ = unique.where("open").select("doc_id", F.lit(None).cast("long").alias("name"))
    wanted = some.union(open_).groupBy("doc_id").agg(F.collect_list("name").alias("names"))

    windows = _candidates(source.join(wanted, "doc_id", "left"), window)
    same = ["window1", "window2"]
    least = windows.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    repeated = (windows.join(least, same).where("doc_id > first_id")
                .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))
    removed = repeated.union(copies.select("doc_id", F.array(F.lit(-1))))
    return _remove(source.join(removed, "doc_id", "left"), window)


def _remove(docs: DataFrame, window: int) -> DataFrame:
    """Drop the words in windows that begin at ``starts``; -1 stands for all words."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            w = split_words(batch.column("text"))
            lists = batch.column("starts")
            lists = lists.fill_null([]) if lists.null_count else lists
            of = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            start = lists.flatten().to_numpy()
            gone = covered(w.first[of] + np.maximum(start, 0), window, len(w.starts))
            all_gone = np.zeros(batch.num_rows, bool)
            all_gone[of[start < 0]] = True
            gone |= all_gone[w.owner]
            total = np.concatenate([[0], np.cumsum(gone)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(w.counts, pa.int64()), pa.array(total[w.first[1:]] - total[w.first[:-1]]),
                 _join_words(w, ~gone)], ["doc_id", "n_words", "n_removed", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, n_words long, n_removed long, kept string")


def _join_words(w: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by single spaces."""
    starts, sizes, owner = w.starts[kept], (w.ends - w.starts)[kept], w.owner[kept]
    begins = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
    inside = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)
    joined[inside] = w.data[inside + np.repeat(starts - begins, sizes)]
    body, edges = joined.tobytes(), np.append(begins, len(joined))
    cuts = edges[np.searchsorted(owner, np.arange(len(w.offsets)))].tolist()
    return pa.array([body[a:max(a, b - 1)].decode() for a, b in zip(cuts, cuts[1:], strict=False)], pa.string())


def repeats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier one has:
    words before, words removed, and a digest of the words kept."""
    kept = drop_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
