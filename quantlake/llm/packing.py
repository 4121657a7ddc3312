"""Packing of tokenized documents into fixed windows by minimum bin slack.

A document's ids, closed by an end id, are cut into whole windows and one
shorter rest.  The rests are packed by minimum bin slack: starting from the
longest rest, a subset-sum table kept as one bitset over the sums 0..capacity
finds which multiset of the other lengths comes closest to filling the window,
and walking back through the table tells how many of each length to take.  If
some room is left, a piece of another rest fills it.

Each task packs the documents of its own partition while it reads them, holding
only the rests that wait for a window, so nothing is shuffled and a lost task
can be repeated alone.  What remains at the end of a partition is cut into
windows whose sizes are powers of two; those need no padding.

NULL text is an empty text and packs as its end id alone; repeated rows are
packed one by one.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quantlake.llm.words import pieces

WINDOW = 2048
END_ID = 1
WAITING = 512
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# Splitting a longer run of white space would overflow the stack of the fast tokenizer.
LONG_SPACE = re.compile(r"(?<!\s)\s{20000}")
PIECES = ("doc_id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


@lru_cache(maxsize=2)
def tokenizer(folder: str, name: str = "byte_bpe_50k") -> tiktoken.Encoding:
    """The byte-level BPE vocabulary ``name`` of a tokenizer folder."""
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=2)
def slow_tokenizer(folder: str, name: str = "byte_bpe_50k") -> Tokenizer:
    """The same vocabulary as ``tokenizer``: slower, for texts of any form."""
    return Tokenizer.from_file(os.path.join(folder, f"{name}.json"))


def encode(folder: str, text: str) -> np.ndarray:
    """Ids of a text; the end-of-text marker, where written out, is one id."""
    if LONG_SPACE.search(text):
        ids = slow_tokenizer(folder).encode(text, add_special_tokens=False).ids
    elif END_OF_TEXT in text:
        ids = tokenizer(folder).encode(text, allowed_special="all")
    else:
        ids = tokenizer(folder).encode_ordinary(text)
    ids.append(END_ID)
    return np.array(ids, "<u4")


def fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes as close
    to ``capacity`` as it can without passing it.

    Bit s of ``sums`` tells whether the lengths so far can add up to s.
    """
    sums, within, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        if sums >> capacity & 1:
            break
        if length > capacity:
            continue
        before = sums
        for _ in range(min(counts[length], capacity // length)):
            more = before | (sums << length) & within
            if more == sums:
                break
            sums = more
        steps.append((length, before))
    left, taken = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> left & 1:
            left -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class Packer:
    """Packs pieces, given one document at a time, into windows."""

    def __init__(self, first_sequence: int, window: int = WINDOW, waiting: int = WAITING):
        self.sequence, self.window, self.waiting = first_sequence, window, waiting
        self.rests: dict[int, list] = defaultdict(list)
        self.n_rests = 0
        self.done: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self._close([(doc_id, start, ids[start:start + self.window], len(ids))])
        if whole < len(ids):
            self._wait((doc_id, whole, ids[whole:], len(ids)))
        while self.n_rests > self.waiting:
            self._pack()

    def finish(self) -> None:
        while self.n_rests and sum(k * len(v) for k, v in self.rests.items()) >= self.window:
            self._pack()
        rests = [x for v in self.rests.values() for x in v]
        self.rests.clear()
        self.n_rests, left = 0, sum(len(x[2]) for x in rests)
        while left:
            size = 1 << (left.bit_length() - 1)
            self._close(self._cut(rests, size))
            left -= size

    def _wait(self, piece) -> None:
        self.rests[len(piece[2])].append(piece)
        self.n_rests += 1

    def _take(self, length: int):
        piece = self.rests[length].pop()
        self.n_rests -= 1
        if not self.rests[length]:
            del self.rests[length]
        return piece

    def _pack(self) -> None:
        longest = self._take(max(self.rests))
        room = self.window - len(longest[2])
        taken = fill({k: len(v) for k, v in self.rests.items()}, room)
        pieces_ = [longest, *[self._take(k) for k, n in taken.items() for _ in range(n)]]
        room = self.window - sum(len(x[2]) for x in pieces_)
        if room and self.rests:
            rest = [self._take(max(self.rests))]
            pieces_ += self._cut(rest, room)
            for piece in rest:
                self._wait(piece)
        self._close(pieces_)

    @staticmethod
    def _cut(rests: list, size: int) -> list:
        """Take ``size`` ids off the end of the list, cutting the last piece used."""
        out = []
        while size and rests:
            doc_id, start, ids, total = rests.pop()
            out.append((doc_id, start, ids[:size], total))
            if len(ids) > size:
                rests.append((doc_id, start + size, ids[size:], total))
            size -= min(size, len(ids))
        return out

    def _close(self, members: list) -> None:
        offset = 0
        for doc_id, start, ids, total in members:
            self.done.append((doc_id, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def rows(self) -> list[tuple]:
        out, self.done = self.done, []
        return out


def pack(docs: DataFrame, tokenizer_dir: str, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: its document, where it starts there, its ids (little-
    endian 32-bit numbers), its sequence and its place in that sequence.

    Every id of every document, end ids included, lies in exactly one piece.
    Other columns of ``docs`` are not used.
    """
    source = docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 40, window)
        kind = None

        def batch_of(rows):
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in pieces(batches, "text"):
            kind = batch.column("doc_id").type
            for doc_id, body in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                packer.add(doc_id, encode(tokenizer_dir, body or ""))
            yield batch_of(packer.rows())
        packer.finish()
        if kind is not None:
            yield batch_of(packer.rows())

    return source.mapInArrow(run, PIECES.format(id_type))


def packing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 ids, with a checksum of each
    piece in place of its ids.  The vocabulary lies in ``$TOKENIZER_DIR``."""
    packed = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
