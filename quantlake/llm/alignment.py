"""How the tokens of two tokenizers line up, text by text and over a corpus.

Tokenizer A is a byte-level BPE, tokenizer B a piece BPE with byte fallback.
Both read a text behind one space.  Where a token of A and a token of B end at
the same byte they are linked, and such places cut the text into groups.  A pair
of ids that is linked often is a good translation from one vocabulary to the
other.

Linked tokens end together, so the bytes of one are the end of the other's.  The
two vocabularies alone therefore tell which pairs of ids can ever be linked: a few
hundred thousand, however large the corpus.  A minimal perfect hash gives each of
these distinct pairs a place in a dense vector of counts.  The first pass over the
corpus fills one vector in each task, and the vectors are summed in a tree.  The
second pass aligns the documents again and looks the counts up.

Texts are aligned many at a time, as arrays.  Neither tokenizer joins a character with a
space behind it, so texts are cut at spaces and each distinct word is read once.

Texts that are NULL or empty, or whose tokens do not give back their bytes, have
no tokens.  Repeated rows are aligned and counted one by one.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm import packing
from quantlake.llm.words import mix, pieces

# A space between two other characters; where white space meets, nothing is cut.
_BREAK = re.compile(r"(?<=\S) (?=\S)")
_RUN = re.compile(r"\A\s|\s\s|\s\Z")
# Vectors meet in ever fewer tasks, each of which holds one sum.
SUM_TASKS = (64, 8, 1)
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class PerfectHash:
    """Numbers 0..n-1 for ``n`` distinct keys, and -1 for any other key.

    Each level hashes the keys that still share a bit with others; a key's number
    is how many bits are set before its own.
    """

    def __init__(self, keys: np.ndarray, spread: float = 1.5):
        left, levels = keys.astype(np.uint64), []
        while len(left):
            size = int(spread * len(left)) + 1
            at = self._slot(left, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
        ends = np.cumsum([0, *[int(x.sum()) for x in levels]])
        self.numbers = [np.where(x, np.cumsum(x) - 1 + e, -1) for x, e in zip(levels, ends, strict=False)]
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._find(keys.astype(np.uint64))] = keys

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ mix(np.full(1, level + 1))) % np.uint64(size)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, numbers in enumerate(self.numbers):
            found[open_] = numbers[self._slot(keys[open_], level, len(numbers))]
            open_ = open_[found[open_] < 0]
        return found

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.uint64)
        found = self._find(keys)
        if len(self.keys):
            found[self.keys[np.maximum(found, 0)] != keys] = -1
        return found


class Tokenizers:
    """Both tokenizers of a folder and the bytes of their tokens."""

    def __init__(self, folder: str):
        self.folder, self.a = folder, packing.tokenizer(folder)
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode()
                        for i, x in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in side]) for side in (self.a_bytes, self.b_bytes))
        self.written = [f"{i}{end}" for side, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))
                        for end in ends for i in range(len(side))]

    def encode_a(self, text: str) -> list[int]:
        if len(text) > 20_000 and packing.LONG_SPACE.search(text):
            slow = packing.slow_tokenizer(self.folder)
            slow.encode_special_tokens = True
            try:
                return slow.encode(text, add_special_tokens=False).ids
            finally:
                slow.encode_special_tokens = False
        return self.a.encode_ordinary(text)

    def possible_pairs(self) -> np.ndarray:
        """Every pair of ids whose tokens can end together, as one number each."""
        width, by_a, by_b = len(self.b_bytes), defaultdict(list), defaultdict(list)
        for ids, tokens in ((by_a, self.a_bytes), (by_b, self.b_bytes)):
            for i, token in enumerate(tokens):
                ids[token].append(i)
        pairs = {a * width + b for a, x in enumerate(self.a_bytes) for k in range(len(x)) for b in by_b.get(x[k:], ())}
        pairs |= {a * width + b for b, x in enumerate(self.b_bytes) for k in range(len(x)) for a in by_a.get(x[k:], ())}
        return np.array(sorted(pairs), np.int64)


def words_of(text: str) -> list[str]:
    """The text, cut at single spaces."""
    return _BREAK.split(text) if _RUN.search(text) else text.split(" ")


class Aligned(NamedTuple):
    """Tokens of many texts: ids of A and B, how many of each a text has, and the places
    in ``a`` and ``b`` of the tokens that end together, which close the groups."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


def _spread(ids: list[list[int]], word: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the given words one after the other, and how many each text has."""
    sizes = np.array([len(x) for x in ids], np.int64)
    flat = np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum()))
    begins, n = (np.cumsum(sizes) - sizes)[word], sizes[word]
    at = np.arange(n.sum()) + np.repeat(begins - np.cumsum(n) + n, n)
    return flat[at], np.bincount(text, n, n_texts).astype(np.int64)


def align_texts(tokens: Tokenizers, texts: list[str | None]) -> Aligned:
    """A text whose tokens do not give back its bytes has none."""
    cut = [words_of(t) if t else [] for t in texts]
    flat = [x for one in cut for x in one]
    words = list(dict.fromkeys(flat))
    number = {word: i for i, word in enumerate(words)}
    a, b = [tokens.encode_a(" " + x) for x in words], tokens.b.encode(words, num_threads=1)
    of_a, of_b = tokens.a_bytes.__getitem__, tokens.b_bytes.__getitem__
    false = np.array([not b"".join(map(of_a, x)) == b" " + y.encode() == b"".join(map(of_b, z))
                      for x, y, z in zip(a, words, b, strict=True)], bool)
    word = np.fromiter(map(number.__getitem__, flat), np.int64, len(flat))
    of = np.repeat(np.arange(len(texts)), [len(x) for x in cut])
    kept = ~np.isin(of, of[false[word]])
    (a, n_a), (b, n_b) = (_spread(side, word[kept], of[kept], len(texts)) for side in (a, b))
    end_a, end_b = np.cumsum(tokens.a_sizes[a]), np.cumsum(tokens.b_sizes[b])
    near = np.searchsorted(end_b, end_a)
    together = end_b[near] == end_a if len(b) else np.zeros(0, bool)
    return Aligned(a, b, n_a, n_b, np.flatnonzero(together), near[together])


def written_groups(found: Aligned, tokens: Tokenizers) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    closes_a, closes_b = np.zeros(len(found.a), bool), np.zeros(len(found.b), bool)
    closes_a[found.last_a] = closes_b[found.last_b] = True
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    order = np.zeros(len(found.a) + len(found.b), np.int64)
    width_a, width_b = len(tokens.a_bytes), len(tokens.b_bytes)
    # A group's A tokens stand before its B tokens.
    order[np.arange(len(found.a)) + np.append(0, found.last_b + 1)[group_a]] = found.a + width_a * closes_a
    order[np.arange(len(found.b)) + (found.last_a + 1)[group_b]] = found.b + width_b * closes_b + 2 * width_a
    ends = np.append(0, np.cumsum(found.n_a + found.n_b)).tolist()
    return ["".join(map(tokens.written.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip(ends, ends[1:], strict=False)]


def _pairs(found: Aligned, tokens: Tokenizers) -> np.ndarray:
    return found.a[found.last_a] * len(tokens.b_bytes) + found.b[found.last_b]


def count_links(docs: DataFrame, folder: str, slots: PerfectHash) -> np.ndarray:
    """How often each pair is linked in all texts, at the pair's number."""
    places = docs.sparkSession.sparkContext.broadcast(slots)

    def run(batches) -> Iterator[pa.RecordBatch]:
        tokens, counts = Tokenizers(folder), np.zeros(len(places.value.keys), np.int64)
        for batch in pieces(batches, "text"):
            found = align_texts(tokens, batch.column("text").to_pylist())
            pairs, times = np.unique(_pairs(found, tokens), return_counts=True)
            counts[places.value(pairs)] += times
        yield _vector(counts)

    vectors = docs.mapInArrow(run, "counts binary")
    for tasks in SUM_TASKS:
        vectors = vectors.repartition(tasks).mapInArrow(_sum, "counts binary")
    total = np.zeros(len(slots.keys), np.int64)
    for row in vectors.collect():
        total += np.frombuffer(row.counts, np.int64)
    return total


def _vector(counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])


def _sum(batches) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for one in batch.column("counts"):
            counts = np.frombuffer(one.as_buffer(), np.int64)
            total = counts.copy() if total is None else total + counts
    if total is not None:
        yield _vector(total)


def align(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its key, the numbers of tokens, groups and links, of links
    whose pair is linked most among all pairs with the same B id (``n_best``), the
    sum of all links' counts, and the groups as ``a1,a2|b1;a3|b2,b3``.

    Other columns of ``docs`` are not used.
    """
    source = docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))
    own = Tokenizers(folder)
    slots, width = PerfectHash(own.possible_pairs()), len(own.b_bytes)
    counts = count_links(source.select("text"), folder, slots)
    most = np.zeros(width, np.int64)
    np.maximum.at(most, (slots.keys % np.uint64(width)).astype(np.int64), counts)
    tables = docs.sparkSession.sparkContext.broadcast((slots, counts, most))

    def run(batches) -> Iterator[pa.RecordBatch]:
        tokens = Tokenizers(folder)
        slots, counts, most = tables.value

        for batch in pieces(batches, "text"):
            found = align_texts(tokens, batch.column("text").to_pylist())
            count = counts[slots(_pairs(found, tokens))]
            best = count == most[found.b[found.last_b]]
            links = np.searchsorted(found.last_a, np.append(0, np.cumsum(found.n_a)))
            n_links = np.diff(links)
            sums = [np.diff(np.append(0, np.cumsum(x))[links]) for x in (best, count)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in (found.n_a, found.n_b, n_links, n_links, *sums)],
                 pa.array(written_groups(found, tokens), pa.string())], ["doc_id", *COLUMNS, "groups"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {id_type}, {', '.join(f'{x} long' for x in COLUMNS)}, groups string")


def alignment_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both tokenizers aligned over all documents, with a digest of each document's
    groups.  The vocabularies lie in ``$TOKENIZER_DIR``."""
    aligned = align(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", *COLUMNS, digest.alias("groups_sha256"))
