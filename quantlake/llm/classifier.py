"""Text quality from a byte-level convolutional network.

Filters slide over the bytes of the whole text.  Each filter's strongest answer
is taken in chunks of ``CHUNK`` bytes that overlap by half, averaged over the
chunks, and all filters' answers are combined into one probability.  Bytes enter
as letters, digits, white space, single punctuation marks or parts of other
characters, so that few labelled texts suffice.

The network is fitted by gradient descent on at most ``SAMPLE_ROWS`` labelled
texts of at most ``SAMPLE_BYTES`` bytes each; every text is scored, whole.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm.words import pieces, text_bytes

FILTERS = 12
WIDTH = 12
CHUNK = 512
HALF = CHUNK // 2
SAMPLE_ROWS = 3000
SAMPLE_BYTES = 16_000
STEPS = 400
BATCH = 64
RATE = 0.02
DECAY = 1e-4
SEED = 7
THRESHOLD = 0.3
_BLOCK = 64


def _kinds() -> np.ndarray:
    """Upper case, lower case, digits, white space, each ASCII punctuation mark,
    bytes of other characters, control characters; 0 is the padding after a text."""
    out = np.full(256, 6, np.int64)
    out[128:] = 5
    for kind, chars in enumerate((string.ascii_uppercase, string.ascii_lowercase, string.digits, string.whitespace), 1):
        out[list(chars.encode())] = kind
    out[list(string.punctuation.encode())] = 7 + np.arange(len(string.punctuation))
    return out


KINDS = _kinds()
N_KINDS = int(KINDS.max()) + 1


class Network(NamedTuple):
    filters: np.ndarray  # width x kinds x filters
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


class Halves(NamedTuple):
    """Texts cut into half chunks: the kinds of the bytes each covers, and where
    each text's half chunks begin."""

    kinds: np.ndarray  # half chunks x (HALF + WIDTH)
    first: np.ndarray


def cut(data: np.ndarray, offsets: np.ndarray) -> Halves:
    sizes = np.diff(offsets)
    n = np.maximum(-(-sizes // HALF), 1)
    first = np.concatenate([[0], np.cumsum(n)])
    padded = np.zeros(first[-1] * HALF + WIDTH, np.int16)
    padded[np.arange(len(data)) + np.repeat(first[:-1] * HALF - offsets[:-1], sizes)] = KINDS[data]
    halves = np.lib.stride_tricks.sliding_window_view(padded, HALF + WIDTH)[::HALF]
    # What follows the last half chunk of a text is the next text, not more of it.
    halves = halves.copy()
    halves[first[1:] - 1, HALF:] = 0
    return Halves(halves, first)


def strongest(net: Network, kinds: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """The strongest answer of every filter in every half chunk, and its place."""
    # Two neighbouring bytes are looked up at once.
    tables = (net.filters[::2, :, None] + net.filters[1::2, None]).reshape(WIDTH // 2, -1, net.filters.shape[2])
    tables = tables.astype(np.float32)
    best = np.empty((len(kinds), net.filters.shape[2]), np.float32)
    places = np.empty(best.shape, np.int64) if where else None
    for a in range(0, len(kinds), _BLOCK):
        block = kinds[a:a + _BLOCK]
        pairs = block[:, :-1].astype(np.intp) * N_KINDS + block[:, 1:]
        answers = np.take(tables[0], pairs[:, :HALF], axis=0)
        for k in range(1, WIDTH // 2):
            answers += np.take(tables[k], pairs[:, 2 * k:2 * k + HALF], axis=0)
        best[a:a + _BLOCK] = answers.max(axis=1)
        if where:
            places[a:a + _BLOCK] = answers.argmax(axis=1)
    return best, places


def combine(net: Network, best: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's probability, its mean answers, and the half chunk that each
    chunk's answer comes from.  A chunk is a half chunk and the next one; the
    last half chunk of a text is the end of the chunk before, or a chunk alone."""
    last = np.zeros(len(best), bool)
    last[first[1:] - 1] = True
    alone = last & np.isin(np.arange(len(best)), first[:-1])
    here = np.arange(len(best))[:, None]
    after = np.minimum(here + 1, len(best) - 1)
    source = np.where(~last[:, None] & (best[after[:, 0]] > best), after, here)
    counted = (~last | alone).astype(float)
    chunks = np.maximum(np.take_along_axis(best, source, axis=0) + net.offsets, 0) * counted[:, None]
    n = np.add.reduceat(counted, first[:-1])
    means = np.add.reduceat(chunks, first[:-1], axis=0) / n[:, None]
    return 1 / (1 + np.exp(-np.clip(means @ net.weights + net.bias, -30, 30))), means, source


def fit(texts: pa.Array, labels: np.ndarray, steps: int = STEPS, seed: int = SEED) -> Network:
    """Filters and weights for 0/1 labels, by Adam on the cross entropy.  Both
    labels are drawn equally often, however rare one of them is."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.15, (WIDTH, N_KINDS, FILTERS)), np.zeros(FILTERS),
                  rng.normal(0, 0.3, FILTERS), np.zeros(1))
    if len(set(labels.tolist())) < 2:
        # One label only, or none: nothing to tell apart.
        return net._replace(weights=np.zeros(FILTERS), bias=np.full(1, 4.0 * (2 * labels[:1].sum() - 1)))
    often = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
    means, squares = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    for step in range(1, steps + 1):
        rows = rng.choice(len(labels), BATCH, p=often)
        gradient = _gradient(net, cut(*text_bytes(texts.take(pa.array(rows)))), labels[rows])
        rate = RATE * (1 - step / (steps + 1))
        for p, g, m, s in zip(net, gradient, means, squares, strict=True):
            g = g + DECAY * p
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def _gradient(net: Network, halves: Halves, labels: np.ndarray) -> Network:
    best, places = strongest(net, halves.kinds, where=True)
    score, means, source = combine(net, best, halves.first)
    error = (score - labels) / len(labels)
    n = np.diff(halves.first)
    chunks = np.maximum(n - 1, 1)
    counted = np.arange(len(best)) - np.repeat(halves.first[:-1], n) < np.repeat(chunks, n)
    active = (np.take_along_axis(best, source, axis=0) + net.offsets > 0) & counted[:, None]
    answer = active * np.repeat(error / chunks, n)[:, None] * net.weights
    # Only the bytes under a filter's strongest answer shape the filter.
    filters = np.zeros_like(net.filters)
    chunk, f = np.nonzero(active)
    half = source[chunk, f]
    for k in range(WIDTH):
        np.add.at(filters[k], (halves.kinds[half, places[half, f] + k], f), answer[chunk, f])
    return Network(filters, answer.sum(axis=0), means.T @ error, np.array([error.sum()]))


def predict(net: Network, texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(0)
    halves = cut(*text_bytes(texts))
    return combine(net, strongest(net, halves.kinds)[0], halves.first)[0]


def fit_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS, seed: int = SEED,
               key: str = "doc_id", text: str = "text") -> Network:
    """Fit on a seeded sample of ``rows`` labelled rows; rows without a text or
    with a label other than 0 and 1 are not used."""
    chosen = (labels.where(labels[label].isin(0, 1)).select(labels[key].alias("_id"), labels[label].cast("double").alias("label"))
              .orderBy(F.xxhash64("_id", F.lit(seed)), "_id").limit(rows))
    sample = (docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))
              .where(F.octet_length("text") <= SAMPLE_BYTES)
              .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "label").toArrow()
              .sort_by("doc_id"))
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy())


def score_quality(docs: DataFrame, net: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; NULL text scores as an
    empty one.  Other columns are not used."""
    source = docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(predict(net, batch.column("text")))],
                                             ["doc_id", "score"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")


def quality_score_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document.  A fifth of the documents, chosen by the
    checksum of their ids, is held out: their labels are not learned from."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))

    def held_out(key):
        return F.crc32(key.cast("string").cast("binary")) % 5 == 0

    net = fit_sample(docs, labels.where(~held_out(labels.doc_id)), "quality")
    return score_quality(docs, net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
