"""Near-duplicate documents by SimHash, with candidates from a pigeonring filter.

A document's fingerprint has 64 bits; each is set when it is set in over half
of the hashes of the document's word shingles.  Documents whose fingerprints
differ in at most ``MAX_BITS`` bits are linked, and linked documents form groups.

Finding the links: the bits are cut into five segments that form a ring.  If
two fingerprints differ in at most four bits, some segment starts a chain in
which the first k segments together differ in at most 4k/5 bits, for every k:
none in the first, one in two, two in three, three in four.  So the first
segment is equal, and of the next two segments, cut into three parts, one part
is equal as well.  Fingerprints meet on these equal bits, the chain condition
prunes the pairs that meet, and only then all bits are compared.

Equal fingerprints are one entry from the start, however many copies there are.
Where many different fingerprints meet, all that are close to the most frequent
one are linked to it, and only the others are compared with the rest; this
gives the same groups without a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm.components import connected_components
from quantlake.llm.words import pieces, split_words
from quantlake.session import cut_lineage

SHINGLE = 4
SEED = 42
MAX_BITS = 4
WIDTHS = (13, 13, 13, 13, 12)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(column: pa.Array, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of every text, and where each text's hashes begin.
    A text with fewer than ``n`` words is one shingle; one without words has none."""
    w = split_words(column)
    sizes = w.ends - w.starts
    joined = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
    inside = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)
    begins = np.cumsum(sizes + 1) - sizes - 1
    joined[inside] = _LOWER[w.data[inside + np.repeat(w.starts - begins, sizes)]]
    body, ends = joined.tobytes(), begins + sizes
    per_text = np.where(w.counts > 0, np.maximum(w.counts - n + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(per_text)])
    word = np.arange(first[-1]) + np.repeat(w.first[:-1] - first[:-1], per_text)
    last = np.minimum(word + n, np.repeat(w.first[1:], per_text)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(begins[word].tolist(), ends[last].tolist(), strict=True)
    return np.fromiter((digest(body[a:b], SEED) for a, b in spans), np.uint64, int(first[-1])), first


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, the bits set in over half of its hashes.

    Bits are counted eight at a time, one per byte of a 64-bit sum, over
    stretches of at most 255 hashes.
    """
    n, counts = len(first) - 1, np.diff(first)
    stretches = -(-counts // 255)
    owner = np.repeat(np.arange(n), stretches)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    cuts = first[:-1][owner] + 255 * nth
    out = np.zeros(n, np.uint64)
    if not len(cuts):
        return out
    full = np.flatnonzero(counts)
    texts = np.searchsorted(owner, full)
    for k in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(k)) & _LANES, cuts).view(np.uint8).reshape(-1, 8)
        total = np.add.reduceat(sums.astype(np.int64), texts, axis=0)
        bits = (2 * total > counts[full, None]).astype(np.uint8)
        out[full] |= np.ascontiguousarray(bits).view(np.uint64)[:, 0] << np.uint64(k)
    return out


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) of every row; NULL and empty
    texts have fingerprint zero.  Other columns of ``docs`` are not used."""
    source = docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            bits = majority_bits(*shingle_hashes(batch.column("text"), shingle))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _bits(value, low: int, width: int):
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1))


def _segment(value, i: int):
    i %= len(WIDTHS)
    return _bits(value, sum(WIDTHS[:i]), WIDTHS[i])


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def meeting_points(fingerprint):
    """Array of (slot, bits): two fingerprints within the distance share one."""
    points = []
    for i in range(len(WIDTHS)):
        width = WIDTHS[(i + 2) % len(WIDTHS)]
        ahead = F.shiftleft(_segment(fingerprint, i + 1), width).bitwiseOR(_segment(fingerprint, i + 2))
        for part, (low, size) in enumerate(((0, 8), (8, 9), (17, 9))):
            bits = F.shiftleft(_segment(fingerprint, i), 9).bitwiseOR(_bits(ahead, low, size))
            points.append(F.struct(F.lit(3 * i + part).alias("slot"), bits.cast("int").alias("bits")))
    return F.array(*points)


def _chain_mask(start: int, length: int) -> int:
    segments = [(start + j) % len(WIDTHS) for j in range(length)]
    return _signed(sum(((1 << WIDTHS[s]) - 1) << sum(WIDTHS[:s]) for s in segments))


def close(a, b, slot):
    """Whether two fingerprints that met in ``slot`` pass the chain condition
    from its segment, then the full comparison."""
    differ = a.bitwiseXOR(b)
    start = (slot / 3).cast("int")
    passed = F.lit(True)
    for length in (2, 3, 4):
        masks = F.array(*[F.lit(_chain_mask(i, length)).cast("long") for i in range(len(WIDTHS))])
        budget = length * MAX_BITS // len(WIDTHS)
        passed &= F.bit_count(differ.bitwiseAND(F.get(masks, start))) <= budget
    return passed & (F.bit_count(differ) <= MAX_BITS)


def close_links(classes: DataFrame) -> DataFrame:
    """Links between fingerprints that connect exactly those which a chain of
    close pairs connects.  ``classes``: ``fingerprint``, unique, and ``n``, how
    many documents have it."""
    points = classes.select("fingerprint", "n", F.inline(meeting_points(F.col("fingerprint"))))
    meetings = (points.groupBy("slot", "bits")
                .agg(F.max(F.struct("n", "fingerprint"))["fingerprint"].alias("pivot"), F.count("*").alias("members"))
                .where("members > 1").drop("members"))
    met = cut_lineage(points.drop("n").join(meetings, ["slot", "bits"])
                      .withColumn("near", F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("pivot"))) <= MAX_BITS))
    to_pivot = met.where("near and fingerprint != pivot").select(F.col("fingerprint").alias("a"), F.col("pivot").alias("b"))
    far = met.where("not near").select("slot", "bits", F.col("fingerprint").alias("a"))
    rest = met.select("slot", "bits", F.col("fingerprint").alias("b"), F.col("near"))
    others = far.join(rest, ["slot", "bits"]).where(
        (F.col("near") | (F.col("a") < F.col("b"))) & close(F.col("a"), F.col("b"), F.col("slot"))).select("a", "b")
    return to_pivot.union(others)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest
    ``doc_id`` of its group, for every row of ``docs``."""
    prints = cut_lineage(fingerprints(docs, key, text, shingle))
    classes = cut_lineage(prints.groupBy("fingerprint").agg(F.count("*").alias("n"), F.min("doc_id").alias("least")))
    roots = connected_components(close_links(classes.select("fingerprint", "n")))
    joined = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    component = joined.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest key.
    Rows that repeat that key, or have none, stay."""
    extra = near_duplicates(docs, key, text).where("doc_id != component_id").select(F.col("doc_id").alias("_extra_id"))
    return docs.join(extra, docs[key] == F.col("_extra_id"), "left_anti")


def simhash_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and group of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
