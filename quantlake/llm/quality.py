"""Quality rules run as a short-circuit cascade.

Each rule rejects texts with one kind of fault.  ``order_rules`` measures every
rule on a small sample, its cost per text and the share of texts it rejects,
and puts the rules with the most rejections per second first.  A text that one
rule rejects is not shown to the rules after it, so the expensive rules see
only what the cheap ones left.  The order changes the running time, never the
verdict: a text is kept when no rule rejects it.

NULL text reads as empty, and an empty text is rejected for having too few
words.  Repeated rows are judged one by one.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quantlake.llm.words import covered, mix, pieces, run_keys, seen_twice, span_keys, split_words

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
SAMPLE_ROWS = 500
FIGURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_OWNER = np.uint64(0xA24BAED4963EE407)


class Texts:
    """A batch of texts with the figures that rules ask for, each computed once."""

    def __init__(self, data, offsets, starts, ends, first):
        self.data, self.offsets, self.starts, self.ends, self.first = data, offsets, starts, ends, first

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        return cls(*split_words(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def keep(self, mask: np.ndarray) -> Texts:
        """Only the texts that ``mask`` selects."""
        sizes = np.diff(self.offsets)
        offsets = np.concatenate([[0], np.cumsum(sizes[mask])])
        of_word = np.repeat(mask, self.n_words)
        shift = np.repeat(self.offsets[:-1][mask] - offsets[:-1], self.n_words[mask])
        kept = Texts(self.data[np.repeat(mask, sizes)], offsets, self.starts[of_word] - shift,
                     self.ends[of_word] - shift, np.concatenate([[0], np.cumsum(self.n_words[mask])]))
        if "keys" in self.__dict__:
            kept.keys = self.keys[of_word]
        return kept

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes of each text."""
        total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self), dtype=np.uint64), self.n_words)

    @cached_property
    def keys(self) -> np.ndarray:
        return span_keys(self.data, self.starts, self.ends)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words: bytes that neither continue one nor are white space."""
        return self.count(_WORD_CHAR[self.data])

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count(_SYMBOL[self.data])

    @cached_property
    def letters(self) -> tuple[np.ndarray, np.ndarray]:
        """Capitals and all letters of each text, in any script."""
        kinds = _LETTER[np.minimum(self.data, 128)]
        lead = np.flatnonzero(self.data >= 0xC0)
        if len(lead):
            first = self.data[lead].astype(np.int32)
            second, third, fourth = (self.data[np.minimum(lead + k, len(self.data) - 1)].astype(np.int32) & 63 for k in (1, 2, 3))
            code = np.where(first < 0xE0, (first & 31) << 6 | second, (first & 15) << 12 | second << 6 | third)
            code = np.where(first < 0xF0, code, (first & 7) << 18 | second << 12 | third << 6 | fourth)
            kinds[lead] = _LETTER[np.minimum(code, len(_LETTER) - 1)]
        return self.count(kinds == 2), self.count(kinds > 0)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of the same text."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.unique(np.concatenate([self.offsets[:-1], breaks + 1]))
        ends = np.unique(np.concatenate([self.offsets[1:], breaks]))
        # A start at the end of the data, or the end of an empty text, has no line.
        starts = starts[np.isin(starts, breaks, invert=True) & (starts < len(self.data))]
        ends = ends[np.searchsorted(ends, starts, side="right")]
        word = np.searchsorted(self.starts, starts)
        full = np.append(self.starts, len(self.data))[word] < ends
        starts, ends, word = starts[full], ends[full], word[full]
        owner = self.owner[word]
        _, first = np.unique(mix(span_keys(self.data, starts, ends, seed=2) + owner * _OWNER), return_index=True)
        n = len(self)
        return np.bincount(owner.astype(np.int64), minlength=n) - np.bincount(owner[first].astype(np.int64), minlength=n)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in windows of five words that occur twice or more in the text."""
        runs = run_keys(self.keys, REPEAT_WINDOW)
        inside = np.flatnonzero(self.owner[:len(runs)] == self.owner[len(self.owner) - len(runs):])
        again = inside[seen_twice(mix(runs[inside] + self.owner[inside] * _OWNER))]
        marked = np.concatenate([[0], np.cumsum(covered(again, REPEAT_WINDOW, len(self.keys)))])
        return marked[self.first[1:]] - marked[self.first[:-1]]

    @cached_property
    def n_doubled_words(self) -> np.ndarray:
        """Words that equal the word before them."""
        same = np.concatenate([[0], np.cumsum(np.append(False, (self.keys[1:] == self.keys[:-1])
                                                        & (self.owner[1:] == self.owner[:-1])))[:len(self.keys)]])
        return same[self.first[1:]] - same[self.first[:-1]]


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_SYMBOL = _table(SYMBOLS)
_WORD_CHAR = ~_table(b" \t\n\v\f\r" + bytes(range(0x80, 0xC0)))
_SHOUT = _table(b"!")
# By code point: 2 for capitals, 1 for other letters.  The last entry, an
# ideograph, stands for all code points after it.
_LETTER = np.array([c.isalpha() + (c.isalpha() and c.isupper()) for c in map(chr, range(0x20001))], np.uint8)


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Texts], np.ndarray]


def few_words(t: Texts) -> np.ndarray:
    return t.n_words < MIN_WORDS


def repeats_itself(t: Texts) -> np.ndarray:
    return 100 * t.n_repeat_words > 20 * t.n_words


def symbol_heavy(t: Texts) -> np.ndarray:
    return 100 * t.n_symbols > 2 * t.word_chars


def shouts(t: Texts) -> np.ndarray:
    return 100 * t.count(_SHOUT[t.data]) > 5 * t.word_chars


def all_capitals(t: Texts) -> np.ndarray:
    """Capitals are most of the letters.  Scripts without capitals have none."""
    capitals, letters = t.letters
    return 2 * capitals > letters


def doubles_words(t: Texts) -> np.ndarray:
    return 100 * t.n_doubled_words > 20 * t.n_words


BASE_RULES = (Rule("few_words", few_words), Rule("repeats_itself", repeats_itself))
RULES = (*BASE_RULES, Rule("symbol_heavy", symbol_heavy), Rule("shouts", shouts),
         Rule("all_capitals", all_capitals), Rule("doubles_words", doubles_words))


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by falling rejections per second, as measured on the first
    ``sample_rows`` rows that Spark delivers."""
    column = docs.select(docs[text].cast("string").alias("text")).limit(sample_rows).toArrow()["text"].combine_chunks()
    if not len(column):
        return list(rules)
    gain = {}
    for rule in rules:
        texts = Texts.of(column)
        began = time.perf_counter()
        rejected = int(rule.rejects(texts).sum())
        gain[rule.name] = rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda r: -gain[r.name])


def run_cascade(texts: Texts, rules: Sequence[Rule]) -> np.ndarray:
    """Which texts no rule rejects.  Each rule sees only what is still kept."""
    kept, alive = np.zeros(len(texts), bool), np.arange(len(texts))
    for rule in rules:
        if not len(alive):
            break
        passed = ~rule.rejects(texts)
        if not passed.all():
            alive, texts = alive[passed], texts.keep(passed)
    kept[alive] = True
    return kept


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text no rule rejects."""
    ordered = order_rules(docs, rules, text)

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            yield batch.filter(pa.array(run_cascade(Texts.of(batch.column(text)), ordered)))

    return docs.mapInArrow(run, docs.schema)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the key, the figures of its text and
    ``kept``, the cascade's verdict.  Other columns of ``docs`` are not used."""
    source = docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))
    ordered = order_rules(source, rules)

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            t = Texts.of(batch.column("text"))
            figures = [t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in figures], pa.array(run_cascade(t, ordered))],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, {FIGURES}, kept boolean")


def quality_rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Figures and verdict of every document; ``base_failed`` marks texts with
    under ten words or with over a fifth of their words in repeated windows."""
    judged = judge(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    failed = (judged.n_words < MIN_WORDS) | (100 * judged.n_repeat_words > 20 * judged.n_words)
    return judged.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
