import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from quantlake.llm import byte_repeats
from tests.llm.rows import ODD_TEXTS, documents, prose


def by_hand(texts, n):
    """Bytes, bytes removed, stretches and the rest of each text, by counting all windows."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + n] for t in data for i in range(len(t) - n + 1))
    out = []
    for t in data:
        gone, until = [], 0
        for i in range(len(t)):
            if i + n <= len(t) and seen[t[i:i + n]] > 1:
                until = i + n
            gone.append(i < until)
        out.append((len(t), sum(gone), sum(k for k, _ in groupby(gone)), bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


def made_up_texts():
    pick, passages = random.Random(8), [prose(60, i)[:n] for i, n in enumerate((199, 200, 201, 230, 300, 330))]
    passages += ["日本語のとても長い文章です。" * 9, prose(300, 77), "ab " * 100]
    texts = [*ODD_TEXTS, *passages, "same line of a text that says it again\n" * 9, prose(90, 5) * 2]
    for i in range(80):
        parts = [prose(pick.randint(0, 50), 1000 + i), pick.choice(passages), prose(pick.randint(0, 9), 2000 + i)]
        if i % 3 == 0:
            cut = pick.choice(passages)
            parts.append(cut[pick.randint(0, len(cut) // 2):])
        texts.append(pick.choice(["", " ", "\n"]).join(parts))
    texts += texts[-20:-10]
    near = prose(400, 9)
    texts += [near[:k] + "#" + near[k:] for k in (150, 700, 1500)]
    pick.shuffle(texts)
    return texts


def test_matches_count_of_all_windows(spark):
    texts = made_up_texts()
    rows = {r.doc_id: r for r in byte_repeats.drop_repeated_strings(documents(spark, texts).repartition(5)).collect()}
    assert len(rows) == len(texts)
    for i, want in enumerate(by_hand(texts, 200)):
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) == want, (i, texts[i][:50])


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [prose(60, 1), prose(60, 1), prose(60, 2)]).selectExpr(
        "nullif(doc_id, 1) as doc_id", "text", "1 as doc", "2 as open0", "3 as common")
    twice = docs.where("doc_id = 2")
    got = byte_repeats.drop_repeated_strings(docs.union(twice)).collect()
    assert all(r.n_removed == r.n_bytes and r.n_spans == 1 for r in got) and len(got) == 4
    assert byte_repeats.drop_repeated_strings(docs.limit(0)).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_runs_hold_every_suffix_once(letters, monkeypatch):
    monkeypatch.setattr(byte_repeats, "_STEP", 300)
    pick = np.random.default_rng(letters)
    data, offsets = pick.integers(0, letters, 1500).astype(np.uint8), np.array([0, 0, 150, 700, 1500])
    runs = byte_repeats.anchored(data, offsets, 200, 100)
    for size, _ in byte_repeats.PASSES:
        runs = byte_repeats.split(runs, size)
        assert (runs.last - runs.first < size).all()
        starts = [x for a, b in zip(runs.first, runs.last, strict=True) for x in range(a, b + 1)]
        assert starts == [*range(150, 501), *range(700, 1301)]


def test_runs_do_not_depend_on_the_texts_before(monkeypatch):
    monkeypatch.setattr(byte_repeats, "_STEP", 300)
    data = np.random.default_rng(6).integers(0, 200, 1500).astype(np.uint8)
    alone = byte_repeats.anchored(data[130:], np.array([0, 1370]), 200, 100)
    behind = byte_repeats.anchored(data, np.array([0, 130, 1500]), 200, 100)
    assert all((x + 130 == y).all() for x, y in zip(alone, behind, strict=True))
