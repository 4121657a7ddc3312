import random
import re

import numpy as np
import pytest

from quantlake.llm import repeats
from tests.llm.rows import ODD_TEXTS, documents, prose


def without_repeats(texts, n):
    """For each text: its number of words and those left, by comparing all windows."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first, out = {}, []
    for i, text in enumerate(words):
        for j in range(len(text) - n + 1):
            first.setdefault(tuple(text[j:j + n]), i)
    for i, text in enumerate(words):
        gone = set()
        for j in range(len(text) - n + 1):
            if first[tuple(text[j:j + n])] < i:
                gone.update(range(j, j + n))
        out.append((len(text), " ".join(w for j, w in enumerate(text) if j not in gone)))
    return out


def made_up_texts():
    pick, passages = random.Random(4), [prose(n, n) for n in (49, 50, 51, 60, 130, 400)]
    texts = [*ODD_TEXTS, "In. " * 200, "On. " + "In. " * 80, "a b " * 90, "x a b " * 70, *passages[3:]]
    for i in range(60):
        parts = [prose(pick.randint(0, 70), 1000 + i), pick.choice(passages), prose(pick.randint(0, 9), 2000 + i)]
        if i % 3 == 0:
            cut = pick.choice(passages).split()
            parts.append(" ".join(cut[pick.randint(0, len(cut) // 2):]))
        texts.append("\n".join(parts))
    texts += texts[-20:-10]
    pick.shuffle(texts)
    return texts


def test_matches_comparison_of_all_windows(spark):
    texts = made_up_texts()
    rows = {r.doc_id: r for r in repeats.drop_repeats(documents(spark, texts).repartition(5)).collect()}
    want = without_repeats(texts, 50)
    assert len(rows) == len(texts)
    for i, (n, kept) in enumerate(want):
        assert (rows[i].n_words, rows[i].kept) == (n, kept), i
        assert rows[i].n_removed == n - len(kept.split(" ") if kept else [])
    assert sum(r.n_removed for r in rows.values()) > 1000


def test_rows_without_key_and_empty_tables(spark):
    docs = documents(spark, [prose(60, 1)] * 3).selectExpr("nullif(doc_id, 1) as doc_id", "text", "1 as names", "2 as starts")
    assert sorted((r.doc_id is None, r.n_removed) for r in repeats.drop_repeats(docs).collect()) == [
        (False, 0), (False, 60), (True, 0)]
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("letters", [2, 3, 50])
def test_equal_windows_have_equal_symbols(letters):
    pick = np.random.default_rng(letters)
    passage = pick.integers(0, letters, 80).astype(np.uint64)
    found = set()
    for _ in range(20):
        keys = np.concatenate([pick.integers(0, letters, 30), passage, pick.integers(0, letters, 30)]).astype(np.uint64)
        s = repeats.compress(keys, np.zeros(len(keys), np.int64), 50)
        assert (np.diff(s.lo) >= 0).all() and (np.diff(s.hi) >= 0).all()
        inside = (s.lo >= 30) & (s.hi <= 110)
        found.add(tuple(zip(s.name[inside].tolist(), (s.start[inside] - 30).tolist(), strict=True)))
    shared = set.intersection(*map(set, found))
    assert all(set(f) == shared for f in found)
