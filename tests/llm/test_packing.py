import os
from itertools import combinations

import numpy as np
import pytest

from quantlake.llm import packing
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_fill_finds_the_least_slack():
    pick = np.random.default_rng(3)
    for _ in range(200):
        lengths = pick.integers(1, 30, pick.integers(1, 9)).tolist()
        room = int(pick.integers(0, 70))
        counts = {k: lengths.count(k) for k in lengths}
        taken = packing.fill(counts, room)
        best = max(sum(c) for n in range(len(lengths) + 1) for c in combinations(lengths, n) if sum(c) <= room)
        assert sum(k * n for k, n in taken.items()) == best
        assert all(0 < n <= counts[k] for k, n in taken.items())


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_every_id_is_packed_once(spark, folder):
    from tokenizers import Tokenizer
    texts = [*ODD_TEXTS, "a <|endoftext|> b", "x" + " " * 1_000_000 + "y\n", *[prose(50 + 37 * i, i) for i in range(60)]]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack(documents(spark, texts).repartition(3), folder).collect()
    docs, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        docs.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        parts, want = sorted(docs[i]), [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for p in parts for x in p[1]] == want
        assert all(p[2] == len(want) for p in parts)
        assert [p[0] for p in parts] == np.cumsum([0, *[len(p[1]) for p in parts[:-1]]]).tolist()
    for members in sequences.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0
    assert packing.pack(documents(spark, ["x"]).limit(0), folder).count() == 0
