import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quantlake.llm import alignment
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def whole_text(folder):
    """Groups of a text, from both tokenizers over the whole of it."""
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # Byte-level tokens write each byte as one printable character.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(sorted({*range(256)} - {*plain}))}

    def groups(text):
        if not text:
            return []
        ids = a.encode(" " + text, add_special_tokens=False).ids
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in ids]
        right = []
        for i in b.encode(text):
            name = b.id_to_piece(i)
            right.append((i, bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()))
        if not all(b"".join(t for _, t in side) == (" " + text).encode() for side in (left, right)):
            return []
        ends = [{}, {}]
        for side, found in zip((left, right), ends, strict=True):
            at = 0
            for n, (_, token) in enumerate(side, 1):
                at += len(token)
                found[at] = n
        out, i, j = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            out.append(([x for x, _ in left[i:ends[0][end]]], [x for x, _ in right[j:ends[1][end]]]))
            i, j = ends[0][end], ends[1][end]
        return out

    return groups


TEXTS = [*ODD_TEXTS, "a <|endoftext|> b </s> <0x41>", "x▁y", "ﬁ ①\t\x01\x00x   y  z ", "\n\n  a  \n\t b\r\n ",
         " ", "   ", "　　 x", "!\x1c \x1f?", "你好，世界\U0001f600 ok", "end ", "end  \n", "don't can't 12345 __init__(self):\n\treturn 0",
         "café café Đồng", "x" + " " * 30000 + "y", *[prose(200, i) for i in range(5)]]


def test_matches_whole_texts(spark, folder, whole_text):
    groups = [whole_text(t) for t in TEXTS]
    links = [[(a[-1], b[-1]) for a, b in g] for g in groups]
    counts = Counter(x for one in links for x in one)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    rows = {r.doc_id: r for r in alignment.align(documents(spark, TEXTS).repartition(3), folder).collect()}
    assert len(rows) == len(TEXTS)
    for i, (group, link) in enumerate(zip(groups, links, strict=True)):
        r = rows[i]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in group)
        assert r.groups == written, (i, TEXTS[i][:40])
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in group), sum(len(b) for _, b in group))
        assert r.n_groups == r.n_links == len(link)
        assert r.count_sum == sum(counts[x] for x in link)
        assert r.n_best == sum(counts[x] == most[x[1]] for x in link)
    assert sum(not g for g in groups) < len(TEXTS) / 3


def test_empty_table_and_clashing_columns(spark, folder):
    docs = documents(spark, ["a b"]).selectExpr("doc_id", "text", "1 as groups", "2 as n_a", "3 as counts")
    assert alignment.align(docs, folder).first().n_a == 2
    assert alignment.align(docs.limit(0), folder).count() == 0


def test_perfect_hash_numbers_all_keys():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 40, 20_000))
    slots = alignment.PerfectHash(keys)
    assert sorted(slots(keys)) == list(range(len(keys)))
    assert (slots.keys[slots(keys)] == keys.astype(np.uint64)).all()
    assert (slots(np.setdiff1d(np.arange(50_000), keys)) == -1).all()
    assert (alignment.PerfectHash(keys[:0])(keys) == -1).all()
