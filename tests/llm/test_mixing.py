import random
import re

import numpy as np
import pytest

from quantlake.llm import mixing
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_seats_go_to_the_highest_quotients():
    pick = random.Random(2)
    for _ in range(300):
        weights = [pick.choice([0, 1, 1, 2, 3.5, 10, 77]) for _ in range(pick.randint(1, 9))]
        seats, won = pick.randint(0, 60), [0] * len(weights)
        if sum(weights):
            for _ in range(seats):
                best = max(range(len(weights)), key=lambda i: (weights[i] / (2 * won[i] + 1), -i))
                won[best] += 1
        assert mixing.sainte_lague(weights, seats) == won


def test_targets_stop_at_two_passes():
    assert mixing.targets([100, 100, 1000], [5, 2, 1], 1800) == [200, 200, 1400]
    assert mixing.targets([100, 0, 100], [1, 5, 1], 100) == [50, 0, 50]
    assert mixing.targets([10, 10], [1, 1], 40) == [20, 20]


def test_drawn_words_add_up_and_only_one_document_is_cut():
    for seed in range(40):
        rng = np.random.default_rng(seed)
        sizes = rng.integers(0, 50, rng.integers(0, 20))
        wanted = int(rng.integers(0, 2 * sizes.sum() + 1))
        passes, extra = mixing.draw_documents(sizes, wanted)
        assert (passes * sizes + extra).sum() == wanted
        assert ((0 < extra) & (extra < sizes)).sum() == (extra > 0).sum() <= 1
        assert (passes[sizes == 0] == 0).all() and passes.max(initial=0) <= 2


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD_TEXTS, *[prose(20 + i % 90, i) for i in range(400)]]
    sources = [None if i % 9 == 0 else "hot" if i % 2 else f"s{i % 5}" for i in range(len(texts))]
    return documents(spark, texts, sources).selectExpr("*", "1 as taken", "2 as shard", "3 as _id", "4 as passes", "5 as extra")


def test_mix_meets_its_targets_and_repeats(docs):
    rows = mixing.mix(docs).collect()
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again)) and len(rows) == docs.count()
    source = {r.doc_id: r.source for r in docs.collect()}
    by_source = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        by_source.setdefault(source[r.doc_id], []).append(r)
    for members in by_source.values():
        size = sum(r["size"] for r in members)
        assert {r.source_size for r in members} == {size}
        assert abs(sum(r.taken for r in members) - members[0].target) <= 3 * mixing.BLOCK_WORDS
    assert mixing.mix(docs.limit(0)).count() == 0


def test_applied_mix_has_the_words_taken(docs):
    mixed = mixing.mix(docs)
    taken, got = {r.doc_id: r.taken for r in mixed.collect()}, {}
    out = mixing.apply_mix(docs, mixed)
    assert out.schema == docs.schema
    whole, cut = {r.doc_id: r.text for r in docs.collect()}, []
    for r in out.collect():
        assert whole[r.doc_id].lstrip().startswith(r.text.lstrip())
        cut += [r.doc_id] * (r.text != whole[r.doc_id])
        got[r.doc_id] = got.get(r.doc_id, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert got == {k: v for k, v in taken.items() if v}
    assert 0 < len(cut) <= len({r.source for r in docs.collect()})  # one shard a source here
