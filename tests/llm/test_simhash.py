import random
import re

import xxhash

from quantlake.llm import simhash
from quantlake.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, prose


def fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_matches_comparison_of_all_pairs(spark):
    texts = [*ODD_TEXTS, "É Test OF Case", prose(700, 3)]
    pick = random.Random(1)
    for _ in range(60):
        words = texts[-1 if pick.random() < 0.5 else len(ODD_TEXTS) + 1].split()
        words[pick.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    out = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    want = [fingerprint(t) for t in texts]
    assert [out[i].fingerprint % (1 << 64) for i in range(len(texts))] == want
    root = groups(range(len(texts)), lambda a, b: (want[a] ^ want[b]).bit_count() <= 4)
    assert {i: r.component_id for i, r in out.items()} == root


def test_links_keep_the_groups_of_random_fingerprints(spark):
    pick, prints = random.Random(5), set()
    for _ in range(12):
        at = pick.getrandbits(64)
        for _ in range(25):
            for bit in pick.sample(range(64), pick.randint(0, 4)):
                at ^= 1 << bit
            prints.add(at)
    prints = sorted(prints)
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    classes = spark.createDataFrame([(s, 1 + s % 5) for s in signed], "fingerprint long, n long")
    rows = connected_components(simhash.close_links(classes)).collect()
    got = {}
    for r in rows:
        got.setdefault(r.root, set()).add(signed[r.node])
    want = {}
    for node, root in groups(prints, lambda a, b: (a ^ b).bit_count() <= 4).items():
        want.setdefault(root, set()).add(node)
    assert sorted(map(sorted, got.values())) == sorted(sorted(x) for x in want.values() if len(x) > 1)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5), (None, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}


def test_one_of_each_group_stays(spark):
    docs = documents(spark, [prose(50, 1), prose(50, 1), None, "", prose(50, 2)]).selectExpr("*", "7 as fingerprint")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
