import re
from collections import Counter

import pyarrow as pa

from quantlake.llm import quality
from tests.llm.rows import ODD_TEXTS, documents, prose


def figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            inside.update(range(i, i + 5))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_figures_match_plain_counting(spark):
    texts = [*ODD_TEXTS, *[prose(60, i) + "\n" + prose(9, i % 3) + "\n" + prose(9, 1) for i in range(30)]]
    texts += [f"{x} | {x}" for x in texts[-5:]]
    out = {r.doc_id: r for r in quality.judge(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(out[i])[1:6] == figures(text), repr(text)[:80]


def test_cascade_order_does_not_change_the_verdict():
    texts = [*ODD_TEXTS, prose(80, 1), " | ".join(prose(50, 2).split()), prose(50, 3).upper() + "!!",
             " ".join(w + "!!" for w in prose(50, 4).split()), " ".join(w + " " + w for w in prose(40, 5).split())]
    column = pa.array(texts, pa.string())
    want = None
    for rules in (quality.RULES, quality.RULES[::-1], quality.RULES[2:] + quality.RULES[:2]):
        got = quality.run_cascade(quality.Texts.of(column), rules).tolist()
        alone = [not any(r.rejects(quality.Texts.of(column))[i] for r in rules) for i in range(len(texts))]
        assert got == alone and (want is None or got == want)
        want = got
    assert want[-5:] == [True, False, False, False, False]


def test_keep_good_returns_rows_unchanged(spark):
    docs = documents(spark, [prose(80, 1), None, "short", prose(90, 2)]).selectExpr("*", "1 as kept", "doc_id as n_words")
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3]
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_capitals_are_measured_against_letters_of_every_script():
    texts = ["Учёные прочли DNA древних людей и нашли в ней следы", "οι επιστήμονες διάβασαν το DNA", "قرأ العلماء DNA القديم",
             "과학자들은 고대 DNA 를 읽었다", "𠀀𠀁𠀂𠀃 DNA", "— … “DNA” 12", "ПРОДАЮ ГАРАЖ НЕДОРОГО dna", "BUY NOW ok", "Buy now", "12", None]
    got = quality.all_capitals(quality.Texts.of(pa.array(texts, pa.string()))).tolist()
    assert got == [False] * 5 + [True] * 3 + [False] * 3
