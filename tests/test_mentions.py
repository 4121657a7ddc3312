"""Symbols mentioned in articles.  All symbols and articles are made up for the test."""

import random

import regex

from quantlake.operators.mentions import link_news

ARTICLES = "id string, symbol string, title string, content string, term string"
SYMBOLS = "symbol_id long, ticker string, name string, kind string"


def by_hand(articles, symbols):
    def words(text):
        return regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text or "")

    def within(some, text):
        return bool(some) and any(text[i:i + len(some)] == some for i in range(len(text) - len(some) + 1))

    out = {}
    for key, *fields in articles:
        for number, ticker, name, _ in symbols:
            hits = [within(words(ticker), words(f)) or within(words((name or "").lower()), words((f or "").lower()))
                    for f in fields[:3]]
            if any(hits):
                before = out.get((key, number), (ticker, False, False, False))
                out[key, number] = (ticker, *[a or b for a, b in zip(before[1:], hits, strict=True)])
    return out


def test_matches_search_for_every_symbol(spark):
    pick = random.Random(6)
    parts = ["gold", "Bank", "of", "Đồng", "É́a", "ABC", "VX", "straße", "x1", "٣", "Energy", "naïve", "naïve"]
    symbols = [(i, ".".join(pick.choices(parts, k=pick.randint(1, 2))), " ".join(pick.choices(parts, k=pick.randint(1, 4))), "a")
               for i in range(60)]
    symbols += [(100, "…", None, "a"), (101, "GC=F", "--", "a"), (102, "ÅB", "gold", "a"), (103, "ZZ", "GOLD", "a")]
    texts = [pick.choice([" ", ", ", "-", "\n"]).join(
        w.upper() if pick.random() < 0.2 else w for w in pick.choices(parts, k=pick.randint(0, 9))) for _ in range(300)]
    articles = [(str(i // 2), pick.choice(["ABC", "GENERAL", None, "GC=F"]), texts[i], texts[-i] if i % 7 else None, "t")
                for i in range(150)]
    articles.append(articles[3])
    got = link_news(spark.createDataFrame(articles, ARTICLES), spark.createDataFrame(symbols, SYMBOLS)).collect()
    want = by_hand(articles, symbols)
    assert {(r.id, r.symbol_id): tuple(r)[2:] for r in got} == want
    assert len(got) == len(want) > 500


def test_empty_tables(spark):
    articles = spark.createDataFrame([("1", "A", "A b", None, "t")], ARTICLES)
    symbols = spark.createDataFrame([(1, "A", None, "a")], SYMBOLS)
    assert link_news(articles, symbols.limit(0)).count() == 0
    assert link_news(articles.limit(0), symbols).count() == 0
    assert [tuple(r) for r in link_news(articles, symbols).collect()] == [("1", 1, "A", True, True, False)]
