"""The trained sentiment model.  All texts and labels are made up for the test."""

import random
from datetime import datetime, timedelta

import pytest

from quantlake.operators import text_model
from quantlake.operators.models import LexiconSentimentModel
from quantlake.plans import jobs

NOUNS = ("shares", "bank", "oil", "token", "bond", "gold", "wheat", "fund", "market", "miner")


def facts(n):
    """Labels follow from the order of two words, which single words can't tell."""
    pick, start, rows = random.Random(3), datetime(2024, 1, 1), []
    for i in range(n):
        label = pick.choice(("POSITIVE", "NEGATIVE", "NEUTRAL"))
        said = {"POSITIVE": "up not down", "NEGATIVE": "down not up", "NEUTRAL": "not up down"}[label]
        text = " ".join([*pick.choices(NOUNS, k=3), said, *pick.choices(NOUNS, k=2)])
        rows.append((i, 1, "x", start + timedelta(hours=i // 2), 0.1, label.lower() + " " if i % 9 == 0 else label, text))
    rows += [(n, 1, "x", start, 0.1, None, "up"), (n + 1, 1, "x", start, 0.1, "POSITIVE", " \n"),
             (n + 2, 1, "x", start, 0.1, "BULLISH", "up"), (n + 3, 1, "x", start, 0.1, "NEUTRAL", None), rows[-1], rows[-2]]
    return rows


SCHEMA = ("sentiment_id long, symbol_id long, source string, ts timestamp, sentiment_score double, "
          "sentiment_label string, text_snippet string")


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("sentiment")
    rows = facts(600)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/sentiment_scores.parquet")
    predicted = jobs.train_sentiment_model_job(spark, str(root), f"{root}/out").collect()
    return root, rows, predicted


def test_learns_word_order_and_predicts_the_latest_rows(trained, spark):
    root, _, predicted = trained
    assert sorted(r.sentiment_id for r in predicted) == list(range(510, 600))
    assert sum(r.actual == r.predicted for r in predicted) >= 85
    for r in predicted:
        assert r.sentiment_score == {"POSITIVE": r.confidence, "NEGATIVE": -r.confidence, "NEUTRAL": 0.0}[r.predicted]
        assert 1 / 3 <= r.confidence <= 1
    figures = spark.read.parquet(f"{root}/out/accuracy").first()
    assert figures.n_test == 90 and figures.accuracy > 0.9 > 0.6 > figures.commonest_label_accuracy
    labels = {r.label: r for r in spark.read.parquet(f"{root}/out/labels").collect()}
    for name in text_model.LABELS:
        both = sum(r.actual == r.predicted == name for r in predicted)
        assert labels[name].recall == pytest.approx(both / sum(r.actual == name for r in predicted))
        assert labels[name].precision == pytest.approx(both / sum(r.predicted == name for r in predicted))


def test_saved_model_beats_word_lists_where_articles_are_scored(trained, spark):
    root, rows, predicted = trained
    test = text_model.labelled_snippets(spark.createDataFrame(rows[510:600], SCHEMA))
    right = [sum(r.actual == r.predicted for r in text_model.predict_labels(test, model).collect())
             for model in (text_model.load_text_model(spark, f"{root}/out/model"), LexiconSentimentModel)]
    assert right[0] == sum(r.actual == r.predicted for r in predicted) > right[1]


def test_only_labels_that_occur_are_fitted(spark):
    rows = [(f"{w} {i % 7}", label) for i in range(60) for w, label in (("up", "POSITIVE"), ("down", "NEGATIVE"), ("flat", "NEUTRAL"))]
    train = spark.createDataFrame([*rows, ("up", None)], "text string, label string")
    val = spark.createDataFrame([("up", "POSITIVE"), ("down", "BULLISH"), ("flat", None)], "text string, label string")
    model = text_model.fit_text_model(train, val, "text", "label").collect()
    # Weights are centred over all classes, so that any other class would show in the sums.
    for r in model:
        assert sorted(r.labels) == sorted(text_model.LABELS)
        assert sum(r.weights) == pytest.approx(0, abs=1e-6)


def test_terms_keep_order_and_word_forms():
    assert text_model.terms("Not Up, up!") == ["not", "up", "up", "not up", "up up"]
    assert text_model.terms("rallies") == ["rallies", "#rall", "#alli", "#llie", "#lies"]
    assert text_model.terms(" ") == []
