"""A sentiment classifier learned from labelled articles.

The model reads words, pairs of neighbouring words and runs of four letters inside
words, so that word order and word forms count.  Spark finds the most frequent of
these terms and fits a multinomial logistic regression over them, with gradients summed
over all partitions.  What it learned is one row of weights per term, at most
``MAX_TERMS`` of them.  These rows are the saved model: scoring jobs read them and get an
object that predicts batches of texts inside their tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from quantlake.operators.cleaning import strip
from quantlake.operators.models import score_sentiment
from quantlake.session import cut_lineage

LABELS = ("POSITIVE", "NEGATIVE", "NEUTRAL")
MAX_TERMS = 1 << 16
# The last one leaves little but the commonest label, which is right where texts say nothing.
PENALTIES = (0.003, 0.03, 0.3, 3.0)
_WORD = re.compile(r"[^\W_]+")


def terms(text: str) -> list[str]:
    """Words, pairs of words and inner runs of four letters, each written its own way."""
    words = _WORD.findall(text.lower())
    letters = [f"#{w[i:i + 4]}" for w in words if len(w) > 4 for i in range(len(w) - 3)]
    return [*words, *map(" ".join, zip(words, words[1:], strict=False)), *letters]


@pandas_udf(T.ArrayType(T.StringType()))
def terms_of(texts: pd.Series) -> pd.Series:
    return texts.fillna("").map(terms)


@dataclass(frozen=True)
class TermModel:
    """Weights of each term for each label."""

    places: dict[str, int]
    weights: np.ndarray
    intercepts: np.ndarray
    labels: tuple[str, ...]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        scores = np.tile(self.intercepts, (len(texts), 1))
        for row, text in enumerate(texts.fillna("")):
            # In a fixed order, so that equal texts get equal sums.
            found = sorted((self.places[t], n) for t, n in Counter(terms(text)).items() if t in self.places)
            if found:
                at, n = np.array(found).T
                scores[row] += n @ self.weights[at]
        odds = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
        best = odds.argmax(axis=1) if len(scores) else np.zeros(0, int)
        return pd.DataFrame({"label": [self.labels[i] for i in best],
                             "confidence": odds[np.arange(len(odds)), best] / odds.sum(axis=1)})


def fit_text_model(train: DataFrame, val: DataFrame, text: str, label: str, max_terms: int = MAX_TERMS,
                   penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """The weights of every term, learned from ``train``; of several penalties on large
    weights, the one with the best accuracy on ``val`` is kept.

    One row per term: ``term``, ``labels`` and ``weights`` in the order of ``labels``.  The
    row without a term holds the intercepts.  Rows without a label teach nothing.
    """
    rows = train.select(F.lit(True).alias("train"), text, label).union(val.select(F.lit(False), text, label))
    # Every step of a fit waits for its largest task, so the texts are spread evenly.
    rows = rows.repartition(2 * train.sparkSession.sparkContext.defaultParallelism)
    rows = cut_lineage(rows.select("train", terms_of(text).alias("terms"), F.col(label).alias("label")))
    learn, check = rows.where("train"), rows.where("not train")
    # A place for unknown labels would be one more class to fit, which no row has and whose
    # best intercept is infinitely low.  Only rows to check need it: such labels count as missed.
    names = StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip", stringOrderType="frequencyDesc").fit(learn)
    counted = CountVectorizer(inputCol="terms", outputCol="x", vocabSize=max_terms, minDF=min(2, learn.count())).fit(learn)
    ready = cut_lineage(counted.transform(names.transform(learn)).select("x", "y"))
    held = cut_lineage(counted.transform(names.setHandleInvalid("keep").transform(check)).select("x", "y"))
    best, model = -1.0, None
    for penalty in penalties:
        fitted = LogisticRegression(featuresCol="x", labelCol="y", family="multinomial", regParam=penalty, maxIter=60).fit(ready)
        right = fitted.transform(held).agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0] or 0.0
        if right > best:
            best, model = right, fitted
    known = list(names.labels)
    weights = model.coefficientMatrix.toArray().T
    table = [(None, known, model.interceptVector.toArray().tolist())]
    table += [(t, known, w.tolist()) for t, w in zip(counted.vocabulary, weights, strict=True)]
    return train.sparkSession.createDataFrame(table, "term string, labels array<string>, weights array<double>")


def load_text_model(spark: SparkSession, path: str) -> Callable[[], TermModel]:
    """The saved model at ``path``, as ``score_sentiment`` takes it.  It has a bounded
    number of terms, so every worker gets a copy."""
    rows = spark.read.parquet(path).orderBy("term").toPandas()
    intercepts, rest = rows[rows["term"].isna()].iloc[0], rows[rows["term"].notna()]
    weights = np.array(rest["weights"].tolist()).reshape(len(rest), -1)
    model = TermModel({t: i for i, t in enumerate(rest["term"])}, weights, np.array(intercepts["weights"]),
                      tuple(intercepts["labels"]))
    shared = spark.sparkContext.broadcast(model)
    return lambda: shared.value


def labelled_snippets(facts: DataFrame) -> DataFrame:
    """Stored sentiment facts that can teach: each once, with text and a known label."""
    label = F.upper(strip(F.col("sentiment_label")))
    return (facts.distinct().withColumn("actual", label)
            .where(F.col("actual").isin(*LABELS) & (strip(F.col("text_snippet")) != "")))


def predict_labels(facts: DataFrame, load_model: Callable[[], object]) -> DataFrame:
    scored = score_sentiment(facts.select("sentiment_id", "ts", "actual", "text_snippet"), "text_snippet", load_model)
    return scored.select("sentiment_id", "ts", "actual", F.col("sentiment_label").alias("predicted"),
                         F.round("confidence", 4).alias("confidence"), "sentiment_score")


def accuracy(predicted: DataFrame, train: DataFrame) -> DataFrame:
    """One row: the share of right predictions, and the share that always predicting the
    commonest label of ``train`` gets right."""
    common = train.groupBy("actual").count().orderBy(F.desc("count"), "actual").select(F.col("actual").alias("commonest")).limit(1)
    return predicted.join(common, how="left").agg(
        F.count("*").alias("n_test"), F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"),
        F.avg((F.col("commonest") == F.col("actual")).cast("double")).alias("commonest_label_accuracy"))


def precision_recall(predicted: DataFrame) -> DataFrame:
    """Precision and recall of each label; NULL for a label never predicted or never true."""
    sides = predicted.select(F.explode(F.array(*map(F.lit, LABELS))).alias("label"), "actual", "predicted")
    said, true = F.col("predicted") == F.col("label"), F.col("actual") == F.col("label")
    return sides.groupBy("label").agg(
        F.try_divide(F.count_if(said & true), F.count_if(said)).alias("precision"),
        F.try_divide(F.count_if(said & true), F.count_if(true)).alias("recall"), F.count_if(true).alias("n_true"))
