import numpy as np
import pyarrow as pa

from quantlake.llm import classifier
from tests.llm.rows import ODD_TEXTS, documents, prose


def labelled(n, first=0):
    good = [prose(40 + i % 200, first + i) for i in range(n)]
    return [t if i % 4 else t.replace(" ", "## ") for i, t in enumerate(good)], np.array([float(i % 4 > 0) for i in range(n)])


def test_gradient_matches_differences():
    texts, labels = labelled(8)
    column = pa.array(texts)
    rng = np.random.default_rng(1)
    shapes = [(classifier.WIDTH, classifier.N_KINDS, 12), (12,), (12,), (1,)]
    net = classifier.Network(*[rng.normal(0, 0.3, s) for s in shapes])
    halves = classifier.cut(*classifier.text_bytes(column))
    found = classifier._gradient(net, halves, labels)

    def loss():
        p = classifier.predict(net, column)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for part, gradient in zip(net, found, strict=True):
        for at in np.argsort(-np.abs(gradient).ravel())[:3]:
            at = np.unravel_index(at, part.shape)
            was, step = part[at], 1e-3
            part[at] = was + step
            up = loss()
            part[at] = was - step
            down = loss()
            part[at] = was
            assert abs((up - down) / (2 * step) - gradient[at]) < 0.02 * abs(gradient[at]) + 1e-4


def test_held_out_texts_are_told_apart(spark):
    texts, labels = labelled(160)
    net = classifier.fit(pa.array(texts), labels, steps=60)
    unseen, truth = labelled(80, first=5000)
    rows = classifier.score_quality(documents(spark, [*unseen, *ODD_TEXTS]).selectExpr("*", "1 as score"), net).collect()
    score = {r.doc_id: r.score for r in rows}
    assert len(score) == len(unseen) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in score.values())
    assert np.mean([(score[i] >= 0.5) == t for i, t in enumerate(truth)]) > 0.95


def test_position_in_the_text_does_not_hide_a_fault():
    texts, labels = labelled(160)
    net = classifier.fit(pa.array(texts), labels, steps=60)
    clean, bad = prose(500, 9), prose(500, 9).replace(" ", "## ")
    assert classifier.predict(net, pa.array([clean + " " + bad]))[0] < classifier.predict(net, pa.array([clean + " " + clean]))[0]


def test_few_or_no_labels(spark):
    docs = documents(spark, ["a b c"] * 3)
    labels = spark.createDataFrame([(0, 1), (1, None)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        net = classifier.fit_sample(docs, some, "quality")
        assert len(set(classifier.predict(net, pa.array(["x", ""])).tolist())) == 1
