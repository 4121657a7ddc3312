import os

import pytest

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module", autouse=True)
def tokenizers():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def test_stages_pass_documents_on(spark, tmp_path):
    # The token is made up for this test.
    clean = [prose(60 + i, i) for i in range(40)]
    texts = [*clean, clean[3], f"{prose(70, 99)} token = 0123456789abcdef", prose(30, 98).replace(" ", " | "), *ODD_TEXTS]
    docs = documents(spark, texts, ["a" if i % 3 else None for i in range(len(texts))]).selectExpr("*", "1 as kept")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    seen = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept"]
        seen.append(docs.collect())
    ids = [{r.doc_id for r in rows} for rows in seen]
    assert ids[0] >= set(range(42)) and 42 not in ids[0]
    assert ids[1] == ids[0] - {40}
    assert ids[2] == ids[1] and all("0123456789abcdef" not in r.text for r in seen[2])
    assert ids[3] <= ids[2]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids[3]


def test_empty_table(spark, tmp_path):
    documents(spark, ["x"]).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
