"""The corpus pipeline and its filters, on made-up documents with made-up secrets and odd rows among them."""

import random

import pytest

import corpus_pipeline
from starforge.llm.secrets import mask_secrets

WORDS = "garden river stone letter window market summer village paper island engine forest".split()


def test_only_the_secret_itself_is_masked(spark):
    texts = ["sat in the garden, see ftp://bob:garden@host, é password = Abcdefgh1234 end", "none here", None, "",
             "token=0123456789abcdef0123 and 0123456789abcdef0123"]
    docs = spark.createDataFrame([(i, t, f"s{i}", "x") for i, t in enumerate(texts)], "doc_id long, text string, source string, live string")
    got = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert got == {0: "sat in the garden, see ftp://bob:[secret]@host, é password = [secret] end", 1: texts[1], 2: None, 3: "",
                   4: "token=[secret] and [secret]"}


@pytest.fixture()
def corpus(spark, scratch):
    """Documents with clashing columns, repeated rows, null ids, copies, a benchmark question and a secret."""
    pick = random.Random(9)
    text = lambda n: " ".join(pick.choices(WORDS, k=n)) + f" {pick.random()}"
    question = "which of the seven rivers in this old country reaches the northern sea before the first snow of winter falls"
    rows = [(i, text(60), f"s{i % 3}") for i in range(40)]
    rows += [(40, rows[0][1], "s0"), (41, f"{text(30)} {question} {text(30)}", "s1"), (42, f"{text(40)} password = Qwertyuiop12345", "s1"),
             (None, text(50), None), (43, None, "s2"), (44, "", "s2"), rows[5], rows[5]]
    rows = [(*row, "kept", 1, 2, 3.5) for row in rows]
    spark.createDataFrame(rows, "doc_id long, text string, source string, predicted string, score int, _size int, mix_passes double").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_pipeline_survives_odd_documents(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    ids = {r.doc_id for r in rows}
    assert {r.predicted for r in rows} == {"kept"} and {(r.score, r._size) for r in rows} == {(1, 2)}
    assert not ids & {40, 41, 43, 44} and len(ids) > 20
    assert all("Qwertyuiop" not in r.text for r in rows)
    assert all(a.mix_position <= b.mix_position for a, b in zip(rows, rows[1:]))
