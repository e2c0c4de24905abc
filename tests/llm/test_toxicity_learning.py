"""What the toxicity lexicon learns, on made-up texts: copies count once, and odd samples are survived."""

import random

import pytest

from starforge.llm.toxicity import learn_lexicon, score_toxicity


def _labelled(copies):
    pick = random.Random(6)
    words = ["".join(pick.choice("aeiounrstlm") for _ in range(pick.randint(3, 8))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = " ".join(pick.choices(words, k=40))
        rows.append((f"{text} vexgrub {' '.join(pick.choices(words, k=5))}", 1) if i % 4 == 0 else (text, 0))
    chance = " ".join(["onlyinthistext", *pick.choices(words, k=60)])
    return rows + [(f"{chance} {i}", 1) for i in range(copies)] + [(None, 0), ("", 0), (None, None)]


def test_near_copies_teach_no_chance_words(spark):
    lexicon = learn_lexicon(spark.createDataFrame(_labelled(80), "text string, toxic int").where("toxic is not null"))
    assert any("vexg" in term for term in lexicon.terms) and not any("onlyin" in term for term in lexicon.terms)
    assert lexicon.score("you VEXGRUB") > 0.3 > lexicon.score("you")
    assert lexicon.score("v3xgrub") > 0.3


@pytest.mark.parametrize("rows", [[], [("a b c", 0)] * 3])
def test_without_toxic_examples_nothing_is_toxic(spark, rows):
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    scored = score_toxicity(spark.createDataFrame([(1, "any text"), (2, None)], "doc_id long, text string"), lexicon)
    assert [r.predicted for r in scored.collect()] == [0, 0]
