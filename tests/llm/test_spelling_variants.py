"""Spelling variants against comparing all pairs of words, on made-up words with odd ones among them."""

import random
import re
from collections import Counter

import pytest

from starforge.llm.spelling_variants import group_spelling_variants, near_words, spelled_words


def _near(a, b):
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _vocabulary():
    pick = random.Random(8)
    words = {"".join(pick.choice("abcéÿ") for _ in range(pick.choice([2, 3, 6, 7]))) for _ in range(250)}
    return {word: pick.choice([1, 4, 5, 5, 25, 26, 130, 700]) for word in sorted(words)} | {"information": 130, "informaton": 26, "infrmaton": 5, "x" * 300: 30, "x" * 299: 6}


@pytest.mark.parametrize("symbols", [2, 8, 36])
def test_near_words_are_all_pairs_one_letter_apart(spark, symbols):
    words = _vocabulary()
    got = near_words(spark.createDataFrame(list(words.items()), "word string, n long"), symbols).collect()
    assert Counter(map(tuple, got)) == Counter((a, words[a], b, words[b]) for a in words for b in words if _near(a, b))


def test_forms_and_roots(spark):
    words = _vocabulary()
    rows = [(word, "extra") for word, n in words.items() for _ in range(n)] + [(None, ""), ("", "")] * 9
    kept = {word: n for word, n in words.items() if len(word) >= 6 and n >= 5}
    want = {}
    for word, n in kept.items():
        near = sorted((-kept[other], other) for other in kept if _near(word, other))
        good = near and -near[0][0] >= 5 * n
        want[word] = near[0][1] if good else None, n, len(near), -near[0][0] if good else None
    got = {r.word: r for r in group_spelling_variants(spark.createDataFrame(rows, "word string, n string")).collect()}
    assert got.keys() == want.keys()
    for word, r in got.items():
        root = word
        while want[root][0]:
            root = want[root][0]
        assert (r.form, r.n, r.n_near, r.form_n, r.root) == (*want[word], root)
    assert got["infrmaton"].root == "information"


def test_words_of_texts(spark):
    texts = ["Año ÀÉ l'été ×÷ x1Y", None, "", "漢字 ABC-def"]
    got = spelled_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    upper = {c: c + 32 for c in range(65, 91)}
    assert sorted(map(tuple, got)) == sorted((i, w.translate(upper)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))


def test_no_words(spark):
    assert group_spelling_variants(spark.createDataFrame([], "word string")).isEmpty()
