"""Group the spelling variants of a corpus's words: misprints go to the common word they are near to.

Every letter is hashed to one of a few symbols, so a word becomes a reduced word. Two words that
differ by one letter have reduced words that are equal or differ by one symbol. There are few symbols,
so all neighbours of a reduced word can be written down and looked up among the reduced words of the
vocabulary; each pair is found from one of its two sides. Words found this way are then compared
letter by letter.

Only counted words are compared, so the work after counting grows with the vocabulary, not with
the text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.corpus import settle, text_or_empty

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 6, 5
TIMES_MORE = 5  # a word's form is at least so many times as common as the word
SYMBOLS = 8


def spelled_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for each run of letters in ``docs`` (doc_id, text), with A-Z in lower case.

    Null and empty texts have no words; repeated rows are read each.
    """
    word = F.col("word")
    ascii_only = F.octet_length(word) == F.length(word)
    return (docs.select("doc_id", F.explode(F.regexp_extract_all(text_or_empty(), F.lit(LETTERS), F.lit(0))).alias("word"))
            .select("doc_id", F.when(ascii_only, F.lower(word))
                    .otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase)).alias("word")))


def _reduced(word: Column, symbols: int) -> Column:
    letters = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.substring(word, i, F.lit(1)))
    return F.array_join(F.transform(letters, lambda c: F.conv(F.pmod(F.xxhash64(c), F.lit(symbols)).cast("string"), 10, 36)), "")


def _neighbours(code: Column, symbols: int) -> Column:
    """The reduced word itself, all with one symbol less, and all with one symbol raised.

    A word with a symbol more, or one lowered, finds this word in the same way.
    """
    places = F.sequence(F.lit(1), F.length(code))
    digits = F.array(*(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"[i]) for i in range(symbols)))
    before = lambda i: F.substring(code, F.lit(1), i - 1)
    after = lambda i: F.substring(code, i + 1, F.length(code))
    shorter = F.transform(places, lambda i: F.concat(before(i), after(i)))
    raised = F.flatten(F.transform(places, lambda i: F.transform(
        F.filter(digits, lambda d: d > F.substring(code, i, F.lit(1))), lambda d: F.concat(before(i), d, after(i)))))
    return F.array_distinct(F.concat(F.array(code), shorter, raised))


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All (word, near) of ``vocabulary`` (word, n) that differ by one inserted, deleted or replaced
    code point, each pair in both directions, with ``n`` and ``near_n``.

    ``symbols`` (2 to 36) only changes the speed: more of them make more neighbours, fewer of them more
    words to compare.
    """
    coded = vocabulary.select("word", "n", _reduced(F.col("word"), symbols).alias("code"))
    reached = coded.select("word", "n", F.explode(_neighbours(F.col("code"), symbols)).alias("reached"))
    there = coded.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.xxhash64("code").alias("at"), F.length("code").alias("near_length"))
    # Words of one reduced word reach each other, so only one direction is kept.
    found = (reached.select("word", "n", F.xxhash64("reached").alias("at"), (F.length("reached") == F.length("word")).alias("same_length"))
             .join(there, "at")
             .where((F.col("same_length") == (F.length("word") == F.col("near_length"))) & (F.levenshtein("word", "near", 1) == 1))
             .select(F.least("word", "near").alias("a"), F.greatest("word", "near").alias("b"),
                     F.when(F.col("word") < F.col("near"), F.col("n")).otherwise(F.col("near_n")).alias("a_n"),
                     F.when(F.col("word") < F.col("near"), F.col("near_n")).otherwise(F.col("n")).alias("b_n"))
             .distinct())
    ways = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    return found.select(ways.alias("way")).select("way.*")


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root) from ``forms`` (word, form): the end of each word's chain of forms.

    Each pass doubles the distance looked ahead. A form is more common than its word, so chains end.
    """
    found = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = settle(found.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")))
        found = after.select("word", "root")
        if after.where("moved").isEmpty():
            return found


def group_spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                            times_more: int = TIMES_MORE, symbols: int = SYMBOLS) -> DataFrame:
    """Per different word of ``words`` (word, one row per occurrence): its count, form and root.

    Words of fewer than ``min_letters`` code points or ``min_count`` occurrences, and nulls, are
    left out. ``n_near`` counts the words one letter away. ``form`` is the most common of these (ties: the
    first in code-point order) if it is at least ``times_more`` (2 or more) times as common as the word,
    else null; ``root`` is where following the forms ends, the word itself if it has none.
    Other columns are ignored.
    """
    if times_more < 2:
        raise ValueError("times_more must be at least 2, so that forms lead to ever more common words")
    counted = settle(words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    best = near_words(counted, symbols).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("first"))
    common = F.expr(f"-first.less >= {times_more} * n")
    formed = settle(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("first.form")).alias("form"), F.when(common, -F.col("first.less")).alias("form_n")))
    return (formed.join(_follow(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
