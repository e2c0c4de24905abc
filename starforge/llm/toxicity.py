"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: case, accents, look-alike letters and digits that stand for letters. An
Aho-Corasick automaton then finds all terms of the lexicon in one pass. A text's score grows with
the summed weights of its terms per word; a term inside an exception phrase (such as a harmless
compound) does not count.

Lexicon, exceptions and the curve from sum to score are learned from labelled texts, of which a
bounded sample is enough. Terms are words and word beginnings, so a stem covers its inflections.
A term's weight is the log of how much more often toxic texts hold it; it must hold that surplus
by more than chance would give any of the terms tried.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.corpus import read_corpus_table, settle, text_or_empty
from starforge.llm.near_duplicates import BAND_ROWS, COORDINATES, SIMILARITY, sign_texts

THRESHOLD = 0.3
MAX_LABELLED = 20_000  # labelled texts to learn from
SAMPLE_PARTS = 8  # partitions of these texts, which are few enough for so many tasks
MAX_TERMS = 5_000
STEMS = range(4, 9)  # lengths of word beginnings tried as terms
LENGTH_OFFSET = 50  # words added to a text's length, so that one term in a short text isn't everything

#: Look-alikes of Latin letters, and digits used in their place.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m", "н": "h",
    "о": "o", "р": "p", "ԛ": "q", "г": "r", "ѕ": "s", "т": "t", "υ": "u", "ѵ": "v", "ԝ": "w", "х": "x", "у": "y",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "χ": "x", "ı": "i", "ß": "ss",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
}


class Folding(dict):
    """A table for ``str.translate``, filled as characters turn up; all but letters become spaces."""

    def __missing__(self, code: int) -> str:
        letters = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c)).lower()
        self[code] = folded = "".join(LOOKALIKES.get(c, c if c.isalpha() else " ") for c in letters) if letters else ""
        return folded


FOLDING = Folding()


def fold(text: str) -> str:
    """The folded words, each with one space on either side."""
    return f" {' '.join(text.lower().translate(FOLDING).split())} "


@dataclass
class Lexicon:
    """terms: folded text with a leading space, and a trailing one if it is a whole word."""

    terms: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    curve: tuple[float, float] = (-2.0, 2.0)  # intercept and slope of the log odds
    automaton: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> tuple:
        return self.terms, self.exceptions, self.curve

    def __setstate__(self, state: tuple) -> None:
        self.terms, self.exceptions, self.curve = state
        self.automaton = None

    def hits(self, folded: str) -> list[tuple[int, int, float]]:
        """Start, end and weight of each term outside of exception phrases."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for text, weight in {**self.terms, **dict.fromkeys(self.exceptions, 0.0)}.items():
                self.automaton.add_word(text, (len(text), weight))
            self.automaton.make_automaton()
        if not len(self.automaton):
            return []
        found = [(end + 1 - length, end + 1, weight) for end, (length, weight) in self.automaton.iter(folded)]
        if self.exceptions and any(not weight for *_, weight in found):
            exempt = np.zeros(len(folded) + 1, bool)
            for start, end, weight in found:
                if not weight:
                    exempt[start + 1:end - 1] = True
            found = [hit for hit in found if hit[2] and not exempt[hit[0] + 1]]
        return found

    def strength(self, text: str) -> float:
        folded = fold(text)
        total = sum(weight for *_, weight in self.hits(folded))
        return math.log1p(100 * total / (folded.count(" ") - 1 + LENGTH_OFFSET)) if total else 0.0

    def score(self, text: str) -> float:
        intercept, slope = self.curve
        return 1 / (1 + math.exp(-intercept - slope * self.strength(text)))


def _counted(rows: DataFrame, features) -> DataFrame:
    """For each feature of the texts, how many toxic and other texts have it; summed per task first."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_label = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                by_label[toxic].update(features(text))
        names = list(by_label[0] | by_label[1])
        for i in range(0, len(names), 50_000):
            part = names[i:i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *(pa.array([c[n] for n in part], pa.int64()) for c in by_label)],
                                             ["feature", "clean", "toxic"])

    return (rows.mapInArrow(count, "feature string, clean long, toxic long")
            .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def _terms(text: str) -> set[str]:
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) >= n}


def _surplus(part: Column, rest: Column, share: float) -> Column:
    """How surprising it is, in nats, that so many of a feature's texts have one label."""
    of_part = part / (part + rest)
    return part * F.log(of_part / share) + F.when(rest > 0, rest * F.log((1 - of_part) / (1 - share))).otherwise(0)


def _group_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group a bounded sample's near copies by their signatures, all in one task.

    Texts that agree on a band of coordinates are compared with the first of them.
    """
    rows = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("signature", pa.list_(pa.int16())), ("sketch", pa.list_(pa.int64()))]))
    signatures = rows["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    group = np.arange(len(signatures))
    links = []
    for at in range(0, COORDINATES, BAND_ROWS[0]):
        band = np.ascontiguousarray(signatures[:, at:at + BAND_ROWS[0]]).view(np.int64).ravel()
        _, first, member = np.unique(band, return_index=True, return_inverse=True)
        near = np.flatnonzero((signatures == signatures[first[member]]).mean(1) >= SIMILARITY)
        links.append(np.stack([near, first[member][near]]))
    one, other = np.concatenate(links, axis=1)
    while (group[one] != group[other]).any():
        smaller = np.minimum(group[one], group[other])
        np.minimum.at(group, one, smaller)
        np.minimum.at(group, other, smaller)
    yield pa.RecordBatch.from_arrays([rows["doc_id"].combine_chunks(), pa.array(group)], ["doc_id", "group_id"])


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Learn from rows (text, toxic 0 or 1), a bounded sample. Without both labels there, no term is
    learned; without any row, every text is taken for harmless.

    Copies would make chance words look telling, so near copies with the same label count once.
    """
    folded = F.arrow_udf(lambda texts: pa.array([fold(text.as_py()) for text in texts], pa.string()), "string")
    sample = settle(labelled.select(text_or_empty().alias("text"), F.col("toxic").cast("int").alias("toxic")).repartition(SAMPLE_PARTS))
    given = settle(sample.withColumn("folded", folded("text")).withColumn("doc_id", F.xxhash64("folded")))
    groups = sign_texts(given.select("doc_id", F.col("folded").alias("text"))).repartition(1).mapInArrow(_group_sample, "doc_id long, group_id long")
    rows = settle(given.join(F.broadcast(groups.distinct()), "doc_id").groupBy("group_id", "toxic").agg(F.min("text").alias("text"))
                  .select("text", "toxic").coalesce(SAMPLE_PARTS))
    counts = dict(rows.groupBy("toxic").count().collect())
    clean, toxic = counts.get(0, 0), counts.get(1, 0)
    if not clean and not toxic:
        return Lexicon({})
    if not clean or not toxic:
        return Lexicon({}, curve=(math.log((toxic + 0.5) / (clean + 0.5)), 0.0))
    share = toxic / (clean + toxic)
    tried = settle(_counted(rows, _terms).where("toxic > 1"))
    chance = math.log(max(2, tried.count())) + 1
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    surplus = _surplus(F.col("toxic"), F.col("clean"), share)
    found = (tried.withColumn("weight", weight).where((F.col("weight") > 1) & (surplus > chance))
             .orderBy(surplus.desc(), "feature").limit(MAX_TERMS).collect())
    terms: dict[str, float] = {}
    for row in sorted(found, key=lambda r: len(r.feature)):  # a beginning stands for all that it begins, if as telling
        shorter = [terms[row.feature[:n]] for n in range(2, len(row.feature)) if row.feature[:n] in terms]
        if not shorter or row.weight > max(shorter) + 1:
            terms[row.feature] = row.weight
    plain = Lexicon(terms)

    def phrases(text: str) -> set[str]:
        """Each term's word with the word after it, and with the word before it."""
        folded, found = fold(text), set()
        for start, _, _ in plain.hits(folded):
            end = folded.index(" ", start + 1)
            if end + 1 < len(folded):
                found.add(folded[start:folded.index(" ", end + 1) + 1])
            if start:
                found.add(folded[folded.rindex(" ", 0, start):end + 1])
        return found

    harmless = (_counted(rows, phrases).where((F.col("clean") > F.col("toxic")) & (_surplus(F.col("toxic"), F.col("clean"), 0.5) > chance))
                .orderBy(F.col("clean").desc(), "feature").limit(MAX_TERMS).collect())
    lexicon = Lexicon(terms, frozenset(r.feature for r in harmless))

    def strengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([round(lexicon.strength(t.as_py()), 1) for t in batch["text"]], pa.float64())],
                                             ["toxic", "strength"])

    bins = rows.mapInArrow(strengths, "toxic int, strength double").groupBy("strength", "toxic").count().collect()
    return Lexicon(terms, lexicon.exceptions, _fit([(r.strength, r.toxic, r["count"]) for r in bins]))


def _fit(bins: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Logistic regression on binned rows by Newton's method; the slope is drawn weakly to 0."""
    x, y, n = (np.array(column, float) for column in zip(*bins))
    design, at = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    ridge = np.array([0.01, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + np.diag(ridge), design.T @ (n * (y - p)) - ridge * at)
        at += np.clip(step, -2, 2)
    return float(at[0]), float(at[1])


def in_fold(doc_id: Column) -> Column:
    """The quarter of documents that is held out to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """Up to ``most`` labelled texts outside the held-out fold, the same ones on each run.

    The sample's ids are few enough to send to every task, so texts are not shuffled.
    """
    chosen = (labels.where(~in_fold(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (0 or 1) to ``docs``, whose columns and rows all stay.

    A null or empty text scores as a text without terms. Columns of those two names are replaced.
    """
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([lexicon.score(text.as_py()) for text in texts], pa.float64())

    scored = F.arrow_udf(score, "double")(text_or_empty())
    return docs.withColumn("score", scored).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(labelled_sample(docs, read_corpus_table(spark, folder, "labels")))
    return score_toxicity(docs, lexicon).select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), "score", "predicted")
