"""Find near-duplicate documents with DartMinHash signatures.

A text is the weighted set of its five-word shingles; a shingle's weight is how often it occurs.
Hashed darts are thrown at the region of weight and rank that each shingle spans. Each dart falls
on one coordinate of the signature, and a coordinate keeps its dart of lowest rank. Ranks are
gone through from low to high in slabs, only until every coordinate has a dart, so a text costs
about as many darts whether it is short or long. Two signatures agree on a coordinate as often as
the texts' weighted Jaccard similarity. Where that estimate leaves doubt, the shingles themselves are
compared.

Texts with equal signatures form a class. Bands of coordinates then bring similar classes
together: within a band's group every class is compared with the group's smallest, its pivot, and
never with all others. Texts that this leaves apart, because a group mixes several kinds of text, are grouped again
by longer bands, which tell the kinds apart: two texts of similarity 0.8 still share eight bands of
six coordinates and five of eight, texts of similarity 0.5 hardly one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.corpus import read_corpus_table, settle, text_or_empty
from starforge.llm.hashing import U64, WORD_BASE, Rolling, Words, hashed_words, mix

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 128
BAND_ROWS = (4, 6, 8, 12, 16)  # coordinates that must agree, at first and in each later pass
BANDS = COORDINATES // BAND_ROWS[0]  # of each pass; later ones overlap
SKETCH_BITS = 7  # of each coordinate, enough to compare two signatures
SLABS = [2.0**-6] + [2.0**-n for n in range(6, 0, -1)]  # widths of the first ranks; later slabs have width 1


def _dart_counts(width: float) -> np.ndarray:
    """Bounds on a uniform 64-bit number that turn it into a Poisson number of darts."""
    chances = np.cumsum([math.exp(-width) * width**n / math.factorial(n) for n in range(16)])
    return (np.minimum(chances, 1 - 2.0**-53) * 2.0**64).astype(U64)


BOUNDS = {width: _dart_counts(width) for width in {*SLABS, 1.0}}


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Of each shingle, its text's number within the chunk, and its hash."""
    ends = np.cumsum(words.counts)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))  # one shingle of all their words
    at = words.run_starts(SHINGLE_WORDS)
    first, last = np.concatenate([at, (ends - words.counts)[short]]), np.concatenate([at + SHINGLE_WORDS, ends[short]])
    return words.text[first], Rolling(words.hashes, WORD_BASE).hash(first, last)


def _unit_cells(text: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles by text, with another hash for each unit of a shingle's weight."""
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    # The n-th occurrence of a shingle is the n-th unit of its weight.
    unit = np.arange(len(text)) - np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    return text, mix(shingles + unit.astype(U64) * U64(0xD6E8FEB86659FD93))


def dart_signatures(text: np.ndarray, shingles: np.ndarray, texts: int) -> np.ndarray:
    """One signature per text, from the shingles of all of them; a text without shingles has zeros."""
    text, cells = _unit_cells(text, shingles)
    signatures = np.full(texts * COORDINATES, np.iinfo(U64).max)
    slab = 0
    while len(cells):
        width = SLABS[slab] if slab < len(SLABS) else 1.0
        drawn = mix(cells ^ U64((slab + 1) * 0xA24BAED4963EE407 % 2**64))
        hit = np.flatnonzero(drawn > BOUNDS[width][0])
        counts = np.searchsorted(BOUNDS[width], drawn[hit], "left")
        cell = np.repeat(hit, counts)
        nth = np.arange(len(cell)) - np.repeat(np.cumsum(counts) - counts, counts)
        darts = mix(drawn[cell] + (nth + 1).astype(U64) * U64(0x9FB21C651E98DF25))
        ranks = U64(slab << 48) | darts >> U64(16)
        np.minimum.at(signatures, text[cell] * COORDINATES + (mix(darts) % U64(COORDINATES)).astype(np.int64), ranks)
        slab += 1
        if slab >= 3:
            open_ = (signatures.reshape(texts, COORDINATES) == np.iinfo(U64).max).any(1)[text]
            text, cells = text[open_], cells[open_]
    return signatures.reshape(texts, COORDINATES)


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch["text"]):
            n = len(words.counts)
            signatures = dart_signatures(*_shingles(words), n)
            small = (signatures ^ signatures >> U64(32)).astype(np.uint16).view(np.int16)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(words.first, n), pa.array(list(small), pa.list_(pa.int16())), pa.array(list(_sketches(small)), pa.list_(pa.int64()))],
                ["doc_id", "signature", "sketch"])


def sign_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, signature, sketch) per row of ``docs`` (doc_id, text); null and empty texts are alike."""
    return (docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
            .mapInArrow(_sign, "doc_id long, signature array<smallint>, sketch array<long>"))


def _sketches(signatures: np.ndarray) -> np.ndarray:
    """The lowest bits of all coordinates, each number holding one bit of 64 of them."""
    planes = [np.packbits(signatures >> bit & 1, axis=1).view(np.int64) for bit in range(SKETCH_BITS)]
    return np.concatenate(planes, axis=1)


def _agreement(a: str, b: str) -> Column:
    words = COORDINATES // 64
    differ = [reduce(Column.bitwiseOR, (F.col(a)[i].bitwiseXOR(F.col(b)[i]) for i in range(word, SKETCH_BITS * words, words)))
              for word in range(words)]
    return 1 - reduce(Column.__add__, map(F.bit_count, differ)) / COORDINATES


def _cells_of_each(texts: pa.Array) -> Iterator[np.ndarray]:
    for words in hashed_words(texts):
        text, cells = _unit_cells(*_shingles(words))
        yield from np.split(cells, np.searchsorted(text, np.arange(1, len(words.counts))))


def _really_near(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) of doc_ids whose texts have at least this weighted Jaccard similarity."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(_cells_of_each(batch["a_text"]), _cells_of_each(batch["b_text"])):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                near.append(shared >= similarity * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = settle(docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).join(wanted, "doc_id", "left_semi").distinct())
    text_of = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))
    return pairs.join(text_of("a"), "a").join(text_of("b"), "b").select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long")


def connect(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): rows (id, component), the component's smallest id.

    Each pass takes every id's smallest neighbour's component and then that one's own, so long
    chains halve. Only ids and components are shuffled, and they stay on the executors.
    """
    both = settle(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    found = settle(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        near = (both.join(found, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near")))
        closer = found.join(near, F.col("id") == F.col("a")).select("id", "component", F.least("component", "near").alias("near"))
        jump = closer.select(F.col("id").alias("near"), F.col("near").alias("further"))
        after = settle(closer.join(jump, "near", "left")
                       .select("id", F.least("near", "further").alias("component"), (F.least("near", "further") < F.col("component")).alias("moved")))
        found = after.select("id", "component")
        if after.where("moved").isEmpty():
            return found


def group_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per doc_id of ``docs`` (doc_id, text): ``group_id``, the smallest doc_id of its group of near
    copies, and ``class_id``, the smallest doc_id with the same signature.

    Texts are linked from a similarity of ``similarity`` on, and links connect groups. Where the
    signatures' estimate is within three standard errors of it, the texts themselves are compared.
    A document without copies is a group of its own. Null and empty texts
    and texts of white space are copies of each other. Rows that share a doc_id are one document,
    which joins the groups of all its texts. A null doc_id has a null group. Other columns are
    ignored.
    """
    doubt = 3 * math.sqrt(similarity * (1 - similarity) / COORDINATES)
    signed = settle(sign_texts(docs)
                    .select("*", F.xxhash64("signature").alias("key"), F.xxhash64(F.lit(1), "signature").alias("key2")))
    classes = settle(signed.where("doc_id is not null").groupBy("key", "key2")
                     .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch")))
    members = (signed.select("doc_id", "key", "key2").join(classes.select("key", "key2", "id"), ["key", "key2"])
               .select("doc_id", F.col("id").alias("class_id")).distinct())
    sketch_of = lambda name: classes.select(F.col("id").alias(name), F.col("sketch").alias(f"{name}_sketch"))
    # Signatures go on with their own beginning, so that the last bands are as long as the others.
    rings = classes.select("id", F.concat("signature", F.slice("signature", 1, max(BAND_ROWS))).alias("ring"))
    apart = rings.select("id", "ring", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("at"))
    links, unsure = [], []
    for rows in BAND_ROWS:
        banded = apart.select("id", "at", F.xxhash64("at", F.slice("ring", F.col("at") * BAND_ROWS[0] + 1, F.lit(rows))).alias("band"))
        pivots = settle(banded.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("_last")).where("pivot != _last").drop("_last"))
        pairs = (banded.join(pivots, "band").where("id != pivot")
                 .groupBy("id", "pivot").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at"))).alias("bands")))
        compared = settle(pairs.join(sketch_of("id"), "id").join(sketch_of("pivot"), "pivot")
                          .select("id", "pivot", "bands", _agreement("id_sketch", "pivot_sketch").alias("alike")))
        near = F.col("alike") >= similarity + doubt
        pair = F.col("id").alias("a"), F.col("pivot").alias("b")
        links.append(compared.where(near).select(*pair))
        unsure.append(compared.where(~near & (F.col("alike") >= similarity - doubt)).select(*pair))
        left = compared.where(~near)
        if left.isEmpty():
            break
        at = F.explode(F.filter(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda n: F.getbit("bands", n) == 1))
        apart = left.groupBy("id").agg(F.bit_or("bands").alias("bands")).join(rings, "id").select("id", "ring", at.alias("at"))
    links.append(members.where("doc_id != class_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b")))
    components = connect(reduce(DataFrame.union, links))
    component_of = lambda name: components.select(F.col("id").alias(name), F.col("component").alias(f"{name}_component"))
    # What other links connect anyway needs no comparison.
    open_ = settle(reduce(DataFrame.union, unsure).distinct().join(component_of("a"), "a", "left").join(component_of("b"), "b", "left")
                   .where(F.coalesce("a_component", "a") != F.coalesce("b_component", "b")).select("a", "b"))
    if not open_.isEmpty():
        links.append(_really_near(open_, docs, similarity))
        components = connect(reduce(DataFrame.union, links))
    grouped = members.join(components, F.col("doc_id") == F.col("id"), "left")
    lone = signed.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("group_id"), F.lit(None).cast("long").alias("class_id"))
    return (grouped.groupBy("doc_id").agg(F.min(F.coalesce("component", "doc_id")).alias("group_id"), F.min("class_id").alias("class_id"))
            .union(lone))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest doc_id of its group; null ids stay."""
    extra = group_near_duplicates(docs).where("doc_id != group_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def group_near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_near_duplicates(read_corpus_table(spark, folder, "documents"))
