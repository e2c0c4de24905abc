"""Find near-duplicate embeddings by sorting them several times along random projections.

In each pass every vector gets a string of hashes: which of the randomly turned axes it lies closest
to, in one random turn of space after another. Sorted by that string, vectors that point the same way
stand close together, and each is compared with a bounded number before it. A pair that one pass
leaves apart is brought together by another. Pairs count as linked only if their cosine, in
double precision, says so, and links connect components.

Links are then counted inside each component, where near vectors already are together. Two vectors whose
angles to the component's middle add up to less than the limit must be linked, so only pairs with an
outlying vector are compared, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.corpus import read_corpus_table, settle
from starforge.llm.near_duplicates import connect

COSINE = 0.95
PASSES = 12
HASHES = 8  # of a sort key, one byte each
WINDOW = 512  # vectors before it that each vector is compared with
BATCH = 1024
BLOCK = 2048  # vectors of a component in one block


def _by_size(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of the vectors of each length, the numbers of their rows, and a matrix of them scaled to length 1.

    A vector that has no direction, or a null or non-finite component, becomes NaN.
    """
    sizes = vectors.value_lengths().fill_null(0).to_numpy()
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), size)
        with np.errstate(invalid="ignore", divide="ignore"):
            values /= np.abs(values).max(1, keepdims=True)  # first, so that squares stay in range
            yield rows, values / np.linalg.norm(values, axis=1, keepdims=True)


def _keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key usable vectors by their values and drop the others' vectors."""
    for batch in batches:
        keys = np.full(len(batch), None)
        for rows, units in _by_size(batch["embedding"]):
            for row, unit in zip(rows, units):
                if not np.isnan(unit).any():
                    keys[row] = xxhash.xxh3_128_digest(unit.tobytes())
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(keys, pa.binary()), batch["embedding"]], ["vec_id", "key", "vector"])


def _turn(number: int, size: int) -> np.ndarray:
    """A random rotation, the same in every worker."""
    return np.linalg.qr(np.random.default_rng([number, size]).standard_normal((size, size)))[0]


def sort_keys(units: np.ndarray, number: int) -> np.ndarray:
    """The sort keys of one pass: per hash, the axis that a vector lies closest to, and on which side."""
    keys = np.zeros(len(units), np.uint64)
    for n in range(HASHES):
        turned = units @ _turn(number * HASHES + n, units.shape[1])
        axis = np.abs(turned).argmax(1)
        side = turned[np.arange(len(units)), axis] > 0
        keys = keys << np.uint64(8) | (axis * 2 + side).astype(np.uint64) % np.uint64(256)
    return keys.view(np.int64)


def _spread(passes: int):
    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, units in _by_size(batch["vector"]):
                part = batch.take(pa.array(rows))
                for number in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), number, np.int32)), pa.array(sort_keys(units, number)), part["key"], part["vector"]],
                        ["pass", "at", "key", "vector"])
    return spread


def _linked_in_windows(cosine: float):
    """Links among sorted rows: each linked vector with the first one it is connected to in its window."""
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # pass, keys, vectors
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                piece = batch.slice(start, BATCH)
                numbers = piece["pass"].to_numpy()
                for rows, units in _by_size(piece["vector"]):
                    for number in np.unique(numbers[rows]):
                        mine = numbers[rows] == number
                        keys, these = np.array(piece["key"].to_pylist(), object)[rows[mine]], units[mine]
                        if before and before[0] == (number, units.shape[1]):
                            keys, these = np.concatenate([before[1], keys]), np.concatenate([before[2], these])
                        linked = these @ these.T >= cosine
                        first = _first_connected(linked)
                        far = np.flatnonzero(first != np.arange(len(first)))
                        yield pa.RecordBatch.from_arrays([pa.array(keys[far], pa.binary()), pa.array(keys[first[far]], pa.binary())], ["a", "b"])
                        before = (number, units.shape[1]), keys[-WINDOW:], these[-WINDOW:]
    return link


def _first_connected(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row is connected to."""
    np.fill_diagonal(linked, True)
    first = np.arange(len(linked))
    busy = np.flatnonzero(linked.sum(1) > 1)
    linked = linked[np.ix_(busy, busy)]
    while len(busy):
        closer = np.where(linked, first[busy], len(first)).min(1)
        if np.array_equal(closer, first[busy]):
            break
        first[busy] = closer
    return first


def _total(column: str):
    """The sum of vectors of doubles, component by component."""
    return F.aggregate(F.collect_list(column), F.lit(None).cast("array<double>"),
                       lambda total, one: F.when(total.isNull(), one).otherwise(F.zip_with(total, one, lambda x, y: x + y)))


def _sum_by_component(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        components = np.array(batch["component"].to_pylist(), object)
        for rows, units in _by_size(batch["vector"]):
            names, of = np.unique(components[rows], return_inverse=True)
            sums = np.zeros((len(names), units.shape[1]))
            np.add.at(sums, of, units)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(list(sums), pa.list_(pa.float64()))], ["component", "sum"])


def _compare_blocks(cosine: float):
    """Per vector of a block pair, how many vectors it is linked to, without those that are sure."""
    def compare(rows: pa.Table) -> pa.Table:
        outlying = np.array(rows["outlying"].to_pylist(), bool)
        keys, copies = np.array(rows["key"].to_pylist(), object), rows["copies"].to_numpy()
        # One side holds outlying vectors only; the other holds vectors of every kind.
        one, other = (np.flatnonzero(rows["side"].to_numpy() == side) for side in (0, 1))
        if not len(one) or not len(other):
            return pa.table({"key": pa.array([], pa.binary()), "links": pa.array([], pa.int64())})
        (_, units), = _by_size(rows["vector"].combine_chunks())
        linked = (units[one] @ units[other].T >= cosine) & (keys[one][:, None] != keys[other][None, :])
        links = linked @ copies[other]
        # Pairs of two outlying vectors are seen from both of them.
        back = np.where(outlying[other], 0, copies[one] @ linked)
        return pa.table({"key": pa.array(np.concatenate([keys[one], keys[other]]), pa.binary()), "links": pa.array(np.concatenate([links, back]), pa.int64())})
    return compare


def _type(rows: DataFrame) -> str:
    return rows.schema["vector"].dataType.simpleString()


def _count_links(members: DataFrame, cosine: float) -> DataFrame:
    """(key, links) to other vectors, from ``members`` (key, vector, copies, component)."""
    sums = members.select("component", "vector").mapInArrow(_sum_by_component, "component binary, sum array<double>")
    middles = sums.groupBy("component").agg(_total("sum").alias("middle"))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("vectors"))

    kept = ["component", "key", "vector", "copies", "vectors"]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outlying = np.ones(len(batch), bool)
            for (rows, units), (_, middles) in zip(_by_size(batch["vector"]), _by_size(batch["middle"])):
                angles = np.arccos(np.clip((units * middles).sum(1), -1, 1))  # NaN if there is no middle
                outlying[rows] = ~(angles < math.acos(cosine) / 2 - 1e-7)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(outlying)], [*kept, "outlying"])

    measured = settle(members.join(middles, "component").join(sizes, "component").select(*kept, "middle")
                      .mapInArrow(measure, f"component binary, key binary, vector {_type(members)}, copies long, vectors long, outlying boolean"))
    inner = measured.groupBy("component").agg(F.sum(F.when(~F.col("outlying"), F.col("copies"))).alias("inner"), F.count_if("outlying").alias("outer"))
    sure = measured.join(inner, "component").select(
        "*", F.when(F.col("outlying"), 0).otherwise(F.col("inner") - F.col("copies")).alias("sure"),
        F.ceil(F.col("vectors") / BLOCK).cast("int").alias("blocks"), F.ceil(F.col("outer") / BLOCK).cast("int").alias("outer_blocks"))
    kept = ["component", "key", "vector", "copies", "outlying"]
    own = lambda blocks: F.pmod(F.xxhash64("key"), blocks).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    compared = sure.where("outer > 0")
    pairs = (compared.where("outlying").select(*kept, F.lit(0).alias("side"), own(F.col("outer_blocks")).alias("i"), every("blocks").alias("j"))
             .union(compared.select(*kept, F.lit(1).alias("side"), every("outer_blocks").alias("i"), own(F.col("blocks")).alias("j"))
                    .select(*kept, "side", "i", "j")))
    found = pairs.groupBy("component", "i", "j").applyInArrow(_compare_blocks(cosine), "key binary, links long")
    return (found.union(sure.select("key", F.col("sure").alias("links"))).groupBy("key").agg(F.sum("links").alias("links")))


def group_near_embeddings(embeddings: DataFrame, cosine: float = COSINE, passes: int = PASSES) -> DataFrame:
    """Per row of ``embeddings`` (vec_id, embedding): the vectors linked to it, and its component.

    Vectors are linked from a cosine of ``cosine`` (0.5 or more) on. ``n_links`` counts the other rows
    linked directly; ``component_id`` is the smallest vec_id that links reach, its own included; ``kept``
    marks the row with that id. Null, empty and zero vectors, and those with a null or non-finite
    component, are linked to nothing, and vectors of different lengths not to each other.
    Rows that repeat are vectors of their own, linked to each other. A null vec_id is never the
    smallest; a component of such rows alone has a null id, and they are kept. Other columns
    are ignored.

    More ``passes`` find more of the pairs that no other link connects. A table that is a thousand times
    larger needs about three times as many for the same share.
    """
    given = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    kind = given.schema["embedding"].dataType.simpleString()
    keyed = settle(given.mapInArrow(_keyed, f"vec_id long, key binary, vector {kind}"))
    # Exact copies are one vector from here on.
    vectors = settle(keyed.where("key is not null").groupBy("key").agg(F.first("vector").alias("vector"), F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    ordered = (vectors.select("key", "vector").mapInArrow(_spread(passes), f"pass int, at long, key binary, vector {kind}")
               .repartitionByRange("pass", "at", "key").sortWithinPartitions("pass", "at", "key"))
    components = connect(ordered.mapInArrow(_linked_in_windows(cosine), "a binary, b binary"))
    members = settle(vectors.join(components, F.col("key") == F.col("id")).drop("id"))
    smallest = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = members.select("key", "component").join(smallest, "component").join(_count_links(members, cosine), "key").select("key", "component_id", "links")
    found = vectors.join(linked, "key", "left").select(
        "key", F.coalesce("component_id", "vec_id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = keyed.select("vec_id", "key").join(found, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return rows.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def group_near_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_near_embeddings(read_corpus_table(spark, folder, "embeddings"))
