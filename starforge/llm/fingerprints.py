"""Fingerprint documents with Order MinHash, which follows edit distance more than word overlap.

A text is cut into words, long ones into pieces, and each run of ``RUN`` of them is a k-mer. Equal
k-mers are numbered by occurrence, so that repeats count. A hash deals the numbered k-mers into
``BINS`` bins; each bin keeps its two smallest and puts them back into text order, and the hash of
that pair is one entry of the fingerprint. Moving text about changes the pairs, even if every
k-mer stays.

It is all array functions on the text's own row: two sorts of numbers and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.corpus import read_corpus_table, settle, text_or_empty

RUN = 3
BINS = 32
PIECES = r"[^\x20\x09-\x0D]{1,16}"
PLACE_BITS = 24  # the low bits of a number hold a k-mer's place, the others its hash
LONGEST_REPEAT = 24  # bits of an occurrence number
IDS_PER_TASK = 200_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _hash_of(number: Column) -> Column:
    return F.shiftrightunsigned(number, PLACE_BITS)


def _place_of(number: Column) -> Column:
    return number.bitwiseAND((1 << PLACE_BITS) - 1)


def _numbered(hashed: Column, place: Column) -> Column:
    return F.shiftleft(hashed, PLACE_BITS).bitwiseOR(place.cast("long").bitwiseAND((1 << PLACE_BITS) - 1))


def _bin_of(number: Column) -> Column:
    return F.shiftrightunsigned(number, 64 - (BINS - 1).bit_length())


def _earlier_copies(kmers: Column, number: Column, at: Column) -> Column:
    """How many entries right before ``at`` hold the same k-mer, found by halving steps."""
    same = lambda back: (at >= back) & (_hash_of(F.get(kmers, at - back)) == _hash_of(number))
    steps = F.array(*(F.lit(1 << n) for n in reversed(range(LONGEST_REPEAT))))
    count = F.aggregate(steps, F.lit(0), lambda found, step: F.when(same(found + step), found + step).otherwise(found))
    return F.when(same(F.lit(1)), count).otherwise(0)


def fingerprint(text: Column) -> Column:
    """An array of up to ``BINS`` numbers; a text without words has none."""
    def select(numbers: Column) -> Column:  # the two smallest of each bin; numbers are sorted
        return F.filter(numbers, lambda x, i: (i < 2) | (_bin_of(F.get(numbers, i - 2)) != _bin_of(x)))

    def pair(chosen: Column) -> Column:
        def entry(x: Column, i: Column) -> Column:
            second = F.get(chosen, i + 1)
            alone = F.coalesce(_bin_of(second) != _bin_of(x), F.lit(True))
            in_order = _place_of(x) <= _place_of(second)
            return (F.when((i > 0) & (_bin_of(F.get(chosen, i - 1)) == _bin_of(x)), F.lit(None))
                    .when(alone, F.xxhash64(_hash_of(x)))
                    .when(in_order, F.xxhash64(_hash_of(x), _hash_of(second)))
                    .otherwise(F.xxhash64(_hash_of(second), _hash_of(x))))
        return F.filter(F.transform(chosen, entry), lambda x: x.isNotNull())

    words = F.regexp_extract_all(text, F.lit(PIECES), F.lit(0))
    kmers = let(words, lambda w: F.sort_array(F.transform(w, lambda x, i: _numbered(F.xxhash64(x, *(F.get(w, i + n) for n in range(1, RUN))), i))))
    numbers = let(kmers, lambda k: F.sort_array(F.transform(k, lambda x, i: _numbered(F.xxhash64(_hash_of(x), _earlier_copies(k, x, i)), _place_of(x)))))
    return let(let(numbers, select), pair)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common k-mers; two empty fingerprints are alike.

    An entry agrees if both k-mers of its pair do, so it is the root of the share of equal entries.
    """
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.sqrt(F.size(F.array_intersect(a, b)) / most))


def as_text(entries: Column) -> Column:
    return F.array_join(F.transform(entries, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def follow(ids: DataFrame) -> DataFrame:
    """Each distinct doc_id with the next one (``next_id``); the first follows the last.

    Ids are sorted in ranges, one task each; only the first id of each range is compared across.
    """
    distinct = ids.where("doc_id is not null").select("doc_id").distinct()
    parts = 1 + distinct.count() // IDS_PER_TASK
    ranged = settle(distinct.repartitionByRange(parts, "doc_id").withColumn("part", F.spark_partition_id()))
    first = ranged.groupBy("part").agg(F.min("doc_id").alias("first"))
    after = first.select("part", F.coalesce(F.lead("first").over(Window.orderBy("first")), F.min("first").over(Window.partitionBy())).alias("after"))
    return (ranged.join(after, "part")
            .select("doc_id", F.coalesce(F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id")), "after").alias("next_id")))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each row of ``docs`` (doc_id, text), an edited copy of it, and the next document.

    The edited copy swaps the last quarter of the text for the beginning of the next document.
    Null texts are empty, and the fingerprint of a text without words is an empty string. A row
    with a null doc_id has no next document: its copy only loses its end. Of rows that share a
    doc_id each is fingerprinted; the smallest in order stands for them as next document. Other
    columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sizes = settle(texts.select("doc_id", F.length("text").alias("n_chars")))
    order = settle(follow(sizes))
    quarters = sizes.groupBy("doc_id").agg(F.max(F.floor(F.col("n_chars") / 4)).alias("quarter"))
    wanted = order.join(quarters, "doc_id").select(F.col("doc_id").alias("before"), F.col("next_id").alias("doc_id"), "quarter")
    # Both joins keep all texts, so that Spark shuffles the texts once.
    beginnings = (texts.join(wanted, "doc_id", "left").select(F.col("before").alias("doc_id"), F.substr("text", F.lit(1), F.col("quarter").cast("int")).alias("beginning"))
                  .groupBy("doc_id").agg(F.min("beginning").alias("beginning")))
    size, quarter = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - quarter), F.coalesce(F.substr("beginning", F.lit(1), quarter), F.lit("")))
    marked = settle(texts.join(beginnings, "doc_id", "left")
                    .select("doc_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited"))
                    .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                            fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("changed")))
    following = (order.join(marked.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("own").alias("next")), "next_id")
                 .select("doc_id", "next"))
    return (marked.join(following, "doc_id", "left")
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next")))


def compare_edits_job(spark: SparkSession, folder: str) -> DataFrame:
    return compare_edits(read_corpus_table(spark, folder, "documents"))
