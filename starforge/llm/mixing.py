"""Mix the sources of a corpus to target weights, on a curriculum that varies over training.

Each source has a weight and a tilt. At training progress t (0 to 1) it is drawn with weight
``weight * (1 + tilt * (2t - 1))``: a positive tilt moves it towards the end of training. The
integral over the whole training is ``weight``, whatever the tilt, so weights alone decide how
many words a source supplies.

1. Sizes are counted once and kept as a slim table without texts.
2. Word targets are shared out by weight. No source may supply more than ``max_passes`` times
   its own size; what it cannot supply goes to the others by weight.
3. Within a source, documents stand in a fixed pseudo-random order, and running word totals
   say where in the source's stream each one starts. Totals are summed over blocks of
   documents first, so a source of any size is spread over many tasks.
4. Inverting the source's cumulative demand turns a place in its stream into the progress at
   which the document is due. Documents are range-sorted by that position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.corpus import WORD, read_corpus_table, settle, text_or_empty

WEIGHTS = (3.0, 1.0, 2.0)
TILTS = (-0.5, 0.0, 0.5)
SHARE = 1.5
MAX_PASSES = 2.0
BLOCK_ROWS = 50_000


def _cycled(values: Sequence[float], index: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), ((index - 1) % len(values) + 1).cast("int"))


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, tilts: Sequence[float] = TILTS,
                   share: float = SHARE, max_passes: float = MAX_PASSES) -> DataFrame:
    """Add ``weight``, ``tilt`` and ``target`` to one row per source (source, source_size).

    Sources in code-point order, null last, take the given weights and tilts in turn. Sharing
    out a total by weight under a cap per source fills the sources in the order of cap over
    weight: up to some source all are capped, and the rest split what is left. All windows here
    run over one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("level", F.col("source").asc_nulls_last())
    ranked = totals.withColumn("_n", F.row_number().over(ordered))
    capped = (ranked
              .withColumn("weight", _cycled(weights, F.col("_n")))
              .withColumn("tilt", _cycled(tilts, F.col("_n")))
              .withColumn("cap", F.lit(max_passes) * F.col("source_size"))
              .withColumn("level", F.col("cap") / F.col("weight"))
              .withColumn("_all", F.sum("source_size").over(Window.partitionBy()) * F.lit(share)))
    # If this source is the first that isn't capped, it and all later ones fill to this level.
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = capped.withColumn("_fill", (F.col("_all") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                               / F.sum("weight").over(after))
    fill = F.min(F.when(F.col("_fill") <= F.col("level"), F.struct("level", "_fill"))).over(Window.partitionBy())
    return (levels.withColumn("_fill", fill["_fill"])
            .withColumn("target", F.least("cap", F.coalesce(F.col("weight") * F.col("_fill"), F.col("cap"))))
            .select("source", "source_size", "weight", "tilt", "target"))


def progress(place: Column, tilt: Column) -> Column:
    """The training progress at which a share ``place`` of a source's words has been drawn.

    Cumulative demand is ``(1 - tilt) * t + tilt * t**2``; this is its inverse.
    """
    flat = F.lit(1.0) - tilt
    root = F.sqrt(flat * flat + 4 * tilt * place)
    return F.when(place <= 0, 0.0).otherwise(F.least(F.lit(1.0), 2 * place / (flat + root)))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, tilts: Sequence[float] = TILTS,
                share: float = SHARE, max_passes: float = MAX_PASSES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Plan the mix: one row per row of ``docs`` (doc_id, source, text), sorted by position.

    ``taken`` counts the words that training draws from the document, repeats included; the one
    document at which a source's target is met is drawn in part. ``position`` is the progress at
    which the document is first due and null if it is never drawn; ``passes`` counts how often
    it is begun, and ``positions`` says when, once for each pass.

    A null or empty text has size 0 and is never drawn. A null source is a source of its own.
    Rows that repeat each other are separate documents. Other columns are ignored. The result
    depends on the rows alone, not on their order or partitioning.
    """
    sizes = settle(docs.select("doc_id", "source", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"))
                   .withColumn("_order", F.xxhash64("doc_id", "size", F.lit("mix"))))
    # A block is a range of the order's values, so that its rows stand together in the order.
    rows = sizes.count()
    blocks = max(1, -(-rows // block_rows))
    sizes = sizes.withColumn("_block", F.floor((F.col("_order") / F.lit(2.0**64) + 0.5) * blocks).cast("long"))
    in_blocks = sizes.groupBy("source", "_block").agg(F.sum("size").alias("_in_block"))
    targets = source_targets(in_blocks.groupBy("source").agg(F.sum("_in_block").alias("source_size")),
                             weights, tilts, share, max_passes)
    offsets = in_blocks.withColumn("_before", F.sum("_in_block").over(Window.partitionBy("source").orderBy("_block"))
                                   - F.col("_in_block"))
    per_block = (offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
                 .select("o.source", "_block", "_before", "source_size", "tilt", "target"))
    within = Window.partitionBy("source", "_block").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("_start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = (placed.alias("d").join(per_block.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source"))
                                     & (F.col("d._block") == F.col("b._block")))
              .select("doc_id", "d.source", "size", "source_size", "target", "tilt",
                      (F.col("_start") + F.col("_before")).alias("_start")))
    goal = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).cast("long")
    left = goal - whole * F.col("source_size") - F.col("_start")
    part = F.greatest(F.lit(0), F.least("size", left)).cast("long")
    taken = whole * F.col("size") + part
    due = lambda n: progress((F.col("_start") + n * F.col("source_size")) / F.col("target"), F.col("tilt"))
    begun = F.when(F.col("passes") > 0, F.sequence(F.lit(0).cast("long"), F.col("passes") - 1)).otherwise(F.array().cast("array<bigint>"))
    return (joined.withColumn("taken", taken)
            .withColumn("passes", F.when(F.col("size") > 0, whole + (part > 0).cast("long")).otherwise(0))
            .withColumn("positions", F.transform(begun, due))
            .withColumn("position", F.get("positions", F.lit(0)))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "passes", "position", "positions")
            .orderBy(F.col("position").asc_nulls_last(), "source", "doc_id"))


def draw_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in training order, once for each time that the mix draws them.

    ``mix_taken`` counts the words of this draw, ``mix_passes`` all draws of the document, and
    ``mix_position`` is the progress at which this draw is due; columns of these names are replaced.
    Rows without words are never drawn. Rows that repeat doc_id, source and size are all drawn as the
    first of them is, so a source made up of such rows can miss its target.
    """
    plan = mix_sources(docs).where("taken > 0").dropDuplicates(["doc_id", "source", "size"])
    kept = [c for c in docs.columns if c not in ("mix_taken", "mix_passes", "mix_position")]
    sized = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("doc"), F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("words"))
    same = (F.col("doc.doc_id").eqNullSafe(F.col("p.doc_id")) & F.col("doc.source").eqNullSafe(F.col("p.source"))
            & (F.col("words") == F.col("p.size")))
    return (sized.join(plan.alias("p"), same)
            .select("doc", "words", "taken", "passes", F.posexplode("positions").alias("nth", "due"))
            .orderBy("due", "doc.source", "doc.doc_id")
            .select("doc.*", F.least("words", F.col("taken") - F.col("nth") * F.col("words")).alias("mix_taken"),
                    F.col("passes").alias("mix_passes"), F.col("due").alias("mix_position")))


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    return mix_sources(read_corpus_table(spark, folder, "documents"))
