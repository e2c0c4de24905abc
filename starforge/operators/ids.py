"""Gap-free, deterministic row ids in a given total order.

A global ``row_number()`` over an unpartitioned window moves every row into one task,
and ``monotonically_increasing_id`` leaves gaps and changes with the partitioning. This
operator numbers rows 1..N in a total order without either problem:

1. The first order column must be an integer position (a file position, a first-seen
   position, a zip prefix). Rows are cut into blocks of ``block_size`` consecutive
   positions; blocks are ordered like the positions they hold.
2. Rows are ranked inside their block with a window partitioned by block, so no window
   partition holds more rows than one block's positions yield.
   One position may still hold very many rows (an order with a third of all items). A block
   with far more rows than positions is cut again: by position, and then by the second order column.
3. Block sizes are counted straight from the input (a partial aggregate: only one
   count per block and task crosses the shuffle) and form a small table, one row per
   block. A running sum over it gives each block's offset, which is joined back.

Every step depends only on the data, never on sampled range bounds or on partition
ids, so a recomputed partition (for example after an executor is lost) gets exactly the
same ids, and the result does not change with the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16
# A block is cut again from so many rows per position on.
CROWDED = 16


def number_rows(df: DataFrame, order: Sequence[str | Column], id_col: str,
                block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N in the order of ``order``.

    ``order[0]`` must be a non-null integer column, and so must ``order[1]`` if there is one; the
    whole ``order`` must have no ties, or tied rows get ids in an unspecified order.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    blocked = df.withColumn("_blk", F.floor(order_cols[0] / F.lit(block_size)).cast("long"))
    blocks = ["_blk"]
    if len(order_cols) > 1:
        crowded = (blocked.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > CROWDED * block_size)
                   .select("_blk", F.lit(True).alias("_crowded")))
        cut = lambda c: F.when(F.col("_crowded"), c).otherwise(0).cast("long")
        # At most one row per CROWDED * block_size input rows, so it is broadcast and no row moves for it.
        blocked = (blocked.join(F.broadcast(crowded), "_blk", "left")
                   .withColumns({"_at": cut(order_cols[0]), "_part": cut(F.floor(order_cols[1] / F.lit(block_size)))}).drop("_crowded"))
        blocks += ["_at", "_part"]
    ranked = blocked.withColumn("_rn", F.row_number().over(Window.partitionBy(*blocks).orderBy(*order_cols)))
    sizes = blocked.groupBy(*blocks).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(*blocks, (F.sum("_n").over(Window.orderBy(*blocks)) - F.col("_n")).alias("_off"))
    return (ranked.join(offsets, blocks)
            .withColumn(id_col, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop(*blocks, "_rn", "_off"))
