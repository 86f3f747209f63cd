"""Distributed numbering of topic records in offset order.

Ranking the records of a topic partition with one window over the whole
partition would sort the partition in a single task.  Instead offsets are cut
into fixed blocks: a small aggregate gives the record count of each
(partition, block), a running sum over those counts gives each block's first
rank, and a window per block numbers the records inside it.  Offsets may have
gaps; ranks stay dense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def rank_in_partition(df: DataFrame, partition_col: str = "msg_partition",
                      offset_col: str = "msg_offset", rank_col: str = "_rank",
                      block: int = DEFAULT_BLOCK, below: int | None = None, ties: tuple[str, ...] = ()) -> DataFrame:
    """Adds rank_col: 0, 1, ... in offset order within each partition; rows of one offset go by `ties`.

    With `below`, only records ranked below it are returned, and blocks that
    start at or past it are dropped before the per-block window, so taking the
    first n records of each partition does not sort the whole topic.
    """
    blk = F.expr(f"`{offset_col}` div {int(block)}")
    staged = df.withColumn("_blk", blk)
    counts = staged.groupBy(partition_col, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(partition_col).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(partition_col, "_blk",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    if below is not None:
        bases = bases.where(F.col("_base") < F.lit(below))
    within = Window.partitionBy(partition_col, "_blk").orderBy(offset_col, *ties)
    ranked = (
        staged.join(bases, [partition_col, "_blk"])
        .withColumn(rank_col, F.col("_base") + F.row_number().over(within) - F.lit(1))
        .drop("_blk", "_base")
    )
    return ranked if below is None else ranked.where(F.col(rank_col) < F.lit(below))
