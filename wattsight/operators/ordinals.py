"""Dense row numbers and running totals without funnelling data into one task.

``row_number()`` over an unpartitioned window moves every row into a single
task, and ``monotonically_increasing_id`` leaves gaps.  Both helpers here work
the way a distributed sort does: the rows are range-partitioned on the order
key into blocks, each block is numbered locally, and block sizes (one row per
block, so their number is bounded by the partition count) give the offsets.

The blocked rows are checkpointed to the shared checkpoint folder first, so the
sizes and the rows they are added to come from the same materialised blocks
even if an executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattsight.session import work_dir

_BLOCK = "_block"
_LOCAL = "_local"


def _partitions(df: DataFrame, num_blocks: int | None) -> int:
    """Block count: as given, else one block per input split and at least one
    per core, so a block is never larger than about one input split however
    big the data, and small inputs are not cut into many tiny blocks."""
    if num_blocks:
        return num_blocks
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, df.rdd.getNumPartitions())


def _blocked(df: DataFrame, order: list[Column], num_blocks: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, tagged with their block
    and a within-block sequence, materialised in the checkpoint folder."""
    work_dir(df.sparkSession)
    blocks = (df.repartitionByRange(_partitions(df, num_blocks), *order)
              .sortWithinPartitions(*order))
    tagged = blocks.withColumns({
        _BLOCK: F.spark_partition_id(),
        _LOCAL: F.monotonically_increasing_id(),
    })
    return tagged.checkpoint(eager=True)


def _local_index() -> Column:
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    return F.col(_LOCAL) - F.shiftleft(F.col(_BLOCK).cast("long"), 33)


def assign_dense_ids(df: DataFrame, order: list[Column], id_col: str, start: int = 1,
                     num_blocks: int | None = None) -> DataFrame:
    """Adds ``id_col`` numbering the rows ``start, start + 1, ...`` in ``order``.

    ``order`` must be a total order of the rows, or ties must be rows that are
    exact copies, for the numbering to be repeatable.
    """
    tagged = _blocked(df, order, num_blocks)
    sizes = tagged.groupBy(_BLOCK).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_BLOCK, F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    # One row per block: the broadcast is bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), _BLOCK, "inner").withColumn(
        id_col, F.col("_offset") + _local_index() + F.lit(start))
    return numbered.drop(_BLOCK, _LOCAL, "_offset")


def running_totals(df: DataFrame, group_cols: list[str], order: list[Column],
                   weight: Column, out_col: str, num_blocks: int | None = None) -> DataFrame:
    """Adds ``out_col``: the inclusive running sum of ``weight`` within each
    group of ``group_cols`` in ``order``, for groups of any size.

    A group may span several blocks; the sums of its earlier blocks (at most
    one row per block and group) are added to the sum inside its own block.
    """
    keys = [F.col(c) for c in group_cols]
    tagged = _blocked(df.withColumn("_w", weight), keys + order, num_blocks)
    block_sums = tagged.groupBy(_BLOCK, *group_cols).agg(F.sum("_w").alias("_bsum"))
    earlier = Window.partitionBy(*group_cols).orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = block_sums.select(_BLOCK, *group_cols,
                                F.coalesce(F.sum("_bsum").over(earlier), F.lit(0))
                                .alias("_offset"))
    inside = Window.partitionBy(_BLOCK, *group_cols).orderBy(F.col(_LOCAL)).rowsBetween(
        Window.unboundedPreceding, 0)
    with_local = tagged.withColumn("_inside", F.sum("_w").over(inside))
    joined = with_local.join(offsets, [_BLOCK, *group_cols], "inner")
    return joined.withColumn(out_col, F.col("_offset") + F.col("_inside")).drop(
        _BLOCK, _LOCAL, "_offset", "_inside", "_w")
