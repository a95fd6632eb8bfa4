"""Global ranks and running totals without a single-partition window.

An unpartitioned window (``Window.orderBy(...)``) moves every row into one
task.  Here rows are range-partitioned on the sort order, ranked and summed
inside each partition, and shifted by the counts and sums of all earlier
partitions.  The per-partition totals hold one row per partition, so their
broadcast has a fixed size bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskline.operators.materialize import materialize


def rank_and_running_sum(df: DataFrame, order: Sequence[Column], value: str,
                         rank_col: str = "rank", running_col: str = "running_sum",
                         partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank by ``order`` (a total order) and the running sum of ``value``.

    Without ``partitions`` adaptive execution sizes the ranges, so few rows make few tasks.
    """
    # Checkpointing fixes each row's range partition, so both branches below see the same split.
    ranged = materialize(df.repartitionByRange(*([partitions] if partitions else []), *order)
                           .withColumn("_part", F.spark_partition_id()))
    local_order = Window.partitionBy("_part").orderBy(*order)
    local = (ranged
             .withColumn("_local_rank", F.row_number().over(local_order))
             .withColumn("_local_sum", F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(
                 local_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.sum(F.coalesce(F.col(value), F.lit(0.0))).alias("_s"))
               .withColumn("_rank_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .withColumn("_sum_offset", F.coalesce(F.sum("_s").over(earlier), F.lit(0.0)))
               .select("_part", "_rank_offset", "_sum_offset"))
    return (local.join(F.broadcast(offsets), "_part")
                 .withColumn(rank_col, (F.col("_rank_offset") + F.col("_local_rank")).cast("bigint"))
                 .withColumn(running_col, F.col("_sum_offset") + F.col("_local_sum"))
                 .drop("_part", "_local_rank", "_local_sum", "_rank_offset", "_sum_offset"))
