"""Global positions of sorted values, computed without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def dense_index(df: DataFrame, col: str, index_col: str = "idx") -> tuple[DataFrame, int]:
    """Number the distinct values of ``col`` 0, 1, ... in ascending order.

    The values are range-partitioned and sorted within each partition; each
    row takes its position inside the partition, and a per-partition summary
    (one row per partition) supplies running offsets.  This is how a sorted
    table is numbered at any size: no task ever sees more than its own range.
    Returns the checkpointed ``(col, index_col)`` table and the number of values.
    """
    values = df.select(col).distinct()
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    local = (
        values.repartitionByRange(parts, col)
        .sortWithinPartitions(col)
        .select(
            col,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row"),
        )
        .checkpoint()
    )
    summary = local.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    total = summary.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    indexed = local.join(F.broadcast(offsets), "_part").select(
        col, (F.col("_offset") + F.col("_row") - F.col("_first")).alias(index_col)
    )
    return indexed, int(total)
