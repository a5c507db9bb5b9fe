"""Consecutive ids and exact integer helpers.

New sales, orders, receipts and customers get consecutive ids in arrival
order, above every existing id.  A global `row_number()` would put every row in
one task, so the rows are range-partitioned on the order key, numbered inside
each partition, and shifted by the running total of the (small) table of
partition sizes.  Only the range partitioning shuffles the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopline.session import cut_lineage


def floor_div(col: Column | str, divisor: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    column = F.col(col) if isinstance(col, str) else col
    return ((column - F.pmod(column, F.lit(divisor))) / divisor).cast("bigint")


def next_id(df: DataFrame, column: str) -> DataFrame:
    """A one-row aggregate: the largest value of `column` plus one (1 when empty)."""
    return df.agg((F.coalesce(F.max(column), F.lit(0)) + 1).alias("start"))


def assign_ids(df: DataFrame, order_by: list[str], id_col: str, start: int | DataFrame,
               buckets: int | None = None) -> DataFrame:
    """Add `id_col` = start + rank of the row in `order_by` order (0-based, no gaps).

    `start` is a number or a one-row DataFrame with a `start` column (see
    `next_id`); only that one number reaches the driver.  The order key
    must be unique.  The ranged copy is checkpointed so that partition sizes
    and row numbers come from the same partitioning, also when tasks are rerun.
    """
    spark = df.sparkSession
    n = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = cut_lineage(
        df.repartitionByRange(n, *[F.col(c).asc() for c in order_by]).withColumn(
            "_bucket", F.spark_partition_id()
        )
    )
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size")).alias("_offset"),
    )
    if isinstance(start, DataFrame):
        start = start.first()["start"]
    offsets = offsets.withColumn("_start", F.lit(int(start)).cast("bigint"))
    # Each partition of the checkpointed copy holds exactly one range bucket,
    # so a row's rank inside its bucket is its position after sorting the
    # partition: the low 33 bits of monotonically_increasing_id (documented
    # layout: partition id above, record number within the partition below).
    # No second exchange is needed.
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    placed = ranged.sortWithinPartitions(*order_by).withColumn("_pos", position)
    # `offsets` has one row per range bucket, so its size is fixed by `n`,
    # never by the data: safe to broadcast at any scale.
    return (
        placed.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.col("_start") + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_bucket", "_offset", "_start", "_pos")
    )
