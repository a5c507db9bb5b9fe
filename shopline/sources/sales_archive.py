"""A sales archive by month that takes till exports as they arrive.

Receipts and their lines are stored under `month=<first day>/batch=<number>`.  Loading a batch writes only its own folders:
a late receipt joins its month without rewriting it, months that the batch does not touch keep their files, and loading the
batch again replaces its folders with the same rows.  A report on one month reads only that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from shopline.schema import SCHEMAS

PLACE = StructType().add("month", "date").add("batch", "long")
LINES = StructType(SCHEMAS["sale_detail"].fields + [SCHEMAS["sale"]["store_id"]])


def load_batch(folder: str, batch: int, sale: DataFrame, sale_detail: DataFrame) -> None:
    """Add the receipts of one export and their lines, or replace them when the export was loaded before.

    A batch that is loaded again has to hold the same receipts.  Lines are kept as they are, repeats included; lines without
    a receipt in the batch are left out.
    """
    sale = sale.withColumn("month", F.trunc("sale_date", "month")).withColumn("batch", F.lit(batch).cast("long"))
    lines = sale_detail.join(sale.select("sale_id", "store_id", "month", "batch"), "sale_id")
    for name, rows in (("sale", sale), ("sale_detail", lines)):
        # Few files per month, yet a month with very many rows is still written by several tasks.
        rows.hint("rebalance", "month").write.partitionBy("month", "batch").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").parquet(f"{folder}/{name}")


def read_archive(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All archived receipts, and all lines with the store of their receipt; both have their month."""
    read = lambda name, schema: spark.read.schema(StructType(schema.fields + PLACE.fields)).parquet(f"{folder}/{name}")
    return read("sale", SCHEMAS["sale"]), read("sale_detail", LINES)


def monthly_sales(sale: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipts, late receipts, total and number of lines per store and month of an archive.

    A receipt is late when its store has one with a lower sale_id in a later month.  So each month needs only one number:
    the lowest sale_id of all later months.
    """
    key = ["store_id", "month"]
    first = sale.groupBy(*key).agg(F.min("sale_id").alias("_first"))
    later = Window.partitionBy("store_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    limits = first.select(*key, F.min("_first").over(later).alias("_limit"))
    months = sale.join(limits, key).groupBy(*key).agg(
        F.count(F.lit(1)).alias("receipts"), F.count_if(F.col("sale_id") > F.col("_limit")).alias("late_receipts"),
        F.sum("total_amount").alias("total_amount"))
    counts = lines.groupBy(*key).agg(F.count(F.lit(1)).alias("line_count"))
    return months.join(counts, key, "left").fillna(0, ["line_count"])


ARCHIVE_MONTHLY_SALES_SQL = """
WITH dated AS (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM sale),
judged AS (
  SELECT *, max(month) OVER (PARTITION BY store_id ORDER BY sale_id) > month AS late,
         (SELECT count(*) FROM sale_detail d WHERE d.sale_id = dated.sale_id) AS line_count
  FROM dated)
SELECT store_id, month, count(*) AS receipts, count(*) FILTER (WHERE late) AS late_receipts,
       CAST(sum(total_amount) AS BIGINT) AS total_amount, CAST(sum(line_count) AS BIGINT) AS line_count
FROM judged GROUP BY store_id, month
"""
