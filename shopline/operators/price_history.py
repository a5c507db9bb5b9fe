"""Periods in which a store sold a product at one price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopline.operators.lines import distinct_lines
from shopline.session import cut_lineage

KEY = ["store_id", "barcode_number"]


def price_history(t: dict[str, DataFrame], ranges: int | None = None) -> DataFrame:
    """One row per store, product and longest run of lines at one price, numbered from 1 in order of sale.

    Lines are ordered by sale_date, sale_id and unit_price; exact repeats count once, and lines without a sale are left out.

    The lines are split into ranges of that order, so a best seller is spread over many tasks.  Runs are found within each
    range; then one row per range and product tells whether its first run goes on from the range before.
    """
    lines = distinct_lines(t["sale_detail"]).join(t["sale"].select("sale_id", "store_id", "sale_date"), "sale_id")
    order = ["sale_date", "sale_id", "unit_price"]
    ranges = ranges or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The stored copy keeps the same ranges when a task is run again.
    lines = cut_lineage(lines.repartitionByRange(ranges, *KEY, *order).withColumn("_range", F.spark_partition_id()))

    within = Window.partitionBy("_range", *KEY).orderBy(*order)
    changed = ~F.lag("unit_price").over(within).eqNullSafe(F.col("unit_price")) | (F.row_number().over(within) == 1)
    runs = (lines.withColumn("_changed", changed.cast("long")).withColumn("_run", F.sum("_changed").over(within))
            .groupBy("_range", *KEY, "_run", "unit_price")
            .agg(F.min("sale_date").alias("first_sold"), F.max("sale_date").alias("last_sold"), F.sum("quantity").alias("units")))

    edges = runs.groupBy("_range", *KEY).agg(
        F.max("_run").alias("_runs"), F.min(F.struct("_run", "unit_price"))["unit_price"].alias("_first"),
        F.max(F.struct("_run", "unit_price"))["unit_price"].alias("_last"))
    across = Window.partitionBy(*KEY).orderBy("_range")
    goes_on = (F.lag("_last").over(across) == F.col("_first")).cast("long")
    edges = edges.withColumn("_goes_on", F.coalesce(goes_on, F.lit(0)))
    before = F.sum(F.col("_runs") - F.col("_goes_on")).over(across.rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.select("_range", *KEY, (F.coalesce(before, F.lit(0)) - F.col("_goes_on")).alias("_before"))

    return (runs.join(edges, ["_range", *KEY]).withColumn("period_no", F.col("_before") + F.col("_run"))
            .groupBy(*KEY, "period_no", "unit_price")
            .agg(F.min("first_sold").alias("first_sold"), F.max("last_sold").alias("last_sold"), F.sum("units").alias("units")))


PRICE_HISTORY_SQL = """
WITH lines AS (
  SELECT s.store_id, d.barcode_number, s.sale_date, s.sale_id, d.unit_price, d.quantity
  FROM (SELECT DISTINCT sale_id, barcode_number, quantity, unit_price FROM sale_detail) d JOIN sale s USING (sale_id)),
marked AS (
  SELECT *, row_number() OVER w AS place,
         CASE WHEN lag(unit_price) OVER w = unit_price THEN 0 ELSE 1 END AS changed
  FROM lines WINDOW w AS (PARTITION BY store_id, barcode_number ORDER BY sale_date, sale_id, unit_price, quantity)),
numbered AS (
  SELECT *, sum(changed) OVER (PARTITION BY store_id, barcode_number ORDER BY place) AS period_no FROM marked)
SELECT store_id, barcode_number, CAST(period_no AS BIGINT) AS period_no, unit_price,
       min(sale_date) AS first_sold, max(sale_date) AS last_sold, CAST(sum(quantity) AS BIGINT) AS units
FROM numbered GROUP BY store_id, barcode_number, period_no, unit_price
"""
