"""Daily stock of the past, worked back from today's stock through sales and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopline.operators.lines import distinct_lines

KEY = ["store_id", "barcode_number"]


def stock_ledger(t: dict[str, DataFrame]) -> DataFrame:
    """Units sold, units received and closing stock of every shelf on each day with a movement.

    `store_inventory` is the stock after all movements.  Repeated receipt lines count once, repeated delivery lines each time, and
    delivery lines with a null not at all.  Movements without a sale, an order or a shelf are left out.

    Movements are added up per day first, so a shelf has at most one row per day when its days are put in order.
    """
    none = F.lit(0).cast("long")
    sold = distinct_lines(t["sale_detail"]).join(t["sale"].select("sale_id", "store_id", "sale_date"), "sale_id").select(
        *KEY, F.col("sale_date").cast("date").alias("day"), F.col("quantity").alias("sold"), none.alias("received"))
    lines = t["supply_record"].select("order_id", "supplied_at", F.explode("lines").alias("l")).where(
        F.col("l.barcode_number").isNotNull() & F.col("l.supplied_quantity").isNotNull())
    received = lines.join(t["purchase_order"].select("order_id", "store_id"), "order_id").select(
        "store_id", "l.barcode_number", F.col("supplied_at").cast("date").alias("day"), none.alias("sold"),
        F.col("l.supplied_quantity").alias("received"))
    days = sold.unionByName(received).groupBy(*KEY, "day").agg(
        F.sum("sold").alias("sold_units"), F.sum("received").alias("received_units"))
    later = Window.partitionBy(*KEY).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    since = F.coalesce(F.sum(F.col("sold_units") - F.col("received_units")).over(later), none)
    return days.join(t["store_inventory"].select(*KEY, "stock_quantity"), KEY).select(
        *KEY, "day", "sold_units", "received_units", (F.col("stock_quantity") + since).alias("closing_stock"))


STOCK_LEDGER_SQL = """
WITH moves AS (
  SELECT s.store_id, d.barcode_number, CAST(s.sale_date AS DATE) AS day, d.quantity AS sold, 0 AS received
  FROM (SELECT DISTINCT sale_id, barcode_number, quantity, unit_price FROM sale_detail) d JOIN sale s USING (sale_id)
  UNION ALL
  SELECT o.store_id, r.l.barcode_number, CAST(r.supplied_at AS DATE), 0, r.l.supplied_quantity
  FROM (SELECT order_id, supplied_at, unnest(lines) AS l FROM supply_record) r JOIN purchase_order o USING (order_id)
  WHERE r.l.barcode_number IS NOT NULL AND r.l.supplied_quantity IS NOT NULL),
days AS (
  SELECT store_id, barcode_number, day, sum(sold) AS sold_units, sum(received) AS received_units
  FROM moves GROUP BY store_id, barcode_number, day)
SELECT d.store_id, d.barcode_number, d.day, CAST(d.sold_units AS BIGINT) AS sold_units,
       CAST(d.received_units AS BIGINT) AS received_units,
       CAST(i.stock_quantity + coalesce(sum(l.sold_units - l.received_units), 0) AS BIGINT) AS closing_stock
FROM days d JOIN store_inventory i ON i.store_id = d.store_id AND i.barcode_number = d.barcode_number
LEFT JOIN days l ON l.store_id = d.store_id AND l.barcode_number = d.barcode_number AND l.day > d.day
GROUP BY d.store_id, d.barcode_number, d.day, d.sold_units, d.received_units, i.stock_quantity
"""
