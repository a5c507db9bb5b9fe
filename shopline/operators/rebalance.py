"""Filling low shelves from other stores' surplus before ordering from suppliers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopline.operators.replenishment import build_orders, cheapest_supplier, reorder_candidates
from shopline.session import cut_lineage


@dataclass
class Rebalance:
    moves: DataFrame
    orders: DataFrame
    store_inventory: DataFrame
    unsourced: DataFrame


def match_surplus(needs: DataFrame, excess: DataFrame) -> DataFrame:
    """Deal the surplus of each product to the stores that need it, both in store order.

    Both inputs have store_id, barcode_number and units.  Result: store_id, barcode_number, giver (null for units that no store
    can give) and quantity.

    Laid end to end, the needs of a product cover one stretch of units and its surplus another.  Between two neighbouring
    ends, of either kind, all units have one giver and one receiver.  So the work grows with the number of stores, not with
    the pairs of them.
    """
    both = needs.withColumn("_needs", F.lit(True)).unionByName(excess.withColumn("_needs", F.lit(False)))
    so_far = Window.partitionBy("barcode_number").orderBy("store_id").rowsBetween(Window.unboundedPreceding, 0)
    end = lambda needs: F.sum(F.when(F.col("_needs") == needs, F.col("units"))).over(so_far)
    ends = both.withColumn("_end", F.when(F.col("_needs"), end(True)).otherwise(end(False)))
    # From the last end backwards, the latest store of each kind is the one whose stretch holds the units before this end.
    back = Window.partitionBy("barcode_number").orderBy(F.desc("_end"), "_needs")
    store = lambda needs: F.last(F.when(F.col("_needs") == needs, F.col("store_id")), ignorenulls=True).over(back)
    return ends.select("barcode_number", store(True).alias("store_id"), store(False).alias("giver"),
                       (F.col("_end") - F.lead("_end", 1, 0).over(back)).alias("quantity")
                       ).where(F.col("store_id").isNotNull() & (F.col("quantity") > 0))


def rebalance_stock(t: dict[str, DataFrame], threshold: int = 10, target: int = 40, as_of=None) -> Rebalance:
    """Bring every low shelf to `target`, from stores that have more than that first, then from the cheapest supplier.

    A shelf is low at `threshold` units or fewer, unless a pending order of its store lists the product.  Stores give only
    what they have above `target`.  `moves` has one row per shelf and source: store_id, barcode_number, source ('store' or
    'supplier'), source_id and quantity.  `store_inventory` is the stock after the transfers, `orders` are the new purchase
    orders, and `unsourced` is what no store can give and no supplier offers at a price.
    """
    if target <= 0 or target <= threshold:
        raise ValueError(f"target must be positive and above the threshold (got {target} <= {threshold})")
    stock = t["store_inventory"]
    units = F.abs(F.lit(target) - F.col("stock_quantity")).alias("units")
    needs = reorder_candidates(t, threshold).select("store_id", "barcode_number", units)
    excess = stock.where(F.col("stock_quantity") > target).select("store_id", "barcode_number", units)
    suppliers = cheapest_supplier(t["wholesaler"]).where(F.col("supply_price").isNotNull())
    dealt = cut_lineage(match_surplus(needs, excess).join(suppliers.select("barcode_number", "supplier_id"), "barcode_number", "left"))

    given = F.col("giver").isNotNull()
    moves = dealt.where(given | F.col("supplier_id").isNotNull()).select(
        "store_id", "barcode_number", F.when(given, "store").otherwise("supplier").alias("source"),
        F.coalesce("giver", "supplier_id").alias("source_id"), "quantity")
    transfers = dealt.where(given)
    change = transfers.select("store_id", "barcode_number", "quantity").unionByName(transfers.select(
        F.col("giver").alias("store_id"), "barcode_number", (-F.col("quantity")).alias("quantity")))
    change = change.groupBy("store_id", "barcode_number").agg(F.sum("quantity").alias("_change"))
    after = stock.join(change, ["store_id", "barcode_number"], "left").withColumn(
        "stock_quantity", F.col("stock_quantity") + F.coalesce("_change", F.lit(0)))
    ordered = dealt.where(~given & F.col("supplier_id").isNotNull()).select(
        "store_id", "supplier_id", "barcode_number", F.col("quantity").alias("order_quantity"))
    return Rebalance(
        moves=moves, orders=build_orders(t, ordered, as_of)[0], store_inventory=after.select(*stock.columns),
        unsourced=dealt.where(~given & F.col("supplier_id").isNull()).select("store_id", "barcode_number", "quantity"))


REBALANCE_STOCK_SQL = """
WITH pending AS (
  SELECT store_id, unnest(lines).barcode_number AS barcode_number FROM purchase_order
  WHERE order_id NOT IN (SELECT order_id FROM supply_record WHERE order_id IS NOT NULL)),
needs AS (
  SELECT i.store_id, i.barcode_number, 40 - i.stock_quantity AS units,
         sum(40 - i.stock_quantity) OVER (PARTITION BY i.barcode_number ORDER BY i.store_id) AS stop
  FROM store_inventory i
  WHERE i.stock_quantity <= 10 AND i.barcode_number IN (SELECT barcode_number FROM product)
    AND NOT EXISTS (SELECT 1 FROM pending p WHERE p.store_id = i.store_id AND p.barcode_number = i.barcode_number)),
excess AS (
  SELECT store_id, barcode_number, stock_quantity - 40 AS units,
         sum(stock_quantity - 40) OVER (PARTITION BY barcode_number ORDER BY store_id) AS stop
  FROM store_inventory WHERE stock_quantity > 40),
moved AS (
  SELECT n.store_id, n.barcode_number, e.store_id AS source_id,
         least(n.stop, e.stop) - greatest(n.stop - n.units, e.stop - e.units) AS quantity
  FROM needs n JOIN excess e ON e.barcode_number = n.barcode_number
    AND n.stop > e.stop - e.units AND e.stop > n.stop - n.units),
offers AS (SELECT supplier_id, unnest(offers) AS o FROM wholesaler),
best AS (
  SELECT barcode_number, supplier_id FROM (
    SELECT o.barcode_number AS barcode_number, supplier_id,
           row_number() OVER (PARTITION BY o.barcode_number ORDER BY o.supply_price, supplier_id) AS place
    FROM offers WHERE o.supply_price IS NOT NULL) WHERE place = 1),
missing AS (
  SELECT n.store_id, n.barcode_number, n.units - coalesce(sum(m.quantity), 0) AS quantity
  FROM needs n LEFT JOIN moved m USING (store_id, barcode_number) GROUP BY n.store_id, n.barcode_number, n.units)
SELECT store_id, barcode_number, 'store' AS source, source_id, CAST(quantity AS BIGINT) AS quantity FROM moved
UNION ALL
SELECT store_id, barcode_number, 'supplier', supplier_id, CAST(quantity AS BIGINT)
FROM missing JOIN best USING (barcode_number) WHERE quantity > 0
"""
