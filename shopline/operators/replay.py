"""Replaying the till feed against stock that is reordered every night."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.operators.admission import distinct_carts

KEY = ["store_id", "barcode_number"]
MEASURES = ["served_units", "lost_units", "lost_revenue", "ordered_units"]
# The fold runs in Python workers, which may not have this package installed; its code goes with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_DAYS = "store_id long, day int, served_units long, lost_units long, lost_revenue long, ordered_units long"


def _replay_sorted(batches: Iterator[pd.DataFrame], first_day: int, threshold: int, target: int) -> Iterator[pd.DataFrame]:
    """Fold over rows sorted by store, product and time; each product starts with its stock row, which has no quantity.

    Only the state of the current product is kept, so memory does not grow with its lines.
    """
    key, day, stock, price, orderable = None, first_day, 0, 0, False
    served = lost = 0

    def close_day(out: list[tuple]) -> None:
        """Add up the day that ends and order what is short."""
        nonlocal stock, served, lost
        ordered = target - stock if orderable and stock <= threshold else 0
        if served or lost or ordered:
            out.append((key[0], day, served, lost, lost * price, ordered))
        stock, served, lost = stock + ordered, 0, 0

    for frame in batches:
        out: list[tuple] = []
        for store, barcode, when, quantity, shelf, unit, can_order in frame.itertuples(index=False, name=None):
            if quantity == 0:
                if key == (store, barcode):
                    continue  # a copy of the stock row
                if key is not None:
                    close_day(out)
                key, day, stock, price, orderable = (store, barcode), first_day, shelf, unit, can_order
                continue
            if when != day:
                close_day(out)
                day = when
            if quantity <= stock:
                stock, served = stock - quantity, served + quantity
            else:
                lost += quantity
        yield pd.DataFrame(out, columns=["store_id", "day", *MEASURES])
    if key is not None:
        out = []
        close_day(out)
        yield pd.DataFrame(out, columns=["store_id", "day", *MEASURES])


def replay_replenishment(t: dict[str, DataFrame], threshold: int = 10, target: int = 40) -> DataFrame:
    """What every store sells, loses and orders on each trading day of the checkout feed.

    Lines apply in cart order; one that exceeds the stock left is lost whole.  After every trading day, products with at most
    `threshold` units that are in the catalogue and offered by a supplier are ordered up to `target`, and arrive before the next.
    Returns store_id, day, served_units, lost_units, lost_revenue (at shelf prices) and ordered_units, zeros included.
    """
    if not 0 < target > threshold:
        raise ValueError(f"target must be positive and above the threshold (got {target} and {threshold})")
    carts = distinct_carts(t["checkout_request"]).withColumn("day", F.unix_date(F.col("ts").cast("date")))
    days = sorted(row["day"] for row in carts.select("day").distinct().collect())  # one number per calendar day
    stores = t["store"].select("store_id").distinct()
    offered = t["wholesaler"].select(F.explode("offers.barcode_number").alias("barcode_number"))
    known = t["product"].select("barcode_number").join(offered, "barcode_number", "left_semi").distinct()
    shelf = (t["store_inventory"].join(stores, "store_id", "left_semi")
             .join(known.withColumn("can_order", F.lit(True)), "barcode_number", "left")
             .select(*KEY, F.lit(None).cast("int").alias("day"), F.lit(None).cast("long").alias("cart_id"),
                     F.lit(None).cast("long").alias("line_no"), F.lit(0).cast("long").alias("quantity"),
                     "stock_quantity", "selling_price", F.coalesce("can_order", F.lit(False)).alias("can_order")))
    lines = (carts.select("cart_id", "store_id", "day", F.inline("lines")).where("quantity > 0")
             .join(shelf.select(*KEY), KEY, "left_semi")
             .select(*KEY, "day", "cart_id", "line_no", "quantity", F.lit(0).cast("long").alias("stock_quantity"),
                     F.lit(0).cast("long").alias("selling_price"), F.lit(False).alias("can_order")))
    events = (shelf.union(lines).repartition(*KEY).sortWithinPartitions(*KEY, "day", "cart_id", "line_no")
              .select(*KEY, F.coalesce("day", F.lit(0)).alias("day"), "quantity", "stock_quantity", "selling_price", "can_order"))
    fold = partial(_replay_sorted, first_day=days[0] if days else 0, threshold=threshold, target=target)
    totals = events.mapInPandas(fold, _DAYS).groupBy("store_id", "day").agg(*[F.sum(m).alias(m) for m in MEASURES])
    calendar = stores.withColumn("day", F.explode(F.lit(days).cast("array<int>")))
    return calendar.join(totals, ["store_id", "day"], "left").select(
        "store_id", F.date_from_unix_date("day").alias("day"), *[F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES])
