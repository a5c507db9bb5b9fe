"""Greedy stock admission of checkout lines.

Lines of one (store, barcode) apply in (cart_id, line_no) order.  A line is
accepted when its quantity fits the stock left; a refused line uses no stock
and later lines still get their chance (stock 5, lines 3, 4, 2: accepted,
refused, accepted).  This is a fold, not a running sum, so it is planned in
three tiers that keep every task bounded:

1. Keys whose whole valid demand fits the stock accept every line; that
   needs only an aggregate with map-side combine, whatever the key's size.
2. On the other keys a line larger than the opening stock is refused.
3. Stock left only falls, so once a line of quantity q is refused every later
   line of quantity >= q is refused as well, and at most floor(stock / q)
   lines of quantity q can ever be accepted.  Only the first
   floor(stock / q) + 1 lines of each quantity can be accepted, which bounds
   the lines of a key that reach the fold by about stock * (ln(stock) + 2),
   however hot the key is.  That first-n selection is salted, so a hot
   (store, barcode, quantity) group is split across tasks; the exact fold
   then runs over the survivors as one streaming pass per partition, sorted
   by key and arrival.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopline.session import cut_lineage

UNKNOWN_STORE = "unknown_store"
NOT_STOCKED = "not_stocked"
BAD_QUANTITY = "bad_quantity"
INSUFFICIENT = "insufficient_stock"
ACCEPTED = "accepted"

KEY = ["store_id", "barcode_number"]
ADMITTED_COLUMNS = ["cart_id", "line_no", "store_id", "barcode_number", "quantity", "status", "unit_price"]
_FOLD_SCHEMA = (
    "cart_id long, line_no long, store_id long, barcode_number string, quantity long, status string, unit_price long"
)

# The grouped fold runs in Python workers, which may not have this package
# installed; ship its code with the task instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def distinct_carts(requests: DataFrame) -> DataFrame:
    """One record per cart: a redelivered copy of a cart is identical and counts once."""
    return requests.dropDuplicates(["cart_id"])


def cart_lines(carts: DataFrame) -> DataFrame:
    """One row per line element of every cart, with the cart's store."""
    return carts.select("cart_id", "store_id", F.explode("lines").alias("l")).select(
        "cart_id", "store_id", "l.line_no", "l.barcode_number", "l.quantity"
    )


def _fold_sorted(batches):
    """Exact greedy admission over candidate lines sorted by (store, barcode, cart_id, line_no).

    Runs once per partition as a stream of Arrow batches; the stock left of the
    current key is carried across batch boundaries, so memory stays at one
    batch however many lines a key has.
    """
    key, left = None, 0
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        stores = pdf["store_id"].tolist()
        codes = pdf["barcode_number"].tolist()
        quantities = pdf["quantity"].tolist()
        stocks = pdf["_stock"].tolist()
        accepted = np.zeros(n, dtype=bool)
        for i in range(n):
            k = (stores[i], codes[i])
            if k != key:
                key, left = k, stocks[i]
            q = quantities[i]
            if q <= left:
                accepted[i] = True
                left -= q
        out = pdf[["cart_id", "line_no", "store_id", "barcode_number", "quantity"]].copy()
        out["status"] = np.where(accepted, ACCEPTED, INSUFFICIENT)
        out["unit_price"] = pdf["unit_price"]
        yield out


def admit_lines(carts: DataFrame, store: DataFrame, inventory: DataFrame, salts: int | None = None) -> DataFrame:
    """Status and price of every line of `carts` (distinct carts with a `lines` array).

    Status is the first of unknown_store, not_stocked, bad_quantity,
    insufficient_stock and accepted; unit_price is the store's selling_price
    whenever an inventory row exists.  `salts` splits each (store, barcode,
    quantity) group for the first-n selection; by default it follows the
    session's shuffle partitions, so it grows with the cluster.
    """
    if salts is None:
        salts = max(32, int(carts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    known = store.select("store_id").distinct().withColumn("_known", F.lit(True))
    shelf = inventory.select(*KEY, F.col("stock_quantity").alias("_stock"), F.col("selling_price").alias("unit_price"))
    priced = (
        cart_lines(carts)
        .join(known, "store_id", "left")
        .join(shelf, KEY, "left")
        .withColumn(
            "_pre",
            F.when(F.col("_known").isNull(), F.lit(UNKNOWN_STORE))
            .when(F.col("_stock").isNull(), F.lit(NOT_STOCKED))
            .when(F.col("quantity") <= 0, F.lit(BAD_QUANTITY)),
        )
    )
    # Every tier below reads the priced lines; materialise them once instead
    # of exploding and joining the feed again in each branch.
    lines = cut_lineage(priced)
    decided = lines.where(F.col("_pre").isNotNull()).withColumn("status", F.col("_pre"))
    valid = lines.where(F.col("_pre").isNull())

    demand = valid.groupBy(*KEY).agg(F.sum("quantity").alias("_demand"), F.max("_stock").alias("_s"))
    contended = demand.where(F.col("_demand") > F.col("_s")).select(*KEY, F.lit(True).alias("_contended"))
    # Joined once; the branches below read the stored copy.
    valid = cut_lineage(valid.join(contended, KEY, "left"))

    fits_all = valid.where(F.col("_contended").isNull()).withColumn("status", F.lit(ACCEPTED))
    hard = valid.where(F.col("_contended"))
    oversized = hard.where(F.col("quantity") > F.col("_stock")).withColumn("status", F.lit(INSUFFICIENT))

    order = ["cart_id", "line_no"]
    group = [*KEY, "quantity"]
    limit = (F.floor(F.col("_stock") / F.col("quantity")) + 1).cast("bigint")
    salted = hard.where(F.col("quantity") <= F.col("_stock")).withColumns(
        {"_limit": limit, "_salt": F.pmod(F.xxhash64("cart_id", "line_no"), F.lit(salts))}
    )
    # The join left the lines partitioned by store and barcode, which would satisfy the window as it is;
    # only an explicit exchange spreads a popular product over the salts.
    first_pass = cut_lineage(
        salted.repartition(*group, "_salt")
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
    )
    beyond_first = first_pass.where(F.col("_r") > F.col("_limit")).withColumn("status", F.lit(INSUFFICIENT))
    second_pass = (
        first_pass.where(F.col("_r") <= F.col("_limit"))
        .drop("_r")
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    )
    beyond_second = second_pass.where(F.col("_r") > F.col("_limit")).withColumn("status", F.lit(INSUFFICIENT))
    candidates = second_pass.where(F.col("_r") <= F.col("_limit")).select(
        "cart_id", "line_no", "store_id", "barcode_number", "quantity", "_stock", "unit_price"
    )
    folded = (
        candidates.repartition(*KEY)
        .sortWithinPartitions(*KEY, *order)
        .mapInPandas(_fold_sorted, _FOLD_SCHEMA)
    )

    parts = [decided, fits_all, oversized, beyond_first, beyond_second]
    out = folded.select(*ADMITTED_COLUMNS)
    for part in parts:
        out = out.unionByName(part.select(*ADMITTED_COLUMNS))
    return out
