"""Purchasing: reorder candidates, supplier choice, purchase orders and goods receipts.

An order is pending while no goods receipt names its order_id, whatever the
receipt's supplier or date.  Supplier price lists and order and receipt lines
are nested arrays; they are exploded only where an element-level join needs
them, and per-key minima (cheapest offer, first receipt of an order) are
aggregates on structs instead of windows, so they combine map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.functions.ids import assign_ids, next_id

UNKNOWN_STORE, UNKNOWN_SUPPLIER, EMPTY = "unknown_store", "unknown_supplier", "empty"
UNKNOWN_ORDER, WRONG_SUPPLIER, NO_LINES = "unknown_order", "wrong_supplier", "no_lines"
ALREADY_RECEIVED, ACCEPTED = "already_received", "accepted"


def offers(wholesaler: DataFrame) -> DataFrame:
    """Every offer element: supplier_id, barcode_number, supply_price (repeats kept)."""
    return wholesaler.select("supplier_id", F.explode("offers").alias("o")).select(
        "supplier_id", "o.barcode_number", "o.supply_price"
    )


def pending_orders(purchase_order: DataFrame, supply_record: DataFrame) -> DataFrame:
    """Orders that no receipt names."""
    return purchase_order.join(supply_record.select("order_id"), "order_id", "left_anti")


def reorder_candidates(t: dict[str, DataFrame], threshold: int = 10) -> DataFrame:
    """Known products at or below `threshold` with no line on a pending order for that store."""
    pending_lines = pending_orders(t["purchase_order"], t["supply_record"]).select(
        "store_id", F.explode("lines.barcode_number").alias("barcode_number")
    )
    return (
        t["store_inventory"]
        .where(F.col("stock_quantity") <= threshold)
        .join(pending_lines, ["store_id", "barcode_number"], "left_anti")
        .join(t["product"].select("barcode_number", "product_name"), "barcode_number")
        .select("store_id", "barcode_number", "product_name", "stock_quantity")
    )


def cheapest_supplier(wholesaler: DataFrame) -> DataFrame:
    """Per offered barcode, the lowest supply_price and its supplier (lowest id on ties); an offer without a price loses to any other."""
    best = offers(wholesaler).groupBy("barcode_number").agg(
        F.min(F.struct(F.col("supply_price").isNull(), "supply_price", "supplier_id")).alias("b")
    )
    return best.select("barcode_number", "b.supplier_id", "b.supply_price")


def unsourced_candidates(t: dict[str, DataFrame], threshold: int = 10) -> DataFrame:
    """Reorder candidates that no supplier offers."""
    offered = offers(t["wholesaler"]).select("barcode_number")
    return reorder_candidates(t, threshold).join(offered, "barcode_number", "left_anti").select(
        "store_id", "barcode_number", "product_name", "stock_quantity"
    )


@dataclass
class Reorder:
    lines: DataFrame
    orders: DataFrame
    order_lines: DataFrame
    unsourced: DataFrame


def build_orders(t: dict[str, DataFrame], lines: DataFrame, as_of=None,
                 order_start: int | None = None) -> tuple[DataFrame, DataFrame]:
    """New purchase orders for `lines` (store_id, supplier_id, barcode_number, order_quantity), and the lines with their order_id.

    One order per (store, supplier), numbered above the current maximum in
    (store_id, supplier_id) order and dated `as_of` (default: now).
    """
    groups = lines.select("store_id", "supplier_id").distinct()
    start = order_start if order_start is not None else next_id(t["purchase_order"], "order_id")
    numbered = assign_ids(groups, ["store_id", "supplier_id"], "order_id", start)
    date = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    order_lines = lines.join(numbered, ["store_id", "supplier_id"])
    orders = order_lines.groupBy("order_id", "store_id", "supplier_id").agg(
        F.sort_array(F.collect_list(F.struct("barcode_number", "order_quantity"))).alias("lines")
    ).select("order_id", "store_id", "supplier_id", date.alias("order_date"), "lines")
    return orders, order_lines


def auto_reorder(t: dict[str, DataFrame], threshold: int = 10, target: int = 40, as_of=None,
                 order_start: int | None = None) -> Reorder:
    """Order `target - stock` of every reorder candidate from its cheapest supplier.

    One new order per (store, supplier), numbered above the current maximum in
    (store_id, supplier_id) order and dated `as_of` (default: now).  Candidates
    nobody offers are returned apart.  Raises before building anything when
    the parameters make no sense.
    """
    if target <= 0 or target <= threshold:
        raise ValueError(f"target must be positive and above the threshold (got {target} <= {threshold})")
    candidates = reorder_candidates(t, threshold)
    best = cheapest_supplier(t["wholesaler"]).select("barcode_number", "supplier_id")
    lines = candidates.join(best, "barcode_number").select(
        "store_id", "supplier_id", "barcode_number", (F.lit(target) - F.col("stock_quantity")).alias("order_quantity")
    )
    orders, order_lines = build_orders(t, lines, as_of, order_start)
    return Reorder(lines=lines, orders=orders, order_lines=order_lines, unsourced=unsourced_candidates(t, threshold))


@dataclass
class PurchaseRequests:
    lines: DataFrame
    rejects: DataFrame
    orders: DataFrame


def _judged_requests(t: dict[str, DataFrame], requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requests with the reason to reject them (null if valid), and the merged lines of the valid ones."""
    stores = t["store"].select("store_id", F.lit(True).alias("_store")).distinct()
    suppliers = t["wholesaler"].select("supplier_id", F.lit(True).alias("_supplier")).distinct()
    checked = requests.join(stores, "store_id", "left").join(suppliers, "supplier_id", "left")
    valid = checked.where(F.col("_store").isNotNull() & F.col("_supplier").isNotNull())
    offered = offers(t["wholesaler"]).select("supplier_id", "barcode_number").distinct()
    elements = valid.select(
        "request_id", "supplier_id", F.explode("lines").alias("l")
    ).select("request_id", "supplier_id", "l.barcode_number", F.col("l.order_quantity").alias("order_quantity"))
    kept = elements.where(F.col("order_quantity") > 0).join(offered, ["supplier_id", "barcode_number"], "left_semi")
    lines = kept.groupBy("request_id", "barcode_number").agg(F.sum("order_quantity").alias("order_quantity"))
    has_lines = lines.select("request_id").distinct().withColumn("_kept", F.lit(True))
    reason = (
        F.when(F.col("_store").isNull(), F.lit(UNKNOWN_STORE))
        .when(F.col("_supplier").isNull(), F.lit(UNKNOWN_SUPPLIER))
        .when(F.col("_kept").isNull(), F.lit(EMPTY))
    )
    return checked.join(has_lines, "request_id", "left").withColumn("reason", reason), lines


def _rejects(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select(
        "request_id",
        "store_id",
        "supplier_id",
        "reason",
        F.coalesce(F.size("lines"), F.lit(0)).cast("bigint").alias("line_count"),
    )


def rejected_requests(t: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """The order requests that `create_purchase_orders` would reject, with the reason; creates nothing."""
    return _rejects(_judged_requests(t, requests)[0])


def create_purchase_orders(t: dict[str, DataFrame], requests: DataFrame, order_start: int | None = None,
                           as_of=None) -> PurchaseRequests:
    """Validate order requests (request_id, store_id, supplier_id, lines, optional ts).

    A request is rejected as unknown_store, else unknown_supplier, else empty
    when none of its line elements is offered by its supplier with a positive
    quantity.  Kept elements of one barcode merge.  Whether the store stocks
    the product is not checked.
    """
    judged, lines = _judged_requests(t, requests)
    created = judged.where(F.col("reason").isNull())
    start = order_start if order_start is not None else next_id(t["purchase_order"], "order_id")
    numbered = assign_ids(created.select("request_id"), ["request_id"], "order_id", start)
    date = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    if "ts" in requests.columns:
        date = F.coalesce(F.col("ts"), date)
    nested = lines.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("barcode_number", "order_quantity"))).alias("lines")
    )
    orders = (
        created.drop("lines")
        .join(numbered, "request_id")
        .join(nested, "request_id")
        .select("order_id", "store_id", "supplier_id", date.alias("order_date"), "lines", "request_id")
    )
    return PurchaseRequests(
        lines=lines.select("request_id", "barcode_number", "order_quantity"), rejects=_rejects(judged), orders=orders
    )


@dataclass
class Receiving:
    receipts: DataFrame
    receipt_lines: DataFrame
    store_inventory: DataFrame


def receive_orders(t: dict[str, DataFrame], deliveries: DataFrame) -> Receiving:
    """Check delivery notes (supply_record rows) against their orders and receive the valid ones.

    Status is the first of unknown_supplier, unknown_order, wrong_supplier,
    no_lines, already_received (an earlier accepted note for the order) and
    accepted.  An accepted note receives every line element of its order once:
    the note's first positive quantity listed for that barcode, else the
    ordered quantity.  Received units go to existing inventory rows of the
    ordering store only.
    """
    suppliers = t["wholesaler"].select("supplier_id", F.lit(True).alias("_supplier")).distinct()
    orders = t["purchase_order"].select(
        "order_id",
        F.col("store_id").alias("_store"),
        F.col("supplier_id").alias("_order_supplier"),
        F.size("lines").alias("_n_lines"),
    )
    notes = deliveries.select("receipt_id", "order_id", "supplier_id", "supplied_at", "lines")
    judged = notes.join(suppliers, "supplier_id", "left").join(orders, "order_id", "left")
    basic = (
        F.when(F.col("_supplier").isNull(), F.lit(UNKNOWN_SUPPLIER))
        .when(F.col("_order_supplier").isNull(), F.lit(UNKNOWN_ORDER))
        .when(F.col("_order_supplier") != F.col("supplier_id"), F.lit(WRONG_SUPPLIER))
        .when(F.coalesce(F.col("_n_lines"), F.lit(0)) <= 0, F.lit(NO_LINES))
    )
    judged = judged.withColumn("_basic", basic)
    first = (
        judged.where(F.col("_basic").isNull())
        .groupBy("order_id")
        .agg(F.min("receipt_id").alias("_first"))
    )
    status = F.coalesce(
        F.col("_basic"),
        F.when(F.col("receipt_id") == F.col("_first"), F.lit(ACCEPTED)).otherwise(F.lit(ALREADY_RECEIVED)),
    )
    judged = judged.join(first, "order_id", "left").withColumn("status", status)

    accepted = judged.where(F.col("status") == ACCEPTED).select("receipt_id", "order_id", "_store", "lines")
    ordered = (
        t["purchase_order"]
        .join(accepted.select("order_id", "receipt_id", "_store"), "order_id")
        .select("receipt_id", "_store", F.posexplode("lines").alias("pos", "l"))
        .select("receipt_id", "_store", "pos", "l.barcode_number", F.col("l.order_quantity").alias("ordered"))
    )
    listed = (
        accepted.select("receipt_id", F.posexplode("lines").alias("pos", "l"))
        .where(F.col("l.supplied_quantity") > 0)
        .groupBy("receipt_id", F.col("l.barcode_number").alias("barcode_number"))
        .agg(F.min(F.struct("pos", F.col("l.supplied_quantity").alias("q"))).alias("first"))
        .select("receipt_id", "barcode_number", F.col("first.q").alias("supplied"))
    )
    received = ordered.join(listed, ["receipt_id", "barcode_number"], "left").select(
        "receipt_id",
        "_store",
        "pos",
        "barcode_number",
        F.coalesce("supplied", "ordered").alias("supplied_quantity"),
    )
    units = received.groupBy("receipt_id").agg(F.sum("supplied_quantity").alias("_units"))
    receipts = judged.join(units, "receipt_id", "left").select(
        "receipt_id",
        "order_id",
        "status",
        F.when(F.col("status") == ACCEPTED, F.coalesce("_units", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
            "received_units"
        ),
        "supplier_id",
        "supplied_at",
    )
    receipt_lines = received.select(
        "receipt_id", F.col("_store").alias("store_id"), "pos", "barcode_number", "supplied_quantity"
    )
    return Receiving(
        receipts=receipts,
        receipt_lines=receipt_lines,
        store_inventory=add_stock(t["store_inventory"], receipt_lines),
    )


def add_stock(inventory: DataFrame, received: DataFrame) -> DataFrame:
    """Add (store_id, barcode_number, supplied_quantity) rows to existing inventory rows only."""
    delta = received.groupBy("store_id", "barcode_number").agg(F.sum("supplied_quantity").alias("_in"))
    return inventory.join(delta, ["store_id", "barcode_number"], "left").select(
        *[
            (F.col(c) + F.coalesce(F.col("_in"), F.lit(0))).alias(c) if c == "stock_quantity" else F.col(c)
            for c in inventory.columns
        ]
    )


def restock(t: dict[str, DataFrame]) -> DataFrame:
    """Inventory plus every stored receipt's lines, booked to the ordering store's existing rows."""
    stores = t["purchase_order"].select("order_id", "store_id")
    received = (
        t["supply_record"]
        .join(stores, "order_id")
        .select("store_id", F.explode("lines").alias("l"))
        .select("store_id", "l.barcode_number", "l.supplied_quantity")
    )
    return add_stock(t["store_inventory"], received)


def supplier_fill_rate(t: dict[str, DataFrame]) -> DataFrame:
    """Per supplier: orders placed, still pending, received; units ordered and received; the fill rate.

    An order is pending while no delivery note names it and received when a
    note for it is accepted (`receive_orders` on the stored notes, whose unit
    rules apply).  ordered_units and received_units cover received orders
    only, so fill_rate = received_units / ordered_units compares like with
    like; it is null for a supplier with nothing received.  Every supplier is
    listed, with zeros when it has no orders.  Order lines are summed inside
    each row, and the per-supplier sums combine map-side.
    """
    accepted = (
        receive_orders(t, t["supply_record"])
        .receipts.where(F.col("status") == ACCEPTED)
        .select("order_id", F.lit(True).alias("_received"), "received_units")
    )
    named = t["supply_record"].select("order_id").distinct().withColumn("_named", F.lit(True))
    line_units = F.aggregate(
        F.coalesce(F.col("lines"), F.array()), F.lit(0).cast("bigint"),
        lambda acc, line: acc + F.coalesce(line["order_quantity"], F.lit(0)).cast("bigint"),
    )
    orders = (
        t["purchase_order"]
        .select("order_id", "supplier_id", line_units.alias("_ordered"))
        .join(accepted, "order_id", "left")
        .join(named, "order_id", "left")
    )
    received = F.col("_received").isNotNull()
    per_supplier = orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_named").isNull()).alias("pending_orders"),
        F.count_if(received).alias("received_orders"),
        F.sum(F.when(received, F.col("_ordered")).otherwise(0)).alias("ordered_units"),
        F.sum(F.when(received, F.col("received_units")).otherwise(0)).alias("received_units"),
    )
    zero = F.lit(0).cast("bigint")
    joined = t["wholesaler"].select("supplier_id", "supplier_name").join(per_supplier, "supplier_id", "left")
    ordered_units = F.coalesce("ordered_units", zero)
    return joined.select(
        "supplier_id",
        "supplier_name",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("orders", "pending_orders", "received_orders")],
        ordered_units.cast("bigint").alias("ordered_units"),
        F.coalesce("received_units", zero).cast("bigint").alias("received_units"),
        F.when(ordered_units > 0, F.col("received_units") / ordered_units).alias("fill_rate"),
    ).orderBy("supplier_id")


def unbooked_receipt_lines(t: dict[str, DataFrame]) -> DataFrame:
    """Received units that goods receipt cannot book, because the ordering store has no stock row.

    Receiving (`receive_orders` on the stored notes) adds units to existing
    stock rows only, so a line for a product the store does not list arrives
    without being counted anywhere.  These lines are listed for follow-up:
    receipt_id, store_id, barcode_number, supplied_quantity.  One anti-join on
    (store, barcode) against the stock table; nothing is gathered per store.
    """
    lines = receive_orders(t, t["supply_record"]).receipt_lines
    return (
        lines.join(t["store_inventory"].select("store_id", "barcode_number"), ["store_id", "barcode_number"], "left_anti")
        .select("receipt_id", "store_id", "barcode_number", "supplied_quantity")
        .orderBy("receipt_id", "barcode_number")
    )


# Reference queries (DuckDB dialect) with the standard parameters of the jobs.

_CANDIDATES_SQL = """
  SELECT i.store_id, i.barcode_number, p.product_name, i.stock_quantity
  FROM store_inventory i JOIN product p ON p.barcode_number = i.barcode_number
  WHERE i.stock_quantity <= 10
    AND NOT EXISTS (
      SELECT 1 FROM (SELECT store_id, unnest(lines).barcode_number AS barcode_number
                     FROM purchase_order
                     WHERE order_id NOT IN (SELECT order_id FROM supply_record)) pl
      WHERE pl.store_id = i.store_id AND pl.barcode_number = i.barcode_number)"""

REORDER_CANDIDATES_SQL = f"SELECT * FROM ({_CANDIDATES_SQL}) c ORDER BY store_id, stock_quantity"

_OFFERS_SQL = """
  SELECT supplier_id, o.barcode_number AS barcode_number, o.supply_price AS supply_price
  FROM (SELECT supplier_id, unnest(offers) AS o FROM wholesaler)"""

CHEAPEST_SUPPLIER_SQL = f"""
SELECT barcode_number, arg_min(supplier_id, (supply_price, supplier_id)) AS supplier_id,
       min(supply_price) AS supply_price
FROM ({_OFFERS_SQL}) GROUP BY barcode_number
"""

AUTO_REORDER_SQL = f"""
WITH c AS ({_CANDIDATES_SQL}),
b AS ({CHEAPEST_SUPPLIER_SQL})
SELECT c.store_id, b.supplier_id, c.barcode_number, 40 - c.stock_quantity AS order_quantity
FROM c JOIN b ON b.barcode_number = c.barcode_number
"""

AUTO_REORDER_UNSOURCED_SQL = f"""
WITH c AS ({_CANDIDATES_SQL})
SELECT store_id, barcode_number, product_name, stock_quantity FROM c
WHERE barcode_number NOT IN (SELECT barcode_number FROM ({_OFFERS_SQL}))
"""

RESTOCK_SQL = """
WITH r AS (
  SELECT o.store_id, l.barcode_number AS barcode_number, l.supplied_quantity AS q
  FROM (SELECT order_id, unnest(lines) AS l FROM supply_record) s
  JOIN purchase_order o ON o.order_id = s.order_id),
d AS (SELECT store_id, barcode_number, SUM(q) AS q FROM r GROUP BY store_id, barcode_number)
SELECT i.store_id, i.barcode_number, CAST(i.stock_quantity + COALESCE(d.q, 0) AS BIGINT) AS stock_quantity
FROM store_inventory i LEFT JOIN d ON d.store_id = i.store_id AND d.barcode_number = i.barcode_number
"""

# Per delivery note and barcode, the first positive quantity the note lists.
_LISTED_SQL = """
  SELECT receipt_id, l.barcode_number AS barcode_number, arg_min(l.supplied_quantity, pos) AS q
  FROM (SELECT receipt_id, unnest(lines) AS l, generate_subscripts(lines, 1) AS pos FROM supply_record)
  WHERE l.supplied_quantity > 0 GROUP BY receipt_id, l.barcode_number"""

RECEIVE_SUPPLY_RECORDS_SQL = f"""
WITH j AS (
  SELECT r.receipt_id, r.order_id, r.lines,
         CASE WHEN r.supplier_id NOT IN (SELECT supplier_id FROM wholesaler) THEN 'unknown_supplier'
              WHEN o.order_id IS NULL THEN 'unknown_order'
              WHEN o.supplier_id <> r.supplier_id THEN 'wrong_supplier'
              WHEN len(o.lines) = 0 THEN 'no_lines' END AS basic
  FROM supply_record r LEFT JOIN purchase_order o ON o.order_id = r.order_id),
f AS (SELECT order_id, min(receipt_id) AS first_id FROM j WHERE basic IS NULL GROUP BY order_id),
s AS (
  SELECT j.receipt_id, j.order_id,
         COALESCE(basic, CASE WHEN j.receipt_id = f.first_id THEN 'accepted' ELSE 'already_received' END) AS status
  FROM j LEFT JOIN f ON f.order_id = j.order_id),
ordered AS (
  SELECT s.receipt_id, unnest(o.lines) AS l
  FROM s JOIN purchase_order o ON o.order_id = s.order_id WHERE s.status = 'accepted'),
listed AS ({_LISTED_SQL}),
units AS (
  SELECT o.receipt_id, SUM(COALESCE(listed.q, o.l.order_quantity)) AS u
  FROM ordered o LEFT JOIN listed ON listed.receipt_id = o.receipt_id AND listed.barcode_number = o.l.barcode_number
  GROUP BY o.receipt_id)
SELECT s.receipt_id, s.order_id, s.status,
       CAST(CASE WHEN s.status = 'accepted' THEN COALESCE(units.u, 0) ELSE 0 END AS BIGINT) AS received_units
FROM s LEFT JOIN units ON units.receipt_id = s.receipt_id
"""

SUPPLIER_FILL_RATE_SQL = f"""
WITH rec AS ({RECEIVE_SUPPLY_RECORDS_SQL}),
acc AS (SELECT order_id, received_units FROM rec WHERE status = 'accepted'),
o AS (
  SELECT po.order_id, po.supplier_id,
         COALESCE(list_sum(list_transform(po.lines, lambda x: COALESCE(x.order_quantity, 0))), 0) AS ordered,
         po.order_id NOT IN (SELECT order_id FROM supply_record WHERE order_id IS NOT NULL) AS pending
  FROM purchase_order po),
per AS (
  SELECT o.supplier_id, COUNT(*) AS orders, COUNT(*) FILTER (WHERE pending) AS pending_orders,
         COUNT(acc.order_id) AS received_orders,
         SUM(CASE WHEN acc.order_id IS NOT NULL THEN o.ordered ELSE 0 END) AS ordered_units,
         SUM(COALESCE(acc.received_units, 0)) AS received_units
  FROM o LEFT JOIN acc ON acc.order_id = o.order_id GROUP BY o.supplier_id)
SELECT w.supplier_id, w.supplier_name,
       CAST(COALESCE(per.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(per.pending_orders, 0) AS BIGINT) AS pending_orders,
       CAST(COALESCE(per.received_orders, 0) AS BIGINT) AS received_orders,
       CAST(COALESCE(per.ordered_units, 0) AS BIGINT) AS ordered_units,
       CAST(COALESCE(per.received_units, 0) AS BIGINT) AS received_units,
       CASE WHEN COALESCE(per.ordered_units, 0) > 0
            THEN CAST(per.received_units AS DOUBLE) / CAST(per.ordered_units AS DOUBLE) END AS fill_rate
FROM wholesaler w LEFT JOIN per ON per.supplier_id = w.supplier_id
ORDER BY w.supplier_id
"""

UNBOOKED_RECEIPT_LINES_SQL = f"""
WITH rec AS ({RECEIVE_SUPPLY_RECORDS_SQL}),
ordered AS (
  SELECT r.receipt_id, o.store_id, unnest(o.lines) AS l
  FROM rec r JOIN purchase_order o ON o.order_id = r.order_id WHERE r.status = 'accepted'),
listed AS ({_LISTED_SQL}),
got AS (
  SELECT ordered.receipt_id, ordered.store_id, ordered.l.barcode_number AS barcode_number,
         CAST(COALESCE(listed.q, ordered.l.order_quantity) AS BIGINT) AS supplied_quantity
  FROM ordered LEFT JOIN listed
    ON listed.receipt_id = ordered.receipt_id AND listed.barcode_number = ordered.l.barcode_number)
SELECT receipt_id, store_id, barcode_number, supplied_quantity FROM got
WHERE NOT EXISTS (SELECT 1 FROM store_inventory i
                  WHERE i.store_id = got.store_id AND i.barcode_number = got.barcode_number)
ORDER BY receipt_id, barcode_number
"""
