"""Listings and lookups over the stored tables.

Lookups take either a single key value or a DataFrame of keys; a DataFrame
turns the point lookup into a bulk semi-join, so many keys cost one pass.
Joins are inner equi-joins on the reference unless stated; rows whose
reference dangles are left out, as the listing shows joined columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.functions.text import contains, sql_contains


def _keep(df: DataFrame, column: str, key) -> DataFrame:
    """Rows of `df` whose `column` equals `key`, or is among the keys of a DataFrame."""
    if isinstance(key, DataFrame):
        keys = key.select(F.col(key.columns[0]).alias(column))
        return df.join(keys, column, "left_semi")
    return df.where(F.col(column) == F.lit(key))


def smallest(df: DataFrame, column: str) -> DataFrame:
    """One-row DataFrame with the smallest non-null value of `column` (for lookups)."""
    return df.agg(F.min(column).alias(column))


def list_sales(t: dict[str, DataFrame]) -> DataFrame:
    """Every sale receipt as stored, by sale_id."""
    return t["sale"].select("sale_id", "store_id", "customer_id", "sale_date", "total_amount").orderBy("sale_id")


def sale_lines(t: dict[str, DataFrame], sale_id) -> DataFrame:
    """Distinct lines of one receipt (or of a DataFrame of receipts) with names and subtotals."""
    lines = _keep(t["sale_detail"], "sale_id", sale_id).distinct()
    return (
        lines.join(t["product"].select("barcode_number", "product_name"), "barcode_number")
        .select(
            "sale_id",
            "product_name",
            "quantity",
            "unit_price",
            (F.col("quantity") * F.col("unit_price")).alias("subtotal"),
        )
        .orderBy("product_name")
    )


def list_inventory(t: dict[str, DataFrame]) -> DataFrame:
    """All stock rows of known stores and products, with store location and product name."""
    return (
        t["store_inventory"]
        .join(t["store"].select("store_id", "state", "city"), "store_id")
        .join(t["product"].select("barcode_number", "product_name"), "barcode_number")
        .select("store_id", "state", "city", "product_name", "stock_quantity", "selling_price")
        .orderBy("store_id", "product_name")
    )


def inventory_by_store(t: dict[str, DataFrame], store_id) -> DataFrame:
    """One store's stock rows with product names, zero and negative stock included."""
    return (
        _keep(t["store_inventory"], "store_id", store_id)
        .join(t["product"].select("barcode_number", "product_name"), "barcode_number")
        .select("store_id", "barcode_number", "product_name", "stock_quantity", "selling_price")
        .orderBy("product_name")
    )


def low_stock(t: dict[str, DataFrame], threshold: int = 10) -> DataFrame:
    """Stock at or below `threshold` in every known store, lowest first."""
    return (
        t["store_inventory"]
        .where(F.col("stock_quantity") <= threshold)
        .join(t["store"].select("store_id", "city"), "store_id")
        .join(t["product"].select("barcode_number", "product_name"), "barcode_number")
        .select("store_id", "city", "barcode_number", "product_name", "stock_quantity")
        .orderBy("stock_quantity", "store_id", "barcode_number")
    )


def purchase_order_status(t: dict[str, DataFrame]) -> DataFrame:
    """Orders of known stores and suppliers, once per goods receipt (or once when pending)."""
    receipts = t["supply_record"].select("order_id", F.lit(True).alias("_received"))
    return (
        t["purchase_order"]
        .select("order_id", "store_id", "supplier_id", "order_date")
        .join(t["store"].select("store_id", "city"), "store_id")
        .join(t["wholesaler"].select("supplier_id", "supplier_name"), "supplier_id")
        .join(receipts, "order_id", "left")
        .select(
            "order_id",
            "store_id",
            "city",
            "supplier_id",
            "supplier_name",
            "order_date",
            F.when(F.col("_received"), "Supplied").otherwise("Pending").alias("supply_status"),
        )
        .orderBy("order_id")
    )


def purchase_order_lines(t: dict[str, DataFrame], order_id) -> DataFrame:
    """The line elements of one order (or of a DataFrame of orders) with product names."""
    lines = _keep(t["purchase_order"], "order_id", order_id).select(
        "order_id", F.explode("lines").alias("l")
    )
    return (
        lines.select("order_id", "l.barcode_number", "l.order_quantity")
        .join(t["product"].select("barcode_number", "product_name"), "barcode_number")
        .select("order_id", "barcode_number", "product_name", "order_quantity")
        .orderBy("product_name")
    )


def pending_order_ids(t: dict[str, DataFrame]) -> DataFrame:
    """Orders that no goods receipt names (whatever the receipt's supplier or date)."""
    return t["purchase_order"].join(t["supply_record"].select("order_id"), "order_id", "left_anti")


def pending_orders(t: dict[str, DataFrame], supplier_id=None) -> DataFrame:
    """Pending orders with lines, of known stores, with their line counts; all suppliers by default."""
    orders = pending_order_ids(t).where(F.size("lines") > 0)
    if supplier_id is not None:
        orders = _keep(orders, "supplier_id", supplier_id)
    return (
        orders.join(t["store"].select("store_id", "city"), "store_id")
        .select(
            "supplier_id",
            "order_id",
            "store_id",
            "city",
            "order_date",
            F.size("lines").cast("bigint").alias("item_count"),
        )
        .orderBy("supplier_id", "order_date", "order_id")
    )


def list_supply_records(t: dict[str, DataFrame]) -> DataFrame:
    """Goods receipts of known suppliers with supplier names, by receipt_id."""
    return (
        t["supply_record"]
        .join(t["wholesaler"].select("supplier_id", "supplier_name"), "supplier_id")
        .select("receipt_id", "order_id", "supplier_id", "supplier_name", "supplied_at")
        .orderBy("receipt_id")
    )


def _catalogue(t: dict[str, DataFrame]) -> DataFrame:
    return t["product"].join(t["brand"].select("brand_id", "brand_name"), "brand_id").select(
        "barcode_number", "product_name", "specification", "packaging", "brand_name"
    )


def list_products(t: dict[str, DataFrame]) -> DataFrame:
    """The catalogue with brand names, by product name."""
    return _catalogue(t).orderBy("product_name", "barcode_number")


def product_by_barcode(t: dict[str, DataFrame], barcode) -> DataFrame:
    """The catalogue row of an exact barcode (or of a DataFrame of barcodes)."""
    return _keep(_catalogue(t), "barcode_number", barcode)


def products_by_brand(t: dict[str, DataFrame], text: str) -> DataFrame:
    """Products whose brand name contains `text` (wildcards kept, ASCII case folded)."""
    return _catalogue(t).where(contains("brand_name", text)).orderBy("product_name", "barcode_number")


def list_suppliers(t: dict[str, DataFrame]) -> DataFrame:
    """All suppliers, by supplier_id."""
    return t["wholesaler"].select("supplier_id", "supplier_name", "phone_number").orderBy("supplier_id")


def supplier_catalog(t: dict[str, DataFrame], supplier_id=None) -> DataFrame:
    """Offers of known products with supply prices; every supplier by default."""
    suppliers = t["wholesaler"]
    if supplier_id is not None:
        suppliers = _keep(suppliers, "supplier_id", supplier_id)
    offers = suppliers.select("supplier_id", "supplier_name", F.explode("offers").alias("o")).select(
        "supplier_id", "supplier_name", "o.barcode_number", "o.supply_price"
    )
    return (
        offers.join(t["product"].select("barcode_number", "product_name"), "barcode_number")
        .select("supplier_id", "supplier_name", "barcode_number", "product_name", "supply_price")
        .orderBy("supplier_id", "product_name", "barcode_number")
    )


def list_members(t: dict[str, DataFrame]) -> DataFrame:
    """Loyalty members that have a customer row, with phone and points."""
    return (
        t["loyalty_member"]
        .join(t["shopper"].select("customer_id", "phone_number"), "customer_id")
        .select("customer_id", "phone_number", "member_name", "point")
        .orderBy("customer_id")
    )


def list_non_members(t: dict[str, DataFrame]) -> DataFrame:
    """Customers without a loyalty membership."""
    return (
        t["shopper"]
        .join(t["loyalty_member"].select("customer_id"), "customer_id", "left_anti")
        .select("customer_id", "phone_number")
        .orderBy("customer_id")
    )


def customers_by_phone(t: dict[str, DataFrame], text: str) -> DataFrame:
    """Customers whose stored phone contains `text`, typed Member or NonMember."""
    members = t["loyalty_member"].select("customer_id", F.lit(True).alias("_member")).distinct()
    return (
        t["shopper"]
        .where(contains("phone_number", text))
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            "phone_number",
            F.when(F.col("_member"), "Member").otherwise("NonMember").alias("customer_type"),
        )
        .orderBy("customer_id")
    )


def purchase_history(t: dict[str, DataFrame], customer_id) -> DataFrame:
    """One customer's receipts (or those of a DataFrame of customers), newest first."""
    return (
        _keep(t["sale"], "customer_id", customer_id)
        .select("sale_id", "store_id", "sale_date", "total_amount")
        .orderBy(F.desc("sale_date"), F.desc("sale_id"))
    )


# Reference queries (DuckDB dialect) with the standard parameters of the jobs.

LIST_SALES_SQL = "SELECT sale_id, store_id, customer_id, sale_date, total_amount FROM sale ORDER BY sale_id"

SALE_LINES_SQL = """
SELECT d.sale_id, p.product_name, d.quantity, d.unit_price, d.quantity * d.unit_price AS subtotal
FROM (SELECT DISTINCT * FROM sale_detail
      WHERE sale_id = (SELECT min(sale_id) FROM sale_detail)) d
JOIN product p ON p.barcode_number = d.barcode_number
ORDER BY p.product_name
"""

LIST_INVENTORY_SQL = """
SELECT i.store_id, s.state, s.city, p.product_name, i.stock_quantity, i.selling_price
FROM store_inventory i JOIN store s ON s.store_id = i.store_id
JOIN product p ON p.barcode_number = i.barcode_number
ORDER BY i.store_id, p.product_name
"""

INVENTORY_BY_STORE_SQL = """
SELECT i.store_id, i.barcode_number, p.product_name, i.stock_quantity, i.selling_price
FROM store_inventory i JOIN product p ON p.barcode_number = i.barcode_number
WHERE i.store_id = (SELECT min(store_id) FROM store)
ORDER BY p.product_name
"""

LOW_STOCK_SQL = """
SELECT i.store_id, s.city, i.barcode_number, p.product_name, i.stock_quantity
FROM store_inventory i JOIN store s ON s.store_id = i.store_id
JOIN product p ON p.barcode_number = i.barcode_number
WHERE i.stock_quantity <= 10
ORDER BY i.stock_quantity
"""

PURCHASE_ORDER_STATUS_SQL = """
SELECT o.order_id, o.store_id, s.city, o.supplier_id, w.supplier_name, o.order_date,
       CASE WHEN r.order_id IS NOT NULL THEN 'Supplied' ELSE 'Pending' END AS supply_status
FROM purchase_order o JOIN store s ON s.store_id = o.store_id
JOIN wholesaler w ON w.supplier_id = o.supplier_id
LEFT JOIN supply_record r ON r.order_id = o.order_id
ORDER BY o.order_id
"""

PURCHASE_ORDER_LINES_SQL = """
WITH l AS (SELECT order_id, unnest(lines) AS l FROM purchase_order
           WHERE order_id = (SELECT min(order_id) FROM purchase_order))
SELECT l.order_id, l.l.barcode_number AS barcode_number, p.product_name, l.l.order_quantity AS order_quantity
FROM l JOIN product p ON p.barcode_number = l.l.barcode_number
ORDER BY p.product_name
"""

PENDING_ORDERS_SQL = """
SELECT o.supplier_id, o.order_id, o.store_id, s.city, o.order_date, CAST(len(o.lines) AS BIGINT) AS item_count
FROM purchase_order o JOIN store s ON s.store_id = o.store_id
WHERE len(o.lines) > 0 AND o.order_id NOT IN (SELECT order_id FROM supply_record)
ORDER BY o.supplier_id, o.order_date
"""

LIST_SUPPLY_RECORDS_SQL = """
SELECT r.receipt_id, r.order_id, r.supplier_id, w.supplier_name, r.supplied_at
FROM supply_record r JOIN wholesaler w ON w.supplier_id = r.supplier_id
ORDER BY r.receipt_id
"""

_CATALOGUE_SQL = """
SELECT p.barcode_number, p.product_name, p.specification, p.packaging, b.brand_name
FROM product p JOIN brand b ON b.brand_id = p.brand_id"""

LIST_PRODUCTS_SQL = _CATALOGUE_SQL + "\nORDER BY p.product_name"

PRODUCT_BY_BARCODE_SQL = _CATALOGUE_SQL + "\nWHERE p.barcode_number = (SELECT min(barcode_number) FROM product)"

PRODUCTS_BY_BRAND_SQL = _CATALOGUE_SQL + f"\nWHERE {sql_contains('b.brand_name', 'ra')}\nORDER BY p.product_name"

LIST_SUPPLIERS_SQL = "SELECT supplier_id, supplier_name, phone_number FROM wholesaler ORDER BY supplier_id"

SUPPLIER_CATALOG_SQL = """
WITH o AS (SELECT supplier_id, supplier_name, unnest(offers) AS o FROM wholesaler)
SELECT o.supplier_id, o.supplier_name, o.o.barcode_number AS barcode_number, p.product_name,
       o.o.supply_price AS supply_price
FROM o JOIN product p ON p.barcode_number = o.o.barcode_number
ORDER BY o.supplier_id, p.product_name
"""

LIST_MEMBERS_SQL = """
SELECT m.customer_id, s.phone_number, m.member_name, m.point
FROM loyalty_member m JOIN shopper s ON s.customer_id = m.customer_id
ORDER BY m.customer_id
"""

LIST_NON_MEMBERS_SQL = """
SELECT customer_id, phone_number FROM shopper
WHERE customer_id NOT IN (SELECT customer_id FROM loyalty_member)
ORDER BY customer_id
"""

CUSTOMERS_BY_PHONE_SQL = f"""
SELECT s.customer_id, s.phone_number,
       CASE WHEN s.customer_id IN (SELECT customer_id FROM loyalty_member) THEN 'Member' ELSE 'NonMember' END
         AS customer_type
FROM shopper s WHERE {sql_contains('s.phone_number', '77')}
ORDER BY s.customer_id
"""

PURCHASE_HISTORY_SQL = """
SELECT sale_id, store_id, sale_date, total_amount FROM sale
WHERE customer_id = (SELECT min(customer_id) FROM sale)
ORDER BY sale_date DESC
"""
