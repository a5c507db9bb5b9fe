"""Sales reports: best sellers, store rankings, head-to-head counts and baskets.

Every report aggregates before it ranks, so windows only see one row per
(group, product) and stay bounded by the catalogue size; per-group top-k uses
`row_number() <= n`, which Spark plans as a partial limit before the shuffle.
Ties are broken by the group's own key so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopline.functions.text import contains, sql_contains
from shopline.operators.lines import distinct_lines, lines_with_store

DEFAULT_COLA, DEFAULT_CIDER, DEFAULT_MILK = "콜라", "사이다", "우유"


def _named_store_lines(t: dict[str, DataFrame]) -> DataFrame:
    """Distinct lines of known sales, stores and products with store and product columns."""
    return (
        lines_with_store(t["sale_detail"], t["sale"])
        .join(t["store"].select("store_id", "state", "city"), "store_id")
        .join(t["product"].select("barcode_number", "product_name"), "barcode_number")
    )


def _top_names(lines: DataFrame, group: list[str], n: int) -> DataFrame:
    totals = lines.groupBy(*group, "product_name").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("total_sales"),
    )
    key = group[0]
    rank = Window.partitionBy(key).orderBy(
        F.desc("total_quantity"), F.desc("total_sales"), F.asc("product_name")
    )
    return totals.withColumn("ranking", F.row_number().over(rank)).where(F.col("ranking") <= n)


def top_products_by_store(t: dict[str, DataFrame], n: int = 20) -> DataFrame:
    """Top `n` product names per store by units, then revenue (barcodes sharing a name merge)."""
    ranked = _top_names(_named_store_lines(t), ["store_id", "city"], n)
    return ranked.select(
        "store_id", "city", "ranking", "product_name", "total_quantity", "total_sales"
    ).orderBy("store_id", "ranking")


def top_products_by_state(t: dict[str, DataFrame], n: int = 20) -> DataFrame:
    """Top `n` product names per state by units, then revenue."""
    ranked = _top_names(_named_store_lines(t), ["state"], n)
    return ranked.select("state", "ranking", "product_name", "total_quantity", "total_sales").orderBy(
        "state", "ranking"
    )


def top_skus_by_store(t: dict[str, DataFrame], n: int = 20) -> DataFrame:
    """Top `n` barcodes per store by units; ties by barcode."""
    lines = lines_with_store(t["sale_detail"], t["sale"]).join(
        t["product"].select("barcode_number"), "barcode_number", "left_semi"
    )
    totals = lines.groupBy("store_id", "barcode_number").agg(F.sum("quantity").alias("total_qty"))
    rank = Window.partitionBy("store_id").orderBy(F.desc("total_qty"), F.asc("barcode_number"))
    top = totals.withColumn("rank_in_store", F.row_number().over(rank)).where(F.col("rank_in_store") <= n)
    return (
        top.join(t["product"].select("barcode_number", "product_name"), "barcode_number")
        .select("store_id", "barcode_number", "product_name", "total_qty", "rank_in_store")
        .orderBy("store_id", "rank_in_store")
    )


def top_skus_by_city(t: dict[str, DataFrame], n: int = 20) -> DataFrame:
    """Top `n` barcodes per city name; same-named cities of different states are one group."""
    lines = (
        lines_with_store(t["sale_detail"], t["sale"])
        .join(t["store"].select("store_id", "city"), "store_id")
        .join(t["product"].select("barcode_number"), "barcode_number", "left_semi")
    )
    totals = lines.groupBy("city", "barcode_number").agg(F.sum("quantity").alias("total_qty"))
    rank = Window.partitionBy("city").orderBy(F.desc("total_qty"), F.asc("barcode_number"))
    top = totals.withColumn("rank_in_city", F.row_number().over(rank)).where(F.col("rank_in_city") <= n)
    return (
        top.join(t["product"].select("barcode_number", "product_name"), "barcode_number")
        .select("city", "barcode_number", "product_name", "total_qty", "rank_in_city")
        .orderBy("city", "rank_in_city")
    )


def _store_sales(t: dict[str, DataFrame]) -> DataFrame:
    per_store = t["sale"].groupBy("store_id").agg(
        F.sum("total_amount").alias("total_sales"), F.count(F.lit(1)).alias("sale_count")
    )
    return per_store.join(t["store"].select("store_id", "state", "city"), "store_id")


def top_stores(t: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The `n` stores with the largest sum of receipt totals, with their sale counts."""
    return (
        _store_sales(t)
        .orderBy(F.desc("total_sales"), F.asc("store_id"))
        .limit(n)
        .select("store_id", "state", "city", "total_sales", "sale_count")
    )


def top_stores_by_revenue(t: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """`top_stores` in short form: store_id, city, total_sales."""
    return top_stores(t, n).select("store_id", "city", "total_sales")


def _sold_lines(t: dict[str, DataFrame]) -> DataFrame:
    """Distinct lines of known sales and products with the store and product name."""
    return lines_with_store(t["sale_detail"], t["sale"]).join(
        t["product"].select("barcode_number", "product_name"), "barcode_number"
    )


def _count_preferring(lines: DataFrame, a: str, b: str) -> DataFrame:
    per_store = lines.groupBy("store_id").agg(
        F.sum(F.when(contains("product_name", a), F.col("quantity")).otherwise(0)).alias("qa"),
        F.sum(F.when(contains("product_name", b), F.col("quantity")).otherwise(0)).alias("qb"),
    )
    return per_store.agg(F.count_if(F.col("qb") > F.col("qa")).cast("bigint").alias("store_count"))


def stores_preferring(t: dict[str, DataFrame], a: str = DEFAULT_COLA, b: str = DEFAULT_CIDER) -> DataFrame:
    """Number of stores where units of names containing `b` strictly exceed those containing `a`.

    Lines that match neither text are dropped before the per-store sums; a name
    matching both counts on both sides.  Always one row.
    """
    lines = _sold_lines(t).where(contains("product_name", a) | contains("product_name", b))
    return _count_preferring(lines, a, b)


def stores_preferring_keyword(t: dict[str, DataFrame], a: str = DEFAULT_COLA,
                              b: str = DEFAULT_CIDER) -> DataFrame:
    """`stores_preferring` as one conditional aggregation over all lines, without a pre-filter."""
    return _count_preferring(_sold_lines(t), a, b)


def bought_together(t: dict[str, DataFrame], text: str = DEFAULT_MILK, n: int = 3) -> DataFrame:
    """The `n` product names most often in the same sale as a name containing `text`.

    Only non-matching names are candidates; together_sale_count counts distinct
    sales, total_quantity sums the companion lines.  Lines are read once:
    units are summed per (sale, name), and whether the sale holds a matching
    name is a window over those sums per sale, whose size is bounded by the
    catalogue however many lines a receipt has.
    """
    lines = distinct_lines(t["sale_detail"]).join(
        t["product"].select("barcode_number", "product_name"), "barcode_number"
    )
    per_sale = lines.groupBy("sale_id", "product_name").agg(F.sum("quantity").alias("q")).withColumn(
        "_match", contains("product_name", text).cast("int")
    )
    companions = per_sale.withColumn("_has", F.max("_match").over(Window.partitionBy("sale_id"))).where(
        (F.col("_has") == 1) & (F.col("_match") == 0)
    )
    return (
        companions.groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("together_sale_count"), F.sum("q").alias("total_quantity"))
        .orderBy(F.desc("together_sale_count"), F.desc("total_quantity"), F.asc("product_name"))
        .limit(n)
    )


def co_purchase_pairs(t: dict[str, DataFrame], text: str = DEFAULT_MILK, n: int = 3) -> DataFrame:
    """The `n` barcodes most often on a receipt with a line whose name contains `text`.

    Counts ordered line pairs (matching line, line of another barcode) without
    building them: with c(s, b) lines of barcode b in sale s and m(s) matching
    lines in s, barcode b gains c(s, b) * (m(s) - [b matches] * c(s, b)) pairs.
    """
    lines = distinct_lines(t["sale_detail"]).join(
        t["product"].select("barcode_number", "product_name"), "barcode_number"
    )
    per_key = lines.groupBy("sale_id", "barcode_number", "product_name").agg(F.count(F.lit(1)).alias("c"))
    per_key = per_key.withColumn("f", F.when(contains("product_name", text), 1).otherwise(0))
    # m(s) as a window over the per-(sale, barcode) counts: one pass over the
    # lines, and a window partition holds at most one row per barcode.
    with_m = per_key.withColumn("m", F.sum(F.col("c") * F.col("f")).over(Window.partitionBy("sale_id")))
    pairs = with_m.where(F.col("m") > 0).select(
        "barcode_number", "product_name", (F.col("c") * (F.col("m") - F.col("f") * F.col("c"))).alias("pairs")
    )
    return (
        pairs.groupBy("barcode_number", "product_name")
        .agg(F.sum("pairs").alias("co_purchase_count"))
        .where(F.col("co_purchase_count") > 0)
        .orderBy(F.desc("co_purchase_count"), F.asc("barcode_number"))
        .limit(n)
    )


def inventory_value(t: dict[str, DataFrame]) -> DataFrame:
    """Stock times shelf price per known store, largest first."""
    per_store = t["store_inventory"].groupBy("store_id").agg(
        F.sum(F.col("stock_quantity") * F.col("selling_price")).alias("inventory_value")
    )
    return (
        per_store.join(t["store"].select("store_id", "state", "city"), "store_id")
        .select("store_id", "state", "city", "inventory_value")
        .orderBy(F.desc("inventory_value"), F.asc("store_id"))
    )


def store_scorecard(t: dict[str, DataFrame]) -> DataFrame:
    """One row per store: receipts, receipt and line totals, stock value and range in stock."""
    receipts = t["sale"].groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("total_amount").alias("receipt_total")
    )
    revenue = lines_with_store(t["sale_detail"], t["sale"]).groupBy("store_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("line_revenue")
    )
    stock = t["store_inventory"].groupBy("store_id").agg(
        F.sum(F.col("stock_quantity") * F.col("selling_price")).alias("inventory_value"),
        F.count_if(F.col("stock_quantity") > 0).cast("bigint").alias("products_in_stock"),
    )
    card = (
        t["store"].select("store_id", "state", "city")
        .join(receipts, "store_id", "left")
        .join(revenue, "store_id", "left")
        .join(stock, "store_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return card.select(
        "store_id",
        "state",
        "city",
        F.coalesce("sale_count", zero).alias("sale_count"),
        F.coalesce("receipt_total", zero).alias("receipt_total"),
        F.coalesce("line_revenue", zero).alias("line_revenue"),
        F.coalesce("inventory_value", zero).alias("inventory_value"),
        F.coalesce("products_in_stock", zero).alias("products_in_stock"),
    ).orderBy("store_id")


def store_day_summary(t: dict[str, DataFrame]) -> DataFrame:
    """Per store and calendar day of sale: receipts, receipt total, distinct customers, units, line revenue.

    Receipt figures come from `sale`; units and line revenue from the distinct
    lines of those receipts (a day whose receipts have no lines shows zero).
    Anonymous receipts count as receipts but not as customers.  The distinct
    count is planned by Spark as a two-level aggregate, so a busy store-day is
    combined map-side like every other sum here.
    """
    sales = t["sale"].select(
        "sale_id", "store_id", "customer_id", "total_amount", F.to_date("sale_date").alias("sale_day")
    )
    receipts = sales.groupBy("store_id", "sale_day").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("total_amount").alias("receipt_total"),
        F.count_distinct("customer_id").alias("customers"),
    )
    units = (
        distinct_lines(t["sale_detail"])
        .join(sales.select("sale_id", "store_id", "sale_day"), "sale_id")
        .groupBy("store_id", "sale_day")
        .agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("line_revenue"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        receipts.join(units, ["store_id", "sale_day"], "left")
        .select(
            "store_id",
            "sale_day",
            F.col("sale_count").cast("bigint").alias("sale_count"),
            F.coalesce("receipt_total", zero).alias("receipt_total"),
            F.col("customers").cast("bigint").alias("customers"),
            F.coalesce("units", zero).alias("units"),
            F.coalesce("line_revenue", zero).alias("line_revenue"),
        )
        .orderBy("store_id", "sale_day")
    )


def dormant_members(t: dict[str, DataFrame], days: int = 90) -> DataFrame:
    """Loyalty members with no purchase in the last `days` days of the sales history.

    The history ends at the latest sale_date in `sale`, so the report depends
    on the data rather than on the clock.  A member is dormant when their last
    purchase is more than `days` days before that end, or when they never
    bought.  The end is a single scalar aggregate used as a literal; the
    per-member work is one map-side-combined aggregate and two joins.
    Columns: customer_id, member_name, phone_number, point, last_purchase and
    days_idle (calendar days from the last purchase to the end; null if never).
    """
    if days < 0:
        raise ValueError(f"days must not be negative (got {days})")
    end = t["sale"].agg(F.max("sale_date").alias("end")).first()["end"]
    last = (
        t["sale"]
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("sale_date").alias("last_purchase"))
    )
    members = (
        t["loyalty_member"]
        .join(t["shopper"].select("customer_id", "phone_number"), "customer_id", "left")
        .join(last, "customer_id", "left")
    )
    if end is None:
        end_ts = F.lit(None).cast("timestamp_ntz")
    else:
        end_ts = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    cutoff = end_ts - F.make_dt_interval(days=F.lit(days))
    dormant = F.col("last_purchase").isNull() | (F.col("last_purchase") < cutoff)
    return (
        members.where(dormant)
        .select(
            "customer_id",
            "member_name",
            "phone_number",
            "point",
            "last_purchase",
            F.datediff(F.to_date(end_ts), F.to_date("last_purchase")).alias("days_idle"),
        )
        .orderBy(F.asc_nulls_first("last_purchase"), "customer_id")
    )


def shelf_price_drift(t: dict[str, DataFrame]) -> DataFrame:
    """Per store and barcode, receipt lines sold at a price other than the current shelf price.

    Compares every distinct receipt line with the selling_price its store lists
    for the barcode now; lines of products the store no longer lists are not
    compared.  Lines are summed per price first, so a best seller is joined as a
    few rows.  Columns: store_id, barcode_number, shelf_price, lines, units,
    lowest_price and highest_price of the differing lines, ordered by store and
    barcode.  Stock rows that are copies count once.  One join per side and
    one aggregate per (store, barcode), combined map-side.
    """
    shelf = t["store_inventory"].select(
        "store_id", "barcode_number", F.col("selling_price").alias("shelf_price")
    ).distinct()
    sold = lines_with_store(t["sale_detail"], t["sale"]).groupBy("store_id", "barcode_number", "unit_price").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    differing = sold.join(shelf, ["store_id", "barcode_number"]).where(F.col("unit_price") != F.col("shelf_price"))
    return (
        differing.groupBy("store_id", "barcode_number", "shelf_price")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.min("unit_price").alias("lowest_price"),
            F.max("unit_price").alias("highest_price"),
        )
        .orderBy("store_id", "barcode_number", "shelf_price")
    )


def stock_cover_days(t: dict[str, DataFrame]) -> DataFrame:
    """Per store and product in stock, days of stock left at the average daily units sold.

    The average is units sold of the product at the store (distinct receipt
    lines) over the calendar days the whole sales history spans, first to
    last sale day inclusive; that span is one scalar aggregate.  cover_days =
    stock_quantity x history_days / units_sold, null for a product the store
    never sold.  Stock rows that are copies count once.  Columns: store_id,
    barcode_number, stock_quantity, units_sold, history_days, cover_days;
    shortest cover first.
    """
    span = t["sale"].agg(
        (F.datediff(F.to_date(F.max("sale_date")), F.to_date(F.min("sale_date"))) + 1).alias("days")
    ).first()["days"]
    days = F.lit(span if span is not None else 0).cast("bigint")
    sold = lines_with_store(t["sale_detail"], t["sale"]).groupBy("store_id", "barcode_number").agg(
        F.sum("quantity").alias("units_sold")
    )
    stock = t["store_inventory"].select("store_id", "barcode_number", "stock_quantity").distinct()
    units = F.coalesce("units_sold", F.lit(0)).cast("bigint")
    return (
        stock.join(sold, ["store_id", "barcode_number"], "left")
        .select(
            "store_id",
            "barcode_number",
            "stock_quantity",
            units.alias("units_sold"),
            days.alias("history_days"),
            F.when(units > 0, (F.col("stock_quantity") * days).cast("double") / units).alias("cover_days"),
        )
        .orderBy(F.asc_nulls_last("cover_days"), "store_id", "barcode_number")
    )


def monthly_gross_profit(t: dict[str, DataFrame]) -> DataFrame:
    """Revenue less cost of goods per store and calendar month with at least one line.

    A barcode costs the lowest price that any supplier offers it for.  Revenue from lines without such a price is
    reported as uncosted_revenue and left out of gross_profit.  A receipt line that repeats exactly counts once.
    """
    prices = (t["wholesaler"].select(F.inline("offers")).where("supply_price is not null")
              .groupBy("barcode_number").agg(F.min("supply_price").alias("unit_cost")))
    sale = t["sale"].join(t["store"].select("store_id").distinct(), "store_id", "left_semi").select(
        "sale_id", "store_id", F.trunc(F.col("sale_date").cast("date"), "month").alias("month"))
    # Summed per store, month and barcode first, so that prices meet few rows.
    sold = (distinct_lines(t["sale_detail"]).join(sale, "sale_id").groupBy("store_id", "month", "barcode_number")
            .agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue")))
    cost = F.coalesce(F.sum(F.col("units") * F.col("unit_cost")), F.lit(0))
    uncosted = F.coalesce(F.sum(F.when(F.col("unit_cost").isNull(), F.col("revenue"))), F.lit(0))
    return (sold.join(prices, "barcode_number", "left").groupBy("store_id", "month")
            .agg(F.sum("revenue").alias("revenue"), uncosted.alias("uncosted_revenue"), cost.alias("cost"))
            .withColumn("gross_profit", F.col("revenue") - F.col("uncosted_revenue") - F.col("cost")))


# Reference queries (DuckDB dialect) over the tables registered under their names.

_DISTINCT_LINES = "SELECT DISTINCT sale_id, barcode_number, quantity, unit_price FROM sale_detail"

_NAMED_STORE_LINES = f"""
  SELECT s.store_id, st.state, st.city, p.product_name, l.barcode_number, l.quantity, l.unit_price
  FROM ({_DISTINCT_LINES}) l
  JOIN sale s ON s.sale_id = l.sale_id
  JOIN store st ON st.store_id = s.store_id
  JOIN product p ON p.barcode_number = l.barcode_number"""

TOP_PRODUCTS_BY_STORE_SQL = f"""
WITH j AS ({_NAMED_STORE_LINES}),
agg AS (
  SELECT store_id, city, product_name,
         CAST(SUM(quantity) AS BIGINT) AS total_quantity,
         CAST(SUM(quantity * unit_price) AS BIGINT) AS total_sales
  FROM j GROUP BY store_id, city, product_name),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id
         ORDER BY total_quantity DESC, total_sales DESC, product_name) AS INTEGER) AS ranking
  FROM agg)
SELECT store_id, city, ranking, product_name, total_quantity, total_sales
FROM r WHERE ranking <= 20 ORDER BY store_id, ranking
"""

TOP_PRODUCTS_BY_STATE_SQL = f"""
WITH j AS ({_NAMED_STORE_LINES}),
agg AS (
  SELECT state, product_name,
         CAST(SUM(quantity) AS BIGINT) AS total_quantity,
         CAST(SUM(quantity * unit_price) AS BIGINT) AS total_sales
  FROM j GROUP BY state, product_name),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY state
         ORDER BY total_quantity DESC, total_sales DESC, product_name) AS INTEGER) AS ranking
  FROM agg)
SELECT state, ranking, product_name, total_quantity, total_sales
FROM r WHERE ranking <= 20 ORDER BY state, ranking
"""

TOP_SKUS_BY_STORE_SQL = f"""
WITH j AS (
  SELECT s.store_id, l.barcode_number, l.quantity
  FROM ({_DISTINCT_LINES}) l JOIN sale s ON s.sale_id = l.sale_id
  WHERE l.barcode_number IN (SELECT barcode_number FROM product)),
agg AS (SELECT store_id, barcode_number, CAST(SUM(quantity) AS BIGINT) AS total_qty
        FROM j GROUP BY store_id, barcode_number),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_id
        ORDER BY total_qty DESC, barcode_number) AS INTEGER) AS rank_in_store FROM agg)
SELECT r.store_id, r.barcode_number, p.product_name, r.total_qty, r.rank_in_store
FROM r JOIN product p ON p.barcode_number = r.barcode_number
WHERE rank_in_store <= 20 ORDER BY store_id, rank_in_store
"""

TOP_SKUS_BY_CITY_SQL = f"""
WITH j AS (
  SELECT st.city, l.barcode_number, l.quantity
  FROM ({_DISTINCT_LINES}) l JOIN sale s ON s.sale_id = l.sale_id
  JOIN store st ON st.store_id = s.store_id
  WHERE l.barcode_number IN (SELECT barcode_number FROM product)),
agg AS (SELECT city, barcode_number, CAST(SUM(quantity) AS BIGINT) AS total_qty
        FROM j GROUP BY city, barcode_number),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city
        ORDER BY total_qty DESC, barcode_number) AS INTEGER) AS rank_in_city FROM agg)
SELECT r.city, r.barcode_number, p.product_name, r.total_qty, r.rank_in_city
FROM r JOIN product p ON p.barcode_number = r.barcode_number
WHERE rank_in_city <= 20 ORDER BY city, rank_in_city
"""

TOP_STORES_SQL = """
SELECT s.store_id, st.state, st.city, CAST(SUM(s.total_amount) AS BIGINT) AS total_sales,
       CAST(COUNT(*) AS BIGINT) AS sale_count
FROM sale s JOIN store st ON st.store_id = s.store_id
GROUP BY s.store_id, st.state, st.city
ORDER BY total_sales DESC, s.store_id LIMIT 5
"""

TOP_STORES_BY_REVENUE_SQL = """
SELECT s.store_id, st.city, CAST(SUM(s.total_amount) AS BIGINT) AS total_sales
FROM sale s JOIN store st ON st.store_id = s.store_id
GROUP BY s.store_id, st.city
ORDER BY total_sales DESC, s.store_id LIMIT 5
"""

_SOLD_LINES = f"""
  SELECT s.store_id, p.product_name, l.quantity
  FROM ({_DISTINCT_LINES}) l
  JOIN sale s ON s.sale_id = l.sale_id
  JOIN product p ON p.barcode_number = l.barcode_number"""


def _preferring_sql(a: str, b: str) -> str:
    ma, mb = sql_contains("product_name", a), sql_contains("product_name", b)
    return f"""
WITH j AS ({_SOLD_LINES}),
per_store AS (
  SELECT store_id,
         SUM(CASE WHEN {ma} THEN quantity ELSE 0 END) AS qa,
         SUM(CASE WHEN {mb} THEN quantity ELSE 0 END) AS qb
  FROM j GROUP BY store_id)
SELECT CAST(COUNT(*) FILTER (WHERE qb > qa) AS BIGINT) AS store_count FROM per_store
"""


STORES_PREFERRING_SQL = _preferring_sql(DEFAULT_COLA, DEFAULT_CIDER)
STORES_PREFERRING_KEYWORD_SQL = STORES_PREFERRING_SQL

_MILK = sql_contains("p.product_name", DEFAULT_MILK)

BOUGHT_TOGETHER_SQL = f"""
WITH l AS (
  SELECT d.sale_id, d.quantity, p.product_name, {_MILK} AS m
  FROM ({_DISTINCT_LINES}) d JOIN product p ON p.barcode_number = d.barcode_number),
base AS (SELECT DISTINCT sale_id FROM l WHERE m)
SELECT product_name, CAST(COUNT(DISTINCT sale_id) AS BIGINT) AS together_sale_count,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM l WHERE NOT m AND sale_id IN (SELECT sale_id FROM base)
GROUP BY product_name
ORDER BY together_sale_count DESC, total_quantity DESC, product_name LIMIT 3
"""

CO_PURCHASE_PAIRS_SQL = f"""
WITH l AS (
  SELECT d.sale_id, d.barcode_number, p.product_name, {_MILK} AS m
  FROM ({_DISTINCT_LINES}) d JOIN product p ON p.barcode_number = d.barcode_number)
SELECT b.barcode_number, b.product_name, CAST(COUNT(*) AS BIGINT) AS co_purchase_count
FROM l a JOIN l b ON a.sale_id = b.sale_id AND a.barcode_number <> b.barcode_number
WHERE a.m
GROUP BY b.barcode_number, b.product_name
ORDER BY co_purchase_count DESC, b.barcode_number LIMIT 3
"""

INVENTORY_VALUE_SQL = """
SELECT i.store_id, st.state, st.city,
       CAST(SUM(i.stock_quantity * i.selling_price) AS BIGINT) AS inventory_value
FROM store_inventory i JOIN store st ON st.store_id = i.store_id
GROUP BY i.store_id, st.state, st.city
ORDER BY inventory_value DESC, i.store_id
"""

STORE_SCORECARD_SQL = f"""
WITH r AS (SELECT store_id, COUNT(*) AS sale_count, SUM(total_amount) AS receipt_total
           FROM sale GROUP BY store_id),
v AS (SELECT s.store_id, SUM(l.quantity * l.unit_price) AS line_revenue
      FROM ({_DISTINCT_LINES}) l JOIN sale s ON s.sale_id = l.sale_id GROUP BY s.store_id),
i AS (SELECT store_id, SUM(stock_quantity * selling_price) AS inventory_value,
             COUNT(*) FILTER (WHERE stock_quantity > 0) AS products_in_stock
      FROM store_inventory GROUP BY store_id)
SELECT st.store_id, st.state, st.city,
       CAST(COALESCE(r.sale_count, 0) AS BIGINT) AS sale_count,
       CAST(COALESCE(r.receipt_total, 0) AS BIGINT) AS receipt_total,
       CAST(COALESCE(v.line_revenue, 0) AS BIGINT) AS line_revenue,
       CAST(COALESCE(i.inventory_value, 0) AS BIGINT) AS inventory_value,
       CAST(COALESCE(i.products_in_stock, 0) AS BIGINT) AS products_in_stock
FROM store st
LEFT JOIN r ON r.store_id = st.store_id
LEFT JOIN v ON v.store_id = st.store_id
LEFT JOIN i ON i.store_id = st.store_id
ORDER BY st.store_id
"""

STORE_DAY_SUMMARY_SQL = f"""
WITH s AS (SELECT sale_id, store_id, customer_id, total_amount, CAST(sale_date AS DATE) AS sale_day FROM sale),
r AS (SELECT store_id, sale_day, COUNT(*) AS sale_count, SUM(total_amount) AS receipt_total,
             COUNT(DISTINCT customer_id) AS customers
      FROM s GROUP BY store_id, sale_day),
u AS (SELECT s.store_id, s.sale_day, SUM(l.quantity) AS units, SUM(l.quantity * l.unit_price) AS line_revenue
      FROM ({_DISTINCT_LINES}) l JOIN s ON s.sale_id = l.sale_id GROUP BY s.store_id, s.sale_day)
SELECT r.store_id, r.sale_day, CAST(r.sale_count AS BIGINT) AS sale_count,
       CAST(COALESCE(r.receipt_total, 0) AS BIGINT) AS receipt_total, CAST(r.customers AS BIGINT) AS customers,
       CAST(COALESCE(u.units, 0) AS BIGINT) AS units, CAST(COALESCE(u.line_revenue, 0) AS BIGINT) AS line_revenue
FROM r LEFT JOIN u ON u.store_id = r.store_id AND u.sale_day = r.sale_day
ORDER BY r.store_id, r.sale_day
"""

DORMANT_MEMBERS_SQL = """
WITH e AS (SELECT max(sale_date) AS end_ts FROM sale),
l AS (SELECT customer_id, max(sale_date) AS last_purchase FROM sale
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT m.customer_id, m.member_name, s.phone_number, m.point, l.last_purchase,
       CAST(date_diff('day', CAST(l.last_purchase AS DATE), CAST(e.end_ts AS DATE)) AS INTEGER) AS days_idle
FROM loyalty_member m CROSS JOIN e
LEFT JOIN shopper s ON s.customer_id = m.customer_id
LEFT JOIN l ON l.customer_id = m.customer_id
WHERE l.last_purchase IS NULL OR l.last_purchase < e.end_ts - INTERVAL 90 DAY
ORDER BY l.last_purchase NULLS FIRST, m.customer_id
"""

SHELF_PRICE_DRIFT_SQL = f"""
WITH shelf AS (SELECT DISTINCT store_id, barcode_number, selling_price AS shelf_price FROM store_inventory),
l AS (SELECT s.store_id, d.barcode_number, d.quantity, d.unit_price
      FROM ({_DISTINCT_LINES}) d JOIN sale s ON s.sale_id = d.sale_id)
SELECT l.store_id, l.barcode_number, shelf.shelf_price, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(l.quantity) AS BIGINT) AS units, MIN(l.unit_price) AS lowest_price, MAX(l.unit_price) AS highest_price
FROM l JOIN shelf ON shelf.store_id = l.store_id AND shelf.barcode_number = l.barcode_number
WHERE l.unit_price <> shelf.shelf_price
GROUP BY l.store_id, l.barcode_number, shelf.shelf_price
ORDER BY l.store_id, l.barcode_number, shelf.shelf_price
"""

STOCK_COVER_DAYS_SQL = f"""
WITH span AS (SELECT COALESCE(date_diff('day', CAST(min(sale_date) AS DATE), CAST(max(sale_date) AS DATE)) + 1, 0)
                     AS days FROM sale),
sold AS (SELECT s.store_id, d.barcode_number, SUM(d.quantity) AS units_sold
         FROM ({_DISTINCT_LINES}) d JOIN sale s ON s.sale_id = d.sale_id GROUP BY s.store_id, d.barcode_number),
stock AS (SELECT DISTINCT store_id, barcode_number, stock_quantity FROM store_inventory)
SELECT stock.store_id, stock.barcode_number, stock.stock_quantity,
       CAST(COALESCE(sold.units_sold, 0) AS BIGINT) AS units_sold, CAST(span.days AS BIGINT) AS history_days,
       CASE WHEN COALESCE(sold.units_sold, 0) > 0
            THEN CAST(stock.stock_quantity * span.days AS DOUBLE) / CAST(sold.units_sold AS DOUBLE) END AS cover_days
FROM stock CROSS JOIN span
LEFT JOIN sold ON sold.store_id = stock.store_id AND sold.barcode_number = stock.barcode_number
ORDER BY cover_days NULLS LAST, stock.store_id, stock.barcode_number
"""

MONTHLY_GROSS_PROFIT_SQL = f"""
WITH prices AS (SELECT o.barcode_number, MIN(o.supply_price) AS unit_cost
                FROM (SELECT UNNEST(offers) AS o FROM wholesaler) GROUP BY o.barcode_number),
l AS (SELECT s.store_id, CAST(date_trunc('month', s.sale_date) AS DATE) AS month, d.quantity, d.unit_price, p.unit_cost
      FROM ({_DISTINCT_LINES}) d JOIN sale s ON s.sale_id = d.sale_id
      LEFT JOIN prices p ON p.barcode_number = d.barcode_number
      WHERE s.store_id IN (SELECT store_id FROM store)),
m AS (SELECT store_id, month, SUM(quantity * unit_price) AS revenue,
             COALESCE(SUM(quantity * unit_price) FILTER (unit_cost IS NULL), 0) AS uncosted_revenue,
             COALESCE(SUM(quantity * unit_cost), 0) AS cost
      FROM l GROUP BY store_id, month)
SELECT store_id, month, CAST(revenue AS BIGINT) AS revenue, CAST(uncosted_revenue AS BIGINT) AS uncosted_revenue,
       CAST(cost AS BIGINT) AS cost, CAST(revenue - uncosted_revenue - cost AS BIGINT) AS gross_profit
FROM m
"""
