"""Edge cases of the listings and reports, worked out by hand. Product and brand names are made up."""

from __future__ import annotations

import datetime as dt

from retail_rows import make_tables, rows_of
from shopline.functions.text import contains
from shopline.operators import listings as L
from shopline.operators import reports as R

TS = dt.datetime(2026, 5, 1, 12, 0, 0)


def store(i, state="S", city="C"):
    return (i, state, city, "street", "1", "00:00", "24:00")


def test_low_stock_is_at_or_below(spark):
    t = make_tables(
        spark,
        store=[store(1)],
        product=[("A", "a", None, None, 1), ("B", "b", None, None, 1), ("C", "c", None, None, 1)],
        store_inventory=[(1, "A", 4, 1), (1, "B", 5, 1), (1, "C", 6, 1)],
    )
    assert rows_of(L.low_stock(t, 5), "barcode_number") == [("A",), ("B",)]


def test_order_with_two_receipts_is_listed_twice(spark):
    t = make_tables(
        spark,
        store=[store(1)],
        wholesaler=[(7, "W", None, [])],
        purchase_order=[(10, 1, 7, TS, [("A", 1)]), (11, 1, 7, TS, [("A", 1)])],
        supply_record=[(1, 10, 7, TS, []), (2, 10, 7, TS, [])],
    )
    assert rows_of(L.purchase_order_status(t), "order_id", "supply_status") == [
        (10, "Supplied"),
        (10, "Supplied"),
        (11, "Pending"),
    ]


def test_brand_search_folds_ascii_only_and_keeps_wildcards(spark):
    t = make_tables(
        spark,
        brand=[(1, "AB"), (2, "É")],
        product=[("P1", "x", None, None, 1), ("P2", "y", None, None, 2)],
    )

    def brands(text):
        return [r[0] for r in rows_of(L.products_by_brand(t, text), "brand_name")]

    assert brands("ab") == ["AB"]
    assert brands("é") == []
    assert brands("a_") == ["AB"]
    assert sorted(brands("")) == ["AB", "É"]


def test_like_helper_takes_backslash_literally(spark):
    df = spark.createDataFrame([("a\\b",), ("ab",)], "s string")
    assert [r.s for r in df.where(contains("s", "\\")).collect()] == ["a\\b"]


def test_customer_type(spark):
    # Phone numbers are made up for the test.
    t = make_tables(
        spark,
        shopper=[(1, "010-1177-0001"), (2, "010-1177-0002")],
        loyalty_member=[(1, "Park", 0)],
    )
    assert rows_of(L.customers_by_phone(t, "77"), "customer_id", "customer_type") == [
        (1, "Member"),
        (2, "NonMember"),
    ]


def _sales(spark, lines, products, stores=(store(1),), sales=None):
    sale_ids = sorted({sid for sid, *_ in lines})
    return make_tables(
        spark,
        store=list(stores),
        product=products,
        sale=sales or [(s, 1, None, TS, 0) for s in sale_ids],
        sale_detail=lines,
    )


def test_names_merge_but_barcodes_do_not(spark):
    t = _sales(
        spark,
        [(1, "A", 2, 10), (2, "B", 3, 10)],
        [("A", "same name", None, None, 1), ("B", "same name", None, None, 1)],
    )
    assert rows_of(R.top_products_by_store(t), "product_name", "total_quantity") == [("same name", 5)]
    assert rows_of(R.top_skus_by_store(t), "barcode_number", "total_qty") == [("A", 2), ("B", 3)]


def test_exact_repeated_line_counts_once(spark):
    t = _sales(spark, [(1, "A", 2, 10), (1, "A", 2, 10)], [("A", "a", None, None, 1)])
    assert rows_of(R.top_products_by_store(t), "total_quantity", "total_sales") == [(2, 20)]


def test_ranking_breaks_ties_by_name(spark):
    t = _sales(
        spark,
        [(1, "A", 1, 10), (1, "B", 1, 10), (1, "C", 2, 1)],
        [("A", "b-name", None, None, 1), ("B", "a-name", None, None, 1), ("C", "c-name", None, None, 1)],
    )
    ranked = R.top_products_by_store(t).collect()
    assert [(r.ranking, r.product_name) for r in ranked] == [(1, "c-name"), (2, "a-name"), (3, "b-name")]


def test_stores_preferring_counts_strict_wins(spark):
    products = [("A", "cola one", None, None, 1), ("B", "cider one", None, None, 1)]
    stores = [store(1), store(2), store(3)]
    sales = [(1, 1, None, TS, 0), (2, 2, None, TS, 0), (3, 3, None, TS, 0)]
    lines = [(1, "A", 2, 1), (1, "B", 2, 1), (2, "B", 1, 1), (3, "A", 3, 1)]
    t = _sales(spark, lines, products, stores=stores, sales=sales)
    assert R.stores_preferring(t, "cola", "cider").collect()[0].store_count == 1
    assert R.stores_preferring_keyword(t, "cola", "cider").collect()[0].store_count == 1


def test_bought_together_and_pairs_differ(spark):
    products = [("M1", "oat milk", None, None, 1), ("M2", "soy milk", None, None, 1), ("BR", "bread", None, None, 1)]
    t = _sales(spark, [(1, "M1", 1, 1), (1, "M2", 1, 1), (1, "BR", 1, 1)], products)
    assert rows_of(R.bought_together(t, "milk")) == [("bread", 1, 1)]
    assert rows_of(R.co_purchase_pairs(t, "milk"), "barcode_number", "co_purchase_count") == [
        ("BR", 2),
        ("M1", 1),
        ("M2", 1),
    ]


def test_scorecard_keeps_stores_without_activity(spark):
    t = make_tables(spark, store=[store(1), store(2)], store_inventory=[(1, "A", 2, 5), (1, "B", 0, 7)])
    assert rows_of(R.store_scorecard(t), "store_id", "sale_count", "inventory_value", "products_in_stock") == [
        (1, 0, 10, 1),
        (2, 0, 0, 0),
    ]


def test_lookup_accepts_a_dataframe_of_keys(spark):
    t = make_tables(
        spark,
        sale=[(1, 1, 5, TS, 10), (2, 1, 6, TS, 20), (3, 1, 5, TS + dt.timedelta(days=1), 30)],
    )
    keys = spark.createDataFrame([(5,)], "customer_id long")
    assert [r.sale_id for r in L.purchase_history(t, keys).collect()] == [3, 1]
    assert [r.sale_id for r in L.purchase_history(t, 6).collect()] == [2]


def test_dormant_members_boundary_never_bought_and_empty_history(spark):
    end = dt.datetime(2026, 12, 31, 18, 0, 0)
    day = dt.timedelta(days=1)
    # Phones and names are made up for the test.
    rows = dict(
        shopper=[(1, "010-1"), (2, "010-2"), (3, "010-3"), (4, "010-4")],
        loyalty_member=[(1, "exactly ninety", 10), (2, "ninety one", 20), (3, "never", 30), (4, "recent", 40)],
        sale=[
            (10, 1, 1, end - 90 * day, 100),
            (11, 1, 2, end - 91 * day, 100),
            (12, 1, 4, end - 91 * day, 100),
            (13, 1, 4, end - day, 100),
            (14, 1, None, end, 100),
        ],
    )
    got = rows_of(R.dormant_members(make_tables(spark, **rows)), "customer_id", "last_purchase", "days_idle")
    assert got == [(2, end - 91 * day, 91), (3, None, None)]
    empty = make_tables(spark, **dict(rows, sale=[]))
    assert rows_of(R.dormant_members(empty), "customer_id", "days_idle") == [(1, None), (2, None), (3, None), (4, None)]
