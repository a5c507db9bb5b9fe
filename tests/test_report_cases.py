"""Reports, order listings and points on small tables, worked out by hand. All names are made up."""

from __future__ import annotations

import datetime as dt

from retail_rows import make_tables, rows_of
from shopline.operators import checkout as K
from shopline.operators import listings as L
from shopline.operators import replenishment as P
from shopline.operators import reports as R

TS = dt.datetime(2026, 5, 1, 12, 0, 0)
DAY = dt.timedelta(days=1)
PRODUCTS = [("A", "a", None, None, 1), ("B", "b", None, None, 1)]


def store(i, state="S", city="C"):
    return (i, state, city, "street", "1", "00:00", "24:00")


def test_day_summary_counts_receipts_without_lines_and_repeated_lines_once(spark):
    t = make_tables(
        spark,
        sale=[(1, 1, 5, TS, 100), (2, 1, None, TS, 50), (3, 1, 5, TS + DAY, 30)],
        sale_detail=[(1, "A", 2, 10), (1, "A", 2, 10), (2, "B", 1, 50)],
    )
    columns = ("sale_day", "sale_count", "receipt_total", "customers", "units", "line_revenue")
    assert rows_of(R.store_day_summary(t), *columns) == [
        (TS.date(), 2, 150, 1, 3, 70),
        ((TS + DAY).date(), 1, 30, 1, 0, 0),
    ]


def test_price_drift_lists_lines_sold_before_a_price_change(spark):
    t = make_tables(
        spark,
        store_inventory=[(1, "A", 5, 12)],
        sale=[(i, 1, None, TS, 0) for i in (1, 2, 3)],
        sale_detail=[(1, "A", 2, 10), (2, "A", 1, 12), (3, "A", 4, 11), (3, "B", 1, 5)],
    )
    columns = ("store_id", "barcode_number", "shelf_price", "lines", "units", "lowest_price", "highest_price")
    assert rows_of(R.shelf_price_drift(t), *columns) == [(1, "A", 12, 2, 6, 10, 11)]


def test_stock_cover_uses_the_whole_history_and_is_null_without_sales(spark):
    t = make_tables(
        spark,
        store_inventory=[(1, "A", 20, 1), (1, "B", 3, 1)],
        sale=[(1, 1, None, TS, 0), (2, 1, None, TS + 9 * DAY, 0)],
        sale_detail=[(1, "A", 2, 1), (2, "A", 3, 1)],
    )
    assert rows_of(R.stock_cover_days(t)) == [(1, "A", 20, 5, 10, 40.0), (1, "B", 3, 0, 10, None)]


def test_received_line_without_stock_row_is_unbooked(spark):
    t = make_tables(
        spark,
        store=[store(1)],
        product=PRODUCTS,
        wholesaler=[(7, "W", None, [("A", 1), ("B", 1)])],
        store_inventory=[(1, "A", 0, 1)],
        purchase_order=[(10, 1, 7, TS, [("A", 5), ("B", 5)])],
        supply_record=[(1, 10, 7, TS + DAY, [("A", 5), ("B", 3)])],
    )
    assert rows_of(P.unbooked_receipt_lines(t)) == [(1, 1, "B", 3)]


def test_same_named_cities_merge_across_states(spark):
    t = make_tables(
        spark,
        store=[store(1, "North", "Ford"), store(2, "South", "Ford")],
        product=PRODUCTS,
        sale=[(1, 1, None, TS, 0), (2, 2, None, TS, 0)],
        sale_detail=[(1, "A", 2, 10), (2, "A", 3, 10), (2, "B", 4, 1)],
    )
    assert rows_of(R.top_products_by_state(t)) == [
        ("North", 1, "a", 2, 20), ("South", 1, "b", 4, 4), ("South", 2, "a", 3, 30)]
    assert rows_of(R.top_skus_by_city(t)) == [("Ford", "A", "a", 5, 1), ("Ford", "B", "b", 4, 2)]


def test_top_stores_break_ties_by_id_and_skip_unknown_stores(spark):
    t = make_tables(
        spark,
        store=[store(1), store(2), store(3)],
        sale=[(1, 2, None, TS, 60), (2, 2, None, TS, 40), (3, 1, None, TS, 100), (4, 9, None, TS, 500)],
    )
    assert [tuple(r) for r in R.top_stores(t).collect()] == [(1, "S", "C", 100, 1), (2, "S", "C", 100, 2)]


def test_pending_orders_have_lines_a_known_store_and_no_receipt(spark):
    lines = [("A", 1), ("B", 2)]
    t = make_tables(
        spark,
        store=[store(1)],
        purchase_order=[(10, 1, 7, TS, lines), (11, 1, 7, TS, lines), (12, 1, 7, TS, []), (13, 9, 7, TS, lines)],
        supply_record=[(1, 10, 7, TS, [])],
    )
    assert rows_of(L.pending_orders(t)) == [(7, 11, 1, "C", TS, 2)]


def test_supplier_catalogue_leaves_out_unknown_products(spark):
    t = make_tables(spark, product=PRODUCTS, wholesaler=[(7, "W", None, [("A", 5), ("X", 9)]), (8, "V", None, [])])
    assert rows_of(L.supplier_catalog(t)) == [(7, "W", "A", "a", 5)]


def test_points_are_rounded_down_per_sale_and_only_members_earn(spark):
    t = make_tables(
        spark,
        loyalty_member=[(1, "m", 10), (2, "n", 0)],
        sale=[(1, 1, 1, TS, 250), (2, 1, 1, TS, 199), (3, 1, None, TS, 1000), (4, 1, 3, TS, 500)],
    )
    assert rows_of(K.accrue_points(t["loyalty_member"], t["sale"])) == [(1, "m", 13), (2, "n", 0)]
