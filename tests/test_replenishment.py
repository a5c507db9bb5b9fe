"""Purchasing: reorder, supplier choice, order requests and goods receipts, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from retail_rows import make_tables, rows_of
from shopline.operators import replenishment as P

TS = dt.datetime(2026, 6, 1, 9, 0, 0)
STORE = (1, "S", "C", "street", "1", "00:00", "24:00")


def base(spark, **extra):
    rows = dict(
        store=[STORE],
        product=[("A", "a", None, None, 1), ("B", "b", None, None, 1)],
        wholesaler=[(1, "W1", None, [("A", 500)]), (2, "W2", None, [("A", 500), ("B", 700)])],
        store_inventory=[(1, "A", 3, 1000), (1, "B", 20, 900)],
    )
    rows.update(extra)
    return make_tables(spark, **rows)


def test_auto_reorder_picks_cheapest_lowest_id_and_is_idempotent(spark):
    t = base(spark, purchase_order=[(100, 1, 2, TS, [("B", 5)])])
    plan = P.auto_reorder(t, threshold=3, target=10, as_of=TS)
    assert rows_of(plan.lines) == [(1, 1, "A", 7)]
    assert rows_of(plan.orders, "order_id", "store_id", "supplier_id") == [(101, 1, 1)]
    again = dict(t, purchase_order=t["purchase_order"].unionByName(plan.orders.select(*t["purchase_order"].columns)))
    assert P.auto_reorder(again, threshold=3, target=10, as_of=TS).lines.count() == 0


@pytest.mark.parametrize("threshold,target", [(10, 10), (10, 5), (-5, 0)])
def test_auto_reorder_rejects_bad_parameters(spark, threshold, target):
    with pytest.raises(ValueError):
        P.auto_reorder(base(spark), threshold=threshold, target=target)


def test_unsourced_candidates_are_reported(spark):
    t = base(spark, wholesaler=[(2, "W2", None, [("B", 700)])])
    plan = P.auto_reorder(t, threshold=3, target=10, as_of=TS)
    assert plan.lines.count() == 0
    assert rows_of(plan.unsourced) == [(1, "A", "a", 3)]


def test_pending_line_blocks_reorder_whatever_supplier(spark):
    t = base(spark, purchase_order=[(5, 1, 9, TS, [("A", 1)])])
    assert P.reorder_candidates(t, 3).count() == 0
    received = dict(t, supply_record=t["supply_record"].unionByName(
        spark.createDataFrame([(1, 5, 9, TS, [])], t["supply_record"].schema)))
    assert rows_of(P.reorder_candidates(received, 3), "barcode_number") == [("A",)]


def test_order_requests_keep_offered_positive_merged_lines(spark):
    requests = spark.createDataFrame(
        [
            (1, 1, 1, [("A", 2), ("B", 4), ("A", 3), ("A", 0)], TS),
            (2, 1, 1, [("B", 4)], TS),
            (3, 9, 1, [("A", 1)], TS),
            (4, 1, 42, [("A", 1)], TS),
        ],
        "request_id long, store_id long, supplier_id long, "
        "lines array<struct<barcode_number:string,order_quantity:long>>, ts timestamp_ntz",
    )
    done = P.create_purchase_orders(base(spark, purchase_order=[(50, 1, 1, TS, [])]), requests)
    assert rows_of(done.lines) == [(1, "A", 5)]
    assert rows_of(done.rejects, "request_id", "reason", "line_count") == [
        (2, "empty", 1),
        (3, "unknown_store", 1),
        (4, "unknown_supplier", 1),
    ]
    assert rows_of(done.orders, "order_id", "request_id") == [(51, 1)]


def test_receiving_rules(spark):
    order_lines = [("A", 10), ("B", 10), ("A", 4)]
    t = base(
        spark,
        purchase_order=[(7, 1, 1, TS, order_lines), (8, 1, 1, TS, [])],
    )
    notes = spark.createDataFrame(
        [
            (1, 7, 2, TS, [("A", 3)]),
            (2, 7, 1, TS, [("A", -1), ("A", 6), ("Z", 5)]),
            (3, 7, 1, TS, [("A", 1)]),
            (4, 99, 1, TS, []),
            (5, 8, 1, TS, []),
            (6, 7, 77, TS, []),
        ],
        t["supply_record"].schema,
    )
    got = P.receive_orders(t, notes)
    assert rows_of(got.receipts, "receipt_id", "status", "received_units") == [
        (1, "wrong_supplier", 0),
        (2, "accepted", 6 + 10 + 6),
        (3, "already_received", 0),
        (4, "unknown_order", 0),
        (5, "no_lines", 0),
        (6, "unknown_supplier", 0),
    ]
    assert rows_of(got.store_inventory, "barcode_number", "stock_quantity") == [("A", 3 + 12), ("B", 30)]


def test_restock_updates_existing_rows_only(spark):
    t = base(
        spark,
        purchase_order=[(7, 1, 1, TS, [("A", 1), ("Q", 1)])],
        supply_record=[(1, 7, 1, TS, [("A", 5), ("Q", 9)]), (2, 99, 1, TS, [("A", 100)])],
    )
    assert rows_of(P.restock(t)) == [(1, "A", 8, 1000), (1, "B", 20, 900)]


def test_cheapest_supplier_ties_go_to_lowest_id(spark):
    w = make_tables(spark, wholesaler=[(5, "x", None, [("A", 3)]), (2, "y", None, [("A", 3), ("A", 9)])])
    assert rows_of(P.cheapest_supplier(w["wholesaler"])) == [("A", 2, 3)]


def test_supplier_fill_rate_counts_received_orders_only(spark):
    t = base(
        spark,
        wholesaler=[(1, "W1", None, [("A", 500)]), (2, "W2", None, [("A", 500), ("B", 700)]), (3, "W3", None, [])],
        purchase_order=[
            (100, 1, 2, TS, [("A", 10), ("B", 4)]),  # received short on A
            (101, 1, 2, TS, [("B", 6)]),  # named only by a note from the wrong supplier
            (102, 1, 2, TS, [("A", 5)]),  # no note at all: pending
            (103, 1, 1, TS, [("A", 8)]),  # received in full, then the note is sent again
        ],
        supply_record=[
            (900, 100, 2, TS, [("A", 7)]),
            (901, 101, 1, TS, [("B", 6)]),
            (902, 103, 1, TS, []),
            (903, 103, 1, TS, [("A", 8)]),
        ],
    )
    got = {r.supplier_id: r for r in P.supplier_fill_rate(t).collect()}
    w1, w2, w3 = got[1], got[2], got[3]
    assert (w1.orders, w1.pending_orders, w1.received_orders, w1.ordered_units, w1.received_units) == (1, 0, 1, 8, 8)
    assert w1.fill_rate == 1.0
    assert (w2.orders, w2.pending_orders, w2.received_orders, w2.ordered_units, w2.received_units) == (3, 1, 1, 14, 11)
    assert w2.fill_rate == pytest.approx(11 / 14)
    assert (w3.orders, w3.pending_orders, w3.received_orders, w3.received_units) == (0, 0, 0, 0)
    assert w3.fill_rate is None
