"""Audits, ids, defaults, cascades and receipt-line repair on hand-built rows.

Phones and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from retail_rows import make_tables, rows_of
from shopline import session
from shopline.functions.ids import assign_ids, floor_div
from shopline.operators import integrity as I

TS = dt.datetime(2026, 3, 3, 3, 3, 3)


def test_clean_tables_audit_to_zero_and_planted_faults_are_found(spark):
    clean = make_tables(
        spark,
        brand=[(1, "B")],
        product=[("P", "p", None, None, 1)],
        sale=[(1, 1, None, TS, 10)],
        sale_detail=[(1, "P", 1, 10)],
    )
    assert {r.violations for r in I.audit_values(clean).collect()} == {0}
    assert I.audit_keys(clean).count() == 0
    faulty = make_tables(
        spark,
        brand=[(1, "B"), (1, "B")],
        product=[("P", "p", None, None, 2)],
        sale=[(1, 1, None, TS, -5)],
        sale_detail=[(1, "P", 0, 10), (2, None, 1, 10)],
        purchase_order=[(1, 1, 1, TS, [("P", 0), None])],
    )
    values = {(r.table_name, r.column_name, r.rule): r.violations for r in I.audit_values(faulty).collect()}
    assert values[("sale", "total_amount", "check")] == 1
    assert values[("sale_detail", "quantity", "check")] == 1
    assert values[("sale_detail", "barcode_number", "not_null")] == 1
    assert values[("purchase_order", "lines.order_quantity", "check")] == 1
    assert values[("purchase_order", "lines.barcode_number", "not_null")] == 1
    keys = rows_of(I.audit_keys(faulty))
    assert ("brand", "brand_id", "1", 2) in keys and ("brand", "brand_name", "B", 2) in keys
    orphans = {(r.child, r.parent): r.orphans for r in I.audit_foreign_keys(faulty).collect()}
    assert orphans[("product.brand_id", "brand.brand_id")] == 1
    assert orphans[("sale_detail.sale_id", "sale.sale_id")] == 1
    assert orphans[("sale.customer_id", "shopper.customer_id")] == 0


def test_assign_ids_are_consecutive_in_key_order(spark):
    df = spark.createDataFrame([(k,) for k in [50, 3, 999, 7, 12, 40000]], "k long")
    got = assign_ids(df, ["k"], "id", 100, buckets=3).orderBy("k").collect()
    assert [(r.k, r.id) for r in got] == [(3, 100), (7, 101), (12, 102), (50, 103), (999, 104), (40000, 105)]


def test_floor_div_rounds_toward_minus_infinity(spark):
    df = spark.createDataFrame([(150,), (199,), (-1,), (-100,), (0,)], "v long")
    assert [r.q for r in df.select(floor_div("v", 100).alias("q")).collect()] == [1, 1, -1, -1, 0]


def test_apply_defaults_fills_only_omitted_columns(spark):
    incoming = spark.createDataFrame([(1, 1, None)], "sale_id long, store_id long, customer_id long")
    filled = I.apply_defaults(incoming, "sale", TS).collect()
    assert [tuple(r) for r in filled] == [(1, 1, None, TS, 0)]
    explicit = spark.createDataFrame([(1, 1, None, None)], "sale_id long, store_id long, customer_id long, total_amount long")
    assert I.apply_defaults(explicit, "sale", TS).collect()[0].total_amount is None


def test_delete_member_keeps_sales_anonymous(spark):
    t = make_tables(
        spark,
        shopper=[(1, "010-0000-1111"), (2, "010-0000-2222")],
        loyalty_member=[(1, "Han", 5)],
        sale=[(10, 1, 1, TS, 100), (11, 1, 2, TS, 100)],
    )
    keys = spark.createDataFrame([(1,)], "customer_id long")
    done = I.delete_cascade(t, "shopper", keys)
    assert rows_of(done.tables["shopper"]) == [(2, "010-0000-2222")]
    assert done.tables["loyalty_member"].count() == 0
    assert rows_of(done.tables["sale"], "sale_id", "customer_id") == [(10, None), (11, 2)]
    assert rows_of(done.report) == [("loyalty_member", 1, 0), ("sale", 0, 1), ("shopper", 1, 0)]
    orphans = {r.child: r.orphans for r in I.audit_foreign_keys(done.tables).collect()}
    assert orphans["sale.customer_id"] == 0 and orphans["loyalty_member.customer_id"] == 0


def test_delete_sold_product_is_blocked(spark):
    t = make_tables(
        spark,
        product=[("P", "p", None, None, 1), ("Q", "q", None, None, 1)],
        sale_detail=[(1, "P", 1, 1)],
        wholesaler=[(1, "w", None, [("Q", 5), ("P", 5)])],
    )
    done = I.delete_cascade(t, "product", spark.createDataFrame([("P",), ("Q",)], "b string"))
    assert rows_of(done.blocked) == [("P",)]
    assert rows_of(done.tables["product"], "barcode_number") == [("P",)]
    assert [list(r.offers) for r in done.tables["wholesaler"].collect()] == [[("P", 5)]]


def test_rekey_keeps_rows_and_dangling_references(spark):
    t = make_tables(
        spark,
        store=[(1, "S", "C", "s", "1", "00:00", "24:00")],
        sale=[(10, 1, None, TS, 1), (11, 99, None, TS, 1)],
    )
    mapping = spark.createDataFrame([(1, 1001)], "old long, new long")
    done = I.rekey_cascade(t, "store", mapping)
    assert rows_of(done.tables["sale"], "sale_id", "store_id") == [(10, 1001), (11, 99)]
    report = {r.table_name: (r.row_count, r.rows_rekeyed) for r in done.report.collect()}
    assert report["sale"] == (2, 1) and report["store"] == (1, 1) and report["checkout_request"] == (0, 0)


def test_quarantine_reasons_and_clean_copy(spark):
    t = make_tables(
        spark,
        product=[("P", "p", None, None, 1), ("R", "r", None, None, 1)],
        sale=[(1, 1, None, TS, 0)],
        sale_detail=[
            (1, "P", 1, 5), (1, "P", 1, 5),
            (1, "R", 1, 5), (1, "R", 2, 5),
            (2, "P", 1, 5),
            (1, "X", 1, 5),
            (1, "Q", 0, 5),
            (1, "R", 3, -1),
        ],
    )
    q = I.quarantine_sale_lines(t)
    reasons = {(r.sale_id, r.barcode_number, r.quantity): r.reason for r in q.quarantined.collect()}
    assert reasons == {
        (1, "P", 1): "repeated",
        (1, "Q", 0): "unknown_product",
        (2, "P", 1): "unknown_sale",
        (1, "R", 1): "conflicting_key",
        (1, "R", 2): "conflicting_key",
        (1, "R", 3): "bad_price",
        (1, "X", 1): "unknown_product",
    }
    occurrences = {(r.sale_id, r.barcode_number, r.quantity): r.occurrences for r in q.quarantined.collect()}
    assert occurrences[(1, "P", 1)] == 2 and occurrences[(2, "P", 1)] == 1
    assert rows_of(q.clean) == [(1, "P", 1, 5)]


def test_totals_follow_distinct_lines(spark):
    t = make_tables(
        spark,
        sale=[(1, 1, None, TS, 99), (2, 1, None, TS, 0)],
        sale_detail=[(1, "P", 2, 10), (1, "P", 2, 10), (1, "P", 1, 10)],
    )
    assert rows_of(I.recompute_sale_totals(t), "sale_id", "total_amount") == [(1, 30), (2, 0)]
    assert rows_of(I.sale_total_mismatches(t)) == [(1, 1, 99, 30, 69)]


def test_rekeyed_products_keep_their_place_in_lists(spark):
    t = make_tables(
        spark,
        product=[("a", "tea", None, None, 1), ("b", "rice", None, None, 1)],
        wholesaler=[(1, "w", None, [("b", 5), ("a", 3), ("b", 4)]), (2, "x", None, []), (3, "y", None, [("zz", 1)])],
        purchase_order=[(7, 1, 1, None, [("a", 2), ("a", 1)])],
    )
    new = I.rekey_cascade(t, "product", spark.createDataFrame([("a", "A"), ("b", "B")], "old string, new string")).tables
    lists = {r[0]: [tuple(e) for e in r[1]] for r in new["wholesaler"].select("supplier_id", "offers").collect()}
    assert lists == {1: [("B", 5), ("A", 3), ("B", 4)], 2: [], 3: [("zz", 1)]}
    assert [tuple(e) for e in new["purchase_order"].first()["lines"]] == [("A", 2), ("A", 1)]


def test_long_parent_tables_are_audited_in_more_tasks(spark, monkeypatch):
    noon = dt.datetime(2026, 5, 1, 12)
    t = make_tables(spark, sale=[(i, 1, None, noon, 100) for i in range(40)],
                    sale_detail=[(i % 43, "A", 1, 100) for i in range(86)] + [(None, "A", 1, 100)])
    want = rows_of(I.audit_foreign_keys(t))
    assert ("sale_detail.sale_id", "sale.sale_id", 6) in want
    dealt = []
    monkeypatch.setattr(I, "ROWS_PER_TASK", 3)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 3)
    monkeypatch.setattr(I, "dealt", lambda df, *by: dealt.append(session.dealt(df, *by)) or dealt[-1])
    assert rows_of(I.audit_foreign_keys(t)) == want
    assert [d.rdd.getNumPartitions() for d in dealt] == [42]
