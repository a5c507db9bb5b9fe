"""Searches for many texts, price periods, the monthly archive, customer counts and transfers.  All hand-written rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from retail_rows import make_tables, rows_of
from shopline.functions.text import contains
from shopline.operators import active_customers as active
from shopline.operators import barcodes, customer_merge, price_history, rebalance, text_search
from shopline.sources import sales_archive

START = dt.datetime(2026, 1, 1, 9)


def test_texts_find_what_single_searches_find(spark):
    phones = ["010-1234-5678", "01012345678", "", "12", "%", "a\\b_c", "ABC abc", "é-漢字-漢", None, "010-1234-5678"]
    texts = ["", "%", "_", "__", "12", "1", "5678", "1%8", "12_4", "0-1", "aBc", "\\b", "漢字_漢", "É-漢", "%%12%34%", "zzz", "_____________", None]
    rows = spark.createDataFrame(list(enumerate(phones)), "id int, phone string")
    want = sorted((text, row.id) for text in texts if text is not None for row in rows.where(contains("phone", text)).collect())
    table = spark.createDataFrame([(t,) for t in texts + texts[:5]], "search_text string")
    assert rows_of(text_search.match_texts(table, rows, "phone"), "search_text", "id") == want
    assert text_search.match_texts(table.limit(0), rows, "phone").isEmpty()
    assert text_search.match_texts(table, rows.limit(0), "phone").isEmpty()
    # Texts with a literal part are looked up; none is compared with all rows.
    plan = text_search.match_texts(table.where("length(search_text) > 2"), rows, "phone")._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_price_periods_of_a_best_seller_join_across_ranges(spark):
    rng = random.Random(3)
    sales = [(i, 1 if i % 9 else 2, None, START + dt.timedelta(hours=i // 2), 0) for i in range(400)]
    lines = [(i, "hot", rng.randrange(-1, 5), 100 + (i // 60 % 2 if i < 300 else rng.randrange(3))) for i in range(410)]
    t = make_tables(spark, sale=sales, sale_detail=lines + lines[:50])
    want = []
    for store in (1, 2):
        own = sorted((sales[i][3], i, price, units) for i, _, units, price in lines if i < 400 and sales[i][1] == store)
        for number, (price, group) in enumerate(itertools.groupby(own, key=lambda line: line[2]), 1):
            group = list(group)
            want.append((store, "hot", number, price, group[0][0], group[-1][0], sum(line[3] for line in group)))
    for ranges in (1, 13):
        assert rows_of(price_history.price_history(t, ranges)) == want
    assert price_history.price_history(make_tables(spark)).isEmpty()


def test_archive_keeps_months_that_a_batch_does_not_touch(spark, scratch):
    day = lambda month: dt.datetime(2026, month, 5)
    sales = [(1, 1, None, day(1), 10), (2, 1, 7, day(2), 20), (3, 1, None, day(1), 30), (4, 2, None, day(1), 40), (5, 1, None, day(3), 50)]
    lines = [(1, "a", 1, 10), (1, "a", 1, 10), (3, "b", 1, 30), (9, "b", 1, 1)]
    t = make_tables(spark, sale=sales, sale_detail=lines)
    files = lambda: {os.path.join(root, name) for root, _, names in os.walk(scratch) for name in names if name.endswith(".parquet")}
    load = lambda batch, ids: sales_archive.load_batch(scratch, batch, t["sale"].where(F.col("sale_id").isin(ids)), t["sale_detail"])
    load(0, [1, 2])
    first = files()
    load(1, [3, 4, 5])
    assert first <= files()
    want = [(1, dt.date(2026, 1, 1), 2, 1, 40, 3), (1, dt.date(2026, 2, 1), 1, 0, 20, 0), (1, dt.date(2026, 3, 1), 1, 0, 50, 0),
            (2, dt.date(2026, 1, 1), 1, 0, 40, 0)]
    archive = sales_archive.read_archive(spark, scratch)
    assert rows_of(sales_archive.monthly_sales(*archive)) == want
    count = len(files())
    load(1, [3, 4, 5])
    archive = sales_archive.read_archive(spark, scratch)
    assert rows_of(sales_archive.monthly_sales(*archive)) == want and len(files()) == count
    plan = archive[0].where("month = date'2026-02-01'")
    assert all("month=2026-02-01" in name for name in plan.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])


def test_customer_counts_stay_within_their_error(spark):
    rng = random.Random(5)
    sales = [(i, rng.choice([1, 1, 1, 2, 3, 9]), rng.randrange(6000) if i % 7 else None, START + dt.timedelta(days=int(rng.random() ** 2 * 420)), 0)
             for i in range(30_000)]
    sale = make_tables(spark, sale=sales)["sale"]
    stores = spark.createDataFrame([(1, "north"), (2, "north"), (3, "south")], "store_id long, state string")
    states = {1: "north", 2: "north", 3: "south"}
    days = {}
    for _, store, customer, date, _ in sales:
        if store in states:
            days.setdefault((states[store], date.date()), set()).add(customer)
    last = max(day for _, day in days)
    want = {}
    for state in ("north", "south"):
        day = min(d for s, d in days if s == state)
        while day <= last:
            counts = [len(set().union(*(days.get((state, day - dt.timedelta(days=n)), set()) for n in range(span))) - {None}) for span in (7, 28, 365)]
            if counts[2]:
                want[state, day] = counts
            day += dt.timedelta(days=1)
    summaries = active.daily_customers(sale)
    got = {(r[0], r[1]): r[2:] for r in active.active_customers(summaries, stores, "state").collect()}
    assert got.keys() == want.keys()
    assert all(g == pytest.approx(w, rel=0.05) for key in want for g, w in zip(got[key], want[key]))
    again = active.daily_customers(sale.unionByName(sale.where("sale_id % 3 = 0")))
    assert rows_of(active.active_customers(again, stores, "state")) == sorted((*key, *value) for key, value in got.items())
    total = len({s[2] for s in sales} - {None})
    assert active.count_customers(summaries).first()[0] == pytest.approx(total, rel=0.05)


def test_transfers_come_before_orders_and_a_second_run_does_nothing(spark):
    stock = [(1, "a", 5, 9), (2, "a", 60, 9), (3, "a", -5, 9), (4, "a", 55, 9), (5, "a", 0, 9), (1, "b", 0, 9), (2, "b", 41, 9),
             (1, "c", 1, 9), (3, "x", 0, 9), (4, "c", 40, 9)]
    t = make_tables(
        spark, store_inventory=stock, product=[(b, b, None, None, 1) for b in "abc"],
        wholesaler=[(7, "W", None, [("a", 5), ("b", None)]), (8, "V", None, [("a", 5), ("a", 6)])],
        purchase_order=[(3, 5, 7, START, [("a", 1)])])
    done = rebalance.rebalance_stock(t)
    assert rows_of(done.moves) == [
        (1, "a", "store", 2, 20), (1, "a", "store", 4, 15), (1, "b", "store", 2, 1), (3, "a", "supplier", 7, 45)]
    assert rows_of(done.unsourced) == [(1, "b", 39), (1, "c", 39)]
    assert rows_of(done.orders, "order_id", "store_id", "supplier_id") == [(4, 3, 7)]
    after = {(r[0], r[1]): r[2] for r in done.store_inventory.collect()}
    assert sum(after.values()) == sum(row[2] for row in stock)
    assert after[1, "a"] == after[2, "a"] == after[4, "a"] == after[2, "b"] == 40
    updated = t | {"store_inventory": done.store_inventory, "purchase_order": t["purchase_order"].unionByName(done.orders)}
    assert rebalance.rebalance_stock(updated).moves.isEmpty()


def test_merged_customers_keep_points_and_receipts(spark):
    t = make_tables(
        spark, shopper=[(5, "010-1"), (3, "0101"), (4, "x"), (6, "y"), (9, "(010) 1")], loyalty_member=[(5, "Five", 4), (9, "Nine", 3), (77, "Gone", 1)],
        sale=[(1, 1, 9, START, 1), (2, 1, 3, START, 1), (3, 1, None, START, 1), (4, 1, 88, START, 1)])
    done = customer_merge.merge_customers(t)
    assert rows_of(done.report) == [(3, [5, 9], "Five", 7, 2)]
    assert rows_of(done.loyalty_member) == [(3, "Five", 7), (77, "Gone", 1)]
    assert rows_of(done.shopper, "customer_id") == [(3,), (4,), (6,)]
    assert [r[0] for r in done.sale.orderBy("sale_id").select("customer_id").collect()] == [3, 3, None, 88]
    merged = t | {"shopper": done.shopper, "loyalty_member": done.loyalty_member, "sale": done.sale}
    assert customer_merge.merge_customers(merged).report.isEmpty()


def test_renumbered_lists_keep_order_repeats_and_unknown_codes(spark):
    t = make_tables(
        spark, product=[("1", "P", None, None, 1), ("01", "Q", None, None, 1)],
        purchase_order=[(1, 1, 1, START, [("1", 5), ("zz", 6), (None, 7), None, ("01", 8), ("1", 5)]), (2, 1, 1, START, []), (3, 1, 1, START, None)])
    done = barcodes.renumber_barcodes(t)
    lists = [r[0] for r in done.tables["purchase_order"].orderBy("order_id").select("lines").collect()]
    assert lists == [[("01", 5), ("zz", 6), (None, 7), None, ("001", 8), ("01", 5)], [], None]
    assert ("purchase_order.lines.barcode_number", 6, 3) in rows_of(done.report)
    assert rows_of(done.tables["product"], "barcode_number") == [("001",), ("01",)]
