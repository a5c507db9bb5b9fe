"""The database import against a plain row-by-row load.  All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from retail_rows import make_tables
from shopline.operators import database_import
from shopline.operators.database_import import TARGETS, import_database

TS = dt.datetime(2026, 3, 3, 3, 3, 3)


def faulty_exports(rng, n):
    """Small exports with nulls, bad values, dangling references and repeated keys."""
    odd = lambda value, other=None: other if rng.random() < 0.06 else value
    barcode = lambda: odd(f"P{rng.randrange(n)}")
    lines = lambda low=1: [odd((barcode(), rng.randrange(low - 1, 9))) for _ in range(rng.randrange(5))]
    ident = lambda: odd(rng.randrange(n))
    tables = dict(
        brand=[(odd(i), odd(f"B{rng.randrange(n)}")) for i in range(n)],
        product=[(barcode(), odd("name"), odd("s"), None, ident()) for _ in range(2 * n)],
        wholesaler=[(ident(), odd("W"), odd("1"), lines()) for _ in range(n)],
        store=[(odd(i), "S", odd("C"), "r", "1", "00:00", "24:00") for i in range(n)],
        store_inventory=[(ident(), barcode(), odd(3, -1), odd(5, -5)) for _ in range(6 * n)],
        shopper=[(odd(i), odd(f"010-{rng.randrange(n)}")) for i in range(2 * n)],
        loyalty_member=[(odd(rng.randrange(2 * n)), odd("M"), odd(7, -7)) for _ in range(2 * n)],
        sale=[(ident(), ident(), odd(rng.randrange(3 * n)), odd(TS), odd(9, -9)) for _ in range(3 * n)],
        sale_detail=[(ident(), barcode(), rng.randrange(4), odd(4, -4)) for _ in range(9 * n)],
        purchase_order=[(ident(), ident(), ident(), odd(TS), lines(0)) for _ in range(2 * n)],
        supply_record=[(ident(), ident(), ident(), TS, lines()) for _ in range(2 * n)],
    )
    return {name: rows + rows[:2] for name, rows in tables.items()}


def load(t):
    """Accepted rows per table, and counts (accepted, broken, orphan, duplicate)."""
    accepted, counts = {}, {}
    brands, customers = {}, {}

    def run(name, rows, key, bad, refs=(), nullable=()):
        kept, tally, waiting = {}, [0, 0, 0, 0], []
        for row in rows:
            if any(v is None for i, v in enumerate(row) if i not in nullable) or bad(row):
                tally[1] += 1
                continue
            moved = list(row)
            for column, known in refs:
                moved[column] = known.get(row[column])
            if any(moved[c] is None for c, _ in refs if c not in nullable):
                tally[2] += 1
                continue
            waiting.append((tuple((v is not None, v or 0) if not isinstance(v, str) else (True, v) for v in row), tuple(moved)))
        for _, row in sorted(waiting):
            tally[3] += key(row) in kept
            kept.setdefault(key(row), row)
        tally[0] = len(kept)
        accepted[name], counts[name] = list(kept.values()), tally

    def merge(name, ids):
        first = {}
        for row in sorted(accepted[name]):
            ids[row[0]] = first.setdefault(row[1], row[0])
        gone = [r for r in accepted[name] if ids[r[0]] != r[0]]
        accepted[name] = [r for r in accepted[name] if ids[r[0]] == r[0]]
        counts[name][0] -= len(gone)
        counts[name][3] += len(gone)

    known = lambda name: {r[0]: r[0] for r in accepted[name]}
    flat = lambda rows, at: [(r[0], *(line or (None, None))) for r in rows for line in r[at]]
    first, pair, never = lambda r: r[0], lambda r: r[:2], lambda r: False
    run("brand", t["brand"], first, never)
    merge("brand", brands)
    run("product", t["product"], first, never, [(4, brands)], (2, 3))
    run("store", t["store"], first, never)
    products, stores = known("product"), known("store")
    run("store_inventory", t["store_inventory"], pair, lambda r: r[2] < 0 or r[3] < 0, [(0, stores), (1, products)])
    run("customer", t["shopper"], first, never)
    merge("customer", customers)
    run("member", t["loyalty_member"], first, lambda r: r[2] < 0, [(0, customers)])
    run("supplier", [r[:3] for r in t["wholesaler"]], first, never, (), (2,))
    suppliers = known("supplier")
    run("product_supplier", flat(t["wholesaler"], 3), pair, lambda r: r[2] < 0, [(0, suppliers), (1, products)])
    run("sale", t["sale"], first, lambda r: r[4] < 0, [(1, stores), (2, customers)], (2,))
    run("sale_detail", t["sale_detail"], pair, lambda r: r[2] <= 0 or r[3] < 0, [(0, known("sale")), (1, products)])
    run("purchase_order", [r[:4] for r in t["purchase_order"]], first, never, [(1, stores), (2, suppliers)])
    run("purchase_order_detail", flat(t["purchase_order"], 4), pair, lambda r: r[2] <= 0, [(0, known("purchase_order")), (1, products)])
    run("supply_record", [r[:4] for r in t["supply_record"]], first, never, [(1, known("purchase_order")), (2, suppliers)])
    run("supply_record_detail", flat(t["supply_record"], 4), pair, lambda r: r[2] <= 0, [(0, known("supply_record")), (1, products)])
    return accepted, counts


@pytest.mark.parametrize("seed", [1])
def test_import_matches_a_row_by_row_load(spark, scratch, seed):
    exports = faulty_exports(random.Random(seed), 25)
    report = import_database(make_tables(spark, **exports), f"{scratch}/database")
    accepted, counts = load(exports)
    assert {r[0]: list(r[2:]) for r in report.collect()} == counts
    assert all(r.source_rows == r.accepted + r.broken + r.orphan + r.duplicate for r in report.collect())
    rows = lambda name: sorted(map(repr, map(tuple, spark.read.parquet(f"{scratch}/database/{name}").collect())))
    for name in TARGETS:
        assert rows(name) == sorted(map(repr, accepted[name])), name
        assert len(rows(f"rejected/{name}")) == sum(counts[name][1:])
    members = {r[0] for r in accepted["member"]}
    assert rows("non_member") == sorted(repr((r[0],)) for r in accepted["customer"] if r[0] not in members)
    with pytest.raises(FileExistsError):
        import_database(make_tables(spark), f"{scratch}/database")


def test_import_of_empty_exports(spark, scratch):
    report = import_database(make_tables(spark), f"{scratch}/database").collect()
    assert sorted(r.table_name for r in report) == sorted(TARGETS) and {tuple(r[1:]) for r in report} == {(0,) * 5}


def test_only_rows_with_repeated_keys_are_shuffled(spark):
    sales = spark.range(0, 300, 1, 6).select(F.expr("if(id = 299, 0, id)").alias("sale_id"), F.spark_partition_id().alias("task"))
    kept, others = database_import._one_per_key(sales, sales.columns, ("sale_id",), "sale")
    rows = kept.withColumn("now", F.spark_partition_id()).collect()
    assert sorted(r.sale_id for r in rows) == list(range(299))
    assert [r.sale_id for r in rows if r.task != r.now] == [0]
    assert [tuple(r) for r in others.collect()] == [(0, 5)]
