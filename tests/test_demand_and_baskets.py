"""Basket rules, demand forecasts and the nightly replay against plain versions.  All hand-written rows are made up."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from retail_rows import make_tables, rows_of
from shopline.operators import baskets, demand, replay
from shopline.sources.tables import load_tables

TS = dt.datetime(2027, 1, 3, 23, 30)


def test_basket_rules_match_all_subsets(spark):
    rng = random.Random(1)
    names = {f"P{i}": ["a", "b ", "b", "c", "é", "漢", "milk"][i % 7] for i in range(12)}
    lines = [(sale, "P0" if rng.random() < 0.5 else f"P{rng.randrange(14)}", 1, 1) for sale in range(60) for _ in range(rng.randrange(14))]
    t = make_tables(spark, product=[(b, n, None, None, 1) for b, n in names.items()], sale_detail=lines + lines[:9])
    held = collections.defaultdict(set)
    for sale, barcode, _, _ in lines:
        if barcode in names:
            held[sale].add(names[barcode])
    count = collections.Counter(s for own in held.values() for n in range(1, 8) for s in itertools.combinations(sorted(own), n))
    want = {}
    for items, n in count.items():
        for name in items if len(items) > 1 and n * 1000 >= 50 * len(held) else ():
            rest = tuple(i for i in items if i != name)
            want[rest, name] = (n, n / count[rest], n / count[rest] / (count[name,] / len(held)))
    got = {(tuple(r.antecedent), r.consequent): r[2:] for r in baskets.basket_rules(t, per_mille=50).collect()}
    assert got.keys() == want.keys() and max(len(a) for a, _ in got) > 2
    assert all(got[rule] == pytest.approx(want[rule]) for rule in want)
    assert baskets.basket_rules(make_tables(spark)).count() == 0


def test_frequent_sets_of_any_size_are_counted(spark):
    own = [(1, ["a", "b", "c", "d"]), (2, ["d", "c", "b"]), (3, ["b", "c", "d", "x"]), (4, ["a"]), (None, ["a", "b"])]
    sets = baskets.frequent_sets(spark.createDataFrame(own, "sale_id long, items array<string>"), least=2)
    assert {"".join(r["items"]): r["freq"] for r in sets.collect()} == {
        "a": 3, "b": 4, "c": 3, "d": 3, "ab": 2, "bc": 3, "bd": 3, "cd": 3, "bcd": 3}


def test_forecast_is_no_worse_than_the_plain_guess_and_ignores_the_tested_weeks(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    tested, error, coming = demand.forecast_demand(t)
    error = error.first()
    assert 0 < error.model_error <= 1.01 * error.plain_error
    stock = t["store_inventory"].count()
    assert tested.count() == coming.count() == stock
    assert tested.where("forecast_units is null or forecast_units < 0").isEmpty()
    last = t["sale"].agg(F.max("sale_date")).first()[0].date() - dt.timedelta(days=demand.PERIOD_DAYS)
    late = t["sale"].where(F.col("sale_date").cast("date") > F.lit(last)).select("sale_id", F.lit(True).alias("late"))
    doubled = t["sale_detail"].join(late, "sale_id", "left").withColumn(
        "quantity", F.when(F.col("late"), F.col("quantity") * 7).otherwise(F.col("quantity"))).drop("late")
    again = demand.forecast_demand(t | {"sale_detail": doubled})[0]
    change = F.abs(F.col("a.forecast_units") - F.col("b.forecast_units"))
    both = tested.alias("a").join(again.alias("b"), demand.KEY)
    row = both.agg(F.max(change).alias("change"), F.sum("a.actual_units").alias("a"), F.sum("b.actual_units").alias("b")).first()
    assert row.change < 1e-9 and row.b == 7 * row.a > 0


def test_forecast_without_sales(spark):
    t = make_tables(spark, store_inventory=[(1, "P", 3, 5)])
    assert rows_of(demand.forecast_demand(t)[0]) == [(1, "P", 0, 0.0)]


def plain_replay(t, threshold, target):
    """Day by day over all carts."""
    stores = {r[0] for r in t["store"]}
    offered = {o[0] for w in t["wholesaler"] for o in w[3]} & {p[0] for p in t["product"]}
    stock = {(s, b): n for s, b, n, _ in t["store_inventory"] if s in stores}
    price = {(s, b): p for s, b, _, p in t["store_inventory"]}
    carts = {c[0]: c for c in t["checkout_request"]}
    out = []
    for day in sorted({c[5].date() for c in carts.values()}):
        tally = {s: [0, 0, 0, 0] for s in stores}
        for _, cart in sorted(carts.items()):
            for _, barcode, quantity in sorted(cart[6]) if cart[5].date() == day else ():
                key = (cart[1], barcode)
                if quantity <= 0 or key not in stock:
                    continue
                if quantity <= stock[key]:
                    stock[key] -= quantity
                    tally[cart[1]][0] += quantity
                else:
                    tally[cart[1]][1] += quantity
                    tally[cart[1]][2] += quantity * price[key]
        for (store, barcode), left in stock.items():
            if left <= threshold and barcode in offered:
                tally[store][3] += target - left
                stock[store, barcode] = target
        out += [(s, day, *counts) for s, counts in tally.items()]
    return sorted(out)


def test_replay_matches_a_day_by_day_model(spark):
    rng = random.Random(3)
    carts = [(i, rng.randrange(5), None, False, None, TS + dt.timedelta(days=rng.choice([0, 1, 4]), hours=rng.randrange(9)),
              [(n, f"P{rng.randrange(7)}", rng.randrange(-1, 9)) for n in range(rng.randrange(6))]) for i in range(150)]
    t = dict(
        store=[(i, "S", "C", "r", "1", "0", "24") for i in range(4)], product=[(f"P{i}", "n", None, None, 1) for i in range(5)],
        store_inventory=[(s, f"P{b}", rng.randrange(-2, 30), 10 + b) for s in range(5) for b in range(6)],
        wholesaler=[(1, "W", None, [("P0", 5), ("P1", 5), ("P5", 1)]), (2, "W", None, [("P1", 4), ("P3", 4)])],
        checkout_request=carts + carts[:20])
    got = rows_of(replay.replay_replenishment(make_tables(spark, **t), 5, 20))
    assert got == plain_replay(t, 5, 20) and any(r[3] for r in got) and len(got) == 4 * len({c[5].date() for c in carts})
    assert replay.replay_replenishment(make_tables(spark)).count() == 0
