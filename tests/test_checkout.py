"""Checkout: greedy admission, posting, stock, customers and points.

Phone numbers, names and carts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retail_rows import make_tables, rows_of
from shopline.operators import checkout as C
from shopline.operators.admission import admit_lines, distinct_carts
from till_model import run_till

TS = dt.datetime(2027, 1, 5, 10, 0, 0)
STORE = (1, "S", "C", "street", "1", "00:00", "24:00")


def cart(cart_id, lines, store_id=1, phone=None, enroll=False, name=None):
    return (cart_id, store_id, phone, enroll, name, TS, [(i + 1, b, q) for i, (b, q) in enumerate(lines)])


def statuses(spark, carts, inventory, stores=(STORE,)):
    t = make_tables(spark, store=list(stores), store_inventory=inventory, checkout_request=carts)
    admitted = admit_lines(distinct_carts(t["checkout_request"]), t["store"], t["store_inventory"])
    return {(r.cart_id, r.line_no): r.status for r in admitted.collect()}


def test_refused_line_uses_no_stock(spark):
    got = statuses(spark, [cart(1, [("A", 3)]), cart(2, [("A", 4)]), cart(3, [("A", 2)])], [(1, "A", 5, 100)])
    assert got == {(1, 1): "accepted", (2, 1): "insufficient_stock", (3, 1): "accepted"}


def test_status_order(spark):
    carts = [
        cart(1, [("A", 1)], store_id=9),
        cart(2, [("Z", 1), ("A", 0), ("A", -1), ("A", 7), ("A", 2)]),
    ]
    got = statuses(spark, carts, [(1, "A", 5, 100), (9, "A", 5, 100)])
    assert got == {
        (1, 1): "unknown_store",
        (2, 1): "not_stocked",
        (2, 2): "bad_quantity",
        (2, 3): "bad_quantity",
        (2, 4): "insufficient_stock",
        (2, 5): "accepted",
    }


def test_negative_stock_refuses_everything(spark):
    got = statuses(spark, [cart(1, [("A", 1)])], [(1, "A", -2, 100)])
    assert got == {(1, 1): "insufficient_stock"}


def test_redelivered_cart_counts_once(spark):
    got = statuses(spark, [cart(1, [("A", 3)]), cart(1, [("A", 3)]), cart(2, [("A", 3)])], [(1, "A", 5, 100)])
    assert got == {(1, 1): "accepted", (2, 1): "insufficient_stock"}


def _checkout(spark, carts, inventory, shoppers=(), members=()):
    t = make_tables(
        spark,
        store=[STORE],
        store_inventory=inventory,
        shopper=list(shoppers),
        loyalty_member=list(members),
        checkout_request=carts,
    )
    return C.checkout(t, t["checkout_request"])


def test_repeated_barcode_merges_into_one_sale_line(spark):
    result = _checkout(spark, [cart(1, [("A", 1), ("A", 2)])], [(1, "A", 10, 50)])
    assert rows_of(result.sale_detail, "barcode_number", "quantity", "unit_price") == [("A", 3, 50)]
    assert rows_of(result.sale, "total_amount") == [(150,)]
    assert rows_of(result.store_inventory, "stock_quantity") == [(7,)]


def test_cart_without_accepted_line_creates_no_customer(spark):
    result = _checkout(spark, [cart(1, [("A", 9)], phone="010-0000-0001", enroll=True)], [(1, "A", 5, 100)])
    assert result.sale.count() == 0
    assert result.shopper.count() == 0
    assert rows_of(result.carts) == [(1, 0, 1, 0, 0)]


def test_new_member_earns_on_first_sale(spark):
    result = _checkout(
        spark, [cart(1, [("A", 1)], phone=" 010-0000-0002 ", enroll=True, name="Kim")], [(1, "A", 5, 1250)]
    )
    assert rows_of(result.loyalty_member) == [(1, "Kim", 12)]
    assert rows_of(result.shopper) == [(1, "010-0000-0002")]
    assert rows_of(result.customer_changes) == [("010-0000-0002", True, True, 12)]


def test_points_round_down_per_sale(spark):
    carts = [cart(1, [("A", 1)], phone="010-0000-0003"), cart(2, [("A", 1)], phone="010-0000-0003")]
    result = _checkout(spark, carts, [(1, "A", 5, 150)], shoppers=[(7, "010-0000-0003")], members=[(7, "Lee", 0)])
    assert rows_of(result.loyalty_member, "customer_id", "point") == [(7, 2)]


def test_existing_non_member_is_never_upgraded(spark):
    carts = [cart(1, [("A", 1)], phone="010-0000-0004", enroll=True)]
    result = _checkout(spark, carts, [(1, "A", 5, 1000)], shoppers=[(3, "010-0000-0004")])
    assert result.loyalty_member.count() == 0
    assert rows_of(result.resolutions) == [(1, "010-0000-0004", "existing", 3)]
    assert rows_of(result.carts, "points_earned") == [(0,)]


def test_shared_phone_resolves_to_lowest_id(spark):
    carts = [cart(1, [("A", 1)], phone="010-0000-0005")]
    result = _checkout(
        spark, carts, [(1, "A", 5, 100)], shoppers=[(9, "010-0000-0005"), (4, "010-0000-0005")]
    )
    assert rows_of(result.sale, "customer_id") == [(4,)]


def test_first_posted_cart_decides_membership(spark):
    carts = [
        cart(1, [("A", 9)], phone="010-0000-0006", enroll=True),
        cart(2, [("A", 1)], phone="010-0000-0006", enroll=False),
        cart(3, [("A", 1)], phone="010-0000-0006", enroll=True),
    ]
    result = _checkout(spark, carts, [(1, "A", 5, 500)], shoppers=[(10, "x")])
    assert [r[2] for r in rows_of(result.resolutions)] == ["created_non_member", "created_earlier"]
    assert rows_of(result.shopper, "customer_id") == [(10,), (11,)]
    assert result.loyalty_member.count() == 0


def test_new_sale_ids_follow_cart_order(spark):
    t = make_tables(
        spark,
        store=[STORE],
        store_inventory=[(1, "A", 50, 10)],
        sale=[(500, 1, None, TS, 0)],
        checkout_request=[cart(30, [("A", 1)]), cart(10, [("A", 1)]), cart(20, [("A", 99)])],
    )
    result = C.checkout(t, t["checkout_request"])
    assert rows_of(result.sale, "sale_id", "total_amount") == [(501, 10), (502, 10)]


carts_strategy = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(-1, 6)), min_size=0, max_size=4),
        st.sampled_from([None, "", " ", "p1", " p1", "p2", "p3"]),
        st.booleans(),
    ),
    min_size=1,
    max_size=14,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(carts_strategy, st.lists(st.integers(-1, 8), min_size=6, max_size=6))
def test_batch_checkout_equals_one_cart_at_a_time(spark, raw_carts, stocks):
    stores = [STORE, (2, "S", "C2", "street", "2", "00:00", "24:00")]
    inventory = [(s, b, stocks[i * 3 + j], 10 * (j + 1)) for i, s in enumerate([1, 2]) for j, b in enumerate("ABC")]
    carts = [
        (100 + k, store, phone, enroll, "n", TS, [(i + 1, b, q) for i, (b, q) in enumerate(lines)])
        for k, (store, lines, phone, enroll) in enumerate(raw_carts)
    ]
    shoppers, members = [(1, "p1"), (2, "p2")], [(1, "m", 5)]
    t = make_tables(
        spark, store=stores, store_inventory=inventory, shopper=shoppers, loyalty_member=members, checkout_request=carts
    )
    result = C.checkout(t, t["checkout_request"])
    model = run_till(
        [dict(cart_id=c[0], store_id=c[1], phone=c[2], enroll=c[3], member_name=c[4], lines=c[6]) for c in carts],
        {1, 2},
        {(s, b): [q, p] for s, b, q, p in inventory},
        dict(shoppers),
        {c: p for c, _, p in members},
    )
    assert {(r.cart_id, r.line_no): r.status for r in result.lines.collect()} == model["statuses"]
    assert {r[0]: tuple(r[1:]) for r in result.carts.collect()} == model["summary"]
    assert {(r.store_id, r.barcode_number): r.stock_quantity for r in result.store_inventory.collect()} == model["stock"]
    assert {r.customer_id: r.point for r in result.loyalty_member.collect()} == model["members"]
    before = sum(s for s in stocks)
    after = sum(r.stock_quantity for r in result.store_inventory.collect())
    sold = sum(r.quantity for r in result.sale_detail.collect())
    assert before - after == sold


def test_hot_key_admission_matches_model(spark):
    carts = [cart(k, [("A", 1 + (k * 7) % 5)]) for k in range(1, 400)]
    got = statuses(spark, carts, [(1, "A", 57, 10)])
    model = run_till(
        [dict(cart_id=c[0], store_id=1, phone=None, enroll=False, member_name=None, lines=c[6]) for c in carts],
        {1},
        {(1, "A"): [57, 10]},
        {},
        {},
    )
    assert got == model["statuses"]
