"""The till: admit lines, post sales, deduct stock, resolve customers, accrue points.

A batch of checkout requests gives the same result as applying the carts one
at a time in cart_id order:

* lines are admitted greedily per (store, barcode) (see `admission`);
* a cart with an accepted line posts one sale, total = sum of quantity x price,
  its repeated barcodes merged into one sale line;
* the trimmed phone names an existing customer (lowest id when several share
  it) who is never upgraded, or creates a customer at the phone's first posted
  cart, a member with 0 points when that cart enrols; a cart with no accepted
  line leaves no trace;
* members earn floor(total / 100) points per sale, a new member on its first.

Per-key "first" questions (first posted cart of a phone, lowest customer id of
a phone) are aggregates joined back, never windows over a key, so a hot phone
or store is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.functions.ids import assign_ids, floor_div, next_id
from shopline.functions.text import strip_blank
from shopline.operators.admission import ACCEPTED, KEY, admit_lines, distinct_carts
from shopline.session import cut_lineage

EXISTING, ANONYMOUS = "existing", "anonymous"
CREATED_MEMBER, CREATED_NON_MEMBER, CREATED_EARLIER = "created_member", "created_non_member", "created_earlier"


def cart_totals(admitted: DataFrame) -> DataFrame:
    """Per cart with lines: accepted_lines, refused_lines and total_amount of accepted lines."""
    accepted = F.col("status") == ACCEPTED
    return admitted.groupBy("cart_id").agg(
        F.count_if(accepted).cast("bigint").alias("accepted_lines"),
        F.count_if(~accepted).cast("bigint").alias("refused_lines"),
        F.coalesce(F.sum(F.when(accepted, F.col("quantity") * F.col("unit_price"))), F.lit(0)).alias("total_amount"),
    )


def merged_sale_lines(admitted: DataFrame) -> DataFrame:
    """Accepted lines merged per cart and barcode: cart_id, barcode_number, quantity, unit_price."""
    return (
        admitted.where(F.col("status") == ACCEPTED)
        .groupBy("cart_id", "barcode_number")
        .agg(F.sum("quantity").alias("quantity"), F.max("unit_price").alias("unit_price"))
    )


def post_sales(admitted: DataFrame) -> DataFrame:
    """One row per cart and barcode with accepted lines, with the cart's sale total."""
    lines = merged_sale_lines(admitted)
    totals = cart_totals(admitted).where(F.col("accepted_lines") > 0).select(
        "cart_id", F.col("total_amount").alias("sale_total")
    )
    return lines.join(totals, "cart_id").select("cart_id", "barcode_number", "quantity", "unit_price", "sale_total")


def deduct_stock(inventory: DataFrame, admitted: DataFrame) -> DataFrame:
    """The inventory snapshot with accepted units subtracted; other columns unchanged."""
    sold = (
        admitted.where(F.col("status") == ACCEPTED)
        .groupBy(*KEY)
        .agg(F.sum("quantity").alias("_sold"))
    )
    return inventory.join(sold, KEY, "left").select(
        *[
            (F.col(c) - F.coalesce(F.col("_sold"), F.lit(0))).alias(c) if c == "stock_quantity" else F.col(c)
            for c in inventory.columns
        ]
    )


def accrue_points(loyalty_member: DataFrame, sales: DataFrame) -> DataFrame:
    """Members' balances plus floor(total_amount / 100) of each of their sales."""
    earned = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(floor_div("total_amount", 100)).alias("_earned"))
    )
    return loyalty_member.join(earned, "customer_id", "left").select(
        *[
            (F.col(c) + F.coalesce(F.col("_earned"), F.lit(0))).alias(c) if c == "point" else F.col(c)
            for c in loyalty_member.columns
        ]
    )


def lowest_id_per_phone(shopper: DataFrame) -> DataFrame:
    """phone_number -> lowest customer_id holding it."""
    return shopper.groupBy("phone_number").agg(F.min("customer_id").alias("customer_id"))


def resolve_customers(carts: DataFrame, shopper: DataFrame) -> DataFrame:
    """Resolution of posted carts: cart_id, phone (trimmed), enroll, resolution, customer_id.

    `carts` holds the posted carts (cart_id, phone, enroll).  customer_id is set
    for existing customers only.
    """
    carts = carts.select("cart_id", strip_blank("phone").alias("phone"), "enroll")
    # Carts without a phone are many; joined on their null they would all meet in one task.
    anonymous = carts.where("phone is null").select(
        "cart_id", "phone", "enroll", F.lit(ANONYMOUS).alias("resolution"), F.lit(None).cast("bigint").alias("customer_id"))
    posted = carts.where("phone is not null")
    known = lowest_id_per_phone(shopper).select(F.col("phone_number").alias("phone"), "customer_id")
    resolved = posted.join(known, "phone", "left")
    new = resolved.where(F.col("customer_id").isNull())
    first = new.groupBy("phone").agg(F.min("cart_id").alias("_first"))
    resolved = resolved.join(first, "phone", "left")
    resolution = (
        F.when(F.col("customer_id").isNotNull(), F.lit(EXISTING))
        .when(F.col("cart_id") != F.col("_first"), F.lit(CREATED_EARLIER))
        .when(F.col("enroll"), F.lit(CREATED_MEMBER))
        .otherwise(F.lit(CREATED_NON_MEMBER))
    )
    return resolved.select("cart_id", "phone", "enroll", resolution.alias("resolution"), "customer_id").unionByName(anonymous)


@dataclass
class Checkout:
    """Everything one checkout batch produces."""

    lines: DataFrame
    carts: DataFrame
    resolutions: DataFrame
    sale: DataFrame
    sale_detail: DataFrame
    store_inventory: DataFrame
    shopper: DataFrame
    loyalty_member: DataFrame
    new_customers: DataFrame
    customer_changes: DataFrame
    refusals: DataFrame
    points_earned: DataFrame


def checkout(t: dict[str, DataFrame], requests: DataFrame, sale_start: int | None = None,
             customer_start: int | None = None) -> Checkout:
    """Apply a batch of checkout requests to the tables of `t`.

    `t` needs store, store_inventory, shopper, loyalty_member and sale (for the
    sale-id high-water mark).  New sale and customer ids start above the
    current maxima unless `sale_start` / `customer_start` are given (after a
    delete, pass the earlier high-water mark so ids are never reused).
    """
    carts = distinct_carts(requests)
    admitted = cut_lineage(admit_lines(carts, t["store"], t["store_inventory"]))
    totals = cart_totals(admitted)
    posted_totals = totals.where(F.col("accepted_lines") > 0)
    cart_info = carts.select("cart_id", "store_id", "phone", "enroll", "member_name", "ts")
    posted = cart_info.join(posted_totals.select("cart_id", "total_amount"), "cart_id")

    # Resolution feeds the new-customer ids, the per-cart view and the outputs;
    # materialise it once with the cart columns those steps need.
    resolutions = cut_lineage(
        resolve_customers(posted, t["shopper"]).join(
            posted.select("cart_id", "store_id", "ts", "total_amount", "member_name"), "cart_id"
        )
    )
    new_phones = resolutions.where(F.col("resolution").isin(CREATED_MEMBER, CREATED_NON_MEMBER)).select(
        "phone",
        F.col("cart_id").alias("first_cart"),
        (F.col("resolution") == CREATED_MEMBER).alias("is_member"),
        F.coalesce("member_name", F.lit("")).alias("member_name"),
    )
    start = customer_start if customer_start is not None else next_id(t["shopper"], "customer_id")
    new_customers = assign_ids(new_phones, ["first_cart"], "customer_id", start)

    members = t["loyalty_member"].select("customer_id", F.lit(True).alias("_member")).distinct()
    by_phone = new_customers.select("phone", F.col("customer_id").alias("_new_id"), F.col("is_member").alias("_new_member"))
    # Each kind of cart takes only the join it needs, so no null phone or customer id is shuffled.
    is_new = F.col("resolution").isin(CREATED_MEMBER, CREATED_NON_MEMBER, CREATED_EARLIER)
    of_new = resolutions.where(is_new).join(by_phone, "phone", "left").withColumn("_member", F.lit(None).cast("boolean"))
    of_known = resolutions.where(F.col("resolution") == EXISTING).join(members, "customer_id", "left")
    of_nobody = resolutions.where(F.col("resolution") == ANONYMOUS)
    per_cart = (
        of_new.unionByName(of_known, allowMissingColumns=True).unionByName(of_nobody, allowMissingColumns=True)
        .select(
            "cart_id",
            "store_id",
            "ts",
            "total_amount",
            "resolution",
            F.coalesce("customer_id", "_new_id").alias("customer_id"),
            F.when(F.col("resolution") == EXISTING, F.coalesce("_member", F.lit(False)))
            .otherwise(F.coalesce("_new_member", F.lit(False)))
            .alias("is_member"),
        )
        .withColumn("points_earned", F.when(F.col("is_member"), floor_div("total_amount", 100)).otherwise(F.lit(0)))
    )
    per_cart = cut_lineage(per_cart)

    s_start = sale_start if sale_start is not None else next_id(t["sale"], "sale_id")
    numbered = assign_ids(per_cart.select("cart_id"), ["cart_id"], "sale_id", s_start)
    sale = per_cart.join(numbered, "cart_id").select(
        "sale_id", "store_id", "customer_id", F.col("ts").alias("sale_date"), "total_amount", "cart_id"
    )
    sale_detail = merged_sale_lines(admitted).join(sale.select("cart_id", "sale_id"), "cart_id").select(
        "sale_id", "barcode_number", "quantity", "unit_price"
    )

    earned = per_cart.where(F.col("is_member")).groupBy("customer_id").agg(F.sum("points_earned").alias("_earned"))
    old_members = t["loyalty_member"].join(earned, "customer_id", "left").select(
        "customer_id", "member_name", (F.col("point") + F.coalesce("_earned", F.lit(0))).alias("point")
    )
    created_members = (
        new_customers.where("is_member")
        .join(earned, "customer_id", "left")
        .select("customer_id", "member_name", F.coalesce("_earned", F.lit(0)).cast("bigint").alias("point"))
    )
    loyalty_member = old_members.unionByName(created_members)
    shopper = t["shopper"].unionByName(
        new_customers.select("customer_id", F.col("phone").alias("phone_number"))
    )

    stored_phone = t["shopper"].select("customer_id", "phone_number")
    risen = (
        old_members.join(earned.where(F.col("_earned") > 0).select("customer_id"), "customer_id", "left_semi")
        .join(stored_phone, "customer_id")
        .select("phone_number", F.lit(False).alias("created"), F.lit(True).alias("is_member"), "point")
    )
    created = new_customers.join(created_members.select("customer_id", "point"), "customer_id", "left").select(
        F.col("phone").alias("phone_number"),
        F.lit(True).alias("created"),
        "is_member",
        F.when(F.col("is_member"), F.col("point")).alias("point"),
    )
    customer_changes = created.unionByName(risen)

    summary = (
        carts.select("cart_id")
        .join(totals, "cart_id", "left")
        .join(per_cart.select("cart_id", "points_earned"), "cart_id", "left")
        .select(
            "cart_id",
            F.coalesce("accepted_lines", F.lit(0)).cast("bigint").alias("accepted_lines"),
            F.coalesce("refused_lines", F.lit(0)).cast("bigint").alias("refused_lines"),
            F.coalesce("total_amount", F.lit(0)).cast("bigint").alias("total_amount"),
            F.coalesce("points_earned", F.lit(0)).cast("bigint").alias("points_earned"),
        )
    )
    return Checkout(
        lines=admitted,
        carts=summary,
        resolutions=resolutions.select(
            "cart_id", "phone", "resolution", F.when(F.col("resolution") == EXISTING, F.col("customer_id")).alias("customer_id")
        ),
        sale=sale.drop("cart_id"),
        sale_detail=sale_detail,
        store_inventory=deduct_stock(t["store_inventory"], admitted),
        shopper=shopper,
        loyalty_member=loyalty_member,
        new_customers=new_customers,
        customer_changes=customer_changes,
        refusals=admitted.where(F.col("status") != ACCEPTED),
        points_earned=earned.select("customer_id", F.col("_earned").cast("bigint").alias("earned")),
    )


# Reference query (DuckDB dialect) for crediting every stored sale.
ACCRUE_POINTS_SQL = """
WITH e AS (SELECT customer_id, SUM(floor(total_amount / 100)) AS p FROM sale
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT m.customer_id, CAST(m.point + COALESCE(e.p, 0) AS BIGINT) AS point
FROM loyalty_member m LEFT JOIN e ON e.customer_id = m.customer_id
"""
