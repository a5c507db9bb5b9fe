"""Customer registration by phone, in bulk.

Requests apply in request_id order and later requests see earlier outcomes.
Only the first request of a phone can change anything, so the outcome of
every request follows from the phone's first request and the stored state:
a per-phone minimum (an aggregate, combined map-side) joined back, with no
window over the phone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopline.functions.ids import assign_ids, next_id
from shopline.functions.text import trimmed
from shopline.operators.checkout import lowest_id_per_phone

CREATED, PROMOTED, ALREADY_MEMBER, ALREADY_NON_MEMBER = "created", "promoted", "already_member", "already_non_member"


@dataclass
class Registration:
    outcomes: DataFrame
    shopper: DataFrame
    loyalty_member: DataFrame
    new_customers: DataFrame


def _first_requests(requests: DataFrame, shopper: DataFrame, loyalty_member: DataFrame) -> DataFrame:
    reqs = requests.withColumn("phone", trimmed("phone"))
    first = reqs.groupBy("phone").agg(F.min("request_id").alias("_first"))
    known = lowest_id_per_phone(shopper).select(F.col("phone_number").alias("phone"), "customer_id")
    members = loyalty_member.select("customer_id", F.lit(True).alias("_member")).distinct()
    return (
        reqs.join(first, "phone")
        .join(known, "phone", "left")
        .join(members, "customer_id", "left")
        .withColumn("_is_first", F.col("request_id") == F.col("_first"))
    )


def register_members(shopper: DataFrame, loyalty_member: DataFrame, requests: DataFrame,
                     customer_start: int | None = None) -> Registration:
    """Register (request_id, phone, member_name) requests as loyalty members.

    New phone: `created`, a new customer and member with 0 points.  Known phone
    without membership: `promoted` (the lowest customer id of the phone),
    starting at 0 points.  Otherwise `already_member`.
    """
    judged = _first_requests(requests, shopper, loyalty_member)
    outcome = (
        F.when(~F.col("_is_first"), F.lit(ALREADY_MEMBER))
        .when(F.col("customer_id").isNull(), F.lit(CREATED))
        .when(F.col("_member").isNull(), F.lit(PROMOTED))
        .otherwise(F.lit(ALREADY_MEMBER))
    )
    judged = judged.withColumn("outcome", outcome)
    name = F.coalesce(F.col("member_name"), F.lit(""))
    created = judged.where(F.col("outcome") == CREATED).select("phone", "request_id", name.alias("member_name"))
    start = customer_start if customer_start is not None else next_id(shopper, "customer_id")
    new_customers = assign_ids(created, ["request_id"], "customer_id", start)
    promoted = judged.where(F.col("outcome") == PROMOTED).select("customer_id", name.alias("member_name"))
    zero = F.lit(0).cast("bigint").alias("point")
    loyalty = loyalty_member.unionByName(
        new_customers.select("customer_id", "member_name", zero)
    ).unionByName(promoted.select("customer_id", "member_name", zero))
    return Registration(
        outcomes=judged.select("request_id", "phone", "outcome", "customer_id"),
        shopper=shopper.unionByName(new_customers.select("customer_id", F.col("phone").alias("phone_number"))),
        loyalty_member=loyalty,
        new_customers=new_customers,
    )


def register_non_members(shopper: DataFrame, loyalty_member: DataFrame, requests: DataFrame,
                         customer_start: int | None = None) -> Registration:
    """Register (request_id, phone) requests as customers without membership; never demote.

    New phone: `created` (later requests of it: `already_non_member`).  Known
    phone: `already_member` when its lowest customer id is a member, else
    `already_non_member`.
    """
    judged = _first_requests(requests, shopper, loyalty_member)
    outcome = (
        F.when(F.col("customer_id").isNull() & F.col("_is_first"), F.lit(CREATED))
        .when(F.col("customer_id").isNull(), F.lit(ALREADY_NON_MEMBER))
        .when(F.col("_member").isNotNull(), F.lit(ALREADY_MEMBER))
        .otherwise(F.lit(ALREADY_NON_MEMBER))
    )
    judged = judged.withColumn("outcome", outcome)
    created = judged.where(F.col("outcome") == CREATED).select("phone", "request_id")
    start = customer_start if customer_start is not None else next_id(shopper, "customer_id")
    new_customers = assign_ids(created, ["request_id"], "customer_id", start)
    return Registration(
        outcomes=judged.select("request_id", "phone", "outcome", "customer_id"),
        shopper=shopper.unionByName(new_customers.select("customer_id", F.col("phone").alias("phone_number"))),
        loyalty_member=loyalty_member,
        new_customers=new_customers,
    )
