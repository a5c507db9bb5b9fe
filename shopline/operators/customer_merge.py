"""Merging customers that were recorded under different spellings of one phone number."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Merge:
    report: DataFrame
    shopper: DataFrame
    loyalty_member: DataFrame
    sale: DataFrame


def merge_customers(t: dict[str, DataFrame]) -> Merge:
    """Keep the lowest customer_id of all customers whose phones have the same digits, with all their receipts and points.

    The merged member has the name of its lowest member id and the sum of all points.  Phones without digits match no other.
    The report has a row per merged customer: customer_id, merged_ids, member_name and point (null if no member), sale_count.
    """
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    phones = t["shopper"].select("customer_id", digits.alias("_digits")).where(F.col("_digits") != "")
    groups = phones.groupBy("_digits").agg(F.min("customer_id").alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    moved = phones.join(groups, "_digits").where(F.col("customer_id") != F.col("_kept")).select("customer_id", "_kept")

    gone = moved.select("customer_id")
    owner = F.coalesce("_kept", "customer_id")
    renamed = lambda rows: rows.join(moved, "customer_id", "left").withColumn("customer_id", owner).select(*rows.columns)
    sale = renamed(t["sale"])

    # Only members of merged groups change; all others keep their row as it is.
    ids = moved.unionByName(groups.select(F.col("_kept").alias("customer_id"), "_kept"))
    joined = t["loyalty_member"].join(ids, "customer_id").groupBy("_kept").agg(
        F.min(F.struct("customer_id", "member_name"))["member_name"].alias("member_name"), F.sum("point").alias("point"))
    joined = joined.withColumnRenamed("_kept", "customer_id")
    members = t["loyalty_member"].join(ids, "customer_id", "left_anti").unionByName(joined)

    merged = moved.groupBy(F.col("_kept").alias("customer_id")).agg(F.array_sort(F.collect_list("customer_id")).alias("merged_ids"))
    sales = sale.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sale_count"))
    report = merged.join(joined, "customer_id", "left").join(sales, "customer_id", "left").fillna(0, ["sale_count"])
    return Merge(report=report.select("customer_id", "merged_ids", "member_name", "point", "sale_count"),
                 shopper=t["shopper"].join(gone, "customer_id", "left_anti").select(*t["shopper"].columns),
                 loyalty_member=members.select(*t["loyalty_member"].columns), sale=sale)


MERGE_CUSTOMERS_SQL = """
WITH phones AS (SELECT customer_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM shopper),
groups AS (
  SELECT min(customer_id) AS kept, list(customer_id ORDER BY customer_id) AS ids FROM phones
  WHERE digits <> '' GROUP BY digits HAVING count(*) > 1)
SELECT kept AS customer_id, ids[2:] AS merged_ids,
       (SELECT arg_min(member_name, customer_id) FROM loyalty_member WHERE list_contains(ids, customer_id)) AS member_name,
       (SELECT CAST(sum(point) AS BIGINT) FROM loyalty_member WHERE list_contains(ids, customer_id)) AS point,
       (SELECT count(*) FROM sale WHERE list_contains(ids, customer_id)) AS sale_count
FROM groups
"""
