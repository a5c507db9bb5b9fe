"""Distinct customers over any span of days and any group of stores, from small daily summaries.

A summary is a distinct-count sketch of the customers of one store and day.  It takes 16 KB at most, and merging
summaries counts a customer of several days or stores once.  Counts of up to a few hundred are all but exact; larger ones have a
standard error below 1 %.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SKETCH_BITS = 14


def daily_customers(sale: DataFrame) -> DataFrame:
    """One summary of distinct customers per store and day with sales: (store_id, day, customers)."""
    return sale.groupBy("store_id", F.col("sale_date").cast("date").alias("day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def _estimate(sketch: Column) -> Column:
    """The count of a sketch.  Merged with itself first, it counts the same however its customers came together."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def count_customers(summaries: DataFrame, *group: str) -> DataFrame:
    """Distinct customers over all given summaries, in total or per group."""
    return summaries.groupBy(*group).agg(F.hll_union_agg("customers").alias("_all")).select(
        *group, _estimate(F.col("_all")).alias("customers"))


def _merged(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b))


def active_customers(summaries: DataFrame, stores: DataFrame, group: str, spans: Sequence[int] = (7, 28, 365)) -> DataFrame:
    """Per group of stores and calendar day, the distinct customers of the last days, for each span: `customers_<span>`.

    `stores` names the group of each store_id; summaries of other stores are left out.  Days run up to the last one that any of
    these stores has, and those without a customer in the longest span are left out.

    Since merging twice changes nothing, a span is the union of two overlapping spans of a power of two days, and each of
    those doubles the one before.  So 365 days take nine merges instead of 364, all in one sort order.
    """
    days = summaries.join(stores.select("store_id", group), "store_id").groupBy(group, "day").agg(
        F.hll_union_agg("customers").alias("_1"))
    last = days.agg(F.max("day")).first()[0]
    calendar = days.groupBy(group).agg(F.min("day").alias("_start")).select(
        group, F.explode(F.sequence("_start", F.lit(last).cast("date"))).alias("day"))
    table = calendar.join(days, [group, "day"], "left")
    order = Window.partitionBy(group).orderBy("day")
    width, found = 1, []
    for span in sorted(spans):
        while width * 2 <= span:
            table = table.select(group, "day", *found, _merged(
                F.col(f"_{width}"), F.lag(f"_{width}", width).over(order)).alias(f"_{width * 2}"))
            width *= 2
        count = _estimate(_merged(F.col(f"_{width}"), F.lag(f"_{width}", span - width).over(order)))
        table = table.withColumn(f"customers_{span}", F.coalesce(count, F.lit(0)).cast("double"))
        found.append(f"customers_{span}")
    return table.select(group, "day", *[f"customers_{span}" for span in spans]).where(F.col(found[-1]) > 0)
