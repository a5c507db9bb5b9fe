"""Customer jobs: search by partial phone numbers, merge customers recorded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopline.operators import customer_merge, text_search
from shopline.plans.snapshots import read_output, write_outputs
from shopline.session import new_output_dir
from shopline.sources.tables import load_tables


def match_partial_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose phone contains the last four characters of any phone in the till feed."""
    t = load_tables(spark, folder)
    return text_search.match_phones(t, text_search.last_digits(t["checkout_request"], "phone"))


def merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers merged by the digits of their phone; writes the new customer, member and receipt tables."""
    done = customer_merge.merge_customers(load_tables(spark, folder))
    paths = write_outputs(new_output_dir(spark, "merge_customers"), {
        "shopper": done.shopper, "loyalty_member": done.loyalty_member, "sale": done.sale, "report": done.report})
    return read_output(spark, paths, "report")
