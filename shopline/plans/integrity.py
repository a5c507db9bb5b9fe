"""Integrity jobs: audits, id assignment, cascades and receipt-line repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopline.functions.ids import assign_ids as number_rows
from shopline.functions.ids import next_id
from shopline.operators import barcodes
from shopline.operators import integrity as I
from shopline.operators.admission import distinct_carts
from shopline.plans.snapshots import read_output, write_outputs
from shopline.session import new_output_dir
from shopline.sources.tables import load_tables

STORE_ID_OFFSET = 1_000_000_000


def audit_values(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null and value-check violations per table and column."""
    return I.audit_values(load_tables(spark, folder))


def audit_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicated primary and unique key values."""
    return I.audit_keys(load_tables(spark, folder))


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan references per foreign key."""
    return I.audit_foreign_keys(load_tables(spark, folder))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids for the feed's carts: consecutive, in cart_id order, above every stored sale id."""
    t = load_tables(spark, folder)
    carts = distinct_carts(t["checkout_request"]).select("cart_id")
    return number_rows(carts, ["cart_id"], "new_id", next_id(t["sale"], "sale_id")).select("cart_id", "new_id")


def shared_phone_customers(shopper: DataFrame) -> DataFrame:
    """customer_id of every customer whose stored phone another customer row also holds."""
    shared = shopper.groupBy("phone_number").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return shopper.join(shared.select("phone_number"), "phone_number", "left_semi").select("customer_id")


def delete_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Erase customers whose phone is ambiguous; memberships go, their sales become anonymous."""
    t = load_tables(spark, folder)
    done = I.delete_cascade(t, "shopper", shared_phone_customers(t["shopper"]))
    paths = write_outputs(
        new_output_dir(spark, "delete_cascade"),
        {name: done.tables[name] for name in ("shopper", "loyalty_member", "sale")} | {"report": done.report},
    )
    return read_output(spark, paths, "report")


def rekey_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Move every store id up by a fixed offset, in the store table and all tables naming stores."""
    t = load_tables(spark, folder)
    mapping = t["store"].select("store_id", (F.col("store_id") + STORE_ID_OFFSET).alias("new_store_id"))
    done = I.rekey_cascade(t, "store", mapping)
    outputs = {name: df for name, df in done.tables.items() if name in
               ("store", "store_inventory", "sale", "purchase_order", "checkout_request")}
    paths = write_outputs(new_output_dir(spark, "rekey_cascade"), outputs | {"report": done.report})
    return read_output(spark, paths, "report")


def quarantine_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Broken receipt lines with their reason; writes the clean table and the quarantine."""
    t = load_tables(spark, folder)
    q = I.quarantine_sale_lines(t)
    paths = write_outputs(
        new_output_dir(spark, "quarantine_sale_lines"), {"sale_detail": q.clean, "quarantine": q.quarantined}
    )
    return read_output(spark, paths, "quarantine")


def sale_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts whose total differs from their lines."""
    return I.sale_total_mismatches(load_tables(spark, folder))


def recompute_sale_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every receipt's total set to the sum of its lines; writes the corrected sale table."""
    t = load_tables(spark, folder)
    paths = write_outputs(new_output_dir(spark, "recompute_sale_totals"), {"sale": I.recompute_sale_totals(t)})
    return read_output(spark, paths, "sale").select("sale_id", "total_amount")


def renumber_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Barcodes with a leading 0 in all tables that name products; writes the tables and counts the values changed."""
    done = barcodes.renumber_barcodes(load_tables(spark, folder))
    paths = write_outputs(new_output_dir(spark, "renumber_barcodes"), done.tables | {"report": done.report})
    return read_output(spark, paths, "report")
