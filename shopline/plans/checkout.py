"""Checkout jobs over the till's request feed.

Each job loads the tables of a folder, applies the whole feed
(`checkout_request`) and writes the snapshots its step produces into a new
folder under the shared folder; the returned DataFrame is read back from what
was written, so callers never recompute the admission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopline.operators import checkout as C
from shopline.operators.admission import admit_lines, distinct_carts
from shopline.plans.snapshots import read_output, write_outputs
from shopline.session import cut_lineage, new_output_dir
from shopline.sources.tables import load_tables


def admit_cart_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Status and price of every line of the feed, admitted greedily per store and barcode."""
    t = load_tables(spark, folder)
    admitted = admit_lines(distinct_carts(t["checkout_request"]), t["store"], t["store_inventory"])
    return admitted.select("cart_id", "line_no", "barcode_number", "quantity", "status", "unit_price")


def run_checkout(spark: SparkSession, folder: str, out: str | None = None) -> tuple[C.Checkout, dict[str, str]]:
    """Apply the feed and write every resulting table into `out` (a new folder)."""
    t = load_tables(spark, folder)
    result = C.checkout(t, t["checkout_request"])
    paths = write_outputs(
        out or new_output_dir(spark, "checkout"),
        {
            "sale": result.sale,
            "sale_detail": result.sale_detail,
            "store_inventory": result.store_inventory,
            "shopper": result.shopper,
            "loyalty_member": result.loyalty_member,
            "refused_lines": result.refusals,
            "cart_summary": result.carts,
            "customer_changes": result.customer_changes,
        },
    )
    return result, paths


def checkout_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per cart: accepted and refused lines, sale total and points earned."""
    _, paths = run_checkout(spark, folder)
    return read_output(spark, paths, "cart_summary")


def checkout_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers the checkout created or whose points rose, with their state afterwards."""
    _, paths = run_checkout(spark, folder)
    return read_output(spark, paths, "customer_changes")


def post_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines merged per cart and barcode, with the cart's sale total; appends the sales."""
    t = load_tables(spark, folder)
    result = C.checkout(t, t["checkout_request"])
    paths = write_outputs(
        new_output_dir(spark, "post_sales"),
        {"sale": result.sale, "sale_detail": result.sale_detail, "posted_lines": C.post_sales(result.lines)},
    )
    return read_output(spark, paths, "posted_lines")


def deduct_stock(spark: SparkSession, folder: str) -> DataFrame:
    """The inventory after the feed's accepted units; writes the new snapshot."""
    t = load_tables(spark, folder)
    admitted = cut_lineage(admit_lines(distinct_carts(t["checkout_request"]), t["store"], t["store_inventory"]))
    paths = write_outputs(
        new_output_dir(spark, "deduct_stock"), {"store_inventory": C.deduct_stock(t["store_inventory"], admitted)}
    )
    return read_output(spark, paths, "store_inventory").select("store_id", "barcode_number", "stock_quantity")


def resolve_customers(spark: SparkSession, folder: str) -> DataFrame:
    """How each posted cart's phone resolves: anonymous, existing, or a new customer."""
    t = load_tables(spark, folder)
    carts = distinct_carts(t["checkout_request"])
    admitted = cut_lineage(admit_lines(carts, t["store"], t["store_inventory"]))
    posted = C.cart_totals(admitted).where(F.col("accepted_lines") > 0).select("cart_id")
    resolved = C.resolve_customers(carts.join(posted, "cart_id", "left_semi"), t["shopper"])
    return resolved.select(
        "cart_id",
        "phone",
        "resolution",
        F.when(F.col("resolution") == C.EXISTING, F.col("customer_id")).alias("customer_id"),
    )


def accrue_points(spark: SparkSession, folder: str) -> DataFrame:
    """Member balances after crediting every stored sale; writes the new loyalty snapshot."""
    t = load_tables(spark, folder)
    paths = write_outputs(
        new_output_dir(spark, "accrue_points"),
        {"loyalty_member": C.accrue_points(t["loyalty_member"], t["sale"])},
    )
    return read_output(spark, paths, "loyalty_member").select("customer_id", "point")
