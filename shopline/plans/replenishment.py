"""Purchasing jobs: reorder low stock, choose suppliers, receive goods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopline.operators import rebalance, replay
from shopline.operators import replenishment as P
from shopline.operators import stock_ledger as ledger
from shopline.plans.snapshots import read_output, write_outputs
from shopline.session import new_output_dir
from shopline.sources.tables import load_tables

THRESHOLD, TARGET = 10, 40


def reorder_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Stock of 10 or fewer with no pending order line for the store and product."""
    return P.reorder_candidates(load_tables(spark, folder), THRESHOLD).orderBy(
        "store_id", "stock_quantity", "barcode_number"
    )


def cheapest_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest supplier of every offered product."""
    return P.cheapest_supplier(load_tables(spark, folder)["wholesaler"])


def run_auto_reorder(spark: SparkSession, folder: str, out: str | None = None,
                     threshold: int = THRESHOLD, target: int = TARGET) -> dict[str, str]:
    """Order low stock up to `target`; writes new orders, their lines and the unsourced report."""
    t = load_tables(spark, folder)
    plan = P.auto_reorder(t, threshold, target)
    return write_outputs(
        out or new_output_dir(spark, "auto_reorder"),
        {"purchase_order": plan.orders, "order_lines": plan.order_lines, "unsourced": plan.unsourced},
    )


def auto_reorder(spark: SparkSession, folder: str) -> DataFrame:
    """One line per ordered product: store, cheapest supplier, barcode, quantity up to 40."""
    paths = run_auto_reorder(spark, folder)
    return read_output(spark, paths, "order_lines").select("store_id", "supplier_id", "barcode_number", "order_quantity")


def auto_reorder_unsourced(spark: SparkSession, folder: str) -> DataFrame:
    """Low stock that no supplier offers, so auto-reorder skips it."""
    return P.unsourced_candidates(load_tables(spark, folder), THRESHOLD)


def run_receive(spark: SparkSession, folder: str, out: str | None = None) -> dict[str, str]:
    """Check the stored goods receipts as delivery notes; write accepted receipts and stock."""
    t = load_tables(spark, folder)
    got = P.receive_orders(t, t["supply_record"])
    return write_outputs(
        out or new_output_dir(spark, "receive"),
        {
            "receipts": got.receipts,
            "supply_record_lines": got.receipt_lines,
            "store_inventory": got.store_inventory,
        },
    )


def receive_supply_records(spark: SparkSession, folder: str) -> DataFrame:
    """Status and received units of every delivery note."""
    paths = run_receive(spark, folder)
    return read_output(spark, paths, "receipts").select("receipt_id", "order_id", "status", "received_units")


def restock(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory after booking every stored receipt; writes the new snapshot."""
    t = load_tables(spark, folder)
    paths = write_outputs(new_output_dir(spark, "restock"), {"store_inventory": P.restock(t)})
    return read_output(spark, paths, "store_inventory").select("store_id", "barcode_number", "stock_quantity")


def supplier_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: orders placed, pending and received, and received versus ordered units."""
    return P.supplier_fill_rate(load_tables(spark, folder))


def unbooked_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of accepted goods receipts whose store has no stock row for the product."""
    return P.unbooked_receipt_lines(load_tables(spark, folder))


def replay_replenishment(spark: SparkSession, folder: str) -> DataFrame:
    """The checkout feed replayed with automatic reordering every night: what each store serves, loses and orders a day."""
    return replay.replay_replenishment(load_tables(spark, folder), THRESHOLD, TARGET)


def rebalance_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Low shelves filled from other stores' surplus, then from suppliers; writes the new stock, the orders and what is left."""
    done = rebalance.rebalance_stock(load_tables(spark, folder), THRESHOLD, TARGET)
    paths = write_outputs(new_output_dir(spark, "rebalance_stock"), {
        "moves": done.moves, "purchase_order": done.orders, "store_inventory": done.store_inventory, "unsourced": done.unsourced})
    return read_output(spark, paths, "moves")


def stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units sold, units received and closing stock of every shelf."""
    return ledger.stock_ledger(load_tables(spark, folder))
