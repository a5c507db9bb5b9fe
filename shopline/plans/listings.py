"""Listing jobs: load the tables of a folder and run one listing or lookup.

Lookups of one key pick it from the data (the smallest id, say).  That one value is
read first, so that the lookup itself filters the Parquet scan by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopline.operators import listings as L
from shopline.sources.tables import load_tables


def list_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every receipt as stored."""
    return L.list_sales(load_tables(spark, folder))


def sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the first receipt that has lines."""
    t = load_tables(spark, folder)
    return L.sale_lines(t, L.smallest(t["sale_detail"], "sale_id").first()[0])


def list_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """All stock with store location and product name."""
    return L.list_inventory(load_tables(spark, folder))


def inventory_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stock of the store with the smallest id."""
    t = load_tables(spark, folder)
    return L.inventory_by_store(t, L.smallest(t["store"], "store_id").first()[0])


def low_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock of 10 units or fewer."""
    return L.low_stock(load_tables(spark, folder), 10)


def purchase_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with store, supplier and receipt status."""
    return L.purchase_order_status(load_tables(spark, folder))


def purchase_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the order with the smallest id."""
    t = load_tables(spark, folder)
    return L.purchase_order_lines(t, L.smallest(t["purchase_order"], "order_id").first()[0])


def pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders still awaiting delivery, for every supplier."""
    return L.pending_orders(load_tables(spark, folder))


def list_supply_records(spark: SparkSession, folder: str) -> DataFrame:
    """Goods receipts with supplier names."""
    return L.list_supply_records(load_tables(spark, folder))


def list_products(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue with brand names."""
    return L.list_products(load_tables(spark, folder))


def product_by_barcode(spark: SparkSession, folder: str) -> DataFrame:
    """The product with the smallest barcode."""
    t = load_tables(spark, folder)
    return L.product_by_barcode(t, L.smallest(t["product"], "barcode_number").first()[0])


def products_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Products of brands whose name contains 'ra'."""
    return L.products_by_brand(load_tables(spark, folder), "ra")


def list_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """All suppliers."""
    return L.list_suppliers(load_tables(spark, folder))


def supplier_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every supplier's offers with product names and prices."""
    return L.supplier_catalog(load_tables(spark, folder))


def list_members(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty members with phone and points."""
    return L.list_members(load_tables(spark, folder))


def list_non_members(spark: SparkSession, folder: str) -> DataFrame:
    """Customers without membership."""
    return L.list_non_members(load_tables(spark, folder))


def customers_by_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose phone contains '77', with their type."""
    return L.customers_by_phone(load_tables(spark, folder), "77")


def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts of the customer with the smallest id that has sales, newest first."""
    t = load_tables(spark, folder)
    return L.purchase_history(t, L.smallest(t["sale"], "customer_id").first()[0])
