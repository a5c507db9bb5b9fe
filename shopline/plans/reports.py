"""Report jobs: load the tables of a folder and run one report with its standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopline.operators import active_customers as active
from shopline.operators import baskets, demand, reports
from shopline.operators import price_history as prices
from shopline.plans.snapshots import read_output, write_outputs
from shopline.session import new_output_dir
from shopline.sources import sales_archive
from shopline.sources.tables import load_tables


def top_products_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 product names per store by units sold, with revenue."""
    return reports.top_products_by_store(load_tables(spark, folder))


def top_products_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 product names per state by units sold, with revenue."""
    return reports.top_products_by_state(load_tables(spark, folder))


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    """The five stores with the highest receipt totals."""
    return reports.top_stores(load_tables(spark, folder))


def top_stores_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The five stores with the highest receipt totals, short form."""
    return reports.top_stores_by_revenue(load_tables(spark, folder))


def stores_preferring(spark: SparkSession, folder: str) -> DataFrame:
    """Stores where cider outsells cola in units."""
    return reports.stores_preferring(load_tables(spark, folder))


def stores_preferring_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Stores where cider outsells cola, in one pass over all lines."""
    return reports.stores_preferring_keyword(load_tables(spark, folder))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The three product names most often bought with milk."""
    return reports.bought_together(load_tables(spark, folder))


def co_purchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The three barcodes most often on a receipt with a milk line, counted by line pairs."""
    return reports.co_purchase_pairs(load_tables(spark, folder))


def inventory_value(spark: SparkSession, folder: str) -> DataFrame:
    """Stock value at shelf prices per store."""
    return reports.inventory_value(load_tables(spark, folder))


def top_skus_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 barcodes by units per store."""
    return reports.top_skus_by_store(load_tables(spark, folder))


def top_skus_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 barcodes by units per city name."""
    return reports.top_skus_by_city(load_tables(spark, folder))


def store_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts, revenue, stock value and range in stock per store."""
    return reports.store_scorecard(load_tables(spark, folder))


def store_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and day: receipts, receipt total, distinct customers, units and line revenue."""
    return reports.store_day_summary(load_tables(spark, folder))


def dormant_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members with no purchase in the last 90 days of the sales history, with their points."""
    return reports.dormant_members(load_tables(spark, folder))


def shelf_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt lines sold at a price other than the store's current shelf price, per store and barcode."""
    return reports.shelf_price_drift(load_tables(spark, folder))


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and product, days of stock left at the average daily units sold."""
    return reports.stock_cover_days(load_tables(spark, folder))


def monthly_gross_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost at supply prices and gross profit of every store and month."""
    return reports.monthly_gross_profit(load_tables(spark, folder))


def basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules between products that share at least a thousandth of all baskets."""
    return baskets.basket_rules(load_tables(spark, folder))


def forecast_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and actual units of the last four weeks per store and product; writes the error and the next forecast too."""
    tested, error, coming = demand.forecast_demand(load_tables(spark, folder))
    paths = write_outputs(new_output_dir(spark, "forecast_demand"), {"tested": tested, "error": error, "next": coming})
    return read_output(spark, paths, "tested")


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a store sold a product at one price, with the units sold."""
    return prices.price_history(load_tables(spark, folder))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each state in the last 7, 28 and 365 days, for every day; writes the daily summaries it counts from."""
    t = load_tables(spark, folder)
    paths = write_outputs(new_output_dir(spark, "active_customers"), {"summaries": active.daily_customers(t["sale"])})
    return active.active_customers(read_output(spark, paths, "summaries"), t["store"], "state")


def archive_monthly_sales(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Receipts, late receipts, total and lines per store and month, from an archive loaded in several batches."""
    t = load_tables(spark, folder)
    archive = new_output_dir(spark, "sales_archive")
    shares = [i / batches for i in range(1, batches)]
    ends = t["sale"].agg(F.percentile_approx("sale_id", shares)).first()[0] or []
    for batch, (low, high) in enumerate(zip([None, *ends], [*ends, None])):
        own = F.lit(True) if low is None else F.col("sale_id") > low
        own = own if high is None else own & (F.col("sale_id") <= high)
        sales_archive.load_batch(archive, batch, t["sale"].where(own), t["sale_detail"].where(own))
    return sales_archive.monthly_sales(*sales_archive.read_archive(spark, archive))
