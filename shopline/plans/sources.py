"""Start-up and storage jobs: load report, row counts, round-trip write, ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopline.operators import database_import
from shopline.session import new_output_dir
from shopline.sources import tables as T
from shopline.sources.adhoc import adhoc_sql as run_sql

# A read-only question a user might ask at the SQL prompt: sales per state.
SALES_BY_STATE = """
SELECT st.state, COUNT(*) AS sale_count, SUM(s.total_amount) AS receipt_total
FROM sale s JOIN store st ON st.store_id = s.store_id
GROUP BY st.state
ORDER BY st.state
"""


def load_retail_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Which tables were found and how many rows each holds."""
    return T.load_report(T.load_tables(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per table."""
    return T.table_row_counts(T.load_tables(spark, folder))


def write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every table to a new folder and prove the round trip."""
    return T.write_tables(T.load_tables(spark, folder), new_output_dir(spark, "write_tables"))


def adhoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Run a read-only statement (sales per state) over the tables."""
    return run_sql(spark, T.load_tables(spark, folder), SALES_BY_STATE)


def import_database(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw exports into a new database that keeps every rule of the schema; returns what became of their rows."""
    return database_import.import_database(T.load_tables(spark, folder), new_output_dir(spark, "database"))
