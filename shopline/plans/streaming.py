"""Streaming jobs: the till applied continuously to the checkout feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopline.session import is_folder, new_output_dir, path_exists
from shopline.sources.tables import load_tables
from shopline.streaming.checkout_stream import CheckoutStream, read_feed
from shopline.streaming.till_traffic import TillTraffic

SUMMARY_COLUMNS = ["cart_id", "accepted_lines", "refused_lines", "total_amount", "points_earned"]


def open_feed(spark: SparkSession, folder: str, feed_path: str | None = None,
              files_per_batch: int | None = None) -> DataFrame | None:
    """The checkout feed as a stream: `feed_path` if given, else the folder's `checkout_request` table; None without either."""
    folder = folder.rstrip("/")
    stored = f"{folder}/checkout_request"
    path = feed_path or next((p for p in (f"{stored}.parquet", stored) if is_folder(spark, p)), None)
    if path is not None:
        return read_feed(spark, path, files_per_batch=files_per_batch)
    if path_exists(spark, f"{stored}.parquet"):
        return read_feed(spark, folder, file_name="checkout_request.parquet", files_per_batch=files_per_batch)
    return None


def run_checkout_stream(spark: SparkSession, folder: str, state_dir: str, feed_path: str | None = None,
                        files_per_batch: int | None = None, compact_every: int = 10) -> CheckoutStream:
    """Stream the checkout feed against the tables of `folder`, keeping state in `state_dir`.

    The feed is `feed_path` (a folder of Parquet files) when given, else the
    folder's own `checkout_request` table.  Running again with the same
    `state_dir` resumes where the last run stopped.  Without any feed nothing is applied.
    """
    stream = CheckoutStream(spark, load_tables(spark, folder), state_dir, compact_every=compact_every)
    feed = open_feed(spark, folder, feed_path, files_per_batch)
    if feed is not None:
        stream.run(feed)
    return stream


def checkout_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per cart, as applied by the streaming till: accepted and refused lines, total, points."""
    state_dir = new_output_dir(spark, "checkout_stream")
    stream = run_checkout_stream(spark, folder, state_dir)
    if not path_exists(spark, f"{state_dir}/cart_summary"):
        return spark.createDataFrame([], ", ".join(f"{c} long" for c in SUMMARY_COLUMNS))
    return stream.output("cart_summary").select(*SUMMARY_COLUMNS)


def live_till_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Carts, carts with a phone and requested units per store and hour, after the whole feed went through the stream."""
    traffic = TillTraffic(spark, new_output_dir(spark, "till_traffic"))
    feed = open_feed(spark, folder)
    if feed is not None:
        traffic.run(feed)
    return traffic.totals()
