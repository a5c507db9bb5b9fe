"""Carts and requested units per store and hour, kept up to date while the till feed runs.

The stream keeps the ids of all carts in Spark's state store, so a redelivered cart counts once however late its copy
comes, and also after a restart.  What the new carts of a micro-batch add to each hour is written as one small table; totals are
the sums over these.  So a late cart reaches the hour of its own time, the order of arrival does not matter,
and a batch costs what it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopline.functions.text import strip_blank
from shopline.session import path_exists

HOUR = ["store_id", "hour"]
COUNTS = ["carts", "carts_with_phone", "units"]
SCHEMA = "store_id long, hour timestamp_ntz, carts long, carts_with_phone long, units long"


def hourly_counts(carts: DataFrame) -> DataFrame:
    """Counts per store and clock hour of distinct carts."""
    # Truncating a time without zone would take it for one in the session's zone.
    hour = F.expr("ts - make_dt_interval(0, 0, minute(ts), extract(second from ts))")
    units = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + F.greatest(
        F.lit(0), F.coalesce(line["quantity"], F.lit(0))))
    return carts.groupBy("store_id", hour.alias("hour")).agg(
        F.count("*").alias("carts"), F.count(strip_blank("phone")).alias("carts_with_phone"),
        F.coalesce(F.sum(units), F.lit(0)).alias("units"))


class TillTraffic:
    """A restartable stream over the checkout feed, with everything it keeps in `state_dir`."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir.rstrip("/")

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        """Write what the new carts of a batch add; a repeated batch replaces its own table."""
        hourly_counts(batch).write.mode("overwrite").parquet(f"{self.state_dir}/added/batch={batch_id}")

    def run(self, feed: DataFrame) -> None:
        """Take in everything that the feed holds now and was not seen before, then stop."""
        query = (feed.dropDuplicates(["cart_id"]).writeStream.foreachBatch(self._write)
                 .option("checkpointLocation", f"{self.state_dir}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def totals(self) -> DataFrame:
        """Counts per store and hour over all carts so far."""
        if not path_exists(self.spark, f"{self.state_dir}/added"):
            return self.spark.createDataFrame([], SCHEMA)
        added = self.spark.read.schema(SCHEMA).parquet(f"{self.state_dir}/added")
        return added.groupBy(*HOUR).agg(*[F.sum(c).alias(c) for c in COUNTS])
