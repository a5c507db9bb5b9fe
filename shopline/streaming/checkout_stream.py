"""The till as a stream: checkout requests applied micro-batch by micro-batch.

Checkout touches state under three keys at once (store and barcode for stock,
phone for customers, customer for points), so it runs in `foreachBatch` with
the batch checkout rather than in one keyed stateful operator.

Every change the till makes to its state is additive: stock falls by the units
sold, points rise by the points earned, new customers and members are
appended.  So a batch writes only its deltas (units sold per store and
barcode, new customer and member rows, points per customer), never the whole
stock or customer tables, and its cost follows the batch, not the state.  The
state before batch n is the last full snapshot plus the deltas written since;
every `compact_every` batches the state is written out in full, which bounds
the deltas a batch has to read.  Everything is Parquet under `state_dir`, so
a batch starts without lineage and survives the loss of executors.

Each batch's sales, lines, refusals, cart summary and deltas are written under
`batch=n` with overwrite: a batch replayed after a restart rewrites the same
files, so no cart is lost or counted twice.  The ids of all carts applied are
kept per batch, so a redelivered copy in a later batch is ignored and a new
cart counts whatever its id and the order of the files.  The marks of a batch
name the lowest and highest id of every batch so far; only ids of batches that
can share a cart with the new one are read.  With ids that rise over time, as
a till gives them, a batch reads few or none, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopline.operators.admission import ACCEPTED, KEY, distinct_carts
from shopline.operators.checkout import checkout
from shopline.schema import SCHEMAS
from shopline.session import cut_lineage, path_exists

STATE_TABLES = ("store_inventory", "shopper", "loyalty_member")
OUTPUTS = ("sale", "sale_detail", "cart_summary", "refused_lines")
DELTAS = {
    "sold": "store_id long, barcode_number string, sold long",
    "new_customers": SCHEMAS["shopper"],
    "new_members": SCHEMAS["loyalty_member"],
    "earned": "customer_id long, earned long",
}
MARKS = "sale_id long, customer_id long, applied array<struct<batch: long, low: long, high: long>>"


def _base_marks(t: dict[str, DataFrame]) -> dict:
    """Marks before the first batch: last sale id and last customer id of the base tables, and no applied carts."""
    sale = t["sale"].agg(F.coalesce(F.max("sale_id"), F.lit(0)).alias("m")).first()["m"]
    customer = t["shopper"].agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("m")).first()["m"]
    return {"sale_id": sale, "customer_id": customer, "applied": []}


def batches_between(applied: list, low: int | None, high: int | None) -> list[int]:
    """The batches whose cart ids overlap low..high; `applied` has (batch, low, high) of each batch with carts."""
    return [] if low is None else [batch for batch, first, last in applied if first <= high and last >= low]


def apply_deltas(state: dict[str, DataFrame], deltas: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The state tables after the given deltas (each delta may span several batches)."""
    sold = deltas["sold"].groupBy(*KEY).agg(F.sum("sold").alias("_sold"))
    inventory = state["store_inventory"]
    earned = deltas["earned"].groupBy("customer_id").agg(F.sum("earned").alias("_earned"))
    members = state["loyalty_member"].unionByName(deltas["new_members"])
    return {
        "store_inventory": inventory.join(sold, KEY, "left").select(
            *[
                (F.col(c) - F.coalesce(F.col("_sold"), F.lit(0))).alias(c) if c == "stock_quantity" else F.col(c)
                for c in inventory.columns
            ]
        ),
        "shopper": state["shopper"].unionByName(deltas["new_customers"]),
        "loyalty_member": members.join(earned, "customer_id", "left").select(
            *[
                (F.col(c) + F.coalesce(F.col("_earned"), F.lit(0))).alias(c) if c == "point" else F.col(c)
                for c in members.columns
            ]
        ),
    }


class CheckoutStream:
    """Applies a stream of checkout requests to the tables `base`, keeping state in `state_dir`."""

    def __init__(self, spark: SparkSession, base: dict[str, DataFrame], state_dir: str, compact_every: int = 10):
        if compact_every < 1:
            raise ValueError(f"compact_every must be at least 1 (got {compact_every})")
        self.spark = spark
        self.base = base
        self.state_dir = state_dir.rstrip("/")
        self.compact_every = compact_every

    def _snapshot(self, batch_id: int) -> str:
        return f"{self.state_dir}/state/{batch_id}"

    def _batch_path(self, name: str, batch_id: int) -> str:
        return f"{self.state_dir}/{name}/batch={batch_id}"

    def _read_deltas(self, first: int, last: int) -> dict[str, DataFrame]:
        """Deltas of batches first..last-1, read from Parquet (empty when the range is)."""
        out = {}
        for name, schema in DELTAS.items():
            paths = [
                self._batch_path(f"delta/{name}", b)
                for b in range(first, last)
                if path_exists(self.spark, self._batch_path(f"delta/{name}", b))
            ]
            reader = self.spark.read.schema(schema)
            out[name] = reader.parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return out

    def state_before(self, batch_id: int) -> dict[str, DataFrame]:
        """The stock, customer and member tables as they stand before `batch_id` is applied."""
        t = dict(self.base)
        compacted = (batch_id // self.compact_every) * self.compact_every - 1
        first = 0
        if compacted >= 0 and path_exists(self.spark, f"{self._snapshot(compacted)}/_COMPLETE"):
            for name in STATE_TABLES:
                t[name] = self.spark.read.schema(SCHEMAS[name]).parquet(f"{self._snapshot(compacted)}/{name}")
            first = compacted + 1
        t.update(apply_deltas(t, self._read_deltas(first, batch_id)))
        return t

    def _marks_before(self, batch_id: int) -> dict:
        prev = self._batch_path("marks", batch_id - 1)
        if batch_id > 0 and path_exists(self.spark, prev):
            return self.spark.read.schema(MARKS).parquet(prev).first().asDict()
        return _base_marks(self.base)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch: new carts only, then write its outputs, its deltas and its marks."""
        t = self.state_before(batch_id)
        marks = self._marks_before(batch_id)
        carts = distinct_carts(batch)
        ids = batch.agg(F.min("cart_id"), F.max("cart_id")).first()
        applied = [self._batch_path("applied", b) for b in batches_between(marks["applied"], *ids)]
        if applied:
            carts = cut_lineage(carts.join(self.spark.read.schema("cart_id long").parquet(*applied), "cart_id", "left_anti"))
        result = checkout(t, carts, sale_start=marks["sale_id"] + 1, customer_start=marks["customer_id"] + 1)
        outputs = {
            "applied": carts.select("cart_id"),
            "sale": result.sale,
            "sale_detail": result.sale_detail,
            "cart_summary": result.carts,
            "refused_lines": result.refusals,
            "delta/sold": result.lines.where(F.col("status") == ACCEPTED)
            .groupBy(*KEY)
            .agg(F.sum("quantity").alias("sold")),
            "delta/new_customers": result.new_customers.select("customer_id", F.col("phone").alias("phone_number")),
            "delta/new_members": result.new_customers.where("is_member").select(
                "customer_id", "member_name", F.lit(0).cast("bigint").alias("point")
            ),
            "delta/earned": result.points_earned,
        }
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(self._batch_path(name, batch_id))
        if (batch_id + 1) % self.compact_every == 0:
            self._compact(batch_id)
        last_sale = self.spark.read.parquet(self._batch_path("sale", batch_id)).agg(F.max("sale_id")).first()[0]
        last_customer = result.new_customers.agg(F.max("customer_id")).first()[0]
        marks = {
            "sale_id": last_sale if last_sale is not None else marks["sale_id"],
            "customer_id": last_customer if last_customer is not None else marks["customer_id"],
            "applied": marks["applied"] + ([(batch_id, *ids)] if ids[0] is not None else []),
        }
        self.spark.createDataFrame([marks], MARKS).write.mode("overwrite").parquet(self._batch_path("marks", batch_id))

    def _compact(self, batch_id: int) -> None:
        """Write the full state after `batch_id`; later batches start from it."""
        state = self.state_before(batch_id + 1 - self.compact_every)
        first = batch_id + 1 - self.compact_every
        after = apply_deltas(state, self._read_deltas(first, batch_id + 1))
        snapshot = self._snapshot(batch_id)
        for name in STATE_TABLES:
            after[name].write.mode("overwrite").parquet(f"{snapshot}/{name}")
        self.spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").parquet(
            f"{snapshot}/_COMPLETE"
        )

    def state(self) -> dict[str, DataFrame]:
        """The stock, customer and member tables after every batch applied so far."""
        done = 0
        while path_exists(self.spark, self._batch_path("marks", done)):
            done += 1
        return self.state_before(done)

    def run(self, feed: DataFrame) -> None:
        """Process everything the feed holds now (availableNow) and stop."""
        query = (
            feed.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.state_dir}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def output(self, name: str) -> DataFrame:
        """Everything the stream has written for one output, over all batches."""
        return self.spark.read.parquet(f"{self.state_dir}/{name}")


def read_feed(spark: SparkSession, path: str, file_name: str | None = None,
              files_per_batch: int | None = None) -> DataFrame:
    """The checkout feed as a stream of Parquet files under `path`.

    `file_name` limits the stream to files of that name, for a feed stored as
    one file among other tables.  Without `files_per_batch` all files present
    are one micro-batch, so their carts apply in cart order.
    """
    reader = spark.readStream.schema(SCHEMAS["checkout_request"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_name is not None:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(path)
