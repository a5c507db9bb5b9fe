"""Turning raw exports into a database that keeps every rule of the retail schema.

Tables are loaded parents first, by the keys, value checks and references that `shopline.schema` declares.  A row (or
list element) is set aside for the first reason that applies:

* `broken`: a required value is null, or a value check fails;
* `orphan`: a row that it refers to was not accepted.  Where the schema says so, the reference becomes null instead;
* `duplicate`: an accepted row has the same key.

Brand names and customer phones are unique as well.  Of several ids with the same one the lowest stays, and
rows that refer to the others are moved to it, which can make them duplicates in turn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopline.schema import CHECKS, KEYS, NESTED, NULLABLE, REFERENCES, SCHEMAS, SET_NULL, Reference
from shopline.session import discard, path_exists, stored

# Tables of the database in the order of loading: the export they come from, and the list column that holds their rows.
TARGETS: dict[str, tuple[str, str | None]] = {
    "brand": ("brand", None),
    "product": ("product", None),
    "store": ("store", None),
    "store_inventory": ("store_inventory", None),
    "customer": ("shopper", None),
    "member": ("loyalty_member", None),
    "supplier": ("wholesaler", None),
    "product_supplier": ("wholesaler", "offers"),
    "sale": ("sale", None),
    "sale_detail": ("sale_detail", None),
    "purchase_order": ("purchase_order", None),
    "purchase_order_detail": ("purchase_order", "lines"),
    "supply_record": ("supply_record", None),
    "supply_record_detail": ("supply_record", "lines"),
}
REASONS = ("broken", "orphan", "duplicate")


def _rows(source: DataFrame, table: str, nested: str | None) -> DataFrame:
    """The rows of a target: those of its export, or the elements of a list with the id of their owner."""
    if nested is None:
        return source.drop(NESTED.get(table, ""))
    return source.select(SCHEMAS[table].names[0], F.explode(nested).alias("line")).select(SCHEMAS[table].names[0], "line.*")


def _broken(columns: list[str], table: str, nested: str | None) -> Column:
    """Whether a required value is missing or a value check fails."""
    own = lambda column: column.removeprefix(f"{nested}.") if nested else column
    checks = [c for c in CHECKS if c.table == table and ("." in c.column) == (nested is not None)]
    missing = [F.col(c).isNull() for c in columns if nested or c not in NULLABLE.get(table, ())]
    return reduce(Column.__or__, missing + [~F.expr(c.sql(own(c.column))) for c in checks])


def _references(table: str, nested: str | None) -> list[Reference]:
    """Declared references of a target; a list element also refers to its owner."""
    declared = [r for r in REFERENCES if r.child == table and r.nested == nested and r.declared]
    owner = SCHEMAS[table].names[0]
    return declared + ([Reference(table, owner, table, owner, "cascade")] if nested else [])


def _checked(rows: DataFrame, table: str, nested: str | None, ids: dict[str, DataFrame]) -> DataFrame:
    """The rows with `reason_` (broken, orphan or null) and, for each reference that may move, the accepted id in `to_<column>`."""
    columns, lost, unmoved = rows.columns, F.lit(False), []
    for ref in _references(table, nested):
        accepted = ids[ref.parent].select(F.col("id").alias("id_"), F.col("kept").alias(f"to_{ref.column}"), F.lit(0).alias("zero_"))
        # Rows without a reference match nothing; the second key spreads them over all tasks.
        spread = F.when(F.col(ref.column).isNull(), 1 + F.pmod(F.xxhash64(columns[0]), F.lit(1 << 20))).otherwise(0)
        rows = rows.join(accepted, (F.col(ref.column) == F.col("id_")) & (spread == F.col("zero_")), "left").drop("id_", "zero_")
        if ref.on_delete != SET_NULL:
            lost = lost | F.col(f"to_{ref.column}").isNull()
            if [k.table for k in KEYS if k.nested is None].count(ref.parent) == 1:  # accepted ids stay as they are
                unmoved.append(f"to_{ref.column}")
    return rows.withColumn("reason_", F.when(_broken(columns, table, nested), "broken").when(lost, "orphan")).drop(*unmoved)


def _one_per_key(rows: DataFrame, columns: list[str], key: tuple[str, ...], job: str) -> tuple[DataFrame, DataFrame]:
    """One row of each key, in the terms of the accepted ids, and all the others.

    The first row in the order of its values stays.  Only hashes of the keys are shuffled to find those that may repeat, and
    whole rows only where they do.  Copies are combined before the shuffle, however many there are.
    """
    moved = {c.removeprefix("to_"): c for c in rows.columns if c.startswith("to_")}
    key = [moved.get(c, c) for c in key]
    hashed = rows.withColumn("hash_", F.xxhash64(*key))
    repeated = stored(hashed.groupBy("hash_").count().where("count > 1").select("hash_"), f"repeated-{job}")
    several = hashed.join(repeated, "hash_", "left_semi").select(*rows.columns)
    first = several.groupBy(*[F.col(c).alias(f"key_{c}") for c in key]).agg(F.min(F.struct(*rows.columns)).alias("row")).select("row.*")
    kept = hashed.join(repeated, "hash_", "left_anti").select(*rows.columns).union(first)
    return kept.select(*[F.col(moved.get(c, c)).alias(c) for c in columns]), several.exceptAll(first).select(*columns)


def import_database(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Load all exports into the folder `out`, which must not exist yet.

    Writes `out/<table>` for every table of TARGETS, `out/non_member` (accepted customers without an accepted
    membership) and `out/rejected/<table>` with all other rows as exported and their `reason`.  Returns per table:
    table_name, source_rows, accepted, broken, orphan and duplicate.
    """
    spark = tables["brand"].sparkSession
    if path_exists(spark, out):
        raise FileExistsError(f"output folder already exists: {out}")
    ids: dict[str, DataFrame] = {}
    outcomes = []

    def write(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}")

    for name, (table, nested) in TARGETS.items():
        rows = _rows(tables[table], table, nested)
        primary, *unique = [k.columns for k in KEYS if k.table == table and k.nested == nested]
        checked = stored(_checked(rows, table, nested, ids), f"checked-{name}")
        kept, others = _one_per_key(checked.where("reason_ is null").drop("reason_"), rows.columns, primary, name)
        rejected = checked.where("reason_ is not null").select(*rows.columns, F.col("reason_").alias("reason"))
        rejected = rejected.union(others.withColumn("reason", F.lit("duplicate")))
        identifier, lowest = F.col(primary[0]), None
        if unique:
            first = kept.groupBy(*unique[0]).agg(F.min(identifier).alias("kept"))
            lowest = stored(kept.join(first, list(unique[0])), f"unique-{name}")
            kept = lowest.where(identifier == F.col("kept")).select(*rows.columns)
            rejected = rejected.union(lowest.where(identifier != F.col("kept")).select(*rows.columns, F.lit("duplicate")))
        accepted, rejected = write(kept, name), write(rejected, f"rejected/{name}")
        if nested is None and len(primary) == 1:
            known = accepted.withColumn("kept", identifier) if lowest is None else lowest
            ids[table] = known.select(identifier.alias("id"), "kept")
        discard(checked)
        outcomes += [accepted.select(F.lit(name).alias("table_name"), F.lit("accepted").alias("outcome")),
                     rejected.select(F.lit(name), "reason")]

    customers, members = (spark.read.parquet(f"{out}/{name}").select("customer_id") for name in ("customer", "member"))
    write(customers.join(members, "customer_id", "left_anti"), "non_member")
    counts = reduce(DataFrame.union, outcomes).groupBy("table_name", "outcome").agg(F.count("*").alias("rows"))
    of = lambda outcome: F.coalesce(F.sum(F.when(F.col("outcome") == outcome, F.col("rows"))), F.lit(0)).alias(outcome)
    names = spark.createDataFrame([(name,) for name in TARGETS], "table_name string")
    return names.join(counts, "table_name", "left").groupBy("table_name").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("source_rows"), of("accepted"), *map(of, REASONS))
