"""Reading and writing the retail tables.

Tables are Parquet, one per table, stored either as `<folder>/<name>.parquet`
(a file or folder) or as a sub-folder `<folder>/<name>`.  Every read uses the
declared schema; nothing is inferred, trimmed or dropped.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from shopline.schema import OPTIONAL, REQUIRED, SCHEMAS, TABLES
from shopline.session import dealt, path_exists

# Upper bound on tables written and checked at the same time.
MAX_CONCURRENT_TABLES = 4


class MissingTables(RuntimeError):
    """Raised when required tables are absent; `missing` names every one of them."""

    def __init__(self, missing: list[str]):
        super().__init__("missing required tables: " + ", ".join(missing))
        self.missing = missing


class Tables(dict):
    """The loaded tables by name, plus which optional ones were absent."""

    absent: frozenset[str] = frozenset()


def _read_one(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    schema = SCHEMAS[name]
    for candidate in (f"{folder}/{name}.parquet", f"{folder}/{name}"):
        try:
            return spark.read.schema(schema).parquet(candidate)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
    return None


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the twelve tables of `folder` with their declared schemas.

    Fails with `MissingTables`, naming all of them, when any required table is
    absent.  An absent optional table (goods receipts, checkout feed) loads as
    an empty DataFrame with its schema.
    """
    folder = folder.rstrip("/")
    tables = Tables()
    missing, absent = [], set()
    for name in TABLES:
        df = _read_one(spark, folder, name)
        if df is None:
            if name in REQUIRED:
                missing.append(name)
                continue
            absent.add(name)
            df = spark.createDataFrame([], SCHEMAS[name])
        tables[name] = df
    if missing:
        raise MissingTables(missing)
    tables.absent = frozenset(absent)
    return tables


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (stored rows, repeats included)."""
    return _counts(tables)


def load_report(tables: Tables) -> DataFrame:
    """What `load_tables` found: table_name, present, row_count for every table."""
    counts = _counts(tables)
    absent = list(tables.absent)
    return counts.select(
        "table_name",
        (~F.col("table_name").isin(absent) if absent else F.lit(True)).alias("present"),
        "row_count",
    )


def compare_multisets(left: DataFrame, right: DataFrame) -> tuple[int, int, bool]:
    """Row counts of both sides and whether they hold the same rows as multisets.

    One aggregation over the union: each distinct row gets its count on either
    side, and the sides agree when no row's counts differ.  Exact, with a
    single shuffle of both inputs.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = dealt(tagged, *cols).groupBy(*cols).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    total = per_row.agg(
        F.coalesce(F.sum("_l"), F.lit(0)).alias("l"),
        F.coalesce(F.sum("_r"), F.lit(0)).alias("r"),
        F.count_if(F.col("_l") != F.col("_r")).alias("diff"),
    ).first()
    return int(total["l"]), int(total["r"]), total["diff"] == 0


def write_tables(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write every table to `out/<name>` as Parquet, then read it back and compare.

    `out` must not exist yet: an existing folder is never overwritten or merged
    into.  Returns table_name, rows_written, rows_read_back and same_content,
    where same_content compares the rows as multisets (order ignored).
    """
    first = next(iter(tables.values()))
    spark = first.sparkSession
    out = out.rstrip("/")
    if path_exists(spark, out):
        raise FileExistsError(f"output folder already exists: {out}")

    def write_and_compare(name: str) -> tuple[str, int, int, bool]:
        df = tables[name]
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
        back = spark.read.schema(df.schema).parquet(f"{out}/{name}")
        return (name, *compare_multisets(df, back))

    # Tables are independent: write and check them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_TABLES, len(tables))) as pool:
        rows = list(pool.map(write_and_compare, list(tables)))
    schema = StructType(
        [
            StructField("table_name", StringType(), False),
            StructField("rows_written", LongType(), False),
            StructField("rows_read_back", LongType(), False),
            StructField("same_content", BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


__all__ = [
    "MissingTables",
    "Tables",
    "load_tables",
    "load_report",
    "table_row_counts",
    "write_tables",
    "OPTIONAL",
]


def _count_sql(present: bool) -> str:
    flag = "TRUE AS present, " if present else ""
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, {flag}CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}" for name in TABLES
    )


# Reference queries (DuckDB dialect) over the tables registered under their names.
TABLE_ROW_COUNTS_SQL = _count_sql(False)
LOAD_REPORT_SQL = _count_sql(True)
