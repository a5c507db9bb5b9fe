"""Read-only ad-hoc SQL over the tables.

The tables are registered as temporary views under their names and the
statement runs as Spark SQL.  A statement must start with SELECT or WITH, and
it is first analysed as a subquery: Spark's parser refuses a write there, so a
write hidden behind WITH is refused too, before anything runs.
"""

from __future__ import annotations

import re

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

_LEADING = re.compile(r"^(\s+|--[^\n]*(\n|$)|/\*.*?\*/)*", re.S)
# A final semicolon with nothing but comments behind it.
_END = re.compile(r";\s*((--[^\n]*(\n|$)|/\*.*?\*/|;)\s*)*$", re.S)
_WRITES = re.compile(r"\b(INSERT|UPDATE|DELETE|MERGE|CREATE|DROP|ALTER|TRUNCATE|REPLACE)\b", re.I)


class WriteRefused(ValueError):
    """The statement is not a read-only query."""


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Make every table queryable under its own name in this session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def adhoc_sql(spark: SparkSession, tables: dict[str, DataFrame], statement: str) -> DataFrame:
    """Run a read-only statement over `tables` and return its rows as a DataFrame."""
    body = _LEADING.sub("", statement).rstrip()
    end = _END.search(body)
    if end and body.count("'", 0, end.start()) % 2 == 0:  # else the semicolon is part of a text
        body = body[: end.start()]
    if not re.match(r"(SELECT|WITH)\b", body, re.I):
        raise WriteRefused("only SELECT or WITH queries are allowed")
    register_views(spark, tables)
    try:
        return spark.sql(f"SELECT * FROM ({body}\n) AS adhoc_result")
    except PySparkException as err:
        if _WRITES.search(body):
            raise WriteRefused("the statement is not a read-only query") from err
        raise
