"""Helpers to build small retail tables and compare rows."""

from __future__ import annotations

from shopline.schema import SCHEMAS


def make_tables(spark, **rows):
    """All twelve tables, empty unless rows are given as lists of tuples in schema order."""
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}


def rows_of(df, *cols):
    """Rows of `df` as a sorted list of tuples (optionally only some columns)."""
    picked = df.select(*cols) if cols else df
    return sorted(tuple(r) for r in picked.collect())
