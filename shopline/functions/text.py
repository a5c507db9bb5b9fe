"""Text matching shared by the searches and reports.

Searches wrap the user's text in `%...%` without escaping it, so `%` and `_`
stay wildcards and an empty text matches every row.  Only the ASCII letters
A-Z compare equal to a-z; every other character (Hangul, accented or
full-width letters) matches only itself.  Nothing is trimmed or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
_FOLD = str.maketrans(UPPER, LOWER)


def fold_ascii(text: str) -> str:
    """Lower-case the ASCII letters of `text` and nothing else."""
    return text.translate(_FOLD)


def contains_pattern(text: str) -> str:
    """The LIKE pattern for 'contains `text`', with backslashes taken literally."""
    return "%" + fold_ascii(text).replace("\\", "\\\\") + "%"


def contains(col: Column | str, text: str) -> Column:
    """True where `col` contains `text` with the wildcard and case rules above."""
    column = F.col(col) if isinstance(col, str) else col
    return F.translate(column, UPPER, LOWER).like(contains_pattern(text))


def trimmed(col: Column | str) -> Column:
    """`col` without surrounding white space of any script (full-width and no-break spaces too)."""
    column = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(column, r"(?U)^\s+|\s+$", "")


def strip_blank(col: Column | str) -> Column:
    """`col` without surrounding white space; null when nothing is left."""
    stripped = trimmed(col)
    return F.when(stripped != "", stripped)


def sql_contains(ref: str, text: str) -> str:
    """DuckDB/Spark SQL text of `contains` for use in reference queries."""
    pattern = contains_pattern(text).replace("'", "''")
    return f"translate({ref}, '{UPPER}', '{LOWER}') LIKE '{pattern}'"
