"""Samples of labelled texts for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARES = 1 << 40


def sample_rows(rows: DataFrame, total: int, wanted: int) -> DataFrame:
    """About `wanted` of the `total` rows, or all if there are no more.

    Rows are picked by a hash of doc_id and text together, so the pick is repeatable, and copies of a
    text (or rows without one) are picked one by one and keep their share.
    """
    return rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(_SHARES)) < _SHARES * min(1.0, wanted / max(total, 1)))
