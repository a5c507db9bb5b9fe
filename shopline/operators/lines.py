"""Receipt lines as the reports and audits see them.

`sale_detail` may store a line more than once; every report counts an exact
repeat once.  Lines are dealt by all four columns over as many tasks as their
number needs and de-duplicated there, so memory does not follow the size of the
stored files, and a group of copies, however large, is held as one line.
The join to `sale` then meets on sale_id, where a receipt with very many lines
is split by adaptive skew handling (the `sale` side holds one row per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopline.session import dealt

LINE_COLUMNS = ["sale_id", "barcode_number", "quantity", "unit_price"]


def distinct_lines(sale_detail: DataFrame) -> DataFrame:
    """Distinct sale_detail rows."""
    return dealt(sale_detail.select(*LINE_COLUMNS), *LINE_COLUMNS).distinct()


def lines_with_store(sale_detail: DataFrame, sale: DataFrame) -> DataFrame:
    """Distinct lines of known sales with the sale's store_id; both sides meet on sale_id."""
    return distinct_lines(sale_detail).join(sale.select("sale_id", "store_id"), "sale_id")
