"""Moving the catalogue to longer barcodes, in every table and list that names a product."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMNS = ("product", "store_inventory", "sale_detail")
LISTS = {"wholesaler": ("supplier_id", "offers"), "purchase_order": ("order_id", "lines"),
         "supply_record": ("receipt_id", "lines"), "checkout_request": ("cart_id", "lines")}


@dataclass
class Renumbering:
    tables: dict[str, DataFrame]
    report: DataFrame


def _longer(code: Column) -> Column:
    return F.concat(F.lit("0"), code)


def _counts(place: str, rows: DataFrame, values: Column, renumbered: Column) -> DataFrame:
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    return rows.agg(total(values).alias("value_count"), total(renumbered).alias("renumbered")).select(
        F.lit(place).alias("place"), "value_count", "renumbered")


def renumber_barcodes(t: dict[str, DataFrame]) -> Renumbering:
    """Put a 0 before every barcode of the catalogue and carry it into all tables; codes of no product stay as they are.

    List elements are looked up as rows and come back as one flag per position, so a list of any length is renamed in one
    pass.  Rows that share the key of their table are taken to be copies.  The report counts values per column.
    """
    known = t["product"].select("barcode_number").where(F.col("barcode_number").isNotNull()).distinct().withColumn("_known", F.lit(True))
    tables, reports = {}, []
    for name in COLUMNS:
        rows = t[name].join(known, "barcode_number", "left")
        code = F.when(F.col("_known"), _longer(F.col("barcode_number"))).otherwise(F.col("barcode_number"))
        tables[name] = rows.withColumn("barcode_number", code).select(*t[name].columns)
        reports.append(_counts(f"{name}.barcode_number", rows, F.lit(1), F.col("_known").cast("int")))
    for name, (key, items) in LISTS.items():
        elements = t[name].select(key, F.posexplode(f"{items}.barcode_number").alias("_at", "barcode_number"))
        flags = elements.distinct().join(known, "barcode_number", "left").groupBy(key).agg(
            F.array_sort(F.collect_list(F.struct("_at", F.coalesce("_known", F.lit(False)).alias("known")))).alias("_flags"))
        rows = t[name].join(flags, key, "left")
        renamed = F.zip_with(items, "_flags", lambda e, flag: F.when(
            flag["known"], e.withField("barcode_number", _longer(e["barcode_number"]))).otherwise(e))
        tables[name] = rows.withColumn(items, F.when(F.col("_flags").isNull(), F.col(items)).otherwise(renamed)).select(*t[name].columns)
        reports.append(_counts(f"{name}.{items}.barcode_number", rows, F.coalesce(F.size(items), F.lit(0)),
                               F.size(F.filter("_flags", lambda flag: flag["known"]))))
    return Renumbering(tables=tables, report=reduce(DataFrame.unionByName, reports))


RENUMBER_BARCODES_SQL = """
WITH places AS (
  SELECT 'product.barcode_number' AS place, barcode_number AS code FROM product
  UNION ALL SELECT 'store_inventory.barcode_number', barcode_number FROM store_inventory
  UNION ALL SELECT 'sale_detail.barcode_number', barcode_number FROM sale_detail
  UNION ALL SELECT 'wholesaler.offers.barcode_number', unnest(offers).barcode_number FROM wholesaler
  UNION ALL SELECT 'purchase_order.lines.barcode_number', unnest(lines).barcode_number FROM purchase_order
  UNION ALL SELECT 'supply_record.lines.barcode_number', unnest(lines).barcode_number FROM supply_record
  UNION ALL SELECT 'checkout_request.lines.barcode_number', unnest(lines).barcode_number FROM checkout_request)
SELECT place, count(*) AS value_count, count(*) FILTER (WHERE code IN (SELECT barcode_number FROM product)) AS renumbered
FROM places GROUP BY place
"""
