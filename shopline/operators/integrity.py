"""Integrity rules of the retail schema, run as bulk table jobs.

Parquet does not enforce keys, checks or references, so these jobs audit and
repair whole tables instead: one aggregation pass per table for value rules,
grouped counts for keys, anti-joins for references, and joins for the delete
and re-key actions the schema declares.  All rules come from `shopline.schema`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopline.operators.lines import distinct_lines
from shopline.session import ROWS_PER_TASK, cut_lineage, dealt
from shopline.schema import (
    AUDITED,
    CASCADE,
    CHECKS,
    DEFAULTS,
    KEYS,
    NESTED,
    NULLABLE,
    REFERENCES,
    RESTRICT,
    SCHEMAS,
    SET_NULL,
    Reference,
)

AUDIT_VALUES_COLUMNS = ["table_name", "column_name", "rule", "violations"]


def _element_fields(table: str) -> list[str]:
    nested = NESTED.get(table)
    if nested is None:
        return []
    return [f.name for f in SCHEMAS[table][nested].dataType.elementType.fields]


def _count_elements(array: str, predicate: str) -> Column:
    return F.coalesce(F.sum(F.coalesce(F.size(F.expr(f"filter({array}, x -> {predicate})")), F.lit(0))), F.lit(0))


def audit_values(t: dict[str, DataFrame], tables: tuple[str, ...] = AUDITED) -> DataFrame:
    """Rows (or list elements) breaking each not-null rule and value check, zeros included."""
    parts = []
    for table in tables:
        rules: list[tuple[str, str, Column]] = []
        for col in SCHEMAS[table].fieldNames():
            if col not in NULLABLE.get(table, ()):
                rules.append((col, "not_null", F.count_if(F.col(col).isNull())))
        nested = NESTED.get(table)
        for field in _element_fields(table):
            rules.append((f"{nested}.{field}", "not_null", _count_elements(nested, f"x.{field} IS NULL")))
        for check in CHECKS:
            if check.table != table:
                continue
            if "." in check.column:
                array, field = check.column.split(".", 1)
                rules.append((check.column, "check", _count_elements(array, f"NOT ({check.sql('x.' + field)})")))
            else:
                rules.append((check.column, "check", F.count_if(~F.expr(check.sql(check.column)))))
        wide = t[table].agg(*[agg.cast("bigint").alias(f"v{i}") for i, (_, _, agg) in enumerate(rules)])
        stacked = ", ".join(f"'{col}', '{rule}', v{i}" for i, (col, rule, _) in enumerate(rules))
        parts.append(
            wide.selectExpr(f"stack({len(rules)}, {stacked}) AS (column_name, rule, violations)").select(
                F.lit(table).alias("table_name"), "column_name", "rule", "violations"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _key_rows(t: dict[str, DataFrame], key) -> DataFrame:
    df = t[key.table]
    if key.nested is None:
        return df.select(*key.columns)
    head, *rest = key.columns
    return df.select(head, F.explode(key.nested).alias("e")).select(head, *[F.col(f"e.{c}").alias(c) for c in rest])


def audit_keys(t: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row (or list element), compared exactly."""
    parts = []
    for key in KEYS:
        counted = _key_rows(t, key).groupBy(*key.columns).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(
            counted.where(F.col("occurrences") > 1).select(
                F.lit(key.table).alias("table_name"),
                F.lit(key.label).alias("key_columns"),
                F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key.columns]).alias(
                    "key_value"
                ),
                "occurrences",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _child_values(t: dict[str, DataFrame], ref: Reference) -> DataFrame:
    df = t[ref.child]
    if ref.nested is None:
        return df.select(F.col(ref.column).alias("_v"))
    return df.select(F.explode(ref.nested).alias("e")).select(F.col(f"e.{ref.column}").alias("_v"))


def audit_foreign_keys(t: dict[str, DataFrame]) -> DataFrame:
    """Orphan count per declared reference; a null reference is valid, repeats each count."""
    parts = []
    for ref in REFERENCES:
        if not ref.declared:
            continue
        one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
        parents = t[ref.parent].select(F.col(ref.parent_column).alias("_v"), zero.alias("uses"), one.alias("known"))
        values = parents.union(_child_values(t, ref).select("_v", one, zero)).where(F.col("_v").isNotNull())
        # Uses of a short list of parents are added up before they are shuffled; those of a long one hardly repeat in a task.
        if t[ref.parent].count() > ROWS_PER_TASK:
            values = dealt(values, "_v")
        per_value = values.groupBy("_v").agg(F.sum("uses").alias("uses"), F.max("known").alias("known"))
        parts.append(
            per_value.where("known = 0").agg(F.coalesce(F.sum("uses"), zero).alias("orphans")).select(
                F.lit(ref.child_label).alias("child"), F.lit(ref.parent_label).alias("parent"), "orphans"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def apply_defaults(df: DataFrame, table: str, as_of=None) -> DataFrame:
    """Give columns that incoming rows omit their declared default; `as_of` stands for now.

    An explicit null stays null (the value audit reports it).  The result has
    the table's declared column order.
    """
    now = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    filled = df
    for default in DEFAULTS:
        if default.table == table and default.column not in df.columns:
            dtype = SCHEMAS[table][default.column].dataType
            value = now if default.now else F.lit(default.value)
            filled = filled.withColumn(default.column, value.cast(dtype))
    return filled.select(*[c for c in SCHEMAS[table].fieldNames() if c in filled.columns])


@dataclass
class Cascade:
    tables: dict[str, DataFrame]
    report: DataFrame
    blocked: DataFrame


def _primary(table: str) -> str:
    return next(k.columns[0] for k in KEYS if k.table == table and k.nested is None)


def delete_cascade(t: dict[str, DataFrame], table: str, keys: DataFrame) -> Cascade:
    """Delete rows of `table` whose primary key is in `keys` and apply the declared actions.

    Children that cascade lose their rows (or list elements), set-null
    references become null, and a key with a restricting child is blocked and
    kept.  Cascades follow transitively.  Returns the new tables, a report of
    rows_deleted and rows_nulled per touched table, and the blocked keys.
    """
    pk = _primary(table)
    keys = keys.select(F.col(keys.columns[0]).alias(pk)).distinct()
    blockers = [
        _child_values(t, ref).where(F.col("_v").isNotNull()).select(F.col("_v").alias(pk))
        for ref in REFERENCES
        if ref.declared and ref.parent == table and ref.on_delete == RESTRICT
    ]
    blocked = keys.limit(0)
    if blockers:
        blocked = keys.join(reduce(DataFrame.unionByName, blockers).distinct(), pk, "left_semi")
        keys = keys.join(blocked, pk, "left_anti")

    new = dict(t)
    report = []
    frontier = [(table, pk, keys)]
    while frontier:
        parent, parent_pk, gone = frontier.pop(0)
        before = new[parent]
        new[parent] = before.join(gone, parent_pk, "left_anti")
        report.append(_report_row(parent, before.join(gone, parent_pk, "left_semi"), deleted=True))
        for ref in REFERENCES:
            if not ref.declared or ref.parent != parent or ref.on_delete == RESTRICT:
                continue
            child = new[ref.child]
            hit = gone.select(F.col(parent_pk).alias(ref.column))
            if ref.nested is not None:
                new[ref.child] = _drop_elements(child, ref, hit)
                continue
            if ref.on_delete == CASCADE:
                child_pk = _primary(ref.child)
                frontier.append((ref.child, child_pk, child.join(hit, ref.column, "left_semi").select(child_pk)))
            elif ref.on_delete == SET_NULL:
                flag = hit.withColumn("_hit", F.lit(True))
                marked = child.join(flag, ref.column, "left")
                new[ref.child] = marked.select(
                    *[
                        F.when(F.col("_hit"), F.lit(None).cast(child.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                        if c == ref.column
                        else F.col(c)
                        for c in child.columns
                    ]
                )
                report.append(_report_row(ref.child, child.join(hit, ref.column, "left_semi"), deleted=False))
    merged = (
        reduce(DataFrame.unionByName, report)
        .groupBy("table_name")
        .agg(F.sum("rows_deleted").alias("rows_deleted"), F.sum("rows_nulled").alias("rows_nulled"))
    )
    return Cascade(tables=new, report=merged, blocked=blocked)


def _drop_elements(child: DataFrame, ref: Reference, hit: DataFrame) -> DataFrame:
    """Remove the list elements of `child` whose `ref.column` is in `hit`, keeping element order.

    Elements are exploded with their position, anti-joined against the deleted
    keys and nested again per row, so each row only regroups its own list.
    """
    pk = _primary(ref.child)
    elements = child.select(pk, F.posexplode(ref.nested).alias("_pos", "_e")).withColumn(
        ref.column, F.col(f"_e.{ref.column}")
    )
    kept = elements.join(hit, ref.column, "left_anti")
    nested = kept.groupBy(pk).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_e"))), lambda x: x["_e"]).alias("_kept")
    )
    joined = child.join(nested, pk, "left")
    empty = F.array().cast(child.schema[ref.nested].dataType)
    return joined.select(
        *[
            F.when(F.col(c).isNull(), F.col(c)).otherwise(F.coalesce("_kept", empty)).alias(c)
            if c == ref.nested
            else F.col(c)
            for c in child.columns
        ]
    )


def _report_row(table: str, rows: DataFrame, deleted: bool) -> DataFrame:
    n = F.count(F.lit(1)).cast("bigint")
    zero = F.lit(0).cast("bigint")
    return rows.agg(
        (n if deleted else zero).alias("rows_deleted"), (zero if deleted else n).alias("rows_nulled")
    ).select(F.lit(table).alias("table_name"), "rows_deleted", "rows_nulled")


@dataclass
class Rekey:
    tables: dict[str, DataFrame]
    report: DataFrame


def rekey_cascade(t: dict[str, DataFrame], table: str, mapping: DataFrame) -> Rekey:
    """Renumber the primary key of `table` by `mapping` (old, new) in it and every referring table.

    References inside lists (price lists, order and receipt lines) follow too; lists keep
    their order and repeats.  Values without a mapping (dangling references) stay as they are; no row is
    added or removed.  The report gives row_count and rows_rekeyed per table.
    """
    pk = _primary(table)
    pairs = mapping.select(F.col(mapping.columns[0]).alias("_old"), F.col(mapping.columns[1]).alias("_new"))
    targets = [(table, pk)] + [(r.child, r.column) for r in REFERENCES if r.parent == table and r.nested is None]
    new = dict(t)
    report = []
    for name, column in targets:
        df = t[name]
        joined = df.join(pairs, df[column] == pairs["_old"], "left")
        new[name] = joined.select(
            *[F.coalesce("_new", column).alias(c) if c == column else df[c] for c in df.columns]
        )
        report.append(
            joined.agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                F.count_if(F.col("_new").isNotNull()).cast("bigint").alias("rows_rekeyed"),
            ).select(F.lit(name).alias("table_name"), "row_count", "rows_rekeyed")
        )
    for ref in REFERENCES:
        if ref.parent == table and ref.nested is not None:
            new[ref.child], changed = _rekey_elements(new[ref.child], ref, pairs)
            report.append(changed)
    return Rekey(tables=new, report=reduce(DataFrame.unionByName, report))


def _rekey_elements(child: DataFrame, ref: Reference, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace `ref.column` in the list elements of `child`, and report how many rows changed.

    Only the distinct keys of a row's list are looked up; they come back as one small map per row.
    """
    pk = _primary(ref.child)
    keys = child.select(pk, F.explode(F.array_distinct(f"{ref.nested}.{ref.column}")).alias("_old"))
    found = keys.distinct().join(pairs, "_old").groupBy(pk).agg(
        F.map_from_entries(F.collect_list(F.struct("_old", "_new"))).alias("_names"))
    joined = child.join(found, pk, "left")
    # A null key would make the whole map lookup null, so it falls back to itself.
    renamed = F.transform(ref.nested, lambda e: F.when(e.isNotNull(), e.withField(
        ref.column, F.coalesce(F.col("_names")[e[ref.column]], e[ref.column]))))
    after = joined.select(*[
        F.when(F.col("_names").isNull(), F.col(c)).otherwise(renamed).cast(child.schema[c].dataType).alias(c)
        if c == ref.nested else F.col(c) for c in child.columns])
    report = joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if(F.col("_names").isNotNull()).cast("bigint").alias("rows_rekeyed"),
    ).select(F.lit(ref.child).alias("table_name"), "row_count", "rows_rekeyed")
    return after, report


UNKNOWN_SALE, UNKNOWN_PRODUCT, BAD_QUANTITY, BAD_PRICE = "unknown_sale", "unknown_product", "bad_quantity", "bad_price"
CONFLICTING_KEY, REPEATED = "conflicting_key", "repeated"


@dataclass
class Quarantine:
    quarantined: DataFrame
    clean: DataFrame


def quarantine_sale_lines(t: dict[str, DataFrame]) -> Quarantine:
    """Split distinct receipt lines into clean ones and a quarantine with the first reason.

    Reasons, in order: unknown_sale, unknown_product, bad_quantity, bad_price,
    conflicting_key (another distinct row shares sale_id and barcode) and
    repeated (stored more than once, otherwise clean).  The copy counts are
    summed map-side before any shuffle, so a large group of copies is reduced
    to one row per map task first.
    """
    lines = t["sale_detail"].select("sale_id", "barcode_number", "quantity", "unit_price")
    rows = lines.groupBy("sale_id", "barcode_number", "quantity", "unit_price").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    per_key = rows.groupBy("sale_id", "barcode_number").agg(F.count(F.lit(1)).alias("_variants"))
    sales = t["sale"].select("sale_id", F.lit(True).alias("_sale")).distinct()
    products = t["product"].select("barcode_number", F.lit(True).alias("_product")).distinct()
    judged = (
        rows.join(per_key, ["sale_id", "barcode_number"])
        .join(sales, "sale_id", "left")
        .join(products, "barcode_number", "left")
    )
    reason = (
        F.when(F.col("_sale").isNull(), F.lit(UNKNOWN_SALE))
        .when(F.col("_product").isNull(), F.lit(UNKNOWN_PRODUCT))
        .when(F.col("quantity") <= 0, F.lit(BAD_QUANTITY))
        .when(F.col("unit_price") < 0, F.lit(BAD_PRICE))
        .when(F.col("_variants") > 1, F.lit(CONFLICTING_KEY))
        .when(F.col("occurrences") > 1, F.lit(REPEATED))
    )
    # Both outputs read the judged rows; materialise them once.
    judged = cut_lineage(judged.withColumn("reason", reason))
    cols = ["sale_id", "barcode_number", "quantity", "unit_price"]
    return Quarantine(
        quarantined=judged.where(F.col("reason").isNotNull()).select(*cols, "reason", "occurrences"),
        clean=judged.where(F.col("reason").isNull() | (F.col("reason") == REPEATED)).select(*cols),
    )


def line_totals(sale_detail: DataFrame) -> DataFrame:
    """sale_id -> sum of quantity x unit_price over distinct lines."""
    return distinct_lines(sale_detail).groupBy("sale_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("line_total")
    )


def sale_total_mismatches(t: dict[str, DataFrame]) -> DataFrame:
    """Receipts whose stored total differs from the sum of their distinct lines (0 without lines)."""
    joined = t["sale"].join(line_totals(t["sale_detail"]), "sale_id", "left").withColumn(
        "line_total", F.coalesce("line_total", F.lit(0)).cast("bigint")
    )
    return joined.where(F.col("total_amount") != F.col("line_total")).select(
        "sale_id",
        "store_id",
        "total_amount",
        "line_total",
        (F.col("total_amount") - F.col("line_total")).alias("difference"),
    )


def recompute_sale_totals(t: dict[str, DataFrame]) -> DataFrame:
    """The sale table with every total set to the sum of its distinct lines; other columns unchanged."""
    sale = t["sale"]
    joined = sale.join(line_totals(t["sale_detail"]), "sale_id", "left")
    return joined.select(
        *[
            F.coalesce("line_total", F.lit(0)).cast("bigint").alias(c) if c == "total_amount" else F.col(c)
            for c in sale.columns
        ]
    )


# Reference queries (DuckDB dialect).

SALE_TOTAL_MISMATCHES_SQL = """
WITH l AS (SELECT sale_id, SUM(quantity * unit_price) AS line_total
           FROM (SELECT DISTINCT sale_id, barcode_number, quantity, unit_price FROM sale_detail)
           GROUP BY sale_id)
SELECT s.sale_id, s.store_id, s.total_amount, CAST(COALESCE(l.line_total, 0) AS BIGINT) AS line_total,
       CAST(s.total_amount - COALESCE(l.line_total, 0) AS BIGINT) AS difference
FROM sale s LEFT JOIN l ON l.sale_id = s.sale_id
WHERE s.total_amount <> COALESCE(l.line_total, 0)
"""

RECOMPUTE_SALE_TOTALS_SQL = """
WITH l AS (SELECT sale_id, SUM(quantity * unit_price) AS line_total
           FROM (SELECT DISTINCT sale_id, barcode_number, quantity, unit_price FROM sale_detail)
           GROUP BY sale_id)
SELECT s.sale_id, CAST(COALESCE(l.line_total, 0) AS BIGINT) AS total_amount
FROM sale s LEFT JOIN l ON l.sale_id = s.sale_id
"""

QUARANTINE_SALE_LINES_SQL = """
WITH r AS (SELECT sale_id, barcode_number, quantity, unit_price, COUNT(*) AS occurrences
           FROM sale_detail GROUP BY ALL),
k AS (SELECT sale_id, barcode_number, COUNT(*) AS variants FROM r GROUP BY ALL),
j AS (
  SELECT r.*, CASE
      WHEN r.sale_id NOT IN (SELECT sale_id FROM sale) THEN 'unknown_sale'
      WHEN r.barcode_number NOT IN (SELECT barcode_number FROM product) THEN 'unknown_product'
      WHEN r.quantity <= 0 THEN 'bad_quantity'
      WHEN r.unit_price < 0 THEN 'bad_price'
      WHEN k.variants > 1 THEN 'conflicting_key'
      WHEN r.occurrences > 1 THEN 'repeated' END AS reason
  FROM r JOIN k USING (sale_id, barcode_number))
SELECT sale_id, barcode_number, quantity, unit_price, reason, CAST(occurrences AS BIGINT) AS occurrences
FROM j WHERE reason IS NOT NULL
"""


def _audit_values_sql() -> str:
    parts = []
    for table in AUDITED:
        nested = NESTED.get(table)
        for col in SCHEMAS[table].fieldNames():
            if col not in NULLABLE.get(table, ()):
                parts.append(f"SELECT '{table}', '{col}', 'not_null', COUNT(*) FILTER (WHERE {col} IS NULL) FROM {table}")
        for field in _element_fields(table):
            parts.append(
                f"SELECT '{table}', '{nested}.{field}', 'not_null', "
                f"COALESCE(SUM(len(list_filter({nested}, lambda x: x IS NULL OR x.{field} IS NULL))), 0) FROM {table}"
            )
        for check in CHECKS:
            if check.table != table:
                continue
            if "." in check.column:
                array, field = check.column.split(".", 1)
                cond = f"NOT ({check.sql('x.' + field)})"
                parts.append(
                    f"SELECT '{table}', '{check.column}', 'check', "
                    f"COALESCE(SUM(len(list_filter({array}, lambda x: {cond}))), 0) FROM {table}"
                )
            else:
                parts.append(
                    f"SELECT '{table}', '{check.column}', 'check', "
                    f"COUNT(*) FILTER (WHERE NOT ({check.sql(check.column)})) FROM {table}"
                )
    body = "\nUNION ALL ".join(parts)
    return (
        "SELECT col0 AS table_name, col1 AS column_name, col2 AS rule, CAST(col3 AS BIGINT) AS violations FROM (\n"
        + body.replace("SELECT '", "SELECT '", 1)
        + "\n) AS v(col0, col1, col2, col3)"
    )


def _audit_keys_sql() -> str:
    parts = []
    for key in KEYS:
        if key.nested is None:
            source = f"SELECT {', '.join(key.columns)} FROM {key.table}"
        else:
            head, *rest = key.columns
            fields = ", ".join(f"e.{c} AS {c}" for c in rest)
            source = f"SELECT {head}, {fields} FROM (SELECT {head}, unnest({key.nested}) AS e FROM {key.table})"
        value = " || '|' || ".join(f"COALESCE(CAST({c} AS VARCHAR), '')" for c in key.columns)
        parts.append(
            f"SELECT '{key.table}' AS table_name, '{key.label}' AS key_columns, {value} AS key_value, "
            f"CAST(COUNT(*) AS BIGINT) AS occurrences FROM ({source}) GROUP BY ALL HAVING COUNT(*) > 1"
        )
    return "\nUNION ALL ".join(
        f"SELECT table_name, key_columns, key_value, occurrences FROM ({p})" for p in parts
    )


def _audit_foreign_keys_sql() -> str:
    parts = []
    for ref in REFERENCES:
        if not ref.declared:
            continue
        if ref.nested is None:
            source = f"SELECT {ref.column} AS v FROM {ref.child}"
        else:
            source = f"SELECT e.{ref.column} AS v FROM (SELECT unnest({ref.nested}) AS e FROM {ref.child})"
        parts.append(
            f"SELECT '{ref.child_label}' AS child, '{ref.parent_label}' AS parent, CAST(COUNT(*) AS BIGINT) AS orphans "
            f"FROM ({source}) c WHERE c.v IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {ref.parent} p WHERE p.{ref.parent_column} = c.v)"
        )
    return "\nUNION ALL ".join(parts)


AUDIT_VALUES_SQL = _audit_values_sql()
AUDIT_KEYS_SQL = _audit_keys_sql()
AUDIT_FOREIGN_KEYS_SQL = _audit_foreign_keys_sql()

DELETE_CASCADE_SQL = """
WITH gone AS (
  SELECT customer_id FROM shopper
  WHERE phone_number IN (SELECT phone_number FROM shopper GROUP BY phone_number HAVING COUNT(*) > 1))
SELECT 'shopper' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_deleted, CAST(0 AS BIGINT) AS rows_nulled
FROM shopper WHERE customer_id IN (SELECT customer_id FROM gone)
UNION ALL
SELECT 'loyalty_member', CAST(COUNT(*) AS BIGINT), CAST(0 AS BIGINT)
FROM loyalty_member WHERE customer_id IN (SELECT customer_id FROM gone)
UNION ALL
SELECT 'sale', CAST(0 AS BIGINT), CAST(COUNT(*) AS BIGINT)
FROM sale WHERE customer_id IN (SELECT customer_id FROM gone)
"""

REKEY_CASCADE_SQL = """
SELECT 'store' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS rows_rekeyed
FROM store
UNION ALL
SELECT 'store_inventory', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE store_id IN (SELECT store_id FROM store)) AS BIGINT) FROM store_inventory
UNION ALL
SELECT 'sale', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE store_id IN (SELECT store_id FROM store)) AS BIGINT) FROM sale
UNION ALL
SELECT 'purchase_order', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE store_id IN (SELECT store_id FROM store)) AS BIGINT) FROM purchase_order
UNION ALL
SELECT 'checkout_request', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE store_id IN (SELECT store_id FROM store)) AS BIGINT) FROM checkout_request
"""

ASSIGN_IDS_SQL = """
SELECT cart_id, CAST((SELECT COALESCE(max(sale_id), 0) + 1 FROM sale)
                     + row_number() OVER (ORDER BY cart_id) - 1 AS BIGINT) AS new_id
FROM (SELECT DISTINCT cart_id FROM checkout_request)
"""
