"""Every query with reference SQL gives the same rows as DuckDB on the stored tables.

Runs on the smallest scale and on the odd copy, which carries nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from shopline.operators import barcodes, customer_merge, price_history, rebalance, stock_ledger, text_search
from shopline.operators import checkout as C
from shopline.operators import integrity as I
from shopline.operators import listings as L
from shopline.operators import replenishment as P
from shopline.operators import reports as R
from shopline.plans import checkout as PC
from shopline.plans import customers as PM
from shopline.plans import integrity as PI
from shopline.plans import listings as PL
from shopline.plans import replenishment as PP
from shopline.plans import reports as PR
from shopline.plans import sources as PS
from shopline.schema import TABLES
from shopline.sources import sales_archive
from shopline.sources import tables as T

CASES = {
    "top_products_by_store": (PR.top_products_by_store, R.TOP_PRODUCTS_BY_STORE_SQL),
    "top_products_by_state": (PR.top_products_by_state, R.TOP_PRODUCTS_BY_STATE_SQL),
    "top_stores": (PR.top_stores, R.TOP_STORES_SQL),
    "top_stores_by_revenue": (PR.top_stores_by_revenue, R.TOP_STORES_BY_REVENUE_SQL),
    "stores_preferring": (PR.stores_preferring, R.STORES_PREFERRING_SQL),
    "stores_preferring_keyword": (PR.stores_preferring_keyword, R.STORES_PREFERRING_KEYWORD_SQL),
    "bought_together": (PR.bought_together, R.BOUGHT_TOGETHER_SQL),
    "co_purchase_pairs": (PR.co_purchase_pairs, R.CO_PURCHASE_PAIRS_SQL),
    "inventory_value": (PR.inventory_value, R.INVENTORY_VALUE_SQL),
    "top_skus_by_store": (PR.top_skus_by_store, R.TOP_SKUS_BY_STORE_SQL),
    "top_skus_by_city": (PR.top_skus_by_city, R.TOP_SKUS_BY_CITY_SQL),
    "store_scorecard": (PR.store_scorecard, R.STORE_SCORECARD_SQL),
    "monthly_gross_profit": (PR.monthly_gross_profit, R.MONTHLY_GROSS_PROFIT_SQL),
    "price_history": (PR.price_history, price_history.PRICE_HISTORY_SQL),
    "archive_monthly_sales": (PR.archive_monthly_sales, sales_archive.ARCHIVE_MONTHLY_SALES_SQL),
    "match_partial_phones": (PM.match_partial_phones, text_search.MATCH_PARTIAL_PHONES_SQL),
    "merge_customers": (PM.merge_customers, customer_merge.MERGE_CUSTOMERS_SQL),
    "rebalance_stock": (PP.rebalance_stock, rebalance.REBALANCE_STOCK_SQL),
    "stock_ledger": (PP.stock_ledger, stock_ledger.STOCK_LEDGER_SQL),
    "renumber_barcodes": (PI.renumber_barcodes, barcodes.RENUMBER_BARCODES_SQL),
    "list_sales": (PL.list_sales, L.LIST_SALES_SQL),
    "sale_lines": (PL.sale_lines, L.SALE_LINES_SQL),
    "list_inventory": (PL.list_inventory, L.LIST_INVENTORY_SQL),
    "inventory_by_store": (PL.inventory_by_store, L.INVENTORY_BY_STORE_SQL),
    "low_stock": (PL.low_stock, L.LOW_STOCK_SQL),
    "purchase_order_status": (PL.purchase_order_status, L.PURCHASE_ORDER_STATUS_SQL),
    "purchase_order_lines": (PL.purchase_order_lines, L.PURCHASE_ORDER_LINES_SQL),
    "pending_orders": (PL.pending_orders, L.PENDING_ORDERS_SQL),
    "list_supply_records": (PL.list_supply_records, L.LIST_SUPPLY_RECORDS_SQL),
    "list_products": (PL.list_products, L.LIST_PRODUCTS_SQL),
    "product_by_barcode": (PL.product_by_barcode, L.PRODUCT_BY_BARCODE_SQL),
    "products_by_brand": (PL.products_by_brand, L.PRODUCTS_BY_BRAND_SQL),
    "list_suppliers": (PL.list_suppliers, L.LIST_SUPPLIERS_SQL),
    "supplier_catalog": (PL.supplier_catalog, L.SUPPLIER_CATALOG_SQL),
    "list_members": (PL.list_members, L.LIST_MEMBERS_SQL),
    "list_non_members": (PL.list_non_members, L.LIST_NON_MEMBERS_SQL),
    "customers_by_phone": (PL.customers_by_phone, L.CUSTOMERS_BY_PHONE_SQL),
    "purchase_history": (PL.purchase_history, L.PURCHASE_HISTORY_SQL),
    "load_retail_tables": (PS.load_retail_tables, T.LOAD_REPORT_SQL),
    "table_row_counts": (PS.table_row_counts, T.TABLE_ROW_COUNTS_SQL),
    "audit_values": (PI.audit_values, I.AUDIT_VALUES_SQL),
    "audit_keys": (PI.audit_keys, I.AUDIT_KEYS_SQL),
    "audit_foreign_keys": (PI.audit_foreign_keys, I.AUDIT_FOREIGN_KEYS_SQL),
    "assign_ids": (PI.assign_ids, I.ASSIGN_IDS_SQL),
    "delete_cascade": (PI.delete_cascade, I.DELETE_CASCADE_SQL),
    "rekey_cascade": (PI.rekey_cascade, I.REKEY_CASCADE_SQL),
    "quarantine_sale_lines": (PI.quarantine_sale_lines, I.QUARANTINE_SALE_LINES_SQL),
    "sale_total_mismatches": (PI.sale_total_mismatches, I.SALE_TOTAL_MISMATCHES_SQL),
    "recompute_sale_totals": (PI.recompute_sale_totals, I.RECOMPUTE_SALE_TOTALS_SQL),
    "accrue_points": (PC.accrue_points, C.ACCRUE_POINTS_SQL),
    "reorder_candidates": (PP.reorder_candidates, P.REORDER_CANDIDATES_SQL),
    "cheapest_supplier": (PP.cheapest_supplier, P.CHEAPEST_SUPPLIER_SQL),
    "auto_reorder": (PP.auto_reorder, P.AUTO_REORDER_SQL),
    "auto_reorder_unsourced": (PP.auto_reorder_unsourced, P.AUTO_REORDER_UNSOURCED_SQL),
    "receive_supply_records": (PP.receive_supply_records, P.RECEIVE_SUPPLY_RECORDS_SQL),
    "restock": (PP.restock, P.RESTOCK_SQL),
    "store_day_summary": (PR.store_day_summary, R.STORE_DAY_SUMMARY_SQL),
    "dormant_members": (PR.dormant_members, R.DORMANT_MEMBERS_SQL),
    "shelf_price_drift": (PR.shelf_price_drift, R.SHELF_PRICE_DRIFT_SQL),
    "stock_cover_days": (PR.stock_cover_days, R.STOCK_COVER_DAYS_SQL),
    "supplier_fill_rate": (PP.supplier_fill_rate, P.SUPPLIER_FILL_RATE_SQL),
    "unbooked_receipt_lines": (PP.unbooked_receipt_lines, P.UNBOOKED_RECEIPT_LINES_SQL),
}

# Listings whose contract fixes the row order: (query, sort key columns, descending?).
ORDERED = {
    "list_sales": (["sale_id"], False),
    "list_suppliers": (["supplier_id"], False),
    "list_members": (["customer_id"], False),
    "purchase_history": (["sale_date"], True),
    "low_stock": (["stock_quantity"], False),
    "inventory_value": (["inventory_value"], True),
    "top_products_by_store": (["store_id", "ranking"], False),
    "store_day_summary": (["store_id", "sale_day"], False),
    "supplier_fill_rate": (["supplier_id"], False),
    "shelf_price_drift": (["store_id", "barcode_number"], False),
}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    hashable = lambda row: tuple(tuple(v) if isinstance(v, list) else v for v in row)
    rows = [hashable(r) for r in got.collect()]
    expected = [hashable(r) for r in _duck(folder).execute(sql).fetchall()]
    assert collections.Counter(rows) == collections.Counter(expected)
    if name in ORDERED:
        cols, desc = ORDERED[name]
        keys = [tuple(r[c] for c in cols) for r in got.collect()]
        assert keys == sorted(keys, reverse=desc)
