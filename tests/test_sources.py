"""Loading, writing and ad-hoc SQL."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from retail_rows import make_tables
from shopline import session
from shopline.operators.lines import distinct_lines
from shopline.schema import OPTIONAL, REQUIRED, TABLES
from shopline.sources import tables
from shopline.sources.adhoc import WriteRefused, adhoc_sql
from shopline.sources.tables import MissingTables, load_report, load_tables, table_row_counts, write_tables


def _copy(src: str, dst: str, names) -> None:
    os.makedirs(dst)
    for name in names:
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{dst}/{name}.parquet")


def test_missing_required_tables_are_all_named(spark, data_root, scratch):
    folder = f"{scratch}/partial"
    _copy(f"{data_root}/sf0.001", folder, [n for n in TABLES if n not in ("brand", "sale")])
    with pytest.raises(MissingTables) as err:
        load_tables(spark, folder)
    assert err.value.missing == ["brand", "sale"]


def test_absent_optional_tables_load_empty(spark, data_root, scratch):
    folder = f"{scratch}/no_feeds"
    _copy(f"{data_root}/sf0.001", folder, REQUIRED)
    t = load_tables(spark, folder)
    report = {r.table_name: (r.present, r.row_count) for r in load_report(t).collect()}
    assert all(report[name] == (False, 0) for name in OPTIONAL)
    assert report["sale"][0] is True and report["sale"][1] > 0
    assert t["checkout_request"].schema == load_tables(spark, f"{data_root}/sf0.001")["checkout_request"].schema


def test_write_round_trip_and_refuse_existing_folder(spark, data_root, scratch):
    t = load_tables(spark, f"{data_root}/odd")
    out = f"{scratch}/copy"
    rows = write_tables(t, out).collect()
    assert len(rows) == len(TABLES)
    assert all(r.rows_written == r.rows_read_back and r.same_content for r in rows)
    again = load_tables(spark, out)
    assert {r.table_name: r.row_count for r in table_row_counts(again).collect()} == {
        r.table_name: r.rows_written for r in rows
    }
    with pytest.raises(FileExistsError):
        write_tables(t, out)


def test_adhoc_sql_reads_and_refuses_writes(spark):
    t = make_tables(spark, brand=[(1, "A"), (2, "B")])
    assert adhoc_sql(spark, t, "  -- count\nSELECT count(*) AS n FROM brand").collect()[0].n == 2
    assert adhoc_sql(spark, t, "WITH b AS (SELECT * FROM brand) SELECT max(brand_id) m FROM b;").collect()[0].m == 2
    for statement in [
        "DELETE FROM brand",
        "WITH b AS (SELECT 1) INSERT INTO brand SELECT 3, 'C'",
        "DROP VIEW brand",
    ]:
        with pytest.raises(WriteRefused):
            adhoc_sql(spark, t, statement)
    assert spark.table("brand").count() == 2


def test_adhoc_takes_ordinary_statements(spark):
    t = make_tables(spark, brand=[(1, "a;b"), (2, "c")])
    for text in ("SELECT*FROM brand", "select * from brand -- all", "SELECT * FROM brand; -- all\n",
                 "WITH b AS (SELECT * FROM brand) SELECT * FROM b;;"):
        assert adhoc_sql(spark, t, text).count() == 2
    assert adhoc_sql(spark, t, "SELECT brand_name FROM brand WHERE brand_name = 'a;b'").count() == 1


def test_lines_are_compared_in_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    lines = make_tables(spark, sale_detail=[(i % 30, "A", 1, 100) for i in range(60)])["sale_detail"]
    distinct = distinct_lines(lines)
    assert distinct.count() == 30 and distinct.rdd.getNumPartitions() == 30


def test_written_rows_are_compared_in_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    dealt = []
    monkeypatch.setattr(tables, "dealt", lambda df, *by: dealt.append(session.dealt(df, *by)) or dealt[-1])
    rows = make_tables(spark, wholesaler=[(i, "w", None, [("A", i)]) for i in range(30)])["wholesaler"]
    assert tables.compare_multisets(rows, rows) == (30, 30, True)
    assert tables.compare_multisets(rows, rows.where("supplier_id > 0").union(rows.limit(1)).union(rows.limit(1)))[2] is False
    assert [d.rdd.getNumPartitions() for d in dealt] == [30, 31]
