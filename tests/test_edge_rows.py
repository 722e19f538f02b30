"""Small made-up tables with ties, constant amounts, missing columns, empty replacements and orphans."""

from __future__ import annotations

import datetime as dt

import pytest

from bursar.plans import crm, ledger, orders, positions
from bursar.plans.tree import profile
from bursar.sources import schemas, tables


def test_latest_activity_as_written_keeps_ties(spark):
    docs = spark.createDataFrame([
        (1, 7, dt.date(2020, 1, 2), "P", "a", "x"), (2, 7, dt.date(2020, 1, 2), "P", "b", "x"), (3, 7, dt.date(2021, 1, 1), "D", "c", "x"),
        (4, 8, dt.date(2020, 1, 1), "P", "d", "x"), (5, 9, None, "P", "e", "x")],
        "doc_id long, client_id long, doc_date date, doc_type string, number string, serial string")
    at, before = dt.datetime(2020, 5, 1, 12), dt.datetime(2020, 4, 1)
    entries = spark.createDataFrame([
        (1, 7, at, "C", 1.0), (1, 7, at, "C", 1.0), (2, 7, at, "D", 2.0), (3, 7, before, "D", 3.0), (4, 9, at, "D", 4.0), (5, None, at, "D", 4.0)],
        "tran_id long, client_id long, tran_time timestamp_ntz, tran_type string, amount double")
    got = ledger.latest_activity_as_written(docs, entries).collect()
    assert sorted((r["number"], r["amount"]) for r in got) == [("a", 1.0), ("a", 2.0), ("b", 1.0), ("b", 2.0)]


@pytest.mark.parametrize("amount", ["0.10", "19.99", "100.10", "1234.56"])
def test_constant_amounts_have_no_outliers(spark, amount):
    holders = spark.sql("SELECT 1L holder_id, 'a' surname, 'b' first_name")
    rows = spark.range(10).selectExpr("id order_id", "1L customer_id", "timestamp_ntz'2021-01-01 10:00:00' + make_dt_interval(int(id)) ord_time",
                                      f"cast('{amount}' as decimal(19,4)) amount")
    assert orders.outlier_days(holders, rows).isEmpty()


@pytest.mark.parametrize("report", [crm.crm_birthday_discount, crm.crm_top_firms, crm.crm_top_buyers])
def test_date_ranges_reach_the_reader(spark, small_dir, report):
    plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ord_time" in plan


def test_every_file_of_a_table_is_checked(spark, tmp_path):
    whole = spark.createDataFrame([(1, "a", "b")], schemas.SCHEMAS["firms"])
    whole.write.parquet(str(tmp_path / "firms.parquet"))
    tables.read_table(spark, str(tmp_path), "firms").collect()
    whole.drop("address").write.mode("append").parquet(str(tmp_path / "firms.parquet"))
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, str(tmp_path), "firms")


def test_an_empty_result_replaces_the_positions(spark, small_dir, tmp_path):
    report = positions.lifo_position_report(spark, small_dir).limit(3)
    assert positions.save_positions(report, str(tmp_path / "p")).count() == 3
    assert positions.save_positions(report.where("false"), str(tmp_path / "p")).count() == 0


def test_rows_below_an_orphan_are_renumbered(spark):
    acts = spark.createDataFrame([(1, "7", 99, 1), (2, "x", 1, 2), (3, "y", 1, 3), (4, None, 98, 4), (5, "z", 4, 5), (6, "q", None, 6), (7, "r", 6, 7)],
                                 "m_id long, mer_code string, mer_parent long, mer_node long")
    got = {r["m_id"]: r["new_code"] for r in profile.renumber(acts).collect()}
    assert got == {1: "7", 2: "7.1", 3: "7.2", 4: None, 5: "z", 6: "1", 7: "1.1"}
