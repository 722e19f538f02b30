"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import duckdb
import pytest

from bursar.plans import ledger, library, orders


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_daily_distinct_clients_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r["day"]: r["clients_estimate"] for r in
           ledger.approx_daily_distinct_clients(spark, data_dir).collect()}
    exact = dict(duckdb.sql(
        f"SELECT CAST(tran_time AS DATE), count(DISTINCT client_id) "
        f"FROM '{data_dir}/ledger_entries.parquet' GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_loans_by_genre_estimate(spark, request, which):
    data_dir = request.getfixturevalue(which)
    approx = {r["genre"]: r for r in library.approx_loans_by_genre(spark, data_dir).collect()}
    exact = {r["genre"]: r for r in library.library_loans_by_genre(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for g, r in exact.items():
        assert approx[g]["loans"] == r["loans"]
        assert abs(approx[g]["distinct_books_estimate"] - r["distinct_books"]) <= 0.05 * r["distinct_books"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quantiles_are_own_amounts_with_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r["customer_id"]: r for r in orders.approx_order_amount_quantiles(spark, data_dir).collect()}
    amounts = {}
    for cid, amt in duckdb.sql(
            f"SELECT DISTINCT order_id, customer_id, amount FROM "
            f"'{data_dir}/purchase_orders.parquet'").fetchall()[0:0] or duckdb.sql(
            f"SELECT customer_id, amount FROM (SELECT DISTINCT order_id, customer_id, amount "
            f"FROM '{data_dir}/purchase_orders.parquet')").fetchall():
        amounts.setdefault(cid, []).append(amt)
    assert set(got) == set(amounts)
    for cid, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert got[cid]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[cid][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{v} is not an amount of customer {cid}"
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
