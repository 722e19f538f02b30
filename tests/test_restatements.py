"""Restated month-end positions against a plain replay of every trade."""

from __future__ import annotations

import calendar
import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from bursar.plans.positions import position_report
from bursar.plans.restatements import _ALL as EVERYTHING
from bursar.plans.restatements import position_restatements, put_together, restatements
from bursar.sources.tables import read_table


def replay(trades: list[tuple]) -> tuple[int, Decimal]:
    """Quantity and realised result of (date, id, signed quantity, price), last in, first out."""
    lots, realized = [], Decimal(0)
    for _, _, quantity, price in sorted(trades):
        while quantity and lots and (lots[-1][0] > 0) != (quantity > 0):
            held, cost = lots.pop()
            part = min(abs(held), abs(quantity)) * (1 if held > 0 else -1)
            realized += part * (price - cost)
            quantity += part
            if held != part:
                lots.append((held - part, cost))
        if quantity:
            lots.append((quantity, price))
    return sum(x for x, _ in lots), realized


def plain_restatements(rows, first_year: int, last_year: int) -> list[tuple]:
    stocks = defaultdict(dict)
    for r in rows:
        side = (r["side"] or "").strip().upper()
        if None not in (r["stock_id"], r["trade_date"], r["price"]) and side in ("B", "S") and (r["quantity"] or 0) > 0:
            signed = r["quantity"] if side == "B" else -r["quantity"]
            stocks[r["stock_id"]][r["trade_id"]] = (r["trade_date"], r["trade_id"], signed, r["price"])
    found = []
    for stock, by_id in stocks.items():
        for year in range(first_year, last_year + 1):
            for month in range(1, 13):
                as_of = dt.date(year, month, calendar.monthrange(year, month)[1])
                closed_by = min((t[1] for t in by_id.values() if t[0] > as_of), default=None)
                full = [t for t in by_id.values() if t[0] <= as_of]
                known = [t for t in full if closed_by is None or t[1] < closed_by]
                if len(known) < len(full):
                    (first, first_realized), (now, realized) = replay(known), replay(full)
                    found.append((as_of, stock, len(full) - len(known), first, now, first_realized, realized))
    return sorted(found)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_restatements_equal_a_replay(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = read_table(spark, data_dir, "trades").collect()
    got = sorted(map(tuple, position_restatements(spark, data_dir).collect()))
    assert got == plain_restatements(rows, 2019, 2022) and got


def test_late_trades_of_few_days_that_cross_zero(spark):
    draw = random.Random(3)
    day = dt.date(2020, 1, 20)
    rows = [(i, draw.randrange(3), day + dt.timedelta(max(0, i // 5 - draw.choice([0, 0, 0, 15, 45]))), draw.choice("BS"),
             draw.randrange(1, 9), Decimal(draw.randrange(10, 99)) / 4) for i in range(500)]
    trades = spark.createDataFrame(rows, "trade_id long, stock_id long, trade_date date, side string, quantity long, price decimal(18,4)")
    got = sorted(map(tuple, restatements(trades, "2020-02-01", "2020-12-31").collect()))
    assert got == [x for x in plain_restatements(trades.collect(), 2020, 2020) if x[0] >= dt.date(2020, 2, 1)] and got
    assert restatements(trades.where("false"), "2020-01-01", "2020-12-31").collect() == []


def test_corrected_positions_equal_the_report(spark, small_dir):
    trades, quotes = (read_table(spark, small_dir, name) for name in ("trades", "quotes"))
    corrected = restatements(trades, "2021-01-01", "2021-12-31").collect()
    as_of = max(r["as_of"] for r in corrected)
    report = {r["stock_id"]: r for r in position_report(trades, quotes, as_of).collect()}
    for r in corrected:
        if r["as_of"] == as_of:
            assert r["quantity"] == report[r["stock_id"]]["quantity"]
            assert float(r["realized"]) == pytest.approx(report[r["stock_id"]]["realized"])


def test_a_view_has_rows_only_for_days_that_hold_lots():
    """A view of many days that were all closed again is one row."""
    n = 1000
    days = pd.DataFrame({"day": range(n), "version": EVERYTHING, "last_id": range(n), "moved": 0, "day_low": 0, "day_high": 5, "paid": Decimal(1)})
    days.loc[n - 1, ["moved", "day_high"]] = 3
    views = pd.DataFrame({"stock_id": [7, 7], "as_of": [n - 2, n], "known": [EVERYTHING] * 2})
    found = put_together(views, days)
    assert found["quantity"].dropna().tolist() == [0, 3] and found["paid"].dropna().tolist() == [n - 1, n]
    assert found["day"].dropna().tolist() == [n - 1]
