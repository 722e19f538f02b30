"""LIFO positions: the worked example, edge cases and a brute-force stack check."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bursar.plans import lots
from bursar.plans import positions as P
from tests.helpers import close, d, frame, rows_of

# The seven-trade worked example: buys and sells of one stock in March 2021.
EXAMPLE = [
    (1, 7, "2021-03-01", "B", 10, "5"), (2, 7, "2021-03-02", "B", 15, "6"),
    (3, 7, "2021-03-03", "B", 5, "4"), (4, 7, "2021-03-04", "S", 17, "7"),
    (5, 7, "2021-03-05", "S", 20, "6"), (6, 7, "2021-03-06", "S", 10, "7"),
    (7, 7, "2021-03-10", "B", 15, "8"),
]


def trades_frame(spark, rows):
    return frame(spark, "trades", [
        (tid, sid, d(day) if isinstance(day, str) else day, side, qty,
         None if price is None else Decimal(price))
        for tid, sid, day, side, qty, price in rows])


def quotes_frame(spark, rows):
    return frame(spark, "quotes", [
        (sid, d(day), None if price is None else Decimal(price)) for sid, day, price in rows])


def test_worked_example_report(spark):
    trades = trades_frame(spark, EXAMPLE)
    quotes = quotes_frame(spark, [(7, "2021-03-11", "9")])
    (row,) = rows_of(P.position_report(trades, quotes, "2021-03-11"))
    assert row["quantity"] == -2
    assert close(row["avg_price"], 6)
    assert close(row["realized"], 17)
    assert close(row["unrealized"], -6)


def test_worked_example_lots_and_realized(spark):
    trades = trades_frame(spark, EXAMPLE)
    left = rows_of(P.open_lots(trades, "2021-03-31"))
    assert [(r["trade_id"], r["open_qty"], float(r["price"])) for r in left] == [(5, -2, 6.0)]
    closed = rows_of(lots.closed_lots(trades, "2021-03-31"), "trade_id", "lot_trade_id")
    pairs = {(r["trade_id"], r["lot_trade_id"]): (r["closed_qty"], float(r["realized"])) for r in closed}
    assert {pair: pairs[pair] for pair in ((4, 3), (4, 2), (7, 6), (7, 5))} == {(4, 3): (5, 15), (4, 2): (12, 12), (7, 6): (10, -10), (7, 5): (5, -10)}
    real = rows_of(lots.realized_by_trade(trades, "2021-03-31"), "trade_id")
    assert [r["realized"] for r in real] == [0, 0, 0, 27, 10, 0, -20]
    assert [r["cumulative"] for r in real] == [0, 0, 0, 27, 37, 37, 17]


def test_intermediate_states(spark):
    trades = trades_frame(spark, EXAMPLE)
    left = rows_of(P.open_lots(trades, "2021-03-04"), "trade_id")
    assert [(r["trade_id"], r["open_qty"]) for r in left] == [(1, 10), (2, 3)]
    quotes = quotes_frame(spark, [(7, "2021-03-01", "5")])
    (row,) = rows_of(P.position_report(trades, quotes, "2021-03-04"))
    assert row["quantity"] == 13 and close(row["avg_price"], 68 / 13)


def test_dirty_rows_and_directory(spark):
    rows = EXAMPLE + [
        (4, 7, "2021-03-04", "S", 17, "7"),          # a repeated copy
        (8, 7, "2021-03-07", " b ", 0, "1"),         # zero quantity
        (9, 7, "2021-03-07", "x", 5, "1"),           # unknown side
        (10, 7, "2021-03-07", None, 5, "1"),         # no side
        (11, 7, "2021-03-07", "B", 5, None),         # no price
        (12, 8, "2021-03-07", "s", 4, "3"),          # lower-case sell, stock never quoted
        (13, 7, "2021-04-02", "B", 100, "1"),        # after as_of
    ]
    trades = trades_frame(spark, rows)
    quotes = quotes_frame(spark, [(7, "2021-03-11", "9"), (7, "2021-03-11", "8"),
                                  (7, "2021-03-12", None), (9, "2021-03-01", "1")])
    out = {r["stock_id"]: r for r in rows_of(P.position_report(trades, quotes, "2021-03-31"))}
    assert set(out) == {7, 8, 9}
    assert out[7]["quantity"] == -2 and close(out[7]["unrealized"], -2 * (9 - 6))
    assert out[8]["quantity"] == -4 and out[8]["unrealized"] is None
    assert out[9]["quantity"] == 0 and out[9]["avg_price"] is None
    assert out[9]["unrealized"] == 0 and out[9]["realized"] == 0


def _stack_reference(trades):
    """Plain per-stock LIFO stack over (date, id) order; returns per-stock results."""
    by_stock = {}
    for tid, sid, day, side, qty, price in sorted(trades, key=lambda r: (r[1], r[2], r[0])):
        by_stock.setdefault(sid, []).append((1 if side == "B" else -1) * qty * 1 and
                                            ((qty if side == "B" else -qty), int(price)))
    out = {}
    for sid, seq in by_stock.items():
        stack, realized = [], 0
        for q, p in seq:
            rest = q
            while rest and stack and (stack[-1][0] > 0) != (rest > 0):
                lot = stack[-1]
                n = min(abs(rest), abs(lot[0]))
                realized += (p - lot[1]) * n if lot[0] > 0 else (lot[1] - p) * n
                lot[0] += n if lot[0] < 0 else -n
                rest += n if rest < 0 else -n
                if lot[0] == 0:
                    stack.pop()
            if rest:
                stack.append([rest, p])
        qty = sum(l[0] for l in stack)
        cost = sum(l[0] * l[1] for l in stack)
        out[sid] = (qty, cost, realized)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_plain_stack(spark, seed):
    rnd = random.Random(seed)
    rows, tid = [], 0
    for sid in (1, 2, 3):
        for _ in range(rnd.randint(20, 120)):
            tid += 1
            day = d("2021-01-01").toordinal() + rnd.randint(0, 40)
            rows.append((tid, sid, __import__("datetime").date.fromordinal(day),
                         rnd.choice("BS"), rnd.randint(1, 30), str(rnd.randint(1, 50))))
    rnd.shuffle(rows)
    trades = trades_frame(spark, rows)
    quotes = quotes_frame(spark, [(1, "2021-01-01", "10"), (2, "2021-01-01", "20"),
                                  (3, "2021-01-01", "30")])
    got = {r["stock_id"]: r for r in rows_of(P.position_report(trades, quotes, "2021-12-31"))}
    want = _stack_reference(rows)
    for sid, (qty, cost, realized) in want.items():
        assert got[sid]["quantity"] == qty
        assert close(got[sid]["realized"], realized)
        quote = {1: 10, 2: 20, 3: 30}[sid]
        assert close(got[sid]["unrealized"], quote * qty - cost if qty else 0)
    left = rows_of(P.open_lots(trades, "2021-12-31"))
    for sid, (qty, _, _) in want.items():
        assert sum(r["open_qty"] for r in left if r["stock_id"] == sid) == qty
    per_trade = rows_of(lots.realized_by_trade(trades, "2021-12-31"))
    last = {}
    for r in sorted(per_trade, key=lambda r: (r["stock_id"], r["trade_date"], r["trade_id"])):
        last[r["stock_id"]] = r["cumulative"]
    for sid, (_, _, realized) in want.items():
        assert close(last[sid], realized)


def _rows_by_stock(df):
    return {r["stock_id"]: r for r in df.collect()}


def test_month_end_history_equals_report_at_each_month_end(spark, odd_dir):
    from bursar.sources.tables import read_table
    trades, quotes = read_table(spark, odd_dir, "trades"), read_table(spark, odd_dir, "quotes")
    hist = lots.position_history_month_end(spark, odd_dir)
    for as_of in ("2019-03-31", "2020-02-29", "2021-06-30", "2022-12-31"):
        got = _rows_by_stock(hist.where(F.col("as_of") == as_of).drop("as_of"))
        want = _rows_by_stock(P.position_report(trades, quotes, as_of))
        assert got.keys() == want.keys()
        for sid, w in want.items():
            g = got[sid]
            assert g["quantity"] == w["quantity"]
            for col in ("avg_price", "realized", "unrealized"):
                assert close(g[col], w[col]), (as_of, sid, col, g[col], w[col])


def test_realized_by_trade_adds_up_to_report(spark, odd_dir):
    from bursar.sources.tables import read_table
    trades, quotes = read_table(spark, odd_dir, "trades"), read_table(spark, odd_dir, "quotes")
    per_trade = lots.realized_by_trade(trades, "2021-12-31").collect()
    last = {}
    for r in sorted(per_trade, key=lambda r: (r["stock_id"], r["trade_date"], r["trade_id"])):
        last[r["stock_id"]] = r["cumulative"]
    report = _rows_by_stock(P.position_report(trades, quotes, "2021-12-31"))
    for sid, cum in last.items():
        assert close(cum, report[sid]["realized"], tol=1e-6)


def _stack_per_trade(rows):
    """Plain per-stock LIFO stack: realised result of every trade, in (stock, date, id) order."""
    out, stacks = {}, {}
    for tid, sid, day, side, qty, price in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        stack = stacks.setdefault(sid, [])
        q, p, realized, rest = (qty if side == "B" else -qty), int(price), 0, None
        rest = q
        while rest and stack and (stack[-1][0] > 0) != (rest > 0):
            lot = stack[-1]
            n = min(abs(rest), abs(lot[0]))
            realized += (p - lot[1]) * n if lot[0] > 0 else (lot[1] - p) * n
            lot[0] += n if lot[0] < 0 else -n
            rest += n if rest < 0 else -n
            if lot[0] == 0:
                stack.pop()
        if rest:
            stack.append([rest, p])
        out[tid] = realized
    return out


@pytest.mark.parametrize("seed", [7, 8])
def test_realized_per_trade_matches_stack_over_months(spark, seed):
    import datetime as dt
    rnd = random.Random(seed)
    rows, tid = [], 0
    for sid in (1, 2):
        for _ in range(rnd.randint(150, 300)):
            tid += 1
            day = dt.date(2021, 1, 1) + dt.timedelta(days=rnd.randint(0, 360))
            # long runs of one side make lots live across months and positions cross zero
            side = "B" if rnd.random() < (0.7 if (tid // 40) % 2 else 0.3) else "S"
            rows.append((tid, sid, day, side, rnd.randint(1, 25), str(rnd.randint(1, 60))))
    got = {r["trade_id"]: r for r in lots.realized_by_trade(trades_frame(spark, rows), "2021-12-31").collect()}
    want = _stack_per_trade(rows)
    assert set(got) == set(want)
    for t, w in want.items():
        assert close(got[t]["realized"], w), (t, got[t]["realized"], w)
    running = {}
    for r in sorted(got.values(), key=lambda r: (r["stock_id"], r["trade_date"], r["trade_id"])):
        running[r["stock_id"]] = running.get(r["stock_id"], 0) + want[r["trade_id"]]
        assert close(r["cumulative"], running[r["stock_id"]])
