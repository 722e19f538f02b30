"""Positions jobs against their reference SQL on the small and the dirty table sets."""

from __future__ import annotations

import pytest

from bursar.plans import lots
from bursar.plans import positions as P
from tests.oracle import assert_matches

CASES = [
    (P.lifo_position_report, P.POSITION_REPORT_SQL),
    (P.lifo_open_lots, P.OPEN_LOTS_SQL),
    (P.trade_running_position, P.RUNNING_POSITION_SQL),
    (P.quote_asof_lookup, P.QUOTE_ASOF_SQL),
    (P.daily_quote_series, P.DAILY_QUOTE_FILL_SQL),
    (lots.position_history_month_end, lots.POSITION_HISTORY_SQL),
    (lots.lifo_realized_by_trade, lots.REALIZED_BY_TRADE_SQL),
    (lots.lifo_closed_lots, lots.CLOSED_LOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert assert_matches(job(spark, data_dir), sql, data_dir) > 0


def test_realized_by_trade_on_mid_tables(spark, mid_dir):
    assert assert_matches(lots.lifo_realized_by_trade(spark, mid_dir), lots.REALIZED_BY_TRADE_SQL, mid_dir) > 0


def test_stream_positions_equal_report_at_last_trade_date(spark, small_dir):
    from bursar.streaming.trade_positions import stream_trade_positions
    assert_matches(stream_trade_positions(spark, small_dir), P.STREAM_POSITIONS_SQL, small_dir)


def test_daily_history_matches_sql(spark, small_dir):
    assert assert_matches(lots.position_history_daily(spark, small_dir), lots.DAILY_HISTORY_SQL, small_dir) > 0
