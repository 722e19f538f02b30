"""Results do not depend on how the input is split into partitions or ordered."""

from __future__ import annotations

from pyspark.sql import functions as F

from bursar.operators import relational
from bursar.plans import ledger
from bursar.plans import positions as P
from bursar.sources.tables import read_table


def _rows(df):
    return sorted((tuple((v is None, "" if v is None else v) for v in r) for r in df.collect()))


def test_positions_independent_of_input_layout(spark, odd_dir):
    trades = read_table(spark, odd_dir, "trades")
    quotes = read_table(spark, odd_dir, "quotes")
    shuffled = trades.repartition(7, F.rand(11)).sortWithinPartitions(F.desc("trade_id"))
    assert _rows(P.running_position(trades)) == _rows(P.running_position(shuffled))
    assert _rows(P.position_report(trades, quotes, "2021-12-31")) == \
        _rows(P.position_report(shuffled, quotes.repartition(3), "2021-12-31"))
    assert _rows(P.open_lots(trades, "2020-06-30")) == _rows(P.open_lots(shuffled, "2020-06-30"))


def test_ledger_independent_of_input_layout(spark, odd_dir):
    entries = read_table(spark, odd_dir, "ledger_entries")
    shuffled = entries.repartition(5, F.rand(3))
    assert _rows(ledger.running_totals(entries)) == _rows(ledger.running_totals(shuffled))
    assert _rows(ledger.busy_streaks(entries, 20)) == _rows(ledger.busy_streaks(shuffled, 20))


def test_ledger_tasks_do_not_grow_with_the_table(spark, odd_dir, monkeypatch):
    entries = read_table(spark, odd_dir, "ledger_entries")
    monkeypatch.setattr(relational, "ROWS_PER_TASK", entries.count() // 20)
    for job in (ledger.monthly_turnover, ledger.running_totals):
        assert job(entries).rdd.getNumPartitions() >= 20
