"""Streaming jobs: results after a stop and restart equal the batch answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bursar.plans import positions as P
from bursar.sources.tables import read_table
from bursar.streaming import ledger_counts, trade_positions
from tests.oracle import assert_matches


def _deliver(df, folder, parts, first, last):
    """Write slices ``first..last`` of ``df`` (split by id modulo ``parts``) as separate files."""
    for i in range(first, last):
        df.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:02d}"))


def _flatten(folder):
    # a file stream source watches one folder; move the slice files into it
    out = os.path.join(folder, "flat")
    os.makedirs(out, exist_ok=True)
    for sub in sorted(os.listdir(folder)):
        path = os.path.join(folder, sub)
        if sub.startswith("part-") and os.path.isdir(path):
            for name in os.listdir(path):
                if name.endswith(".parquet"):
                    os.replace(os.path.join(path, name), os.path.join(out, f"{sub}-{name}"))
    return out


def test_daily_counts_survive_restart(spark, odd_dir, tmp_path):
    entries = read_table(spark, odd_dir, "ledger_entries").withColumn(
        "_slice", F.col("tran_id") % 4)
    src = str(tmp_path / "src")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _deliver(entries, src, 4, 0, 2)
    flat = _flatten(src)
    ledger_counts.run_daily_counts(spark, flat, out, ck, max_files_per_trigger=1)
    _deliver(entries, src, 4, 2, 4)
    # the first slice is delivered a second time, so copies of entries arrive in a later batch
    entries.where(F.col("_slice") == 0).drop("_slice").coalesce(1).write.parquet(os.path.join(src, "part-09"))
    _flatten(src)
    ledger_counts.run_daily_counts(spark, flat, out, ck, max_files_per_trigger=1)
    got = ledger_counts.read_daily_counts(spark, out)
    assert_matches(got, ledger_counts.DAILY_COUNTS_SQL, odd_dir)


def test_trade_positions_survive_restart(spark, odd_dir, tmp_path):
    trades = read_table(spark, odd_dir, "trades").withColumn("_slice", F.col("trade_id") % 3)
    quotes = read_table(spark, odd_dir, "quotes")
    src, store, ck = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "ck")
    _deliver(trades, src, 3, 0, 1)
    flat = _flatten(src)
    trade_positions.run_trade_positions(spark, flat, quotes, store, ck, max_files_per_trigger=1)
    _deliver(trades, src, 3, 1, 3)
    # the first slice is delivered a second time, so copies of trades arrive in a later batch
    trades.where(F.col("_slice") == 0).drop("_slice").coalesce(1).write.parquet(os.path.join(src, "part-09"))
    _flatten(src)
    trade_positions.run_trade_positions(spark, flat, quotes, store, ck, max_files_per_trigger=1)
    got = {r["stock_id"]: r for r in trade_positions.read_positions(spark, store).collect()}
    raw = read_table(spark, odd_dir, "trades")
    as_of = raw.agg(F.max("trade_date")).first()[0]
    want = {r["stock_id"]: r for r in P.position_report(raw, quotes, as_of).collect()}
    assert got.keys() == want.keys()
    for sid, w in want.items():
        assert got[sid].asDict() == w.asDict()


def test_daily_counts_with_lateness_bound(spark, small_dir, tmp_path):
    # every entry is within a year of the newest one delivered before it in this data
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    ledger_counts.run_daily_counts(spark, os.path.join(small_dir, "ledger_entries.parquet"), out, ck,
                                   max_lateness="3650 days")
    assert_matches(ledger_counts.read_daily_counts(spark, out), ledger_counts.DAILY_COUNTS_SQL, small_dir)


def test_single_files_and_folders_can_be_watched(spark, small_dir, tmp_path):
    from bursar.streaming.sources import stream_path
    one = f"{small_dir}/trades.parquet"
    assert stream_path(spark, "trades", one) == f"{small_dir}/[t]rades.parquet"
    assert stream_path(spark, "trades", f"file://{one}") == f"file://{small_dir}/[t]rades.parquet"
    folder = str(tmp_path / "trades")
    spark.read.parquet(one).coalesce(1).write.parquet(folder)
    assert stream_path(spark, "trades", folder) == folder
    (tmp_path / "nothing yet").mkdir()
    assert stream_path(spark, "trades", str(tmp_path / "nothing yet")) == str(tmp_path / "nothing yet")
