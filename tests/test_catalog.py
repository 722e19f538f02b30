"""Creating, filling and dropping the catalog tables."""

from __future__ import annotations

from bursar.sources.catalog import fill_and_describe_tables
from bursar.sources.schemas import SCHEMAS
from tests.oracle import duck_rows


def test_tables_are_filled_and_dropped(spark, odd_dir):
    before = {d.name for d in spark.catalog.listDatabases()}
    rows = fill_and_describe_tables(spark, odd_dir).collect()
    assert {d.name for d in spark.catalog.listDatabases()} == before
    got = {(r["table_name"], r["column_name"]): r for r in rows}
    assert len(got) == len(rows) == sum(len(s.fields) for s in SCHEMAS.values()) + 13
    assert got["ledger_entries", "tran_time"]["column_type"] == "timestamp_ntz"
    assert (got["trades", "price"]["position"], got["trades", "price"]["column_type"]) == (6, "decimal(18,4)")
    for name in (*SCHEMAS, "activity_changes"):
        columns = [c for t, c in got if t == name]
        _, counts = duck_rows(f"SELECT {', '.join(f'count({c})' for c in columns)} FROM {name}", odd_dir)
        assert [got[name, c]["filled"] for c in columns] == list(counts[0])
    assert sorted(map(tuple, fill_and_describe_tables(spark, odd_dir).collect())) == sorted(map(tuple, rows))
