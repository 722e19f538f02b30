"""Typed loading, ingest jobs and constraint checks."""

from __future__ import annotations

import duckdb
import pytest
from bursar.sources.schemas import TABLE_NAMES
from bursar.sources.tables import SchemaMismatch, check_schema, load_typed_tables


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_load_typed_tables_counts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r["table_name"]: (r["row_count"], r["null_first"]) for r in load_typed_tables(spark, data_dir).collect()}
    assert set(got) == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        first = duckdb.sql(f"SELECT * FROM '{data_dir}/{name}.parquet' LIMIT 0").columns[0]
        want = duckdb.sql(f"SELECT count(*), count(*) FILTER (WHERE {first} IS NULL) "
                          f"FROM '{data_dir}/{name}.parquet'").fetchall()[0]
        assert got[name] == want
    assert spark.table("trades").count() == got["trades"][0]


def test_schema_mismatch_fails(spark):
    wrong = spark.createDataFrame([(1, "x")], "trade_id string, stock_id string").schema
    with pytest.raises(SchemaMismatch):
        check_schema("trades", wrong)
