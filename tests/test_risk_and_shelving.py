"""Past results of today's positions, and places for books without one."""

from __future__ import annotations

import pytest

from bursar.plans import risk, shelving
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_daily_results_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_matches(risk.portfolio_daily_risk(spark, data_dir), risk.DAILY_RISK_SQL, data_dir) == 365


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_places_match_sql(spark, request, which, tmp_path):
    data_dir, out = request.getfixturevalue(which), str(tmp_path / "books")
    placed = shelving.library_place_books(spark, data_dir, out)
    assert assert_matches(placed, shelving.PLACE_BOOKS_SQL, data_dir) > 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_dir}/books.parquet").count()


@pytest.mark.parametrize("unlimited", [True, False])
def test_books_beyond_the_last_slot(spark, unlimited):
    books = spark.createDataFrame([(i, 1 if i < 2 else None) for i in range(8)], "book_id long, section_id long")
    rows = [(1, 3), (2, 0), (3, 2), (4, 1)] + [(9, None), (7, None)] * unlimited
    sections = spark.createDataFrame(rows, "section_id long, max_count int")
    rest = 7 if unlimited else None
    placed = shelving.place_books(books, sections)
    assert {r["book_id"]: r["section_id"] for r in placed.collect()} == {2: 1, 3: 3, 4: 3, 5: 4, 6: rest, 7: rest}
    nowhere = shelving.place_books(books, sections.where("false")).collect()
    assert len(nowhere) == 6 and all(r["section_id"] is None for r in nowhere)
    assert shelving.place_books(books.where("false"), sections).collect() == []
