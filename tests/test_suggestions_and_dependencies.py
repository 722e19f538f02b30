"""Reading suggestions, and dependencies between the columns of a table."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from bursar.operators import relational
from bursar.operators.dependencies import dependencies
from bursar.plans import library, suggestions
from bursar.sources.tables import read_table
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_suggestions_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_matches(suggestions.library_also_borrowed(spark, data_dir), suggestions.ALSO_BORROWED_SQL, data_dir) > 0


def test_suggestions_by_small_blocks_and_parts(spark, odd_dir):
    found = suggestions.also_borrowed(read_table(spark, odd_dir, "loans"), block=64, lists=500)
    assert_matches(found, suggestions.ALSO_BORROWED_SQL, odd_dir)


def test_suggestions_for_few_loans(spark):
    rows = [(1, 10), (1, 20), (1, 20), (2, 10), (2, 20), (2, 30), (3, 40), (None, 10), (None, 40)]
    loans = spark.createDataFrame(rows, "subscriber_id long, book_id long")
    found = sorted(tuple(r) for r in suggestions.also_borrowed(loans, 1).collect())
    assert found == [(10, 1, 20, 2), (20, 1, 10, 2), (30, 1, 10, 1)]
    assert suggestions.also_borrowed(loans.where("false")).collect() == []


def plain_dependencies(names: list[str], rows: list[tuple], key: str) -> set[tuple[str, str, bool]]:
    """Every set of columns compared with every other column, row by row."""
    def determines(columns: tuple[int, ...], other: int) -> bool:
        seen: dict[tuple, object] = {}
        return all(seen.setdefault(tuple(r[c] for c in columns), r[other]) == r[other] for r in rows
                   if r[other] is not None and all(r[c] is not None for c in columns))

    at, found = names.index(key), []
    for size in range(len(names)):
        for columns in combinations(range(len(names)), size):
            for other in set(range(len(names))) - set(columns):
                if not any(o == other and set(c) <= set(columns) for c, o in found) and determines(columns, other):
                    found.append((columns, other))
    return {(",".join(sorted(names[c] for c in columns)), names[other], at in columns or determines(columns, at)) for columns, other in found}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_catalogue_dependencies(spark, request, which):
    data_dir = request.getfixturevalue(which)
    books = read_table(spark, data_dir, "books")
    found = [tuple(r) for r in library.library_dependencies(spark, data_dir).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_dependencies(books.columns, [tuple(r) for r in books.collect()], "book_id")


@pytest.mark.parametrize("part_rows", [5, 1000])
def test_dependencies_of_random_tables(spark, part_rows):
    draw = random.Random(part_rows)
    for values in (2, 4):
        rows = [(i // 2, *(draw.choice([None, *range(values)]) for _ in range(2)), i // 2 % 3, 7) for i in range(30)]
        table = spark.createDataFrame(rows, "id long, b long, `a.x` long, third long, same long")
        found = {tuple(r) for r in dependencies(table, "id", part_rows).collect()}
        assert found == plain_dependencies(table.columns, rows, "id")


def test_dependencies_of_an_empty_table(spark):
    table = spark.createDataFrame([], "id long, name string")
    assert {tuple(r) for r in dependencies(table, "id").collect()} == {("", "id", True), ("", "name", True)}


def test_suggestion_tasks_do_not_grow_with_the_number_of_pairs(spark, monkeypatch):
    """All 4,950 pairs of a reader's 100 books are ranked in small parts."""
    sizes = []
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 250)
    monkeypatch.setattr(suggestions, "in_even_parts", lambda df, rows, *keys: sizes.append(rows) or relational.in_even_parts(df, rows, *keys))
    found = suggestions.also_borrowed(spark.range(100).selectExpr("1L subscriber_id", "id book_id"))
    assert found.count() == 500 and sizes == [4950, 9900]
