"""Finding which columns of a table determine others, to tell its normal form.

A set of columns determines another column if no two rows agree on the set but
differ in the column. Two rows are enough to prove the opposite, so a part of a
large table is asked first, about all sets at once. Only what the part
couldn't rule out is checked on the whole table, smallest sets first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.operators.lineage import stage_table

# About so many rows are asked about all sets of columns.
PART_ROWS = 10_000


def contradicted(rows: DataFrame, sets: list[int]) -> dict[int, int]:
    """For each set, the columns that differ between rows which agree on the set.

    Sets of columns are numbers whose bit i stands for column i. Rows with
    NULL in a column concerned are skipped.
    """
    rows = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
    bits = {c: F.lit(1 << i) for i, c in enumerate(rows.columns)}
    missing = sum((F.when(F.col(c).isNull(), bit).otherwise(0) for c, bit in bits.items()), F.lit(0))
    asked = (rows.withColumn("missing", missing).withColumn("set", F.explode(F.array(*map(F.lit, sets))))
             .where(F.col("missing").bitwiseAND(F.col("set")) == 0))
    agreed = [F.when(F.col("set").bitwiseAND(bit) != 0, F.col(c)).alias(f"of_{c}") for c, bit in bits.items()]
    differ = sum((F.when(F.min(c) != F.max(c), bit).otherwise(0) for c, bit in bits.items()), F.lit(0))
    found = asked.groupBy("set", *agreed).agg(differ.alias("differ")).groupBy("set").agg(F.bit_or("differ").alias("differ"))
    return {r["set"]: r["differ"] for r in found.collect()}  # one row a set


def dependencies(table: DataFrame, key: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Every minimal set of columns that determines another column of ``table``.

    Returns ``determinant`` (names in alphabetical order, joined by commas; an
    empty string if the column has one value at most), ``dependent``, and
    ``is_key``: whether the set contains or determines the column ``key``.
    Repeated rows don't matter. An empty table has every column determined by
    the empty set. The number of sets doubles with every column, so this is for
    tables of up to about a dozen columns that can be ordered.
    """
    names = table.columns
    sets = sorted(range(1 << len(names)), key=int.bit_count)
    rows = table.count()
    whole = rows <= part_rows
    part = table if whole else stage_table(table.sample(part_rows / rows, seed=0))
    differ = contradicted(part, sets)

    found: list[tuple[int, int]] = []
    for size in range(len(names)):
        open_: dict[int, list[int]] = {}
        for s in (s for s in sets if s.bit_count() == size):
            told = s | differ.get(s, 0)
            for i in range(len(names)):
                if not told >> i & 1 and not any(i == j and smaller & s == smaller for smaller, j in found):
                    open_.setdefault(s, []).append(i)
        against = contradicted(table, list(open_)) if open_ and not whole else {}
        found += [(s, i) for s, columns in open_.items() for i in columns if not against.get(s, 0) >> i & 1]

    at = names.index(key)
    def is_key(s: int) -> bool:
        return bool(s >> at & 1) or any(j == at and smaller & s == smaller for smaller, j in found)

    named = [(",".join(sorted(c for i, c in enumerate(names) if s >> i & 1)), names[i], is_key(s)) for s, i in found]
    return table.sparkSession.createDataFrame(named, "determinant string, dependent string, is_key boolean")
