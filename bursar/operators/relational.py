"""Relational building blocks used by several workloads.

Each is a few DataFrame calls, chosen so that a hot key (one client or stock
holding a large share of the rows) never lands in a single task: grouping
relies on partial (map-side) aggregation, and "latest row per key" is an
aggregate over a struct instead of a per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sorting so many rows takes some tens of megabytes.
ROWS_PER_TASK = 1 << 18


def in_even_parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many partitions as about ``rows`` rows need, at ``ROWS_PER_TASK`` each.

    Left to itself, Spark joins small partitions until there is one for each core, so that tasks grow with the table.
    """
    return df.repartition(max(1 + rows // ROWS_PER_TASK, df.sparkSession.sparkContext.defaultParallelism), *keys)


def latest_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                     values: Sequence[str], prefix: str = "") -> DataFrame:
    """The row with the greatest ``order`` tuple per group, as ``group + values``.

    ``max(struct(order..., values...))`` is an ordinary aggregate, so each task
    keeps one candidate per group before the shuffle: a group holding a third
    of all rows costs no more than any other. Ties on ``order`` go to the
    greatest ``values`` tuple, so callers put their tie-break in ``order``.
    """
    fields = ([F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
              + [F.col(c).alias(f"_v{i}") for i, c in enumerate(values)])
    packed = F.max(F.struct(*fields)).alias("_top")
    out = df.groupBy(*group).agg(packed)
    return out.select(*group, *[F.col(f"_top._v{i}").alias(prefix + c) for i, c in enumerate(values)])


def consecutive_runs(days: DataFrame, day_col: str = "day") -> DataFrame:
    """Maximal runs of consecutive dates in a one-row-per-date frame.

    Returns ``days`` (int), ``min_date`` and ``max_date``, one row per run.
    The island key is the date minus its position in date order. The input
    has at most one row per calendar date, so the single ordered window it
    needs is bounded by the calendar span, never by the data volume.
    """
    ordered = Window.orderBy(day_col)
    keyed = days.select(
        F.col(day_col).alias("d"),
        F.date_sub(F.col(day_col), F.row_number().over(ordered)).alias("_island"))
    return (keyed.groupBy("_island")
            .agg(F.count(F.lit(1)).cast("int").alias("days"),
                 F.min("d").alias("min_date"), F.max("d").alias("max_date"))
            .drop("_island"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    Planned as a distributed take-ordered: each task keeps its own best ``k``
    rows, and only ``k`` rows per task reach the final merge. ``order`` must
    end with a unique tie-break so the result is deterministic.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def group_max_rows(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals their group's maximum, ties kept.

    Aggregate then join back: the aggregate is partial per task, and the join
    to one row per group is split by adaptive skew handling when a group is
    very large, where a per-group window would sort that group in one task.
    """
    best = df.groupBy(*group).agg(F.max(value).alias("_best"))
    return (df.join(best, list(group), "inner")
            .where(F.col(value) == F.col("_best")).drop("_best"))
