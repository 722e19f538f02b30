"""Consecutive key assignment without a single-partition window.

Rows are range-partitioned on a total order, each partition is numbered
locally, and partition offsets come from a table with one row per partition.
Reruns give the same keys because the order is total, unlike
``monotonically_increasing_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.operators.lineage import cut_lineage


def assign_keys(df: DataFrame, order: Sequence[str | Column], start: Column | int,
                name: str) -> DataFrame:
    """Add column ``name`` = ``start, start + 1, ...`` following ``order`` (which must be total).

    ``start`` may be a literal or a scalar column (for example one above the
    current maximum key).
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy("_part").orderBy(*order_cols)
    # materialised once: the rows feed both the numbering and the partition sizes
    ranged = cut_lineage(ranged.withColumn("_local", F.row_number().over(local)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: the offsets table is bounded by the partition count
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = F.lit(start) if isinstance(start, int) else start
    out = ranged.join(F.broadcast(offsets), "_part")
    return (out.withColumn(name, (start_col + F.col("_off") + F.col("_local") - 1).cast("bigint"))
            .drop("_part", "_local", "_off"))


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``group`` following ``order`` (which must be total).

    Equivalent to ``row_number`` over a window per group, without sorting a
    large group in one task: rows are range-partitioned on ``group + order``
    (a large group spans several partitions), numbered per (group, partition),
    and offset by the sizes of the group's earlier partitions, a table with at
    most one row per group and partition.
    """
    cols = [F.col(c) for c in list(group) + list(order)]
    ranged = cut_lineage(df.repartitionByRange(*cols).withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy(*group, "_part").orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    sizes = ranged.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    out = numbered.join(offsets, list(group) + ["_part"])
    return out.withColumn(name, F.col("_off") + F.col("_local")).drop("_part", "_local", "_off")


def total_before(df: DataFrame, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before each one in ``order`` (which must be total)."""
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_sum"))
    offsets = totals.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_off"))
    own = F.coalesce(F.sum(value).over(local), F.lit(0))
    return (ranged.withColumn("_own", own).join(offsets, "_part")
            .withColumn(name, F.col("_off") + F.col("_own")).drop("_part", "_own", "_off"))
