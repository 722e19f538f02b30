"""Finding, for every row, the latest earlier row of its group that holds a value.

This is an as-of join of a table with itself, or of two tables put one below
the other. Rows are dealt to range partitions by group and order, so a group of any
size spans several of them. Each partition answers from its own rows, and what
it lacks comes from the last value of the ones before it, a table with one row
for each group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.operators.lineage import stage_table


def with_last_value(df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the latest non-null ``value`` of the same group before each row, null if there is none.

    ``order`` must be total within a group, and neither it nor ``group`` null.
    A row's own value is for the rows after it.
    """
    placed = df.withColumn("_value", value).repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id())
    placed = stage_table(placed)  # so that every reader sees the same partitions
    here = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    held = F.when(F.col("_value").isNotNull(), F.struct(*order, "_value"))
    lasts = placed.groupBy(*group, "_part").agg(F.max(held).alias("_last"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*group, "_part", F.last("_last", ignorenulls=True).over(before)["_value"].alias("_carried"))
    own = placed.withColumn("_own", F.last("_value", ignorenulls=True).over(here))
    return own.join(carried, [*group, "_part"]).select(*df.columns, F.coalesce("_own", "_carried").alias(name))
