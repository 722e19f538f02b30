"""Lineage cutting for iterative jobs.

Two ways, both writing below the session's shared checkpoint folder so a
lost executor re-reads files instead of replaying earlier steps:

* ``cut_lineage`` checkpoints a frame. Used for the levels of one loop
  (tree walks, roll-ups), which all derive from one fixed input.
* ``stage_table`` writes a Parquet table and continues from a plain scan of
  it. Used between chained changes (waves of a change log): a checkpointed
  frame keeps its origin plan's statistics and constraints, which would grow
  with every chained step and make planning ever slower; a re-read table
  starts clean and its size is known to the planner.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from bursar.session import checkpoint_root

# Spark's setting for deleting a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return the re-read frame."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df: DataFrame, *more: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder below the checkpoint folder and read it back.

    Once the table is written, nothing reads the shuffle files behind it any
    more. Spark deletes them at once instead of when the driver next collects
    garbage, so a chain of steps needs the disk space of its largest one.
    Frames in ``more`` are added to the same table one after another, each with the disk space that the one before has freed.
    """
    return _write(_new_folder(df), df, *more)


@contextmanager
def passing_table(df: DataFrame) -> Iterator[DataFrame]:
    """``stage_table`` for a large table that only the steps inside the ``with`` block read; then its folder is removed."""
    path = _new_folder(df)
    try:
        yield _write(path, df)
    finally:
        sc = df.sparkSession.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


def _new_folder(df: DataFrame) -> str:
    return f"{checkpoint_root(df.sparkSession)}/bursar-stages/{uuid.uuid4().hex}"


def _write(path: str, *parts: DataFrame) -> DataFrame:
    spark = parts[0].sparkSession
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        for part in parts:
            part.write.mode("append").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(parts[0].schema).parquet(path)
