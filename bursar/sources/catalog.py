"""Business tables as catalog tables: created empty with their declared types, filled, and dropped again.

Each run makes its own database below the checkpoint folder, so it never meets
tables of an earlier run, and dropping it removes only what the run made.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.operators.lineage import stage_table
from bursar.session import work_path
from bursar.sources.ingest import CHANGE_LOG_SCHEMA
from bursar.sources.schemas import SCHEMAS
from bursar.sources.tables import read_table, table_path


@contextmanager
def own_database(spark: SparkSession) -> Iterator[str]:
    """A new database for as long as the block runs; its tables are dropped with it."""
    name = f"bursar_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work_path(spark, 'database')}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def column_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table: its place, type and number of filled rows."""
    counts = table.agg(*[F.count(c).alias(c) for c in table.columns])
    columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                                 F.lit(f.dataType.simpleString()).alias("column_type"), F.col(f.name).alias("filled"))
                        for i, f in enumerate(table.schema.fields, 1)])
    return counts.select(F.lit(name).alias("table_name"), F.inline(columns))


def fill_and_describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all tables empty, fill them from the raw files, describe their columns, and drop them.

    Returns ``table_name``, ``column_name``, ``position`` (from 1),
    ``column_type`` and ``filled``, the rows with a value in that column.
    """
    changes = spark.read.schema(CHANGE_LOG_SCHEMA).parquet(table_path(data_dir, "activity_changes"))
    raw = {name: read_table(spark, data_dir, name) for name in SCHEMAS} | {"activity_changes": changes}
    with own_database(spark) as database:
        reports = []
        for name, rows in raw.items():
            table = f"{database}.{name}"
            spark.catalog.createTable(table, source="parquet", schema=rows.schema)
            rows.write.insertInto(table)
            reports.append(column_report(spark.table(table), name))
        return stage_table(reduce(DataFrame.unionByName, reports))
