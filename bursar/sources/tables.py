"""Typed table loading.

``read_table`` reads one Parquet table with its declared schema. The file's own
schema is compared first (a footer read, no data scan), and any difference in
column names or types fails the job instead of being coerced or silently
filled with NULLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursar.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored file does not have the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    return declared.simpleString() == found.simpleString()


def check_schema(name: str, found: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``found`` has exactly the declared columns."""
    declared = SCHEMAS[name]
    want = [(f.name, f.dataType) for f in declared.fields]
    have = [(f.name, f.dataType) for f in found.fields]
    if len(want) != len(have) or any(
            wn != hn or not _same_type(wt, ht) for (wn, wt), (hn, ht) in zip(want, have)):
        raise SchemaMismatch(
            f"{name}: declared {declared.simpleString()} but the file holds {found.simpleString()}")


def read_table(spark: SparkSession, data_dir: str, name: str, verify: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Every file of a table is checked, so a file that lacks a column isn't
    read as NULLs.
    """
    path = table_path(data_dir, name)
    if verify:
        whole = spark.read.parquet(path)
        files = whole.inputFiles()
        for schema in [whole.schema] if len(files) < 2 else (spark.read.parquet(f).schema for f in files):
            check_schema(name, schema)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def register_tables(spark: SparkSession, data_dir: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """Read each table with its declared schema and register it as a temporary view."""
    frames = {}
    for name in names:
        df = read_table(spark, data_dir, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def load_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the twelve typed tables and report their sizes.

    One row per table: rows read (repeated rows included) and rows whose first
    column is NULL. A file whose columns or types differ from the declaration
    raises ``SchemaMismatch`` before anything is scanned.
    """
    frames = register_tables(spark, data_dir)
    parts = []
    for name, df in frames.items():
        first: Column = F.col(df.columns[0])
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(first.isNull()).alias("null_first"),
        ))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect): rows and NULL first columns per table.
LOAD_TYPED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {SCHEMAS[name].fields[0].name} IS NULL) AS null_first FROM {name}"
    for name in TABLE_NAMES)
