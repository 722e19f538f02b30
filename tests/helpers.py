"""Small helpers for building test frames and comparing results."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from bursar.sources.schemas import SCHEMAS


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """A frame of ``table``'s declared schema from plain tuples."""
    return spark.createDataFrame(rows, SCHEMAS[table])


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def rows_of(df: DataFrame, *order: str) -> list[dict]:
    out = [r.asDict() for r in df.collect()]
    if order:
        out.sort(key=lambda r: tuple((r[c] is None, r[c]) for c in order))
    return out


def close(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is b
    return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
