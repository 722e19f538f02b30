"""Stream sources over delivered Parquet files."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from bursar.sources.schemas import SCHEMAS


def stream_path(spark: SparkSession, table: str, path: str) -> str:
    """A path a file stream source can watch.

    File sources watch folders. A path naming one file becomes a glob that
    matches exactly that file, so a single delivery can drive the stream too.
    Spark lists the path, so it may be on any storage that Spark reads.
    """
    files = spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
    if len(files) == 1 and unquote(urlsplit(files[0]).path).endswith(urlsplit(path).path):
        folder, _, name = path.rpartition("/")
        return f"{folder}/[{name[0]}]{name[1:]}" if folder else f"[{name[0]}]{name[1:]}"
    return path


def read_stream(spark: SparkSession, table: str, path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of ``table`` delivered at ``path`` (folder or file), in file order."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, table, path))
