"""Giving books without a place a section with a free slot.

Books are numbered and sections take up ranges of these numbers, each as many
as it has free slots. The section of a book is then the last one that starts
at or before its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.operators.asof import with_last_value
from bursar.operators.keys import assign_keys, total_before
from bursar.session import work_path
from bursar.sources.tables import read_table


def free_slots(sections: DataFrame, books: DataFrame) -> DataFrame:
    """Sections with room for more books, and for how many; books out on loan keep their slot."""
    placed = books.where("section_id is not null").groupBy("section_id").agg(F.count("*").alias("placed"))
    return (sections.where("max_count is not null").join(placed, "section_id", "left")
            .select("section_id", (F.col("max_count") - F.coalesce("placed", F.lit(0))).alias("free")).where("free > 0"))


def place_books(books: DataFrame, sections: DataFrame) -> DataFrame:
    """The books without a section, by ascending id, in the free slots of the sections, by ascending id.

    Books beyond the last slot go to the first section without a limit, and
    stay without a place if there is none.
    """
    numbered = assign_keys(books.where("section_id is null").drop("section_id"), ["book_id"], 0, "number")
    starts = total_before(free_slots(sections, books), ["section_id"], "free", "number")
    section = F.struct("section_id", (F.col("number") + F.col("free")).alias("end"))
    rows = (numbered.withColumn("is_book", F.lit(True))
            .unionByName(starts.select("number", section.alias("section"), F.lit(False).alias("is_book")), allowMissingColumns=True)
            .withColumn("library", F.lit(0)))
    found = with_last_value(rows, ["library"], ["number", "is_book"], F.col("section"), "last_section").where("is_book")
    unlimited = sections.where("max_count is null").agg(F.min("section_id")).scalar()
    placed = F.when(F.col("number") < F.col("last_section.end"), F.col("last_section.section_id")).otherwise(unlimited)
    return found.withColumn("section_id", placed).select(books.columns)


def library_place_books(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the books table with every book's section, and return the books placed with their sections."""
    books = read_table(spark, data_dir, "books")
    path = out_path or work_path(spark, "books")
    placed = place_books(books, read_table(spark, data_dir, "sections")).withColumn("newly_placed", F.lit(True))
    before = books.where("section_id is not null").withColumn("newly_placed", F.lit(False))
    before.unionByName(placed).write.partitionBy("newly_placed").parquet(path)
    stored = spark.read.schema(before.schema).parquet(path)
    return stored.where("newly_placed").select("book_id", "section_id")


# Reference SQL (DuckDB dialect).
PLACE_BOOKS_SQL = """
WITH slots AS (
    SELECT s.section_id, s.max_count - count(b.book_id) AS free
    FROM sections s LEFT JOIN books b ON b.section_id = s.section_id
    WHERE s.max_count IS NOT NULL GROUP BY s.section_id, s.max_count HAVING s.max_count > count(b.book_id)),
ranges AS (SELECT section_id, sum(free) OVER (ORDER BY section_id) AS stop, stop - free AS start FROM slots),
unplaced AS (SELECT book_id, row_number() OVER (ORDER BY book_id) - 1 AS number FROM books WHERE section_id IS NULL)
SELECT book_id, coalesce(r.section_id, (SELECT min(section_id) FROM sections WHERE max_count IS NULL)) AS section_id
FROM unplaced LEFT JOIN ranges r ON number >= r.start AND number < r.stop
"""
