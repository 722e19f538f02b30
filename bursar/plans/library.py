"""Lending-library reports: cheap titles, living authors, dearest books, loans, free shelves.

``loans`` is the large, skewed side (popular books are lent very often). Loans
are reduced to one row per book by a grouped count before they meet
``books``, so a popular book costs one row in every later join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.operators.dependencies import dependencies
from bursar.operators.relational import group_max_rows
from bursar.sources.tables import read_table

DETECTIVES = "Детективы"  # the genre of the living-authors report: detective stories


def titles_under(books: DataFrame, limit=100000) -> DataFrame:
    """Distinct titles of books costing strictly less than ``limit``, in binary order."""
    return (books.where(F.col("title").isNotNull() & (F.col("cost") < F.lit(limit)))
            .select("title").distinct().orderBy("title"))


def living_authors(books: DataFrame, genre: str = DETECTIVES) -> DataFrame:
    """Living authors (no book row with a death date) and their number of books in ``genre``."""
    per_author = (books.where(F.col("author_id").isNotNull())
                  .groupBy("author_id")
                  .agg(F.count("author_died").alias("_died"),
                       F.count_if(F.col("genre") == genre).alias("books"),
                       F.min("author_name").alias("author_name")))
    return (per_author.where((F.col("_died") == 0) & (F.col("books") > 0))
            .select("author_id", "author_name", "books")
            .orderBy(F.desc("books"), "author_id"))


def living_authors_as_written(books: DataFrame) -> DataFrame:
    """The legacy report: genres starting with K to T, authors grouped by name."""
    sel = books.where(F.col("author_died").isNull() & F.col("genre").rlike("^[K-T]"))
    return sel.groupBy("author_name").agg(F.count(F.lit(1)).alias("books"))


def dearest_books(books: DataFrame) -> DataFrame:
    """The most expensive books of each author in each genre, ties kept."""
    b = books.where(F.col("author_id").isNotNull() & F.col("genre").isNotNull()
                    & F.col("cost").isNotNull())
    top = group_max_rows(b, ["author_id", "genre"], "cost")
    return (top.select("genre", "author_id", "author_name", "book_id", "title", "cost")
            .orderBy("genre", "author_name", F.asc_nulls_last("title"), "book_id"))


def _loans_per_book(loans: DataFrame) -> DataFrame:
    return loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("_loans"))


def loans_by_genre(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Per genre: loans and distinct books lent (loans of unknown books ignored)."""
    per_book = _loans_per_book(loans).join(books.select("book_id", "genre"), "book_id")
    return (per_book.groupBy("genre")
            .agg(F.sum("_loans").alias("loans"), F.count(F.lit(1)).alias("distinct_books")))


def loans_by_genre_as_written(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Loans per genre and title, namesake titles merged."""
    per_book = _loans_per_book(loans).join(books.select("book_id", "genre", "title"), "book_id")
    return per_book.groupBy("genre", "title").agg(F.sum("_loans").alias("loans"))


def loans_by_genre_approx(books: DataFrame, loans: DataFrame, lg_k: int = 14) -> DataFrame:
    """Loans per genre with a sketch-based distinct-book estimate.

    One pass over the loans joined to the book's genre; distinct books are
    estimated with HLL sketches merged across tasks (exact list mode for
    small genres, about 0.8% relative error at the default size for large
    ones), so no shuffle of loans by book is needed.
    """
    j = loans.select("book_id").join(books.select("book_id", "genre"), "book_id")
    return (j.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("book_id", lg_k)).cast("double")
                  .alias("distinct_books_estimate")))


def section_occupancy(sections: DataFrame, books: DataFrame, loans: DataFrame) -> DataFrame:
    """Per section: books placed, of them on loan now, present, and whether over the limit."""
    out_now = loans.where(F.col("returned_on").isNull()).select("book_id").distinct()
    placed = (books.where(F.col("section_id").isNotNull())
              .select("book_id", "section_id")
              .join(out_now.withColumn("_out", F.lit(1)), "book_id", "left"))
    counts = placed.groupBy("section_id").agg(
        F.count(F.lit(1)).alias("placed"), F.count("_out").alias("on_loan"))
    s = sections.join(counts, "section_id", "left")
    placed_c = F.coalesce(F.col("placed"), F.lit(0))
    on_loan = F.coalesce(F.col("on_loan"), F.lit(0))
    present = placed_c - on_loan
    return s.select(
        "section_id", "rack_name", "section_no", "max_count",
        placed_c.alias("placed"), on_loan.alias("on_loan"), present.alias("present"),
        F.coalesce(F.col("max_count") < present, F.lit(False)).alias("over_limit"))


def free_sections(sections: DataFrame, books: DataFrame, loans: DataFrame) -> DataFrame:
    """Sections with free slots now: no limit set, or fewer books present than the limit."""
    occ = section_occupancy(sections, books, loans)
    free = occ.where(F.col("max_count").isNull() | (F.col("max_count") > F.col("present")))
    return free.select("section_id", "rack_name", "section_no", "max_count", "present",
                       (F.col("max_count") - F.col("present")).alias("free_slots"))


def free_sections_as_written(sections: DataFrame) -> DataFrame:
    """The legacy report: sections whose limit is not set."""
    return sections.where(F.col("max_count").isNull()).select("section_id", "rack_name", "section_no")


# --- jobs over a data folder --------------------------------------------------------

def library_titles_under(spark: SparkSession, data_dir: str, limit=100000) -> DataFrame:
    return titles_under(read_table(spark, data_dir, "books"), limit)


def library_living_authors(spark: SparkSession, data_dir: str, genre: str = DETECTIVES) -> DataFrame:
    return living_authors(read_table(spark, data_dir, "books"), genre)


def library_living_authors_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return living_authors_as_written(read_table(spark, data_dir, "books"))


def library_dearest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return dearest_books(read_table(spark, data_dir, "books"))


def library_loans_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans_by_genre(read_table(spark, data_dir, "books"), read_table(spark, data_dir, "loans"))


def library_loans_by_genre_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans_by_genre_as_written(read_table(spark, data_dir, "books"),
                                     read_table(spark, data_dir, "loans"))


def approx_loans_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans_by_genre_approx(read_table(spark, data_dir, "books"),
                                 read_table(spark, data_dir, "loans"))


def library_section_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    occ = section_occupancy(read_table(spark, data_dir, "sections"),
                            read_table(spark, data_dir, "books"),
                            read_table(spark, data_dir, "loans"))
    return occ.select("section_id", "max_count", "placed", "on_loan", "present", "over_limit")


def library_free_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return free_sections(read_table(spark, data_dir, "sections"),
                         read_table(spark, data_dir, "books"),
                         read_table(spark, data_dir, "loans"))


def library_free_sections_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return free_sections_as_written(read_table(spark, data_dir, "sections"))


# --- reference SQL (DuckDB dialect) -------------------------------------------------

def library_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the flat book catalogue determine others, and so how to split it into tables."""
    return dependencies(read_table(spark, data_dir, "books"), "book_id")


TITLES_UNDER_SQL = """
SELECT DISTINCT title FROM books WHERE title IS NOT NULL AND cost < 100000 ORDER BY title
"""

LIVING_AUTHORS_SQL = """
SELECT author_id, min(author_name) AS author_name, count(*) FILTER (WHERE genre = 'Детективы') AS books
FROM books WHERE author_id IS NOT NULL
GROUP BY author_id
HAVING count(author_died) = 0 AND count(*) FILTER (WHERE genre = 'Детективы') > 0
ORDER BY books DESC, author_id
"""

LIVING_AUTHORS_AS_WRITTEN_SQL = """
SELECT author_name, count(*) AS books FROM books
WHERE author_died IS NULL AND regexp_matches(genre, '^[K-T]')
GROUP BY author_name
"""

DEAREST_BOOKS_SQL = """
SELECT genre, author_id, author_name, book_id, title, cost FROM books b
WHERE author_id IS NOT NULL AND genre IS NOT NULL AND cost IS NOT NULL
  AND cost = (SELECT max(cost) FROM books m WHERE m.author_id = b.author_id AND m.genre = b.genre)
ORDER BY genre, author_name, title NULLS LAST, book_id
"""

LOANS_BY_GENRE_SQL = """
SELECT b.genre, count(*) AS loans, count(DISTINCT l.book_id) AS distinct_books
FROM loans l JOIN books b ON b.book_id = l.book_id GROUP BY b.genre
"""

LOANS_BY_GENRE_AS_WRITTEN_SQL = """
SELECT b.genre, b.title, count(*) AS loans
FROM loans l JOIN books b ON b.book_id = l.book_id GROUP BY b.genre, b.title
"""

SECTION_OCCUPANCY_SQL = """
WITH out_now AS (SELECT DISTINCT book_id FROM loans WHERE returned_on IS NULL),
c AS (SELECT b.section_id, count(*) AS placed, count(o.book_id) AS on_loan
      FROM books b LEFT JOIN out_now o ON o.book_id = b.book_id
      WHERE b.section_id IS NOT NULL GROUP BY b.section_id)
SELECT s.section_id, s.max_count, coalesce(placed, 0) AS placed, coalesce(on_loan, 0) AS on_loan,
       coalesce(placed, 0) - coalesce(on_loan, 0) AS present,
       coalesce(s.max_count < coalesce(placed, 0) - coalesce(on_loan, 0), false) AS over_limit
FROM sections s LEFT JOIN c ON c.section_id = s.section_id
"""

FREE_SECTIONS_SQL = """
WITH out_now AS (SELECT DISTINCT book_id FROM loans WHERE returned_on IS NULL),
p AS (SELECT b.section_id, count(*) AS present FROM books b
      WHERE b.section_id IS NOT NULL AND b.book_id NOT IN (SELECT book_id FROM out_now)
      GROUP BY b.section_id)
SELECT s.section_id, s.rack_name, s.section_no, s.max_count, coalesce(p.present, 0) AS present,
       s.max_count - coalesce(p.present, 0) AS free_slots
FROM sections s LEFT JOIN p ON p.section_id = s.section_id
WHERE s.max_count IS NULL OR s.max_count > coalesce(p.present, 0)
"""

FREE_SECTIONS_AS_WRITTEN_SQL = """
SELECT section_id, rack_name, section_no FROM sections WHERE max_count IS NULL
"""
