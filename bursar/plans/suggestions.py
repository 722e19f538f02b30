"""Reading suggestions: what the readers of a book borrowed most often as well.

Two books are as close as the number of readers they share. A keen reader has
very many pairs of books, so pairs aren't sent through the cluster one by one.
Books are numbered and cut into blocks. What travels are lists of a reader's
books in two blocks, and one task counts all pairs between these blocks in a
small matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.operators.keys import assign_keys
from bursar.operators.lineage import stage_table
from bursar.operators.relational import in_even_parts
from bursar.sources.tables import read_table

SUGGESTIONS = 5
BLOCK = 1024
# About so many lists are counted in one matrix; more readers than that are dealt over several.
LISTS = 1 << 20


def shared_readers(lists: DataFrame, block: int) -> DataFrame:
    """Numbers of shared readers (a, b, readers) for books a < b, from lists of a reader's books in two blocks.

    ``lists`` has ``low``, ``high`` (blocks), ``part``, and the places of the
    reader's books in them, ``own`` and ``others``. A pair comes once a part.
    """
    def pairs(key: tuple[int, int, int], counts: np.ndarray) -> pd.DataFrame:
        a, b = np.nonzero(np.triu(counts, 1) if key[0] == key[1] else counts)
        return pd.DataFrame({"a": a + key[0] * block, "b": b + key[1] * block, "readers": counts[a, b]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, counts = None, np.zeros((0, 0), np.int64)
        for batch in batches:
            for key, rows in batch.groupby(["low", "high", "part"]):
                if key != now:
                    if now:
                        yield pairs(now, counts)
                    now, counts = key, np.zeros((block, block), np.int64)
                for own, others in zip(rows["own"], rows["others"], strict=True):
                    counts[own[:, None], others] += 1
        if now:
            yield pairs(now, counts)

    key = ["low", "high", "part"]
    return lists.repartition(*key).sortWithinPartitions(*key).mapInPandas(count, "a long, b long, readers long")


def also_borrowed(loans: DataFrame, k: int = SUGGESTIONS, block: int = BLOCK, lists: int = LISTS) -> DataFrame:
    """For each book, the ``k`` books with which it shares the most readers, ties by the smaller id.

    Borrowing a book again counts once; loans without a reader or a book are
    left out. Books that share no reader with another have no row. ``block``
    and ``lists`` set the size of a task, not the result.
    """
    lent = stage_table(loans.select("subscriber_id", "book_id").dropna().distinct())
    books = stage_table(assign_keys(lent.select("book_id").distinct(), ["book_id"], 0, "number"))
    shelves = stage_table(lent.join(books, "book_id")
                          .groupBy("subscriber_id", F.floor(F.col("number") / block).alias("block"))
                          .agg(F.collect_list((F.col("number") % block).cast("int")).alias("books")))
    parts = 1 + shelves.count() // lists
    low = shelves.select("subscriber_id", F.col("block").alias("low"), F.col("books").alias("own"))
    high = shelves.select("subscriber_id", F.col("block").alias("high"), F.col("books").alias("others"))
    both = (low.join(high, "subscriber_id").where("low < high OR (low = high AND size(own) > 1)")
            .select("low", "high", F.pmod(F.xxhash64("subscriber_id"), F.lit(parts)).alias("part"), "own", "others"))
    counted = stage_table(shared_readers(both, block))
    pairs = counted.count()
    shared = in_even_parts(counted, pairs, "a", "b").groupBy("a", "b").agg(F.sum("readers").alias("readers"))

    ways = F.array(F.struct(F.col("a").alias("of"), F.col("b").alias("other")), F.struct(F.col("b").alias("of"), F.col("a").alias("other")))
    best = Window.partitionBy("of").orderBy(F.desc("readers"), "other")
    near = in_even_parts(shared.select(F.explode(ways).alias("way"), "readers").select("way.*", "readers"), 2 * pairs, "of")
    ranked = near.withColumn("rank", F.row_number().over(best))
    return (ranked.where(F.col("rank") <= k)
            .join(books.select(F.col("number").alias("of"), "book_id"), "of")
            .join(books.select(F.col("number").alias("other"), F.col("book_id").alias("other_book_id")), "other")
            .select("book_id", "rank", "other_book_id", "readers"))


def library_also_borrowed(spark: SparkSession, data_dir: str, k: int = SUGGESTIONS) -> DataFrame:
    """Reading suggestions for every book in the lending history."""
    return also_borrowed(read_table(spark, data_dir, "loans"), k)


# Reference SQL (DuckDB dialect), for five suggestions a book.
ALSO_BORROWED_SQL = """
WITH lent AS (SELECT DISTINCT subscriber_id, book_id FROM loans WHERE subscriber_id IS NOT NULL),
shared AS (
    SELECT a.book_id, b.book_id AS other_book_id, count(*) AS readers
    FROM lent a JOIN lent b ON a.subscriber_id = b.subscriber_id AND a.book_id <> b.book_id
    GROUP BY a.book_id, b.book_id)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY readers DESC, other_book_id) AS rank, other_book_id, readers
FROM shared QUALIFY rank <= 5
"""
