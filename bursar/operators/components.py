"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.operators.lineage import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id of ``links`` (a, b): ``id`` and ``component``.

    Links are rewired in turns until each leads to its component's smallest
    id: all larger neighbours of an id to its smallest neighbour, then all
    smaller ones likewise. This takes about as many turns as the logarithm of
    the number of ids. Every turn is written to the shared folder. Ids without
    a link to another are not returned.
    """
    links = stage_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                            F.col("least").alias("b"))
        links = stage_table(small.where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
