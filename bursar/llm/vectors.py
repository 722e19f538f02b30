"""Near duplicates among embedding vectors, by the signs of random projections.

A vector's bucket in one table is given by the sides of a few random
hyperplanes on which it lies. Vectors at a small angle agree on most sides, so
they share a bucket in at least one of several tables with a chosen
probability. Which of them link is then decided by their exact cosine.

The number of hyperplanes grows with the logarithm of the number of vectors, so
that a bucket holds few unrelated vectors at any size; the number of tables
follows from it and from the chosen probability.

Large groups are never compared pair by pair:

* equal vectors are one vector with a number of copies;
* vectors within half the linking angle of the same vector form a ball, and all
  of them link with each other;
* only vectors of different balls that share a bucket are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.llm.tiles import meetings, tiles
from bursar.operators.components import connected_components
from bursar.operators.lineage import stage_table

COSINE = 0.9
# The probability that two vectors at exactly the linking angle share a bucket. Closer ones are found more surely.
RECALL = 0.95
# Buckets outnumber the vectors by two to this power.
SPARE_BITS = 4
SEED = 20_240_229
# So many numbers of each side are multiplied at once.
CELLS = 1 << 21


def tables_and_bits(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """How many tables there are for so many vectors, and how many hyperplanes each has."""
    bits = math.ceil(math.log2(max(2, vectors))) + SPARE_BITS
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - agree)), bits


@cache
def hyperplanes(dimensions: int, number: int) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((dimensions, number))


def directions(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """The vectors at length 1 in double precision, one a row; short ones are filled up with zeros."""
    out = np.zeros((len(vectors), dimensions))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True, initial=0)  # first, so that squares of very large or small numbers stay finite
    return out / np.sqrt(np.einsum("ij,ij->i", out, out))[:, None]


def cosines(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosines of rows ``a`` of ``x`` and rows ``b`` of ``y``, all of length 1; few rows at a time if they are long."""
    step = max(1, CELLS // x.shape[1])
    return np.concatenate([np.empty(0)] + [np.einsum("ij,ij->i", x[a[i:i + step]], y[b[i:i + step]]) for i in range(0, len(a), step)])


def buckets(units: np.ndarray, number: int, bits: int) -> np.ndarray:
    """Each vector's bucket in every table; buckets of different tables differ."""
    sides = (units @ hyperplanes(units.shape[1], number * bits) > 0).reshape(len(units), number, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64)) * number + np.arange(number)


def bucket_rows(distinct: DataFrame, dimensions: int, number: int, bits: int) -> DataFrame:
    """One row (id, bucket) for every vector and table."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                some = batch.iloc[start:start + 1000]
                yield pd.DataFrame({"id": some["id"], "buckets": list(buckets(directions(some["vector"], dimensions), number, bits))})

    return distinct.select("id", "vector").mapInPandas(read, "id long, buckets array<long>").select("id", F.explode("buckets").alias("bucket"))


def close_pairs(pairs: DataFrame, distinct: DataFrame, dimensions: int, cosine: float) -> DataFrame:
    """Those of ``pairs`` (id, hub) whose vectors have at least this cosine."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = np.arange(len(batch))
            found = cosines(directions(batch["vector"], dimensions), directions(batch["hub_vector"], dimensions), every, every)
            yield batch.loc[found >= cosine, ["id", "hub"]]

    pairs = pairs.join(distinct.select("id", "vector"), "id")
    return pairs.join(distinct.select(F.col("id").alias("hub"), F.col("vector").alias("hub_vector")), "hub").mapInPandas(keep, "id long, hub long")


def links_between(members: DataFrame, details: DataFrame, dimensions: int, number: int, bits: int, cosine: float) -> DataFrame:
    """Links of vectors in different balls: per vector and tile ``id``, ``n`` linked vectors and ``near``, a vector that links lead to.

    ``members`` has bucket, id and asks; ``details`` id, ball, copies and vector. A pair that shares several buckets
    counts in the first of them.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, pairs in meetings(batches):
            ids, ball, copies, asks = (rows[x].to_numpy() for x in ("id", "ball", "copies", "asks"))
            table, units = rows["bucket"].to_numpy() % number, directions(rows["vector"], dimensions)
            n, low = np.zeros(len(rows), np.int64), ids.copy()
            for a, b in pairs:
                apart = ball[a] != ball[b]
                a, b = a[apart], b[apart]
                linked = cosines(units, units, a, b) >= cosine
                a, b = a[linked], b[linked]
                if not len(a):
                    continue
                some, place = np.unique(np.concatenate([a, b]), return_inverse=True)
                found = buckets(units[some], number, bits)
                first = np.concatenate([(found[x] == found[y]).argmax(axis=1) for x, y in zip(
                    np.array_split(place[:len(a)], len(a) // 4096 + 1), np.array_split(place[len(a):], len(a) // 4096 + 1), strict=True)])
                a, b = a[first == table[a]], b[first == table[a]]
                np.add.at(n, a, copies[b])
                once = ~asks[b]  # one that asks too gets its count when it asks
                np.add.at(n, b[once], copies[a[once]])
                _spread(low, ids, a, b)
            yield pd.DataFrame({"id": ids, "n": n, "near": low})[(n > 0) | (low != ids)]

    return tiles(members, details).mapInPandas(compare, "id long, n long, near long")


def _spread(low: np.ndarray, ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every link the smallest id that links between these rows lead to."""
    while True:
        least = np.minimum(low[a], low[b])
        if (low[a] == least).all() and (low[b] == least).all():
            return
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """Links between vectors with at least this cosine: one row per row of ``vectors`` (vec_id, embedding).

    Returns ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept`` (whether that is its own). Every link found is a true one.

    Vectors that are null, empty or zero, or that hold null or non-finite
    numbers, link with nothing. A vector shorter than the longest is filled up
    with zeros. Repeated rows are copies that link with each other. A row
    without an id links like others and isn't kept; a component without any id
    has none. Other columns are ignored.
    """
    usable = (F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
              & F.exists("embedding", lambda x: x != 0))
    digest = [F.when(usable, F.xxhash64("embedding")).alias("digest"), F.when(usable, F.xxhash64(F.lit(1), "embedding")).alias("digest2")]
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", *digest)
    same = ["digest", "digest2"]
    distinct = stage_table(rows.where("digest IS NOT NULL").groupBy(*same)
                           .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("embedding").alias("vector"))
                           .withColumn("id", F.monotonically_increasing_id()))
    count, dimensions = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    number, bits = tables_and_bits(count, cosine, recall)

    entries = bucket_rows(distinct, dimensions, number, bits)
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("hub")).where("size > 1")
    placed = stage_table(entries.join(shared.drop("size"), "bucket"))
    # half the linking angle, and a little less for rounding
    inside = math.cos(math.acos(cosine) / 2) + 1e-9
    hubs = close_pairs(placed.where("id != hub").select("id", "hub").distinct(), distinct, dimensions, inside)
    balls = hubs.groupBy("id").agg(F.min("hub").alias("ball"))
    details = stage_table(distinct.join(balls, "id", "left").withColumn("ball", F.coalesce("ball", "id")))

    inside_bucket = placed.select("bucket", "id").join(details.select("id", "ball"), "id")
    main = (inside_bucket.groupBy("bucket", "ball").agg(F.count("*").alias("n")).groupBy("bucket")
            .agg(F.max_by("ball", F.struct("n", "ball")).alias("main"), F.count("*").alias("balls")).where("balls > 1"))
    members = inside_bucket.join(main, "bucket").select("bucket", "id", (F.col("ball") != F.col("main")).alias("asks"))
    between = stage_table(links_between(members, details.select("id", "ball", "copies", "vector"), dimensions, number, bits, cosine))

    links = between.select(F.col("id").alias("a"), F.col("near").alias("b")).unionByName(details.select(F.col("id").alias("a"), F.col("ball").alias("b")))
    component = F.coalesce("component", "id").alias("component")
    found = details.join(connected_components(links), "id", "left").select("id", "ball", "least", *same, component)
    least = found.groupBy("component").agg(F.min("least").alias("component_id"))
    in_ball = details.groupBy("ball").agg(F.sum("copies").alias("in_ball"))
    outside = between.groupBy("id").agg(F.sum("n").alias("outside"))
    known = (found.join(least, "component").join(in_ball, "ball").join(outside, "id", "left")
             .select(*same, (F.col("in_ball") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links"), "component_id"))
    alone = F.col("digest").isNull()
    component_id = F.when(alone, F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.drop("embedding").join(known, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the smallest id that links lead to."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
