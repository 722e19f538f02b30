"""Joining documents whose word shingles overlap: an exact Jaccard join by partition and enumeration.

Two sets link if the intersection is at least a given percentage of the
union; then few shingles are in one set only. Sets of about equal size agree
on a number of partitions of all shingles that is one more than there can be
such shingles, so at least one partition is the same in both. Each set is
given a signature for every partition's part of it; linked sets share one.

Signatures alone say little where a part is empty, so there are some more
partitions than needed, and empty parts have signatures only for sets that
have more of them than that.

Groups of copies are never paired with themselves:

* equal sets are represented by one document;
* all sets with a signature are first compared with one of them, and linked
  sets form components;
* only signatures whose sets are still in different components are gone
  through, against a small sketch of each set that rules out most pairs;
* what remains is compared by its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.llm.shingles import scramble, shingle_sets
from bursar.llm.tables import documents, without
from bursar.operators.components import connected_components
from bursar.operators.lineage import passing_table, stage_table

WIDTH = 4
PERCENT = 85
# What the corpus's preparation takes for near copies: shingles of five words, a similarity of 0.8.
NEAR_COPY_WIDTH, NEAR_COPY_PERCENT = 5, 80
CELLS = 1024
# Sets with one signature are gone through by so many at a time.
SLICE = 4096
# A set's signatures are dealt to so many columns. Sets are grouped by one column at a time, so that only its signatures are on the move.
SIGNATURES = [f"signatures{i}" for i in range(8)]


def most_apart(sizes: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many elements two linked sets of this total size can have in one of them only."""
    return (100 - percent) * sizes // (100 + percent)


@cache
def bands(percent: int) -> np.ndarray:
    """First sizes of size bands; linked sets are in the same band or in neighbouring ones."""
    found = [1]
    while found[-1] < 1 << 40:
        found.append(found[-1] * 100 // percent + 1)
    return np.array(found)


@cache
def partitions(band: int, percent: int) -> tuple[int, int]:
    """For sets of a band and the one below: the number of partitions, and how many of them may be empty."""
    edges = bands(percent)
    needed = int(most_apart(2 * (int(edges[band + 1]) - 1), percent)) + 1
    smallest = int(edges[max(0, band - 1)])
    if needed == 1:
        return 1, 0
    spare = 1 + int(2 * needed * np.exp(-smallest / needed))  # twice as many as are empty on average
    return needed + spare, spare


def signatures(found: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a sorted set of hashes, for its size band and the next."""
    if not len(found):
        return np.empty(0, np.int64)
    band = int(np.searchsorted(bands(percent), len(found), "right")) - 1
    spread = scramble(found)
    out = []
    for of in (band, band + 1):
        number, spare = partitions(of, percent)
        part = (found >> np.uint64(32)) * np.uint64(number) >> np.uint64(32)  # in order, as the set is
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        own, content = part[first], np.add.reduceat(spread, first)
        if number - len(own) > spare:
            empty = np.setdiff1d(np.arange(number, dtype=np.uint64), own)
            own, content = np.concatenate([own, empty]), np.concatenate([content, np.zeros(len(empty), np.uint64)])
        out.append(scramble(content + scramble(own + np.uint64((of + 1) << 32))))
    return np.concatenate(out).view(np.int64)


def sketch(found: np.ndarray) -> bytes:
    """For each of ``CELLS`` cells a bit that tells whether an odd number of elements falls into it.

    Every element that is in one of two sets only changes one bit, so sets differ in as many elements at least as their
    sketches do in bits.
    """
    odd = np.bincount((found % np.uint64(CELLS)).astype(np.int64), minlength=CELLS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def describe(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n`` shingles, two digests of the set, its sketch (``cells``) and ``SIGNATURES``."""
    def dealt(found: np.ndarray) -> list[np.ndarray]:
        column = found % len(SIGNATURES)
        return [found[column == i] for i in range(len(SIGNATURES))]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                some = batch.iloc[start:start + 1000]
                rows = [(len(x), int(x.sum(dtype=np.uint64).view(np.int64)), int(scramble(x).sum(dtype=np.uint64).view(np.int64)),
                         sketch(x), *dealt(signatures(x, percent))) for x in shingle_sets(list(some["text"]), width)]
                out = pd.DataFrame(rows, columns=["n", "digest", "digest2", "cells", *SIGNATURES])
                yield out.assign(doc_id=some["doc_id"].to_numpy())[["doc_id", *out.columns]]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        read, "doc_id long, n long, digest long, digest2 long, cells binary, " + ", ".join(f"{x} array<long>" for x in SIGNATURES))


def may_link(cells: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets in rows ``a`` and ``b`` can link, by their sizes and sketches."""
    total = sizes[a] + sizes[b]
    apart = np.empty(len(a), np.int64)
    for i in range(0, len(a), 1 << 14):
        x, y = cells[a[i:i + (1 << 14)]], cells[b[i:i + (1 << 14)]]
        apart[i:i + (1 << 14)] = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
    return np.maximum(apart, np.abs(sizes[a] - sizes[b])) <= most_apart(total, percent)


def _cells(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(-1, CELLS // 64)


def possible_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that can link by size and sketch."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            here, n = _cells(pd.concat([batch["cells_a"], batch["cells_b"]])), len(batch)
            sizes = np.concatenate([batch["n_a"], batch["n_b"]])
            yield batch.loc[may_link(here, sizes, np.arange(n), np.arange(n, 2 * n), percent), ["a", "b"]]

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("cells").alias(f"cells_{side}")), side)
    return pairs.mapInPandas(keep, "a long, b long")


def linked(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts link."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = zip(shingle_sets(list(batch["text_a"]), width), shingle_sets(list(batch["text_b"]), width), strict=True)
            apart = [(len(np.setxor1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in sets]
            yield batch.loc[[n <= most_apart(total, percent) for n, total in apart], ["a", "b"]]

    ids = stage_table(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    with passing_table(docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("id"), "left_semi")) as texts:
        for side in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
        return stage_table(pairs.mapInPandas(keep, "a long, b long"))


def pairs_across(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one signature and different components that can link by size and sketch.

    ``members`` has signature, id, component, n and cells. Sets outside a
    signature's largest component are held against all others, in slices of
    ``SLICE`` sets, each a group by itself.
    """
    def pair(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        ids, component, sizes = (group[x].to_numpy() for x in ("id", "component", "n"))
        names, of, number = np.unique(component, return_inverse=True, return_counts=True)
        asking = np.flatnonzero((of != number.argmax()) & group["asks"].to_numpy())
        cells = _cells(group["cells"])
        out = [np.empty((0, 2), np.int64)]
        for i in asking:
            others = np.flatnonzero(of != of[i])
            good = others[may_link(cells, sizes, np.full(len(others), i), others, percent)]
            out.append(np.stack([np.maximum(ids[good], ids[i]), np.minimum(ids[good], ids[i])], axis=1))
        return np.concatenate(out)

    def go_through(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key = rows[["signature", "slice"]].to_numpy()
            cut = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            found = [pair(rows.iloc[a:b]) for a, b in zip([0, *cut[:-1]], cut, strict=False)]
            rest = rows.iloc[cut[-1] if len(cut) else 0:]
            if found:
                yield pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])
        if rest is not None and len(rest):
            yield pd.DataFrame(np.unique(pair(rest), axis=0), columns=["a", "b"])

    slices = F.floor((F.col("size") - 1) / SLICE)
    dealt = (members.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), slices)))
             .withColumn("asks", F.pmod(F.xxhash64("id"), slices + 1) == F.col("slice"))
             .select("signature", "slice", "id", "component", "n", "cells", "asks"))
    return (dealt.repartition("signature", "slice").sortWithinPartitions("signature", "slice")
            .mapInPandas(go_through, "a long, b long").distinct())


def similar_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Components of linked documents: one row per row of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that links lead to. Null texts and those without words link with nothing.
    Rows that repeat an id count as one document; other columns are ignored.
    """
    here = Window.partitionBy("signature")
    with passing_table(describe(docs, width, percent)) as signed:
        sets = stage_table(signed.drop(*SIGNATURES))
        alike = ["n", "digest", "digest2"]
        first = sets.where("n > 0").groupBy(*alike).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
        copies = stage_table(sets.join(first, alike).where("doc_id != first").select("doc_id", "first"))
        own = without(signed.where("n > 0"), copies)
        shared = stage_table(*[
            own.select(F.explode(column).alias("signature"), F.col("doc_id").alias("id"))
            .withColumn("size", F.count("*").over(here)).where("size > 1").withColumn("hub", F.min("id").over(here)) for column in SIGNATURES])
    near = possible_links(shared.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), sets, percent)
    links = linked(stage_table(near), docs, width, percent)
    found = connected_components(links)

    component = F.coalesce("component", "id")
    placed = shared.join(found, "id", "left").select("signature", "id", "size", component.alias("component"))
    apart = (placed.withColumn("low", F.min("component").over(here)).withColumn("high", F.max("component").over(here))
             .where("low != high").drop("low", "high"))
    members = apart.join(sets.select(F.col("doc_id").alias("id"), "n", "cells"), "id")
    more = linked(stage_table(pairs_across(members, percent)), docs, width, percent)
    found = connected_components(links.unionByName(more))

    # a copy is where the document that stands for it is
    stands = sets.select("doc_id", "n").join(copies.withColumnRenamed("doc_id", "id"), F.col("doc_id") == F.col("id"), "left").drop("id")
    stands = stands.withColumn("id", F.coalesce("first", "doc_id"))
    return stands.join(found, "id", "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and the smallest id that its links lead to."""
    return similar_groups(documents(spark, data_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. All columns stay."""
    found = similar_groups(docs, NEAR_COPY_WIDTH, NEAR_COPY_PERCENT)
    return without(docs, found.where("component_id != doc_id").select("doc_id"))
