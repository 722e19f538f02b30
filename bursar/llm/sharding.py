"""Sharding by a hierarchical weighted hash tree.

Regions hold racks and racks hold shards. A row descends from the root: at
each level every child draws a waiting time from a hash of the row's key and
the child's name, divided by the child's weight, and the shortest wins. A draw
depends on that child alone, so a change of weights moves rows only into or
out of the subtrees whose weights change.

A region counts with all its places from the start, also those that no shard
has taken yet. Where a row's path would end in a free place, the next shortest
time among the taken ones decides. So one more shard takes over its own place
and moves no row between the others, whatever their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.llm.running import bound
from bursar.llm.tables import documents
from bursar.operators.keys import rank_within
from bursar.operators.lineage import stage_table

SHARDS = 16
RACK_SHARDS = 4
REGION_RACKS = 2


def shard_tree(weights: list[float], rack_shards: int = RACK_SHARDS, region_racks: int = REGION_RACKS) -> Column:
    """The tree over shards 0, 1, ... of the given weights, as a constant column; a node weighs what it holds.

    The free places of the last region weigh 1 each.
    """
    size = rack_shards * region_racks
    places = [*map(float, weights), *[1.0] * (-len(weights) % size)]

    def node(name: int, end: int, **inner: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(sum(places[name:end])).alias("weight"),
                        F.lit(end <= len(weights)).alias("taken"), *[c.alias(k) for k, c in inner.items()])

    def rack(first: int) -> Column:
        return node(first, first + rack_shards, shards=F.array(*[node(i, i + 1) for i in range(first, first + rack_shards)]))

    return F.array(*[node(a, a + size, racks=F.array(*[rack(b) for b in range(a, a + size, rack_shards)]))
                     for a in range(0, len(places), size)])


def assign_shard(key: Column, tree: Column) -> Column:
    """The shard of a key: the winner of the draws among regions, then its racks, then their shards."""
    def wait(node: Column, draw: str) -> Column:
        bits = F.pmod(F.xxhash64(key, F.lit(draw), node["name"]), F.lit(1 << 52))
        return -F.log((bits + 0.5) / float(1 << 52)) / node["weight"]

    def winner(nodes: Column, level: str) -> Column:
        return F.array_min(F.transform(nodes, lambda x: F.struct(wait(x, level).alias("time"), x.alias("node"))))["node"]

    def timed(nodes: Column, level: str, first: Column) -> Column:
        # the winner has its parent's time; waiting has no memory, so the others' times start anew from there
        return bound(winner(nodes, level)["name"], lambda best: F.transform(nodes, lambda x: F.struct(
            (first + F.when(x["name"] == best, 0.0).otherwise(wait(x, f"{level} after"))).alias("time"), x.alias("node"))))

    def first_taken(region: Column) -> Column:
        shards = F.flatten(F.transform(timed(region["racks"], "rack", wait(region, "region")),
                                       lambda x: timed(x["node"]["shards"], "shard", x["time"])))
        return F.array_min(F.transform(F.filter(shards, lambda x: x["node"]["taken"]),
                                       lambda x: F.struct(x["time"].alias("time"), x["node"]["name"].alias("shard"))))

    def descend(region: Column) -> Column:
        return winner(winner(region["racks"], "rack")["shards"], "shard")["name"]

    # only a region with free places has its shards' times compared; in a full one the shortest is the region's own
    times = F.transform(tree, lambda x: F.when(x["taken"], F.struct(
        wait(x, "region").alias("time"), F.lit(None).cast("int").alias("shard"))).otherwise(first_taken(x)))
    drawn = F.array_min(F.transform(F.arrays_zip(times.alias("first"), tree.alias("region")), lambda x: F.struct(
        x["first"]["time"].alias("time"), x["first"]["shard"].alias("shard"), x["region"].alias("region"))))
    return bound(drawn, lambda x: F.coalesce(x["shard"], descend(x["region"])))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Every document's shard and gapless slot in it, and its shard if there were one more.

    The id and the number of shards alone decide. A null text has size 1 and
    the checksum of an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # written, as numbering the rows reads them more than once
    placed = stage_table(documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), assign_shard(F.col("doc_id"), shard_tree([1.0] * shards)).alias("shard"),
        assign_shard(F.col("doc_id"), shard_tree([1.0] * (shards + 1))).alias("grown_shard")))
    slots = rank_within(placed, ["shard"], ["doc_id", "text_crc32"], "slot")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")
