"""Shards as their number grows, and running totals over arrays."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate
from operator import add

import pytest
from pyspark.sql import functions as F

from bursar.llm.running import combined_before
from bursar.llm.sharding import assign_shard, shard_tree, sharded_documents


@pytest.mark.parametrize("first", [1, 14, 27])
def test_one_more_shard_takes_rows_only_into_itself(spark, first):
    numbers = range(first, first + 14)
    shards = [assign_shard(F.col("id"), shard_tree([1.0] * n)).alias(str(n)) for n in numbers]
    rows = spark.range(4000).select(*shards).collect()
    for n in numbers:
        held = [sum(r[str(n)] == shard for r in rows) for shard in range(n)]
        assert all(abs(x - 4000 / n) < 6 * (4000 / n) ** 0.5 for x in held)
        if n > first:
            assert all(r[str(n)] in (r[str(n - 1)], n - 1) for r in rows)


def test_weights_decide_the_shares_of_full_and_unfilled_regions(spark):
    weights = [3.0, 1, 1, 1, 1, 1, 1, 1, 4, 1]
    placed = spark.range(20000).select(assign_shard(F.col("id"), shard_tree(weights)).alias("shard"))
    held = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    for shard, weight in enumerate(weights):
        assert held[shard] == pytest.approx(20000 * weight / sum(weights), rel=0.15)


def test_sharded_documents_have_gapless_slots_sizes_and_checksums(spark, tmp_path):
    texts = [(i, "é" * (i % 5) + "x") for i in range(60)] + [(7, "x"), (7, "x"), (None, "y"), (61, None), (62, "")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = sharded_documents(spark, str(tmp_path), shards=5).collect()
    want = sorted((i is None, i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["size"], r["text_crc32"]) for r in rows) == want
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 5)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_no_documents_have_no_shards(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert sharded_documents(spark, str(tmp_path)).collect() == []


def test_running_totals_at_the_edges_of_blocks(spark):
    arrays = [[(i * 37) % 101 for i in range(n)] for n in (0, 1, 63, 64, 65, 128, 129, 4097)]
    rows = spark.createDataFrame([(x,) for x in arrays], "xs array<long>").select(
        "xs", combined_before("xs", add).alias("sum"), combined_before("xs", F.greatest).alias("most")).collect()
    for r in rows:
        assert r["sum"] == list(accumulate(r["xs"], initial=0))[:-1]
        assert r["most"] == list(accumulate(r["xs"], max, initial=0))[:-1]
