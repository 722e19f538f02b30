"""Removing documents by id without moving the texts of those that stay."""

from __future__ import annotations

from pyspark.sql import functions as F

from bursar.llm.exact_duplicates import keep_one_copy
from bursar.llm.tables import without


def test_removes_exactly_the_given_ids(spark):
    docs = spark.range(-2000, 2000).selectExpr("id doc_id", "'x' text").unionByName(
        spark.createDataFrame([(None, "no id"), (5, "again")], "doc_id long, text string"))
    gone = spark.range(0, 4000, 3).selectExpr("cast(id as int) id")
    left = [r["doc_id"] for r in without(docs, gone).collect()]
    assert sorted(x for x in left if x is not None) == sorted([x for x in range(-2000, 2000) if x < 0 or x % 3] + [5])
    assert left.count(None) == 1
    assert None not in {r["doc_id"] for r in without(docs, spark.createDataFrame([(None,)], "id long")).collect()}
    assert without(docs, gone.where("false")).count() == docs.count()


def test_documents_that_stay_are_not_moved(spark):
    """Also if the list of ids is too long for every task to get it."""
    docs = spark.range(0, 4000, 1, 4).selectExpr("id doc_id", "concat('text ', id % 3600) text", "spark_partition_id() was_in")
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for left in (without(docs, spark.range(3600, 4000)), keep_one_copy(spark, docs, "")):
            rows = left.select("doc_id", (F.spark_partition_id() == F.col("was_in")).alias("stayed")).collect()
            assert sorted(r["doc_id"] for r in rows) == list(range(3600))
            assert sum(r["stayed"] for r in rows) > 0.9 * len(rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
