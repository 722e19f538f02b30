"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. The target over the source's own
words is the number of copies to expect of each of its documents. Within a
source, documents are ordered by size, their expected copies are summed up
from a random start, and a document is emitted once for every whole number
that its stretch of the sum crosses. Ordering by size keeps the words taken
within one document's size of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.llm.tables import WORD, documents
from bursar.operators.keys import rank_within
from bursar.operators.lineage import stage_table

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Target words of every source of ``sizes`` (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total_share`` times all words by weight. No target exceeds
    ``most_copies`` times its source's words; what is cut off goes to the
    others by weight. Returns ``source_no``, ``source``, ``source_size`` and
    ``target``, one row a source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # one row a source from here on
    numbered = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    capped = numbered.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(most_copies))
    # Sources reach their caps in order of cap over weight. Once all before a source are capped, the others
    # share the rest at one rate a weight; the first source whose cap is above that rate, and all after it, take it.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rest = (F.sum("source_size").over(Window.partitionBy()) * F.lit(total_share)
            - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
    rated = capped.withColumn("rate", rest / F.sum("weight").over(onward))
    reached = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("most"), F.col("rate"))).over(Window.partitionBy())
    target = F.least(F.col("most"), F.coalesce(reached * F.col("weight"), F.col("most")))
    return rated.select("source_no", "source", "source_size", target.alias("target"))


def mix(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document of ``sizes`` (doc_id, source, size).

    Adds ``source_size``, ``target`` and ``copies``; documents that aren't
    taken have 0 copies. The start of a source's sum depends on ``seed`` and
    the source alone, so reruns agree. Sources without words are not taken.
    """
    of = targets.withColumnRenamed("source", "__source")
    rows = sizes.join(of, sizes["source"].eqNullSafe(of["__source"])).drop("__source")
    ranked = rank_within(rows, ["source_no"], ["size", "doc_id"], "__rank")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    crossed = F.floor(start + each * F.col("__rank")) - F.floor(start + each * (F.col("__rank") - 1))
    return ranked.withColumn("copies", F.least(crossed, F.ceil(each)).cast("int")).drop("__rank", "source_no")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words (null text: 0) of every row, written so that texts are read once."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stage_table(docs.select("doc_id", "source", words.alias("size")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size in words, its source's size and target, and the words the mix takes of it."""
    sizes = document_sizes(documents(spark, data_dir))
    taken = mix(sizes, source_targets(sizes))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken. All columns stay."""
    sizes = document_sizes(docs)
    copies = (mix(sizes, source_targets(sizes)).where(F.col("copies") > 0)
              .groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies")))
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["__id"]))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*[docs[c] for c in docs.columns])
