"""Reading the corpus tables and removing documents from a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.operators.lineage import stage_table

# A word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
# Bits for each id of a set that documents are held against, and the bits of one of Spark's bitmaps.
BITS, BLOCK_BITS = 16, 1 << 15


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: one row per document with ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: documents whose id is surely not in the one column of ``ids``, and all others.

    Every id sets one bit among about ``BITS`` times as many. Only these bits are sent to the documents, so texts stay
    where they are. The second part has all documents with an id of ``ids``, and about one in ``BITS`` of the rest.
    """
    blocks = 1 + ids.count() * BITS // BLOCK_BITS

    def place(column: str) -> Column:  # as text, in which ids of all types agree
        return F.pmod(F.xxhash64(F.col(column).cast("string")), F.lit(blocks * BLOCK_BITS)) + 1

    at = place(ids.columns[0])
    bits = ids.groupBy(F.bitmap_bucket_number(at).alias("__block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("__bits"))
    own = F.bitmap_bit_position(place("doc_id"))
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(own / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (own % 8).cast("int")) == 1, F.lit(False))
    marked = docs.join(F.broadcast(bits), F.bitmap_bucket_number(place("doc_id")) == F.col("__block"), "left")
    return marked.where(~found).select(*docs.columns), marked.where(found).select(*docs.columns)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the documents whose id is in the one column of ``ids``; all columns of ``docs`` stay.

    Only documents that may be in ``ids`` are shuffled to find out.
    """
    ids = stage_table(ids.select(F.col(ids.columns[0]).alias("__gone")).distinct())
    kept, unsure = split_by_ids(docs, ids)
    return kept.unionByName(unsure.join(ids, unsure["doc_id"].eqNullSafe(ids["__gone"]), "left_anti"))
