"""Exact de-duplication by composable polynomial fingerprints.

Texts are equal if they are identical without ASCII white space. A text's
fingerprint is a polynomial of its bytes modulo a prime, for two bases. It is
built from fingerprints of chunks: that of two joined strings is the first's
times a power of the base for the second's length, plus the second's. So a
huge text takes one chunk's memory more than itself.

Equal fingerprints don't prove equal texts. Texts that share one are compared
chunk by chunk across the cluster; a fingerprint whose texts differ is split by
the digest of the text. The comparison uses the digests of the chunks, which are
taken while the text is read, so no text is read twice or moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.llm.tables import documents, split_by_ids
from bursar.operators.lineage import stage_table

PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
CHUNK = 1 << 16
SPACE = b" \t\n\v\f\r"


@cache
def _powers(base: int, length: int = CHUNK) -> np.ndarray:
    """base ** (length - 1), ..., base, 1 modulo the prime."""
    out = np.ones(length, np.uint64)
    have = 1
    while have < length:  # each step doubles the finished part, from the end
        more = min(have, length - have)
        out[length - have - more:length - have] = out[length - more:] * np.uint64(pow(base, have, PRIME)) % np.uint64(PRIME)
        have += more
    return out


def join_fingerprints(first: int, second: int, second_length: int, base: int) -> int:
    """The fingerprint of two strings joined, from their own fingerprints and the second's length."""
    return (first * pow(base, second_length, PRIME) + second) % PRIME


def fingerprint(data: bytes) -> int:
    """Both bases' fingerprints of a string of bytes as one number of 62 bits."""
    found = [0] * len(BASES)
    for start in range(0, len(data), CHUNK):
        chunk = np.frombuffer(data, np.uint8, min(CHUNK, len(data) - start), start).astype(np.uint64)
        for i, base in enumerate(BASES):
            own = int(chunk @ _powers(base)[CHUNK - len(chunk):]) % PRIME
            found[i] = join_fingerprints(found[i], own, len(chunk), base)
    return found[0] << 31 | found[1]


def normalised(text: str | None) -> bytes:
    """A text's UTF-8 bytes without ASCII white space; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass").translate(None, SPACE)


def chunk_digests(data: bytes) -> list[bytes]:
    """The SHA-256 digest of every chunk."""
    return [hashlib.sha256(data[i:i + CHUNK]).digest() for i in range(0, len(data), CHUNK)]


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``chars`` (code points), and of the normalised text ``bytes``, ``print``,
    ``text_sha256`` and the digests of its ``chunks``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [normalised(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "chars": [len(text or "") for text in batch["text"]],
                "bytes": [len(x) for x in data], "print": [fingerprint(x) for x in data],
                "text_sha256": [hashlib.sha256(x).hexdigest() for x in data], "chunks": [chunk_digests(x) for x in data]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        read, "doc_id long, chars long, bytes long, print long, text_sha256 string, chunks array<binary>")


def differing(rows: DataFrame) -> DataFrame:
    """The (bytes, print) pairs of ``rows`` (bytes, print, chunks) that texts of different content share.

    The smallest and the largest chunk at one place must agree. Each task
    sends one row for a place, however many copies it has seen.
    """
    places = (rows.select("bytes", "print", F.posexplode("chunks").alias("place", "chunk"))
              .groupBy("bytes", "print", "place").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")))
    return places.where(F.col("low") != F.col("high")).select("bytes", "print").distinct()


def find_copies(docs: DataFrame) -> DataFrame:
    """Groups of equal texts: one row per row of ``docs`` (doc_id, text).

    Of equal texts the one with the most code points stays, then the smallest
    id (null ids last); of repeated rows exactly one. Null and empty texts are
    equal. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.
    """
    rows = stage_table(fingerprints(docs).withColumn("row", F.monotonically_increasing_id()))
    key = ["bytes", "print"]
    clashing = stage_table(differing(rows)).withColumn("clash", F.lit(True))
    rows = rows.join(clashing, key, "left").withColumn("content", F.when(F.col("clash"), F.col("text_sha256")).otherwise(""))
    key.append("content")
    first = F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    groups = (rows.groupBy(*key).agg(F.min(first).alias("first"), F.count("*").alias("n")).where(F.col("n") > 1)
              .select(*key, F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"), "n"))
    own = F.col("n").isNull()
    return rows.join(groups, key, "left").select(
        "doc_id", F.when(own, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"), (own | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it is the one that stays."""
    return find_copies(documents(spark, data_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts. All columns stay.

    Rows are told apart by id and text, as ids can be null or shared by
    different texts. Of rows that repeat both, the one with the most code
    points stays. Only documents that may have a copy to drop are shuffled.
    """
    copies = find_copies(docs).where("group_size > 1").groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    listed = stage_table(copies.where("NOT kept OR n > 1").select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__text"), "kept"))
    single, unsure = split_by_ids(docs, listed.select("__id"))
    text = F.coalesce("text", F.lit(""))
    own = unsure.withColumn("__digest", F.sha2(F.translate(text, SPACE.decode(), ""), 256))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__digest") == F.col("__text"))
    left = own.join(listed.select("__id", "__text"), same, "left_anti").select(*docs.columns)
    left = single.unionByName(left)
    repeated = listed.where("kept").select("__id", "__text")
    if repeated.isEmpty():
        return left
    again = own.join(repeated, same, "left_semi").groupBy("doc_id", "__digest")
    return left.unionByName(again.agg(F.max_by(F.struct(*docs.columns), F.length(text)).alias("__row")).select("__row.*"))
