"""Spelling variants: words that differ from a much more frequent word by a single edit.

Two words are one inserted, deleted or replaced character apart if their common
prefix and their common suffix together reach the longer word's length minus
one. Then the longer of the two common parts covers half the shorter word. So
words are grouped by their first and by their last half, and only words of one
group are compared: as matrices of padded code points, tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.llm.tiles import meetings, tiles
from bursar.operators.lineage import stage_table

# Runs of Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A word's usual form is at least so many times as frequent.
RATIO = 5


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in ``docs`` (doc_id, text) as a row ``doc_id``, ``word``, with A to Z in lower case."""
    small = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run")).select("doc_id", small.alias("word"))


def padded(words: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points as one matrix from the first character and one from the last; a column of zeros ends both."""
    lengths = words.str.len().to_numpy()
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    forward = np.zeros((len(words), int(lengths.max(initial=0)) + 1), np.uint32)
    backward = np.zeros_like(forward)
    forward[row, place] = points
    backward[row, lengths[row] - 1 - place] = points
    return forward, backward


def common(matrix: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first columns rows ``a`` and ``b`` have in common; the rows differ somewhere."""
    return (matrix[a] != matrix[b]).argmax(axis=1)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with any other a single edit away: ``id``, ``n_near`` of these, and the most frequent as ``form``, ``form_n``.

    ``words`` has id, word and n, each word once. Of equally frequent words the first by code points counts.
    """
    length = F.length("word")
    # a word of a group's own length asks all; one that is a character longer only answers
    groups = F.array(F.struct(length.alias("of"), F.lit(True).alias("asks")), F.struct((length - 1).alias("of"), F.lit(False).alias("asks")))
    half = F.floor(F.col("of") / 2).cast("int")
    keyed = (words.select("id", "word", F.explode(groups).alias("group")).select("id", "word", "group.*").where("of > 0")
             .select("id", "asks", F.explode(F.array(F.concat_ws(" ", "of", F.lit("<"), F.substring("word", F.lit(1), half)),
                                                     F.concat_ws(" ", "of", F.lit(">"), F.substring("word", length - half + 1, half)))).alias("bucket")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, pairs in meetings(batches):
            of = rows["bucket"].str.split(" ", n=2)
            half, by_end = of.str[0].astype(int).to_numpy() // 2, (of.str[1] == ">").to_numpy()
            ids, asks, n, word = (rows[x].to_numpy() for x in ("id", "asks", "n", "word"))
            forward, backward = padded(rows["word"])
            length = rows["word"].str.len().to_numpy()
            found = []
            for a, b in pairs:
                start = common(forward, a, b)
                near = (start + common(backward, a, b) >= np.maximum(length[a], length[b]) - 1) & ~(by_end[a] & (start >= half[a]))
                a, b = a[near], b[near]
                back = ~asks[b]  # one that asks too meets this word when it asks
                found.append(np.stack([np.concatenate([a, b[back]]), np.concatenate([b, a[back]])]))
            if found:
                who, other = np.concatenate(found, axis=1)
                links = pd.DataFrame({"id": ids[who], "form": word[other], "form_n": n[other]}).sort_values(["form_n", "form"], ascending=[False, True])
                best = links.groupby("id", as_index=False).agg(n_near=("form", "size"), form=("form", "first"), form_n=("form_n", "first"))
                yield best[["id", "n_near", "form", "form_n"]]

    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (tiles(keyed, words).mapInPandas(compare, "id long, n_near long, form string, form_n long")
            .groupBy("id").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("id", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, to which following ``form`` from word to word leads. ``forms`` has word and form, without circles.

    Each turn doubles the number of steps taken.
    """
    ways = stage_table(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stage_table(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if ways.where("moved").isEmpty():
            return ways.drop("moved")
        ways = ways.drop("moved")


def spelling_variants(occurrences: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """Words with their usual forms. ``occurrences`` has a row with ``word`` for each time a word occurs.

    Words of at least ``least_length`` characters and ``least_count``
    occurrences are compared. Returns ``word``, ``n`` occurrences, ``n_near``
    words that are a single edit away, and ``form``, ``form_n``: the most
    frequent of these (of equal ones the first by code points) if it is
    at least ``ratio`` times as frequent, else null. ``root`` is where following the
    forms ends, the word itself if it has none. Null words are left out,
    other columns ignored. Letters count as they are written: upper case
    differs from lower, and a letter with a separate accent is two characters.
    """
    counts = occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    words = stage_table(counts.withColumn("id", F.monotonically_increasing_id()))
    usual = F.col("form_n") >= ratio * F.col("n")
    found = stage_table(words.join(near_words(words), "id", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n")))
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
