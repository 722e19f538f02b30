"""Language identification by rank-order n-gram profiles.

Each language's profile is its most frequent letter n-grams (one to three
letters, words padded with a blank) in order of frequency. A document's own
most frequent n-grams are compared with every profile: each n-gram adds the
difference between its two ranks, or the largest possible difference if the
profile lacks it. The language with the smallest sum is predicted.

Profiles are learned from a bounded sample of labelled documents; predictions
need one pass over the texts, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.llm.tables import documents

UNDETERMINED = "und"
PROFILE_SIZE = 400
# About so many documents of each language are read to learn its profile.
PROFILE_DOCUMENTS = 4000
# Texts in a known language score above 0.4, however short or noisy; those in another script score 0.
LEAST_SCORE = 0.2
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def ranked_grams(text: str | None, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams of a text as integer codes, ties by code; empty without letters."""
    codes, counts = count_grams(text)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def count_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three letters as codes of 21 bits a letter, with their counts."""
    words = _NOT_LETTERS.sub(" ", text.lower()).strip() if text else ""
    if not any(map(str.isalpha, words)):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    inner = letters != ord(" ")
    pairs = letters[:-1] << 21 | letters[1:]
    triples = pairs[:-1] << 21 | letters[2:]
    # n-grams lie within one padded word: no blank alone or between letters
    return np.unique(np.concatenate([letters[inner], pairs, triples[inner[1:-1]]]), return_counts=True)


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE,
                   sample: int = PROFILE_DOCUMENTS) -> dict[str, list[int]]:
    """The profile of every language in ``labelled`` (doc_id, text, lang), best-ranked n-gram first.

    About ``sample`` documents a language are read, chosen by a hash of their
    id; rows without text or language teach nothing. The result has at most
    ``size`` numbers a language.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    share = {r["lang"]: min(1.0, sample / r["n"]) for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return {}
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("profile")), F.lit(1_000_000)) / 1_000_000
    limit = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    chosen = known.where(draw < limit[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # counting takes many times a text's size in memory, so few are counted at once
            for (lang, _), texts in batch.groupby(["lang", np.arange(len(batch)) // 1000])["text"]:
                grams, counts = count_grams(" ".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    grams = (chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = grams.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {lang: [] for lang in share}
    for r in sorted(top.collect(), key=lambda r: r["rank"]):
        profiles[r["lang"]].append(r["gram"])
    return {lang: grams for lang, grams in profiles.items() if grams}


def judge_by(profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Callable[[str | None], tuple[str, float]]:
    """A function that gives a text's language and score by ``profiles``; ``identify`` tells what they are."""
    langs = sorted(profiles)
    known = np.unique(np.array([g for lang in langs for g in profiles[lang]], np.int64))
    ranks = np.full((len(langs), len(known) + 1), -1, np.int64)  # the last column stands for unknown n-grams
    for i, lang in enumerate(langs):
        ranks[i, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def judge(text: str | None) -> tuple[str, float]:
        grams = ranked_grams(text, size)
        if not len(grams) or not langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(known, grams)
        at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
        theirs = ranks[:, at]
        apart = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(grams)))).sum(axis=1)
        best = int(apart.argmin())
        return langs[best], float(1 - apart[best] / (size * len(grams)))

    return judge


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """Predict the language of every text: ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is 1 minus the document's distance as a share of the largest
    possible one. Texts that are null or hold no letter are ``und`` with score
    0, as is everything if there are no profiles. Equal distances go to the
    alphabetically first language. Rows are judged one by one, so repeated
    ids give repeated rows; other columns are ignored.
    """
    judge = judge_by(profiles, size)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [judge(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x[0] for x in found],
                                "score": [x[1] for x in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a quarter of all, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with profiles learned from the documents that aren't held out."""
    docs = documents(spark, data_dir)
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs, profiles)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in one of the languages that the labelled documents have. All columns stay.

    A text goes if it has no letter, or if its score for the most similar
    language is below ``LEAST_SCORE``, as it is for another script or for
    random letters. Without any labelled document there are no profiles, and
    every text with a letter stays. Each row is judged by its own text where
    it lies, so texts aren't shuffled, and null or repeated ids don't matter.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    judge = judge_by(profiles)

    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([judge(text)[1] for text in texts], dtype="float64")

    return docs.where(F.pandas_udf(scores, "double")("text") >= LEAST_SCORE)
