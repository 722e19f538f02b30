"""A small corpus with awkward rows, made up for these tests."""

from __future__ import annotations

import pytest

LONG = " ".join(f"word{i % 977} and{i % 31}" for i in range(20_000))
ENGLISH = "The weather was fine and they went to the river with their friends in the morning"
FRENCH = "Le temps était beau et ils sont allés à la rivière avec leurs amis dans la matinée"

ROWS = [
    (1, ENGLISH, "en", "a"), (2, ENGLISH + " ", "en", "a"), (3, FRENCH, "fr", "b"), (4, None, "en", None), (5, "", None, "b"),
    (6, " \n\t ", "fr", ""), (7, LONG, "en", "a"), (8, LONG + " end", None, "c"), (9, "12 345 !!", "en", "b"),
    (10, "A", "en", "c"), (11, "漢字 🙂 naïve text", "fr", "ß"), (11, "漢字 🙂 naïve text", "fr", "ß"),
]


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents with nulls, empty and long texts, copies, a repeated row, and columns named like results."""
    schema = "doc_id long, text string, lang string, source string"
    return spark.createDataFrame(ROWS, schema).selectExpr("*", "length(text) n_chars", "'x' size", "'y' kept", "'z' copies", "0 component", "1 id")


@pytest.fixture(scope="session")
def nothing(corpus):
    return corpus.where("false")
