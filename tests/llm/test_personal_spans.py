"""Spans of personal data in long texts, and what the classifier adds. All addresses and numbers are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from bursar.llm.personal_data import apart_from, base_spans, find_personal_data

SPAN = "array<struct<kind:string,start:int,end:int,found:string,before:string>>"


def test_text_full_of_addresses(spark):
    text = "é " + " ".join(f"10.{i % 250}.{i // 250 % 250}.7" for i in range(60_000))
    found = spark.createDataFrame([(text,)], "text string").select(base_spans(F.col("text")).alias("x")).first()["x"]
    spans = [(r["start"], r["end"], r["found"]) for r in found if r["kind"] == "ip"]
    assert spans == [(*m.span(), m[0]) for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text)]


def test_spans_apart_from_others(spark):
    draw = random.Random(5)

    def spans(n: int) -> list[tuple]:
        starts = [draw.randrange(300) for _ in range(n)]
        return sorted(("phone", s, s + draw.randrange(1, 12), "", "") for s in starts)

    cases = [(spans(draw.randrange(6)), spans(draw.randrange(30))) for _ in range(200)]
    rows = spark.createDataFrame(cases, f"loose {SPAN}, certain {SPAN}").select(
        "loose", "certain", apart_from(F.col("loose"), F.col("certain")).alias("free")).collect()
    for r in rows:
        want = [x for x in r["loose"] if not any(x["start"] < y["end"] and y["start"] < x["end"] for y in r["certain"])]
        assert sorted(r["free"]) == sorted(want)


def test_classifier_adds_numbers_that_look_like_phones(spark):
    texts = [f"Call me: phone 030 {i:03d} 4{i:03d}" for i in range(100, 160)]
    texts += [f"Reach us on phone +49 30 {i:03d} 4{i:03d}" for i in range(100, 160)]
    texts += [f"See order no {i:04d}{i:04d} of page 3" for i in range(1000, 1120)]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        added = [texts[r["doc_id"]][x["start"]:x["end"]] for x in r["added"]]
        assert bool(added) == texts[r["doc_id"]].startswith("Call me"), (texts[r["doc_id"]], added)
