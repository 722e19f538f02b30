"""Similar vectors, spelling variants and periodic runs, against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bursar.llm import repeats, spelling, vectors
from tests.llm.conftest import ROWS


def plain_links(rows, cosine):
    """Links of all pairs of usable vectors, and the smallest id that they lead to, by position."""
    size = max((len(v) for _, v in rows if v), default=0)
    good = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    units = np.zeros((len(good), size))
    for row, i in zip(units, good, strict=True):
        row[:len(rows[i][1])] = np.array(rows[i][1]) / np.max(np.abs(rows[i][1]))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= cosine
    component = np.array([rows[i][0] for i in good])
    while (low := np.where(near, component, 1 << 60).min(axis=1, initial=1 << 60)).tolist() != component.tolist():
        component = low
    links, places = dict.fromkeys(range(len(rows)), 0), {i: rows[i][0] for i in range(len(rows))}
    for k, i in enumerate(good):
        links[i], places[i] = int(near[k].sum()) - 1, int(component[k])
    return [(rows[i][0], links[i], places[i], rows[i][0] == places[i]) for i in range(len(rows))]


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr("bursar.llm.tiles.SLICE", 16)  # so that groups fall into several tiles
    rng = np.random.default_rng(3)
    rows = []
    for spread, n in (0.01, 80), (0.05, 60), (0.08, 60), (3.0, 60):  # tight groups, looser ones around the limit, and unrelated vectors
        centre = rng.standard_normal(24)
        rows += [(centre + spread * np.linalg.norm(centre) * rng.standard_normal(24) / 2).tolist() for _ in range(n)]
    rows += [rows[0]] * 9 + [[2 * x for x in rows[0]], None, [], [0.0] * 24, [1.0, None], [float("nan")] * 24, [float("inf"), 1.0], [1e300, 1e300], [1e-300], [5e-300, 0.0]]
    rng.shuffle(order := np.arange(len(rows)))
    rows = [(int(i), rows[i]) for i in order]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' id", "'y' n_links", "1 label")
    got = sorted(tuple(r) for r in vectors.similar_vectors(frame, 0.9, 0.999999).collect())
    assert got == sorted(plain_links(rows, 0.9))
    assert vectors.similar_vectors(frame.where("false")).isEmpty()


def test_vectors_without_an_id_and_repeated_rows(spark):
    frame = spark.createDataFrame([(None, [1.0, 0.0]), (4, [1.0, 0.01]), (4, [1.0, 0.01]), (None, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0, r["kept"]) for r in vectors.similar_vectors(frame).collect())
    assert got == [(0, 0, 0, False), (0, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True)]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    cut = {b[:i] + b[i + 1:] for i in range(len(b))}
    return a != b and (a in cut if len(a) < len(b) else len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1)


def test_spelling_variants(spark, monkeypatch):
    monkeypatch.setattr("bursar.llm.tiles.SLICE", 8)
    rng = random.Random(4)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(3, 7))): rng.choice([1, 2, 3, 12, 70]) for _ in range(250)}
    words = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    frame = spark.createDataFrame(words, "word string").selectExpr("*", "1 n", "'x' id", "'y' form")
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(frame, 4, 2, 5).collect()}
    known = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    forms, want = {}, {}
    for w, n in known.items():
        near = [v for v in known if one_edit(w, v)]
        best = min(near, key=lambda v: (-known[v], v), default=None)
        forms[w] = best if best and known[best] >= 5 * n else None
        want[w] = [n, len(near)]
    for w, (n, near) in want.items():
        root = w
        while forms[root]:
            root = forms[root]
        want[w] = (forms[w], root, n, near, forms[w] and known[forms[w]])
    assert got == want and any(f and forms[f] for f in forms.values())
    assert spelling.spelling_variants(frame.where("false")).isEmpty()


def test_letter_runs(spark, corpus):
    found = [r["word"] for r in spelling.letter_runs(corpus.where("doc_id IN (3, 4, 5, 9, 11)")).collect()]
    assert Counter(found)["était"] == 1 and Counter(found)["naïve"] == 2 and "À" not in "".join(found)


def plain_runs(words):
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - p:
            end = i
            while end < len(words) - p and words[end] == words[end + p]:
                end += 1
            if end - i + p >= max(24, 3 * p):
                found.setdefault((i, end - i + p), p)
            i = end + 1
    return sorted(((i, n, p) for (i, n), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(20))
def test_runs_equal_a_plain_search(seed):
    rng, texts = random.Random(seed), []
    for _ in range(12):
        words = []
        while rng.random() < 0.85:
            base = [rng.randrange(rng.choice([1, 2, 3, 1000])) for _ in range(rng.randint(1, 30))]
            words += (base * 9)[:rng.randint(1, 150)]
        texts.append(np.array(words, np.int64))
    assert repeats.find_runs(texts) == [plain_runs(text.tolist()) for text in texts]


def test_periodic_runs(spark, corpus, nothing):
    got = {r["doc_id"]: r for r in repeats.periodic_runs(corpus).collect()}
    assert len(got) == 11 and repeats.periodic_runs(corpus).count() == 12
    assert all(got[i]["runs"] == [] and got[i]["collapsed"] == "" for i in (4, 5, 6))
    assert got[11]["collapsed"] == ROWS[-1][1] and got[7]["runs"] == []
    # made-up text: a sentence that is repeated eleven times, with a rest of it
    text = "start " + "so it  goes\n" * 11 + "so it GOES"
    row = repeats.periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string").withColumn("runs", F.lit(0))).first()
    assert [tuple(r) for r in row["runs"]] == [(1, 35, 3)] and row["collapsed"] == "start so it goes GOES"
    assert repeats.periodic_runs(nothing).isEmpty()
