"""Key assignment and ranking within groups match a plain numbering."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bursar.operators.keys import assign_keys, rank_within


def test_rank_within_matches_plain_numbering(spark):
    rnd = random.Random(5)
    # one group holds most rows, as a hot key would
    rows = [(0 if rnd.random() < 0.6 else rnd.randint(1, 20), rnd.randint(0, 10**9)) for _ in range(3000)]
    rows = list({(g, v): None for g, v in rows})
    df = spark.createDataFrame(rows, "g long, v long").repartition(6, F.rand(1))
    got = {(r.g, r.v): r.k for r in rank_within(df, ["g"], ["v"], "k").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for i, v in enumerate(sorted(v for gg, v in rows if gg == g), start=1):
            want[(g, v)] = i
    assert got == want


def test_assign_keys_consecutive_in_order(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(101)], "v long").repartition(4)
    got = sorted((r.v, r.k) for r in assign_keys(df, ["v"], 1000, "k").collect())
    assert [k for _, k in got] == list(range(1000, 1101))
