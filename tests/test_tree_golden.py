"""Hand-worked cases on a small budget tree (three levels below one fixed root)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bursar.plans.tree import profile
from bursar.plans.tree.forest import descendants, parent_ids
from tests.helpers import frame

# m_id, code, parent node, node, start, stop, fin, type
TREE = [
    (1000, "1", None, 2500, 2020, 2024, 1000, 1),
    (1001, "1.1", 2500, 2501, 2020, 2023, 400, 0),
    (1002, "1.2", 2500, 2502, 2021, 2024, 300, 1),
    (1003, "1.1.1", 2501, 2503, 2020, 2021, 150, 0),
    (1004, "1.1.2", 2501, 2504, 2021, 2023, 250, 0),
    (1005, "1.1.1.1", 2503, 2505, 2020, 2020, 100, 0),
    (1006, "1.1.1.2", 2503, 2506, 2021, 2021, 50, 0),
    (1007, "1.1.2.1", 2504, 2507, 2021, 2023, 200, 0),
    (1008, "1.1.2.2", 2504, 2508, 2022, 2022, 50, 0),
]
ANN, BOB, CY = 300, 301, 302


@pytest.fixture()
def acts(spark):
    return frame(spark, "activities", [
        (m, "P", code, par, node, 1, ys, ye, Decimal(fin), t) for m, code, par, node, ys, ye, fin, t in TREE])


@pytest.fixture()
def members(spark):
    return frame(spark, "activity_members", [(700, 1005, ANN), (701, 1007, BOB), (702, 1002, ANN)])


@pytest.fixture()
def holders(spark):
    # made-up holders for the test
    return frame(spark, "account_holders", [(u, n, n, n, None, "F", None)
                                            for u, n in ((ANN, "ann"), (BOB, "bob"), (CY, "cy"))])


def by_id(df, col):
    return {r["m_id"]: r[col] for r in df.collect()}


def test_parent_and_sums(acts):
    parents = by_id(parent_ids(acts), "parent_m_id")
    assert parents[1004] == 1001 and parents[1000] is None
    assert by_id(profile.sibling_sum(acts), "sibling_sum")[1001] == 300
    assert by_id(profile.child_sum(acts), "child_sum")[1001] == 400
    assert by_id(profile.parent_amount(acts), "parent_fin")[1001] == 1000


def test_anchor_and_allowed(spark, acts):
    anchors = by_id(profile.funding_anchor(acts), "anchor_m_id")
    assert anchors[1005] == 1000 and anchors[1002] == 1002
    req = spark.createDataFrame([(1002, Decimal(500)), (1001, Decimal(900)), (1005, Decimal(999))],
                                "m_id long, req decimal(18,4)")
    assert by_id(profile.allowed_amount(acts, req), "allowed") == {1002: 300, 1001: 700, 1005: 999}
    req = spark.createDataFrame([(1005, Decimal(1000))], "m_id long, req decimal(18,4)")
    assert by_id(profile.allowed_amount(acts, req), "allowed") == {1005: None}


def test_clamp_years(spark, acts):
    req = spark.createDataFrame([(1003, "start", 2019), (1003, "stop", 2025), (1003, "start", 2021),
                                 (1003, "stop", 2022), (1000, "start", 1990)], "m_id long, kind string, year int")
    got = {(r.kind, r.year): r.clamped for r in profile.clamp_years(acts, req).collect()}
    assert got == {("start", 2019): 2020, ("stop", 2025): 2023, ("start", 2021): 2021,
                   ("stop", 2022): 2022, ("start", 1990): 1990}


def test_whole_tree_is_clean(acts, members):
    levels = profile.subtree_levels(acts)
    assert {r.height for r in levels.where(F.col("start_id") == 1000).collect()} == {4}
    assert not [r for r in profile.rollup_amounts(acts).collect() if r.changed]
    assert profile.audit(acts, members).count() == 0
    codes = profile.renumber(acts)
    assert all(r.mer_code == r.new_code for r in codes.collect())


def test_cycle_and_orphan_handled(spark, acts):
    extra = frame(spark, "activities", [
        (2000, "Q", "1", 9001, 9000, 1, 2020, 2020, Decimal(5), 0),   # made-up cycle of two rows
        (2001, "Q", "1.1", 9000, 9001, 1, 2020, 2020, Decimal(5), 0),
        (2002, "R", "1", 7777, 9100, 1, 2020, 2020, Decimal(5), 1),   # orphan
    ])
    allacts = acts.unionByName(extra)
    closure = descendants(allacts)
    assert closure.where(F.col("start_id") == 2000).count() == 2
    rules = {(r.m_id, r.rule) for r in profile.audit(allacts, spark.createDataFrame([], "mtu_id long, mer_id long, usr_id long")).collect()}
    assert {(2000, "cycle"), (2001, "cycle"), (2002, "orphan")} <= rules
    codes = by_id(profile.renumber(allacts), "new_code")
    assert codes[2000] == "1" and codes[2002] == "1"
