"""Jobs driven by the stored change log, against plain versions that take one entry after another."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from bursar.plans.tree.forest import ancestors
from bursar.plans.tree.log import tree_apply_change_log
from bursar.plans.tree.pruning import prune_emptied
from bursar.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def add_one_by_one(tree):
    for e in tree.entries("add_activity"):
        parents = tree.named(e["parent_name"], e["parent_code"])
        if tree.named(e["mer_name"], e["mer_code"]) or len(parents) > 1:
            continue
        new = ("new", e["seq"])
        row = {x: e[x] for x in ("mer_name", "mer_code", "year_start", "year_stop", "type_fin")} | {"fin": e["amount"]}
        if not parents:
            tree.rows[new], tree.parent[new] = row, None
            continue
        above = tree.rows[parents[0]]
        for x in ("year_start", "year_stop"):
            low, high = above["year_start"], above["year_stop"]
            if row[x] is not None and (low is None or high is None or not low <= row[x] <= high):
                row[x] = above[x]
        if above["type_fin"] == 1 and row["fin"] is not None:
            row["fin"] = None if above["fin"] is None else min(row["fin"], above["fin"] - tree.total(parents[0]))
        if row["fin"] is None or row["fin"] < 0:
            continue
        tree.rows[new], tree.parent[new] = row, parents[0]
        before, at = {}, parents[0]
        while at is not None and tree.rows[at]["fin"] is not None and tree.total(at) > tree.rows[at]["fin"]:
            if tree.rows[at]["type_fin"] == 1 or at in before:
                for i, fin in before.items():
                    tree.rows[i]["fin"] = fin
                del tree.rows[new], tree.parent[new]
                break
            before[at] = tree.rows[at]["fin"]
            tree.rows[at]["fin"] = tree.total(at)
            at = tree.parent[at]


def small_tree(spark, rows, links):
    """Activities (id, parent, amount, fixed) of one name, coded by id, and links (activity, user)."""
    acts = spark.createDataFrame([(i, "plan", str(i), parent, i, 1, 2020, 2022, Decimal(fin), fixed) for i, parent, fin, fixed in rows],
                                 "m_id long, mer_name string, mer_code string, mer_parent long, mer_node long, cp long, year_start int, year_stop int, fin decimal(18,4), type_fin int")
    return acts, spark.createDataFrame([(n, a, u) for n, (a, u) in enumerate(links)], "mtu_id long, mer_id long, usr_id long")


def prune_one_by_one(tree, links):
    asked = set()
    for e in tree.entries("remove_participant"):
        found = tree.named(e["mer_name"], e["mer_code"])
        if len(found) == 1 and not tree.children(found[0]) and e["usr_id"] is not None:
            asked.add((found[0], e["usr_id"]))
    left = [link for link in links if tuple(link) not in asked]
    gone = {a for a, _ in links if a in tree.rows} - {a for a, _ in left}
    lost = [tree.parent[i] for i in gone if tree.parent[i] is not None]
    for i in gone:
        del tree.rows[i], tree.parent[i]

    def on_cycle(i):
        at, met = tree.parent[i], set()
        while at is not None and at != i and at not in met:
            met.add(at)
            at = tree.parent[at]
        return at == i

    while lost:
        at = lost.pop()
        if at not in tree.rows or len(kids := tree.children(at)) != 1 or on_cycle(kids[0]):
            continue
        for i in tree.children(kids[0]):
            tree.parent[i] = at
        left = [[at if a == kids[0] else a, u] for a, u in left]
        del tree.rows[kids[0]], tree.parent[kids[0]]
        lost.append(at)
    return {(i, tree.parent[i], sum(a == i for a, _ in left)) for i in tree.rows}


def test_chains_merge_into_the_highest_parent(spark):
    # 1 keeps 2 alone when 9 goes, 2 has 3 alone, 3 has 4 alone, 4 has 5 and 6
    acts, members = small_tree(spark, [(1, None, 1, 1), (9, 1, 1, 0), (2, 1, 1, 0), (3, 2, 1, 0), (4, 3, 1, 0), (5, 4, 1, 0), (6, 4, 1, 0)],
                               [(9, 7), (3, 8), (5, 7), (5, None)])
    requests = spark.createDataFrame([(9, 7), (9, 7), (5, 7), (3, 8), (5, None), (77, 7)], "mer_id long, usr_id long")
    change = prune_emptied(acts, members, requests)
    assert {(r["m_id"], r["mer_parent"], r["mer_code"]) for r in change.activities.collect()} == {(1, None, "1"), (5, 1, "1.1"), (6, 1, "1.2")}
    assert sorted((r["mer_id"], r["usr_id"] or 0) for r in change.members.collect()) == [(1, 8), (5, 0)]
    assert prune_emptied(acts, members, requests.where("false")).activities.count() == 7


def test_change_log_is_written(spark, small_dir):
    rows = tree_apply_change_log(spark, small_dir).collect()
    assert len({r["m_id"] for r in rows}) == len({r["mer_node"] for r in rows}) == len(rows) > 0


def test_ways_up_meet_every_row_once(spark):
    # 1 to 4 lead into the cycle of 5, 6 and 7; 9 is its own parent; 11 hangs below the root 10
    parents = {1: 2, 2: 3, 3: 4, 4: 5, 5: 6, 6: 7, 7: 5, 9: 9, 11: 10}
    known = spark.createDataFrame([(i, parents.get(i)) for i in range(1, 12)], "m_id long, parent_m_id long")
    want = set()
    for start in range(1, 12):
        way = [start]
        while (up := parents.get(way[-1])) and up not in way:
            way.append(up)
        want |= {(start, i, distance) for distance, i in enumerate(way)}
    found = [tuple(r) for r in ancestors(known.select("m_id"), parents=known).collect()]
    assert len(found) == len(want) and set(found) == want
