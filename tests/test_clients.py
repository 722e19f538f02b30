"""Active clients, charged operations and accounts of one person; rule lists."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bursar.operators.asof import with_last_value
from bursar.operators.rules import DEFAULT_RULES_SQL, Rule, check_default_rules, check_rules
from bursar.plans import clients
from bursar.sources.tables import read_table
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [
    (clients.ledger_active_clients, clients.ACTIVE_CLIENTS_SQL),
    (clients.ledger_commission_operations, clients.COMMISSION_OPERATIONS_SQL),
    (check_default_rules, DEFAULT_RULES_SQL),
], ids=["active_clients", "commission_operations", "rules"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_active_clients_over_any_span(spark):
    rng, day = random.Random(5), dt.datetime(2020, 1, 1)
    rows = [(rng.randrange(6) or None, day + dt.timedelta(days=rng.randrange(60), hours=rng.randrange(24))) for _ in range(60)]
    entries = spark.createDataFrame(rows, "client_id long, tran_time timestamp_ntz")
    spans = (1, 4, 19, 200)
    got = {(r["day"], r["span"]): r["clients"] for r in clients.active_clients(entries, "2020-01-20", "2020-02-10", spans).collect()}
    assert len(got) == 22 * len(spans)
    for (on, span), n in got.items():
        assert n == len({c for c, t in rows if c and on - dt.timedelta(days=span) < t.date() <= on})
    assert clients.active_clients(entries.where("false"), "2020-01-20", "2020-01-21", [7]).agg(F.sum("clients")).first()[0] == 0


def test_last_value_in_a_group_that_spans_partitions(spark):
    rng = random.Random(6)
    rows = [(0 if rng.random() < 0.8 else rng.randrange(1, 4), t, rng.randrange(9) if rng.random() < 0.02 else None) for t in range(4000)]
    rng.shuffle(rows)
    got = with_last_value(spark.createDataFrame(rows, "g int, t int, v int").repartition(7), ["g"], ["t"], F.col("v"), "last")
    last, want = {}, set()
    for g, t, v in sorted(rows, key=lambda r: r[1]):
        want.add((g, t, v, last.get(g)))
        last[g] = last.get(g) if v is None else v
    assert {tuple(r) for r in got.collect()} == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_same_people(spark, request, which):
    data_dir = request.getfixturevalue(which)
    holders = read_table(spark, data_dir, "account_holders").collect()
    groups = defaultdict(list)
    plain = lambda *texts: tuple((t or "").strip().lower() for t in texts)
    for r in holders:
        groups["login", *plain(r["login"])].append(r["holder_id"])
        groups["name", *plain(r["surname"], r["first_name"], str(r["birthday"] or ""))].append(r["holder_id"])
    ids = {r["holder_id"] for r in holders}
    for r in read_table(spark, data_dir, "id_documents").collect():
        if r["client_id"] in ids:
            groups["paper", *plain(r["doc_type"], r["serial"], r["number"])].append(r["client_id"])
    person = {i: i for i in ids}
    groups = [g for key, g in groups.items() if all(key)]
    while any(len({person[i] for i in g}) > 1 for g in groups):
        for g in groups:
            low = min(person[i] for i in g)
            person |= dict.fromkeys(g, low)
    assert {(r["holder_id"], r["person_id"]) for r in clients.crm_same_people(spark, data_dir).collect()} == set(person.items())


def test_people_are_found_along_a_chain(spark):
    # made-up accounts: 1 and 2 share a login, 2 and 3 a name and birthday, 3 and 4 a document; 5 lacks all of these
    day = dt.date(1990, 2, 28)
    holders = spark.createDataFrame(
        [(1, "Ö", "a", " Log\t", None), (2, "Иванов", "И", "lOG", day), (3, " ИВАНОВ", "и ", None, day), (4, None, "", "", day), (5, None, "", " ", day)],
        "holder_id long, surname string, first_name string, login string, birthday date")
    papers = spark.createDataFrame([(3, "P", "X1", "7"), (4, "p", "x1 ", "7"), (4, None, "2", "2"), (5, None, "2", "2"), (99, "P", "9", "9")],
                                   "client_id long, doc_type string, serial string, number string")
    got = {r["holder_id"]: (r["person_id"], r["accounts"]) for r in clients.same_people(holders, papers).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1)}


def test_each_kind_of_rule(spark):
    table = spark.createDataFrame([("ab", Decimal("-99.99"), 1, "x"), ("abc", Decimal("100.00"), 1, "y"), ("abc", Decimal("-100.50"), 2, "x"), (None, None, 2, "x"),
                                   ("é🙂z ", None, None, "y"), (None, None, None, "x")], "name string, price decimal(9,2), k int, v string")
    rules = [Rule("t", "name", "length", 2), Rule("t", "price", "digits", 2), Rule("t", "v", "single", per=("k",)), Rule("t", "k", "single", per=("v", "name")),
             Rule("t", "k", "digits", 5)]
    got = [r["broken"] for r in check_rules({"t": table}, rules).collect()]
    assert sorted(got) == [0, 0, 1, 2, 3]
    assert all(r["broken"] == 0 for r in check_rules({"t": table.where("false")}, rules).collect())
    with pytest.raises(ValueError, match="unknown kind"):
        check_rules({"t": table}, [Rule("t", "k", "odd")])
