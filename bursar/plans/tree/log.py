"""Carrying out an ordered change log on the activity tree.

Entries of a log depend on each other only if they name the same activity, or
if they change amounts below the same fixed row: nothing passes a fixed row.
So the log falls into many parts. Each part's entries are carried out in order by one task, which gets the
activities that they name and the rows from there up to the fixed one, not the tree.
Everything else is done for all parts at once: looking up names, finding what
a deletion takes along, numbering new activities, moving links, closing gaps.

An entry names an activity by the code it had before the log, or that the log
gave it. Codes are rebuilt once, at the end, and so are parents that are left with a
single child.
"""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.operators.components import connected_components
from bursar.operators.keys import assign_keys
from bursar.operators.lineage import stage_table
from bursar.plans.tree.additions import add_below
from bursar.plans.tree.budget import Budget, budget_rows, by_part, ways_to_limits, with_amounts
from bursar.plans.tree.changes import ACT_COLS, LINK_COLS, TreeChange, next_key, save_snapshot
from bursar.plans.tree.forest import ancestors, descendants
from bursar.plans.tree.profile import AMOUNT
from bursar.plans.tree.pruning import close_gaps
from bursar.session import work_path
from bursar.sources.ingest import check_changes, read_changes
from bursar.sources.tables import read_table

# What a part reports: the outcome of an entry (seq, status); an existing row's new amount (m_id, fin) or its end; a new
# row (seq, k) with its values; a row that lost a child; a link or all further links of a row (m_id, usr_id) with where
# they went; a new link. ``to_id`` or ``to_seq`` and ``to_k`` name the row above, concerned or linked, if there is one.
REPORT = pa.schema([
    ("what", pa.string()), ("seq", pa.int64()), ("k", pa.int32()), ("status", pa.string()), ("m_id", pa.int64()), ("usr_id", pa.int64()),
    ("fin", pa.decimal128(28, 4)), ("mer_name", pa.string()), ("mer_code", pa.string()), ("cp", pa.int64()), ("year_start", pa.int32()),
    ("year_stop", pa.int32()), ("type_fin", pa.int32()), ("to_id", pa.int64()), ("to_seq", pa.int64()), ("to_k", pa.int32()), ("to_usr", pa.int64())])
REPORT_TYPES = """what string, seq long, k int, status string, m_id long, usr_id long, fin decimal(28,4), mer_name string, mer_code string,
    cp long, year_start int, year_stop int, type_fin int, to_id long, to_seq long, to_k int, to_usr long"""
VALUES = ("mer_name", "mer_code", "cp", "year_start", "year_stop", "type_fin")
LAST = 1 << 62


class Part(Budget):
    """Activities that entries of one part name, with their participants. New ones have (seq, k) as their id.

    ``users`` holds the links of users that the entries name, by user, as (activity, user) before the log; ``others``
    the activities whose further links a row has.
    """

    def __init__(self, rows: list[dict]):
        super().__init__(rows)
        self.added: dict[tuple, dict] = {}
        self.links, self.lost = [], set()
        for r in self.rows.values():
            r["users"] = {user: (r["m_id"], user) for user in r["users"] or []}
            r["others"] = [r["m_id"]] if r["others"] else []
            self.links += [*r["users"].values(), *((i, None) for i in r["others"])]

    def alive(self, row: dict, seq: int) -> bool:
        return all(not r.get("gone") and (r.get("dies") or LAST) >= seq for r in [row, *self.above(row)])

    def find(self, e: dict, kind: str) -> dict | None:
        """The activity that an entry names as its own (``mer``) or as the ``parent``."""
        rows = self.added.get((e[f"{kind}_name"], e[f"{kind}_code"])), self.rows.get(e[f"{kind}_id"])
        return next((r for r in rows if r and self.alive(r, e["seq"])), None)

    def new(self, seq: int, k: int, values: dict, **more) -> dict:
        row = {x: values[x] for x in VALUES} | {"m_id": (seq, k), "fixed": values["type_fin"] == 1, "fin": None, "parent": None,
                                                "children": 0, "held": Decimal(0), "users": {}, "others": []} | more
        self.rows[row["m_id"]] = self.added[row["mer_name"], row["mer_code"]] = row
        return row

    def remove(self, row: dict) -> None:
        """Take out a row with all below it. Derived rows above get their children's totals if two or more are left."""
        row["gone"] = True
        if parent := self.rows.get(row["parent"]):
            parent["held"] -= row["fin"] or 0
            parent["children"] -= 1
            self.lost.add(parent["m_id"])
            if parent["children"] > 1:
                self.total_up(parent)

    def split(self, row: dict, e: dict) -> None:
        """Give an occupied leaf two children: the old participants with the rest, and the new one with the amount."""
        shares = {1: (row["fin"] - e["amount"], row["users"], row["others"]), 2: (e["amount"], {e["usr_id"]: (e["seq"], None)}, [])}
        for k, (fin, users, others) in shares.items():
            self.new(e["seq"], k, row | {"mer_code": f"{row['mer_code']}.{k}"}, parent=row["m_id"], fin=fin, users=users, others=others)
        row |= {"children": 2, "held": row["fin"], "users": {}, "others": []}

    def carry_out(self, e: dict) -> str:
        op, user, amount, row = e["op"], e["usr_id"], e["amount"], self.find(e, "mer")
        if op == "add_activity":
            if row:
                return "exists"
            parent, before = self.find(e, "parent"), self.added.get((e["mer_name"], e["mer_code"]))
            row = self.new(e["seq"], 0, e)
            if add_below(self, row, parent, amount):
                if parent:  # the first new child takes the participants
                    row |= {"users": parent["users"], "others": parent["others"]}
                    parent |= {"users": {}, "others": []}
                return "applied"
            del self.rows[row["m_id"]], self.added[row["mer_name"], row["mer_code"]]
            if before:
                self.added[row["mer_name"], row["mer_code"]] = before
            return "over_budget"
        if not row:
            return "not_found"
        if op == "delete_activity":
            self.remove(row)
        elif op == "set_amount":
            return "applied" if self.allows(row, amount) and self.give(row, amount) else "over_budget"
        elif row["children"]:
            return "not_leaf"
        elif op == "add_participant":
            if user in row["users"]:
                return "exists"
            if not row["users"] and not row["others"]:
                row["users"][user] = (e["seq"], None)
                return "applied" if self.allows(row, amount) and self.give(row, amount) else "linked_amount_declined"
            if row["fin"] is None or not 0 <= amount < row["fin"]:
                return "over_budget"
            self.split(row, e)
        elif user not in row["users"]:
            return "not_linked"
        elif op == "remove_participant":
            del row["users"][user]
            if not row["users"] and not row["others"]:
                self.remove(row)
        elif e["new_usr_id"] in row["users"]:
            return "exists"
        else:
            row["users"][e["new_usr_id"]] = row["users"].pop(user)
        return "applied"

    def report(self) -> list[dict]:
        """Everything that differs from before the log, as rows of ``REPORT``."""
        def to(i) -> dict:
            return {"to_seq": i[0], "to_k": i[1]} if isinstance(i, tuple) else {"to_id": i}

        old = [r for r in self.rows.values() if not isinstance(r["m_id"], tuple)]
        told = [r for r in self.rows.values() if r["users"] or r["others"] or r["m_id"] in self.lost or isinstance(r["m_id"], tuple)]
        alive = [r for r in told if self.alive(r, LAST)]
        out = [{"what": "row", "m_id": r["m_id"], "fin": r["fin"]} for r in old if r["m_id"] in self.changed]
        out += [{"what": "gone", "m_id": r["m_id"]} for r in old if r.get("gone")]
        out += [{"what": "lost"} | to(r["m_id"]) for r in alive if r["m_id"] in self.lost]
        left = set(self.links)
        for r in alive:
            if isinstance(r["m_id"], tuple):
                out.append({x: r[x] for x in VALUES} | {"what": "new", "seq": r["m_id"][0], "k": r["m_id"][1], "fin": r["fin"]} | to(r["parent"]))
            for user, link in [*r["users"].items(), *((None, (i, None)) for i in r["others"])]:
                if user is not None and link[1] is None:
                    out.append({"what": "linked", "seq": link[0], "to_usr": user} | to(r["m_id"]))
                    continue
                left.discard(link)
                if link != (r["m_id"], user):
                    out.append({"what": "link", "m_id": link[0], "usr_id": link[1], "to_usr": user} | to(r["m_id"]))
        return out + [{"what": "link", "m_id": i, "usr_id": user} for i, user in left]


def _carry_out_part(rows: list[dict], entries: list[dict]) -> list[dict]:
    part = Part(rows)
    for e in entries:  # only rows that are named need more than their amounts
        for kind in ("mer", "parent"):
            if row := part.rows.get(e[f"{kind}_id"]):
                row |= e[f"{kind}_values"] | {"mer_name": e[f"{kind}_name"], "mer_code": e[f"{kind}_code"]}
    done = [{"what": "entry", "seq": e["seq"], "status": part.carry_out(e)} for e in sorted(entries, key=lambda e: e["seq"])]
    return done + part.report()


def _parts(acts: DataFrame, members: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows and the ``entries`` (with ``mer_id`` and ``parent_id``) of all parts, where ``part`` tells which, and the
    ``mtu_id`` of links that parts report one by one."""
    known = stage_table(budget_rows(acts))
    named = entries.select(F.explode(F.array("mer_id", "parent_id")).alias("m_id")).where("m_id IS NOT NULL").distinct()
    about = stage_table(named.join(known, "m_id").select("m_id", F.col("parent").alias("parent_m_id"), "fixed"))
    ways = stage_table(ways_to_limits(known, about.select(F.explode(F.array("m_id", "parent_m_id")).alias("start_id")).where("start_id IS NOT NULL")))
    tops = stage_table(ways.select("start_id", "top").distinct())
    # an activity belongs to the part around it, and to the one below it as well if it is fixed
    around = about.join(tops.select(F.col("start_id").alias("parent_m_id"), F.col("top").alias("around")), "parent_m_id", "left")
    around = stage_table(around.select("m_id", F.coalesce("around", "m_id").alias("around"), F.when(F.col("fixed"), F.col("m_id")).alias("below")))

    limit = lambda column: F.when(F.isnotnull(column), F.xxhash64(F.lit("limit"), column))
    key = lambda kind: F.when(F.isnotnull(f"{kind}_name") & F.isnotnull(f"{kind}_code"), F.xxhash64(F.lit("key"), f"{kind}_name", f"{kind}_code"))
    # keys that the log may create, and the entry's key that creates them: a second participant gives a leaf two children
    halves = F.transform(F.array(F.lit(".1"), F.lit(".2")), lambda end: F.xxhash64(F.lit("key"), "mer_name", F.concat("mer_code", end)))
    created = entries.select(key("mer").alias("by"), F.explode(F.when(F.col("op") == "add_activity", F.array(key("mer")))
                                                               .when(F.col("op") == "add_participant", halves)).alias("created")).distinct()
    tied = (entries.withColumn("own", key("mer")).withColumn("above", key("parent"))
            .join(around.withColumnRenamed("m_id", "mer_id"), "mer_id", "left")
            .join(tops.select(F.col("start_id").alias("parent_id"), "top"), "parent_id", "left"))
    tied = stage_table(tied.withColumn("ties", F.array(limit("around"), limit("below"), limit("top"))))
    ties = tied.select(F.col("own").alias("a"), F.explode(F.array_compact("ties")).alias("b"))
    for name in ("own", "above"):
        ties = ties.unionByName(tied.select(F.col("own").alias("a"), F.col(name).alias("created")).distinct().join(created, "created").select("a", F.col("by").alias("b")))
    groups = stage_table(connected_components(ties))

    def placed(df: DataFrame, by: str) -> DataFrame:
        return df.join(groups.withColumnRenamed("id", by), by, "left").withColumn("part", F.coalesce("component", by))

    asked = stage_table(placed(tied, "own").select("part", *entries.columns))
    rows = placed(ways.select("top", "m_id").distinct().withColumn("limit", limit("top")), "limit").select("part", "m_id")
    rows = stage_table(rows.unionByName(placed(around.withColumn("limit", limit("around")), "limit").select("part", "m_id")).distinct())
    users = asked.select("part", F.explode(F.array("usr_id", "new_usr_id")).alias("usr_id")).where("usr_id IS NOT NULL").distinct()
    # links of users that a part's entries name are followed one by one, a row's further links together
    links = stage_table(members.select("mtu_id", F.col("mer_id").alias("m_id"), "usr_id").join(rows, "m_id")
                        .join(users.withColumn("known", F.lit(True)), ["part", "usr_id"], "left"))
    held = links.groupBy("part", "m_id").agg(F.collect_set(F.when(F.col("known"), F.col("usr_id"))).alias("users"), F.count_if(F.col("known").isNull()).alias("others"))
    ends = entries.where("op = 'delete_activity' AND mer_id IS NOT NULL").select(F.col("mer_id").alias("anc_id"), "seq")
    above = ancestors(acts, about.select(F.col("m_id").alias("start_id")), known.select("m_id", F.col("parent").alias("parent_m_id")))
    dies = above.join(ends, "anc_id").groupBy(F.col("start_id").alias("m_id")).agg(F.min("seq").alias("dies"))
    rows = rows.join(known, "m_id").join(held, ["part", "m_id"], "left").join(dies, "m_id", "left")
    return rows, asked, links.where("known").select("mtu_id")


def _new_ids(acts: DataFrame, new: DataFrame) -> DataFrame:
    new = assign_keys(new, ["seq", "k"], next_key(acts, "m_id"), "new_id")
    return stage_table(assign_keys(new, ["seq", "k"], next_key(acts, "mer_node"), "new_node"))


def apply_log(acts: DataFrame, members: DataFrame, holders: DataFrame, log: DataFrame) -> TreeChange:
    """Carry out ``log`` (the columns of a change log) in the order of ``seq``; returns new tables and one outcome per entry.

    * Entries with a problem (``sources.ingest.check_changes``) have it as their outcome and change nothing.
    * A key that several activities have names none: ``ambiguous``, and ``exists`` if it is to be added.
    * ``add_activity`` follows ``additions.import_additions``; ``set_amount`` is ``over_budget`` if a fixed budget can't carry it.
    * ``delete_activity`` takes everything below along. ``remove_participant`` deletes a leaf that it empties.
    * ``add_participant`` gives an empty leaf the amount, if the budget allows it, and splits an occupied one in two.

    Other outcomes are ``applied``, ``not_found``, ``not_leaf``, ``not_linked``, ``exists`` and ``linked_amount_declined``.
    """
    entries = stage_table(check_changes(log, holders).withColumnRenamed("problem", "status"))
    wanted = entries.select("mer_name", "mer_code").union(entries.select("parent_name", "parent_code")).distinct()
    # where a key names one activity, the least values are its own
    values = F.struct(*[F.min(x).alias(x) for x in VALUES if x not in ("mer_name", "mer_code")])
    keys = stage_table(acts.join(wanted, ["mer_name", "mer_code"]).groupBy("mer_name", "mer_code").agg(
        F.count("*").alias("n"), F.min("m_id").alias("id"), values.alias("values")))
    for kind in ("mer", "parent"):
        entries = entries.join(keys.toDF(*[f"{kind}_{x.removeprefix('mer_')}" for x in keys.columns]), [f"{kind}_name", f"{kind}_code"], "left")
    several = F.when(F.col("mer_n") > 1, F.when(F.col("op") == "add_activity", "exists").otherwise("ambiguous")).when(F.col("parent_n") > 1, "ambiguous")
    entries = stage_table(entries.withColumn("status", F.coalesce("status", several)).drop("mer_n", "parent_n"))

    rows, asked, single_links = _parts(acts, members, entries.where("status IS NULL").drop("status"))
    report = by_part(rows, asked, _carry_out_part, REPORT, REPORT_TYPES)
    outcomes = entries.where("status IS NOT NULL").select("seq", "status").unionByName(report.where("what = 'entry'").select("seq", "status"))

    new = _new_ids(acts, report.where("what = 'new'"))
    refer = new.select(F.col("seq").alias("to_seq"), F.col("k").alias("to_k"), "new_id", "new_node")
    # "to" names the row that a report leads to, whether it is old or new
    led = report.join(refer, ["to_seq", "to_k"], "left").withColumn("to", F.coalesce("to_id", "new_id"))
    old_nodes = acts.select(F.col("m_id").alias("to_id"), F.col("mer_node").alias("old_node"))
    above = led.where("what = 'new'").join(old_nodes, "to_id", "left").select("seq", "k", F.coalesce("old_node", "new_node").alias("mer_parent"))
    grown = new.join(above, ["seq", "k"]).select(*[F.col({"m_id": "new_id", "mer_node": "new_node"}.get(x, x)).alias(x) for x in ACT_COLS])
    gone = stage_table(descendants(acts, report.where("what = 'gone'").select(F.col("m_id").alias("start_id"))).select("m_id").distinct())
    kept = with_amounts(acts.select(*ACT_COLS), report.where("what = 'row'")).join(gone, "m_id", "left_anti")
    after = stage_table(kept.unionByName(grown).withColumn("fin", F.col("fin").cast(AMOUNT)).select(*ACT_COLS))

    moves = stage_table(led.where("what = 'link'").select(F.col("m_id").alias("mer_id"), "usr_id", "to", "to_usr", F.lit(True).alias("moved")))
    single = moves.where("usr_id IS NOT NULL")
    rest = moves.where("usr_id IS NULL").select("mer_id", F.col("to").alias("rest_to"), F.col("moved").alias("rest_moved"))
    own = single_links.withColumn("by_itself", F.lit(True))
    links = members.select(*LINK_COLS).join(single, ["mer_id", "usr_id"], "left").join(own, "mtu_id", "left").join(rest, "mer_id", "left")
    target = F.when(F.col("moved"), F.col("to")).when(F.col("rest_moved") & F.col("by_itself").isNull(), F.col("rest_to")).otherwise(F.col("mer_id"))
    links = links.select("mtu_id", target.alias("mer_id"), F.when(F.col("moved"), F.col("to_usr")).otherwise(F.col("usr_id")).alias("usr_id"))
    links = links.where("mer_id IS NOT NULL").join(gone.withColumnRenamed("m_id", "mer_id"), "mer_id", "left_anti").select(*LINK_COLS)
    linked = led.where("what = 'linked'").select("seq", F.col("to").alias("mer_id"), F.col("to_usr").alias("usr_id"))
    links = links.unionByName(assign_keys(linked, ["seq"], next_key(members, "mtu_id"), "mtu_id").select(*LINK_COLS))

    closed = close_gaps(after, stage_table(links), stage_table(led.where("what = 'lost'").select(F.col("to").alias("m_id")).distinct()))
    return TreeChange(closed.activities, closed.members, outcomes)


def tree_apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activities after the stored change log; writes them with the new links and every entry's outcome."""
    acts, members, holders = (read_table(spark, data_dir, x) for x in ("activities", "activity_members", "account_holders"))
    change = apply_log(acts, members, holders, read_changes(spark, data_dir))
    return save_snapshot(change, work_path(spark, "change-log")).activities
