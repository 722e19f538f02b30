"""Per-activity facts of the budget tree, one answer per row or per request.

Each answers, for every activity at once, a question a caller would ask
about one activity: its id for a business key, its parent, whether it is a
leaf, its children and participants, sibling and child totals, the fixed
budget it draws on, the amount it may be given, and the years it may span.
Amounts are ``fin``; ``type_fin = 1`` marks a fixed budget, ``0`` an amount
derived from the children.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursar.functions.columns import null_safe_min
from bursar.operators.keys import rank_within
from bursar.operators.lineage import cut_lineage, stage_table
from bursar.plans.tree.forest import (
    ancestors, child_edges, child_stats, descendants, on_downward_cycle, on_upward_cycle,
    parent_ids)

AMOUNT = T.DecimalType(18, 4)
TOTAL = T.DecimalType(28, 4)


def lookup_id(acts: DataFrame) -> DataFrame:
    """Per business key (name, code): how many rows hold it, and the id if exactly one does."""
    keyed = acts.where(F.col("mer_code").isNotNull())
    return (keyed.groupBy("mer_name", "mer_code")
            .agg(F.count(F.lit(1)).alias("matches"), F.min("m_id").alias("_id"))
            .select("mer_name", "mer_code", "matches",
                    F.when(F.col("matches") == 1, F.col("_id")).alias("m_id")))


def exists(acts: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (mer_name, mer_code) with ``found``: some row has exactly that key."""
    keys = acts.select("mer_name", "mer_code").distinct().withColumn("_hit", F.lit(True))
    return (requests.select("mer_name", "mer_code").distinct()
            .join(keys, ["mer_name", "mer_code"], "left")
            .select("mer_name", "mer_code", F.coalesce("_hit", F.lit(False)).alias("found")))


def is_leaf(acts: DataFrame) -> DataFrame:
    return child_stats(acts).select("m_id", (F.col("children") == 0).alias("is_leaf"))


def child_count(acts: DataFrame) -> DataFrame:
    return child_stats(acts).select("m_id", "children")


def child_sum(acts: DataFrame) -> DataFrame:
    """Total ``fin`` of the direct children, 0 without children."""
    return child_stats(acts).select(
        "m_id", F.coalesce("child_total", F.lit(0)).cast(TOTAL).alias("child_sum"))


def sibling_sum(acts: DataFrame) -> DataFrame:
    """Total ``fin`` of the other rows with the same (non-NULL) ``mer_parent``; 0 for roots."""
    totals = (acts.where(F.col("mer_parent").isNotNull())
              .groupBy("mer_parent").agg(F.sum("fin").alias("_total")))
    out = acts.select("m_id", "mer_parent", "fin").join(totals, "mer_parent", "left")
    value = F.coalesce("_total", F.lit(0)) - F.coalesce("fin", F.lit(0))
    return out.select("m_id", F.when(F.col("mer_parent").isNull(), F.lit(0))
                      .otherwise(value).cast(TOTAL).alias("sibling_sum"))


def with_parent(acts: DataFrame) -> DataFrame:
    """``acts`` with ``parent_m_id``, ``is_orphan`` and the parent's ``p_fin``,
    ``p_type_fin``, ``p_year_start``, ``p_year_stop``."""
    p = parent_ids(acts)
    par = acts.select(F.col("m_id").alias("parent_m_id"), F.col("fin").alias("p_fin"),
                      F.col("type_fin").alias("p_type_fin"),
                      F.col("year_start").alias("p_year_start"), F.col("year_stop").alias("p_year_stop"))
    return acts.join(p, "m_id").join(par, "parent_m_id", "left")


def parent_amount(acts: DataFrame) -> DataFrame:
    """The parent's ``fin`` as stored; 0 for roots and orphans."""
    w = with_parent(acts)
    return w.select("m_id", F.when(F.col("parent_m_id").isNull(), F.lit(0).cast(AMOUNT))
                    .otherwise(F.col("p_fin")).alias("parent_fin"))


def participant_count(acts: DataFrame, members: DataFrame) -> DataFrame:
    """Links on the row itself, NULL and unknown users and repeated links included."""
    per = members.groupBy("mer_id").agg(F.count(F.lit(1)).alias("_n"))
    out = acts.select("m_id").join(per, acts.m_id == per.mer_id, "left")
    return out.select("m_id", F.coalesce("_n", F.lit(0)).alias("participants"))


def has_participant(acts: DataFrame, members: DataFrame, holders: DataFrame,
                    requests: DataFrame) -> DataFrame:
    """``requests`` (mer_id, usr_id) with ``linked``; NULL if the user or activity is unknown."""
    r = requests.select("mer_id", "usr_id").distinct()
    users = holders.select(F.col("holder_id").alias("usr_id")).withColumn("_u", F.lit(True))
    nodes = acts.select(F.col("m_id").alias("mer_id")).withColumn("_a", F.lit(True))
    links = members.select("mer_id", "usr_id").distinct().withColumn("_l", F.lit(True))
    out = (r.join(users, "usr_id", "left").join(nodes, "mer_id", "left")
           .join(links, ["mer_id", "usr_id"], "left"))
    linked = (F.when(F.col("_u").isNull() | F.col("_a").isNull(), F.lit(None).cast("boolean"))
              .otherwise(F.coalesce("_l", F.lit(False))))
    return out.select("mer_id", "usr_id", linked.alias("linked"))


def funding_anchor(acts: DataFrame, walk: DataFrame | None = None) -> DataFrame:
    """The nearest fixed-budget row on the walk up from each row (itself included)."""
    walk = walk if walk is not None else ancestors(acts)
    fixed = acts.where(F.col("type_fin") == 1).select(F.col("m_id").alias("anc_id"))
    hits = walk.join(fixed, "anc_id")
    best = hits.groupBy("start_id").agg(F.min(F.struct("distance", "anc_id")).alias("_b"))
    out = acts.select(F.col("m_id")).join(best, acts.m_id == best.start_id, "left")
    return out.select("m_id", F.col("_b.anc_id").alias("anchor_m_id"),
                      F.col("_b.distance").cast("int").alias("distance"))


def allowed_amount(acts: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (m_id, req) with ``allowed``: the amount the row may be given, NULL if refused.

    Fixed row: the smaller of ``req`` and its own amount. Else, under a fixed
    parent: the smaller of ``req`` and what the parent leaves after the
    siblings. Else ``req`` if strictly below the nearest fixed ancestor's
    amount. Any NULL operand refuses.
    """
    w = with_parent(acts).select("m_id", "fin", "type_fin", "parent_m_id", "p_fin", "p_type_fin")
    anchor = funding_anchor(acts, ancestors(acts, requests.select(F.col("m_id").alias("start_id"))))
    anchor_fin = acts.select(F.col("m_id").alias("anchor_m_id"), F.col("fin").alias("a_fin"))
    r = (requests.join(w, "m_id")
         .join(sibling_sum(acts), "m_id")
         .join(anchor.select("m_id", "anchor_m_id"), "m_id", "left")
         .join(anchor_fin, "anchor_m_id", "left"))
    req = F.col("req")
    allowed = (F.when(F.col("type_fin") == 1, null_safe_min(req, F.col("fin")))
               .when(F.col("parent_m_id").isNotNull() & (F.col("p_type_fin") == 1),
                     null_safe_min(req, F.col("p_fin") - F.col("sibling_sum")))
               .when(req < F.col("a_fin"), req))
    return r.select("m_id", "req", allowed.cast(T.DecimalType(19, 4)).alias("allowed"))


def clamp_years(acts: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (m_id, kind, year) with ``clamped``: the year kept inside the parent's range.

    Without a parent the year stands. Outside the parent's range (a NULL bound
    counts as outside) a ``start`` becomes the parent's start and a ``stop``
    the parent's stop.
    """
    w = with_parent(acts).select("m_id", "parent_m_id", "p_year_start", "p_year_stop")
    r = requests.join(w, "m_id")
    year = F.col("year")
    inside = F.coalesce((year >= F.col("p_year_start")) & (year <= F.col("p_year_stop")), F.lit(False))
    clamped = (F.when(year.isNull(), F.lit(None).cast("int"))
               .when(F.col("parent_m_id").isNull() | inside, year)
               .when(F.col("kind") == "start", F.col("p_year_start"))
               .otherwise(F.col("p_year_stop")))
    return r.select("m_id", "kind", "year", clamped.cast("int").alias("clamped"))


def subtree_levels(acts: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Per start and level below it: the nodes on that level, and the subtree height."""
    closure = closure if closure is not None else descendants(acts)
    per_level = closure.groupBy("start_id", "level").agg(F.count(F.lit(1)).alias("nodes"))
    # at most one row per level of one subtree: bounded by the tree depth
    height = F.max("level").over(Window.partitionBy("start_id"))
    return per_level.select("start_id", "level", "nodes", height.alias("height"))


def rollup_amounts(acts: DataFrame) -> DataFrame:
    """Derived amounts recomputed bottom-up as the total of the children's new amounts.

    Leaves and fixed rows keep their amount; so do rows on a cycle or whose
    subtree reaches one. Runs one round per tree level: a derived row is
    settled once all its children are.
    """
    edges = cut_lineage(child_edges(acts))
    closure = descendants(acts)
    cyc = on_downward_cycle(closure, edges)
    tainted = (closure.join(cyc.withColumnRenamed("m_id", "_c"), closure.m_id == F.col("_c"))
               .select(F.col("start_id").alias("m_id")).distinct().withColumn("_bad", F.lit(True)))
    stats = child_stats(acts)
    state = (acts.select("m_id", "fin", "type_fin").join(stats, "m_id")
             .join(tainted, "m_id", "left"))
    settled = (F.col("children") == 0) | (F.col("type_fin") == 1) | F.col("_bad").isNotNull()
    state = cut_lineage(state.select("m_id", "fin", F.col("fin").cast(TOTAL).alias("new_fin"),
                                     settled.alias("done")))
    while True:
        kids = edges.join(state.select(F.col("m_id").alias("child_id"), F.col("new_fin").alias("_v"),
                                       F.col("done").alias("_d")), "child_id")
        ready = (kids.groupBy("m_id")
                 .agg(F.min(F.col("_d").cast("int")).alias("_all"), F.sum("_v").alias("_sum"))
                 .where(F.col("_all") == 1))
        upd = (state.where(~F.col("done")).select("m_id").join(ready, "m_id")
               .select("m_id", F.col("_sum").cast(TOTAL).alias("_sum"), F.lit(True).alias("_hit")))
        upd = cut_lineage(upd)
        if upd.isEmpty():
            break
        state = cut_lineage(
            state.join(upd, "m_id", "left")
            .select("m_id", "fin",
                    F.when(F.col("_hit"), F.col("_sum")).otherwise(F.col("new_fin")).alias("new_fin"),
                    (F.col("done") | F.col("_hit").isNotNull()).alias("done")))
    return state.select("m_id", "fin", "new_fin",
                        (~F.col("new_fin").eqNullSafe(F.col("fin"))).alias("changed"))


def audit(acts: DataFrame, members: DataFrame) -> DataFrame:
    """One row per (m_id, rule) broken; rules as listed in ``AUDIT_RULES``."""
    w = with_parent(acts).join(child_stats(acts), "m_id")
    linked = members.select(F.col("mer_id").alias("m_id")).distinct().withColumn("_linked", F.lit(True))
    dup = (acts.where(F.col("mer_code").isNotNull()).groupBy("mer_name", "mer_code")
           .agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1).drop("_k")
           .withColumn("_dup", F.lit(True)))
    cyc = on_upward_cycle(acts).withColumn("_cyc", F.lit(True))
    w = (w.join(linked, "m_id", "left").join(dup, ["mer_name", "mer_code"], "left")
         .join(cyc, "m_id", "left"))
    rules = {
        "root_not_fixed": F.col("mer_parent").isNull() & (F.col("type_fin") != 1),
        "overspent": (F.col("type_fin") == 1) & (F.col("child_total") > F.col("fin")),
        "only_child": F.col("children") == 1,
        "inner_participant": (F.col("children") > 0) & F.col("_linked").isNotNull(),
        "years_outside": F.col("parent_m_id").isNotNull() & (
            (F.col("year_start") < F.col("p_year_start")) | (F.col("year_stop") > F.col("p_year_stop"))),
        "duplicate_key": F.col("_dup").isNotNull(),
        "orphan": F.col("is_orphan"),
        "cycle": F.col("_cyc").isNotNull(),
    }
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return (w.select("m_id", F.explode(F.array_compact(broken)).alias("rule")))


AUDIT_RULES = ("root_not_fixed", "overspent", "only_child", "inner_participant", "years_outside",
               "duplicate_key", "orphan", "cycle")


def sibling_rank(parents: DataFrame) -> DataFrame:
    """``(m_id, parent_m_id, rank)``: position among the parent's children in ``m_id`` order; ``parents`` are ``parent_ids``."""
    p = parents.where(F.col("parent_m_id").isNotNull())
    return rank_within(p.select("m_id", "parent_m_id"), ["parent_m_id"], ["m_id"], "rank")


def renumber(acts: DataFrame, tops: DataFrame | None = None, parents: DataFrame | None = None) -> DataFrame:
    """``(m_id, mer_code, new_code)``: dotted codes rebuilt from positions.

    A root is ``1``; a child is its parent's new code, a dot and its rank
    among the parent's children by ``m_id``. Codes are assigned top-down one
    level at a time, each level joining only its own rows to the sibling
    ranks. Orphans keep their code and pass it on to the rows below them; rows
    on or below a cycle and those below a row without a code keep theirs. With ``tops`` (a frame of ``start_id``) only the
    subtrees below those rows are recoded, the tops keeping their own codes. ``parents`` are the ``parent_ids`` of ``acts``, if they are known.
    """
    ranks = sibling_rank(parent_ids(acts) if parents is None else parents)
    if tops is not None:
        # a row has one parent, so a walk down can only meet a row again by way of its top
        ranks = ranks.join(tops.select(F.col("start_id").alias("m_id")), "m_id", "left_anti")
    ranks = stage_table(ranks)
    if tops is None:
        tops_of_all = acts.join(ranks, "m_id", "left_anti")
        frontier = tops_of_all.select("m_id", F.when(F.col("mer_parent").isNull(), "1").otherwise(F.col("mer_code")).alias("new_code"))
    else:
        frontier = (tops.select(F.col("start_id").alias("m_id")).distinct()
                    .join(acts.select("m_id", F.col("mer_code").alias("new_code")), "m_id"))
    frontier = stage_table(frontier)
    levels = [frontier]
    while True:
        step = stage_table(frontier.withColumnRenamed("m_id", "parent_m_id").join(ranks, "parent_m_id")
                           .select("m_id", F.concat("new_code", F.lit("."), F.col("rank").cast("string")).alias("new_code")))
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
    codes = reduce(DataFrame.unionByName, levels)
    if tops is not None:
        codes = codes.join(tops.select(F.col("start_id").alias("m_id")), "m_id", "left_anti")
    out = acts.select("m_id", "mer_code").join(codes, "m_id", "left")
    return out.select("m_id", "mer_code", F.coalesce("new_code", "mer_code").alias("new_code"))
