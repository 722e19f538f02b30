"""The activity forest: parent and child relations and the two closures.

An activity row has two surrogate keys: ``m_id`` identifies the row and
``mer_node`` is what children point at through ``mer_parent``.

* Children of a row: every row whose ``mer_parent`` equals its ``mer_node``.
* Parent of a row: the row owning ``mer_node = mer_parent``, the smallest
  ``m_id`` if several do. A row with NULL ``mer_parent`` is a root; one whose
  ``mer_parent`` matches nothing is an orphan.

Closures are built level by level with a frontier join, and each level is
written to the checkpoint folder. Each node is met once per start, at its fewest
steps, so cycles end the walk. The number of jobs grows with the tree depth, not
the table size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.operators.lineage import stage_table


def child_edges(acts: DataFrame) -> DataFrame:
    """``(m_id, child_id)``: one row per parent row and child row."""
    parents = acts.select("m_id", F.col("mer_node").alias("_node"))
    kids = acts.where(F.col("mer_parent").isNotNull()).select(
        F.col("m_id").alias("child_id"), F.col("mer_parent").alias("_node"))
    return parents.join(kids, "_node").select("m_id", "child_id")


def node_owner(acts: DataFrame) -> DataFrame:
    """``(mer_node, owner_m_id)``: the row a pointer to ``mer_node`` resolves to."""
    return acts.groupBy("mer_node").agg(F.min("m_id").alias("owner_m_id"))


def parent_ids(acts: DataFrame) -> DataFrame:
    """``(m_id, parent_m_id, is_orphan)`` for every row."""
    owners = node_owner(acts).withColumnRenamed("mer_node", "mer_parent")
    p = acts.select("m_id", "mer_parent").join(owners, "mer_parent", "left")
    return p.select(
        "m_id", F.col("owner_m_id").alias("parent_m_id"),
        (F.col("mer_parent").isNotNull() & F.col("owner_m_id").isNull()).alias("is_orphan"))


def child_stats(acts: DataFrame) -> DataFrame:
    """``(m_id, children, child_total)``: direct children and their summed ``fin`` (NULL if none)."""
    per_node = (acts.where(F.col("mer_parent").isNotNull())
                .groupBy(F.col("mer_parent").alias("mer_node"))
                .agg(F.count(F.lit(1)).alias("children"), F.sum("fin").alias("child_total")))
    out = acts.select("m_id", "mer_node").join(per_node, "mer_node", "left")
    return out.select("m_id", F.coalesce("children", F.lit(0)).alias("children"), "child_total")


def descendants(acts: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """``(start_id, m_id, level)``: nodes reachable by child steps, ``level`` 1 for the start.

    ``starts`` (a frame with ``start_id``) limits the walk to those rows;
    default every row.
    """
    edges = stage_table(child_edges(acts))
    if starts is None:
        frontier = acts.select(F.col("m_id").alias("start_id"), "m_id")
    else:
        frontier = starts.select("start_id").distinct().join(
            acts.select(F.col("m_id").alias("start_id")), "start_id").withColumn("m_id", F.col("start_id"))
    frontier = stage_table(frontier.withColumn("level", F.lit(1)))
    levels = [frontier]
    level = 1
    while True:
        level += 1
        seen = reduce(DataFrame.unionByName, levels).select("start_id", "m_id")
        step = (frontier.join(edges, "m_id")
                .select("start_id", F.col("child_id").alias("m_id"))
                .distinct()
                .join(seen, ["start_id", "m_id"], "left_anti")
                .withColumn("level", F.lit(level)))
        step = stage_table(step)
        if step.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        levels.append(step)
        frontier = step


def ancestors(acts: DataFrame, starts: DataFrame | None = None, parents: DataFrame | None = None) -> DataFrame:
    """``(start_id, anc_id, distance)``: the walk up through parents, the start at distance 0.

    The walk ends at a root, an orphan, or when it meets a row it already
    visited (a cycle). ``parents`` are the ``parent_ids`` of ``acts``, if they are known.

    A row has one parent, so a walk that meets a row again goes round for ever. To notice this,
    a walk remembers the row where it was at the last power of two.
    """
    parents = parent_ids(acts) if parents is None else parents
    par = stage_table(parents.where(F.col("parent_m_id").isNotNull()).select(F.col("m_id").alias("anc_id"), "parent_m_id"))
    if starts is None:
        frontier = acts.select(F.col("m_id").alias("start_id"), F.col("m_id").alias("anc_id"))
    else:
        frontier = starts.select("start_id").distinct().join(
            acts.select(F.col("m_id").alias("start_id")), "start_id").withColumn("anc_id", F.col("start_id"))
    frontier = stage_table(frontier.select("start_id", "anc_id", F.lit(0).alias("distance"), F.col("anc_id").alias("mark")))
    levels = [frontier]
    distance, round_again = 0, False
    while True:
        distance += 1
        mark = F.col("parent_m_id") if distance & (distance - 1) == 0 else F.col("mark")
        step = stage_table(frontier.join(par, "anc_id").select(
            "start_id", F.col("parent_m_id").alias("anc_id"), F.lit(distance).alias("distance"), mark.alias("mark"),
            (F.col("parent_m_id") == F.col("mark")).alias("met")))
        going, met = step.agg(F.count_if(~F.col("met")), F.count_if("met")).first()
        round_again = round_again or met > 0
        if not going:
            break
        frontier = step.where("NOT met").drop("met")
        levels.append(frontier)
    walk = reduce(DataFrame.unionByName, levels).drop("mark")
    return walk.groupBy("start_id", "anc_id").agg(F.min("distance").alias("distance")) if round_again else walk


def rows_on_cycles(parents: DataFrame) -> DataFrame:
    """``m_id`` of the rows whose way up leads back to them; ``parents`` has ``m_id`` and ``parent_m_id``.

    Every turn doubles the steps taken. Ways that end drop out, and the others lead into
    a cycle. So the turns needed are the logarithm of the depth.
    """
    ways = parents.where("parent_m_id IS NOT NULL").select("m_id", F.col("parent_m_id").alias("up"))
    before = None
    while True:
        # written, so that the next turn starts from a plain table
        ways = stage_table(ways)
        now = ways.agg(F.count("*"), F.count_distinct("up")).first()
        if now == before or not now[0]:
            return ways.select(F.col("up").alias("m_id")).distinct()
        before = now
        ways = ways.join(ways.select(F.col("m_id").alias("up"), F.col("up").alias("next")), "up").select("m_id", F.col("next").alias("up"))


def on_upward_cycle(acts: DataFrame, walk: DataFrame | None = None) -> DataFrame:
    """``m_id`` of rows whose walk up through parents returns to themselves."""
    walk = walk if walk is not None else ancestors(acts)
    p = parent_ids(acts).where(F.col("parent_m_id").isNotNull())
    hit = walk.join(p, (walk.start_id == p.parent_m_id) & (walk.anc_id == p.m_id))
    return hit.select(p.m_id).distinct()


def on_downward_cycle(closure: DataFrame, edges: DataFrame) -> DataFrame:
    """``m_id`` of rows reachable from one of their own children."""
    e = edges.select(F.col("m_id").alias("_v"), F.col("child_id").alias("start_id"))
    hit = closure.join(e, "start_id").where(F.col("m_id") == F.col("_v"))
    return hit.select("m_id").distinct()
