"""Taking participants off leaves, and the leaves that this empties out of the tree.

A leaf that lost its last participant is deleted. A parent that is left with a
single child takes over that child's children and participants, and the child
goes. That can leave the parent with a single child again, and so on down.

All of this is worked out at once. Sole children form chains. In each chain
everything below the highest parent that lost a leaf merges into that parent.
Chains are followed by doubling the steps with every turn, so a chain of a
thousand rows takes ten turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.operators.lineage import stage_table
from bursar.plans.tree.changes import TreeChange, merge_into_targets, recode_below
from bursar.plans.tree.forest import parent_ids, rows_on_cycles


def _highest_losers(sole: DataFrame, losers: DataFrame) -> DataFrame:
    """``(m_id, target_m_id)``: for sole children (m_id, parent_m_id) the highest of ``losers`` (m_id) above them in their chain.

    A chain goes up from sole child to sole child and ends at a row that isn't one.
    """
    marks = losers.select(F.col("m_id").alias("up"), F.col("m_id").alias("target"))
    ways = stage_table(sole.select("m_id", F.col("parent_m_id").alias("up")).join(marks, "up", "left"))
    while True:
        above = ways.select(F.col("m_id").alias("up"), F.col("up").alias("next"), F.col("target").alias("higher"))
        further = stage_table(ways.join(above, "up", "left").select(
            "m_id", F.coalesce("next", "up").alias("up"), F.coalesce("higher", "target").alias("target"), F.col("next").isNotNull().alias("moved")))
        ways = further.drop("moved")
        if further.where("moved").isEmpty():
            return ways.where("target IS NOT NULL").select("m_id", F.col("target").alias("target_m_id"))


def close_gaps(acts: DataFrame, members: DataFrame, losers: DataFrame) -> TreeChange:
    """Tidy up below ``losers`` (m_id), activities that lost a child: merge single children, then rebuild the codes.

    Rows on a cycle never merge.
    """
    parents = stage_table(parent_ids(acts).select("m_id", "parent_m_id"))
    single = (parents.where("parent_m_id IS NOT NULL").groupBy("parent_m_id").agg(F.min("m_id").alias("m_id"), F.count("*").alias("n")).where("n = 1")
              .join(rows_on_cycles(parents), "m_id", "left_anti"))
    merged = stage_table(_highest_losers(single.select("m_id", "parent_m_id"), losers))
    result = merge_into_targets(acts, members, merged, recode=False, parents=parents)
    tops = losers.join(merged, "m_id", "left_anti").select(F.col("m_id").alias("start_id"))
    return TreeChange(recode_below(stage_table(result.activities), stage_table(tops)), result.members)


def prune_emptied(acts: DataFrame, members: DataFrame, requests: DataFrame) -> TreeChange:
    """Unlink users from leaves and delete the leaves that lost their last link; ``requests`` has ``mer_id`` and ``usr_id``.

    Requests for unknown activities, for ones with children and without a user
    change nothing; their order and repeats don't matter. Links without a known
    user are links too. Then the gaps are closed.
    """
    parents = stage_table(parent_ids(acts).select("m_id", "parent_m_id"))
    inner = parents.select(F.col("parent_m_id").alias("mer_id"))
    asked = requests.select("mer_id", "usr_id").distinct().join(inner, "mer_id", "left_anti").withColumn("_asked", F.lit(True))
    links = stage_table(members.join(asked, ["mer_id", "usr_id"], "left").withColumn("_asked", F.coalesce("_asked", F.lit(False))))
    emptied = links.groupBy("mer_id").agg(F.every("_asked").alias("_all")).where("_all").select(F.col("mer_id").alias("m_id"))
    emptied = stage_table(parents.join(emptied, "m_id"))
    losers = stage_table(emptied.where("parent_m_id IS NOT NULL").select(F.col("parent_m_id").alias("m_id")).distinct())
    rest = stage_table(acts.join(emptied, "m_id", "left_anti").select(*acts.columns))
    return close_gaps(rest, links.where("NOT _asked").select(*members.columns), losers)
