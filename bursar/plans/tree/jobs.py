"""Activity-tree jobs over a data folder, one per report or snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.plans.tree import changes, profile
from bursar.plans.tree.additions import import_additions
from bursar.plans.tree.forest import descendants, parent_ids
from bursar.plans.tree.pruning import prune_emptied
from bursar.session import work_path
from bursar.sources.ingest import read_changes
from bursar.sources.tables import read_table


def _acts(spark, data_dir):
    return read_table(spark, data_dir, "activities")


def _members(spark, data_dir):
    return read_table(spark, data_dir, "activity_members")


def tree_lookup_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.lookup_id(_acts(spark, data_dir))


def tree_parent_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return parent_ids(_acts(spark, data_dir))


def tree_is_leaf(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.is_leaf(_acts(spark, data_dir))


def tree_child_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.child_count(_acts(spark, data_dir))


def tree_child_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.child_sum(_acts(spark, data_dir))


def tree_sibling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sibling_sum(_acts(spark, data_dir))


def tree_parent_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.parent_amount(_acts(spark, data_dir))


def tree_participant_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.participant_count(_acts(spark, data_dir), _members(spark, data_dir))


def tree_funding_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.funding_anchor(_acts(spark, data_dir))


def tree_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    return descendants(_acts(spark, data_dir)).select("start_id", "m_id", F.col("level").cast("int"))


def tree_subtree_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    out = profile.subtree_levels(_acts(spark, data_dir))
    return out.select("start_id", F.col("level").cast("int"), "nodes", F.col("height").cast("int"))


def tree_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.audit(_acts(spark, data_dir), _members(spark, data_dir))


def tree_renumber(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.renumber(_acts(spark, data_dir))


def tree_rollup_amounts(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Recompute derived amounts and store the recomputed activities as a new snapshot."""
    acts = _acts(spark, data_dir)
    rolled = profile.rollup_amounts(acts)
    snapshot = (acts.join(rolled.select("m_id", "new_fin"), "m_id")
                .withColumn("fin", F.col("new_fin").cast(profile.AMOUNT)).select(*acts.columns))
    path = out_path or work_path(spark, "activities")
    snapshot.write.mode("errorifexists").parquet(path)
    return rolled


def participant_yearly_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participant and year: the leaf activities they take part in that year, and the budget of these.

    A leaf's amount is spread evenly over its years, truncated to four places,
    the last year taking the rest; each of its participants counts it in full.
    Without a later stop year all of it falls in the start year.
    """
    acts = _acts(spark, data_dir)
    inner = acts.select(F.col("mer_parent").alias("mer_node"))
    leaves = acts.where(F.col("fin").isNotNull()).join(inner, "mer_node", "left_anti")
    last = F.greatest("year_start", "year_stop")  # a null stop year is passed over
    part = changes.truncate4(F.col("fin") / (last - F.col("year_start") + 1))
    years = leaves.select("m_id", "fin", part.alias("part"), (last - F.col("year_start")).alias("before"), last.alias("last"),
                          F.explode(F.sequence("year_start", last)).alias("year"))
    amount = F.when(F.col("year") == F.col("last"), F.col("fin") - F.col("part") * F.col("before")).otherwise(F.col("part"))
    users = read_table(spark, data_dir, "account_holders").select(F.col("holder_id").alias("usr_id"))
    links = _members(spark, data_dir).select(F.col("mer_id").alias("m_id"), "usr_id").distinct().join(users, "usr_id", "left_semi")
    return (links.join(years.select("m_id", "year", amount.cast("decimal(18,4)").alias("amount")), "m_id")
            .groupBy("usr_id", "year").agg(F.count("*").alias("activities"), F.sum("amount").cast("decimal(28,4)").alias("amount")))


def tree_split_by_year(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Split multi-year leaves; the new activities and links are stored as snapshots."""
    acts, members = _acts(spark, data_dir), _members(spark, data_dir)
    result = changes.split_by_year(acts, members)
    changes.save_snapshot(result, out_path or work_path(spark, "split-by-year"))
    return result.report


def tree_collapse_only_child(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge sole children into their parents; returns the new activities table."""
    result = changes.collapse_only_children(_acts(spark, data_dir), _members(spark, data_dir))
    changes.save_snapshot(result, out_path or work_path(spark, "collapse"))
    return result.activities


def _entries(spark, data_dir, op: str) -> DataFrame:
    return read_changes(spark, data_dir).where(F.lower(F.trim("op")) == op)


def tree_import_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree after all additions of the stored change log: years and amount of every activity, old and new."""
    acts = _acts(spark, data_dir)
    change = import_additions(acts, _members(spark, data_dir), _entries(spark, data_dir, "add_activity"))
    stored = changes.save_snapshot(change, work_path(spark, "import-additions"))
    new = F.col("seq").isNotNull()
    return stored.activities.join(stored.report, "m_id", "left").select(
        F.when(new, "new").otherwise("old").alias("source"), F.coalesce("seq", "m_id").alias("id"), "year_start", "year_stop",
        F.col("fin").cast(profile.TOTAL).alias("fin"))


def tree_prune_emptied(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree after all removals of participants in the stored change log: every activity's parent and number of links."""
    acts = _acts(spark, data_dir)
    asked = _entries(spark, data_dir, "remove_participant").join(profile.lookup_id(acts), ["mer_name", "mer_code"])
    change = prune_emptied(acts, _members(spark, data_dir), asked.select(F.col("m_id").alias("mer_id"), "usr_id"))
    stored = changes.save_snapshot(change, work_path(spark, "prune-emptied"))
    return (parent_ids(stored.activities).select("m_id", "parent_m_id")
            .join(profile.participant_count(stored.activities, stored.members), "m_id"))


# --- reference SQL (DuckDB dialect) -------------------------------------------------

_OWNER = "owner AS (SELECT mer_node, min(m_id) AS pid FROM activities GROUP BY mer_node)"
_PAR = f"{_OWNER}, par AS (SELECT a.m_id, o.pid FROM activities a JOIN owner o ON o.mer_node = a.mer_parent)"
_EDGES = "e AS (SELECT p.m_id, c.m_id AS child FROM activities p JOIN activities c ON c.mer_parent = p.mer_node)"
_DOWN = f"""{_EDGES},
walk(start_id, m_id, level, path) AS (
  SELECT m_id, m_id, 1, [m_id] FROM activities
  UNION ALL
  SELECT w.start_id, e.child, w.level + 1, list_append(w.path, e.child)
  FROM walk w JOIN e ON e.m_id = w.m_id WHERE NOT list_contains(w.path, e.child)),
closure AS (SELECT start_id, m_id, CAST(min(level) AS INTEGER) AS level FROM walk GROUP BY 1, 2)"""
_UP = f"""{_PAR},
up(start_id, anc_id, d, path) AS (
  SELECT m_id, m_id, 0, [m_id] FROM activities
  UNION ALL
  SELECT u.start_id, p.pid, u.d + 1, list_append(u.path, p.pid)
  FROM up u JOIN par p ON p.m_id = u.anc_id WHERE NOT list_contains(u.path, p.pid))"""

LOOKUP_ID_SQL = """
SELECT mer_name, mer_code, count(*) AS matches, CASE WHEN count(*) = 1 THEN min(m_id) END AS m_id
FROM activities WHERE mer_code IS NOT NULL GROUP BY mer_name, mer_code
"""

PARENT_ID_SQL = f"""
WITH {_OWNER}
SELECT a.m_id, o.pid AS parent_m_id, (a.mer_parent IS NOT NULL AND o.pid IS NULL) AS is_orphan
FROM activities a LEFT JOIN owner o ON o.mer_node = a.mer_parent
"""

IS_LEAF_SQL = """
SELECT a.m_id, NOT EXISTS (SELECT 1 FROM activities c WHERE c.mer_parent = a.mer_node) AS is_leaf
FROM activities a
"""

CHILD_COUNT_SQL = """
SELECT a.m_id, (SELECT count(*) FROM activities c WHERE c.mer_parent = a.mer_node) AS children
FROM activities a
"""

CHILD_SUM_SQL = """
SELECT a.m_id, CAST(coalesce((SELECT sum(c.fin) FROM activities c WHERE c.mer_parent = a.mer_node), 0)
                    AS DECIMAL(28, 4)) AS child_sum
FROM activities a
"""

SIBLING_SUM_SQL = """
SELECT a.m_id, CAST(CASE WHEN a.mer_parent IS NULL THEN 0 ELSE
       coalesce((SELECT sum(s.fin) FROM activities s WHERE s.mer_parent = a.mer_parent
                 AND s.m_id <> a.m_id), 0) END AS DECIMAL(28, 4)) AS sibling_sum
FROM activities a
"""

PARENT_AMOUNT_SQL = f"""
WITH {_OWNER}
SELECT a.m_id, CASE WHEN o.pid IS NULL THEN CAST(0 AS DECIMAL(18, 4)) ELSE p.fin END AS parent_fin
FROM activities a LEFT JOIN owner o ON o.mer_node = a.mer_parent LEFT JOIN activities p ON p.m_id = o.pid
"""

PARTICIPANT_COUNT_SQL = """
SELECT a.m_id, (SELECT count(*) FROM activity_members m WHERE m.mer_id = a.m_id) AS participants
FROM activities a
"""

FUNDING_ANCHOR_SQL = f"""
WITH RECURSIVE {_UP},
hits AS (SELECT u.start_id, u.anc_id, u.d FROM up u JOIN activities f ON f.m_id = u.anc_id
         WHERE f.type_fin = 1),
best AS (SELECT start_id, arg_min(anc_id, d) AS anchor_m_id, CAST(min(d) AS INTEGER) AS distance
         FROM hits GROUP BY start_id)
SELECT a.m_id, b.anchor_m_id, b.distance FROM activities a LEFT JOIN best b ON b.start_id = a.m_id
"""

DESCENDANTS_SQL = f"""
WITH RECURSIVE {_DOWN}
SELECT start_id, m_id, level FROM closure
"""

SUBTREE_LEVELS_SQL = f"""
WITH RECURSIVE {_DOWN}
SELECT start_id, level, count(*) AS nodes,
       CAST(max(level) OVER (PARTITION BY start_id) AS INTEGER) AS height
FROM closure GROUP BY start_id, level
"""

RENUMBER_SQL = f"""
WITH RECURSIVE {_PAR},
rk AS (SELECT m_id, pid, row_number() OVER (PARTITION BY pid ORDER BY m_id) AS r FROM par),
codes(m_id, code) AS (
  SELECT m_id, '1' FROM activities WHERE mer_parent IS NULL
  UNION ALL
  SELECT rk.m_id, codes.code || '.' || CAST(rk.r AS VARCHAR) FROM codes JOIN rk ON rk.pid = codes.m_id)
SELECT a.m_id, a.mer_code, coalesce(c.code, a.mer_code) AS new_code
FROM activities a LEFT JOIN codes c ON c.m_id = a.m_id
"""

ROLLUP_AMOUNTS_SQL = f"""
WITH RECURSIVE {_DOWN},
info AS (SELECT a.m_id, a.fin, a.type_fin,
                EXISTS (SELECT 1 FROM activities c WHERE c.mer_parent = a.mer_node) AS has_kids
         FROM activities a),
cyc AS (SELECT DISTINCT c.m_id FROM closure c JOIN e ON e.child = c.start_id AND e.m_id = c.m_id),
tainted AS (SELECT DISTINCT start_id AS m_id FROM closure WHERE m_id IN (SELECT m_id FROM cyc)),
down(start_id, m_id, path) AS (
  SELECT m_id, m_id, [m_id] FROM info
  WHERE has_kids AND type_fin = 0 AND m_id NOT IN (SELECT m_id FROM tainted)
  UNION ALL
  SELECT d.start_id, e.child, list_append(d.path, e.child)
  FROM down d JOIN e ON e.m_id = d.m_id JOIN info i ON i.m_id = d.m_id
  WHERE (d.m_id = d.start_id OR (i.has_kids AND i.type_fin = 0)) AND NOT list_contains(d.path, e.child)),
sums AS (SELECT d.start_id AS m_id, sum(i.fin) AS s FROM down d JOIN info i ON i.m_id = d.m_id
         WHERE d.m_id <> d.start_id AND (NOT i.has_kids OR i.type_fin = 1) GROUP BY d.start_id),
roots AS (SELECT m_id FROM info WHERE has_kids AND type_fin = 0 AND m_id NOT IN (SELECT m_id FROM tainted))
SELECT a.m_id, a.fin,
       CAST(CASE WHEN a.m_id IN (SELECT m_id FROM roots) THEN s.s ELSE a.fin END AS DECIMAL(28, 4)) AS new_fin,
       (CASE WHEN a.m_id IN (SELECT m_id FROM roots) THEN s.s ELSE a.fin END) IS DISTINCT FROM a.fin AS changed
FROM activities a LEFT JOIN sums s ON s.m_id = a.m_id
"""

AUDIT_SQL = f"""
WITH RECURSIVE {_UP},
kids AS (SELECT a.m_id, count(c.m_id) AS n, sum(c.fin) AS total
         FROM activities a LEFT JOIN activities c ON c.mer_parent = a.mer_node GROUP BY a.m_id),
p AS (SELECT a.m_id, o.pid FROM activities a LEFT JOIN owner o ON o.mer_node = a.mer_parent),
dup AS (SELECT mer_name, mer_code FROM activities WHERE mer_code IS NOT NULL
        GROUP BY 1, 2 HAVING count(*) > 1),
cyc AS (SELECT DISTINCT pr.m_id FROM up u JOIN par pr ON u.start_id = pr.pid AND u.anc_id = pr.m_id)
SELECT a.m_id, 'root_not_fixed' AS rule FROM activities a WHERE a.mer_parent IS NULL AND a.type_fin <> 1
UNION ALL SELECT a.m_id, 'overspent' FROM activities a JOIN kids k USING (m_id)
  WHERE a.type_fin = 1 AND k.total > a.fin
UNION ALL SELECT m_id, 'only_child' FROM kids WHERE n = 1
UNION ALL SELECT k.m_id, 'inner_participant' FROM kids k
  WHERE k.n > 0 AND EXISTS (SELECT 1 FROM activity_members m WHERE m.mer_id = k.m_id)
UNION ALL SELECT a.m_id, 'years_outside' FROM activities a JOIN p USING (m_id) JOIN activities pa ON pa.m_id = p.pid
  WHERE a.year_start < pa.year_start OR a.year_stop > pa.year_stop
UNION ALL SELECT a.m_id, 'duplicate_key' FROM activities a JOIN dup d USING (mer_name, mer_code)
UNION ALL SELECT a.m_id, 'orphan' FROM activities a JOIN p USING (m_id)
  WHERE a.mer_parent IS NOT NULL AND p.pid IS NULL
UNION ALL SELECT m_id, 'cycle' FROM cyc
"""

SPLIT_BY_YEAR_SQL = """
WITH leaves AS (
  SELECT a.* FROM activities a
  WHERE NOT EXISTS (SELECT 1 FROM activities c WHERE c.mer_parent = a.mer_node)
    AND a.fin IS NOT NULL AND a.year_stop > a.year_start),
y AS (SELECT l.m_id AS parent_m_id, l.mer_code, l.fin, l.type_fin, l.year_start, l.year_stop,
             CAST(g.y AS INTEGER) AS year, l.year_stop - l.year_start + 1 AS n
      FROM leaves l, generate_series(l.year_start, l.year_stop) AS g(y)),
s AS (SELECT *, CAST(sign(fin) * floor(abs(fin) * 10000 / n) / 10000 AS DECIMAL(18, 4)) AS share FROM y)
SELECT parent_m_id, year, mer_code || '.' || CAST(year - year_start + 1 AS VARCHAR) AS mer_code,
       CAST(CASE WHEN year = year_stop THEN fin - share * (n - 1) ELSE share END AS DECIMAL(18, 4)) AS fin,
       type_fin
FROM s
"""

YEARLY_FUNDING_SQL = """
WITH leaves AS (
  SELECT m_id, fin, year_start AS y0, greatest(year_start, coalesce(year_stop, year_start)) AS y1 FROM activities a
  WHERE fin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM activities c WHERE c.mer_parent = a.mer_node)),
units AS (SELECT *, CAST(fin * 10000 AS BIGINT) AS total, unnest(generate_series(y0, y1)) AS year FROM leaves),
parts AS (SELECT *, CAST(trunc(total / (y1 - y0 + 1)) AS BIGINT) AS part FROM units),
links AS (SELECT DISTINCT mer_id, usr_id FROM activity_members WHERE usr_id IN (SELECT holder_id FROM account_holders))
SELECT usr_id, CAST(year AS INTEGER) AS year, count(*) AS activities,
       sum(CASE WHEN year = y1 THEN total - part * (y1 - y0) ELSE part END) / 10000 AS amount
FROM links JOIN parts ON m_id = mer_id GROUP BY ALL
"""
