"""Checking tables against a list of rules: how long values may be, and which columns others determine.

Rules are data, so further ones need no code. All rules on a table are checked
in one scan of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.sources.tables import read_table


class Rule(NamedTuple):
    """``length``: at most ``limit`` characters. ``digits``: at most ``limit`` digits before the decimal point.
    ``single``: at most one distinct value for each combination of the columns in ``per``."""
    table: str
    column: str
    kind: str
    limit: int = 0
    per: tuple[str, ...] = ()


# Lengths and precisions that the tables were designed for, and columns that name a single thing each.
DEFAULT_RULES = (
    Rule("account_holders", "surname", "length", 50),
    Rule("id_documents", "number", "length", 50),
    Rule("id_documents", "serial", "length", 50),
    Rule("id_documents", "doc_type", "length", 1),
    Rule("ledger_entries", "tran_type", "length", 1),
    Rule("ledger_entries", "currency", "length", 3),
    Rule("trades", "side", "length", 1),
    Rule("activities", "mer_name", "length", 120),
    Rule("activities", "mer_code", "length", 120),
    Rule("activities", "fin", "digits", 4),
    Rule("activities", "year_start", "digits", 4),
    Rule("activities", "year_stop", "digits", 4),
    Rule("activities", "type_fin", "digits", 2),
    Rule("quotes", "price", "single", per=("stock_id", "quote_date")),
    Rule("books", "author_name", "single", per=("author_id",)),
    Rule("sections", "section_id", "single", per=("rack_name", "section_no")),
    Rule("activities", "m_id", "single", per=("mer_name", "mer_code")),
    Rule("activities", "mer_parent", "single", per=("mer_node",)),
)


def _finding(number: int, rule: Rule) -> F.Column:
    """What a row contributes to a rule: a key and a value to compare, or a single broken row; null if it is fine."""
    column = F.col(rule.column)
    if rule.kind == "single":
        applies = reduce(F.Column.__and__, [F.col(x).isNotNull() for x in (rule.column, *rule.per)])
        key, value = F.array(*[F.col(x).cast("string") for x in rule.per]), column.cast("string")
    elif rule.kind in ("length", "digits"):
        applies = F.length(column) > rule.limit if rule.kind == "length" else F.abs(column) >= F.lit(10 ** rule.limit)
        key, value = F.lit(None).cast("array<string>"), F.lit(None).cast("string")
    else:
        raise ValueError(f"unknown kind of rule: {rule.kind}")
    return F.when(applies, F.struct(F.lit(number).alias("rule"), key.alias("key"), value.alias("value")))


def check_rules(tables: dict[str, DataFrame], rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """One row per rule: ``table_name``, ``column_name``, ``kind`` and ``broken``.

    ``broken`` counts the rows that break a rule (repeated rows each), and for
    ``single`` the keys with several values. Nulls in the column or the key
    break nothing. Text compares exactly.
    """
    parts = []
    for table in dict.fromkeys(rule.table for rule in rules):
        numbered = [(i, rule) for i, rule in enumerate(rules) if rule.table == table]
        findings = tables[table].select(F.explode(F.array_compact(F.array(*[_finding(i, rule) for i, rule in numbered]))).alias("x")).select("x.*")
        # a key's values are reduced before the shuffle, and so are all rows that break a limit
        keys = findings.groupBy("rule", "key").agg(F.count("*").alias("rows"), (F.min("value") != F.max("value")).alias("several"))
        parts.append(keys.groupBy("rule").agg(F.sum(F.when(F.col("key").isNull(), F.col("rows")).otherwise(F.col("several").cast("long"))).alias("broken")))
    spark = next(iter(tables.values())).sparkSession
    named = spark.createDataFrame([(i, x.table, x.column, x.kind) for i, x in enumerate(rules)],
                                  "rule int, table_name string, column_name string, kind string")
    found = reduce(DataFrame.unionByName, parts)
    return named.join(found, "rule", "left").select("table_name", "column_name", "kind", F.coalesce("broken", F.lit(0)).cast("long").alias("broken"))


def check_default_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default rules, checked against the tables of a folder."""
    return check_rules({name: read_table(spark, data_dir, name) for name in {rule.table for rule in DEFAULT_RULES}})


# Reference SQL (DuckDB dialect) for the default rules.
DEFAULT_RULES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{x.table}' AS table_name, '{x.column}' AS column_name, '{x.kind}' AS kind, count(*) AS broken FROM "
    + (f"(SELECT 1 FROM {x.table} WHERE {' AND '.join(f'{p} IS NOT NULL' for p in x.per)} GROUP BY {', '.join(x.per)} "
       f"HAVING count(DISTINCT {x.column}) > 1)" if x.kind == "single"
       else f"{x.table} WHERE " + (f"length({x.column}) > {x.limit}" if x.kind == "length" else f"abs(trunc({x.column})) > {10 ** x.limit - 1}"))
    for x in DEFAULT_RULES)
