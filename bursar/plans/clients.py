"""Who the clients are and what they do: active clients, charged operations, accounts of one person."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.functions.columns import as_date, norm_code
from bursar.operators.asof import with_last_value
from bursar.operators.components import connected_components
from bursar.operators.lineage import stage_table
from bursar.sources.tables import read_table

FIRST_DAY, LAST_DAY = dt.date(2011, 7, 1), dt.date(2013, 6, 30)
SPANS = (7, 30, 365)


# --- active clients ---------------------------------------------------------------

def active_clients(entries: DataFrame, start: str | dt.date = FIRST_DAY, stop: str | dt.date = LAST_DAY,
                   spans: Sequence[int] = SPANS) -> DataFrame:
    """For each day from ``start`` to ``stop`` and each span, how many clients had an entry in the ``span`` days up to it.

    No set of clients is kept. After a day with entries a client counts until
    the span is over or until its next such day, where it starts to count anew. So
    each such day adds one client where that stretch begins and takes one away where it ends, and the
    numbers are running totals over the calendar.
    """
    low, high = as_date(start), as_date(stop)
    # one row for each client and day at most, reduced before the shuffle
    days = entries.where("client_id IS NOT NULL").select("client_id", F.to_date("tran_time").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("client_id").orderBy("day"))
    span = F.explode(F.array(*[F.lit(s) for s in spans])).alias("span")
    stretches = days.select("day", following.alias("next"), "client_id").select("day", "next", span)
    stretches = stretches.select("span", F.greatest("day", F.lit(low)).alias("first"), F.least(F.date_add("day", F.col("span")), "next").alias("end"))
    steps = stretches.where("first < end").select("span", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("step")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("step")))).alias("x"))
    changes = steps.select("span", "x.*").groupBy("span", "day").agg(F.sum("step").alias("step"))
    calendar = entries.sparkSession.range(1).select(F.explode(F.sequence(F.lit(low), F.lit(high))).alias("day")).select("day", span)
    so_far = F.sum(F.coalesce("step", F.lit(0))).over(Window.partitionBy("span").orderBy("day"))  # one row a day
    return calendar.join(changes, ["span", "day"], "left").select("day", "span", so_far.cast("long").alias("clients"))


def ledger_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_clients(read_table(spark, data_dir, "ledger_entries"))


# --- what commissions were charged for ------------------------------------------------

def commission_operations(entries: DataFrame) -> DataFrame:
    """Every commission with the client's latest operation before it, by time and then id.

    Entries of type ``C`` are commissions, those of any other type operations;
    ones without a type are neither. Repeated rows count once, and entries without a client are left out.
    """
    known = (entries.where("client_id IS NOT NULL").select("tran_id", "client_id", "tran_time", norm_code("tran_type").alias("type"), "amount")
             .where("type IS NOT NULL").dropDuplicates(["tran_id"]))
    operation = F.when(F.col("type") != "C", F.struct("tran_id", "tran_time", "type", "amount"))
    traced = with_last_value(known, ["client_id"], ["tran_time", "tran_id"], operation, "op")
    return traced.where("type = 'C'").select(
        "tran_id", "client_id", "amount", F.col("op.tran_id").alias("op_tran_id"), F.col("op.tran_time").alias("op_time"),
        F.col("op.type").alias("op_type"), F.col("op.amount").alias("op_amount"))


def ledger_commission_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return commission_operations(read_table(spark, data_dir, "ledger_entries"))


# --- accounts of one person -------------------------------------------------------------

def _plain(column: str) -> F.Column:
    """A text in lower case without white space at its ends; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", "")), F.lit(""))


def same_people(holders: DataFrame, documents: DataFrame) -> DataFrame:
    """For each account the smallest ``holder_id`` of the same person and that person's number of ``accounts``.

    Accounts belong together if they share a login, or surname, first name and
    birthday, or an identity document's type, serial and number; links
    carry on from account to account. White space at the ends and case don't
    matter. Where a part is missing, it links nobody.
    """
    ids = holders.select("holder_id")
    papers = documents.join(ids, documents["client_id"] == ids["holder_id"])
    traits = [
        holders.select("holder_id", F.array(_plain("login")).alias("trait"), F.lit("login").alias("kind")),
        holders.select("holder_id", F.array(_plain("surname"), _plain("first_name"), F.col("birthday").cast("string")).alias("trait"), F.lit("name").alias("kind")),
        papers.select("holder_id", F.array(_plain("doc_type"), _plain("serial"), _plain("number")).alias("trait"), F.lit("paper").alias("kind"))]
    shown = traits[0].unionByName(traits[1]).unionByName(traits[2]).where(F.forall("trait", lambda x: x.isNotNull()))
    # each account is linked to the first one with the same trait, which takes one link an account and trait
    first = shown.groupBy("kind", "trait").agg(F.min("holder_id").alias("first"), F.max("holder_id").alias("last")).where("first < last")
    people = connected_components(shown.join(first, ["kind", "trait"]).select(F.col("holder_id").alias("a"), F.col("first").alias("b")))
    placed = stage_table(ids.join(people.withColumnRenamed("id", "holder_id"), "holder_id", "left")
                         .select("holder_id", F.coalesce("component", "holder_id").alias("person_id")))
    return placed.join(placed.groupBy("person_id").agg(F.count("*").alias("accounts")), "person_id").select("holder_id", "person_id", "accounts")


def crm_same_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return same_people(read_table(spark, data_dir, "account_holders"), read_table(spark, data_dir, "id_documents"))


# --- reference SQL (DuckDB dialect) -------------------------------------------------

ACTIVE_CLIENTS_SQL = """
WITH active AS (SELECT DISTINCT client_id, CAST(tran_time AS DATE) AS active_on FROM ledger_entries WHERE client_id IS NOT NULL),
calendar AS (SELECT CAST(d AS DATE) AS day, span
             FROM generate_series(DATE '2011-07-01', DATE '2013-06-30', INTERVAL 1 DAY) AS t(d), (VALUES (7), (30), (365)) AS s(span))
SELECT day, span, count(DISTINCT client_id) AS clients
FROM calendar LEFT JOIN active ON active_on <= day AND active_on > day - span
GROUP BY day, span
"""

COMMISSION_OPERATIONS_SQL = """
WITH e AS (SELECT DISTINCT tran_id, client_id, tran_time, upper(trim(tran_type)) AS type, amount FROM ledger_entries
           WHERE client_id IS NOT NULL AND tran_type IS NOT NULL),
traced AS (SELECT *, last_value(CASE WHEN type <> 'C' THEN {'id': tran_id, 'at': tran_time, 'type': type, 'amount': amount} END IGNORE NULLS)
                     OVER (PARTITION BY client_id ORDER BY tran_time, tran_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS op FROM e)
SELECT tran_id, client_id, amount, op.id AS op_tran_id, op.at AS op_time, op.type AS op_type, op.amount AS op_amount
FROM traced WHERE type = 'C'
"""
