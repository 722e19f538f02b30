"""Client ledger reports: latest activity, daily commission, busy-day streaks, turnover.

``ledger_entries`` is the largest table. A re-delivered entry is an identical
copy of its ``tran_id``, so counts and sums drop copies first (a hash
aggregate on the id, no skew since ids are unique), while "latest" look-ups
need no de-duplication at all: a copy never changes a maximum. One client
holds about a tenth of all rows; per-client steps are aggregates with map-side
pre-aggregation or are dealt by client and day or month, so that client never
concentrates in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.functions.columns import norm_code, on_dates
from bursar.operators.relational import consecutive_runs, in_even_parts, latest_per_group
from bursar.sources.tables import read_table

DEFAULT_START = dt.date(2012, 4, 20)
DEFAULT_STOP = dt.date(2012, 4, 25)


# --- latest activity -------------------------------------------------------------

def latest_activity(holders: DataFrame, documents: DataFrame, entries: DataFrame,
                    doc_type: str = "P") -> DataFrame:
    """Per holder: the latest document of ``doc_type`` and the latest transaction.

    Documents: latest ``doc_date``, ties to the highest ``doc_id``. Transactions:
    latest ``tran_time``, ties to the highest ``tran_id``. Both are a grouped
    ``max`` over a struct, then left-joined to the holders, so clients missing
    either side still get their row.
    """
    docs = documents.where((norm_code("doc_type") == doc_type.strip().upper())
                           & F.col("doc_date").isNotNull() & F.col("client_id").isNotNull())
    last_doc = latest_per_group(docs, ["client_id"], ["doc_date", "doc_id"],
                                ["number", "serial", "doc_date"]).toDF(
        "client_id", "doc_number", "doc_serial", "doc_date")
    last_tran = latest_per_group(entries.where(F.col("client_id").isNotNull()), ["client_id"],
                                 ["tran_time", "tran_id"], ["amount", "tran_type", "tran_time"]).toDF(
        "client_id", "tran_amount", "tran_type", "tran_time")
    out = (holders.select(F.col("holder_id").alias("client_id"))
           .join(last_doc, "client_id", "left")
           .join(last_tran, "client_id", "left"))
    return out.select("client_id", "doc_number", "doc_serial", "doc_date",
                      "tran_amount", "tran_type", "tran_time")


def _at_latest(rows: DataFrame, when: str) -> DataFrame:
    """The rows of each client that hold its latest value of ``when``, ties included."""
    return rows.join(rows.groupBy("client_id").agg(F.max(when).alias(when)), ["client_id", when], "left_semi")


def latest_activity_as_written(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """The legacy report: each client's newest passports paired with its newest transactions.

    Ties are all kept, so two passports of one day and three transactions of
    one moment give six rows. Clients lacking either side are left out, and no
    client id is shown.
    """
    passports = _at_latest(documents.where(F.col("doc_type") == "P"), "doc_date")
    transactions = _at_latest(entries, "tran_time").dropDuplicates(["tran_id"])
    return (passports.join(transactions, "client_id")
            .select("number", "serial", "doc_date", "amount", "tran_type", "tran_time"))


# --- commission per day -----------------------------------------------------------

def _typed_in_range(entries: DataFrame, tran_type: str, start, stop) -> DataFrame:
    sel = entries.where(on_dates("tran_time", start, stop)
                        & (norm_code("tran_type") == tran_type.strip().upper()))
    return sel.select("tran_id", "tran_time", "amount").dropDuplicates(["tran_id"])


def daily_total(entries: DataFrame, tran_type: str = "C", start=DEFAULT_START,
                stop=DEFAULT_STOP) -> DataFrame:
    """Daily total and count of ``tran_type`` entries with dates in ``[start, stop]``."""
    sel = _typed_in_range(entries, tran_type, start, stop)
    return (sel.groupBy(F.to_date("tran_time").alias("day"))
            .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("entries")))


def daily_total_as_written(entries: DataFrame, tran_type: str = "C", start=DEFAULT_START,
                           stop=DEFAULT_STOP) -> DataFrame:
    """Totals grouped by day of month, merging equal day numbers of different months."""
    sel = _typed_in_range(entries, tran_type, start, stop)
    return (sel.groupBy(F.dayofmonth("tran_time").alias("day_of_month"))
            .agg(F.sum("amount").alias("total")))


# --- busy streaks -----------------------------------------------------------------

def daily_counts(entries: DataFrame) -> DataFrame:
    """Entries per calendar day, each ``tran_id`` once."""
    ids = entries.select(F.to_date("tran_time").alias("day"), "tran_id").distinct()
    return ids.groupBy("day").agg(F.count(F.lit(1)).alias("entries"))


def busy_streaks(entries: DataFrame, min_count: int = 60) -> DataFrame:
    """Maximal runs of consecutive days with at least ``min_count`` entries, longest first."""
    busy = daily_counts(entries).where(F.col("entries") >= min_count).select("day")
    return (consecutive_runs(busy, "day")
            .select("days", "min_date", "max_date")
            .orderBy(F.desc("days"), "min_date"))


# --- turnover and dashboards ------------------------------------------------------------

def monthly_turnover(entries: DataFrame) -> DataFrame:
    """Per client, month and currency: number and sum of entries (each id once)."""
    e = (entries.where(F.col("client_id").isNotNull())
         .select("tran_id", "client_id", "amount",
                 F.trunc(F.to_date("tran_time"), "month").alias("month"),
                 norm_code("currency").alias("currency")))
    rows = entries.count()
    e = in_even_parts(e, rows, "tran_id").dropDuplicates(["tran_id"])
    # entries of one client and month meet in one task, which keeps only their sums
    return (in_even_parts(e, rows, "client_id", "month").groupBy("client_id", "month", "currency")
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("total")))


def daily_distinct_clients(entries: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct clients per day from mergeable HLL sketches.

    Sketches are built per task and merged, so neither copies nor a hot
    client need a shuffle of raw rows. Small days stay in the sketch's exact
    list mode; large ones have a relative standard error of about
    ``1.04 / sqrt(2 ** lg_k)`` (0.8% at the default).
    """
    sketch = F.hll_sketch_agg("client_id", lg_k)
    return (entries.groupBy(F.to_date("tran_time").alias("day"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("clients_estimate")))


def running_totals(entries: DataFrame) -> DataFrame:
    """Per client and currency, the running total of amounts after every entry.

    Entries (each ``tran_id`` once, client not NULL, currency trimmed and
    upper-cased; a NULL amount adds nothing) are ordered by ``(tran_time,
    tran_id)``. The running sum is computed per (client, currency, day) and
    offset by the totals of the earlier days, a per-day table bounded by the
    calendar, so a client holding a large share of the ledger is spread over
    one task per active day instead of one task.
    """
    key = ["client_id", "currency", "day"]
    rows = entries.count()
    e = (entries.where(F.col("client_id").isNotNull())
         .select("tran_id", "client_id", "tran_time", F.to_date("tran_time").alias("day"),
                 norm_code("currency").alias("currency"), "amount",
                 F.coalesce(F.col("amount"), F.lit(0)).alias("_amt")))
    e = in_even_parts(e, rows, "client_id", "day").dropDuplicates(["client_id", "day", "tran_id"])
    in_day = Window.partitionBy(*key).orderBy("tran_time", "tran_id").rowsBetween(Window.unboundedPreceding, 0)
    days = in_even_parts(e.groupBy(*key).agg(F.sum("_amt").alias("_day")), rows, "client_id")
    earlier = (Window.partitionBy("client_id", "currency").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("_base", F.coalesce(F.sum("_day").over(earlier), F.lit(0)))
    # one row per client and day, so that the join finds the entries where they are
    days = days.groupBy("client_id", "day").agg(F.collect_list(F.struct("currency", "_base")).alias("_bases"))
    # NULL currency is its own group
    base = F.filter("_bases", lambda x: x["currency"].eqNullSafe(F.col("currency")))[0]["_base"]
    out = e.withColumn("_in", F.sum("_amt").over(in_day)).join(in_even_parts(days, rows, "client_id", "day"), ["client_id", "day"])
    return out.select("client_id", "currency", "tran_id", "tran_time", "amount",
                      (base + F.col("_in")).cast("decimal(28,1)").alias("running_total"))


# --- jobs over a data folder --------------------------------------------------------

def ledger_latest_activity(spark: SparkSession, data_dir: str, doc_type: str = "P") -> DataFrame:
    return latest_activity(read_table(spark, data_dir, "account_holders"),
                           read_table(spark, data_dir, "id_documents"),
                           read_table(spark, data_dir, "ledger_entries"), doc_type)


def ledger_latest_activity_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_activity_as_written(read_table(spark, data_dir, "id_documents"),
                                      read_table(spark, data_dir, "ledger_entries"))


def ledger_daily_commission(spark: SparkSession, data_dir: str, tran_type: str = "C",
                            start=DEFAULT_START, stop=DEFAULT_STOP) -> DataFrame:
    return daily_total(read_table(spark, data_dir, "ledger_entries"), tran_type, start, stop)


def ledger_daily_commission_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_total_as_written(read_table(spark, data_dir, "ledger_entries"))


def ledger_busy_streaks(spark: SparkSession, data_dir: str, min_count: int = 60) -> DataFrame:
    return busy_streaks(read_table(spark, data_dir, "ledger_entries"), min_count)


def ledger_busy_streaks_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy strict comparison: more than 60 entries a day."""
    return busy_streaks(read_table(spark, data_dir, "ledger_entries"), 61)


def client_monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_turnover(read_table(spark, data_dir, "ledger_entries"))


def client_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_totals(read_table(spark, data_dir, "ledger_entries"))


def approx_daily_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_distinct_clients(read_table(spark, data_dir, "ledger_entries"))


# --- reference SQL (DuckDB dialect) -------------------------------------------------

LATEST_ACTIVITY_SQL = """
WITH d AS (SELECT client_id, arg_max(struct_pack(number, serial, doc_date), (doc_date, doc_id)) AS s
           FROM id_documents
           WHERE upper(trim(doc_type)) = 'P' AND doc_date IS NOT NULL AND client_id IS NOT NULL
           GROUP BY client_id),
t AS (SELECT client_id, arg_max(struct_pack(amount, tran_type, tran_time), (tran_time, tran_id)) AS s
      FROM ledger_entries WHERE client_id IS NOT NULL GROUP BY client_id)
SELECT h.holder_id AS client_id, d.s.number AS doc_number, d.s.serial AS doc_serial,
       d.s.doc_date AS doc_date, t.s.amount AS tran_amount, t.s.tran_type AS tran_type,
       t.s.tran_time AS tran_time
FROM account_holders h LEFT JOIN d ON d.client_id = h.holder_id
LEFT JOIN t ON t.client_id = h.holder_id
"""

DAILY_COMMISSION_SQL = """
WITH e AS (SELECT DISTINCT tran_id, tran_time, amount FROM ledger_entries
           WHERE upper(trim(tran_type)) = 'C'
             AND CAST(tran_time AS DATE) BETWEEN DATE '2012-04-20' AND DATE '2012-04-25')
SELECT CAST(tran_time AS DATE) AS day, sum(amount) AS total, count(*) AS entries
FROM e GROUP BY 1
"""

DAILY_COMMISSION_AS_WRITTEN_SQL = """
WITH e AS (SELECT DISTINCT tran_id, tran_time, amount FROM ledger_entries
           WHERE upper(trim(tran_type)) = 'C'
             AND CAST(tran_time AS DATE) BETWEEN DATE '2012-04-20' AND DATE '2012-04-25')
SELECT CAST(day(tran_time) AS INTEGER) AS day_of_month, sum(amount) AS total FROM e GROUP BY 1
"""

_STREAKS_SQL = """
WITH c AS (SELECT CAST(tran_time AS DATE) AS day, count(DISTINCT tran_id) AS n
           FROM ledger_entries GROUP BY 1),
b AS (SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp
      FROM c WHERE n >= {min_count})
SELECT CAST(count(*) AS INTEGER) AS days, min(day) AS min_date, max(day) AS max_date
FROM b GROUP BY grp ORDER BY days DESC, min_date
"""

BUSY_STREAKS_SQL = _STREAKS_SQL.replace("{min_count}", "60")
BUSY_STREAKS_AS_WRITTEN_SQL = _STREAKS_SQL.replace("{min_count}", "61")

MONTHLY_TURNOVER_SQL = """
WITH e AS (SELECT DISTINCT tran_id, client_id, tran_time, amount, upper(trim(currency)) AS currency
           FROM ledger_entries WHERE client_id IS NOT NULL)
SELECT client_id, CAST(date_trunc('month', tran_time) AS DATE) AS month, currency,
       count(*) AS entries, sum(amount) AS total
FROM e GROUP BY 1, 2, 3
"""

RUNNING_TOTAL_SQL = """
WITH e AS (SELECT DISTINCT tran_id, client_id, tran_time, upper(trim(currency)) AS currency, amount
           FROM ledger_entries WHERE client_id IS NOT NULL)
SELECT client_id, currency, tran_id, tran_time, amount,
       CAST(sum(coalesce(amount, 0)) OVER (PARTITION BY client_id, currency ORDER BY tran_time, tran_id
                              ROWS UNBOUNDED PRECEDING) AS DECIMAL(28, 1)) AS running_total
FROM e
"""
