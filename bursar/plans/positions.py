"""LIFO stock positions, realised and unrealised results, and quote look-ups.

Trades are matched last-in-first-out per stock in (trade_date, trade_id)
order: a trade first closes open lots of the opposite sign, newest first, and
any rest opens a new lot, so one trade may cross zero.

No loop over the trade log is needed for positions. With ``q`` the signed
quantity of a trade, ``p`` the running position after it and ``b = p - q`` the
position before it, and ``lo``/``hi`` the minimum/maximum of ``p`` from that
trade to the end of the period, the part of the trade's lot still open is::

    buy:  max(0, lo - max(b, 0))          sell: min(0, hi - min(b, 0))

(a lot occupies the position levels it added, and LIFO removes levels from the
top). Then ``cost = sum(open * price)``, ``realised = cost - sum(q * price)``
and ``unrealised = quote * quantity - cost``.

Running sums and suffix extremes are computed per (stock, day) chunk, then
offset by small per-day tables; a stock with a large share of all trades is
spread over many tasks, one per trading day, instead of one task per stock.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursar.functions.columns import as_date, norm_code
from bursar.operators.relational import latest_per_group
from bursar.sources.tables import read_table
from bursar.session import work_path

DEFAULT_AS_OF = dt.date(2021, 12, 31)

POSITIONS_SCHEMA = T.StructType([
    T.StructField("stock_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("realized", T.DoubleType()),
    T.StructField("unrealized", T.DoubleType()),
])

_DAY = ["stock_id", "trade_date"]
_UNBOUNDED = Window.unboundedPreceding


# --- cleaning ---------------------------------------------------------------

def trade_validity(trades: DataFrame) -> DataFrame:
    """Adds ``side_norm`` and ``reject_reason`` (NULL for a usable trade)."""
    side = norm_code("side")
    reason = (F.when(~F.coalesce(side.isin("B", "S"), F.lit(False)), F.lit("side"))
              .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit("quantity"))
              .when(F.col("price").isNull(), F.lit("price")))
    return trades.withColumn("side_norm", side).withColumn("reject_reason", reason)


def valid_trades(trades: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Usable trades, each ``trade_id`` once, with ``signed_qty``.

    Copies of a trade are identical, so they share (stock, day); the rows are
    shuffled once on (stock, day) and de-duplicated there, and every later
    per-day window reuses that partitioning.
    """
    t = trades
    if as_of is not None:
        t = t.where(F.col("trade_date") <= F.lit(as_date(as_of)))
    t = (t.where((F.col("quantity") > 0) & F.col("price").isNotNull())
         .withColumn("side_norm", norm_code("side"))
         .where(F.col("side_norm").isin("B", "S")))
    t = t.select(
        "stock_id", "trade_date", "trade_id", "price",
        F.when(F.col("side_norm") == "B", F.col("quantity"))
         .otherwise(-F.col("quantity")).alias("signed_qty"))
    return t.repartition(*_DAY).dropDuplicates(["stock_id", "trade_date", "trade_id"])


# --- running position and suffix extremes ----------------------------------

def with_positions(valid: DataFrame, extremes: bool = False) -> DataFrame:
    """Running position (and, if asked, suffix min/max) of every trade.

    Columns added: ``position``, ``before``; with ``extremes`` also ``lo`` and
    ``hi``, the min/max of ``position`` from the trade to the last trade.
    """
    in_day = Window.partitionBy(*_DAY).orderBy("trade_id").rowsBetween(_UNBOUNDED, 0)
    t = valid.withColumn("_in", F.sum("signed_qty").over(in_day))
    if extremes:
        rest_of_day = (Window.partitionBy(*_DAY).orderBy(F.desc("trade_id"))
                       .rowsBetween(_UNBOUNDED, 0))
        t = (t.withColumn("_lo_in", F.min("_in").over(rest_of_day))
              .withColumn("_hi_in", F.max("_in").over(rest_of_day)))

    # the day table also carries the day's cash flow: every branch then reads the same columns of the
    # shuffled trades, so the shuffle is computed once and reused
    days = t.groupBy(*_DAY).agg(
        F.sum("signed_qty").alias("_day_qty"),
        F.min("_in").alias("_day_min"), F.max("_in").alias("_day_max"),
        F.sum((F.col("signed_qty") * F.col("price")).cast(T.DecimalType(38, 4))).alias("_day_flow"))
    earlier = Window.partitionBy("stock_id").orderBy("trade_date").rowsBetween(_UNBOUNDED, -1)
    days = days.withColumn("_base", F.coalesce(F.sum("_day_qty").over(earlier), F.lit(0)))
    through = Window.partitionBy("stock_id").orderBy("trade_date").rowsBetween(_UNBOUNDED, 0)
    days = days.withColumn("flow_through_day", F.sum("_day_flow").over(through))
    keep = [*_DAY, "_base", "flow_through_day"]
    if extremes:
        later = (Window.partitionBy("stock_id").orderBy(F.desc("trade_date"))
                 .rowsBetween(_UNBOUNDED, -1))
        days = (days.withColumn("_lo_later", F.min(F.col("_base") + F.col("_day_min")).over(later))
                    .withColumn("_hi_later", F.max(F.col("_base") + F.col("_day_max")).over(later)))
        keep += ["_lo_later", "_hi_later"]

    t = t.join(days.select(*keep), _DAY)
    t = (t.withColumn("position", F.col("_base") + F.col("_in"))
          .withColumn("before", F.col("position") - F.col("signed_qty")))
    if extremes:
        t = (t.withColumn("lo", F.least(F.col("_base") + F.col("_lo_in"), F.col("_lo_later")))
              .withColumn("hi", F.greatest(F.col("_base") + F.col("_hi_in"), F.col("_hi_later"))))
    return t.drop(*[c for c in t.columns if c.startswith("_")])


def _open_qty(lo: str = "lo", hi: str = "hi") -> F.Column:
    b = F.col("before")
    buy = F.greatest(F.lit(0), F.col(lo) - F.greatest(b, F.lit(0)))
    sell = F.least(F.lit(0), F.col(hi) - F.least(b, F.lit(0)))
    return F.when(F.col("signed_qty") > 0, buy).otherwise(sell)


def trades_with_open_qty(trades: DataFrame, as_of) -> DataFrame:
    """Valid trades up to ``as_of`` with ``position`` and ``open_qty``."""
    t = with_positions(valid_trades(trades, as_of), extremes=True)
    return t.withColumn("open_qty", _open_qty())


# --- public operators -------------------------------------------------------

def running_position(trades: DataFrame) -> DataFrame:
    """Signed running position of each stock after every valid trade."""
    t = with_positions(valid_trades(trades))
    return t.select("stock_id", "trade_id", "trade_date", "signed_qty", "position")


def open_lots(trades: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lots still open after all valid trades up to ``as_of``, one row per trade."""
    t = trades_with_open_qty(trades, as_of)
    return (t.where(F.col("open_qty") != 0)
            .select("stock_id", "trade_id", F.col("open_qty").cast("bigint"), "price"))


def latest_quote(quotes: DataFrame, as_of) -> DataFrame:
    """Per stock, the price on its latest quoted day up to ``as_of`` (highest if several)."""
    q = quotes.where(F.col("price").isNotNull() & (F.col("quote_date") <= F.lit(as_date(as_of))))
    return latest_per_group(q, ["stock_id"], ["quote_date", "price"], ["quote_date", "price"],
                            prefix="quote_")


def stock_directory(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every stock found in trades or quotes."""
    return trades.select("stock_id").union(quotes.select("stock_id")).distinct()


def report_columns(qty, cost, flow, quote) -> list:
    quantity = F.coalesce(qty, F.lit(0)).cast("bigint")
    cost = F.coalesce(cost, F.lit(0))
    return [
        quantity.alias("quantity"),
        F.when(quantity != 0, cost.cast("double") / quantity).alias("avg_price"),
        (cost - F.coalesce(flow, F.lit(0))).cast("double").alias("realized"),
        F.when(quantity == 0, F.lit(0.0))
         .otherwise((quote * quantity - cost).cast("double")).alias("unrealized"),
    ]


def position_state(trades: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per traded stock, the exact LIFO state at ``as_of``: ``qty``, lot ``cost`` and cash ``flow``.

    The report follows from it: average = cost / qty, realised = cost - flow,
    unrealised = quote * qty - cost.
    """
    t = trades_with_open_qty(trades, as_of)
    dec = T.DecimalType(38, 4)
    # the cash flow up to the last trading day comes from the per-day table, which therefore reads
    # the same columns of the shuffled trades as the per-trade branch: one shuffle, reused
    per_stock = t.groupBy("stock_id").agg(
        F.sum("signed_qty").alias("qty"),
        F.sum((F.col("open_qty") * F.col("price")).cast(dec)).alias("cost"),
        F.max(F.struct("trade_date", "flow_through_day")).alias("_last"))
    return per_stock.select("stock_id", "qty", "cost", F.col("_last.flow_through_day").alias("flow"))


def report_from_state(state: DataFrame, stocks: DataFrame, quotes: DataFrame, as_of) -> DataFrame:
    """The position report for ``stocks`` from their ``position_state`` and the quotes up to ``as_of``."""
    q = latest_quote(quotes, as_of)
    out = stocks.join(state, "stock_id", "left").join(q, "stock_id", "left")
    return out.select("stock_id", *report_columns(F.col("qty"), F.col("cost"), F.col("flow"),
                                                   F.col("quote_price")))


def position_report(trades: DataFrame, quotes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per stock in trades or quotes: open quantity, average cost of open lots, realised and
    unrealised result at ``as_of``."""
    return report_from_state(position_state(trades, as_of), stock_directory(trades, quotes), quotes, as_of)


def save_positions(df: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the positions table at ``path`` with ``df``; returns the stored rows.

    Each write is a new version folder below ``path`` and readers see only the
    newest version, so replacing the table never deletes earlier files. A
    version counts once it is recorded, after its rows are written; so an
    empty one replaces the rows before it, and a failed write does not.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{path}/rows/version={version}")
    df.sparkSession.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{path}/versions")
    return read_positions_table(df.sparkSession, path)


def read_positions_table(spark: SparkSession, path: str) -> DataFrame:
    """The current contents of the positions table at ``path`` (its newest version)."""
    versions = spark.read.schema(T.StructType(POSITIONS_SCHEMA.fields + [
        T.StructField("version", T.StringType())])).parquet(f"{path}/rows")
    newest = spark.read.schema("version string").parquet(f"{path}/versions").agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).drop("version")


# --- quotes -----------------------------------------------------------------

def daily_prices(quotes: DataFrame) -> DataFrame:
    """One price per quoted (stock, day): the highest non-NULL price."""
    return (quotes.where(F.col("price").isNotNull())
            .groupBy("stock_id", "quote_date").agg(F.max("price").alias("price")))


def quote_fill(quotes: DataFrame, horizon: F.Column) -> DataFrame:
    """Gap-free daily prices per stock from its first quote to ``horizon``.

    Each quoted day is valid until the day before the stock's next quoted day
    (the last one until ``horizon``) and is expanded into one row per day.
    The per-stock window runs over quoted days only, at most one row per
    stock and calendar day, so its size is bounded by the calendar.
    Columns: ``stock_id, day, price, quote_date``.
    """
    nxt = Window.partitionBy("stock_id").orderBy("quote_date")
    d = daily_prices(quotes).withColumn(
        "_end", F.coalesce(F.date_sub(F.lead("quote_date").over(nxt), 1), horizon))
    return d.select("stock_id", F.explode(F.sequence("quote_date", "_end")).alias("day"),
                    "price", "quote_date")


def daily_quote_fill(quotes: DataFrame) -> DataFrame:
    """Daily price series per stock up to the table's last quote date, with a ``quoted`` flag."""
    horizon = quotes.agg(F.max("quote_date")).scalar()
    f = quote_fill(quotes, horizon)
    return f.select("stock_id", "day", "price", (F.col("day") == F.col("quote_date")).alias("quoted"))


def quote_asof(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each distinct trade, the latest quote of its stock on or before its date.

    An equi-join on (stock, day) against the filled daily series instead of a
    range join; many trades on one hot (stock, day) meet a single quote row,
    a join that adaptive skew handling splits.
    """
    t = trades.select("trade_id", "stock_id", "trade_date").dropDuplicates(["trade_id"])
    horizon = F.greatest(trades.agg(F.max("trade_date")).scalar(),
                         quotes.agg(F.max("quote_date")).scalar())
    filled = quote_fill(quotes, horizon).withColumnRenamed("day", "trade_date")
    return (t.join(filled, ["stock_id", "trade_date"], "left")
            .select("trade_id", "stock_id", "trade_date", "quote_date", "price"))


# --- jobs over a data folder ---------------------------------------------------

def lifo_position_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         out_path: str | None = None) -> DataFrame:
    """Compute the positions at ``as_of`` and store them as the positions table."""
    trades = read_table(spark, data_dir, "trades")
    quotes = read_table(spark, data_dir, "quotes")
    report = position_report(trades, quotes, as_of)
    return save_positions(report, out_path or work_path(spark, "positions"))


def lifo_open_lots(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return open_lots(read_table(spark, data_dir, "trades"), as_of)


def trade_running_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_position(read_table(spark, data_dir, "trades"))


def quote_asof_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_asof(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "quotes"))


def daily_quote_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_quote_fill(read_table(spark, data_dir, "quotes"))


# --- reference SQL (DuckDB dialect), used by the tests as an independent check --------------

VALID_TRADES_SQL = """
  SELECT DISTINCT trade_id, stock_id, trade_date, price,
         CASE WHEN upper(trim(side)) = 'B' THEN quantity ELSE -quantity END AS q
  FROM trades
  WHERE upper(trim(side)) IN ('B', 'S') AND quantity > 0 AND price IS NOT NULL
"""

_OPEN_LOTS_CTE = f"""
v AS ({VALID_TRADES_SQL} AND trade_date <= DATE '{{as_of}}'),
p AS (SELECT *, sum(q) OVER (PARTITION BY stock_id ORDER BY trade_date, trade_id
                             ROWS UNBOUNDED PRECEDING) AS pos FROM v),
e AS (SELECT *, pos - q AS b,
             min(pos) OVER (PARTITION BY stock_id ORDER BY trade_date DESC, trade_id DESC
                            ROWS UNBOUNDED PRECEDING) AS lo,
             max(pos) OVER (PARTITION BY stock_id ORDER BY trade_date DESC, trade_id DESC
                            ROWS UNBOUNDED PRECEDING) AS hi FROM p),
o AS (SELECT stock_id, trade_id, q, price,
             CASE WHEN q > 0 THEN greatest(0, lo - greatest(b, 0))
                  ELSE least(0, hi - least(b, 0)) END AS open_qty FROM e)
"""

POSITION_REPORT_SQL = f"""
WITH {_OPEN_LOTS_CTE},
agg AS (SELECT stock_id, sum(q) AS qty, sum(open_qty * price) AS cost, sum(q * price) AS flow
        FROM o GROUP BY stock_id),
qd AS (SELECT stock_id, quote_date, max(price) AS price FROM quotes
       WHERE price IS NOT NULL AND quote_date <= DATE '{{as_of}}' GROUP BY stock_id, quote_date),
ql AS (SELECT stock_id, arg_max(price, quote_date) AS quote FROM qd GROUP BY stock_id),
s AS (SELECT stock_id FROM trades UNION SELECT stock_id FROM quotes)
SELECT s.stock_id,
       CAST(coalesce(qty, 0) AS BIGINT) AS quantity,
       CASE WHEN coalesce(qty, 0) <> 0 THEN CAST(cost AS DOUBLE) / qty END AS avg_price,
       CAST(coalesce(cost - flow, 0) AS DOUBLE) AS realized,
       CASE WHEN coalesce(qty, 0) = 0 THEN 0.0 ELSE CAST(quote * qty - cost AS DOUBLE) END AS unrealized
FROM s LEFT JOIN agg USING (stock_id) LEFT JOIN ql USING (stock_id)
""".replace("{as_of}", DEFAULT_AS_OF.isoformat())

OPEN_LOTS_SQL = f"""
WITH {_OPEN_LOTS_CTE}
SELECT stock_id, trade_id, CAST(open_qty AS BIGINT) AS open_qty, price FROM o WHERE open_qty <> 0
""".replace("{as_of}", DEFAULT_AS_OF.isoformat())

RUNNING_POSITION_SQL = f"""
WITH v AS ({VALID_TRADES_SQL})
SELECT stock_id, trade_id, trade_date, q AS signed_qty,
       CAST(sum(q) OVER (PARTITION BY stock_id ORDER BY trade_date, trade_id
                         ROWS UNBOUNDED PRECEDING) AS BIGINT) AS position
FROM v
"""

QUOTE_ASOF_SQL = """
WITH t AS (SELECT DISTINCT trade_id, stock_id, trade_date FROM trades),
qd AS (SELECT stock_id, quote_date, max(price) AS price FROM quotes
       WHERE price IS NOT NULL GROUP BY stock_id, quote_date)
SELECT t.trade_id, t.stock_id, t.trade_date, qd.quote_date, qd.price
FROM t ASOF LEFT JOIN qd ON t.stock_id = qd.stock_id AND t.trade_date >= qd.quote_date
"""

DAILY_QUOTE_FILL_SQL = """
WITH qd AS (SELECT stock_id, quote_date, max(price) AS price FROM quotes
            WHERE price IS NOT NULL GROUP BY stock_id, quote_date),
first_day AS (SELECT stock_id, min(quote_date) AS d0 FROM qd GROUP BY stock_id),
days AS (SELECT f.stock_id, CAST(g.day AS DATE) AS day
         FROM first_day f,
              generate_series(f.d0, (SELECT max(quote_date) FROM quotes), INTERVAL 1 DAY) AS g(day))
SELECT days.stock_id, days.day, qd.price, days.day = qd.quote_date AS quoted
FROM days ASOF LEFT JOIN qd ON days.stock_id = qd.stock_id AND days.day >= qd.quote_date
"""

STREAM_POSITIONS_SQL = POSITION_REPORT_SQL.replace(
    f"DATE '{DEFAULT_AS_OF.isoformat()}'", "(SELECT max(trade_date) FROM trades)")
