"""What today's share positions would have gained or lost on each of the past days.

A position only gains or loses on days with a new quote, so each quote is
compared with the one before it, and no price is repeated for the days between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.functions.columns import as_date
from bursar.plans.positions import DEFAULT_AS_OF, VALID_TRADES_SQL, daily_prices, latest_quote, valid_trades
from bursar.sources.tables import read_table


def daily_results(trades: DataFrame, quotes: DataFrame, as_of=DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """The result of the positions held on ``as_of`` under the price moves of each of the ``days`` up to it."""
    last = F.lit(as_date(as_of))
    held = valid_trades(trades, as_of).groupBy("stock_id").agg(F.sum("signed_qty").alias("quantity")).where("quantity <> 0")
    worth = held.join(latest_quote(quotes, as_of), "stock_id").select(
        "stock_id", (F.col("quantity") * F.col("quote_price").cast("double")).alias("worth"))
    by_day = Window.partitionBy("stock_id").orderBy("quote_date")
    moves = (daily_prices(quotes.where(F.col("quote_date") <= last))
             .withColumn("previous", F.lag("price").over(by_day))
             .where((F.col("previous") > 0) & (F.col("quote_date") > F.date_sub(last, days)))
             .select("stock_id", F.col("quote_date").alias("day"),
                     (F.col("price").cast("double") / F.col("previous").cast("double") - 1).alias("move")))
    results = moves.join(worth, "stock_id").groupBy("day").agg(F.sum(F.col("worth") * F.col("move")).alias("result"))
    calendar = trades.sparkSession.range(days).select(F.date_sub(last, F.col("id").cast("int")).alias("day"))
    return calendar.join(results, "day", "left").select("day", F.coalesce("result", F.lit(0.0)).alias("result"))


def portfolio_daily_risk(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    return daily_results(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "quotes"), as_of, days)


# Reference SQL (DuckDB dialect): looks up the price in force for every stock and day.
DAILY_RISK_SQL = f"""
WITH v AS ({VALID_TRADES_SQL} AND trade_date <= DATE '{DEFAULT_AS_OF}'),
held AS (SELECT stock_id, sum(q) AS quantity FROM v GROUP BY stock_id),
days AS (SELECT CAST(DATE '{DEFAULT_AS_OF}' - CAST(i AS INTEGER) AS DATE) AS day FROM range(366) t(i)),
prices AS (SELECT stock_id, quote_date, max(price) AS price FROM quotes WHERE price IS NOT NULL GROUP BY ALL),
in_force AS (
    SELECT h.stock_id, h.quantity, d.day, arg_max(p.price, p.quote_date) AS price
    FROM held h CROSS JOIN days d JOIN prices p ON p.stock_id = h.stock_id AND p.quote_date <= d.day GROUP BY ALL),
results AS (
    SELECT a.day, sum(CAST(a.quantity AS DOUBLE) * q.price * (CAST(a.price AS DOUBLE) / b.price - 1)) AS result
    FROM in_force a JOIN in_force b ON a.stock_id = b.stock_id AND b.day = a.day - 1 AND b.price > 0
    JOIN in_force q ON q.stock_id = a.stock_id AND q.day = DATE '{DEFAULT_AS_OF}' GROUP BY a.day)
SELECT day, coalesce(result, 0) AS result FROM days LEFT JOIN results USING (day) WHERE day > DATE '{DEFAULT_AS_OF}' - 365
"""
