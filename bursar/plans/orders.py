"""Customer order statistics and the three-sigma outlier report.

Orders are de-duplicated by ``order_id`` (repeated ids are identical copies).
A few customers have very many orders; per-customer statistics are partial
aggregates, and the outlier test joins each order to one statistics row per
customer, a join that adaptive skew handling splits for a hot customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.sources.tables import read_table


def unique_orders(orders: DataFrame) -> DataFrame:
    return orders.dropDuplicates(["order_id"])


def amount_stats(orders: DataFrame) -> DataFrame:
    """Per customer: orders, total, mean, sample deviation, first and last order day."""
    o = unique_orders(orders)
    amt = F.col("amount").cast("double")
    return (o.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total"),
                 F.stddev_samp(amt).alias("stddev_amt"),
                 F.min(F.to_date("ord_time")).alias("first_day"),
                 F.max(F.to_date("ord_time")).alias("last_day"))
            .select("customer_id", "orders", "total",
                    (F.col("total").cast("double") / F.col("orders")).alias("mean_amt"),
                    "stddev_amt", "first_day", "last_day"))


def outlier_days(holders: DataFrame, orders: DataFrame, sigmas: float = 3.0,
                 limit: int = 5) -> DataFrame:
    """Per customer, the earliest ``limit`` dates holding an amount beyond ``sigmas`` deviations.

    The mean and sample deviation are over all of the customer's orders; an
    order is abnormal if ``|amount - mean| > sigmas * deviation`` (strict, so a
    customer with one order or constant amounts has none). Each kept date
    reports the minimum and maximum of all that day's orders. Only a few
    candidate dates per customer reach the ranking window, whose partitions
    are bounded by the calendar.
    """
    o = unique_orders(orders).select("customer_id", "amount", F.to_date("ord_time").alias("order_date"))
    amt = F.col("amount").cast("double")
    stats = o.groupBy("customer_id").agg(F.avg(amt).alias("_mean"), F.stddev_samp(amt).alias("_sd"),
                                          (F.min("amount") < F.max("amount")).alias("_varies"))
    flagged = o.join(stats, "customer_id").withColumn(
        "_abnormal", F.coalesce(F.col("_varies") & (F.abs(amt - F.col("_mean")) > F.lit(sigmas) * F.col("_sd")), F.lit(False)))
    per_day = (flagged.groupBy("customer_id", "order_date")
               .agg(F.min("amount").alias("min_amt"), F.max("amount").alias("max_amt"),
                    F.max(F.col("_abnormal").cast("int")).alias("_abn"))
               .where(F.col("_abn") == 1))
    first = Window.partitionBy("customer_id").orderBy("order_date")
    kept = per_day.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= limit)
    people = holders.select(F.col("holder_id").alias("customer_id"), "surname", "first_name")
    return (kept.join(people, "customer_id")
            .select("customer_id", "surname", "first_name", "order_date", "min_amt", "max_amt")
            .orderBy(F.asc_nulls_last("surname"), F.asc_nulls_last("first_name"),
                     "customer_id", "order_date"))


def amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per customer: order count and approximate median and 90th percentile amounts.

    Greenwald-Khanna summaries are built per task and merged; ``accuracy``
    bounds the rank error at ``n / accuracy`` and every result is one of the
    customer's own amounts.
    """
    o = unique_orders(orders)
    pct = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (o.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), pct.alias("_p"))
            .select("customer_id", "orders", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90")))


# --- jobs over a data folder --------------------------------------------------------

def outlier_days_report(spark: SparkSession, data_dir: str, sigmas: float = 3.0,
                        limit: int = 5) -> DataFrame:
    return outlier_days(read_table(spark, data_dir, "account_holders"),
                        read_table(spark, data_dir, "purchase_orders"), sigmas, limit)


def customer_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_stats(read_table(spark, data_dir, "purchase_orders"))


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_quantiles(read_table(spark, data_dir, "purchase_orders"))


# --- reference SQL (DuckDB dialect) -------------------------------------------------

OUTLIER_DAYS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, ord_time, amount FROM purchase_orders),
s AS (SELECT customer_id, avg(CAST(amount AS DOUBLE)) AS m, stddev_samp(CAST(amount AS DOUBLE)) AS sd
      FROM o GROUP BY customer_id),
d AS (SELECT o.customer_id, CAST(o.ord_time AS DATE) AS order_date, min(amount) AS min_amt,
             max(amount) AS max_amt,
             bool_or(coalesce(abs(CAST(amount AS DOUBLE) - s.m) > 3 * s.sd, false)) AS abn
      FROM o JOIN s ON s.customer_id = o.customer_id GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS n FROM d WHERE abn)
SELECT k.customer_id, h.surname, h.first_name, k.order_date, k.min_amt, k.max_amt
FROM k JOIN account_holders h ON h.holder_id = k.customer_id
WHERE n <= 5
ORDER BY h.surname NULLS LAST, h.first_name NULLS LAST, k.customer_id, k.order_date
"""

CUSTOMER_AMOUNT_STATS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, ord_time, amount FROM purchase_orders)
SELECT customer_id, count(*) AS orders, sum(amount) AS total,
       CAST(sum(amount) AS DOUBLE) / count(*) AS mean_amt,
       stddev_samp(CAST(amount AS DOUBLE)) AS stddev_amt,
       min(CAST(ord_time AS DATE)) AS first_day, max(CAST(ord_time AS DATE)) AS last_day
FROM o GROUP BY customer_id
"""
