"""Customer and firm reports: greetings, order list, birthday discount, gift list, top buyers.

Orders are reduced per customer (or per customer and time) before they meet
the holders and firms, so joins see one row per customer however many orders
a customer placed. Periods are half-open timestamp ranges that reach the
Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.functions.columns import in_year, norm_code, on_dates, text_concat
from bursar.operators.relational import top_k
from bursar.sources.tables import read_table


def _orders(orders: DataFrame) -> DataFrame:
    return orders.dropDuplicates(["order_id"])


def greeting_counts(holders: DataFrame) -> DataFrame:
    """Messages for 23 February (men) and 8 March (women), in one pass; one row always."""
    sex = norm_code("sex")
    return holders.agg(F.count_if(sex == "M").alias("feb_23"), F.count_if(sex == "F").alias("mar_08"))


def greeting_counts_as_written(holders: DataFrame, firms: DataFrame) -> DataFrame:
    """The legacy greeting count: distinct first names of holders attached to an existing firm."""
    staff = holders.join(firms.select("firm_id"), "firm_id", "left_semi")
    return staff.agg(F.count_distinct("first_name").alias("messages"))


def order_list(holders: DataFrame, firms: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders per person and exact time, with the firm if any, by surname, name and time."""
    per_time = (_orders(orders).groupBy("customer_id", "ord_time")
                .agg(F.sum("amount").alias("amount")))
    people = holders.select(F.col("holder_id").alias("customer_id"), "surname", "first_name", "firm_id")
    out = (per_time.join(people, "customer_id")
           .join(firms.select("firm_id", F.col("name").alias("firm_name")), "firm_id", "left"))
    return (out.orderBy(F.asc_nulls_last("surname"), F.asc_nulls_last("first_name"), "ord_time",
                        "customer_id")
            .select("customer_id", text_concat("surname", "first_name").alias("person"),
                    "firm_name", "ord_time", "amount"))


def birthday_discount(holders: DataFrame, orders: DataFrame, year: int = 2021,
                      rate: str = "0.10") -> DataFrame:
    """``rate`` times the year's orders placed on the customer's birthday; exactly one row.

    Orders are summed per (customer, month, day) first, then equi-joined on
    those keys, so 29 February matches only 29 February.
    """
    o = _orders(orders.where(in_year("ord_time", year)))
    per_day = (o.groupBy("customer_id", F.month("ord_time").alias("_m"),
                         F.dayofmonth("ord_time").alias("_d"))
               .agg(F.sum("amount").alias("_amt")))
    born = holders.where(F.col("birthday").isNotNull()).select(
        F.col("holder_id").alias("customer_id"), F.month("birthday").alias("_m"),
        F.dayofmonth("birthday").alias("_d"))
    hits = per_day.join(born, ["customer_id", "_m", "_d"])
    return hits.agg((F.sum("_amt") * F.lit(rate).cast("decimal(10,4)")).cast("double").alias("discount"))


def _staff_totals(holders: DataFrame, firms: DataFrame, orders: DataFrame) -> DataFrame:
    per_customer = orders.groupBy("customer_id").agg(F.sum("amount").alias("_amt"))
    staff = holders.select(F.col("holder_id").alias("customer_id"), "firm_id")
    return (per_customer.join(staff, "customer_id")
            .join(firms.select("firm_id"), "firm_id", "left_semi")
            .groupBy("firm_id").agg(F.sum("_amt").alias("total")))


def top_firms(holders: DataFrame, firms: DataFrame, orders: DataFrame,
              start="2021-01-01", stop="2021-12-31", threshold=1000000) -> DataFrame:
    """Firms whose staff ordered more than ``threshold`` in ``[start, stop]``."""
    o = _orders(orders.where(on_dates("ord_time", start, stop)))
    totals = _staff_totals(holders, firms, o).where(F.col("total") > F.lit(threshold))
    return totals.join(firms, "firm_id").select("firm_id", "name", "address", "total")


def top_firms_as_written(holders: DataFrame, firms: DataFrame, orders: DataFrame,
                         threshold=1000000) -> DataFrame:
    """The legacy gift list: all dates, firms grouped by name and address."""
    totals = _staff_totals(holders, firms, _orders(orders))
    return (totals.join(firms, "firm_id")
            .groupBy("name", "address").agg(F.sum("total").alias("total"))
            .where(F.col("total") > F.lit(threshold)))


def top_buyers(holders: DataFrame, firms: DataFrame, orders: DataFrame,
               start="2021-12-01", stop="2021-12-31", k: int = 3) -> DataFrame:
    """The ``k`` largest buyers in the period: firms (staff summed) and private persons together."""
    o = _orders(orders.where(on_dates("ord_time", start, stop)))
    per_customer = o.groupBy("customer_id").agg(F.sum("amount").alias("_amt"))
    people = holders.select(F.col("holder_id").alias("customer_id"), "surname", "first_name", "firm_id")
    spent = per_customer.join(people, "customer_id")
    firm_totals = (spent.join(firms.select("firm_id", "name"), "firm_id")
                   .groupBy("firm_id", "name").agg(F.sum("_amt").alias("total"))
                   .select(F.col("firm_id").alias("buyer_id"), F.lit(True).alias("is_firm"),
                           F.col("name").alias("buyer_name"), "total"))
    private = (spent.where(F.col("firm_id").isNull())
               .select(F.col("customer_id").alias("buyer_id"), F.lit(False).alias("is_firm"),
                       text_concat("surname", "first_name").alias("buyer_name"),
                       F.col("_amt").alias("total")))
    ranked = top_k(firm_totals.unionByName(private), [F.desc("total"), F.asc("buyer_id"),
                                                     F.asc("is_firm")], k)
    return ranked.select("rank", "buyer_id", "is_firm", "buyer_name", "total")


# --- jobs over a data folder --------------------------------------------------------

def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def crm_greeting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return greeting_counts(_t(spark, data_dir, "account_holders"))


def crm_greeting_counts_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return greeting_counts_as_written(_t(spark, data_dir, "account_holders"), _t(spark, data_dir, "firms"))


def crm_order_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_list(_t(spark, data_dir, "account_holders"), _t(spark, data_dir, "firms"),
                      _t(spark, data_dir, "purchase_orders"))


def crm_birthday_discount(spark: SparkSession, data_dir: str, year: int = 2021,
                          rate: str = "0.10") -> DataFrame:
    return birthday_discount(_t(spark, data_dir, "account_holders"),
                             _t(spark, data_dir, "purchase_orders"), year, rate)


def crm_top_firms(spark: SparkSession, data_dir: str, start="2021-01-01", stop="2021-12-31",
                  threshold=1000000) -> DataFrame:
    return top_firms(_t(spark, data_dir, "account_holders"), _t(spark, data_dir, "firms"),
                     _t(spark, data_dir, "purchase_orders"), start, stop, threshold)


def crm_top_firms_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_firms_as_written(_t(spark, data_dir, "account_holders"), _t(spark, data_dir, "firms"),
                                _t(spark, data_dir, "purchase_orders"))


def crm_top_buyers(spark: SparkSession, data_dir: str, start="2021-12-01", stop="2021-12-31",
                   k: int = 3) -> DataFrame:
    return top_buyers(_t(spark, data_dir, "account_holders"), _t(spark, data_dir, "firms"),
                      _t(spark, data_dir, "purchase_orders"), start, stop, k)


# --- reference SQL (DuckDB dialect) -------------------------------------------------

GREETING_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE upper(trim(sex)) = 'M') AS feb_23,
       count(*) FILTER (WHERE upper(trim(sex)) = 'F') AS mar_08
FROM account_holders
"""

GREETING_COUNTS_AS_WRITTEN_SQL = """
SELECT count(DISTINCT h.first_name) AS messages
FROM account_holders h JOIN firms f ON f.firm_id = h.firm_id
"""

ORDER_LIST_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, ord_time, amount FROM purchase_orders)
SELECT h.holder_id AS customer_id, coalesce(h.surname, '') || ' ' || coalesce(h.first_name, '') AS person,
       f.name AS firm_name, o.ord_time, sum(o.amount) AS amount
FROM o JOIN account_holders h ON h.holder_id = o.customer_id
LEFT JOIN firms f ON f.firm_id = h.firm_id
GROUP BY h.holder_id, h.surname, h.first_name, f.name, o.ord_time
ORDER BY h.surname NULLS LAST, h.first_name NULLS LAST, o.ord_time, h.holder_id
"""

BIRTHDAY_DISCOUNT_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, ord_time, amount FROM purchase_orders
           WHERE year(ord_time) = 2021)
SELECT CAST(sum(o.amount) * 0.10 AS DOUBLE) AS discount
FROM o JOIN account_holders h ON h.holder_id = o.customer_id
WHERE month(h.birthday) = month(o.ord_time) AND day(h.birthday) = day(o.ord_time)
"""

TOP_FIRMS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, ord_time, amount FROM purchase_orders
           WHERE CAST(ord_time AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-12-31')
SELECT f.firm_id, f.name, f.address, sum(o.amount) AS total
FROM o JOIN account_holders h ON h.holder_id = o.customer_id JOIN firms f ON f.firm_id = h.firm_id
GROUP BY f.firm_id, f.name, f.address HAVING sum(o.amount) > 1000000
"""

TOP_FIRMS_AS_WRITTEN_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, ord_time, amount FROM purchase_orders)
SELECT f.name, f.address, sum(o.amount) AS total
FROM o JOIN account_holders h ON h.holder_id = o.customer_id JOIN firms f ON f.firm_id = h.firm_id
GROUP BY f.name, f.address HAVING sum(o.amount) > 1000000
"""

TOP_BUYERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, ord_time, amount FROM purchase_orders
           WHERE CAST(ord_time AS DATE) BETWEEN DATE '2021-12-01' AND DATE '2021-12-31'),
b AS (SELECT f.firm_id AS buyer_id, true AS is_firm, f.name AS buyer_name, sum(o.amount) AS total
      FROM o JOIN account_holders h ON h.holder_id = o.customer_id JOIN firms f ON f.firm_id = h.firm_id
      GROUP BY f.firm_id, f.name
      UNION ALL
      SELECT h.holder_id, false, coalesce(h.surname, '') || ' ' || coalesce(h.first_name, ''),
             sum(o.amount)
      FROM o JOIN account_holders h ON h.holder_id = o.customer_id
      WHERE h.firm_id IS NULL GROUP BY h.holder_id, h.surname, h.first_name)
SELECT CAST(row_number() OVER (ORDER BY total DESC, buyer_id, is_firm) AS INTEGER) AS rank,
       buyer_id, is_firm, buyer_name, total
FROM b ORDER BY rank LIMIT 3
"""
