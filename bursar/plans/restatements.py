"""Positions as they were known at an earlier time, and what late trades changed in them.

A position as known then leaves out the trades that hadn't arrived yet. Most
days had already arrived in full, so a day's trades are summed up once and
shared by all the times at which it was complete; only days that late trades
changed are summed up again without them. A position is then put together
from its days, at most one row per calendar day. Trades are read again only
for days that may have left lots open.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.functions.columns import as_date
from bursar.operators.lineage import stage_table
from bursar.plans.positions import valid_trades
from bursar.sources.tables import read_table

_DAY = ["stock_id", "trade_date"]
_VIEW = ["stock_id", "as_of", "known"]
_ALL = (1 << 63) - 1  # every trade has arrived before this id
_FAR = 1 << 62  # beyond any position
_HELD = ["day", "version", "base", "later_low", "later_high"]
PATH = "stock_id long, as_of int, known long, quantity long, paid decimal(38,4), day int, version long, base long, later_low long, later_high long"


def month_closings(valid: DataFrame, start, stop) -> DataFrame:
    """Per stock and month end: ``closed_by``, the id of the first trade to arrive with a later date (NULL: none yet).

    Covers the months from ``start`` to ``stop`` and all others with trades.
    """
    months = valid.groupBy("stock_id", F.last_day("trade_date").alias("as_of")).agg(F.min("trade_id").alias("first_id"))
    first, last = (F.trunc(F.lit(as_date(day)), "month") for day in (start, stop))
    reported = months.select("stock_id").distinct().select(
        "stock_id", F.explode(F.transform(F.sequence(first, last, F.expr("interval 1 month")), F.last_day)).alias("as_of"))
    later = Window.partitionBy("stock_id").orderBy(F.desc("as_of")).rowsBetween(Window.unboundedPreceding, -1)
    return (months.join(reported, ["stock_id", "as_of"], "full")
            .select("stock_id", "as_of", F.min("first_id").over(later).alias("closed_by")))


def late_trades(valid: DataFrame, closings: DataFrame) -> DataFrame:
    """Per stock and closed month end: the number of trades dated up to it that arrived after its closing, if any."""
    # books of later months close later, so a trade that its own month's books include is late for none
    late = (valid.withColumn("as_of", F.last_day("trade_date")).join(closings, ["stock_id", "as_of"])
            .where("trade_id > closed_by").select("stock_id", "trade_id", F.col("as_of").alias("own_month")))
    return (late.join(closings, "stock_id").where("as_of >= own_month and trade_id > closed_by")
            .groupBy("stock_id", "as_of", "closed_by").agg(F.count("*").alias("late_trades")))


def put_together(views: pd.DataFrame, days: pd.DataFrame) -> pd.DataFrame:
    """One stock's ``views`` from the sums of its ``days``, as rows of ``PATH``. Days are numbers here.

    Each view has a row with its totals, and one for every day that may have left lots open by then.
    """
    days = days.sort_values("day", kind="stable")
    day, version, last, moved, low, high, paid = (days[x].to_numpy() for x in ("day", "version", "last_id", "moved", "day_low", "day_high", "paid"))
    complete = version == _ALL
    totals, held = [], []
    for as_of, known in zip(views["as_of"].tolist(), views["known"].tolist(), strict=True):
        # the day's version: the view's own if trades were still to come, else the one with all trades
        at = np.flatnonzero((day <= as_of) & np.where(complete, last < known, version == known))
        if not len(at):
            continue
        after = np.cumsum(moved[at])
        base = after - moved[at]
        lows, highs = base + low[at], base + high[at]
        later_low = np.append(np.minimum.accumulate(lows[:0:-1])[::-1], _FAR)
        later_high = np.append(np.maximum.accumulate(highs[:0:-1])[::-1], -_FAR)
        holds = np.flatnonzero((np.minimum(after, later_low) > np.maximum(np.minimum(base, lows), 0))
                               | (np.maximum(after, later_high) < np.minimum(np.maximum(base, highs), 0)))
        totals.append((as_of, known, int(after[-1]), sum(paid[at])))
        held.append(np.stack([np.full(len(holds), as_of), np.full(len(holds), known), day[at][holds], version[at][holds],
                              base[holds], later_low[holds], later_high[holds]], axis=1))
    found = [pd.DataFrame(totals, columns=["as_of", "known", "quantity", "paid"]).astype({"quantity": "Int64"}),
             pd.DataFrame(np.concatenate([np.empty((0, 7), np.int64), *held]), columns=["as_of", "known", *_HELD]).astype(dict.fromkeys(_HELD, "Int64"))]
    return pd.concat(found).assign(stock_id=views["stock_id"].iloc[0] if len(views) else 0)[[x.split()[0] for x in PATH.split(", ")]]


def positions_as_known(valid: DataFrame, views: DataFrame) -> DataFrame:
    """The LIFO position of each of ``views`` (stock_id, as_of, known): trades up to ``as_of`` with ids below ``known``.

    Adds ``quantity`` and ``realized``. Views without any trade have no row.
    """
    views = stage_table(views)
    arrived = valid.groupBy(*_DAY).agg(F.max("trade_id").alias("last_id"))
    # days that weren't complete yet, by the view that shows them so
    partial = stage_table(views.where(F.col("known") < _ALL).join(arrived, "stock_id").where("trade_date <= as_of AND last_id >= known")
                          .select(*_DAY, F.col("known").alias("version")).distinct())
    trades = (valid.withColumn("version", F.lit(_ALL))
              .unionByName(valid.join(partial, _DAY).where("trade_id < version")))

    day = [*_DAY, "version"]
    so_far = Window.partitionBy(*day).orderBy("trade_id").rowsBetween(Window.unboundedPreceding, 0)
    # backwards, as Spark goes through a frame with an unbounded end anew for every row
    from_here = Window.partitionBy(*day).orderBy(F.desc("trade_id")).rowsBetween(Window.unboundedPreceding, 0)
    trades = stage_table(trades.withColumn("after", F.sum("signed_qty").over(so_far))
                         .withColumn("lowest", F.min("after").over(from_here))
                         .withColumn("highest", F.max("after").over(from_here)))
    days = trades.groupBy(*day).agg(
        F.max("trade_id").alias("last_id"), F.sum("signed_qty").alias("moved"), F.min("after").alias("day_low"), F.max("after").alias("day_high"),
        F.sum((F.col("signed_qty") * F.col("price")).cast("decimal(38,4)")).alias("paid"))

    # a view has as many rows as days went before it, so it is put together where its stock's days are
    asked = views.withColumn("as_of", F.unix_date("as_of")).groupBy("stock_id")
    path = asked.cogroup(days.withColumn("day", F.unix_date("trade_date")).drop("trade_date").groupBy("stock_id")).applyInPandas(put_together, PATH)
    path = stage_table(path.withColumn("as_of", F.date_from_unix_date("as_of")).withColumn("trade_date", F.date_from_unix_date("day")).drop("day"))

    # a lot fills the levels between the positions before and after its trade, until the position leaves them again
    before = F.col("base") + F.col("after") - F.col("signed_qty")
    bought = F.greatest(F.lit(0), F.least(F.col("base") + F.col("lowest"), "later_low") - F.greatest(before, F.lit(0)))
    sold = F.least(F.lit(0), F.greatest(F.col("base") + F.col("highest"), "later_high") - F.least(before, F.lit(0)))
    left_open = F.when(F.col("signed_qty") > 0, bought).otherwise(sold)
    costs = (path.where("trade_date IS NOT NULL").select(*_VIEW, "trade_date", "version", "base", "later_low", "later_high").join(trades, day)
             .groupBy(*_VIEW).agg(F.sum((left_open * F.col("price")).cast("decimal(38,4)")).alias("cost")))
    totals = path.where("trade_date IS NULL").select(*_VIEW, "quantity", "paid")
    realized = (F.coalesce("cost", F.lit(0).cast("decimal(38,4)")) - F.col("paid")).cast("decimal(38,4)")
    return totals.join(costs, _VIEW, "left").select(*_VIEW, "quantity", realized.alias("realized"))


def restatements(trades: DataFrame, start, stop) -> DataFrame:
    """Month-end positions from ``start`` to ``stop`` that trades changed after the books had closed.

    Trades arrive by ascending id. A stock's books for a month end close when
    its first trade with a later date arrives. Each row has the position and
    result without the late trades and with them.
    """
    valid = stage_table(valid_trades(trades.where("stock_id is not null and trade_date is not null")))
    late = stage_table(late_trades(valid, stage_table(month_closings(valid, start, stop)))
                       .where(F.col("as_of").between(as_date(start), as_date(stop))))
    views = late.select("stock_id", "as_of", F.explode(F.array("closed_by", F.lit(_ALL))).alias("known"))
    known = positions_as_known(valid, views)

    def value(column: str, corrected: bool) -> F.Column:
        is_corrected = F.col("known") == _ALL
        found = F.max(F.when(is_corrected if corrected else ~is_corrected, F.col(column)))
        return F.coalesce(found, F.lit(0)).cast("long" if column == "quantity" else "decimal(38,4)")

    both = known.groupBy("stock_id", "as_of").agg(
        value("quantity", False).alias("first_quantity"), value("quantity", True).alias("quantity"),
        value("realized", False).alias("first_realized"), value("realized", True).alias("realized"))
    return late.join(both, ["stock_id", "as_of"]).select(
        "as_of", "stock_id", "late_trades", "first_quantity", "quantity", "first_realized", "realized")


def position_restatements(spark: SparkSession, data_dir: str, start="2019-01-01", stop="2022-12-31") -> DataFrame:
    return restatements(read_table(spark, data_dir, "trades"), start, stop)
