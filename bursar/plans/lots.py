"""Which lots each trade closes, and what follows from it: results per trade and position histories.

A trade moves a stock's position from one level to another. Moving away from
zero opens a lot that fills the levels in between; moving towards zero closes
the lots on the levels it leaves, newest first. So every level can be matched by
itself, and no stock has to be replayed as a whole:

1. Each (stock, day) is matched alone. What stays over are parts of trades
   that close lots of earlier days, and lots still open at the end of the day;
   a level has at most one of each.
2. These leftovers are cut at multiples of the stock's average quantity, and
   each slice of levels is matched over all days. On average that adds one
   row a trade at most.

A stock with a large share of all trades is thus spread over its trading days,
then over its levels, and tasks keep no more than the open lots of one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.functions.columns import as_date, month_ends
from bursar.operators.lineage import stage_table
from bursar.plans.positions import (DEFAULT_AS_OF, VALID_TRADES_SQL, quote_fill, report_columns, stock_directory,
                                    valid_trades, with_positions)
from bursar.sources.tables import read_table

_PRICE_SCALE = 10_000  # prices carry four decimal places
_TRADE = "trade_id long, trade_date date, units long"
_LOT = "lot_trade_id long, lot_date date, lot_units long"
_DAY = ["stock_id", "trade_date"]


# --- matching trades with lots ---------------------------------------------------

def level_moves(trades: DataFrame) -> DataFrame:
    """Valid trades with ``before`` and ``position`` as moves: one that closes lots, one that opens one, or both.

    ``low`` and ``high`` are distances from zero, ``side`` tells on which side
    of it (1 long, -1 short), ``units`` is the price as a whole number.
    """
    def move(side: int, opens: bool) -> Column:
        start, stop = (F.greatest(F.col(c) * side, F.lit(0)) for c in ("before", "position"))
        low, high = (start, stop) if opens else (stop, start)
        return F.struct(F.lit(side).alias("side"), F.lit(opens).alias("opens"), low.alias("low"), high.alias("high"))

    moves = F.filter(F.array(*[move(s, o) for s in (1, -1) for o in (False, True)]), lambda m: m["low"] < m["high"])
    return trades.select(*_DAY, "trade_id", (F.col("price") * _PRICE_SCALE).cast("long").alias("units"),
                         F.explode(moves).alias("move")).select("*", "move.*").drop("move")


def match_moves(moves: DataFrame, group: list[str]) -> DataFrame:
    """Match moves, which are sorted by ``group`` and then in the order in which they take effect.

    Returns matched parts (``trade_id`` closes ``high - low`` of
    ``lot_trade_id``) and the moves without a counterpart, whose lot is NULL.
    Groups are read as a stream; only the open lots of one are kept.
    """
    columns = ["stock_id", "side", "trade_id", "trade_date", "units", "low", "high", "opens"]
    result = [*columns, "lot_trade_id", "lot_date", "lot_units"]
    extra = [c for c in group if c not in columns]
    keys = [[*columns, *extra].index(c) for c in group]

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, lots = None, []

        def left_open() -> list[tuple]:
            return [(*lot, True, None, None, None) for lot in lots]

        for batch in batches:
            out = []
            for row in zip(*[batch[c].tolist() for c in batch.columns]):
                stock, side, trade, day, units, low, high, opens = row[:8]
                now = [row[i] for i in keys]
                if now != here:
                    out += left_open()
                    here, lots = now, []
                if opens:
                    lots.append([stock, side, trade, day, units, low, high])
                    continue
                while high > low and lots:
                    lot = lots[-1]
                    cut = max(low, lot[5])
                    out.append((stock, side, trade, day, units, cut, high, False, lot[2], lot[3], lot[4]))
                    high = lot[6] = cut
                    if cut == lot[5]:
                        lots.pop()
                if high > low:
                    out.append((stock, side, trade, day, units, low, high, False, None, None, None))
            yield table(out)
        yield table(left_open())

    def table(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=result)
        return found.astype({"lot_trade_id": "Int64", "lot_units": "Int64"})

    return moves.select(*columns, *extra).mapInPandas(
        match, f"stock_id long, side int, {_TRADE}, low long, high long, opens boolean, {_LOT}")


def matched_parts(running: DataFrame) -> DataFrame:
    """Every part of a lot that a trade closes, for trades with ``before`` and ``position``."""
    moves = level_moves(running).repartition(*_DAY).sortWithinPartitions(*_DAY, "trade_id", "opens")
    in_day = stage_table(match_moves(moves, _DAY))
    left = in_day.where(F.col("lot_trade_id").isNull())
    # a slice as high as the average move: cutting adds one row a move at most, on average
    heights = left.groupBy("stock_id").agg(F.ceil(F.avg(F.col("high") - F.col("low"))).alias("height"))
    cut = (left.join(heights, "stock_id")
           .withColumn("slice", F.explode(F.expr("sequence(low div height, (high - 1) div height)")))
           .withColumn("low", F.greatest("low", F.col("slice") * F.col("height")))
           .withColumn("high", F.least("high", (F.col("slice") + 1) * F.col("height"))))
    group = ["stock_id", "side", "slice"]
    cut = cut.repartition(*group).sortWithinPartitions(*group, "trade_date", "opens", "trade_id")
    return (in_day.where(F.col("lot_trade_id").isNotNull())
            .unionByName(match_moves(cut, group).where(F.col("lot_trade_id").isNotNull())))


def _profit() -> Column:
    """Profit of a matched part in price units."""
    each = (F.col("units") - F.col("lot_units")) * F.col("side")
    return each.cast("decimal(19,0)") * (F.col("high") - F.col("low")).cast("decimal(18,0)")


def _money(units: Column) -> Column:
    return (units * F.lit(Decimal("0.0001"))).cast("decimal(38,4)")


def closed_lots(trades: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per trade and lot that it closes wholly or partly: the quantity closed and the profit."""
    parts = matched_parts(with_positions(valid_trades(trades, as_of)))
    return (parts.groupBy("stock_id", "trade_id", "lot_trade_id", "trade_date", "lot_date")
            .agg(F.sum(F.col("high") - F.col("low")).alias("closed_qty"), _money(F.sum(_profit())).alias("realized")))


def realized_by_trade(trades: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profit each valid trade realises against the lots it closes, and its stock's running total."""
    running = stage_table(with_positions(valid_trades(trades, as_of)))
    profits = matched_parts(running).groupBy(*_DAY, "trade_id").agg(_money(F.sum(_profit())).alias("realized"))
    each = (running.select(*_DAY, "trade_id").join(profits, [*_DAY, "trade_id"], "left")
            .withColumn("realized", F.coalesce("realized", F.lit(Decimal(0)).cast("decimal(38,4)"))))
    # the total within the day, plus those of the stock's earlier days: one row a stock and day
    in_day = Window.partitionBy(*_DAY).orderBy("trade_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("stock_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (each.groupBy(*_DAY).agg(F.sum("realized").alias("total"))
            .select(*_DAY, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier")))
    return each.withColumn("so_far", F.sum("realized").over(in_day)).join(days, _DAY).select(
        "stock_id", "trade_id", "trade_date", F.col("realized").cast("double").alias("realized"),
        (F.col("earlier") + F.col("so_far")).cast("double").alias("cumulative"))


# --- histories of positions --------------------------------------------------------

def daily_states(trades: DataFrame, stop) -> DataFrame:
    """Per stock and day with trades: quantity, cost of the open lots and cash flow at its end.

    The cost of what is open is the cash paid so far plus the profit realised
    so far, so totals per day are enough.
    """
    running = stage_table(with_positions(valid_trades(trades, stop)))
    profits = matched_parts(running).groupBy(*_DAY).agg(_money(F.sum(_profit())).alias("profit"))
    paid = F.sum((F.col("signed_qty") * F.col("price")).cast("decimal(38,4)"))
    days = running.groupBy(*_DAY).agg(F.sum("signed_qty").alias("qty"), paid.alias("flow")).join(profits, _DAY, "left")
    through = Window.partitionBy("stock_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    qty, flow, profit = (F.sum(c).over(through) for c in ("qty", "flow", "profit"))
    return days.select(*_DAY, qty.alias("qty"), flow.alias("flow"), (flow + F.coalesce(profit, F.lit(0))).alias("cost"))


def position_history(trades: DataFrame, quotes: DataFrame, dates: DataFrame, start, stop) -> DataFrame:
    """The position report at each of ``dates`` (as_of), which lie between ``start`` and ``stop``.

    Every stock found in trades or quotes has a row for each date. A day's
    state holds until the stock's next day with trades.
    """
    first, last = F.lit(as_date(start)), F.lit(as_date(stop))

    def on_dates(rows: DataFrame, since: Column, until: Column) -> DataFrame:
        return (rows.withColumn("since", F.greatest(since, first)).withColumn("until", F.least(until, last))
                .where("since <= until").withColumn("as_of", F.explode(F.sequence("since", "until")))
                .drop("since", "until").join(dates, "as_of", "left_semi"))

    following = F.lead("trade_date").over(Window.partitionBy("stock_id").orderBy("trade_date"))
    states = daily_states(trades, stop).withColumn("following", following)
    held = on_dates(states, F.col("trade_date"), F.coalesce(F.date_sub("following", 1), last))
    prices = (quote_fill(quotes.where(F.col("quote_date") <= last), last)
              .select("stock_id", F.col("day").alias("as_of"), F.col("price").alias("quote")))
    return (on_dates(stock_directory(trades, quotes), first, last)
            .join(held, ["stock_id", "as_of"], "left").join(prices, ["stock_id", "as_of"], "left")
            .select("as_of", "stock_id", *report_columns(F.col("qty"), F.col("cost"), F.col("flow"), F.col("quote"))))


# --- jobs over a data folder ---------------------------------------------------------

def lifo_closed_lots(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return closed_lots(read_table(spark, data_dir, "trades"), as_of)


def lifo_realized_by_trade(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return realized_by_trade(read_table(spark, data_dir, "trades"), as_of)


def position_history_month_end(spark: SparkSession, data_dir: str, start="2019-01-31", stop="2022-12-31") -> DataFrame:
    """The position report at every month end from ``start`` to ``stop``."""
    ends = spark.createDataFrame([(day,) for day in month_ends(start, stop)], "as_of date")
    return position_history(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "quotes"), ends, start, stop)


def position_history_daily(spark: SparkSession, data_dir: str, start="2019-01-01", stop="2022-12-31") -> DataFrame:
    """The position report at the end of every day from ``start`` to ``stop`` on which any stock has a valid trade."""
    trades = read_table(spark, data_dir, "trades")
    days = (valid_trades(trades, stop).where(F.col("trade_date") >= F.lit(as_date(start)))
            .select(F.col("trade_date").alias("as_of")).distinct())
    return position_history(trades, read_table(spark, data_dir, "quotes"), days, start, stop)


# --- reference SQL (DuckDB dialect), used by the tests as an independent check --------------

POSITION_HISTORY_SQL = f"""
WITH ends AS (SELECT CAST(last_day(g.d) AS DATE) AS as_of
              FROM generate_series(DATE '2019-01-01', DATE '2022-12-01', INTERVAL 1 MONTH) AS g(d)),
v AS ({VALID_TRADES_SQL}),
x AS (SELECT ends.as_of, v.* FROM ends JOIN v ON v.trade_date <= ends.as_of),
p AS (SELECT *, sum(q) OVER (PARTITION BY as_of, stock_id ORDER BY trade_date, trade_id
                             ROWS UNBOUNDED PRECEDING) AS pos FROM x),
e AS (SELECT *, pos - q AS b,
             min(pos) OVER (PARTITION BY as_of, stock_id ORDER BY trade_date DESC, trade_id DESC
                            ROWS UNBOUNDED PRECEDING) AS lo,
             max(pos) OVER (PARTITION BY as_of, stock_id ORDER BY trade_date DESC, trade_id DESC
                            ROWS UNBOUNDED PRECEDING) AS hi FROM p),
agg AS (SELECT as_of, stock_id, sum(q) AS qty,
               sum(CASE WHEN q > 0 THEN greatest(0, lo - greatest(b, 0))
                        ELSE least(0, hi - least(b, 0)) END * price) AS cost,
               sum(q * price) AS flow
        FROM e GROUP BY as_of, stock_id),
qd AS (SELECT stock_id, quote_date, max(price) AS price FROM quotes WHERE price IS NOT NULL
       GROUP BY stock_id, quote_date),
ql AS (SELECT ends.as_of, qd.stock_id, arg_max(qd.price, qd.quote_date) AS quote
       FROM ends JOIN qd ON qd.quote_date <= ends.as_of GROUP BY ends.as_of, qd.stock_id),
s AS (SELECT stock_id FROM trades UNION SELECT stock_id FROM quotes)
SELECT ends.as_of, s.stock_id,
       CAST(coalesce(qty, 0) AS BIGINT) AS quantity,
       CASE WHEN coalesce(qty, 0) <> 0 THEN CAST(cost AS DOUBLE) / qty END AS avg_price,
       CAST(coalesce(cost - flow, 0) AS DOUBLE) AS realized,
       CASE WHEN coalesce(qty, 0) = 0 THEN 0.0 ELSE CAST(quote * qty - cost AS DOUBLE) END AS unrealized
FROM ends CROSS JOIN s
LEFT JOIN agg ON agg.as_of = ends.as_of AND agg.stock_id = s.stock_id
LEFT JOIN ql ON ql.as_of = ends.as_of AND ql.stock_id = s.stock_id
"""

DAILY_HISTORY_SQL = POSITION_HISTORY_SQL.replace("""(SELECT CAST(last_day(g.d) AS DATE) AS as_of
              FROM generate_series(DATE '2019-01-01', DATE '2022-12-01', INTERVAL 1 MONTH) AS g(d))""", f"""(SELECT DISTINCT trade_date AS as_of
              FROM ({VALID_TRADES_SQL}) WHERE trade_date BETWEEN DATE '2019-01-01' AND DATE '2022-12-31')""")

# Quadratic by design (stack cost after every prefix), for small test tables only.
REALIZED_BY_TRADE_SQL = f"""
WITH v AS ({VALID_TRADES_SQL} AND trade_date <= DATE '{DEFAULT_AS_OF.isoformat()}'),
p AS (SELECT *, sum(q) OVER (PARTITION BY stock_id ORDER BY trade_date, trade_id ROWS UNBOUNDED PRECEDING) AS pos,
             sum(q * price) OVER (PARTITION BY stock_id ORDER BY trade_date, trade_id ROWS UNBOUNDED PRECEDING) AS flow,
             row_number() OVER (PARTITION BY stock_id ORDER BY trade_date, trade_id) AS rn FROM v),
pairs AS (SELECT i.stock_id, i.rn AS ri, j.rn AS rj, j.q, j.price, j.pos - j.q AS b, j.pos
          FROM p i JOIN p j ON i.stock_id = j.stock_id AND j.rn <= i.rn),
w AS (SELECT *, min(pos) OVER (PARTITION BY stock_id, ri ORDER BY rj DESC ROWS UNBOUNDED PRECEDING) AS lo,
                max(pos) OVER (PARTITION BY stock_id, ri ORDER BY rj DESC ROWS UNBOUNDED PRECEDING) AS hi
      FROM pairs),
c AS (SELECT stock_id, ri, sum(price * CASE WHEN q > 0 THEN greatest(0, lo - greatest(b, 0))
                                            ELSE least(0, hi - least(b, 0)) END) AS cost
      FROM w GROUP BY stock_id, ri),
r AS (SELECT p.stock_id, p.trade_id, p.trade_date, p.q, p.price, p.flow, c.cost,
             lag(c.cost, 1, 0) OVER (PARTITION BY p.stock_id ORDER BY p.rn) AS prev_cost
      FROM p JOIN c ON c.stock_id = p.stock_id AND c.ri = p.rn)
SELECT stock_id, trade_id, trade_date, CAST(cost - prev_cost - q * price AS DOUBLE) AS realized,
       CAST(cost - flow AS DOUBLE) AS cumulative
FROM r
"""

# What a trade closes of a lot is what was open of it before the trade less what is after it.
CLOSED_LOTS_SQL = f"""
WITH v AS ({VALID_TRADES_SQL} AND trade_date <= DATE '{DEFAULT_AS_OF.isoformat()}'),
p AS (SELECT *, sum(q) OVER (PARTITION BY stock_id ORDER BY trade_date, trade_id ROWS UNBOUNDED PRECEDING) AS pos,
             row_number() OVER (PARTITION BY stock_id ORDER BY trade_date, trade_id) AS rn FROM v),
pairs AS (SELECT i.stock_id, i.rn AS after_trade, j.rn AS lot, j.q, j.pos - j.q AS b, j.pos
          FROM p i JOIN p j ON i.stock_id = j.stock_id AND j.rn <= i.rn),
w AS (SELECT *, min(pos) OVER lots AS lo, max(pos) OVER lots AS hi FROM pairs
      WINDOW lots AS (PARTITION BY stock_id, after_trade ORDER BY lot DESC ROWS UNBOUNDED PRECEDING)),
o AS (SELECT stock_id, after_trade, lot, CASE WHEN q > 0 THEN greatest(0, lo - greatest(b, 0))
                                              ELSE greatest(0, least(b, 0) - hi) END AS left_open FROM w),
c AS (SELECT n.stock_id, n.after_trade, n.lot, o.left_open - n.left_open AS closed
      FROM o JOIN o n ON n.stock_id = o.stock_id AND n.lot = o.lot AND n.after_trade = o.after_trade + 1
      WHERE o.left_open > n.left_open)
SELECT c.stock_id, t.trade_id, l.trade_id AS lot_trade_id, t.trade_date, l.trade_date AS lot_date,
       CAST(closed AS BIGINT) AS closed_qty, (t.price - l.price) * closed * sign(l.q) AS realized
FROM c JOIN p t ON t.stock_id = c.stock_id AND t.rn = c.after_trade JOIN p l ON l.stock_id = c.stock_id AND l.rn = c.lot
"""
