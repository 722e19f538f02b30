"""LIFO positions kept current while trades stream in.

Trades may arrive late (earlier dates, higher ids) and more than once. Each
batch appends its new trades to a trade store bucketed by stock, then re-matches
only the stocks that received trades, reading only their buckets, in
(trade_date, trade_id) order, so arrival order never matters. The exact
per-stock state (quantity, lot cost, cash flow) of the other stocks is
carried over, and every stock is re-priced at the latest quote up to the
newest trade date seen. Each batch writes a new state and positions snapshot
named by its batch id; a replayed batch appends identical rows, which
readers ignore. A re-delivered trade is an identical copy and is counted
once when its stock is re-matched, so no de-duplication state is kept; the
checkpoint folder holds the source progress, and a restarted job continues
from its last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from bursar.plans.positions import POSITIONS_SCHEMA, position_state, report_from_state
from bursar.session import work_path
from bursar.sources.schemas import SCHEMAS
from bursar.sources.tables import read_table, table_path
from bursar.streaming.sources import read_stream

BUCKETS = 64  # trade store buckets by stock; a batch re-reads only the buckets of its stocks

_STATE_SCHEMA = T.StructType([
    T.StructField("stock_id", T.LongType()), T.StructField("qty", T.LongType()),
    T.StructField("cost", T.DecimalType(38, 4)), T.StructField("flow", T.DecimalType(38, 4)),
    T.StructField("as_of", T.DateType()), T.StructField("batch", T.LongType()),
])


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch", T.LongType())])


def _bucket(col: str = "stock_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS))


def _previous_state(spark: SparkSession, store: str, batch_id: int) -> DataFrame | None:
    try:
        states = spark.read.schema(_STATE_SCHEMA).parquet(f"{store}/state")
    except AnalysisException:  # the first batch: no state folder yet
        return None
    done = states.where(F.col("batch") < batch_id)
    last = done.agg(F.max("batch")).first()[0]
    if last is None:
        return None
    return done.where(F.col("batch") == last).drop("batch").dropDuplicates(["stock_id"])


def run_trade_positions(spark: SparkSession, source: str, quotes: DataFrame, store: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process all trades delivered at ``source`` so far, then stop (resumable)."""
    # no streaming de-duplication state: re-matching a stock reads its whole bucket and counts each
    # trade_id once, so a re-delivered trade (an identical copy) never counts twice
    stream = read_stream(spark, "trades", source, max_files_per_trigger)
    trades_schema = T.StructType(SCHEMAS["trades"].fields + [T.StructField("bucket", T.IntegerType()),
                                                            T.StructField("batch", T.LongType())])

    def apply_batch(new_trades: DataFrame, batch_id: int) -> None:
        (new_trades.withColumn("bucket", _bucket().cast("int"))
         .write.mode("append").partitionBy("bucket").parquet(f"{store}/trades/batch={batch_id}"))
        fresh = new_trades.select("stock_id", "trade_date")
        summary = fresh.agg(F.max("trade_date").alias("d")).first()
        prev = _previous_state(spark, store, batch_id)
        prev_as_of = prev.agg(F.max("as_of")).first()[0] if prev is not None else None
        dates = [d for d in (summary["d"], prev_as_of) if d is not None]
        if not dates:
            return
        as_of = max(dates)
        touched = fresh.select("stock_id").distinct()
        buckets = [r.b for r in touched.select(_bucket().alias("b")).distinct().collect()]  # at most BUCKETS
        store_trades = (spark.read.schema(trades_schema).parquet(f"{store}/trades")
                        .where((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets))
                        .join(touched, "stock_id", "left_semi")
                        .select(*SCHEMAS["trades"].fieldNames()))
        redone = position_state(store_trades, as_of)
        stocks_now = touched if prev is None else prev.select("stock_id").union(touched).distinct()
        kept = (prev.join(touched, "stock_id", "left_anti").select("stock_id", "qty", "cost", "flow")
                if prev is not None else None)
        state = redone if kept is None else kept.unionByName(redone)
        state = stocks_now.join(state, "stock_id", "left").select(
            "stock_id", "qty", "cost", "flow", F.lit(as_of).alias("as_of"))
        state.write.mode("append").parquet(f"{store}/state/batch={batch_id}")
        state = spark.read.schema(_STATE_SCHEMA).parquet(f"{store}/state").where(
            F.col("batch") == batch_id).drop("batch", "as_of").dropDuplicates(["stock_id"])
        directory = state.select("stock_id").union(quotes.select("stock_id")).distinct()
        report = report_from_state(state, directory, quotes, as_of)
        report.write.mode("append").parquet(f"{store}/positions/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_positions(spark: SparkSession, store: str) -> DataFrame:
    """The positions snapshot of the latest batch."""
    snaps = spark.read.schema(_with_batch(POSITIONS_SCHEMA)).parquet(f"{store}/positions")
    last = snaps.agg(F.max("batch")).scalar()
    return snaps.where(F.col("batch") == last).drop("batch").dropDuplicates(["stock_id"])


def stream_trade_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered trades into positions and return the final snapshot."""
    base = work_path(spark, "trade-positions")
    run_trade_positions(spark, table_path(data_dir, "trades"), read_table(spark, data_dir, "quotes"),
                        f"{base}/store", f"{base}/checkpoint")
    return read_positions(spark, f"{base}/store")
