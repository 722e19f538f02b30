"""Per-day entry counts and commission totals, kept current while ledger entries stream in.

Re-delivered ``tran_id``s are dropped by streaming de-duplication state, and
per-day totals live in aggregation state, so a late entry still lands in its
own day however late it arrives. Both states sit in the checkpoint folder:
a stopped job resumes from its last committed batch. Each batch writes the
days it changed into its own ``batch=<id>`` folder (a replayed batch
appends identical rows, which readers ignore), and readers take each day's
row from its latest batch.

Lateness is unbounded by default, so the de-duplication state keeps every
id; given a lateness bound (``max_lateness``) a watermark on ``tran_time``
lets Spark drop old ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.functions.columns import norm_code
from bursar.session import work_path
from bursar.sources.tables import table_path
from bursar.streaming.sources import read_stream

TOTAL = "decimal(28,1)"


def daily_counts_query(entries: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """The streaming aggregate: distinct entries and commission per calendar day.

    With ``max_lateness`` (for example ``"7 days"``) a watermark on
    ``tran_time`` lets Spark drop de-duplication state for ids older than
    that, at the price of ignoring entries later than the bound.
    """
    commission = F.when(norm_code("tran_type") == "C", F.col("amount"))
    if max_lateness:
        # watermarks need a zoned timestamp; copies share tran_time, so keying on id and event time
        # still drops copies and lets the state expire with the watermark
        entries = (entries.withColumn("_event_time", F.col("tran_time").cast("timestamp"))
                   .withWatermark("_event_time", max_lateness))
        unique = entries.dropDuplicates(["tran_id", "_event_time"])
    else:
        unique = entries.dropDuplicates(["tran_id"])
    return (unique
            .groupBy(F.to_date("tran_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("entries"), F.sum(commission).alias("commission")))


def run_daily_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, max_lateness: str | None = None) -> None:
    """Process everything delivered at ``source`` so far, then stop (resumable)."""
    stream = read_stream(spark, "ledger_entries", source, max_files_per_trigger)

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        # a replayed batch appends the same rows again; readers keep one copy
        changed.write.mode("append").parquet(f"{out_path}/batch={batch_id}")

    query = (daily_counts_query(stream, max_lateness).writeStream.outputMode("update")
             .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_daily_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current per-day counts: each day's row from the latest batch that changed it."""
    rows = spark.read.parquet(out_path).dropDuplicates(["batch", "day"])
    latest = Window.partitionBy("day").orderBy(F.desc("batch"))
    return (rows.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
            .select("day", "entries",
                    F.coalesce(F.col("commission"), F.lit(0)).cast(TOTAL).alias("commission")))


def stream_ledger_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the delivered ledger entries and return the resulting day table."""
    base = work_path(spark, "ledger-daily-counts")
    run_daily_counts(spark, table_path(data_dir, "ledger_entries"), f"{base}/out", f"{base}/checkpoint")
    return read_daily_counts(spark, f"{base}/out")


DAILY_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT tran_id, tran_time, tran_type, amount FROM ledger_entries)
SELECT CAST(tran_time AS DATE) AS day, count(*) AS entries,
       CAST(coalesce(sum(amount) FILTER (WHERE upper(trim(tran_type)) = 'C'), 0) AS DECIMAL(28, 1)) AS commission
FROM e GROUP BY 1
"""
