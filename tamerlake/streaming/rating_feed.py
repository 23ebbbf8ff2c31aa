"""Settle each player's monthly ratings from a feed with late and corrected deliveries.

A month stays open for some days after it ends.  Of the deliveries that arrive
by then, the newest one of each player and month counts; later ones go to a
table of their own.  Spark keeps the newest delivery of every open month as
state of a streaming aggregate, and drops it once the feed has passed the moment
at which the month closes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tamerlake.functions.expressions import next_month
from tamerlake.sources.lake import Lake
from tamerlake.streaming.keyed_table import KeyedTable

TABLE = "settled_ratings"
LATE = "late_deliveries"
KEYS = ("p_id", "year", "month")
VALUES = ("delivered_at", "delivery_id", "monthly_rating", "all_time_rating")
SETTLED_COLUMNS = (*KEYS, *VALUES[1:])


def closing_time(grace_days: int) -> Column:
    """When a delivery's month closes; NULL for a month outside the calendar."""
    year, month = next_month("year", "month")
    closes = F.try_make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.when(F.col("month").between(1, 12), closes + F.make_dt_interval(F.lit(grace_days)))


def _newest(rows: DataFrame, *also_by: str) -> DataFrame:
    newest = rows.groupBy(*KEYS, *also_by).agg(F.max(F.struct(*VALUES)).alias("newest"))
    return newest.select(*KEYS, "newest.*")


@contextmanager
def _several_watermarks(spark: SparkSession) -> Iterator[None]:
    """Let streams started meanwhile mark several columns of the same rows; they keep this setting."""
    setting = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def settled_ratings(lake: Lake, compact_every: int = 16) -> KeyedTable:
    """The table of settled ratings: the newest delivery of every player and month."""
    return KeyedTable(lake, TABLE, _newest, compact_every)


def start_rating_feed(
    deliveries: DataFrame, lake: Lake, checkpoint: str, grace_days: int = 7, available_now: bool = False
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start settling ``deliveries``, which must arrive in ascending ``delivered_at``.

    Returns two queries: one keeps ``settled_ratings`` current, the other writes
    deliveries that don't count to the folder ``late_deliveries`` of the lake.
    A restart with the same checkpoint goes on where the last run stopped.
    """
    table = settled_ratings(lake)
    timed = deliveries.withColumn("closes_at", closing_time(grace_days))
    counts = F.coalesce(F.col("delivered_at") < F.col("closes_at"), F.lit(False))
    # Deliveries of the same second can lie in two batches, so the feed's time runs a second behind.
    # State is dropped by the closing time.  Of two watermarks Spark follows the earlier one, and months
    # that the latest closing time has passed are all closed, so the feed's own time decides.
    marked = timed.withWatermark("delivered_at", "1 second").withWatermark("closes_at", "0 seconds")
    newest = _newest(marked.where(counts), "closes_at")

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, note=f"{TABLE} batch {batch_id}")

    settled = newest.writeStream.outputMode("update").foreachBatch(apply)
    late = timed.where(~counts).drop("closes_at").writeStream.format("parquet").option("path", f"{lake.root}/{LATE}")

    def started(name: str, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{checkpoint}/{name}")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    with _several_watermarks(deliveries.sparkSession):
        settling = started(TABLE, settled)
    return settling, started(LATE, late)
