"""Keep each player's newest rating row current as rating rows stream in.

The keyed table *is* the state: each micro-batch is reduced to its newest row
per player and appended; reads and periodic compactions apply the same
``max`` rule.  ``max`` is order-free and idempotent, so any arrival order or
batching gives the same table, and a micro-batch replayed after a restart
changes nothing.  Progress is tracked by the stream's checkpoint; the lake
records which batch each published version came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tamerlake.operators.features import latest_ratings
from tamerlake.sources.lake import Lake
from tamerlake.streaming.keyed_table import KeyedTable

TABLE = "latest_player_ratings"


def _merge(rows: DataFrame) -> DataFrame:
    return latest_ratings(rows, "p_id")


def latest_table(lake: Lake, compact_every: int = 16) -> KeyedTable:
    """The keyed table ``latest_player_ratings`` of a lake."""
    return KeyedTable(lake, TABLE, _merge, compact_every)


def start_latest_ratings(
    ratings_stream: DataFrame,
    lake: Lake,
    checkpoint: str,
    compact_every: int = 16,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start upserting the newest row per p_id into the lake table ``latest_player_ratings``."""
    table = latest_table(lake, compact_every)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, note=f"{TABLE} batch {batch_id}")

    writer = ratings_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
