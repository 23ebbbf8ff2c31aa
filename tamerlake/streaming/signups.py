"""Settle sign-up requests continuously, with the batch registration's outcomes.

Requests arrive in ascending ``seq``.  Each micro-batch is settled with the
batch job against the player table as left by earlier micro-batches; its
accepted players and its outcomes are published in one manifest version, so
a restart either sees the whole micro-batch applied or none of it, and a
replayed micro-batch is recognised by its note and skipped.  The note holds the
stream's own id, which Spark keeps in the stream's checkpoint.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tamerlake.operators import requests as rq
from tamerlake.sources.lake import Lake

OUTCOMES = "signup_outcomes"


def start_register_players(
    signup_stream: DataFrame,
    lake: Lake,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    max_folders: int = 16,
) -> StreamingQuery:
    """Start settling sign-ups per micro-batch; appended folders are folded
    together once a table has more than ``max_folders``."""

    stream_id: Future[str] = Future()

    def apply(batch: DataFrame, batch_id: int) -> None:
        note = f"{OUTCOMES} of stream {stream_id.result()}, batch {batch_id}"
        snap = lake.snapshot()
        if note in lake.notes():
            return
        player = lake.read("player", snap)
        outcomes, accepted = rq.settle_signups(player, batch)
        added = lake.write("player", rq.apply_defaults(accepted).drop("seq"))
        decided = lake.write(OUTCOMES, outcomes)
        lake.publish(
            replace={
                "player": lake.extended("player", added, snap, max_folders),
                OUTCOMES: lake.extended(OUTCOMES, decided, snap, max_folders),
            },
            note=note,
            expect_version=snap.version,
        )

    writer = signup_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    stream_id.set_result(query.id)
    return query
