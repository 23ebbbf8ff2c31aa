"""Keep species popularity current as owned-copy rows stream in.

Spark's streaming deduplication keeps the set of (species, player) pairs
already seen in its state store (partitioned by the pair, checkpointed), so a
player counts once per species however many copies arrive later.  A running
count per species follows it; each micro-batch publishes the current counts,
one row per species, joined with the fixed species catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tamerlake.sources.lake import Lake

TABLE = "monster_popularity_live"
COUNTS = "species_user_counts"


def start_monster_popularity(
    owned_stream: DataFrame,
    species: DataFrame,
    lake: Lake,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    used = owned_stream.filter(F.col("in_team") | F.col("fav")).select("l_id", "p_id")
    counts = used.dropDuplicates(["l_id", "p_id"]).groupBy("l_id").agg(
        F.count(F.lit(1)).cast("int").alias("popularity_count")
    )
    catalogue = species.select("id", "name", "rarity")

    def apply(changed: DataFrame, batch_id: int) -> None:
        note = f"{TABLE} batch {batch_id}"
        snap = lake.snapshot()
        if note in snap.notes:
            return
        spark = changed.sparkSession
        if COUNTS in snap.paths:
            old = spark.read.schema(changed.schema).parquet(*snap.paths[COUNTS])
            current = old.join(changed.select("l_id"), "l_id", "left_anti").unionByName(changed)
        else:
            current = changed
        counts_path = lake.write(COUNTS, current)
        stored = spark.read.schema(changed.schema).parquet(counts_path)
        report = catalogue.join(stored, F.col("id") == F.col("l_id")).select(
            "id", "name", "rarity", "popularity_count"
        )
        report_path = lake.write(TABLE, report)
        lake.publish(
            replace={COUNTS: [counts_path], TABLE: [report_path]},
            note=note,
            expect_version=snap.version,
        )

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
