"""Table maintenance jobs on the snapshot lake.

Each job reads one snapshot, writes its new tables to fresh folders and
publishes them in one manifest version: readers keep seeing the old tables
until every new one is complete, and tables changed together appear together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamerlake.operators import ratings
from tamerlake.operators import requests as rq
from tamerlake.operators.request_log import settle_log
from tamerlake.schema import RATING_TABLES
from tamerlake.sources.lake import Lake


def apply_signups(lake: Lake, signups: DataFrame) -> DataFrame:
    """Register players; the accepted rows are appended to the player table."""
    snap = lake.snapshot()
    t = lake.tables(snap)
    outcomes, accepted = rq.settle_signups(t.player, signups)
    added = lake.write("player", rq.apply_defaults(accepted).drop("seq"))
    lake.publish(append={"player": [added]}, note="signups", expect_version=snap.version)
    return outcomes


def apply_grants(lake: Lake, grants: DataFrame) -> DataFrame:
    """Grant copies; the accepted rows are appended to the inventory."""
    snap = lake.snapshot()
    outcomes = rq.grant_copies(lake.tables(snap), grants)
    decided = lake.spark.read.schema(outcomes.schema).parquet(lake.write("grant_outcomes", outcomes))
    added = lake.write("owned_monsters", decided.where("ok").drop("seq", "ok"))
    lake.publish(append={"owned_monsters": [added]}, note="grants", expect_version=snap.version)
    return decided


def apply_log(lake: Lake, log: dict[str, DataFrame], lookups: DataFrame) -> DataFrame:
    """Settle a log of all kinds of requests; the three changed tables are published together."""
    snap = lake.snapshot()
    settled = settle_log(lake.tables(snap), log, lookups)
    paths = {
        name: [lake.write(name, getattr(settled, name))] for name in ("player", "guild", "owned_monsters")
    }
    lake.publish(replace=paths, note="request log", expect_version=snap.version)
    return settled.outcomes


def apply_renames(lake: Lake, renames: DataFrame) -> DataFrame:
    snap = lake.snapshot()
    t = lake.tables(snap)
    outcomes, new_guild = rq.rename_guilds(t.guild, renames)
    path = lake.write("guild", new_guild)
    lake.publish(replace={"guild": [path]}, note="renames", expect_version=snap.version)
    return outcomes


def apply_deletions(lake: Lake, deletions: DataFrame) -> DataFrame:
    """Delete guilds; the new guild and player tables are published together."""
    snap = lake.snapshot()
    t = lake.tables(snap)
    outcomes, new_guild, new_player = rq.delete_guilds(t.guild, t.guild_ratings, t.player, deletions)
    paths = {"guild": [lake.write("guild", new_guild)], "player": [lake.write("player", new_player)]}
    lake.publish(replace=paths, note="guild deletions", expect_version=snap.version)
    return outcomes


def apply_closures(lake: Lake, closures: DataFrame) -> DataFrame:
    """Close accounts; the new player and inventory tables are published together."""
    snap = lake.snapshot()
    t = lake.tables(snap)
    outcomes, new_player, new_owned = rq.close_accounts(
        t.player, t.guild, t.player_ratings, t.owned_monsters, closures
    )
    paths = {
        "player": [lake.write("player", new_player)],
        "owned_monsters": [lake.write("owned_monsters", new_owned)],
    }
    lake.publish(replace=paths, note="account closures", expect_version=snap.version)
    return outcomes


def dedupe_ratings(lake: Lake) -> DataFrame:
    """Replace both rating tables with one row per entity and month."""
    snap = lake.snapshot()
    t = lake.tables(snap)
    deduped = ratings.dedupe_rating_months(t)
    # Rows are written month by month within each file, so a later filter on
    # (year, month) skips most Parquet row groups by their statistics.
    paths = {
        table: [
            lake.write(
                table,
                ratings.deduplicated_history(deduped, entity).sortWithinPartitions("year", "month", key),
            )
        ]
        for entity, (table, key) in RATING_TABLES.items()
    }
    updated = lake.publish(replace=paths, note="deduplicated ratings", expect_version=snap.version)
    stored = [
        lake.read(table, updated).select(
            F.lit(entity).alias("entity"),
            F.col(key).alias("entity_id"),
            "year",
            "month",
            "id",
            "monthly_rating",
            "all_time_rating",
        )
        for entity, (table, key) in RATING_TABLES.items()
    ]
    return stored[0].unionByName(stored[1])
