"""Batch lookups: member counts, player profiles, the rating leaderboard and cohorts.

The game client asked these one id at a time.  Here a whole batch of requests
is answered by one join, so a million lookups cost one shuffle, not a million
round trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamerlake.functions.expressions import record_string
from tamerlake.operators import features
from tamerlake.operators.ids import number_rows
from tamerlake.sources.tables import GameTables

# Fields of a profile record, in order.
PROFILE_FIELDS: tuple[str, ...] = (
    "id", "playername", "email", "country_code", "coins", "rolls", "wins", "losses",
    "total_battles", "guild",
)

COHORT_COLUMNS: tuple[str, ...] = (
    "id", "playername", "email", "coins", "rolls", "wins", "losses", "total_battles",
)


def guild_member_counts(lookups: DataFrame, player: DataFrame) -> DataFrame:
    """Answer 'members' lookups; -1 for an unknown or empty guild or a NULL id."""
    asked = lookups.filter(F.col("kind") == "members").select("seq", "g_id")
    counts = features.member_counts(player)
    return asked.join(counts, "g_id", "left").select(
        "seq", "g_id", F.coalesce(F.col("members"), F.lit(-1)).cast("int").alias("members")
    )


def player_profiles(lookups: DataFrame, player: DataFrame) -> DataFrame:
    """Answer 'profile' lookups with ``id:name:email:...:guild``; '' for unknown ids."""
    asked = lookups.filter(F.col("kind") == "profile").select("seq", "p_id")
    people = player.select(
        F.col("id").alias("p_id"), record_string(*PROFILE_FIELDS).alias("record")
    )
    return asked.join(people, "p_id", "left").select(
        "seq", "p_id", F.coalesce(F.col("record"), F.lit("")).alias("profile")
    )


def best_first() -> list[Column]:
    """The order of the leaderboard."""
    return [F.desc("all_time_rating"), F.asc("playername"), F.asc("p_id")]


def rating_leaderboard(player: DataFrame, player_ratings: DataFrame) -> DataFrame:
    """Every rated player with the all-time rating of their latest row, best first.

    Order: all_time_rating desc, playername, p_id.
    """
    latest = features.latest_ratings(player_ratings, "p_id").select("p_id", "all_time_rating")
    people = player.select(F.col("id").alias("p_id"), "playername")
    return (
        latest.join(people, "p_id")
        .select("p_id", "playername", "all_time_rating")
        .orderBy(*best_first())
    )


def leaderboard_string(
    player: DataFrame, player_ratings: DataFrame, pieces: int | None = None
) -> DataFrame:
    """Fold the whole leaderboard into one ``name:rating:name:rating:`` string.

    The result is a single value, so its last step is necessarily one task.
    Everything before it is distributed: the board is range-partitioned on its
    sort keys, each range is folded into an ordered chunk in parallel, and the
    final step only concatenates the chunks in range order.
    """
    board = rating_leaderboard(player, player_ratings)
    spark = player.sparkSession
    n = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = F.struct(
        (-F.col("all_time_rating").cast("long")).alias("r"),
        F.col("playername").alias("n"),
        F.col("p_id").alias("p"),
    )
    text = F.concat(F.col("playername"), F.lit(":"), F.col("all_time_rating").cast("string"), F.lit(":"))
    ranged = board.repartitionByRange(n, *best_first()).select(
        F.spark_partition_id().alias("piece"), F.struct(sort_key.alias("k"), text.alias("t")).alias("e")
    )
    chunks = ranged.groupBy("piece").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("e")), lambda e: e["t"]), "").alias("chunk")
    )
    folded = chunks.agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("piece", "chunk"))), lambda c: c["chunk"]),
            "",
        ).alias("leaderboard")
    )
    return folded.select(F.coalesce(F.col("leaderboard"), F.lit("")).alias("leaderboard"))


def leaderboard_pages(player: DataFrame, player_ratings: DataFrame, page_size: int = 1000) -> DataFrame:
    """The leaderboard in numbered pages of ``name:rating:`` pairs; only the last may be shorter.

    Joined in order, the pages give ``leaderboard_string``, but no task holds
    more than its own pages.
    """
    placed = number_rows(rating_leaderboard(player, player_ratings), best_first(), 0, "place")
    entry = F.concat("playername", F.lit(":"), F.col("all_time_rating").cast("string"), F.lit(":"))
    return (
        placed.withColumn("page", F.ceil(F.col("place") / page_size).cast("int"))
        .groupBy("page")
        .agg(
            F.count("*").cast("int").alias("n_players"),
            F.array_sort(F.collect_list(F.struct("place", entry.alias("entry")))).alias("entries"),
        )
        .select("page", "n_players", F.array_join("entries.entry", "").alias("leaderboard"))
        .orderBy("page")
    )


def extract_cohort(t: GameTables, guildname: str = "Squid Game", country: str = "KOR") -> DataFrame:
    """Players of the guild(s) named ``guildname`` living in ``country``, by id."""
    guilds = t.guild.filter(F.col("guildname") == guildname).select(F.col("id").alias("guild"))
    return (
        t.player.filter(F.col("country_code") == country)
        .join(guilds, "guild", "left_semi")
        .select(*COHORT_COLUMNS)
        .orderBy("id")
    )
