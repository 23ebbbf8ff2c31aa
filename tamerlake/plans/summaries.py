"""One-row-per-entity profiles built from the report features.

Each summary joins per-entity aggregates that are computed once; every join
key is unique on the aggregated side, so no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamerlake.functions.expressions import latest_row, ratio
from tamerlake.operators import features
from tamerlake.operators.reports import rare_copies, segment_label, size_band, tier
from tamerlake.sources.tables import GameTables


def player_summary(t: GameTables) -> DataFrame:
    """Segment label, win rate, activity and latest all-time rating of every player.

    Active months and the latest row come from one aggregate over the rating
    table, joined to the players once: one scan and one shuffle of the
    ratings feed both the label and the latest rating.
    """
    facts = t.player_ratings.groupBy("p_id").agg(
        F.count(F.when(F.col("monthly_rating") > 0, F.lit(1))).cast("int").alias("active_months"),
        latest_row("monthly_rating", "all_time_rating").alias("r"),
    ).select("p_id", "active_months", F.col("r.all_time_rating").alias("latest_all_time_rating"))
    rare = rare_copies(t)
    p = (
        t.player.join(facts, F.col("id") == facts["p_id"], "left")
        .drop("p_id")
        .join(rare, F.col("id") == rare["p_id"], "left")
        .drop("p_id")
    )
    return p.select(
        F.col("id").alias("p_id"),
        segment_label().alias("classification"),
        ratio(F.col("wins").cast("long"), F.col("wins").cast("long") + F.col("losses").cast("long")).alias(
            "player_wr"
        ),
        F.coalesce(F.col("active_months"), F.lit(0)).cast("int").alias("active_months"),
        "latest_all_time_rating",
        "guild",
    )


def guild_summary(t: GameTables) -> DataFrame:
    """Members, size band, tier, pooled win rate and veteranness of every guild.

    Members, pooled wins and losses and the veteranness of rated members all
    come from one aggregate by guild over the players, each joined to their
    rating-row count: one scan of the player table.
    """
    counts = t.player_ratings.groupBy("p_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    members = (
        t.player.filter(F.col("guild").isNotNull())
        .select(F.col("id").alias("p_id"), F.col("guild").alias("g_id"), "wins", "losses")
        .join(counts, "p_id", "left")
        .groupBy("g_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("members"),
            F.sum(F.col("wins").cast("long")).alias("g_wins"),
            F.sum(F.col("losses").cast("long")).alias("g_losses"),
            F.sum(F.expr("n_ratings div 12")).alias("years"),
            F.count("n_ratings").alias("rated"),
        )
        .select(
            "g_id",
            "members",
            ratio("g_wins", F.col("g_wins") + F.col("g_losses")).alias("guild_aggregate_wr"),
            ratio("years", "rated").alias("avg_veteranness"),
        )
    )
    latest = features.latest_ratings(t.guild_ratings, "g_id").select(
        "g_id", F.col("all_time_rating").alias("rating")
    )
    g = (
        t.guild.select(F.col("id").alias("g_id"), "guildname")
        .join(members, "g_id", "left")
        .join(latest, "g_id", "left")
        .withColumn("members", F.coalesce(F.col("members"), F.lit(0)).cast("int"))
        .withColumn("size", size_band())
    )
    has_members = F.col("members") > 0
    return g.select(
        "g_id",
        "guildname",
        "members",
        "size",
        F.when(has_members, tier()).alias("classification"),
        "guild_aggregate_wr",
        "avg_veteranness",
    )
