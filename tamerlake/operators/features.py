"""Per-entity features that several reports share.

Each is an aggregate with a partial (map-side) step, so a player, guild or
species that owns a large share of the rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamerlake.functions.expressions import latest_row


def active_months(player: DataFrame, player_ratings: DataFrame) -> DataFrame:
    """Number of active rating rows (monthly_rating > 0) of each known player.

    Every stored row counts, repeats and reruns included.  Players never active
    are absent; rows of unknown players are dropped by the semi join.
    """
    counts = (
        player_ratings.filter(F.col("monthly_rating") > 0)
        .groupBy("p_id")
        .agg(F.count(F.lit(1)).cast("int").alias("active_months"))
    )
    known = player.select(F.col("id").alias("p_id"))
    return counts.join(known, "p_id", "left_semi")


def rating_row_counts(player: DataFrame, player_ratings: DataFrame) -> DataFrame:
    """Number of rating rows of each known, rated player, inactive months included."""
    counts = player_ratings.groupBy("p_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    known = player.select(F.col("id").alias("p_id"))
    return counts.join(known, "p_id", "left_semi")


def used_pairs(owned_monsters: DataFrame) -> DataFrame:
    """Distinct (l_id, p_id) whose owner has a copy in the team or favourited."""
    return (
        owned_monsters.filter(F.col("in_team") | F.col("fav"))
        .select("l_id", "p_id")
        .distinct()
    )


def member_counts(player: DataFrame) -> DataFrame:
    """Players naming each guild id, known guild or not."""
    return (
        player.filter(F.col("guild").isNotNull())
        .groupBy(F.col("guild").alias("g_id"))
        .agg(F.count(F.lit(1)).cast("int").alias("members"))
    )


def latest_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """The newest row (greatest year, month, id) of each entity in a rating table."""
    latest = ratings.groupBy(key).agg(
        latest_row("monthly_rating", "all_time_rating").alias("r")
    )
    return latest.select(
        F.col("r.id").alias("id"),
        F.col(key),
        F.col("r.month").alias("month"),
        F.col("r.year").alias("year"),
        F.col("r.monthly_rating").alias("monthly_rating"),
        F.col("r.all_time_rating").alias("all_time_rating"),
    )


def newest_first(key: str) -> Window:
    """An entity's history ordered newest first; id breaks ties within a month."""
    return Window.partitionBy(key).orderBy(
        F.col("year").desc(), F.col("month").desc(), F.col("id").desc()
    )


def recent_ratings(ratings: DataFrame, key: str, n: int = 6) -> DataFrame:
    """Each entity's ``n`` newest rows, numbered ``rn`` = 1 (newest) to n.

    The ``rn <= n`` filter lets Catalyst insert a partial per-key limit before
    the shuffle (WindowGroupLimit), so at most ``n`` rows per key and map task
    cross the network however long a history is.
    """
    return (
        ratings.withColumn("rn", F.row_number().over(newest_first(key)))
        .filter(F.col("rn") <= n)
    )


def top_rated_guilds(guild_ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k guild ids with the best latest row, numbered ``place`` 1..k.

    Order: all_time_rating desc, monthly_rating desc, g_id.  ``limit`` after
    ``orderBy`` plans as a top-k (TakeOrderedAndProject): each task keeps k
    rows, so no global sort happens.
    """
    return top_of_latest(latest_ratings(guild_ratings, "g_id"), k)


def top_of_latest(latest: DataFrame, k: int = 10) -> DataFrame:
    """The k best of the guilds' latest rows, numbered ``place`` 1..k."""
    top = latest.orderBy(
        F.col("all_time_rating").desc(), F.col("monthly_rating").desc(), F.col("g_id").asc()
    ).limit(k)
    # At most k rows: a window over them is a bounded, one-task step.
    place = F.row_number().over(
        Window.orderBy(
            F.col("all_time_rating").desc(), F.col("monthly_rating").desc(), F.col("g_id").asc()
        )
    )
    return top.select(
        place.cast("int").alias("place"), "g_id", "monthly_rating", "all_time_rating"
    )
