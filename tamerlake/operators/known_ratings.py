"""Which delivered rating of a player was known at which moment.

Corrections arrive late, so the rating that counts today isn't the one that
counted last week.  A player's known delivery is the one of the newest month
that has arrived, and of one month's deliveries the last.  One sorted pass over
each player's deliveries finds it for every moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamerlake.operators.histories import IN_CALENDAR


def rating_versions(deliveries: DataFrame) -> DataFrame:
    """The period in which each delivery was its player's known one.

    ``known_until`` is the moment when another delivery took its place, NULL for
    the one known today.  Deliveries that were never known have no row, nor have
    those replaced at the moment they arrived.  Months outside the calendar are
    ignored and repeated rows count once.
    """
    arrivals = (
        deliveries.filter(IN_CALENDAR)
        .repartition("p_id")
        .groupBy("p_id", "delivered_at")
        .agg(F.max(F.struct("year", "month", "delivery_id", "all_time_rating")).alias("d"))
    )
    history = Window.partitionBy("p_id").orderBy("delivered_at")
    month = F.struct("d.year", "d.month")
    newest_before = F.max(month).over(history.rowsBetween(Window.unboundedPreceding, -1))
    known = arrivals.withColumn("before", newest_before).filter(F.col("before").isNull() | (month >= F.col("before")))
    return known.select(
        "d.delivery_id",
        "p_id",
        "d.year",
        "d.month",
        "d.all_time_rating",
        F.col("delivered_at").alias("known_from"),
        F.lead("delivered_at").over(history).alias("known_until"),
    )


def leaderboard_at(versions: DataFrame, moment) -> DataFrame:
    """Every player's all-time rating as known at ``moment``, from the rows of ``rating_versions``."""
    at = F.lit(moment)
    return versions.filter((F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at))).select(
        "p_id", "all_time_rating"
    )


def ratings_when_asked(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``requests`` (p_id, requested_at, ...) with the player's rating as known at that moment.

    Adds ``delivery_id`` and ``all_time_rating``, NULL for players without a
    known delivery by then.  Requests and deliveries are sorted together by
    player and time, so no request is paired with more than one delivery.
    """
    columns = requests.columns
    arrived = deliveries.filter(IN_CALENDAR).select(
        "p_id",
        F.col("delivered_at").alias("at"),
        F.struct("year", "month", "delivered_at", "delivery_id", "all_time_rating").alias("d"),
    )
    asked = requests.filter("p_id IS NOT NULL").select(
        "p_id", F.col("requested_at").alias("at"), F.struct(*columns).alias("request")
    )
    # A delivery that arrives at the very moment of a request is known to it.
    passed = Window.partitionBy("p_id").orderBy("at", F.col("request").isNotNull())
    known = F.max("d").over(passed.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    answered = (
        arrived.unionByName(asked, allowMissingColumns=True)
        .withColumn("known", known)
        .filter("request IS NOT NULL")
        .select("request.*", "known.delivery_id", "known.all_time_rating")
    )
    return answered.unionByName(requests.filter("p_id IS NULL"), allowMissingColumns=True)
