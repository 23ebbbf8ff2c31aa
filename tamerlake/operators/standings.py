"""How players and countries stand against each other: places, percentiles and unbeaten players."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamerlake.functions.expressions import ratio
from tamerlake.operators.features import latest_ratings
from tamerlake.operators.histories import IN_CALENDAR, MONTH_NUMBER
from tamerlake.session import checkpoint_dir

MEASURES = ["wins", "player_wr", "latest_all_time_rating"]
#: Players that are compared with as many others at a time.
TILE_PLAYERS = 4096
#: Size of a quantile sketch; ranks are off by about 0.1% of the group.
SKETCH_SIZE = 3000


def rated_months(player: DataFrame, player_ratings: DataFrame) -> DataFrame:
    """(p_id, at, monthly_rating, all_time_rating) of known players, one row per calendar month.

    ``at`` counts months from year 0.  Of a month's rows the one with the highest id counts.
    """
    newest = (
        player_ratings.filter(IN_CALENDAR)
        .groupBy("p_id", F.expr(MONTH_NUMBER).alias("at"))
        .agg(F.max(F.struct("id", "monthly_rating", "all_time_rating")).alias("r"))
    )
    known = player.select(F.col("id").alias("p_id"))
    return newest.join(known, "p_id", "left_semi").select("p_id", "at", "r.monthly_rating", "r.all_time_rating")


def leaderboard_moves(player: DataFrame, player_ratings: DataFrame) -> DataFrame:
    """Every player's place on each month's leaderboard, and the places gained since the month before.

    Equal ratings share a place and the next place is skipped.  Places are
    worked out for the different ratings of a month, not by sorting its players.
    """
    rated = rated_months(player, player_ratings)
    better = Window.partitionBy("at").orderBy(F.desc("all_time_rating")).rowsBetween(Window.unboundedPreceding, -1)
    places = (
        rated.groupBy("at", "all_time_rating")
        .agg(F.count(F.lit(1)).alias("players"))
        .select("at", "all_time_rating", (F.coalesce(F.sum("players").over(better), F.lit(0)) + 1).alias("place"))
    )
    months = Window.partitionBy("p_id").orderBy("at")
    follows = F.lag("at").over(months) == F.col("at") - 1
    return rated.join(places, ["at", "all_time_rating"]).select(
        "p_id",
        F.expr("at div 12").cast("int").alias("year"),
        (F.col("at") % 12 + 1).cast("int").alias("month"),
        "all_time_rating",
        "place",
        F.when(follows, F.lag("place").over(months) - F.col("place")).alias("places_gained"),
    )


def country_rating_percentiles(player: DataFrame, player_ratings: DataFrame) -> DataFrame:
    """Low, middle and high monthly ratings per country for every month, every year and all time.

    Ratings of 0 or below don't count; players without a country are a group of
    their own.  Each month is read once into a sketch, and the sketches of
    months merge into those of years and of all time, so the largest group needs
    no more memory than the smallest.  Ranks are off by far less than 1%.
    """
    countries = player.select(F.col("id").alias("p_id"), "country_code")
    months = (
        rated_months(player, player_ratings)
        .filter("monthly_rating > 0")
        .join(countries, "p_id")
        .groupBy("country_code", "at")
        .agg(F.kll_sketch_agg_bigint(F.col("monthly_rating").cast("long"), SKETCH_SIZE).alias("sketch"))
    )
    year = F.expr("at div 12").cast("string")
    month = F.concat(year, F.lit("-"), F.lpad((F.col("at") % 12 + 1).cast("string"), 2, "0"))
    merged = (
        months.select("country_code", F.explode(F.array(month, year, F.lit("all"))).alias("period"), "sketch")
        .groupBy("country_code", "period")
        .agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    )
    return merged.select(
        "country_code",
        "period",
        F.kll_sketch_get_n_bigint("sketch").alias("ratings"),
        *(
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)).cast("int").alias(f"p{percent}")
            for percent in (10, 50, 90)
        ),
    )


def unbeaten(points: np.ndarray) -> np.ndarray:
    """The rows of ``points`` that no other is at least as good as in every column; equal rows count once."""
    left = points[np.lexsort(points.T[::-1])[::-1]]
    best = []
    while len(left):
        # Whatever beats the first row would have to come before it.
        best.append(left[0])
        left = left[(left > left[0]).any(axis=1)]
    return np.array(best).reshape(-1, points.shape[1])


def _columns(points: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in points.T], MEASURES)


def _local_winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    best = np.empty((0, len(MEASURES)))
    for batch in batches:
        rows = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        best = unbeaten(np.concatenate([best, rows]))
    yield _columns(best)


def _beaten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            own, others = (
                np.column_stack([side[i].values.field(k).to_numpy() for k in range(len(MEASURES))])
                for side in batch.columns
            )
            lost = [((others >= row).all(axis=1) & (others > row).any(axis=1)).any() for row in own]
            yield _columns(own[np.array(lost, bool)])


def unbeaten_players(player: DataFrame, player_ratings: DataFrame) -> DataFrame:
    """Players whom nobody beats on wins, win rate and latest all-time rating at once.

    A player beats another by being at least as good on all three and better on
    one; NULL is worse than any value.  Every task first finds the winners among
    its own players.  These meet each other in tiles, so that no task holds them
    all however many they are.
    """
    checkpoint_dir(player.sparkSession)
    latest = latest_ratings(player_ratings, "p_id").select("p_id", F.col("all_time_rating").alias("latest_all_time_rating"))
    wins, losses = F.col("wins").cast("long"), F.col("losses").cast("long")
    measured = (
        player.withColumnRenamed("id", "p_id")
        .join(latest, "p_id", "left")
        .select("p_id", "playername", "wins", ratio(wins, wins + losses).alias("player_wr"), "latest_all_time_rating")
        .checkpoint()
    )
    worst = F.lit(float("-inf"))
    scores = [F.coalesce(F.col(name).cast("double"), worst).alias(name) for name in MEASURES]
    schema = ", ".join(f"{name} double" for name in MEASURES)
    winners = measured.select(*scores).mapInArrow(_local_winners, schema).distinct().checkpoint()
    tiles = winners.count() // TILE_PLAYERS + 1
    tiled = winners.groupBy(F.pmod(F.xxhash64(*MEASURES), F.lit(tiles)).alias("tile")).agg(
        F.collect_list(F.struct(*MEASURES)).alias("own")
    )
    met = tiled.select("own", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile")).join(
        tiled.withColumnRenamed("own", "others"), "tile"
    )
    beaten = met.select("own", "others").mapInArrow(_beaten, schema)
    best = winners.join(beaten, MEASURES, "left_anti").select(F.struct(*MEASURES).alias("best"))
    return measured.join(best, F.struct(*scores) == F.col("best"), "left_semi")
