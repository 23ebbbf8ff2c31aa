"""Rating series without gaps, retention by cohort, and species fielded together.

Months are counted from year 0, so that a distance across a year end is a plain
difference.  Whatever is gathered per guild or player is bounded by the calendar
or by the species catalogue, not by the number of stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamerlake.session import checkpoint_dir

MONTH_NUMBER = "year * 12 + month - 1"
IN_CALENDAR = "month BETWEEN 1 AND 12"


def _year_and_month(number: str, prefix: str = "") -> tuple[Column, Column]:
    return (
        F.floor(F.col(number) / 12).cast("int").alias(f"{prefix}year"),
        (F.col(number) % 12 + 1).cast("int").alias(f"{prefix}month"),
    )


def guild_rating_history(guild_ratings: DataFrame) -> DataFrame:
    """Every guild id's ratings, one row per month from its first rated month to its last.

    A month rated several times shows its highest-id row; a month without a
    rating has NULL ratings.  ``streak`` is the length of the unbroken run of
    rated months that ends with the row, 0 in a month without a rating.
    """
    rated = (
        guild_ratings.filter(IN_CALENDAR)
        .groupBy("g_id", F.expr(MONTH_NUMBER).alias("rated"))
        .agg(F.max(F.struct("id", "monthly_rating", "all_time_rating")).alias("r"))
    )
    months = Window.partitionBy("g_id").orderBy("rated")
    starts_run = F.coalesce(F.col("rated") - F.lag("rated").over(months) > 1, F.lit(True))
    runs = (
        rated.withColumn("following", F.lead("rated").over(months))
        .withColumn("start", F.when(starts_run, F.col("rated")))
        .withColumn("start", F.last("start", ignorenulls=True).over(months))
    )
    # Each rated month also brings the empty months up to the next one.
    filled = runs.withColumn(
        "at", F.explode(F.sequence("rated", F.coalesce(F.col("following") - 1, F.col("rated"))))
    )
    has_rating = F.col("at") == F.col("rated")
    return filled.select(
        "g_id",
        *_year_and_month("at"),
        F.when(has_rating, F.col("r.monthly_rating")).alias("monthly_rating"),
        F.when(has_rating, F.col("r.all_time_rating")).alias("all_time_rating"),
        F.when(has_rating, F.col("rated") - F.col("start") + 1).otherwise(0).cast("int").alias("streak"),
    )


def retention_cohorts(player: DataFrame, player_ratings: DataFrame) -> DataFrame:
    """How many players of each cohort are active again in every later month.

    A cohort is the known players whose first month with a positive monthly
    rating is the same.  Months run up to the latest in which anyone is active,
    zeros included.
    """
    active = (
        player_ratings.filter(IN_CALENDAR)
        .filter("monthly_rating > 0")
        .groupBy("p_id")
        .agg(F.collect_set(F.expr(MONTH_NUMBER)).alias("months"))
        .join(player.select(F.col("id").alias("p_id")), "p_id", "left_semi")
    )
    returns = (
        active.select(F.array_min("months").alias("cohort"), F.explode("months").alias("at"))
        .groupBy("cohort", "at")
        .agg(F.count(F.lit(1)).alias("players"))
    )
    cohorts = returns.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("at", "players"))).alias("players_at"),
        F.max("at").alias("last"),
    )
    # One row per calendar month is left, so a window over all of them is small.
    latest = F.max("last").over(Window.partitionBy())
    grid = cohorts.withColumn("latest", latest).select(
        "cohort", "players_at", F.explode(F.sequence("cohort", "latest")).alias("at")
    )
    size = F.try_element_at("players_at", F.col("cohort"))
    again = F.coalesce(F.try_element_at("players_at", F.col("at")), F.lit(0))
    return grid.select(
        *_year_and_month("cohort", "cohort_"),
        (F.col("at") - F.col("cohort")).cast("int").alias("months_later"),
        size.alias("cohort_size"),
        again.alias("active_players"),
        (again / size).alias("retention"),
    )


def team_pairs(owned_monsters: DataFrame, species: DataFrame) -> DataFrame:
    """Pairs of species that players field together, with their lift.

    ``lift`` compares the players who field both with the number to expect if
    the two species were chosen independently; above 1 they attract each other.
    """
    teams = (
        owned_monsters.filter("in_team")
        .join(species.select(F.col("id").alias("l_id")), "l_id", "left_semi")
        .groupBy("p_id")
        .agg(F.collect_set("l_id").alias("team"))
    )
    # A species paired with itself counts its players, and every team counts once, at its smallest species.
    pairs = teams.select("team", F.explode("team").alias("species_a")).select(
        "species_a",
        F.explode(F.filter("team", lambda other: other >= F.col("species_a"))).alias("species_b"),
        (F.col("species_a") == F.array_min("team")).alias("is_smallest"),
    )
    checkpoint_dir(owned_monsters.sparkSession)
    counts = (
        pairs.groupBy("species_a", "species_b")
        .agg(F.count(F.lit(1)).alias("players"), F.count_if("is_smallest").alias("teams"))
        .checkpoint()
    )
    alone = counts.filter("species_a = species_b")
    n_teams = alone.agg(F.coalesce(F.sum("teams"), F.lit(0))).first()[0]
    users_a = alone.select("species_a", F.col("players").alias("users_a"))
    users_b = alone.select("species_b", F.col("players").alias("users_b"))
    return (
        counts.filter("species_a < species_b")
        .join(users_a, "species_a")
        .join(users_b, "species_b")
        .select(
            "species_a",
            "species_b",
            "players",
            (F.col("players") * F.lit(float(n_teams)) / (F.col("users_a") * F.col("users_b"))).alias("lift"),
        )
    )
