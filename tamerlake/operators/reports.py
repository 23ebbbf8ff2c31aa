"""The ten game reports, as DataFrame plans over one snapshot of the base tables.

Shapes chosen for scale:

* aggregate before joining, so each join sees one row per key;
* latest rows come from a ``max(struct)`` aggregate, never a full window;
* the element report counts each species once and explodes its elements,
  instead of joining once per element;
* the top-ten report filters members with the ten guild ids (a broadcast of a
  ten-row table) before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamerlake.functions.expressions import (
    ELEMENTS,
    NORTH_AMERICA,
    ratio,
    slot_label,
)
from tamerlake.operators import features
from tamerlake.session import checkpoint_dir
from tamerlake.sources.tables import GameTables


# ---------------------------------------------------------------- shared features
def active_months_of(t: GameTables) -> DataFrame:
    return t.feature("active_months", lambda: features.active_months(t.player, t.player_ratings))


def species_pair_counts(t: GameTables) -> DataFrame:
    """Used species-player pairs per species id: (l_id, pairs)."""
    return t.feature(
        "species_pair_counts",
        lambda: features.used_pairs(t.owned_monsters).groupBy("l_id").agg(
            F.count(F.lit(1)).alias("pairs")
        ),
    )


def guild_latest_ratings(t: GameTables) -> DataFrame:
    return t.feature("guild_latest_ratings", lambda: features.latest_ratings(t.guild_ratings, "g_id"))


def member_counts_of(t: GameTables) -> DataFrame:
    return t.feature("member_counts", lambda: features.member_counts(t.player))


def rating_row_counts_of(t: GameTables) -> DataFrame:
    return t.feature("rating_row_counts", lambda: features.rating_row_counts(t.player, t.player_ratings))


#: The order of each stored report, with "-" before columns that fall.  The ten
#: guilds of ``top_guild_countries`` follow their rank, which isn't stored.
REPORT_ORDER = {
    "player_segments": ("p_id",),
    "element_popularity": ("-popularity_count", "element"),
    "monster_popularity": ("-popularity_count", "-rarity", "-id"),
    "consistent_players": ("-max_mr", "-min_mr", "p_id"),
    "guild_tiers": ("g_id",),
    "country_retention": ("-player_retention", "country_code"),
    "win_rates": ("-player_wr", "-guild_aggregate_wr", "p_id"),
    "guild_veteranness": ("-avg_veteranness", "g_id"),
}


def in_order(rows: DataFrame, report: str) -> DataFrame:
    """Sort a report's rows, computed or read back, as the report is shown."""
    keys = [F.desc(k[1:]) if k.startswith("-") else F.asc(k) for k in REPORT_ORDER.get(report, ())]
    return rows.orderBy(*keys) if keys else rows


SHARED_FEATURES = {
    "active_months": active_months_of,
    "species_pair_counts": species_pair_counts,
    "guild_latest_ratings": guild_latest_ratings,
    "member_counts": member_counts_of,
    "rating_row_counts": rating_row_counts_of,
}


# --------------------------------------------------------------------------- R1
def rare_copies(t: GameTables, rarity: int = 5) -> DataFrame:
    """Owned copies of top-rarity species per owner, duplicates counted."""
    rare = t.species.filter(F.col("rarity") == rarity).select(F.col("id").alias("l_id"))
    return (
        t.owned_monsters.select("l_id", "p_id")
        .join(rare, "l_id", "left_semi")
        .groupBy("p_id")
        .agg(F.count(F.lit(1)).alias("rare_copies"))
    )


def segment_frame(t: GameTables, per_active_month: bool = False) -> DataFrame:
    """Every player row with its active months, rare copies and segment label."""
    active = active_months_of(t)
    rare = rare_copies(t)
    p = (
        t.player.join(active, F.col("id") == active["p_id"], "left")
        .drop("p_id")
        .join(rare, F.col("id") == rare["p_id"], "left")
        .drop("p_id")
    )
    return p.withColumn("classification", segment_label(per_active_month))


def segment_label(per_active_month: bool = False) -> Column:
    """The whale-lucky-hoarder label from columns active_months, rare_copies,
    rolls and coins (NULL counts read as 0)."""
    a = F.coalesce(F.col("active_months").cast("long"), F.lit(0))
    rolls = F.col("rolls").cast("long")
    coins = F.col("coins").cast("long")
    if per_active_month:
        whale = (a >= 1) & (rolls > F.lit(99) * a)
        hoarder = (a >= 1) & (coins > F.lit(9999) * a)
    else:
        whale = (a >= 1) & (rolls > 99)
        hoarder = (a >= 1) & (coins > 9999)
    copies = F.coalesce(F.col("rare_copies"), F.lit(0))
    lucky = (copies > 0) & (F.lit(20) * copies > rolls)
    return slot_label(
        ("whale", F.coalesce(whale, F.lit(False))),
        ("lucky", F.coalesce(lucky, F.lit(False))),
        ("hoarder", F.coalesce(hoarder, F.lit(False))),
    )


def _segments(t: GameTables, per_active_month: bool) -> DataFrame:
    return (
        segment_frame(t, per_active_month)
        .select(F.col("id").alias("p_id"), "playername", "email", "classification")
        .orderBy("p_id")
    )


def player_segments(t: GameTables) -> DataFrame:
    """Label every player whale, lucky and/or hoarder.

    whale: active at least once and rolls > 99.  hoarder: active at least once
    and coins > 9999.  lucky: owns rarity-5 copies and 20 * copies > rolls.
    """
    return _segments(t, per_active_month=False)


def player_segments_per_month(t: GameTables) -> DataFrame:
    """As player_segments, but rolls and coins are judged per active month."""
    return _segments(t, per_active_month=True)


# --------------------------------------------------------------------------- R2
def element_popularity(t: GameTables) -> DataFrame:
    """Used species-player pairs per element; always the eight elements, zeros included."""
    per_species = species_pair_counts(t)
    elements = t.species.select(
        F.col("id").alias("l_id"),
        F.explode(F.array_distinct(F.array("element1", "element2"))).alias("element"),
    ).filter(F.col("element").isin(*ELEMENTS))
    counted = (
        per_species.join(elements, "l_id")
        .groupBy("element")
        .agg(F.sum("pairs").alias("popularity_count"))
    )
    spark = t.species.sparkSession
    names = spark.createDataFrame([(e,) for e in ELEMENTS], "element STRING")
    # Eight rows at most on the right side: a bounded broadcast.
    return (
        names.join(F.broadcast(counted), "element", "left")
        .select(
            "element",
            F.coalesce(F.col("popularity_count"), F.lit(0)).cast("int").alias("popularity_count"),
        )
        .orderBy(F.col("popularity_count").desc(), F.col("element"))
    )


# --------------------------------------------------------------------------- R3
def incomplete_battle_rate(t: GameTables, truncate: bool = True) -> DataFrame:
    """Mean over all players of incomplete battles per active month.

    A player with no active month counts as one month.  With ``truncate`` each
    player's quotient is truncated toward zero first, as integer division does.
    """
    active = active_months_of(t)
    p = t.player.select("id", "total_battles", "wins", "losses").join(
        active, F.col("id") == active["p_id"], "left"
    )
    incomplete = (
        F.col("total_battles").cast("long") - F.col("wins").cast("long") - F.col("losses").cast("long")
    )
    months = F.coalesce(F.col("active_months").cast("long"), F.lit(1))
    # Spark's ``div`` truncates toward zero, like integer division in SQL.
    # Exact fractions are summed as decimals, so the mean does not depend on
    # the order in which partial sums meet.
    quotient = (
        F.expr("incomplete div months")
        if truncate
        else F.col("incomplete").cast("decimal(20,0)") / F.col("months").cast("decimal(20,0)")
    )
    per_player = p.select(incomplete.alias("incomplete"), months.alias("months")).select(
        quotient.alias("q")
    )
    return per_player.agg(
        (F.sum("q").cast("double") / F.count("q")).cast("float").alias("avg_ig_per_month_per_player")
    )


# --------------------------------------------------------------------------- R4
def monster_popularity(t: GameTables) -> DataFrame:
    """Species ranked by distinct players keeping them in the team or favourites."""
    per_species = species_pair_counts(t).select(
        "l_id", F.col("pairs").cast("int").alias("popularity_count")
    )
    return (
        t.species.select("id", "name", "rarity")
        .join(per_species, F.col("id") == per_species["l_id"])
        .select("id", "name", "rarity", "popularity_count")
        .orderBy(F.col("popularity_count").desc(), F.col("rarity").desc(), F.col("id").desc())
    )


# --------------------------------------------------------------------------- R5
def consistent_players(
    t: GameTables,
    countries: tuple[str, ...] = NORTH_AMERICA,
    last_n: int = 6,
    max_spread: int = 50,
    min_all_time: int = 2000,
) -> DataFrame:
    """North American players whose last six ratings are strong and steady.

    Over a player's ``last_n`` newest rating rows: max - min of monthly_rating
    below ``max_spread`` and the best all_time_rating at least ``min_all_time``.
    """
    people = t.player.filter(F.col("country_code").isin(*countries)).select(
        F.col("id").alias("p_id"), "playername", "email"
    )
    # Cutting every history to its newest rows first keeps a hot player out of the join.
    recent = features.recent_ratings(t.player_ratings, "p_id", last_n)
    spread = (
        recent.groupBy("p_id")
        .agg(
            F.min("monthly_rating").alias("min_mr"),
            F.max("monthly_rating").alias("max_mr"),
            F.max("all_time_rating").alias("max_atr"),
        )
        .filter(
            (F.col("max_mr").cast("long") - F.col("min_mr").cast("long") < max_spread)
            & (F.col("max_atr") >= min_all_time)
        )
    )
    return (
        spread.join(people, "p_id")
        .select("p_id", "playername", "email", "min_mr", "max_mr")
        .orderBy(F.col("max_mr").desc(), F.col("min_mr").desc(), F.col("p_id"))
    )


# --------------------------------------------------------------------------- R6
# Size bands: (name, lowest member count).  Checked top down.
SIZE_BANDS: tuple[tuple[str, int], ...] = (("large", 500), ("medium", 100), ("small", 1))

# Tier thresholds per size band: (elite at or above, average at or above).
TIER_THRESHOLDS: dict[str, tuple[int, int]] = {
    "large": (2000, 1500),
    "medium": (1750, 1250),
    "small": (1500, 1000),
}


def size_band(members: str = "members"):
    m = F.col(members)
    expr = None
    for name, low in SIZE_BANDS:
        expr = F.when(m >= low, F.lit(name)) if expr is None else expr.when(m >= low, F.lit(name))
    return expr


def tier(size: str = "size", rating: str = "rating"):
    r = F.col(rating)
    s = F.col(size)
    expr = F.when(r.isNull() | (r <= 0), F.lit("new"))
    for band, (elite, average) in TIER_THRESHOLDS.items():
        expr = (
            expr.when((s == band) & (r >= elite), F.lit("elite"))
            .when((s == band) & (r >= average), F.lit("average"))
            .when(s == band, F.lit("casual"))
        )
    return expr


def guild_tiers(t: GameTables) -> DataFrame:
    """Size band and skill tier of each guild with members and a real leader."""
    counts = member_counts_of(t)
    latest = guild_latest_ratings(t).select("g_id", F.col("all_time_rating").alias("rating"))
    leaders = t.player.select(
        F.col("id").alias("leader_id"),
        F.col("playername").alias("leader_name"),
        F.col("country_code").alias("leader_country"),
    )
    g = (
        t.guild.select(F.col("id").alias("g_id"), "guildname", "tag", F.col("leader").alias("leader_id"))
        .join(counts, "g_id")
        .join(leaders, "leader_id")
        .join(latest, "g_id", "left")
        .withColumn("size", size_band())
    )
    return g.select(
        "g_id",
        "guildname",
        "tag",
        "leader_id",
        "leader_name",
        "leader_country",
        "size",
        tier().alias("classification"),
    ).orderBy("g_id")


# --------------------------------------------------------------------------- R7
def country_retention(t: GameTables) -> DataFrame:
    """Mean active months per player, by country, over players active at least once."""
    active = active_months_of(t)
    return (
        t.player.select(F.col("id").alias("p_id"), "country_code")
        .join(active, "p_id")
        .groupBy("country_code")
        .agg(
            (F.sum("active_months").cast("double") / F.count(F.lit(1)))
            .cast("float")
            .alias("player_retention")
        )
        .orderBy(F.col("player_retention").desc(), F.col("country_code"))
    )


# --------------------------------------------------------------------------- R8
def guild_win_totals(player: DataFrame) -> DataFrame:
    """Pooled wins and losses of each guild id's members."""
    return (
        player.filter(F.col("guild").isNotNull())
        .groupBy(F.col("guild").alias("g_id"))
        .agg(
            F.sum(F.col("wins").cast("long")).alias("g_wins"),
            F.sum(F.col("losses").cast("long")).alias("g_losses"),
        )
        .select("g_id", ratio("g_wins", F.col("g_wins") + F.col("g_losses")).alias("guild_aggregate_wr"))
    )


def win_rates(t: GameTables) -> DataFrame:
    """Each guild member's win rate beside the guild's pooled rate (ratio of sums)."""
    # One stored row per guild leaves a single join on the guild id, which Spark can split for a hot guild.
    checkpoint_dir(t.guild.sparkSession)
    guilds = t.guild.select(F.col("id").alias("g_id"), "guildname", "tag")
    guilds = guilds.join(guild_win_totals(t.player), "g_id").checkpoint()
    members = t.player.select(
        F.col("id").alias("p_id"),
        "playername",
        F.col("guild").alias("g_id"),
        ratio(F.col("wins").cast("long"), F.col("wins").cast("long") + F.col("losses").cast("long")).alias(
            "player_wr"
        ),
    )
    return (
        members.join(guilds, "g_id")
        .select(
            "p_id",
            "playername",
            F.col("player_wr").cast("float").alias("player_wr"),
            "g_id",
            "guildname",
            "tag",
            F.col("guild_aggregate_wr").cast("float").alias("guild_aggregate_wr"),
        )
        .orderBy(
            F.col("player_wr").desc_nulls_last(),
            F.col("guild_aggregate_wr").desc_nulls_last(),
            F.col("p_id"),
        )
    )


# --------------------------------------------------------------------------- R9
def top_guild_countries(t: GameTables, k: int = 10) -> DataFrame:
    """Most common member country of each of the ten best-rated guilds, ties kept.

    A g_id in the top ten that is no guild, or has no members, still takes its
    place but yields no row.
    """
    top = features.top_of_latest(guild_latest_ratings(t), k)  # at most k rows
    members = t.player.select(F.col("guild").alias("g_id"), "country_code").join(
        F.broadcast(top.select("g_id")), "g_id", "left_semi"
    )
    by_country = members.groupBy("g_id", "country_code").agg(
        F.count(F.lit(1)).alias("country_pcount")
    )
    # At most k guilds times their countries: a small, bounded window.
    per_guild = Window.partitionBy("g_id")
    ranked = by_country.withColumn("total_pcount", F.sum("country_pcount").over(per_guild)).withColumn(
        "top_count", F.max("country_pcount").over(per_guild)
    )
    guilds = t.guild.select(F.col("id").alias("g_id"), "guildname")
    return (
        ranked.filter(F.col("country_pcount") == F.col("top_count"))
        .join(F.broadcast(top), "g_id")
        .join(guilds, "g_id")
        .select(
            "g_id",
            "guildname",
            "monthly_rating",
            "all_time_rating",
            F.col("country_pcount").cast("int").alias("country_pcount"),
            F.col("total_pcount").cast("int").alias("total_pcount"),
            "country_code",
            "place",
        )
        .orderBy("place", "country_code")
        .coalesce(1)  # a few rows; one file keeps their order
        .drop("place")
    )


# -------------------------------------------------------------------------- R10
def guild_veteranness(t: GameTables, truncate: bool = True) -> DataFrame:
    """Mean member tenure per guild: rating rows / 12 per rated member.

    With ``truncate`` each member's tenure is whole years; never-rated members
    are left out of the mean.
    """
    n = rating_row_counts_of(t)
    tenure = F.expr("n_ratings div 12") if truncate else F.col("n_ratings").cast("double") / 12
    members = (
        t.player.select(F.col("id").alias("p_id"), F.col("guild").alias("g_id"))
        .filter(F.col("g_id").isNotNull())
        .join(n, "p_id")
        .select("g_id", tenure.alias("v"))
    )
    per_guild = members.groupBy("g_id").agg(
        (F.sum("v").cast("double") / F.count(F.lit(1))).alias("avg_veteranness")
    )
    return (
        t.guild.select(F.col("id").alias("g_id"), "guildname")
        .join(per_guild, "g_id")
        .select("g_id", "guildname", F.col("avg_veteranness").cast("float").alias("avg_veteranness"))
        .orderBy(F.col("avg_veteranness").desc(), F.col("g_id"))
    )


# -------------------------------------------------------------- activity
def monthly_active_players(t: GameTables) -> DataFrame:
    """Per rating month (as stored): known players rated, active, and their mean rating.

    rated_players counts distinct known players with any row that month,
    active_players those with a row whose monthly_rating > 0, and
    avg_active_rating is the mean monthly_rating over the active rows.
    Distinct players are counted after a (year, month, p_id) aggregate, so a
    month's rows are spread over the shuffle by player, not held in one task.
    """
    known = t.player.select(F.col("id").alias("p_id"))
    per_player = t.player_ratings.groupBy("year", "month", "p_id").agg(
        F.max(F.col("monthly_rating") > 0).alias("active"),
        F.sum(F.when(F.col("monthly_rating") > 0, F.col("monthly_rating").cast("long"))).alias("active_sum"),
        F.count(F.when(F.col("monthly_rating") > 0, F.lit(1))).alias("active_rows"),
    ).join(known, "p_id", "left_semi")
    return (
        per_player.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).cast("int").alias("rated_players"),
            F.count(F.when(F.col("active"), F.lit(1))).cast("int").alias("active_players"),
            (F.sum("active_sum").cast("double") / F.sum("active_rows")).alias("avg_active_rating"),
        )
        .orderBy("year", "month")
    )


def guild_tier_counts(t: GameTables) -> DataFrame:
    """Number of guilds in each size band and tier of the guild_tiers report."""
    return (
        guild_tiers(t)
        .groupBy("size", "classification")
        .agg(F.count(F.lit(1)).cast("int").alias("guilds"))
        .orderBy("size", "classification")
    )


# ------------------------------------------------------------ approximate
def monster_popularity_approx(t: GameTables, sketch_size: int = 14) -> DataFrame:
    """Estimated distinct players per used species (HyperLogLog).

    Each task keeps one fixed-size sketch per species instead of the set of
    (species, player) pairs, so the shuffle carries sketches, not pairs.
    A sketch has 2 ** ``sketch_size`` cells; 14 keeps the estimate within 5% of
    the exact count for rare and common species alike.
    """
    used = t.owned_monsters.filter(F.col("in_team") | F.col("fav"))
    players = F.hll_sketch_agg("p_id", sketch_size)
    est = used.groupBy("l_id").agg(F.hll_sketch_estimate(players).alias("popularity_estimate"))
    return (
        t.species.select("id", "name", "rarity")
        .join(est, F.col("id") == est["l_id"])
        .select("id", "name", "rarity", F.col("popularity_estimate").cast("double").alias("popularity_estimate"))
        .orderBy(F.col("popularity_estimate").desc(), F.col("rarity").desc(), F.col("id").desc())
    )


def element_popularity_approx(t: GameTables, sketch_size: int = 14) -> DataFrame:
    """Estimated used species-player pairs per element; exact zeros stay zero."""
    elements = t.species.select(
        F.col("id").alias("l_id"),
        F.explode(F.array_distinct(F.array("element1", "element2"))).alias("element"),
    ).filter(F.col("element").isin(*ELEMENTS))
    used = t.owned_monsters.filter(F.col("in_team") | F.col("fav")).select("l_id", "p_id")
    pairs = F.hll_sketch_agg(F.xxhash64("l_id", "p_id"), sketch_size)
    est = (
        used.join(elements, "l_id")
        .groupBy("element")
        .agg(F.hll_sketch_estimate(pairs).alias("popularity_estimate"))
    )
    names = t.species.sparkSession.createDataFrame([(e,) for e in ELEMENTS], "element STRING")
    return names.join(F.broadcast(est), "element", "left").select(
        "element", F.coalesce(F.col("popularity_estimate"), F.lit(0)).cast("double").alias("popularity_estimate")
    )


REPORTS = {
    "player_segments": player_segments,
    "element_popularity": element_popularity,
    "incomplete_battle_rate": incomplete_battle_rate,
    "monster_popularity": monster_popularity,
    "consistent_players": consistent_players,
    "guild_tiers": guild_tiers,
    "country_retention": country_retention,
    "win_rates": win_rates,
    "top_guild_countries": top_guild_countries,
    "guild_veteranness": guild_veteranness,
}
