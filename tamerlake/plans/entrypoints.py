"""Runnable jobs: each reads the delivered tables under a folder and returns its result.

Every function takes ``(spark, root)`` where ``root`` holds ``<table>.parquet``
for the base tables and request batches.  Jobs that change tables work on a
snapshot lake opened over the delivered files in a fresh folder under the
shared checkpoint folder (``spark.checkpoint.dir``), so the delivered files are
never modified.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamerlake.operators import features, histories, known_ratings, lookups, quality, ratings, reports, standings
from tamerlake.operators import requests as rq
from tamerlake.operators.identities import duplicate_accounts as linked_accounts
from tamerlake.operators.ids import assign_ids as number_after
from tamerlake.operators.request_log import LOOKUPS, REQUEST_TABLES
from tamerlake.operators.turning_points import guild_turning_points as level_stretches
from tamerlake.plans import maintenance, monthly, reporting, summaries
from tamerlake.plans.loading import load_checked
from tamerlake.plans.quality import quarantine
from tamerlake.session import scratch_path
from tamerlake.sources.catalog import (
    cohort_life_cycle,
    insert_select,
    listed_columns,
    save_cohort_files,
    store_tables,
)
from tamerlake.sources.catalog import reset_tables as recreate_tables
from tamerlake.sources.lake import Lake, open_lake_from_files
from tamerlake.sources.tables import load_requests, load_tables, read_table, table_path
from tamerlake.streaming.latest_ratings import latest_table, start_latest_ratings
from tamerlake.streaming.popularity import TABLE as POPULARITY_TABLE
from tamerlake.streaming.popularity import start_monster_popularity
from tamerlake.streaming.rating_feed import SETTLED_COLUMNS, settled_ratings, start_rating_feed
from tamerlake.streaming.signups import OUTCOMES, start_register_players
from tamerlake.streaming.sources import exact_glob, stream_table


def _workspace(spark: SparkSession, job: str) -> str:
    return scratch_path(spark, job, uuid.uuid4().hex)


def _lake(spark: SparkSession, root: str, job: str) -> Lake:
    return open_lake_from_files(spark, _workspace(spark, job) + "/lake", root)


def _new_database(spark: SparkSession) -> str:
    name = f"game_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def _stored_report(spark: SparkSession, name: str, df: DataFrame, result_table: str) -> DataFrame:
    """Write a report to its typed result table and return the stored rows in the report's order."""
    path = _workspace(spark, name) + f"/{result_table}"
    insert_select(df, result_table, path, mode="errorifexists")
    return reports.in_order(spark.read.parquet(path), result_table)


# ------------------------------------------------------------------- features
def active_months(spark: SparkSession, root: str) -> DataFrame:
    """Active rating months of each known player."""
    t = load_tables(spark, root)
    return features.active_months(t.player, t.player_ratings)


def used_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct species-player pairs with a copy in the team or favourited."""
    return features.used_pairs(load_tables(spark, root).owned_monsters)


def member_counts(spark: SparkSession, root: str) -> DataFrame:
    """Players naming each guild id."""
    return features.member_counts(load_tables(spark, root).player)


def top_rated_guilds(spark: SparkSession, root: str) -> DataFrame:
    """The ten guild ids with the best latest rating row."""
    return features.top_rated_guilds(load_tables(spark, root).guild_ratings)


def latest_player_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Newest rating row of every player id."""
    return features.latest_ratings(load_tables(spark, root).player_ratings, "p_id")


def latest_guild_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Newest rating row of every guild id."""
    return features.latest_ratings(load_tables(spark, root).guild_ratings, "g_id")


def recent_player_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each player's six newest rating rows, numbered newest first."""
    recent = features.recent_ratings(load_tables(spark, root).player_ratings, "p_id", 6)
    return recent.select(
        "p_id", F.col("rn").cast("int").alias("rn"), "id", "month", "year", "monthly_rating", "all_time_rating"
    )


# -------------------------------------------------------------------- reports
def player_segments(spark: SparkSession, root: str) -> DataFrame:
    """Whale / lucky / hoarder label of every player, stored typed."""
    return _stored_report(spark, "player_segments", reports.player_segments(load_tables(spark, root)), "player_segments")


def player_segments_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Segment labels judging rolls and coins per active month, stored typed."""
    t = load_tables(spark, root)
    return _stored_report(spark, "player_segments_per_month", reports.player_segments_per_month(t), "player_segments")


def element_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Used species-player pairs per element, stored typed."""
    t = load_tables(spark, root)
    return _stored_report(spark, "element_popularity", reports.element_popularity(t), "element_popularity")


def incomplete_battle_rate(spark: SparkSession, root: str) -> DataFrame:
    """Mean incomplete battles per active month (truncated per player), stored typed."""
    t = load_tables(spark, root)
    return _stored_report(
        spark, "incomplete_battle_rate", reports.incomplete_battle_rate(t), "incomplete_battle_rate"
    )


def incomplete_battle_rate_untruncated(spark: SparkSession, root: str) -> DataFrame:
    """Mean incomplete battles per active month (exact), stored typed."""
    t = load_tables(spark, root)
    return _stored_report(
        spark,
        "incomplete_battle_rate_untruncated",
        reports.incomplete_battle_rate(t, truncate=False),
        "incomplete_battle_rate",
    )


def monster_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Species ranked by distinct players using them, stored typed."""
    t = load_tables(spark, root)
    return _stored_report(spark, "monster_popularity", reports.monster_popularity(t), "monster_popularity")


def consistent_players(spark: SparkSession, root: str) -> DataFrame:
    """Steady, strong North American players, stored typed."""
    t = load_tables(spark, root)
    return _stored_report(spark, "consistent_players", reports.consistent_players(t), "consistent_players")


def guild_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Size band and tier of each guild with its leader, stored typed."""
    t = load_tables(spark, root)
    return _stored_report(spark, "guild_tiers", reports.guild_tiers(t), "guild_tiers")


def country_retention(spark: SparkSession, root: str) -> DataFrame:
    """Mean active months per active player by country, stored typed."""
    t = load_tables(spark, root)
    return _stored_report(spark, "country_retention", reports.country_retention(t), "country_retention")


def win_rates(spark: SparkSession, root: str) -> DataFrame:
    """Member win rates beside the guild's pooled rate, stored typed."""
    t = load_tables(spark, root)
    return _stored_report(spark, "win_rates", reports.win_rates(t), "win_rates")


def top_guild_countries(spark: SparkSession, root: str) -> DataFrame:
    """Most common member country of the ten best guilds, stored typed."""
    t = load_tables(spark, root)
    return _stored_report(spark, "top_guild_countries", reports.top_guild_countries(t), "top_guild_countries")


def guild_veteranness(spark: SparkSession, root: str) -> DataFrame:
    """Mean whole years of rating history per member and guild, stored typed."""
    t = load_tables(spark, root)
    return _stored_report(spark, "guild_veteranness", reports.guild_veteranness(t), "guild_veteranness")


def guild_veteranness_untruncated(spark: SparkSession, root: str) -> DataFrame:
    """Mean fractional years of rating history per member and guild, stored typed."""
    t = load_tables(spark, root)
    return _stored_report(
        spark,
        "guild_veteranness_untruncated",
        reports.guild_veteranness(t, truncate=False),
        "guild_veteranness",
    )


def run_all_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store all ten reports from one snapshot; rows per report."""
    t = load_tables(spark, root)
    return reporting.run_all_reports(t, _workspace(spark, "run_all_reports") + "/results", mode="append")


# ---------------------------------------------------------------- summaries
def player_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per player: label, win rate, activity, latest rating."""
    return summaries.player_summary(load_tables(spark, root))


def guild_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per guild: members, band, tier, pooled win rate, veteranness."""
    return summaries.guild_summary(load_tables(spark, root))


# ------------------------------------------------------------------ lookups
def guild_member_counts(spark: SparkSession, root: str) -> DataFrame:
    """Answer member-count lookups (-1 for unknown or empty guilds)."""
    t = load_tables(spark, root)
    return lookups.guild_member_counts(load_requests(spark, root, "lookup_requests"), t.player)


def player_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Answer profile lookups with colon-separated records."""
    t = load_tables(spark, root)
    return lookups.player_profiles(load_requests(spark, root, "lookup_requests"), t.player)


def rating_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every rated player's latest all-time rating, best first."""
    t = load_tables(spark, root)
    return lookups.rating_leaderboard(t.player, t.player_ratings)


def leaderboard_string(spark: SparkSession, root: str) -> DataFrame:
    """The whole leaderboard folded into one name:rating: string."""
    t = load_tables(spark, root)
    return lookups.leaderboard_string(t.player, t.player_ratings)


def leaderboard_pages(spark: SparkSession, root: str) -> DataFrame:
    """The whole leaderboard in pages of 1000 players."""
    t = load_tables(spark, root)
    return lookups.leaderboard_pages(t.player, t.player_ratings)


def extract_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Save the Korean players of the guild 'Squid Game' as a cohort table."""
    t = load_tables(spark, root)
    path = _workspace(spark, "extract_cohort") + "/squid_nation"
    save_cohort_files(lookups.extract_cohort(t), path)
    return spark.read.parquet(path)


def drop_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Save and drop the cohort table twice each; what every call leaves."""
    database = _new_database(spark)
    return cohort_life_cycle(lookups.extract_cohort(load_tables(spark, root)), f"{database}.squid_nation")


def reset_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the base tables in a namespace, then drop and recreate it; its columns and row counts."""
    database = _new_database(spark)
    store_tables(load_tables(spark, root), database)
    recreate_tables(spark, database)
    return listed_columns(spark, database)


# ------------------------------------------------------------ data quality
def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking a primary key or unique column."""
    return quality.check_unique(load_tables(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows with NULL in a required column."""
    return quality.check_not_null(load_tables(spark, root))


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the declared sets and ranges."""
    return quality.check_domain(load_tables(spark, root))


def check_length(spark: SparkSession, root: str) -> DataFrame:
    """Country codes and tags over their length limits."""
    return quality.check_length(load_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose reference matches no parent."""
    return quality.check_foreign_keys(load_tables(spark, root))


def check_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the documented game rules."""
    return quality.check_invariants(load_tables(spark, root))


def duplicate_rating_months(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows sharing an entity and month with another row."""
    return quality.duplicate_rating_months(load_tables(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All checks at once, with quarantined and clean copies written."""
    return quarantine(load_tables(spark, root), _workspace(spark, "data_quality_report"))


def load_game_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered tables under all declared constraints; what was refused or changed."""
    lake = Lake.create(spark, _workspace(spark, "load_game_tables") + "/lake")
    return load_checked(lake, load_tables(spark, root))


# ------------------------------------------------------------- sign-up batch
def invalid_signups(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups whose country code fails the client's test."""
    return rq.invalid_signups(load_requests(spark, root, "player_signups"))


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups as full player rows with default counters."""
    return rq.apply_defaults(load_requests(spark, root, "player_signups"))


def insert_values(spark: SparkSession, root: str) -> DataFrame:
    """Append granted copies, omitted columns at their defaults; outcome and new row per request."""
    lake = _lake(spark, root, "insert_values")
    return maintenance.apply_grants(lake, load_requests(spark, root, "copy_grants"))


def register_players(spark: SparkSession, root: str) -> DataFrame:
    """Apply sign-ups in call order; outcome per request."""
    lake = _lake(spark, root, "register_players")
    return maintenance.apply_signups(lake, load_requests(spark, root, "player_signups"))


def rename_guilds(spark: SparkSession, root: str) -> DataFrame:
    """Apply guild renames in call order; outcome per request."""
    lake = _lake(spark, root, "rename_guilds")
    return maintenance.apply_renames(lake, load_requests(spark, root, "guild_renames"))


def delete_guilds(spark: SparkSession, root: str) -> DataFrame:
    """Apply guild deletions in call order; outcome per request."""
    lake = _lake(spark, root, "delete_guilds")
    return maintenance.apply_deletions(lake, load_requests(spark, root, "guild_deletions"))


def close_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Apply account closures in call order; outcome per request."""
    lake = _lake(spark, root, "close_accounts")
    return maintenance.apply_closures(lake, load_requests(spark, root, "account_closures"))


def replay_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Settle all requests of all kinds in call order; outcome or answer per request."""
    log = {kind: load_requests(spark, root, table) for kind, table in REQUEST_TABLES.items()}
    return maintenance.apply_log(_lake(spark, root, "replay_request_log"), log, load_requests(spark, root, LOOKUPS))


# ------------------------------------------------------------------ ratings
def roll_ratings_forward(spark: SparkSession, root: str) -> DataFrame:
    """Next month's rating rows from the source month, ratings x 1.1."""
    return ratings.roll_ratings_forward(load_tables(spark, root))


def seed_new_ratings(spark: SparkSession, root: str) -> DataFrame:
    """First 1000 / 1000 rows for never-rated players and guilds."""
    return ratings.seed_new_ratings(load_tables(spark, root))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New rating ids for the seeded players, continuing the table's ids."""
    t = load_tables(spark, root)
    seeds = ratings.seed_new_ratings(t).filter(F.col("entity") == "player").select(
        F.col("entity_id").alias("p_id")
    )
    return number_after(seeds, t.player_ratings, ["p_id"]).select("p_id", "id")


def update_monthly_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Append the monthly rating update to both rating tables."""
    lake = _lake(spark, root, "update_monthly_ratings")
    return monthly.apply_monthly_update(lake)


def update_monthly_ratings_resumable(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rating update that reruns and restarts cannot duplicate."""
    lake = _lake(spark, root, "update_monthly_ratings_resumable")
    return monthly.close_month_resumable(lake)


def monthly_close(spark: SparkSession, root: str) -> DataFrame:
    """Monthly update, then the refreshed leaderboard."""
    return monthly.close_month(_lake(spark, root, "monthly_close"))


def dedupe_rating_months(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite both rating tables with one row per entity and month."""
    return maintenance.dedupe_ratings(_lake(spark, root, "dedupe_rating_months"))


def monthly_active_players(spark: SparkSession, root: str) -> DataFrame:
    """Rated and active players per month and their mean rating."""
    return reports.monthly_active_players(load_tables(spark, root))


def guild_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Guilds per size band and tier."""
    return reports.guild_tier_counts(load_tables(spark, root))


def guild_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Every guild's monthly ratings without gaps, with runs of rated months."""
    return histories.guild_rating_history(load_tables(spark, root).guild_ratings)


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Players active again in each month after their first."""
    t = load_tables(spark, root)
    return histories.retention_cohorts(t.player, t.player_ratings)


def team_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Species fielded together, and how much more often than by chance."""
    t = load_tables(spark, root)
    return histories.team_pairs(t.owned_monsters, t.species)


def rating_versions(spark: SparkSession, root: str) -> DataFrame:
    """The period in which each delivered rating was the player's known one."""
    return known_ratings.rating_versions(read_table(spark, root, "rating_deliveries"))


def grant_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The rating that each player was known to have when a copy was asked for them."""
    grants = load_requests(spark, root, "copy_grants").select("seq", "p_id", "requested_at")
    return known_ratings.ratings_when_asked(grants, read_table(spark, root, "rating_deliveries"))


def leaderboard_moves(spark: SparkSession, root: str) -> DataFrame:
    """Every player's place in each month, and the places gained since the month before."""
    t = load_tables(spark, root)
    return standings.leaderboard_moves(t.player, t.player_ratings)


def country_rating_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Low, middle and high monthly ratings per country and period, by mergeable sketches."""
    t = load_tables(spark, root)
    return standings.country_rating_percentiles(t.player, t.player_ratings)


def unbeaten_players(spark: SparkSession, root: str) -> DataFrame:
    """Players whom nobody beats on wins, win rate and rating at once."""
    t = load_tables(spark, root)
    return standings.unbeaten_players(t.player, t.player_ratings)


def guild_turning_points(spark: SparkSession, root: str) -> DataFrame:
    """Each guild's rating history cut into stretches of level strength."""
    return level_stretches(load_tables(spark, root).guild_ratings)


def duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that probably belong to one person, by nearly equal names or emails."""
    return linked_accounts(load_tables(spark, root).player)


# --------------------------------------------------------------- approximate
def monster_popularity_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct players per used species."""
    return reports.monster_popularity_approx(load_tables(spark, root))


def element_popularity_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated used species-player pairs per element."""
    return reports.element_popularity_approx(load_tables(spark, root))


# ---------------------------------------------------------------- streaming
def latest_ratings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream rating rows into a keyed latest-rating table."""
    work = _workspace(spark, "latest_ratings_stream")
    lake = Lake.create(spark, work + "/lake")
    source = stream_table(spark, exact_glob(table_path(root, "player_ratings")), "player_ratings")
    start_latest_ratings(source, lake, work + "/checkpoint", available_now=True).awaitTermination()
    return latest_table(lake).read().select(
        "id", "p_id", "month", "year", "monthly_rating", "all_time_rating"
    )


def register_players_stream(spark: SparkSession, root: str) -> DataFrame:
    """Settle streamed sign-ups per micro-batch."""
    lake = _lake(spark, root, "register_players_stream")
    source = stream_table(spark, exact_glob(table_path(root, "player_signups")), "player_signups")
    checkpoint = lake.root + "/_streams/register_players"
    start_register_players(source, lake, checkpoint, available_now=True).awaitTermination()
    return lake.read(OUTCOMES)


def monster_popularity_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep species popularity current from streamed owned copies."""
    t = load_tables(spark, root)
    work = _workspace(spark, "monster_popularity_stream")
    lake = Lake.create(spark, work + "/lake")
    source = stream_table(spark, exact_glob(table_path(root, "owned_monsters")), "owned_monsters")
    start_monster_popularity(source, t.species, lake, work + "/checkpoint", available_now=True).awaitTermination()
    return lake.read(POPULARITY_TABLE)


def rating_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each player's rating of every month, settled from a feed with late and corrected deliveries."""
    work = _workspace(spark, "rating_feed_stream")
    lake = Lake.create(spark, work + "/lake")
    source = stream_table(spark, exact_glob(table_path(root, "rating_deliveries")), "rating_deliveries")
    for query in start_rating_feed(source, lake, work + "/checkpoint", available_now=True):
        query.awaitTermination()
    return settled_ratings(lake).read().select(*SETTLED_COLUMNS)


def flagship(spark: SparkSession, root: str) -> DataFrame:
    """The headline report: species ranked by distinct players using them."""
    return reports.monster_popularity(load_tables(spark, root))

