"""Declared schemas of the game's base tables, request batches and report results.

Every table is read with its declared schema instead of an inferred one, so a
file with a drifted type fails at the scan rather than deep inside a report.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Base tables: ids are bigint, counters / months / years / ratings are int.
BASE_SCHEMAS: dict[str, str] = {
    "species": "id BIGINT, name STRING, element1 STRING, element2 STRING, rarity INT",
    "player": (
        "id BIGINT, playername STRING, email STRING, country_code STRING, coins INT, "
        "rolls INT, wins INT, losses INT, total_battles INT, guild BIGINT"
    ),
    "guild": "id BIGINT, guildname STRING, tag STRING, leader BIGINT",
    "owned_monsters": "id BIGINT, l_id BIGINT, p_id BIGINT, in_team BOOLEAN, fav BOOLEAN",
    "player_ratings": (
        "id BIGINT, p_id BIGINT, month INT, year INT, monthly_rating INT, all_time_rating INT"
    ),
    "guild_ratings": (
        "id BIGINT, g_id BIGINT, month INT, year INT, monthly_rating INT, all_time_rating INT"
    ),
}

# Batches of client requests; seq is the call order.
REQUEST_SCHEMAS: dict[str, str] = {
    "player_signups": (
        "seq BIGINT, id BIGINT, playername STRING, email STRING, country_code STRING, "
        "requested_at TIMESTAMP"
    ),
    "guild_renames": "seq BIGINT, old_name STRING, new_name STRING, requested_at TIMESTAMP",
    "guild_deletions": "seq BIGINT, guildname STRING, requested_at TIMESTAMP",
    "account_closures": "seq BIGINT, p_id BIGINT, requested_at TIMESTAMP",
    "copy_grants": (
        "seq BIGINT, given ARRAY<STRING>, l_id BIGINT, p_id BIGINT, in_team BOOLEAN, fav BOOLEAN, "
        "requested_at TIMESTAMP"
    ),
    "lookup_requests": "seq BIGINT, kind STRING, p_id BIGINT, g_id BIGINT",
}

# Rows that arrive as a feed.
FEED_SCHEMAS: dict[str, str] = {
    "rating_deliveries": (
        "delivery_id BIGINT, p_id BIGINT, month INT, year INT, monthly_rating INT, all_time_rating INT, "
        "delivered_at TIMESTAMP"
    ),
}

# Columns that may legitimately be NULL; every other base column is required.
NULLABLE: dict[str, tuple[str, ...]] = {
    "species": ("element2",),
    "player": ("guild",),
}

# Result tables of the ten reports, typed as stored.  REAL columns are FLOAT.
REPORT_SCHEMAS: dict[str, str] = {
    "player_segments": "p_id BIGINT, playername STRING, email STRING, classification STRING",
    "element_popularity": "element STRING, popularity_count INT",
    "incomplete_battle_rate": "avg_ig_per_month_per_player FLOAT",
    "monster_popularity": "id BIGINT, name STRING, rarity INT, popularity_count INT",
    "consistent_players": (
        "p_id BIGINT, playername STRING, email STRING, min_mr INT, max_mr INT"
    ),
    "guild_tiers": (
        "g_id BIGINT, guildname STRING, tag STRING, leader_id BIGINT, leader_name STRING, "
        "leader_country STRING, size STRING, classification STRING"
    ),
    "country_retention": "country_code STRING, player_retention FLOAT",
    "win_rates": (
        "p_id BIGINT, playername STRING, player_wr FLOAT, g_id BIGINT, guildname STRING, "
        "tag STRING, guild_aggregate_wr FLOAT"
    ),
    "top_guild_countries": (
        "g_id BIGINT, guildname STRING, monthly_rating INT, all_time_rating INT, "
        "country_pcount INT, total_pcount INT, country_code STRING"
    ),
    "guild_veteranness": "g_id BIGINT, guildname STRING, avg_veteranness FLOAT",
}

COHORT_SCHEMA = (
    "id BIGINT, playername STRING, email STRING, coins INT, rolls INT, wins INT, "
    "losses INT, total_battles INT"
)

# Output shape shared by every integrity check.
VIOLATION_SCHEMA = "table_name STRING, rule STRING, id BIGINT"

# Output shape of derived rating rows (roll-forward and seeding).
NEW_RATING_SCHEMA = (
    "entity STRING, entity_id BIGINT, month INT, year INT, monthly_rating INT, "
    "all_time_rating INT"
)

# Rating tables by entity kind: (table, entity key column).
RATING_TABLES: dict[str, tuple[str, str]] = {
    "player": ("player_ratings", "p_id"),
    "guild": ("guild_ratings", "g_id"),
}


def struct_type(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def schema_of(name: str) -> StructType:
    """Declared schema of a base table, request batch, feed or report result."""
    for table in (BASE_SCHEMAS, REQUEST_SCHEMAS, FEED_SCHEMAS, REPORT_SCHEMAS):
        if name in table:
            return struct_type(table[name])
    raise KeyError(f"no declared schema for table {name!r}")


def required_columns(name: str) -> list[str]:
    """Columns of a base table that must never be NULL."""
    optional = NULLABLE.get(name, ())
    return [f.name for f in schema_of(name).fields if f.name not in optional]
