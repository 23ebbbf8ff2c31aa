"""Integrity checks of the base tables, run as whole-table jobs.

The game's schema declares keys, NOT NULL columns, value sets, lengths and
foreign keys, and documents rules nobody enforces.  Parquet enforces none of
them, so each check scans a table and returns its violations as rows of
``(table_name, rule, id)`` — one distinct row per violating row and rule.

Duplicate detection aggregates the key first (partial counts before the
shuffle) and then semi-joins the duplicated values back, so a value repeated
by a third of a table is one row in the aggregate, not a giant window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamerlake.functions.expressions import ELEMENTS
from tamerlake.schema import required_columns
from tamerlake.sources.tables import GameTables

# Uniqueness rules: table -> columns that must not repeat.
UNIQUE_RULES: dict[str, tuple[str, ...]] = {
    "species": ("id", "name"),
    "player": ("id", "playername", "email"),
    "guild": ("id", "guildname", "tag"),
    "owned_monsters": ("id",),
    "player_ratings": ("id",),
    "guild_ratings": ("id",),
}

# Foreign keys: (child table, child column, parent table).  Parents key on id.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("guild", "leader", "player"),
    ("player", "guild", "guild"),
    ("owned_monsters", "l_id", "species"),
    ("owned_monsters", "p_id", "player"),
    ("player_ratings", "p_id", "player"),
    ("guild_ratings", "g_id", "guild"),
)

# Longest allowed text per column.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "player": {"country_code": 3},
    "guild": {"tag": 5},
}

# Most copies of one owner allowed in the active team.
TEAM_LIMIT = 5


def _violations(df: DataFrame, table: str, rule: str | Column, id_col: str = "id") -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(
        F.lit(table).alias("table_name"), rule_col.alias("rule"), F.col(id_col).cast("long").alias("id")
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames).distinct()


def _flag_rules(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """One scan of ``df`` that emits a row per (row, rule) whose test is true.

    A test that evaluates to NULL passes, as a CHECK constraint does.
    """
    names = F.array_compact(
        F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules.items()])
    )
    flagged = df.select(F.col("id"), F.explode(names).alias("rule"))
    return _violations(flagged, table, F.col("rule"))


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """The non-NULL values of ``column`` that stand on several rows."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(column)
    )


def check_unique(t: GameTables) -> DataFrame:
    """Rows breaking a primary key or a unique column; exact repeats count.

    All rules of a table with several are checked in one pass: each row contributes one
    (rule, value) pair per unique column (values compared as exact text), the
    repeated pairs are found by one partial aggregate, and one semi join brings
    back the rows holding them.
    """
    tables = t.as_dict()
    frames = []
    for table, columns in UNIQUE_RULES.items():
        if len(columns) == 1:
            # One rule (the big inventory and rating tables): the repeated id is the answer itself.
            frames.append(_violations(repeated_values(tables[table], columns[0]), table, columns[0], columns[0]))
            continue
        pairs = (
            tables[table]
            .select(
                "id",
                F.explode(
                    F.array(
                        *[F.struct(F.lit(c).alias("rule"), F.col(c).cast("string").alias("value")) for c in columns]
                    )
                ).alias("pair"),
            )
            .select("id", "pair.rule", "pair.value")
            .filter(F.col("value").isNotNull())
        )
        repeated = (
            pairs.groupBy("rule", "value")
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .select("rule", "value")
        )
        hits = pairs.join(repeated, ["rule", "value"], "left_semi")
        frames.append(_violations(hits, table, F.col("rule")))
    return _union(frames)


def check_not_null(t: GameTables) -> DataFrame:
    """Rows with NULL in a required column; the rule is the column name."""
    frames = []
    for table, df in t.as_dict().items():
        rules = {c: F.col(c).isNull() for c in required_columns(table)}
        frames.append(_flag_rules(df, table, rules))
    return _union(frames)


def check_domain(t: GameTables) -> DataFrame:
    """Values outside the declared sets and ranges (elements, rarity, month)."""
    species_rules = {
        "element1": ~F.col("element1").isin(*ELEMENTS),
        "element2": ~F.col("element2").isin(*ELEMENTS),
        "elements_differ": F.col("element2") == F.col("element1"),
        "rarity": ~F.col("rarity").between(3, 5),
    }
    month_rule = {"month": ~F.col("month").between(1, 12)}
    return _union(
        [
            _flag_rules(t.species, "species", species_rules),
            _flag_rules(t.player_ratings, "player_ratings", month_rule),
            _flag_rules(t.guild_ratings, "guild_ratings", month_rule),
        ]
    )


def check_length(t: GameTables) -> DataFrame:
    """Country codes over 3 and tags over 5 characters (Unicode characters)."""
    tables = t.as_dict()
    frames = [
        _flag_rules(tables[table], table, {c: F.length(c) > n for c, n in limits.items()})
        for table, limits in LENGTH_LIMITS.items()
    ]
    return _union(frames)


def check_foreign_keys(t: GameTables) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent id."""
    tables = t.as_dict()
    frames = []
    for child, column, parent in FOREIGN_KEYS:
        parents = tables[parent].select(F.col("id").alias(column))
        orphans = (
            tables[child]
            .select("id", column)
            .filter(F.col(column).isNotNull())
            .join(parents, column, "left_anti")
        )
        frames.append(_violations(orphans, child, column))
    return _union(frames)


def check_invariants(t: GameTables) -> DataFrame:
    """Documented game rules: non-negative counters and ratings, results within
    battles, a leader who is a member, at most five copies in a team."""
    counters = ("coins", "rolls", "wins", "losses", "total_battles")
    player_rules = {c: F.col(c) < 0 for c in counters}
    player_rules["results_within_battles"] = (
        F.col("wins").cast("long") + F.col("losses").cast("long") > F.col("total_battles")
    )
    rating_rules = {c: F.col(c) < 0 for c in ("monthly_rating", "all_time_rating")}

    leaders = t.player.select(F.col("id").alias("leader"), F.col("guild").alias("leader_guild"))
    outside = (
        t.guild.select("id", "leader")
        .join(leaders, "leader")
        .filter(F.col("leader_guild").isNull() | (F.col("leader_guild") != F.col("id")))
    )
    crowded = (
        t.owned_monsters.filter(F.col("in_team") & F.col("p_id").isNotNull())
        .groupBy("p_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > TEAM_LIMIT)
    )
    return _union(
        [
            _flag_rules(t.player, "player", player_rules),
            _flag_rules(t.player_ratings, "player_ratings", rating_rules),
            _flag_rules(t.guild_ratings, "guild_ratings", rating_rules),
            _violations(outside, "guild", "leader_is_member"),
            _violations(crowded, "player", "team_at_most_5", id_col="p_id"),
        ]
    )


def duplicate_rating_months(t: GameTables) -> DataFrame:
    """Rating rows sharing (entity, year, month) with another row, repeats included."""
    frames = []
    for table, df, key in (
        ("player_ratings", t.player_ratings, "p_id"),
        ("guild_ratings", t.guild_ratings, "g_id"),
    ):
        months = (
            df.groupBy(key, "year", "month")
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .drop("n")
        )
        shared = df.join(months, [key, "year", "month"], "left_semi")
        frames.append(_violations(shared, table, "one_rating_a_month"))
    return _union(frames)


CHECKS = {
    "check_unique": check_unique,
    "check_not_null": check_not_null,
    "check_domain": check_domain,
    "check_length": check_length,
    "check_foreign_keys": check_foreign_keys,
    "check_invariants": check_invariants,
    "duplicate_rating_months": duplicate_rating_months,
}


def data_quality_report(t: GameTables) -> DataFrame:
    """Every check at once: (check_name, table_name, rule, id), distinct."""
    frames = [
        fn(t).select(F.lit(name).alias("check_name"), "table_name", "rule", "id")
        for name, fn in CHECKS.items()
    ]
    return reduce(DataFrame.unionByName, frames).distinct()
