"""Loading delivered tables so that what is stored breaks no declared constraint."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamerlake.operators.quality import check_domain, check_length, check_not_null, repeated_values
from tamerlake.operators.requests import first_come
from tamerlake.session import checkpoint_dir, stored
from tamerlake.sources.lake import Lake
from tamerlake.sources.tables import GameTables

#: Besides the id, the columns of a table that must not repeat.
UNIQUE = {"species": ("name",), "player": ("playername", "email"), "guild": ("guildname", "tag")}
#: References that must be loaded before a row is; a player's guild is settled last.
REFERENCES = {
    "species": {},
    "player": {},
    "guild": {"leader": "player"},
    "owned_monsters": {"l_id": "species", "p_id": "player"},
    "player_ratings": {"p_id": "player"},
    "guild_ratings": {"g_id": "guild"},
}


def one_per_id(rows: DataFrame) -> DataFrame:
    """``rows`` with one of those that are equal in id; only ids and the rows that repeat one are shuffled."""
    repeated = stored(repeated_values(rows, "id"), "repeated-ids")
    copies = rows.join(repeated, "id", "left_semi").unionByName(rows.where("id is null")).dropDuplicates(["id"])
    return rows.where("id is not null").join(repeated, "id", "left_anti").unionByName(stored(copies, "copies"))


def unknown_references(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """The values of ``column`` that are no id of ``parents``."""
    known = parents.select(F.col("id").alias(column))
    return stored(rows.select(column).dropna().distinct().join(known, column, "left_anti"), f"unknown-{column}")


def judged(rows: DataFrame, refused: list[DataFrame]) -> DataFrame:
    """``rows`` with ``loads``: whether none of ``refused``, each a column of distinct values, has the row's value.

    A NULL in one of these columns refuses the row too.  What is refused is
    mostly few values, so the rows needn't be shuffled to meet them.
    """
    loads, columns = F.lit(True), rows.columns
    for i, values in enumerate(refused):
        (column,) = values.columns
        rows = rows.join(values.withColumn(f"_refused{i}", F.lit(True)), column, "left")
        loads = loads & F.col(column).isNotNull() & F.col(f"_refused{i}").isNull()
    return rows.select(*columns, loads.alias("loads"))


def clashing_ids(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Ids of the rows that, in ascending id, share a value with a row kept before them.

    Only rows that share a value with another one need an order; the rest stay.
    """
    shared = [rows.join(stored(repeated_values(rows, c), f"repeated-{c}"), c, "left_semi") for c in columns]
    names = F.col(columns[0]).alias("playername"), F.col(columns[-1]).alias("email")
    contested = reduce(DataFrame.union, shared).select(F.col("id").alias("seq"), "id", *names).distinct().checkpoint()
    return stored(contested.select("id").join(first_come(contested).select("id"), "id", "left_anti"), "clashing-ids")


def load_checked(lake: Lake, delivered: GameTables) -> DataFrame:
    """Load the six tables into ``lake``, each in ascending id after those that it refers to.

    A row is refused if it breaks a rule by itself, repeats a unique value of a
    loaded row, or refers to a row that isn't loaded.  Refused rows don't count
    against later ones.  Rows equal in id are copies and load once.  Players
    whose guild isn't loaded lose it.  The tables become visible together, with
    the refused rows as ``refused_<table>``.  Returns ``table_name``, ``id`` and
    ``outcome``: 'refused' or 'guild_cleared'.
    """
    spark = lake.spark
    checkpoint_dir(spark)
    broken = stored(check_not_null(delivered).union(check_domain(delivered)).union(check_length(delivered)), "broken")
    loaded: dict[str, DataFrame] = {}
    paths: dict[str, list[str]] = {}
    outcomes = []
    for name, rows in delivered.as_dict().items():
        once = one_per_id(rows)
        refused = [broken.where(F.col("table_name") == name).select("id").distinct()]
        refused += [unknown_references(once, column, loaded[parent]) for column, parent in REFERENCES[name].items()]
        if name in UNIQUE:
            refused.append(clashing_ids(judged(once, refused).where("loads"), UNIQUE[name]))
        decided = judged(once, refused)
        written = lake.write(name, decided.where("loads").select(*rows.columns))
        loaded[name] = spark.read.schema(rows.schema).parquet(written)
        left_out = lake.write(f"refused_{name}", decided.where("not loads").select(*rows.columns))
        paths |= {name: [written], f"refused_{name}": [left_out]}
        outcomes.append(
            spark.read.schema(rows.schema).parquet(*paths[f"refused_{name}"]).select(
                F.lit(name).alias("table_name"), "id", F.lit("refused").alias("outcome")
            )
        )
    unknown = unknown_references(loaded["player"], "guild", loaded["guild"]).withColumn("unknown", F.lit(True))
    members = loaded["player"].join(unknown, "guild", "left")
    settled = members.withColumn("guild", F.when(F.col("unknown").isNull(), F.col("guild"))).select(*delivered.player.columns)
    paths["player"] = [lake.write("player", settled)]
    lake.publish(replace=paths, note="loaded tables")
    cleared = members.where("unknown")
    outcomes.append(cleared.select(F.lit("player").alias("table_name"), "id", F.lit("guild_cleared").alias("outcome")))
    return reduce(DataFrame.union, outcomes)
