"""Deleting parent rows with the referential actions the schema declares.

Each foreign key names what happens to child rows when a parent row goes:
RESTRICT refuses the delete while any child refers to the parent, CASCADE
removes the children, SET NULL clears their reference.  ``delete_rows`` checks
every RESTRICT first, so a refused delete changes no row anywhere, then
applies CASCADE and SET NULL to the allowed ids.  All steps are joins against
the (distinct) requested ids, so no table is scanned more than once per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamerlake.sources.tables import GameTables

# (child table, child column, parent table) -> action on parent delete.
ON_DELETE: dict[tuple[str, str, str], str] = {
    ("guild", "leader", "player"): "restrict",
    ("player", "guild", "guild"): "set_null",
    ("owned_monsters", "l_id", "species"): "restrict",
    ("owned_monsters", "p_id", "player"): "cascade",
    ("player_ratings", "p_id", "player"): "restrict",
    ("guild_ratings", "g_id", "guild"): "restrict",
}


def referenced(t: GameTables, table: str, ids: DataFrame) -> DataFrame:
    """Ids of ``table`` that a RESTRICT foreign key still refers to."""
    tables = t.as_dict()
    asked = ids.select("id").distinct()
    hits = [
        asked.join(tables[child].select(F.col(column).alias("id")), "id", "left_semi")
        for (child, column, parent), action in ON_DELETE.items()
        if parent == table and action == "restrict"
    ]
    if not hits:
        return asked.limit(0)
    return reduce(DataFrame.union, hits).distinct()


def delete_rows(t: GameTables, table: str, ids: DataFrame) -> tuple[DataFrame, DataFrame, GameTables]:
    """Delete the rows of ``table`` whose id is in ``ids``, honouring ON_DELETE.

    Returns (deleted ids, refused ids, new snapshot).  Ids matching no row are
    in neither list.  Cascades go one level deep, which covers this schema: the
    cascaded inventory rows are nobody's parent.
    """
    tables = t.as_dict()
    existing = tables[table].select("id")
    asked = ids.select("id").distinct().join(existing, "id", "left_semi")
    refused = referenced(t, table, asked)
    allowed = asked.join(refused, "id", "left_anti")
    new = {table: tables[table].join(allowed, "id", "left_anti")}
    for (child, column, parent), action in ON_DELETE.items():
        if parent != table:
            continue
        gone = allowed.select(F.col("id").alias(column))
        if action == "cascade":
            new[child] = tables[child].join(gone, column, "left_anti").select(*tables[child].columns)
        elif action == "set_null":
            flagged = tables[child].join(gone.withColumn("_gone", F.lit(True)), column, "left")
            new[child] = flagged.select(
                *[
                    F.when(F.col("_gone"), F.lit(None).cast(tables[child].schema[c].dataType))
                    .otherwise(F.col(c))
                    .alias(c)
                    if c == column
                    else F.col(c)
                    for c in tables[child].columns
                ]
            )
    return allowed, refused, t.with_tables(**new)
