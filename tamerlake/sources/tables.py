"""Typed scans of the base tables and request batches.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
Columns are read with the declared schema, so Catalyst prunes the columns a
report does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields, replace

from pyspark.sql import DataFrame, SparkSession

from tamerlake.schema import BASE_SCHEMAS, REQUEST_SCHEMAS, schema_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one base table or request batch with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


@dataclass(frozen=True)
class GameTables:
    """One consistent snapshot of the six base tables."""

    species: DataFrame
    player: DataFrame
    guild: DataFrame
    owned_monsters: DataFrame
    player_ratings: DataFrame
    guild_ratings: DataFrame
    # Per-entity features already computed for this snapshot, by name.
    features: Mapping[str, DataFrame] = field(default_factory=dict)

    def with_tables(self, **changes: DataFrame) -> "GameTables":
        """A new snapshot with some tables replaced (and no stored features)."""
        return replace(self, features={}, **changes)

    def with_features(self, **computed: DataFrame) -> "GameTables":
        """The same snapshot with some features already computed."""
        return replace(self, features={**self.features, **computed})

    def feature(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A stored feature of this snapshot, or ``build()`` when none is stored."""
        return self.features[name] if name in self.features else build()

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if f.name != "features"}


def load_tables(spark: SparkSession, root: str) -> GameTables:
    """Read the six base tables found under ``root``."""
    return GameTables(**{name: read_table(spark, root, name) for name in BASE_SCHEMAS})


def load_requests(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a batch of requests (sign-ups, renames, deletions, closures, lookups)."""
    if name not in REQUEST_SCHEMAS:
        raise KeyError(f"unknown request batch {name!r}")
    return read_table(spark, root, name)
