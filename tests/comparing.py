"""Test data folders, DuckDB views of the tables and row comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "species", "player", "guild", "owned_monsters", "player_ratings", "guild_ratings",
    "player_signups", "guild_renames", "guild_deletions", "account_closures", "lookup_requests",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    """A scale-factor folder ('sf0.001', 'sf0.01', 'sf0.1') or the dirty copy ('odd')."""
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frames(con, frames: dict) -> duckdb.DuckDBPyConnection:
    """Register pandas frames as DuckDB views (for hand-built inputs)."""
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con


def _norm(v):
    """Sort key of a value: NULL first, floats rounded so both sides sort alike."""
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return (1, float(f"{v:.5g}"))
    return (1, v)


def _key(row):
    return tuple(_norm(x) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-5, abs_tol=1e-6)
    return a == b


def rows_of_spark(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str):
    return sorted((tuple(r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_row_lists(got, want):
    got = sorted(got, key=_key)
    want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (
            f"first difference: {g} != {w}"
        )


def assert_same_rows(df, con, sql: str):
    assert_same_row_lists(rows_of_spark(df), rows_of_duck(con, sql))
