"""A mixed log settled by Spark equals a replay of one request after the other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from comparing import sf_dir
from sequential import replay_log, replay_renames, replay_signups
from tamerlake.operators import requests as rq
from tamerlake.operators.request_log import LOOKUPS, REQUEST_TABLES, settle_log
from tamerlake.schema import BASE_SCHEMAS, REQUEST_SCHEMAS
from tamerlake.sources.tables import GameTables, load_requests, load_tables


def dicts(df):
    return [r.asDict() for r in df.collect()]


def assert_replayed(t, log, lookups):
    settled = settle_log(t, log, lookups)
    tables = {name: dicts(df) for name, df in t.as_dict().items()}
    want, players, guilds, owned = replay_log(tables, {k: dicts(v) for k, v in log.items()}, dicts(lookups))
    rows = settled.outcomes.collect()
    got = {(r["seq"], r["request"]): r["ok"] if r["answer"] is None else r["answer"] for r in rows}
    assert {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v} == {}
    assert len(rows) == len(want)
    order = lambda p: (p["id"] is None, p["id"])
    assert sorted(dicts(settled.player), key=order) == sorted(players, key=order)
    assert {g["id"]: g for g in dicts(settled.guild)} == guilds
    copies = dicts(settled.owned_monsters)
    assert Counter((o["p_id"], o["l_id"]) for o in copies) == Counter(owned)
    stored = {o["id"] for o in tables["owned_monsters"]}
    added = [o["id"] for o in copies if o["id"] not in stored]
    assert len(added) == len(set(added)) and min(added, default=1 << 62) > max(stored)
    return want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_log_matches_replay(spark, folder):
    root = sf_dir(folder)
    log = {kind: load_requests(spark, root, table) for kind, table in REQUEST_TABLES.items()}
    assert_replayed(load_tables(spark, root), log, load_requests(spark, root, LOOKUPS))


@pytest.mark.parametrize("seed", range(3))
def test_crowded_log_matches_replay(spark, seed):
    """Made-up requests over few ids and names, so that nearly all of them depend on others."""
    draw = random.Random(seed)
    some = lambda values: draw.choice([*values, *values, None])
    ids, names, guild_names = range(1, 12), "abcdefgh", "STUVWX"
    tables = {
        "species": [(1, "s", "Fire", None, 3)],
        "player": [(i, f"{names[i % 8]}", f"m{i}", "KOR", 5, 5, 5, 5, 15, some(range(1, 5))) for i in range(1, 7)],
        "guild": [(i, guild_names[i % 4], f"t{i}", draw.choice(ids)) for i in range(1, 7)],
        "owned_monsters": [(i, 1, draw.choice(ids), True, False) for i in range(1, 20)],
        "player_ratings": [(1, 2, 9, 2021, 5, 5)],
        "guild_ratings": [(1, 3, 9, 2021, 5, 5)],
    }
    t = GameTables(**{n: spark.createDataFrame(rows, BASE_SCHEMAS[n]) for n, rows in tables.items()})
    rows = {table: [] for table in (*REQUEST_TABLES.values(), LOOKUPS)}
    for seq in range(150):
        table = draw.choice([*rows])
        rows[table].append({
            "player_signups": (seq, some(ids), some(names), f"m{draw.randint(1, 15)}", draw.choice(["KOR", "usa"]), None),
            "guild_renames": (seq, some(guild_names), some(guild_names), None),
            "guild_deletions": (seq, some(guild_names), None),
            "account_closures": (seq, some(ids), None),
            "copy_grants": (seq, ["l_id", "p_id", draw.choice(["fav", "x"])], some([1, 1, 2]), some(ids), True, some([True]), None),
            LOOKUPS: (seq, draw.choice(["members", "profile", "other"]), some(ids), some(range(1, 7))),
        }[table])
    frames = {table: spark.createDataFrame(r, REQUEST_SCHEMAS[table]) for table, r in rows.items()}
    want = assert_replayed(t, {kind: frames[table] for kind, table in REQUEST_TABLES.items()}, frames[LOOKUPS])
    assert {kind for (_, kind), ok in want.items() if ok is True} >= {"signup", "closure", "grant"}


def test_long_chains_and_missing_keys_end(spark):
    """Made-up sign-ups and renames: each depends on the one before it, and some lack a key."""
    signups = [(i, i // 2, f"n{(i + 1) // 2}", f"e{i}", "FRA", None) for i in range(1000)]
    signups += [(2000, None, "x", "y", "FRA", None), (2001, 5000, None, "y", "FRA", None), (2002, 5001, "x", None, "FRA", None)]
    requests = spark.createDataFrame(signups, REQUEST_SCHEMAS["player_signups"])
    outcomes, accepted = rq.settle_signups(spark.createDataFrame([], BASE_SCHEMAS["player"]), requests)
    want = replay_signups([], dicts(requests.dropna(subset=["id", "playername", "email"])))
    assert {r["seq"]: r["ok"] for r in outcomes.collect()} == want | {2000: False, 2001: False, 2002: False}
    assert accepted.count() == sum(want.values())

    guild = spark.createDataFrame([(1, "g0", "t", 1), (2, "other", "u", 2)], BASE_SCHEMAS["guild"])
    renames = [(i, f"g{i}", f"g{i + 1}", None) for i in range(1000)] + [(2000, None, "x", None), (2001, "other", None, None)]
    requests = spark.createDataFrame(renames, REQUEST_SCHEMAS["guild_renames"])
    outcomes, renamed = rq.rename_guilds(guild, requests)
    want, names = replay_renames(dicts(guild), dicts(requests.where("seq < 2000")))
    assert {r["seq"]: r["ok"] for r in outcomes.collect()} == want | {2000: False, 2001: False}
    assert {r["id"]: r["guildname"] for r in renamed.collect()} == names
