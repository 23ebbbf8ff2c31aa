"""Request batches settled by Spark equal a one-by-one replay."""

from __future__ import annotations

import pytest

from comparing import sf_dir
from sequential import replay_closures, replay_deletions, replay_renames, replay_signups
from tamerlake.operators import requests as rq
from tamerlake.sources.tables import load_requests, load_tables


def dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register_players_matches_replay(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    signups = load_requests(spark, sf_dir(folder), "player_signups")
    outcomes, new_player = rq.register_players(t.player, signups)
    want = replay_signups(dicts(t.player), dicts(signups))
    got = {r["seq"]: r["ok"] for r in outcomes.collect()}
    assert got == want
    assert new_player.count() == t.player.count() + sum(want.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rename_guilds_matches_replay(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    renames = load_requests(spark, sf_dir(folder), "guild_renames")
    outcomes, new_guild = rq.rename_guilds(t.guild, renames)
    want, names = replay_renames(dicts(t.guild), dicts(renames))
    assert {r["seq"]: r["ok"] for r in outcomes.collect()} == want
    assert {r["id"]: r["guildname"] for r in new_guild.collect()} == names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delete_guilds_matches_replay(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    deletions = load_requests(spark, sf_dir(folder), "guild_deletions")
    outcomes, new_guild, new_player = rq.delete_guilds(t.guild, t.guild_ratings, t.player, deletions)
    want, alive, member_of = replay_deletions(
        dicts(t.guild), dicts(t.guild_ratings), dicts(t.player), dicts(deletions)
    )
    assert {r["seq"]: r["ok"] for r in outcomes.collect()} == want
    assert {r["id"] for r in new_guild.collect()} == set(alive)
    assert {r["id"]: r["guild"] for r in new_player.collect()} == member_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_close_accounts_matches_replay(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    closures = load_requests(spark, sf_dir(folder), "account_closures")
    outcomes, new_player, new_owned = rq.close_accounts(
        t.player, t.guild, t.player_ratings, t.owned_monsters, closures
    )
    want, alive, copies = replay_closures(
        dicts(t.player), dicts(t.guild), dicts(t.player_ratings), dicts(t.owned_monsters), dicts(closures)
    )
    assert {r["seq"]: r["ok"] for r in outcomes.collect()} == want
    assert {r["id"] for r in new_player.collect()} == alive
    assert {r["id"] for r in new_owned.select("id").collect()} == copies


def _rows(spark, ddl, rows):
    return spark.createDataFrame(rows, ddl)


def test_signup_chain_unblocks_later_requests(spark):
    # Made-up players and requests: a rejected request frees its keys for later ones.
    player = _rows(
        spark,
        "id BIGINT, playername STRING, email STRING, country_code STRING, coins INT, rolls INT, "
        "wins INT, losses INT, total_battles INT, guild BIGINT",
        [(1, "p1", "p1@x", "KOR", 0, 0, 0, 0, 0, None)],
    )
    ddl = "seq BIGINT, id BIGINT, playername STRING, email STRING, country_code STRING, requested_at TIMESTAMP"
    signups = _rows(
        spark,
        ddl,
        [
            (1, 8, "p8", "a@x", "FRA", None),
            (2, 9, "p8", "b@x", "FRA", None),
            (3, 9, "p9", "b@x", "FRA", None),
            (4, 1, "q", "c@x", "FRA", None),
            (5, 11, "r", "d@x", "Fra", None),
            (6, 12, "s", "e@x", None, None),
            (7, 13, "t", "f@x", "12$", None),
            (8, 13, "t", "f@x", "12$", None),
        ],
    )
    outcomes, _ = rq.register_players(player, signups)
    got = {r["seq"]: r["ok"] for r in outcomes.collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False, 7: True, 8: False}


def test_rename_chain_and_swap(spark):
    # Made-up guilds: A->B then B->C chains; renaming to the same name fails.
    guild = _rows(
        spark,
        "id BIGINT, guildname STRING, tag STRING, leader BIGINT",
        [(1, "A", "a", 1), (2, "X", "x", 2), (3, "Y", "y", 3)],
    )
    renames = _rows(
        spark,
        "seq BIGINT, old_name STRING, new_name STRING, requested_at TIMESTAMP",
        [
            (1, "A", "B", None),
            (2, "B", "C", None),
            (3, "X", "X", None),
            (4, "Y", "A", None),
            (5, "C", "Y", None),
            (6, "Gone", "Z", None),
            (7, "A", "Y", None),
        ],
    )
    outcomes, new_guild = rq.rename_guilds(guild, renames)
    got = {r["seq"]: r["ok"] for r in outcomes.collect()}
    assert got == {1: True, 2: True, 3: False, 4: True, 5: True, 6: False, 7: False}
    assert {r["id"]: r["guildname"] for r in new_guild.collect()} == {1: "Y", 2: "X", 3: "A"}
