"""Hand-checked answers on the seven-player fixture, row order included."""

from __future__ import annotations

import pytest

from fixture import PLAYER_RATINGS, game, player_rows, PLAYERS
from tamerlake.operators import lookups, quality, reports
from tamerlake.operators import requests as rq


@pytest.fixture(scope="module")
def t(spark):
    return game(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_player_segments(t):
    got = rows(reports.player_segments(t), "p_id", "classification")
    assert got == [
        (1, "whale--hoarder"), (2, "--"), (3, "-lucky-"), (4, "--"),
        (5, "--hoarder"), (6, "whale--"), (7, "--"),
    ]


def test_player_segments_per_month(t):
    got = dict(rows(reports.player_segments_per_month(t), "p_id", "classification"))
    # Player 1: 2 active months, 100 rolls is not above 99 * 2; 10000 coins not above 9999 * 2.
    assert got[1] == "--"
    assert got[5] == "--hoarder"
    assert got[6] == "--"


def test_element_popularity(t):
    got = rows(reports.element_popularity(t), "element", "popularity_count")
    assert got == [
        ("Earth", 4), ("Fire", 2), ("Air", 1), ("Ice", 1), ("Water", 1),
        ("Dark", 0), ("Electric", 0), ("Light", 0),
    ]


def test_incomplete_battle_rate_both_readings(t):
    truncated = reports.incomplete_battle_rate(t).first()[0]
    exact = reports.incomplete_battle_rate(t, truncate=False).first()[0]
    assert truncated == pytest.approx(13 / 7, rel=1e-6)
    assert exact == pytest.approx(13.5 / 7, rel=1e-6)


def test_monster_popularity_order(t):
    assert rows(reports.monster_popularity(t), "id", "popularity_count") == [(2, 2), (3, 2), (4, 1), (1, 1)]


def test_consistent_players_spread_below_fifty(t):
    assert rows(reports.consistent_players(t), "p_id", "min_mr", "max_mr") == [(2, 2000, 2049)]


def test_guild_tiers(t):
    got = rows(reports.guild_tiers(t), "g_id", "size", "classification")
    assert got == [(10, "small", "average"), (20, "small", "casual"), (30, "small", "new")]


def test_country_retention(t):
    assert rows(reports.country_retention(t), "country_code", "player_retention") == [("USA", 7.5), ("KOR", 1.5)]


def test_win_rates_order_and_nulls(t):
    got = rows(reports.win_rates(t), "p_id", "player_wr", "guild_aggregate_wr")
    assert got == [
        (6, 0.75, 0.75), (1, 0.75, 0.5625), (5, 0.5, 0.5625), (2, 0.25, 0.5625),
        (3, None, 0.75), (7, None, None),
    ]


def test_top_guild_countries_keeps_ties(t):
    got = rows(reports.top_guild_countries(t), "g_id", "country_pcount", "total_pcount", "country_code")
    assert got == [(10, 2, 3, "KOR"), (20, 1, 2, "CAN"), (20, 1, 2, "USA")]


def test_guild_veteranness_both_readings(t):
    truncated = rows(reports.guild_veteranness(t), "g_id", "avg_veteranness")
    exact = dict(rows(reports.guild_veteranness(t, truncate=False), "g_id", "avg_veteranness"))
    assert [g for g, _ in truncated] == [10, 20]
    assert dict(truncated)[10] == pytest.approx(1 / 3, rel=1e-6)
    assert dict(truncated)[20] == 0
    assert exact[10] == pytest.approx(4 / 9, rel=1e-6)
    assert exact[20] == pytest.approx(1 / 6, rel=1e-6)


def test_rating_leaderboard_uses_latest_row(t):
    got = rows(lookups.rating_leaderboard(t.player, t.player_ratings), "playername", "all_time_rating")
    assert got == [("p6", 2100), ("p2", 2000), ("p1", 1515), ("p5", 900), ("p4", 0)]


def test_leaderboard_string(t):
    got = lookups.leaderboard_string(t.player, t.player_ratings, pieces=3).first()[0]
    assert got == "p6:2100:p2:2000:p1:1515:p5:900:p4:0:"


def test_leaderboard_string_empty(spark):
    empty = game(spark, player_ratings=[])
    assert lookups.leaderboard_string(empty.player, empty.player_ratings).first()[0] == ""


def test_extract_cohort(t):
    assert [r["id"] for r in lookups.extract_cohort(t).collect()] == [1, 5]


def test_member_count_and_profile_lookups(spark, t):
    asked = spark.createDataFrame(
        [(1, "members", None, 10), (2, "members", None, 99), (3, "profile", 4, None), (4, "profile", 99, None),
         (5, "members", None, None)],
        "seq BIGINT, kind STRING, p_id BIGINT, g_id BIGINT",
    )
    assert rows(lookups.guild_member_counts(asked, t.player).orderBy("seq"), "seq", "members") == [
        (1, 3), (2, -1), (5, -1)
    ]
    assert rows(lookups.player_profiles(asked, t.player).orderBy("seq"), "profile") == [
        ("4:p4:p4@example.com:MEX:50000:500:5:0:7:",), ("",)
    ]


def _requests(spark, ddl, values):
    return spark.createDataFrame(values, ddl)


def test_renames_in_call_order(spark, t):
    renames = _requests(
        spark,
        "seq BIGINT, old_name STRING, new_name STRING, requested_at TIMESTAMP",
        [(1, "North", "South", None), (2, "Fresh", "North", None), (3, "South", "South", None), (4, "Gone", "X", None)],
    )
    outcomes, guild = rq.rename_guilds(t.guild, renames)
    assert rows(outcomes.orderBy("seq"), "ok") == [(True,), (True,), (False,), (False,)]
    assert dict(rows(guild, "id", "guildname")) == {10: "Squid Game", 20: "South", 30: "North"}


def test_deletions_refuse_rated_guilds(spark, t):
    deletions = _requests(
        spark, "seq BIGINT, guildname STRING, requested_at TIMESTAMP",
        [(1, "North", None), (2, "Fresh", None), (3, "Fresh", None)],
    )
    outcomes, guild, player = rq.delete_guilds(t.guild, t.guild_ratings, t.player, deletions)
    assert rows(outcomes.orderBy("seq"), "ok") == [(False,), (True,), (False,)]
    assert sorted(r["id"] for r in guild.collect()) == [10, 20]
    assert dict(rows(player, "id", "guild"))[7] is None


def test_closure_refused_for_a_leader(spark, t):
    closures = _requests(spark, "seq BIGINT, p_id BIGINT, requested_at TIMESTAMP", [(1, 3, None)])
    outcomes, player, owned = rq.close_accounts(t.player, t.guild, t.player_ratings, t.owned_monsters, closures)
    assert rows(outcomes, "ok") == [(False,)]
    assert 6 in [r["id"] for r in owned.collect()]


def test_closure_cascades_to_inventory(spark):
    without_row_3 = [r for r in PLAYER_RATINGS if r[0] != 3]
    t = game(spark, player_ratings=without_row_3)
    closures = _requests(spark, "seq BIGINT, p_id BIGINT, requested_at TIMESTAMP", [(1, 4, None), (2, 4, None)])
    outcomes, player, owned = rq.close_accounts(t.player, t.guild, t.player_ratings, t.owned_monsters, closures)
    assert rows(outcomes.orderBy("seq"), "ok") == [(True,), (False,)]
    assert 4 not in [r["id"] for r in player.collect()]
    assert 7 not in [r["id"] for r in owned.collect()]


def test_signups_in_call_order(spark, t):
    signups = _requests(
        spark,
        "seq BIGINT, id BIGINT, playername STRING, email STRING, country_code STRING, requested_at TIMESTAMP",
        [(1, 8, "p8", "a@x", "FRA", None), (2, 9, "p8", "b@x", "FRA", None), (3, 9, "p9", "b@x", "FRA", None),
         (4, 1, "q", "c@x", "FRA", None), (5, 11, "r", "d@x", "Fra", None)],
    )
    outcomes, player = rq.register_players(t.player, signups)
    assert rows(outcomes.orderBy("seq"), "ok") == [(True,), (False,), (True,), (False,), (False,)]
    added = {r["id"]: r for r in player.collect() if r["id"] in (8, 9)}
    assert added[8]["coins"] == 0 and added[8]["guild"] is None


def test_dirty_rows_are_each_found(spark):
    players = player_rows([
        (p[0], None if p[0] == 5 else p[1], *p[2:6], 3 if p[0] == 6 else p[6], p[7]) for p in PLAYERS
    ])
    players = [(r[0], r[1], "p1@example.com" if r[0] == 2 else r[2], *r[3:]) for r in players]
    t = game(
        spark,
        player=players,
        species=[(1, "Drip", "Water", None, 6), (2, "Cinder", "Fire", "Fire", 5),
                 (3, "Boulder", "Earth", None, 4), (4, "Gale", "Air", "Ice", 5), (5, "Shade", "Dark", None, 3)],
        guild=[(10, "Squid Game", "SQUID", 1), (20, "North", "NORTHS", 3), (30, "Fresh", "NEW", 4)],
        owned_monsters=[(8, 99, 5, True, False)] + [r for r in game(spark).owned_monsters.collect() if r[0] != 8],
    )
    found = {tuple(r) for r in quality.data_quality_report(t).collect()}
    expected = {
        ("check_unique", "player", "email", 1), ("check_unique", "player", "email", 2),
        ("check_not_null", "player", "country_code", 5),
        ("check_domain", "species", "rarity", 1), ("check_domain", "species", "elements_differ", 2),
        ("check_length", "guild", "tag", 20),
        ("check_foreign_keys", "owned_monsters", "l_id", 8),
        ("check_invariants", "guild", "leader_is_member", 30),
        ("check_invariants", "player", "results_within_battles", 6),
    }
    assert expected <= found
    # A NULL second element and a NULL guild are not violations.
    assert not any(r[2] == "element2" for r in found)
    assert ("check_foreign_keys", "player", "guild", 4) not in found
