"""Histories of known ratings, standings and linked accounts against plain versions.

All names, emails and ratings in the small tables are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from comparing import sf_dir
from tamerlake.operators import known_ratings, standings
from tamerlake.operators.identities import duplicate_accounts, with_likely_neighbours
from tamerlake.operators.turning_points import guild_turning_points, level_stretches
from tamerlake.plans.summaries import player_summary
from tamerlake.schema import schema_of
from tamerlake.sources.tables import load_tables, read_table


def tuples(df):
    return [tuple(r) for r in df.collect()]


def newest_per_month(rows, key):
    """{(entity, year, month): row} of the calendar months, highest id first."""
    newest = {}
    for r in sorted(rows, key=lambda r: r["id"]):
        if 1 <= r["month"] <= 12:
            newest[r[key], r["year"], r["month"]] = r
    return newest


# ------------------------------------------------------------ known ratings
def known_plainly(deliveries, p_id, moment):
    arrived = [
        (d["year"], d["month"], d["delivered_at"], d["delivery_id"], d["all_time_rating"])
        for d in deliveries
        if d["p_id"] == p_id and 1 <= d["month"] <= 12 and d["delivered_at"] <= moment
    ]
    return max(arrived)[3:] if arrived else (None, None)


@pytest.fixture(scope="module")
def feed(spark):
    """Few players and moments, so that corrections, ties and repeats are common."""
    draw, start = random.Random(5), datetime(2021, 9, 1)
    rows = [
        (i, draw.randrange(6), draw.choice([7, 8, 9, 13]), 2021, 0, draw.randrange(900, 1000), start + timedelta(hours=draw.randrange(30)))
        for i in range(160)
    ]
    return spark.createDataFrame(rows + rows[:20], schema_of("rating_deliveries"))


def test_versions_give_the_leaderboard_of_any_moment(feed):
    deliveries, versions = feed.collect(), known_ratings.rating_versions(feed)
    rows = versions.collect()
    assert len({r["delivery_id"] for r in rows}) == len(rows)
    periods = defaultdict(list)
    for r in rows:
        periods[r["p_id"]].append((r["known_from"], r["known_until"]))
    for spans in periods.values():
        spans.sort()
        assert [until for _, until in spans] == [begin for begin, _ in spans[1:]] + [None]
    for hour in (-1, 0, 7, 29, 100):
        moment = datetime(2021, 9, 1) + timedelta(hours=hour)
        want = {p: known_plainly(deliveries, p, moment)[1] for p in range(6)}
        got = dict(tuples(known_ratings.leaderboard_at(versions, moment)))
        assert got == {p: rating for p, rating in want.items() if rating is not None}


def test_requests_see_the_rating_known_at_their_moment(spark, feed):
    draw = random.Random(6)
    asked = [(i, draw.choice([None, *range(8)]), datetime(2021, 9, 1) + timedelta(hours=draw.randrange(-2, 32))) for i in range(80)]
    requests = spark.createDataFrame(asked, "seq long, p_id long, requested_at timestamp")
    deliveries = feed.collect()
    got = tuples(known_ratings.ratings_when_asked(requests, feed))
    assert sorted(got) == [(*row, *known_plainly(deliveries, *row[1:])) for row in asked]


def test_delivered_feed_has_periods_without_gaps(spark):
    versions = known_ratings.rating_versions(read_table(spark, sf_dir("odd"), "rating_deliveries")).collect()
    starts = {(r["p_id"], r["known_from"]) for r in versions}
    assert versions and len(starts) == len(versions)
    assert all(r["known_until"] is None or (r["p_id"], r["known_until"]) in starts for r in versions)


# ---------------------------------------------------------------- standings
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_leaderboard_moves(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    known = {r["id"] for r in t.player.select("id").collect()}
    rated = {k: r["all_time_rating"] for k, r in newest_per_month(t.player_ratings.collect(), "p_id").items() if k[0] in known}
    months = defaultdict(list)
    for (_, year, month), rating in rated.items():
        months[year, month].append(rating)
    place = {k: 1 + sum(other > rating for other in months[k[1:]]) for k, rating in rated.items()}
    want = set()
    for (p_id, year, month), rating in rated.items():
        before = place.get((p_id, year - (month == 1), (month - 2) % 12 + 1))
        own = place[p_id, year, month]
        want.add((p_id, year, month, rating, own, None if before is None else before - own))
    got = tuples(standings.leaderboard_moves(t.player, t.player_ratings))
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_percentiles_stay_within_one_percent_of_the_ranks(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    country = {r["id"]: r["country_code"] for r in t.player.collect()}
    ratings = defaultdict(list)
    for (p_id, year, month), r in newest_per_month(t.player_ratings.collect(), "p_id").items():
        if p_id in country and r["monthly_rating"] > 0:
            for period in (f"{year}-{month:02}", str(year), "all"):
                ratings[country[p_id], period].append(r["monthly_rating"])
    got = standings.country_rating_percentiles(t.player, t.player_ratings).collect()
    assert {(r["country_code"], r["period"]): r["ratings"] for r in got} == {k: len(v) for k, v in ratings.items()}
    for r in got:
        own = np.array(ratings[r["country_code"], r["period"]])
        for q, value in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert value in own and (own < value).mean() <= q + 0.01 and (own <= value).mean() >= q - 0.01


def beaten_plainly(row, rows):
    return any(all(a >= b for a, b in zip(o, row)) and o != row for o in rows)


@pytest.mark.parametrize("tile", [3, 4096])
def test_unbeaten_players(spark, monkeypatch, tile):
    monkeypatch.setattr(standings, "TILE_PLAYERS", tile)
    t = load_tables(spark, sf_dir("odd"))
    wins = dict(tuples(t.player.select("id", "wins")))
    low = float("-inf")
    scores = {
        r["p_id"]: tuple(low if v is None else v for v in (wins[r["p_id"]], r["player_wr"], r["latest_all_time_rating"]))
        for r in player_summary(t).collect()
    }
    different = set(scores.values())
    best = {row for row in different if not beaten_plainly(row, different)}
    got = [r["p_id"] for r in standings.unbeaten_players(t.player, t.player_ratings).collect()]
    assert sorted(got) == sorted(p for p, row in scores.items() if row in best)


def test_unbeaten_keeps_every_trade_off():
    draw = np.random.default_rng(3)
    points = draw.integers(0, 6, (300, 3)).astype(float)
    different = {tuple(p) for p in points}
    assert {tuple(p) for p in standings.unbeaten(points)} == {p for p in different if not beaten_plainly(p, different)}
    assert len(standings.unbeaten(np.empty((0, 3)))) == 0


# ----------------------------------------------------------- turning points
def cheapest_cut(ratings, stretch_cost):
    """Tries every cut; whole-number costs for series whose length divides 12."""
    def cost(part):
        return 12 * (sum(r * r for r in part) + stretch_cost) - 12 * sum(part) ** 2 // len(part)

    options = []
    for k in range(len(ratings)):
        for marks in combinations(range(1, len(ratings)), k):
            ends = [0, *marks, len(ratings)]
            parts = [ratings[a:b] for a, b in zip(ends, ends[1:])]
            options.append((sum(map(cost, parts)), len(parts), [-len(p) for p in parts]))
    return [-size for size in min(options)[2]]


def test_level_stretches_are_the_cheapest_cut():
    draw = random.Random(8)
    for _ in range(150):
        ratings = [12 * draw.choice([10, 20, 30]) for _ in range(draw.randrange(1, 5))]
        cut = level_stretches(ratings, draw_cost := draw.choice([0, 7200, 14400, 50000]))
        assert [months for _, months in cut] == cheapest_cut(ratings, draw_cost)
    assert level_stretches([1000] * 6 + [2000] * 6, 50_000) == [(0, 6), (6, 6)]


def test_turning_points_cover_every_rated_month(spark):
    t = load_tables(spark, sf_dir("odd"))
    series = defaultdict(list)
    for (g_id, year, month), r in sorted(newest_per_month(t.guild_ratings.collect(), "g_id").items()):
        if r["monthly_rating"] > 0:
            series[g_id].append((year, month, r["monthly_rating"]))
    want = []
    for g_id, entries in series.items():
        for n, (start, months) in enumerate(level_stretches([e[2] for e in entries], 50_000), 1):
            own = entries[start : start + months]
            want.append((g_id, n, *own[0][:2], *own[-1][:2], months, sum(e[2] for e in own) / months))
    assert sorted(tuples(guild_turning_points(t.guild_ratings))) == sorted(want)


# ---------------------------------------------------------- linked accounts
def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def people_plainly(rows):
    group = {r[0]: r[0] for r in rows}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    compared = [(r[0], *(v and v.strip(" ").lower() for v in r[1:])) for r in rows]
    for a, b in combinations(compared, 2):
        if any(x is not None and y is not None and one_edit(x, y) for x, y in zip(a[1:], b[1:])):
            one, two = sorted((top(a[0]), top(b[0])))
            group[two] = one
    sizes = Counter(map(top, group))
    return sorted((p, top(p), sizes[top(p)]) for p in group if sizes[top(p)] > 1)


def test_duplicate_accounts_on_short_names(spark):
    draw = random.Random(4)

    def word(length):
        return "".join(draw.choice("abcÉ😀") for _ in range(length))

    rows = [(i, word(draw.randrange(4, 8)), word(9)) for i in range(150)]
    rows += [(200, "", None), (201, " x ", "only@one"), (202, None, None), (203, "Mira", "m@a"), (204, " mira", "far@off"), (205, "lone name", "Far@of")]
    players = spark.createDataFrame(rows, "id long, playername string, email string")
    assert sorted(tuples(duplicate_accounts(players))) == people_plainly(rows)


def test_duplicate_accounts_on_tables(spark):
    player = load_tables(spark, sf_dir("sf0.001")).player
    rows = sorted(set(tuples(player.select("id", "playername", "email"))), key=lambda r: r[0])
    assert sorted(tuples(duplicate_accounts(player))) == people_plainly(rows)


def test_only_texts_with_a_likely_neighbour_are_compared(spark):
    """Texts of all lengths with a neighbour stay, and those far from all others go."""
    draw = random.Random(5)
    words = {"".join(draw.choices("abc", k=n)) for n in range(12) for _ in range(20)}
    near = {w for pair in combinations(words, 2) if one_edit(*pair) for w in pair}
    lone = {"".join(draw.choices("defghijklmnop", k=20)) for _ in range(300)}
    values = spark.createDataFrame(list(enumerate(sorted(words | lone))), "node long, value string")
    kept = {r["value"] for r in with_likely_neighbours(values).collect()}
    assert near <= kept and not kept & lone
