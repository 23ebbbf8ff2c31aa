"""A hand-made seven-player game, small enough to check every answer by hand.

All names, emails and numbers are made up for the tests.
"""

from __future__ import annotations

from tamerlake.schema import BASE_SCHEMAS
from tamerlake.sources.tables import GameTables

PLAYERS = [
    # id, country, coins, rolls, wins, losses, battles, guild
    (1, "KOR", 10000, 100, 6, 2, 15, 10),
    (2, "USA", 9999, 20, 1, 3, 4, 10),
    (3, "CAN", 0, 0, 0, 0, 3, 20),
    (4, "MEX", 50000, 500, 5, 0, 7, None),
    (5, "KOR", 10000, 99, 2, 2, 9, 10),
    (6, "USA", 0, 100, 3, 1, 4, 20),
    (7, "JPN", 0, 0, 0, 0, 0, 30),
]

GUILDS = [(10, "Squid Game", "SQUID", 1), (20, "North", "NRTH", 3), (30, "Fresh", "NEW", 7)]

SPECIES = [
    (1, "Drip", "Water", None, 3),
    (2, "Cinder", "Fire", "Earth", 5),
    (3, "Boulder", "Earth", None, 4),
    (4, "Gale", "Air", "Ice", 5),
    (5, "Shade", "Dark", None, 3),
]

OWNED = [
    (1, 2, 1, True, False), (2, 2, 1, False, True), (3, 3, 1, True, False),
    (4, 2, 2, True, True), (5, 1, 2, False, True), (6, 4, 3, False, True),
    (7, 5, 4, False, False), (8, 3, 5, True, False),
]

PLAYER_RATINGS = [
    (1, 1, 8, 2021, 1200, 1500), (2, 1, 9, 2021, 1205, 1515),
    (3, 4, 9, 2021, 0, 0), (4, 5, 8, 2021, 900, 900),
    (5, 6, 8, 2021, 2000, 2100), (6, 6, 9, 2021, 2050, 2100),
    (7, 2, 9, 2020, 500, 1900), (8, 2, 10, 2020, 500, 1900),
    (9, 2, 11, 2020, 500, 1900), (10, 2, 12, 2020, 500, 1900),
    (11, 2, 1, 2021, 500, 1900), (12, 2, 2, 2021, 500, 1900),
    (13, 2, 3, 2021, 500, 1900), (14, 2, 4, 2021, 2000, 2000),
    (15, 2, 5, 2021, 2010, 2000), (16, 2, 6, 2021, 2020, 2000),
    (17, 2, 7, 2021, 2030, 2000), (18, 2, 8, 2021, 2040, 2000),
    (19, 2, 9, 2021, 2049, 2000),
]

GUILD_RATINGS = [(1, 10, 12, 2020, 1700, 1700), (2, 10, 9, 2021, 1100, 1000), (3, 20, 9, 2021, 1300, 999)]


def player_rows(players=PLAYERS):
    return [
        (pid, f"p{pid}", f"p{pid}@example.com", country, coins, rolls, wins, losses, battles, guild)
        for pid, country, coins, rolls, wins, losses, battles, guild in players
    ]


def game(spark, **overrides) -> GameTables:
    rows = {
        "species": SPECIES,
        "player": player_rows(),
        "guild": GUILDS,
        "owned_monsters": OWNED,
        "player_ratings": PLAYER_RATINGS,
        "guild_ratings": GUILD_RATINGS,
    }
    rows.update(overrides)
    return GameTables(**{name: spark.createDataFrame(rows[name], BASE_SCHEMAS[name]) for name in BASE_SCHEMAS})
