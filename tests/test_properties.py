"""Generated request batches settle exactly as a one-by-one replay would."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixture import game
from sequential import replay_renames, replay_signups
from tamerlake.operators import reports
from tamerlake.operators import requests as rq

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up keys drawn from tiny pools, so requests clash with each other and
# with the existing players p1..p7 often.
signup = st.tuples(
    st.integers(min_value=1, max_value=12),
    st.sampled_from(["p1", "p8", "p9", "q", "r"]),
    st.sampled_from(["p2@example.com", "a@x", "b@x", "c@x"]),
    st.sampled_from(["FRA", "Fra", "12$", " CA", "US", None]),
)


@SETTINGS
@given(st.lists(signup, min_size=1, max_size=14))
def test_signups_equal_replay(spark, batch):
    t = game(spark)
    rows = [(seq, pid, name, email, code, None) for seq, (pid, name, email, code) in enumerate(batch, 1)]
    signups = spark.createDataFrame(
        rows, "seq BIGINT, id BIGINT, playername STRING, email STRING, country_code STRING, requested_at TIMESTAMP"
    )
    outcomes, _ = rq.register_players(t.player, signups)
    want = replay_signups(
        [r.asDict() for r in t.player.collect()],
        [dict(seq=r[0], id=r[1], playername=r[2], email=r[3], country_code=r[4]) for r in rows],
    )
    assert {r["seq"]: r["ok"] for r in outcomes.collect()} == want


names = st.sampled_from(["Squid Game", "North", "Fresh", "A", "B", "north"])


@SETTINGS
@given(st.lists(st.tuples(names, names), min_size=1, max_size=12))
def test_renames_equal_replay(spark, batch):
    t = game(spark)
    rows = [(seq, old, new, None) for seq, (old, new) in enumerate(batch, 1)]
    renames = spark.createDataFrame(rows, "seq BIGINT, old_name STRING, new_name STRING, requested_at TIMESTAMP")
    outcomes, guild = rq.rename_guilds(t.guild, renames)
    want, final = replay_renames(
        [r.asDict() for r in t.guild.collect()],
        [dict(seq=r[0], old_name=r[1], new_name=r[2]) for r in rows],
    )
    assert {r["seq"]: r["ok"] for r in outcomes.collect()} == want
    assert {r["id"]: r["guildname"] for r in guild.collect()} == final


def test_results_ignore_partitioning(spark):
    t = game(spark)
    baseline = {name: sorted(map(tuple, build(t).collect()), key=repr) for name, build in reports.REPORTS.items()}
    spread = t.with_tables(**{name: df.repartition(5) for name, df in t.as_dict().items()})
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for name, build in reports.REPORTS.items():
            assert sorted(map(tuple, build(spread).collect()), key=repr) == baseline[name], name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
