"""Snapshot publication, restartable jobs, stored results, JDBC round trips,
approximate accuracy and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from comparing import sf_dir
from fixture import game
from tamerlake.operators import features, lookups, quality, reports
from tamerlake.plans import entrypoints, reporting
from tamerlake.plans.quality import quarantine
from tamerlake.sources.catalog import drop_cohort, named_view, reset_tables, save_cohort
from tamerlake.sources.tables import load_requests, load_tables
from tamerlake.operators.lookups import extract_cohort


def _work(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_run_all_reports_append_and_overwrite(spark):
    t = game(spark)
    out = _work("reports-")
    first = dict(reporting.run_all_reports(t, out, mode="append").collect())
    reporting.run_all_reports(t, out, mode="append")
    assert spark.read.parquet(f"{out}/win_rates").count() == 2 * first["win_rates"]
    reporting.run_all_reports(t, out, mode="overwrite")
    stored = spark.read.parquet(f"{out}/incomplete_battle_rate")
    assert stored.count() == 1
    assert dict(stored.dtypes)["avg_ig_per_month_per_player"] == "float"
    assert first == {
        "player_segments": 7, "element_popularity": 8, "incomplete_battle_rate": 1, "monster_popularity": 4,
        "consistent_players": 1, "guild_tiers": 3, "country_retention": 2, "win_rates": 6,
        "top_guild_countries": 3, "guild_veteranness": 2,
    }


def test_failed_report_leaves_the_others_stored(spark, monkeypatch):
    t = game(spark)
    out = _work("reports-")

    def broken(_):
        raise ValueError("made-up failure")

    monkeypatch.setitem(reporting.REPORTS, "win_rates", broken)
    with pytest.raises(RuntimeError):
        reporting.run_all_reports(t, out)
    assert spark.read.parquet(f"{out}/guild_tiers").count() == 3


def test_quarantine_splits_every_table(spark):
    t = load_tables(spark, sf_dir("odd"))
    out = _work("quality-")
    violations = quarantine(t, out)
    for name, df in t.as_dict().items():
        bad = spark.read.parquet(f"{out}/quarantine/{name}").count()
        clean = spark.read.parquet(f"{out}/clean/{name}")
        assert bad + clean.count() == df.count()
    clean_tables = t.with_tables(**{n: spark.read.parquet(f"{out}/clean/{n}") for n in t.as_dict()})
    assert quality.check_not_null(clean_tables).count() == 0
    assert violations.count() > 0


def test_catalog_tables_and_cohort(spark):
    db = f"game_{uuid.uuid4().hex[:8]}"
    reset_tables(spark, db)
    assert len(spark.catalog.listTables(db)) == 16
    t = game(spark)
    name = f"{db}.squid_nation"
    save_cohort(extract_cohort(t), name)
    assert [r["id"] for r in spark.table(name).orderBy("id").collect()] == [1, 5]
    with pytest.raises(Exception):
        save_cohort(extract_cohort(t), name)
    drop_cohort(spark, name)
    drop_cohort(spark, name)
    with named_view(t.player, "fixture_players") as view:
        assert spark.sql(f"SELECT count(*) FROM {view}").first()[0] == 7
    assert not spark.catalog.tableExists("fixture_players")


def test_approximate_counts_within_five_percent(spark):
    t = load_tables(spark, sf_dir("sf0.01"))
    exact = {r["id"]: r["popularity_count"] for r in reports.monster_popularity(t).collect()}
    approx = {r["id"]: r["popularity_estimate"] for r in reports.monster_popularity_approx(t).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    exact_e = {r["element"]: r["popularity_count"] for r in reports.element_popularity(t).collect()}
    approx_e = {r["element"]: r["popularity_estimate"] for r in reports.element_popularity_approx(t).collect()}
    assert set(exact_e) == set(approx_e)
    assert all(abs(approx_e[k] - v) <= 0.05 * v for k, v in exact_e.items())


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_reports_stay_in_the_jvm(spark, name):
    plan = _plan(reports.REPORTS[name](load_tables(spark, sf_dir("sf0.001"))))
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan


def test_latest_rows_aggregate_before_the_shuffle(spark):
    plan = _plan(features.latest_ratings(load_tables(spark, sf_dir("sf0.001")).player_ratings, "p_id"))
    assert "partial_max" in plan and "Window" not in plan


def test_stored_reports_equal_standalone_reports(spark):
    from comparing import assert_same_row_lists
    from tamerlake.schema import REPORT_SCHEMAS
    from tamerlake.sources.catalog import conform

    t = load_tables(spark, sf_dir("odd"))
    out = _work("reports-")
    counts = dict(reporting.run_all_reports(t, out).collect())
    for name, build in reports.REPORTS.items():
        stored = spark.read.parquet(f"{out}/{name}").collect()
        alone = conform(build(t), REPORT_SCHEMAS[name]).collect()
        assert counts[name] == len(alone)
        assert_same_row_lists([tuple(r) for r in stored], [tuple(r) for r in alone])


def test_defaults_fill_only_omitted_columns(spark):
    from tamerlake.sources.catalog import insert_values, with_defaults

    # Made-up inventory rows: one omits both flags, one sets fav to NULL explicitly.
    rows = insert_values(spark, [{"id": 1, "l_id": 7, "p_id": 3}, {"id": 2, "l_id": 7, "p_id": 3, "fav": None}],
                         "owned_monsters")
    assert [tuple(r) for r in rows.orderBy("id").collect()] == [(1, 7, 3, False, False), (2, 7, 3, False, None)]
    partial = spark.createDataFrame([(5, "p5", "p5@x", "KOR")], "id BIGINT, playername STRING, email STRING, country_code STRING")
    full = with_defaults(partial, "player").first()
    assert (full["coins"], full["total_battles"], full["guild"]) == (0, 0, None)


def test_delete_rows_restrict_cascade_and_set_null(spark):
    from tamerlake.operators.deletes import delete_rows

    t = game(spark)
    ids = spark.createDataFrame([(3,), (7,), (99,)], "id BIGINT")
    deleted, refused, after = delete_rows(t, "player", ids)
    # Player 3 leads guild 20 and player 7 leads guild 30: both refused.
    assert sorted(r["id"] for r in refused.collect()) == [3, 7]
    assert deleted.count() == 0 and after.player.count() == 7
    gone, refused, after = delete_rows(t, "guild", spark.createDataFrame([(30,), (10,)], "id BIGINT"))
    assert [r["id"] for r in refused.collect()] == [10]
    assert [r["id"] for r in gone.collect()] == [30]
    assert {r["id"]: r["guild"] for r in after.player.collect()}[7] is None


def test_command_line_lists_and_runs(spark, capsys):
    from tamerlake.__main__ import jobs, main

    assert {"guild_tiers", "monthly_close", "check_unique"} <= set(jobs())
    main(["list"])
    assert "guild_tiers" in capsys.readouterr().out
    out = _work("cli-") + "/tiers"
    main(["run", "guild_tiers", "--tables", sf_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == reports.guild_tiers(load_tables(spark, sf_dir("sf0.001"))).count()
    db = f"cli_{uuid.uuid4().hex[:8]}"
    main(["bucket", "--tables", sf_dir("sf0.001"), "--database", db, "--buckets", "4"])
    assert spark.table(f"{db}.player").count() == load_tables(spark, sf_dir("sf0.001")).player.count()


def _python_rows(df):
    return [r.asDict() for r in df.collect()]


def _half_up(x):
    from decimal import ROUND_HALF_UP, Decimal

    return int((Decimal(x) * Decimal("1.1")).quantize(Decimal("1"), rounding=ROUND_HALF_UP))


def test_bucketed_tables_join_on_player_id_without_shuffles(spark):
    from tamerlake.sources.catalog import load_catalog_tables, store_bucketed

    t = load_tables(spark, sf_dir("sf0.001"))
    db = f"bucketed_{uuid.uuid4().hex[:8]}"
    store_bucketed(t, db, 4)
    b = load_catalog_tables(spark, db)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        from_files = _plan(features.active_months(t.player, t.player_ratings))
        from_buckets = _plan(features.active_months(b.player, b.player_ratings))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning" in from_files
    assert "Exchange hashpartitioning" not in from_buckets.split("== Physical Plan ==")[1]
    assert sorted(map(tuple, features.active_months(b.player, b.player_ratings).collect())) == sorted(
        map(tuple, features.active_months(t.player, t.player_ratings).collect())
    )


def test_stored_reports_keep_their_order_over_several_files(spark):
    t = load_tables(spark, sf_dir("sf0.001"))
    for name in reports.REPORT_ORDER:
        rows = reports.REPORTS[name](t).collect()
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        stored = entrypoints._stored_report(spark, name, reports.REPORTS[name](t), name).collect()
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        key = rows[0].__fields__[0]
        assert [r[key] for r in stored] == [r[key] for r in rows], name


def test_a_failed_feature_fails_only_the_reports_that_need_it(spark, monkeypatch):
    def broken(_):
        raise ValueError("made-up failure")

    monkeypatch.setitem(reporting.SHARED_FEATURES, "guild_latest_ratings", broken)
    t = game(spark)
    t = t.with_tables(guild_ratings=t.guild_ratings.drop("all_time_rating"))
    counts = dict(reporting.run_all_reports(t, _work("reports-"), strict=False).collect())
    assert {name for name, n in counts.items() if n is None} == {"guild_tiers", "top_guild_countries"}


def test_estimates_hold_for_thousands_of_rare_species(spark):
    t = game(spark)
    species = spark.range(3000).selectExpr(
        "id", "concat('s', id) as name", "1 as rarity", "'fire' as element1", "cast(null as string) as element2"
    )
    owned = species.selectExpr("id as l_id", "explode(sequence(1, 10 + cast(id % 11 as int))) as n").selectExpr(
        "l_id", "l_id * 100 + n as p_id", "true as in_team", "false as fav"
    )
    estimates = reports.monster_popularity_approx(t.with_tables(species=species, owned_monsters=owned)).collect()
    assert len(estimates) == 3000
    for r in estimates:
        assert abs(r["popularity_estimate"] / (10 + r["id"] % 11) - 1) <= 0.05


def test_leaderboard_pages_join_to_the_whole_string(spark):
    t = load_tables(spark, sf_dir("sf0.001"))
    pages = lookups.leaderboard_pages(t.player, t.player_ratings, page_size=7).collect()
    assert [p["page"] for p in pages] == list(range(1, len(pages) + 1))
    assert all(p["n_players"] == 7 for p in pages[:-1])
    whole = lookups.leaderboard_string(t.player, t.player_ratings).first()[0]
    assert "".join(p["leaderboard"] for p in pages) == whole


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_granted_copies_match_one_by_one(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    species, players = ({r["id"] for r in df.select("id").collect()} for df in (t.species, t.player))
    newest = t.owned_monsters.agg(F.max("id")).first()[0]
    requests = {r["seq"]: r for r in load_requests(spark, sf_dir(folder), "copy_grants").collect()}
    defaults = {"l_id": None, "p_id": None, "in_team": False, "fav": False}
    got = entrypoints.insert_values(spark, sf_dir(folder)).collect()
    assert {r["seq"] for r in got} == set(requests)
    for r in got:
        asked = requests[r["seq"]]
        row = {c: asked[c] if c in (asked["given"] or []) else default for c, default in defaults.items()}
        ok = None not in row.values() and row["l_id"] in species and row["p_id"] in players
        assert r["ok"] == ok and all(r[c] == (v if ok else None) for c, v in row.items())
    new = [r["id"] for r in got if r["ok"]]
    assert len(set(new)) == len(new) and min(new) > newest


def test_reset_and_cohort_removal_list_what_remains(spark):
    root = sf_dir("sf0.001")
    columns = entrypoints.reset_tables(spark, root).collect()
    assert len({r["table_name"] for r in columns}) == 16 and {r["n_rows"] for r in columns} == {0}
    steps = [(r["action"], r["ok"], r["n_rows"] is None) for r in entrypoints.drop_cohort(spark, root).collect()]
    assert steps == [("save", True, False), ("save", False, False), ("drop", True, True), ("drop", True, True)]
