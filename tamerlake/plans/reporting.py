"""Run the ten reports over one snapshot and store each as a typed result table."""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tamerlake.operators.reports import REPORTS, SHARED_FEATURES
from tamerlake.schema import REPORT_SCHEMAS
from tamerlake.sources.catalog import conform
from tamerlake.sources.tables import GameTables

log = logging.getLogger(__name__)


def share_features(t: GameTables, folder: str) -> GameTables:
    """Compute the features several reports need once, store and reuse them.

    Active months (three reports), species pair counts (two), latest guild
    ratings (two), member counts and rating-row counts are each one row per
    entity, far smaller than the rating and inventory tables they scan, so
    writing them once saves a scan and a shuffle of those tables per reuse.  A
    feature that fails is left out, so only the reports that need it fail.
    """
    spark = t.player.sparkSession

    def store(name: str) -> DataFrame:
        path = f"{folder}/{name}"
        SHARED_FEATURES[name](t).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    with ThreadPoolExecutor(max_workers=len(SHARED_FEATURES)) as pool:
        futures = {name: pool.submit(store, name) for name in SHARED_FEATURES}
    for name, future in futures.items():
        if future.exception():
            log.error("shared feature %s failed: %s", name, future.exception())
    return t.with_features(**{name: f.result() for name, f in futures.items() if not f.exception()})


def run_all_reports(
    t: GameTables, out_root: str, mode: str = "append", strict: bool = True, parallel: int = 4
) -> DataFrame:
    """Store every report under ``out_root/<report>`` and return (report, n_rows).

    All reports read the same table snapshot ``t`` and the features shared
    between them are computed once (``share_features``).  Up to ``parallel``
    reports are written as concurrent Spark jobs, so small reports do not
    queue behind large ones.  Rows are counted while they are written (an
    ``Observation`` on the write), so no report is computed twice.  ``append``
    adds another copy on a rerun and ``overwrite`` replaces it.  A failing
    report does not stop the others; with ``strict`` the failures are raised
    once every other report is stored.
    """
    spark = t.player.sparkSession
    t = share_features(t, f"{out_root.rstrip('/')}/_features/{uuid.uuid4().hex}")

    def store(name: str) -> int:
        observed = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        typed = conform(REPORTS[name](t), REPORT_SCHEMAS[name])
        typed.observe(observed, F.count(F.lit(1)).alias("n")).write.mode(mode).parquet(
            f"{out_root.rstrip('/')}/{name}"
        )
        return int(observed.get["n"])

    counts: dict[str, int | None] = {}
    failures: dict[str, Exception] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(store, name) for name in REPORTS}
        for name, future in futures.items():
            try:
                counts[name] = future.result()
            except Exception as exc:  # keep storing the other reports
                log.error("report %s failed: %s", name, exc)
                failures[name] = exc
                counts[name] = None
    if failures and strict:
        raise RuntimeError(f"reports failed: {sorted(failures)}") from next(iter(failures.values()))
    return spark.createDataFrame([(name, counts[name]) for name in REPORTS], "report STRING, n_rows BIGINT")
