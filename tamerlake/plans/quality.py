"""The data-quality job: list violations, quarantine the rows, keep clean copies."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamerlake.operators.quality import data_quality_report
from tamerlake.sources.tables import GameTables


def quarantine(t: GameTables, out_root: str, parallel: int = 3) -> DataFrame:
    """Write the violation list, each table's violating rows and its clean rows.

    Layout: ``violations/``, ``quarantine/<table>/``, ``clean/<table>/``.  A
    violating row is matched by (table, id) with NULL-safe equality, so a row
    with a NULL id is quarantined by its not-null violation.  The violation
    list is read back from storage, so the checks run once.
    """
    spark = t.player.sparkSession
    root = out_root.rstrip("/")
    data_quality_report(t).write.mode("errorifexists").parquet(f"{root}/violations")
    violations = spark.read.parquet(f"{root}/violations")

    def split(name: str, df: DataFrame) -> None:
        bad = violations.filter(F.col("table_name") == name).select(F.col("id").alias("_bad")).distinct()
        match = df["id"].eqNullSafe(bad["_bad"])
        df.join(bad, match, "left_semi").write.mode("errorifexists").parquet(f"{root}/quarantine/{name}")
        df.join(bad, match, "left_anti").write.mode("errorifexists").parquet(f"{root}/clean/{name}")

    # The six tables are split as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for future in [pool.submit(split, name, df) for name, df in t.as_dict().items()]:
            future.result()
    return violations
