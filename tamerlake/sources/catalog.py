"""Result tables, catalog namespaces, named views and cohort tables.

Reports are stored with their declared column types: the frame is cast by
column name to the result schema before writing, so a DOUBLE mean lands as
the FLOAT the result table declares and a reordered frame cannot shift
columns.
"""

from __future__ import annotations

from contextlib import contextmanager
from collections.abc import Iterator
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamerlake.schema import BASE_SCHEMAS, COHORT_SCHEMA, REPORT_SCHEMAS, struct_type
from tamerlake.sources.tables import GameTables


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast ``df``'s columns by name into the declared schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct_type(ddl).fields])


def insert_select(df: DataFrame, report: str, path: str, mode: str = "append") -> None:
    """Store a report result at ``path`` typed as its result table declares.

    ``append`` adds another copy on a rerun; ``overwrite`` replaces the stored
    result.
    """
    conform(df, REPORT_SCHEMAS[report]).write.mode(mode).parquet(path)


def insert_select_table(df: DataFrame, report: str, table: str, mode: str = "append") -> None:
    """As ``insert_select``, into a catalog table."""
    conform(df, REPORT_SCHEMAS[report]).write.mode(mode).saveAsTable(table)


# Column defaults of the base tables: counters start at 0, flags at false.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "player": {"coins": 0, "rolls": 0, "wins": 0, "losses": 0, "total_battles": 0, "guild": None},
    "owned_monsters": {"in_team": False, "fav": False},
}


def with_defaults(df: DataFrame, table: str) -> DataFrame:
    """Complete ``df`` to ``table``'s columns: omitted columns take their default.

    Only absent columns are filled; an explicit NULL in a present column stays
    NULL (and remains a not-null violation).  Columns come out in the table's
    declared order and types.
    """
    schema = struct_type(BASE_SCHEMAS[table])
    defaults = COLUMN_DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def insert_values(spark: SparkSession, rows: list[dict], table: str) -> DataFrame:
    """Rows given with a partial column list, completed with column defaults.

    A column missing from a row takes its default; an explicit None stays NULL.
    """
    schema = struct_type(BASE_SCHEMAS[table])
    defaults = COLUMN_DEFAULTS.get(table, {})
    full = [tuple(r[f.name] if f.name in r else defaults.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def store_tables(t: GameTables, database: str) -> None:
    """Save the six base tables as catalog tables of ``database``."""
    for name, df in t.as_dict().items():
        df.write.mode("errorifexists").format("parquet").saveAsTable(f"{database}.{name}")


# Tables keyed by player id, and the column holding it.
PLAYER_KEYED: dict[str, str] = {"player": "id", "player_ratings": "p_id", "owned_monsters": "p_id"}


def store_bucketed(t: GameTables, database: str, buckets: int) -> None:
    """Save the six base tables as catalog tables, the player-keyed ones bucketed.

    ``player``, ``player_ratings`` and ``owned_monsters`` are bucketed and
    sorted on the player id with the same bucket count, so the reports' joins
    and aggregations on the player key read co-located buckets instead of
    shuffling the largest tables.  Pick ``buckets`` so one bucket of the
    largest table is a few hundred MB.
    """
    spark = t.player.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df in t.as_dict().items():
        writer = df.write.mode("errorifexists").format("parquet")
        if name in PLAYER_KEYED:
            key = PLAYER_KEYED[name]
            writer = writer.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(f"{database}.{name}")


def load_catalog_tables(spark: SparkSession, database: str) -> GameTables:
    """The six base tables of a catalog database (bucketing kept)."""
    return GameTables(**{name: spark.table(f"{database}.{name}") for name in BASE_SCHEMAS})


def reset_tables(spark: SparkSession, database: str) -> None:
    """Drop and recreate ``database`` with the six base and ten result tables."""
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE {database}")
    for name, ddl in {**BASE_SCHEMAS, **REPORT_SCHEMAS}.items():
        spark.sql(f"CREATE TABLE {database}.{name} ({ddl}) USING parquet")


@contextmanager
def named_view(df: DataFrame, name: str) -> Iterator[str]:
    """Name an intermediate result for SQL, and drop the name afterwards."""
    df.createOrReplaceTempView(name)
    try:
        yield name
    finally:
        df.sparkSession.catalog.dropTempView(name)


def save_cohort(df: DataFrame, table: str) -> None:
    """Create the cohort table; fail without writing if it already exists."""
    conform(df, COHORT_SCHEMA).orderBy("id").write.mode("errorifexists").saveAsTable(table)


def save_cohort_files(df: DataFrame, path: str) -> None:
    """Create the cohort as Parquet files at ``path``; fail if the path exists."""
    conform(df, COHORT_SCHEMA).orderBy("id").write.mode("errorifexists").parquet(path)


def drop_cohort(spark: SparkSession, table: str) -> None:
    """Remove the cohort table if it is present."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def listed_columns(spark: SparkSession, database: str) -> DataFrame:
    """Every column of every table in ``database`` with its type, and the table's row count."""
    tables = sorted(table.name for table in spark.catalog.listTables(database))
    columns = [
        (table, position, field.name.lower(), field.dataType.simpleString())
        for table in tables
        for position, field in enumerate(spark.table(f"{database}.{table}").schema.fields, 1)
    ]
    counts = [
        spark.table(f"{database}.{table}").agg(
            F.lit(table).alias("table_name"), F.count("*").alias("n_rows")
        )
        for table in tables
    ]
    listed = spark.createDataFrame(columns, "table_name STRING, position INT, column_name STRING, data_type STRING")
    return listed.join(F.broadcast(reduce(DataFrame.union, counts)), "table_name")


def cohort_life_cycle(cohort: DataFrame, table: str) -> DataFrame:
    """Save ``cohort`` twice and drop it twice; whether each call succeeded and the rows it left."""
    spark = cohort.sparkSession
    steps = []
    for step, action in enumerate(("save", "save", "drop", "drop"), 1):
        try:
            save_cohort(cohort, table) if action == "save" else drop_cohort(spark, table)
            ok = True
        except AnalysisException:
            ok = False
        left = spark.table(table).count() if spark.catalog.tableExists(table) else None
        steps.append((step, action, ok, left))
    return spark.createDataFrame(steps, "step INT, action STRING, ok BOOLEAN, n_rows BIGINT")
