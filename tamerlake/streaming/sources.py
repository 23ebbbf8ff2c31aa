"""Stream sources over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamerlake.schema import schema_of


def stream_table(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream of table ``name``.

    ``path`` is a folder that new files land in, or a glob.  A single delivered
    file can be streamed through a glob that matches exactly it, e.g.
    ``.../player_ratings.parque[t]``.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path`` (file or folder), usable as a stream source."""
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    return f"{head}[{last}]"
