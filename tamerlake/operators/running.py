"""Totals over a key's earlier rows, for keys that may hold most of a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamerlake.session import checkpoint_dir


def _added(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


#: How a running total is taken, and how two parts of it are put together.
SUM = F.sum, _added
MAX = F.max, F.greatest


def running(
    rows: DataFrame, key: str, order: list[str], value: str, total: tuple[Callable, Callable] = SUM
) -> DataFrame:
    """``rows`` with ``value`` replaced by its total over this and all earlier rows of the same key.

    A window by key alone would bring all rows of a key to one task.  Here rows
    are sorted into ranges of key and order, so a large key spreads over many;
    each range is totalled by itself and takes over what the ranges before it
    hold of its keys.  The ranges are checkpointed, as a second sort could cut
    them elsewhere.
    """
    aggregate, combine = total
    checkpoint_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    own = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each key and range.
    carried = (
        ranged.groupBy(key, "_range")
        .agg(aggregate(value).alias("_sum"))
        .withColumn("_carried", aggregate("_sum").over(earlier))
        .where("_carried is not null")
        .drop("_sum")
    )
    totalled = ranged.withColumn("_own", aggregate(value).over(own)).join(carried, [key, "_range"], "left")
    return totalled.withColumn(value, combine(F.col("_own"), F.col("_carried"))).select(*rows.columns)
