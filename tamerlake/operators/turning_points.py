"""Months in which a guild's strength changed lastingly."""

from __future__ import annotations

import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamerlake.operators.histories import IN_CALENDAR, MONTH_NUMBER

STRETCHES = pa.list_(pa.struct([("start", pa.int32()), ("months", pa.int32())]))


def level_stretches(ratings: list[int], stretch_cost: int) -> list[tuple[int, int]]:
    """The cheapest cut of a series into stretches, as (start, length).

    A cut costs the squared distances of all ratings from the means of their
    stretches, plus ``stretch_cost`` for each stretch.  Of equally cheap cuts
    the one with the fewest stretches counts, then the one whose first stretch
    is longest, then the second, and so on.
    """
    n = len(ratings)
    # Costs are whole numbers once multiplied by this, so that ties are exact.
    scale = math.lcm(*range(1, n + 1))
    sums = [0, *accumulate(ratings)]
    squares = [0, *accumulate(r * r for r in ratings)]
    # The best cut of what follows each place: cost, stretches, minus the length of the first.
    best = [(0, 0, 0)] * (n + 1)
    for start in range(n - 1, -1, -1):
        best[start] = min(
            (
                scale * (squares[end] - squares[start] + stretch_cost)
                - scale // (end - start) * (sums[end] - sums[start]) ** 2
                + best[end][0],
                best[end][1] + 1,
                start - end,
            )
            for end in range(start + 1, n + 1)
        )
    found, start = [], 0
    while start < n:
        found.append((start, -best[start][2]))
        start -= best[start][2]
    return found


def guild_turning_points(guild_ratings: DataFrame, stretch_cost: int = 50_000) -> DataFrame:
    """Each guild's rating history as stretches of level strength, numbered in time order.

    Months without a rating above 0 are left out; of a month's rows the one with
    the highest id counts.  A series has at most one entry per calendar month.
    A higher ``stretch_cost`` gives fewer and longer stretches.
    """

    def cut(series: pa.Array) -> pa.Array:
        stretches = [level_stretches(ratings, stretch_cost) for ratings in series.to_pylist()]
        return pa.array([[{"start": s, "months": m} for s, m in found] for found in stretches], STRETCHES)

    cut_column = F.arrow_udf(cut, "array<struct<start: int, months: int>>")
    series = (
        guild_ratings.filter(IN_CALENDAR)
        .groupBy("g_id", F.expr(MONTH_NUMBER).alias("at"))
        .agg(F.max(F.struct("id", "monthly_rating")).alias("r"))
        .filter("r.monthly_rating > 0")
        .groupBy("g_id")
        .agg(F.array_sort(F.collect_list(F.struct("at", F.col("r.monthly_rating").cast("long").alias("rating")))).alias("s"))
    )
    cuts = series.select("g_id", "s", F.posexplode(cut_column("s.rating")).alias("place", "stretch"))
    own = F.slice("s", F.col("stretch.start") + 1, F.col("stretch.months"))
    first, last = F.col("own")[0]["at"], F.element_at("own", -1)["at"]
    total = F.aggregate("own", F.lit(0).cast("long"), lambda sum_, entry: sum_ + entry["rating"])
    return cuts.withColumn("own", own).select(
        "g_id",
        (F.col("place") + 1).alias("stretch"),
        F.floor(first / 12).cast("int").alias("from_year"),
        (first % 12 + 1).cast("int").alias("from_month"),
        F.floor(last / 12).cast("int").alias("to_year"),
        (last % 12 + 1).cast("int").alias("to_month"),
        F.col("stretch.months").alias("months"),
        (total / F.col("stretch.months")).alias("mean_rating"),
    )
