"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamerlake.session import stored


def text_function(function: Callable, returns: str, arrow_type: pa.DataType) -> Callable[[Column], Column]:
    """An Arrow UDF that applies ``function`` to the UTF-8 bytes of every text (None for null)."""

    @F.arrow_udf(returns)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(map(function, texts.to_pylist()), type=arrow_type)

    return lambda text: apply(text.cast("binary"))


def uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on ``key`` and ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))


def balanced_sample(rows: DataFrame, label: str, key: str, per_label: int, seed: int = 7) -> DataFrame:
    """About ``per_label`` rows of every label value, chosen by a hash of ``key``.

    Labels with fewer rows keep them all.  The choice depends on the rows
    alone, so a task that runs again chooses the same ones.
    """
    share = rows.groupBy(label).agg((F.lit(float(per_label)) / F.count("*")).alias("_share"))
    return rows.join(share, label).where(uniform(F.col(key), seed) < F.col("_share")).drop("_share")
