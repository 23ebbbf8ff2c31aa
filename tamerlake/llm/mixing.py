"""Sampling of documents so that sources, languages and topics get target shares of all words.

Iterative proportional fitting scales the word counts of every combination of
source, language and topic until each marginal meets its target.  The scaling
factors then become the documents' probabilities of being kept.  Only
DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamerlake.llm.common import stored, uniform

WORD = r"[^\x20\x09-\x0D]+"


def text_form(text: Column) -> Column:
    """A coarse topic for corpora that carry none: the form that a text takes."""
    return (
        F.when(text.contains(" | "), "table")
        .when(text.rlike(r"(?:Licensed under|Copyright|All rights reserved)"), "notice")
        .when(text.rlike(r"[#*$%&]{3}"), "markup")
        .otherwise("prose")
    )


def with_targets(cells: DataFrame, exponent: float) -> DataFrame:
    """Add ``target``: each cell's share of all words after its words are taken to the power ``exponent``.

    1 leaves the shares as they are; smaller values move words from large cells
    to small ones.  Marginal targets summed from these shares can always be met
    together.
    """
    size = F.pow("words", F.lit(exponent))
    total = cells.agg(F.sum(size).alias("total"))
    return cells.join(F.broadcast(total)).withColumn("target", size / F.col("total")).drop("total")


def rake(cells: DataFrame, marginals: Sequence[str], tolerance: float = 0.001, max_rounds: int = 50) -> DataFrame:
    """Weights for ``cells`` whose sums by each marginal are those of ``target``.

    ``cells`` has the marginal columns, ``words`` and ``target``, shares that
    add up to 1.  Adds ``weight``; weights sum to 1.  Stops when no share is off
    by more than ``tolerance`` of its target.  Groups of cells that hardly
    overlap can need any number of rounds; after ``max_rounds``, as much of
    ``target`` is mixed in as brings every share within ``tolerance``.
    """
    weights = cells.withColumn("weight", F.col("words").cast("double"))
    for marginal in marginals:
        target = cells.groupBy(marginal).agg(F.sum("target").alias(f"{marginal}_target"))
        weights = weights.join(target, marginal)
    weights = stored(weights, "raked-cells")
    for _ in range(max_rounds):
        for marginal in marginals:
            now = weights.groupBy(marginal).agg(F.sum("weight").alias("now"))
            factor = F.col(f"{marginal}_target") / F.col("now")
            weights = (
                weights.join(now, marginal)
                .withColumns({"weight": F.col("weight") * factor, f"{marginal}_off": F.abs(factor - 1)})
                .drop("now")
            )
        off = [f"{marginal}_off" for marginal in marginals]
        weights = stored(weights, "raked-cells")
        furthest = weights.select(F.max(F.greatest(*off, F.lit(0)))).first()[0]
        weights = weights.drop(*off)
        if furthest is None or furthest <= tolerance:
            return weights.select(*cells.columns, "weight")
    still_off = [
        weights.groupBy(f"{marginal}_target", marginal)
        .agg(F.sum("weight").alias("now"))
        .select(F.abs(F.col("now") / F.col(f"{marginal}_target") - 1).alias("off"))
        for marginal in marginals
    ]
    furthest = reduce(DataFrame.union, still_off).agg(F.max("off")).first()[0]
    raked = min(1.0, tolerance / furthest) if furthest else 1.0
    return weights.select(*cells.columns, (raked * F.col("weight") + (1 - raked) * F.col("target")).alias("weight"))


MARGINALS = ["source", "language", "topic"]


def _mixed_columns(text_column: str, source_column: str, language_column: str, topic: Column | None) -> list[Column]:
    """The marginals and ``words`` of a document."""
    body = F.coalesce(F.col(text_column), F.lit(""))
    groups = F.col(source_column), F.col(language_column), text_form(body) if topic is None else topic
    return [
        *(F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in zip(MARGINALS, groups)),
        F.regexp_count(body, F.lit(WORD)).cast("long").alias("words"),
    ]


def _with_probability(sized: DataFrame, exponent: float) -> DataFrame:
    """Add ``probability`` to rows with the marginals and ``words``."""
    cells = sized.where("words > 0").groupBy(*MARGINALS).agg(F.sum("words").alias("words"))
    cells = stored(cells, "mixing-cells")
    weights = rake(stored(with_targets(cells, exponent), "mixing-targets"), MARGINALS)
    ratios = weights.select(*MARGINALS, (F.col("weight") / F.col("words")).alias("ratio"))
    largest = ratios.agg(F.max("ratio").alias("largest"))
    rates = ratios.join(F.broadcast(largest)).select(*MARGINALS, (F.col("ratio") / F.col("largest")).alias("rate"))
    # Stored, the rates' real size is known, and as long as they are few the documents stay in place.
    return sized.join(stored(rates, "mixing-rates"), MARGINALS, "left").withColumn(
        "probability", F.when(F.col("words") > 0, F.col("rate")).otherwise(1.0)
    )


def mixing_probabilities(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    language_column: str = "lang",
    topic: Column | None = None,
    exponent: float = 0.9,
) -> DataFrame:
    """The probability with which each document enters the mix.

    ``topic`` is any string expression over ``documents``, the form of the text
    if none is given.  Returns the id column, ``source``, ``language``,
    ``topic``, ``words`` and ``probability``, one row per row of
    ``documents``.  Targets follow from the words of each combination to the
    power ``exponent``.  Probabilities are the largest that keep the target shares,
    so the most wanted combination is kept whole.  Null sources, languages and
    topics are values of their own, written as empty strings; null, empty and
    blank texts have no words to weigh and get probability 1.
    """
    columns = _mixed_columns(text_column, source_column, language_column, topic)
    sized = stored(documents.select(F.col(id_column).alias("id"), *columns), "document-words")
    return _with_probability(sized, exponent).select(
        F.col("id").alias(id_column), *MARGINALS, "words", "probability"
    )


def sampled(probabilities: DataFrame, id_column: str = "doc_id", seed: int = 11) -> DataFrame:
    """The rows that the draw keeps; the draw depends on the id and seed alone."""
    return probabilities.where(uniform(F.col(id_column), seed) < F.col("probability"))


def mixed_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    language_column: str = "lang",
    topic: Column | None = None,
    exponent: float = 0.9,
) -> DataFrame:
    """``documents`` left by sampling with the probabilities of ``mixing_probabilities``.

    Every row is drawn by itself, so of rows that share an id some may stay.
    Documents without an id share one draw.
    """
    columns = _mixed_columns(text_column, source_column, language_column, topic)
    sized = documents.select(F.struct(*documents.columns).alias("row"), F.col(id_column).alias("id"), *columns)
    drawn = sampled(_with_probability(sized, exponent), "id")
    return drawn.select("row.*")
