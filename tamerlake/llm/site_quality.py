"""Quality of documents from their own text and from the sites they come from.

A logistic classifier reads each text.  Its verdicts are summed by site and by
section of a site, and each sum is shrunk towards the level above it: sections
towards their site, sites towards the whole corpus.  How strongly follows from
how much the groups really differ (empirical Bayes), so a site with few pages
is judged mostly by the corpus and a large one by its own record.  A document's
quality combines the evidence of its text with the expectation for its section,
which the section's other documents give, so that no text counts twice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamerlake.llm.common import balanced_sample, stored

KINDS = (b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?=_~^{}[]@", b".,;:", b"\n")
#: Evidence from one text is held within these log-odds, and no group is ever sure.
MOST_EVIDENCE = 6.0
LEAST_RATE = 0.001


def text_measures(text: bytes | None) -> list[float]:
    """Shares of kinds of characters, length, mean word length and share of different words."""
    text = text or b""
    words = text.split()
    if not words:
        return [1.0] + [0.0] * (len(KINDS) + 3)
    shares = [math.sqrt((len(text) - len(text.translate(None, kind))) / len(text)) for kind in KINDS]
    return [1.0, *shares, math.log(len(text)) / 10, len(text) / len(words) / 10, len(set(words)) / len(words)]


def fit_logistic(x: np.ndarray, good: np.ndarray, ridge: float = 0.01, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression in which both labels count alike, by Newton's method."""
    weight = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    beta = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1]) / max(1, len(x)) + 1e-5 * np.eye(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (good - chance)) - penalty @ beta
        curvature = (x * (weight * chance * (1 - chance))[:, None]).T @ x + penalty
        beta += np.clip(np.linalg.solve(curvature, gradient), -5, 5)
    return beta


def fit_text_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    quality_column: str = "quality",
    per_label: int = 2000,
) -> np.ndarray | None:
    """Classifier weights from about ``per_label`` good and as many bad documents; None unless both exist."""
    known = labels.select(F.col(id_column).alias("id"), F.col(quality_column).alias("quality")).dropna()
    chosen = balanced_sample(known, "quality", "id", per_label)
    measure = F.arrow_udf(lambda texts: pa.array(map(text_measures, texts.to_pylist())), "array<double>")
    rows = (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("body"))
        .join(F.broadcast(chosen), "id")
        .select("id", "quality", measure("body").alias("measures"))
        .orderBy("id", "quality")
        .collect()
    )
    good = np.array([row["quality"] > 0 for row in rows], bool)
    if good.all() or not good.any():
        return None
    return fit_logistic(np.array([row["measures"] for row in rows]), good)


def _shrunk(groups: DataFrame, above: Sequence[str]) -> DataFrame:
    """Add ``rate``, each group's share of good documents shrunk towards ``expected``, and ``prior``.

    The method of moments compares how far the groups lie from what is expected
    with how far chance alone would put them; the rest is real difference, and
    the less of it there is, the more documents the expectation counts for.
    """
    n, share, expected = F.col("n"), F.col("good") / F.col("n"), F.col("expected")
    chance = expected * (1 - expected)
    spread = groups.agg(
        F.sum(n * F.pow(share - expected, F.lit(2))).alias("between"),
        F.sum(chance).alias("by_chance"),
        F.sum(n * chance).alias("scale"),
    ).select(
        F.greatest((F.col("between") - F.col("by_chance")) / F.greatest("scale", F.lit(1e-9)), F.lit(1e-4)).alias("real")
    )
    prior = F.greatest(1 / F.col("real") - 1, F.lit(1.0))
    return groups.join(F.broadcast(spread)).select(
        *above, "n", "good", prior.alias("prior"), ((F.col("good") + prior * expected) / (n + prior)).alias("rate")
    )


def _without_own(group: str, own: Column, expected: Column) -> Column:
    """A group's shrunk rate as its other documents give it."""
    n, good, prior = (F.col(f"{group}_{part}") for part in ("n", "good", "prior"))
    return (F.greatest(good - own, F.lit(0.0)) + prior * expected) / (n - 1 + prior)


def _log_odds(rate: Column) -> Column:
    held = F.least(F.greatest(rate, F.lit(LEAST_RATE)), F.lit(1 - LEAST_RATE))
    return F.log(held / (1 - held))


def site_quality(
    documents: DataFrame,
    weights: np.ndarray | None,
    id_column: str = "doc_id",
    text_column: str = "text",
    site: str | Column = "source",
    section: str | Column = "lang",
    base_rate: float = 0.5,
    min_quality: float = 0.5,
) -> DataFrame:
    """Quality (0 to 1) of every document from its text, section and site.

    ``site`` and ``section`` are columns or expressions, such as the host and
    first path segment of an address.  ``base_rate`` is the share of good
    documents that the corpus is expected to have before any is read.  Returns
    the id column, ``site``, ``section``, ``text_evidence`` (log-odds),
    ``site_rate``, ``section_rate``, ``quality`` and ``kept``, one row per row
    of ``documents``.  Null sites and sections are groups of their own, written
    as empty strings.  Texts without a word, and all texts when ``weights`` is
    None, carry no evidence and get their section's rate.  Both rates leave the
    document itself out.
    """

    def evidence(texts: pa.Array) -> pa.Array:
        scores = []
        for text in texts.to_pylist():
            known = weights is not None and text is not None and text.strip()
            score = float(np.dot(text_measures(text), weights)) if known else 0.0
            scores.append(max(-MOST_EVIDENCE, min(MOST_EVIDENCE, score)))
        return pa.array(scores, pa.float64())

    def named(group: str | Column) -> Column:
        return F.coalesce((F.col(group) if isinstance(group, str) else group).cast("string"), F.lit(""))

    read = stored(
        documents.select(
            F.col(id_column).alias("id"),
            named(site).alias("site"),
            named(section).alias("section"),
            F.arrow_udf(evidence, "double")(F.col(text_column).cast("binary")).alias("text_evidence"),
        ),
        "text-evidence",
    )
    good = 1 / (1 + F.exp(-F.col("text_evidence") - math.log(base_rate / (1 - base_rate))))
    sections = stored(
        read.groupBy("site", "section").agg(F.count("*").cast("double").alias("n"), F.sum(good).alias("good")),
        "section-counts",
    )
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = sections.agg((F.sum("good") / F.sum("n")).alias("expected"))
    site_rates = _shrunk(sites.join(F.broadcast(overall)), ["site", "expected"]).select(
        "site",
        F.col("expected").alias("overall"),
        F.col("rate").alias("expected"),
        *(F.col(part).alias(f"site_{part}") for part in ("n", "good", "prior")),
    )
    of_site = ["site", "section", "overall", "site_n", "site_good", "site_prior"]
    rates = _shrunk(sections.join(site_rates, "site"), of_site).select(
        *of_site, *(F.col(part).alias(f"section_{part}") for part in ("n", "good", "prior"))
    )
    quality = 1 / (1 + F.exp(-F.col("text_evidence") - _log_odds(F.col("section_rate"))))
    return (
        read.join(rates, ["site", "section"])
        .withColumn("site_rate", _without_own("site", good, F.col("overall")))
        .withColumn("section_rate", _without_own("section", good, F.col("site_rate")))
        .withColumn("quality", quality)
        .select(
            F.col("id").alias(id_column), "site", "section", "text_evidence", "site_rate", "section_rate", "quality",
            (F.col("quality") >= min_quality).alias("kept"),
        )
    )
