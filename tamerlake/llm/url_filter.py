"""Allow or block web addresses by rules, and by a learned classifier where no rule fits.

The classifier is a set of gradient-boosted trees on what an address looks
like: its length and depth, digits, entropy, parameters, and how often its
domain is blocked.  It learns from addresses known to be unwanted against
others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamerlake.llm.common import balanced_sample, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
FEATURES = (
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_share",
    "hyphens", "entropy", "parameters", "domain_urls", "domain_blocked",
)
#: Labelled addresses that a domain's blocked share is shrunk by.
PRIOR_URLS = 20


def with_parts(urls: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path`` and ``query``; empty for a null address or one without ://."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
    host = F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER)
    return urls.withColumns(
        {"host": host, "path": F.regexp_extract(url, parts, 2), "query": F.regexp_extract(url, parts, 3)}
    )


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct (rule, verdict); null if none.

    A rule ``example.com/de/`` fits the host and its subdomains where the path
    starts with ``/de/``.  ``rules`` holds (rule, verdict) pairs.
    """
    cases = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        host, _, path = rule.partition("/")
        fits = F.col("path").startswith(f"/{path}") & ((F.col("host") == host) | F.col("host").endswith(f".{host}"))
        cases.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*cases, none)


def _entropy(text: Column) -> Column:
    """Bits per character."""
    letters = F.array_distinct(F.split(text, ""))

    def share(c: Column) -> Column:
        return (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text)

    return F.aggregate(letters, F.lit(0.0), lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))


def with_features(urls: DataFrame, domains: DataFrame) -> DataFrame:
    """Add FEATURES to rows with ``url``, ``host``, ``path``, ``query`` and ``domain``."""
    url = F.coalesce("url", F.lit(""))
    return urls.join(domains, "domain", "left").select(
        *urls.columns,
        F.length(url).alias("url_length"),
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
        F.regexp_count("host", F.lit(r"\.")).alias("host_depth"),
        F.regexp_count("path", F.lit("/[^/]")).alias("path_depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1))).alias("digit_share"),
        F.regexp_count("host", F.lit("-")).alias("hyphens"),
        F.when(F.length("host") > 0, _entropy(F.col("host"))).otherwise(0.0).alias("entropy"),
        F.regexp_count("query", F.lit("[^&]+")).alias("parameters"),
        F.coalesce(F.log1p("n_urls"), F.lit(0.0)).alias("domain_urls"),
        F.coalesce("blocked_share", F.lit(0.0)).alias("domain_blocked"),
    )


def domain_statistics(urls: DataFrame) -> DataFrame:
    """Per ``domain``: its addresses, and the share of unwanted ones shrunk towards that of all."""
    counts = urls.groupBy("domain").agg(F.count("*").alias("n_urls"), F.sum(F.col("unwanted").cast("long")).alias("bad"))
    overall = counts.agg((F.sum("bad") / F.sum("n_urls")).alias("overall"))
    return counts.join(F.broadcast(overall)).select(
        "domain",
        "n_urls",
        ((F.col("bad") + PRIOR_URLS * F.col("overall")) / (F.col("n_urls") + PRIOR_URLS)).alias("blocked_share"),
    )


def judge_urls(
    urls: DataFrame,
    rules: Sequence[tuple[str, str]],
    id_column: str = "page_id",
    url_column: str = "url",
    labels: DataFrame | None = None,
    per_label: int = 5000,
    trees: int = 10,
) -> DataFrame:
    """Host, path, rule and verdict (allow or block) of every address.

    ``labels`` names unwanted addresses: a DataFrame with ``url`` and a boolean
    ``unwanted``.  Without it, addresses that a rule blocks are the unwanted
    ones and all others are not.  Training takes about ``per_label`` rows of
    either kind, weighted back to their true shares.  Null addresses and
    addresses without a host are allowed unless a rule fits; so is everything
    when the labels are all alike and not unwanted.  Repeated rows get a
    verdict each.
    """
    domain = F.substring_index("host", ".", -2)
    parsed = stored(
        with_parts(urls.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")))
        .withColumn("domain", domain)
        .withColumn("ruled", matching_rule(rules)),
        "parsed-urls",
    )
    if labels is None:
        known = parsed.withColumn("unwanted", F.coalesce(F.col("ruled.verdict") == "block", F.lit(False))).drop("ruled", "id")
    else:
        known = with_parts(labels.select("url", "unwanted").dropna()).withColumn("domain", domain)
    known = known.where("host <> ''")
    shares = {r["unwanted"]: r["count"] for r in known.groupBy("unwanted").count().collect()}
    domains = stored(domain_statistics(known), "domain-statistics")
    open_urls = with_features(parsed.where("ruled is null"), domains)
    if len(shares) == 2:
        sample = balanced_sample(with_features(known, domains), "unwanted", "url", per_label)
        weight = F.when(F.col("unwanted"), float(max(1, shares[True] / per_label))).otherwise(
            float(max(1, shares[False] / per_label))
        )
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        rows = stored(sample.select(*FEATURES, F.col("unwanted").cast("double").alias("label"), weight.alias("weight")), "url-sample")
        model = GBTClassifier(maxIter=trees, maxDepth=4, weightCol="weight", seed=5).fit(vectors.transform(rows))
        scored = model.transform(vectors.transform(open_urls))
        risk = F.when(F.col("host") == "", 0.0).otherwise(F.get(vector_to_array("probability"), F.lit(1)))
    else:
        scored, risk = open_urls, F.lit(1.0 if True in shares else 0.0)
    learned = scored.select(
        "id", "host", "path", F.lit(None).cast("string").alias("rule"),
        F.when(risk > 0.5, "block").otherwise("allow").alias("verdict"), risk.alias("risk"),
    )
    ruled = parsed.where("ruled is not null").select("id", "host", "path", "ruled.*", F.lit(None).cast("double").alias("risk"))
    return ruled.union(learned).withColumnRenamed("id", id_column)
