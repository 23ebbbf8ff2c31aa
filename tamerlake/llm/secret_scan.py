"""Secrets in text: known forms of credentials, and tokens that look random.

Known forms are found by pattern.  Other long tokens pass a battery of tests
for randomness under the encoding their characters suggest: chi-squared for an
even use of the alphabet, the number of runs above and below its middle, and
the correlation of neighbouring characters.  Tokens that the tests together
prove not to be random are dismissed.  The bound for that proof comes from the
Benjamini-Hochberg rule within bands of token length, so of the dismissed
tokens at most a set share is expected to be random after all, short and long
alike.  Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamerlake.llm.common import stored

#: Patterns of the known forms, and of tokens that may be random.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

HEX_ALPHABET = "0123456789abcdef"
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE36_ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyz"
BASE64_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

#: Lower ends of the length bands, and steps per power of ten of a p-value.
BANDS = (20, 32, 48, 96)
P_STEPS = 20


SPAN = "struct<start:int,rank:int,end:int,value:string>"


def matches(text: Column, pattern: str, kind: str, group_length: int = 0) -> Column:
    """All matches from left to right as SPAN, in code points; rank is the kind's place in KINDS.

    With ``group_length``, matches whose first group is shorter are dropped;
    they still use up their part of the text.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    long_enough = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(1 if group_length else 0)),
        lambda group: F.length(group) >= group_length,
    )
    before = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
    steps = F.arrays_zip(whole.alias("value"), before.alias("before"), long_enough.alias("kept"))

    def place(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["before"])
        end = start + F.length(step["value"])
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), step["value"].alias("value")
        )
        spans = F.when(step["kept"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(steps, start, place, lambda state: state["spans"])).otherwise(none)


def alphabet(token: Column) -> Column:
    """The alphabet that a token's characters suggest; null for words and plain numbers."""
    lower = F.lower(token)
    return (
        F.when(~token.rlike("[0-9]") | ~token.rlike("[A-Za-z]"), None)
        .when(lower.rlike("^[0-9a-f]+$"), F.lit(HEX_ALPHABET))
        .when(token.rlike("^[A-Z2-7]+$"), F.lit(BASE32_ALPHABET))
        .when(lower.rlike("^[0-9a-z]+$") & token.isin(lower, F.upper(token)), F.lit(BASE36_ALPHABET))
        .otherwise(F.lit(BASE64_ALPHABET))
    )


def _sum(values: Column, of=lambda x: x) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + of(x))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z, to about two digits."""
    tail = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z < 0, 1 - tail).otherwise(tail)


def _as_normal(chi_squared: Column, degrees: Column) -> Column:
    spread = 2 / (9 * degrees)
    return (F.cbrt(chi_squared / degrees) - 1 + spread) / F.sqrt(spread)


def randomness(spans: Column) -> Column:
    """For each span with an alphabet: start, end, and the chance ``p`` of a random string as uneven."""
    known = F.filter(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), alphabet(s["value"]).alias("letters"))),
        lambda t: t["letters"].isNotNull(),
    )

    def folded(t: Column) -> Column:
        text = (
            F.when(t["letters"] == BASE64_ALPHABET, F.translate(t["value"], "-_", "+/"))
            .when(t["letters"] == BASE32_ALPHABET, t["value"])
            .otherwise(F.lower(t["value"]))
        )
        return F.struct(
            t["start"], t["end"], t["letters"], text.alias("text"), F.length(text).cast("double").alias("n"),
            F.length(t["letters"]).cast("double").alias("k"),
        )

    def counted(t: Column) -> Column:
        codes = F.transform(F.regexp_extract_all(t["text"], F.lit("."), F.lit(0)), lambda c: F.position(c, t["letters"]) - 0.5)
        squares = _sum(
            F.regexp_extract_all(t["letters"], F.lit("."), F.lit(0)),
            lambda c: F.pow(t["n"] - F.length(F.replace(t["text"], c, F.lit(""))), F.lit(2)),
        )
        chi = t["k"] / t["n"] * squares - t["n"]
        return F.struct(t["start"], t["end"], t["n"], t["k"], codes.alias("codes"), chi.alias("chi"), (_sum(codes) / t["n"]).alias("mean"))

    def tested(t: Column) -> Column:
        codes, n = t["codes"], t["n"]
        before, after = F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1)
        middle = t["k"] / 2
        high = _sum(codes, lambda c: (c > middle).cast("double"))
        runs = 1 + _sum(F.zip_with(before, after, lambda a, b: ((a > middle) != (b > middle)).cast("double")))
        expected = 2 * high * (n - high) / n + 1
        variance = (expected - 1) * (expected - 2) / (n - 1)
        spread = _sum(codes, lambda c: F.pow(c - t["mean"], F.lit(2)))
        together = _sum(F.zip_with(before, after, lambda a, b: (a - t["mean"]) * (b - t["mean"])))
        # A token on one side of the alphabet, or of one character, fails outright.
        runs_z = F.when(variance > 0, (runs - expected) / F.sqrt(variance)).otherwise(9.0)
        serial_z = F.when(spread > 0, (together / spread + 1 / n) * F.sqrt(n)).otherwise(9.0)
        uniform_z = F.greatest(_as_normal(t["chi"], t["k"] - 1), F.lit(0.0))
        total = uniform_z * uniform_z + runs_z * runs_z + serial_z * serial_z
        p = F.greatest(_upper_tail(_as_normal(total, F.lit(3.0))), F.lit(1e-18))
        return F.struct(t["start"], t["end"], F.floor(-F.log10(p) * P_STEPS).cast("int").alias("step"))

    return F.transform(F.transform(F.transform(known, folded), counted), tested)


def _band(length: Column) -> Column:
    return F.greatest(*(F.when(length >= low, low).otherwise(BANDS[0]) for low in BANDS))


def dismissal_steps(tokens: DataFrame, share: float) -> dict[int, int]:
    """Per length band, the step of p from which tokens count as not random.

    Benjamini-Hochberg: the largest p with p <= share * (tokens at or below p) / (tokens).
    ``tokens`` has ``band`` and ``step``; at most a few hundred pairs of them exist.
    """
    counts = tokens.groupBy("band", "step").agg(F.count("*").alias("n"))
    band = Window.partitionBy("band")
    ranked = counts.withColumn("rank", F.sum("n").over(band.orderBy(F.desc("step")))).withColumn(
        "all", F.sum("n").over(band)
    )
    bounds = ranked.where(F.pow(F.lit(10.0), -F.col("step") / P_STEPS) <= share * F.col("rank") / F.col("all"))
    return {r["band"]: r["step"] for r in bounds.groupBy("band").agg(F.min("step").alias("step")).collect()}


def find_secrets(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", missed_share: float = 0.05
) -> DataFrame:
    """All secrets of every text.

    Returns one row per row of ``documents``: the id column and ``secrets``, an
    array of (start, rank, end) in code points with an exclusive end, ordered
    by start and then by kind; rank is the kind's place in KINDS.  Random
    tokens that overlap a known form are left to it.  ``missed_share`` bounds
    the share of random tokens among the dismissed.  Null and empty texts have
    no secrets.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = documents.select(
        F.col(id_column).alias("id"),
        F.concat(matches(text, ASSIGN, "assign", 6), matches(text, ACCESS, "access"), matches(text, HEX, "hex")).alias("known"),
        matches(text, TOKEN, "random").alias("tokens"),
    )
    free = F.filter(
        randomness(F.col("tokens")),
        lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])),
    )
    place = "array<struct<start:int,rank:int,end:int>>"
    found = stored(
        found.select(
            "id",
            F.transform("known", lambda k: F.struct(k["start"], k["rank"], k["end"])).cast(place).alias("known"),
            F.transform(free, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), t["step"].alias("step"), _band(t["end"] - t["start"]).alias("band"))).alias("tokens"),
        ),
        "secret-spans",
    )
    bounds = dismissal_steps(found.select(F.inline("tokens")), missed_share)
    random = F.filter(
        "tokens",
        lambda t: t["step"] < F.coalesce(*(F.when(t["band"] == b, s) for b, s in bounds.items()), F.lit(1 << 30)),
    )
    added = F.transform(random, lambda t: F.struct(t["start"], F.lit(KINDS.index("random")), t["end"])).cast(place)
    return found.select(F.col("id").alias(id_column), F.array_sort(F.concat("known", added)).alias("secrets"))


def count_of(kind: str) -> Column:
    """The number of spans of one kind in ``secrets``."""
    return F.size(F.filter("secrets", lambda s: s["rank"] == KINDS.index(kind)))


def written_spans(secrets: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(secrets, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )
