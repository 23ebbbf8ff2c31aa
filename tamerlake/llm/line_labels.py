"""Quality rules on documents whose lines are labelled as content or boilerplate.

Fixed limits on length and repeated phrases come first.  A linear-chain
conditional random field then labels the lines: each line's features speak for
content or boilerplate, neighbouring lines tend to share a label, and Viterbi
decoding finds the most likely sequence.  A document stays when content makes
up enough of it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamerlake.llm.common import balanced_sample

SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
MARKS = b"!?=_~^{}[]@"
#: Lines of one document that training reads together; longer documents are cut.
TRAINED_LINES = 64

RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("base_failed", pa.bool_()),
        ("content_share", pa.float64()),
        ("kept", pa.bool_()),
    ]
)
RESULT_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


@dataclass
class LineField:
    """Weights of the random field: line features for content, and the gain of keeping a label."""

    features: np.ndarray
    stay: float

    def content(self, rows: list[tuple[float, ...]]) -> list[bool]:
        """Viterbi decoding: the most likely labels of a document's lines."""
        scores = (np.array(rows) @ self.features).tolist()
        content, other, steps = 0.0, 0.0, []
        for score in scores:
            to_content, to_other = content >= other - self.stay, other >= content - self.stay
            steps.append((to_content, to_other))
            content, other = (
                score + (content + self.stay if to_content else other),
                other + self.stay if to_other else content,
            )
        label, labels = content >= other, []
        for to_content, to_other in reversed(steps):
            labels.append(label)
            label = to_content if label else not to_other
        return labels[::-1]


def line_features(line: bytes, repeated: bool) -> tuple[float, ...]:
    """Shares of kinds of characters, and the line's length, ending and repetition."""
    size = len(line)
    share = [(size - len(line.translate(None, kind))) / size for kind in (SYMBOLS, UPPER, DIGITS, MARKS)]
    ends = line.rstrip()[-1:] in b".?!:;"
    return (1.0, *share, math.log(size) / 10, float(ends), float(repeated))


def _lines(text: bytes) -> tuple[list[bytes], list[tuple[float, ...]]]:
    """The lines with a word, and their features."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    seen: set[bytes] = set()
    rows = []
    for line in lines:
        rows.append(line_features(line, line in seen))
        seen.add(line)
    return lines, rows


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(words) < 4:
        return 0
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    inside = np.zeros(len(words), bool)
    for offset in range(3):
        inside[again + offset] = True
    return int(inside.sum())


def judged(text: bytes | None, field: LineField | None, min_words: int, min_content: float) -> tuple:
    """The fields of RESULT for one text."""
    text = text or b""
    words = text.split()
    lines, rows = _lines(text)
    repeats = repeated_window_words(words)
    failed = len(words) < min_words or 100 * repeats > 50 * len(words)
    share = 1.0
    if field and lines:
        labels = field.content(rows)
        share = sum(len(line) for line, label in zip(lines, labels) if label) / sum(map(len, lines))
    return (
        len(words),
        sum(len(word.decode()) for word in words) if not text.isascii() else sum(map(len, words)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        failed,
        share,
        not failed and share >= min_content,
    )


def train(documents: list[tuple[bytes, bool]], steps: int = 300, rate: float = 0.5) -> LineField:
    """Fit the field to documents whose lines all carry the document's own label.

    Maximises the likelihood of the labels by gradient ascent; sums over all
    label sequences come from the forward-backward recursion.
    """
    chains = []
    for text, good in documents:
        rows = _lines(text)[1]
        chains += [(rows[i : i + TRAINED_LINES], good) for i in range(0, len(rows), TRAINED_LINES)]
    width = len(line_features(b".", False))
    x = np.zeros((len(chains), TRAINED_LINES, width))
    real = np.zeros((len(chains), TRAINED_LINES), bool)
    for i, (rows, _) in enumerate(chains):
        x[i, : len(rows)], real[i, : len(rows)] = rows, True
    good = np.array([label for _, label in chains], float)[:, None]
    # Either label counts for half of the evidence, however many lines it has.
    lines = real.sum(axis=1, keepdims=True)
    weight = np.where(good > 0, 0.5 / max(1, (lines * good).sum()), 0.5 / max(1, (lines * (1 - good)).sum()))
    both = real[:, 1:] & real[:, :-1]
    features, stay = np.zeros(width), 0.0
    moments, stay_moment = np.full(width, 1e-8), 1e-8
    for _ in range(steps):
        score = np.where(real, x @ features, 0)
        forward = np.zeros((*score.shape, 2))
        backward = np.zeros((*score.shape, 2))
        forward[:, 0, 1] = score[:, 0]
        for t in range(1, TRAINED_LINES):
            a, b = forward[:, t - 1, 0], forward[:, t - 1, 1]
            gain = np.where(both[:, t - 1], stay, 0)
            forward[:, t, 0] = np.logaddexp(a + gain, b)
            forward[:, t, 1] = np.logaddexp(b + gain, a) + score[:, t]
        for t in range(TRAINED_LINES - 2, -1, -1):
            a, b = backward[:, t + 1, 0], backward[:, t + 1, 1] + score[:, t + 1]
            gain = np.where(both[:, t], stay, 0)
            backward[:, t, 0] = np.logaddexp(a + gain, b)
            backward[:, t, 1] = np.logaddexp(b + gain, a)
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None]
        chance = np.exp(forward[:, :, 1] + backward[:, :, 1] - total)
        same = np.exp(forward[:, :-1, 0] + stay + backward[:, 1:, 0] - total) + np.exp(
            forward[:, :-1, 1] + stay + score[:, 1:] + backward[:, 1:, 1] - total
        )
        gradient = np.einsum("ct,ctf->f", np.where(real, (good - chance) * weight, 0), x) - 1e-4 * features
        stay_gradient = float((np.where(both, 1 - same, 0) * weight).sum()) - 0.05 * stay
        moments += gradient**2
        stay_moment += stay_gradient**2
        features += rate * gradient / np.sqrt(moments)
        stay += rate * stay_gradient / math.sqrt(stay_moment)
    return LineField(features, max(0.0, stay))


def fit_lines(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    quality_column: str = "quality",
    per_label: int = 500,
) -> LineField | None:
    """A field fitted to about ``per_label`` good and as many bad documents; None unless both exist."""
    known = labels.select(F.col(id_column).alias("id"), F.col(quality_column).alias("quality")).dropna()
    chosen = balanced_sample(known, "quality", "id", per_label)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("body")).where("length(body) > 0")
    rows = texts.join(F.broadcast(chosen), "id").orderBy("id", "body").collect()
    if len({row["quality"] > 0 for row in rows}) < 2:
        return None
    return train([(row["body"].encode(), row["quality"] > 0) for row in rows])


def quality_column(text: Column, field: LineField | None, min_words: int = 50, min_content: float = 0.5) -> Column:
    """A struct of RESULT_TYPE for a text column.

    Null, empty and blank texts have no words and fail.  Without a field, every
    line counts as content.
    """

    def judge(texts: pa.Array) -> pa.Array:
        rows = [judged(text, field, min_words, min_content) for text in texts.to_pylist()]
        return pa.array([dict(zip(RESULT.names, row)) for row in rows], RESULT)

    return F.arrow_udf(judge, RESULT_TYPE)(text.cast("binary"))
