"""Language identification with a convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths slide
over each window's bytes, each filter reports its strongest response, and a
softmax layer turns the responses into language probabilities.  The text's
language is the one with the highest mean probability over all windows.
Training and prediction are plain numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamerlake.llm.common import balanced_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Windows that are convolved at a time.
BATCH = 64
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Filter weights by width, place in the filter and byte; then the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """For each bank of filters, every filter's response at every place of every window."""
        found = []
        for bank in self.filters:
            steps = windows.shape[1] - len(bank) + 1
            total = bank[0][windows[:, :steps]]
            for offset in range(1, len(bank)):
                total += bank[offset][windows[:, offset : offset + steps]]
            found.append(total)
        return found

    def classified(self, strongest: np.ndarray) -> np.ndarray:
        """Language probabilities from each filter's strongest response."""
        scores = np.maximum(strongest, 0) @ self.weights + self.bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        blocks = (windows[start : start + BATCH] for start in range(0, len(windows), BATCH))
        return np.vstack(
            [self.classified(np.hstack([r.max(axis=1) for r in self.responses(block)])) for block in blocks]
        )


def windows_of(text: bytes) -> np.ndarray:
    """The whole text, A-Z lower-cased, as rows of WINDOW bytes, the last filled with zeros."""
    text = text.lower()
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def train(texts: list[bytes], languages: list[str], steps: int = 1000, seed: int = 3) -> ByteNetwork:
    """Fit a network to labelled texts by stochastic gradient descent with Adagrad steps.

    Every step takes random stretches of random texts, short ones included, so
    that the network also learns texts of a few words.
    """
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    labels = np.searchsorted(names, languages)
    size = FILTERS * len(WIDTHS)
    network = ByteNetwork(
        names,
        [random.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS],
        random.normal(0, 0.1, (size, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    for bank in network.filters:
        bank[:, 0] = 0
    parameters = [*network.filters, network.weights, network.bias]
    moments = [np.full_like(p, 1e-6) for p in parameters]
    lowered = [t.lower() for t in texts]
    for _ in range(steps):
        chosen = random.integers(len(texts), size=BATCH)
        lengths = np.minimum(WINDOW, np.exp(random.uniform(np.log(8), np.log(2 * WINDOW), BATCH))).astype(int)
        windows = np.zeros((BATCH, WINDOW), np.uint8)
        for row, i, length in zip(windows, chosen, lengths):
            start = random.integers(max(1, len(lowered[i]) - length + 1))
            piece = lowered[i][start : start + length]
            row[: len(piece)] = np.frombuffer(piece, np.uint8)
        responses = network.responses(windows)
        places = np.hstack([r.argmax(axis=1) for r in responses])
        strongest = np.hstack([r.max(axis=1) for r in responses])
        active = np.maximum(strongest, 0)
        error = network.classified(strongest)
        error[np.arange(BATCH), labels[chosen]] -= 1
        error /= BATCH
        back = (error @ network.weights.T) * (strongest > 0)
        gradients = [np.zeros_like(p) for p in parameters]
        for number, width in enumerate(WIDTHS):
            part = slice(number * FILTERS, (number + 1) * FILTERS)
            for offset in range(width):
                seen = np.take_along_axis(windows, places[:, part] + offset, axis=1)
                np.add.at(gradients[number][offset], (seen, np.arange(FILTERS)), back[:, part])
            gradients[number][:, 0] = 0
        gradients[-2] += active.T @ error
        gradients[-1] += error.sum(axis=0)
        for parameter, gradient, moment in zip(parameters, gradients, moments):
            moment += gradient * gradient
            parameter -= 0.05 * gradient / np.sqrt(moment)
    return network


def predict(network: ByteNetwork | None, text: bytes | None) -> tuple[str, float]:
    """The language of a whole text and its mean probability."""
    if network is None or not text or not any(map(str.isalpha, text.decode())):
        return UNDETERMINED, 0.0
    mean = network.probabilities(windows_of(text)).mean(axis=0)
    best = int(mean.argmax())
    return network.languages[best], min(1.0, float(mean[best]))


def fit_languages(
    labelled: DataFrame, id_column: str, text_column: str, language_column: str, per_language: int = 400
) -> ByteNetwork | None:
    """A network fitted to about ``per_language`` texts of each language; None without any.

    Rows without a text or language teach nothing.
    """
    rows = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("body"), F.col(language_column).alias("language")
    ).where("length(body) > 0 and language is not null")
    chosen = balanced_sample(rows.select("id", "language"), "language", "id", per_language)
    # The sample's ids are few, so the texts stay where they are.
    sample = rows.join(F.broadcast(chosen.select("id")), "id", "left_semi").orderBy("id", "language").toPandas()
    if sample.empty:
        return None
    return train([t.encode() for t in sample["body"]], sample["language"].tolist())


def identify_languages(
    documents: DataFrame, network: ByteNetwork | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id column, ``lang_pred`` and ``score`` (0 to 1) for every row of ``documents``.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text when there was nothing to learn from.  Equal scores go to the language
    first in the alphabet.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def guess(texts: pa.Array) -> pa.Array:
        found = [predict(network, text) for text in texts.to_pylist()]
        return pa.array([dict(zip(kind.names, pair)) for pair in found], kind)

    udf = F.arrow_udf(guess, "lang_pred string, score double")
    return documents.select(F.col(id_column), udf(F.col(text_column).cast("binary")).alias("found")).select(
        id_column, "found.*"
    )
