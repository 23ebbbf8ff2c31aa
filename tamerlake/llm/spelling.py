"""Spelling variants: rare words that are one typing error away from a common one.

The vocabulary is searched with bitsets, one for every position and letter,
that say which words have the letter there.  Walking along a word's letters
keeps two kinds of sets up to date for 64 words at a time: those that agree so
far, and those that agree but for one replaced or one inserted letter.

Two words that differ by one letter agree in their first or in their last half,
so only words that share a half are searched together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamerlake.llm.common import stored

LETTERS = "a-zÀ-ÿ"
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 1 << 18
#: Letters of the words that are searched together.
TILE_LETTERS = 1 << 15

TILE = "array<struct<word: string, n: long, size: int, tile: int>>"


def _counted(min_length: int):
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(run.findall((text or b"").lower().decode()))
                if len(counts) >= COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    return count


def word_counts(documents: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): runs of letters of ``min_length`` or more that occur ``min_count`` times or more."""
    found = documents.select(F.col(text_column).cast("binary")).mapInArrow(_counted(min_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class PositionIndex:
    """Which words have which letter at which position, as bitsets of 64-bit numbers."""

    def __init__(self, letters: np.ndarray):
        self.letters = letters
        self.width = -(-len(letters) // 64)

    def bits(self, rows: np.ndarray) -> np.ndarray:
        """Rows of booleans, one for each word, as bitsets."""
        packed = np.zeros((len(rows), self.width * 8), np.uint8)
        octets = np.packbits(rows, axis=1, bitorder="little")
        packed[:, : octets.shape[1]] = octets
        return packed.view(np.uint64)

    def at(self, position: int) -> tuple[np.ndarray, np.ndarray]:
        """The letters found at a position, and the bitset of each; the last bitset is empty."""
        found, which = np.unique(self.letters[:, position], return_inverse=True)
        return found, self.bits(np.arange(len(found) + 1)[:, None] == which[None])


def _with_letter(index: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """For every wanted letter, the bitset of the words that have it."""
    found, bits = index
    place = np.searchsorted(found, wanted).clip(max=len(found) - 1)
    return bits[np.where(found[place] == wanted, place, len(found))]


def one_letter_apart(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of words one letter apart, where a has ``size`` letters and b as many or one more."""
    letters = words.astype(f"<U{size + 1}").view(np.uint32).reshape(len(words), size + 1)
    index, longer = PositionIndex(letters), letters[:, size] != 0
    asked = np.flatnonzero(~longer)
    exact = index.bits(np.ones((1, len(words)), bool)).repeat(len(asked), axis=0)
    replaced, inserted = np.zeros_like(exact), np.zeros_like(exact)
    here = index.at(0)
    for position in range(size):
        letter, after = letters[asked, position], index.at(position + 1)
        same = _with_letter(here, letter)
        inserted = (inserted | exact) & _with_letter(after, letter)
        replaced = (replaced & same) | (exact & ~same)
        exact &= same
        here = after
    near = (replaced & index.bits(~longer[None])) | ((inserted | exact) & index.bits(longer[None]))
    rows, columns = np.nonzero(near)
    which, bit = np.nonzero(np.unpackbits(near[rows, columns].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return asked[rows[which]], columns[which] * 64 + bit


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            rows = batch.column(0)[i].values
            words, counts, sizes, tiles = (rows.field(k).to_numpy(zero_copy_only=False) for k in range(4))
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                a, b = (own[x] for x in one_letter_apart(words[own].astype(str), int(size)))
                # Words of the same tile meet where the tile is searched by itself.
                if tiles.min() != tiles.max():
                    a, b = a[tiles[a] != tiles[b]], b[tiles[a] != tiles[b]]
                one, two = np.concatenate([a, b]), np.concatenate([b, a])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words[one], pa.string()), pa.array(words[two], pa.string()), pa.array(counts[two])],
                    ["word", "near", "near_n"],
                )


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all words of ``words`` (word, n) that are one letter apart, both ways.

    Words travel with both their halves, as the longer and as the shorter one
    of a pair.  Halves are dealt into cells; a cell with more than TILE_LETTERS
    letters is cut into tiles that meet two by two, so a half that very many
    words share never lands in one task whole.
    """
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    cells = 8 * letters // TILE_LETTERS + 1
    length = F.length("word")

    def halves(size: Column) -> list[Column]:
        first = F.floor(size / 2).cast("int")
        parts = F.substring("word", F.lit(1), first), F.substring("word", length - size + first + 1, size - first)
        return [
            F.struct(size.alias("size"), F.pmod(F.xxhash64(F.lit(side), size, part), F.lit(cells)).alias("cell"))
            for side, part in enumerate(parts)
        ]

    dealt = words.select("word", "n", F.explode(F.array(*halves(length), *halves(length - 1))).alias("half")).select(
        "word", "n", "half.*"
    )
    sizes = dealt.groupBy("cell").agg(F.ceil(F.sum(length) / TILE_LETTERS).cast("int").alias("tiles"))
    tiled = dealt.join(sizes, "cell").withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    met = (
        tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .groupBy("cell", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
        .agg(F.collect_list(F.struct("word", "n", "size", "tile")).alias("words"))
    )
    return met.select("words").mapInArrow(_searched, "word string, near string, near_n long").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of ``forms`` (word, form) ends when forms are followed to the last.

    Each round doubles the steps taken.  Forms must not lead in a circle.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left"), "word-roots")
        reached = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return reached


def spelling_variants(
    documents: DataFrame,
    text_column: str = "text",
    min_length: int = 5,
    min_count: int = 3,
    dominance: int = 2,
) -> DataFrame:
    """The words of all texts, each with the more common word that it may be a misspelling of.

    A word is a run of letters, A-Z lower-cased, of ``min_length`` code points
    or more that occurs ``min_count`` times or more.  Its ``form`` is the most
    common word one inserted, deleted or replaced letter away (of equally common
    ones the first in code-point order), if that occurs ``dominance`` times as
    often, else null.  Returns ``word``, ``form``, ``root`` (the end of the chain
    of forms, the word itself without one), ``n``, ``n_near`` (words one letter
    away) and ``form_n``.  Null and empty texts have no words; repeated rows
    count each time.
    """
    words = stored(word_counts(documents, text_column, min_length, min_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.order") >= dominance * F.col("n")
    judged = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.order")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
