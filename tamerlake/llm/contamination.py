"""Documents that contain passages of an evaluation benchmark.

Both sides are hashed word by word under spaced seeds: masks that look at some
positions of a stretch of words and skip the others, so a passage is still
found after words in it were replaced.  Items shorter than a passage have masks
of their own, as long as the item.  Benchmark and document stretches of equal
hash are joined, and the words around each hit are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tamerlake.llm.common import stored

#: Positions that each mask for passages looks at.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 6, 7), (0, 1, 5, 6, 7))
SPAN = 8
#: Bytes of the bitmap of benchmark hashes that every task looks into first.
SIEVE_BYTES = 1 << 21
ROWS = "hash long, id long, place long, words array<long>"


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash per word, A-Z lower-cased."""
    words = (text or b"").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def item_masks(length: int, min_agreement: float) -> list[tuple[int, ...]]:
    """Masks for an item of ``length`` words; one skips all replaced words if no more than allowed are.

    The positions are dealt into two more groups than words may differ, so two
    groups are always left whole.  Each mask looks at two.
    """
    replaced = max((n for n in range(length) if (length - n) / length >= min_agreement), default=0)
    groups = [range(first, length, replaced + 2) for first in range(replaced + 2)]
    return [tuple(sorted({*a, *b})) for a, b in combinations(groups, 2)]


def seed_hashes(words: np.ndarray, span: int, masks: Sequence[tuple[int, ...]]) -> np.ndarray:
    """Hashes of stretches of ``span`` words, one row per mask and one column per start."""
    starts = max(0, len(words) - span + 1)
    hashes = np.empty((len(masks), starts), np.uint64)
    for number, (row, mask) in enumerate(zip(hashes, masks)):
        row[:] = (span << 16) + number
        for offset in mask:
            row *= np.uint64(0x9E3779B97F4A7C15)
            row ^= row >> np.uint64(29)
            row += words[offset : offset + starts]
    return hashes


def _seeds(reach: int, filler: int, masks_of: Callable[[int], list], sieve):
    """Rows of ROWS: each seed with the words up to ``reach`` places around it.

    ``masks_of`` gives the (span, masks) pairs for a text of so many words.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if sieve is None else np.unpackbits(np.frombuffer(sieve.value, np.uint8))
        around = np.arange(SPAN + 2 * reach)
        for batch in batches:
            for number, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = word_hashes(text)
                padded = np.full(len(words) + 2 * reach + SPAN, filler, np.uint64)
                padded[reach : reach + len(words)] = words
                for span, masks in masks_of(len(words)):
                    hashes = seed_hashes(words, span, masks)
                    if wanted is None:
                        places = np.tile(np.arange(hashes.shape[1]), len(masks))
                        hashes = hashes.ravel()
                    else:
                        hit = wanted[_sieve_place(hashes)].astype(bool)
                        places, hashes = np.nonzero(hit)[1], hashes[hit]
                    for start in range(0, len(hashes), 4096):
                        part = slice(start, start + 4096)
                        context = padded[places[part, None] + around].view(np.int64)
                        yield pa.RecordBatch.from_pydict(
                            {
                                "hash": pa.array(hashes[part].view(np.int64)),
                                "id": pa.array([number] * len(context), pa.int64()),
                                "place": pa.array(places[part].astype(np.int64)),
                                "words": pa.FixedSizeListArray.from_arrays(
                                    pa.array(context.ravel()), context.shape[1]
                                ).cast(pa.list_(pa.int64())),
                            }
                        )

    return seeds


def _sieve_place(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(8 * SIEVE_BYTES)).astype(np.int64)


def _sieve_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bitmap of fixed size for all hashes of a partition."""
    bits = np.zeros(8 * SIEVE_BYTES, bool)
    for batch in batches:
        bits[_sieve_place(batch.column(0).to_numpy().view(np.uint64))] = True
    yield pa.RecordBatch.from_pydict({"bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    min_words: int = 13,
    min_agreement: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a benchmark item whose passage it contains.

    A passage counts when ``min_words`` successive words (all words of a
    shorter item) stand in both texts at the same distances and at least
    ``min_agreement`` of them agree.  Returns the id column, the item column
    and ``agreement``, the best share found, one row per pair.  Null and empty
    texts and items match nothing; rows without an id are left out; repeated
    rows change nothing.
    """
    reach = min_words - 1
    passage = max(min_words, SPAN)

    def masks_of_item(length: int) -> list:
        if length >= passage:
            return [(SPAN, MASKS)]
        return [(length, item_masks(length, min_agreement))] if length else []

    items = benchmark.select(F.col(item_column).cast("long"), F.col(item_text_column).cast("binary"))
    tests = stored(items.dropna().mapInArrow(_seeds(reach, 1, masks_of_item, None), ROWS).distinct(), "benchmark-seeds")
    spark = documents.sparkSession
    sieve = np.zeros(SIEVE_BYTES, np.uint8)
    for row in tests.select("hash").mapInArrow(_sieve_of, "bits binary").toLocalIterator():
        sieve |= np.frombuffer(row["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(sieve.tobytes())

    # Places outside the item hold 1, so a short item is seen and compared as a whole.
    item_words = F.size(F.filter("words", lambda w: w != 1))
    short = tests.select(item_words.alias("length")).where(F.col("length") < passage).distinct().collect()
    masks = [(SPAN, MASKS), *(pair for row in short for pair in masks_of_item(row["length"]))]

    texts = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).dropna()
    hits = texts.mapInArrow(_seeds(reach, 0, lambda _: masks, shared), ROWS)
    aligned = hits.join(
        tests.select("hash", F.col("id").alias("item"), F.col("words").alias("expected")), "hash"
    ).select("id", "item", "expected", F.zip_with("words", "expected", lambda a, b: (a == b).cast("int")).alias("same"))
    length = F.least(F.lit(min_words), F.size(F.filter("expected", lambda w: w != 1)))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("same") - length + 1),
        lambda i: F.aggregate(F.slice("same", i, length), F.lit(0), lambda s, x: s + x),
    )
    return (
        aligned.select("id", "item", (F.array_max(windows) / length).alias("agreement"))
        .groupBy("id", "item")
        .agg(F.max("agreement").alias("agreement"))
        .where(F.col("agreement") >= min_agreement)
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "agreement")
    )


def without_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """``documents`` without those that ``contaminated_documents`` finds."""
    found = contaminated_documents(documents, benchmark, id_column, **options)
    return documents.join(found.select(id_column).distinct(), id_column, "left_anti").select(*documents.columns)
