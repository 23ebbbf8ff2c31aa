"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles, so texts that share most shingles differ in few bits.  Distinct
fingerprints are compared exactly, tile against tile, with numpy's exclusive-or
and bit counts.  Tiles whose numbers of set bits lie further apart than the
radius can't hold a pair and are skipped.

Fingerprints that differ in at most three bits agree in at least one of four
quarters, so only those that share a quarter are put into tiles together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tamerlake.llm.common import stored, text_function
from tamerlake.llm.components import connected_components

HASH_SEED = 42
#: Fingerprints that a task compares with as many others.
TILE_ROWS = 4096
#: Fingerprints of neighbouring bit counts that are compared at once.
STRIP_ROWS = 256
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of one text as an unsigned integer; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(words) - size + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        octets = hashes[start : start + BLOCK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column, its 64 bits in a signed long."""

    def signed(value: bytes | None) -> int:
        return int(np.uint64(fingerprint(value, shingle_words)).astype(np.int64))

    return text_function(signed, "long", pa.int64())(text)


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Pairs that connect whatever the pairs within ``radius`` bits connect.

    A dense group of n fingerprints has n * n close pairs, but about n links
    hold it together, and only these are returned.
    """
    left, right = (side[np.argsort(np.bitwise_count(side), kind="stable")] for side in (left, right))
    ones_left, ones_right = (np.bitwise_count(side).astype(int) for side in (left, right))
    group = np.arange(len(right))
    ends: tuple[list[int], list[int]] = ([], [])
    for start in range(0, len(left), STRIP_ROWS):
        block, ones = left[start : start + STRIP_ROWS], ones_left[start : start + STRIP_ROWS]
        first, last = np.searchsorted(ones_right, [ones[0] - radius, ones[-1] + radius + 1])
        near = np.bitwise_count(block[:, None] ^ right[None, first:last]) <= radius
        near &= block[:, None] != right[None, first:last]
        for i in np.flatnonzero(near.any(axis=1)):
            groups = np.unique(group[first:last][near[i]])
            ends[0].extend([int(block[i])] * len(groups))
            ends[1].extend(right[groups].tolist())
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return ends


def _compared(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for met in batch.column("prints"):
                # numpy counts the bits of a negative number's absolute value, so compare unsigned.
                prints = met.values.field("print").to_numpy().view(np.uint64)
                tile = met.values.field("tile").to_numpy()
                a, b = spanning_links(prints[tile == tile.min()], prints[tile == tile.max()], radius)
                a, b = (pa.array(np.array(end, np.uint64).view(np.int64)) for end in (a, b))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return compare


def close_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has one column ``print`` of distinct values.  Its bits are cut into
    one part more than ``radius``, so close fingerprints agree in a part, and
    travel once for each.  Parts are dealt into cells; full cells are cut into
    tiles that meet two by two, so no task holds more than two tiles at a time.
    """
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    cells = 2 * (radius + 1) * prints.count() // TILE_ROWS + 1
    parts = [
        F.pmod(F.xxhash64(F.lit(low), F.shiftrightunsigned(F.shiftleft("print", 64 - high), 64 - high + low)), F.lit(cells))
        for low, high in zip(edges, edges[1:])
    ]
    dealt = prints.select("print", F.explode(F.array_distinct(F.array(*parts))).alias("cell"))
    sizes = dealt.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    tiled = dealt.join(sizes, "cell").withColumn("tile", F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int"))
    met = (
        tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .groupBy("cell", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
        .agg(F.collect_list(F.struct("print", "tile")).alias("prints"))
    )
    return met.select("prints").mapInArrow(_compared(radius), "a long, b long").where("a <> b")


def _grouped(
    documents: DataFrame, id_column: str, text_column: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Per document ``id``, ``print``, its group's ``component`` and the group's smallest id, ``component_id``."""
    marked = stored(
        documents.select(
            F.col(id_column).alias("id"),
            fingerprint_column(F.col(text_column), shingle_words).alias("print"),
        ),
        "fingerprints",
    )
    first = stored(marked.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    links = close_fingerprints(first.select("print"), max_distance)
    groups = first.join(connected_components(links), F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(groups.join(smallest, "component").select("print", "component", "component_id"), "print")


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to.

    Returns one row per row of ``documents``: the id column, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id that can be
    reached over fingerprints at most ``max_distance`` bits apart.  Null, empty
    and blank texts have fingerprint zero and link like any other; repeated
    rows stay; a null id takes the smallest other id of its group, if any.
    """
    return _grouped(documents, id_column, text_column, shingle_words, max_distance).select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def without_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """``documents`` with one document, that of the smallest id, left of each group.

    Groups are those of ``near_duplicate_groups``.  Of several rows with the
    smallest id, one with the smallest fingerprint stays.  Rows without an id
    stay.
    """
    groups = _grouped(documents, id_column, text_column, shingle_words, max_distance)
    groups = stored(groups.where("id is not null"), "near-duplicate-groups")
    leads = F.col("id") == F.col("component_id")
    ids = groups.groupBy("id").agg((F.count("*") > 1).alias("repeated"), F.max(leads).alias("leads"))
    # An id on one row decides by itself; rows that share one are told apart by their fingerprints.
    marked = stored(ids.where("repeated or not leads").withColumnRenamed("id", "_id"), "removed-or-repeated-ids")
    same_id = F.col(id_column) == F.col("_id")
    single = documents.join(marked, same_id, "left_anti")
    first = groups.where(leads).groupBy("component").agg(F.min(F.struct("id", "print")).alias("first"))
    first = first.select(F.col("first.id").alias("_id"), F.col("first.print").alias("_print"))
    repeated = (
        documents.join(marked.where("repeated and leads"), same_id, "left_semi")
        .select(
            F.struct(*documents.columns).alias("row"),
            F.col(id_column).alias("own_id"),
            fingerprint_column(F.col(text_column), shingle_words).alias("own_print"),
        )
        .join(first, (F.col("own_id") == F.col("_id")) & (F.col("own_print") == F.col("_print")), "left_semi")
        .dropDuplicates(["own_id", "own_print"])
    )
    return single.select(*documents.columns).union(repeated.select("row.*"))
