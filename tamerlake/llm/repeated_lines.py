"""Removal of long lines that many documents share.

Two Bloom filters over all lines find the suspects cheaply: one holds the bits
set by any document's line, the other those set by two or more.  A line whose
bits are all in the second filter may be repeated; every truly repeated line
is.  Only these suspects are shuffled, as 128-bit digests, to be counted
exactly.  Documents without a suspect line never leave their partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tamerlake.llm.common import stored

#: Bits of each filter.  Fuller filters let more single lines through to the
#: exact count, which then costs more but stays right.
FILTER_BITS = 1 << 28
SLICE_BITS = 1 << 20
PROBES = 2


def line_key(line: bytes, min_length: int) -> bytes | None:
    """Digest of a line without outer white space, A-Z lower-cased; None if too short."""
    line = line.strip().lower()
    if len(line) < min_length or (len(line) < 4 * min_length and len(line.decode()) < min_length):
        return None
    return xxh3_128_digest(line)


def _positions(digests: list[bytes], filter_bits: int) -> np.ndarray:
    """The filter positions of each digest, one row per digest."""
    halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    probes = [halves[:, 0] + np.uint64(i) * halves[:, 1] for i in range(PROBES)]
    return np.stack(probes, axis=1) & np.uint64(filter_bits - 1)


def _keys(text: bytes | None, min_length: int) -> set[bytes]:
    keys = {line_key(line, min_length) for line in (text or b"").split(b"\n")}
    keys.discard(None)
    return keys


def _marks(min_length: int, filter_bits: int):
    """Per batch and slice: the positions set by one document at least, and by two at least."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [k for text in batch.column(0).to_pylist() for k in _keys(text, min_length)]
            if not digests:
                continue
            positions, times = np.unique(_positions(digests, filter_bits), return_counts=True)
            slices = positions // SLICE_BITS
            starts = np.flatnonzero(np.diff(slices, prepend=np.uint64(filter_bits)))
            offsets = (positions % SLICE_BITS).astype(np.uint32)
            cuts = list(zip(starts, [*starts[1:], len(slices)]))
            yield pa.RecordBatch.from_pydict(
                {
                    "slice": pa.array(slices[starts].astype(np.int32)),
                    "once": pa.array([offsets[a:b].tobytes() for a, b in cuts], pa.binary()),
                    "twice": pa.array([offsets[a:b][times[a:b] > 1].tobytes() for a, b in cuts], pa.binary()),
                }
            )

    return mark


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the marks of each slice, which arrive one after the other, one bitmap pair at a time."""

    def packed(number: int, twice: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits(twice, bitorder="little").tobytes()
        return pa.RecordBatch.from_pydict(
            {"slice": pa.array([number], pa.int32()), "bits": pa.array([bits], pa.binary())}
        )

    current = None
    for batch in batches:
        for number, one, two in zip(*(c.to_pylist() for c in batch.columns)):
            if number != current:
                if current is not None:
                    yield packed(current, twice)
                current, once, twice = number, np.zeros(SLICE_BITS, bool), np.zeros(SLICE_BITS, bool)
            seen = np.frombuffer(one, np.uint32)
            twice[seen[once[seen]]] = True
            once[seen] = True
            twice[np.frombuffer(two, np.uint32)] = True
    if current is not None:
        yield packed(current, twice)


def repeat_filter(texts: DataFrame, min_length: int, filter_bits: int) -> np.ndarray:
    """The filter of bits set by lines of two or more documents, ``filter_bits`` / 8 bytes."""
    marks = texts.mapInArrow(_marks(min_length, filter_bits), "slice int, once binary, twice binary")
    merged = (
        marks.repartition(F.col("slice"))
        .sortWithinPartitions("slice")
        .mapInArrow(_merge, "slice int, bits binary")
    )
    bits = np.zeros(filter_bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        start = row["slice"] * SLICE_BITS // 8
        bits[start : start + SLICE_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _suspects(repeats: Broadcast, min_length: int, filter_bits: int):
    def suspects(texts: pa.Array) -> pa.Array:
        bits, found = repeats.value, []
        for text in texts.to_pylist():
            keys = list(_keys(text, min_length))
            if keys:
                at = _positions(keys, filter_bits)
                hit = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
                keys = [k for k, all_set in zip(keys, hit.all(axis=1)) if all_set]
            found.append(keys)
        return pa.array(found, pa.list_(pa.binary()))

    return F.arrow_udf(suspects, "array<binary>")


def _rewritten(min_length: int):
    kind = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])

    def rewrite(texts: pa.Array, drops: pa.Array) -> pa.Array:
        rows = []
        for text, dropped in zip(texts.to_pylist(), drops.to_pylist()):
            lines = (text or b"").split(b"\n")
            kept = lines
            if dropped:
                dropped = set(dropped)
                kept = [x for x in lines if line_key(x, min_length) not in dropped]
            rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pa.array([dict(zip(kind.names, r)) for r in rows], kind)

    return F.arrow_udf(rewrite, "text string, n_lines long, n_dropped long")


def drop_repeated_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = 40,
    min_documents: int = 5,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Keep each long line that ``min_documents`` share only in the document of the largest id.

    Lines are compared without outer white space and with A-Z lower-cased;
    those under ``min_length`` characters always stay.  Returns the id column,
    ``text`` without the dropped lines, ``n_lines`` (before) and ``n_dropped``.
    A null or empty text is one empty line.  Rows that repeat an id count as
    one document; rows without an id count as one that never holds the largest.
    """
    if filter_bits < SLICE_BITS or filter_bits & (filter_bits - 1):
        raise ValueError(f"filter_bits must be a power of two of at least {SLICE_BITS}")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("body"))
    spark = documents.sparkSession
    repeats = spark.sparkContext.broadcast(repeat_filter(texts.select("body"), min_length, filter_bits))
    marked = texts.withColumn("suspects", _suspects(repeats, min_length, filter_bits)("body"))

    suspects = stored(marked.select("id", F.explode("suspects").alias("line")).distinct(), "suspect-lines")
    # Stored, so that the join below is a plain one, which Spark can split for a line that most documents hold.
    shared = stored(
        suspects.groupBy("line")
        .agg(F.count("*").alias("n_documents"), F.max("id").alias("keeper"))
        .where(F.col("n_documents") >= min_documents)
        .select("line", "keeper"),
        "shared-lines",
    )
    drops = (
        suspects.join(shared, "line")
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("of"))
        .agg(F.collect_list("line").alias("drops"))
    )
    plain = marked.where(F.size("suspects") == 0).select("id", "body", F.array().cast("array<binary>").alias("drops"))
    touched = (
        marked.where(F.size("suspects") > 0)
        .select("id", "body")
        .join(drops, F.col("id").eqNullSafe(F.col("of")), "left")
        .select("id", "body", "drops")
    )
    result = plain.union(touched).withColumn("new", _rewritten(min_length)("body", "drops"))
    return result.select(F.col("id").alias(id_column), "new.text", "new.n_lines", "new.n_dropped")
