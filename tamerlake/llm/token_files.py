"""Token ids of a corpus in flat binary files for memory-mapped reading.

A folder holds, for every part, ``NNNNN.ids`` (all token ids, unsigned
integers of 2 bytes where the vocabulary allows it, else 4), ``NNNNN.offsets``
(64-bit place of each document's first id, counted over all parts, and the end
of the last document) and ``NNNNN.docs`` (64-bit document ids).  All numbers
are little-endian.  ``index.json`` lists the parts in order.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Text pieces whose ids each Python worker remembers.
KNOWN_PIECES = 1 << 20
#: Ids read back at a time.
READ_IDS = 1 << 20


class WideSpace(ValueError):
    """A space before other white space, where a text can't be cut."""


class PieceIds(dict):
    """Token ids, as bytes, of a word with the space before it.

    The tokenizer never merges across the start of a single space between two
    words, nor across a single line break, so the pieces between such places
    can be encoded one by one, and a word that comes again is looked up.
    """

    LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"

    def encoded(self, piece: str) -> bytes:
        return array(self.code, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece[:1] == " " and not piece[1:2].strip():
            raise WideSpace(piece)
        before, line_break, after = piece.partition("\n")
        if before and after and not before[-1].isspace() and not after[0].isspace():
            return self[before] + self[line_break] + self[after]
        ids = self.encoded(piece)
        if len(self) >= KNOWN_PIECES:
            self.clear()
        self[piece] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids of a whole text.

        Where every space stands before a word and no added token ends a run of
        white space, a cut before each space is right too, and faster.
        """
        if "\0" not in text and not any(token in text for token in self.added):
            try:
                return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0"))) if text else b""
            except WideSpace:
                pass
        first, *others = self.LONE_SPACE.split(text)
        return self.encoded(first) + b"".join(map(self.__getitem__, others))


@cache
def piece_ids(tokenizer_path: str) -> PieceIds:
    """The pieces that this Python worker knows, kept from task to task."""
    return PieceIds(tokenizer_path)


def _local(folder: str) -> Path:
    """The mounted folder behind a path or file: address."""
    address = urlparse(folder)
    if address.scheme not in ("", "file"):
        raise ValueError(f"token files are memory-mapped and need a mounted folder, not {folder}")
    return Path(unquote(address.path))


def _replace(path: Path, write) -> None:
    """Write a file under a name of its own first, so a task that runs again leaves whole files."""
    part = path.with_name(f"{path.name}.{uuid.uuid4().hex}")
    with part.open("wb") as out:
        write(out)
    os.replace(part, path)


def _written(folder: str, tokenizer_path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, target = piece_ids(tokenizer_path), _local(folder)
        number = TaskContext.get().partitionId()
        end = array(pieces.code, [end_id]).tobytes()
        docs, lengths = array("q"), array("q", [0])

        def ids(out) -> None:
            for batch in batches:
                for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                    data = pieces.of_text(text or "") + end
                    out.write(data)
                    docs.append(-1 if doc is None else doc)
                    lengths.append(len(data) // len(end))

        _replace(target / f"{number:05}.ids", ids)
        _replace(target / f"{number:05}.docs", docs.tofile)
        _replace(target / f"{number:05}.lengths", lengths.tofile)
        yield pa.RecordBatch.from_pylist(
            [{"part": number, "n_docs": len(docs), "n_ids": sum(lengths), "id_bytes": len(end)}]
        )

    return write


def _offsets_written(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                name = _local(folder) / f"{part['part']:05}"
                offsets = np.fromfile(name.with_suffix(".lengths"), "<i8").cumsum() + part["base"]
                _replace(name.with_suffix(".offsets"), offsets.tofile)
            yield batch.select(["part"])

    return write


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every text, end it with ``end_id`` and write the files in ascending id order.

    ``folder`` must be mounted on every worker.  Null texts count as empty and
    give the end id alone.  Rows without an id come first and are stored as id
    -1; rows that repeat an id stand side by side.  No documents give an index
    without parts.
    """
    spark = documents.sparkSession
    _local(folder).mkdir(parents=True, exist_ok=True)
    parts = (
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("body"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(_written(folder, tokenizer_path, end_id), "part long, n_docs long, n_ids long, id_bytes long")
        .collect()
    )
    parts = sorted((p.asDict() for p in parts if p["n_docs"]), key=lambda p: p["part"])
    for part, base in zip(parts, accumulate((p["n_ids"] for p in parts), initial=0)):
        part["base"] = base
    if parts:
        _part_rows(spark, parts).mapInArrow(_offsets_written(folder), "part long").collect()
    _replace(_local(folder) / "index.json", lambda out: out.write(json.dumps(parts).encode()))


def _part_rows(spark: SparkSession, parts: list[dict]) -> DataFrame:
    """One row per part, each in a partition of its own."""
    schema = "part long, n_docs long, id_bytes long, base long"
    rows = [tuple(p[k] for k in ("part", "n_docs", "id_bytes", "base")) for p in parts]
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, max(1, len(rows))), schema)


def _documents_read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                name = _local(folder) / f"{part['part']:05}"
                ids = np.memmap(name.with_suffix(".ids"), f"<u{part['id_bytes']}", "r")
                docs = np.memmap(name.with_suffix(".docs"), "<i8", "r")
                offsets = np.memmap(name.with_suffix(".offsets"), "<i8", "r")
                first = 0
                while first < len(docs):
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_IDS)))
                    last = min(last, len(docs))
                    places = offsets[first : last + 1] - part["base"]
                    texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(places, places[1:])]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(np.array(docs[first:last])),
                            "start": pa.array(np.array(offsets[first:last])),
                            "ids": pa.array(texts, pa.binary()),
                        }
                    )
                    first = last

    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: ``doc_id``, ``start`` (ids before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, whatever the files use.
    """
    parts = json.loads((_local(folder) / "index.json").read_text())
    return _part_rows(spark, parts).mapInArrow(_documents_read(folder), "doc_id long, start long, ids binary")
