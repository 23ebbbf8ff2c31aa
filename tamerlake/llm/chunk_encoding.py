"""Byte-pair encoding that encodes a passage once, however many texts share it.

A rolling hash over the last bytes decides where a text is cut, so a passage is
cut at the same places in every text that holds it.  Each Python worker encodes
a chunk once and looks it up when it comes again.  Cuts fall inside words, so
the text around a join is encoded again, with a whole word of each chunk.  When
both words get the ids that they have in their chunks, the join is closed; else
the stretch grows by a chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamerlake.llm.token_files import PieceIds, piece_ids

#: The rolling hash covers 32 bytes; one place in 2 ** CUT_BITS is a cut.
CUT_BITS = 11
#: Characters of chunks that each Python worker remembers.
KNOWN_CHARACTERS = 1 << 21
#: A random number for each byte.
BYTE_HASHES = np.random.default_rng(5).integers(0, 1 << 32, 256, np.uint32)


class Chunk(NamedTuple):
    """The ids inside a chunk, and what is needed to join it to its neighbours."""

    start: str  #: the text up to the end of the first whole word
    first: bytes  #: ids of the first whole word
    inside: bytes  #: ids between the first and the last whole word
    last: bytes  #: ids of the last whole word
    end: str  #: the text from the last whole word on


def content_chunks(text: str) -> list[str]:
    """The text cut after every place where the hash of the last 32 bytes is small."""
    data = text.encode()
    codes = np.frombuffer(data, np.uint8)
    hashes = BYTE_HASHES[codes]
    for width in (1, 2, 4, 8, 16):
        earlier = hashes[:-width] << np.uint32(width)
        hashes[width:] += earlier
    starts_character = (codes[1:] & 0xC0) != 0x80
    cuts = np.flatnonzero((hashes[:-1] >> np.uint32(32 - CUT_BITS) == 0) & starts_character) + 1
    places = [0, *cuts.tolist(), len(data)]
    return [data[start:end].decode() for start, end in zip(places, places[1:])]


def _word_starts(text: str, find: Callable, place: int, step: int) -> Iterator[int]:
    """Places of single spaces between words, from either end."""
    while 0 < (place := find(place)) < len(text) - 1:
        if not text[place - 1].isspace() and not text[place + 1].isspace():
            yield place
        place += step


class ChunkIds(dict):
    """Every chunk's ids; None for chunks with too few words to be told from their neighbours."""

    def __init__(self, pieces: PieceIds):
        self.pieces = pieces
        self.characters = 0

    def __missing__(self, text: str) -> Chunk | None:
        self.characters += len(text)
        if self.characters > KNOWN_CHARACTERS:
            self.clear()
            self.characters = len(text)
        from_left = _word_starts(text, lambda place: text.find(" ", place), 1, 1)
        from_right = _word_starts(text, lambda place: text.rfind(" ", 0, place), len(text), 0)
        a, b = next(from_left, 0), next(from_left, 0)
        d, c = next(from_right, 0), next(from_right, 0)
        chunk = None
        if a < b <= c < d:
            ids = self.pieces.of_text
            chunk = Chunk(text[:b], ids(text[a:b]), ids(text[b:c]), ids(text[c:d]), text[c:])
        self[text] = chunk
        return chunk

    def of_text(self, text: str) -> bytes:
        """The ids of a whole text, each in 2 bytes or 4 as the tokenizer's ``code`` says."""
        closed: list[bytes] = []
        stretch, last = "", b""
        for part in content_chunks(text) if text else ():
            if chunk := self[part]:
                again = self.pieces.of_text(stretch + chunk.start)
                if again.startswith(last) and again.endswith(chunk.first):
                    closed += again, chunk.inside
                    stretch, last = chunk.end, chunk.last
                    continue
            stretch += part
        return b"".join(closed) + self.pieces.of_text(stretch)


@cache
def chunk_ids(tokenizer_path: str) -> ChunkIds:
    """The chunks that this Python worker knows, kept from task to task."""
    return ChunkIds(piece_ids(tokenizer_path))


def encoded_column(text: Column, tokenizer_path: str) -> Column:
    """The token ids of a text column, without special tokens around them; none for null."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        chunks = chunk_ids(tokenizer_path)
        kind = np.dtype(np.uint16 if chunks.pieces.code == "H" else np.uint32)
        ids = [np.frombuffer(chunks.of_text(text or ""), kind) for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))

    return encode(text)


@cache
def token_bytes(tokenizer_path: str) -> list[bytes]:
    """The bytes that each token id stands for.

    Byte-level vocabularies write a byte that is no printable Latin-1 character
    as the next unused character from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [code for code in range(256) if code not in printable]
    byte_of = {chr(code): code for code in printable} | {chr(256 + i): code for i, code in enumerate(others)}
    tokenizer = piece_ids(tokenizer_path).tokenizer
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [bytes(map(byte_of.__getitem__, token)) for token in tokens]


def decoded_column(ids: Column, tokenizer_path: str) -> Column:
    """The texts that token ids stand for, special tokens included."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        known = token_bytes(tokenizer_path)
        # One row's ids at a time become Python numbers, which take much more room than the array.
        lists = (row.values.to_numpy().tolist() for row in rows)
        texts = (b"".join(map(known.__getitem__, ids)).decode(errors="replace") for ids in lists)
        return pa.array(texts, pa.string())

    return decode(ids)


def encode_and_decode(
    documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document's id, its token ids ``ids`` and ``decoded``, the text that these stand for.

    The file at ``tokenizer_path`` must hold a byte-level tokenizer, whose words
    start with the space before them.  Null and empty texts have no ids.  Rows
    that repeat, and rows without an id, are encoded like any other.
    """
    encoded = documents.select(id_column, encoded_column(F.col(text_column), tokenizer_path).alias("ids"))
    return encoded.select("*", decoded_column(F.col("ids"), tokenizer_path).alias("decoded"))
