"""Encode texts to SentencePiece ids, and ids back to texts.

No piece of the vocabulary holds a white-space marker after another character,
or a line break beside one.  A text can therefore be cut before each run of
markers and around each line break, and the ids of the parts joined.  Each task
keeps a table of the parts it has met, so a word is segmented once and then
looked up; the rest of the work is joining byte strings.  Decoding takes the
bytes of every piece from a table of the vocabulary.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: SentencePiece's sign for white space.
MARK = "▁"
CHUNK = re.compile(f"[ {MARK}]*[^ {MARK}\n]+|[ {MARK}]+|\n")
#: Parts kept in a task's table, which starts anew when full, and their length.
TABLE_PARTS, PART_LENGTH = 300_000, 64
#: Texts handled at a time, which keeps a task's memory small.
ROWS = 500


def read_model(path: str) -> bytes:
    """The model file's bytes, to send along with a job's tasks."""
    with open(path, "rb") as file:
        return file.read()


class PartTable(dict):
    """Ids of text parts, as bytes of 32-bit numbers, made when first asked for."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, part: str) -> bytes:
        # The library puts a marker before a text.  A line break takes it here.
        ids = array("i", self.processor.encode("\n" + part)[2:]).tobytes()
        if len(part) <= PART_LENGTH:
            if len(self) >= TABLE_PARTS:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join([self[part] for part in CHUNK.findall(" " + text)]) if text else b""


def in_steps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows in smaller arrays."""
    for batch in batches:
        yield from (batch.slice(start, ROWS) for start in range(0, len(batch), ROWS))


def encode(text: Column, model: bytes) -> Column:
    """Ids of each text as the library gives them, without begin or end ids.

    A null or empty text has no ids.
    """

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PartTable(model)
        for batch in in_steps(batches):
            ids = [table.encode(text) for text in batch.to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return ids_of(text)


def piece_bytes(model: bytes) -> list[bytes]:
    """What each id adds to a text."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def written(i: int) -> bytes:
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        if processor.is_unknown(i):
            return " ⁇ ".encode()
        return b"" if processor.is_control(i) else piece.replace(MARK, " ").encode()

    return [written(i) for i in range(processor.get_piece_size())]


def decode(ids: Column, model: bytes) -> Column:
    """The text of each list of ids; empty for null or no ids.

    Ids must come from ``encode``: bytes of a character are expected together.
    """

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pa.array(piece_bytes(model), pa.binary())
        for batch in in_steps(batches):
            rows = batch.fill_null([]) if batch.null_count else batch
            edges = rows.offsets.to_numpy()
            said = pieces.take(rows.values[edges[0] : edges[-1]])
            _, offsets, data = said.buffers()
            at = np.frombuffer(offsets, np.int32, len(said) + 1)[edges - edges[0]]
            whole = data.to_pybytes() if data else b""
            # The marker before a text isn't part of it.
            texts = [whole[a + 1 : b] if whole[a : a + 1] == b" " else whole[a:b] for a, b in zip(at, at[1:])]
            yield pa.array(texts, pa.binary()).cast(pa.string())

    return text_of(ids)
