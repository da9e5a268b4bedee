"""Byte-level BPE ids of texts, and ids back to bytes.

A rank file names the tokens, and a pattern cuts a text into the pieces that are
encoded one by one.  Pieces recur: for the published pattern, many texts are cut
at once and each different piece among them is encoded only once.

Very long texts, and texts under another pattern, are encoded one by one.  Long
ones are cut where the pattern always cuts, so that a task holds the ids of one
stretch at a time.  White space can be too long for the pattern's look-ahead.  It
is then encoded as the one piece that it is.

Decoding gives bytes: a part of the ids of a text may end inside a character.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from viewlake.llm.text_batches import laid_out, list_steps, lists_of, text_steps
from viewlake.llm.text_pieces import piece_starts

#: How texts are split before merging, as the vocabulary's authors published it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text whose different pieces are encoded together.
TOGETHER = 4_000_000
#: Characters after which a long text is cut at the next safe place.
STRETCH = 100_000
#: White space as the pattern has it: Python adds the separators 1C to 1F.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: No piece holds white space after another character, a digit after a letter,
#: or a letter or ideograph before one of these marks.
SAFE_CUT = re.compile(rf"{OTHER}(?={SPACE})|[A-Za-z](?=[0-9])|[A-Za-z一-龥](?=[.,;:!?/=+，。、；：！？])")
LONG_SPACE = re.compile(rf"{SPACE}{{{STRETCH},}}")


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, to send along with a job's tasks."""
    with open(path, "rb") as file:
        return file.read()


def token_ranks(ranks: bytes) -> dict[bytes, int]:
    """Each token's bytes and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


def stretches(text: str) -> Iterator[str]:
    """Parts of a text whose pieces are those of the whole."""
    start = 0
    while len(text) - start > STRETCH and (cut := SAFE_CUT.search(text, start + STRETCH)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


class ByteEncoder:
    """Ids of texts as bytes of 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.pattern = ranks, pattern
        self.split = self._encoding(pattern).encode_ordinary

    def _encoding(self, pattern: str):
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def whole(self) -> Callable[[str], list[int]]:
        """Ids of one piece, however long; made only for texts that need it."""
        return self._encoding(r"(?s:.+)").encode_ordinary

    @cached_property
    def lines(self) -> Callable[..., np.ndarray]:
        """Ids of lines, each encoded as one piece, with those of the breaks between."""
        return self._encoding(r"[^\n]+|\n").encode_to_numpy

    def pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Ids of pieces, none of them empty."""
        # Pieces go to the library as lines; the few that hold line breaks go alone.
        broken = pc.match_substring(pieces, b"\n")
        lines = pa.ListArray.from_arrays(pa.array([0, len(pieces)], pa.int32()), pc.if_else(broken, b"", pieces))
        ids = self.lines(pc.binary_join(lines, b"\n")[0].as_py().decode(), disallowed_special=())
        breaks = ids == self.ranks[b"\n"]
        ends = np.r_[np.flatnonzero(breaks), len(ids)] - np.arange(len(pieces))
        alone = [self.whole(piece.decode()) for piece in pieces.filter(broken).to_pylist()]
        order = np.arange(len(pieces))
        order[broken.to_numpy(zero_copy_only=False)] = len(pieces) + np.arange(len(alone))
        return pa.concat_arrays([lists_of(pa.array(ids[~breaks].view(np.int32)), ends), pa.array(alone, pa.list_(pa.int32()))]).take(pa.array(order))

    def __call__(self, text: str) -> bytes:
        if len(text) <= STRETCH:
            return array("I", self.split(text)).tobytes()
        return b"".join(array("I", ids).tobytes() for part in stretches(text) for ids in self._ids(part))

    def _ids(self, part: str) -> Iterator[list[int]]:
        start = 0
        for run in LONG_SPACE.finditer(part):
            # The last character goes with what follows.
            end = run.end() if run.end() == len(part) else run.end() - 1
            yield self.split(part[start : run.start()])
            yield self.whole(part[run.start() : end])
            start = end
        yield self.split(part[start:])


@lru_cache(1)
def encoder(ranks: bytes, pattern: str) -> ByteEncoder:
    return ByteEncoder(token_ranks(ranks), pattern)


def encode(text: Column, ranks: bytes, pattern: str = PATTERN) -> Column:
    """Ids of each text, without special tokens; none for a null or empty text."""

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoded = encoder(ranks, pattern)
        for texts in batches:
            yield from (_ids_of(texts[some], encoded) for some in text_steps(texts, TOGETHER))

    return ids_of(text)


def _ids_of(texts: pa.Array, encoded: ByteEncoder) -> pa.ListArray:
    data, bounds = laid_out(texts)
    if encoded.pattern == PATTERN and 0 < len(data) <= TOGETHER:
        starts = piece_starts(data, bounds)
        pieces = _cut(data, np.r_[starts, len(data)]).dictionary_encode()
        ids = encoded.pieces(pieces.dictionary).take(pieces.indices)
        return lists_of(ids.values, ids.offsets.to_numpy()[np.searchsorted(starts, bounds[1:])])
    ids = [encoded(text) if text else b"" for text in texts.to_pylist()]
    ends = np.cumsum([len(x) // 4 for x in ids])
    return lists_of(pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))]), ends)


def packed(ids: Column) -> Column:
    """Ids as unsigned 32-bit numbers, lowest byte first; empty for null."""

    @F.arrow_udf("binary")
    def bytes_of(rows: pa.Array) -> pa.Array:
        values, bounds = _values(rows)
        return _cut(values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), 4 * bounds)

    return bytes_of(ids)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that each list of ids stands for; empty for null or no ids."""

    @F.arrow_udf("binary")
    def bytes_of(rows: pa.Array) -> pa.Array:
        names = token_names(ranks)
        return pa.concat_arrays([_bytes_of(step, names) for step in list_steps(rows)] or [pa.array([], pa.binary())])

    return bytes_of(ids)


@lru_cache(1)
def token_names(ranks: bytes) -> pa.Array:
    """The bytes of every id, in order."""
    tokens = token_ranks(ranks)
    names = [b""] * (max(tokens.values()) + 1)
    for token, rank in tokens.items():
        names[rank] = token
    return pa.array(names, pa.large_binary())


def _bytes_of(rows: pa.ListArray, names: pa.Array) -> pa.Array:
    values, bounds = _values(rows)
    _, ends, data = names.take(values).buffers()
    ends = np.frombuffer(ends, np.int64) if ends else np.zeros(1, np.int64)
    return _cut(data or b"", ends[bounds])


def _values(rows: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """All ids of a batch, and where each list begins and ends among them."""
    rows = rows.fill_null([]) if rows.null_count else rows
    bounds = rows.offsets.to_numpy()
    return rows.values[bounds[0] : bounds[-1]], bounds - bounds[0]


def _cut(data, bounds: np.ndarray) -> pa.Array:
    """``data`` cut at ``bounds`` into binary values."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
