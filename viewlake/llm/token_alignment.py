"""Match the tokens that two tokenizers make of the same texts.

Both cut a text's bytes, in different places.  Where both end a token at the
same byte, their last tokens are linked, and such ends divide the tokens into
groups that stand for the same bytes.

All texts of a batch are merged in step: one vector holds the places of every
text in both lists of tokens, and each step moves the token that ends first.
Long texts take several places, so that no text holds up the others, and texts
that are done leave the vector.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm.byte_pairs import PATTERN, ByteEncoder
from viewlake.llm.piece_encoding import piece_bytes
from viewlake.llm.staging import staged
from viewlake.llm.text_batches import text_steps

#: Bytes of text merged at one place of the vector.
LANE = 1024

ALIGNED = "struct<n_a: bigint, n_b: bigint, groups: string, links: array<struct<a: int, b: int>>>"


def byte_level_ranks(vocabulary: str) -> dict[bytes, int]:
    """Each token's bytes and its id, from the JSON text of a byte-level vocabulary.

    Ids must follow the order of merges, so that they can serve as ranks.
    """
    model = json.loads(vocabulary)["model"]
    ids = model["vocab"]
    merged = [ids["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if merged != list(range(256, 256 + len(merged))):
        raise ValueError("the vocabulary's ids aren't in the order of its merges")
    # Bytes that show are written as their character, others from U+0100 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    return {bytes(map(byte_of.get, token)): i for token, i in ids.items() if i < 256 + len(merged)}


class Side:
    """One tokenizer's ids of a batch of texts, end to end."""

    def __init__(self, ids: list[bytes], names: pa.Array):
        self.ids = np.frombuffer(b"".join(ids), np.int32)
        self.bounds = np.cumsum([0, *(len(x) // 4 for x in ids)])
        _, ends, data = names.take(pa.array(self.ids)).buffers()
        self.ends = np.frombuffer(ends, np.int64)[1:] if len(self.ids) else np.zeros(0, np.int64)
        self.data = memoryview(data or b"").cast("B")
        self.text_ends = np.r_[0, self.ends][self.bounds]

    def text(self, i: int) -> memoryview:
        return self.data[self.text_ends[i] : self.text_ends[i + 1]]


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of tokens in both lists that end at the same byte, in order.

    ``starts`` holds the byte at which each place of the vector begins.
    """
    edge = lambda ends: np.r_[np.searchsorted(ends, starts, "right"), len(ends)]
    a, b = edge(a_ends), edge(b_ends)
    state = np.stack([a[:-1], b[:-1], a[1:], b[1:]])
    found = [np.zeros((2, 0), np.int64)]
    while True:
        live = (state[0] < state[2]) & (state[1] < state[3])
        if not live.all():
            state = state[:, live]
        if not state.shape[1]:
            break
        a_end, b_end = a_ends[state[0]], b_ends[state[1]]
        found.append(state[:2, a_end == b_end])
        state[0] += a_end <= b_end
        state[1] += b_end <= a_end
    links = np.concatenate(found, axis=1)
    return tuple(links[:, np.argsort(links[0])])


class Names:
    """Ids in writing, each with the mark that may follow it."""

    MARKS = (",", "|", ";", "")

    def __init__(self, size: int):
        self.names = pa.array([f"{i}{mark}" for i in range(size) for mark in self.MARKS], pa.large_string())

    def written(self, ids: np.ndarray, mark: np.ndarray, bounds: np.ndarray) -> list[str]:
        _, ends, data = self.names.take(pa.array(4 * ids + mark)).buffers()
        ends = np.frombuffer(ends, np.int64)[bounds] if len(ids) else np.zeros(len(bounds), np.int64)
        whole = memoryview(data or b"")
        return [str(whole[start:end], "ascii") for start, end in zip(ends, ends[1:])]


def _groups_in_order(a: Side, b: Side, a_link: np.ndarray, b_link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of both sides, group by group, and the mark after each."""
    last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    last_a[a_link] = last_b[b_link] = 1
    last_b *= 2
    last_b[b.bounds[1:][np.diff(b.bounds) > 0] - 1] = 3
    # A token stands after all tokens of earlier groups, and B's after A's own.
    group_a, group_b = np.cumsum(last_a) - (last_a > 0), np.cumsum(last_b > 0) - (last_b > 0)
    at_a = np.arange(len(a.ids)) + np.r_[0, b_link + 1][group_a]
    at_b = np.arange(len(b.ids)) + (a_link + 1)[group_b]
    ids, marks = np.zeros(len(at_a) + len(at_b), np.int64), np.zeros(len(at_a) + len(at_b), np.int64)
    ids[at_a], ids[at_b], marks[at_a], marks[at_b] = a.ids, b.ids, last_a, last_b
    return ids, marks


class Aligner:
    """Both tokenizers and the bytes of their tokens, for one task."""

    def __init__(self, vocabulary: str, model: bytes):
        import sentencepiece

        ranks = byte_level_ranks(vocabulary)
        self.bytes, self.pieces = ByteEncoder(ranks, PATTERN), sentencepiece.SentencePieceProcessor(model_proto=model)
        a, b = sorted(ranks, key=ranks.get), piece_bytes(model)
        self.a_bytes, self.b_bytes = pa.array(a, pa.large_binary()), pa.array(b, pa.large_binary())
        self.names = Names(max(len(a), len(b)))

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        said = [" " + text if text else "" for text in texts.to_pylist()]
        ids = [(self.bytes(s), array("i", self.pieces.encode(s[1:])).tobytes()) if s else (b"", b"") for s in said]
        a, b = Side([x for x, _ in ids], self.a_bytes), Side([y for _, y in ids], self.b_bytes)
        whole = [s.encode() for s in said]
        same = [a.text(i) == w and b.text(i) == w for i, w in enumerate(whole)]
        if not all(same):
            ids = [pair if ok else (b"", b"") for pair, ok in zip(ids, same)]
            a, b = Side([x for x, _ in ids], self.a_bytes), Side([y for _, y in ids], self.b_bytes)
        starts = np.concatenate([np.zeros(0, np.int64), *(np.arange(s, e, LANE) for s, e in zip(a.text_ends, a.text_ends[1:]))])
        a_link, b_link = common_ends(a.ends, b.ends, starts)
        written = self.names.written(*_groups_in_order(a, b, a_link, b_link), a.bounds + b.bounds)
        pairs = pa.StructArray.from_arrays([pa.array(a.ids[a_link]), pa.array(b.ids[b_link])], ["a", "b"])
        links = pa.ListArray.from_arrays(pa.array(np.searchsorted(a_link, a.bounds), pa.int32()), pairs)
        columns = [pa.array(np.diff(a.bounds), pa.int64()), pa.array(np.diff(b.bounds), pa.int64()), pa.array(written, pa.string()), links]
        return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "groups", "links"])


def align(text: Column, vocabulary: str, model: bytes) -> Column:
    """``n_a, n_b, groups, links`` of each text.

    A is a byte-level vocabulary (the JSON text of its file) and B a
    SentencePiece model, which reads every text with a space before it.  A gets
    that space too.  ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``, and ``links``
    the last ids of each group.  Null and empty texts have no tokens, nor have
    those that either tokenizer doesn't give back byte for byte.
    """

    @F.arrow_udf(ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(vocabulary, model)
        for texts in batches:
            yield from (aligner(texts[some]) for some in text_steps(texts))

    return aligned(text)


def count_links(rows: DataFrame) -> DataFrame:
    """``a, b, count, best`` for each pair of ids linked anywhere in ``links``.

    ``best`` marks the pairs with the highest count of their B id.  Of two
    linked tokens one ends with the other, so there are no more pairs than the
    vocabularies have endings of tokens: the table stays small with any corpus.
    """
    counts = rows.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count("*").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def with_link_scores(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``n_best`` and ``count_sum`` in place of ``links``.

    They say how many links of a row are the best of their B id, and how often
    its links occur in all rows, added up.  ``key`` tells the rows apart.
    """
    counts = F.broadcast(staged(count_links(rows), "link_counts"))
    links = rows.select(key, F.explode("links").alias("l")).select(key, "l.a", "l.b")
    scores = links.join(counts, ["a", "b"]).groupBy(key).agg(F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    none = F.lit(0).cast("long")
    scored = rows.drop("links").join(scores, key, "left")
    return scored.withColumns({"n_best": F.coalesce("n_best", none), "count_sum": F.coalesce("count_sum", none)})
