"""Remove long byte strings that occur more than once in a corpus.

A suffix array would sort every position.  Here a small cover of positions
stands for all: for every stretch of the given length it holds the place whose
next ``KEY`` bytes hash lowest.  The choice depends on the stretch alone, so two
equal stretches always have their covered place at the same offset.

1. Covered places are ranked by their key and by their context, which joins all
   stretches that have this place.  Where a whole context recurs, all of it is
   repeated.
2. Only keys met in different contexts are left, at the edges of copies.  One
   text per distinct context is compared, a bucket of keys at a time, start by
   start, so the work follows the number of contexts and never their pairs.
   The contexts of a very common key are never brought together: they are
   hashed in batches, and Spark counts equal hashes.
3. The repeated parts are joined back to every place with that context and
   merged for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.staging import staged

#: Bytes that key a covered place.
KEY = 64
#: Bytes of text hashed at a time, few enough for a processor's cache, unless
#: one text is longer.
STEP = 200_000
#: Contexts sent to one call.
BUNDLE = 256
#: Contexts of one key beyond which they are not compared in one task.
MOST_CONTEXTS = 16_384
#: Neighbouring offsets that are judged together first for such a key.
RANGE = 24

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 2**64, 256, np.uint64)


class Hasher:
    """Hashes of any stretch of a byte array, from one running sum."""

    _powers = _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) > len(Hasher._powers):
            size = max(len(data), 1 << 16)
            powers = lambda base: np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
            Hasher._powers, Hasher._inverse = powers(_BASE), powers(pow(_BASE, -1, 2**64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * Hasher._powers[: len(data)], out=self.sums[1:])

    def __call__(self, start, end) -> np.ndarray:
        """Hashes from each ``start`` to ``end``: arrays, or slices of equal length."""
        out = (self.sums[end] - self.sums[start]) * Hasher._inverse[start]
        out ^= out >> np.uint64(32)
        out *= np.uint64(0xD6E8FEB86659FD93)
        return out ^ (out >> np.uint64(29))


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = best(values[:-span], values[span:]), 2 * span
    return best(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def covered_places(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``text, place, low, high, key, context`` for texts laid end to end.

    Text ``i`` lies from ``bounds[i]`` to ``bounds[i + 1]``.  ``low`` and
    ``high`` bound the context: the stretches that have this as their covered
    place.  Places count from the start of ``data``.
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    hashes = Hasher(data)
    keys = hashes(slice(0, len(data) - KEY + 1), slice(KEY, len(data) + 1))
    # Half of each number is the hash and half the place, so of equal hashes the first counts.
    half = np.uint64(32)
    order = (keys >> half << half) | np.arange(len(keys), dtype=np.uint64)
    lowest = (_sliding(np.minimum, order, length - KEY + 1) & np.uint64(2**32 - 1)).astype(np.int64)
    for end in bounds[1:-1]:  # stretches don't cross from one text to the next
        lowest[max(end - length + 1, 0) : end] = -1
    edges = np.flatnonzero(np.diff(lowest)) + 1
    low, high = np.r_[0, edges], np.r_[edges, len(lowest)] + length - 1
    place = lowest[low]
    low, high, place = (x[place >= 0] for x in (low, high, place))
    text = np.searchsorted(bounds, place, "right") - 1
    context = hashes(low, high) + (place - low).astype(np.uint64) * np.uint64(_BASE)
    return text, place, low, high, keys[place], context


def _places(docs: DataFrame, length: int) -> DataFrame:
    """``id, place, low, high, key, context`` of every covered place, with the
    bounds of its context relative to it."""

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).cast(pa.large_binary())
            _, ends, data = texts.buffers()
            ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(data, np.uint8)
            start = 0
            while start < len(ids):
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + STEP, "right")) - 1)
                bounds = ends[start : stop + 1] - ends[start]
                text, place, low, high, key, context = covered_places(data[ends[start] : ends[stop]], bounds, length)
                columns = {"id": ids[start:stop][text], "key": key.view(np.int64), "context": context.view(np.int64)}
                columns |= {"place": (place - bounds[text]).astype(np.int32), "low": (low - place).astype(np.int16), "high": (high - place).astype(np.int16)}
                yield pa.RecordBatch.from_pydict(columns)
                start = stop

    long_enough = docs.where(F.octet_length("bytes") >= length)
    return long_enough.mapInArrow(batches, "id long, key long, context long, place int, low short, high short")


def _repeated_parts(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Parts of each context, from its covered place, that other contexts of
    the same key repeat: ``key, context, start, end``.

    Equal strings share a place at one offset, so each offset is judged alone.
    """
    bounds = np.cumsum([0, *map(len, rows["text"])])
    hashes = Hasher(np.frombuffer(b"".join(rows["text"]), np.uint8))
    key, context = rows["key"].to_numpy(), rows["context"].to_numpy()
    back = np.arange(length - KEY + 1)
    repeated = np.zeros((len(rows), len(back)), bool)
    step = max(1, STEP // len(rows))
    for some in (slice(i, i + step) for i in range(0, len(back), step)):
        at = (bounds[:-1] - rows["low"].to_numpy())[:, None] - back[some]
        owner, offset = np.nonzero((at >= bounds[:-1, None]) & (at + length <= bounds[1:, None]))
        at = at[owner, offset]
        value = hashes(at, at + length) + (key.view(np.uint64)[owner] + back[some].view(np.uint64)[offset]) * np.uint64(_BASE)
        order = np.argsort(value, kind="stable")
        equal = np.flatnonzero(value[order][1:] == value[order][:-1])
        found = np.concatenate([order[equal], order[equal + 1]])
        repeated[:, some][owner[found], offset[found]] = True
    owner, start = np.nonzero(repeated[:, ::-1])
    start = -back[::-1][start]
    # Starts that follow each other within a stretch make one part.
    new = np.ones(len(start) + 1, bool)
    new[1:-1] = (np.diff(owner) != 0) | (np.diff(start) > length)
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    return pd.DataFrame({"key": key[owner[first]], "context": context[owner[first]], "start": start[first], "end": start[last] + length})


def _laid_out(rows: pd.DataFrame) -> tuple:
    """Hashes of the texts end to end, the covered place in each, and its bounds."""
    bounds = np.cumsum([0, *map(len, rows["text"])])
    low = rows["low"].to_numpy(np.int64)
    return Hasher(np.frombuffer(b"".join(rows["text"]), np.uint8)), bounds[:-1] - low, low, low + np.diff(bounds)


def _range_hashes(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """For each context and range of offsets, ``first`` and ``last`` offset that
    fit, and hashes of what all their strings share and of all they cover."""
    for rows in batches:
        hashes, place, low, high = _laid_out(rows)
        for near in range(0, length - KEY + 1, RANGE):
            far = min(near + RANGE, length - KEY + 1) - 1
            first, last = np.maximum(near, length - high), np.minimum(far, -low)
            fit = np.flatnonzero(first <= last)
            first, last, at = first[fit], last[fit], place[fit]
            shared = hashes(at - near, at + length - far) + np.uint64(near * _BASE % 2**64)
            covered = hashes(at - last, at + length - first) + (first << 32 | last).astype(np.uint64) * np.uint64(_BASE)
            columns = {"first": first, "last": last, "shared": shared.view(np.int64), "covered": covered.view(np.int64)}
            yield pd.DataFrame({"key": rows["key"].to_numpy()[fit], "context": rows["context"].to_numpy()[fit], **columns})


def _start_hashes(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The hash of every string from offset ``first`` to ``last``."""
    for rows in batches:
        hashes, place, _, _ = _laid_out(rows)
        first = rows["first"].to_numpy(np.int64)
        count = rows["last"].to_numpy(np.int64) - first + 1
        owner = np.repeat(np.arange(len(rows)), count)
        back = np.arange(len(owner)) - (np.cumsum(count) - count - first)[owner]
        at = place[owner] - back
        value = hashes(at, at + length) + back.astype(np.uint64) * np.uint64(_BASE)
        yield pd.DataFrame({"key": rows["key"].to_numpy()[owner], "context": rows["context"].to_numpy()[owner], "start": -back, "value": value.view(np.int64)})


def _common_parts(texts: DataFrame, length: int) -> DataFrame:
    """``_repeated_parts`` for keys with any number of contexts.

    Takes ``key, context, low, text``.  Offsets are judged by ranges first.  If
    two contexts agree in all that a range covers, all its strings are repeated;
    if none agrees in what they share, none is.  Single strings are hashed only
    for ranges in between, and for one context of each that agree, which others
    may repeat in part.
    """
    ranges = staged(
        texts.mapInPandas(lambda b: _range_hashes(b, length), "key long, context long, first long, last long, shared long, covered long"), "context_ranges"
    )
    several = lambda rows, value: rows.groupBy("key", value).agg(F.count("*").alias("met"), F.min("context").alias("head")).where("met > 1")
    open_ranges = ranges.join(several(ranges, "shared").select("key", "shared"), ["key", "shared"], "left_semi")
    judged = staged(open_ranges.join(several(ranges, "covered"), ["key", "covered"], "left").select("key", "context", "first", "last", "head"), "judged_ranges")
    whole = judged.where("head is not null").select("key", "context", (-F.col("last")).alias("start"), (length - F.col("first")).alias("end"))
    single = judged.where("head is null or head = context").select("key", "context", "first", "last").hint("merge").join(texts, ["key", "context"])
    starts = staged(single.mapInPandas(lambda b: _start_hashes(b, length), "key long, context long, start long, value long"), "context_starts")
    repeated = starts.join(several(starts, "value").select("key", "value"), ["key", "value"], "left_semi")
    found = whole.unionByName(repeated.select("key", "context", "start", (F.col("start") + length).alias("end")))
    # All strings through a place hold its key, so they make one part.
    return found.groupBy("key", "context").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def _merged(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap joined."""
    kind = "array<struct<start: bigint, end: bigint>>"

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]), joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(kind), add)


def repeated_spans(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, spans, kept``: the bytes of each text that lie in a string of
    ``length`` bytes which also starts anywhere else, its own text included,
    and the bytes outside them.

    Only texts with such bytes are returned.  Strings never cross texts, null
    texts count as empty, and spans are judged on the input alone.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("bytes"))
    places = staged(_places(texts, length), "covered_places")
    contexts = places.groupBy("key", "context").agg(F.count("*").alias("copies"), F.min(F.struct("id", "place", "low", "high")).alias("one"))
    keys = contexts.groupBy("key").agg(F.count("*").alias("contexts")).where("contexts > 1")
    contexts = staged(contexts.hint("merge").join(keys, "key", "left").where("copies > 1 or contexts is not null"), "place_contexts")
    whole = contexts.where("copies > 1").select("key", "context", F.col("one.low").cast("long").alias("start"), F.col("one.high").cast("long").alias("end"))
    common = F.col("contexts") > MOST_CONTEXTS
    n_edges, n_common = contexts.agg(F.count("contexts"), F.count(F.when(common, 1))).first()
    bundles = 1 + n_edges // BUNDLE

    def with_text(edges: DataFrame) -> DataFrame:
        text = F.expr("substring(bytes, place + low + 1, high - low)").alias("text")
        return edges.select("key", "context", "one.*").hint("merge").join(texts, "id").select("key", "context", "low", text)

    pieces = with_text(contexts.where(~common)).withColumn("bundle", F.pmod(F.xxhash64("key"), F.lit(bundles)))
    parts = pieces.groupBy("bundle").applyInPandas(lambda p: _repeated_parts(p, length), "key long, context long, start long, end long")
    if n_common:
        parts = parts.unionByName(_common_parts(staged(with_text(contexts.where(common)), "common_contexts"), length))
    found = places.join(whole.unionByName(parts), ["key", "context"]).select(
        "id", F.struct((F.col("place") + F.col("start")).alias("start"), (F.col("place") + F.col("end")).alias("end")).alias("span")
    )
    spans = found.groupBy("id").agg(_merged(F.collect_set("span")).alias("spans"))
    return spans.hint("merge").join(texts, "id").select(F.col("id").alias(key), "spans", without_spans(F.col("bytes"), F.col("spans")).alias("kept"))


def without_spans(data: Column, spans: Column) -> Column:
    """The bytes of ``data`` outside the spans, in order."""
    piece = lambda start, size: F.substring(data, (start + 1).cast("int"), size.cast("int"))
    start = F.struct(F.lit(b"").alias("out"), F.lit(0).cast("long").alias("at"))
    step = lambda done, s: F.struct(F.concat(done["out"], piece(done["at"], s["start"] - done["at"])).alias("out"), s["end"].alias("at"))
    return F.aggregate(spans, start, step, lambda done: F.concat(done["out"], piece(done["at"], F.octet_length(data) - done["at"])))
