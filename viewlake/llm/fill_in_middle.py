"""Rearrange texts so that a model learns to fill in their middle.

A text is cut in two places, and its parts are written in another order with a
mark before each.  Cuts are drawn between whole tokens, or between characters.
They are needed as numbers of bytes, to cut fast, and as numbers of characters,
to report them.  A small index turns one into the other: it lists only
characters of several bytes, and between those the two differ by a constant.

The parts themselves never leave Spark: tasks in Python return numbers only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from viewlake.llm.text_batches import laid_out, text_steps

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
UNITS = ("token", "character")

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class WideCharacters:
    """Where characters of several bytes begin, and the bytes they add."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.added = np.r_[0, np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))]

    def characters(self, cut: np.ndarray) -> np.ndarray:
        """Characters before each cut given in bytes."""
        return cut - self.added[np.searchsorted(self.at, cut)]

    def bytes(self, cut: np.ndarray) -> np.ndarray:
        """Bytes before each cut given in characters."""
        return cut + self.added[np.searchsorted(self.at - self.added[:-1], cut)]


def token_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where tokens end in texts laid end to end.

    A token is a word with the white space before it.  White space after the
    last word is one more.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    space = _IS_SPACE[data]
    last = np.zeros(len(data), bool)
    last[:-1] = ~space[:-1] & space[1:]
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    return np.flatnonzero(last) + 1


def drawn_cuts(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray], unit: str) -> pa.StructArray:
    """``n`` units in each text, and two cuts in bytes and in characters."""
    data, bounds = laid_out(texts)
    wide = WideCharacters(data)
    start = bounds[:-1]
    if unit == "token":
        ends = token_ends(data, bounds)
        first = np.searchsorted(ends, bounds, "right")
        n = np.diff(first)
        place = lambda k: np.where(k > 0, np.r_[0, ends][first[:-1] + k], start)
    else:
        first = wide.characters(bounds)
        n = np.diff(first)
        place = lambda k: wide.bytes(first[:-1] + k)
    one, two = (place(draw % (n + 1)) for draw in draws)
    low, high = np.minimum(one, two), np.maximum(one, two)
    before = wide.characters(start)
    columns = {"n": n, "low": low - start, "high": high - start}
    columns |= {"prefix_chars": wide.characters(low) - before, "middle_chars": wide.characters(high) - wide.characters(low)}
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], list(columns))


def _cuts(text: Column, one: Column, two: Column, unit: str) -> Column:
    @F.arrow_udf("struct<n: bigint, low: bigint, high: bigint, prefix_chars: bigint, middle_chars: bigint>")
    def cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            draws = [d.to_numpy(zero_copy_only=False) for d in draws]
            yield from (drawn_cuts(texts[some], tuple(d[some] for d in draws), unit) for some in text_steps(texts))

    return cuts(text, one, two)


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    text: Column, key: Column, seed: int = 42, percent: int = 50, suffix_first: int = 80, unit: str = "token"
) -> Column:
    """``n, form, text, prefix_chars, middle_chars`` for each text.

    ``percent`` of texts are rearranged: ``suffix_first`` percent of them as
    suffix, prefix, middle (form ``spm``), the others as prefix, suffix, middle
    (``psm``).  The rest, texts that hold a mark, and null or empty texts stay
    as they are (``plain``, null counted as empty) and have no counts of
    characters.  ``n`` counts the text's units.  Equal keys draw alike, a null
    key like an empty one.
    """
    if unit not in UNITS:
        raise ValueError(f"unit is one of {UNITS}, not {unit!r}")
    whole = F.coalesce(text, F.lit(""))
    one, two, three, four = draws(key, seed)
    plain = (whole == "") | whole.rlike(ANY_MARK) | (three % 100 >= percent)
    form = F.when(plain, "plain").when(four % 100 < suffix_first, "spm").otherwise("psm")
    return _rearranged(whole, form, _cuts(whole, one, two, unit))


def _rearranged(text: Column, form: Column, cuts: Column) -> Column:
    data = text.cast("binary")
    part = lambda start, end: F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))
    prefix, middle = part(F.lit(0), cuts["low"]), part(cuts["low"], cuts["high"])
    suffix = part(cuts["high"], F.octet_length(data))
    mark = lambda m: F.lit(m.encode())
    written = (
        F.when(form == "psm", F.concat(mark(PREFIX), prefix, mark(SUFFIX), suffix, mark(MIDDLE), middle))
        .when(form == "spm", F.concat(mark(SUFFIX), suffix, mark(PREFIX), prefix, mark(MIDDLE), middle))
        .otherwise(data)
    )
    moved = form != "plain"
    return F.struct(
        cuts["n"].alias("n"),
        form.alias("form"),
        written.cast("string").alias("text"),
        F.when(moved, cuts["prefix_chars"]).alias("prefix_chars"),
        F.when(moved, cuts["middle_chars"]).alias("middle_chars"),
    )


def restored(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given (empty if that was null)."""
    parts = F.split(text, ANY_MARK, -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(text)
    )
