"""Texts cut into the pieces of the published byte-level pattern, many at once.

The pattern tells letters, digits, white space and other characters apart.  Where
one piece ends and the next begins depends on these kinds and on a few neighbours
alone, so whole columns of characters are judged together.  The kinds come from
the tokenizer library itself: its version of Unicode decides.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

LETTER, DIGIT, SPACE = 1, 2, 3
#: What follows an apostrophe in a piece of its own.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(1)
def character_kinds() -> np.ndarray:
    """The kind of every code point; 0 for those that are none of the three."""
    import tiktoken

    codes = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    every, single = codes.tobytes().decode("utf-32-le"), {bytes([i]): i for i in range(256)}
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+")):
        matched = tiktoken.Encoding("kind", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
        kinds[np.frombuffer(bytes(matched).decode().encode("utf-32-le"), "<u4")] = kind
    return kinds


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where each piece begins, in bytes, for UTF-8 texts laid end to end.

    Text ``i`` lies from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    places = np.flatnonzero(data.view(np.int8) >= -64)  # not within a character
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    kinds = character_kinds()[codes]
    first = np.zeros(len(codes) + 3, bool)
    first[np.searchsorted(places, bounds)] = True
    starts = first.copy()
    starts[1 : len(codes)] |= kinds[1:] != kinds[:-1]
    # The last white space before another character leaves its run; a plain space joins what follows.
    space = kinds == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1 : len(codes)])
    starts[last] = True
    starts[last[codes[last] == ord(" ")] + 1] = False
    quotes = np.flatnonzero(codes == ord("'"))
    quotes = quotes[starts[quotes]]
    padded = np.r_[codes[-1:], codes, 0, 0][1:]
    for ending in ENDINGS:
        found = quotes
        for i, character in enumerate(ending, 1):
            found = found[(padded[found + i] == ord(character)) & ~first[found + i]]
        starts[found + 1] = False
        starts[found + len(ending) + 1] = True
    return places[starts[: len(codes)]]
