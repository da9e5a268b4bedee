"""Token operators against the libraries themselves and plain rules."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import functions as F
from viewlake.llm import byte_pairs, fill_in_middle

ODD = [
    "It's 3 o'clock,  isn't it?\n\n  'S x",
    "a  b 　\n c\x1c\x1d d!\x1f e",
    "naïve 東京。café 1999年 🙂🙂 é",
    "<|endoftext|></s><s><unk> <0x0A>",
    "▁ ▁x", "   ", "\x00\x01", "x" * 5000, "<P>a b<M>",
]


def file_in(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def byte_library():
    ranks = byte_pairs.token_ranks(byte_pairs.read_ranks(file_in("byte_bpe_50k.tiktoken")))
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_cuts_convert_between_bytes_and_characters():
    text = "aé中🙂 b" * 20 + "z"
    wide = fill_in_middle.WideCharacters(fill_in_middle.np.frombuffer(text.encode(), "u1"))
    characters = fill_in_middle.np.arange(len(text) + 1)
    places = fill_in_middle.np.array([len(text[:i].encode()) for i in characters])
    assert (wide.bytes(characters) == places).all() and (wide.characters(places) == characters).all()


def test_long_texts_are_cut_where_the_pattern_cuts(byte_library, monkeypatch):
    rng = random.Random(4)
    monkeypatch.setattr(byte_pairs, "STRETCH", 5)
    monkeypatch.setattr(byte_pairs, "LONG_SPACE", re.compile(byte_pairs.SPACE + "{3,}"))
    encoder = byte_pairs.encoder(byte_pairs.read_ranks(file_in("byte_bpe_50k.tiktoken")), byte_pairs.PATTERN)
    signs = ["a", "B", "é", "中", "。", "1", "²", " ", " ", "\n", " ", "　", "\x1c", "\x85", "'", "'s", "'ll", "!", ",", "🙂", "́", "\t"]
    for _ in range(20_000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(1, 30)))
        assert encoder(text) == b"".join(i.to_bytes(4, "little") for i in byte_library.encode_ordinary(text)), repr(text)


def test_each_different_piece_is_encoded_once(byte_library):
    rng = random.Random(5)
    encoder = byte_pairs.ByteEncoder(byte_library._mergeable_ranks, byte_pairs.PATTERN)
    library, lines = encoder.lines, []
    encoder.lines = lambda text, **kw: lines.extend(text.split("\n")) or library(text, **kw)
    signs = ["a", "é", "中", "。", "1", "²", " ", " ", "\n", "\xa0", "\x1c", "'", "'", "s", "t", "re", "ve", "ll", "d", "!", "🙂", "́", "\t"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(20_000)] + [None, "It's  so\n\n's"] * 50
    made = byte_pairs._ids_of(byte_pairs.pa.array(texts), encoder).to_pylist()
    for text, ids in zip(texts, made):
        assert ids == byte_library.encode_ordinary(text or ""), repr(text)
    assert max(Counter(filter(None, lines)).values()) == 1


def test_white_space_beyond_the_library_is_encoded():
    encoder = byte_pairs.encoder(byte_pairs.read_ranks(file_in("byte_bpe_50k.tiktoken")), byte_pairs.PATTERN)
    long, short = (encoder("a" + "\n" * n + "b") for n in (1_500_000, 1_500))
    assert long[:40] == short[:40] and long[-8:] == short[-8:]


def plain_alignment(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> list[tuple[list, list]]:
    groups, done_a, done_b, at_a, at_b = [], [], [], 0, 0
    a, b = list(a), list(b)
    while a or b:
        if at_a <= at_b:
            i, t = a.pop(0)
            done_a.append(i)
            at_a += len(t)
        else:
            i, t = b.pop(0)
            done_b.append(i)
            at_b += len(t)
        if at_a == at_b:
            groups.append((done_a, done_b))
            done_a, done_b = [], []
    return groups


def test_empty_tables_give_no_rows(spark):
    ranks = byte_pairs.read_ranks(file_in("byte_bpe_50k.tiktoken"))
    none = spark.createDataFrame([], "doc_id long, text string")
    assert none.select(byte_pairs.encode(F.col("text"), ranks)).count() == 0
    assert none.select(fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id"))).collect() == []
