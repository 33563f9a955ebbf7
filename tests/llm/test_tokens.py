"""Byte-level BPE against the library that the vocabulary was made for."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from shelfwise.llm import bpe


@pytest.fixture(scope="module")
def reference():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    """Made-up texts with long, mixed and broken-up fragments."""
    rng = random.Random(0)
    letters = lambda n, some: "".join(rng.choice(some) for _ in range(n))
    return [None, "", "a", " \n\n x  y\t", "It's WE'LL <|endoftext|>", "日本語" * 400, "x" * 3000, "é" * 513,
            letters(20000, "abcdeé ö'"), letters(9000, "abcde"), "😀" * 300, "a  b   " * 50, "same", "same",
            *("".join(chr(rng.randrange(1, 0x2FFF)) for _ in range(200)) for _ in range(40))]


def test_tokens_equal_the_library(spark, reference):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)],
                                 "doc_id long, text string, `in0` string")
    vocabulary = bpe.load_ranks()
    encoded = bpe.encode(docs, vocabulary)
    assert encoded.columns == ["doc_id", "in0", "tokens"]
    got = {r.doc_id: r.tokens for r in encoded.collect()}
    assert {i: None if t is None else np.frombuffer(t, "<u4").tolist() for i, t in got.items()} == {
        i: None if t is None else reference.encode_ordinary(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in bpe.decode(encoded, vocabulary).collect()} == dict(enumerate(texts))
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_long_texts_are_cut_where_fragments_begin(reference, monkeypatch):
    monkeypatch.setattr(bpe, "GROUP", 100)
    encoder = bpe.Encoder(bpe.load_ranks())
    for text in filter(None, odd_texts()):
        assert encoder.encode_long(text.encode()).tolist() == reference.encode_ordinary(text)
