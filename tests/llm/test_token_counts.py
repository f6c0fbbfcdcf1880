"""Piece counts against the tokenizers library's unigram model. All texts are made up for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from logfold.llm.token_counts import PieceCounter, count_tokens, read_vocabulary


def unigram(vocabulary):
    t = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    t.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    return t


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("ranked", [True, False])
def test_equals_the_library(path, ranked):
    vocabulary = read_vocabulary(path, ranked)
    library, counter, r = unigram(vocabulary), PieceCounter(vocabulary), random.Random(1)
    parts = ["the ", "tion", "ing ", "Über", "é", " ", "  ", "\n", "日", "🙂", "zq", "▁", "a", "42", "<s>", "\x01"]
    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 15)))
        assert counter.count(text) == len(library.encode(text).ids), repr(text)


def test_ties():
    bytes_ = [(f"<0x{i:02X}>", -50.0) for i in range(256)]
    vocabulary = [("<unk>", 0.0), ("▁", -1.0), ("a", -1.0), ("aa", -2.0), ("aaa", -3.0), ("b", -2.0), ("ab", -3.0), *bytes_]
    library, counter, r = unigram(vocabulary), PieceCounter(vocabulary), random.Random(2)
    for _ in range(2000):
        text = "".join(r.choice("aaabc ") for _ in range(r.randint(0, 12)))
        assert counter.count(text) == len(library.encode(text).ids), repr(text)


def test_rows(documents, path):
    rows = [(1, "the river"), (1, "the river"), (2, None), (3, ""), (None, "the")]
    got = [tuple(x) for x in count_tokens(documents(rows).selectExpr("*", "1 as n_tokens"), path, ranked=True).collect()]
    assert got == [(1, 2), (1, 2), (2, 0), (3, 0), (None, 1)]
    assert count_tokens(documents([]), path).collect() == []
