"""Token files: exact round trips and the tokenizer's own ids. All texts are made up for the test."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from logfold.llm import token_file


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_round_trip():
    r = np.random.default_rng(1)
    for ids in (r.integers(0, 50_000, 4001), r.integers(0, 1 << 32, 70_001), np.zeros(0, int), np.array([7])):
        assert (token_file.unpack(*token_file.pack(ids.astype("<u4")), len(ids)) == ids).all()


def test_pieces_give_the_tokenizers_ids(tokenizer):
    r = random.Random(2)
    parts = [" ", " ", "\n", "\n\n ", "word", "Été", "don't", "42", "!!", ",", "<|endoftext|>",
             "\t", "\x1c", "\xa0", "\u2003", "\u3000", "日本", "'s", "_", "\x00", "é", "“", "&", "\x85"]
    texts = ["".join(r.choice(parts[:11] if r.random() < .6 else parts) for _ in range(r.randint(0, 12))) for _ in range(20_000)]
    encoder, whole = token_file.PieceEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    for lo in range(0, len(texts), 1000):
        some = [x.encode() for x in texts[lo:lo + 1000]]
        ids, first = encoder.encode(np.frombuffer(b"".join(some), np.uint8), np.cumsum([0, *map(len, some)]))
        for i, text in enumerate(texts[lo:lo + 1000]):
            assert ids[first[i]:first[i + 1]].tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_new_pieces_are_encoded_together(tokenizer):
    class Recorder:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    text, sent, whole = " ".join(f"w{i}x" for i in range(5000)), [], Tokenizer.from_file(tokenizer)
    want = whole.encode(text, add_special_tokens=False).ids
    for known in (True, False):  # without the tokens' lengths each piece is a text of its own
        encoder = token_file.PieceEncoder(tokenizer)
        encoder.tokenizer, encoder.token_bytes = Recorder(), encoder.token_bytes * known
        sent.clear()
        assert encoder.encode(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))[0].tolist() == want
        assert (len(sent) < 100) == known


def test_manifest(spark, documents, tokenizer, monkeypatch):
    monkeypatch.setattr(token_file, "BLOCK_TOKENS", 50)
    rows = [(i * 7 % 101, f"text number {i} " * (i % 9)) for i in range(101)] + [(200, None), (201, ""), (None, "no id")]
    got = token_file.encode_corpus(documents(rows).selectExpr("*", "1 as part", "2 as ids"), tokenizer, 2).collect()
    whole, start = Tokenizer.from_file(tokenizer), 0
    want = []
    for i, t in sorted(rows, key=lambda x: -1 if x[0] is None else x[0]):
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda x: x[1]) == want
    assert token_file.encode_corpus(documents([]), tokenizer, 2).collect() == []
