"""Both passage removers against brute-force versions. All texts are made up for the test."""

import random
import re
from dataclasses import replace

import numpy as np
import pytest

from logfold.llm import recurrence
from logfold.llm.substring_dedup import WORD_WINDOWS, _kept_words, remove_repeated_passages
from logfold.llm.suffix_dedup import BYTE_WINDOWS, _kept_bytes, remove_repeated_bytes


def corpus(seed):
    r = random.Random(seed)
    word = lambda: r.choice(["a", "of", "tree", "stone", "übermut", "river", "cloud", "x" * r.randint(1, 30)])
    passages = [" ".join(word() for _ in range(r.randint(10, 60))) for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [r.choice(passages) if r.random() < 0.4 else " ".join(word() for _ in range(r.randint(0, 30)))
                 for _ in range(r.randint(0, 5))]
        texts.append(r.choice([" ", "\n", " \t "]).join(parts))
    texts += [texts[3], texts[3], texts[7] + " end", None, "", "=" * 700, "=" * 350, " \n ", "na " * 200, "é" * 130]
    ids = r.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


def brute_words(rows, n=13):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i, w in sorted(split.items()):
        for j in range(len(w) - n + 1):
            first.setdefault(tuple(w[j:j + n]), i)
    out = {}
    for i, w in split.items():
        gone = set()
        for j in range(len(w) - n + 1):
            if first[tuple(w[j:j + n])] < i:
                gone |= set(range(j, j + n))
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def brute_bytes(rows, n=100):
    seen, out = set(), {}
    for i, t in sorted(rows, key=lambda x: x[0]):
        b, gone = (t or "").encode(), set()
        for j in range(len(b) - n + 1):
            if b[j:j + n] in seen:
                gone |= set(range(j, j + n))
            seen.add(b[j:j + n])
        out[i] = (len(b), len(gone), sum(j - 1 not in gone for j in gone), bytes(x for j, x in enumerate(b) if j not in gone))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_words_equal_brute_force(documents, seed):
    rows = corpus(seed)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(documents(rows)).collect()}
    assert got == brute_words(rows)
    assert sum(x[1] for x in got.values()) > 100


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_equal_brute_force(documents, seed):
    rows = corpus(seed)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(documents(rows)).collect()}
    assert got == brute_bytes(rows)
    assert sum(x[1] for x in got.values()) > 100


@pytest.mark.parametrize("how", [WORD_WINDOWS, BYTE_WINDOWS])
def test_passage_that_most_documents_share(documents, how):
    """However many documents hold a passage, no index holds more than `crowd` segments of one anchor."""
    crowd, first_ranks = 20, how.first_ranks

    def bounded(found):
        assert np.unique(found.anchor, return_counts=True)[1].max() <= crowd
        return first_ranks(found)
    r = random.Random(4)
    own = lambda: " ".join(str(r.randrange(100 if r.random() < .5 else 3)) for _ in range(r.randint(0, 40)))
    passage = " ".join(f"word{i}" for i in range(40))
    rows = [(i, f"{own()} {passage} {own()}") for i in r.sample(range(1000), 150)]
    ranges = recurrence.with_repeated_ranges(documents(rows).repartition(5), replace(how, crowd=crowd, first_ranks=bounded))
    if how is WORD_WINDOWS:
        out = ranges.mapInArrow(_kept_words, "doc_id bigint, n_words bigint, n_removed bigint, kept string").collect()
        assert {x.doc_id: (x.n_words, x.n_removed, x.kept) for x in out} == brute_words(rows)
    else:
        out = ranges.mapInArrow(_kept_bytes, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").collect()
        assert {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in out} == brute_bytes(rows)


def test_odd_rows(documents):
    text = " ".join(str(i) for i in range(80))
    rows = [(None, text), (None, text), (5, text), (5, text), (9, text)]
    words = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(documents(rows)).collect())
    assert words == [(0, 0), (0, 0), (5, 0), (5, 0), (9, 80)]
    cut = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_bytes(documents(rows)).collect())
    assert cut == [(0, 0), (0, 0), (5, 0), (5, 0), (9, len(text))]
    assert remove_repeated_passages(documents([])).collect() == remove_repeated_bytes(documents([])).collect() == []


def test_clashing_extra_columns(documents):
    docs = documents([(1, "a b")]).selectExpr("*", "1 as anchor", "2 as ranges", "3 as kept")
    assert remove_repeated_passages(docs).first().kept == "a b"
    assert bytes(remove_repeated_bytes(docs).first().kept) == b"a b"
