"""Near-duplicate groups against a brute-force version. All texts are made up for the test."""

import random
import re

import numpy as np

from logfold.llm.near_duplicates import histograms, keep_one_each, near_duplicate_groups


def brute(rows):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def corpus(seed):
    r = random.Random(seed)
    word = lambda: r.choice("abcdefghijklmnopqrstuvwxyz") + r.choice("aeiou") + r.choice("XYZ")
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(r.randint(5, 150))]
        if r.random() < .5:
            base = base + passage
        for _ in range(r.randint(1, 14)):  # chains of copies: each is made from the one before it
            base = list(base)
            for _ in range(r.choice([0, 1, 1, 2, 3])):
                base[r.randrange(len(base))] = word()
            texts.append(r.choice([" ", "\n"]).join(base))
    texts += [texts[0].upper(), None, None, "", " ", "one", "ONE", "one two", "a b c d", "a b c d", "a b c d e"]
    return list(zip(r.sample(range(5000), len(texts)), texts, strict=True))


def test_equals_brute_force(documents):
    for seed in (1, 2):
        rows = corpus(seed)
        got = {x.doc_id: (x.n_shingles, x.component_id) for x in near_duplicate_groups(documents(rows)).collect()}
        want = brute(rows)
        assert got == want
        assert sum(i != c for i, (_, c) in want.items()) > 20


def test_odd_rows(documents):
    text = "the same text in all of these rows"
    rows = [(None, text), (4, text), (4, text), (9, text), (7, "something else"), (8, None)]
    docs = documents(rows).selectExpr("*", "1 as node", "2 as token")
    assert sorted((x.doc_id or 0, x.component_id) for x in near_duplicate_groups(docs).collect()) == [
        (0, None), (4, 4), (4, 4), (7, 7), (8, 8), (9, 4)]
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns and sorted(x.doc_id or 0 for x in kept.collect()) == [4, 7, 8]
    assert near_duplicate_groups(documents([])).collect() == []


def test_one_row_of_each_group_stays(documents):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(None, long), (None, long), (None, long + " end"), (5, "another text"), (5, "another text"), (5, "not the same text"), (3, "another text")]
    docs = documents(rows + rows).selectExpr("*", "1 as key")
    assert sorted((x.doc_id or 0, x.text[:11]) for x in keep_one_each(docs).collect()) == [
        (0, long[:11]), (3, "another tex"), (5, "not the sam")]


def test_histograms_differ_by_no_more_than_the_sets():
    r = np.random.default_rng(5)
    for size in (1, 30, 3000, 200000):
        a = np.unique(r.integers(0, 1 << 62, size).astype(np.uint64))
        b = np.union1d(a[size // 9:], r.integers(0, 1 << 62, size // 9).astype(np.uint64))
        x, y = histograms(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)])).astype(int)
        assert abs(x - y).sum() <= len(np.setxor1d(a, b))
