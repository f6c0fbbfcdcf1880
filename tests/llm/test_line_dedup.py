"""The line remover against a brute-force version. All texts are made up for the test."""

import random
from collections import defaultdict

import numpy as np

from logfold.llm.line_dedup import PerfectHash, drop_common_lines

SPACE = " \t\n\x0b\x0c\r"


def brute(rows, min_chars=40, min_docs=5):
    lower = lambda s: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s.strip(SPACE))
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(lower(line)) >= min_chars:
                holders[lower(line)].add(i)
    out = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        keep = [x for x in lines if len(holders[lower(x)]) < min_docs or i == max(holders[lower(x)])]
        out[i] = (len(lines), len(lines) - len(keep), "\n".join(keep))
    return out


def test_equals_brute_force(documents):
    r = random.Random(5)
    common = ["Tous droits réservés à la société du livre " * r.randint(1, 3) for _ in range(4)]
    common += ["é" * 39, "é" * 40, "A short one", "", "   ", "All Rights " * 5]
    texts = []
    for _ in range(120):
        lines = [r.choice(common) if r.random() < .5 else f"own line {r.random()} " * 3 for _ in range(r.randint(0, 9))]
        texts.append("\n".join(r.choice(["", " ", "\t\r"]) + (x.upper() if r.random() < .2 and x.isascii() else x) + r.choice(["", " \x0b"])
                               for x in lines))
    texts += [None, "", "\n", "\n\n" + common[0], common[0] + "\n"]
    rows = list(zip(r.sample(range(10_000), len(texts)), texts, strict=True))
    got = {x.doc_id: (x.n_lines, x.n_dropped, x.kept) for x in drop_common_lines(documents(rows)).collect()}
    assert got == brute(rows)
    assert sum(x[1] for x in got.values()) > 50


def test_odd_rows(documents):
    line = "this line stands in every one of the documents"
    rows = [(None, line)] * 6 + [(3, line)] * 5
    assert {(x.doc_id, x.n_dropped) for x in drop_common_lines(documents(rows)).collect()} == {(None, 0), (3, 0)}
    assert drop_common_lines(documents([])).collect() == []
    assert drop_common_lines(documents([(1, "a")]).selectExpr("*", "1 as line", "2 as shard")).first().kept == "a"


def test_perfect_hash_is_minimal():
    r = np.random.default_rng(1)
    key, check = r.integers(0, 1 << 63, (2, 5000)).astype(np.uint64)
    key[:50] = 7  # equal in one half only
    table = PerfectHash.over(key, check)
    assert sorted(table.place(key, check)) == list(range(5000))
