"""Benchmark overlap against a brute-force version. All texts are made up for the test."""

import random
import re

from logfold.llm.decontaminate import benchmark_overlap, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(rows, items):
    out = {}
    for i, t in rows:
        w, hit, ids = words(t), set(), set()
        for name, item in items:
            v = words(item)
            n = min(10, len(v))
            parts = {tuple(v[j:j + n]) for j in range(len(v) - n + 1)} if n else set()
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in parts:
                    hit |= set(range(j, j + n))
                    ids.add(str(name))
        out[i] = (len(w), len(hit), sorted(ids))
    return out


def test_equals_brute_force(spark, documents):
    r = random.Random(3)
    pool = ["red", "Blue", "grün", "42", "sea", "sky", "hill"]
    items = [(i, " ".join(r.choice(pool) for _ in range(n))) for i, n in enumerate([3, 4, 9, 10, 11, 25, 40, 5, 30, 2])]
    items += [(77, None), (78, "!!"), (79, items[6][1]), (101, "Zebra")]
    texts = []
    for _ in range(80):
        parts = [" ".join(r.choice(pool) for _ in range(r.randint(0, 20))) for _ in range(3)]
        item = (r.choice(items)[1] or "").split()
        lo = r.randint(0, max(0, len(item) - 10))
        parts.insert(1, r.choice(["-", " ", ", "]).join(item[lo:lo + r.randint(1, 30)]).upper())
        texts.append(". ".join(parts))
    texts += [None, "", "zebra zebra", "a zebra"]
    rows = list(enumerate(texts))
    got = {x.doc_id: (x.n_words, x.n_hit, x["items"])
           for x in benchmark_overlap(documents(rows), spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert got == brute(rows, items)
    assert sum(x[1] > 0 for x in got.values()) > 20


def test_rows_without_or_with_equal_doc_ids(spark, documents):
    bench = spark.createDataFrame([(1, "two three")], "item_id int, text string")
    docs = documents([(None, "one two three"), (None, "one"), (None, "two three"), (4, "two three"), (4, "four")]).selectExpr("*", "1 as content")
    got = sorted((x.doc_id or 0, x.n_words, x.n_hit) for x in benchmark_overlap(docs, bench).collect())
    assert got == [(0, 1, 0), (0, 2, 2), (0, 3, 2), (4, 1, 0), (4, 2, 2)]
    assert sorted(x.text for x in drop_contaminated(docs, bench).collect()) == ["four", "one"]


def test_odd_rows(spark, documents):
    empty = spark.createDataFrame([], "item_id int, text string")
    docs = documents([(1, "one two"), (2, None), (None, "one")]).selectExpr("*", "1 as items", "2 as fingerprint")
    assert [x.n_hit for x in benchmark_overlap(docs, empty).collect()] == [0, 0, 0]
    bench = spark.createDataFrame([(1, "two")], "item_id int, text string")
    assert sorted(x.doc_id or 0 for x in drop_contaminated(docs, bench).collect()) == [0, 2]
    assert drop_contaminated(docs, bench).columns == docs.columns
    assert benchmark_overlap(documents([]), bench).collect() == []
