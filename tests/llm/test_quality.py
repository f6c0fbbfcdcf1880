"""Measurements against a brute-force version, and the ledger's policies. All texts are made up for the test."""

import random
import re

from logfold.llm import quality


def brute(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    hit = {i + j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_measurements_equal_brute_force(documents):
    r = random.Random(1)
    pool = ["a", "b", "ÇA", "d#", "🙂", "&|", "word", "\x1c", "\xa0"]
    texts = ["".join(r.choice(pool) + r.choice([" ", " ", "\n", "\t\r", " \n"]) for _ in range(r.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " \n\n ", "a", "a b", "a b c", "x " * 5000]
    rows = list(enumerate(texts))
    got = {x.doc_id: (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words)
           for x in quality.measure(documents(rows), "doc_id").collect()}
    assert got == {i: brute(t) for i, t in rows}


def test_policies_and_ablation(documents):
    prose = " ".join(f"word{i} and" for i in range(60))
    rows = [(1, prose), (2, "short"), (3, prose.upper()), (4, prose.replace(" and", " |")), (5, "na " * 100), (6, None), (1, prose)]
    docs = documents(rows).selectExpr("*", "1 as failed", "2 as _words")
    kept = quality.keep_good(docs)
    assert [x.doc_id for x in kept.collect()] == [1, 1] and kept.columns == docs.columns
    assert [x.doc_id for x in quality.keep_good(docs, "1").collect()] == [1, 3, 4, 1]
    counts = {x.rule: (x.n_failed, x.n_only) for x in quality.ablation(quality.ledger(docs), "2").collect()}
    assert counts["few_words"] == (2, 2) and counts["capitals"] == (1, 1) and counts["symbols"] == (1, 1)
    assert quality.keep_good(documents([])).collect() == []
