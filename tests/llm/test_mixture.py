"""Targets against resharing step by step, and the mix against its promises. All texts are made up for the test."""

import math
import random

import pytest

from pyspark.sql import functions as F

from logfold.llm.mixture import alternating_weights, mix_sources, repeat_documents, solve_duals, targets


def reshare(sizes):
    """Targets by repeated resharing; sizes in source order."""
    weight = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    full, out = set(), [0.0] * len(sizes)
    while True:
        rest = sum(sizes) - sum(3 * sizes[i] for i in full)
        open_ = [i for i in range(len(sizes)) if i not in full]
        for i in open_:
            out[i] = rest * weight[i] / sum(weight[j] for j in open_)
        over = {i for i in open_ if out[i] > 3 * sizes[i]}
        if not over:
            return out
        for i in over:
            out[i] = 3.0 * sizes[i]
        full |= over


def test_targets_equal_resharing(spark):
    r = random.Random(1)
    for _ in range(12):
        sizes = [r.choice([0, 1, 10, 1000, 50_000]) * r.randint(1, 9) for _ in range(r.randint(1, 8))]
        names = [*(f"s{i}" for i in range(len(sizes) - 1)), None]
        table = spark.createDataFrame(list(zip(names, sizes, strict=True)), "source string, source_size bigint")
        got = {x.source: x.target for x in targets(alternating_weights(table)).collect()}
        want = reshare(sizes)
        assert all(abs(got[n] - t) <= 1e-9 * max(t, 1) for n, t in zip(names, want, strict=True)), (sizes, got, want)


def test_mix_meets_its_targets(documents):
    r = random.Random(2)
    rows = [(i, "w " * int(r.lognormvariate(3, 1.2)), r.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(900)]
    rows += [(2000, None, "a"), (2001, "", "only empty"), (2002, "x " * 5, "tiny"), (None, "x " * 7, "a"), (5, rows[5][1], rows[5][2])]
    docs = documents(rows).selectExpr("*", "1 as size", "2 as whole")
    mix = mix_sources(docs)
    got = mix.collect()
    assert len(got) == len(rows) and all(0 <= x.taken <= 3 * x["size"] for x in got)
    by_source = {}
    for x in got:
        by_source.setdefault(x.source, [x.target, 0])[1] += x.taken
    for source, (target, taken) in by_source.items():
        assert abs(target - taken) <= (3 if source == "tiny" else 0.01 * target), (source, target, taken)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs).collect()))
    out = repeat_documents(docs)
    assert out.columns == docs.columns and out.count() >= len(rows) / 3
    assert mix_sources(documents([])).collect() == []


def test_leaning_prefers_documents(documents):
    docs = documents([(i, "w " * 10, "ab"[i % 2]) for i in range(400)])
    got = mix_sources(docs, leaning=F.when(F.col("doc_id") < 200, 1.0).otherwise(0.0))
    first, last = (got.where(c).agg(F.sum("taken")).first()[0] for c in ("doc_id < 200", "doc_id >= 200"))
    assert first > 1.5 * last and abs(first + last - 4000) <= 20


def test_repeated_rows_meet_their_targets_without_ids(documents):
    r = random.Random(5)
    rows = [(r.choice([None, None, 7, i]), "w " * r.randint(5, 40), r.choice("aabc")) for i in range(600)]
    docs = documents(rows)
    want = {x.source: x.target for x in mix_sources(docs).collect()}
    got = {}
    for x in repeat_documents(docs).collect():
        got[x.source] = got.get(x.source, 0) + len(x.text.split())
    assert got.keys() == want.keys() and all(abs(got[s] - t) <= 0.01 * t for s, t in want.items()), (got, want)


def test_newton_steps_find_the_duals(spark):
    groups = spark.createDataFrame([("a", 0.0, 100), ("b", 0.0, 300), ("b", 1.0, 50)], "source string, leaning double, size bigint")
    sources = spark.createDataFrame([("a", 100, 40.0), ("b", 350, 700.0)], "source string, source_size bigint, target double")
    duals = {x.source: x.dual for x in solve_duals(groups, sources).collect()}
    rate = lambda source, leaning: min(3, math.exp(duals[source] + leaning))
    assert abs(100 * rate("a", 0) - 40) < 1e-6 and abs(300 * rate("b", 0) + 50 * rate("b", 1) - 700) < 1e-4
    with pytest.raises(RuntimeError):
        solve_duals(groups, sources, steps=1)
