import random

from pyspark.sql.classic.dataframe import DataFrame

from logfold.operators.graph import component_labels


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(f"k{rnd.randrange(40):02d}", f"n{rnd.randrange(30)}") for _ in range(50)]
    edges += [("k90", "n90"), ("k91", "n90"), ("k92", "n91"), ("k91", "n91")]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for k, n in edges:
        a, b = find(k), find("~" + n)
        if a != b:
            parent[max(a, b)] = min(a, b)
    expect = {}
    for k, _ in edges:
        root = find(k)
        members = sorted(x for x in parent if not x.startswith("~") and find(x) == root)
        expect[k] = members[0]
    df = spark.createDataFrame(edges, "key string, name string")
    got = {r.key: r.label for r in component_labels(df, "key", "name").collect()}
    assert got == expect


def test_long_chains_settle_in_any_numbering(spark, monkeypatch):
    # paths a - b - c - ... that meet the smallest key at one end and then count down or up, or jump about
    n, edges, expect = 1000, [], {}
    orders = {"d": [0, *range(n - 1, 0, -1)], "u": range(n), "r": random.Random(3).sample(range(n), n)}
    for name, order in orders.items():
        keys = [f"{name}{i:04d}" for i in order]
        edges += [(key, f"{name}-{i + j}") for i, key in enumerate(keys) for j in (0, 1)]
        expect |= dict.fromkeys(keys, f"{name}0000")
    rounds = []
    is_empty = DataFrame.isEmpty
    monkeypatch.setattr(DataFrame, "isEmpty", lambda df: rounds.append(1) or is_empty(df))
    df = spark.createDataFrame(edges, "key string, name string")
    assert {r.key: r.label for r in component_labels(df, "key", "name").collect()} == expect
    assert len(rounds) <= 25


def test_estimated_sizes_stay_small_when_labels_are_joined_again(spark, capsys):
    edges = spark.range(20).selectExpr("id as item", "id div 2 as attribute")
    for _ in range(4):
        labels = component_labels(edges, "item", "attribute")
        edges = edges.join(labels, "item").selectExpr("item", "label as attribute")
    labels.explain("cost")
    told = capsys.readouterr().out
    assert "sizeInBytes=" in told and "E+" not in told
