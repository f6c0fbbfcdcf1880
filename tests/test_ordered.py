import random
from decimal import Decimal

from pyspark.sql import functions as F

from logfold.operators import ordered


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    offsets = {p: 0 for p in range(3)}
    for _ in range(n):
        p = rnd.randrange(3)
        offsets[p] += rnd.choice([1, 1, 2, 5])
        rows.append((rnd.choice(["hot", "hot", "hot", "a", "b"]), p, offsets[p], Decimal(rnd.randint(-500, 500)) / 100))
    return rows


def test_chunked_scans_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, partition int, offset long, amount decimal(38,18)")
    for chunk in (1, 3, 1 << 17):
        run = ordered.running_totals(df, ["key"], ["partition"], "offset", sums={"s": "amount"},
                                     maxes={"m": "amount"}, count="n", chunk_size=chunk)
        prev = ordered.previous_row(df, ["key"], ["partition"], "offset", cols=["amount"], name="prev",
                                    chunk_size=chunk)
        pos = ordered.dense_positions(df, ["key"], ["partition"], "offset", name="pos", chunk_size=chunk)
        got_run = {(r.partition, r.offset): (r.s, r.m, r.n) for r in run.collect()}
        got_prev = {(r.partition, r.offset): (r.prev.offset if r.prev else None) for r in prev.collect()}
        got_pos = {(r.partition, r.offset): r.pos for r in pos.collect()}
        by_key = {}
        for k, p, o, a in sorted(rows, key=lambda r: (r[1], r[2])):
            by_key.setdefault(k, []).append((p, o, a))
        for k, items in by_key.items():
            s, m, last = Decimal(0), None, None
            for i, (p, o, a) in enumerate(items):
                s += a
                m = a if m is None else max(m, a)
                assert got_run[(p, o)] == (s, m, i + 1)
                assert got_prev[(p, o)] == last
                assert got_pos[(p, o)] == i
                last = o


def test_running_concat_matches_brute_force(spark):
    rows = [(k, p, o, [f"{o}-{j}" for j in range(o % 3)]) for k, p, o, _ in _rows(150, 5)]
    df = spark.createDataFrame(rows, "key string, partition int, offset long, seats array<string>")
    got = {(r.partition, r.offset): list(r.acc) for r in
           ordered.running_concat(df, ["key"], ["partition"], "offset", "seats", "acc", chunk_size=2).collect()}
    acc = {}
    for k, p, o, seats in sorted(rows, key=lambda r: (r[1], r[2])):
        acc[k] = acc.get(k, []) + seats
        assert got[(p, o)] == acc[k]


def test_add_exact_keeps_scale(spark):
    from pyspark.sql import types as T
    t = T.DecimalType(38, 18)
    df = spark.createDataFrame([(Decimal("0.000000000000000001"), Decimal("1.000000000000000001"))],
                               "a decimal(38,18), b decimal(38,18)")
    r = df.select(ordered.add_exact(F.col("a"), F.col("b"), t).alias("c")).first()
    assert r.c == Decimal("1.000000000000000002")
