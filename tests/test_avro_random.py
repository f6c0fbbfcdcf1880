"""Randomly laid out and corrupted sale payloads decode in Spark as the Avro library reads them."""

import json
import random

from logfold.functions import avro
from logfold.plans import tickets
from tests.helpers import REGISTRY_ROWS_BY_ID, SALE_V2, write_log, write_registry
from tests.test_avro_library_check import _java_decode


def _string(s: str) -> bytes:
    b = s.encode("utf-8")
    return avro._zigzag(len(b)) + b


def _seats_blocks(seats: list[str], rnd: random.Random) -> bytes:
    if not seats:
        return b"\x00"
    layout = rnd.choice(["one", "split", "negative"])
    if layout == "one":
        return avro._zigzag(len(seats)) + b"".join(_string(s) for s in seats) + b"\x00"
    if layout == "split":
        cut = rnd.randint(1, len(seats))
        first, rest = seats[:cut], seats[cut:]
        out = avro._zigzag(len(first)) + b"".join(_string(s) for s in first)
        if rest:
            out += avro._zigzag(len(rest)) + b"".join(_string(s) for s in rest)
        return out + b"\x00"
    body = b"".join(_string(s) for s in seats)
    return avro._zigzag(-len(seats)) + avro._zigzag(len(body)) + body + b"\x00"


def _payload(rnd: random.Random) -> bytes:
    # Made-up sales, including deliberately corrupted payloads.
    sid = rnd.choice([101, 101, 102, 104, 977])
    title = rnd.choice(["Dune", "Amélie", "", "  spaced  ", "题目", "x" * 300])
    seats = [rnd.choice(["A1", "12F", " f12", "B7"]) for _ in range(rnd.randint(0, 5))]
    count = rnd.randint(-1, 6)
    if sid == 102:
        body = (_string(title) + _string(rnd.choice(["", "hall-1"])) + avro._zigzag(count)
                + _seats_blocks(seats, rnd) + avro._zigzag(rnd.randint(0, 10**6)))
    else:
        body = _string(title) + avro._zigzag(count) + _seats_blocks(seats, rnd)
    data = avro.frame(sid, body)
    r = rnd.random()
    if r < 0.06:
        data = data[:-1]
    elif r < 0.10:
        data = data + b"\x00"
    elif r < 0.12:
        data = b"\x01" + data[1:]
    elif r < 0.13:
        data = data[:3]
    return data


def test_random_sales_match_the_avro_library(spark, tables_dir):
    write_registry(spark, tables_dir)
    rnd = random.Random(7)
    rows = [(None, _payload(rnd), i % 2, i) for i in range(250)]
    write_log(spark, tables_dir, "sale_log", rows)
    got = {(r.partition, r.offset): r for r in tickets.avro_schema_resolve(spark, tables_dir).collect()}
    bad = {(r.partition, r.offset): r.reason for r in tickets.invalid_sale_payloads(spark, tables_dir).collect()}
    reader_json = SALE_V2
    for _, v, p, o in rows:
        sid = int.from_bytes(v[1:5], "big") if len(v) >= 5 and v[0] == 0 else None
        if sid in (101, 102):
            expect = _java_decode(spark, json.dumps(REGISTRY_ROWS_BY_ID[sid]), reader_json, v[5:])
        else:
            expect = None
        if expect is None:
            assert (p, o) in bad and (p, o) not in got
        else:
            r = got[(p, o)]
            assert {"movieTitle": r.movieTitle, "cinema": r.cinema, "ticketCount": r.ticketCount,
                    "seats": list(r.seats), "priceCents": r.priceCents} == expect
    assert len(got) > 100 and {"unknown_schema", "wrong_schema", "bad_body", "bad_magic"} <= set(bad.values())
