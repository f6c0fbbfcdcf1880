"""Randomly built payloads decode exactly as the plain-Python rules say."""

import json
import random
from decimal import Decimal

from logfold.plans import accounts
from tests import brute
from tests.helpers import write_log


def _payload(rnd: random.Random) -> bytes:
    # Made-up payloads: valid objects in varied spellings and deliberately broken ones.
    fields = {}
    if rnd.random() < 0.9:
        fields["clientName"] = rnd.choice(["Ann", " ann ", "ÅSA", None, "x" * 50, "名前"])
    amount = rnd.choice(["12.5", "-0.01", "0", "7", "123456.12345678901234", '"3.5"', "null", None, "[1]"])
    if amount is not None:
        fields["amount"] = amount
    time = rnd.choice(['"2024-06-01T10:00:00"', '"2024-06-01T10:00:00.123"', '"2024-06-01T10:00:00.123456"',
                      '"2024/06/01 10:00:00"', '"2024-02-30T10:00:00"', "null", None, "5", '"2024-06-01 10:00:00"'])
    if time is not None:
        fields["transactionDateTime"] = time
    if rnd.random() < 0.3:
        fields["memo"] = json.dumps("note " * rnd.randint(0, 30))
    items = list(fields.items())
    rnd.shuffle(items)
    sep = rnd.choice([",", ", ", " ,\n "])
    text = "{" + sep.join(f'"{k}":{json.dumps(v) if k == "clientName" else v}' for k, v in items) + "}"
    kind = rnd.random()
    if kind < 0.05:
        text = text + " {}"
    elif kind < 0.08:
        text = text[:-1]
    elif kind < 0.10:
        text = "[" + text + "]"
    elif kind < 0.12:
        text = " \n" + text + " \t"
    elif kind < 0.13:
        text = "null"
    data = text.encode("utf-8")
    if rnd.random() < 0.03:
        data = data.replace(b"Ann", b"A\xffn")
    return data


def test_random_payloads_match_plain_python(spark, tables_dir):
    rnd = random.Random(20240601)
    rows = [(f"k{i % 9}", _payload(rnd), i % 3, i) for i in range(400)]
    write_log(spark, tables_dir, "txn_log", rows)
    expect_valid, expect_bad = {}, {}
    for key, value, p, o in rows:
        reason, obj = brute.decode_json(value.decode("utf-8", "replace"), ["amount"], [], ["transactionDateTime"])
        if reason is None:
            expect_valid[(p, o)] = (obj.get("clientName"), Decimal(obj["amount"]),
                                    brute.parse_time(obj["transactionDateTime"]))
        else:
            expect_bad[(p, o)] = reason
    got_valid = {(r.partition, r.offset): (r.clientName, r.amount, r.transactionDateTime)
                 for r in accounts.json_decode(spark, tables_dir).collect()}
    got_bad = {(r.partition, r.offset): r.reason for r in accounts.invalid_transactions(spark, tables_dir).collect()}
    assert got_valid == expect_valid
    assert got_bad == expect_bad
    assert len(expect_valid) > 50 and len(set(expect_bad.values())) == 4
