"""Payloads at the edge of what counts as valid JSON. All of them are made up for these tests."""

from decimal import Decimal

import pytest

from logfold.functions import json_payloads as J

TIME = '"transactionDateTime":"2026-02-03T04:05:06"'


def test_transactions(spark):
    cases = {
        f'{{"amount":1,{TIME}}}]': ("malformed", None),
        f'{{"amount":1,{TIME}}},"end"]': ("malformed", None),
        f'{{"amount":1,{TIME}}},"\\u0000eof"] {{}}': ("malformed", None),
        f'{{"amount":1,{TIME}}} {{}}': ("malformed", None),
        f'{{"memo":["x","\\u0000eof"],"amount":1,{TIME}}}': (None, "1"),
        "[1]]": ("malformed", None),
        "[1]": ("not_object", None),
        '{"amount":1,"transactionDateTime":"2026-02-03T04:05:06\\n"}': ("bad_time", None),
        f'{{"memo":"a","memo":"b","amount":2,{TIME}}}': (None, "2"),
        f'{{"amount":2,"amount":3,{TIME}}}': (None, "3"),
        f'{{"amount":12345678901234567.123e0,{TIME}}}': (None, "12345678901234567.123"),
        f'{{"amount":1.5E3,{TIME}}}': (None, "1500"),
        f'{{"amount":1e30,{TIME}}}': ("bad_amount", None),
        f'{{"amount":12345678901234567.1230000000000000000000000000,{TIME}}}': (None, "12345678901234567.123"),
        f'{{"amount":"1e0",{TIME}}}': ("bad_amount", None),
    }
    df = spark.createDataFrame([(x,) for x in cases], "value string").repartition(2)
    got = {r.value: (r.reason, r.amount) for r in J.decode_transaction(df, "value").collect()}
    assert got == {k: (reason, amount and Decimal(amount)) for k, (reason, amount) in cases.items()}


@pytest.mark.parametrize(("name", "reason"), [
    ('"clientName":"Ada",', None), ('"clientName":null,', None), ("", None),
    ('"clientName":7,', "bad_name"), ('"clientName":{"a":1},', "bad_name")])
def test_name_of_a_published_total(spark, name, reason):
    text = f'{{{name}"totalAmount":1,"transactionCount":1,"latestTransactionDateTime":"2026-02-03T04:05:06"}}'
    df = spark.createDataFrame([(text,)], "value string")
    assert J.decode_account_total(df, "value").first().reason == reason
