import json

import pytest

from logfold.functions import avro
from tests.helpers import SALE_V1, SALE_V2, SUMMARY_V1, SUMMARY_V2


def test_bytes_follow_the_specification():
    # a title of three bytes, -65 as zigzag 129 in two bytes, and one block of an empty and a two-letter seat
    record, body = {"movieTitle": "É1", "ticketCount": -65, "seats": ["", "ab"]}, bytes.fromhex("06c38931" "8101" "0400046162" "00")
    schema, written = avro.parse_schema(SALE_V1), bytearray()
    avro.make_writer(schema)(record, written)
    assert written == body and avro.decode_body(avro.make_reader(schema, schema), body) == record
    assert avro.frame(258, body) == b"\0\0\0\1\2" + body


def test_block_layouts_and_resolution():
    w = avro.parse_schema(SALE_V1)
    r = avro.parse_schema(SALE_V2)
    title = b"\x04ab"
    one_block = title + b"\x04" + b"\x04" + b"\x02x" + b"\x02y" + b"\x00"
    two_blocks = title + b"\x04" + b"\x02\x02x" + b"\x02\x02y" + b"\x00"
    negative = title + b"\x04" + b"\x03" + b"\x04" + b"\x02x\x02y" + b"\x00"
    read = avro.make_reader(w, r)
    for body in (one_block, two_blocks, negative):
        assert avro.decode_body(read, body) == {"movieTitle": "ab", "cinema": "", "ticketCount": 2,
                                                "seats": ["x", "y"], "priceCents": 0}
    for bad in (one_block[:-1], one_block + b"\x00", b"", title + b"\x04\x7f"):
        with pytest.raises(avro.AvroError):
            avro.decode_body(read, bad)


def test_summary_int_widens_and_seats_default():
    w = avro.parse_schema(SUMMARY_V1)
    r = avro.parse_schema(SUMMARY_V2)
    buf = bytearray()
    avro.make_writer(w)({"movieTitle": "t", "ticketsSoldTotal": 7}, buf)
    assert avro.decode_body(avro.make_reader(w, r), bytes(buf)) == {
        "movieTitle": "t", "ticketsSoldTotal": 7, "seatsSold": []}


def test_round_trip_random_records():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    s = avro.parse_schema(SALE_V2)
    read = avro.make_reader(s, s)
    write = avro.make_writer(s)

    @settings(max_examples=200, deadline=None)
    @given(st.text(), st.text(), st.integers(-2**31, 2**31 - 1), st.lists(st.text()), st.integers(-2**63, 2**63 - 1))
    def check(title, cinema, count, seats, price):
        rec = {"movieTitle": title, "cinema": cinema, "ticketCount": count, "seats": seats, "priceCents": price}
        buf = bytearray()
        write(rec, buf)
        assert avro.decode_body(read, bytes(buf)) == rec
    check()


def test_unsupported_reader_mismatch():
    with pytest.raises(avro.AvroError):
        avro.make_reader(avro.parse_schema('"string"'), avro.parse_schema('"int"'))
    assert json.loads(SALE_V1)["name"] == "SaleEvent"
