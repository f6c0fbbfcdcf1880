import random

from logfold.plans import tickets
from tests.helpers import sale, write_log, write_registry


def summary(spark, tables_dir):
    return {r.movieTitle: (r.ticketsSoldTotal, list(r.seatsSold))
            for r in tickets.ticket_summary(spark, tables_dir).collect()}


def test_seats_keep_their_arrival_order(spark, tables_dir):
    """Sales of random titles over three log partitions against a plain fold; some list another number of seats."""
    write_registry(spark, tables_dir)
    r, rows, want = random.Random(8), [], {}
    for partition in range(3):
        for offset in range(25):
            title, seats = r.choice(["Nebel", "nebel", "Río", ""]), [r.choice("QZAB") + str(r.randrange(30)) for _ in range(r.randrange(4))]
            count = len(seats) if r.random() < .8 else len(seats) + 1
            rows.append((r.choice([None, "order"]), sale(title, count, seats, r.choice([101, 102])), partition, offset))
            if seats and count == len(seats):
                sold = want.setdefault(title, [])
                sold += seats
    r.shuffle(rows)
    write_log(spark, tables_dir, "sale_log", rows)
    assert summary(spark, tables_dir) == {title: (len(seats), seats) for title, seats in want.items()}


def test_odd_sales(spark, tables_dir):
    write_registry(spark, tables_dir)
    # Made up for the test, including deliberately corrupted payloads.
    rows = [
        (None, sale("Dune", 2, ["9Z", "1A"]), 0, 0),
        ("S-1", sale("Dune", 3, ["2A", "2B"]), 0, 1),
        (None, sale("Empty", 0, []), 0, 2),
        (None, sale("Dune", -1, ["3A"]), 0, 3),
        ("dune", sale("dune", 1, ["5C"], schema_id=102, cinema="hall", price=900), 0, 4),
        (None, sale("Dune", 1, ["1A"]), 1, 0),
        (None, sale("Dune", 1, ["4A", "4B"]), 1, 1),
        (None, sale("Dune", 1, ["1A"]), 1, 0),          # exported twice
        (None, None, 1, 2),                              # null value
        (None, b"\x01" + sale("Dune", 1, ["1A"])[1:], 1, 3),
        (None, b"\x00\x00\x00\x03\xd1" + sale("Dune", 1, ["1A"])[5:], 1, 4),
        (None, b"\x00\x00\x00\x00\x68" + sale("Dune", 1, ["1A"])[5:], 1, 5),
        (None, sale("Dune", 1, ["1A"])[:-1], 1, 6),
        (None, b"plain text", 1, 7),
        (None, sale("", 1, ["Z"]), 2, 0),
    ]
    write_log(spark, tables_dir, "sale_log", rows)
    assert summary(spark, tables_dir) == {"Dune": (3, ["9Z", "1A", "1A"]), "dune": (1, ["5C"]), "": (1, ["Z"])}
    bad = {(r.partition, r.offset): (r.schema_id, r.reason)
           for r in tickets.invalid_sale_payloads(spark, tables_dir).collect()}
    assert bad == {(1, 2): (None, "null_value"), (1, 3): (None, "bad_magic"), (1, 4): (977, "unknown_schema"),
                   (1, 5): (104, "wrong_schema"), (1, 6): (101, "bad_body"), (1, 7): (None, "bad_magic")}
    rej = {r.movieTitle: (r.nonpositive_count, r.count_mismatch, r.seats_in_dropped)
           for r in tickets.rejected_sales_by_title(spark, tables_dir).collect()}
    assert rej == {"Dune": (1, 2, 5), "Empty": (1, 0, 0)}
    cinema = {r.cinema: (r.sales, r.tickets, r.price_cents_total)
              for r in tickets.tickets_by_cinema(spark, tables_dir).collect()}
    assert cinema == {"": (3, 4, 0), "hall": (1, 1, 900)}
    keyed = {(r.partition, r.offset): (r.key, r.old_key) for r in tickets.rekey_sales(spark, tables_dir).collect()}
    assert keyed[(0, 4)] == ("dune", b"dune") and keyed[(2, 0)] == ("", None) and (0, 1) not in keyed
    running = {(r.partition, r.offset): (r.ticketsSoldTotal, list(r.seatsSold))
               for r in tickets.running_ticket_summary(spark, tables_dir).collect()}
    assert running[(1, 0)] == (3, ["9Z", "1A", "1A"])
    doubles = {(r.movieTitle, r.seat): (r.times_sold, r.first_partition, r.first_offset)
               for r in tickets.double_sold_seats(spark, tables_dir).collect()}
    assert doubles == {("Dune", "1A"): (2, 0, 0)}
    metrics = {r.partition: (r.records, r.null_keys, r.null_values, r.undecodable)
               for r in tickets.observe_input(spark, tables_dir).collect()}
    assert metrics[1] == (8, 8, 1, 5)


def test_encode_round_trip_and_summary_format(spark, tables_dir):
    from logfold.functions import avro
    from tests.helpers import REGISTRY_ROWS_BY_ID
    write_registry(spark, tables_dir)
    rows = [(None, sale(f"T{i % 3}", 2, [f"{i}A", f"{i}B"]), i % 2, i) for i in range(12)]
    write_log(spark, tables_dir, "sale_log", rows)
    src = {(p, o): v for _, v, p, o in rows}
    for r in tickets.avro_encode(spark, tables_dir).collect():
        assert bytes(r.value) == src[(r.partition, r.offset)]
    reader = avro.parse_schema(REGISTRY_ROWS_BY_ID[104])
    expect = summary(spark, tables_dir)
    for r in tickets.ticket_summary_avro(spark, tables_dir).collect():
        v = bytes(r.value)
        assert v[:5] == b"\x00\x00\x00\x00\x68"
        rec = avro.decode_body(avro.make_reader(reader, reader), v[5:])
        assert (rec["ticketsSoldTotal"], rec["seatsSold"]) == expect[bytes(r.key).decode()]


def test_published_summaries(spark, tables_dir):
    from tests.helpers import REGISTRY_ROWS_BY_ID
    from logfold.functions import avro
    write_registry(spark, tables_dir)

    def summ(sid, title, total, seats=None):
        buf = bytearray()
        avro.make_writer(avro.parse_schema(REGISTRY_ROWS_BY_ID[sid]))(
            {"movieTitle": title, "ticketsSoldTotal": total, "seatsSold": seats or []}, buf)
        return avro.frame(sid, bytes(buf))
    write_log(spark, tables_dir, "summary_changelog", [
        ("A", summ(104, "A", 2, ["1", "2"]), 0, 0),
        ("A", summ(104, "A", 1, ["1"]), 0, 1),
        ("A", None, 0, 2),
        ("A", summ(103, "A", 1), 0, 3),
        ("B", summ(104, "B", 5, ["x"]), 0, 4),
        ("B", b"\x00\x00\x00\x03\xd1", 0, 5),
    ])
    regs = {(r.offset): (r.previous_total, r.total) for r in tickets.summary_regressions(spark, tables_dir).collect()}
    assert regs == {1: (2, 1)}
    snap = {r.movieTitle: (r.ticketsSoldTotal, list(r.seatsSold))
            for r in tickets.summary_snapshot(spark, tables_dir).collect()}
    assert snap == {"A": (1, [])}


def test_strict_ticket_job_stops_on_undecodable_value(spark, tables_dir):
    import os
    import tempfile

    import pytest
    write_registry(spark, tables_dir)
    write_log(spark, tables_dir, "sale_log", [(None, sale("A", 1, ["1"]), 0, 0), (None, b"junk", 0, 1)])
    out = tempfile.mkdtemp(prefix="strict-", dir="/tmp")
    with pytest.raises(Exception, match="invalid record"):
        tickets.ticket_summary_avro_job(spark, tables_dir, os.path.join(out, "s"), on_invalid="fail")
    metrics = tickets.ticket_summary_avro_job(spark, tables_dir, os.path.join(out, "s2"), os.path.join(out, "q"))
    assert metrics["records"] == 2
    assert {r.reason for r in spark.read.parquet(os.path.join(out, "q")).collect()} == {"bad_magic"}
