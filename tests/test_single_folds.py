"""Jobs that compute one column give the same values as the whole summaries."""

import os

import pytest

from logfold.plans import accounts, tickets


@pytest.mark.parametrize("job", ["keyed_count", "keyed_decimal_sum", "keyed_latest_time", "keyed_last_value"])
def test_account_columns(spark, data_root, job):
    tables = os.path.join(data_root, "sf0.001")
    got = getattr(accounts, job)(spark, tables)
    want = accounts.account_totals(spark, tables).select(*got.columns)
    assert got.count() > 0
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_title_columns(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    summary = tickets.ticket_summary(spark, tables).collect()
    sums = {r.movieTitle: r.ticketsSoldTotal for r in tickets.keyed_int_sum(spark, tables).collect()}
    seats = {r.movieTitle: r.seatsSold for r in tickets.keyed_array_concat(spark, tables).collect()}
    assert sums == {r.movieTitle: r.ticketsSoldTotal for r in summary} and sums
    assert seats == {r.movieTitle: r.seatsSold for r in summary}
