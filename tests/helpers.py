"""Builders for small log tables written the way the jobs read them."""

from __future__ import annotations

import datetime as dt
import json
import os

from logfold.functions import avro
from logfold.sources.logs import LOG_SCHEMA

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)

SALE_V1 = ('{"type":"record","name":"SaleEvent","namespace":"boxoffice.events","fields":['
           '{"name":"movieTitle","type":"string"},{"name":"ticketCount","type":"int"},'
           '{"name":"seats","type":{"type":"array","items":"string"}}]}')
SALE_V2 = ('{"type":"record","name":"SaleEvent","namespace":"boxoffice.events","fields":['
           '{"name":"movieTitle","type":"string"},{"name":"cinema","type":"string","default":""},'
           '{"name":"ticketCount","type":"int"},{"name":"seats","type":{"type":"array","items":"string"}},'
           '{"name":"priceCents","type":"long","default":0}]}')
SUMMARY_V1 = ('{"type":"record","name":"SaleSummary","namespace":"boxoffice.events","fields":['
              '{"name":"movieTitle","type":"string"},{"name":"ticketsSoldTotal","type":"int"}]}')
SUMMARY_V2 = ('{"type":"record","name":"SaleSummary","namespace":"boxoffice.events","fields":['
              '{"name":"movieTitle","type":"string"},{"name":"ticketsSoldTotal","type":"long"},'
              '{"name":"seatsSold","type":{"type":"array","items":"string"},"default":[]}]}')
REGISTRY_ROWS = [
    (101, "boxoffice.ticket-sales-value", 1, SALE_V1),
    (102, "boxoffice.ticket-sales-value", 2, SALE_V2),
    (103, "boxoffice.ticket-sales.summary-value", 1, SUMMARY_V1),
    (104, "boxoffice.ticket-sales.summary-value", 2, SUMMARY_V2),
]


def write_log(spark, tables_dir, name, rows, topic="t"):
    """rows: (key, value, partition, offset) with str or bytes keys/values."""
    def b(x):
        return x.encode("utf-8") if isinstance(x, str) else x
    data = [(b(k), b(v), topic, p, o, T0 + dt.timedelta(minutes=o)) for k, v, p, o in rows]
    spark.createDataFrame(data, LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(tables_dir, f"{name}.parquet"))


def write_registry(spark, tables_dir):
    rows = [(i, s, v, "AVRO", j, T0) for i, s, v, j in REGISTRY_ROWS]
    spark.createDataFrame(rows, "schema_id bigint, subject string, version int, schema_type string, "
                                "schema_json string, registered_at timestamp").write.mode("overwrite").parquet(
        os.path.join(tables_dir, "schema_registry.parquet"))


def txn(name, amount, ts):
    obj = {"clientName": name, "amount": amount, "transactionDateTime": ts}
    return json.dumps(obj) if not isinstance(amount, str) else json.dumps(obj).replace(
        f'"amount": "{amount}"', f'"amount": {amount}')


def sale(title, count, seats, schema_id=101, cinema="", price=0):
    schema = avro.parse_schema(dict(REGISTRY_ROWS_BY_ID[schema_id]))
    rec = {"movieTitle": title, "ticketCount": count, "seats": seats, "cinema": cinema, "priceCents": price}
    buf = bytearray()
    avro.make_writer(schema)(rec, buf)
    return avro.frame(schema_id, bytes(buf))


REGISTRY_ROWS_BY_ID = {i: json.loads(j) for i, _, _, j in REGISTRY_ROWS}
