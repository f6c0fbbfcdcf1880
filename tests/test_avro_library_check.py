"""The codec agrees with the Avro Java library bundled with Spark on real payloads."""

import json
import os

import pyarrow.parquet as pq

from logfold.functions import avro


def _java_decode(spark, writer_json, reader_json, body):
    jvm = spark.sparkContext._jvm
    writer = jvm.org.apache.avro.Schema.Parser().parse(writer_json)
    reader = jvm.org.apache.avro.Schema.Parser().parse(reader_json)
    datum_reader = jvm.org.apache.avro.generic.GenericDatumReader(writer, reader)
    decoder = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
    try:
        rec = datum_reader.read(None, decoder)
        if not decoder.isEnd():
            return None
    except Exception:
        return None
    return json.loads(rec.toString())


def test_sale_and_summary_payloads_match_the_library(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    reg = {r["schema_id"]: r for r in pq.read_table(os.path.join(folder, "schema_registry.parquet")).to_pylist()}
    checked = 0
    for table, reader_id in (("sale_log", 102), ("summary_changelog", 104)):
        reader = avro.parse_schema(reg[reader_id]["schema_json"])
        subject = reg[reader_id]["subject"]
        values = pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=["value"]).column("value").to_pylist()
        for v in values[:400]:
            if v is None or len(v) < 5 or v[0] != 0:
                continue
            sid = int.from_bytes(v[1:5], "big")
            if sid not in reg or reg[sid]["subject"] != subject:
                continue
            expect = _java_decode(spark, reg[sid]["schema_json"], reg[reader_id]["schema_json"], v[5:])
            try:
                got = avro.decode_body(avro.make_reader(avro.parse_schema(reg[sid]["schema_json"]), reader), v[5:])
            except avro.AvroError:
                got = None
            assert got == expect
            checked += 1
    assert checked > 100
