"""Framed Avro payloads without the Spark Avro package.

A framed payload is one zero byte, the writer schema id as four big-endian bytes,
then one record in Avro binary encoding. This module holds a small codec built
from the public Avro specification (records, primitives, arrays, maps, enums,
fixed and unions; schema resolution by field name with defaults and numeric
promotion) and wraps it in Arrow-batched column functions, so decoding runs on
the executors in vectorized batches next to the scan.

The registry lookup happens when the plan is built: the schema table is small
(one row per registered version) and is checked against a size bound before it
is shipped with the function.
"""

from __future__ import annotations

import json
import struct as _struct
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAGIC = 0
HEADER_SIZE = 5
MAX_REGISTRY_ROWS = 100_000

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1
LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1


class AvroError(ValueError):
    """A payload or schema that the codec cannot handle."""


# ---------------------------------------------------------------------------
# Schemas


def parse_schema(schema: str | dict | list) -> object:
    """Normalise a schema: named types are inlined, primitives become strings."""
    names: dict[str, object] = {}

    def full(name: str, ns: str | None) -> str:
        return name if ("." in name or not ns) else f"{ns}.{name}"

    def norm(s, ns):
        if isinstance(s, str):
            if s in PRIMITIVES:
                return s
            for cand in (full(s, ns), s):
                if cand in names:
                    return names[cand]
            raise AvroError(f"unknown type {s!r}")
        if isinstance(s, list):
            return {"type": "union", "branches": [norm(b, ns) for b in s]}
        if not isinstance(s, dict):
            raise AvroError(f"bad schema {s!r}")
        t = s.get("type")
        if t in PRIMITIVES:
            return t
        if t == "record" or t == "error":
            ns2 = s.get("namespace", ns)
            rec = {"type": "record", "name": full(s["name"], ns2), "fields": []}
            names[rec["name"]] = rec
            for f in s["fields"]:
                rec["fields"].append({"name": f["name"], "type": norm(f["type"], ns2),
                                      "has_default": "default" in f, "default": f.get("default")})
            return rec
        if t == "enum":
            e = {"type": "enum", "name": full(s["name"], s.get("namespace", ns)), "symbols": list(s["symbols"]),
                 "default": s.get("default")}
            names[e["name"]] = e
            return e
        if t == "fixed":
            fx = {"type": "fixed", "name": full(s["name"], s.get("namespace", ns)), "size": int(s["size"])}
            names[fx["name"]] = fx
            return fx
        if t == "array":
            return {"type": "array", "items": norm(s["items"], ns)}
        if t == "map":
            return {"type": "map", "values": norm(s["values"], ns)}
        if isinstance(t, (dict, list)) or (isinstance(t, str) and t not in ("record", "enum", "fixed")):
            return norm(t, ns)
        raise AvroError(f"unsupported schema {s!r}")

    if isinstance(schema, str):
        schema = json.loads(schema)
    return norm(schema, None)


def _kind(s) -> str:
    return s if isinstance(s, str) else s["type"]


def spark_type(s) -> T.DataType:
    """The Spark type of values read with schema ``s``."""
    k = _kind(s)
    simple = {"boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
              "float": T.FloatType(), "double": T.DoubleType(), "bytes": T.BinaryType(),
              "string": T.StringType(), "enum": T.StringType(), "fixed": T.BinaryType()}
    if k in simple:
        return simple[k]
    if k == "array":
        return T.ArrayType(spark_type(s["items"]), True)
    if k == "map":
        return T.MapType(T.StringType(), spark_type(s["values"]), True)
    if k == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"]), True) for f in s["fields"]])
    if k == "union":
        others = [b for b in s["branches"] if _kind(b) != "null"]
        if len(others) == 1:
            return spark_type(others[0])
        raise AvroError("unions of several non-null types are not supported")
    raise AvroError(f"no Spark type for {k}")


# ---------------------------------------------------------------------------
# Binary decoding with schema resolution


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    b = buf[pos]
    pos += 1
    n = b & 0x7F
    shift = 7
    while b & 0x80:
        if shift > 63:
            raise AvroError("varint too long")
        b = buf[pos]
        pos += 1
        n |= (b & 0x7F) << shift
        shift += 7
    return (n >> 1) ^ -(n & 1), pos


def _read_bytes(buf: bytes, pos: int) -> tuple[bytes, int]:
    n, pos = _read_long(buf, pos)
    end = pos + n
    if n < 0 or end > len(buf):
        raise AvroError("bad length")
    return buf[pos:end], end


Reader = Callable[[bytes, int], tuple[object, int]]


def _default_value(schema, value):
    k = _kind(schema)
    if k == "union":
        return _default_value(schema["branches"][0], value)
    if k == "record":
        out = {}
        for f in schema["fields"]:
            if f["name"] in value:
                out[f["name"]] = _default_value(f["type"], value[f["name"]])
            elif f["has_default"]:
                out[f["name"]] = _default_value(f["type"], f["default"])
            else:
                raise AvroError(f"no default for {f['name']}")
        return out
    if k == "array":
        return [_default_value(schema["items"], v) for v in value]
    if k == "map":
        return {key: _default_value(schema["values"], v) for key, v in value.items()}
    if k in ("bytes", "fixed"):
        return value.encode("latin-1") if isinstance(value, str) else value
    return value


def _matches(writer, reader) -> bool:
    w, r = _kind(writer), _kind(reader)
    if w == r:
        if w in ("record", "enum", "fixed"):
            return writer["name"].split(".")[-1] == reader["name"].split(".")[-1]
        return True
    promotions = {("int", "long"), ("int", "float"), ("int", "double"), ("long", "float"),
                  ("long", "double"), ("float", "double"), ("string", "bytes"), ("bytes", "string")}
    return (w, r) in promotions


def make_reader(writer, reader) -> Reader:
    """A function reading a ``writer`` datum and returning it as ``reader`` sees it."""
    wk, rk = _kind(writer), _kind(reader)
    if wk == "union":
        branches = [make_reader(b, reader) for b in writer["branches"]]

        def read_union(buf, pos):
            i, pos = _read_long(buf, pos)
            if not 0 <= i < len(branches):
                raise AvroError("bad union branch")
            return branches[i](buf, pos)
        return read_union
    if rk == "union":
        for b in reader["branches"]:
            if _matches(writer, b):
                return make_reader(writer, b)
        raise AvroError("no matching union branch")
    if not _matches(writer, reader):
        raise AvroError(f"cannot read {wk} as {rk}")
    if wk == "null":
        return lambda buf, pos: (None, pos)
    if wk == "boolean":
        def read_bool(buf, pos):
            b = buf[pos]
            if b > 1:
                raise AvroError("bad boolean")
            return b == 1, pos + 1
        return read_bool
    if wk in ("int", "long"):
        lo, hi = (INT_MIN, INT_MAX) if wk == "int" else (LONG_MIN, LONG_MAX)
        as_float = rk in ("float", "double")

        def read_int(buf, pos):
            v, pos = _read_long(buf, pos)
            if v < lo or v > hi:
                raise AvroError("integer out of range")
            return (float(v) if as_float else v), pos
        return read_int
    if wk == "float":
        return lambda buf, pos: (_struct.unpack_from("<f", buf, pos)[0], pos + 4)
    if wk == "double":
        return lambda buf, pos: (_struct.unpack_from("<d", buf, pos)[0], pos + 8)
    if wk in ("bytes", "string"):
        if rk == "string":
            def read_str(buf, pos):
                b, pos = _read_bytes(buf, pos)
                return b.decode("utf-8", "replace"), pos
            return read_str
        return _read_bytes
    if wk == "fixed":
        size = writer["size"]

        def read_fixed(buf, pos):
            if pos + size > len(buf):
                raise AvroError("short fixed")
            return buf[pos:pos + size], pos + size
        return read_fixed
    if wk == "enum":
        symbols, allowed = writer["symbols"], set(reader["symbols"])
        fallback = reader.get("default")

        def read_enum(buf, pos):
            i, pos = _read_long(buf, pos)
            if not 0 <= i < len(symbols):
                raise AvroError("bad enum index")
            s = symbols[i]
            if s not in allowed:
                if fallback is None:
                    raise AvroError("unknown enum symbol")
                s = fallback
            return s, pos
        return read_enum
    if wk in ("array", "map"):
        is_map = wk == "map"
        item = make_reader(writer["values" if is_map else "items"], reader["values" if is_map else "items"])

        def read_blocks(buf, pos):
            out = {} if is_map else []
            while True:
                n, pos = _read_long(buf, pos)
                if n == 0:
                    return out, pos
                if n < 0:
                    n = -n
                    _, pos = _read_long(buf, pos)
                if n > len(buf) - pos:
                    raise AvroError("block count larger than the payload")
                for _ in range(n):
                    if is_map:
                        k, pos = _read_bytes(buf, pos)
                        out[k.decode("utf-8", "replace")], pos = item(buf, pos)
                    else:
                        v, pos = item(buf, pos)
                        out.append(v)
        return read_blocks
    if wk == "record":
        rfields = {f["name"]: f for f in reader["fields"]}
        steps = []
        for wf in writer["fields"]:
            rf = rfields.get(wf["name"])
            steps.append((wf["name"] if rf else None, make_reader(wf["type"], rf["type"] if rf else wf["type"])))
        written = {wf["name"] for wf in writer["fields"]}
        defaults = {}
        for rf in reader["fields"]:
            if rf["name"] not in written:
                if not rf["has_default"]:
                    raise AvroError(f"reader field {rf['name']} has no default")
                defaults[rf["name"]] = _default_value(rf["type"], rf["default"])

        def read_record(buf, pos):
            rec = dict(defaults)
            for name, step in steps:
                v, pos = step(buf, pos)
                if name is not None:
                    rec[name] = v
            return rec, pos
        return read_record
    raise AvroError(f"unsupported type {wk}")


def decode_body(read: Reader, body: bytes) -> object:
    """Decode exactly one datum; trailing or missing bytes are an error."""
    try:
        value, end = read(body, 0)
    except (IndexError, _struct.error) as e:
        raise AvroError("truncated body") from e
    if end != len(body):
        raise AvroError("bytes after the record")
    return value


# ---------------------------------------------------------------------------
# Binary encoding


def _zigzag(n: int) -> bytes:
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while n & ~0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def make_writer(schema) -> Callable[[object, bytearray], None]:
    """A function appending the binary encoding of a value to a buffer.

    Arrays and maps are written as one block followed by the end marker; an
    empty one as the single end marker.
    """
    k = _kind(schema)
    if k == "null":
        return lambda v, out: None
    if k == "boolean":
        return lambda v, out: out.append(1 if v else 0)
    if k in ("int", "long"):
        lo, hi = (INT_MIN, INT_MAX) if k == "int" else (LONG_MIN, LONG_MAX)

        def write_int(v, out):
            if v is None or not lo <= int(v) <= hi:
                raise AvroError("integer missing or out of range")
            out += _zigzag(int(v))
        return write_int
    if k == "float":
        return lambda v, out: out.extend(_struct.pack("<f", v))
    if k == "double":
        return lambda v, out: out.extend(_struct.pack("<d", v))
    if k in ("string", "bytes"):
        def write_bytes(v, out):
            if v is None:
                raise AvroError("null in a required field")
            b = v.encode("utf-8") if isinstance(v, str) else bytes(v)
            out += _zigzag(len(b))
            out += b
        return write_bytes
    if k == "fixed":
        return lambda v, out: out.extend(bytes(v))
    if k == "enum":
        index = {s: i for i, s in enumerate(schema["symbols"])}
        return lambda v, out: out.extend(_zigzag(index[v]))
    if k in ("array", "map"):
        is_map = k == "map"
        item = make_writer(schema["values" if is_map else "items"])
        key = make_writer("string")

        def write_blocks(v, out):
            if v is None:
                raise AvroError("null in a required field")
            if len(v):
                out += _zigzag(len(v))
                if is_map:
                    for kk, vv in v.items():
                        key(kk, out)
                        item(vv, out)
                else:
                    for vv in v:
                        item(vv, out)
            out.append(0)
        return write_blocks
    if k == "record":
        fields = [(f["name"], make_writer(f["type"])) for f in schema["fields"]]

        def write_record(v, out):
            for name, w in fields:
                w(v.get(name) if isinstance(v, dict) else v[name], out)
        return write_record
    if k == "union":
        branches = schema["branches"]
        writers = [make_writer(b) for b in branches]

        def write_union(v, out):
            for i, b in enumerate(branches):
                if (v is None) == (_kind(b) == "null"):
                    out += _zigzag(i)
                    writers[i](v, out)
                    return
            raise AvroError("no union branch for value")
        return write_union
    raise AvroError(f"unsupported type {k}")


def frame(schema_id: int, body: bytes) -> bytes:
    return bytes([MAGIC]) + int(schema_id).to_bytes(4, "big") + body


# ---------------------------------------------------------------------------
# Registry


@dataclass(frozen=True)
class Registry:
    """Registered writer schemas: id -> (subject, version, schema JSON)."""

    entries: dict[int, tuple[str, int, str]]

    def ids(self, subject: str) -> list[int]:
        return sorted(i for i, (s, _, _) in self.entries.items() if s == subject)

    def latest_id(self, subject: str) -> int:
        versions = [(v, i) for i, (s, v, _) in self.entries.items() if s == subject]
        if not versions:
            raise AvroError(f"subject {subject!r} is not registered")
        return max(versions)[1]

    def schema(self, schema_id: int) -> str:
        return self.entries[schema_id][2]


def load_registry(registry: DataFrame) -> Registry:
    """Read the schema table into a :class:`Registry`.

    The table holds one row per registered schema version; it is checked to stay
    within ``MAX_REGISTRY_ROWS`` before it is brought to the driver.
    """
    rows = registry.select("schema_id", "subject", "version", "schema_json").limit(MAX_REGISTRY_ROWS + 1).collect()
    if len(rows) > MAX_REGISTRY_ROWS:
        raise AvroError("schema registry table is larger than expected")
    return Registry({int(r.schema_id): (r.subject, int(r.version), r.schema_json) for r in rows})


def schema_id_of(value: str | Column) -> Column:
    """Writer schema id of a framed payload, or null when the header is missing."""
    v = F.col(value) if isinstance(value, str) else value
    ok = (F.length(v) >= HEADER_SIZE) & (F.substring(v, 1, 1) == F.lit(bytes([MAGIC])))
    return F.when(ok, F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long"))


# ---------------------------------------------------------------------------
# Column functions


def _arrow_type(dt: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dt)


def decode_framed(value: str | Column, registry: Registry, subject: str,
                  reader_schema_id: int | None = None, writer_ids: list[int] | None = None) -> Column:
    """Decode framed payloads of ``subject`` into the reader schema.

    The reader schema is ``reader_schema_id`` or the subject's latest version;
    ``writer_ids`` limits the accepted writer schemas (default: all of the
    subject's versions; other registered ids are ``wrong_schema``). Each payload is read with the writer schema its header names and resolved by
    field name. Returns a struct of ``schema_id`` (from the header, or null),
    ``reason`` (null when decoded; else ``null_value``, ``bad_magic``,
    ``unknown_schema``, ``wrong_schema`` or ``bad_body``) and the reader fields
    (all null unless decoded).
    """
    rid = reader_schema_id if reader_schema_id is not None else registry.latest_id(subject)
    reader = parse_schema(registry.schema(rid))
    if _kind(reader) != "record":
        raise AvroError("reader schema must be a record")
    rtype = spark_type(reader)
    out_type = T.StructType([T.StructField("schema_id", T.LongType()), T.StructField("reason", T.StringType()),
                             *rtype.fields])
    arrow_fields = [pa.field(f.name, _arrow_type(f.dataType)) for f in out_type.fields]
    field_names = [f.name for f in rtype.fields]
    subject_ids = set(writer_ids if writer_ids is not None else registry.ids(subject))
    writers = {i: registry.schema(i) for i in subject_ids}
    known = set(registry.entries)

    def decode_batch(values: pa.Array) -> pa.Array:
        readers = {i: make_reader(parse_schema(s), reader) for i, s in writers.items()}
        cols: dict[str, list] = {n: [] for n in ["schema_id", "reason", *field_names]}
        for raw in values.to_pylist():
            sid, reason, rec = None, None, None
            if raw is None:
                reason = "null_value"
            elif len(raw) < HEADER_SIZE or raw[0] != MAGIC:
                reason = "bad_magic"
            else:
                sid = int.from_bytes(raw[1:5], "big")
                if sid not in known:
                    reason = "unknown_schema"
                elif sid not in readers:
                    reason = "wrong_schema"
                else:
                    try:
                        rec = decode_body(readers[sid], raw[HEADER_SIZE:])
                    except AvroError:
                        reason = "bad_body"
            cols["schema_id"].append(sid)
            cols["reason"].append(reason)
            for n in field_names:
                cols[n].append(rec[n] if rec is not None else None)
        arrays = [pa.array(cols[f.name], type=f.type) for f in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    udf = F.arrow_udf(decode_batch, out_type)
    return udf(F.col(value) if isinstance(value, str) else value)


def encode_framed(record: Column, schema_id: int, schema_json: str) -> Column:
    """Encode a struct column as framed payloads of the given writer schema.

    Struct fields are matched to schema fields by name. A null struct gives a null
    payload; a null in a required field raises, as an Avro writer does.
    """
    schema = parse_schema(schema_json)
    header = bytes([MAGIC]) + int(schema_id).to_bytes(4, "big")

    def encode_batch(values: pa.Array) -> pa.Array:
        write = make_writer(schema)
        out = []
        for v in values.to_pylist():
            if v is None:
                out.append(None)
                continue
            buf = bytearray(header)
            write(v, buf)
            out.append(bytes(buf))
        return pa.array(out, type=pa.binary())

    return F.arrow_udf(encode_batch, T.BinaryType())(record)
