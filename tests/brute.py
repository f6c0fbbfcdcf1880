"""Plain-Python versions of the jobs, row by row, for comparison on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?$")


def read(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return sorted(out, key=lambda r: (r["partition"], r["offset"]))


def parse_time(v):
    if not isinstance(v, str):
        return None
    m = ISO.match(v)
    if not m:
        return None
    frac = (m.group(7) or "0")[:6].ljust(6, "0")
    try:
        return dt.datetime(*[int(x) for x in m.groups()[:5]], int(m.group(6) or 0), int(frac))
    except ValueError:
        return None


def decode_json(text: str, number: list[str], integer: list[str], time: list[str]):
    """(reason, object) with the same reasons as the jobs."""
    try:
        o = json.loads(text, parse_float=Decimal)
    except ValueError:
        return "malformed", None
    if not isinstance(o, dict):
        return "not_object", None
    for f in number:
        if isinstance(o.get(f), bool) or not isinstance(o.get(f), (int, Decimal)):
            return "bad_amount", None
    for f in integer:
        if isinstance(o.get(f), bool) or not isinstance(o.get(f), int):
            return "bad_count", None
    for f in time:
        if parse_time(o.get(f)) is None:
            return "bad_time", None
    return None, o


def transactions(folder: str) -> list[dict]:
    """Valid transactions in arrival order."""
    out = []
    for r in distinct(read(folder, "txn_log")):
        if r["key"] is None or r["value"] is None:
            continue
        reason, o = decode_json(r["value"].decode("utf-8", "replace"), ["amount"], [], ["transactionDateTime"])
        if reason is None:
            out.append({"key": r["key"].decode("utf-8", "replace"), "partition": r["partition"],
                        "offset": r["offset"], "clientName": o.get("clientName"),
                        "amount": Decimal(o["amount"]), "time": parse_time(o["transactionDateTime"])})
    return out


def by_key(rows: list[dict], key: str = "key") -> dict[str, list[dict]]:
    out: dict[str, list[dict]] = {}
    for r in rows:
        out.setdefault(r[key], []).append(r)
    return out
