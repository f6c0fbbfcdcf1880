"""JSON payloads: strict decoding to typed columns and encoding back.

Decoding parses each payload once, JVM-side, into a variant and inspects it:

* ``malformed``  - empty, not JSON, or anything but white space after the value;
* ``not_object`` - JSON, but not an object (``null`` included);
* then per-field checks with exact types: a JSON number for decimals (quoted
  numbers are rejected), an integer, or an ISO local date-time string.

Unknown fields are ignored and field order does not matter. Of a repeated field the
last value counts. Decimals are read from the number text, never through floating
point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(38, 18)

# ISO-8601 local date-time as ISO_LOCAL_DATE_TIME reads it: 'T' separator, optional
# seconds and up to nine fraction digits, no zone.
ISO_LOCAL_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"

# Time format written back: microsecond precision.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _end_mark(text: Column) -> Column:
    """A hash of the text, which the text itself can't hold."""
    return F.xxhash64(text).cast("string")


def parse_single_json(text: str | Column) -> Column:
    """Variant of the array ``[text, end mark]``.

    ``text`` is exactly one JSON value if the second element is its end mark. More
    text after the value would stand there instead, even if it closes the array.
    """
    return F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(',"'), _end_mark(_c(text)), F.lit('"]')))


def _staged(df: DataFrame, text: str, fields: dict[str, str], prefix: str) -> DataFrame:
    """Parse ``text`` once and add typed-field helper columns in separate projections.

    Each step is its own projection, and Spark keeps a projection whose expensive
    output is used more than once, so every payload is parsed exactly once.
    ``fields`` maps a field name to its expected kind: ``number``, ``integer``,
    ``datetime`` or ``string``. Sets the session to accept repeated field names.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    w, v = f"{prefix}w", f"{prefix}v"
    df = df.withColumn(w, parse_single_json(F.col(text)))
    # the comparison is null if text after the value ends the array early
    single = F.coalesce(F.try_variant_get(F.col(w), "$[1]", "string") == _end_mark(F.col(text)), F.lit(False))
    trimmed = F.col(text)
    df = df.select("*", F.when(single, F.variant_get(F.col(w), "$[0]", "variant")).alias(v),
                   single.alias(f"{prefix}single"),
                   trimmed.rlike(r"^[ \t\n\r]*\{").alias(f"{prefix}is_object"),
                   trimmed.rlike(r"^[ \t\n\r]*null[ \t\n\r]*$").alias(f"{prefix}is_null")).drop(w)
    cols = []
    for name, kind in fields.items():
        fv = F.try_variant_get(F.col(v), f"$.{name}", "variant")
        cols.append(fv.alias(f"{prefix}f_{name}"))
    df = df.select("*", *cols)
    out = []
    for name, kind in fields.items():
        fv = F.col(f"{prefix}f_{name}")
        t = F.schema_of_variant(fv)
        if kind == "number":
            # a variant keeps numbers with an exponent or over 38 digits as doubles, so these are read again
            exact = F.from_json(F.col(text), f"`{name}` {AMOUNT_TYPE.simpleString()}")[name]
            val = F.when(t == F.lit("DOUBLE"), exact).otherwise(F.try_variant_get(fv, "$", AMOUNT_TYPE.simpleString()))
            ok = (t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL")) & val.isNotNull()
        elif kind == "integer":
            val = F.try_variant_get(fv, "$", "bigint")
            ok = (t == F.lit("BIGINT")) & val.isNotNull()
        elif kind == "datetime":
            txt = F.try_variant_get(fv, "$", "string")
            val = F.when((t == F.lit("STRING")) & txt.rlike(ISO_LOCAL_DATE_TIME), txt.try_cast("timestamp_ntz"))
            ok = val.isNotNull()
        else:
            val = F.try_variant_get(fv, "$", "string")
            ok = fv.isNull() | t.isin("STRING", "VOID")
        out += [val.alias(f"{prefix}val_{name}"), ok.alias(f"{prefix}ok_{name}")]
    return df.select("*", *out).drop(*[f"{prefix}f_{n}" for n in fields], v)


def _seal(df: DataFrame, prefix: str, outputs: list[Column]) -> DataFrame:
    """Emit ``outputs`` through a one-row ``inline``, dropping helper columns.

    A filter on a decoded column (say ``reason IS NULL``) is not pushed below a
    generator, so it cannot pull copies of the parse into the filter.
    """
    keep = [c for c in df.columns if not c.startswith(prefix)]
    return df.select(*keep, F.inline(F.array(F.struct(*outputs))))


def _base_reason(prefix: str) -> Column:
    return (F.when(~F.col(f"{prefix}single"), F.lit("malformed"))
            .when(~F.col(f"{prefix}is_object"), F.lit("not_object")))


def decode_object(df: DataFrame, text: str, fields: dict[str, str], prefix: str = "_o_") -> DataFrame:
    """Add the fields that the caller names from the JSON object in the column ``text``.

    ``fields`` maps a field name to its kind: ``string``, ``number`` (decimal(38,18)),
    ``integer`` (bigint) or ``datetime`` (timestamp_ntz). Each becomes a column, null
    if the field is missing, null or of another kind. ``reason`` is ``malformed`` if
    the text isn't one JSON value, ``not_object`` if that isn't an object, else null.
    """
    d = _staged(df, text, fields, prefix)
    return _seal(d, prefix, [_base_reason(prefix).alias("reason"), *(_checked(prefix, name).alias(name) for name in fields)])


def _checked(prefix: str, name: str) -> Column:
    return F.when(F.col(f"{prefix}ok_{name}"), F.col(f"{prefix}val_{name}"))


def decode_transaction(df: DataFrame, text: str, prefix: str = "_t_", more: dict[str, str] | None = None) -> DataFrame:
    """Add the decoded transaction of the JSON text column ``text``.

    ``more`` names optional fields to decode too, as in :func:`decode_object`; they
    never make a transaction invalid.

    Added columns: ``reason`` (null when valid; else ``malformed``, ``not_object``,
    ``bad_amount`` or ``bad_time``, first match wins), ``is_json_null`` (the
    payload is the JSON text ``null``), ``clientName``, ``amount``
    (decimal(38,18), exact) and ``transactionDateTime`` (timestamp_ntz).
    """
    more = more or {}
    d = _staged(df, text, {"clientName": "string", "amount": "number", "transactionDateTime": "datetime", **more}, prefix)
    p = prefix
    reason = (F.when(_base_reason(p).isNotNull(), _base_reason(p))
              .when(~F.col(f"{p}ok_amount"), F.lit("bad_amount"))
              .when(~F.col(f"{p}ok_transactionDateTime"), F.lit("bad_time")))
    valid = reason.isNull()
    return _seal(d, p, [reason.alias("reason"),
                        (F.col(f"{p}single") & F.col(f"{p}is_null")).alias("is_json_null"),
                        F.col(f"{p}val_clientName").alias("clientName"),
                        F.when(valid, F.col(f"{p}val_amount")).alias("amount"),
                        F.when(valid, F.col(f"{p}val_transactionDateTime")).alias("transactionDateTime"),
                        *(_checked(p, name).alias(name) for name in more)])


def decode_account_total(df: DataFrame, text: str, prefix: str = "_a_") -> DataFrame:
    """Add the decoded published account total of the JSON text column ``text``.

    Valid: one JSON object with a numeric ``totalAmount``, an integer
    ``transactionCount`` and an ISO local date-time ``latestTransactionDateTime``;
    ``clientName`` is a string, null or missing. Added columns: ``reason`` (null, or
    ``malformed``, ``not_object``, ``bad_amount``, ``bad_count``, ``bad_time``, ``bad_name``),
    ``clientName``, ``totalAmount``, ``transactionCount``, ``latestTransactionDateTime``.
    """
    d = _staged(df, text, {"clientName": "string", "totalAmount": "number", "transactionCount": "integer",
                           "latestTransactionDateTime": "datetime"}, prefix)
    p = prefix
    reason = (F.when(_base_reason(p).isNotNull(), _base_reason(p))
              .when(~F.col(f"{p}ok_totalAmount"), F.lit("bad_amount"))
              .when(~F.col(f"{p}ok_transactionCount"), F.lit("bad_count"))
              .when(~F.col(f"{p}ok_latestTransactionDateTime"), F.lit("bad_time"))
              .when(~F.col(f"{p}ok_clientName"), F.lit("bad_name")))
    valid = reason.isNull()
    return _seal(d, p, [reason.alias("reason"), F.col(f"{p}val_clientName").alias("clientName"),
                        F.when(valid, F.col(f"{p}val_totalAmount")).alias("totalAmount"),
                        F.when(valid, F.col(f"{p}val_transactionCount")).alias("transactionCount"),
                        F.when(valid, F.col(f"{p}val_latestTransactionDateTime")).alias("latestTransactionDateTime")])


def format_time(col: str | Column) -> Column:
    """ISO text of a local date-time with six fraction digits."""
    return F.date_format(_c(col), TIME_FORMAT)


def to_json_object(*fields: Column) -> Column:
    """JSON object text of the given (aliased) columns, writing nulls out."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def transaction_json(client_name: Column, amount: Column, ts: Column) -> Column:
    """JSON text of a transaction: clientName (null kept), amount, ISO time."""
    return to_json_object(client_name.alias("clientName"), amount.alias("amount"),
                          format_time(ts).alias("transactionDateTime"))


def account_total_json(client_name: Column, total: Column, count: Column, latest: Column) -> Column:
    """JSON text of an account total as published to the totals topic."""
    return to_json_object(client_name.alias("clientName"), total.alias("totalAmount"),
                          count.alias("transactionCount"),
                          format_time(latest).alias("latestTransactionDateTime"))
