"""UTF-8 text of log keys and values.

Bytes become text without failing: each maximal ill-formed byte sequence turns
into one U+FFFD, as the Unicode standard recommends, and nothing else changes.
Well-formed input round-trips: encoding the text gives the original bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: str | Column) -> Column:
    """Decode UTF-8 bytes to text, replacing invalid sequences; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def utf8_bytes(col: str | Column) -> Column:
    """Encode text as UTF-8 bytes; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("binary")
