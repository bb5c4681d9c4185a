"""Decimal text and JSON text that must be byte-identical wherever it is hashed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal(value: Column) -> Column:
    """A decimal as plain text without trailing zeros or a trailing point: 25000.000000 -> 25000."""
    text = value.cast("string")
    stripped = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(text.contains("."), stripped).otherwise(text)


def six_places(value: Column) -> Column:
    """A decimal as text with exactly six decimals: 1.5 -> 1.500000."""
    return value.cast("decimal(38,6)").cast("string")


def ascii_json(text: Column) -> Column:
    """JSON text with every character outside ASCII as an escape, as in ``\\u00e9``; characters
    beyond the first 65,536 become two escapes."""
    def escaped(c: Column) -> Column:
        units = F.lower(F.hex(F.encode(c, "UTF-16BE")))
        return F.when(c > "\x7e", F.regexp_replace(units, "(.{4})", r"\\u$1")).otherwise(c)

    return F.when(text.rlike(r"[^\x00-\x7e]"), F.array_join(F.transform(F.split(text, ""), escaped), "")).otherwise(text)


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)
