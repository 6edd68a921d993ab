"""Typing of raw report text into the canonical types.

Every rule is a built-in expression, so typing stays inside whole-stage
code generation:

* strings: characters U+0000-U+0020 are stripped at both ends and an empty
  result becomes null;
* timestamps: ``yyyy-MM-dd`` optionally followed by a space or ``T`` and
  ``HH:mm`` or ``HH:mm:ss``, read as UTC; impossible dates and any other text
  become null;
* counts: an optional sign and digits within the 32-bit range, else null;
* doubles: decimal or exponent notation, ``NaN`` and signed ``Inf`` or
  ``Infinity``, else null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters U+0000-U+001F and the space, stripped from both ends of every field.
EDGE_BLANKS = "".join(chr(i) for i in range(0x21))
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::[0-5]\d)?)?$"
COUNT_PATTERN = r"^[+-]?\d+$"
DOUBLE_PATTERN = r"^(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]?Inf(?:inity)?)$"


def strip_field(c: Column) -> Column:
    """Strip U+0000-U+0020 at both ends; empty text becomes null."""
    return F.nullif(F.btrim(c, F.lit(EDGE_BLANKS)), F.lit(""))


def parse_timestamp(s: Column) -> Column:
    """An ISO date with optional minutes or seconds as a UTC timestamp, else null.

    Once the strict pattern matched, every part sits at a fixed offset, so
    the parts are cut out with ``substring`` instead of further regexes.
    """

    def part(pos: int, length: int = 2) -> Column:
        return F.substring(s, pos, length).cast("int")

    n = F.length(s)
    hours = F.when(n >= 16, part(12)).otherwise(F.lit(0))
    minutes = F.when(n >= 16, part(15)).otherwise(F.lit(0))
    seconds = F.when(n >= 19, part(18)).otherwise(F.lit(0))
    ts = F.try_make_timestamp(part(1, 4), part(6), part(9), hours, minutes, seconds, F.lit("UTC"))
    return F.when(s.rlike(TIMESTAMP_PATTERN), ts)


def parse_count(s: Column) -> Column:
    """A signed integer in the 32-bit range, else null.

    The gate keeps out text the cast would accept after trimming other
    white space; ``try_cast`` then nulls values outside the 32-bit range.
    """
    return F.when(s.rlike(COUNT_PATTERN), s.try_cast("int"))


def parse_double(s: Column) -> Column:
    """A decimal, exponent form, NaN or signed infinity, else null."""
    return F.when(s.rlike(DOUBLE_PATTERN), s.try_cast("double"))


def type_field(stripped: Column, type_name: str) -> Column:
    """Type an already stripped field as ``string``, ``timestamp``, ``int`` or ``double``."""
    if type_name == "string":
        return stripped
    if type_name == "timestamp":
        return parse_timestamp(stripped)
    if type_name == "int":
        return parse_count(stripped)
    if type_name == "double":
        return parse_double(stripped)
    raise ValueError(f"no typing rule for {type_name!r}")
