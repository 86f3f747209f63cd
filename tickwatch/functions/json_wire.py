"""Checks and parsers for JSON messages on the feed and alert topics.

A message is accepted only if its bytes are valid UTF-8 and hold exactly one
JSON object.  Fields are first extracted as raw text (Spark renders non-string
JSON values as their JSON text), then validated and typed with built-in
expressions, so decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwatch.schemas import PRICE

# JSON number grammar (RFC 8259): optional minus, integer part, fraction, exponent.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Zone-less ISO-8601 local date-time: yyyy-MM-ddTHH:mm[:ss[.fraction]].
ISO_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\z"
# The exact wire format of alert event times: yyyy-MM-ddTHH:mm:ss.SSS.
WIRE_MILLIS_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
# One object, possibly surrounded by JSON white space.
OBJECT_SHAPE = r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*$"

PRICE_LIMIT = 10 ** 8  # DECIMAL(10,2) holds magnitudes below 1e8


def message_text(value: Column) -> Column:
    """The message bytes as a string, without validating the encoding."""
    return value.cast("string")


def is_utf8(value: Column) -> Column:
    return F.coalesce(F.is_valid_utf8(message_text(value)), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is one strict JSON object, alone.

    Inside brackets the text must form a valid array of one element, which rules out several
    objects, trailing text, single quotes and raw control characters.  An object that repeats
    a key is not accepted either, as it does not say which value holds.
    """
    alone = F.concat(F.lit("["), text, F.lit("]"))
    strict = F.try_parse_json(alone).isNotNull() & (F.json_array_length(alone) == 1)
    return F.coalesce(text.rlike(OBJECT_SHAPE) & F.json_object_keys(text).isNotNull() & strict, F.lit(False))


def raw_fields(text: Column, names: list[str]) -> Column:
    """A struct of the named top-level fields as raw text; missing fields are null."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_json(text, schema)


def price_ok(raw: Column) -> Column:
    """A null/missing price, or a JSON number (possibly in a string) that fits DECIMAL(10,2)."""
    return raw.isNull() | F.coalesce(
        raw.rlike(JSON_NUMBER) & (F.abs(_rounded_price(raw)) < F.lit(PRICE_LIMIT)), F.lit(False))


def _rounded_price(raw: Column) -> Column:
    return F.round(raw.try_cast(T.DecimalType(38, 18)), 2)


def parse_price(raw: Column) -> Column:
    """The price rounded half up to cents as DECIMAL(10,2); null when absent or invalid."""
    return F.when(price_ok(raw) & raw.isNotNull(), _rounded_price(raw).try_cast(PRICE))


def parse_local_time(raw: Column) -> Column:
    """A zone-less ISO-8601 time read as UTC, truncated to milliseconds; null if it does not parse."""
    ts = F.when(raw.rlike(ISO_LOCAL_TIME), raw.try_cast(T.TimestampType()))
    return F.date_trunc("millisecond", ts)


def time_ok(raw: Column) -> Column:
    return raw.isNull() | parse_local_time(raw).isNotNull()


def parse_wire_time(raw: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss.SSS read as UTC; any other form gives null."""
    return F.when(raw.rlike(WIRE_MILLIS_TIME),
                  F.try_to_timestamp(raw, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS")))
