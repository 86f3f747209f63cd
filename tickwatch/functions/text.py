"""Text helpers that keep message formats stable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert and notification texts as the alert topic's consumers expect them:
# rule names, alert id prefixes, detail texts (price, no quote, spike),
# notification id prefixes and the digest message.
PRICE_DEVIATION = "PRICE_DEVIATION"
NO_RECENT_QUOTE = "NO_RECENT_QUOTE"
VOLUME_SPIKE = "VOLUME_SPIKE"
PRICE_ID_PREFIX = "PDEV-"
NO_QUOTE_ID_PREFIX = "NOQ-"
SPIKE_ID_PREFIX = "VOL-"
PRICE_DETAILS = ("Execution price ", " vs quote mid ")
NO_QUOTE_DETAILS = "Execution without a quote in the previous {lookback_ms} ms"
SPIKE_DETAILS = " executions in a {window_seconds}s window"
URGENT_ID_PREFIX = "ALERT-"
DIGEST_ID_PREFIX = "DIGEST-"
DIGEST_MESSAGE = "%d eventos (%s)"
NULL_TEXT = "None"

# Timestamps in ids and on the wire: UTC, millisecond precision.
ID_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def or_none(c: Column) -> Column:
    """Text of a value as notification messages print it: a null becomes 'None'."""
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def id_time(ts: Column) -> Column:
    return F.date_format(ts, ID_TIME_FORMAT)
