"""Decoding of raw topic records (feed ticks and alerts) into typed rows.

Bad messages are never dropped silently: every decoder returns the typed rows
and the messages it set aside, with the reason, for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.json_wire import (is_json_object, is_utf8, message_text, parse_local_time,
                                           parse_price, parse_wire_time, price_ok, raw_fields, time_ok)

QUOTE_TOPIC = "market_quotes"
TRADE_TOPIC = "trade_executions"

QUOTE_FIELDS = ["quote_id", "security_id", "bid_price", "ask_price", "quote_time"]
TRADE_FIELDS = ["execution_id", "security_id", "execution_price", "execution_time"]
ALERT_FIELDS = ["event_id", "security_id", "fraud_type", "severity", "details", "event_time"]

REJECT_REASONS = ("not_utf8", "not_json_object", "bad_price", "bad_time")


def decode_ticks(ticks: DataFrame) -> DataFrame:
    """Every tick record with its decoded fields and a reject reason (null when accepted).

    Both topics share one pass: fields of the record's own topic are used, the
    other topic's price columns stay null.
    """
    text = message_text(F.col("msg_value"))
    names = sorted(set(QUOTE_FIELDS) | set(TRADE_FIELDS))
    is_quote = F.col("topic") == F.lit(QUOTE_TOPIC)
    staged = ticks.select(
        "*",
        is_utf8(F.col("msg_value")).alias("_utf8"),
        is_json_object(text).alias("_object"),
        raw_fields(text, names).alias("_f"),
    )
    f = F.col("_f")
    bid = F.when(is_quote, f["bid_price"])
    ask = F.when(is_quote, f["ask_price"])
    px = F.when(~is_quote, f["execution_price"])
    tm = F.when(is_quote, f["quote_time"]).otherwise(f["execution_time"])
    reason = (
        F.when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(~F.col("_object"), F.lit("not_json_object"))
        .when(~(price_ok(bid) & price_ok(ask) & price_ok(px)), F.lit("bad_price"))
        .when(~time_ok(tm), F.lit("bad_time"))
    )
    return staged.select(
        "topic", "msg_partition", "msg_offset", "msg_key", "msg_value", "broker_time",
        reason.alias("reason"),
        F.when(is_quote, f["quote_id"]).otherwise(f["execution_id"]).alias("record_id"),
        f["security_id"].alias("security_id"),
        parse_price(bid).alias("bid_price"),
        parse_price(ask).alias("ask_price"),
        parse_price(px).alias("execution_price"),
        parse_local_time(tm).alias("event_time"),
    )


def tick_feed_ingest(ticks: DataFrame) -> DataFrame:
    """Accepted feed messages of both topics as one typed table."""
    return decode_ticks(ticks).where(F.col("reason").isNull()).select(
        "topic", "msg_partition", "msg_offset", "record_id", "security_id",
        "bid_price", "ask_price", "execution_price", "event_time", "broker_time")


def tick_rejects(ticks: DataFrame) -> DataFrame:
    """Messages that fail decoding, with the first reason that applies."""
    return decode_ticks(ticks).where(F.col("reason").isNotNull()).select(
        "topic", "msg_partition", "msg_offset", "msg_value", "reason")


def quote_source(ticks: DataFrame) -> DataFrame:
    """The quote topic as typed market_quotes rows (accepted messages only)."""
    return (
        tick_feed_ingest(ticks.where(F.col("topic") == F.lit(QUOTE_TOPIC)))
        .select("msg_partition", "msg_offset",
                F.col("record_id").alias("quote_id"), "security_id", "bid_price", "ask_price",
                F.col("event_time").alias("quote_time"))
    )


def trade_source(ticks: DataFrame) -> DataFrame:
    """The execution topic as typed trade_executions rows (accepted messages only)."""
    return (
        tick_feed_ingest(ticks.where(F.col("topic") == F.lit(TRADE_TOPIC)))
        .select("msg_partition", "msg_offset",
                F.col("record_id").alias("execution_id"), "security_id", "execution_price",
                F.col("event_time").alias("execution_time"))
    )


def decode_alerts(feed: DataFrame) -> DataFrame:
    """Every alert-topic record with is_corrupt and, when not corrupt, its six fields.

    Field texts are kept exactly as sent after JSON unescaping; event_time must
    be yyyy-MM-ddTHH:mm:ss.SSS (UTC) or it decodes as null.
    """
    text = message_text(F.col("msg_value"))
    ok = is_utf8(F.col("msg_value")) & is_json_object(text)
    staged = feed.select("*", (~ok).alias("is_corrupt"),
                         F.when(ok, raw_fields(text, ALERT_FIELDS)).alias("_f"))
    f = F.col("_f")
    return staged.select(
        "msg_partition", "msg_offset", "published_at", "msg_value", "is_corrupt",
        *[f[c].alias(c) for c in ALERT_FIELDS[:-1]],
        parse_wire_time(f["event_time"]).alias("event_time"),
    )


DECODED_ALERT_COLUMNS = ["msg_partition", "msg_offset", "published_at"] + ALERT_FIELDS


def alert_json_decode(feed: DataFrame) -> DataFrame:
    """Typed alert rows of all messages that are not corrupt."""
    return decode_alerts(feed).where(~F.col("is_corrupt")).select(*DECODED_ALERT_COLUMNS)


def alert_quarantine(feed: DataFrame) -> DataFrame:
    """Corrupt alert messages with their partition, offset and raw bytes."""
    return decode_alerts(feed).where(F.col("is_corrupt")).select(
        "msg_partition", "msg_offset", "published_at", "msg_value")


# Reference SQL (DuckDB dialect, tick_messages registered as a view): the same
# decoding and reject rules, stated independently.
_NUMBER = "-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?"
_LOCAL_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"


def _price_sql(raw: str) -> tuple[str, str]:
    rounded = f"round(try_cast({raw} AS DECIMAL(38, 18)), 2)"
    ok = (f"({raw} IS NULL OR coalesce(regexp_full_match({raw}, '{_NUMBER}') "
          f"AND abs({rounded}) < 100000000, false))")
    return ok, f"CASE WHEN {raw} IS NOT NULL AND {ok} THEN CAST({rounded} AS DECIMAL(10, 2)) END"


_BID_OK, _BID = _price_sql("bid_raw")
_ASK_OK, _ASK = _price_sql("ask_raw")
_PX_OK, _PX = _price_sql("px_raw")
_TIME = (f"date_trunc('millisecond', CASE WHEN regexp_full_match(tm_raw, '{_LOCAL_TIME}') "
         f"THEN try_cast(tm_raw AS TIMESTAMP) END)")

_TICK_BASE = f"""
WITH raw AS (
  SELECT topic, msg_partition, msg_offset, msg_key, msg_value,
         CAST(broker_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS broker_time, try(decode(msg_value)) AS txt
  FROM tick_messages),
checked AS (SELECT *, coalesce(txt IS NOT NULL AND json_valid(txt), false) AS is_json FROM raw),
obj AS (
  SELECT *, CASE WHEN is_json AND json_type(CASE WHEN is_json THEN txt END) = 'OBJECT' THEN txt END AS js
  FROM checked),
fields AS (
  SELECT *,
         CASE WHEN topic = 'market_quotes' THEN json_extract_string(js, '$.quote_id')
              ELSE json_extract_string(js, '$.execution_id') END AS record_id,
         json_extract_string(js, '$.security_id') AS security_id,
         CASE WHEN topic = 'market_quotes' THEN json_extract_string(js, '$.bid_price') END AS bid_raw,
         CASE WHEN topic = 'market_quotes' THEN json_extract_string(js, '$.ask_price') END AS ask_raw,
         CASE WHEN topic <> 'market_quotes' THEN json_extract_string(js, '$.execution_price') END AS px_raw,
         CASE WHEN topic = 'market_quotes' THEN json_extract_string(js, '$.quote_time')
              ELSE json_extract_string(js, '$.execution_time') END AS tm_raw
  FROM obj),
decoded AS (
  SELECT *, {_BID} AS bid_price, {_ASK} AS ask_price, {_PX} AS execution_price, {_TIME} AS event_time,
         CASE WHEN txt IS NULL THEN 'not_utf8'
              WHEN js IS NULL THEN 'not_json_object'
              WHEN NOT ({_BID_OK} AND {_ASK_OK} AND {_PX_OK}) THEN 'bad_price'
              WHEN NOT (tm_raw IS NULL OR {_TIME} IS NOT NULL) THEN 'bad_time' END AS reason
  FROM fields)
"""

TICK_REJECTS_SQL = _TICK_BASE + """
SELECT topic, msg_partition, msg_offset, msg_value, reason FROM decoded WHERE reason IS NOT NULL"""

TICK_FEED_INGEST_SQL = _TICK_BASE + """
SELECT topic, msg_partition, msg_offset, record_id, security_id, bid_price, ask_price, execution_price,
       event_time, broker_time
FROM decoded WHERE reason IS NULL"""

QUOTE_SOURCE_SQL = _TICK_BASE + """
SELECT msg_partition, msg_offset, record_id AS quote_id, security_id, bid_price, ask_price, event_time AS quote_time
FROM decoded WHERE reason IS NULL AND topic = 'market_quotes'"""

TRADE_SOURCE_SQL = _TICK_BASE + """
SELECT msg_partition, msg_offset, record_id AS execution_id, security_id, execution_price,
       event_time AS execution_time
FROM decoded WHERE reason IS NULL AND topic = 'trade_executions'"""

TICK_FEED_HEALTH_SQL = _TICK_BASE + """
, resent AS (
  SELECT topic, msg_partition, msg_offset,
         row_number() OVER (PARTITION BY topic, msg_partition, msg_value ORDER BY msg_offset) > 1
           AND msg_value IS NOT NULL AS is_resent
  FROM decoded)
SELECT d.topic, d.msg_partition, count(*) AS messages, count(d.reason) AS rejected,
       count(*) FILTER (WHERE r.is_resent) AS resent, count(*) FILTER (WHERE d.msg_key IS NULL) AS null_keys,
       min(d.msg_offset) AS min_offset, max(d.msg_offset) AS max_offset
FROM decoded d JOIN resent r USING (topic, msg_partition, msg_offset)
GROUP BY d.topic, d.msg_partition"""
