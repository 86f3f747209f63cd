"""Declared schemas of the feeds, the alert table and notifications."""

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 2)

MARKET_QUOTES = T.StructType([
    T.StructField("quote_id", T.StringType()),
    T.StructField("security_id", T.StringType()),
    T.StructField("bid_price", PRICE),
    T.StructField("ask_price", PRICE),
    T.StructField("quote_time", T.TimestampType()),
])

TRADE_EXECUTIONS = T.StructType([
    T.StructField("execution_id", T.StringType()),
    T.StructField("security_id", T.StringType()),
    T.StructField("execution_price", PRICE),
    T.StructField("execution_time", T.TimestampType()),
])

FRAUD_ALERTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("security_id", T.StringType()),
    T.StructField("fraud_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

ALERT_COLUMNS = [f.name for f in FRAUD_ALERTS.fields]

NOTIFICATION = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("security_id", T.StringType()),
])

NOTIFICATION_COLUMNS = [f.name for f in NOTIFICATION.fields]

# Raw topic records as a consumer receives them.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("broker_time", T.TimestampType()),
])

ALERT_RECORD = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("msg_value", T.BinaryType()),
])


def with_ingest_time(schema: T.StructType) -> T.StructType:
    """A feed schema plus the platform's ingest_time column."""
    return T.StructType(schema.fields + [T.StructField("ingest_time", T.TimestampType())])
