"""Feed jobs: decoding raw topics, publishing the wire format and feed-quality reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators import quality
from tickwatch.plans.detection import alerts
from tickwatch.session import ensure_utc, scratch_path
from tickwatch.sources import tables, topics, wire


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return tables.ticks(spark, base_dir)


def _set_aside(ticks: DataFrame, topic: str, quarantine: str | None) -> None:
    """Writes the topic's rejected messages with their reasons, replacing what the folder held."""
    rejects = topics.tick_rejects(ticks.where(F.col("topic") == F.lit(topic)))
    rejects.write.mode("overwrite").parquet(quarantine or scratch_path(ticks.sparkSession, f"{topic}-quarantine"))


def quote_source(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """The quote topic as typed rows; rejected messages go to the quarantine folder."""
    ticks = _ticks(spark, base_dir)
    _set_aside(ticks, topics.QUOTE_TOPIC, quarantine)
    return topics.quote_source(ticks)


def trade_source(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """The execution topic as typed rows; rejected messages go to the quarantine folder."""
    ticks = _ticks(spark, base_dir)
    _set_aside(ticks, topics.TRADE_TOPIC, quarantine)
    return topics.trade_source(ticks)


def tick_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.tick_rejects(_ticks(spark, base_dir))


def tick_feed_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Lands both feed topics with the checkpointed landing stream and returns the typed rows.

    The stored topic records are the stream source, read from the earliest
    offset; quotes, executions and the quarantine land as separate tables.  A
    second start on the same checkpoint finds nothing new and lands nothing.
    """
    from tickwatch.schemas import TOPIC_RECORD
    from tickwatch.streaming.landing import EXECUTIONS, QUOTES, read_landed, start_tick_landing
    work = (root or scratch_path(spark, "tick-landing")).rstrip("/")
    _ticks(spark, base_dir).select(*[f.name for f in TOPIC_RECORD.fields]).write.mode("overwrite").parquet(
        f"{work}/topic")
    stream = spark.readStream.schema(TOPIC_RECORD).parquet(f"{work}/topic")
    start_tick_landing(stream, f"{work}/landed", f"{work}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    same = {"quote_id": "record_id", "quote_time": "event_time", "execution_id": "record_id", "execution_time": "event_time"}
    quotes, executions = (read_landed(spark, f"{work}/landed", table).withColumnsRenamed(same) for table in (QUOTES, EXECUTIONS))
    typed = quotes.unionByName(executions, allowMissingColumns=True)
    return typed.select("topic", "msg_partition", "msg_offset", "record_id", "security_id",
                        "bid_price", "ask_price", "execution_price", "event_time", "broker_time")


def tick_feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and partition: messages, rejects, re-sent payloads, null keys, offset range.

    Re-sent payloads are counted by grouping on a SHA-256 digest of the bytes,
    so identical payloads collapse without shuffling the payloads themselves.
    """
    decoded = topics.decode_ticks(_ticks(spark, base_dir))
    per_payload = decoded.groupBy("topic", "msg_partition", F.sha2(F.col("msg_value"), 256).alias("_digest")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.col("reason")).alias("_rejected"),
        F.count(F.when(F.col("msg_key").isNull(), F.lit(1))).alias("_null_keys"),
        F.min("msg_offset").alias("_min"), F.max("msg_offset").alias("_max"))
    return per_payload.groupBy("topic", "msg_partition").agg(
        F.sum("_n").cast("long").alias("messages"),
        F.sum("_rejected").cast("long").alias("rejected"),
        F.sum(F.when(F.col("_digest").isNotNull(), F.col("_n") - 1).otherwise(F.lit(0))).cast("long").alias("resent"),
        F.sum("_null_keys").cast("long").alias("null_keys"),
        F.min("_min").alias("min_offset"), F.max("_max").alias("max_offset"))


def _publish(spark: SparkSession, messages: DataFrame, target: str | None, purpose: str) -> DataFrame:
    """Adds the messages to the target and returns them, without what other runs sent there."""
    path = f"{target or scratch_path(spark, purpose)}/sent={uuid.uuid4().hex}"
    wire.write_messages(messages, path)
    return spark.read.parquet(path)


def quote_publish(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Publishes every quote row as a keyed JSON message and returns the messages written."""
    ensure_utc(spark)
    return _publish(spark, wire.quote_messages(tables.quotes(spark, base_dir)), target, "quote-topic")


def trade_publish(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    ensure_utc(spark)
    return _publish(spark, wire.trade_messages(tables.trades(spark, base_dir)), target, "trade-topic")


def alert_sink_json(spark: SparkSession, base_dir: str, target: str | None = None,
                    alerts_path: str | None = None) -> DataFrame:
    """Writes the detection job's alerts as unkeyed JSON messages to the alert topic folder.

    alerts_path names an alert table already written by the detection job;
    without it the alerts are computed from the feeds.
    """
    return _publish(spark, wire.alert_messages(alerts(spark, base_dir, alerts_path)), target, "alert-topic")


def quote_feed_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return quality.quote_feed_quality(tables.quotes(spark, base_dir))


def trade_feed_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return quality.trade_feed_quality(tables.trades(spark, base_dir))


def feed_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return quality.feed_lag_profile(tables.quotes(spark, base_dir), tables.trades(spark, base_dir))


def feed_lag_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return quality.feed_lag_percentiles(tables.quotes(spark, base_dir), tables.trades(spark, base_dir))


def unlisted_security_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return quality.unlisted_security_ticks(tables.quotes(spark, base_dir), tables.trades(spark, base_dir),
                                           tables.listing(spark, base_dir))


def inactive_security_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return quality.inactive_security_trades(tables.trades(spark, base_dir), tables.listing(spark, base_dir))


def daily_market_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return quality.daily_market_activity(tables.quotes(spark, base_dir), tables.trades(spark, base_dir))
