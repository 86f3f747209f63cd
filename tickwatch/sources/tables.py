"""Stored tables of the surveillance platform, read as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwatch.schemas import ALERT_RECORD, MARKET_QUOTES, TOPIC_RECORD, TRADE_EXECUTIONS, with_ingest_time

QUOTES = "market_quotes"
TRADES = "trade_executions"
LISTING = "listed_securities"
TICKS = "tick_messages"
ALERT_FEED = "alert_feed"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema=None) -> DataFrame:
    """A stored table; with a schema, read as declared (extra stored columns are not read)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))


def quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, QUOTES, with_ingest_time(MARKET_QUOTES))


def trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TRADES, with_ingest_time(TRADE_EXECUTIONS))


def listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LISTING)


def ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TICKS, TOPIC_RECORD)


def alert_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ALERT_FEED, ALERT_RECORD)
