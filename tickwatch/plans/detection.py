"""Batch detection jobs over the stored quote and execution tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwatch.config import DEFAULT_DETECTION, DetectionConfig
from tickwatch.operators import interval_join as ij
from tickwatch.operators import reports, rules, windows
from tickwatch.schemas import ALERT_COLUMNS, FRAUD_ALERTS
from tickwatch.session import ensure_utc, scratch_path
from tickwatch.sources import tables


def _feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return tables.trades(spark, base_dir), tables.quotes(spark, base_dir)


def price_deviation_alerts(spark: SparkSession, base_dir: str,
                           cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    t, q = _feeds(spark, base_dir)
    return rules.price_deviation_alerts(t, q, cfg)


def no_recent_quote_alerts(spark: SparkSession, base_dir: str,
                           cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    t, q = _feeds(spark, base_dir)
    return rules.no_recent_quote_alerts(t, q, cfg)


def volume_spike_alerts(spark: SparkSession, base_dir: str,
                        cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    t, _ = _feeds(spark, base_dir)
    return rules.volume_spike_alerts(t, cfg)


def detect(spark: SparkSession, base_dir: str, cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """The full alert table as a lazy DataFrame (no write)."""
    t, q = _feeds(spark, base_dir)
    return rules.detect_alerts(t, q, cfg)


def write_alert_table(alerts: DataFrame, path: str) -> DataFrame:
    """Writes the alert table, replacing any previous output, and returns it read back."""
    alerts.write.mode("overwrite").parquet(path)
    return alerts.sparkSession.read.parquet(path)


def alert_detection_batch(spark: SparkSession, base_dir: str, output: str | None = None,
                          cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Runs the detection job in batch mode and writes the full alert table.

    A rerun overwrites its own output, never appends to it.
    """
    path = output or scratch_path(spark, "alerts")
    return write_alert_table(detect(spark, base_dir, cfg), path)


def quote_mid(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return rules.quote_mids(tables.quotes(spark, base_dir))


def quote_trade_pairs(spark: SparkSession, base_dir: str,
                      cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    t, q = _feeds(spark, base_dir)
    return ij.quote_trade_pairs(t, q, cfg)


def trade_quote_left_pairs(spark: SparkSession, base_dir: str,
                           cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    t, q = _feeds(spark, base_dir)
    return ij.trade_quote_left_pairs(t, q, cfg)


def trades_without_recent_quote(spark: SparkSession, base_dir: str,
                                cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    t, q = _feeds(spark, base_dir)
    return ij.trades_without_recent_quote(t, q, cfg)


def trade_quote_deviation(spark: SparkSession, base_dir: str,
                          cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    t, q = _feeds(spark, base_dir)
    return rules.trade_quote_deviation(t, q, cfg)


def deviating_trade_pairs(spark: SparkSession, base_dir: str,
                          cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    t, q = _feeds(spark, base_dir)
    return rules.deviating_trade_pairs(t, q, cfg)


def quote_window_counts(spark: SparkSession, base_dir: str, window_seconds: int = 10) -> DataFrame:
    ensure_utc(spark)
    return windows.quote_window_counts(tables.quotes(spark, base_dir), window_seconds)


def trade_window_counts(spark: SparkSession, base_dir: str, window_seconds: int = 10) -> DataFrame:
    ensure_utc(spark)
    return windows.trade_window_counts(tables.trades(spark, base_dir), window_seconds)


def busy_trade_windows(spark: SparkSession, base_dir: str, threshold: int = 20,
                       window_seconds: int = 10) -> DataFrame:
    return windows.busy_windows(trade_window_counts(spark, base_dir, window_seconds), threshold)


def quote_count_by_security(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final quote count per security over the bounded table (repeats and null times count)."""
    ensure_utc(spark)
    return windows.count_by_security(tables.quotes(spark, base_dir), "quote_count")


def price_alert_fanout(spark: SparkSession, base_dir: str,
                       cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    return reports.price_alert_fanout(price_deviation_alerts(spark, base_dir, cfg))


def spike_window_trades(spark: SparkSession, base_dir: str,
                        cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    t, _ = _feeds(spark, base_dir)
    return reports.spike_window_trades(t, cfg)


def alerts(spark: SparkSession, base_dir: str, alerts_path: str | None = None,
           cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """The alert table: read from alerts_path when the detection job already wrote it,
    otherwise computed from the feeds."""
    if alerts_path:
        ensure_utc(spark)
        return spark.read.parquet(alerts_path).select(*ALERT_COLUMNS)
    return detect(spark, base_dir, cfg)


def alert_counts_daily(spark: SparkSession, base_dir: str, alerts_path: str | None = None,
                       cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    return reports.alert_counts_daily(alerts(spark, base_dir, alerts_path, cfg))


def top_alerted_securities(spark: SparkSession, base_dir: str, k: int = 10, alerts_path: str | None = None,
                           cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    return reports.top_alerted_securities(alerts(spark, base_dir, alerts_path, cfg), k)


def day_alerts(trades: DataFrame, quotes: DataFrame, day: dt.date,
               cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Alerts whose event_time falls on `day`, computed from that day's slice of the feeds.

    Price and no-quote alerts carry the trade time, so only the day's trades
    and quotes from lookback before it are read; spike alerts carry the window
    end, so trades from one window before the day start are read.  The range
    filters reach the Parquet scan.
    """
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    lookback = dt.timedelta(milliseconds=cfg.lookback_ms)
    window = dt.timedelta(seconds=cfg.window_seconds)
    et, qt = F.col("execution_time"), F.col("quote_time")
    day_trades = trades.where((et >= F.lit(start)) & (et < F.lit(end)))
    day_quotes = quotes.where((qt >= F.lit(start - lookback)) & (qt < F.lit(end)))
    spike_trades = trades.where((et >= F.lit(start - window)) & (et < F.lit(end - window)))
    alerts = (rules.pair_rule_alerts(day_trades, day_quotes, cfg)
              .unionByName(rules.volume_spike_alerts(spike_trades, cfg)))
    return alerts.where(F.to_date("event_time") == F.lit(day)).withColumn("event_date", F.lit(day))


def backfill_day(alerts_for_day: DataFrame, table_path: str, day: dt.date) -> None:
    """Replaces the day's partition of the alert table (partitioned by event_date), also by no rows."""
    alerts_for_day.drop("event_date").write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/event_date={day}")


def detection_backfill_day(spark: SparkSession, base_dir: str, day: str = "2026-03-04",
                           table_path: str | None = None,
                           cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Recomputes one UTC day's alerts and overwrites only that day in the alert table."""
    t, q = _feeds(spark, base_dir)
    d = dt.date.fromisoformat(day)
    path = table_path or scratch_path(spark, "alert-table")
    backfill_day(day_alerts(t, q, d, cfg), path, d)
    schema = T.StructType([*FRAUD_ALERTS.fields, T.StructField("event_date", T.DateType())])
    return (spark.read.schema(schema).parquet(path).where(F.col("event_date") == F.lit(d))
            .select("event_id", "security_id", "fraud_type", "severity", "details", "event_time",
                    "event_date"))
