"""Reports over the alert table and the alert topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.config import DEFAULT_DETECTION, DetectionConfig
from tickwatch.functions.text import SPIKE_ID_PREFIX, id_time
from tickwatch.operators.rules import VOLUME_SPIKE_ALERTS_SQL
from tickwatch.operators.windows import busy_windows, trade_window_counts


def alert_counts_daily(alerts: DataFrame) -> DataFrame:
    """Per UTC day, security, rule and severity: alert rows and distinct alert ids."""
    return alerts.groupBy(F.to_date("event_time").alias("event_date"), "security_id", "fraud_type",
                          "severity").agg(
        F.count(F.lit(1)).alias("alert_rows"),
        F.count_distinct("event_id").alias("alert_ids"))


def top_alerted_securities(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The k securities with the most distinct alert ids (ties by security_id), ranked 1..k.

    Every security with a non-null id takes part, even one whose alerts all
    lack an event_id (0 ids).  Ids are collapsed per security first, so the
    ranking aggregate is a plain count and sum; only the final top k rows are
    ordered.
    """
    per_id = (alerts.where(F.col("security_id").isNotNull())
              .groupBy("security_id", "event_id")
              .agg(F.max(F.coalesce(F.col("severity") == F.lit("HIGH"), F.lit(False)).cast("int")).alias("_high")))
    per_sec = per_id.groupBy("security_id").agg(
        F.count("event_id").alias("alert_ids"),
        F.sum(F.when(F.col("event_id").isNotNull(), F.col("_high")).otherwise(F.lit(0))).cast("long").alias("high_ids"))
    top = per_sec.orderBy(F.col("alert_ids").desc(), F.col("security_id").asc()).limit(k)
    order = Window.orderBy(F.col("alert_ids").desc(), F.col("security_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "security_id",
                      "alert_ids", "high_ids")


def price_alert_fanout(price_alerts: DataFrame) -> DataFrame:
    """Price alert ids carried by two or more rows, with their HIGH and MEDIUM row counts."""
    g = price_alerts.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.min("security_id").alias("security_id"),
        F.count(F.lit(1)).alias("alert_rows"),
        F.count(F.when(F.col("severity") == F.lit("HIGH"), F.lit(1))).alias("high_rows"),
        F.count(F.when(F.col("severity") == F.lit("MEDIUM"), F.lit(1))).alias("medium_rows"))
    return g.where(F.col("alert_rows") >= 2)


def spike_window_trades(trades: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """The executions inside each volume-spike window, for investigators.

    The busy windows come from a partially aggregated count; trades are then
    matched to them on (security_id null-safe, window start), an equi-join that
    AQE turns into a broadcast when the set of busy windows is small.
    """
    busy = busy_windows(trade_window_counts(trades, cfg.window_seconds), cfg.spike_threshold).select(
        F.col("security_id").alias("_sec"), F.col("window_start").alias("_ws"),
        F.concat(F.lit(SPIKE_ID_PREFIX), F.col("security_id"), F.lit("-"), id_time(F.col("window_end"))).alias("event_id"))
    t = trades.where(F.col("execution_time").isNotNull()).withColumn(
        "_ws", F.window("execution_time", f"{cfg.window_seconds} seconds")["start"])
    joined = t.join(busy, t["security_id"].eqNullSafe(busy["_sec"]) & (t["_ws"] == busy["_ws"]))
    return joined.select("event_id", t["security_id"], "execution_id", "execution_price", "execution_time")


def alert_feed_daily_summary(decoded: DataFrame) -> DataFrame:
    """Per UTC day of event_time, rule and severity (exact text): messages and distinct ids."""
    return decoded.groupBy(F.to_date("event_time").alias("event_date"), "fraud_type", "severity").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("event_id").alias("event_ids"))


# Reference SQL (DuckDB dialect) over the detection output, registered as the view alerts.
ALERT_COUNTS_DAILY_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, security_id, fraud_type, severity,
       count(*) AS alert_rows, count(DISTINCT event_id) AS alert_ids
FROM alerts GROUP BY ALL
"""

TOP_ALERTED_SECURITIES_SQL = """
WITH per_sec AS (
  SELECT security_id, count(DISTINCT event_id) AS alert_ids,
         count(DISTINCT CASE WHEN severity = 'HIGH' THEN event_id END) AS high_ids
  FROM alerts WHERE security_id IS NOT NULL GROUP BY security_id)
SELECT CAST(row_number() OVER (ORDER BY alert_ids DESC, security_id) AS INTEGER) AS rank,
       security_id, alert_ids, high_ids
FROM per_sec ORDER BY alert_ids DESC, security_id LIMIT 10
"""


PRICE_ALERT_FANOUT_SQL = """
SELECT event_id, min(security_id) AS security_id, count(*) AS alert_rows,
       count(*) FILTER (WHERE severity = 'HIGH') AS high_rows,
       count(*) FILTER (WHERE severity = 'MEDIUM') AS medium_rows
FROM alerts WHERE fraud_type = 'PRICE_DEVIATION' AND event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
"""


SPIKE_WINDOW_TRADES_SQL = "WITH v AS (" + VOLUME_SPIKE_ALERTS_SQL + """)
SELECT v.event_id, e.security_id, e.execution_id, e.execution_price,
       CAST(e.execution_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS execution_time
FROM v JOIN trade_executions e
  ON e.security_id IS NOT DISTINCT FROM v.security_id
 AND CAST(e.execution_time AT TIME ZONE 'UTC' AS TIMESTAMP) >= v.event_time - INTERVAL 10 SECOND
 AND CAST(e.execution_time AT TIME ZONE 'UTC' AS TIMESTAMP) < v.event_time
"""

DETECTION_BACKFILL_DAY_SQL = """
SELECT *, CAST(event_time AS DATE) AS event_date FROM alerts WHERE CAST(event_time AS DATE) = DATE '2026-03-04'
"""
