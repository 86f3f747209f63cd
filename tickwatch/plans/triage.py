"""Triage jobs over the alert topic (stored as the alert_feed table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.config import DEFAULT_TRIAGE, TriageConfig
from tickwatch.operators import delivery, reports
from tickwatch.operators import triage as tr
from tickwatch.operators.sequencing import rank_in_partition
from tickwatch.session import ensure_utc, scratch_path
from tickwatch.sources import tables, topics


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return tables.alert_feed(spark, base_dir)


def alert_json_decode(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """The typed alerts of the topic; corrupt messages replace what the quarantine folder held."""
    feed = _feed(spark, base_dir)
    topics.alert_quarantine(feed).write.mode("overwrite").parquet(quarantine or scratch_path(spark, "alert-quarantine"))
    return topics.alert_json_decode(feed)


def alert_page(spark: SparkSession, base_dir: str, cursor: int = -1, max_events: int = 50) -> DataFrame:
    return tr.alert_page(_feed(spark, base_dir), cursor, max_events)


def alert_dedupe_per_poll(spark: SparkSession, base_dir: str,
                          cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    polled = tr.polled_alerts(_feed(spark, base_dir), None, cfg)
    return tr.dedupe_per_poll(polled).drop("poll_clock")


def _split(spark: SparkSession, base_dir: str, cfg: TriageConfig) -> DataFrame:
    return tr.split_urgent(tr.dedupe_per_poll(tr.polled_alerts(_feed(spark, base_dir), None, cfg)))


def urgent_digest_split(spark: SparkSession, base_dir: str,
                        cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    return _split(spark, base_dir, cfg).drop("poll_clock")


def urgent_notifications(spark: SparkSession, base_dir: str,
                         cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    return tr.urgent_notifications(_split(spark, base_dir, cfg))


def security_digests(spark: SparkSession, base_dir: str,
                     cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    return tr.security_digests(_split(spark, base_dir, cfg))


def poll_summary(spark: SparkSession, base_dir: str, cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    return tr.poll_summary(_feed(spark, base_dir), None, cfg)


def masked_high_alerts(spark: SparkSession, base_dir: str,
                       cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    return tr.masked_high_alerts(tr.polled_alerts(_feed(spark, base_dir), None, cfg))


def repeat_notified_alerts(spark: SparkSession, base_dir: str,
                           cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    return tr.repeat_notified_alerts(tr.polled_alerts(_feed(spark, base_dir), None, cfg))


def triage_consumer_lag(spark: SparkSession, base_dir: str,
                        positions: DataFrame | None = None) -> DataFrame:
    return tr.consumer_lag(_feed(spark, base_dir), positions)


def alert_feed_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.alert_feed_daily_summary(topics.alert_json_decode(_feed(spark, base_dir)))


def notification_validation(spark: SparkSession, base_dir: str,
                            cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    return delivery.validate_notifications(tr.triage(_feed(spark, base_dir), None, cfg))


def alert_log_append(spark: SparkSession, base_dir: str, log_path: str | None = None,
                     batch_id: str = "triage-run", cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    """Logs every valid notification as delivered and returns the entries of that batch."""
    path = log_path or scratch_path(spark, "alert-log")
    valid = notification_validation(spark, base_dir, cfg).where(F.col("valid"))
    delivery.append_to_log(valid, path, batch_id)
    return (delivery.read_log(spark, path).where(F.col("batch_id") == F.lit(batch_id))
            .select("alert_id", "severity", "message", "security_id", "received_at"))


def alert_log_scan(spark: SparkSession, base_dir: str, log_path: str | None = None,
                   cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    """Lists the alert log after one triage run in which every valid notification was delivered."""
    path = log_path or scratch_path(spark, "alert-log")
    alert_log_append(spark, base_dir, path, "triage-run", cfg)
    return delivery.scan_log(delivery.read_log(spark, path))


def alert_dispatch(spark: SparkSession, base_dir: str, sender=None, outcome_path: str | None = None,
                   cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    """Dispatches valid notifications, urgent first, and returns one outcome per notification.

    sender defaults to an in-process receiver that answers like the monitoring
    API; pass delivery.HttpSender(url) to post to a real endpoint.
    """
    path = outcome_path or scratch_path(spark, "dispatch-outcomes")
    stored = f"{scratch_path(spark, 'dispatch-notes')}/notes"
    tr.notifications(_split(spark, base_dir, cfg)).write.parquet(stored)
    notes = spark.read.parquet(stored)  # both dispatch phases read it
    return delivery.dispatch_in_order(notes, sender or delivery.ValidatingReceiver(), path)


def incremental_alert_read(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                           cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    """Unread alerts since the consumer's committed position (all of them for a new consumer)."""
    from tickwatch.streaming.consumer import incremental_read
    return incremental_read(spark, _feed(spark, base_dir), state_dir or scratch_path(spark, "triage-state"), cfg)


def alert_triage_run(spark: SparkSession, base_dir: str, state_dir: str | None = None, sender=None,
                     cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    """The triage job run once over the unread alerts; returns every poll's notifications."""
    from tickwatch.streaming.consumer import run_triage
    return run_triage(spark, _feed(spark, base_dir), state_dir or scratch_path(spark, "triage-state"),
                      sender, cfg)


def notification_replay(spark: SparkSession, base_dir: str, output: str | None = None,
                        cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    """Every notification that the stored feeds would have led to, from detection to triage.

    The alerts, in order of event time, are read as an alert topic of one partition.  Alerts and
    notifications are written as tables below `output`; a rerun replaces them.
    """
    from tickwatch.plans.detection import alert_detection_batch
    root = (output or scratch_path(spark, "notification-replay")).rstrip("/")
    order = ["event_time", "event_id", "severity", "details", "security_id", "fraud_type"]
    alerts = alert_detection_batch(spark, base_dir, f"{root}/alerts")
    # Ids grow along the sorted rows but leave gaps between tasks; ranks close them.
    (alerts.orderBy(*[F.asc_nulls_first(c) for c in order]).withColumn("msg_offset", F.monotonically_increasing_id())
     .withColumn("msg_partition", F.lit(0)).write.mode("overwrite").parquet(f"{root}/topic"))
    ranked = rank_in_partition(spark.read.parquet(f"{root}/topic"))
    polled = ranked.withColumn("poll_no", F.expr(f"_rank div {int(cfg.poll_size)}")).drop("_rank")
    clock = F.max(F.unix_seconds("event_time")).over(Window.partitionBy(*tr.POLL_KEY))
    kept = tr.dedupe_per_poll(polled.withColumn("poll_clock", F.coalesce(clock, F.lit(0))))
    notes = tr.notifications(tr.split_urgent(kept)).select("poll_no", "alert_id", "severity", "message", "security_id")
    notes.write.mode("overwrite").parquet(f"{root}/notifications")
    return spark.read.schema(notes.schema).parquet(f"{root}/notifications")


def alert_triage_loop(spark: SparkSession, base_dir: str, state_dir: str | None = None, sender=None,
                      cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    """The long-running triage consumer, run once over the alert topic as it stands.

    The stored topic is staged as a stream source, the consumer query processes
    what is available and stops.  Returns every notification it produced.
    """
    from tickwatch.schemas import ALERT_RECORD
    from tickwatch.streaming.triage_loop import notifications_of, triage_pass
    root = (state_dir or scratch_path(spark, "triage-loop")).rstrip("/")
    feed = _feed(spark, base_dir)
    feed.select(*[f.name for f in ALERT_RECORD.fields]).write.mode("overwrite").parquet(f"{root}/topic")
    stream = spark.readStream.schema(ALERT_RECORD).parquet(f"{root}/topic")
    triage_pass(stream, f"{root}/state", f"{root}/checkpoint", sender, cfg)
    return notifications_of(spark, f"{root}/state")
