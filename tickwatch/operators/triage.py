"""Alert triage: polls over the alert topic, per-poll de-duplication, urgent
notifications and per-security digests.

The triage consumer reads the alert topic in polls of at most ``poll_size``
messages per partition in offset order.  Within a poll only the first message
per event_id is kept; a kept message that is exactly HIGH is notified on its
own, everything else is summarised in one MEDIUM digest per security.  Every
step is a grouped DataFrame operation keyed by (msg_partition, poll_no), so a
poll never holds more than ``poll_size`` rows and no step funnels the topic
through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.config import DEFAULT_TRIAGE, TriageConfig
from tickwatch.functions import text as T
from tickwatch.functions.text import or_none
from tickwatch.operators.sequencing import rank_in_partition
from tickwatch.sources.topics import DECODED_ALERT_COLUMNS, decode_alerts
from tickwatch.util import join_small

POLL_KEY = ["msg_partition", "poll_no"]
NOTIFICATION_OUTPUT = ["msg_partition", "poll_no", "alert_id", "severity", "message", "security_id"]


def unread(feed: DataFrame, positions: DataFrame | None) -> DataFrame:
    """Records at or past each partition's committed position (first offset not yet read).

    positions has one row per partition (msg_partition, next_offset); partitions
    without a row are read from the start.
    """
    if positions is None:
        return feed
    pos = positions.select("msg_partition", F.col("next_offset").alias("_next"))
    return (join_small(feed, pos, ["msg_partition"], "left")
            .where(F.col("_next").isNull() | (F.col("msg_offset") >= F.col("_next")))
            .drop("_next"))


def polls(feed: DataFrame, positions: DataFrame | None = None,
          cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    """Decoded unread records, corrupt ones included, with poll_no and the poll clock.

    Polls cut each partition's unread records, in offset order, into runs of
    poll_size.  poll_clock is the poll's latest publish time in epoch seconds,
    so digest ids are the same whenever a poll is recomputed.
    """
    ranked = rank_in_partition(decode_alerts(unread(feed, positions)))
    with_poll = ranked.withColumn("poll_no", F.expr(f"_rank div {int(cfg.poll_size)}")).drop("_rank")
    poll = Window.partitionBy(*POLL_KEY)
    return with_poll.withColumn("poll_clock", F.unix_seconds(F.max("published_at").over(poll)))


def polled_alerts(feed: DataFrame, positions: DataFrame | None = None,
                  cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    """Non-corrupt unread alerts with their poll_no (the triage consumer's input)."""
    return (polls(feed, positions, cfg).where(~F.col("is_corrupt"))
            .select(*DECODED_ALERT_COLUMNS, "poll_no", "poll_clock"))


def dedupe_per_poll(polled: DataFrame) -> DataFrame:
    """Keeps the first (lowest-offset) message per event_id within each poll; null is one id."""
    first = Window.partitionBy(*POLL_KEY, "event_id").orderBy("msg_offset")
    return (polled.withColumn("_rn", F.row_number().over(first))
            .where(F.col("_rn") == 1).drop("_rn"))


def split_urgent(kept: DataFrame) -> DataFrame:
    """urgent is true only for severity exactly 'HIGH' (not 'high', ' HIGH' or null)."""
    return kept.withColumn("urgent", F.coalesce(F.col("severity") == F.lit("HIGH"), F.lit(False)))


def urgent_notifications(split: DataFrame) -> DataFrame:
    """One HIGH notification per urgent kept alert."""
    return split.where(F.col("urgent")).select(
        "msg_partition", "poll_no",
        F.concat(F.lit(T.URGENT_ID_PREFIX), or_none(F.col("event_id"))).alias("alert_id"),
        F.lit("HIGH").alias("severity"),
        F.concat(or_none(F.col("fraud_type")), F.lit(": "), or_none(F.col("details"))).alias("message"),
        F.col("security_id"),
    )


def security_digests(split: DataFrame) -> DataFrame:
    """One MEDIUM digest per poll and security over the non-urgent kept alerts."""
    grouped = split.where(~F.col("urgent")).groupBy(*POLL_KEY, "security_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_join(F.array_sort(F.collect_set(or_none(F.col("fraud_type")))), ", ").alias("_types"),
        F.max("poll_clock").alias("_clock"),
    )
    return grouped.select(
        "msg_partition", "poll_no",
        F.concat(F.lit(T.DIGEST_ID_PREFIX), or_none(F.col("security_id")), F.lit("-"),
                 F.col("_clock").cast("string")).alias("alert_id"),
        F.lit("MEDIUM").alias("severity"),
        F.format_string(T.DIGEST_MESSAGE, "_n", "_types").alias("message"),
        F.col("security_id"),
    )


def notifications(split: DataFrame) -> DataFrame:
    """Urgent notifications followed by digests, with a dispatch order column (urgent first)."""
    return (urgent_notifications(split).withColumn("dispatch_rank", F.lit(0))
            .unionByName(security_digests(split).withColumn("dispatch_rank", F.lit(1))))


def carrying_notifications(polled: DataFrame) -> DataFrame:
    """Polled alerts with alert_id, the notification that carries each; null for repeats of an id within a poll."""
    kept = F.row_number().over(Window.partitionBy(*POLL_KEY, "event_id").orderBy("msg_offset")) == 1
    urgent = F.concat(F.lit(T.URGENT_ID_PREFIX), or_none(F.col("event_id")))
    digest = F.concat(F.lit(T.DIGEST_ID_PREFIX), or_none(F.col("security_id")), F.lit("-"), F.col("poll_clock").cast("string"))
    return split_urgent(polled).withColumn("alert_id", F.when(kept, F.when(F.col("urgent"), urgent).otherwise(digest))).drop("urgent")


def triage(feed: DataFrame, positions: DataFrame | None = None,
           cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    """Every poll's notifications (urgent, then digests) with msg_partition and poll_no."""
    kept = split_urgent(dedupe_per_poll(polled_alerts(feed, positions, cfg)))
    return notifications(kept).select(*NOTIFICATION_OUTPUT)


def poll_summary(feed: DataFrame, positions: DataFrame | None = None,
                 cfg: TriageConfig = DEFAULT_TRIAGE) -> DataFrame:
    """Per poll: events read (non-corrupt, before de-duplication) and notifications produced."""
    p = polls(feed, positions, cfg)
    events = p.groupBy(*POLL_KEY).agg(
        F.count(F.when(~F.col("is_corrupt"), F.lit(1))).alias("events"))
    kept = split_urgent(dedupe_per_poll(
        p.where(~F.col("is_corrupt")).select(*DECODED_ALERT_COLUMNS, "poll_no", "poll_clock")))
    actions = notifications(kept).groupBy(*POLL_KEY).agg(F.count(F.lit(1)).alias("actions"))
    return (events.join(actions, POLL_KEY, "left")
            .select(*POLL_KEY, "events", F.coalesce(F.col("actions"), F.lit(0)).cast("long").alias("actions")))


def masked_high_alerts(polled: DataFrame) -> DataFrame:
    """Polls where an id's kept (first) row is not HIGH while a later row of the poll is HIGH."""
    is_high = F.coalesce(F.col("severity") == F.lit("HIGH"), F.lit(False))
    g = polled.groupBy(*POLL_KEY, "event_id").agg(
        F.min("msg_offset").alias("kept_offset"),
        F.min_by(F.struct(F.col("severity").alias("s")), F.col("msg_offset"))["s"].alias("kept_severity"),
        F.min(F.when(is_high, F.col("msg_offset"))).alias("high_offset"),
    )
    return g.where(F.col("high_offset").isNotNull()
                   & ~F.coalesce(F.col("kept_severity") == F.lit("HIGH"), F.lit(False))).select(
        "msg_partition", "poll_no", "event_id", "kept_offset", "kept_severity", "high_offset")


def repeat_notified_alerts(polled: DataFrame) -> DataFrame:
    """Ids kept in two or more polls, with the number of polls and of messages carrying them.

    Every poll that carries an id keeps exactly one of its messages, so the
    polls keeping an id are the polls containing it: one aggregate suffices.
    """
    g = polled.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count_distinct("msg_partition", "poll_no").alias("polls"),
        F.count(F.lit(1)).alias("messages"),
    )
    return g.where(F.col("polls") >= 2).select("event_id", "polls", "messages")


def consumer_lag(feed: DataFrame, positions: DataFrame | None = None) -> DataFrame:
    """Per partition: last offset, unread records (corrupt included) and the oldest unread publish time."""
    f = feed.select("msg_partition", "msg_offset", "published_at")
    if positions is not None:
        pos = positions.select("msg_partition", F.col("next_offset").alias("_next"))
        f = join_small(f, pos, ["msg_partition"], "left")
    else:
        f = f.withColumn("_next", F.lit(None).cast("long"))
    is_unread = F.col("_next").isNull() | (F.col("msg_offset") >= F.col("_next"))
    return f.groupBy("msg_partition").agg(
        F.max("msg_offset").alias("last_offset"),
        F.count(F.when(is_unread, F.lit(1))).alias("unread"),
        F.min_by(F.col("published_at"), F.when(is_unread, F.col("msg_offset"))).alias("oldest_unread_at"),
    )


def alert_page(feed: DataFrame, cursor: int = -1, max_events: int = 50) -> DataFrame:
    """Per partition, the max_events records with the smallest offsets above cursor.

    The oldest unread records, corrupt ones flagged and their fields null.
    """
    after = feed.where(F.col("msg_offset") > F.lit(cursor))
    ranked = rank_in_partition(after, below=max_events)
    return decode_alerts(ranked).select(
        "msg_partition", "msg_offset", "published_at", "event_id", "security_id", "fraud_type",
        "severity", "details", "event_time", "is_corrupt")


# Reference SQL (DuckDB dialect, alert_feed registered as a view).  Decoding,
# polls of 50 per partition over all messages, first message per id and poll.
_EVENT_TIME = "json_extract_string(js, '$.event_time')"
_ALERT_BASE = f"""
WITH raw AS (
  SELECT msg_partition, msg_offset, CAST(published_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS published_at,
         try(decode(msg_value)) AS txt
  FROM alert_feed),
checked AS (
  SELECT *, coalesce(txt IS NOT NULL AND json_valid(txt), false) AS is_json FROM raw),
parsed AS (
  SELECT *, NOT (is_json AND coalesce(json_type(CASE WHEN is_json THEN txt END) = 'OBJECT', false)) AS is_corrupt,
         CASE WHEN is_json AND json_type(CASE WHEN is_json THEN txt END) = 'OBJECT' THEN txt END AS js
  FROM checked),
polled AS (
  SELECT *, (row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1) // 50 AS poll_no
  FROM parsed),
decoded AS (
  SELECT msg_partition, msg_offset, published_at,
         json_extract_string(js, '$.event_id') AS event_id,
         json_extract_string(js, '$.security_id') AS security_id,
         json_extract_string(js, '$.fraud_type') AS fraud_type,
         json_extract_string(js, '$.severity') AS severity,
         json_extract_string(js, '$.details') AS details,
         CASE WHEN regexp_full_match({_EVENT_TIME}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}')
              THEN try_strptime({_EVENT_TIME}, '%Y-%m-%dT%H:%M:%S.%g') END AS event_time,
         poll_no
  FROM polled WHERE NOT is_corrupt),
clocks AS (
  SELECT msg_partition, poll_no, CAST(floor(epoch(max(published_at))) AS BIGINT) AS clock
  FROM polled GROUP BY ALL),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_partition, poll_no, event_id ORDER BY msg_offset) AS rn
    FROM decoded) WHERE rn = 1),
split AS (SELECT *, coalesce(severity = 'HIGH', false) AS urgent FROM kept),
urgent AS (
  SELECT msg_partition, poll_no, 'ALERT-' || coalesce(event_id, 'None') AS alert_id, 'HIGH' AS severity,
         coalesce(fraud_type, 'None') || ': ' || coalesce(details, 'None') AS message, security_id
  FROM split WHERE urgent),
digests AS (
  SELECT s.msg_partition, s.poll_no,
         'DIGEST-' || coalesce(s.security_id, 'None') || '-' || CAST(c.clock AS VARCHAR) AS alert_id,
         'MEDIUM' AS severity,
         CAST(count(*) AS VARCHAR) || ' eventos ('
           || string_agg(DISTINCT coalesce(s.fraud_type, 'None'), ', ' ORDER BY coalesce(s.fraud_type, 'None'))
           || ')' AS message,
         s.security_id
  FROM split s JOIN clocks c USING (msg_partition, poll_no)
  WHERE NOT s.urgent GROUP BY s.msg_partition, s.poll_no, s.security_id, c.clock),
notes AS (SELECT * FROM urgent UNION ALL SELECT * FROM digests)
"""

ALERT_JSON_DECODE_SQL = _ALERT_BASE + "SELECT * EXCLUDE (poll_no) FROM decoded"
INCREMENTAL_ALERT_READ_SQL = _ALERT_BASE + "SELECT * FROM decoded"
ALERT_DEDUPE_PER_POLL_SQL = _ALERT_BASE + "SELECT * FROM kept"
URGENT_DIGEST_SPLIT_SQL = _ALERT_BASE + "SELECT * FROM split"
URGENT_NOTIFICATIONS_SQL = _ALERT_BASE + "SELECT * FROM urgent"
SECURITY_DIGESTS_SQL = _ALERT_BASE + "SELECT * FROM digests"
ALERT_TRIAGE_RUN_SQL = _ALERT_BASE + "SELECT * FROM notes"
NOTIFICATION_VALIDATION_SQL = _ALERT_BASE + """
SELECT *, alert_id IS NOT NULL AND severity IS NOT NULL AND message IS NOT NULL AND security_id IS NOT NULL AS valid
FROM notes"""
POLL_SUMMARY_SQL = _ALERT_BASE + """
SELECT p.msg_partition, p.poll_no, count(*) FILTER (WHERE NOT p.is_corrupt) AS events,
       coalesce(max(a.actions), 0) AS actions
FROM polled p
LEFT JOIN (SELECT msg_partition, poll_no, count(*) AS actions FROM notes GROUP BY ALL) a
  USING (msg_partition, poll_no)
GROUP BY p.msg_partition, p.poll_no"""
MASKED_HIGH_ALERTS_SQL = _ALERT_BASE + """
SELECT msg_partition, poll_no, event_id, min(msg_offset) AS kept_offset,
       arg_min(severity, msg_offset) AS kept_severity,
       min(msg_offset) FILTER (WHERE severity = 'HIGH') AS high_offset
FROM decoded GROUP BY msg_partition, poll_no, event_id
HAVING min(msg_offset) FILTER (WHERE severity = 'HIGH') IS NOT NULL
   AND coalesce(arg_min(severity, msg_offset) <> 'HIGH', true)"""
REPEAT_NOTIFIED_ALERTS_SQL = _ALERT_BASE + """
SELECT event_id, count(DISTINCT (msg_partition, poll_no)) AS polls,
       (SELECT count(*) FROM decoded d2 WHERE d2.event_id = k.event_id) AS messages
FROM kept k WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(DISTINCT (msg_partition, poll_no)) >= 2"""
TRIAGE_CONSUMER_LAG_SQL = """
SELECT msg_partition, max(msg_offset) AS last_offset, count(*) AS unread,
       CAST(arg_min(published_at, msg_offset) AT TIME ZONE 'UTC' AS TIMESTAMP) AS oldest_unread_at
FROM alert_feed GROUP BY msg_partition"""
ALERT_FEED_DAILY_SUMMARY_SQL = _ALERT_BASE + """
SELECT CAST(event_time AS DATE) AS event_date, fraud_type, severity, count(*) AS messages,
       count(DISTINCT event_id) AS event_ids
FROM decoded GROUP BY ALL"""
ALERT_PAGE_SQL = _ALERT_BASE + """
SELECT p.msg_partition, p.msg_offset, p.published_at, d.event_id, d.security_id, d.fraud_type, d.severity,
       d.details, d.event_time, p.is_corrupt
FROM polled p LEFT JOIN decoded d USING (msg_partition, msg_offset)
WHERE p.poll_no = 0"""
