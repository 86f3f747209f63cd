"""Triage: polls, per-poll de-duplication, urgent notifications and digests."""

import datetime as dt
import json

from tickwatch.config import TriageConfig
from tickwatch.operators import triage as tr
from tickwatch.operators.sequencing import rank_in_partition
from tickwatch.schemas import ALERT_RECORD

CLOCK = dt.datetime.fromtimestamp(1704067215, tz=dt.timezone.utc)


def _msg(event_id, security, fraud_type, severity, details):
    return json.dumps({"event_id": event_id, "security_id": security, "fraud_type": fraud_type,
                       "severity": severity, "details": details,
                       "event_time": "2024-01-01T00:00:00.000"}).encode()


# made-up alert messages for this test
POLL = [
    ("PDEV-1", "A", "PRICE_DEVIATION", "MEDIUM", "d1"),
    ("PDEV-1", "A", "PRICE_DEVIATION", "HIGH", "d2"),
    ("NOQ-2", "A", "NO_RECENT_QUOTE", "HIGH", "d3"),
    ("VOL-3", "A", "VOLUME_SPIKE", "MEDIUM", "d4"),
    ("PDEV-4", "A", "PRICE_DEVIATION", "MEDIUM", "d5"),
    ("PDEV-5", "B", "PRICE_DEVIATION", None, "d6"),
]


def _feed(spark, rows, offsets=None):
    offsets = offsets or list(range(len(rows)))
    recs = [(0, o, CLOCK - dt.timedelta(seconds=len(rows) - i - 1), v) for i, (o, v) in enumerate(zip(offsets, rows))]
    return spark.createDataFrame(recs, ALERT_RECORD)


def test_one_poll(spark):
    feed = _feed(spark, [_msg(*r) for r in POLL])
    notes = sorted(tuple(r)[2:] for r in tr.triage(feed).collect())
    assert notes == sorted([
        ("ALERT-NOQ-2", "HIGH", "NO_RECENT_QUOTE: d3", "A"),
        ("DIGEST-A-1704067215", "MEDIUM", "3 eventos (PRICE_DEVIATION, VOLUME_SPIKE)", "A"),
        ("DIGEST-B-1704067215", "MEDIUM", "1 eventos (PRICE_DEVIATION)", "B"),
    ])
    summary = [tuple(r) for r in tr.poll_summary(feed).collect()]
    assert summary == [(0, 0, 6, 3)]
    masked = tr.masked_high_alerts(tr.polled_alerts(feed)).collect()
    assert [(m.event_id, m.kept_offset, m.kept_severity, m.high_offset) for m in masked] == [("PDEV-1", 0, "MEDIUM", 1)]


def test_polls_count_corrupt_and_ids_repeat_across_polls(spark):
    # made-up payloads, including deliberately broken ones, for this test
    rows = [_msg("X", "A", "NO_RECENT_QUOTE", "HIGH", "d"), b"nope", _msg("X", "A", "NO_RECENT_QUOTE", "HIGH", "d"),
            b'{"event_id": "Y"', _msg("X", "A", "NO_RECENT_QUOTE", "HIGH", "d")]
    feed = _feed(spark, rows, offsets=[10, 11, 15, 16, 40])
    cfg = TriageConfig(poll_size=2)
    polled = tr.polled_alerts(feed, None, cfg)
    assert sorted((r.msg_offset, r.poll_no) for r in polled.collect()) == [(10, 0), (15, 1), (40, 2)]
    repeat = tr.repeat_notified_alerts(polled).collect()
    assert [(r.event_id, r.polls, r.messages) for r in repeat] == [("X", 3, 3)]
    summary = sorted(tuple(r) for r in tr.poll_summary(feed, None, cfg).collect())
    assert summary == [(0, 0, 1, 1), (0, 1, 1, 1), (0, 2, 1, 1)]


def test_null_fields_print_none(spark):
    feed = _feed(spark, [json.dumps({"severity": "HIGH"}).encode(),
                         json.dumps({"event_id": "Z", "security_id": None, "severity": "high", "fraud_type": None}).encode()])
    notes = sorted((r.alert_id, r.message, r.security_id) for r in tr.triage(feed).collect())
    assert notes == [("ALERT-None", "None: None", None), ("DIGEST-None-1704067215", "1 eventos (None)", None)]


def test_rank_with_gaps_and_small_blocks(spark):
    offsets = [3, 5, 8, 13, 21, 34, 55, 89, 144]
    df = spark.createDataFrame([(p, o) for p in (0, 1) for o in offsets], "msg_partition int, msg_offset long")
    ranked = rank_in_partition(df, block=4).collect()
    for r in ranked:
        assert r._rank == offsets.index(r.msg_offset)


def test_page_and_lag(spark):
    feed = _feed(spark, [_msg(*r) for r in POLL] + [b"nope"])
    page = tr.alert_page(feed, cursor=1, max_events=3).collect()
    assert sorted(r.msg_offset for r in page) == [2, 3, 4]
    positions = spark.createDataFrame([(0, 5)], "msg_partition int, next_offset long")
    lag = tr.consumer_lag(feed, positions).collect()[0]
    assert (lag.last_offset, lag.unread) == (6, 2)
    assert lag.oldest_unread_at.replace(tzinfo=dt.timezone.utc) == CLOCK - dt.timedelta(seconds=1)
