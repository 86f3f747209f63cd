"""Jobs from raw topics to alerts and from stored feeds to notifications."""

from collections import Counter

from tickwatch.plans import detection, feeds, triage
from tickwatch.session import scratch_path
from tickwatch.sources import tables, topics


def test_replayed_notifications_follow_the_polls(spark, odd_dir):
    order = ["event_time", "event_id", "severity", "details", "security_id", "fraud_type"]
    alerts = sorted(detection.detect(spark, odd_dir).collect(), key=lambda r: [(r[c] is not None, r[c]) for c in order])
    want = Counter()
    for poll in range(0, len(alerts), 50):
        first = {}
        for r in alerts[poll:poll + 50]:
            first.setdefault(r.event_id, r)
        want.update((poll // 50, "HIGH", r.security_id, f"{r.fraud_type}: {r.details}") for r in first.values() if r.severity == "HIGH")
        want.update((poll // 50, "MEDIUM", s, None) for s in {r.security_id for r in first.values() if r.severity != "HIGH"})
    found = triage.notification_replay(spark, odd_dir).collect()
    assert want == Counter((r.poll_no, r.severity, r.security_id, r.message if r.severity == "HIGH" else None) for r in found)


def test_bad_messages_reach_the_quarantine(spark, odd_dir):
    path = scratch_path(spark, "test-quarantine")
    good = feeds.quote_source(spark, odd_dir, path).count()
    bad = spark.read.parquet(path)
    assert bad.where("reason is null or msg_offset is null").isEmpty()
    assert good + bad.count() == tables.ticks(spark, odd_dir).where("topic = 'market_quotes'").count()
