"""Alert-topic queries against their reference SQL (DuckDB) over the stored alert feed."""


import pytest

from tickwatch.operators import triage as tr
from tickwatch.plans import triage
from tests.helpers import bag, duck, naive

CASES = {
    "alert_json_decode": (triage.alert_json_decode, tr.ALERT_JSON_DECODE_SQL),
    "incremental_alert_read": (triage.incremental_alert_read, tr.INCREMENTAL_ALERT_READ_SQL),
    "alert_dedupe_per_poll": (triage.alert_dedupe_per_poll, tr.ALERT_DEDUPE_PER_POLL_SQL),
    "urgent_digest_split": (triage.urgent_digest_split, tr.URGENT_DIGEST_SPLIT_SQL),
    "urgent_notifications": (triage.urgent_notifications, tr.URGENT_NOTIFICATIONS_SQL),
    "security_digests": (triage.security_digests, tr.SECURITY_DIGESTS_SQL),
    "alert_triage_run": (triage.alert_triage_run, tr.ALERT_TRIAGE_RUN_SQL),
    "notification_validation": (triage.notification_validation, tr.NOTIFICATION_VALIDATION_SQL),
    "poll_summary": (triage.poll_summary, tr.POLL_SUMMARY_SQL),
    "masked_high_alerts": (triage.masked_high_alerts, tr.MASKED_HIGH_ALERTS_SQL),
    "repeat_notified_alerts": (triage.repeat_notified_alerts, tr.REPEAT_NOTIFIED_ALERTS_SQL),
    "triage_consumer_lag": (triage.triage_consumer_lag, tr.TRIAGE_CONSUMER_LAG_SQL),
    "alert_feed_daily_summary": (triage.alert_feed_daily_summary, tr.ALERT_FEED_DAILY_SUMMARY_SQL),
    "alert_page": (triage.alert_page, tr.ALERT_PAGE_SQL),
}


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf001, odd_dir, which, name):
    base = sf001 if which == "sf" else odd_dir
    plan, sql = CASES[name]
    got = bag(naive(plan(spark, base).collect()))
    want = bag(naive(duck(base, ["alert_feed"]).sql(sql).fetchall()))
    assert sum(want.values()) > 0
    if got != want:
        extra, missing = got - want, want - got
        raise AssertionError(f"only in Spark: {list(extra.items())[:3]}; only in SQL: {list(missing.items())[:3]}")
