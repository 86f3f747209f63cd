"""Streaming jobs: stream equals batch over the rows a live stream keeps, restarts, triage loop."""

import datetime as dt
import os
from collections import Counter

import pytest
from tickwatch.plans import detection
from tickwatch.plans import triage as triage_plans
from tickwatch.session import scratch_path
from tickwatch.sources import tables
from tickwatch.schemas import MARKET_QUOTES, TRADE_EXECUTIONS, with_ingest_time


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def test_triage_loop_equals_run(spark, sf001):
    run = Counter(map(tuple, triage_plans.alert_triage_run(spark, sf001).collect()))
    loop = Counter(map(tuple, triage_plans.alert_triage_loop(spark, sf001).collect()))
    assert sum(run.values()) > 0 and loop == run


def test_backfill_rerun_leaves_table_unchanged(spark, tiny):
    path = scratch_path(spark, "test-backfill")
    a = Counter(map(tuple, detection.detection_backfill_day(spark, tiny, "2026-03-03", table_path=path).collect()))
    detection.detection_backfill_day(spark, tiny, "2026-03-04", table_path=path)
    b = Counter(map(tuple, detection.detection_backfill_day(spark, tiny, "2026-03-03", table_path=path).collect()))
    assert a == b and sum(a.values()) > 0
    assert spark.read.parquet(path).select("event_date").distinct().count() == 2


def test_backfill_of_a_day_without_alerts_empties_it(spark, tmp_path):
    base, table = str(tmp_path / "feeds"), str(tmp_path / "alerts")
    at = dt.datetime(2026, 3, 4, 14, tzinfo=dt.timezone.utc)
    spark.createDataFrame([], with_ingest_time(MARKET_QUOTES)).write.parquet(f"{base}/market_quotes.parquet")
    for trades, found in (([("t", "AAAA3", None, at, at)], 1), ([], 0)):
        spark.createDataFrame(trades, with_ingest_time(TRADE_EXECUTIONS)).write.mode("overwrite").parquet(f"{base}/trade_executions.parquet")
        assert detection.detection_backfill_day(spark, base, "2026-03-04", table_path=table).count() == found
