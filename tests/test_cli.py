"""The command-line runner resolves jobs and writes their results."""

import os

import pytest

from tickwatch import cli
from tickwatch.session import scratch_path


def test_resolve_rejects_unknown_jobs():
    assert cli.resolve("detection.volume_spike_alerts").__name__ == "volume_spike_alerts"
    for bad in ("os.system", "detection._feeds", "detection.nope", "detection"):
        with pytest.raises(SystemExit):
            cli.resolve(bad)


def test_run_writes_output(spark, data_root):
    out = scratch_path(spark, "test-cli")
    cli.main(["detection.volume_spike_alerts", os.path.join(data_root, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).columns[:2] == ["event_id", "security_id"]


def test_reports_read_a_written_alert_table(spark, data_root):
    from collections import Counter
    from tickwatch.plans import detection
    base = os.path.join(data_root, "sf0.001")
    path = scratch_path(spark, "test-alert-table")
    detection.alert_detection_batch(spark, base, output=path)
    a = Counter(map(tuple, detection.alert_counts_daily(spark, base, alerts_path=path).collect()))
    b = Counter(map(tuple, detection.alert_counts_daily(spark, base).collect()))
    assert a == b and sum(a.values()) > 0
