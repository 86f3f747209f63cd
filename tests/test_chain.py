"""The chain from stored feeds to notifications."""
from tickwatch.session import scratch_path


def test_two_runs_to_one_target_return_their_own_messages(spark, data_root):
    from tickwatch.plans import feeds
    target = scratch_path(spark, "test-publish")
    counts = [feeds.trade_publish(spark, f"{data_root}/sf0.001", target).count() for _ in range(2)]
    assert counts[0] == counts[1] > 0 and spark.read.parquet(target).count() == sum(counts)
