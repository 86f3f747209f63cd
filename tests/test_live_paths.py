"""Live-job building blocks: folder sources, the detection query, ranks."""

import time

from tickwatch.operators.sequencing import rank_in_partition


def test_rank_below_keeps_only_the_first_records(spark):
    offsets = list(range(0, 400, 3))
    df = spark.createDataFrame([(p, o) for p in (0, 1) for o in offsets], "msg_partition int, msg_offset long")
    got = rank_in_partition(df, block=16, below=7).collect()
    assert sorted((r.msg_partition, r.msg_offset) for r in got) == [(p, o) for p in (0, 1) for o in offsets[:7]]
