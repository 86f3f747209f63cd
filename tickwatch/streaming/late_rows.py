"""Sets aside the rows that reach a live feed behind its watermark.

Stateful streaming operators drop late rows silently.  This side output names them: every row of
each feed is judged by the event times that arrived before it (operators.lateness), however the
stream is cut into micro-batches.  From one micro-batch to the next, a feed carries two numbers:
its greatest event time before the latest arrival time, and the greatest at that time, since rows
that arrive together do not make each other late.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwatch.config import DEFAULT_DETECTION, DetectionConfig
from tickwatch.operators.lateness import mark_late
from tickwatch.session import finished_batches, publish
from tickwatch.sources import topics

ARRIVALS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("security_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
])
LATE_ROWS = T.StructType(ARRIVALS.fields + [T.StructField("lateness_ms", T.LongType())])
FEEDS = (topics.QUOTE_TOPIC, topics.TRADE_TOPIC)


class LateRows:
    """foreachBatch sink for ARRIVALS: late rows go to root/late, the feeds' clocks to root/clocks.

    Both are written under the batch id and moved to their place whole, the clocks last, so a
    micro-batch that runs again after a crash neither repeats nor loses a row.
    """

    def __init__(self, root: str, cfg: DetectionConfig = DEFAULT_DETECTION):
        self.root = root.rstrip("/")
        self.cfg = cfg

    def _write(self, rows: DataFrame, output: str, batch_id: int) -> None:
        staged = f"{self.root}/_unfinished/{output}-{batch_id}"
        rows.write.mode("overwrite").parquet(staged)
        publish(rows.sparkSession, staged, f"{self.root}/{output}/batch_id={batch_id}")

    def _clocks(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the feeds carry from the last micro-batch before this one, as rows of ARRIVALS."""
        before = [b for b in finished_batches(spark, f"{self.root}/clocks") if b < batch_id]
        if not before:
            return spark.createDataFrame([], ARRIVALS)
        return spark.read.schema(ARRIVALS).parquet(f"{self.root}/clocks/batch_id={max(before)}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in finished_batches(spark, f"{self.root}/clocks"):
            return
        batch = batch.persist()
        seen = (batch.withColumn("carried", F.lit(False))
                .unionByName(self._clocks(spark, batch_id).withColumn("carried", F.lit(True))))
        feeds = {name: (seen.where(F.col("table_name") == name), "event_time") for name in FEEDS}
        marked = mark_late(feeds, self.cfg.watermark_seconds, streams={name: i for i, name in enumerate(FEEDS)})
        late = reduce(DataFrame.unionByName, marked.values()).where("_late and not carried")
        self._write(late.withColumnRenamed("_lateness_ms", "lateness_ms").select(*LATE_ROWS.fieldNames()), "late", batch_id)

        latest = seen.groupBy("table_name").agg(F.max("ingest_time").alias("latest"))
        earlier = F.timestamp_seconds(F.lit(0))
        clocks = (seen.where(F.col("table_name").isin(*FEEDS)).join(F.broadcast(latest), "table_name")
                  .groupBy("table_name", F.when(F.col("ingest_time") < F.col("latest"), earlier).otherwise(F.col("latest")).alias("ingest_time"))
                  .agg(F.max("event_time").alias("event_time")).where("event_time is not null"))
        empty = [F.lit(None).cast("string").alias(c) for c in ("record_id", "security_id")]
        self._write(clocks.select("*", *empty).select(*ARRIVALS.fieldNames()).coalesce(1), "clocks", batch_id)
        batch.unpersist()


def read_late_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LATE_ROWS).parquet(f"{root.rstrip('/')}/late").select(*LATE_ROWS.fieldNames())
