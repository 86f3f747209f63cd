"""Long-running jobs: detection over two live feeds, and triage of the alerts it raises.

    spark-submit --py-files tickwatch.zip tickwatch/live.py detect QUOTES TRADES --work DIR
    spark-submit --py-files tickwatch.zip tickwatch/live.py triage DIR/alert_topic --work DIR2 --receiver URL

Both feeds hold raw messages.  QUOTES, TRADES and the alert topic are folders of Parquet message
records that grow, or topics of a broker with --servers; detection then sends its alerts to the
topic given by --alerts.  A job runs until it is stopped, and continues where it was when it is
started again.  Triage with --once handles what is unread and ends.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwatch.config import DEFAULT_DETECTION, DetectionConfig
from tickwatch.operators.delivery import HttpSender
from tickwatch.schemas import ALERT_RECORD, MARKET_QUOTES, TOPIC_RECORD, TRADE_EXECUTIONS
from tickwatch.session import ensure_utc
from tickwatch.sources import topics
from tickwatch.streaming import detection
from tickwatch.streaming.alert_topic import DetectionOutputs, with_rejects
from tickwatch.streaming.idle import IdleTimers
from tickwatch.streaming.triage_loop import read_alert_topic, run_triage_loop

IDLE_SECONDS = 5


def start_detection_job(quotes: DataFrame, trades: DataFrame, work: str, messages: DataFrame | None = None,
                        outputs: DetectionOutputs | None = None, idle_seconds: float = IDLE_SECONDS,
                        cfg: DetectionConfig = DEFAULT_DETECTION) -> StreamingQuery:
    """Detection over two live feeds of typed rows; alerts, alert messages and rejects go below `work`.

    `messages` are the raw records that the feeds were decoded from; those that were rejected go
    to the quarantine.  A feed that falls silent for idle_seconds holds no alert back, one that
    only lags loses none (streaming.idle).
    """
    spark = quotes.sparkSession
    ensure_utc(spark)
    settle = cfg.watermark_seconds + cfg.window_seconds + cfg.lookback_ms / 1000 + 1
    timers = IdleTimers(spark, f"{work}/heartbeats", idle_seconds, settle)
    alerts = detection.detection_alerts(timers.watched("quotes", quotes, MARKET_QUOTES, "quote_time"),
                                        timers.watched("trades", trades, TRADE_EXECUTIONS, "execution_time"), cfg)
    outputs = outputs or DetectionOutputs(work)
    outputs.prepare(spark)
    query = (with_rejects(alerts, messages).writeStream.outputMode("append").option("checkpointLocation", f"{work}/checkpoint")
             .foreachBatch(outputs).trigger(processingTime="1 second").start())
    timers.start(query)
    return query


def start_topic_detection(quotes: DataFrame, trades: DataFrame, work: str, **options) -> StreamingQuery:
    """Detection from the raw message records (TOPIC_RECORD) of both feeds."""
    # A topic may have any name; the decoders tell quotes from executions by the standard ones.
    quotes = quotes.withColumn("topic", F.lit(topics.QUOTE_TOPIC))
    trades = trades.withColumn("topic", F.lit(topics.TRADE_TOPIC))
    return start_detection_job(topics.quote_source(quotes), topics.trade_source(trades), work,
                               messages=quotes.unionByName(trades), **options)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--servers", help="Kafka bootstrap servers; the inputs are then topics")
    jobs = parser.add_subparsers(dest="job", required=True)
    detect = jobs.add_parser("detect")
    detect.add_argument("quotes")
    detect.add_argument("trades")
    detect.add_argument("--alerts", default="fraud_alerts", help="topic for alerts, with --servers")
    detect.add_argument("--idle", type=float, default=IDLE_SECONDS, help="seconds after which a silent feed counts as idle")
    triage = jobs.add_parser("triage")
    triage.add_argument("alerts")
    triage.add_argument("--receiver", required=True, help="URL that notifications are posted to")
    triage.add_argument("--once", action="store_true", help="triage what is unread and end")
    for job in (detect, triage):
        job.add_argument("--work", required=True, help="folder for results and the checkpoint")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tickwatch {args.job}").getOrCreate()
    ensure_utc(spark)
    if args.job == "triage":
        feed = (read_alert_topic(spark, args.servers, args.alerts) if args.servers
                else detection.read_feed_folder(spark, args.alerts, ALERT_RECORD))
        run_triage_loop(feed, args.work, f"{args.work}/checkpoint", HttpSender(args.receiver), once=args.once)
    else:
        def feed(name: str) -> DataFrame:
            return (detection.read_feed_topic(spark, args.servers, name, lambda records: records) if args.servers
                    else detection.read_feed_folder(spark, name, TOPIC_RECORD))
        start_topic_detection(feed(args.quotes), feed(args.trades), args.work, idle_seconds=args.idle,
                              outputs=DetectionOutputs(args.work, args.servers, args.alerts)).awaitTermination()


if __name__ == "__main__":
    main()
