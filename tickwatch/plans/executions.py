"""Investigation jobs over the stored executions and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwatch.config import DEFAULT_DETECTION, DetectionConfig
from tickwatch.operators import executions
from tickwatch.session import ensure_utc, scratch_path
from tickwatch.sources import tables


def current_executions(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Writes the table of executions as they now stand and returns it.

    The table is computed from the whole stored feed and replaces its former state, so later
    rows correct earlier ones and a rerun over the same feed changes nothing.
    """
    ensure_utc(spark)
    current = executions.current_executions(tables.trades(spark, base_dir))
    path = output or scratch_path(spark, "current-executions")
    current.write.mode("overwrite").parquet(path)
    return spark.read.schema(current.schema).parquet(path)


def unquoted_trade_check(spark: SparkSession, base_dir: str, cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    ensure_utc(spark)
    return executions.unquoted_trade_check(tables.trades(spark, base_dir), tables.quotes(spark, base_dir), cfg)


def trade_burst_episodes(spark: SparkSession, base_dir: str, cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    ensure_utc(spark)
    return executions.trade_burst_episodes(tables.trades(spark, base_dir), cfg)
