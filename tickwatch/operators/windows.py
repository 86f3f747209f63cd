"""Tumbling event-time window counts (epoch-aligned, half-open [start, start + size))."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tumbling_count(df: DataFrame, time_col: str, window_seconds: int, count_col: str,
                   key: str = "security_id") -> DataFrame:
    """Rows per key and aligned window; rows with a null time are left out.

    The count is a partial + final hash aggregate, so each task combines its
    rows before the shuffle and a hot key costs one row per window and task.
    On a watermarked stream the same plan emits each window once, on close.
    """
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(F.window(time_col, f"{int(window_seconds)} seconds").alias("w"), F.col(key))
        .agg(F.count(F.lit(1)).alias(count_col))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col(key),
            F.col(count_col),
        )
    )


def quote_window_counts(quotes: DataFrame, window_seconds: int = 10) -> DataFrame:
    return tumbling_count(quotes, "quote_time", window_seconds, "quote_count")


def trade_window_counts(trades: DataFrame, window_seconds: int = 10) -> DataFrame:
    return tumbling_count(trades, "execution_time", window_seconds, "cnt")


def busy_windows(counts: DataFrame, threshold: int = 20, count_col: str = "cnt") -> DataFrame:
    """Windows whose count is strictly above the threshold."""
    return counts.where(F.col(count_col) > F.lit(threshold))


def count_by_security(df: DataFrame, count_col: str = "quote_count") -> DataFrame:
    """Rows per security over the whole input, nulls as their own group."""
    return df.groupBy("security_id").agg(F.count(F.lit(1)).alias(count_col))
