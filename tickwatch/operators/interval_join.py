"""Trade-to-quote interval join: every same-security quote in [t - lookback, t].

A plain equi-join on security_id followed by the range test compares every
trade with every quote of the security, which is quadratic per security and
collapses on the busiest one.  Both sides therefore get a time bucket of width
``bucket_ms``: a trade falls in exactly one bucket, and a quote is copied into
each bucket whose trades it can still pair with (the bucket of its own time up
to the bucket of its time + lookback).  The equi-key (security_id, bucket)
spreads a hot security over many join keys, no pair can be produced twice, and
the exact inclusive range test on the timestamps stays in the join condition, so
Structured Streaming can use it to evict join state behind the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.config import DEFAULT_DETECTION, DetectionConfig
from tickwatch.operators.lookback import lookback_summary, unpaired_rows, use_summary

QUOTE_PAIR_COLUMNS = ["quote_id", "bid_price", "ask_price", "quote_time"]


def _micros_div(col: str, width_us: int) -> Column:
    return F.expr(f"unix_micros(`{col}`) div {width_us}")


def lookback_interval(lookback_ms: int) -> Column:
    return F.expr(f"INTERVAL {int(lookback_ms)} MILLISECONDS")


def bucket_trades(trades: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Adds _bucket, the join bucket of execution_time (null when the time is null)."""
    return trades.withColumn("_bucket", _micros_div("execution_time", cfg.join_bucket_ms * 1000))


def bucket_quotes(quotes: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION,
                  columns: list[str] | None = None) -> DataFrame:
    """Quotes that can pair with anything, one row per join bucket they reach.

    Quotes with a null security or time can never pair and are dropped here, so
    the filter reaches the Parquet scan.  The security column is renamed
    _q_security_id to keep the join condition unambiguous.
    """
    width_us = cfg.join_bucket_ms * 1000
    lookback_us = cfg.lookback_ms * 1000
    keep = columns if columns is not None else QUOTE_PAIR_COLUMNS
    first = _micros_div("quote_time", width_us)
    last = F.expr(f"(unix_micros(quote_time) + {lookback_us}) div {width_us}")
    return (
        quotes.where(F.col("security_id").isNotNull() & F.col("quote_time").isNotNull())
        .select(
            F.col("security_id").alias("_q_security_id"),
            *[F.col(c) for c in keep],
            F.explode(F.sequence(first, last)).alias("_q_bucket"),
        )
    )


def pair_condition(cfg: DetectionConfig = DEFAULT_DETECTION) -> Column:
    """Same security as exact text, same bucket, quote_time within the inclusive lookback."""
    return (
        (F.col("security_id") == F.col("_q_security_id"))
        & (F.col("_bucket") == F.col("_q_bucket"))
        & (F.col("quote_time") >= F.col("execution_time") - lookback_interval(cfg.lookback_ms))
        & (F.col("quote_time") <= F.col("execution_time"))
    )


def interval_join(trades: DataFrame, quotes: DataFrame, how: str = "inner",
                  cfg: DetectionConfig = DEFAULT_DETECTION,
                  quote_columns: list[str] | None = None) -> DataFrame:
    """Pairs each trade with every qualifying quote.

    how="inner" keeps pairs only; how="left" also keeps each trade without a
    pair once, with null quote columns.  Repeated rows on either side give
    repeated pairs, and a quote with a null quote_id still pairs.
    """
    if how not in ("inner", "left"):
        raise ValueError("interval_join supports inner and left joins")
    t = trades
    if how == "inner":
        t = t.where(F.col("security_id").isNotNull() & F.col("execution_time").isNotNull())
    t = bucket_trades(t, cfg)
    q = bucket_quotes(quotes, cfg, quote_columns)
    return t.join(q, pair_condition(cfg), how).drop("_bucket", "_q_bucket", "_q_security_id")


def quote_trade_pairs(trades: DataFrame, quotes: DataFrame,
                      cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Every trade with every same-security quote of the preceding lookback, inclusive."""
    return interval_join(trades, quotes, "inner", cfg).select(
        "execution_id", "security_id", "execution_price", "execution_time",
        "quote_id", "bid_price", "ask_price", "quote_time")


def trade_quote_left_pairs(trades: DataFrame, quotes: DataFrame,
                           cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """The pairs plus each unpaired trade once with null quote columns."""
    return interval_join(trades, quotes, "left", cfg).select(
        "execution_id", "security_id", "execution_price", "execution_time",
        "quote_id", "bid_price", "ask_price", "quote_time")


def no_quote_trade_rows(trades: DataFrame, quotes: DataFrame,
                        cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Trade rows of the no-recent-quote test, one per alert, from the lookback summary.

    A trade with no quote in its lookback (or no key) counts once; a trade with
    an id-less quote in range is paired to count those quotes exactly; all
    others count zero times.  Bounded tables only.
    """
    summary = lookback_summary(trades, quotes, cfg)
    with_id_less = summary.where(F.col("_has_no_id")).select(*trades.columns)
    paired = (interval_join(with_id_less, quotes, "inner", cfg, quote_columns=["quote_id", "quote_time"])
              .where(F.col("quote_id").isNull()).select(*trades.columns))
    return unpaired_rows(summary, trades).unionByName(paired)


def trades_without_recent_quote(trades: DataFrame, quotes: DataFrame,
                                cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Trade rows of the left pairs whose quote_id is null.

    This is the rule's null test, not an anti join: a paired quote whose own
    quote_id is null lists the trade too, once per such quote.  Dense bounded
    tables are answered from the lookback summary instead of pairing.
    """
    columns = ["execution_id", "security_id", "execution_price", "execution_time"]
    if use_summary(trades, quotes, cfg):
        return no_quote_trade_rows(trades, quotes, cfg).select(*columns)
    return (
        interval_join(trades, quotes, "left", cfg, quote_columns=["quote_id", "quote_time"])
        .where(F.col("quote_id").isNull())
        .select(*columns)
    )
