"""Per-trade facts about the quotes in its lookback, without enumerating pairs.

The no-recent-quote rule needs, per trade, whether any same-security quote
lies in [t - lookback, t] and how many of those have no quote_id; the price
rule needs the pairs of the trades that can deviate at all.  Both come from
work that grows as n log n, not with the number of trade/quote pairs:

* As-of pass.  Trades and quotes of a security are partitioned by a coarse
  time bucket (a quote is copied into the next bucket when its lookback
  reaches it) and ordered by (time, quotes first).  Running maxima over a
  growing frame, which Spark updates incrementally, give each trade the time
  of the last quote and of the last id-less quote at or before it.  A quote
  is in the lookback iff the last one is at or after t - lookback.
* Mid ranges.  A grouped aggregate gives the lowest and highest mid of each
  (security, lookback-wide bucket); a trade's lookback lies inside its own
  bucket and the previous one, so their combined range is a superset of the
  mids it can pair with.  Deviation |p - m| / m falls with m below p and
  rises above it, so when both ends of that range stay within the threshold
  (with a margin for rounding; non-positive mids always qualify) no pair of
  the trade can deviate.

Only trades that can deviate or have an id-less quote in range go through the
exact pair join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.config import DEFAULT_DETECTION, DetectionConfig
from tickwatch.functions.pricing import quote_mid, relative_deviation

ASOF_BUCKET_MS = 1000
# Quotes per (security, lookback) up to which pairing every trade is cheaper
# than the summary's extra passes; past it, pair counts grow quadratically.
AUTO_PAIR_DENSITY = 64
# relative slack on the candidate test, far above double rounding error
CANDIDATE_MARGIN = 1e-9


def _valid_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("security_id").isNotNull() & F.col("quote_time").isNotNull())


def lookback_summary(trades: DataFrame, quotes: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION,
                     bucket_ms: int = ASOF_BUCKET_MS) -> DataFrame:
    """Each trade with a security and time, plus

    _has_quote   some same-security quote in [t - lookback, t]
    _has_no_id   one of them has a null quote_id
    _min_mid, _max_mid, _n_nonpos   mid range (and non-positive mids) of a
                 superset of those quotes

    Trades with a null security or time are not returned (they pair with nothing).
    """
    lookback_us = cfg.lookback_ms * 1000
    width_us = max(int(bucket_ms) * 1000, lookback_us)
    trade_cols = trades.columns
    valid_trades = trades.where(F.col("security_id").isNotNull() & F.col("execution_time").isNotNull())
    t = valid_trades.select(
        F.col("security_id").alias("_sec"), F.unix_micros("execution_time").alias("_us"), F.lit(1).alias("_kind"),
        F.struct(*[F.col(c) for c in trade_cols]).alias("_trade"),
        F.expr(f"unix_micros(execution_time) div {width_us}").alias("_b"))
    q = _valid_quotes(quotes).select(
        F.col("security_id").alias("_sec"), F.unix_micros("quote_time").alias("_us"), F.lit(0).alias("_kind"),
        F.col("quote_id").isNull().alias("_no_id"),
        F.explode(F.sequence(F.expr(f"unix_micros(quote_time) div {width_us}"),
                             F.expr(f"(unix_micros(quote_time) + {lookback_us}) div {width_us}"))).alias("_b"))
    rows = t.unionByName(q, allowMissingColumns=True)
    upto = (Window.partitionBy("_sec", "_b").orderBy("_us", "_kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_quote = F.col("_kind") == 0
    asof = rows.select(
        "_kind", "_trade", "_us",
        F.max(F.when(is_quote, F.col("_us"))).over(upto).alias("_last_q"),
        F.max(F.when(is_quote & F.col("_no_id"), F.col("_us"))).over(upto).alias("_last_no_id"),
    ).where(F.col("_kind") == 1)
    since = F.col("_us") - F.lit(lookback_us)
    asof = asof.select(
        *[F.col(f"_trade.{c}").alias(c) for c in trade_cols],
        F.coalesce(F.col("_last_q") >= since, F.lit(False)).alias("_has_quote"),
        F.coalesce(F.col("_last_no_id") >= since, F.lit(False)).alias("_has_no_id"),
        F.expr(f"unix_micros(execution_time) div {lookback_us}").alias("_lb"))

    mid = quote_mid(F.col("bid_price"), F.col("ask_price"))
    per_bucket = _valid_quotes(quotes).groupBy(
        F.col("security_id").alias("_rsec"), F.expr(f"unix_micros(quote_time) div {lookback_us}").alias("_k")).agg(
        F.min(mid).alias("_lo"), F.max(mid).alias("_hi"), F.count(F.when(mid <= 0, F.lit(1))).alias("_np"))
    ranges = (per_bucket.select("_rsec", "_lo", "_hi", "_np",
                                F.explode(F.array(F.col("_k"), F.col("_k") + 1)).alias("_rlb"))
              .groupBy("_rsec", "_rlb").agg(F.min("_lo").alias("_min_mid"), F.max("_hi").alias("_max_mid"),
                                            F.sum("_np").alias("_n_nonpos")))
    joined = asof.join(ranges, (asof["security_id"] == ranges["_rsec"]) & (asof["_lb"] == ranges["_rlb"]), "left")
    return joined.select(*trade_cols, "_has_quote", "_has_no_id", "_min_mid", "_max_mid",
                         F.coalesce(F.col("_n_nonpos"), F.lit(0)).alias("_n_nonpos"))


def may_deviate(cfg: DetectionConfig = DEFAULT_DETECTION) -> Column:
    """True for summarised trades that can have a pair above the deviation threshold."""
    limit = F.lit(cfg.deviation * (1 - CANDIDATE_MARGIN))
    price = F.col("execution_price")
    extreme = F.greatest(relative_deviation(price, F.col("_min_mid")),
                         relative_deviation(price, F.col("_max_mid")))
    return F.col("_has_quote") & price.isNotNull() & (
        (F.col("_n_nonpos") > 0) | F.coalesce(extreme > limit, F.lit(False)))


def needs_pairs(cfg: DetectionConfig = DEFAULT_DETECTION) -> Column:
    """Trades whose alerts depend on individual pairs: they may deviate, or an id-less quote is in range."""
    return may_deviate(cfg) | F.col("_has_no_id")


def unpaired_rows(summary: DataFrame, trades: DataFrame) -> DataFrame:
    """Trade rows with no quote in their lookback (one no-quote alert each), keyless trades included."""
    keyless = trades.where(F.col("security_id").isNull() | F.col("execution_time").isNull())
    return summary.where(~F.col("_has_quote")).select(*trades.columns).unionByName(keyless)


_DENSITY_CACHE: dict[tuple, int] = {}


def quote_density(quotes: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION) -> int:
    """Most quotes any security has in one lookback-wide time bucket (one aggregate job).

    Remembered per input (plan hash, input files and lookback), so several
    queries over the same stored feeds in one session measure it once.
    """
    key = (quotes.semanticHash(), tuple(sorted(quotes.inputFiles())), cfg.lookback_ms)
    if key not in _DENSITY_CACHE:
        lookback_us = cfg.lookback_ms * 1000
        row = (_valid_quotes(quotes)
               .groupBy("security_id", F.expr(f"unix_micros(quote_time) div {lookback_us}"))
               .agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first())
        _DENSITY_CACHE[key] = int(row[0] or 0)
    return _DENSITY_CACHE[key]


def use_summary(trades: DataFrame, quotes: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION) -> bool:
    """Whether bounded tables should go through the summary rather than pair every trade.

    Streams always pair (a stream-stream join).  "auto" measures the densest
    (security, lookback) quote count and pairs only when it is small.
    """
    if trades.isStreaming or quotes.isStreaming or cfg.pairing == "join":
        return False
    if cfg.pairing == "summary":
        return True
    return quote_density(quotes, cfg) > AUTO_PAIR_DENSITY
