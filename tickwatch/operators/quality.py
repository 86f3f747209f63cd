"""Data-quality and activity reports over the stored feeds.

All reports are grouped aggregates with map-side partial aggregation.  Where a
report needs "distinct rows" it first collapses identical rows into one row
with a multiplicity, so later counts are sums over far fewer rows and no
COUNT(DISTINCT) expansion is needed.  Lookups against the listing aggregate the
feed first and join the (small) aggregate, never the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.sources.tables import QUOTES, TRADES
from tickwatch.util import join_small


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _n_where(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))).cast("long")


def quote_feed_quality(quotes: DataFrame) -> DataFrame:
    """Per UTC day and security: rows, rows with a missing field, zero, crossed, locked and repeated rows."""
    cols = ["quote_id", "security_id", "bid_price", "ask_price", "quote_time"]
    rows = quotes.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    bid, ask = F.col("bid_price"), F.col("ask_price")
    return rows.groupBy(F.to_date("quote_time").alias("quote_date"), "security_id").agg(
        F.sum("_n").cast("long").alias("quote_rows"),
        _n_where(_any_null(cols)).alias("null_rows"),
        _n_where(F.coalesce((bid == 0) | (ask == 0), F.lit(False))).alias("zero_rows"),
        _n_where(F.coalesce(bid > ask, F.lit(False))).alias("crossed_rows"),
        _n_where(F.coalesce((bid == ask) & (bid > 0), F.lit(False))).alias("locked_rows"),
        F.sum(F.col("_n") - 1).cast("long").alias("repeat_rows"),
    )


def trade_feed_quality(trades: DataFrame) -> DataFrame:
    """Per UTC day and security: rows, missing fields, zero prices, repeats and ids re-sent with new prices."""
    cols = ["execution_id", "security_id", "execution_price", "execution_time"]
    rows = (trades.withColumn("trade_date", F.to_date("execution_time"))
            .groupBy("trade_date", *cols).agg(F.count(F.lit(1)).alias("_n")))
    per_id = rows.groupBy("trade_date", "security_id", "execution_id").agg(
        F.sum("_n").alias("_rows"),
        _n_where(_any_null(cols)).alias("_nulls"),
        _n_where(F.coalesce(F.col("execution_price") == 0, F.lit(False))).alias("_zeros"),
        F.sum(F.col("_n") - 1).alias("_repeats"),
        F.count_distinct("execution_price").alias("_prices"),
    )
    amended = F.col("execution_id").isNotNull() & (F.col("_prices") >= 2)
    return per_id.groupBy("trade_date", "security_id").agg(
        F.sum("_rows").cast("long").alias("trade_rows"),
        F.sum("_nulls").cast("long").alias("null_rows"),
        F.sum("_zeros").cast("long").alias("zero_rows"),
        F.sum("_repeats").cast("long").alias("repeat_rows"),
        F.count(F.when(amended, F.lit(1))).alias("amended_ids"),
    )


def _lags(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """(table_name, security_id, event_time, lag_ms) for rows with an event time."""
    def one(df: DataFrame, name: str, time_col: str) -> DataFrame:
        return df.where(F.col(time_col).isNotNull()).select(
            F.lit(name).alias("table_name"), "security_id", F.col(time_col).alias("event_time"),
            (F.unix_millis("ingest_time") - F.unix_millis(time_col)).alias("lag_ms"))
    return one(quotes, QUOTES, "quote_time").unionByName(one(trades, TRADES, "execution_time"))


def feed_lag_profile(quotes: DataFrame, trades: DataFrame, watermark_seconds: int = 5) -> DataFrame:
    """Per feed and UTC day: rows, mean and worst ingest lag, rows later than the watermark."""
    return _lags(quotes, trades).groupBy("table_name", F.to_date("event_time").alias("feed_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("lag_ms").cast("double")).alias("mean_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count(F.when(F.col("lag_ms") > watermark_seconds * 1000, F.lit(1))).alias("over_5s_rows"),
    )


def feed_lag_percentiles(quotes: DataFrame, trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per feed and security: exact rows and approximate median / 99th-percentile lag.

    percentile_approx keeps a bounded sketch per group (rank error about
    rows / accuracy), so the busiest security costs no more memory than any other.
    """
    pct = F.percentile_approx("lag_ms", [0.5, 0.99], accuracy)
    return _lags(quotes, trades).groupBy("table_name", "security_id").agg(
        F.count(F.lit(1)).alias("rows"), pct.alias("_p")).select(
        "table_name", "security_id", "rows",
        F.col("_p")[0].cast("long").alias("p50_lag_ms"),
        F.col("_p")[1].cast("long").alias("p99_lag_ms"))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def unlisted_security_ticks(quotes: DataFrame, trades: DataFrame, listing: DataFrame) -> DataFrame:
    """Feed security ids missing from the listing, and whether trimming and upper-casing fixes them."""
    per_id = (quotes.select(F.lit(QUOTES).alias("table_name"), "security_id")
              .unionByName(trades.select(F.lit(TRADES).alias("table_name"), "security_id"))
              .where(F.col("security_id").isNotNull())
              .groupBy("table_name", "security_id").agg(F.count(F.lit(1)).alias("rows")))
    listed = listing.select("security_id").distinct()
    unknown = join_small(per_id, listed, ["security_id"], "left_anti")
    near = listed.select(F.col("security_id").alias("_norm"), F.lit(True).alias("_near"))
    return (join_small(unknown.withColumn("_norm", F.upper(_strip(F.col("security_id")))), near,
                       ["_norm"], "left")
            .select("table_name", "security_id", "rows",
                    F.coalesce(F.col("_near"), F.lit(False)).alias("near_listed")))


def inactive_security_trades(trades: DataFrame, listing: DataFrame) -> DataFrame:
    """Executions per day in securities the listing marks inactive."""
    per_day = trades.groupBy("security_id", F.to_date("execution_time").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trades"))
    inactive = listing.where(~F.col("is_active")).select("security_id").distinct()
    return join_small(per_day, inactive, ["security_id"], "left_semi").select(
        "security_id", "trade_date", "trades")


def daily_market_activity(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Per UTC day and security: quote and trade counts, first/last trade time and price range."""
    key = ["activity_date", "security_id"]
    q = (quotes.where(F.col("quote_time").isNotNull() & F.col("security_id").isNotNull())
         .groupBy(F.to_date("quote_time").alias("activity_date"), "security_id")
         .agg(F.count(F.lit(1)).alias("quote_rows")))
    t = (trades.where(F.col("execution_time").isNotNull() & F.col("security_id").isNotNull())
         .groupBy(F.to_date("execution_time").alias("activity_date"), "security_id")
         .agg(F.count(F.lit(1)).alias("trade_rows"),
              F.min("execution_time").alias("first_trade_time"),
              F.max("execution_time").alias("last_trade_time"),
              F.min("execution_price").alias("min_price"),
              F.max("execution_price").alias("max_price")))
    return q.join(t, key, "full").select(
        *key,
        F.coalesce(F.col("quote_rows"), F.lit(0)).cast("long").alias("quote_rows"),
        F.coalesce(F.col("trade_rows"), F.lit(0)).cast("long").alias("trade_rows"),
        "first_trade_time", "last_trade_time", "min_price", "max_price")


# Reference SQL (DuckDB dialect, tables registered as views under their names).
_DAY = "CAST({} AT TIME ZONE 'UTC' AS DATE)"

QUOTE_FEED_QUALITY_SQL = f"""
SELECT {_DAY.format('quote_time')} AS quote_date, security_id,
       count(*) AS quote_rows,
       count(*) FILTER (WHERE quote_id IS NULL OR security_id IS NULL OR bid_price IS NULL
                        OR ask_price IS NULL OR quote_time IS NULL) AS null_rows,
       count(*) FILTER (WHERE bid_price = 0 OR ask_price = 0) AS zero_rows,
       count(*) FILTER (WHERE bid_price > ask_price) AS crossed_rows,
       count(*) FILTER (WHERE bid_price = ask_price AND bid_price > 0) AS locked_rows,
       count(*) - count(DISTINCT (quote_id, security_id, bid_price, ask_price, quote_time)) AS repeat_rows
FROM market_quotes GROUP BY ALL
"""

TRADE_FEED_QUALITY_SQL = f"""
WITH t AS (SELECT *, {_DAY.format('execution_time')} AS trade_date FROM trade_executions),
amended AS (
  SELECT trade_date, security_id, count(*) AS amended_ids FROM (
    SELECT trade_date, security_id, execution_id FROM t
    WHERE execution_id IS NOT NULL AND execution_price IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT execution_price) >= 2) GROUP BY ALL)
SELECT g.trade_date, g.security_id, trade_rows, null_rows, zero_rows, repeat_rows,
       coalesce(a.amended_ids, 0) AS amended_ids
FROM (
  SELECT trade_date, security_id, count(*) AS trade_rows,
         count(*) FILTER (WHERE execution_id IS NULL OR security_id IS NULL OR execution_price IS NULL
                          OR execution_time IS NULL) AS null_rows,
         count(*) FILTER (WHERE execution_price = 0) AS zero_rows,
         count(*) - count(DISTINCT (execution_id, security_id, execution_price, execution_time)) AS repeat_rows
  FROM t GROUP BY ALL) g
LEFT JOIN amended a
  ON g.trade_date IS NOT DISTINCT FROM a.trade_date AND g.security_id IS NOT DISTINCT FROM a.security_id
"""

FEED_LAG_PROFILE_SQL = f"""
WITH lags AS (
  SELECT 'market_quotes' AS table_name, {_DAY.format('quote_time')} AS feed_date,
         epoch_ms(ingest_time) - epoch_ms(quote_time) AS lag_ms FROM market_quotes WHERE quote_time IS NOT NULL
  UNION ALL
  SELECT 'trade_executions', {_DAY.format('execution_time')},
         epoch_ms(ingest_time) - epoch_ms(execution_time) FROM trade_executions WHERE execution_time IS NOT NULL)
SELECT table_name, feed_date, count(*) AS rows, avg(lag_ms) AS mean_lag_ms, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE lag_ms > 5000) AS over_5s_rows
FROM lags GROUP BY ALL
"""

UNLISTED_SECURITY_TICKS_SQL = """
WITH ids AS (
  SELECT 'market_quotes' AS table_name, security_id FROM market_quotes
  UNION ALL SELECT 'trade_executions', security_id FROM trade_executions)
SELECT table_name, security_id, count(*) AS rows,
       upper(regexp_replace(security_id, '^\\s+|\\s+$', '', 'g')) IN (SELECT security_id FROM listed_securities) AS near_listed
FROM ids
WHERE security_id IS NOT NULL AND security_id NOT IN (SELECT security_id FROM listed_securities)
GROUP BY ALL
"""

INACTIVE_SECURITY_TRADES_SQL = f"""
SELECT security_id, {_DAY.format('execution_time')} AS trade_date, count(*) AS trades
FROM trade_executions
WHERE security_id IN (SELECT security_id FROM listed_securities WHERE NOT is_active)
GROUP BY ALL
"""

DAILY_MARKET_ACTIVITY_SQL = f"""
WITH q AS (
  SELECT {_DAY.format('quote_time')} AS activity_date, security_id, count(*) AS quote_rows
  FROM market_quotes WHERE quote_time IS NOT NULL AND security_id IS NOT NULL GROUP BY ALL),
t AS (
  SELECT {_DAY.format('execution_time')} AS activity_date, security_id, count(*) AS trade_rows,
         CAST(min(execution_time) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_trade_time,
         CAST(max(execution_time) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_trade_time,
         min(execution_price) AS min_price, max(execution_price) AS max_price
  FROM trade_executions WHERE execution_time IS NOT NULL AND security_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(q.activity_date, t.activity_date) AS activity_date,
       coalesce(q.security_id, t.security_id) AS security_id,
       coalesce(quote_rows, 0) AS quote_rows, coalesce(trade_rows, 0) AS trade_rows,
       first_trade_time, last_trade_time, min_price, max_price
FROM q FULL JOIN t ON q.activity_date = t.activity_date AND q.security_id = t.security_id
"""
