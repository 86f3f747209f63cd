"""Investigations of executions: their current state, bursts, and prices without a recent quote.

A busy security can hold a large share of all rows, so nothing here sorts a whole
security in one task: rows are ordered within short time slices, and only one
summary per slice is carried along the security's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.config import DEFAULT_DETECTION, DetectionConfig
from tickwatch.functions.pricing import quote_mid, relative_deviation

SLICE_US = 1_000_000


def current_executions(trades: DataFrame) -> DataFrame:
    """One row per execution_id as its latest version states it, with counts of versions and prices.

    The version with the greatest ingest_time holds, then the greatest price, time and
    security; nulls are least.  Rows without an execution_id each stay a row of their own.
    """
    version = F.struct("ingest_time", "execution_price", "execution_time", "security_id")
    per_price = trades.where("execution_id is not null").groupBy("execution_id", "execution_price").agg(
        F.max(version).alias("latest"), F.count(F.lit(1)).alias("n"))
    known = per_price.groupBy("execution_id").agg(
        F.max("latest").alias("latest"), F.sum("n").alias("versions"), F.count("execution_price").alias("prices"))
    unknown = trades.where("execution_id is null").select(
        "execution_id", version.alias("latest"), F.lit(1).cast("long").alias("versions"),
        F.col("execution_price").isNotNull().cast("long").alias("prices"))
    return known.unionByName(unknown).select(
        "execution_id", "latest.security_id", "latest.execution_price", "latest.execution_time", "latest.ingest_time",
        "versions", "prices")


def unquoted_trade_check(trades: DataFrame, quotes: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Trades with no quote in the lookback, judged by the last priced quote before them, however old.

    Of quotes at the same time the last ingested one counts, then the one with the greatest
    mid.  Trades without a security or time have no last quote.
    """
    columns = ["execution_id", "security_id", "execution_price", "execution_time"]
    keyed = F.col("security_id").isNotNull() & F.col("execution_time").isNotNull()
    mid = quote_mid(F.col("bid_price"), F.col("ask_price"))
    at = F.unix_micros("quote_time")
    known = quotes.where("security_id is not null and quote_time is not null").select(
        "security_id", at.alias("at"), F.lit(0).alias("kind"), at.alias("quoted"),
        F.when(mid.isNotNull(), F.struct("quote_time", "ingest_time", mid.alias("mid"))).alias("last"))
    asked = trades.where(keyed).select("security_id", F.unix_micros("execution_time").alias("at"), F.lit(1).alias("kind"),
                                       F.struct(*columns).alias("trade"))
    rows = known.unionByName(asked, allowMissingColumns=True).withColumn("slice", F.expr(f"at div {SLICE_US}"))

    # Quotes sort before trades of the same time, so a trade sees them.
    so_far = Window.partitionBy("security_id", "slice").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    seen = rows.select("security_id", "slice", "at", "trade", F.max("quoted").over(so_far).alias("quoted"),
                       F.max("last").over(so_far).alias("last")).where("trade is not null")
    slices = rows.groupBy("security_id", "slice").agg(F.max("quoted").alias("quoted"), F.max("last").alias("last"))
    earlier = Window.partitionBy("security_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("security_id", "slice", F.max("quoted").over(earlier).alias("quoted_before"),
                            F.max("last").over(earlier).alias("last_before"))
    judged = (seen.join(carried, ["security_id", "slice"])
              .withColumn("quoted", F.coalesce("quoted", "quoted_before")).withColumn("last", F.coalesce("last", "last_before"))
              .where(F.col("quoted").isNull() | (F.col("quoted") < F.col("at") - cfg.lookback_ms * 1000)))
    found = judged.select("trade.*", F.col("last.quote_time").alias("last_quote_time"), F.col("last.mid").alias("last_mid"))
    rest = trades.where(~keyed).select(*columns)
    return found.unionByName(rest, allowMissingColumns=True).withColumn(
        "deviation", relative_deviation(F.col("execution_price"), F.col("last_mid")))


def _merged(spans: DataFrame, *keys: str) -> DataFrame:
    """Joins overlapping spans (first, last) of equal keys into one each."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = spans.withColumn("opens", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
    numbered = opens.withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")


def trade_burst_episodes(trades: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Bursts of more than spike_threshold executions of a security in any window_seconds, wherever they start.

    Windows that share an execution are one episode.  `alerts` counts the aligned windows of the
    volume rule that the episode fills; 0 marks a burst that the rule misses.
    """
    width = cfg.window_seconds * 1_000_000
    rows = trades.where("execution_time is not null").select("security_id", F.unix_micros("execution_time").alias("at"))
    windowed = rows.withColumn("slot", F.expr(f"at div {width}"))

    # Each slot also sees the next one's rows, which a burst that starts in it can reach.
    reach = windowed.select("security_id", "at", F.explode(F.array(F.col("slot") - 1, F.col("slot"))).alias("slot"))
    full = F.lead("at", cfg.spike_threshold).over(Window.partitionBy("security_id", "slot").orderBy("at"))
    bursts = (reach.withColumn("last", full).where(F.expr(f"at div {width} = slot and last - at < {width}"))
              .select("security_id", "slot", F.col("at").alias("first"), "last"))
    episodes = _merged(_merged(bursts, "security_id", "slot"), "security_id")

    spread = episodes.select(F.col("security_id").alias("security"), "first", "last",
                             F.explode(F.sequence(F.expr(f"first div {width}"), F.expr(f"last div {width}"))).alias("part"))
    held = windowed.join(spread, F.col("security_id").eqNullSafe(F.col("security")) & (F.col("slot") == F.col("part"))
                         & F.col("at").between(F.col("first"), F.col("last")))
    # A window over the threshold lies in one episode as a whole, so its count here is its full count.
    counts = held.groupBy("security_id", "first", "last", "slot").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("security_id", "first", "last").agg(
        F.sum("n").alias("executions"), F.count(F.when(F.col("n") > cfg.spike_threshold, 1)).alias("alerts")).select(
        "security_id", F.timestamp_micros("first").alias("episode_start"), F.timestamp_micros("last").alias("episode_end"),
        "executions", "alerts")
