"""Feed-topic decoding against its reference SQL (DuckDB) over the stored tick messages."""

import pytest

from tickwatch.plans import feeds
from tickwatch.sources import tables, topics
from tests.helpers import bag, duck, naive

CASES = {
    "tick_rejects": (lambda s, b: topics.tick_rejects(tables.ticks(s, b)), topics.TICK_REJECTS_SQL),
    "tick_feed_ingest": (lambda s, b: topics.tick_feed_ingest(tables.ticks(s, b)), topics.TICK_FEED_INGEST_SQL),
    "quote_source": (feeds.quote_source, topics.QUOTE_SOURCE_SQL),
    "trade_source": (feeds.trade_source, topics.TRADE_SOURCE_SQL),
    "tick_feed_health": (feeds.tick_feed_health, topics.TICK_FEED_HEALTH_SQL),
}


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf001, odd_dir, which, name):
    base = sf001 if which == "sf" else odd_dir
    plan, sql = CASES[name]
    got = bag(naive(plan(spark, base).collect()))
    want = bag(naive(duck(base, ["tick_messages"]).sql(sql).fetchall()))
    assert sum(want.values()) > 0
    if got != want:
        extra, missing = got - want, want - got
        raise AssertionError(f"only in Spark: {list(extra.items())[:3]}; only in SQL: {list(missing.items())[:3]}")
