"""Decoding raw feed and alert messages, and the publish -> decode round trip."""

import datetime as dt
from decimal import Decimal

from tickwatch.schemas import TOPIC_RECORD
from tickwatch.sources import topics

NOW = dt.datetime(2026, 3, 2, 13, 0, tzinfo=dt.timezone.utc)


def _ticks(spark, values, topic="market_quotes"):
    return spark.createDataFrame([(topic, 0, i, b"K", v, NOW) for i, v in enumerate(values)], TOPIC_RECORD)


def test_reject_reasons(spark):
    # made-up, deliberately malformed payloads
    values = [
        b"nope", b"", b"null", b"[]", b'"text"', b'{"quote_id": "a"', b"\xff\xfe{}",
        b'{"quote_id": "a", "bid_price": 123456789012.5}',
        b'{"quote_id": "a", "bid_price": "abc"}',
        b'{"quote_id": "a", "quote_time": "2026-03-02T13:00:00.000Z"}',
        b'{"quote_id": "a", "quote_time": "2026-03-02 13:00:00.000"}',
        b'{"quote_id": "a", "quote_time": "1772456400000"}',
        b"{}",
    ]
    got = [r.reason for r in topics.decode_ticks(_ticks(spark, values)).orderBy("msg_offset").collect()]
    assert got == ["not_json_object"] * 6 + ["not_utf8", "bad_price", "bad_price", "bad_time", "bad_time",
                                              "bad_time", None]


def test_only_one_strict_object_is_accepted(spark):
    # made-up payloads that a lenient parser would take for objects
    values = [b'{"quote_id":"a"}{"quote_id":"b"}', b'{"quote_id":"a"} junk}', b'{"quote_id":"a"}}', b"{'quote_id':'a'}",
              b'{"quote_id":"a\tb"}', b'{"quote_id":"a","quote_id":"b"}', b'{"bid_price":"12.5\\n"}', b'{"quote_id":"a"}']
    got = [r.reason for r in topics.decode_ticks(_ticks(spark, values)).orderBy("msg_offset").collect()]
    assert got == ["not_json_object"] * 6 + ["bad_price", None]


def test_accepted_forms(spark):
    values = [
        b'{"quote_id": "q1", "security_id": "\\u0053X3 ", "bid_price": 38.555, "ask_price": "38.57",'
        b' "quote_time": "2026-03-02T13:00:01.123456", "venue": "X"}',
        b'  {"quote_id": null,\n "bid_price": 1e1, "quote_time": "2026-03-02T13:00"}\n',
    ]
    rows = topics.quote_source(_ticks(spark, values)).orderBy("msg_offset").collect()
    assert rows[0].security_id == "SX3 "
    assert (rows[0].bid_price, rows[0].ask_price) == (Decimal("38.56"), Decimal("38.57"))
    assert rows[0].quote_time == dt.datetime(2026, 3, 2, 13, 0, 1, 123000)
    assert rows[1].quote_id is None and rows[1].bid_price == Decimal("10.00") and rows[1].ask_price is None
    assert rows[1].quote_time == dt.datetime(2026, 3, 2, 13, 0)


def test_alert_decode(spark):
    from tickwatch.schemas import ALERT_RECORD
    vals = [b'{"event_id": "PDEV-1", "security_id": "A", "fraud_type": "PRICE_DEVIATION", "severity": " high",'
            b' "details": "caf\\u00e9", "event_time": "2026-03-02T13:00:00.250"}',
            '{"event_id": "PDEV-1", "details": "café", "event_time": "2026-03-02T13:00:00"}'.encode(),
            b"nope"]
    feed = spark.createDataFrame([(0, i, NOW, v) for i, v in enumerate(vals)], ALERT_RECORD)
    rows = topics.alert_json_decode(feed).orderBy("msg_offset").collect()
    assert len(rows) == 2
    assert rows[0].severity == " high" and rows[0].details == rows[1].details == "café"
    assert rows[0].event_time == dt.datetime(2026, 3, 2, 13, 0, 0, 250000)
    assert rows[1].event_time is None and rows[1].security_id is None
    assert topics.alert_quarantine(feed).count() == 1


def test_landing_stream_matches_batch_decode(spark, data_root):
    import os
    from collections import Counter
    from tickwatch.plans import feeds
    from tickwatch.sources import tables
    base = os.path.join(data_root, "sf0.001")
    landed = Counter(map(tuple, feeds.tick_feed_ingest(spark, base).collect()))
    direct = Counter(map(tuple, topics.tick_feed_ingest(tables.ticks(spark, base)).collect()))
    assert sum(direct.values()) > 0 and landed == direct
