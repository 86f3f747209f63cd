"""Hand-built cases for the three detection rules: bounds, thresholds, nulls, fan-out."""
from tickwatch.schemas import MARKET_QUOTES, TRADE_EXECUTIONS
from tests.helpers import d, ts

# Made-up quotes and trades for this test.
# (case, quotes [(quote_id, bid, ask, ms)], trade (price, ms), expected [(type, severity)])
CASES = [
    ("c01", [("q", 99.99, 100.01, 0)], (100.00, 50), []),
    ("c02", [("q", 99.99, 100.01, 0)], (102.00, 50), [("PDEV", "MEDIUM")]),
    ("c03", [("q", 99.99, 100.01, 0)], (96.00, 50), [("PDEV", "HIGH")]),
    ("c04", [("q", 99.99, 100.01, 0)], (101.00, 50), []),
    ("c05", [("q", 99.99, 100.01, 0)], (103.00, 50), [("PDEV", "MEDIUM")]),
    ("c06", [("q", 37.99, 38.01, 0)], (38.38, 50), [("PDEV", "MEDIUM")]),
    ("c07", [("q", 99.99, 100.01, 0)], (100.00, 100), []),
    ("c08", [("q", 99.99, 100.01, 0)], (100.00, 101), [("NOQ", "HIGH")]),
    ("c09", [("q", 99.99, 100.01, 50)], (100.00, 50), []),
    ("c10", [("q", 99.99, 100.01, 51)], (100.00, 50), [("NOQ", "HIGH")]),
    ("c11", [("q", 99.99, 100.01, 0), ("q2", 101.99, 102.01, 70)], (104.00, 90),
     [("PDEV", "HIGH"), ("PDEV", "MEDIUM")]),
    ("c12", [(None, 99.99, 100.01, 0)], (100.00, 50), [("NOQ", "HIGH")]),
    ("c14", [("q", 0.00, 0.00, 0)], (1.00, 50), [("PDEV", "HIGH")]),
    ("c15", [("q", 0.00, 0.00, 0)], (0.00, 50), []),
]


def _inputs(spark, cases):
    quotes, trades = [], []
    for name, qs, (px, ms), _ in cases:
        for qid, bid, ask, qms in qs:
            quotes.append((qid, name, d(bid), d(ask), ts(qms)))
        trades.append((f"e-{name}", name, d(px), ts(ms)))
    return (spark.createDataFrame(trades, TRADE_EXECUTIONS), spark.createDataFrame(quotes, MARKET_QUOTES))


def _burst(name, times):
    return [(f"{name}-{i}", name, d(10.0), ts(ms)) for i, ms in enumerate(times)]


def test_top_alerted_counts_securities_without_ids(spark):
    from tickwatch.operators.reports import top_alerted_securities
    from tickwatch.schemas import FRAUD_ALERTS
    # made-up alert rows for this test
    rows = [("a1", "S1", "NO_RECENT_QUOTE", "HIGH", "d", ts(0)), ("a1", "S1", "PRICE_DEVIATION", "MEDIUM", "d", ts(0)),
            ("a2", "S1", "PRICE_DEVIATION", "MEDIUM", "d", ts(0)), (None, "S2", "VOLUME_SPIKE", "MEDIUM", "d", ts(0)),
            ("a3", None, "VOLUME_SPIKE", "MEDIUM", "d", ts(0))]
    got = [tuple(r) for r in top_alerted_securities(spark.createDataFrame(rows, FRAUD_ALERTS)).collect()]
    assert got == [(1, "S1", 2, 1), (2, "S2", 0, 0)]
