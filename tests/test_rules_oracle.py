"""The detection rules, batch and streamed, against plain Python over the stored tables."""

import math
import os

import pytest
from tickwatch.plans import detection
from tickwatch.sources import tables
from tests import plain_rules
from tests.helpers import bag


def _pairs(trades, quotes, unpaired=()):
    for trade, near in plain_rules.with_quotes(trades, quotes):
        for quote in near or unpaired:
            yield trade, quote


def _deviations(trades, quotes):
    for trade, quote in _pairs(trades, quotes):
        mid, deviation = plain_rules.mid_and_deviation(trade[2], quote[2], quote[3])
        yield trade[0], quote[0], trade[1], trade[3], mid, deviation


PAIRS = {
    "quote_trade_pairs": (detection.quote_trade_pairs, lambda t, q: (a[:4] + (b[0], b[2], b[3], b[4]) for a, b in _pairs(t, q))),
    "trade_quote_left_pairs": (detection.trade_quote_left_pairs, lambda t, q: (
        a[:4] + (b[0], b[2], b[3], b[4]) for a, b in _pairs(t, q, [(None,) * 5]))),
    "trade_quote_deviation": (detection.trade_quote_deviation, _deviations),
    "deviating_trade_pairs": (detection.deviating_trade_pairs, lambda t, q: (
        (*row[:4], row[5], "HIGH" if row[5] > 0.03 else "MEDIUM") for row in _deviations(t, q) if row[5] is not None and row[5] > 0.01)),
}


def _rounded(rows):
    return bag(tuple(round(v, 9) if isinstance(v, float) and math.isfinite(v) else v for v in row) for row in rows)


@pytest.fixture(params=["sf", "odd"])
def base(request, sf001, odd_dir):
    return sf001 if request.param == "sf" else odd_dir


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_pairs_equal_plain_python(spark, base, name):
    plan, plain = PAIRS[name]
    want = _rounded(plain(*plain_rules.stored_feeds(base)))
    assert want and _rounded(plan(spark, base).collect()) == want


def _streamed(folder):
    trades, quotes = plain_rules.stored_feeds(folder)
    kept = plain_rules.on_time({"trades": trades, "quotes": quotes}, {"trades": 3, "quotes": 4})
    return kept["trades"], kept["quotes"]
