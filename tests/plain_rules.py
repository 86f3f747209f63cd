"""The detection rules in plain Python, over rows read from the stored tables."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.helpers import duck, naive

LOOKBACK = timedelta(milliseconds=100)
TRADE = "SELECT execution_id, security_id, execution_price, execution_time, ingest_time FROM trade_executions"
QUOTE = "SELECT quote_id, security_id, bid_price, ask_price, quote_time, ingest_time FROM market_quotes"


def stored_feeds(base):
    con = duck(base, ["market_quotes", "trade_executions"])
    return naive(con.sql(TRADE).fetchall()), naive(con.sql(QUOTE).fetchall())


def with_quotes(trades, quotes):
    """Each trade with the quotes of its security from the 100 ms up to it."""
    known = defaultdict(list)
    for quote in quotes:
        if quote[1] is not None and quote[4] is not None:
            known[quote[1]].append(quote)
    times = {}
    for security, rows in known.items():
        rows.sort(key=lambda quote: quote[4])
        times[security] = [quote[4] for quote in rows]
    for trade in trades:
        security, at = trade[1], trade[3]
        if at is None or security not in known:
            yield trade, []
        else:
            first, last = bisect_left(times[security], at - LOOKBACK), bisect_right(times[security], at)
            yield trade, known[security][first:last]


def mid_and_deviation(price, bid, ask):
    if bid is None or ask is None:
        return None, None
    mid = (float(bid) + float(ask)) / 2
    if price is None or (mid == 0 and price == 0):
        return mid, None
    return mid, abs(float(price) - mid) / mid if mid else float("inf")


def price_alerts(trades, quotes):
    for (trade, security, price, at, *_), near in with_quotes(trades, quotes):
        for _, _, bid, ask, *_ in near:
            mid, deviation = mid_and_deviation(price, bid, ask)
            if deviation is not None and deviation > 0.01:
                shown = float(Decimal(repr(mid)).quantize(Decimal("0.01"), ROUND_HALF_UP))
                yield (None if trade is None else f"PDEV-{trade}", security, "PRICE_DEVIATION", "HIGH" if deviation > 0.03 else "MEDIUM",
                       f"Execution price {price} vs quote mid {shown}", at)


def no_quote_alerts(trades, quotes):
    for (trade, security, _, at, *_), near in with_quotes(trades, quotes):
        for _ in range(sum(quote[0] is None for quote in near) if near else 1):
            yield (None if trade is None else f"NOQ-{trade}", security, "NO_RECENT_QUOTE", "HIGH",
                   "Execution without a quote in the previous 100 ms", at)


def spike_alerts(trades):
    start = datetime(1970, 1, 1)
    counts = Counter((security, (at - start) // timedelta(seconds=10)) for _, security, _, at, *_ in trades if at is not None)
    for (security, window), n in counts.items():
        if n > 20:
            end = start + (window + 1) * timedelta(seconds=10)
            name = None if security is None else f"VOL-{security}-{end:%Y-%m-%d %H:%M:%S}.000"
            yield name, security, "VOLUME_SPIKE", "MEDIUM", f"{n} executions in a 10s window", end


def alerts(trades, quotes):
    return [*price_alerts(trades, quotes), *no_quote_alerts(trades, quotes), *spike_alerts(trades)]


def streamed_alerts(trades, quotes):
    """The alerts of a stream that receives both feeds in ingest_time order."""
    kept = on_time({"trades": trades, "quotes": quotes}, {"trades": 3, "quotes": 4})
    return alerts(kept["trades"], kept["quotes"])


def on_time(feeds, event_column):
    """The rows of each feed that a stream reads before its watermark has passed them.

    feeds and event_column are by name; ingest_time is the last column.  The watermark is 5 s behind
    the feed that is furthest behind, as known from rows that arrived before.
    """
    arrivals = defaultdict(list)
    for name, rows in feeds.items():
        for row in rows:
            arrivals[row[-1]].append((name, row))
    latest, kept = dict.fromkeys(feeds), {name: [] for name in feeds}
    for at in sorted(arrivals):
        known = all(latest.values())
        for name, row in arrivals[at]:
            event = row[event_column[name]]
            if event is not None and not (known and event < min(latest.values()) - timedelta(seconds=5)):
                kept[name].append(row)
        for name, row in arrivals[at]:
            event = row[event_column[name]]
            if event is not None:
                latest[name] = max(latest[name] or event, event)
    return kept
