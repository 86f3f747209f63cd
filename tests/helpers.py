import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ts(ms: int) -> dt.datetime:
    """A UTC time `ms` milliseconds after 2024-01-01."""
    return BASE + dt.timedelta(milliseconds=ms)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


def duck(base_dir: str, names: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM '{base_dir}/{n}.parquet'")
    return con


def naive(rows):
    """Spark returns naive UTC datetimes; DuckDB may return aware ones. Normalise to naive UTC."""
    out = []
    for r in rows:
        out.append(tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None)
                         if isinstance(v, dt.datetime) and v.tzinfo else v for v in r))
    return out
