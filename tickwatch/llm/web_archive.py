"""Web archives: pages to WARC records with revisits for repeated payloads, and the capture index.

Each writing task sorts its records by URL key and time, so each archive is a sorted run of
captures.  Reading the archives back gives index runs, which are merged range by range with a
loser tree into one globally ordered capture history.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.session import scratch_path, ship_package
from tickwatch.sources.tables import read_table

MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 20_000
RANGE_ROWS = 500_000
END = "\r\n"
_HTTP_HEAD = "HTTP/1.1 200 OK" + END + "Content-Type: text/html; charset=utf-8" + END + END
INDEX_SCHEMA = ("url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, "
                "record_type string, refers_to long, archive string, position long")


def url_key(url: Column) -> Column:
    """The url as it sorts in an index: host labels from the top domain down, then the rest; '' for null."""
    host = F.lower(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_extract(url, "(?s)^.*?://[^/?#]*(.*)$", 1)
    plain = F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"), rest)
    return F.coalesce(F.when(F.instr(url, "://") > 0, plain).otherwise(url), F.lit(""))


def _escaped(text: Column) -> Column:
    """Header values cannot hold line ends; percent signs are escaped to keep this reversible."""
    return F.replace(F.replace(F.replace(text, F.lit("%"), F.lit("%25")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archives(pages: DataFrame, target: str, captured_at: Column) -> None:
    """Writes one WARC record for each row (page_id, url, html) below `target`, gzipped.

    Of rows with equal payloads of at least MIN_REVISIT_BYTES bytes, the one with the largest
    page_id becomes the response and the others revisit it.  A null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), captured_at.alias("captured_at"), url_key(F.col("url")).alias("url_key"),
                         F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes"))
    originals = (keyed.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"))
    records = keyed.join(originals, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(_HTTP_HEAD), "html"))
    line = lambda name, value: F.concat(F.lit(name + ": "), value, F.lit(END))
    head = F.concat(
        F.lit("WARC/1.1" + END), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("page_id"))), line("WARC-Date", F.col("captured_at")),
        F.when(F.col("url").isNull(), "").otherwise(line("WARC-Target-URI", _escaped(F.coalesce("url", F.lit(""))))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                                 line("WARC-Refers-To", urn(F.col("original"))))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(END))
    (records.select("url_key", "captured_at", "page_id", F.concat(head, block).alias("value"))
     .sortWithinPartitions("url_key", "captured_at", "page_id").select("value")
     .write.option("lineSep", END + END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(target))


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Headers, block and position of each record of a gzipped archive, in order."""
    with gzip.open(io.BytesIO(archive)) as stream:
        position = 0
        while version := stream.readline():
            assert version.startswith(b"WARC/"), version[:80]
            headers, size = {}, len(version)
            while (line := stream.readline()) != b"\r\n":
                name, _, value = line.decode().partition(": ")
                headers[name] = value[:-2]
                size += len(line)
            block = stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"
            yield headers, block, position
            position += size + 2 + len(block) + 4


class LoserTree:
    """Merges sorted iterables: each inner node remembers the loser of its match, so the next
    smallest item costs one match per level."""

    def __init__(self, runs: Iterable[Iterable], key):
        self.runs = [iter(r) for r in runs]
        self.key = key
        self.heads = [self._next(i) for i in range(len(self.runs))]
        self.losers = [-1] * len(self.runs)
        for run in range(len(self.runs)):
            self._replay(run)

    def _next(self, run: int):
        item = next(self.runs[run], None)
        return None if item is None else (self.key(item), run, item)

    def _before(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[a] is not None
        return self.heads[a][:2] < self.heads[b][:2]

    def _replay(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            if self.losers[node] == -1:  # still empty while the tree is built
                self.losers[node] = run
                return
            if self._before(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator:
        while self.runs and self.heads[winner := self.losers[0]] is not None:
            yield self.heads[winner][2]
            self.heads[winner] = self._next(winner)
            self._replay(winner)


_ORDER = ["url_key", "captured_at", "page_id"]


def _sort_key(row: tuple) -> tuple:
    return row[0].encode(), row[1].encode(), row[2] is not None, row[2] or 0


def read_index(spark: SparkSession, source: str) -> DataFrame:
    """One index row per record of the archives below `source`; payload digests are checked."""
    ship_package(spark)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"]):
                rows = []
                for headers, block, position in read_records(content):
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if headers["WARC-Type"] == "response" and hashlib.sha1(block[len(_HTTP_HEAD):]).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {path} at {position}")
                    number = lambda name: (int(v) if (v := headers.get(name, "")[len("<urn:page:"):-1]) else None)
                    url = headers.get("WARC-Target-URI")
                    rows.append((headers["WARC-Date"], number("WARC-Record-ID"), None if url is None else unquote(url) if "%" in url else url,
                                 int(headers["WARC-Payload-Length"]), digest, headers["WARC-Type"], number("WARC-Refers-To"),
                                 path.rpartition("/")[2], position))
                names = ["captured_at", "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "position"]
                found = pd.DataFrame(rows, columns=names, dtype=object)
                yield found.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64", "position": "int64"})

    files = spark.read.format("binaryFile").load(source).select("path", "content")
    schema = INDEX_SCHEMA.removeprefix("url_key string, ")
    return files.mapInPandas(index, schema).withColumn("url_key", url_key(F.col("url"))).select(
        *[c.split()[0] for c in INDEX_SCHEMA.split(", ")])


def merged_index(index: DataFrame, rows: int) -> DataFrame:
    """The index rows in global order: `segment`, then `place` within it, follow _ORDER.

    Segments are ranges of the full sort key, cut at quantiles of a bounded sample, so that
    even one url with very many captures is divided.  `rows` is the number of rows in all.
    """
    spark = index.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // RANGE_ROWS))
    sample = index.select(*_ORDER).orderBy(F.xxhash64("page_id", "url_key")).limit(20 * parts).collect()
    keys = sorted(_sort_key(r) for r in sample)
    cuts = [keys[len(keys) * i // parts] for i in range(1, parts)] if keys else []

    @F.pandas_udf("int")
    def segment(url: pd.Series, at: pd.Series, page: pd.Series) -> pd.Series:
        from bisect import bisect_right
        return pd.Series([bisect_right(cuts, _sort_key((u, t, None if pd.isna(p) else int(p)))) for u, t, p in zip(url, at, page)])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.astype(object).where(frame.notna(), None)
        runs = [run.sort_values("position").itertuples(index=False, name=None) for _, run in frame.groupby("archive")]
        merged = pd.DataFrame(list(LoserTree(runs, _sort_key)), columns=frame.columns)
        merged["place"] = range(len(merged))
        return merged.astype({"page_id": "Int64", "refers_to": "Int64"})

    ranged = index.withColumn("segment", segment(*_ORDER))
    return ranged.groupBy("segment").applyInPandas(merge, f"{INDEX_SCHEMA}, segment int, place long")


def capture_history(pages: DataFrame, captured_at: Column, target: str | None = None) -> DataFrame:
    """Archives the pages below `target` (by default a scratch folder) and returns the merged index.

    An empty table gives an empty index.  Rows that repeat a page_id are records of their own.
    """
    spark = pages.sparkSession
    target = target or scratch_path(spark, "archives")
    write_archives(pages, target, captured_at)
    return merged_index(read_index(spark, target), pages.count())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored page as its archive record tells it: size, digest, type and what it revisits.

    The stored pages have no capture time; their ids, which grow with it, stand in as seconds.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    second = F.date_format(F.timestamp_seconds(F.coalesce("page_id", F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    history = capture_history(pages, second)
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "segment", "place")
