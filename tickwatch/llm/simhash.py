"""Near-duplicate classes by SimHash: all fingerprints are compared, tile by tile.

A fingerprint has 64 bits, each the majority among the hashes of the text's word shingles.  Two
fingerprints whose numbers of set bits differ by more than the radius cannot lie within it.  This
is applied to each quarter of the bits: fingerprints with equal counts in all four quarters form
tiles, and only tiles whose counts differ by at most RADIUS in sum are compared, in full, with
exclusive-or and bit counts.  No candidate is drawn by chance, so no close pair is missed.

Equal texts share one fingerprint and are compared once.  Of the close pairs in two tiles only as
many links are kept as connect the same fingerprints, so a large group of near copies gives about
as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.components import connected_components
from tickwatch.llm.corpus import documents, staged
from tickwatch.llm.hashing import text_slices
from tickwatch.session import ship_package

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3
# Fingerprints in a tile, on average at most.  A larger group of equal bit counts has several tiles.
TILE = 1024
# Pairs compared at once in a task.
BLOCK = 1 << 17
# A tile's key holds the set bits of each quarter, 0 to 16, in five binary digits each, so that
# no key plus a difference of up to RADIUS equals the key of other counts.
QUARTER_DIGITS = 5


def shingle_hashes(text: bytes) -> np.ndarray:
    """XXH64 of each run of SHINGLE_WORDS words, A-Z lower-cased, joined by spaces; of all words if fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    starts = np.concatenate(([0], gaps[:n - 1] + 1)).tolist()
    ends = np.concatenate((gaps[SHINGLE_WORDS - 1:], [len(line)])).tolist()
    return np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, n)


def fingerprint(text: bytes) -> int:
    """A bit is set if it is set in over half of the shingles' hashes; zero for a text without words."""
    hashes = shingle_hashes(text)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), BLOCK):
        part = hashes[first:first + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint, a signed long, for every row (doc_id, text)."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                found = pa.array([fingerprint(t.as_py()) for t in texts], pa.int64())
                yield pa.record_batch([batch["doc_id"].slice(first, len(texts)), found], names=["doc_id", "fingerprint"])
    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def close_pairs(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of a fingerprint of tile a and one of tile b within the radius, block by block."""
    rows = max(1, BLOCK // len(b))
    for first in range(0, len(a), rows):
        part = a[first:first + rows]
        i, j = np.nonzero(np.bitwise_count(part[:, None] ^ b) <= RADIUS)
        yield part[i], b[j]


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same values as the links (a, b) do: one for each value but the least of a group."""
    nodes, places = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = places[:len(a)], places[len(a):]
    root = np.arange(len(nodes))
    while (apart := root[x] != root[y]).any():
        x, y = x[apart], y[apart]
        low = np.minimum(root[x], root[y])
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _tiles(prints: DataFrame) -> DataFrame:
    """key, tile and members: the distinct fingerprints, by the number of set bits in each quarter."""
    key = sum(F.shiftleft(F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF)), QUARTER_DIGITS * i)
              for i in range(4))
    keyed = prints.select("fingerprint", key.alias("key"))
    # At most 17 ** 4 keys exist, whatever the number of documents.
    sizes = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")
    return (keyed.join(F.broadcast(sizes), "key").select("key", tile, "fingerprint")
            .groupBy("key", "tile").agg(F.collect_list("fingerprint").alias("members")))


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the radius of each other."""
    tiles = staged(_tiles(prints), "fingerprint-tiles")
    # Small tiles mean much work: a fixed number of tasks keeps them from being gathered in few.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [sum(d << QUARTER_DIGITS * i for i, d in enumerate(difference))
             for difference in product(range(-RADIUS, RADIUS + 1), repeat=4)
             if sum(map(abs, difference)) <= RADIUS and difference >= (0, 0, 0, 0)]
    near = tiles.select(F.col("tile").alias("a_tile"), F.col("members").alias("a"), F.col("key").alias("a_key"),
                        F.explode(F.array(*[F.col("key") + F.lit(s) for s in steps])).alias("key"))
    met = (near.repartition(tasks, "key").join(tiles.withColumnRenamed("members", "b").repartition(tasks, "key"), "key")
           .where("a_key <> key or a_tile <= tile").select("a", "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["a"], batch["b"]):
                found = []
                for links in close_pairs(left.values.to_numpy().view(np.uint64), right.values.to_numpy().view(np.uint64)):
                    if len(links[0]):
                        found.append(np.stack(spanning_links(*links)).view(np.int64))
                if found:
                    a, b = spanning_links(*np.concatenate(found, axis=1))
                    yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return met.mapInArrow(compare, "a long, b long")


def fingerprint_classes(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for every row (doc_id, text).

    Documents are linked when their fingerprints differ in at most RADIUS bits; component_id is
    the smallest doc_id reachable by links.  Null, empty and blank texts have fingerprint zero and
    are linked like any other.  Repeated rows all stay; a row without doc_id gets no component.
    """
    ship_package(docs.sparkSession)
    prints = staged(fingerprints(docs), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    group = connected_components(staged(close_links(distinct), "fingerprint-links")).withColumnRenamed("id", "fingerprint")
    grouped = staged(distinct.join(group, "fingerprint", "left")
                     .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")), "fingerprint-groups")
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every stored document."""
    return fingerprint_classes(documents(spark, folder, "doc_id", "text"))
