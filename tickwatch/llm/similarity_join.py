"""Groups documents whose sets of word shingles are similar, by a Jaccard join with prefixes.

Shingles have one global order, common ones last.  Two sets with enough overlap share a
shingle within short prefixes of that order; where a prefix holds common shingles, which
many sets share, it is lengthened and more shared shingles are asked for (l more for l more).
Pairs that get so far are compared in full.

A group of copies never expands into all its pairs: equal sets count as one, and the sets that
share prefix shingles are first compared with one leader each, in turns, until the pairs that
lie across components are few or hardly fall any more.  All of those are then compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.components import connected_components
from tickwatch.llm.corpus import documents, staged
from tickwatch.llm.hashing import Words, mix, text_slices, windows
from tickwatch.session import ship_package
from tickwatch.util import join_small

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# How much longer than needed a prefix is.  The least keeps shingles shared by chance from making candidates.
MIN_EXTRA, MAX_EXTRA = 2, 5
# Shingles are counted, over all documents, in this many buckets by hash.
BUCKETS = 1 << 20
COUNT_BLOCK = 1 << 12
# Another turn of leaders follows if the last one left at most this share of the pairs.
LEAST_FALL = 0.95
# Pairs are compared directly once there are at most this many for each posting: a turn moves every
# posting several times, a direct comparison moves no pair that meets by chance.
DIRECT_PAIRS = 4
BROADCAST_ROWS = 1_000_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, an empty one none."""
    words = Words(texts, lower=True)
    grams = windows(words.hashes, SHINGLE_WORDS)
    for a, b in zip(words.starts.tolist(), words.starts[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(grams[a:b - SHINGLE_WORDS + 1])
        else:
            yield windows(words.hashes[a:b], b - a) if b > a else np.zeros(0, dtype=np.uint64)


def _needed(n) -> int:
    """The least overlap of a set of n shingles with any set that it is similar to."""
    return -(-MIN_PERCENT * n // 100)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(BUCKETS)).astype(np.int64)


def _signature(shingles: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(shingles), keepdims=True)).view(np.int64)[0]) if len(shingles) else 0


def set_summaries(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and a hash of the whole set for each row, and, in rows with a block,
    how many of a task's sets hold a shingle of each of its COUNT_BLOCK buckets."""
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "signature", "block", "times"]
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                sets = list(shingle_sets(texts))
                np.add.at(total, _bucket(np.concatenate(sets)), 1)
                yield pa.record_batch([batch["doc_id"].slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                                       pa.array([_signature(s) for s in sets], pa.int64()), pa.nulls(len(sets), pa.int32()),
                                       pa.nulls(len(sets), pa.binary())], names=names)
        blocks = total.reshape(-1, COUNT_BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        none = pa.nulls(len(used), pa.int64())
        yield pa.record_batch([none, none, none, pa.array(used, pa.int32()), pa.array([blocks[i].tobytes() for i in used], pa.binary())],
                              names=names)
    return docs.select("doc_id", "text").mapInArrow(
        summarize, "doc_id long, n_shingles long, signature long, block int, times binary")


def bucket_counts(summaries: DataFrame) -> np.ndarray:
    """How many sets hold a shingle of each bucket: BUCKETS numbers, whatever the size of the corpus."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, times in zip(batch["block"].to_pylist(), batch["times"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(times.as_buffer(), dtype=np.int64)
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([n.tobytes() for n in sums.values()], pa.binary())],
                              names=["block", "times"])

    rows = summaries.where("block is not null").select("block", "times").repartition("block").mapInArrow(add, "block int, times binary")
    counts = np.zeros((BUCKETS // COUNT_BLOCK, COUNT_BLOCK), dtype=np.int64)
    for row in rows.toLocalIterator():
        counts[row["block"]] = np.frombuffer(row["times"], dtype=np.int64)
    return counts.ravel()


def prefixes(docs: DataFrame, often: Broadcast) -> DataFrame:
    """shingle, signature, doc_id, n, place and extra for each shingle in each document's prefix.

    Of equal sets that are read together, only the one with the smallest doc_id is listed.

    `place` is the shingle's position in the global order within the set.  The prefix is `extra`
    longer than needed; extra grows with the logarithm of the sets that its common shingles lead to.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = often.value
        typical = np.median(counts)
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for first, texts in text_slices(batch["text"]):
                parts: list[tuple] = []
                near = ids[first:first + len(texts)]
                own, seen = list(shingle_sets(texts)), set()
                for row in np.argsort(near, kind="stable").tolist():
                    doc, shingles = int(near[row]), own[row]
                    n, signature = len(shingles), _signature(own[row])
                    if not n or signature in seen:
                        continue
                    seen.add(signature)
                    times = counts[_bucket(shingles)]
                    order = np.lexsort((shingles, times))
                    base = n - _needed(n) + 1
                    extra = min(MAX_EXTRA, n - base, MIN_EXTRA + int(np.log10(1 + np.maximum(times[order[:base]] - 2 * typical, 0).sum())))
                    chosen = shingles[order[:base + extra]]
                    parts.append((chosen, signature, doc, n, extra))
                if parts:
                    sizes = [len(p[0]) for p in parts]
                    column = lambda i: np.repeat(np.array([p[i] for p in parts], dtype=np.int64), sizes)
                    place = np.arange(sum(sizes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    yield pa.record_batch([np.concatenate([p[0] for p in parts]).view(np.int64), column(1), column(2), column(3), place,
                                           column(4)], names=["shingle", "signature", "doc_id", "n", "place", "extra"])
    return docs.select("doc_id", "text").mapInArrow(
        cut, "shingle long, signature long, doc_id long, n long, place long, extra long")


def _may_be_similar(a: str, b: str, first: bool = False) -> Column:
    """Whether two sets can still overlap enough if this is their first shared shingle, or else one of the first."""
    col = lambda side, name: F.col(f"{side}_{name}")
    missed = F.lit(0) if first else F.least(col(a, "extra"), col(b, "extra"))
    reach = F.least(col(a, "n") - col(a, "place"), col(b, "n") - col(b, "place")) + missed
    return reach * (100 + MIN_PERCENT) >= (col(a, "n") + col(b, "n")) * MIN_PERCENT


def _side(postings: DataFrame, name: str) -> DataFrame:
    return postings.select("shingle", *[F.col(c).alias(f"{name}_{c}") for c in postings.columns if c != "shingle"])


def _leader_pairs(postings: DataFrame, turn: int) -> DataFrame:
    """The prefix shingles that each set shares with its leader, a set of another component.

    A shingle is led by the set that has the fewest rarer ones: of edited copies, the least edited,
    which is similar to most others.  Later turns see that less exactly and so find new leaders.
    A set's leader is the one that leads it for most of its shingles and may be similar to it.
    """
    rest = [c for c in postings.columns if c != "shingle"]
    first = postings.groupBy("shingle").agg(F.min(F.struct(
        F.shiftright("place", 2 * turn).alias("rarer"), F.xxhash64("doc_id", F.lit(turn)).alias("drawn"), *rest)).alias("x"))
    led = (_side(postings, "y").join(first.select("shingle", *[F.col(f"x.{c}").alias(f"x_{c}") for c in rest]), "shingle")
           .where("x_component <> y_component").where(_may_be_similar("x", "y"))
           .groupBy("y_doc_id", "x_doc_id").agg(F.count(F.lit(1)).alias("times"))
           .groupBy("y_doc_id").agg(F.max(F.struct("times", "x_doc_id"))["x_doc_id"].alias("x_doc_id")))
    return _shared_shingles(postings, led)


def _shared_shingles(postings: DataFrame, pairs: DataFrame) -> DataFrame:
    """A row for each prefix shingle that a pair (x_doc_id, y_doc_id) shares."""
    return _side(postings, "y").join(pairs, "y_doc_id").join(_side(postings, "x"), ["shingle", "x_doc_id"])


def _leading(postings: DataFrame) -> DataFrame:
    """The postings that can be the first shingle shared with a similar set: enough of the set follows."""
    return postings.where((F.col("n") - F.col("place")) * 100 >= F.col("n") * MIN_PERCENT)


def _marked(postings: DataFrame) -> DataFrame:
    """Adds `marks`, one of 64 bits for each shingle listed for a document, and `spare`, how many shingles found their bit taken."""
    marks = F.bit_or(F.expr("shiftleft(1L, int(pmod(shingle, 64)))"))
    return postings.join(postings.groupBy("doc_id").agg(marks.alias("marks"), (F.count(F.lit(1)) - F.bit_count(marks)).alias("spare")), "doc_id")


def _all_pairs(postings: DataFrame) -> DataFrame:
    """The shared prefix shingles of every two sets of different components that may be similar.

    Pairs are found by their first shared shingle alone, which passes the strictest bound.  Most
    pairs that meet by chance share no other; their marks tell, before any pair is moved.
    """
    leading = _leading(_marked(postings))
    shared = F.bit_count(F.col("x_marks").bitwiseAND(F.col("y_marks"))) + F.least("x_spare", "y_spare")  # at most as many
    met = (_side(leading, "x").join(_side(leading, "y"), "shingle").where("x_doc_id < y_doc_id and x_component <> y_component")
           .where(_may_be_similar("x", "y", first=True)).where(shared > F.least("x_extra", "y_extra"))
           .select("x_doc_id", "y_doc_id").distinct())
    return _shared_shingles(postings, met)


def _count_pairs(postings: DataFrame) -> int:
    """How many pairs of leading postings _all_pairs would look at."""
    sizes = _leading(postings).groupBy("shingle", "component").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = sizes.groupBy("shingle").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
    return int(pairs.agg(F.sum("pairs")).first()[0] or 0)


def _candidates(pairs: DataFrame) -> DataFrame:
    """Pairs of sets that share as many prefix shingles as the shorter lengthening asks for, and
    whose shingles from the first shared one on still suffice."""
    lesser = F.col("x_doc_id") < F.col("y_doc_id")
    rest = lambda side: F.col(f"{side}_n") - F.col(f"{side}_place")
    counted = pairs.groupBy(F.least("x_doc_id", "y_doc_id").alias("a"), F.greatest("x_doc_id", "y_doc_id").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"), F.min(F.least("x_extra", "y_extra")).alias("extra"),
        F.min(F.col("x_n") + F.col("y_n")).alias("total"),
        F.max(F.when(lesser, rest("x")).otherwise(rest("y"))).alias("a_rest"),
        F.max(F.when(lesser, rest("y")).otherwise(rest("x"))).alias("b_rest"))
    enough = F.least("a_rest", "b_rest") * (100 + MIN_PERCENT) >= F.col("total") * MIN_PERCENT
    return counted.where((F.col("shared") > F.col("extra")) & enough).select("a", "b")


def similar_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of document ids whose shingle sets are similar, by full comparison.

    A pair is listed more than once if an id is.
    """
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    needed = join_small(docs.select("doc_id", "text"), ids, "doc_id", "left_semi", BROADCAST_ROWS)
    texts = staged(needed, "candidate-texts")  # they travel in less room than their sets would
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch["b_text"].cast(pa.large_binary()).fill_null(b"")
            for first, own in text_slices(batch["a_text"]):
                similar = []
                for x, y in zip(shingle_sets(own), shingle_sets(others.slice(first, len(own)))):
                    overlap = len(np.intersect1d(x, y, assume_unique=True))
                    similar.append(overlap * 100 >= (len(x) + len(y) - overlap) * MIN_PERCENT)
                yield batch.select(["a", "b"]).slice(first, len(own)).filter(pa.array(similar))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long")


def similarity_classes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row (doc_id, text).

    Texts are compared as sets of SHINGLE_WORDS-word shingles, A-Z lower-cased; two are linked
    when their intersection is at least MIN_PERCENT % of their union.  component_id is the
    smallest doc_id reachable by links.  An empty or null text has no shingles and no links, and
    a row without doc_id gets no component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    summaries = staged(set_summaries(docs), "set-summaries")
    signed = summaries.where("block is null").drop("block", "times")
    named = docs.where("doc_id is not null").select("doc_id", "text")
    found = prefixes(named, spark.sparkContext.broadcast(bucket_counts(summaries)))
    # All rows of a shingle are brought together once, which serves both the grouping and the window.
    alike = Window.partitionBy("shingle")
    postings = staged(found.repartition("shingle").groupBy("shingle", "signature", "n", "place", "extra").agg(F.min("doc_id").alias("doc_id"))
                      .withColumn("low", F.min("signature").over(alike)).withColumn("high", F.max("signature").over(alike))
                      .where("low <> high").drop("signature", "low", "high"), "prefix-postings")

    links = spark.createDataFrame([], "a long, b long")
    left = postings.withColumn("component", F.col("doc_id"))
    component = links.toDF("id", "component")
    n_postings, n_pairs, turn, direct = postings.count(), _count_pairs(left), 0, False
    while n_pairs:
        pairs = _all_pairs(left) if direct else _leader_pairs(left, turn)
        tried = staged(_candidates(pairs.where(_may_be_similar("x", "y"))), "candidates")
        links = links.union(staged(similar_pairs(named, tried), "similar-pairs"))
        component = connected_components(links)
        if direct:
            break
        placed = postings.join(component.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        left = staged(placed.join(mixed.select("shingle"), "shingle"), "open-postings")
        before, n_pairs, turn = n_pairs, _count_pairs(left), turn + 1
        direct = n_pairs <= DIRECT_PAIRS * n_postings or n_pairs > LEAST_FALL * before

    representative = signed.where("n_shingles > 0").groupBy("n_shingles", "signature").agg(F.min("doc_id").alias("id"))
    return (signed.join(representative, ["n_shingles", "signature"], "left").join(component, "id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")).alias("component_id")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every stored document."""
    return similarity_classes(documents(spark, folder, "doc_id", "text"))
