"""Ranked lexical search: the best documents for each query text, in blocks of similar vector length.

Every document is a vector of term impacts over the terms of the queries, and every query a
vector of term weights; a document's score is their product.  Documents are ordered by the length
of their vectors and cut into buckets.  By the Cauchy-Schwarz inequality no product exceeds the
product of both lengths, so a bucket is skipped for every query whose results so far are all better
than that.  Inside a bucket, a query's heaviest coordinates are multiplied out and the same
inequality bounds the rest; documents that can still reach the results are scored in full.

Bounds are computed in doubles with a margin, scores in 64-bit integers, so results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.corpus import documents, staged
from tickwatch.llm.hashing import text_slices
from tickwatch.session import ship_package
from tickwatch.sources.tables import read_table

RESULTS = 20
# Queries are searched for in blocks of at most this many characters, or one longer query.
QUERY_CHARACTERS = 4_000_000
BUCKET = 2048
# Share of a query's squared length that its multiplied-out coordinates hold.
FOCUS = 0.8
MARGIN = 1 + 1e-9
# Stands for a missing doc_id while documents are ranked; it sorts first, as null does.
NO_ID = np.iinfo(np.int64).min

# Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


class Queries:
    """A block of query texts: their terms get numbers, and each text counts the terms it holds."""

    def __init__(self, texts: list[str | None]):
        counted = [Counter(terms((t or "").encode())) for t in texts]
        self.numbers = {term: i for i, term in enumerate(dict.fromkeys(t for c in counted for t in c))}
        self.counts = [(np.array([self.numbers[t] for t in c], dtype=np.int64), np.array(list(c.values()), dtype=np.int64))
                       for c in counted]

    def vectors(self, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Term numbers and weights of each query, heaviest first."""
        vectors = []
        for numbers, times in self.counts:
            values = times * weights[numbers]
            order = np.argsort(-values, kind="stable")
            vectors.append((numbers[order], values[order]))
        return vectors


def query_blocks(items: DataFrame) -> Iterator[list]:
    """Rows (item_id, text) in lists of bounded text length."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        if block and size + len(row.text or "") > QUERY_CHARACTERS:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.text or "")
    if block:
        yield block


def term_counts(docs: DataFrame, queries: Queries) -> DataFrame:
    """doc_id, the number n of all terms, and the query terms with their times in each document."""
    numbers = docs.sparkSession.sparkContext.broadcast(queries.numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value.get
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                sizes, found, times = [], [], []
                for text in texts:
                    words = terms(text.as_py())
                    known = np.fromiter(map(number, words, repeat(-1)), np.int64, len(words))
                    held, often = np.unique(known[known >= 0], return_counts=True)
                    sizes.append(len(words))
                    found.append(held)
                    times.append(often)
                lists = pa.list_(pa.int64())
                yield pa.record_batch([batch["doc_id"].slice(first, len(texts)), pa.array(sizes, pa.int64()),
                                       pa.array(found, lists), pa.array(times, lists)], names=["doc_id", "n", "terms", "times"])
    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<long>, times array<long>")


class Results:
    """The best documents of one query so far."""

    def __init__(self):
        self.scores = self.docs = np.zeros(0, dtype=np.int64)
        self.least = 1  # what a further document must score

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        enough = scores >= self.least
        scores, docs = np.concatenate((self.scores, scores[enough])), np.concatenate((self.docs, docs[enough]))
        best = np.lexsort((docs, -scores))[:RESULTS]
        self.scores, self.docs = scores[best], docs[best]
        if len(best) == RESULTS:
            self.least = int(self.scores[-1])


def search_bucket(vectors: list, results: list[Results], docs: np.ndarray, lengths: np.ndarray,
                  numbers: np.ndarray, places: np.ndarray, impacts: np.ndarray) -> None:
    """Adds a bucket's documents to the results of all queries that they can still reach.

    docs and lengths describe the documents.  Their impacts are sorted by term number; places are
    positions in docs.
    """
    for (terms_, weights), result in zip(vectors, results):
        squares = np.cumsum(weights.astype(float) ** 2)
        if not len(squares) or math.sqrt(squares[-1]) * lengths.max() * MARGIN < result.least:
            continue
        columns = list(zip(np.searchsorted(numbers, terms_), np.searchsorted(numbers, terms_, "right"), weights))
        focus = int(np.searchsorted(squares, FOCUS * squares[-1])) + 1
        scores, seen = np.zeros(len(docs), dtype=np.int64), np.zeros(len(docs))
        for a, b, weight in columns[:focus]:
            scores[places[a:b]] += weight * impacts[a:b]
            seen[places[a:b]] += impacts[a:b].astype(float) ** 2
        rest = math.sqrt(max(squares[-1] - squares[focus - 1], 0)) * np.sqrt(np.maximum(lengths ** 2 - seen, 0))
        alive = np.flatnonzero((scores + rest) * MARGIN >= result.least)
        if len(alive):
            for a, b, weight in columns[focus:]:
                scores[places[a:b]] += weight * impacts[a:b]
            result.add(scores[alive], docs[alive])


def search(counts: DataFrame, queries: Queries) -> DataFrame:
    """query, doc_id and score: the best documents of each query within each task's documents."""
    n_docs, n_terms = counts.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(queries.numbers), dtype=np.int64)
    frequency[held["term"].to_numpy()] = held["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(f) + 1))) for f in frequency], dtype=np.int64)
    weighted = counts.sparkSession.sparkContext.broadcast(queries.vectors(weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = weighted.value
        results = [Results() for _ in vectors]
        for batch in batches:
            docs = batch["doc_id"].fill_null(NO_ID).to_numpy()
            norm = 100 - 25 + 25 * batch["n"].to_numpy() * n_docs // n_terms
            sizes = batch["terms"].value_lengths().to_numpy()
            numbers, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            owner = np.repeat(np.arange(len(docs)), sizes)
            impacts = 1_000_000_000 * times // (1000 * times + 12 * norm[owner])
            lengths = np.sqrt(np.bincount(owner, impacts.astype(float) ** 2, len(docs)))
            longest = np.argsort(-lengths, kind="stable")
            place = np.empty(len(docs), dtype=np.int64)
            place[longest] = np.arange(len(docs))
            order = np.lexsort((numbers, place[owner] // BUCKET))
            places, numbers, impacts = place[owner][order], numbers[order], impacts[order]
            for first in range(0, len(docs), BUCKET):
                a, b = np.searchsorted(places // BUCKET, [first // BUCKET, first // BUCKET + 1])
                chosen = longest[first:first + BUCKET]
                search_bucket(vectors, results, docs[chosen], lengths[chosen], numbers[a:b], places[a:b] - first, impacts[a:b])
        for query, result in enumerate(results):
            if len(result.docs):
                yield pa.record_batch([pa.array([query] * len(result.docs), pa.int32()),
                                       pa.array(result.docs, mask=result.docs == NO_ID), pa.array(result.scores)],
                                      names=["query", "doc_id", "score"])
    return counts.where(F.size("terms") > 0).mapInArrow(rank, "query int, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """item_id, rank, doc_id and score: the RESULTS best documents (doc_id, text) for each item (item_id, text).

    A document's score sums, over the item's terms with repeats, the term's weight, which falls
    with the number of documents that hold it, times its impact, which grows with its occurrences
    in the document and falls with the document's length.  Equal scores rank by doc_id, a missing
    one first.  Documents that share no term are left out, so an empty text finds and is found by
    nothing.  Every row counts: repeated documents rank one by one, repeated items are each answered.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in query_blocks(items):
        queries = Queries([row.text for row in block])
        counts = staged(term_counts(docs, queries), "term-counts")
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"query int, item_id {kind}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = search(counts, queries).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= RESULTS)
        found = found.union(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents most like each benchmark item."""
    return best_documents(documents(spark, folder, "doc_id", "text"), read_table(spark, folder, "benchmark"))
