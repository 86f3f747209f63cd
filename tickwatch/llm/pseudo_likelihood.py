"""Scores documents by the pseudo-likelihood of their words under a small bidirectional network.

The network predicts the class of each word from the two words on either side, with the word
itself masked.  The most frequent words of the corpus are classes of their own; the others
share classes by length and ending, within which a word is as probable as it is frequent.
The number of classes grows with the square root of the vocabulary; they are the leaves of a
binary tree, so a prediction takes one decision per level.  The counts of all words stay in
a Spark table.  Training is data-parallel: every partition descends from the common
parameters on its own documents, and the results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.corpus import documents, staged
from tickwatch.llm.hashing import Words, text_slices
from tickwatch.session import ship_package

MIN_CLASSES = 128
LENGTHS = 8                      # word lengths told apart; the last one stands for all longer words
ENDING_BITS = 12
COMMON_WORDS = 200_000           # counts of up to so many words travel with the network, the others are joined
NEIGHBOURS = (-2, -1, 1, 2)
WIDTH = 16
ROUNDS = 2
BATCH = 2048
UPPER_LEVELS = 6                 # levels of the tree whose nodes are handled as one matrix
RATE = 0.5
_PARAMETERS = ("embed", "out", "bias")


def _shape(words: Words) -> np.ndarray:
    """Length (up to LENGTHS) and ending of each word: the low six bits of its last byte, then those of the one before."""
    if not len(words.begin):
        return np.zeros(0, dtype=np.int64)
    sizes = words.end - words.begin
    before = np.where(sizes > 1, words.data[np.maximum(words.end - 2, 0)] & 63, 0).astype(np.int64)
    return (np.minimum(sizes, LENGTHS) - 1) << ENDING_BITS | before << 6 | (words.data[words.end - 1] & 63)


def _subtract_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """table[rows] -= values, also where rows repeat; two numbers at a time, as one complex number."""
    pairs = np.arange(table.size // 2).reshape(len(table), -1).take(rows, axis=0)
    np.subtract.at(table.reshape(-1).view(np.complex64), pairs.ravel(), values.reshape(-1).view(np.complex64))


@dataclass
class Network:
    """frequent: sorted hashes of the words that are classes of their own, at most 3/4 of all classes.

    common and common_log: sorted hashes and log counts of common words.  class_log: the log
    count of all words of a class, 0 for a word of its own.
    """

    frequent: np.ndarray
    common: np.ndarray
    common_log: np.ndarray
    class_log: np.ndarray
    embed: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @property
    def levels(self) -> int:
        return len(self.class_log).bit_length() - 1

    @cached_property
    def ways(self) -> tuple[np.ndarray, np.ndarray]:
        """For each class the tree nodes on the way to it, and at each of them 1 for a right turn or else 0."""
        leaf = np.arange(len(self.class_log), 2 * len(self.class_log))[:, None]
        down = np.arange(self.levels, 0, -1)
        return leaf >> down, ((leaf >> (down - 1)) & 1).astype(np.float32)

    def classes(self, words: Words) -> np.ndarray:
        found = shape_class(_shape(words), len(self.class_log))
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, words.hashes), len(self.frequent) - 1)
            found = np.where(self.frequent[at] == words.hashes, at, found)
        return found

    def contexts(self, classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The classes around each word; the number of classes where the neighbour belongs to another text."""
        reach, texts = max(NEIGHBOURS), len(starts) - 1
        spaced = np.full(len(classes) + reach * (texts + 1), len(self.class_log))
        place = np.arange(len(classes)) + np.repeat(reach * np.arange(1, texts + 1), np.diff(starts))
        spaced[place] = classes
        return np.stack([spaced.take(place + step) for step in NEIGHBOURS], axis=1)

    def _forward(self, classes: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, ...]:
        """Hidden layer, tree nodes on the way to each class, the turns taken and the scores of a right turn.

        Few nodes make up the upper levels: they are scored for all words at once.  `cells` are the
        places of each word's own in that table, and `weights` those of the nodes below.
        """
        hidden = self.embed[0].take(around[:, 0], axis=0)
        for i in range(1, len(NEIGHBOURS)):
            hidden += self.embed[i].take(around[:, i], axis=0)
        np.tanh(hidden, out=hidden)
        nodes, right = (table.take(classes, axis=0) for table in self.ways)
        upper = min(UPPER_LEVELS, self.levels)
        cells = nodes[:, :upper] + (np.arange(len(classes)) << upper)[:, None]
        weights = self.out.take(nodes[:, upper:], axis=0)
        scores = self.bias.take(nodes)
        scores[:, :upper] += (hidden @ self.out[:1 << upper].T).take(cells)
        scores[:, upper:] += np.einsum("bld,bd->bl", weights, hidden)
        return hidden, nodes, cells, weights, right, scores

    def log_probabilities(self, classes: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Log-probability of each word's class, less the log count of that class."""
        result = np.empty(len(classes))
        for a in range(0, len(classes), BATCH):
            *_, right, scores = self._forward(classes[a:a + BATCH], around[a:a + BATCH])
            wrong = np.where(right == 1, -scores, scores)
            result[a:a + BATCH] = -(np.maximum(wrong, 0) + np.log1p(np.exp(-np.abs(wrong)))).sum(axis=1)
        return result - self.class_log[classes]

    def learn(self, classes: np.ndarray, around: np.ndarray) -> None:
        """One gradient step on the mean cross-entropy of a batch."""
        hidden, nodes, cells, weights, right, scores = self._forward(classes, around)
        error = (1 / (1 + np.exp(-scores)) - right) * np.float32(RATE / len(classes))
        upper = cells.shape[1]
        shared, lower = np.zeros((len(classes), 1 << upper), np.float32), error[:, upper:]
        np.put(shared, cells, error[:, :upper])
        back = (shared @ self.out[:1 << upper] + np.einsum("bl,bld->bd", lower, weights)) * (1 - hidden * hidden)
        self.out[:1 << upper] -= shared.T @ hidden
        _subtract_rows(self.out, nodes[:, upper:], lower[:, :, None] * hidden[:, None, :])
        self.bias -= np.bincount(nodes.ravel(), error.ravel(), len(self.bias))
        for i in range(len(NEIGHBOURS)):
            _subtract_rows(self.embed[i], around[:, i], back)

    def study(self, words: Words, random: np.random.Generator) -> int:
        """Learns from every word once, in random order; returns their number."""
        classes = self.classes(words)
        around = self.contexts(classes, words.starts)
        order = random.permutation(len(classes))
        for a in range(0, len(order), BATCH):
            at = order[a:a + BATCH]
            self.learn(classes[at], around.take(at, axis=0))
        return len(order)


def shape_class(shape: np.ndarray, classes: int) -> np.ndarray:
    """Class of infrequent words by their shapes; the last quarter of the classes is theirs."""
    endings = classes // 4 // LENGTHS
    return (shape >> ENDING_BITS) * endings + shape % endings + classes // 4 * 3


def word_counts(docs: DataFrame) -> DataFrame:
    """word (its hash), shape and times of every distinct word, as a stored table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch["text"], 16_000_000):
                words = Words(texts)
                found, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
                yield pa.record_batch([found.view(np.int64), _shape(words)[first].astype(np.int32), times], names=["word", "shape", "times"])

    counts = docs.select("text").mapInArrow(count, "word long, shape int, times long")
    return staged(counts.groupBy("word", "shape").agg(F.sum("times").alias("times")), "word-counts")


def initial_network(counts: DataFrame) -> Network:
    """A network that predicts every word by its frequency alone, whatever its neighbours."""
    tiers = np.array(sorted(((r["times"], r["n"]) for r in counts.groupBy("times").agg(F.count(F.lit(1)).alias("n")).collect()), reverse=True),
                     dtype=np.int64).reshape(-1, 2)
    classes = max(MIN_CLASSES, 1 << int(np.ceil(np.sqrt(tiers[:, 1].sum()))).bit_length())
    few = tiers[np.cumsum(tiers[:, 1]) <= COMMON_WORDS, 0]
    common = counts.where(F.col("times") >= int(few[-1])) if len(few) else counts.limit(0)
    common = common.toPandas().sort_values(["times", "word"], ascending=[False, True])
    hashes, times = common["word"].to_numpy(np.int64).view(np.uint64), common["times"].to_numpy(np.int64)
    own = np.argsort(hashes[:classes // 4 * 3])
    order = np.argsort(hashes)

    shapes = counts.groupBy("shape").agg(F.sum("times").alias("times")).toPandas()
    total = np.bincount(shape_class(shapes["shape"].to_numpy(np.int64), classes), shapes["times"].to_numpy(float), classes)
    total -= np.bincount(shape_class(common["shape"].to_numpy(np.int64)[:len(own)], classes), times[:len(own)], classes)
    class_log = np.log(np.maximum(total, 1))
    total[:len(own)] = times[own]
    tree = np.append(np.zeros(classes), total + 0.5)
    for node in range(classes - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    bias = np.append(0, np.log(tree[3::2] / tree[2::2]))
    random = np.random.default_rng(4)
    return Network(hashes[own], hashes[order], np.log(times[order]), class_log,
                   random.normal(0, 0.1, (len(NEIGHBOURS), classes + 1, WIDTH)).astype(np.float32),
                   np.zeros((classes, WIDTH), np.float32), bias.astype(np.float32))


@dataclass
class Model:
    """A trained network and the counts of all words it was trained on."""

    network: Network
    counts: DataFrame


def train(docs: DataFrame) -> Model:
    """Fits the network to every word of all documents; only averaged parameters reach the driver."""
    ship_package(docs.sparkSession)
    counts = word_counts(docs)
    network = initial_network(counts)
    columns = [f"v{i}" for i in range(WIDTH)]
    for _ in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(network)

        def descend(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = replace(shared.value, **{k: getattr(shared.value, k).copy() for k in _PARAMETERS})
            random = np.random.default_rng(5)
            seen = 0
            for batch in batches:
                for _, texts in text_slices(batch["text"]):
                    seen += own.study(Words(texts), random)
            if seen:
                values = np.concatenate([getattr(own, k).ravel() for k in _PARAMETERS]).reshape(-1, WIDTH).astype(np.float64) * seen
                yield pa.record_batch([np.arange(len(values)), np.full(len(values), float(seen)), *values.T.copy()], names=["at", "weight", *columns])

        means = (docs.select("text").mapInArrow(descend, "at long, weight double, " + ", ".join(f"{c} double" for c in columns))
                 .groupBy("at").agg(*[(F.sum(c) / F.sum("weight")).alias(c) for c in columns]).toPandas().sort_values("at"))
        if not len(means):
            break
        values, trained = means[columns].to_numpy(np.float32).ravel(), {}
        for name in _PARAMETERS:
            old = getattr(network, name)
            trained[name], values = values[:old.size].reshape(old.shape), values[old.size:]
        network = replace(network, **trained)
    return Model(network, counts)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_words, log_likelihood (the sum over all words) and per_word for every row.

    A null or empty text has no words, log-likelihood 0 and a null per_word.  A word that the
    model has never seen counts as seen once.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model.network)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                words = Words(texts)
                classes = network.classes(words)
                each = network.log_probabilities(classes, network.contexts(classes, words.starts))
                rare = np.flatnonzero(classes >= len(network.class_log) // 4 * 3)
                if len(network.common):
                    at = np.minimum(np.searchsorted(network.common, words.hashes[rare]), len(network.common) - 1)
                    known = network.common[at] == words.hashes[rare]
                    each[rare[known]] += network.common_log[at[known]]
                    rare = rare[~known]
                sums = np.diff(np.append(0.0, np.cumsum(each))[words.starts])
                others = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, words.starts), pa.int32()), pa.array(words.hashes[rare].view(np.int64)))
                yield pa.record_batch([batch["row"].slice(first, len(texts)), batch["doc_id"].slice(first, len(texts)),
                                       pa.array(np.diff(words.starts), pa.int64()), sums, others],
                                      names=["row", "doc_id", "n_words", "log_likelihood", "others"])

    schema = f"row long, doc_id {dict(docs.dtypes)['doc_id']}, n_words long, log_likelihood double, others array<long>"
    judged = staged(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(judge, schema), "class-likelihoods")
    others = (judged.select("row", F.explode("others").alias("word")).join(model.counts.select("word", "times"), "word", "left")
              .groupBy("row").agg(F.sum(F.log(F.coalesce("times", F.lit(1)))).alias("others_log")))
    scored = judged.drop("others").join(others, "row", "left").select(
        "doc_id", "n_words", (F.col("log_likelihood") + F.coalesce("others_log", F.lit(0.0))).alias("log_likelihood"))
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every stored document under a network trained on all of them."""
    docs = documents(spark, folder, "doc_id", "text")
    return score(docs, train(docs))
