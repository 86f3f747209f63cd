"""Phrases of two to five words that occur more often than their parts would suggest, by language.

Every sub-phrase of a frequent phrase is frequent too.  So words and pairs are counted first, and
longer phrases are only read where all pairs in them are frequent.

Each task sorts its longer phrases and builds from them a weighted acyclic automaton: a state
stands for the words read so far and weighs as much as the phrases that pass through it occur.
The automata are cut into ranges by the phrases' first three words, and those of one range are
united, their weights summed.  A phrase's first part lies on its own path, its rest begins
elsewhere: both are looked up among the states of all ranges.

Words are compared by 64-bit codes, which include the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.corpus import documents, staged
from tickwatch.llm.hashing import Words, mix, text_slices, windows
from tickwatch.session import ship_package
from tickwatch.util import join_small

MIN_TIMES = 100
MAX_WORDS = 5
PREFIX_WORDS = 3
RESULTS = 2000
NO_LANGUAGE = "und"
# Bits of the filter of frequent pairs.  A pair that passes it by chance costs time, but changes no count.
FILTER_BITS = 1 << 26
# Words of the corpus for each range of phrases, and phrases that a task gathers before it builds an automaton.
RANGE_WORDS = 1 << 26
GATHERED = 1 << 20

# Bytes that end a piece become line feeds, A-Z lower-case, and everything else stays.
_PIECES = np.arange(256, dtype=np.uint8)
_PIECES[65:91] += 32
_PIECES[list(b".,;:!?\n\v\f\r")] = 10


class Pieces:
    """The words of consecutive texts: their codes, and whether each is followed by one of the same piece."""

    def __init__(self, texts: pa.Array, languages: list[str]):
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
        self.words = Words(pa.Array.from_buffers(pa.large_binary(), len(texts), [
            None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_PIECES[data])]))
        salts = {name: int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in set(languages)}
        self.sizes = np.diff(self.words.starts)
        self.codes = mix(self.words.hashes ^ np.repeat(np.array([salts[name] for name in languages], dtype=np.uint64), self.sizes))
        piece = np.cumsum(self.words.data == 10)[self.words.begin]
        text = np.repeat(np.arange(len(texts)), self.sizes)
        self.followed = np.zeros(len(self.codes), dtype=bool)
        self.followed[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Pieces, np.ndarray]]:
        """The pieces of each slice of the batches, with the language of each text."""
        for batch in batches:
            languages = batch["lang"].to_pylist()
            for first, texts in text_slices(batch["text"]):
                yield cls(texts, languages[first:first + len(texts)]), np.array(languages[first:first + len(texts)])


def _signed(codes: np.ndarray) -> pa.Array:
    return pa.array(codes.view(np.int64))


def short_counts(docs: DataFrame) -> DataFrame:
    """How often the words and pairs of words occur, in rows that still have to be summed.

    A word has its code, language and text, a pair the codes of both words.  Rows with a language
    alone count all its words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["code", "next", "lang", "word", "times"]
        for pieces, languages in Pieces.read(batches):
            known, place = np.unique(languages, return_inverse=True)
            total = np.bincount(place, pieces.sizes, len(known)).astype(np.int64)
            none = pa.nulls(len(known), pa.int64())
            yield pa.record_batch([none, none, pa.array(known.tolist()), pa.nulls(len(known), pa.string()), pa.array(total)], names=names)

            codes, first, times = np.unique(pieces.codes, return_index=True, return_counts=True)
            data = pieces.words.data.tobytes()
            spelled = [data[a:b] for a, b in zip(pieces.words.begin[first].tolist(), pieces.words.end[first].tolist())]
            text = np.searchsorted(pieces.words.starts, first, "right") - 1
            yield pa.record_batch([_signed(codes), pa.nulls(len(codes), pa.int64()), pa.array(languages[text].tolist(), pa.string()),
                                   pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(times)], names=names)

            begins = np.flatnonzero(pieces.followed)
            _, first, times = np.unique(windows(pieces.codes, 2)[begins], return_index=True, return_counts=True)
            begins, none = begins[first], pa.nulls(len(first), pa.string())
            yield pa.record_batch([_signed(pieces.codes[begins]), _signed(pieces.codes[begins + 1]), none, none, pa.array(times)], names=names)

    rows = docs.mapInArrow(count, "code long, next long, lang string, word string, times long")
    return rows.groupBy("code", "next", "lang", "word").agg(F.sum("times").alias("times"))


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit set for each pair (code, next): FILTER_BITS bits, whatever the number of pairs."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.stack([batch["code"].to_numpy(), batch["next"].to_numpy()], axis=1).reshape(-1).view(np.uint64)
            bit = windows(both, 2)[::2] % np.uint64(FILTER_BITS)
            yield pa.record_batch([pa.array((bit >> np.uint64(6)).view(np.int64)), _signed(np.uint64(1) << (bit & np.uint64(63)))],
                                  names=["place", "bits"])
    held = pairs.select("code", "next").mapInArrow(places, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[held["place"].to_numpy()] = held["bits"].to_numpy()
    return bits.view(np.uint64)


class Automaton:
    """Weighted acyclic automaton of phrases of MAX_WORDS codes, shorter ones filled up with zeros.

    The states after n words lie in order: labels[n] are the codes that lead to them, parents[n]
    the states before, and weights[n] how often the phrases through them occur.
    """

    def __init__(self, labels: list[np.ndarray], parents: list[np.ndarray], times: np.ndarray):
        self.labels, self.parents = labels, parents
        self.weights = [times]
        for parent in reversed(parents[1:]):
            self.weights.insert(0, np.add.reduceat(self.weights[0], np.flatnonzero(np.diff(parent, prepend=-1))))

    @classmethod
    def build(cls, phrases: np.ndarray, times: np.ndarray) -> Automaton:
        """From rows of codes; equal ones are summed.  A phrase adds states from its first word on that
        differs from the phrase before."""
        order = np.lexsort(phrases.T[::-1])
        phrases, times = phrases[order], times[order]
        fresh = np.ones(phrases.shape, dtype=bool)
        fresh[1:] = np.logical_or.accumulate(phrases[1:] != phrases[:-1], axis=1)
        labels, parents, state = [], [], np.zeros(len(phrases), dtype=np.int64)
        for n in range(phrases.shape[1]):
            begins = np.flatnonzero(fresh[:, n])
            labels.append(phrases[begins, n])
            parents.append(state[begins])
            state = np.cumsum(fresh[:, n]) - 1
        return cls(labels, parents, np.add.reduceat(times, begins))

    def phrases(self, size: int = MAX_WORDS) -> np.ndarray:
        """The codes on the way to each state after `size` words."""
        state, columns = np.arange(len(self.labels[size - 1])), []
        for label, parent in zip(reversed(self.labels[:size]), reversed(self.parents[:size])):
            columns.insert(0, label[state])
            state = parent[state]
        return np.stack(columns, axis=1)

    @classmethod
    def union(cls, automata: list[Automaton]) -> Automaton:
        return cls.build(np.concatenate([a.phrases() for a in automata]), np.concatenate([a.weights[-1] for a in automata]))


def long_counts(docs: DataFrame, pairs: np.ndarray, ranges: int) -> DataFrame:
    """words (codes) and times of all phrases of PREFIX_WORDS to MAX_WORDS words that occur MIN_TIMES times or more."""
    frequent = docs.sparkSession.sparkContext.broadcast(pairs)

    def read(pieces: Pieces) -> np.ndarray:
        """For each word the longest phrase from there on in which all pairs may be frequent."""
        codes, bits = pieces.codes, frequent.value
        linked = np.zeros(len(codes) + MAX_WORDS, dtype=bool)
        bit = windows(codes, 2) % np.uint64(FILTER_BITS)
        linked[:len(bit)] = pieces.followed[:-1] & (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
        begins = np.flatnonzero(linked[:-1] & linked[1:])
        phrases = np.zeros((len(begins), MAX_WORDS), dtype=np.uint64)
        inside = np.ones(len(begins), dtype=bool)
        for n in range(MAX_WORDS):
            phrases[inside, n] = codes[begins[inside] + n]
            inside &= linked[begins + n]
        return phrases

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for pieces, _ in Pieces.read(batches):
            found.append(read(pieces))
            size += len(found[-1])
            if size >= GATHERED:
                yield from cut(np.concatenate(found))
                found, size = [], 0
        if size:
            yield from cut(np.concatenate(found))

    def cut(phrases: np.ndarray) -> Iterator[pa.RecordBatch]:
        """One automaton for each range of phrases."""
        part = windows(phrases[:, :PREFIX_WORDS].reshape(-1), PREFIX_WORDS)[::PREFIX_WORDS] % np.uint64(ranges)
        order = np.argsort(part, kind="stable")
        phrases, edges = phrases[order], np.searchsorted(part[order], np.arange(ranges + 1, dtype=np.uint64))
        for number in np.flatnonzero(np.diff(edges)):
            rows = phrases[edges[number]:edges[number + 1]]
            built = Automaton.build(rows, np.ones(len(rows), dtype=np.int64))
            yield pa.record_batch([pa.array([number], pa.int64()),
                                   pa.array([[x.view(np.int64) for x in built.labels]], pa.list_(pa.list_(pa.int64()))),
                                   pa.array([[x.astype(np.int32) for x in built.parents]], pa.list_(pa.list_(pa.int32()))),
                                   pa.array([built.weights[-1]], pa.list_(pa.int64()))], names=["range", "labels", "parents", "times"])

    def unite(parts: pa.Table) -> pa.Table:
        whole = Automaton.union([
            Automaton([x.values.to_numpy().view(np.uint64) for x in labels.values], [x.values.to_numpy() for x in parents.values],
                      times.values.to_numpy())
            for part in parts.to_batches() for labels, parents, times in zip(part["labels"], part["parents"], part["times"])])
        words, times = [], []
        for n in range(PREFIX_WORDS, MAX_WORDS + 1):
            often = (whole.weights[n - 1] >= MIN_TIMES) & (whole.labels[n - 1] != 0)
            words += list(whole.phrases(n)[often].view(np.int64))
            times.append(whole.weights[n - 1][often])
        return pa.table({"words": pa.array(words, pa.list_(pa.int64())), "times": np.concatenate(times)})

    parts = docs.mapInArrow(gather, "range long, labels array<array<long>>, parents array<array<int>>, times array<long>")
    return parts.groupBy("range").applyInArrow(unite, "words array<long>, times long")


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """The phrases (words, times, lang) of two words or more with the counts and the score of their lowest-scoring cut."""
    part = lambda name: phrases.select(F.col("words").alias(f"{name}_words"), F.col("times").alias(name))
    cuts = (phrases.where(F.size("words") > 1).select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumn("l_words", F.expr("slice(words, 1, k)")).withColumn("r_words", F.expr("slice(words, k + 1, size(words) - k)")))
    whole = lambda column: F.col(column).cast("decimal(19,0)")
    counted = (join_small(cuts.join(part("l"), "l_words").join(part("r"), "r_words"), totals, "lang")
               .withColumn("over", whole("times") * whole("n") * F.lit(1000)).withColumn("under", whole("l") * whole("r")))
    return (counted.groupBy("words", "lang", "n", F.col("times").alias("a"))
            .agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))
            .select("words", "lang", "a", "cut.l", "cut.r", "n", "cut.score"))


def _without_contained(candidates: DataFrame) -> DataFrame:
    """Drops phrases that never occur but inside one longer candidate.

    If that is longer by several words, one that is longer by a single word occurs as often too.
    """
    inner = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    contained = candidates.where(F.size("words") > 2).select(inner.alias("words"), "a").distinct()
    return candidates.join(contained, ["words", "a"], "left_anti")


def collocations(docs: DataFrame) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: the RESULTS highest-scoring phrases of each language.

    docs has text and lang; a missing lang is a language of its own, named NO_LANGUAGE, and a null
    text is empty.  A-Z are lower-cased, phrases don't cross punctuation or line ends, and every row
    counts.  A phrase occurs `a` times, MIN_TIMES or more, its parts `l` and `r` times, and all words
    of the language `n` times.  The score is 1000 * a * n / (l * r), rounded down, for the cut that
    makes it lowest.  Equal scores rank by a, then by the phrase's bytes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counts = staged(short_counts(docs).where(f"times >= {MIN_TIMES} or code is null"), "short-counts")
    totals = counts.where("code is null").select("lang", F.col("times").alias("n"))
    words, pairs = counts.where("word is not null"), counts.where("next is not null")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (totals.agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS)
    phrases = (words.select(F.array("code").alias("words"), "times").union(pairs.select(F.array("code", "next"), "times"))
               .union(long_counts(docs, pair_filter(pairs), ranges)))
    languages = words.select(F.col("code").alias("first"), "lang")
    named = staged(phrases.withColumn("first", F.col("words")[0]).join(languages, "first").drop("first"), "frequent-phrases")

    kept = _without_contained(staged(_scored(named, totals), "scored-phrases"))
    spelled = (kept.select("*", F.posexplode("words").alias("place", "code")).join(words.select("code", "word"), "code")
               .groupBy("words", "lang", "a", "l", "r", "n", "score")
               .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("text")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelled.withColumn("phrase", F.array_join("text.word", " ")).withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= RESULTS).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations in the stored documents, for each language."""
    return collocations(documents(spark, folder, "text", "lang"))
