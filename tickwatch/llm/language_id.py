"""Language identification with a bit-sliced Bloom filter of character n-grams.

One table holds the filters of all languages: each slot is a bit mask over the languages,
so one lookup tells every language that may contain an n-gram.  A text's hits are counted
per language, freed of the false positives that the filters' fill makes likely, and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.corpus import documents
from tickwatch.llm.hashing import text_slices, windows
from tickwatch.session import ship_package

GRAM = 5                      # bytes of lower-cased UTF-8 text
SLOTS = 2**20
PROBES = 2
UNKNOWN = "und"
# The filters are learned from about this many labelled documents of each language.
DOCUMENTS_PER_LANGUAGE = 3000
# An n-gram must be at least this share of a language's n-grams, which bounds their number.
MIN_SHARE = 1 / 200_000

# Everything but letters and non-ASCII bytes reads as a blank.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = ord(" ")
_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)


def text_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that start at each byte of the texts, and where each text's begin."""
    blocks = [b" " + text + b" " * (GRAM - 1) for text in texts.to_pylist()]
    sizes = np.array([len(b) for b in blocks], dtype=np.int64)
    grams = windows(_CODES[_LETTERS[np.frombuffer(b"".join(blocks), dtype=np.uint8)]], GRAM)
    ends = np.cumsum(sizes)
    inside = np.ones(int(sizes.sum()), dtype=bool)
    for i in range(1, GRAM):
        inside[ends - i] = False
    sizes -= GRAM - 1
    return grams[inside[:len(grams)]], np.cumsum(sizes) - sizes


def _lowered(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")).cast(pa.large_binary())


def probes(grams: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(PROBES):
        yield ((grams >> np.uint64(20 * i)) % np.uint64(SLOTS)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """languages: by bit; masks: for each slot a row of 64-bit masks; usual: the most frequent language."""

    languages: list[str]
    masks: np.ndarray
    usual: int

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of all languages' corrected hits."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        grams, begins = text_grams(texts)
        known = None
        for slots in probes(grams):
            found = self.masks[slots]
            known = found if known is None else known & found
        total = np.diff(np.append(begins, len(grams)))
        hits = np.empty((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            word, bit = divmod(i, 64)
            mask = np.uint64(1) << np.uint64(bit)
            chance = ((self.masks[:, word] & mask) != 0).mean() ** PROBES
            counted = np.add.reduceat(((known[:, word] & mask) != 0).astype(np.int64), begins)
            hits[:, i] = np.maximum(0, counted - chance * total) / max(1e-9, 1 - chance)
        best = hits.argmax(axis=1)
        sums = hits.sum(axis=1)
        best[sums == 0] = self.usual
        score = np.divide(hits.max(axis=1), sums, out=np.zeros(len(texts)), where=sums > 0)
        return [self.languages[i] for i in best], score


def learn_filters(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageFilters:
    """Filters of every lang value of the rows (doc_id, text, lang); rows with nulls teach nothing.

    Uses about per_language documents of each language, chosen by a hash of their id.  The
    driver receives one mask for each used slot, so at most SLOTS rows for each 64 languages.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("lang is not null and text is not null and doc_id is not null")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    masks = np.zeros((SLOTS, max(1, -(-len(languages) // 64))), dtype=np.uint64)
    if not languages:
        return LanguageFilters([], masks, 0)
    known = labelled.sparkSession.createDataFrame(
        [(l, i, min(1.0, per_language / counts[l])) for i, l in enumerate(languages)], "lang string, bit int, rate double")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.select("doc_id", "text", "lang").join(F.broadcast(known), "lang").where(chance < F.col("rate"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bit"].to_numpy(zero_copy_only=False)
            for first, texts in text_slices(_lowered(batch["text"])):
                grams, begins = text_grams(texts)
                owner = np.repeat(bits[first:first + len(texts)], np.diff(np.append(begins, len(grams))))
                for bit in np.unique(owner):
                    values, times = np.unique(grams[owner == bit], return_counts=True)
                    yield pa.record_batch([np.full(len(values), bit, dtype=np.int32), values.view(np.int64), times],
                                          names=["bit", "gram", "times"])

    grams = (sample.select("bit", "text").mapInArrow(count, "bit int, gram long, times long")
             .groupBy("bit", "gram").agg(F.sum("times").alias("times")))
    totals = grams.groupBy("bit").agg(F.sum("times").alias("all"))
    frequent = grams.join(F.broadcast(totals), "bit").where((F.col("times") > 1) & (F.col("times") >= F.col("all") * MIN_SHARE))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch["bit"].to_numpy()
            for slots in probes(batch["gram"].to_numpy().view(np.uint64)):
                yield pa.record_batch([slots, bit // 64, np.left_shift(np.int64(1), bit.astype(np.int64) % 64)],
                                      names=["slot", "word", "mask"])

    table = (frequent.select("bit", "gram").mapInArrow(spread, "slot long, word int, mask long")
             .groupBy("slot", "word").agg(F.bit_or("mask").alias("mask")).toPandas())
    masks[table["slot"].to_numpy(), table["word"].to_numpy()] = table["mask"].to_numpy().view(np.uint64)
    return LanguageFilters(languages, masks, languages.index(max(languages, key=lambda l: (counts[l], l))))


def predict_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """doc_id, lang_pred and score for every row (doc_id, text).

    A null text or one without a letter is `und` with score 0.  A text without any known
    n-gram gets the most frequent learned language with score 0; ties go to the first
    language in alphabetical order.  Extra columns are kept after doc_id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(filters)
    rest = [c for c in docs.columns if c != "text"]
    kinds = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes if c != "text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(_lowered(batch["text"])):
                langs, scores = shared.value.predict(texts)
                has_letter = batch["has_letter"].slice(first, len(texts)).to_numpy(zero_copy_only=False).astype(bool)
                langs = [l if h else UNKNOWN for l, h in zip(langs, has_letter)]
                yield pa.record_batch([batch[c].slice(first, len(texts)) for c in rest]
                                      + [pa.array(langs, pa.string()), np.where(has_letter, scores, 0.0)],
                                      names=[*rest, "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return docs.withColumn("has_letter", has_letter).mapInArrow(predict, f"{kinds}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that no model is fitted on."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every stored document, learned from the labels outside the held-out quarter."""
    docs = documents(spark, folder, "doc_id", "text", "lang")
    filters = learn_filters(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), filters)
