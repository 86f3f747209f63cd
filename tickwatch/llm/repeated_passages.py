"""Removes passages that an earlier document already holds, by parsing documents against the corpus.

The reference is the corpus itself.  Its PASSAGE_WORDS-word windows are indexed in blocks by
hash, each with the first place of the earliest document that holds it.  A document is then
parsed greedily into factors, after the manner of Relative Lempel-Ziv: a factor starts at the
first window that an earlier document holds and follows that one passage for as long as the next
windows point to its continuation.  Where they point elsewhere, the next factor starts, so the
windows across a boundary are judged by themselves and no repeated word is missed.

Windows travel as packed columns, one row for each slice of texts and block.  A window that a
slice holds many times is looked up for its earliest document only; the others are copies of that
one.  So a passage that a third of all documents share adds one entry per slice to its block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.corpus import documents, staged
from tickwatch.llm.hashing import Words, mix, text_slices, windows
from tickwatch.session import ship_package
from tickwatch.util import join_small

PASSAGE_WORDS = 13
# An index block covers about this much text.
BLOCK_BYTES = 4_000_000
SLICE_BYTES = 2_000_000
BROADCAST_ROWS = 250_000


def _pack(values: np.ndarray) -> bytes:
    """64-bit values with their bytes in planes, which compress well where neighbours are alike."""
    return values.astype(np.int64, copy=False).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: list[bytes]) -> np.ndarray:
    planes = [np.frombuffer(d, dtype=np.uint8).reshape(8, -1).T for d in data]
    return np.ascontiguousarray(np.concatenate(planes)).view(np.int64).ravel() if planes else np.zeros(0, np.int64)


def _first_sources(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the smallest document with the same key and the first place there."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    low = np.repeat(np.minimum.reduceat(docs[order], starts), sizes)
    own = np.where(docs[order] == low, places[order], np.iinfo(np.int64).max)
    first = np.repeat(np.minimum.reduceat(own, starts), sizes)
    source, place = np.empty_like(low), np.empty_like(first)
    source[order], place[order] = low, first
    return source, place


def _factors(docs: np.ndarray, places: np.ndarray, sources: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (document, start, windows, source document, source start) of the factors made of matched windows."""
    order = np.lexsort((places, docs))
    rows = np.stack([docs, places, sources, first])[:, order]
    step = np.diff(rows, axis=1)
    begins = np.flatnonzero(np.append(True, (step != np.array([[0], [1], [0], [1]])).any(axis=0))[:len(docs)])
    doc, start, source, source_start = rows[:, begins]
    return np.stack([doc, start, np.diff(np.append(begins, len(docs))), source, source_start])


WINDOW_ROWS = "slice long, block int, passages binary, docs binary, places binary, factors binary"


def _windows_of(blocks: int):
    """Arrow function: each slice's windows by index block, and the factors found within the slice."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for at, texts in text_slices(batch["text"], SLICE_BYTES):
                words, own = Words(texts), ids[at:at + len(texts)].astype(np.int64)
                counts = np.maximum(np.diff(words.starts) - PASSAGE_WORDS + 1, 0)
                if not counts.sum():
                    continue
                docs = np.repeat(own, counts)
                places = np.arange(len(docs)) - np.repeat(np.cumsum(counts) - counts, counts)
                passages = windows(words.hashes, PASSAGE_WORDS)[np.repeat(words.starts[:-1], counts) + places]
                sources, first = _first_sources(passages, docs, places)
                copied = docs > sources
                factors = _factors(*(v[copied] for v in (docs, places, sources, first)))
                passages, docs, places = passages[~copied], docs[~copied], places[~copied]
                block = (passages % np.uint64(blocks)).astype(np.int64)
                order = np.argsort(block, kind="stable")
                ends = np.searchsorted(block[order], np.arange(blocks + 1))
                used = np.flatnonzero(np.diff(ends)).tolist()
                columns = [[_pack(v[order[ends[b]:ends[b + 1]]]) for b in used] for v in (passages.view(np.int64), docs, places)]
                # the same slice has the same name when a lost task runs again
                name = int(mix(np.add.reduce(mix(own.view(np.uint64) + np.arange(len(own), dtype=np.uint64)), keepdims=True)).view(np.int64)[0])
                yield pa.record_batch([pa.array([name] * len(used), pa.int64()), pa.array(used, pa.int32()),
                                       *[pa.array(c, pa.binary()) for c in columns],
                                       pa.array([_pack(factors.ravel())] + [None] * (len(used) - 1), pa.binary())],
                                      names=["slice", "block", "passages", "docs", "places", "factors"])
    return split


def _look_up(rows: pa.Table) -> pa.Table:
    """Looks all windows of a block up in its index; keeps, by slice, those that an earlier document holds."""
    parts = [rows[c].to_pylist() for c in ("passages", "docs", "places")]
    sizes = np.array([len(p) // 8 for p in parts[0]])
    passages, docs, places = map(_unpack, parts)
    sources, first = _first_sources(passages, docs, places)
    ends = np.cumsum(sizes)
    found = [np.flatnonzero(docs[a:b] > sources[a:b]) + a for a, b in zip(ends - sizes, ends)]
    matches = [_pack(np.stack([v[i] for v in (docs, places, sources, first)]).ravel()) for i in found]
    kept = pa.array([bool(len(i)) or f.is_valid for i, f in zip(found, rows["factors"])], pa.bool_())
    return pa.table({"slice": rows["slice"], "matches": pa.array(matches, pa.binary()), "factors": rows["factors"]}).filter(kept)


def _parse(rows: pa.Table) -> pa.Table:
    """The factors of a slice's documents, a row for each document that has any."""
    matches = [_unpack([m]).reshape(4, -1) for m in rows["matches"].to_pylist()]
    within = [_unpack([f]).reshape(5, -1) for f in rows["factors"].to_pylist() if f is not None]
    factors = np.concatenate([_factors(*np.concatenate(matches, axis=1)), *within], axis=1)
    factors = factors[:, np.lexsort((factors[1], factors[0]))]
    docs, begins = np.unique(factors[0], return_index=True)
    offsets = pa.array(np.append(begins, factors.shape[1]), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in
             (factors[1], factors[1] + factors[2] + PASSAGE_WORDS - 1, factors[3], factors[4])]
    return pa.table([pa.array(docs), *lists], names=["doc_id", "starts", "ends", "sources", "source_starts"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id with its factors: the word spans starts[i]:ends[i] that repeat document sources[i] from
    its word source_starts[i] on.  Spans are in order and may overlap."""
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES + 1)
    return (texts.mapInArrow(_windows_of(blocks), WINDOW_ROWS)
            .groupBy("block").applyInArrow(_look_up, "slice long, matches binary, factors binary")
            .groupBy("slice").applyInArrow(_parse, "doc_id long, starts array<long>, ends array<long>, sources array<long>, source_starts array<long>"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, kept text, n_words and n_removed for every row (doc_id, text).

    A word goes if any window of PASSAGE_WORDS words around it also occurs in a document with a
    smaller doc_id.  The kept words are joined by single blanks.  A null text has no words, and
    a row without doc_id is kept whole and is no reference for others.  Rows that repeat a doc_id
    should hold the same text: what is repeated in one of them is removed from all.
    """
    ship_package(docs.sparkSession)
    found = repeated_spans(docs).select("doc_id", F.arrays_zip("starts", "ends").alias("spans"))
    spans = staged(found.groupBy("doc_id").agg(F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"))
                   .select("doc_id", "spans.starts", "spans.ends"), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, starts, ends in zip(*(batch[c].to_pylist() for c in ("text", "starts", "ends"))):
                words = (text or "").encode().split()
                left, at = [], 0
                for start, end in zip(starts or (), ends or ()):
                    left += words[at:start]
                    at = max(at, end)
                left += words[at:]
                kept.append(b" ".join(left).decode())
                counts.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.record_batch([batch["doc_id"], pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                  names=["doc_id", "text", "n_words", "n_removed"])

    joined = join_small(docs.select("doc_id", "text"), spans, "doc_id", "left", BROADCAST_ROWS)
    return joined.select("doc_id", "text", "starts", "ends").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every stored document and a digest of what is left without repeated passages."""
    left = without_repeated_passages(documents(spark, folder, "doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
