"""Finds benchmark passages inside documents, also slightly edited ones.

Both sides are compared as their lower-cased letters and digits, so case, punctuation and
spacing do not matter.  By the q-gram lemma, a passage of m characters with at most k edits
still shares m - q + 1 - k q of its q-grams with the original, all near one diagonal.  Shared
q-grams are therefore counted in overlapping bands of diagonals, and only bands that reach
the bound are aligned.  This is done for whole items and for overlapping regions of them, so
that a copied part of an item is found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tickwatch.llm.corpus import documents
from tickwatch.llm.hashing import text_slices, windows
from tickwatch.session import ship_package
from tickwatch.sources.tables import read_table

GRAM = 12
EDIT_SHARE = 0.05
EXACT_CHARACTERS = 40        # shorter items must occur without edits; those under GRAM would be found in any text
REGION = 60                  # letters and digits, about 12 words
REGION_STEP = 10             # so any copied REGION + REGION_STEP - 1 letters and digits hold a whole region
REGION_EDITS = int(REGION * EDIT_SHARE)
BLOCK_CHARACTERS = 2_000_000  # benchmark text that is searched for in one pass over the documents
SLICE_BYTES = 500_000        # document text that is searched at once; takes about 25 times as much memory

_DROPPED = bytes(b for b in range(128) if not chr(b).isalnum())
_CODES = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)
_FILTER_BITS = 22


def _plain(texts: pa.Array) -> list[bytes]:
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")).cast(pa.large_binary())
    return [t.translate(None, _DROPPED) for t in lowered.to_pylist()]


class PassageIndex:
    """q-grams of a block of benchmark items, by hash."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = _plain(pa.array([t for _, t in items], pa.string()))
        kept = [(i, t) for (i, _), t in zip(items, texts) if len(t) >= GRAM]
        self.ids = [i for i, _ in kept]
        self.texts = [np.frombuffer(t, dtype=np.uint8) for _, t in kept]
        self.sizes = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.edits = np.where(self.sizes < EXACT_CHARACTERS, 0, self.sizes * EDIT_SHARE).astype(np.int64)
        grams = [windows(_CODES[t], GRAM) for t in self.texts]
        hashes = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.filter = np.zeros(2**_FILTER_BITS, dtype=bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, texts: list[bytes]) -> list[tuple[int, int, int]]:
        """(text, item, edits) for each item found in a text, whole or in part, with its fewest edits.

        The edits are those of the whole item, or else of the region with the fewest.
        """
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        grams = windows(_CODES[data], GRAM)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.hashes, grams[at], side=s) for s in ("left", "right"))
        times = high - low
        at, first = np.repeat(at, times), np.repeat(low, times)
        entry = first + np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
        text = np.searchsorted(ends, at, side="right")
        inside = at + GRAM <= ends[text]
        text, item, place, at = text[inside], self.item[entry[inside]], self.place[entry[inside]], at[inside]
        if not len(at):
            return []
        # too few shared q-grams anywhere in the text rule out the item and all its regions
        _, pair, shared = np.unique(text * len(self.ids) + item, return_inverse=True, return_counts=True)
        enough = shared[pair] >= np.minimum(_bound(self.sizes, self.edits)[item], _bound(REGION, REGION_EDITS))
        text, item, place, diagonal = text[enough], item[enough], place[enough], (at - place)[enough]

        found = self._matches(data, ends, text, item, np.zeros_like(item), diagonal, self.sizes, self.edits)
        whole = np.isin(text * len(self.ids) + item, [t * len(self.ids) + i for t, i in found])
        text, item, place, diagonal = text[~whole], item[~whole], place[~whole], diagonal[~whole]
        parts = []
        for back in range((REGION - GRAM) // REGION_STEP + 1):
            start = (place // REGION_STEP - back) * REGION_STEP
            holds = (start >= 0) & (place - start <= REGION - GRAM) & (start + REGION <= self.sizes[item])
            parts.append(np.stack([text, item, start, diagonal])[:, holds])
        same = np.ones_like(self.sizes)
        found |= self._matches(data, ends, *np.concatenate(parts, axis=1), same * REGION, same * REGION_EDITS)
        return [(t, i, e) for (t, i), e in found.items()]

    def found_in(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """The same for a column of texts of any size, null for none, slice by slice."""
        return [(first + t, i, e) for first, part in text_slices(texts, SLICE_BYTES)
                for t, i, e in self.search(_plain(part.cast(pa.large_string())))]

    def _matches(self, data: np.ndarray, ends: np.ndarray, text: np.ndarray, item: np.ndarray, part: np.ndarray, diagonal: np.ndarray,
                 sizes: np.ndarray, edits: np.ndarray) -> dict[tuple[int, int], int]:
        """Fewest edits by (text, item), from shared q-grams of the parts that start at `part` and have the item's `sizes` and `edits`."""
        shift = self.sizes.max(initial=0)  # makes diagonals positive
        keys = [np.stack([text, item, part, np.maximum(0, (diagonal + shift) // (edits[item] + 1) - lower)]) for lower in (0, 1)]
        bands, counts = np.unique(np.concatenate(keys, axis=1), axis=1, return_counts=True)
        text, item, part, band = bands[:, counts >= _bound(sizes, edits)[bands[1]]]
        fewest: dict[tuple[int, int], int] = {}
        if len(text):
            start = band * (edits[item] + 1) - shift + part
            cost = self._align(data, np.append(0, ends)[text], ends[text], item, part, start, sizes[item], edits[item])
            for t, i, e in zip(text.tolist(), item.tolist(), cost.tolist()):
                if e <= edits[i]:
                    fewest[t, i] = min(e, fewest.get((t, i), e))
        return fewest

    def _align(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray, item: np.ndarray, part: np.ndarray, start: np.ndarray,
               sizes: np.ndarray, slack: np.ndarray) -> np.ndarray:
        """Fewest edits between each part of an item and a passage that starts within two band widths of `start`.

        All candidates advance together, one item character at a time; column d of `cost` stands
        for the diagonal start - slack + d.
        """
        span = np.arange(int(4 * slack.max() + 3))
        usable = span[None, :] <= (4 * slack + 2)[:, None]
        far = np.int64(1 << 30)
        cost = np.where(usable, 0, far)
        result = np.full(len(item), far)
        characters = np.zeros((len(item), int(sizes.max())), dtype=np.uint8)
        for row, (i, a, n) in enumerate(zip(item.tolist(), part.tolist(), sizes.tolist())):
            characters[row, :n] = self.texts[i][a:a + n]
        for place in range(characters.shape[1]):
            where = (start - slack + place)[:, None] + span
            differs = data[np.clip(where, 0, len(data) - 1)] != characters[:, place, None]
            outside = (where < begin[:, None]) | (where >= end[:, None])
            moved = cost + np.where(outside, 1, differs)
            moved[:, :-1] = np.minimum(moved[:, :-1], cost[:, 1:] + 1)
            cost = np.where(usable, np.minimum.accumulate(moved - span, axis=1) + span, far)
            done = sizes == place + 1
            result[done] = cost[done].min(axis=1)
        return result


def _bound(size, edits):
    """Least number of q-grams that a passage of `size` characters shares with its edited copy."""
    return np.maximum(1, size - GRAM + 1 - edits * GRAM)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """Indexes of at most about BLOCK_CHARACTERS characters of items each, whatever the benchmark's size."""
    items, size = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        items.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARACTERS:
            yield PassageIndex(items)
            items, size = [], 0
    if items:
        yield PassageIndex(items)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and edits for each benchmark item (item_id, text) found in a document.

    An item counts as found if at most EDIT_SHARE of its letters and digits differ, or of those
    of one of its regions; items under EXACT_CHARACTERS letters and digits must occur unedited.
    Null and empty texts match nothing, items under GRAM letters and digits are not searched
    for, and repeated rows are reported each for itself.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind, item_kind = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {kind}, item_id {item_kind}, edits int"
    found = spark.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = shared.value.found_in(batch["text"])
                yield pa.record_batch([
                    batch["doc_id"].take(pa.array([t for t, _, _ in matches], pa.int64())),
                    pa.array([shared.value.ids[i] for _, i, _ in matches], pa.int64()).cast(schema_item),
                    pa.array([e for _, _, e in matches], pa.int32())], names=["doc_id", "item_id", "edits"])

        schema_item = pa.int64() if item_kind == "bigint" else pa.int32()
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, whose text holds no benchmark item and no region of one."""
    spark = docs.sparkSession
    ship_package(spark)
    for block in benchmark_blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[t for t, _, _ in shared.value.found_in(batch["text"])]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document that holds a stored benchmark item, with the item."""
    return contaminated_documents(documents(spark, folder, "doc_id", "text"), read_table(spark, folder, "benchmark"))
