"""Packing of tokenized documents into training sequences of a fixed length.

The documents' lengths form a small histogram, however many documents there are.  A
configuration (a multiset of lengths that fits a sequence) is a variable of a linear program
that covers the histogram with as few sequences as possible.  Multiplicative weights solve it:
every length has a price, a knapsack dynamic program finds the configurations worth most,
and lengths that these cover too rarely become dearer.  The fractional solution is rounded,
what remains is placed by best fit, and Spark then deals the documents to the planned places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.corpus import documents, staged
from tickwatch.llm.hashing import text_slices
from tickwatch.llm.tokens import tokenizer_file, word_tokens
from tickwatch.session import ship_package

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PRICE_ROUNDS = 12
LEARNING_RATE = 0.5


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenizes (doc_id, text), ends each document with END_OF_DOCUMENT and cuts it every `size` tokens.

    Returns doc_id, piece, start, length and ids_crc32, and the ids themselves if with_ids.
    A null or empty text is one piece holding the end mark only.  `tokenizer` is the text of
    a tokenizer definition.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(shared.value)
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                ids, bounds = encoder.encode(texts.to_pylist())
                rows: list[tuple] = []
                for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    own = np.append(ids[a:b], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), size)):
                        part = own[start:start + size]
                        rows.append((first + row, piece, start, len(part), zlib.crc32(part), part))
                at, piece, start, length, crc, parts = zip(*rows)
                columns = [batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()),
                           pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.record_batch(columns, names=names)

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _price(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the best value of each capacity, and the size to take there (0: leave one token)."""
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        usable = int(np.searchsorted(sizes, room, side="right"))
        best[room] = best[room - 1]
        if usable:
            worth = values[:usable] + best[room - sizes[:usable]]
            i = int(worth.argmax())
            if worth[i] > best[room]:
                best[room], take[room] = worth[i], sizes[i]
    return best, take


def _sums(sizes: list[int], capacity: int) -> int:
    """Bit n is set if some of the sizes, each as often as needed, add up to n."""
    sums = 1
    for size in sizes:
        step = size
        while step <= capacity:
            sums |= sums << step & (2 << capacity) - 1
            step *= 2
    return sums


def _filling(first: int, take: np.ndarray, capacity: int) -> tuple[int, ...]:
    """The configuration that holds `first` and is worth most beside it."""
    chosen, room = [first], capacity - first
    while room > 0:
        if take[room]:
            chosen.append(int(take[room]))
        room -= int(take[room]) or 1
    return tuple(sorted(chosen, reverse=True))


def configurations(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences), together holding the histogram exactly.

    Shorter pieces either wait until the longer ones have full configurations or do not, or best
    fit places everything.  Which needs the fewest sequences depends on the histogram, so all
    three are planned.
    """
    best_fit = sorted(_best_fit({size: n for size, n in histogram.items() if n > 0}, capacity), reverse=True)
    plans = [_plan(histogram, capacity, waits=True), _plan(histogram, capacity, waits=False), best_fit]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(histogram: dict[int, int], capacity: int, waits: bool) -> list[tuple[tuple[int, ...], int]]:
    left = {size: n for size, n in histogram.items() if n > 0}
    plan: dict[tuple[int, ...], int] = {}

    def use(lengths: tuple[int, ...], times: int) -> None:
        plan[lengths] = plan.get(lengths, 0) + times
        for size in set(lengths):
            left[size] -= times * lengths.count(size)
            if not left[size]:
                del left[size]

    if capacity in left:
        use((capacity,), left[capacity])
    price = {size: size / capacity for size in left}
    for _ in range(PRICE_ROUNDS):
        if not left:
            break
        sizes = np.array(sorted(left), dtype=np.int64)
        values = np.array([price[s] for s in sizes.tolist()])
        best, take = _price(values, sizes, capacity)
        # one fractional round: each length leads its best configuration, as often as it is demanded
        demand = np.array([left[s] for s in sizes.tolist()], dtype=float)
        found = {size: _filling(size, take, capacity) for size in sizes.tolist()}
        covered = dict.fromkeys(sizes.tolist(), 0.0)
        for size, need in zip(sizes.tolist(), demand):
            for other in found[size]:
                covered[other] += need / len(found[size])
        cover = np.array([covered[s] for s in sizes.tolist()]) / demand
        for size, factor in zip(sizes.tolist(), np.exp(-LEARNING_RATE * np.clip(cover / cover.mean() - 1, -1, 1))):
            price[size] *= float(factor)
        # rounding: whole sequences of full configurations, the longest pieces first, while their lengths last
        full = capacity - capacity // 1000
        sums = _sums(sizes.tolist(), capacity)
        for lengths in sorted(set(found.values()), key=lambda c: (-c[0], -sum(c))):
            if sum(lengths) < full:
                # other prices may still fill it, unless no lengths that are left can
                if waits and (sums >> full - lengths[0]) & ((2 << capacity - full) - 1):
                    break
                continue
            times = min(left.get(size, 0) // lengths.count(size) for size in set(lengths))
            if times:
                use(lengths, times)
    for lengths, times in _best_fit(left, capacity):
        use(lengths, times)
    return sorted(plan.items(), reverse=True)


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over a histogram: equal pieces go to equally full sequences together."""
    by_room: dict[int, dict[tuple[int, ...], int]] = {}
    for size in sorted(left, reverse=True):
        need = left[size]
        for room in sorted(r for r in by_room if r >= size):
            while need and by_room.get(room):
                lengths, times = by_room[room].popitem()
                per = min(room // size, max(1, need // times))
                used = min(times, need // per)
                if used < times:
                    by_room[room][lengths] = times - used
                fuller = by_room.setdefault(room - per * size, {})
                key = lengths + (size,) * per
                fuller[key] = fuller.get(key, 0) + used
                need -= used * per
            if not by_room.get(room):
                by_room.pop(room, None)
        per = capacity // size
        for count, times in ((per, need // per), (need % per, 1)):
            if count and times:
                opened = by_room.setdefault(capacity - count * size, {})
                opened[(size,) * count] = opened.get((size,) * count, 0) + times
    return [item for group in by_room.values() for item in group.items()]


@dataclass(frozen=True)
class Placement:
    """Turns the rank of a piece among those of its length into a sequence and an offset."""

    keys: np.ndarray       # length << 40 | first rank, ascending
    sequence: np.ndarray
    per: np.ndarray        # pieces of this length in one sequence
    offset: np.ndarray

    @classmethod
    def of(cls, plan: list[tuple[tuple[int, ...], int]]) -> Placement:
        rows, used, sequence = [], {}, 0
        for lengths, times in plan:
            offset = 0
            for size in sorted(set(lengths), reverse=True):
                per = lengths.count(size)
                rank = used.get(size, 0)
                rows.append((size << 40 | rank, sequence, per, offset))
                used[size] = rank + times * per
                offset += per * size
            sequence += times
        return cls(*np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T.copy())

    def __call__(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, length << 40 | rank, side="right") - 1
        within = rank - (self.keys[at] & ((1 << 40) - 1))
        return self.sequence[at] + within // self.per[at], self.offset[at] + within % self.per[at] * length


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, piece, length, ...) of 1 to `capacity` tokens.

    `pieces` is read more than once and should be a stored table.  Ranks among pieces of equal
    length come from counts per block, so that a very common length is spread over many tasks.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    placement = spark.sparkContext.broadcast(Placement.of(configurations(histogram, capacity)))
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocked = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    counts = blocked.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("length", "block", (F.sum("n").over(
        Window.partitionBy("length").orderBy("block")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece"))
    ranked = blocked.withColumn("within", within).join(before, ["length", "block"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        sequence, offset = placement.value(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = ranked.withColumn("place", place(F.col("length"), F.col("before") + F.col("within") - 1))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every document's pieces with their ids' checksum, sequence and offset.  See token_pieces and pack."""
    definition = tokenizer_file(tokenizer_folder).read_text(encoding="utf-8")
    return pack(staged(token_pieces(docs, definition, with_ids=with_ids), "token-pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents, packed into sequences of SEQUENCE_TOKENS tokens."""
    return pack_documents(documents(spark, folder, "doc_id", "text"))
