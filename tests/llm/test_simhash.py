"""SimHash fingerprints and classes against brute force."""

import numpy as np
import xxhash

from tickwatch.llm import simhash
from tests.llm import sample


def _fingerprint(text):
    w = sample.words("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _classes(prints):
    """prints: (doc_id, fingerprint) pairs; labels sink to the smallest id in reach."""
    label = {i: i for i, _ in prints}
    links = [(a, b) for a, x in prints for b, y in prints if (x ^ y).bit_count() <= 3]
    for _ in prints:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_fingerprints_and_classes_equal_brute_force(spark):
    rows = sample.rows()
    rows += [(1000 + i, r[1].replace(" ", "  ") + f" {i}", None, None, "") for i, r in enumerate(rows) if r[1] and len(r[1]) > 400]
    prints = [(r[0], _fingerprint(r[1])) for r in rows]
    label = _classes(prints)
    got = {tuple(r) for r in simhash.fingerprint_classes(sample.frame(spark, rows)).collect()}
    assert got == {(i, f"{x:016x}", label[i]) for i, x in prints}
    assert len(set(label.values())) < len(rows)


def test_links_connect_all_close_fingerprints(spark):
    rnd = np.random.default_rng(5)
    seeds = rnd.integers(0, 2**64, 60, dtype=np.uint64)
    near = [int(s) ^ sum(1 << int(b) for b in rnd.choice(64, size, replace=False)) for s in seeds for size in (1, 2, 3, 4, 6)]
    prints = sorted({int(s) for s in seeds} | set(near) | {0, 2**64 - 1, 7, 15})
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    links = simhash.close_links(spark.createDataFrame([(signed(x),) for x in prints], "fingerprint long")).collect()
    ids = {signed(x): i for i, x in enumerate(prints)}
    found = {i: i for i in ids.values()}
    for _ in prints:
        for a, b in links:
            found[ids[a]] = found[ids[b]] = min(found[ids[a]], found[ids[b]])
    assert found == _classes(list(enumerate(prints)))


def test_large_group_gives_few_links():
    group = np.arange(4096, dtype=np.uint64)[np.bitwise_count(np.arange(4096, dtype=np.uint64)) <= 3]
    links = [simhash.spanning_links(*pairs) for pairs in simhash.close_pairs(group, group)]
    a, b = simhash.spanning_links(np.concatenate([x for x, _ in links]), np.concatenate([y for _, y in links]))
    assert len(a) == len(group) - 1 and set(b) == {0}


def test_odd_tables(spark):
    assert simhash.fingerprint_classes(sample.frame(spark, [])).count() == 0
    odd = [(None, "a b c d", None, None, None), (4, "a b c d", None, None, None), (4, "a b c d", None, None, None), (9, None, None, None, None),
           (8, " ", None, None, None)]
    got = simhash.fingerprint_classes(sample.frame(spark, odd)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got if r.doc_id) == [(4, 4), (4, 4), (8, 8), (9, 8)]
    assert [r.component_id for r in got if not r.doc_id] == [None]
