"""Near-duplicate classes and repeated passages against brute force."""

from itertools import combinations

import numpy as np

from tickwatch.llm.components import connected_components
from tickwatch.llm.repeated_passages import without_repeated_passages
from tickwatch.llm.similarity_join import BUCKETS, _all_pairs, prefixes, similarity_classes
from tests.llm import sample


def _shingles(text):
    w = sample.words("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()


def _classes(rows):
    sets, label = {r[0]: _shingles(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    linked = [(a, b) for a, b in combinations(sets, 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return {(i, len(sets[i]), label[i]) for i in sets}


def test_classes_equal_brute_force(spark):
    assert set(map(tuple, similarity_classes(sample.frame(spark)).collect())) == _classes(sample.rows())


def test_chain_of_copies_is_one_class(spark):
    w = [f"w{i}" for i in range(60)]  # each text drops the next first word, so only near ones are similar
    rows = [(i, " ".join(w[i:] + [f"v{j}" for j in range(i)]), "en", "web", "") for i in range(12)]
    assert set(map(tuple, similarity_classes(sample.frame(spark, rows)).collect())) == _classes(rows)


def test_pairs_that_meet_by_chance_are_not_listed(spark):
    shingles = {1: [5, 6, 7], 2: [5, 6, 7], 3: [5, 8], 8: [6, 70, 134], 9: [6, 70, 134]}  # the last two share one mark
    rows = [(s, doc, 100, place, 2, doc) for doc, own in shingles.items() for place, s in enumerate(own)]
    postings = spark.createDataFrame(rows, "shingle long, doc_id long, n long, place long, extra long, component long")
    found = sorted((r.x_doc_id, r.y_doc_id, r.shingle) for r in _all_pairs(postings).collect())
    assert found == [(1, 2, 5), (1, 2, 6), (1, 2, 7), (8, 9, 6), (8, 9, 70), (8, 9, 134)]


def test_empty_table_and_missing_ids(spark):
    assert similarity_classes(sample.frame(spark, [])).count() == 0
    odd = [(None, "a b c d e f", None, None, None), (4, "a b c d e f", None, None, None), (4, "a b c d e f", None, None, None)]
    assert sorted(map(str, similarity_classes(sample.frame(spark, odd)).toPandas().component_id)) == ["4.0", "4.0", "nan"]
    assert without_repeated_passages(sample.frame(spark, [])).count() == 0
    assert without_repeated_passages(sample.frame(spark, odd)).count() == 3


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 95)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90}


def test_repeated_passages_equal_brute_force(spark):
    seen, want = {}, set()
    for doc, text, *_ in sample.rows():
        w = sample.words(text)
        runs = [tuple(w[i:i + 13]) for i in range(len(w) - 12)]
        gone = {j for i, run in enumerate(runs) if seen.get(run, doc) < doc for j in range(i, i + 13)}
        for run in runs:
            seen.setdefault(run, doc)
        want.add((doc, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    got = set(map(tuple, without_repeated_passages(sample.frame(spark)).collect()))
    assert got == want and any(r[3] for r in want)


def test_equal_texts_read_together_are_searched_once(spark):
    docs = sample.frame(spark, [(i, "a b c d e f g h", None, None, None) for i in (9, 3, 5)]).coalesce(1)
    found = prefixes(docs, spark.sparkContext.broadcast(np.zeros(BUCKETS, dtype=np.int64))).collect()
    assert found and {r.doc_id for r in found} == {3} and len({r.shingle for r in found}) == len(found)
