"""Ranked search against plain scoring of every document for every item."""

import math
import re
from collections import Counter

from tickwatch.llm import lexical_search
from tests.llm import sample

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items):
    counted = [(doc, Counter(_terms(text))) for doc, text in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * f + 1))) for t, f in held.items()}
    found = set()
    for item, text in items:
        scores = []
        for doc, c in counted:
            norm = 100 - 25 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * norm)) for t in _terms(text) if t in c)
            if score:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:20], 1)}
    return found


def _items(spark, rows):
    return spark.createDataFrame(rows, "item_id string, text string")


def test_results_equal_plain_scoring(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUCKET", 7)
    monkeypatch.setattr(lexical_search, "QUERY_CHARACTERS", 300)
    docs = [(r[0], r[1]) for r in sample.rows()]
    long = [t for _, t in docs if t and len(t) > 100]
    items = [(f"i{k}", t[10:90 + 40 * k]) for k, t in enumerate(long[:12])]
    items += [("twice", "word " + long[3][:60] * 2), ("odd", "漢字 É é ü"), ("none", None), ("blank", " .,"), ("unknown", "qqqqq")]
    got = lexical_search.best_documents(sample.frame(spark), _items(spark, items))
    assert set(map(tuple, got.collect())) == plain_search(docs, items)


def test_empty_tables_repeated_rows_and_missing_ids(spark):
    item = _items(spark, [("a", "red fox")])
    assert lexical_search.best_documents(sample.frame(spark, []), item).count() == 0
    assert lexical_search.best_documents(sample.frame(spark), _items(spark, [])).count() == 0
    rows = [(5, "a red fox", None, None, None), (5, "a red fox", None, None, None), (None, "a red fox", None, None, None),
            (2, "blue sky over", None, None, None)]
    got = lexical_search.best_documents(sample.frame(spark, rows), item).orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in got] == [(1, None), (2, 5), (3, 5)]
