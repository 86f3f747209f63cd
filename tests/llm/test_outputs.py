"""URL verdicts, archives and packed sequences: exact rules and round trips."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tickwatch.llm import packing, tokens, url_filter, web_archive
from tests.llm import sample


def test_url_rules(spark):
    urls = {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://Example.COM/en/a?b": ("example.com", "/en/a", "example.com/en/", "block"),
            "x://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"), "http://a.net/x.com/": ("a.net", "/x.com/", None, "allow"),
            "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"), "http://com": ("com", "", None, "allow"),
            "http://spam-x.org/": ("spam-x.org", "/", None, "block"), "http://n.net/es/" + "z" * 5000: ("n.net", "/es/" + "z" * 5000, "net/es/", "block")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    assert {r[0]: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()} == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_many_globs_at_once():
    patterns = ["*.a?c/**x", "**/end", "plain"] + [f"*{i}/**" for i in range(60)]
    found = url_filter.GlobAutomaton(patterns).matches([b"w.abc/1/x", b"w.a/c/x", b"q/end", b"plain", b"h57/", b""])
    assert [[patterns[j] for j in np.flatnonzero(row)] for row in found] == [["*.a?c/**x"], [], ["**/end"], ["plain"], ["*7/**", "*57/**"], []]


def test_loser_tree_merges_like_a_sort():
    rnd = random.Random(2)
    for n in range(9):
        runs = [sorted(rnd.choices(range(30), k=rnd.randint(0, 9))) for _ in range(n)]
        assert list(web_archive.LoserTree(runs, lambda x: x)) == sorted(sum(runs, []))


def test_archive_round_trip(spark):
    big = "é" * 600 + "WARC/1.1\r\n\r\n"
    rows = [(1, "http://b.org/", big), (5, "http://a.org/%41\n", big), (3, None, big), (4, "http://a.org/", None), (6, "http://a.org/", "small"), (7, "http://c.org/", "small")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = web_archive.capture_history(pages, F.lit("2026-01-01T00:00:00Z")).orderBy("segment", "place").collect()
    original = {r[0]: r for r in rows}
    for r in got:
        payload = (original[r.page_id][2] or "").encode()
        assert (r.url, r.payload_bytes, r.payload_digest) == (original[r.page_id][1], len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 5) if r.page_id in (1, 3) else ("response", None))
    assert len(got) == 6 and [r.url_key for r in got] == sorted(r.url_key for r in got)
    assert web_archive.capture_history(pages.limit(0), F.lit("2026-01-01T00:00:00Z")).count() == 0


def test_packed_sequences_hold_every_token_once(spark):
    docs = sample.frame(spark)
    pieces = packing.pack_documents(docs, with_ids=True).toPandas()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(str(tokens.tokenizer_file()))
    for doc, text, *_ in sample.rows():
        own = pieces[pieces.doc_id == doc].sort_values("piece")
        assert np.concatenate(own.ids.to_list()).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_configurations_cover_the_histogram():
    rnd = random.Random(4)
    histogram = {rnd.randint(1, 100): rnd.randint(1, 500) for _ in range(40)}
    held = {}
    plan = packing.configurations(histogram, 100)
    for lengths, times in plan:
        assert sum(lengths) <= 100 and times > 0
        for size in lengths:
            held[size] = held.get(size, 0) + times
    least = max(sum(s * n for s, n in histogram.items()) / 100, sum(n for s, n in histogram.items() if s > 50))
    assert held == histogram and sum(t for _, t in plan) <= 1.05 * least


def test_a_long_piece_without_filler_does_not_spoil_the_plan():
    histogram = {2088: 6000, 1104: 6000, 1064: 6000, 944: 12000}
    assert sum(n for _, n in packing.configurations(histogram)) == 9000
    assert sum(n for _, n in packing.configurations({**histogram, 4000: 1})) == 9001
