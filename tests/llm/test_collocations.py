"""Collocations against plain counting of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tickwatch.llm import collocations
from tests.llm import sample

PARTS = re.compile("[.,;:!?\n-\r]")
WORD = re.compile("[^ \t]+")


def plain_collocations(rows, results=2000):
    """rows: (text, lang) pairs."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in PARTS.split(low):
            words = WORD.findall(piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        n = sum(times for phrase, times in f.items() if len(phrase) == 1)
        candidates = {p: times for p, times in f.items() if len(p) > 1 and times >= 100}
        contained = {p[i:j] for p, times in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                     if j - i < len(p) and times >= f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in contained:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:results], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


def _rows():
    rnd = random.Random(3)
    common = ["New", "york", "der", "von", "é", "x|y", "漢字", "a"]
    rare = [f"w{i}" for i in range(3000)]
    phrases = ["new york stock exchange", "a a a a a a", "Von der Leyen, said", "once upon a time there was", "é é; é é"]
    rows = []
    for i in range(600):
        parts = [rnd.choice(phrases) if rnd.random() < 0.5 else " ".join(rnd.choices(common + rare, [40] * 8 + [1] * 3000, k=6)) for _ in range(8)]
        rows.append((i, rnd.choice([" ", "\t", ". ", "\r\n"]).join(parts), ("en", "en", "de", None)[i % 4], None, None))
    return rows + [(1, None, "en", None, None), (1, "", None, None, None), (2, " .,", "fr", None, None)]


def test_phrases_equal_plain_counting(spark):
    rows = _rows()
    got = sorted(map(tuple, collocations.collocations(sample.frame(spark, rows)).collect()))
    assert got == sorted(plain_collocations([(r[1], r[2]) for r in rows]))
    assert {r[0] for r in got} == {"de", "en", "und"} and "new york stock exchange" in {r[2] for r in got}


def test_empty_table(spark):
    assert collocations.collocations(sample.frame(spark, [])).count() == 0


def test_united_automata_weigh_as_much_as_all_phrases():
    rnd = np.random.default_rng(1)
    rows = rnd.integers(0, 4, (3000, collocations.MAX_WORDS)).astype(np.uint64)
    parts = [collocations.Automaton.build(rows[i::3], np.ones(1000, dtype=np.int64)) for i in range(3)]
    whole = collocations.Automaton.union(parts)
    for size in range(1, collocations.MAX_WORDS + 1):
        counted = Counter(map(tuple, rows[:, :size].tolist()))
        assert dict(zip(map(tuple, whole.phrases(size).tolist()), whole.weights[size - 1].tolist())) == counted
