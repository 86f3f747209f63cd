"""Quality, language, benchmark leaks, surrogates and pseudo-likelihood on small made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickwatch.llm import decontamination, language_id, pseudo_likelihood, quality, surrogates
from tickwatch.llm.hashing import Words
from tests.llm import sample


def test_quality_statistics_equal_brute_force(spark):
    odd = [(900, "a b c d e f g h x a b c d e f g h\nsame\n \nsame #$|", None, "web", ""), (900, None, None, None, None)]
    want = set()
    for doc, text, *_ in sample.rows() + odd:
        w, lines = sample.words(text), [x for x in (text or "").split("\n") if sample.words(x)]
        runs = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        repeated = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 8)} if len(runs) < 5000 else set()
        want.add((doc, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)))
    judged = quality.judge_documents(sample.frame(spark, sample.rows() + odd)).collect()
    assert {tuple(r)[:6] for r in judged} == want
    assert all(r.kept is not None and r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in judged)


def test_symbol_junk_is_an_outlier_and_prose_is_not(spark):
    good = [r for r in sample.rows() if 20 <= len(sample.words(r[1])) < 1000]
    junk = [(1000 + i, " ".join(w + "$$$" for w in r[1].split()), r[2], "web", "") for i, r in enumerate(good[:5])]
    kept = {r.doc_id for r in quality.judge_documents(sample.frame(spark, good + junk)).where("kept").collect()}
    assert kept == {r[0] for r in good}
    assert quality.judge_documents(sample.frame(spark, [])).count() == 0


def test_words_said_many_times_in_a_row_are_outliers(spark):
    good = [r for r in sample.rows() if 20 <= len(sample.words(r[1])) < 1000]
    # made-up texts that repeat each word or one of two lines
    junk = [(1000 + i, " ".join(w for w in r[1].split() for _ in range(5 + i % 4)), r[2], "web", "") for i, r in enumerate(good[:6])]
    junk += [(2000 + i, "\n".join([r[1].split()[0], " ".join(r[1].split())] + [r[1].split()[0]] * 9), r[2], "web", "") for i, r in enumerate(good[6:9])]
    kept = {r.doc_id for r in quality.judge_documents(sample.frame(spark, good + junk)).where("kept").collect()}
    assert kept == {r[0] for r in good}


def test_small_sources_are_judged_by_their_language(spark):
    good = [r for r in sample.rows() if 20 <= len(sample.words(r[1])) < 1000]
    texts = [(i, r[1], "en", "web", "") for i, r in enumerate(good)]
    alone = lambda i, text, lang: (1000 + i, text, lang, f"site{i}", "")
    symbols = " ".join(w + "$$$" for w in good[0][1].split())  # made-up junk
    rows = texts + [alone(0, good[1][1], "en"), alone(1, symbols, "en"), alone(2, good[2][1], "xx"), alone(3, symbols, None)]
    kept = {r.doc_id for r in quality.judge_documents(sample.frame(spark, rows)).where("kept").collect()}
    assert kept == {r[0] for r in texts} | {1000, 1002}


def _language(rnd, syllables):
    return " ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 3))) for _ in range(60))


def test_languages_of_unseen_texts(spark):
    rnd = random.Random(3)
    made = {"aa": ["tion", "the", "ing", "er"], "bb": ["ción", "ado", "que", "os"], "cc": ["sch", "ung", "keit", "über"]}
    learn = [(i, _language(rnd, made[l]), l, None, None) for i, l in enumerate(list(made) * 30)]
    filters = language_id.learn_filters(sample.frame(spark, learn + [(999, None, "aa", None, None), (998, "x", None, None, None)]))
    new = [(i, _language(rnd, made[l]), l, None, None) for i, l in enumerate(list(made) * 10)] + [(50, None, "und", "", ""), (51, "12 !?", "und", "", "")]
    got = language_id.predict_languages(sample.frame(spark, new), filters).collect()
    assert len(got) == 32 and all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got)
    nothing = language_id.learn_filters(sample.frame(spark, []))
    assert {r.lang_pred for r in language_id.predict_languages(sample.frame(spark, new), nothing).collect()} == {"und"}


def test_benchmark_items_are_found_with_few_edits_or_in_part(spark):
    rnd = random.Random(5)
    item = " ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(30))
    edited = item.replace(item[40:43], "zz", 1)
    half = item[:90]
    rows = [(1, f"Before. {item.upper()}!! after", None, None, None), (2, f"x {edited} y", None, None, None), (3, half, None, None, None),
            (4, None, None, None, None), (5, "", None, None, None), (1, item.replace(" ", " | "), None, None, None)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    docs = sample.frame(spark, rows)
    found = sorted((r.doc_id, r.item_id, r.edits > 0) for r in decontamination.contaminated_documents(docs, benchmark).collect())
    assert found == [(1, 7, False), (1, 7, False), (2, 7, True), (3, 7, False)]
    clean = decontamination.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [4, 5]
    assert decontamination.contaminated_documents(docs, benchmark.limit(0)).count() == 0


def test_every_copied_part_and_short_items_are_found():
    rnd = random.Random(6)
    item = "".join(rnd.choices("abcdefgh", k=300))
    index = decontamination.PassageIndex([(1, item), (2, "Name the largest moon of Saturn")])
    for start in range(0, 232, 7):
        assert index.search([b"x" * 50, f"yy{item[start:start + 69]}zz".encode()]) == [(1, 0, 0)], start
    assert index.search([item[:40].encode(), b"qnamethelargestmoonofsaturntitan", b"namethelargestmoonofjupiter"]) == [(1, 1, 0)]


def test_surrogates_keep_kind_and_identity(spark):
    # made-up personal data
    rows = [(1, "Mr Adam Stone, a.stone@mail.example.com, +1 (961) 555-6946", None, None, "x"), (2, "call +1 961-555-6946 or A.STONE@mail.example.com", None, None, None),
            (3, None, None, None, None), (4, "plain prose", None, None, None), (None, "10.2.3.4 and 4111 1111 1111 1111", None, None, None)]
    docs = sample.frame(spark, rows)
    new = {r.doc_id: r.text for r in surrogates.replace_entities(docs, "key").collect()}
    for entity in ("Stone", "stone@", "STONE@", "555-6946", "10.2.3.4", "4111"):
        assert not any(entity in (t or "") for t in new.values()), entity
    phones = [re.sub(r"\D", "", re.search(r"\+1.*?-\d{4}", new[i])[0]) for i in (1, 2)]
    mails = [re.search(r"\S+@[^\s,]+", new[i])[0].lower() for i in (1, 2)]
    assert phones[0] == phones[1] and mails[0] == mails[1] and new[1].startswith("Mr ")
    assert new[3] is None and new[4] == "plain prose" and re.fullmatch(r"(\d+\.){3}\d+ and (\d{4} ?){4}", new[None])


def test_phone_groupings_and_key_formats_are_replaced(spark):
    # made-up numbers and keys
    phones = ["+33 6 12 34 56 78", "06 12 34 56 78", "+34 612 345 678", "+49 30 12345678", "030 12345678", "5551234567", "+1 961-555-6946"]
    keys = ["ghp_" + "a1B2c3D4e5" * 3, "AKIA" + "Q7W8E9R0T1Y2U3I4", "sk-" + "Zx9Yw8Vu7T" * 3, "Ab3" * 12]
    rows = [(i, f"see {entity} 2 times.", None, None, None) for i, entity in enumerate(phones + keys)]
    new = {r.doc_id: r.text for r in surrogates.replace_entities(sample.frame(spark, rows), "key").collect()}
    for i, entity in enumerate(phones + keys):
        shape = "".join("[0-9]" if c.isdigit() else "[A-Za-z]" if c.isalpha() else re.escape(c) for c in entity)
        assert entity not in new[i] and re.fullmatch(f"see {shape} 2 times\\.", new[i]), (entity, new[i])


def test_different_entities_get_different_surrogates(spark):
    people = [(i, f"Mrs {chr(65 + i % 26)}{'abcdefghij'[i // 26 % 10]}{'klmnopqrst'[i // 260]}", None, None, None) for i in range(2000)]
    new = surrogates.replace_entities(sample.frame(spark, people), "key").select(F.lower("text")).distinct().count()
    assert new == len({p[1].lower() for p in people})


def test_pseudo_likelihood_prefers_the_corpus_order(spark):
    rnd = random.Random(1)
    ordered = [(i, "one two three four five six " * 40, None, None, None) for i in range(60)]
    shuffled = " ".join(rnd.sample(ordered[0][1].split(), 240))
    docs = sample.frame(spark, ordered + [(100, shuffled, None, None, None), (101, None, None, None, None), (102, "", None, None, None)])
    got = {r.doc_id: r for r in pseudo_likelihood.score(docs, pseudo_likelihood.train(docs)).collect()}
    assert got[0].per_word > got[100].per_word and got[0].n_words == 240
    assert got[101].log_likelihood == 0 and got[102].per_word is None
    assert np.isclose(got[0].log_likelihood, got[1].log_likelihood)


def test_pseudo_likelihood_tells_words_of_one_shape_apart(spark):
    common = [f"{a}{b}{c}ing" for a in "bcdfghklmn" for b in "aeiou" for c in "klmnprst"]
    rnd = random.Random(2)
    docs = [(i, " ".join(rnd.choices(common, k=100)), None, None, None) for i in range(200)]
    # made-up words of the same length and ending as the others
    odd = [(900, " ".join(common[:40]), None, None, None), (901, " ".join(f"x{w[1:]}" for w in common[:40]), None, None, None)]
    frame = sample.frame(spark, docs + odd)
    model = pseudo_likelihood.train(frame)
    got = {r.doc_id: r.per_word for r in pseudo_likelihood.score(frame, model).collect()}
    assert got[900] > got[901] + 2
    # the same scores when no count travels with the network and all are joined
    model.network.common, model.network.common_log = model.network.common[:0], model.network.common_log[:0]
    joined = {r.doc_id: r.per_word for r in pseudo_likelihood.score(frame, model).collect()}
    assert all(np.isclose(joined[i], got[i]) for i in got)


def test_pseudo_likelihood_classes_grow_with_the_vocabulary(spark):
    sizes = []
    for n in (100, 40_000):
        docs = sample.frame(spark, [(i, " ".join(f"w{j}" for j in range(i, n, 10)), None, None, None) for i in range(10)])
        sizes.append(len(pseudo_likelihood.initial_network(pseudo_likelihood.word_counts(docs)).class_log))
    assert sizes == [128, 256]


def test_pseudo_likelihood_trains_on_every_word(spark, monkeypatch):
    docs = sample.frame(spark, [(i, f"one two three w{i}", None, None, None) for i in range(50)])
    network = pseudo_likelihood.initial_network(pseudo_likelihood.word_counts(docs))
    words = Words(pa.array([r.text.encode() for r in docs.collect()], pa.large_binary()))
    targets = []
    monkeypatch.setattr(network, "learn", lambda classes, around: targets.extend(classes.tolist()))
    assert network.study(words, np.random.default_rng(1)) == 200
    assert sorted(targets) == sorted(network.classes(words).tolist())
