"""Document quality: text statistics, fixed base limits and robust outliers per language and source.

Everything here is Spark SQL expressions, so the rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.corpus import BLANKS, documents, staged, words
from tickwatch.util import join_small

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds n_words, n_distinct_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of each whole text.

    word_chars counts code points in words, n_symbols the characters of SYMBOLS, n_lines the
    lines with a word, n_dup_lines those that equal an earlier line, and n_repeat_words the
    words inside an 8-word window that occurs at least twice in the text.  All are 0 for a
    null or empty text.  Takes doc_id, lang, source and text; other columns are dropped.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    split = docs.select(
        "doc_id", "lang", "source", words(F.col("text")).alias("words"),
        F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"))
    n = F.size("words")
    hashed = split.select(
        "doc_id", "lang", "source", "n_symbols", n.cast("long").alias("n_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"), F.size("lines").cast("long").alias("n_lines"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(n >= REPEAT_WINDOW, F.transform(F.sequence(F.lit(1), n - F.lit(REPEAT_WINDOW - 1)),
                                               lambda i: F.xxhash64(F.slice("words", i, REPEAT_WINDOW))))
        .otherwise(F.array().cast("array<bigint>")).alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    by_hash = hashed.withColumn("windows", F.when(repeats, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    # neighbours in hash order that are equal mark repeated windows
    equal = F.zip_with("windows", F.slice("windows", 2, F.greatest(F.size("windows"), F.lit(1))),
                       lambda a, b: F.struct(a.i.alias("i"), F.coalesce(a.h == b.h, F.lit(False)).alias("next")))
    marked = by_hash.withColumn("windows", equal)
    both = F.zip_with("windows", F.concat(F.array(F.struct(F.lit(0).alias("i"), F.lit(False).alias("next"))), "windows"),
                      lambda a, b: F.when(a.next | b.next, a.i))
    places = marked.withColumn("windows", F.sort_array(F.filter(both, lambda i: i.isNotNull())))
    covered = F.aggregate(
        F.zip_with("windows", F.slice("windows", 2, F.greatest(F.size("windows"), F.lit(1))),
                   lambda a, b: F.least(F.lit(REPEAT_WINDOW), F.coalesce(b - a, F.lit(REPEAT_WINDOW)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("windows")


# Outlier test.  Each feature's spread counts as at least its floor, so that a feature that
# is constant among clean texts (no symbols, no repeats) does not turn every trace into an outlier.
FEATURE_FLOORS = {"x_word_length": 0.06, "x_symbols": 0.3, "x_repeats": 0.08, "x_distinct": 0.03, "x_lines": 0.08}
CORE_SHARE = 0.75        # share of a group's documents that the estimate rests on
CORE_FACTOR = 1.41       # makes the covariance of a normal sample's 75 % core unbiased, for 5 features
MAX_DISTANCE = 36.0      # squared Mahalanobis distance; a normal document exceeds it once in a million
MIN_GROUP = 30           # fewer documents are judged by all of their language, or else by the whole corpus
CONCENTRATION_STEPS = 4


def _features(stats: DataFrame) -> DataFrame:
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return stats.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT),
        "x_word_length": F.log(chars / n),
        "x_symbols": F.log1p(F.col("n_symbols") * 100 / chars),
        "x_repeats": F.col("n_repeat_words") / n,
        # by logarithms, since the plain share of distinct words falls with a text's length
        "x_distinct": F.log(F.greatest("n_distinct_words", F.lit(1))) / F.log(F.greatest("n_words", F.lit(2))),
        "x_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))})


def _grouped(features: DataFrame) -> DataFrame:
    """Adds `cohorts`: a document's source within its language, its language, and all documents."""
    named = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("-"))
    return features.withColumn("cohorts", F.array(F.concat_ws("\n", named("lang"), named("source")), named("lang"), F.lit("")))


def _judging(grouped: DataFrame) -> DataFrame:
    """For each value of `cohorts` the narrowest cohort with MIN_GROUP documents that pass the base limits."""
    counts = staged(grouped.groupBy("cohorts").agg(F.count(F.when(~F.col("base_failed"), 1)).alias("members")), "cohort-counts")
    placed = counts.select("cohorts", "members", F.posexplode("cohorts").alias("place", "cohort"))
    sizes = placed.groupBy("cohort").agg(F.sum("members").alias("size"))
    enough = (F.col("size") >= MIN_GROUP) | (F.col("cohort") == "")
    return (placed.join(sizes, "cohort").where(enough).groupBy("cohorts")
            .agg(F.min(F.struct("place", "cohort"))["cohort"].alias("cohort")))


def _pairs() -> list[tuple[str, str]]:
    names = list(FEATURE_FLOORS)
    return [(a, b) for i, a in enumerate(names) for b in names[i:]]


def _inverted(estimate: DataFrame) -> DataFrame:
    """Replaces the covariances cov_x_y by the entries inv_x_y of the inverse matrix, by sweeping one feature after the other."""
    name = {pair: f"cov_{a}_{b}" for a, b in _pairs() for pair in ((a, b), (b, a))}
    v = lambda x, y: F.col(name[x, y])
    for k in FEATURE_FLOORS:
        estimate = estimate.withColumns({
            name[x, y]: -1 / v(k, k) if x == y == k else v(x, y) / v(k, k) if k in (x, y) else v(x, y) - v(x, k) * v(y, k) / v(k, k)
            for x, y in _pairs()})
    return estimate.select("cohort", *[f"mid_{x}" for x in FEATURE_FLOORS], *[(-v(x, y)).alias(f"inv_{x}_{y}") for x, y in _pairs()])


def _distance() -> Column:
    """Squared Mahalanobis distance of a row to its cohort's centre."""
    off = {x: F.col(x) - F.col(f"mid_{x}") for x in FEATURE_FLOORS}
    return sum((off[x] * off[y] * F.col(f"inv_{x}_{y}") * (1 if x == y else 2) for x, y in _pairs()), F.lit(0.0))


def cohort_estimates(grouped: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant centre and inverse covariance of every cohort.

    Starts from medians and median deviations, then repeats concentration steps: keep the
    CORE_SHARE of documents nearest to the current estimate and estimate again from them.
    Each step lowers the determinant or leaves it.  Only per-cohort aggregates are exchanged.
    """
    floor = lambda x: F.lit(FEATURE_FLOORS[x] ** 2)
    middle = grouped.groupBy("cohort").agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"mid_{x}") for x in FEATURE_FLOORS])
    spread = join_small(grouped, staged(middle, "cohort-middles"), "cohort").groupBy("cohort").agg(
        *[F.first(f"mid_{x}").alias(f"mid_{x}") for x in FEATURE_FLOORS],
        *[F.percentile_approx(F.abs(F.col(x) - F.col(f"mid_{x}")), 0.5, 1000).alias(f"off_{x}") for x in FEATURE_FLOORS])
    estimate = staged(_inverted(spread.select("cohort", *[f"mid_{x}" for x in FEATURE_FLOORS], *[
        (F.greatest(F.pow(F.col(f"off_{x}") * 1.4826, F.lit(2.0)), floor(x)) if x == y else F.lit(0.0)).alias(f"cov_{x}_{y}")
        for x, y in _pairs()])), "cohort-start")
    for _ in range(CONCENTRATION_STEPS):
        placed = join_small(grouped, estimate, "cohort").select("cohort", *FEATURE_FLOORS, _distance().alias("distance"))
        reach = placed.groupBy("cohort").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("reach"))
        core = join_small(placed, staged(reach, "cohort-reach"), "cohort").where(F.col("distance") <= F.col("reach"))
        estimate = staged(_inverted(core.groupBy("cohort").agg(
            *[F.avg(x).alias(f"mid_{x}") for x in FEATURE_FLOORS],
            *[(F.greatest(F.var_pop(x) * CORE_FACTOR, floor(x)) if x == y else F.covar_pop(x, y) * CORE_FACTOR)
              .alias(f"cov_{x}_{y}") for x, y in _pairs()])), "cohort-estimate")
    return estimate


def judge_documents(docs: DataFrame) -> DataFrame:
    """doc_id, the text statistics, base_failed and kept for every document.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEAT_PERCENT % of the words in
    repeated windows.  The others are kept unless their word length and their shares of symbols,
    repeats, distinct words and repeated lines lie too far from the robust centre of their language and source; a null language or
    source is a value of its own.  A source with few documents is judged by its language, a rare language by all.  Rows that share a doc_id are judged each for itself.
    """
    features = staged(_grouped(_features(text_statistics(docs))), "text-statistics")
    judging = staged(_judging(features), "judging-cohorts")
    # A document belongs to up to three cohorts; only those that judge any document are estimated.
    members = features.where(~F.col("base_failed")).select(F.explode("cohorts").alias("cohort"), *FEATURE_FLOORS)
    estimate = cohort_estimates(staged(join_small(members, judging.select("cohort").distinct(), "cohort", "left_semi"), "cohort-members"))
    judged = join_small(join_small(features, judging, "cohorts"), estimate, "cohort", "left").withColumn("distance", _distance())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"), "distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every stored document."""
    return judge_documents(documents(spark, folder))
