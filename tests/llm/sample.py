"""Made-up documents for the corpus tests: copies, shared passages, odd rows and a column that is not the jobs' own."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows():
    rnd = random.Random(7)
    vocabulary = ["".join(rnd.choices("abdeilnorstu", k=rnd.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    passage = prose(40)
    texts = [prose(rnd.randint(20, 120)) for _ in range(40)]
    texts += [f"{prose(15)} {passage}\n{prose(9)}" for _ in range(8)]
    texts += [texts[0], texts[0].upper(), texts[1] + " end", texts[2].replace(" ", "\t\n"), prose(13), prose(4)]
    texts += [texts[3] + " " + prose(2), None, "", " \n ", "é\u00a0ü 漢字", "... !!", "x" * 50_000, prose(12_000)]
    return [(i * 3, t, ("en", "de", None)[i % 3], "web", "kept") for i, t in enumerate(texts)]


def frame(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
