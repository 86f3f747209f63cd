"""Replaces personal data and secrets by keyed surrogates of the same kind and format.

A surrogate is a keyed hash of the entity, laid out like the entity: digits stay digits,
letters keep their case, separators stay.  So an entity has the same surrogate wherever it
occurs and in whichever format, without any lookup.  Different entities that would get the
same surrogate, or one that is itself an entity of the corpus, are hashed again; only those
few are joined back to the texts.  All of it is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.corpus import documents, staged
from tickwatch.util import join_small

# Forms of address, by the gender they tell.
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "господин")
FEMALE_TITLES = ("Mrs", "Ms", "Frau", "Madame", "Señora", "госпожа")
# Given names that surrogates use, by gender and script.
GIVEN_NAMES = {
    ("male", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Karim", "Leon", "Marco"),
    ("female", "latin"): ("Alba", "Berta", "Clara", "Diana", "Elena", "Flora", "Greta", "Helen", "Irene", "Julia", "Laura", "Marta"),
    ("male", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Захар", "Игорь"),
    ("female", "cyrillic"): ("Алла", "Вера", "Галина", "Дарья", "Елена", "Зоя", "Инна", "Лидия"),
}
# Syllables of surrogate family names, one for each hexadecimal digit.
SYLLABLES = {
    "latin": ("ba", "co", "de", "fi", "ga", "ho", "ju", "ke", "li", "mo", "na", "pe", "ri", "so", "tu", "ve"),
    "cyrillic": ("ба", "во", "ге", "ди", "жа", "зо", "ку", "ле", "ми", "но", "па", "ре", "си", "то", "фу", "хе"),
}

_EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+(?<=\.[A-Za-z]{2,24})"
_ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)"
# What common access keys begin with; surrogates keep it.
_KEY_START = r"(?:sk-|pk-|[sr]k_(?:live|test)_|gh[opsur]_|github_pat_|glpat-|xox[abeprs]-|AKIA|ASIA|AIza|eyJ)"
_KEY = rf"(?<![A-Za-z0-9]){_KEY_START}[A-Za-z0-9_.-]{{15,}}(?<=[A-Za-z0-9_-])"
_SECRET = (r"(?<![A-Za-z0-9])(?:(?=[A-Fa-f]*\d)(?=\d*[A-Fa-f])[A-Fa-f0-9]{32,}"
           r"|(?=[A-Za-z]*\d)(?=[a-z0-9]*[A-Z])(?=[A-Z0-9]*[a-z])[A-Za-z0-9]{32,})(?![A-Za-z0-9])")
_CARD = r"(?<![\w])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w])"
# Groupings of North America, France and Spain, a German area code and number, any other number
# with a country code, and ten digits without separators.
_PHONE = "(?:" + "|".join((
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}",
    r"(?<![\w+])(?:\+33[ .-]?(?:\(0\)[ .-]?)?|0)[1-9](?:[ .-]?\d{2}){4}",
    r"(?<![\w+])(?:\+34[ .-]?)?[6-9]\d{2}(?:[ .-]\d{3}[ .-]\d{3}|(?:[ .-]\d{2}){3})",
    r"(?<![\w+])0\d{2,4}[ /-]\d{5,8}",
    r"(?<![\w+])\+\d{1,3}(?:[ .()/-]{1,2}\d{1,5}){0,2}[ .()/-]{1,2}\d{5,10}",
    r"(?<![\w+])\+\d{1,3}(?:[ .()/-]{1,2}\d{1,4})?(?:[ .()/-]{1,2}\d{2,4}){2,5}",
    r"(?<![\w+])\+\d{8,15}",
    r"(?<![\w+.])[2-9]\d{9}")) + r")(?![\w])"
_NAME = rf"(?<!\p{{L}})(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?(?!\p{{L}})"
ENTITY = "|".join((_EMAIL, _KEY, _SECRET, _ADDRESS, _CARD, _PHONE, _NAME))


def _kind(entity: Column) -> Column:
    digits = F.length(F.regexp_replace(entity, "[^0-9]", ""))
    return (F.when(F.contains(entity, F.lit("@")), "email").when(entity.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "address")
            .when(entity.rlike(f"^(?:{_KEY_START}[A-Za-z0-9_.-]{{15,}}|[A-Za-z0-9]{{32,}})$"), "secret").when(entity.rlike(r"^\p{L}"), "name")
            .when((digits >= 13) & ~entity.startswith("+"), "card").otherwise("phone"))


def _person(entity: Column) -> Column:
    return F.regexp_replace(entity, r"^\p{L}+\.? ", "")


def _identity(entity: Column, kind: Column) -> Column:
    """What all mentions of one entity have in common."""
    plain = (F.when(kind.isin("phone", "card"), F.regexp_replace(entity, "[^0-9]", ""))
             .when(kind == "name", F.lower(_person(entity))).otherwise(F.lower(entity)))
    return F.concat(kind, F.lit(":"), plain)


def _pick(values: tuple[str, ...], code: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(code, F.lit(len(values))) + 1).cast("int"))


def _surrogates(mentions: Column, attempts: Column, key: str) -> Column:
    """The replacements of an array of mentions.

    `attempts` maps the identity of an entity to how often it met a taken surrogate; null or a
    missing identity count as 0.  Each step binds its result, so that no later one repeats it.
    """
    kinds = F.transform(mentions, lambda e: F.struct(e.alias("entity"), _kind(e).alias("kind")))
    known = F.transform(kinds, lambda x: F.struct(x.entity.alias("entity"), x.kind.alias("kind"), _identity(x.entity, x.kind).alias("identity")))

    def code(x: Column) -> Column:
        attempt = F.coalesce(F.element_at(attempts, x.identity), F.lit(0)).cast("string")
        return F.sha2(F.concat_ws("\n", F.lit(key), attempt, x.identity), 256)

    coded = F.transform(known, lambda x: F.struct(x.entity.alias("entity"), x.kind.alias("kind"), code(x).alias("code")))
    return F.transform(coded, lambda x: _surrogate(x.entity, x.kind, x.code))


def _surrogate(entity: Column, kind: Column, code: Column) -> Column:
    number = lambda i: F.conv(F.substring(code, i, 6), 16, 10).cast("long")

    def same_format(text: Column, letters: str) -> Column:
        def new(old: Column, i: Column) -> Column:
            digit = F.substring(code, F.pmod(i, F.lit(64)) + 1, F.lit(1))
            letter = F.translate(digit, "0123456789abcdef", letters)
            return (F.when(old.rlike("[0-9]"), F.translate(digit, "abcdef", "395071"))
                    .when(old == F.lower(old), letter).otherwise(F.upper(letter)))
        between = F.split(text, "[A-Za-z0-9]", -1)
        changed = F.transform(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]"), F.lit(0)), new)
        return F.array_join(F.zip_with(between, changed, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    top = F.regexp_extract(entity, r"\.[A-Za-z]+$", 0)
    email = F.concat(same_format(F.substring(entity, F.lit(1), F.length(entity) - F.length(top)), "bcdfghjklmnprstv"), top)
    address = F.concat_ws(".", *[(F.pmod(number(6 * i + 1), F.lit(254)) + 1).cast("string") for i in range(4)])
    country = F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .(-])", 0)
    phone = F.concat(country, same_format(F.substring(entity, F.length(country) + 1, F.length(entity)), "abcdefabcdefabcd"))
    start = F.regexp_extract(entity, f"^{_KEY_START}", 0)
    return (F.when(kind == "email", email).when(kind == "address", address).when(kind == "phone", phone)
            .when(kind == "name", _new_name(entity, code, number)).otherwise(F.concat(start, same_format(F.substring(entity, F.length(start) + 1, F.length(entity)), "abcdefabcdefabcd"))))


def _new_name(entity: Column, code: Column, number) -> Column:
    title = F.regexp_extract(entity, r"^\p{L}+\.? ", 0)
    male = F.regexp_replace(title, r"[. ]", "").isin(*MALE_TITLES)
    cyrillic = _person(entity).rlike(r"\p{IsCyrillic}")
    given = F.when(male & cyrillic, _pick(GIVEN_NAMES["male", "cyrillic"], number(1)))
    given = given.when(cyrillic, _pick(GIVEN_NAMES["female", "cyrillic"], number(1)))
    given = given.when(male, _pick(GIVEN_NAMES["male", "latin"], number(1))).otherwise(_pick(GIVEN_NAMES["female", "latin"], number(1)))
    part = lambda script, i: _pick(SYLLABLES[script], number(7 + 6 * i))
    family = F.initcap(F.when(cyrillic, F.concat(*[part("cyrillic", i) for i in range(4)]))
                       .otherwise(F.concat(*[part("latin", i) for i in range(4)])))
    return F.concat(title, F.when(F.contains(_person(entity), F.lit(" ")), F.concat(given, F.lit(" "))).otherwise(""), family)


def _may_hold_entities(text: Column) -> Column:
    titled = F.lit(False)
    for title in MALE_TITLES + FEMALE_TITLES:
        titled = titled | F.contains(text, F.lit(title))
    return text.rlike("[0-9@]") | titled


def _taken_surrogates(found: DataFrame, key: str) -> DataFrame:
    """identity and attempt (over 0) of the entities whose first surrogates were taken.

    An entity keeps its surrogate if no other one of an earlier attempt, or else of an
    earlier identity, has the same, and if it is not an entity of the corpus itself.
    """
    entities = staged(found.groupBy("identity").agg(F.min("entity").alias("entity")).withColumn("attempt", F.lit(0)), "entities")
    originals = entities.select(F.col("identity").alias("new"), F.lit(True).alias("original"))
    while True:
        new = F.element_at(_surrogates(F.array("entity"), F.create_map("identity", "attempt"), key), 1)
        # Written before it is read many times over: the planner would repeat the whole expression.
        renamed = staged(entities.withColumn("new", new), "surrogates")
        named = renamed.withColumn("new", _identity(F.col("new"), _kind(F.col("new"))))
        first = named.groupBy("new").agg(F.min(F.struct("attempt", "identity")).alias("first"))
        judged = named.join(first, "new").join(originals, "new", "left")
        again = F.col("original").isNotNull() | (F.col("first.identity") != F.col("identity"))
        judged = staged(judged.select("identity", "entity", (F.col("attempt") + again.cast("int")).alias("attempt"),
                                      again.alias("again")), "entities")
        entities = judged.drop("again")
        if judged.where("again").isEmpty():
            return entities.where("attempt > 0").select("identity", "attempt")


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """The rows of `docs`, all columns, with each entity in `text` replaced by its surrogate.

    Finds e-mail and IP addresses, phone and card numbers, access keys and other secrets, and names behind
    a form of address.  Texts without any stay as they are, null texts stay null.  The same
    key gives the same surrogates for the same corpus.
    """
    spark = docs.sparkSession
    mentions = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    found = staged(docs.where(_may_hold_entities(F.col("text"))).select(F.xxhash64("text").alias("text_key"), F.explode(mentions).alias("entity"))
                   .select("text_key", "entity", _identity(F.col("entity"), _kind(F.col("entity"))).alias("identity")), "mentions")
    repeated = (found.join(_taken_surrogates(found, key), "identity").groupBy("text_key")
                .agg(F.map_from_entries(F.collect_set(F.struct("identity", "attempt"))).alias("attempts")))
    columns = docs.columns
    whole = docs.select(F.struct(*columns).alias("row"), F.xxhash64("text").alias("text_key"))
    joined = join_small(whole, repeated, "text_key", "left")
    text = F.col("row.text")

    replaced = F.array_join(F.zip_with(
        F.split(text, ENTITY, -1), _surrogates(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), F.col("attempts"), key),
        lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    text = F.when(_may_hold_entities(text), replaced).otherwise(text)
    return joined.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in columns])


def pseudonymous_documents(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """All stored documents with surrogates for personal data; real corpora need a secret key."""
    return replace_entities(documents(spark, folder), key)
