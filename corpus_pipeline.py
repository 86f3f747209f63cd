"""The corpus pipeline: from raw documents to packed training sequences.

STAGES are applied in order; each takes (spark, docs, folder), works on all rows that the
stages before it kept, and returns a DataFrame.  All but the last return the columns of the
documents they got.  Rows without a doc_id cannot be told apart, so no stage before packing
drops them for what was decided about a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.corpus import documents, staged
from tickwatch.llm.decontamination import without_contaminated
from tickwatch.llm.packing import pack_documents
from tickwatch.llm.quality import judge_documents
from tickwatch.llm.similarity_join import BROADCAST_ROWS, similarity_classes
from tickwatch.llm.surrogates import replace_entities
from tickwatch.sources.tables import read_table
from tickwatch.util import join_small


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return join_small(docs, staged(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti", BROADCAST_ROWS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base limits and are no outliers of their language and source."""
    return _without(docs, judge_documents(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of similar documents, the one with the smallest id."""
    return _without(docs, similarity_classes(docs).where("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the stored benchmark."""
    return without_contaminated(docs, read_table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    return replace_entities(docs, key="corpus")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces with their places in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the stored documents, each result written before the next stage reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
