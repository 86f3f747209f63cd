"""What the corpus jobs share: table access, scratch tables and the definition of a word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.session import scratch_path
from tickwatch.sources.tables import read_table

# Blanks between words: the ASCII white space characters.  Any other character belongs to a word.
BLANKS = " \t\n\x0b\f\r"
BLANK_PATTERN = "[\\x20\\x09-\\x0D]+"


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    table = read_table(spark, folder, "documents")
    return table.select(*columns) if columns else table


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANK_PATTERN), lambda w: w != "")


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame written once to the shared scratch folder and read back.

    Cuts the lineage: what follows neither recomputes the frame nor loses it with an executor.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
