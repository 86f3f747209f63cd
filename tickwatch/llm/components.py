"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.corpus import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b); component is the smallest id reachable.

    Each round an id takes the smallest label among its neighbours', and then that label's own
    label, so the rounds grow with the logarithm of a chain's length.  Only labels are exchanged.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    edges = staged(both, "links")
    labels = staged(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("label"))
                    .select("id", F.least("id", "label").alias("label")), "labels")
    while True:
        heard = (edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                 .agg(F.min("label").alias("heard")))
        lower = labels.join(heard, "id").select("id", F.col("label").alias("old"), F.least("label", "heard").alias("near"))
        jump = labels.select(F.col("id").alias("near"), F.col("label").alias("far"))
        moved = staged(lower.join(jump, "near").select("id", "old", F.least("near", "far").alias("label")), "labels")
        labels = moved.select("id", "label")
        if moved.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
