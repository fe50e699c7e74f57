"""Union-find on DataFrames. A forest is stored as (doc_id, parent) rows, and each tree's root is its smallest id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, xxhash64

from stopwise.llm.tables import salted_join
from stopwise.workspace import IterationCheckpoint, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the (one, other) edge list to the root of its connected component. Roots have no row.

    Each iteration attaches every root to its smallest adjacent root. The number of roots that still have edges
    at least halves every two iterations, so even a long chain converges quickly.
    """
    forests = []
    while True:
        endpoints = [
            greatest("one", "other").alias("one"),
            least("one", "other").alias("other"),
        ]
        edges = materialize(
            edges.filter(col("one") != col("other")).select(endpoints).distinct(),
            "links",
        )
        if forests and edges.isEmpty():
            return (
                forests[0]
                if len(forests) == 1
                else compress(reduce(DataFrame.union, forests))
            )
        forest = compress(
            edges.groupBy(col("one").alias("doc_id")).agg(
                F.min("other").alias("parent")
            )
        )
        forests.append(forest)
        # Replacing endpoints with roots makes many edges identical, so salt by the original endpoints to avoid skew.
        edges = edges.withColumn("link", xxhash64("one", "other"))
        for endpoint in ("one", "other"):
            joined_df = salted_join(
                edges, forest.toDF(endpoint, "root"), endpoint, "link", "left"
            )
            edges = joined_df.withColumn(endpoint, coalesce("root", endpoint)).drop(
                "root"
            )


def compress(forest: DataFrame) -> DataFrame:
    """Apply path compression so that every node points directly to its root. Each iteration halves path lengths."""
    checkpoint = IterationCheckpoint("forest")
    forest = checkpoint.save(forest)
    while True:
        joined_df = salted_join(
            forest, forest.toDF("parent", "above"), "parent", "doc_id", "left"
        )
        checkpointed_df = checkpoint.save(
            joined_df.select(
                "doc_id", coalesce("above", "parent").alias("parent"), "above"
            )
        )
        forest = checkpointed_df.drop("above")
        if checkpointed_df.filter(col("above").isNotNull()).isEmpty():
            return forest
