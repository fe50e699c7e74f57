"""PageRank and its variants, implemented as a fixed number of join-and-aggregate iterations.

Scores start at ``1 - damping`` and are not normalised. A vertex with no outgoing edges does not
redistribute its score, and one with no incoming edges keeps its initial score (Brin and Page, 1998).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    try_divide,
    zeroifnull,
)

from stopwise.operators.ordering import with_group_totals
from stopwise.workspace import IterationCheckpoint, materialize

ITERATIONS = 20
DAMPING = 0.85

_ITERATIONS_PER_JOB = 10


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute the PageRank ``score`` of each vertex. Parallel edges are deduplicated and self-loops are kept."""
    transitions = _with_out_degree(edges).withColumn("share", 1 / col("out_degree"))
    return _run_iterations(vertices, transitions, (), iterations, damping)


def article_rank(
    vertices: DataFrame,
    edges: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute the ArticleRank ``score`` of each vertex (Li and Willett, 2009).

    This is PageRank with the mean out-degree added to each divisor, which reduces the influence of low-degree vertices.
    """
    edges_with_degree = _with_out_degree(edges)
    mean_degree = try_divide(
        edges_with_degree.agg(count("*")).scalar(), vertices.agg(count("*")).scalar()
    )
    transitions = edges_with_degree.withColumn(
        "share", 1 / (col("out_degree") + mean_degree)
    )
    return _run_iterations(vertices, transitions, (), iterations, damping)


def temporal_pagerank(
    edges: DataFrame,
    slice_columns: Sequence[str],
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute weighted PageRank for many graphs at once, each identified by ``slice_columns``.

    A vertex distributes its score in proportion to the ``weight`` of its outgoing edges. The vertices
    of a slice are the endpoints of its edges. ``edges`` is read several times.
    """
    vertices = edges.select(
        *slice_columns, explode(array("src", "dst")).alias("id")
    ).distinct()
    edges_with_totals = with_group_totals(
        edges, [*slice_columns, "src"], out_weight=F.sum("weight")
    )
    transitions = edges_with_totals.withColumn(
        "share", try_divide("weight", "out_weight")
    )
    return _run_iterations(vertices, transitions, slice_columns, iterations, damping)


def propagate_scores(
    scores: DataFrame, transitions: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Run one iteration, propagating ``scores`` (node, score) along ``transitions`` (node, receiver, share).

    Scores are the hash join build side: with one small row per node, they partition evenly. No sort is needed, and
    iterations in the same job reuse a single shuffle of the transitions.
    """
    new_score = (1 - damping + damping * F.sum(col("score") * col("share"))).alias(
        "score"
    )
    # Spark would infer the receiver null check for every iteration but the last, which would then need its own shuffle.
    transitions = transitions.filter(
        col("node").isNotNull() & col("receiver").isNotNull()
    )
    return (
        scores.hint("shuffle_hash")
        .join(transitions, "node")
        .groupBy(col("receiver").alias("node"))
        .agg(new_score)
    )


def _with_out_degree(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges.select("src", "dst").distinct(), ["src"], out_degree=count("*")
    )


def _run_first_iteration(
    vertices: DataFrame,
    transitions: DataFrame,
    slice_columns: Sequence[str],
    damping: float,
) -> DataFrame:
    """Compute scores after one iteration. Initial scores are uniform, so skip the score lookup and vertex indexing."""
    vertex_keys = [*slice_columns, "id"]
    vertices = vertices.select(*vertex_keys)
    edges = transitions.join(
        vertices.toDF(*slice_columns, "src"), [*slice_columns, "src"]
    )
    contributions = (
        edges.groupBy(*slice_columns, "dst")
        .agg(F.sum((1 - damping) * col("share")))
        .toDF(*vertex_keys, "received")
    )
    score = 1 - damping + damping * zeroifnull("received")
    return vertices.join(contributions, vertex_keys, "left").select(
        *vertex_keys, score.alias("score")
    )


def _run_iterations(
    vertices: DataFrame,
    transitions: DataFrame,
    slice_columns: Sequence[str],
    iterations: int,
    damping: float,
) -> DataFrame:
    """Iterate using an integer surrogate key per (slice, id). Edges with a missing endpoint are dropped."""
    if iterations == 1:
        return _run_first_iteration(vertices, transitions, slice_columns, damping)
    vertex_keys = [*slice_columns, "id"]
    vertex_index = materialize(
        vertices.select(*vertex_keys, monotonically_increasing_id().alias("node")),
        "rank-nodes",
    )
    edges = (
        transitions.join(
            vertex_index.toDF(*slice_columns, "src", "node"), [*slice_columns, "src"]
        )
        .join(
            vertex_index.toDF(*slice_columns, "dst", "receiver"),
            [*slice_columns, "dst"],
        )
        .select("node", "receiver", "share")
    )
    # Zero-weight self-loops keep every vertex in the result without an outer join per iteration.
    edges = materialize(
        edges.union(vertex_index.select("node", "node", lit(0.0))), "rank-links"
    )

    checkpoint = IterationCheckpoint("rank")
    scores = vertex_index.select("node", lit(1 - damping).alias("score"))
    for iteration in range(1, iterations + 1):
        scores = propagate_scores(scores, edges, damping)
        if iteration % _ITERATIONS_PER_JOB == 0 or iteration == iterations:
            scores = checkpoint.save(scores)
    return vertex_index.join(scores, "node").select(*vertex_keys, "score")
