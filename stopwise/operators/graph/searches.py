"""Batched shortest-path searches from many sources, over a graph partitioned into tiles (contiguous vertex ranges)."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sort_array,
    struct,
)

from stopwise.operators.graph.supersteps import MAIL, until_quiet
from stopwise.operators.graph.tile_search import MESSAGE_FIELDS, OFFER, forward_step
from stopwise.workspace import IterationCheckpoint, materialize

# A task holds one tile's edges (32 bytes each), plus one message per source in its batch and tile boundary crossing.
TILE_SIZE = 262_144
SOURCES_PER_BATCH = 2048
MESSAGES_PER_TASK = 500_000

# Edges are replicated for every batch, so limit how many batches a small set of sources is split into.
_TARGET_BATCH_COUNT = 32
_MIN_BATCH_SIZE = 63


def build_edge_tiles(links: DataFrame, tile_size: int) -> DataFrame:
    """Materialize one row per ``tile``, with its vertices' outgoing edges as ``links`` (tail, head, length, chain)."""
    by_tile = links.groupBy(floor(col("tail") / tile_size).alias("tile"))
    return materialize(
        by_tile.agg(sort_array(collect_list(struct(*links.columns))).alias("links")),
        "tiles",
    )


def choose_batch_size(tiles: DataFrame, tile_size: int, sources: int, most: int) -> int:
    """Choose the number of sources per batch, capped by ``most`` and by message volume at the largest tile boundary."""
    edge_heads = tiles.select("tile", explode("links.head").alias("head"))
    crossings = (
        edge_heads.withColumn("peer", floor(col("head") / tile_size))
        .filter("peer != tile")
        .distinct()
    )
    boundary_sizes = (
        crossings.select(explode(array("tile", "peer")).alias("tile"))
        .groupBy("tile")
        .count()
    )
    max_boundary_size = boundary_sizes.agg(F.max("count")).first()[0] or 1
    target_batch_size = max(_MIN_BATCH_SIZE, math.ceil(sources / _TARGET_BATCH_COUNT))
    return max(1, min(most, target_batch_size, MESSAGES_PER_TASK // max_boundary_size))


def as_unit_length_edges(links: DataFrame) -> DataFrame:
    """Convert edges (tail, head) to the ``build_edge_tiles`` input schema, with unit length and no chain contraction."""
    return links.select(
        "tail", "head", lit(1).cast("long").alias("length"), col("tail").alias("chain")
    )


def search_from(
    sources: DataFrame, tiles: DataFrame, tile_size: int, state: IterationCheckpoint
) -> DataFrame:
    """Search from all ``sources`` (batch, vertex, weight) and return the final state per batch and tile."""
    tile = floor(col("vertex") / tile_size)
    integer_fields = (
        lit(OFFER),
        col("vertex"),
        col("weight"),
        col("vertex"),
        tile,
        lit(0),
    )
    values = *(column.cast("long") for column in integer_fields), lit(1.0)
    message = struct(
        *(value.alias(name) for name, value in zip(MESSAGE_FIELDS, values, strict=True))
    )
    initial_messages = sources.select("batch", tile, lit(MAIL), array(message)).toDF(
        "batch", "tile", "role", "messages"
    )

    def run_forward_step(table: pa.Table) -> pa.Table:
        return forward_step(tile_size, table)

    return until_quiet(initial_messages, tiles, run_forward_step, state)
