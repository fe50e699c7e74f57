"""Pregel-style supersteps over stateful tiles. Only tiles with incoming messages are active (Malewicz et al., 2010)."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stopwise.workspace import IterationCheckpoint, get_parallelism

# Values of the ``role`` column: message to a tile, tile state for the next superstep, final result, or static input.
MAIL, MEMORY, RESULT, FIXED = range(4)

# Independent computations run in parallel as batches over the same tiles.
_PARTITION_KEYS = ["batch", "tile"]

Step = Callable[[pa.Table], pa.Table]


def until_quiet(
    mail: DataFrame, fixed: DataFrame, step: Step, state: IterationCheckpoint
) -> DataFrame:
    """Run supersteps from the initial messages in ``mail`` until no messages remain, and return all state and results.

    ``step`` receives the messages and state of one batch and tile, plus that tile's static rows from ``fixed``, and
    returns the rows that replace them. The state of inactive tiles is neither shuffled nor recomputed.
    """
    role = col("role")
    schema = mail.schema.toNullable()
    df = state.save(
        _run_superstep(
            mail, mail.select(*_PARTITION_KEYS).distinct(), fixed, step, schema
        )
    )
    while not (mail := df.filter(role == MAIL)).isEmpty():
        active_tiles = mail.select(*_PARTITION_KEYS).distinct()
        tile_state = df.filter(role == MEMORY)
        inputs = mail.unionByName(
            tile_state.join(active_tiles, _PARTITION_KEYS, "left_semi")
        )
        unchanged = df.filter(role == RESULT).unionByName(
            tile_state.join(active_tiles, _PARTITION_KEYS, "left_anti")
        )
        df = state.save(
            unchanged.unionByName(
                _run_superstep(inputs, active_tiles, fixed, step, schema)
            )
        )
    return df


def visit(memory: DataFrame, fixed: DataFrame, step: Step, schema: str) -> DataFrame:
    """Apply ``step`` once to the converged state in ``memory`` (one row per batch and tile) and the static rows."""
    return _run_superstep(memory, memory.select(*_PARTITION_KEYS), fixed, step, schema)


def _run_superstep(
    inputs: DataFrame,
    active_tiles: DataFrame,
    fixed: DataFrame,
    step: Step,
    schema: StructType | str,
) -> DataFrame:
    inputs = inputs.unionByName(
        active_tiles.join(fixed, "tile").withColumn("role", lit(FIXED)),
        allowMissingColumns=True,
    )
    return (
        inputs.repartition(get_parallelism(inputs.sparkSession), *_PARTITION_KEYS)
        .groupBy(*_PARTITION_KEYS)
        .applyInArrow(step, schema)
    )
