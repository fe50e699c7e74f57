"""Shared helpers for building column expressions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. Columns are returned unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def filled(*columns: ColumnOrName) -> Column:
    """Return true if all the string columns are non-null and non-empty."""
    return reduce(
        and_,
        (
            as_column(column).isNotNull() & (as_column(column) != "")
            for column in columns
        ),
    )


def all_finite(*columns: ColumnOrName) -> Column:
    """Return true if every column holds a finite number (not NaN or infinity)."""
    return reduce(and_, (F.abs(column) < float("inf") for column in columns))


def nulls_last_sort_key(*names: str) -> Column:
    """Build a struct sort key that orders by the named columns, with nulls last."""
    fields = []
    for name in names:
        fields += [col(name).isNull().alias(f"no_{name}"), col(name)]
    return struct(*fields)


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown for expensive expressions used in later filters and joins.

    Catalyst inlines a projected expression into every predicate it pushes down, so a parser can end up
    running many times per row. A generator acts as a barrier because these predicates are not pushed through it.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    generator = inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
    return rows.select(*passthrough_columns, generator).select(
        *dict.fromkeys([*rows.columns, *columns])
    )
