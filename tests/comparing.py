"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from stopwise.plans.plain_sql import PlainSql
from stopwise.sources.schemas import TABLE_SCHEMAS


class SqlResults:
    """Runs the reference SQL files against the tables in a directory and caches each result."""

    def __init__(self, data_dir: str, sql: PlainSql | None = None) -> None:
        self._sql = sql or PlainSql()
        self._database = duckdb.connect()
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self._database.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")

    def table(self, name: str) -> pa.Table:
        for step, query in self._sql.steps(name).items():
            self._database.sql(f"CREATE TABLE IF NOT EXISTS {step} AS\n{query}")
        return pa.table(self._database.sql(f"FROM {name}").arrow())

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls of {name} differ"
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"lengths of {name} differ"
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{len(mismatches)} values of {name} differ, such as {mismatches[:3]}"
            )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_keys = {
        field.name: table[field.name]
        for field in sort_fields
        if not pa.types.is_floating(field.type)
    }
    sort_keys |= {
        field.name: pc.round(table[field.name], 7)
        for field in sort_fields
        if field.name not in sort_keys
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class QueryPrefetcher:
    """Prefetches named queries in a thread pool, because small Spark jobs spend most of their time waiting."""

    def __init__(
        self,
        queries: Mapping[str, Callable[..., DataFrame]],
        spark: SparkSession,
        data_dir: str,
    ) -> None:
        def fetch(name: str) -> pa.Table:
            return queries[name](spark, data_dir).toArrow()

        self._pool = ThreadPoolExecutor(4)
        self._results = {name: self._pool.submit(fetch, name) for name in queries}

    def __getitem__(self, name: str) -> pa.Table:
        return self._results[name].result()

    def __enter__(self) -> QueryPrefetcher:
        return self

    def __exit__(self, *_: object) -> None:
        self._pool.shutdown(cancel_futures=True)


def selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct ``name`` parameter values of the selected tests in the requesting module."""
    module_items = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return list(dict.fromkeys(item.callspec.params["name"] for item in module_items))
