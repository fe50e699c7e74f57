"""Catalog table registration and parameterized SQL queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopwise.sources.daily import DAY_PARTITIONS, with_day_partitions


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType | None = None
) -> None:
    """Register ``write_partitioned`` output as an external table. Call again to discover new partitions.

    Dropping an external table does not delete its files. If ``schema`` is omitted, it is inferred from the files.
    """
    if not spark.catalog.tableExists(name):
        table_schema = (
            with_day_partitions(schema) if schema else spark.read.parquet(path).schema
        )
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({table_schema.toNullable().toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(DAY_PARTITIONS)}) LOCATION :path",
            {"name": name, "path": path},
        )
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame] | None = None,
    **parameters: object,
) -> DataFrame:
    """Register ``tables`` as temp views and run ``query`` with its ``:name`` markers bound to ``parameters``."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, parameters)
