"""Parquet tables partitioned by year, month and day, with atomic multi-partition overwrites.

New partitions are first written to a hidden staging directory (the *draft*). A single manifest write then commits
them, along with any partitions to clear. They are published to their final location only after the commit, and are
read from staging until then. A crash therefore leaves either the old data or the new, and the next writer completes
any pending publish.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import extract, lit, make_date
from pyspark.sql.types import IntegerType, StructField, StructType

from stopwise.functions.clock import Day, as_date, in_date_range
from stopwise.sources.files import (
    COMPACT_PARQUET_OPTIONS,
    exists,
    repartition_for_write,
    literal,
    resolve_hadoop_path,
    glob_paths,
    move,
    to_uri,
)
from stopwise.sources.manifest import Manifest

DAY_PARTITIONS = ["year", "month", "day"]

# The partition value Spark uses for rows with a null date.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class DayEntry(NamedTuple):
    """Manifest entry for a partition: its latest ``commit``, whether it is ``empty``, and its ``source`` metadata."""

    commit: int
    empty: bool
    source: Any


class BucketSpec(NamedTuple):
    """Bucketing layout with ``count`` sorted hash buckets per day, so grouping by ``keys`` needs no shuffle."""

    count: int
    keys: Sequence[str]
    order: Sequence[str]


def with_day_partitions(schema: StructType) -> StructType:
    """Return ``schema`` with the year, month and day partition columns appended."""
    return StructType(
        [*schema.fields, *(StructField(part, IntegerType()) for part in DAY_PARTITIONS)]
    )


class DailyTable:
    """A table at ``path``, partitioned by ``service_date``. Concurrent writers are not supported.

    Between commits, any reader can treat it as plain partitioned Parquet. The schema is stored with each commit, so
    ``schema`` is only required to read a table with no commits. ``buckets`` is ignored after the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._manifest = Manifest(spark, f"{path}/_manifest")
        state = self._manifest.read()
        self.schema = schema or (
            StructType.fromJson(state["schema"]) if state else None
        )
        if state:
            self.buckets = state["buckets"] and BucketSpec(*state["buckets"])
        else:
            self.buckets = None if _list_partition_days(spark, path) else buckets

    def entries(self) -> dict[date | None, DayEntry]:
        """Return the manifest entry for every committed day, including empty days."""
        return _parse_day_entries(self._manifest.read())

    def outdated(self, sources: Mapping[date | None, Any]) -> list[date | None]:
        """Return the days in ``sources`` that were never committed or whose source has changed."""
        entries = self.entries()
        return [
            day
            for day, source in sources.items()
            if day not in entries or entries[day].source != source
        ]

    def holds(self, day: Day | None) -> bool:
        """Return whether the partition directory for ``day`` exists."""
        return exists(self.spark, f"{self.path}/{_folder(day)}")

    def read(
        self,
        start: Day | None = None,
        end: Day | None = None,
        days: Iterable[Day | None] | None = None,
    ) -> DataFrame:
        """Read committed rows for dates in both the range and ``days``. All other partitions are pruned."""
        state = self._manifest.read()
        partition_date = make_date(*DAY_PARTITIONS)
        days = None if days is None else [as_date(day) for day in days]
        if state.get("draft"):
            staging_path = f"{self.path}/{state['draft']}"
            empty_days = {
                day for day, entry in _parse_day_entries(state).items() if entry.empty
            }
            published_days = (
                _list_partition_days(self.spark, self.path)
                - _list_partition_days(self.spark, staging_path)
                - empty_days
            )
            df = self._scan(
                self.path,
                published_days if days is None else published_days.intersection(days),
            )
            df = df.union(self._scan(staging_path, days))
        elif self.buckets and state:
            df = self.spark.table(self._registered(self.path)).filter(
                lit(True) if days is None else partition_date.isin(days)
            )
        else:
            df = self._scan(self.path, days)
        return df.filter(in_date_range(partition_date, start, end)).drop(
            *DAY_PARTITIONS
        )

    def replace(
        self,
        rows: DataFrame,
        days: Iterable[Day | None] = (),
        sources: Mapping[date | None, Any] | None = None,
        regroup: bool = True,
    ) -> None:
        """Overwrite the partitions in ``rows`` and clear any other ``days``. ``rows`` may read from this table."""
        staged_write = StagedWrite(self)
        staged_write.add(rows, regroup)
        staged_write.commit(days, sources)

    def _commit(
        self, draft: str, days: Iterable[Day | None], sources: Mapping[date | None, Any]
    ) -> None:
        state = self._manifest.read()
        staged_days = _list_partition_days(self.spark, f"{self.path}/{draft}")
        commit_id = state.get("commit", 0) + 1
        entries = state.get("days", {})
        for day in staged_days.union(map(as_date, days)):
            entries[_folder(day)] = DayEntry(
                commit_id, day not in staged_days, sources.get(day)
            )
        layout = {"schema": self.schema.jsonValue(), "buckets": self.buckets}
        self._manifest.write(
            {"commit": commit_id, "draft": draft, "days": entries, **layout}
        )
        self._publish()

    def _publish(self) -> None:
        """Publish the last commit's pending partitions to their final location. Every step is idempotent."""
        state = self._manifest.read()
        if not state.get("draft"):
            return
        staging_path = f"{self.path}/{state['draft']}"
        for day in _list_partition_days(self.spark, staging_path):
            if not self.holds(day):
                move(
                    self.spark,
                    f"{staging_path}/{_folder(day)}",
                    f"{self.path}/{_folder(day)}",
                )
        if _list_partition_days(self.spark, staging_path):
            self._write(self._scan(staging_path), self.path, overwrite=True)
        for day, entry in _parse_day_entries(state).items():
            if entry.commit == state["commit"] and entry.empty and self.holds(day):
                empty_writer = (
                    self._scan(staging_path, [])
                    .write.partitionBy("day")
                    .option("partitionOverwriteMode", "static")
                )
                empty_writer.parquet(f"{self.path}/{_folder(day)}", mode="overwrite")
        self._manifest.write(state | {"draft": None})

    def _scan(self, root: str, days: Iterable[date | None] | None = None) -> DataFrame:
        paths = [root] if days is None else [f"{root}/{_folder(day)}" for day in days]
        schema = (
            with_day_partitions(self.schema)
            if self.schema
            else self.spark.read.parquet(literal(root)).schema
        )
        if existing_paths := [
            literal(path) for path in paths if exists(self.spark, path)
        ]:
            return (
                self.spark.read.schema(schema)
                .option("basePath", root)
                .parquet(*existing_paths)
                .select(schema.names)
            )
        return self.spark.createDataFrame([], schema).limit(0)

    def _write(self, df: DataFrame, root: str, overwrite: bool) -> None:
        if self.buckets:
            # Spark skips this shuffle if the data already has the same partitioning.
            bucketed_df = df.repartition(self.buckets.count, *self.buckets.keys)
            bucketed_df.write.insertInto(self._registered(root), overwrite)
        else:
            writer = df.write.partitionBy(*DAY_PARTITIONS).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.options(**COMPACT_PARQUET_OPTIONS).parquet(
                root, mode="overwrite" if overwrite else "append"
            )

    def _registered(self, root: str) -> str:
        """Register ``root`` as an external table and return its name. Spark only reads bucketing from the catalog."""
        table_name, (num_buckets, bucket_cols, sort_cols) = (
            self._catalog_name(root),
            self.buckets,
        )
        options = ", ".join(
            f"'{option}' '{value}'" for option, value in COMPACT_PARQUET_OPTIONS.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({with_day_partitions(self.schema).toNullable().toDDL()}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic', {options}) "
            f"PARTITIONED BY ({', '.join(DAY_PARTITIONS)}) "
            f"CLUSTERED BY ({', '.join(bucket_cols)}) SORTED BY ({', '.join(sort_cols)}) INTO {num_buckets} BUCKETS LOCATION :root",
            {"root": to_uri(self.spark, root, encoded=False)},
        )
        if exists(self.spark, root):
            self.spark.catalog.recoverPartitions(table_name)
        return table_name

    def _catalog_name(self, root: str) -> str:
        identity = (
            to_uri(self.spark, root),
            self.schema.simpleString(),
            self.buckets.count,
        )
        return f"stopwise_{hashlib.sha256(repr(identity).encode()).hexdigest()[:24]}"


class StagedWrite:
    """Staged partitions for ``table``, invisible to readers until committed."""

    def __init__(self, table: DailyTable) -> None:
        table._publish()
        self._table = table
        self._name = f"_drafts/{uuid.uuid4().hex}"
        self._path = f"{table.path}/{self._name}"

    def add(self, rows: DataFrame, regroup: bool = True) -> None:
        """Stage ``rows``. With ``regroup=False``, skip rebalancing, so each task writes a file per day in its input."""
        table = self._table
        table.schema = rows.schema
        dated_df = rows.withColumns(
            {part: extract(lit(part), "service_date") for part in DAY_PARTITIONS}
        )
        output_df = (
            repartition_for_write(dated_df, DAY_PARTITIONS)
            if regroup and not table.buckets
            else dated_df
        )
        table._write(output_df, self._path, overwrite=False)
        if table.buckets:
            table.spark.sql(f"DROP TABLE {table._catalog_name(self._path)}")

    def days(self) -> set[date | None]:
        """Return the dates of the staged partitions."""
        return _list_partition_days(self._table.spark, self._path)

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return self._table._scan(self._path).drop(*DAY_PARTITIONS)

    def commit(
        self,
        days: Iterable[Day | None] = (),
        sources: Mapping[date | None, Any] | None = None,
    ) -> None:
        """Commit the staged partitions and clear any other ``days``. ``sources`` maps days to any JSON metadata."""
        self._table._commit(self._name, days, sources or {})
        filesystem, staging_path = resolve_hadoop_path(self._table.spark, self._path)
        filesystem.delete(staging_path, True)


def _parse_day_entries(state: dict) -> dict[date | None, DayEntry]:
    return {
        _parse_partition_date(folder): DayEntry(*entry)
        for folder, entry in state.get("days", {}).items()
    }


def _list_partition_days(spark: SparkSession, root: str) -> set[date | None]:
    return set(
        map(
            _parse_partition_date,
            glob_paths(spark, f"{literal(root)}/year=*/month=*/day=*"),
        )
    )


def _folder(day: Day | None) -> str:
    return "/".join(
        f"{part}={getattr(as_date(day), part, _NULL_PARTITION_VALUE)}"
        for part in DAY_PARTITIONS
    )


def _parse_partition_date(folder: str) -> date | None:
    values = [segment.partition("=")[2] for segment in folder.split("/")[-3:]]
    return None if _NULL_PARTITION_VALUE in values else date(*map(int, values))
