from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.comparing import SqlResults


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with a DST gap at midnight exposes any use of timezone-aware timestamps.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("stopwise tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a function that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
        struct = StructType.fromDDL(schema)
        records = [dict(zip(struct.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def stages_of(spark: SparkSession) -> Callable[[Callable[[], object]], list]:
    """Return a function that runs an action and collects Spark's metrics for each of its stages."""
    sc = spark.sparkContext

    def collect_stage_metrics(action: Callable[[], object]) -> list:
        group_id = uuid.uuid4().hex
        tracker = sc.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        action()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage
            for job in tracker.getJobIdsForGroup(group_id)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return [
            sc._jsc.sc().statusStore().lastStageAttempt(stage)
            for stage in stage_ids
            if tracker.getStageInfo(stage)
        ]

    return collect_stage_metrics


@pytest.fixture(scope="session")
def rows_read(
    stages_of: Callable[[Callable[[], object]], list],
) -> Callable[[Callable[[], object]], int]:
    """Return a function that runs an action and counts the rows it reads from files."""
    return lambda action: sum(stage.inputRecords() for stage in stages_of(action))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward_sql(awkward_dir: str) -> SqlResults:
    return SqlResults(awkward_dir)


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
