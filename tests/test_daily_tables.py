from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest

from stopwise.sources import daily
from stopwise.sources.daily import BucketSpec, DailyTable, DayEntry
from stopwise.sources.manifest import Manifest
from tests.comparing import sorted_tuples

KEPT, REPLACED, EMPTIED, ADDED = (date(2020, 2, day) for day in (26, 27, 28, 29))
DATED_SCHEMA = "service_date date, value int"
INITIAL_ROWS = [(KEPT, 1), (REPLACED, 2), (EMPTIED, 3)]
NEW = [(KEPT, 1), (REPLACED, 20), (ADDED, 40)]


def test_truncated_manifest_falls_back_to_previous_version(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    assert manifest.read() == {}
    for version in (1, 2, 3):
        manifest.write({"number": version})
    # Truncate the latest manifest to simulate a partial write.
    (tmp_path / "odd.json").write_bytes((tmp_path / "odd.json").read_bytes()[:-1])
    assert manifest.read() == {"number": 2}
    manifest.write({"number": 4})
    assert manifest.read() == {"number": 4}


@pytest.mark.parametrize("buckets", [None, BucketSpec(2, ["value"], ["value"])])
def test_replace_overwrites_and_clears_partitions_and_updates_manifest(
    spark, table, tmp_path, buckets
):
    path = str(tmp_path / "a table")
    DailyTable(spark, path, buckets=buckets).replace(table(DATED_SCHEMA, INITIAL_ROWS))
    daily_table = DailyTable(spark, path)
    updated_df = daily_table.read(days=[REPLACED]).selectExpr(
        "service_date", "10 * value AS value"
    )
    daily_table.replace(
        updated_df.union(table(DATED_SCHEMA, NEW[2:])), [EMPTIED], {EMPTIED: "why"}
    )
    assert (
        sorted_tuples(daily_table.read())
        == sorted_tuples(spark.read.parquet(path), "service_date", "value")
        == NEW
    )
    assert pq.read_table(path).num_rows == 3 and not list(tmp_path.glob("*/_drafts/*"))
    assert daily_table.entries()[KEPT] == DayEntry(
        1, False, None
    ) and daily_table.entries()[EMPTIED] == DayEntry(2, True, "why")
    assert daily_table.outdated({EMPTIED: "why", KEPT: "other", date.min: None}) == [
        KEPT,
        date.min,
    ]


def test_read_handles_empty_table_and_null_dates(spark, table, tmp_path):
    DailyTable(spark, str(tmp_path)).replace(table(DATED_SCHEMA, []), [KEPT])
    daily_table = DailyTable(spark, str(tmp_path))
    assert (
        daily_table.read().columns == ["service_date", "value"]
        and daily_table.read().isEmpty()
    )
    for value in (1, 2):
        daily_table.replace(table(DATED_SCHEMA, [(None, value)]))
    assert (
        sorted_tuples(daily_table.read())
        == sorted_tuples(daily_table.read(days=[None]))
        == [(None, 2)]
    )


def test_replace_is_atomic_when_interrupted_at_any_step(
    spark, table, tmp_path, monkeypatch
):
    outcomes = []
    for failing_step in count():
        path, step_counter = str(tmp_path / str(failing_step)), count()
        DailyTable(spark, path).replace(table(DATED_SCHEMA, INITIAL_ROWS))

        def inject_failure(func):
            def wrapper(*args, **kwargs):
                if next(step_counter) != failing_step:
                    return func(*args, **kwargs)
                if kwargs.get("overwrite"):
                    # Simulate a Spark crash between deleting the old partition and moving the new one into place.
                    table(DATED_SCHEMA, []).write.parquet(
                        f"{path}/year=2020/month=2/day=27", mode="overwrite"
                    )
                raise InterruptedError

            return wrapper

        with monkeypatch.context() as patch:
            for target, name in (
                (DailyTable, "_write"),
                (Manifest, "write"),
                (daily, "move"),
            ):
                patch.setattr(target, name, inject_failure(getattr(target, name)))
            try:
                DailyTable(spark, path).replace(table(DATED_SCHEMA, NEW[1:]), [EMPTIED])
                break
            except InterruptedError:
                outcomes.append(sorted_tuples(DailyTable(spark, path).read()))
        DailyTable(spark, path).replace(table(DATED_SCHEMA, []))
        assert (
            sorted_tuples(spark.read.parquet(path), "service_date", "value")
            == outcomes[-1]
        )
    assert outcomes == [INITIAL_ROWS, INITIAL_ROWS, NEW, NEW, NEW]
