import io
import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from stopwise.jobs.slices import run_slice_query
from stopwise.operators.places import locate_places
from stopwise.operators.zones import parse_zones
from stopwise.sources import catalog, delimited, layers, parquet, records
from stopwise.sources.schemas import GPS_PINGS, get_feed
from tests.comparing import assert_same_rows, sorted_tuples

DAYS = [date(2020, 2, 28), date(2020, 2, 29), date(2020, 3, 1)]
DATED_SCHEMA = "service_date date, value int"


@pytest.mark.parametrize("chunk_bytes", [1, 3, 7, 1000])
def test_json_array_parsing_is_independent_of_chunk_size(chunk_bytes):
    values = [{"a": 'é\\"],😀' * 9, "b": None}, 12345.5e10, [1, [2]], True, {}]
    for text in (
        json.dumps(values),
        json.dumps(values, indent=1, ensure_ascii=False) + "\r\n",
        "[ ]",
    ):
        elements = records.iter_array_elements(io.BytesIO(text.encode()), chunk_bytes)
        assert list(map(json.loads, elements)) == json.loads(text)
    for malformed in (
        "[",
        "[1,]",
        "[,1]",
        "[1 2]",
        "[1] x",
        '[{"a": "b]',
        "[1]" + " " * 50 + "]",
    ):
        with pytest.raises(ValueError):
            list(
                records.iter_array_elements(io.BytesIO(malformed.encode()), chunk_bytes)
            )


def test_get_feed_accepts_source_or_table_name():
    assert get_feed("veiculos") is get_feed("gps_pings") is GPS_PINGS
    with pytest.raises(ValueError, match="unknown feed"):
        get_feed("trams")


@pytest.mark.parametrize("sep", [",", ";"])
def test_csv_round_trip_preserves_values(table, tmp_path, sep):
    texts = [None, "", " ", " a ", '"', '""', 'a"b', "a,b;c", "\\", '\\"']
    texts += ["\\N", "null", "a\nb", "a\r\nb", "\r", "#", "007", "é😀"]
    ts = datetime(2018, 11, 4, 0, 30)
    df = table(
        "text string, n int, x double, ts timestamp_ntz",
        [(t, n, n / 7, ts) for n, t in enumerate(texts)],
    )
    df = df.union(
        table(
            "text string, n int, x double, ts timestamp_ntz", [(None, None, None, None)]
        )
    )
    assert_same_rows(delimited.write_and_read_csv(df, str(tmp_path), sep), df)


def test_csv_overwrites_only_written_partitions_and_honours_file_count(table, tmp_path):
    write_options = {"path": str(tmp_path / "days"), "partition_by": ["service_date"]}
    delimited.write_csv(
        table(DATED_SCHEMA, [(DAYS[0], 1), (DAYS[1], 2)]), **write_options
    )
    assert sorted_tuples(
        delimited.write_and_read_csv(
            table(DATED_SCHEMA, [(DAYS[1], 3)]), **write_options
        )
    ) == [(DAYS[0], 1), (DAYS[1], 3)]
    delimited.write_csv(
        table(DATED_SCHEMA, [(day, 1) for day in DAYS]), str(tmp_path / "one"), files=1
    )
    assert len(list((tmp_path / "one").glob("*.csv"))) == 1


def test_read_days_prunes_partitions(spark, table, tmp_path):
    df = table(DATED_SCHEMA, [(day, n) for n, day in enumerate(DAYS)])
    parquet.write_partitioned(df, str(tmp_path))
    # Add a corrupt file so the scan fails unless this partition is pruned.
    (
        tmp_path / "year=2020" / "month=2" / "day=28" / "part-unreadable.parquet"
    ).write_text("not parquet")
    assert sorted_tuples(
        parquet.read_days(spark, str(tmp_path), start=DAYS[1], schema=df.schema),
        "value",
    ) == [(1,), (2,)]
    assert sorted_tuples(
        parquet.read_days(spark, str(tmp_path), days=[DAYS[2]], schema=df.schema),
        "value",
    ) == [(2,)]


def test_failed_upsert_leaves_last_snapshot_readable(spark, table, tmp_path):
    def get_max_per_day(df):
        return df.groupBy("service_date").agg(F.max("value").alias("value"))

    snapshot_table = parquet.SnapshotTable(spark, str(tmp_path))
    for value in (1, 3, 2):
        snapshot_table.upsert(table(DATED_SCHEMA, [(DAYS[0], value)]), get_max_per_day)
    with pytest.raises(Exception, match="stopped midway"):
        snapshot_table.upsert(
            table(DATED_SCHEMA, [(DAYS[0], 9)]),
            lambda df: df.filter(raise_error("stopped midway").isNull()),
        )
    assert sorted_tuples(snapshot_table.read()) == [(DAYS[0], 3)]
    snapshot_table.upsert(table(DATED_SCHEMA, [(DAYS[1], 4)]), get_max_per_day)
    assert sorted_tuples(snapshot_table.read()) == [(DAYS[0], 3), (DAYS[1], 4)]


def test_registered_table_discovers_new_partitions_and_prunes_to_slice(
    spark, table, tmp_path
):
    path = str(tmp_path / "it's a table")
    for day in DAYS:
        parquet.write_partitioned(table(DATED_SCHEMA, [(day, day.day)]), path)
        catalog.register_table(spark, "dated_values", path)
    # Add a corrupt file so the scan fails unless this partition is pruned.
    Path(path, "year=2020", "month=3", "day=1", "part-unreadable.parquet").write_text(
        "not parquet"
    )
    query = """
        SELECT value FROM IDENTIFIER(:pings_table)
        WHERE array_contains(:years, year) AND array_contains(:months, month)
    """
    result_df = run_slice_query(
        spark,
        str(tmp_path / "answer"),
        [2020],
        [2],
        query=query,
        pings_table="dated_values",
    )
    assert sorted_tuples(result_df) == [(28,), (29,)]
    spark.sql("DROP TABLE dated_values")


def test_sql_parameters_are_bound_not_interpolated(spark, table):
    names_df = table("name string", [("it's",), ("other",)])
    result_df = catalog.run_sql(
        spark,
        "SELECT name FROM some_names WHERE name = :wanted",
        {"some_names": names_df},
        wanted="it's",
    )
    assert sorted_tuples(result_df) == [("it's",)]


def test_read_zones_is_consistent_across_formats(spark, tmp_path):
    geometry = {"type": "Polygon", "coordinates": [[[0, 0], [2.5, 0], [1, 1], [0, 0]]]}
    feature = {
        "type": "Feature",
        "properties": {"zone_id": 7, "kind": "tract", "zone_name": "007"},
        "geometry": geometry,
    }
    text_by_format = {
        "csv": 'zone_id,kind,zone_name,section_name,shape,density\r\n7,tract,007,,"POLYGON((0 0,2.5 0,1 1,0 0))",\r\n',
        "geojson": json.dumps(
            {"type": "FeatureCollection", "features": [feature]}, indent=2
        ),
        "geojsonl": json.dumps(feature),
    }
    for file_format, text in text_by_format.items():
        (tmp_path / file_format).write_text(text)
        zones_df = parse_zones(
            layers.read_zones(spark, str(tmp_path / file_format), file_format)
        )
        assert sorted_tuples(zones_df, "zone_id", "zone_name", "points", "max_lon") == [
            (7, "007", 4, 2.5)
        ]


def test_published_list_columns_are_mapped_by_header(spark, tmp_path):
    (tmp_path / "terminals").write_text(
        "LONGITUDE,LATITUDE,WKT,NOME_MAPA,BAIRRO,REGIONAL\n1,0.5,POINT (1 0.5),T,b,old\n"
    )
    (tmp_path / "sections").write_text(
        'WKT,AREA,NOME\n"POLYGON((0 0,2 0,1 1,0 0))",1,SUL\n'
    )
    terminals_df = layers.read_published_list(
        spark, str(tmp_path / "terminals"), "terminal"
    )
    sections_df = parse_zones(
        layers.read_published_list(spark, str(tmp_path / "sections"), "section")
    )
    located_df = locate_places(terminals_df, sections_df)
    assert sorted_tuples(
        located_df, "kind", "place_name", "neighbourhood", "section_name"
    ) == [("terminal", "T", "b", "SUL")]


def test_read_xyz_skips_nodata_and_malformed_cells(spark, tmp_path):
    (tmp_path / "heights.xyz").write_text(
        "1 2 -1000\n1 2 -999.5\n1 2 NaN\n1 2\nx y z\n"
    )
    assert sorted_tuples(layers.read_xyz(spark, str(tmp_path))) == [(1, 2, -999.5)]
