import json

import pytest
from stopwise.jobs.map_layers import load_joined_layer
from stopwise.sources.layers import read_layer
from tests.comparing import sorted_tuples

RING = [[0, 0], [0.02, 0], [0.02, 0.02], [0, 0.02], [0, 0]]
WKT = "POLYGON((0 0, 0.02 0, 0.02 0.02, 0 0.02, 0 0))"


def make_feature_collection(*properties):
    geometry = {"type": "Polygon", "coordinates": [RING]}
    features = [
        {"type": "Feature", "properties": props, "geometry": geometry}
        for props in properties
    ]
    return json.dumps(
        {
            "crs": {"a": [1, 2]},
            "features": features,
            "bbox": [0, 0, 1, 1],
            "type": "FeatureCollection",
        }
    )


def test_read_layer_splits_geojson_by_byte_range_and_rejects_truncated_file(
    spark, configure, tmp_path
):
    geojson = make_feature_collection(*({"Id": i, "a.b": '},{"'} for i in range(200)))
    (tmp_path / "layer.json").write_text(geojson)
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    features = (
        read_layer(spark, str(tmp_path), "geojson")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(int(row.properties["Id"]) for row in features) == list(range(200))
    assert {row.properties["a.b"] for row in features} == {'},{"'} and len(
        {row.task for row in features}
    ) > 1
    # Deliberately truncate the file.
    (tmp_path / "layer.json").write_text(geojson[:-1])
    with pytest.raises(Exception, match="layer.json is no complete"):
        read_layer(spark, str(tmp_path), "geojson").collect()


def test_read_layer_requires_known_or_explicit_geometry_column(spark, tmp_path):
    (tmp_path / "layer.csv").write_text(f"name;outline\nA;{WKT}\n")
    with pytest.raises(ValueError, match="name the column"):
        read_layer(spark, str(tmp_path), "csv", sep=";")
    assert sorted_tuples(read_layer(spark, str(tmp_path), "csv", "outline", ";")) == [
        ({"name": "A"}, WKT)
    ]
