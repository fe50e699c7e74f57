from datetime import date

from pyspark.sql.functions import col, lit

from stopwise.jobs.graph_store import GraphStore
from stopwise.operators.graph.model import Graph, diff_graphs
from tests.comparing import sorted_tuples


def test_diff_counts_new_day_rows_without_shuffling_them(spark, stages_of, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    day = date(2019, 5, 1)
    ids = spark.range(5_000).select(col("id").cast("string").alias("vertex_id"))
    assert not store.holds(day)
    store.replace(
        Graph(
            {
                "StopEvent": ids.withColumn("service_date", lit(day)),
                "Line": ids.limit(2),
            }
        )
    )
    assert store.holds(day)

    static_keys, result = store.keys([]), []
    changes = diff_graphs(
        static_keys, static_keys, store.sizes(), store.keys([day], lasting=False)
    )
    stages = stages_of(lambda: result.extend(sorted_tuples(changes)))
    assert result == [
        ("vertex", "Line", 0, 0, 2),
        ("vertex", "StopEvent", 5_000, 0, 5_000),
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
