import json
import lzma
from datetime import date
from stopwise.jobs.feed_sync import read_committed_days, sync_feeds
from stopwise.sources.parquet import read_days
from stopwise.sources.schemas import BUS_LINES
from tests.comparing import sorted_tuples
from tests.feed_files import write_feed_file, make_ping

MAY_1, MAY_2, MAY_3 = (date(2019, 5, day) for day in (1, 2, 3))


def test_sync_recursively_detects_new_modified_and_emptied_files_on_viewfs(
    spark, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.depots.link./data", tmp_path.as_uri()
    )
    raw_dir = tmp_path / "raw"
    nested_dir = tmp_path / "raw" / "a" / "b [c]" / "d=e" / "f"

    def sync():
        changed_days = sync_feeds(
            spark, "viewfs://depots/data/raw", "viewfs://depots/data/out", [BUS_LINES]
        )
        return changed_days["bus_lines"], sorted_tuples(
            read_committed_days(spark, "viewfs://depots/data/out", [BUS_LINES]).drop(
                "feed"
            )
        )

    write_feed_file(nested_dir, "2019_05_01_linhas.json", {"COD": "1"}, {"COD": "1"})
    write_feed_file(nested_dir, "2019_05_02_linhas.json", {"COD": "2"})
    write_feed_file(raw_dir, "2019_05_02_linhas.json", {"COD": "22"})
    write_feed_file(raw_dir, "2019_05_03_LINHAS.json", {"COD": "3", "Obs": "é"})
    write_feed_file(raw_dir, "2019_05_03_veiculos.json", make_ping("of another feed"))
    assert sync()[1] == [(MAY_1, 2, [], 2), (MAY_2, 2, [], 3), (MAY_3, 1, ["obs"], 2)]
    unchanged_files = set(tmp_path.rglob("day=3/*.parquet"))

    write_feed_file(nested_dir, "2019_05_01_linhas.json")
    (nested_dir / "2019_05_02_linhas.json").write_text(
        json.dumps([{"COD": "2", "NEW": " x", "UNSET": None}], indent=1)
    )
    changed_days, committed_days = sync()
    assert (
        sorted(changed_days) == [MAY_1, MAY_2]
        and set(tmp_path.rglob("day=3/*.parquet")) == unchanged_files
    )
    assert committed_days == [
        (MAY_1, 0, [], 0),
        (MAY_2, 2, ["new"], 5),
        (MAY_3, 1, ["obs"], 2),
    ]
    assert sync() == ([], committed_days)
    extra_fields_df = read_days(spark, str(tmp_path / "out" / "bus_lines")).selectExpr(
        "inline(extra)"
    )
    assert sorted_tuples(extra_fields_df) == [("NEW", " x"), ("Obs", "é")]
