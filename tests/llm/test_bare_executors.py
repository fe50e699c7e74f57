"""Tests that operators run on executors that do not have this package installed."""

import os
import subprocess
import sys
from pathlib import Path

import stopwise

APPLICATION = """
import sys
sys.path.insert(0, sys.argv[1])

import corpus_pipeline
from stopwise.llm import chat, conversation_repair, fingerprints, queries
from stopwise.plans.directory import queries_of
from stopwise.session import build_session
from stopwise.workspace import run_side_by_side

settings = {"spark.sql.shuffle.partitions": "2", "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1"}
spark, folder = build_session(master="local[4]", settings=settings), sys.argv[2]
turns, documents = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("conversations", "documents"))
ready_made = queries_of(queries)
# Spark finds a Python data source only on the thread that made the session.
assert ready_made.pop("page_archive_round_trip")(spark, folder).collect()
jobs = [
    corpus_pipeline.run,
    *ready_made.values(),
    lambda *_: chat.read_back(chat.format_conversations(turns, prefixes_per_task=4)),
    lambda *_: conversation_repair.transcript_digests(conversation_repair.repair_conversations(turns).turns),
    lambda *_: fingerprints.fingerprint_documents(documents).select(fingerprints.likeness(*["fingerprint"] * 2)),
]
assert all(run_side_by_side(spark, lambda job: job(spark, folder).collect(), jobs))
"""


def test_operators_run_without_package_on_executors(small_dir, tmp_path):
    command = [
        sys.executable,
        "-c",
        APPLICATION,
        str(Path(stopwise.__file__).parents[1]),
        small_dir,
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr[-3000:]
