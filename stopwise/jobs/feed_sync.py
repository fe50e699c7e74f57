"""Incremental sync of feed tables from a directory whose files are added, corrected or emptied over time."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from stopwise.jobs.loading import load_feed
from stopwise.operators import accounting
from stopwise.operators.ordering import union_all
from stopwise.sources.daily import DailyTable
from stopwise.sources.feeds import Delivery, find_deliveries, list_deliveries, paths_of
from stopwise.sources.schemas import FEEDS, Feed
from stopwise.workspace import run_side_by_side


def sync_feeds(
    spark: SparkSession, raw_dir: str, output_dir: str, feeds: Sequence[Feed] = FEEDS
) -> dict[str, list[date]]:
    """Load daily partitions whose source files changed anywhere under ``raw_dir``, and return their dates per table.

    Each partition is committed atomically with a digest of its source paths, sizes and modification times, so data
    and load state stay consistent. Unchanged days are not read. A partition is retained if all its source files are
    removed, which allows old files to be archived; it is emptied if its files are redelivered empty.
    """
    file_versions = defaultdict(list)
    for file in sorted(
        list_deliveries(spark, raw_dir)
        .withColumn("modified", unix_micros("modified"))
        .collect()
    ):
        file_versions[Delivery.of(file.uri)].append(tuple(file))
    deliveries = find_deliveries(spark, raw_dir)

    def sync_feed(feed: Feed) -> tuple[str, list[date]]:
        deliveries_by_day = defaultdict(dict)
        for delivery in deliveries:
            if delivery.is_of(feed):
                deliveries_by_day[delivery.day][delivery] = file_versions[delivery]
        digests = {
            day: hashlib.sha256(repr(files).encode()).hexdigest()
            for day, files in deliveries_by_day.items()
        }
        table = DailyTable(spark, f"{output_dir}/{feed.table}")
        changed_days = table.outdated(digests)
        if changed_days or not table.schema:
            load_feed(
                spark,
                feed,
                paths_of(d for day in changed_days for d in deliveries_by_day[day]),
                table.path,
                digests,
            )
        return feed.table, changed_days

    return dict(run_side_by_side(spark, sync_feed, feeds))


def read_committed_days(
    spark: SparkSession, output_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return ``compute_content_stats`` results for every committed daily partition, including empty ones."""

    def compute_feed_stats(feed: Feed) -> DataFrame:
        table = DailyTable(spark, f"{output_dir}/{feed.table}")
        return accounting.compute_content_stats(
            feed, table.read(), list(table.entries())
        )

    return union_all([compute_feed_stats(feed) for feed in feeds])
