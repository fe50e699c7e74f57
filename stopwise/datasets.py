"""The lineage of every derived dataset, stated once for all queries and jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, wraps
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stopwise.functions.clock import (
    Day,
    as_date,
    extract_file_date,
    in_date_range,
    extract_ping_date_string,
)
from stopwise.operators import (
    fleet,
    moves,
    network,
    pings,
    places,
    timetable,
    trips,
    visits,
    zones,
)
from stopwise.operators.graph import calendar, snapshots
from stopwise.sources.files import write_marker, glob_paths
from stopwise.sources.parquet import read_days, read_table
from stopwise.workspace import materialize

# The datasets that a backfill stores by day. Each group builds on the groups before it.
DAILY_STAGES = (
    ("processed_pings",),
    ("daily_lines", "stop_events", "stop_moves"),
    ("line_stops", "route_segments", "route_endpoints"),
    ("scheduled_trips",),
    ("stop_visits",),
)

# These are small beside the pings that they take to compute, and most of their users read them more than once.
ALWAYS_MATERIALIZED = (
    "daily_lines",
    "scheduled_trips",
    "stop_registry",
    "next_stop_edges",
    "parsed_zones",
)

# What is worth keeping when trips are rebuilt, which takes both the visits and the moves. Those share one shuffle of
# the pings: a written copy of the pings or of their stop events would have to be shuffled anew.
TRIP_DEPENDENCIES = ("route_endpoints",)

# What is worth keeping when visits meet the network, since both follow from the pings.
NETWORK_VISIT_DEPENDENCIES = ("stop_events",)


@dataclass(frozen=True)
class Backfilled:
    """A date range of the datasets that backfills stored in ``folder``. Give it to a query in place of a folder."""

    folder: str
    start: Day
    end: Day

    def __str__(self) -> str:
        return self.folder

    def record(self, spark: SparkSession) -> None:
        """Note that all datasets of the range are complete."""
        write_marker(
            spark,
            f"{self.folder}/_backfilled/{as_date(self.start)}_{as_date(self.end)}",
        )

    def require_complete(self, spark: SparkSession) -> None:
        """Raise ``ValueError`` unless finished backfills cover every day of the range."""
        missing = as_date(self.start)
        for marker in sorted(glob_paths(spark, f"{self.folder}/_backfilled/*_*")):
            first, last = map(as_date, marker.rpartition("/")[2].split("_"))
            if first <= missing <= last:
                missing = last + timedelta(days=1)
        if missing <= as_date(self.end):
            raise ValueError(f"no finished backfill in {self.folder} covers {missing}")


def _dataset(build: Callable[[Datasets], DataFrame]) -> cached_property[DataFrame]:
    @wraps(build)
    def built_once(self: Datasets) -> DataFrame:
        rows = build(self)
        return (
            materialize(rows, build.__name__, compact=True)
            if build.__name__ in self.kept
            else rows
        )

    return cached_property(built_once)


class Datasets:
    """The datasets that follow from a set of input tables. Each is built on first use.

    ``table`` returns an input table by name. ``start`` and ``end`` limit the daily feeds to a date
    range; a ping counts under its own date, whichever file brought it. The datasets named in ``keep``
    are written to the shared folder when first used, which pays off if they are read several times.
    If the tables are ``written`` ones, which are cheap to count, the number of pings decides how many tasks sort them.
    """

    def __init__(
        self,
        table: Callable[[str], DataFrame],
        start: Day | None = None,
        end: Day | None = None,
        keep: Iterable[str] = (),
        written: bool = False,
    ) -> None:
        self.table = table
        self._written = written
        self.kept = {*ALWAYS_MATERIALIZED, *keep}
        self.start, self.end = start, end
        self.in_range = in_date_range("service_date", start, end)
        first = as_date(start or date.min).isoformat()
        last = as_date(end or date.max).isoformat()
        self._ping_in_range = (
            extract_ping_date_string("ping_time").between(first, last)
            if start or end
            else lit(True)
        )

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        data_dir: str | Backfilled,
        start: Day | None = None,
        end: Day | None = None,
        keep: Iterable[str] = (),
    ) -> Datasets:
        """The datasets of the Parquet tables in ``data_dir``. Stored ones are used only if it is ``Backfilled``."""
        if not isinstance(data_dir, Backfilled):
            return cls(
                lambda name: read_table(spark, data_dir, name),
                start,
                end,
                keep,
                written=True,
            )
        wanted = Backfilled(
            data_dir.folder, start or data_dir.start, end or data_dir.end
        )
        wanted.require_complete(spark)
        data = cls.in_folder(spark, wanted.folder, wanted.start, wanted.end, keep)
        for name in chain(*DAILY_STAGES):
            if glob_paths(spark, f"{wanted.folder}/{name}/year=*"):
                data.use(
                    name,
                    read_days(
                        spark, f"{wanted.folder}/{name}", wanted.start, wanted.end
                    ),
                )
        return data

    def use(self, name: str, stored: DataFrame) -> None:
        """Let a stored copy stand in for a dataset, so that all later ones build on it."""
        setattr(self, name, stored)
        self.kept.add(name)

    def on_days(self, *days: Day) -> Datasets:
        """Limit the datasets that are not built yet to some days of the range."""
        self.in_range &= col("service_date").isin([as_date(day) for day in days])
        self._ping_in_range &= extract_ping_date_string("ping_time").isin(
            [as_date(day).isoformat() for day in days]
        )
        return self

    def narrowed(
        self, lines: Sequence[str] | None = None, vehicles: Sequence[str] | None = None
    ) -> Datasets:
        """Datasets with all that the chosen lines and vehicles did, computed from as few pings as possible.

        They may hold more: a move ends at a halt on any line, so a vehicle's whole day is needed. And whether
        a line ran is still decided by all its vehicles.
        """
        if (lines is None and vehicles is None) or "processed_pings" in vars(self):
            return self
        on_lines = Datasets(
            lambda name: pings.filter_tracks(self.table(name), lines),
            self.start,
            self.end,
        )
        chosen = Datasets(
            lambda name: pings.filter_tracks(self.table(name), lines, vehicles),
            self.start,
            self.end,
        )
        chosen.kept |= self.kept
        chosen.use("daily_lines", on_lines.daily_lines)
        if lines is not None:
            vehicle_days = materialize(
                chosen.valid_pings.select("vehicle", "service_date").distinct(),
                "vehicle-days",
            )
            raw = (
                self.table("gps_pings")
                .filter(self._ping_in_range)
                .join(vehicle_days, "vehicle", "left_semi")
            )
            chosen.valid_pings = pings.normalize_pings(raw).join(
                vehicle_days, vehicle_days.columns, "left_semi"
            )
        return chosen

    def for_matching(self) -> Datasets:
        """Take every listed line as active, which saves one pass over the pings.

        This is only for visits and what follows from them: those need a ping of their own line and
        day anyway, so they come out the same. The network and the timetable alone would not.
        """
        if "daily_lines" not in vars(self):
            self.use(
                "daily_lines",
                network.get_listed_lines(self.feed("bus_lines")).withColumn(
                    "is_active", lit(True)
                ),
            )
        return self

    def plan(self, name: str) -> DataFrame:
        """A dataset as an unwritten plan, for callers that store it themselves."""
        return getattr(type(self), name).func.__wrapped__(self)

    def feed(self, name: str) -> DataFrame:
        """The rows of a daily feed within the range, with their file date as ``service_date``."""
        return (
            self.table(name)
            .withColumn("service_date", extract_file_date("file_name"))
            .filter(self.in_range)
        )

    @_dataset
    def valid_pings(self) -> DataFrame:
        """Typed pings, repeats included. Those of other days are dropped before they are parsed."""
        return pings.normalize_pings(
            self.table("gps_pings").filter(self._ping_in_range)
        )

    @cached_property
    def _ping_tasks(self) -> int | None:
        cores = self.valid_pings.sparkSession.sparkContext.defaultParallelism
        count = (
            self.table("gps_pings").filter(self._ping_in_range).count()
            if self._written
            else 0
        )
        tasks = math.ceil(count / pings.PINGS_PER_TASK)
        return tasks if tasks > cores else None

    @_dataset
    def processed_pings(self) -> DataFrame:
        """Distinct pings with their speed and status."""
        return pings.process_pings(self.valid_pings, tasks=self._ping_tasks)

    @_dataset
    def stop_events(self) -> DataFrame:
        """The pings at which a vehicle stood or crawled."""
        return pings.stop_events(self.processed_pings)

    @_dataset
    def events_to_match(self) -> DataFrame:
        """The stop events: the kept ones, or else still in the slots of their pings, which saves a shuffle."""
        if "stop_events" in self.kept:
            return self.stop_events
        return pings.stop_events(self.processed_pings, keep_slot=True)

    @_dataset
    def tracks(self) -> DataFrame:
        """Which vehicle reported on which line and day. Each track has a stop event, so any kept pings will do."""
        kept = [
            name for name in ("stop_events", "processed_pings") if name in self.kept
        ]
        return (
            getattr(self, kept[0] if kept else "valid_pings")
            .select(*pings.TRACK)
            .distinct()
        )

    @_dataset
    def stop_moves(self) -> DataFrame:
        """From each stop event to the vehicle's next."""
        return moves.build_stop_to_stop_moves(self.processed_pings)

    @_dataset
    def moved_to_edges(self) -> DataFrame:
        """The moves that stay on one line and take at most twenty minutes."""
        return moves.moved_to_edges(self.processed_pings)

    @_dataset
    def moves_to_match(self) -> DataFrame:
        """The ``moved_to_edges``: the kept ones, or else still in their slots, which saves a shuffle."""
        if "moved_to_edges" in self.kept:
            return self.moved_to_edges
        tasks = None if "processed_pings" in self.kept else self._ping_tasks
        return moves.moved_to_edges(self.processed_pings, keep_slot=True, tasks=tasks)

    @_dataset
    def daily_lines(self) -> DataFrame:
        """The listings of lines per day, and whether the line ran."""
        return network.flag_active_lines(self.feed("bus_lines"), self.tracks)

    @_dataset
    def line_stops(self) -> DataFrame:
        """The stops of each direction of the lines that ran."""
        return network.line_stops(self.feed("line_points"), self.daily_lines)

    @_dataset
    def route_segments(self) -> DataFrame:
        """Consecutive stops of each direction, once per listing of its line."""
        return network.route_segments(self.feed("line_points"), self.daily_lines)

    @_dataset
    def active_segments(self) -> DataFrame:
        """The route segments of active lines, not multiplied by the different listings of a line."""
        return network.route_segments(
            self.feed("line_points"), network.select_primary_listings(self.daily_lines)
        )

    @_dataset
    def route_endpoints(self) -> DataFrame:
        """The origin and destination of each direction that ran."""
        return network.route_endpoints(self.feed("line_points"), self.daily_lines)

    @_dataset
    def route_paths(self) -> DataFrame:
        """The stops of each unbroken direction, in order."""
        return network.route_paths(self.feed("line_points"), self.daily_lines)

    @_dataset
    def stop_registry(self) -> DataFrame:
        """Each bus stop once, as it was on its first day."""
        return network.stop_registry(self.line_stops)

    @_dataset
    def next_stop_edges(self) -> DataFrame:
        """The stop network over all days."""
        return network.next_stop_edges(self.active_segments, self.stop_registry)

    @_dataset
    def direction_stops(self) -> DataFrame:
        """The stops that each direction has had on any day."""
        return self.line_stops.select("line_code", "direction", "stop_id").distinct()

    @_dataset
    def direction_ends(self) -> DataFrame:
        """The origins and destinations that each direction has had on any day."""
        return self.route_endpoints.select(
            "line_code", "direction", "origin_stop", "destination_stop"
        ).distinct()

    @_dataset
    def scheduled_trips(self) -> DataFrame:
        """The end-to-end runs that each vehicle is due to make."""
        return timetable.scheduled_trips(
            timetable.build_timetable_legs(self.feed("vehicle_timetable")),
            self.route_endpoints,
        )

    @_dataset
    def vehicle_registry(self) -> DataFrame:
        """Each vehicle that was seen or scheduled, once."""
        return fleet.vehicle_registry(self.tracks, self.scheduled_trips)

    @_dataset
    def stop_visits(self) -> DataFrame:
        """Stop events matched to the stops of their scheduled direction."""
        return visits.stop_visits(
            self.events_to_match, self.scheduled_trips, self.line_stops
        )

    @_dataset
    def end_visits(self) -> DataFrame:
        """The visits at the stops where a direction of their line begins or ends."""
        ends = trips.get_endpoint_stops(self.route_endpoints)
        stops = self.line_stops.join(ends, [*network.LINE_DAY, "stop_id"], "left_semi")
        return visits.stop_visits(
            self.events_to_match, self.scheduled_trips, stops, few_stops=True
        )

    @_dataset
    def observed_trips(self) -> DataFrame:
        """The runs from origin to destination that really took place."""
        return trips.observed_trips(
            trips.pair_trip_events(self.end_visits, self.route_endpoints),
            self.moves_to_match,
        )

    @_dataset
    def hourly_snapshots(self) -> DataFrame:
        """The stop network of each hour, weighted by its visits."""
        return snapshots.build_snapshot_graph(self.stop_visits, self.next_stop_edges)

    @_dataset
    def calendar_tree(self) -> DataFrame:
        """The years, months, days and hours that the line feed spans."""
        return calendar.build_time_tree(self.feed("bus_lines"))

    @_dataset
    def parsed_zones(self) -> DataFrame:
        """All zones, with the outlines of the valid ones."""
        return zones.parse_zones(self.table("zones"))

    @_dataset
    def stop_zones(self) -> DataFrame:
        """The neighbourhood and section of each bus stop."""
        return zones.assign_zone(self.stop_registry, self.parsed_zones, "stop_id")

    @_dataset
    def located_stops(self) -> DataFrame:
        """The stop registry with each stop's zones."""
        return self.stop_registry.join(self.stop_zones, "stop_id")

    @_dataset
    def located_places(self) -> DataFrame:
        """Health units and terminals with their position and zones."""
        return places.locate_places(self.table("places"), self.parsed_zones)

    @_dataset
    def health_units(self) -> DataFrame:
        """The located places that are health units."""
        return self.located_places.filter(col("kind") == places.HEALTH_UNIT)

    @_dataset
    def walk_edges(self) -> DataFrame:
        """The bus stops and health units within a walk of each other."""
        return places.walk_edges(
            self.stop_registry,
            places.parse_places(self.table("places"), places.HEALTH_UNIT),
        )
