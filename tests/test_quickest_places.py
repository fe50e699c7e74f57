from stopwise.operators.graph import paths
from tests.comparing import sorted_tuples


def test_long_path_does_not_reshuffle_all_stops_at_every_hop(table, stages_of):
    # Synthetic network: many stops within walking distance of a place, plus a seven-hop chain leading to it.
    walkable_stops = range(100, 5_100)
    chain_stops = range(7)
    rides = [(8, stop, stop + 1, 60.0) for stop in walkable_stops] + [
        (8, stop + 1, stop, 60.0) for stop in chain_stops
    ]
    rides = table("hour int, from_stop long, to_stop long, seconds double", rides)
    walks_df = table(
        "stop_id long, place_id long, metres double",
        [(stop, 1, 100.0) for stop in (0, *walkable_stops)],
    )
    actual = []
    stages = stages_of(
        lambda: actual.extend(
            sorted_tuples(paths.find_nearest_places_by_time(rides, walks_df, ["hour"]))
        )
    )
    assert actual[:8] == [
        (8, stop, 1, 72.0 + 60 * stop, None if stop else 72) for stop in range(8)
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 8 * len(
        walkable_stops
    )
