"""Per-tile supersteps of ``until_quiet`` for a batch of shortest-path searches over a partitioned graph.

In the forward pass, a tile sends its neighbours *offers*: the distance and shortest-path count from a source. In the
backward pass, it *replies* to each offer with the downstream dependency per path. A tile keeps received and sent
messages as state. It processes only sources with incoming messages, and sends only new or changed messages.

A task processes sources in small batches, so memory usage does not grow with the number of sources. Within a batch,
cell ``i * n + v`` is the flattened index of source ``i`` and vertex ``v``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from stopwise.operators.graph.supersteps import FIXED, MAIL, MEMORY, RESULT
from stopwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

OFFER, REPLY, _SENT_OFFER, _SENT_REPLY = range(4)
# Result kinds for a vertex or chain: its betweenness contribution, how many vertices it reaches, how many
# reach it, and whether the end of a chain reaches its start.
CREDIT, REACHES, REACHED_BY, CYCLIC = range(4, 8)

# ``weight`` is the number of vertices a source represents; ``peer`` is the sending or receiving tile.
MESSAGE_FIELDS = ["kind", "source", "weight", "vertex", "peer", "depth", "amount"]
_MESSAGE_SCHEMA = pa.schema(
    [
        (name, pa.float64() if name == "amount" else pa.int64())
        for name in MESSAGE_FIELDS
    ]
)
_EDGE_FIELDS = ["tail", "head", "length", "chain"]
# Maximum vertices plus edges per search, summed over its sources. A single source may exceed this limit.
_CELLS_PER_SEARCH = 1 << 20
_SOURCES_PER_WORD = 63


class _Tile(NamedTuple):
    """A graph partition. ``abroad`` flags the remote ``vertices``; edge endpoints are indices into ``vertices``."""

    vertices: np.ndarray
    abroad: np.ndarray
    links: dict[str, np.ndarray]
    first_links: np.ndarray


class _Search(NamedTuple):
    """Shortest-path search results from ``sources`` over the ``vertices`` and ``links`` of a ``_Tile``.

    ``levels`` lists the shortest-path edges by ascending depth, as tail cells, head cells and edge indices.
    """

    sources: np.ndarray
    weights: np.ndarray
    vertices: np.ndarray
    abroad: np.ndarray
    links: dict[str, np.ndarray]
    depth: np.ndarray
    paths: np.ndarray
    levels: list[np.ndarray]

    def cells(self, messages: pd.DataFrame) -> np.ndarray:
        return _get_cell_indices(self.sources, self.vertices, messages)


def forward_step(tile_size: int, table: pa.Table) -> pa.Table:
    """Rerun the search for sources with updated offers, and send the outgoing offers that changed."""
    inbox = _read_messages(table, MAIL)
    state = _latest(_read_messages(table, MEMORY), inbox)
    received = _filter_messages(state, OFFER, inbox)
    tile = _tile(table, tile_size, received)
    searches = _iter_searches(tile, received) if tile.abroad.any() else ()
    offers = pd.concat(
        [
            inbox[:0],
            *(_build_outgoing_messages(search, tile_size) for search in searches),
        ]
    )
    changed = _exclude_known_messages(
        offers, _filter_messages(state, _SENT_OFFER, inbox), MESSAGE_FIELDS
    )
    return _rows(table, changed.assign(kind=OFFER), _latest(state, changed), offers[:0])


def backward_step(tile_size: int, scale_by_position: bool, table: pa.Table) -> pa.Table:
    """Reply to each offer once, as soon as its dependencies are known, and emit results for finished sources.

    With ``scale_by_position``, a path's contribution to a vertex is proportional to how far along the path it lies.
    """
    inbox = _read_messages(table, MAIL)
    state = pd.concat([_read_messages(table, MEMORY), inbox])
    offers = _filter_messages(state, OFFER, inbox)
    replies = _filter_messages(state, REPLY, inbox)
    pending = _exclude_known_messages(
        offers[offers["depth"] > 0],
        _filter_messages(state, _SENT_REPLY, inbox),
        ["source", "vertex", "peer"],
    )
    tile = _tile(table, tile_size, offers)

    outbox = []
    finished_sources = []
    by_source = []
    by_vertex = 0
    by_edge = 0
    for search in _iter_searches(tile, offers):
        pair_counts = _count_pairs(search)
        batch_offers = pending[pending["source"].isin(search.sources)]
        position = search.depth if scale_by_position else search.depth > 0
        target_score, dependency, flow, is_finished = _accumulate_dependencies(
            search, pair_counts, position, replies
        )
        cells = search.cells(batch_offers)
        is_shortest = batch_offers["depth"] == search.depth[cells]
        outbox.append(
            batch_offers.assign(
                amount=np.where(
                    is_shortest, target_score[cells] + dependency[cells], 0.0
                )
            ).dropna()
        )
        betweenness = (position * search.paths * dependency).reshape(pair_counts.shape)
        source_totals, vertex_totals, edge_totals = _compute_contributions(
            search, pair_counts, is_finished, betweenness, flow
        )
        by_vertex = by_vertex + vertex_totals
        by_edge = by_edge + edge_totals
        by_source.append(source_totals[:, is_finished])
        finished_sources.append(search.sources[is_finished])

    outbox = pd.concat(outbox)
    finished_sources = np.concatenate(finished_sources)
    state = pd.concat([state, outbox.assign(kind=_SENT_REPLY)])
    results = _results(tile, finished_sources, np.hstack(by_source), by_vertex, by_edge)
    return _rows(
        table,
        outbox.assign(kind=REPLY),
        state[~state["source"].isin(finished_sources)],
        results,
    )


def compute_final_hops(
    tile_size: int, table: pa.Table
) -> tuple[np.ndarray, Iterator[tuple[int, int, np.ndarray]]]:
    """Return the local vertices and per-source hop counts, after the last forward step over unit-length edges.

    The iterator yields ``(source, weight, hops)``, where ``hops`` is -1 for unreachable vertices.
    """
    state = _read_messages(table, MEMORY)
    offers = state[state["kind"] == OFFER]
    tile = _tile(table, tile_size, offers)

    def iter_source_hops() -> Iterator[tuple[int, int, np.ndarray]]:
        for sources, weights, batch_offers in _iter_source_batches(
            offers, _SOURCES_PER_WORD
        ):
            planes = [
                plane[~tile.abroad]
                for plane in _compute_hop_bit_planes(tile, sources, batch_offers)
            ]
            for bit, (source, weight) in enumerate(zip(sources, weights, strict=True)):
                yield source, weight, sum(
                    (plane >> bit & 1) << shift for shift, plane in enumerate(planes)
                ) - 1

    return tile.vertices[~tile.abroad], iter_source_hops()


def compute_final_reach(
    tile_size: int, table: pa.Table, targets: np.ndarray
) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    """Summarize the hop counts of ``compute_final_hops``, processing all sources in a bitset word at once.

    Yields each source, its weight, the number of other local vertices it reaches, the maximum hop count to
    those vertices, and its hop counts to ``targets``.
    """
    state = _read_messages(table, MEMORY)
    offers = state[state["kind"] == OFFER]
    tile = _tile(table, tile_size, offers)
    local_sources = set(offers["source"][offers["depth"] == 0])
    target_indices = np.searchsorted(tile.vertices[~tile.abroad], targets)
    for sources, weights, batch_offers in _iter_source_batches(
        offers, _SOURCES_PER_WORD
    ):
        planes = np.array(
            [
                plane[~tile.abroad]
                for plane in _compute_hop_bit_planes(tile, sources, batch_offers)
            ]
        )
        candidates = np.bitwise_or.reduce(planes)
        max_bits = []
        words, counts = np.unique(candidates, return_counts=True)
        for plane in planes[::-1]:
            max_bits.insert(0, np.bitwise_or.reduce(candidates & plane))
            candidates &= plane | ~max_bits[0]
        selected_planes = np.column_stack([max_bits, planes[:, target_indices]])
        powers_of_two = 1 << np.arange(len(planes))
        for bit, (source, weight) in enumerate(zip(sources, weights, strict=True)):
            hops = powers_of_two @ (selected_planes >> bit & 1) - 1
            yield source, weight, counts @ (words >> bit & 1) - (
                source in local_sources
            ), hops[0], hops[1:]


def _tile(table: pa.Table, tile_size: int, offers: pd.DataFrame) -> _Tile:
    edge_structs = (
        table.filter(table["role"].to_numpy() == FIXED)["links"]
        .combine_chunks()
        .flatten()
    )
    edges = {name: edge_structs.field(name).to_numpy() for name in _EDGE_FIELDS}
    vertices = np.unique(
        np.concatenate([edges["tail"], edges["head"], offers["vertex"]])
    )
    edges |= {
        endpoint: np.searchsorted(vertices, edges[endpoint])
        for endpoint in ("tail", "head")
    }
    is_remote = vertices // tile_size != table["tile"][0].as_py()
    return _Tile(
        vertices,
        is_remote,
        edges,
        np.searchsorted(edges["tail"], np.arange(len(vertices) + 1)),
    )


def _iter_source_batches(
    offers: pd.DataFrame, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, pd.DataFrame]]:
    """Yield up to ``batch_size`` sources at a time, with their weights and their offers sorted by depth."""
    offers = offers.sort_values(["depth", "source", "vertex", "peer"])
    for _, batch_offers in offers.groupby(
        np.unique(offers["source"], return_inverse=True)[1] // batch_size
    ):
        sources, first_indices = np.unique(batch_offers["source"], return_index=True)
        yield sources, batch_offers["weight"].to_numpy()[first_indices], batch_offers


def _iter_searches(tile: _Tile, offers: pd.DataFrame) -> Iterator[_Search]:
    batch_size = max(
        1, _CELLS_PER_SEARCH // (len(tile.vertices) + len(tile.links["tail"]))
    )
    for sources, weights, batch_offers in _iter_source_batches(offers, batch_size):
        traversal = _count_paths(
            batch_offers,
            _get_cell_indices(sources, tile.vertices, batch_offers),
            tile,
            len(sources),
        )
        yield _Search(
            sources, weights, tile.vertices, tile.abroad, tile.links, *traversal
        )


def _build_outgoing_messages(search: _Search, tile_size: int) -> pd.DataFrame:
    remote_cells = np.flatnonzero(
        np.tile(search.abroad, len(search.sources)) & (search.depth > 0)
    )
    source, vertex = np.divmod(remote_cells, len(search.vertices))
    vertex = search.vertices[vertex]
    columns = (
        search.sources[source],
        search.weights[source],
        vertex,
        vertex // tile_size,
    )
    return _build_message_frame(
        _SENT_OFFER, *columns, search.depth[remote_cells], search.paths[remote_cells]
    )


def _accumulate_dependencies(
    search: _Search,
    pair_counts: np.ndarray,
    position: np.ndarray,
    replies: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's per-path target score and dependency, each edge's flow, and a mask of finished sources."""
    replies = replies[replies["source"].isin(search.sources)]
    target_score = np.divide(
        pair_counts.ravel(),
        search.paths * position,
        out=np.zeros_like(search.paths),
        where=search.depth > 0,
    )
    # Remote vertices still awaiting a reply are NaN, which propagates to every value that depends on them.
    target_score[np.tile(search.abroad, len(search.sources)) & (search.depth > 0)] = (
        np.nan
    )
    target_score[search.cells(replies)] = replies["amount"]
    is_finished = ~np.isnan(target_score.reshape(pair_counts.shape)).any(axis=1)

    dependency = np.zeros_like(target_score)
    flow = np.zeros(len(search.links["tail"]))
    for tail, head, edge in reversed(search.levels):
        contribution = target_score[head] + dependency[head]
        np.add.at(dependency, tail, contribution)
        np.add.at(
            flow,
            edge,
            np.where(
                is_finished[tail // pair_counts.shape[1]],
                search.paths[tail] * contribution,
                0,
            ),
        )
    return target_score, dependency, flow, is_finished


def _get_out_edges(tile: _Tile, vertex: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the out-degree of each ``vertex`` and the indices of all their outgoing edges."""
    end_offsets = tile.first_links[vertex + 1]
    out_degree = end_offsets - tile.first_links[vertex]
    return out_degree, np.arange(out_degree.sum()) + np.repeat(
        end_offsets - out_degree.cumsum(), out_degree
    )


def _compute_hop_bit_planes(
    tile: _Tile, sources: np.ndarray, offers: pd.DataFrame
) -> list[np.ndarray]:
    """Return bit planes of ``hops + 1`` per vertex, one bit per source, using multi-source BFS (Then et al., 2014)."""
    offer_vertices = np.searchsorted(tile.vertices, offers["vertex"])
    offer_depths = offers["depth"].to_numpy()
    offer_bits = 1 << np.searchsorted(sources, offers["source"])
    visited, to_visit = np.zeros((2, len(tile.vertices)), np.int64)
    planes, level, cursor = [], 0, 0
    while (has_pending := to_visit.any()) or cursor < len(offers):
        level = level + 1 if has_pending else int(offer_depths[cursor])
        offer_slice = slice(
            cursor, cursor := np.searchsorted(offer_depths, level, "right")
        )
        np.bitwise_or.at(to_visit, offer_vertices[offer_slice], offer_bits[offer_slice])
        to_visit &= ~visited
        visited |= to_visit
        frontier = np.flatnonzero(to_visit)
        bits = to_visit[frontier]
        planes += [
            np.zeros_like(visited) for _ in range(len(planes), (level + 1).bit_length())
        ]
        for shift, plane in enumerate(planes):
            if (level + 1) >> shift & 1:
                plane[frontier] |= bits

        out_degree, edge = _get_out_edges(tile, frontier)
        to_visit[frontier] = 0
        np.bitwise_or.at(
            to_visit, tile.links["head"][edge], np.repeat(bits, out_degree)
        )
    return planes


def _count_paths(
    offers: pd.DataFrame, offer_cells: np.ndarray, tile: _Tile, num_sources: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return cell depths, shortest-path counts and edges by level. All sources advance in lockstep (Dial, 1969)."""
    edges, n = tile.links, len(tile.vertices)
    depth = np.full(num_sources * n, -1)
    path_counts = np.zeros(num_sources * n)
    levels = []
    offer_depths = offers["depth"].to_numpy()
    offer_path_counts = offers["amount"].to_numpy()
    # The tail cell, head cell, edge index and tentative head depth of each edge awaiting relaxation.
    pending_edges = np.zeros((4, 0), np.int64)
    cursor = 0
    while pending_edges.size or cursor < len(offers):
        level = np.append(pending_edges[3], offer_depths[cursor : cursor + 1]).min()
        at_level = pending_edges[3] == level
        level_edges = pending_edges[:3, at_level & (depth[pending_edges[1]] < 0)]
        levels.append(level_edges)
        offer_indices = np.arange(
            cursor, cursor := np.searchsorted(offer_depths, level, "right")
        )
        offer_indices = offer_indices[depth[offer_cells[offer_indices]] < 0]
        reached = np.append(level_edges[1], offer_cells[offer_indices])
        np.add.at(
            path_counts,
            reached,
            np.append(path_counts[level_edges[0]], offer_path_counts[offer_indices]),
        )
        reached.sort()
        frontier = reached[np.diff(reached, prepend=-1) > 0]
        depth[frontier] = level

        vertex = frontier % n
        out_degree, edge = _get_out_edges(tile, vertex)
        head = np.repeat(frontier - vertex, out_degree) + edges["head"][edge]
        new_edges = np.array(
            [np.repeat(frontier, out_degree), head, edge, level + edges["length"][edge]]
        )
        pending_edges = np.hstack(
            [pending_edges[:, ~at_level], new_edges[:, depth[head] < 0]]
        )
    return depth, path_counts, levels


def _compute_target_weights(search: _Search) -> np.ndarray:
    """Return each local vertex's target weight: one plus the number of interior vertices on its outgoing chains."""
    interior_counts = np.bincount(
        search.links["tail"], search.links["length"] - 1, len(search.vertices)
    )
    return np.where(search.abroad, 0.0, 1 + interior_counts)


def _count_pairs(search: _Search) -> np.ndarray:
    """For each source and vertex, count the vertex pairs they represent whose paths run from one to the other.

    On a chain from the vertex back to the source, a member reaches itself and later members directly, so those
    pairs are excluded.
    """
    pair_counts = np.outer(search.weights, _compute_target_weights(search))
    source, edge = _find_edges_to_source(search)
    length = search.links["length"][edge]
    np.subtract.at(
        pair_counts, (source, search.links["tail"][edge]), length * (length - 1) // 2
    )
    return pair_counts * (search.depth >= 0).reshape(pair_counts.shape)


def _find_edges_to_source(search: _Search) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and edge indices of every edge that ends at a source."""
    return np.nonzero(search.sources[:, None] == search.vertices[search.links["head"]])


def _compute_contributions(
    search: _Search,
    pair_counts: np.ndarray,
    is_finished: np.ndarray,
    betweenness: np.ndarray,
    flow: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the finished sources' contributions to ``_results`` by source, by vertex and by edge.

    A junction's betweenness also includes the pairs that start or end inside its chains.
    """
    depth = search.depth.reshape(pair_counts.shape)
    weights = search.weights[:, None]
    target_weights = _compute_target_weights(search)
    reached = (depth >= 0) & is_finished[:, None] & ~search.abroad
    source, edge = _find_edges_to_source(search)
    cyclic = np.bincount(edge, reached[source, search.links["tail"][edge]], len(flow))
    as_target = np.where(
        reached,
        betweenness + pair_counts - weights - (depth == 0) * (target_weights - 1),
        0,
    )
    as_source = np.where(reached & (depth > 0), pair_counts - target_weights, 0)
    reached_by = (reached * weights).sum(axis=0)[search.links["tail"]]
    by_source = np.array(
        [as_source.sum(axis=1), (reached * target_weights).sum(axis=1)]
    )
    return by_source, as_target.sum(axis=0), np.array([flow, reached_by, cyclic])


def _results(
    tile: _Tile,
    sources: np.ndarray,
    by_source: np.ndarray,
    by_vertex: np.ndarray,
    by_edge: np.ndarray,
) -> pd.DataFrame:
    is_chain = tile.links["length"] > 1
    chains = tile.links["chain"][is_chain]
    by_chain = by_edge[:, is_chain]
    totals = [
        (CREDIT, tile.vertices, by_vertex),
        (CREDIT, sources, by_source[0]),
        (REACHES, sources, by_source[1]),
        (CREDIT, chains, by_chain[0]),
        (REACHED_BY, chains, by_chain[1]),
        (CYCLIC, chains, by_chain[2]),
    ]
    results = pd.concat(
        [
            _build_message_frame(kind, 0, 0, ids, 0, 0, amounts.astype(float))
            for kind, ids, amounts in totals
        ]
    )
    return results[results["amount"] != 0]


def _get_cell_indices(
    sources: np.ndarray, vertices: np.ndarray, messages: pd.DataFrame
) -> np.ndarray:
    return np.searchsorted(sources, messages["source"]) * len(
        vertices
    ) + np.searchsorted(vertices, messages["vertex"])


def _build_message_frame(*columns: np.ndarray | int) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(MESSAGE_FIELDS, columns, strict=True)))


def _read_messages(table: pa.Table, role: int) -> pd.DataFrame:
    message_lists = table.filter(table["role"].to_numpy() == role)[
        "messages"
    ].combine_chunks()
    return pa.RecordBatch.from_struct_array(message_lists.flatten()).to_pandas()


def _filter_messages(
    state: pd.DataFrame, kind: int, inbox: pd.DataFrame
) -> pd.DataFrame:
    """Return the stored messages of the given ``kind`` whose source appears in ``inbox``."""
    return state[(state["kind"] == kind) & state["source"].isin(inbox["source"])]


def _latest(existing: pd.DataFrame, updates: pd.DataFrame) -> pd.DataFrame:
    return pd.concat([existing, updates]).drop_duplicates(
        ["kind", "source", "vertex", "peer"], keep="last"
    )


def _exclude_known_messages(
    messages: pd.DataFrame, known: pd.DataFrame, keys: list[str]
) -> pd.DataFrame:
    return messages[
        ~pd.concat([known, messages]).duplicated(keys).to_numpy()[len(known) :]
    ]


def _rows(
    input_table: pa.Table,
    outbox: pd.DataFrame,
    state: pd.DataFrame,
    results: pd.DataFrame,
) -> pa.Table:
    """Build the superstep output: one row of outgoing messages per peer, one for state and one for results."""
    batch, tile = (input_table[name][0].as_py() for name in ("batch", "tile"))
    outgoing_rows = [
        (MAIL, peer, peer_messages.assign(peer=tile))
        for peer, peer_messages in outbox.groupby("peer")
    ]
    roles, tiles, frames = zip(
        *outgoing_rows, (MEMORY, tile, state), (RESULT, tile, results), strict=True
    )
    messages = pa.RecordBatch.from_pandas(
        pd.concat(frames), _MESSAGE_SCHEMA, preserve_index=False
    ).to_struct_array()
    sizes = np.array([0, *map(len, frames)])
    message_lists = pa.ListArray.from_arrays(sizes.cumsum(dtype=np.int32), messages)
    columns = {
        "batch": [batch] * len(roles),
        "tile": tiles,
        "role": pa.array(roles, pa.int32()),
        "messages": message_lists,
    }
    return pa.table(columns).filter(sizes[1:] > 0)
