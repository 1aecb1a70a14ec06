"""Connected components and shortest paths for spatial graphs.

Both operators partition the graph into square tiles and process each tile in a task. The data per tile is bounded by
spatial density rather than total graph size, and the number of shuffles does not grow with the graph's diameter.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wayline.functions import ragged
from wayline.operators.grid import (
    CELL_KEYS,
    explode_edge_cells,
    with_point_cells,
    points_to_edges,
)
from wayline.session import get_parallelism
from wayline.sources.scratch import stage

_COMPONENT_TILE_M = 4000.0
_TILE_MERGE_FACTOR = 16
_REQUESTS_PER_TASK = 500_000
_DISTANCES_AT_ONCE = 2**21


def connected_components(
    links: DataFrame, tile_m: float = _COMPONENT_TILE_M
) -> DataFrame:
    """Label each `node` with its `component`, the lowest node ID in its connected component.

    Each link connects `source` and `target` near the location `x`, `y`. Components are computed per tile and
    linked where they share a node. The algorithm then recurses on that much smaller graph with larger tiles.
    """
    return _compute_components(
        with_point_cells(links, tile_m).select("source", "target", *CELL_KEYS)
    )


def _compute_components(links: DataFrame) -> DataFrame:
    tiles = links.distinct().groupBy(*CELL_KEYS)
    labels = tiles.applyInArrow(
        _label_tile, "node long, component long, cell_x int, cell_y int"
    )
    nodes = stage(
        labels.groupBy("node").agg(
            F.expr("sort_array(collect_set(component)) AS labels"),
            *(F.min(axis).alias(axis) for axis in CELL_KEYS),
        )
    )
    local_components = nodes.selectExpr("node", "labels[0] AS component")
    cross_tile_links = nodes.selectExpr(
        "labels[0] AS source",
        "explode(slice(labels, 2, size(labels))) AS target",
        *(f"int({axis} DIV {_TILE_MERGE_FACTOR}) AS {axis}" for axis in CELL_KEYS),
    )
    if cross_tile_links.isEmpty():
        return local_components
    merged = _compute_components(cross_tile_links).toDF("component", "merged")
    return local_components.join(merged, "component", "left").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def _label_tile(links: pa.Table) -> pa.Table:
    nodes, component_ids = label_local_components(
        links["source"].to_numpy(), links["target"].to_numpy()
    )
    tile_cols = {axis: pa.repeat(links[axis][0], len(nodes)) for axis in CELL_KEYS}
    return pa.table({"node": nodes, "component": component_ids, **tile_cols})


def label_local_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the lowest node ID in each node's component."""
    nodes, endpoint_indices = np.unique([sources, targets], return_inverse=True)
    parent = np.arange(len(nodes))
    while np.ptp(roots := parent[endpoint_indices.reshape(2, -1)], axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return nodes, nodes[parent]


def shortest_paths(
    requests: DataFrame, arcs: DataFrame, limit: float, via: bool = True
) -> DataFrame:
    """Return the requests whose shortest path is at most `limit`, adding its `length` and optionally its arcs (`via`).

    Requests and arcs go from `source` to `target` and include the source coordinates `x`, `y`. Arcs also have a label
    `arc` and a `length` no shorter than the straight-line distance. A qualifying path therefore stays within `limit` of
    its source, so each tile needs only the arcs within that margin. Skewed tiles are salted by source across
    several tasks, which requires another pass over the requests.
    """
    tile_m = 2 * limit
    n_partitions = get_parallelism(arcs.sparkSession)
    tiled_requests = with_point_cells(requests, tile_m).withColumn("n_shares", F.lit(1))
    tiled_arcs = explode_edge_cells(points_to_edges(arcs), tile_m, limit).withColumn(
        "n_shares", F.lit(1)
    )
    if requests.count() > _REQUESTS_PER_TASK:
        salt_counts = stage(
            tiled_requests.groupBy(*CELL_KEYS).agg(
                F.expr(f"int(count(*) DIV {_REQUESTS_PER_TASK}) + 1 AS n_shares")
            )
        )
        tiled_requests, tiled_arcs = (
            df.drop("n_shares").join(salt_counts, CELL_KEYS)
            for df in (tiled_requests, tiled_arcs)
        )
    tiled_requests = tiled_requests.selectExpr(
        *requests.columns, *CELL_KEYS, "pmod(hash(source), n_shares) AS share"
    )
    tiled_arcs = tiled_arcs.selectExpr(
        "source",
        "target",
        "length",
        "arc",
        *CELL_KEYS,
        "explode(sequence(0, n_shares - 1)) share",
    )

    path_fields = [
        StructField("length", DoubleType()),
        StructField("via", ArrayType(arcs.schema["arc"].dataType)),
    ][: 1 + via]
    grouped = [
        df.repartition(n_partitions, *CELL_KEYS, "share").groupBy(*CELL_KEYS, "share")
        for df in (tiled_requests, tiled_arcs)
    ]
    paths = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(
            lambda request_group, arc_group: _solve_path_requests(
                request_group, arc_group, limit, via
            ),
            StructType(tiled_requests.schema.fields + path_fields),
        )
    )
    return paths.drop(*CELL_KEYS, "share")


def _solve_path_requests(
    requests: pa.Table, arcs: pa.Table, limit: float, via: bool
) -> pa.Table:
    """Compute shortest paths for one task's requests. Arcs are sorted to break ties deterministically."""
    requests, arcs = requests.sort_by("source"), arcs.sort_by(
        [(name, "ascending") for name in ("source", "target", "arc")]
    )
    endpoints = [
        table[name].to_numpy()
        for table in (requests, arcs)
        for name in ("source", "target")
    ]
    nodes = np.unique(np.concatenate(endpoints))
    sources, targets, arc_sources, arc_targets = (
        nodes.searchsorted(node_ids) for node_ids in endpoints
    )
    origins, origin_indices = np.unique(sources, return_inverse=True)
    csr_graph = (
        arc_sources.searchsorted(np.arange(len(nodes) + 1)),
        arc_targets,
        arcs["length"].to_numpy(),
    )

    results = []
    batch_size = _DISTANCES_AT_ONCE // len(nodes) + 1
    for batch_start in range(0, len(origins) + 1, batch_size):
        low, high = origin_indices.searchsorted([batch_start, batch_start + batch_size])
        flat_targets = (origin_indices[low:high] - batch_start) * len(nodes) + targets[
            low:high
        ]
        distance, last_arc = _search_from_origins(
            *csr_graph,
            origins[batch_start : batch_start + batch_size],
            flat_targets,
            limit,
        )
        reachable = np.isfinite(distance[flat_targets])
        results.append(
            requests[low:high]
            .filter(reachable)
            .append_column("length", pa.array(distance[flat_targets[reachable]]))
        )
        if via:
            predecessors = (
                np.arange(len(distance)) // len(nodes) * len(nodes)
                + np.append(arc_sources, 0)[last_arc]
            )
            offsets, path_indices = ragged.backtrack_paths(
                predecessors, flat_targets[reachable], last_arc >= 0
            )
            labels = arcs["arc"].combine_chunks().take(last_arc[path_indices])
            results[-1] = results[-1].append_column(
                "via", ragged.pack_lists(offsets, labels)
            )
    return pa.concat_tables(results)


def _search_from_origins(
    arc_offsets, arc_targets, arc_lengths, origins, flat_targets, limit
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened (origin, node) arrays of distances and predecessor arcs (-1 if none).

    All origins are searched together, advancing one arc per iteration. Each search is bounded by `limit` or, once all
    its targets are reached, by the furthest target. Only distances within that bound are final.
    """
    n_nodes = len(arc_offsets) - 1
    distance = np.full(len(origins) * n_nodes, np.inf)
    last_arc = np.full(len(distance), -1, np.int32)
    frontier = np.arange(len(origins)) * n_nodes + origins
    target_offsets = (flat_targets // n_nodes).searchsorted(np.arange(len(origins)))
    distance[frontier] = 0
    while len(frontier):
        cutoffs = np.minimum(
            np.maximum.reduceat(distance[flat_targets], target_offsets), limit
        )
        origin_indices, node_indices = np.divmod(frontier, n_nodes)
        offsets = np.concatenate(
            [[0], np.cumsum(arc_offsets[node_indices + 1] - arc_offsets[node_indices])]
        )
        parents = ragged.parent_indices(offsets)
        arc_indices = (
            np.arange(len(parents))
            - offsets[parents]
            + arc_offsets[node_indices[parents]]
        )
        neighbours = origin_indices[parents] * n_nodes + arc_targets[arc_indices]
        new_distance = distance[frontier[parents]] + arc_lengths[arc_indices]
        improved = np.flatnonzero(
            (new_distance < distance[neighbours])
            & (new_distance <= cutoffs[origin_indices[parents]])
        )
        improved = improved[np.argsort(new_distance[improved], kind="stable")]
        frontier, best = np.unique(neighbours[improved], return_index=True)
        distance[frontier], last_arc[frontier] = (
            new_distance[improved[best]],
            arc_indices[improved[best]],
        )
    return distance, last_arc
