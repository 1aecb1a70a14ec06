"""Linear referencing: find the nearest location on a line for each point in a list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wayline.functions import ragged
from wayline.functions.planar import TIE_TOLERANCE_M
from wayline.functions.polyline import LINE, vertices

_FIELDS = ("position", "fraction", "distance")
_LOCATIONS_TYPE = ArrayType(
    StructType([StructField(name, DoubleType()) for name in _FIELDS])
)
_DECODED_SCHEMA = (
    StructType()
    .add("line", LINE)
    .add("points", _LOCATIONS_TYPE)
    .add("vertices", _LOCATIONS_TYPE)
)
_POINTS_PER_CHUNK = 8192
_PAIRS_PER_CHUNK = 2**17
_RELATIVE_ERROR = 1e-9


def locate(
    line: Column | str, points: Column | str, tie: float = TIE_TOLERANCE_M
) -> Column:
    """Project each point onto the line and return its `position`, its `fraction` of the line's length
    and its `distance` from the line.

    `line` and `points` are arrays of structs whose first two fields are planar coordinates. If several edges are
    equally near within the tolerance `tie`, the first is used. A zero-length line gives fraction 0. The result is null
    for a point with missing coordinates, and for every point if the line is empty or has any missing coordinates.
    """

    @F.arrow_udf(_LOCATIONS_TYPE)
    @ragged.in_portions
    def locate_on_line(lines: pa.Array, point_lists: pa.Array) -> pa.Array:
        return _locate(lines, point_lists, tie)

    return locate_on_line(line, points)


def locate_on_encoded(
    encoded: Column | str, points: Column | str, tie: float
) -> Column:
    """Return the `line` as decoded by `polyline.decode`, with `locate` results for `points` and its own `vertices`.

    Both steps run in a single UDF because chaining two UDFs would keep two Python workers alive per task.
    """

    @F.arrow_udf(_DECODED_SCHEMA)
    @ragged.in_portions
    def decode_and_locate(texts: pa.Array, point_lists: pa.Array) -> pa.Array:
        lines = vertices(texts)
        return pa.StructArray.from_arrays(
            [
                lines,
                *(
                    _locate(lines, query_points, tie)
                    for query_points in (point_lists, lines)
                ),
            ],
            _DECODED_SCHEMA.names,
        )

    return decode_and_locate(encoded, points)


def _locate(lines: pa.Array, point_lists: pa.Array, tie: float) -> pa.Array:
    line_offsets = ragged.list_offsets(lines)
    point_offsets = ragged.list_offsets(point_lists)
    vertex = _places(lines)
    point = _places(point_lists)
    cum_length = np.zeros(len(vertex))
    for start, end in zip(line_offsets, line_offsets[1:]):
        cum_length[start + 1 : end] = np.cumsum(np.abs(np.diff(vertex[start:end])))

    row = ragged.parent_indices(point_offsets)
    first = line_offsets[row]
    last = line_offsets[row + 1] - 1
    null_mask = ~np.isfinite(point) | (last < first)
    null_mask |= np.isin(
        row, ragged.parent_indices(line_offsets)[~np.isfinite(vertex + cum_length)]
    )
    valid_idx = np.flatnonzero(~null_mask)
    locations = np.zeros((len(_FIELDS), len(point)))
    for start in range(0, len(valid_idx), _POINTS_PER_CHUNK):
        chunk = valid_idx[start : start + _POINTS_PER_CHUNK]
        locations[:, chunk] = _find_nearest_locations(
            vertex, cum_length, point[chunk], first[chunk], last[chunk], tie
        )
    return ragged.pack_structs(
        point_offsets, null_mask, **dict(zip(_FIELDS, locations))
    )


def _places(point_lists: pa.Array) -> np.ndarray:
    x, y = ragged.fields(point_lists, 0, 1)
    return x + 1j * y


def _find_nearest_locations(vertex, cum_length, point, first, last, tie):
    """Return each point's position, fraction and distance on the line spanning vertices `first` to `last`."""
    pairs = _find_candidate_edges(vertex, cum_length, point, first, last, tie)
    if pairs is None:
        halves = zip(*(np.array_split(column, 2) for column in (point, first, last)))
        return np.concatenate(
            [
                _find_nearest_locations(vertex, cum_length, *half, tie)
                for half in halves
            ],
            axis=1,
        )

    point_idx, edge = pairs
    edge_vec = vertex[np.minimum(edge + 1, last[point_idx])] - vertex[edge]
    point_vec = point[point_idx] - vertex[edge]
    length_sq = edge_vec.real**2 + edge_vec.imag**2
    edge_fraction = np.clip(
        (point_vec.real * edge_vec.real + point_vec.imag * edge_vec.imag)
        / np.where(length_sq > 0, length_sq, 1),
        0,
        1,
    )
    distance = np.abs(point_vec - edge_fraction * edge_vec)

    min_distance = np.full(len(point), np.inf)
    nearest_edge = last.copy()
    np.minimum.at(min_distance, point_idx, distance)
    is_tied = distance <= min_distance[point_idx] + tie
    np.minimum.at(nearest_edge, point_idx[is_tied], edge[is_tied])
    best_idx = np.flatnonzero(edge == nearest_edge[point_idx])
    best_idx = best_idx[np.argsort(point_idx[best_idx])]

    measure = cum_length[nearest_edge] + edge_fraction[best_idx] * np.abs(
        edge_vec[best_idx]
    )
    return (
        nearest_edge - first + edge_fraction[best_idx],
        measure / np.where(cum_length[last] > 0, cum_length[last], 1),
        distance[best_idx],
    )


def _find_candidate_edges(vertex, cum_length, point, low, high, tie):
    """Find candidate (point, edge) pairs by branch and bound, bisecting each line instead of scanning every edge.

    For a subline of length L whose endpoints are at distances a and b from a point, (a + b - L) / 2 is a lower bound
    on the distance. A line that repeatedly revisits a location produces many candidates. Returns None if there is
    more than one point and the number of pairs exceeds `_PAIRS_PER_CHUNK`.
    """
    point_idx = np.arange(len(point))
    dist_low, dist_high = np.abs(point - vertex[low]), np.abs(point - vertex[high])
    min_distance = np.minimum(dist_low, dist_high)
    tolerance = tie + _RELATIVE_ERROR * (cum_length[high] + min_distance)
    pairs = []
    while len(point_idx):
        if (
            len(point) > 1
            and len(point_idx) + sum(len(edges) for _, edges in pairs)
            > _PAIRS_PER_CHUNK
        ):
            return None
        length = cum_length[high] - cum_length[low]
        is_candidate = (dist_low + dist_high - length) / 2 <= min_distance[
            point_idx
        ] + tolerance[point_idx]
        is_leaf = (high - low <= 1) | (length == 0)
        pairs.append((point_idx[is_candidate & is_leaf], low[is_candidate & is_leaf]))
        split_idx = np.flatnonzero(is_candidate & ~is_leaf)
        point_idx, low, high, dist_low, dist_high = (
            column[split_idx] for column in (point_idx, low, high, dist_low, dist_high)
        )
        middle = (low + high) // 2
        dist_middle = np.abs(point[point_idx] - vertex[middle])
        np.minimum.at(min_distance, point_idx, dist_middle)
        halves = (
            (point_idx, point_idx),
            (low, middle),
            (middle, high),
            (dist_low, dist_middle),
            (dist_middle, dist_high),
        )
        point_idx, low, high, dist_low, dist_high = (
            np.concatenate(column) for column in halves
        )
    return (np.concatenate(column) for column in zip(*pairs))
