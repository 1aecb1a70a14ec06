"""Distances on the WGS84 ellipsoid and on the mean sphere."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from wayline.functions import ragged
from wayline.functions.projection import WGS84_A, WGS84_F

MEAN_RADIUS_M = 6371008.7714

# Up to this distance, converting a chord to an arc on the mean sphere is within 0.02 mm of the geodesic.
SHORT_DISTANCE_LIMIT_M = 10_000
_AZIMUTH_BISECTION_STEPS = 40


def great_circle_m(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Return the great-circle (haversine) distance in metres on the mean sphere."""
    return F.expr(great_circle_sql(lon1, lat1, lon2, lat2))


def great_circle_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return f"""2 * {MEAN_RADIUS_M}D * asin(sqrt(
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))"""


@F.arrow_udf(ArrayType(DoubleType()))
def geodesic_steps(longitudes: pa.Array, latitudes: pa.Array) -> pa.Array:
    """Return each point's geodesic distance in metres from the previous point in its array, or 0 for the first."""
    offsets = ragged.list_offsets(longitudes)
    lon = longitudes.flatten().to_numpy()
    lat = latitudes.flatten().to_numpy()
    prev_idx = np.maximum(
        np.arange(len(lon)) - 1, offsets[ragged.parent_indices(offsets)]
    )
    points = geocentric(lon, lat)
    distances = short_distance(points[prev_idx], points)
    far_idx = np.flatnonzero(distances > SHORT_DISTANCE_LIMIT_M)
    distances[far_idx] = _vincenty_distance(
        lon[prev_idx[far_idx]], lat[prev_idx[far_idx]], lon[far_idx], lat[far_idx]
    )
    return ragged.pack_lists(offsets, distances)


def geocentric(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Convert points on the ellipsoid to geocentric (ECEF) coordinates in metres, one row per point."""
    lon, lat = np.radians(lon), np.radians(lat)
    e2 = WGS84_F * (2 - WGS84_F)
    normal_radius = WGS84_A / np.sqrt(1 - e2 * np.sin(lat) ** 2)
    xy_radius = normal_radius * np.cos(lat)
    return np.stack(
        [
            xy_radius * np.cos(lon),
            xy_radius * np.sin(lon),
            normal_radius * (1 - e2) * np.sin(lat),
        ],
        axis=-1,
    )


def short_distance(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Approximate the surface distance between geocentric points. See `SHORT_DISTANCE_LIMIT_M` for accuracy."""
    chord = np.sqrt(((start - end) ** 2).sum(axis=-1))
    return 2 * MEAN_RADIUS_M * np.arcsin(np.minimum(chord / (2 * MEAN_RADIUS_M), 1))


def _vincenty_distance(lon1, lat1, lon2, lat2) -> np.ndarray:
    """Compute geodesic distance with Vincenty's series (1975), even for antipodal points where his iteration fails.

    The points are swapped and mirrored so that the start is in the southern hemisphere and farther from the equator.
    The longitude difference then increases with the azimuth (Karney 2013), so bisection always converges.
    """
    target_delta_lon = np.radians(np.abs((lon2 - lon1 + 180) % 360 - 180))
    swap = np.abs(lat1) < np.abs(lat2)
    start_lat, end_lat = np.radians(np.where(swap, lat2, lat1)), np.radians(
        np.where(swap, lat1, lat2)
    )
    start_lat, end_lat = -np.abs(start_lat), np.where(start_lat > 0, -end_lat, end_lat)
    start_lat, end_lat = (
        np.arctan2((1 - WGS84_F) * np.sin(lat), np.cos(lat))
        for lat in (start_lat, end_lat)
    )

    azimuth = np.zeros_like(target_delta_lon)
    for step in range(1, _AZIMUTH_BISECTION_STEPS + 1):
        candidate = azimuth + np.pi / 2**step
        azimuth = np.where(
            _trace_geodesic(candidate, start_lat, end_lat)[0] <= target_delta_lon,
            candidate,
            azimuth,
        )
    delta_lon, length = _trace_geodesic(azimuth, start_lat, end_lat)
    # Correct for the residual longitude with Clairaut's relation. Along the equator, this is the entire distance.
    return length + WGS84_A * np.sin(azimuth) * np.cos(start_lat) * (
        target_delta_lon - delta_lon
    )


def _trace_geodesic(azimuth, start_lat, end_lat) -> tuple[np.ndarray, np.ndarray]:
    """Return the longitude difference and length in metres of a geodesic between two reduced latitudes."""
    sin_start = np.sin(start_lat)
    sin_end = np.sin(end_lat)
    east = np.sin(azimuth) * np.cos(start_lat)
    north = np.cos(azimuth) * np.cos(start_lat)
    north_at_end = np.sqrt(
        np.maximum(north**2 + (sin_start - sin_end) * (sin_start + sin_end), 0)
    )
    arc1 = np.arctan2(sin_start, north)
    arc2 = np.arctan2(sin_end, north_at_end)
    sphere_delta_lon = np.arctan2(east * sin_end, north_at_end) - np.arctan2(
        east * sin_start, north
    )
    arc = arc2 - arc1
    cos_2mid = np.cos(arc1 + arc2)
    cos_sq_alpha = 1 - east**2
    sin_arc = np.sin(arc)
    term2 = np.cos(arc) * (2 * cos_2mid**2 - 1)

    c = WGS84_F / 16 * cos_sq_alpha * (4 + WGS84_F * (4 - 3 * cos_sq_alpha))
    delta_lon = sphere_delta_lon - (1 - c) * WGS84_F * east * (
        arc + c * sin_arc * (cos_2mid + c * term2)
    )
    u2 = cos_sq_alpha * (1 / (1 - WGS84_F) ** 2 - 1)
    a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    delta_arc = (
        b
        * sin_arc
        * (
            cos_2mid
            + b
            / 4
            * (term2 - b / 6 * cos_2mid * (4 * sin_arc**2 - 3) * (4 * cos_2mid**2 - 3))
        )
    )
    return delta_lon, WGS84_A * (1 - WGS84_F) * a * (arc - delta_arc)
