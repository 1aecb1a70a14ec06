"""Coordinate transforms between WGS84 degrees and the Krovak projection (EPSG:5514, easting and northing in metres).

The formulas follow EPSG Guidance Note 7-2, expressed with isometric latitudes. They are built as chains of lateral
column aliases rather than single expressions, so that each term is computed once in generated code.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.region import LATITUDE_BOUNDS, LONGITUDE_BOUNDS

WGS84_SRID = 4326
PLANE_SRID = 5514

# Semi-major axis in metres and flattening of the two ellipsoids.
WGS84_A, WGS84_F = 6378137.0, 1 / 298.257223563
BESSEL_A, BESSEL_F = 6377397.155, 1 / 299.1528128

# The Bessel ellipsoid's centre in WGS84 geocentric metres.
DATUM_SHIFT = (589.0, 76.0, 480.0)

# Parameters of the Krovak projection.
CENTRE_LATITUDE = math.radians(49 + 30 / 60)
ORIGIN_LONGITUDE = math.radians(24 + 50 / 60)
AXIS_COLATITUDE = math.radians(30 + 17 / 60 + 17.30311 / 3600)
STANDARD_PARALLEL = math.radians(78 + 30 / 60)
SCALE = 0.9999

_E2 = BESSEL_F * (2 - BESSEL_F)
_E = math.sqrt(_E2)
_SIN_CENTRE = math.sin(CENTRE_LATITUDE)
_SIN_AXIS = math.sin(AXIS_COLATITUDE)
_COS_AXIS = math.cos(AXIS_COLATITUDE)
_STRETCH = math.sqrt(1 + _E2 * math.cos(CENTRE_LATITUDE) ** 4 / (1 - _E2))
_SPHERE_OFFSET = math.atanh(_SIN_CENTRE / _STRETCH) - _STRETCH * (
    math.atanh(_SIN_CENTRE) - _E * math.atanh(_E * _SIN_CENTRE)
)
_CONE = math.sin(STANDARD_PARALLEL)
_CONE_RADIUS = (
    SCALE
    * BESSEL_A
    * math.sqrt(1 - _E2)
    / (1 - _E2 * _SIN_CENTRE**2)
    / math.tan(STANDARD_PARALLEL)
)

# Coefficients of sin 2x, sin 4x, ... for converting conformal to geodetic latitude (Snyder 1987, formula 3-5).
_TO_GEODETIC = (
    _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12 + 13 * _E2**4 / 360,
    7 * _E2**2 / 48 + 29 * _E2**3 / 240 + 811 * _E2**4 / 11520,
    7 * _E2**3 / 120 + 81 * _E2**4 / 1120,
    4279 * _E2**4 / 161280,
)


def is_valid_lon_lat(lon: str = "longitude", lat: str = "latitude") -> Column:
    """Return whether a point is within the supported region's bounds. Null coordinates give false, never null."""
    return F.expr(
        f"{lon} IS NOT NULL AND {lon} >= {LONGITUDE_BOUNDS[0]} AND {lon} <= {LONGITUDE_BOUNDS[1]} AND "
        f"{lat} IS NOT NULL AND {lat} >= {LATITUDE_BOUNDS[0]} AND {lat} <= {LATITUDE_BOUNDS[1]}"
    )


def to_plane(df: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Add projected `x` and `y` columns computed from longitude and latitude in degrees."""
    steps = [
        f"radians({lon}) AS _lon",
        f"radians({lat}) AS _lat",
        *_transform_datum_sql((WGS84_A, WGS84_F), (BESSEL_A, BESSEL_F), -1),
        "_north / sqrt(_north * _north + _out * _out) AS _sin",
        f"{_STRETCH}D * ({_atanh_sql('_sin')} - {_E}D * {_atanh_sql(f'{_E}D * _sin')}) + {_SPHERE_OFFSET}D AS _iso",
        "exp(_iso) AS _grown",
        "2 / (_grown + 1 / _grown) AS _cos_u",
        "_grown * _cos_u - 1 AS _sin_u",
        f"{_STRETCH}D * ({ORIGIN_LONGITUDE}D - atan2(_gy, _gx)) AS _v",
        "_cos_u * cos(_v) AS _towards",
        f"{_COS_AXIS}D * _sin_u + {_SIN_AXIS}D * _towards AS _sin_t",
        f"{_CONE}D * atan2(_cos_u * sin(_v), {_COS_AXIS}D * _towards - {_SIN_AXIS}D * _sin_u) AS _angle",
        f"{_CONE_RADIUS}D * exp({_CONE}D * ({math.atanh(_CONE)}D - {_atanh_sql('_sin_t')})) AS _radius",
    ]
    return _derive_columns(
        df, steps, "-_radius * sin(_angle) AS x, -_radius * cos(_angle) AS y"
    )


def to_plane_if_valid(
    df: DataFrame, lon: str = "longitude", lat: str = "latitude"
) -> DataFrame:
    """Apply `to_plane`, setting `x` and `y` to null for invalid coordinates."""
    masked_df = df.withColumn(
        "_valid_lat", F.when(is_valid_lon_lat(lon, lat), F.col(lat))
    )
    return to_plane(masked_df, lon, "_valid_lat").drop("_valid_lat")


def to_degrees(
    df: DataFrame, x: str = "x", y: str = "y", names=("longitude", "latitude")
) -> DataFrame:
    """Add longitude and latitude columns, named by `names`, computed from projected coordinates."""
    series = " + ".join(
        f"{coeff}D * sin({2 * k} * _conformal)"
        for k, coeff in enumerate(_TO_GEODETIC, 1)
    )
    steps = [
        f"atan2(-{x}, -{y}) / {_CONE}D AS _d",
        f"({x} * {x} + {y} * {y}) / {_CONE_RADIUS**2}D AS _squared",
        f"{math.exp(math.atanh(_CONE))}D * pow(_squared, {-0.5 / _CONE}D) AS _grown",
        "2 / (_grown + 1 / _grown) AS _cos_t",
        "_grown * _cos_t - 1 AS _sin_t",
        "_cos_t * cos(_d) AS _away",
        f"{_COS_AXIS}D * _sin_t - {_SIN_AXIS}D * _away AS _sin_u",
        f"atan2(_cos_t * sin(_d), {_COS_AXIS}D * _away + {_SIN_AXIS}D * _sin_t) AS _v",
        f"{ORIGIN_LONGITUDE}D - _v / {_STRETCH}D AS _lon",
        f"2 * atan(exp(({_atanh_sql('_sin_u')} - {_SPHERE_OFFSET}D) / {_STRETCH}D)) - pi() / 2 AS _conformal",
        f"_conformal + {series} AS _lat",
        *_transform_datum_sql((BESSEL_A, BESSEL_F), (WGS84_A, WGS84_F), 1),
    ]
    return _derive_columns(
        df,
        steps,
        f"degrees(atan2(_gy, _gx)) AS {names[0]}, degrees(atan2(_north, _out)) AS {names[1]}",
    )


def plane_of(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """NumPy version of `to_plane`, for vertices of nested geometries where chained column aliases cannot be used."""
    lon, lat = _transform_datum(
        np.radians(lon), np.radians(lat), (WGS84_A, WGS84_F), (BESSEL_A, BESSEL_F), -1
    )
    iso_lat = (
        _STRETCH * (np.arctanh(np.sin(lat)) - _E * np.arctanh(_E * np.sin(lat)))
        + _SPHERE_OFFSET
    )
    oblique_lon, oblique_iso_lat = _rotate_sphere(
        _STRETCH * (ORIGIN_LONGITUDE - lon), iso_lat, AXIS_COLATITUDE
    )
    radius = _CONE_RADIUS * np.exp(_CONE * (math.atanh(_CONE) - oblique_iso_lat))
    return -radius * np.sin(_CONE * oblique_lon), -radius * np.cos(_CONE * oblique_lon)


def degrees_of(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """NumPy version of `to_degrees`."""
    oblique_iso_lat = math.atanh(_CONE) - np.log(np.hypot(x, y) / _CONE_RADIUS) / _CONE
    west_lon, iso_lat = _rotate_sphere(
        np.arctan2(-x, -y) / _CONE, oblique_iso_lat, -AXIS_COLATITUDE
    )
    conformal_lat = np.arctan(np.sinh((iso_lat - _SPHERE_OFFSET) / _STRETCH))
    lat = conformal_lat + sum(
        coeff * np.sin(2 * k * conformal_lat) for k, coeff in enumerate(_TO_GEODETIC, 1)
    )
    lon_lat = _transform_datum(
        ORIGIN_LONGITUDE - west_lon / _STRETCH,
        lat,
        (BESSEL_A, BESSEL_F),
        (WGS84_A, WGS84_F),
        1,
    )
    return np.degrees(lon_lat[0]), np.degrees(lon_lat[1])


def _rotate_sphere(
    longitude: np.ndarray, iso_lat: np.ndarray, tilt: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longitude and isometric latitude on a sphere whose axis is tilted towards longitude 0."""
    rotated = (np.cos(longitude) / np.cosh(iso_lat) + 1j * np.tanh(iso_lat)) * np.exp(
        1j * tilt
    )
    return np.arctan2(np.sin(longitude) / np.cosh(iso_lat), rotated.real), np.arctanh(
        rotated.imag
    )


def _transform_datum(
    lon, lat, source: tuple[float, float], target: tuple[float, float], sign: int
) -> tuple:
    """NumPy version of `_transform_datum_sql`. Inputs and outputs are in radians."""
    (a1, f1), (a2, f2) = source, target
    dx, dy, dz = (sign * shift for shift in DATUM_SHIFT)
    normal_radius = a1 / np.sqrt(1 - f1 * (2 - f1) * np.sin(lat) ** 2)
    xy = normal_radius * np.cos(lat) * np.exp(1j * lon) + complex(dx, dy)
    z = normal_radius * (1 - f1) ** 2 * np.sin(lat) + dz
    reduced_lat = np.arctan2(z, np.abs(xy) * (1 - f2))
    a_e2 = a2 * f2 * (2 - f2)
    north = z + a_e2 / (1 - f2) * np.sin(reduced_lat) ** 3
    radial = np.abs(xy) - a_e2 * np.cos(reduced_lat) ** 3
    return np.angle(xy), np.arctan2(north, radial)


def _atanh_sql(value: str) -> str:
    return f"(ln(try_divide(1 + {value}, 1 - {value})) / 2)"


def _transform_datum_sql(
    source: tuple[float, float], target: tuple[float, float], sign: int
) -> list[str]:
    """Return SQL expressions that shift `_lon` and `_lat` (radians) to another datum using Bowring's closed formula.
    The outputs are direction vectors: (`_gx`, `_gy`) for longitude and (`_out`, `_north`) for latitude.
    """
    (a1, f1), (a2, f2) = source, target
    e1, e2 = f1 * (2 - f1), f2 * (2 - f2)
    dx, dy, dz = (sign * shift for shift in DATUM_SHIFT)
    return [
        "sin(_lat) AS _sin_lat",
        f"{a1}D / sqrt(1 - {e1}D * _sin_lat * _sin_lat) AS _normal",
        "_normal * cos(_lat) AS _parallel",
        f"_parallel * cos(_lon) + {dx}D AS _gx",
        f"_parallel * sin(_lon) + {dy}D AS _gy",
        f"_normal * {1 - e1}D * _sin_lat + {dz}D AS _gz",
        "sqrt(_gx * _gx + _gy * _gy) AS _axial",
        f"_gz / (_axial * {1 - f2}D) AS _tan_b",
        "1 / sqrt(1 + _tan_b * _tan_b) AS _cos_b",
        "_tan_b * _cos_b AS _sin_b",
        f"_gz + {e2 * a2 / (1 - f2)}D * _sin_b * _sin_b * _sin_b AS _north",
        f"_axial - {e2 * a2}D * _cos_b * _cos_b * _cos_b AS _out",
    ]


def _derive_columns(df: DataFrame, steps: list[str], output_sql: str) -> DataFrame:
    # `inline` prevents Catalyst from copying the whole expression chain into every downstream filter and join key.
    input_columns = [f"`{name}`" for name in df.columns]
    return df.selectExpr("*", *steps).selectExpr(
        *input_columns, f"inline(array(struct({output_sql})))"
    )
