"""Decoding for the encoded polyline format with six-decimal precision (polyline6), latitude first."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wayline.functions import ragged

UNITS_PER_DEGREE = 1e6
LINE = ArrayType(
    StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])
)

# Each character is 63 plus a 5-bit chunk of a value (least significant first), plus 32 if another chunk follows.
_BIAS, _BITS, _MORE = 63, 5, 32


def vertex_count(encoded: str) -> Column:
    """Count the encoded vertices. Returns null if the string has invalid characters or a truncated coordinate pair."""
    n_values = f"length(regexp_replace({encoded}, '[_-~]+', ''))"
    return F.expr(
        rf"CASE WHEN {encoded} RLIKE r'\A[?-~]*+(?<![_-~])\z' AND {n_values} % 2 = 0 THEN int({n_values} DIV 2) END"
    )


@F.arrow_udf(LINE)
@ragged.in_portions
def decode(texts: pa.Array) -> pa.Array:
    """Decode well-formed polylines (those with a non-null `vertex_count`). Null decodes to an empty line."""
    return vertices(texts)


def vertices(texts: pa.Array) -> pa.Array:
    """Decode polylines into vertices. This is the plain Python version of `decode`, for use inside other UDFs."""
    encoded = texts.fill_null("").to_pylist()
    codes = (
        np.frombuffer("".join(encoded).encode("ascii"), np.uint8).astype(np.int64)
        - _BIAS
    )
    value_offsets = np.concatenate([[0], np.flatnonzero(codes < _MORE) + 1])
    chunk_idx = (
        np.arange(len(codes)) - value_offsets[ragged.parent_indices(value_offsets)]
    )
    zigzag = np.add.reduceat((codes % _MORE) << (_BITS * chunk_idx), value_offsets[:-1])
    deltas = ((zigzag >> 1) ^ -(zigzag & 1)).reshape(-1, 2)

    line_offsets = (
        np.searchsorted(value_offsets, np.cumsum([0, *map(len, encoded)])) // 2
    )
    cum_deltas = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(deltas, axis=0)])
    lat, lon = (
        (cum_deltas[1:] - cum_deltas[line_offsets[ragged.parent_indices(line_offsets)]])
        / UNITS_PER_DEGREE
    ).T
    return ragged.pack_structs(line_offsets, lon=lon, lat=lat)
