"""Wrap Python functions as Arrow UDFs whose working memory does not depend on Spark's batch size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Small enough for a slice's arrays to fit in the CPU cache.
_SLICE_BYTES = 2**17


def batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of up to about `_SLICE_BYTES` each, excluding the slice's first text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def make_batch_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each slice with one list per column. The first column must be text."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*(column[row_slice].to_pylist() for column in columns))
            for row_slice in batch_slices(columns[0])
        )
        return pa.concat_arrays([pa.array(chunk, return_type) for chunk in chunks])

    return F.arrow_udf(apply, from_arrow_type(return_type))


def make_row_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Like `make_batch_udf`, but call `func` once per row with that row's values."""
    return make_batch_udf(lambda *columns: list(map(func, *columns)), return_type)


def struct_list_type(**fields: pa.DataType) -> pa.DataType:
    """Return the Arrow type for a list of structs with the given fields."""
    return pa.list_(pa.struct(fields))
