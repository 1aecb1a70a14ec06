"""Convert between Arrow list columns and flat NumPy arrays to vectorise operations over a batch of lines."""

from collections.abc import Callable
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VALUES_PER_CHUNK = 2**17


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened array, then the total length. Null lists count as empty."""
    return np.concatenate(
        [[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
    )


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def chunk_slices(lists: pa.Array, chunk_size: int) -> list[slice]:
    """Split a batch into slices of whole lists, each with at most `chunk_size` elements beyond its first list."""
    return _slices_by_size(list_offsets(lists)[1:], chunk_size)


def in_portions(work: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Decorate a function of Arrow columns to run on chunks of whole rows, sized by value count.

    The function must process rows independently. Its intermediate arrays are many times larger than its input, and
    chunking keeps them from growing with the batch size.
    """

    @wraps(work)
    def wrapper(*columns: pa.Array) -> pa.Array:
        end_offsets = np.cumsum(
            np.broadcast_to(sum(map(_count_values, columns)), len(columns[0]))
        )
        return pa.concat_arrays(
            [
                work(*(rows[chunk] for rows in columns))
                for chunk in _slices_by_size(end_offsets, _VALUES_PER_CHUNK)
            ]
        )

    return wrapper


def _slices_by_size(end_offsets: np.ndarray, chunk_size: int) -> list[slice]:
    split_idx = np.flatnonzero(np.diff(end_offsets // chunk_size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_idx.tolist(), len(end_offsets)])
    ]


def _count_values(rows: pa.Array) -> np.ndarray | int:
    """Recursively count the scalar values and string bytes in each row. Returns a single count for fixed-size types."""
    if isinstance(rows, pa.StructArray):
        return sum(map(_count_values, rows.flatten()))
    if isinstance(rows, pa.StringArray | pa.LargeStringArray):
        return pc.binary_length(rows).fill_null(0).to_numpy()
    if not isinstance(rows, pa.ListArray | pa.LargeListArray):
        return 1
    offsets = list_offsets(rows)
    child_counts = _count_values(rows.flatten())
    return np.diff(
        offsets * child_counts
        if np.isscalar(child_counts)
        else np.concatenate([[0], np.cumsum(child_counts)])[offsets]
    )


def fields(lists: pa.Array, *names: str | int) -> list[np.ndarray]:
    """Extract struct fields from the flattened elements, by name or position. Nulls become NaN."""
    elements = lists.flatten()
    columns = elements.flatten()
    field_indices = [
        name if isinstance(name, int) else elements.type.get_field_index(name)
        for name in names
    ]
    return [columns[idx].to_numpy(zero_copy_only=False) for idx in field_indices]


def backtrack_paths(
    predecessors: np.ndarray, nodes: np.ndarray, include_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list offsets and flattened elements of the paths ending at `nodes`.

    Each path follows `predecessors` backwards, stopping before the first node for which `include_mask` is false.
    """
    n_paths = len(nodes)
    path_idx = np.arange(len(nodes))
    steps = []
    while not steps or len(nodes):
        path_idx = path_idx[include_mask[nodes]]
        nodes = nodes[include_mask[nodes]]
        steps.append((path_idx, nodes))
        nodes = predecessors[nodes]
    path_of_element, elements = (
        np.concatenate(column) for column in zip(*reversed(steps))
    )
    order = np.argsort(path_of_element, kind="stable")
    return path_of_element[order].searchsorted(np.arange(n_paths + 1)), elements[order]


def pack_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_structs(
    offsets: np.ndarray, null_mask: np.ndarray | None = None, **columns: np.ndarray
) -> pa.Array:
    """Build lists of structs from offsets and flat columns. Structs are null where `null_mask` is true."""
    mask = None if null_mask is None else pa.array(null_mask)
    return pack_lists(
        offsets,
        pa.StructArray.from_arrays(list(columns.values()), list(columns), mask=mask),
    )
