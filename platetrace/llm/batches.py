"""Pass text to Python UDFs in Arrow slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_TARGET_SLICE_SIZE = 1 << 21


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about two million text bytes or list elements, without splitting a value."""
    is_nested = pa.types.is_nested(values.type)
    sizes = (
        (pc.list_value_length if is_nested else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = (np.cumsum(sizes) - sizes) // _TARGET_SLICE_SIZE
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain peak memory.
    pa.default_memory_pool().release_unused()


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    pinned: bool = False,
) -> Column:
    """Apply ``func`` to each slice, keeping its memory usage independent of the batch size.

    ``pinned`` marks the UDF as nondeterministic. Otherwise, Spark may re-evaluate it inside a
    downstream function that uses its result.
    """

    @F.arrow_udf(return_type)
    def apply_by_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return (apply_by_slice.asNondeterministic() if pinned else apply_by_slice)(values)


def as_lists(
    values: np.ndarray | pa.Array, sizes: np.ndarray | list[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into a struct array, so a UDF can return them as a single column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
