"""Moving between Arrow columns and flat NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import ArrayLike, DTypeLike


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int,
    bytes_per_row: int = 16,
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `max_bytes` of `column`. A longer value stays whole."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + bytes_per_row
        )
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Where each of several adjoining runs starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def unpack(
    column: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values of a string or binary column end to end, and each row's offset in them. Null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(
    values: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """The binary column whose rows are the runs of `values` between `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        kind
    )


def compress(values: np.ndarray) -> bytes:
    """Integers with all their first bytes first, and so on, which leaves long runs of zeros to compress."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def decompress(content: bytes, dtype: DTypeLike) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return planes.T.ravel().view(dtype)


def list_offsets(column: pa.Array) -> np.ndarray:
    """Each row's offset in `column.flatten()`."""
    return lengths_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy())
