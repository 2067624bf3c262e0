"""Ragged arrays: variable-length rows in one flat NumPy array, used by tasks to process batches of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the parallel ``keys`` arrays changes value, including index 0."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized row gets its own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slice ``texts`` by byte size to limit the memory used by intermediate arrays."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that the ``text`` column of each holds about ``max_bytes``."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_texts(batch["text"], max_bytes)
        )
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased words, followed by an empty string as an end-of-text marker."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``n`` is ``values[bounds[n]:bounds[n + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Self:
        """Create a zero-copy view with one row of bytes per string."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_code_points(cls, strings: pa.Array) -> Self:
        """Decode each string into a row of Unicode code points."""
        utf32_bytes = str(cls.of_bytes(strings).values, "utf-8").encode("utf-32-le")
        return cls(
            np.frombuffer(utf32_bytes, "<u4"),
            lengths_to_bounds(pc.utf8_length(strings).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.bounds[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the ``positions`` in ``values``."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Build new rows from possibly overlapping slices of ``values``."""
        return type(self)(
            self.values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        return self.cut(self.starts[indices], self.lengths[indices])

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values with a boolean ``mask``, preserving the number of rows."""
        return type(self)(self.values[mask], lengths_to_bounds(mask)[self.bounds])

    def joined(self, group_bounds: np.ndarray) -> Self:
        """Concatenate the rows between consecutive ``group_bounds``. The last entry is an exclusive end index."""
        return type(self)(self.values, self.bounds[group_bounds])

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Deduplicate the rows, returning the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        byte_rows = self.of_bytes(encoded.dictionary)
        distinct_rows = type(self)(
            byte_rows.values.view(self.values.dtype),
            byte_rows.bounds // self.values.itemsize,
        )
        return distinct_rows, encoded.indices.to_numpy()

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        offsets = self.bounds * self.values.itemsize
        data = np.ascontiguousarray(self.values).view(np.uint8)
        large_binary = pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        return large_binary.cast(pa.binary())

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)
