"""NumPy helpers for executor-side code.

Ragged arrays are stored as a flat values array plus offsets: sequence `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Standard SplitMix64 constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_SLICE_BYTES = 1 << 21


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a hash for each sliding window of `width` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for step in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[step : step + n_windows]
    return mix64(window_hashes)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum the values in each `[start, end)` range. Empty ranges sum to 0."""
    prefix_sums = np.insert(np.cumsum(values), 0, 0)
    return prefix_sums[ends] - prefix_sums[starts]


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into values and offsets. The array must not contain nulls."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 2 MB of `text`. Oversized rows are kept whole."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)
