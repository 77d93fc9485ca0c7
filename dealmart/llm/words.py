"""Tokenize batches of texts and compute 64-bit hashes of their words and word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dealmart.llm.arrays import mix64, lengths_to_offsets, concat_ranges, rolling_hashes

_LANE_BYTES = 8


class Words(NamedTuple):
    """Word `i` is `data[starts[i]:ends[i]]`; `offsets` group the words by text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray, fold_case: bool = True) -> Words:
    """Split on ASCII whitespace, lower-casing A-Z if `fold_case`. Null texts produce no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b" " * _LANE_BYTES])
    if fold_case:
        data = data.lower()
    codes = np.frombuffer(data, np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
    return Words(data, starts, ends, np.searchsorted(starts, text_starts))


def hash_words(words: Words) -> np.ndarray:
    """Hash each word in full, reading eight bytes at a time."""
    lane_view = np.ndarray(
        len(words.data) - _LANE_BYTES + 1, "<u8", words.data, strides=(1,)
    )
    n_lanes = (words.ends - words.starts + _LANE_BYTES - 1) // _LANE_BYTES
    lane_starts = np.repeat(words.starts, n_lanes) + _LANE_BYTES * concat_ranges(
        0, n_lanes
    )
    remaining = (np.repeat(words.ends, n_lanes) - lane_starts).view(np.uint64)
    word_bytes = lane_view[lane_starts] << 8 * (
        _LANE_BYTES - np.minimum(remaining, _LANE_BYTES)
    )
    return np.add.reduceat(
        mix64(mix64(word_bytes) + remaining), lengths_to_offsets(n_lanes)[:-1]
    )


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's `width`-word shingles in order, and per-text offsets.

    A text shorter than `width` produces one shingle of all its words, or none if it has no words.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    padded = np.insert(hash_words(words), np.repeat(words.offsets[1:], width - 1), 0)
    shingle_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    starts = concat_ranges(lengths_to_offsets(lengths + width - 1)[:-1], shingle_counts)
    return rolling_hashes(padded, width)[starts], lengths_to_offsets(shingle_counts)
