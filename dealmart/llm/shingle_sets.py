"""Executor-side steps of the Jaccard join: ordering shingle sets and verifying candidate pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dealmart.llm.arrays import (
    flatten_lists,
    mix64,
    lengths_to_offsets,
    owners,
    range_sums,
    concat_ranges,
    sorted_distinct,
)
from dealmart.llm.tally import Totals
from dealmart.llm.words import hash_shingles

PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, digest long, check_digest long,"
    " shared array<long>, prefix int, home long, scan_cost long"
)
LINK_SCHEMA = "set_id long, linked_to long, n_links long"

# A membership is a sortable packed integer. From high to low bits: document, frequency class, shingle.
_DOCUMENT_SHIFT, _CLASS_SHIFT = 40, 32
_SHINGLE_MASK = (1 << _CLASS_SHIFT) - 1
_LISTS_PER_BATCH = 4096


def _build_memberships(chunk: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_shingles(chunk["text"], width)
    keys, inverse = np.unique(hashes, return_inverse=True)
    return keys, sorted_distinct(owners(offsets) << _DOCUMENT_SHIFT | inverse)


def count_documents(
    chunk: pa.Table, _: Totals, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles and their document frequencies within a chunk."""
    keys, memberships = _build_memberships(chunk, width)
    return keys, np.bincount(memberships & _SHINGLE_MASK)[:, None]


def profile(chunk: pa.Table, totals: Totals, width: int, percent: int) -> pa.Table:
    """Profile each document's shingle set using corpus-wide document frequencies.

    `shared` lists the shingles that also occur in other documents, rarest first. Any similar set
    must contain one of the first `prefix` entries. If too many shingles are unique for a match to
    be possible, `shared` is empty and `prefix` is 0. `home` is the prefix shingle with the longest
    inverted list, and `scan_cost` is the total length of the prefix's inverted lists. The two
    digests identify the set.
    """
    keys, memberships = _build_memberships(chunk, width)
    doc_freq = totals["documents"]
    freq_classes = np.log2(doc_freq).astype(np.int64)
    memberships = np.sort(
        memberships | freq_classes[memberships & _SHINGLE_MASK] << _CLASS_SHIFT
    )
    sorted_shingles = keys[memberships & _SHINGLE_MASK]

    doc_bounds = np.arange(len(chunk) + 1) << _DOCUMENT_SHIFT
    offsets = np.searchsorted(memberships, doc_bounds)
    starts = offsets[:-1]
    ends = offsets[1:]
    sizes = np.diff(offsets)
    shared_starts = np.searchsorted(memberships, doc_bounds[:-1] | 1 << _CLASS_SHIFT)
    min_overlap = np.maximum((sizes * percent + 99) // 100, 1)
    prefix_lengths = np.maximum(ends - shared_starts - min_overlap + 1, 0)
    prefix_ends = shared_starts + prefix_lengths
    is_candidate = prefix_lengths > 0

    home_shingles = np.zeros(len(chunk), np.uint64)
    last_class = memberships[prefix_ends[is_candidate] - 1] & ~_SHINGLE_MASK
    home_shingles[is_candidate] = sorted_shingles[
        np.searchsorted(memberships, last_class)
    ]
    n_shared = (ends - shared_starts) * is_candidate
    shared_shingles = sorted_shingles[concat_ranges(shared_starts, n_shared)].view(
        np.int64
    )
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_shingles": sizes,
            "digest": range_sums(sorted_shingles, starts, ends).view(np.int64),
            "check_digest": range_sums(mix64(sorted_shingles), starts, ends).view(
                np.int64
            ),
            "shared": pa.ListArray.from_arrays(
                lengths_to_offsets(n_shared), shared_shingles
            ),
            "prefix": prefix_lengths.astype(np.int32),
            "home": home_shingles.view(np.int64),
            "scan_cost": range_sums(
                doc_freq[memberships & _SHINGLE_MASK], shared_starts, prefix_ends
            ),
        }
    )


def _iter_inverted_lists(sets: pa.Array, keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a binary set-by-key incidence matrix for each batch of `keys`."""
    values, offsets = flatten_lists(sets)
    rows = owners(offsets)
    columns = np.searchsorted(keys, values)
    for start in range(0, len(keys), _LISTS_PER_BATCH):
        end = min(start + _LISTS_PER_BATCH, len(keys))
        in_batch = (
            (columns >= start)
            & (columns < end)
            & (keys.take(columns, mode="clip") == values)
        )
        incidence = np.zeros((len(sets), end - start), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        yield incidence


def _count_overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the intersection size for every pair of left and right sets."""
    keys = sorted_distinct(min(left.flatten(), right.flatten(), key=len).to_numpy())
    counts = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        _iter_inverted_lists(left, keys), _iter_inverted_lists(right, keys), strict=True
    ):
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _verify_similarity(
    left: pa.StructArray, right: pa.StructArray, percent: int
) -> np.ndarray:
    """Return the adjacency matrix of pairs that share a signature and meet the Jaccard threshold."""
    adjacency = _count_overlaps(left.field("signatures"), right.field("signatures")) > 0
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    overlaps = _count_overlaps(
        left.field("shared").take(rows), right.field("shared").take(columns)
    )
    size_sums = np.add.outer(
        left.field("n_shingles").to_numpy()[rows],
        right.field("n_shingles").to_numpy()[columns],
    )
    adjacency[np.ix_(rows, columns)] &= 100 * overlaps >= percent * (
        size_sums - overlaps
    )
    return adjacency


def _find_min_component_ids(
    adjacency: np.ndarray, ids: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each row's connected component of a bipartite graph."""
    sentinel = np.iinfo(np.int64).max
    while True:
        other_ids = np.minimum(
            other_ids, np.where(adjacency.T, ids, sentinel).min(axis=1)
        )
        updated_ids = np.minimum(
            ids, np.where(adjacency, other_ids, sentinel).min(axis=1)
        )
        if np.array_equal(updated_ids, ids):
            return ids
        ids = updated_ids


def _summarize_links(
    adjacency: np.ndarray, sets: pa.StructArray, other_sets: pa.StructArray
) -> np.ndarray:
    """Return the `LINK_SCHEMA` columns for each set in `sets` linked to one in `other_sets`."""
    ids = sets.field("set_id").to_numpy()
    other_ids = other_sets.field("set_id").to_numpy()
    n_links = (adjacency & (ids[:, None] != other_ids)) @ other_sets.field(
        "copies"
    ).to_numpy()
    return np.stack([ids, _find_min_component_ids(adjacency, ids, other_ids), n_links])[
        :, n_links > 0
    ]


def link_blocks(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs between two blocks, or within the first if the second is null.

    For each block pair, emits one row per linked set with its local link count and the minimum set
    id in its connected component.
    """
    for batch in batches:
        summaries = [np.empty((3, 0), np.int64)]
        for left_block, right_block in zip(*batch.columns, strict=True):
            left = left_block.values
            right = (right_block if right_block.is_valid else left_block).values
            adjacency = _verify_similarity(left, right, percent)
            summaries.append(_summarize_links(adjacency, left, right))
            if right_block.is_valid:
                summaries.append(_summarize_links(adjacency.T, right, left))
        yield pa.record_batch(
            list(np.hstack(summaries)), names=["set_id", "linked_to", "n_links"]
        )
