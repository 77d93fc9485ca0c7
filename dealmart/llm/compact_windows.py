"""Executor-side functions for passage deduplication.

A document is a sequence of *tokens*, the hashes of its word shingles. A *span* is a run of
`MatchConfig.stretch` tokens (the minimum passage length), identified by its start position.
Verified matches are reported as variable-length word ranges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from dealmart.llm.arrays import (
    mix64,
    owners,
    range_sums,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    sorted_distinct,
    split_text_batches,
)
from dealmart.llm.tally import Totals
from dealmart.llm.words import hash_shingles, split_words

PAGE_TOKENS = 128
WINDOW_SCHEMA = "doc_id long, min_hash long, centre long, first long, last long, start long, end long"
CANDIDATE_SCHEMA = "doc_id long, source_id long, shift long, first long, last long"
PAGE_SCHEMA = "source_id long, page long, tokens binary"
FINDING_SCHEMA = "doc_id long, start long, end long, source_id long, digest long"
REMOVAL_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed_words long, source_doc_ids array<long>,"
    " passages array<struct<start: long, end: long>>, text string"
)

_POSITION_MASK = (1 << 32) - 1
_SPANS_PER_BATCH = 4096


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and MinHash settings for duplicate passage detection.

    Two spans with Jaccard similarity `s` collide on each hash function with probability at least
    `s`, and one collision is enough for them to be compared. Spans where `min_hashes` hashes agree
    on the earliest source document are compared in a cheaper first pass.
    """

    min_words: int = 50
    width: int = 5
    percent: int = 80
    n_hashes: int = 4
    min_hashes: int = 2

    @property
    def stretch(self) -> int:
        """The number of tokens in a span."""
        return self.min_words - self.width + 1


class Windows(NamedTuple):
    """Compact windows: in document `row`, spans `first` to `last` have their min-hash at `centre`.

    Any content they share with other documents lies in the word range `[start, end)`.
    """

    row: np.ndarray
    min_hash: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray


def lowest_common_ancestors(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the lowest common ancestor in the Cartesian tree for each run of `length` hashes.

    The ancestor is the run's leftmost minimum. Range doubling computes it for all runs at once
    and skips subtrees that are too small to contain a run.
    """
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < length:
        step = min(width, length - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & _POSITION_MASK).view(np.int64)


def counted_from(token_ids: np.ndarray, length: int) -> np.ndarray:
    """For each token, return the earliest run of `length` where it is its ID's first occurrence."""
    positions = np.arange(len(token_ids))
    packed = np.sort(token_ids << 32 | positions)
    repeats = np.flatnonzero(np.diff(packed >> 32) == 0)
    after_previous = np.zeros(len(token_ids), np.int64)
    after_previous[packed[repeats + 1] & _POSITION_MASK] = (
        packed[repeats] & _POSITION_MASK
    ) + 1
    return np.maximum(after_previous, positions - length + 1)


def count_distinct_per_run(first_runs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Count the distinct tokens selected by `mask` in each run, given `counted_from` output."""
    return np.cumsum(np.bincount(first_runs[mask], minlength=len(mask)) - mask) + mask


def build_compact_windows(
    tokens: np.ndarray,
    offsets: np.ndarray,
    shared: np.ndarray,
    starts: np.ndarray,
    matching: MatchConfig,
) -> Windows:
    """Build one window per hash function and Cartesian tree node for the spans at `starts`.

    Only `shared` tokens can match another document, so only they are eligible as the min-hash.
    """
    windows, positions = [], np.flatnonzero(shared)
    hashes = np.full(len(tokens), np.iinfo(np.uint64).max)
    for seed in range(matching.n_hashes):
        hashes[positions] = mix64(tokens[positions] + seed)
        nodes = lowest_common_ancestors(hashes, matching.stretch)[starts]
        runs = run_offsets(nodes)
        centre = nodes[runs[:-1]]
        first = starts[runs[:-1]]
        last = starts[runs[1:] - 1]
        start = positions[np.searchsorted(positions, first)]
        end = (
            positions[np.searchsorted(positions, last + matching.stretch) - 1]
            + matching.width
        )
        row = np.searchsorted(offsets, first, side="right") - 1
        doc_positions = np.stack([centre, first, last, start, end]) - offsets[row]
        windows.append((row, hashes[centre], *doc_positions))
    return Windows(*map(np.concatenate, zip(*windows, strict=True)))


def count_holders(
    chunk: pa.Table, _: Totals, matching: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tokens in a chunk and their document frequencies within it."""
    tokens, offsets = hash_shingles(chunk["text"], matching.width)
    keys, ids = np.unique(tokens, return_inverse=True)
    return (
        keys,
        np.bincount(sorted_distinct(ids << 32 | owners(offsets)) >> 32)[:, None],
    )


def colliding_windows(
    chunk: pa.Table, totals: Totals, matching: MatchConfig
) -> pa.Table:
    """Build compact windows for spans that could match a span in another document.

    Spans with Jaccard similarity `s` each share at least that fraction of their distinct tokens.
    """
    tokens, offsets = hash_shingles(chunk["text"], matching.width)
    _, ids = np.unique(tokens, return_inverse=True)
    shared = totals["holders"][ids] > 1
    first_runs = counted_from(ids, matching.stretch)
    n_shared = count_distinct_per_run(first_runs, shared)
    n_unshared = count_distinct_per_run(first_runs, ~shared)
    can_match = 100 * n_shared >= matching.percent * (n_shared + n_unshared)
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - matching.stretch + 1, 0)
    )
    windows = build_compact_windows(
        tokens, offsets, shared, starts[can_match[starts]], matching
    )
    columns = [
        chunk["doc_id"].take(windows.row),
        windows.min_hash.view(np.int64),
        *windows[2:],
    ]
    return pa.table(columns, names=["doc_id", *Windows._fields[1:]])


def find_interval_overlaps(
    group_keys: list[np.ndarray], first: np.ndarray, last: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ranges covered by at least `min_depth` intervals from the same group.

    Returns (index of one covering interval, first, last) for each range.
    """
    positions = np.concatenate([first, last + 1])
    deltas = np.repeat([1, -1], len(first))
    order = np.lexsort([positions, *(np.tile(key, 2) for key in group_keys)])
    meets_depth = np.cumsum(deltas[order]) >= min_depth
    opens, closes = order[np.diff(meets_depth, prepend=False)].reshape(-1, 2).T
    non_empty = positions[opens] < positions[closes]
    return (
        opens[non_empty],
        positions[opens[non_empty]],
        positions[closes[non_empty]] - 1,
    )


def join_intervals(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Generate candidate spans from each document's collisions with earlier windows.

    A candidate with a source shares at least `min_hashes` min-hashes with the source span offset
    by `shift` tokens. A candidate with a null source is *unresolved*: too few of its min-hashes
    are new for later duplicates to identify it as their source.
    """
    unresolved_depth = matching.n_hashes - matching.min_hashes + 1
    for batch in batches:
        collisions = pa.RecordBatch.from_struct_array(batch["collisions"].flatten())
        doc_id = np.repeat(
            batch["doc_id"].to_numpy(), batch["collisions"].value_lengths()
        )
        source_id, shift, first, last, source_first, source_last = map(
            np.array, collisions.columns
        )

        unresolved, start, end = find_interval_overlaps(
            [doc_id], first, last, unresolved_depth
        )
        nulls = pa.nulls(len(unresolved), pa.int64())
        names = ["doc_id", "source_id", "shift", "first", "last"]
        yield pa.record_batch(
            [doc_id[unresolved], nulls, nulls, start, end], names=names
        )

        first, last = np.maximum(first, source_first - shift), np.minimum(
            last, source_last - shift
        )
        is_valid = (first <= last) & (source_id != doc_id)
        *alignment, first, last = (
            col[is_valid] for col in (doc_id, source_id, shift, first, last)
        )
        indices, start, end = find_interval_overlaps(
            alignment, first, last, matching.min_hashes
        )
        yield pa.record_batch(
            [*(col[indices] for col in alignment), start, end], names=names
        )


def read_pages(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the serialized tokens for each document's requested `pages`."""
    for batch in split_text_batches(batches):
        tokens, offsets = hash_shingles(batch["text"], matching.width)
        row = batch["pages"].value_parent_indices().to_numpy()
        page = batch["pages"].flatten()
        starts = offsets[row] + PAGE_TOKENS * page.to_numpy()
        ends = np.minimum(starts + PAGE_TOKENS, offsets[row + 1])
        page_bytes = [
            tokens[start:end].tobytes() for start, end in zip(starts, ends, strict=True)
        ]
        yield pa.record_batch(
            {"source_id": batch["doc_id"].take(row), "page": page, "tokens": page_bytes}
        )


def _count_distinct_per_row(matrix: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(matrix)), axis=1)


def _compare_aligned_spans(
    left: np.ndarray, right: np.ndarray, matching: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-span masks of exact matches and Jaccard matches for two aligned token arrays."""
    starts = np.arange(len(left) - matching.stretch + 1)
    is_equal = range_sums(left != right, starts, starts + matching.stretch) == 0
    is_similar = is_equal.copy()
    unequal_starts = starts[~is_equal]
    for offset in range(0, len(unequal_starts), _SPANS_PER_BATCH):
        indices = unequal_starts[offset : offset + _SPANS_PER_BATCH]
        spans = [
            sliding_window_view(side, matching.stretch)[indices]
            for side in (left, right)
        ]
        union_size = _count_distinct_per_row(np.hstack(spans))
        intersection_size = sum(map(_count_distinct_per_row, spans)) - union_size
        is_similar[indices] = 100 * intersection_size >= matching.percent * union_size
    return is_equal, is_similar


def _verify_document(
    tokens: np.ndarray, candidates: list[dict], pages: list[dict], matching: MatchConfig
) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Return verified matches as (start, end, source_id), and the starts of unresolved spans."""
    page_lookup = {(page["source_id"], page["page"]): page["tokens"] for page in pages}
    is_unresolved, is_exact_match = np.zeros((2, len(tokens)), bool)
    matches = []
    for source_id, shift, first, last in map(dict.values, candidates):
        if source_id is None:
            is_unresolved[first : last + 1] = True
            continue
        doc_tokens = tokens[first : last + matching.stretch]
        first_page, offset = divmod(first + shift, PAGE_TOKENS)
        page_numbers = range(
            first_page, (first + shift + len(doc_tokens) - 1) // PAGE_TOKENS + 1
        )
        page_bytes = b"".join(page_lookup[source_id, number] for number in page_numbers)
        source_tokens = np.frombuffer(page_bytes, np.uint64)[
            offset : offset + len(doc_tokens)
        ]

        if np.array_equal(doc_tokens, source_tokens):
            is_exact_match[first : last + 1] = True
            matches.append((first, last + matching.min_words, source_id))
            continue
        is_equal, is_similar = _compare_aligned_spans(
            doc_tokens, source_tokens, matching
        )
        is_exact_match[first : last + 1] |= is_equal
        for start, end in pairwise(run_offsets(is_similar)):
            if is_similar[start]:
                # A similar span can extend a few words past the duplicate text; keep those words.
                run = slice(start, end + matching.stretch - 1)
                positions = (
                    first
                    + start
                    + np.flatnonzero(doc_tokens[run] == source_tokens[run])
                )
                matches.append(
                    (positions[0], positions[-1] + matching.width, source_id)
                )
    return matches, np.flatnonzero(is_unresolved & ~is_exact_match)


def verify(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate word ranges with their `source_id`, and unresolved spans with a `digest`."""
    names = ["doc_id", "start", "end", "source_id", "digest"]
    for batch in split_text_batches(batches):
        tokens, offsets = hash_shingles(batch["text"], matching.width)
        findings, unresolved_positions = [], []
        for row, doc in enumerate(batch.drop_columns("text").to_pylist()):
            doc_tokens = tokens[offsets[row] : offsets[row + 1]]
            matches, unresolved = _verify_document(
                doc_tokens, doc["candidates"], doc["pages"] or [], matching
            )
            findings += [(doc["doc_id"], *match) for match in matches]
            unresolved_positions.append(offsets[row] + unresolved)
        columns = np.array(findings, np.int64).reshape(-1, 4).T
        yield pa.record_batch(
            [*columns, pa.nulls(len(findings), pa.int64())], names=names
        )

        positions = np.concatenate(unresolved_positions)
        rows = owners(offsets)[positions]
        starts = positions - offsets[rows]
        nulls = pa.nulls(len(positions), pa.int64())
        digests = rolling_hashes(tokens, matching.stretch)[positions].view(np.int64)
        columns = [batch["doc_id"].take(rows), starts, starts + matching.min_words]
        yield pa.record_batch([*columns, nulls, digests], names=names)


def _merge_spans(matches: list[dict], matching: MatchConfig) -> list[dict]:
    """Merge overlapping or adjacent matches into passages, bridging small same-source gaps."""
    max_gap = matching.stretch * (100 - matching.percent) // (100 + matching.percent)
    passages = []
    for start, end, source_id in sorted(tuple(match.values()) for match in matches):
        last = passages[-1] if passages else None
        if last and start <= last["end"] + (
            max_gap if source_id in last["sources"] else 0
        ):
            last["end"] = max(last["end"], end)
            last["sources"].add(source_id)
        else:
            passages.append({"start": start, "end": end, "sources": {source_id}})
    return [p for p in passages if p["end"] - p["start"] >= matching.min_words]


def cut(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Remove the word ranges in `spans` from each document, preserving surrounding whitespace."""
    passages_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in split_text_batches(batches):
        words = split_words(batch["text"], fold_case=False)
        passages = [
            _merge_spans(matches or [], matching)
            for matches in batch["spans"].to_pylist()
        ]
        texts = batch["text"].cast(pa.binary()).to_pylist()
        text_start = 1
        for row, (text, first_word) in enumerate(
            zip(texts, words.offsets, strict=False)
        ):
            if passages[row]:
                bounds = [text_start]
                for passage in passages[row]:
                    bounds.append(words.starts[first_word + passage["start"]])
                    bounds.append(words.ends[first_word + passage["end"] - 1])
                keep_ranges = zip(
                    bounds[::2], [*bounds[1::2], text_start + len(text)], strict=True
                )
                texts[row] = b"".join(
                    words.data[start:end] for start, end in keep_ranges
                )
            text_start += len(text or b"") + 1
        source_ids = [
            sorted(set().union(*(p["sources"] for p in doc_passages)))
            for doc_passages in passages
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed_words": [
                    sum(p["end"] - p["start"] for p in doc_passages)
                    for doc_passages in passages
                ],
                "source_doc_ids": pa.array(source_ids, pa.list_(pa.int64())),
                "passages": pa.array(passages, passages_type),
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )
