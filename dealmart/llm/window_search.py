"""Find near-duplicate spans by comparing windows with all earlier windows of the same min-hash.

Only unsettled windows, which have words not yet marked as duplicates, are checked. Every stretch
(a fixed-length token sequence) of one window is compared with every stretch of the other, so the
two need not be aligned. A pair is pruned only if a bound proves it cannot mark any more words.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from dealmart.llm.arrays import (
    lengths_to_offsets,
    owners,
    range_sums,
    concat_ranges,
    split_text_batches,
)
from dealmart.llm.compact_windows import (
    MatchConfig,
    Windows,
    counted_from,
    count_distinct_per_run,
)
from dealmart.llm.words import hash_shingles

TOKENS_SCHEMA = (
    "doc_id long, min_hash long, first long, start long, end long, tokens binary"
)
SPAN_SCHEMA = "doc_id long, start long, end long, source_id long"

_INT64_MAX = np.iinfo(np.int64).max
# Scan sources in batches of increasing size, since the first few usually cover all remaining words.
_STEPS = np.array([0, 16, 128, 512, _INT64_MAX])


def _explode_lists(lists: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
    """Explode a list-of-structs column, returning the parent row indices and the structs."""
    row_idx = lists.value_parent_indices().to_numpy().astype(np.int64)
    return row_idx, pa.RecordBatch.from_struct_array(lists.flatten())


def unsettled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each document's `windows` not covered by its `spans`, trimmed to uncovered words."""
    for batch in batches:
        row, spans = _explode_lists(batch["spans"])
        span_starts, span_ends = (
            np.r_[-1, np.sort(row << 32 | spans[field].to_numpy()), _INT64_MAX]
            for field in ("start", "end")
        )
        is_gap = span_ends[:-1] < span_starts[1:]
        gap_starts = span_ends[:-1][is_gap]
        gap_ends = span_starts[1:][is_gap]

        row, windows = _explode_lists(batch["windows"])
        start, end = (
            row << 32 | windows[field].to_numpy() for field in ("start", "end")
        )
        start = np.maximum(
            start, gap_starts[np.searchsorted(gap_ends, start, side="right")]
        )
        end = np.minimum(end, gap_ends[np.searchsorted(gap_starts, end) - 1])
        columns = [
            batch["doc_id"].take(row),
            *windows.drop_columns(["start", "end"]).columns,
        ]
        columns += [start - (row << 32), end - (row << 32)]
        yield pa.record_batch(columns, names=["doc_id", *Windows._fields[1:]]).filter(
            start < end
        )


def read_windows(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Explode each text's `windows` and attach the tokens of their stretches."""
    for batch in split_text_batches(batches):
        tokens, offsets = hash_shingles(batch["text"], matching.width)
        row, windows = _explode_lists(batch["windows"])
        starts = offsets[row] + windows["first"].to_numpy()
        ends = offsets[row] + windows["last"].to_numpy() + matching.stretch
        encoded = [
            tokens[start:end].tobytes() for start, end in zip(starts, ends, strict=True)
        ]
        columns = {
            name: windows[name] for name in ("min_hash", "first", "start", "end")
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(row), **columns, "tokens": encoded}
        )


class _Blocks:
    """A block of source windows, sorted by document, followed by a block of unsettled windows."""

    def __init__(
        self, sources: list[dict], unsettled: list[dict], matching: MatchConfig
    ):
        self.matching = matching
        self.windows = sources + unsettled
        tokens = [np.frombuffer(window["tokens"], np.uint64) for window in self.windows]
        self.offsets = lengths_to_offsets(
            [len(window_tokens) for window_tokens in tokens]
        )
        self.owners = owners(self.offsets)
        _, self.ids = np.unique(np.concatenate(tokens), return_inverse=True)
        self.counted_from = counted_from(self.ids, matching.stretch)
        self.sizes = count_distinct_per_run(
            self.counted_from, np.ones(len(self.ids), bool)
        )

        counts = np.diff(self.offsets) - matching.stretch + 1
        self.starts = concat_ranges(self.offsets[:-1], counts)
        min_sizes = np.minimum.reduceat(
            self.sizes[self.starts], lengths_to_offsets(counts)[:-1]
        )
        doc_ids = np.array([window["doc_id"] for window in self.windows])
        self.source_ids = doc_ids[: len(sources)]
        self.smallest = min_sizes[: len(sources)]

        token_doc_ids = doc_ids[self.owners]
        source_slice = slice(self.offsets[len(sources)])
        min_doc_ids = np.full(len(self.ids), _INT64_MAX)
        np.minimum.at(min_doc_ids, self.ids[source_slice], token_doc_ids[source_slice])
        self.is_old = min_doc_ids[self.ids] < token_doc_ids

    def spans(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield (doc_id, start, end, source_id) for duplicate spans in the unsettled windows."""
        starts = self.starts[self.starts >= self.offsets[len(self.source_ids)]]
        max_overlap = range_sums(self.is_old, starts, starts + self.matching.stretch)
        is_candidate = self._similar(
            max_overlap, self.sizes[starts] + self.smallest.min()
        )
        for window_idx in np.unique(self.owners[starts[is_candidate]]):
            yield from self._spans_of(window_idx)

    def _similar(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.matching.percent * (total_size - overlap)

    def _held_by_sources(
        self, token_ids: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        """Return a mask of which `token_ids` occur in each source in the range [low, high)."""
        source_slice = slice(self.offsets[low], self.offsets[high])
        unique_ids, inverse = np.unique(token_ids, return_inverse=True)
        positions = np.searchsorted(unique_ids[:-1], self.ids[source_slice])
        is_match = unique_ids[positions] == self.ids[source_slice]
        mask = np.zeros((high - low, len(unique_ids)), bool)
        mask[self.owners[source_slice][is_match] - low, positions[is_match]] = True
        return mask[:, inverse]

    def _held_by_stretches(
        self, token_ids: np.ndarray, source: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a `token_ids` membership mask and distinct token count per stretch of a source."""
        (low, high), stretch = self.offsets[source : source + 2], self.matching.stretch
        prefix_sums = np.zeros((high - low + 1, len(token_ids)), np.int32)
        np.cumsum(self.ids[low:high, None] == token_ids, axis=0, out=prefix_sums[1:])
        return (
            prefix_sums[stretch:] > prefix_sums[:-stretch],
            self.sizes[low : high - stretch + 1],
        )

    def _spans_of(self, window_idx: int) -> Iterator[tuple[int, int, int, int]]:
        window = self.windows[window_idx]
        stretch = self.matching.stretch
        width = self.matching.width
        doc_id = window["doc_id"]
        first = window["first"]
        token_slice = slice(*self.offsets[window_idx:][:2])
        token_ids = self.ids[token_slice]
        positions = np.arange(len(token_ids))
        starts = np.arange(len(token_ids) - stretch + 1)
        is_counted = (
            self.counted_from[token_slice, None] - token_slice.start <= starts
        ) & (starts <= positions[:, None])
        in_stretch = (starts[:, None] <= positions) & (
            positions < starts[:, None] + stretch
        )
        is_counted, in_stretch, sizes = (
            is_counted.astype(float),
            in_stretch.astype(float),
            is_counted.sum(axis=0),
        )
        uncovered = np.zeros(len(token_ids) + width - 1, bool)
        uncovered[window["start"] - first : window["end"] - first] = True

        def find_match_ranges(
            mask: np.ndarray, source_sizes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return, per token set, the word range spanning shared tokens in similar stretches.

            Every stretch of this window contains the min-hash token, so the range is contiguous.
            """
            is_similar = self._similar(mask @ is_counted, sizes + source_sizes[:, None])
            is_shared = mask & (is_similar @ in_stretch > 0)
            ends = np.where(is_shared, positions + width, 0).max(axis=1)
            return is_shared.argmax(axis=1), ends

        max_range = find_match_ranges(
            self.is_old[None, token_slice], self.smallest.min(keepdims=True)
        )
        for low, high in pairwise(
            np.minimum(_STEPS, np.searchsorted(self.source_ids, doc_id))
        ):
            if low == high or not range_sums(uncovered, *max_range).any():
                return
            begins, ends = find_match_ranges(
                self._held_by_sources(token_ids, low, high), self.smallest[low:high]
            )
            for source in np.flatnonzero(range_sums(uncovered, begins, ends)):
                if not uncovered[begins[source] : ends[source]].any():
                    continue
                begin, end = find_match_ranges(
                    *self._held_by_stretches(token_ids, low + source)
                )
                begin = begin.min(where=end > 0, initial=len(token_ids))
                end = end.max()
                if uncovered[begin:end].any():
                    uncovered[begin:end] = False
                    yield doc_id, first + begin, first + end, self.source_ids[
                        low + source
                    ]


def search(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the word spans in each row's `unsettled` windows that duplicate its `sources`."""
    for batch in batches:
        pairs = batch.select(["sources", "unsettled"]).to_pylist()
        spans = [
            span
            for pair in pairs
            for span in _Blocks(**pair, matching=matching).spans()
        ]
        columns = np.array(spans, np.int64).reshape(-1, 4).T
        yield pa.record_batch([*columns], names=["doc_id", "start", "end", "source_id"])
