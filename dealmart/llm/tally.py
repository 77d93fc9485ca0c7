"""Count hashed n-grams across a corpus and join the totals back to the documents containing them.

This is a grouped sum followed by a join, without a Spark row per n-gram. Documents are
hash-partitioned into evenly sized chunks. Each chunk pre-aggregates its n-grams and shuffles the
packed partial counts to hash buckets; each bucket sums them and returns the totals in input order.
However frequent an n-gram is, it is sent to its bucket at most once per chunk. Nothing is broadcast
or collected, and the numbers of chunks and buckets scale with the corpus.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from dealmart.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from dealmart.llm.columns import deduplicate_by_doc_id

CHUNK_BYTES = 1 << 22
_ROW_BYTES = 64
_TEXT_BYTES_PER_KEY = 8
# The bucket id represents a key's high bits, so only the low bytes are shuffled.
_KEY_BYTES = 6
_VARINT_LIMITS = 128 ** np.arange(1, 9)

Totals = dict[str, np.ndarray]
CountFn = Callable[[pa.Table, Totals], tuple[np.ndarray, np.ndarray]]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _to_byte_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), np.uint8)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each group of count rows: 7 bits per byte, with the high bit ending a value."""
    values = counts.ravel()
    widths = np.searchsorted(_VARINT_LIMITS, values, side="right") + 1
    byte_offsets = lengths_to_offsets(widths)
    encoded = (np.repeat(values, widths) >> 7 * concat_ranges(0, widths)).astype(
        np.uint8
    ) & 127
    encoded[byte_offsets[1:] - 1] |= 128
    return _to_binary_array(encoded, byte_offsets[offsets * counts.shape[1]])


def _unpack_counts(column: pa.ChunkedArray) -> np.ndarray:
    encoded = _to_byte_array(column)
    widths = np.diff(np.flatnonzero(encoded >= 128), prepend=-1)
    shifted = (encoded & 127).astype(np.int64) << 7 * concat_ranges(0, widths)
    return np.add.reduceat(shifted, lengths_to_offsets(widths)[:-1])


def _bucket_counts(
    chunk_id: int, keys: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.Table:
    buckets = ((keys >> 32) * n_buckets >> 32).view(np.int64)
    offsets = run_offsets(buckets)
    lower_bytes = (
        keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].ravel()
    )
    return pa.table(
        {
            "chunk": np.full(len(offsets) - 1, chunk_id),
            "bucket": buckets[offsets[:-1]],
            "keys": _to_binary_array(lower_bytes, offsets * _KEY_BYTES),
            "counts": _pack_counts(counts, offsets),
        }
    )


def _sum_bucket_counts(posted: pa.Table) -> pa.Table:
    offsets = lengths_to_offsets(
        pc.binary_length(posted["keys"]).to_numpy() // _KEY_BYTES
    )
    keys = np.zeros((offsets[-1], 8), np.uint8)
    keys[:, :_KEY_BYTES] = _to_byte_array(posted["keys"]).reshape(-1, _KEY_BYTES)
    _, inverse = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    counts = _unpack_counts(posted["counts"]).reshape(len(keys), -1)
    totals = np.column_stack(
        [np.bincount(inverse, column).astype(np.int64) for column in counts.T]
    )
    packed_totals = _pack_counts(totals.take(inverse, axis=0), offsets)
    return posted.select(["chunk", "bucket"]).append_column("totals", packed_totals)


@dataclass(frozen=True)
class Tally:
    """A chunked corpus and the corpus-wide totals of each count added so far."""

    chunks: DataFrame
    n_chunks: int
    names: tuple[str, ...] = ()
    answers: DataFrame | None = None

    @classmethod
    def of(cls, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> "Tally":
        """Hash-partition documents into chunks and deduplicate by `doc_id`.

        A task needs about 30 times the chunk size in memory. Beyond a few terabytes, chunk size
        grows with the square root of the corpus size (to 28 MB at 100 TB), so that a bucket
        receives data from no more chunks than it has keys.
        """
        row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
        n_chunks = (
            min(
                total_bytes // chunk_bytes,
                math.isqrt(total_bytes // _TEXT_BYTES_PER_KEY),
            )
            + 1
        )
        chunked_docs = docs.withColumn("chunk", pmod(xxhash64("doc_id"), lit(n_chunks)))
        return cls(
            deduplicate_by_doc_id(chunked_docs.repartition("chunk"), within=["chunk"]),
            n_chunks,
        )

    def count(self, name: str, count_fn: CountFn) -> "Tally":
        """Return a new tally with an additional named count.

        `count_fn` returns a chunk's sorted distinct keys and one row of counts per key. Later steps
        receive the corpus-wide totals of those rows, flattened, under `name`.
        """
        n_buckets = self.n_chunks

        def count_chunk(chunk: pa.Table, totals: Totals) -> pa.Table:
            return _bucket_counts(
                chunk["chunk"][0].as_py(), *count_fn(chunk, totals), n_buckets
            )

        partial_counts = self.apply(
            count_chunk, "chunk long, bucket long, keys binary, counts binary"
        )
        bucket_totals = (
            partial_counts.groupBy("bucket")
            .applyInArrow(_sum_bucket_counts, "chunk long, bucket long, totals binary")
            .withColumn("name", lit(name))
        )
        if self.answers is not None:
            bucket_totals = self.answers.unionByName(bucket_totals)
        return replace(self, names=(*self.names, name), answers=bucket_totals)

    def apply(
        self, function: Callable[[pa.Table, Totals], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `function` to each chunk and its totals, and return the resulting rows."""
        chunks = self.chunks.groupBy("chunk")
        names = self.names
        if self.answers is None:
            return chunks.applyInArrow(lambda chunk: function(chunk, {}), schema)

        def apply_with_totals(chunk: pa.Table, bucket_totals: pa.Table) -> pa.Table:
            sorted_totals = bucket_totals.sort_by("bucket")
            packed = {
                name: sorted_totals.filter(pc.equal(sorted_totals["name"], name))
                for name in names
            }
            return function(
                chunk, {name: _unpack_counts(packed[name]["totals"]) for name in names}
            )

        return chunks.cogroup(self.answers.groupBy("chunk")).applyInArrow(
            apply_with_totals, schema
        )
