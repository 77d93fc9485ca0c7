"""Pack documents into training sequences with little padding, as a cutting-stock problem.

A document is split only if it exceeds the sequence capacity. Spark builds a histogram of piece
lengths, with at most `capacity` rows, from which `cutting_stock` computes a packing plan. Each
piece's position in the plan is then derived from its rank among pieces of the same size. Ranking
is range-partitioned, so a very common size is distributed across many tasks.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from dealmart.common import frames
from dealmart.common.ordering import with_running_total
from dealmart.common.scratch import materialize
from dealmart.errors import InvalidRequestError
from dealmart.llm import cutting_stock
from dealmart.llm.tokenizing import ID_BYTES, Vocabulary, tokenize_into_pieces

CAPACITY = 2048
MAX_SIZES = 256
_SLOT_SCHEMA = (
    "size long, first_rank long, n_pieces long, first_sequence long, n_sequences long"
)


def _build_slots(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[dict[str, int]]:
    """Map a range of piece ranks to a range of sequences for each size in each pattern."""
    slots = []
    n_sequences = 0
    n_placed = dict.fromkeys(sizes.tolist(), 0)
    for pattern, n_repeats in cutting_stock.plan_patterns(
        sizes, demand, capacity
    ).items():
        for size, per_sequence in zip(n_placed, pattern, strict=True):
            if per_sequence:
                slots.append(
                    {
                        "size": size,
                        "first_rank": n_placed[size],
                        "n_pieces": n_repeats * per_sequence,
                        "first_sequence": n_sequences,
                        "n_sequences": n_repeats,
                    }
                )
                n_placed[size] += n_repeats * per_sequence
        n_sequences += n_repeats
    return slots


def _plan_packing(
    pieces: DataFrame, capacity: int, max_sizes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the lookup table from length to size class, and the slot table.

    They have at most `capacity` and 2 * `max_sizes`^2 rows, respectively.
    """
    histogram = (
        pieces.groupBy("length").count().orderBy("length").limit(capacity + 1).collect()
    )
    if not all(0 < (row.length or 0) <= capacity for row in histogram):
        raise InvalidRequestError(f"Pieces must hold 1 to {capacity} tokens.")
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    sizes = cutting_stock.choose_size_classes(lengths, counts, max_sizes)
    class_indices = np.searchsorted(sizes, lengths)
    demand = np.bincount(class_indices, counts).astype(np.int64)
    length_size_pairs = zip(
        lengths.tolist(), sizes[class_indices].tolist(), strict=True
    )
    size_rows = [{"length": length, "size": size} for length, size in length_size_pairs]
    return (
        frames.create_literal_df(
            pieces.sparkSession, size_rows, "length long, size long"
        ),
        frames.create_literal_df(
            pieces.sparkSession, _build_slots(sizes, demand, capacity), _SLOT_SCHEMA
        ),
    )


def place_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, *, max_sizes: int = MAX_SIZES
) -> DataFrame:
    """Add contiguous, zero-based `sequence_id` and `offset` to `tokenize_into_pieces` output.

    The linear program has one row for each of up to `max_sizes` size classes; other lengths are
    rounded up to the next class. Pieces in a class are ranked by `doc_id` and `start`, so results
    are deterministic. They are assigned round-robin to a pattern's sequences, so duplicates of a
    piece share a sequence only if they outnumber those sequences. Every duplicate is placed, and
    empty input returns no rows.
    """
    indexed_pieces = materialize(
        pieces.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("number")
        )
    )
    keys = indexed_pieces.selectExpr(
        "number", "piece.doc_id", "piece.start", "piece.length", "1 AS one"
    )
    sizes, slots = _plan_packing(keys, capacity, max_sizes)
    sort_keys = ["doc_id", "start", "length", "number"]
    ranked = with_running_total(
        keys.join(broadcast(sizes), "length"), "size", sort_keys, "one"
    )
    assigned = (
        ranked.join(broadcast(slots), "size")
        .withColumn("turn", expr("running_total - 1 - first_rank"))
        .filter("turn >= 0 AND turn < n_pieces")
        .withColumn("sequence_id", expr("first_sequence + turn % n_sequences"))
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(*sort_keys)
    )
    placements = assigned.select(
        "number", "sequence_id", (end_offset - col("length")).alias("offset")
    )
    return indexed_pieces.join(placements, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def padded_length(n_tokens: Column, capacity: int = CAPACITY) -> Column:
    """Return the length after padding: `n_tokens` if it is a power of two, otherwise `capacity`."""
    return when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, padded token ids and piece metadata."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    n_bytes = (ID_BYTES * padded_length(col("n_tokens"), capacity)).cast("int")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(token_ids, n_bytes, lit(pad_id.to_bytes(ID_BYTES, "little"))).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) documents and pack them into sequences.

    Each token ends up in exactly one sequence. See `assemble_sequences` for the output columns.
    """
    placed_pieces = place_pieces(
        tokenize_into_pieces(docs, vocabulary, capacity), capacity
    )
    return assemble_sequences(placed_pieces, capacity, pad_id)
