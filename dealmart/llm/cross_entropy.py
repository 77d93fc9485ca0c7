"""Score documents by the cross-entropy difference of two n-gram models.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). The target
model is trained on the target documents and the background model on all documents. They differ
only in their training data: both use the same vocabulary, order and Dirichlet smoothing, and the
background counts are scaled to the target size rather than sampled. Scoring is leave-one-out: a
document's own n-grams are excluded from both models.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from dealmart.errors import InvalidRequestError
from dealmart.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets, owners
from dealmart.llm.tally import CHUNK_BYTES, Tally, Totals
from dealmart.llm.words import split_words, hash_words

# Reserved keys for the document boundary, out-of-vocabulary words and the total token count.
_BOUNDARY, _UNKNOWN, _ANY = 1, 2, 3
_TARGET, _BACKGROUND = 0, 1
_SCHEMA = (
    "doc_id long, is_target boolean, n_words long, n_unknown long,"
    " target_loss double, background_loss double, score double"
)


class _ModelParams(NamedTuple):
    order: int
    min_count: int
    prior: float


class _Tokens(NamedTuple):
    """The hashed words of a chunk's documents, with a boundary token after each document."""

    keys: np.ndarray
    offsets: np.ndarray
    in_target: np.ndarray


def _tokenize_chunk(chunk: pa.Table) -> _Tokens:
    words = split_words(chunk["text"])
    lengths = np.diff(words.offsets) + 1
    keys = np.insert(hash_words(words), words.offsets[1:], _BOUNDARY)
    return _Tokens(
        keys,
        lengths_to_offsets(lengths),
        np.repeat(chunk["is_target"].to_numpy(), lengths),
    )


def _count_keys(
    keys: np.ndarray, in_target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct_keys, background_counts = np.unique(keys, return_counts=True)
    target_keys, target_counts = np.unique(keys[in_target], return_counts=True)
    counts = np.column_stack([np.zeros_like(background_counts), background_counts])
    counts[np.searchsorted(distinct_keys, target_keys), _TARGET] = target_counts
    return distinct_keys, counts


def _lookup_totals(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return totals.reshape(-1, 2).take(np.unique(keys, return_inverse=True)[1], axis=0)


def _mask_rare_words(
    chunk: pa.Table, totals: Totals, model: _ModelParams
) -> tuple[_Tokens, np.ndarray]:
    """Return tokens with rare words set to `_UNKNOWN`, and the original words' corpus counts."""
    tokens = _tokenize_chunk(chunk)
    counts = _lookup_totals(tokens.keys, totals["words"])
    tokens.keys[(counts[:, _TARGET] < model.min_count) & (tokens.keys != _BOUNDARY)] = (
        _UNKNOWN
    )
    return tokens, counts


def _iter_ngram_keys(tokens: _Tokens, order: int) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at each token, for each length from 2 to `order`."""
    ngram_keys = tokens.keys
    for length in range(2, order + 1):
        context = np.roll(ngram_keys, 1)
        context[tokens.offsets[:-1]] = _BOUNDARY
        ngram_keys = mix64(mix64(context * GOLDEN_RATIO_64 + length) + tokens.keys)
        yield ngram_keys


def _build_events(tokens: _Tokens, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the keys to count once the vocabulary is known: tokens, n-grams and unknown words."""
    is_unknown = tokens.keys == _UNKNOWN
    keys = [
        np.full_like(tokens.keys, _ANY),
        *_iter_ngram_keys(tokens, order),
        tokens.keys[is_unknown],
    ]
    in_target = [*[tokens.in_target] * order, tokens.in_target[is_unknown]]
    return np.concatenate(keys), np.concatenate(in_target)


def _count_words(chunk: pa.Table, _: Totals) -> tuple[np.ndarray, np.ndarray]:
    tokens = _tokenize_chunk(chunk)
    return _count_keys(tokens.keys, tokens.in_target)


def _count_events(
    chunk: pa.Table, totals: Totals, model: _ModelParams
) -> tuple[np.ndarray, np.ndarray]:
    tokens, _ = _mask_rare_words(chunk, totals, model)
    return _count_keys(*_build_events(tokens, model.order))


def _compute_probabilities(
    tokens: _Tokens,
    word_counts: np.ndarray,
    event_counts: np.ndarray,
    model: _ModelParams,
) -> np.ndarray:
    """Compute token probabilities under both models from corpus counts in `_build_events` order."""
    total_counts, *ngram_counts, unknown_counts = np.split(
        event_counts, len(word_counts) * np.arange(1, model.order + 1)
    )
    word_counts[tokens.keys == _UNKNOWN] = unknown_counts
    corpus_sizes = total_counts[0]
    scales = [1, corpus_sizes[_TARGET] / corpus_sizes[_BACKGROUND]]
    doc_keys = mix64(owners(tokens.offsets).view(np.uint64))

    def leave_one_out(keys: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
        _, inverse, key_counts = np.unique(
            doc_keys + keys, return_inverse=True, return_counts=True
        )
        in_doc_counts = key_counts[inverse]
        return (
            counts - np.column_stack([in_doc_counts * tokens.in_target, in_doc_counts])
        ) * scales

    base_probs = word_counts[:, [_BACKGROUND]] / corpus_sizes[_BACKGROUND]
    loo_counts = leave_one_out(tokens.keys, word_counts)
    boundary_counts = loo_counts[tokens.offsets[1:] - 1]
    probs = (loo_counts + model.prior * base_probs) / (
        leave_one_out(_ANY, total_counts) + model.prior
    )
    for keys, counts in zip(
        _iter_ngram_keys(tokens, model.order), ngram_counts, strict=True
    ):
        context_counts = np.roll(loo_counts, 1, axis=0)
        context_counts[tokens.offsets[:-1]] = boundary_counts
        loo_counts = leave_one_out(keys, counts)
        probs = (loo_counts + model.prior * probs) / (context_counts + model.prior)
    return probs


def _score_chunk(chunk: pa.Table, totals: Totals, model: _ModelParams) -> pa.Table:
    tokens, word_counts = _mask_rare_words(chunk, totals, model)
    event_counts = _lookup_totals(
        _build_events(tokens, model.order)[0], totals["events"]
    )
    token_losses = -np.log2(
        _compute_probabilities(tokens, word_counts, event_counts, model)
    )
    starts = tokens.offsets[:-1]
    lengths = np.diff(tokens.offsets)
    target_loss, background_loss = np.add.reduceat(token_losses, starts).T / lengths
    is_empty = lengths == 1
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "is_target": chunk["is_target"],
            "n_words": lengths - 1,
            "n_unknown": np.add.reduceat(
                tokens.keys == _UNKNOWN, starts, dtype=np.int64
            ),
            "target_loss": pa.array(target_loss, mask=is_empty),
            "background_loss": pa.array(background_loss, mask=is_empty),
            "score": pa.array(target_loss - background_loss, mask=is_empty),
        }
    )


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    *,
    order: int = 2,
    min_count: int = 2,
    prior: float = 1000.0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Score each (`doc_id`, `text`) document. Lower scores are more similar to the target.

    The vocabulary contains the ASCII-lowercased words that occur at least `min_count` times in the
    target; all other words map to a single unknown token. `prior` is the smoothing weight of the
    next lower-order model, in tokens.

    Returns doc_id, is_target, n_words, n_unknown, target_loss and background_loss (bits per token,
    including the end-of-document token) and their difference, score. The last three are null if
    the text is null or has no words. A null `is_target` is treated as false, and all scores are 0
    if there are no target documents. Rows with a null `doc_id` are dropped and the rest are
    deduplicated by `doc_id`. Other columns are ignored, and empty input returns no rows.
    """
    if order < 1 or min_count < 1 or prior <= 0:
        raise InvalidRequestError(
            "The order, the least count and the prior must be positive."
        )
    model = _ModelParams(order, min_count, prior)
    labeled_docs = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(is_target, lit(False)).alias("is_target"),
    )
    return (
        Tally.of(labeled_docs, chunk_bytes)
        .count("words", _count_words)
        .count("events", partial(_count_events, model=model))
        .apply(partial(_score_chunk, model=model), _SCHEMA)
    )
