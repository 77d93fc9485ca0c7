"""Encode text as token ids on executors using a pretrained `tokenizers` vocabulary."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from dealmart.errors import InvalidRequestError
from dealmart.llm.arrays import lengths_to_offsets, concat_ranges, split_text_batches
from dealmart.llm.words import split_words, hash_words

ID_BYTES = 4
_ID_TYPE = "<u4"
# Per-worker cache limit, at about 40 bytes per word. The cache is cleared once this is exceeded.
_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 256
_PUNCTUATION = ".,;:!?"


@dataclass(frozen=True)
class Vocabulary:
    """A `tokenizers` file on the submitting machine and the end-of-document token id.

    Set `word_by_word` if the tokenizer drops whitespace and uses no context across it. The token
    ids are the same, but each worker caches them to encode each distinct word only once.
    """

    path: str
    end_id: int
    word_by_word: bool = False


class _TextEncoder:
    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        ids = [encode(text or "").ids for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), _ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )


def _min_token_counts(words: pa.Array) -> np.ndarray:
    """Return 1 for alphabetic words, 2 if they have trailing punctuation, and 0 for other words."""
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    min_counts = pc.if_else(pc.equal(stems, words), 1, 2)
    return pc.if_else(pc.utf8_is_alpha(stems), min_counts, 0).to_numpy()


class _WordEncoder(_TextEncoder):
    """An encoder that caches token ids per word, sorted by word hash."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_part = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_part[
                [n for token, n in vocabulary.items() if token.endswith(suffix)]
            ] = True
        ids, _ = super().encode(pa.array([f"a{mark}" for mark in _PUNCTUATION]))
        self._marks_parts = self._ends_part[ids].sum() == 2 * len(_PUNCTUATION)
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, _ID_TYPE)
        self._starts, self._counts = np.empty((2, 0), np.uint32)

    def _encode_words(
        self, words: list[str], min_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-word offsets.

        The tokenizer is much faster without token-to-word alignment. If the ids mark the end of
        each pre-token and no word has more pre-tokens than its `min_counts` entry, the offsets are
        recovered by counting those markers instead.
        """
        if self._marks_parts and min_counts.all():
            text = " ".join(words)
            (fast_encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids = np.array(fast_encoding.ids, _ID_TYPE)
            boundaries = np.flatnonzero(np.append(True, self._ends_part[ids]))
            if len(boundaries) == min_counts.sum() + 1:
                return ids, boundaries[lengths_to_offsets(min_counts)]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return np.array(encoding.ids, _ID_TYPE), offsets

    def _learn(self, words: pa.Array, hashes: np.ndarray) -> None:
        word_strings = words.to_numpy(zero_copy_only=False)
        min_counts = _min_token_counts(words)
        ids, n_ids = [self._ids], len(self._ids)
        starts, counts = np.empty((2, len(words)), np.uint32)
        for group_indices in (
            np.flatnonzero(min_counts),
            np.flatnonzero(min_counts == 0),
        ):
            for batch_start in range(0, len(group_indices), _WORDS_PER_CALL):
                indices = group_indices[batch_start : batch_start + _WORDS_PER_CALL]
                batch_ids, offsets = self._encode_words(
                    word_strings[indices].tolist(), min_counts[indices]
                )
                starts[indices], counts[indices] = n_ids + offsets[:-1], np.diff(
                    offsets
                )
                ids.append(batch_ids)
                n_ids += len(batch_ids)
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._starts = np.insert(self._starts, insert_positions, starts)
        self._counts = np.insert(self._counts, insert_positions, counts)
        self._ids = np.concatenate(ids)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct `words`, encoding and caching any new ones first."""
        if len(self._hashes) > _REMEMBERED_WORDS:
            self._forget()
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
        hashes, first_indices, inverse = np.unique(
            hash_words(split_words(text, fold_case=False)),
            return_index=True,
            return_inverse=True,
        )
        is_new = self._hashes.searchsorted(hashes) == self._hashes.searchsorted(
            hashes, "right"
        )
        self._learn(words.take(first_indices[is_new]), hashes[is_new])
        return self._hashes.searchsorted(hashes)[inverse]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._places(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._starts[cache_indices][word_indices]
        counts = self._counts[cache_indices][word_indices]
        word_offsets = lengths_to_offsets(
            word_lists.value_lengths().fill_null(0).to_numpy()
        )
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[word_offsets],
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    vocabulary: Vocabulary,
    max_length: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        # Cache the encoder in the broadcast value, which a worker reuses across tasks.
        if "encoder" not in shared.value:
            encoder_cls = _WordEncoder if vocabulary.word_by_word else _TextEncoder
            shared.value["encoder"] = encoder_cls(shared.value["definition"])
        ids, offsets = shared.value["encoder"].encode(batch["text"])
        terminated_ids, doc_tokens = (
            np.insert(ids, offsets[1:], vocabulary.end_id),
            np.diff(offsets) + 1,
        )

        n_pieces = (doc_tokens + max_length - 1) // max_length
        rows = np.repeat(np.arange(len(batch)), n_pieces)
        starts = max_length * concat_ranges(0, n_pieces)
        lengths = np.minimum(doc_tokens[rows] - starts, max_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[rows],
                "ids": [
                    piece.tobytes()
                    for piece in np.split(terminated_ids, np.cumsum(lengths)[:-1])
                ],
            }
        )


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenize each (`doc_id`, `text`) row, append the end id and split every `max_length` tokens.

    Returns doc_id, start (the piece's token offset in the document), length, doc_tokens and ids
    (packed as little-endian uint32). Null or empty text produces only the end id. Every row is
    encoded, even if its `doc_id` is null or duplicated. Other columns are ignored.
    """
    if max_length < 1:
        raise InvalidRequestError("A piece holds at least one token.")
    definition = Path(vocabulary.path).read_text("utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        partial(
            _encode_batches,
            shared=tokenizer_broadcast,
            vocabulary=vocabulary,
            max_length=max_length,
        ),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
