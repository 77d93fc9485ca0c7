import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from dealmart.errors import InvalidRequestError
from dealmart.llm import cutting_stock, packing, queries, tokenizing
from dealmart.llm.tokenizing import Vocabulary
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    BLANK_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)


def get_vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_knapsack_finds_highest_value_pattern():
    rng = np.random.default_rng(0)
    for _ in range(40):
        sizes = np.sort(rng.choice(np.arange(3, 31), 4, replace=False))
        prices = sizes * rng.uniform(-0.3, 1, 4)
        patterns = np.array(list(product(*(range(30 // size + 1) for size in sizes))))
        pattern = cutting_stock.solve_knapsack(sizes, prices, 30)
        assert pattern @ sizes <= 30
        assert pattern @ prices == pytest.approx(
            (patterns @ prices)[patterns @ sizes <= 30].max()
        )


def test_plan_has_no_waste_where_first_fit_decreasing_is_suboptimal():
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * 10**9
    assert cutting_stock.plan_patterns(sizes, demand, 100) == {
        (1, 1, 0, 1): 6 * 10**9,
        (2, 0, 2, 0): 3 * 10**9,
    }


@pytest.mark.parametrize("n_pieces", [3_000, 3_000_000])
def test_plan_meets_exact_demand_with_low_padding_for_wide_length_distribution(
    n_pieces,
):
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 1, n_pieces).astype(int) % 2048 + 1
    )
    sizes = cutting_stock.choose_size_classes(
        *np.unique(lengths, return_counts=True), packing.MAX_SIZES
    )
    demand = np.bincount(np.searchsorted(sizes, lengths))
    plan = cutting_stock.plan_patterns(sizes, demand, 2048)
    assert all(sizes @ pattern <= 2048 for pattern in plan)
    assert (
        sum(np.array(pattern) * count for pattern, count in plan.items()) == demand
    ).all()
    assert plan.total() * 2048 < 1.01 * lengths.sum()


def test_word_encoder_matches_tokenizer_across_cache_evictions(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 500)
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    rng = random.Random(0)
    parts = [
        *" \t\n\x0b\x1c\x85\u00a0\u0301'.Σσİß1😀\x00",
        "'s",
        "Word",
        "<|endoftext|>",
        "é",
    ]
    encoder = tokenizing._WordEncoder(tokenizer.to_str())
    for _ in range(20):
        texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(40)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("splits_off_punctuation", [True, False])
def test_word_encoder_matches_tokenizer_on_plain_words_and_edge_cases(
    splits_off_punctuation,
):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    if not splits_off_punctuation:
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    encoder = tokenizing._WordEncoder(tokenizer.to_str())
    plain_texts = [
        "Plain words, ÜBER alles. Straße?! 漢字; " + "x" * 3000,
        None,
        " été:\n",
    ]
    # The dotted capital I lowercases to a letter plus a combining mark, adding extra pre-tokens.
    for texts in (
        BLANK_TEXTS,
        plain_texts,
        ["Near İstanbul. ... it's 42nd"],
        plain_texts,
        EDGE_CASE_TEXTS,
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_packed_sequences_preserve_tokens_of_every_row(
    spark, name, word_by_word, many_partitions
):
    rng = random.Random(2)
    texts = [" ".join(generate_words(rng, length)) for length in [*range(60), 30_000]]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, *BLANK_TEXTS]),
        (7, texts[7]),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "length", "offset", "ids"
    )
    vocabulary = Vocabulary(
        get_vocabulary_path(name), end_id=1, word_by_word=word_by_word
    )
    sequences = packing.pack_documents(
        docs, vocabulary, capacity=96, pad_id=70_000
    ).collect()

    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 96
        )
        assert set(ids[sequence.n_tokens :]) <= {70_000}
        for piece in sequence.pieces:
            actual[
                piece.doc_id,
                piece.start,
                *ids[piece.offset : piece.offset + piece.length],
            ] += 1
    tokenizer = Tokenizer.from_file(vocabulary.path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, n, *ids[n : n + 96]) for n in range(0, len(ids), 96))
    assert actual == expected
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_sample_manifest_is_contiguous_densely_packed_and_deterministic(
    spark, sample_dir
):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    docs = queries.table(spark, sample_dir, "documents")
    token_ids_by_doc = {
        row.doc_id: [*tokenizer.encode(row.text).ids, 1] for row in docs.collect()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    sequences = defaultdict(list)
    for piece in pieces:
        token_ids = np.array(token_ids_by_doc[piece.doc_id], "<u4")
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids)
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    n_tokens = sum(map(len, token_ids_by_doc.values()))
    assert (
        n_tokens == sum(piece.length for piece in pieces) > 0.98 * 2048 * len(sequences)
    )
    assert sorted(
        queries.build_packing_manifest(docs.repartition(3)).collect()
    ) == sorted(pieces)


def test_duplicate_documents_are_placed_in_different_sequences(spark, many_partitions):
    duplicate_rows = [(doc_id, 0, 16) for doc_id in range(40)] * 3
    pieces = spark.createDataFrame(duplicate_rows, ["doc_id", "start", "length"])
    placements = packing.place_pieces(pieces, capacity=64).collect()
    assert len({(piece.doc_id, piece.sequence_id) for piece in placements}) == len(
        duplicate_rows
    )
    assert Counter(piece.sequence_id for piece in placements) == dict.fromkeys(
        range(30), 4
    )


def test_empty_input_returns_no_pieces(spark):
    assert queries.build_packing_manifest(make_documents_df(spark, [])).collect() == []


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(InvalidRequestError):
        packing.place_pieces(
            spark.createDataFrame([(1, 0, 9)], ["doc_id", "start", "length"]), 8
        )
