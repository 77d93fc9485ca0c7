import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, when

from dealmart.llm import queries
from dealmart.llm.cross_entropy import cross_entropy_difference
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    BLANK_TEXTS,
    collect_by_id,
    make_documents_df,
    folded_words,
    generate_words,
    with_conflicting_columns,
)

BOUNDARY, UNKNOWN = " boundary", " unknown"


def brute_force_cross_entropy(texts, target_ids, order, prior):
    """Return each text's leave-one-out target and background losses and unknown word count."""
    target_counts = Counter(word for n in target_ids for word in folded_words(texts[n]))
    tokens = [
        [
            BOUNDARY,
            *(w if target_counts[w] >= 2 else UNKNOWN for w in folded_words(text)),
            BOUNDARY,
        ]
        for text in texts
    ]
    corpus_counts = Counter(token for doc_tokens in tokens for token in doc_tokens[1:])
    target_size = sum(len(tokens[n]) - 1 for n in target_ids)

    def get_ngrams_ending_at(doc_tokens, end):
        return [
            tuple(doc_tokens[max(end - length, 0) : end + 1]) for length in range(order)
        ]

    def compute_bits_per_token(held_out_id, corpus_ids):
        scale = target_size / sum(len(tokens[n]) - 1 for n in corpus_ids)
        ngram_counts = Counter()
        context_counts = Counter()
        for doc_tokens in (tokens[n] for n in corpus_ids if n != held_out_id):
            for end in range(1, len(doc_tokens)):
                for length, ngram in enumerate(get_ngrams_ending_at(doc_tokens, end)):
                    ngram_counts[length, ngram] += scale
                    context_counts[length, ngram[:-1]] += scale
        doc_tokens, bits = tokens[held_out_id], 0
        for end in range(1, len(doc_tokens)):
            prob = corpus_counts[doc_tokens[end]] / corpus_counts.total()
            for n, ngram in enumerate(get_ngrams_ending_at(doc_tokens, end)):
                prob = (ngram_counts[n, ngram] + prior * prob) / (
                    context_counts[n, ngram[:-1]] + prior
                )
            bits -= math.log2(prob)
        return bits / (len(doc_tokens) - 1)

    all_ids = range(len(texts))
    return [
        (
            compute_bits_per_token(n, target_ids),
            compute_bits_per_token(n, all_ids),
            tokens[n].count(UNKNOWN),
        )
        for n in all_ids
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_brute_force_leave_one_out(spark, order):
    rng = random.Random(order)
    texts = [
        " ".join(generate_words(rng, rng.randrange(1, 40), 5 + n % 3 * 20))
        for n in range(36)
    ]
    texts += [texts[0].upper(), *EDGE_CASE_TEXTS, *BLANK_TEXTS]
    settings = {"order": order, "prior": 3.0, "chunk_bytes": 2000}
    is_target = when(col("doc_id") % 3 == 0, True)
    rows = collect_by_id(
        cross_entropy_difference(make_documents_df(spark, texts), is_target, **settings)
    )
    expected = brute_force_cross_entropy(texts, range(0, len(texts), 3), order, 3.0)
    for n, (target_loss, background_loss, n_unknown) in enumerate(expected):
        losses = (
            [target_loss, background_loss, target_loss - background_loss]
            if rows[n].n_words
            else [None] * 3
        )
        assert list(rows[n][2:]) == pytest.approx(
            [len(folded_words(texts[n])), n_unknown, *losses]
        )


def test_empty_target_scores_zero_and_duplicate_rows_count_once(spark):
    docs = make_documents_df(
        spark, ["a b a b", generate_words(random.Random(0), 200_000)]
    )
    duplicated_docs = docs.union(docs).union(docs.selectExpr("NULL", "text"))
    conflicting_docs = with_conflicting_columns(
        duplicated_docs, "is_target", "score", "chunk"
    )
    rows = cross_entropy_difference(conflicting_docs, lit(False)).collect()
    actual = sorted((row.doc_id, row.n_words, row.score) for row in rows)
    assert actual == [(0, 4, 0), (1, 200_000, 0)]


def test_document_with_duplicate_labels_is_scored_once(spark, tmp_path):
    make_documents_df(spark, ["a b a b", "c d", "a b"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    label_rows = [(0, 1, None)] * 500 + [(1, 1, 1), (None, 1, 0)]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = collect_by_id(queries.quality_similarity(spark, str(tmp_path)))
    assert {n: row.is_target for n, row in rows.items()} == {
        0: True,
        1: False,
        2: False,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        cross_entropy_difference(make_documents_df(spark, []), lit(True)).collect()
        == []
    )


def test_held_out_high_quality_documents_score_below_low_quality(spark, sample_dir):
    docs, labels = (
        queries.table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_target = expr("quality = 1 AND doc_id % 2 = 0")
    scored = cross_entropy_difference(docs.join(labels, "doc_id", "left"), is_target)
    held_out = scored.filter("NOT is_target").join(labels, "doc_id").collect()
    good_scores, bad_scores = (
        [row.score for row in held_out if row.quality == label] for label in (1, 0)
    )
    assert sum(a < b for a in good_scores for b in bad_scores) > 0.8 * len(
        good_scores
    ) * len(bad_scores)
