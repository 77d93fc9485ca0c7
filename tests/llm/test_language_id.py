import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from dealmart.llm import queries
from dealmart.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    filter_identified_languages,
)
from tests.llm.texts import BLANK_TEXTS, make_documents_df, with_conflicting_columns

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages: each uses a few syllables, some shared with the adjacent languages.
SYLLABLES = "ka ri mo tu ne sa pol vin dre ush ён дом ску λο γα 語 文".split()
SYLLABLES_BY_LANGUAGE = {f"l{n}": SYLLABLES[2 * n : 2 * n + 4] for n in range(7)}


def generate_text(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[language], k=2))
        for _ in range(n_words)
    )


def predict_languages(spark, model, texts):
    predictions = make_documents_df(spark, texts).select(
        "doc_id", model.identify(col("text"))
    )
    return [row[1] for row in sorted(predictions.collect())]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on imbalanced data, where minority languages require balanced sampling."""
    rng = random.Random(0)
    languages = [*SYLLABLES_BY_LANGUAGE] * 30 + ["l0"] * 3000
    rows = [(n, generate_text(rng, lang, 30), lang) for n, lang in enumerate(languages)]
    rows += [rows[0], (None, *rows[1][1:])]
    rows += [(-1, None, "none"), (-2, "123", "none"), (-3, "a", None)]
    return fit_language_model(
        spark.createDataFrame(rows, LABELLED_DOCS_SCHEMA), max_examples=200
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 16, 17, 100])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(n_languages):
    codewords = build_codewords(n_languages)
    assert min((a != b).mean() for a, b in combinations(codewords, 2)) >= 0.5
    assert (np.abs(codewords.sum(axis=0)) < n_languages).all()


def test_decoding_corrects_single_bit_error_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    model = LanguageModel(
        tuple("abcd"), codewords, np.empty(0), np.ones_like(codewords)
    )
    for flip_mask in np.eye(codewords.shape[1]):
        assert model.distances(3 * codewords[2] * (1 - 2 * flip_mask)).argmin() == 2
    near_midpoint = 3 * (codewords[0] + codewords[1]) / 2 + 0.1 * codewords[0]
    assert model.distances(near_midpoint).argmin() == 0
    model.trust[1, codewords[0] != codewords[1]] = 0.5
    assert model.distances(near_midpoint).argmin() == 1


def test_identifies_unseen_texts_in_every_language(spark, model):
    rng = random.Random(1)
    languages = [*SYLLABLES_BY_LANGUAGE] * 10
    predictions = predict_languages(
        spark, model, [generate_text(rng, lang, 25).upper() for lang in languages]
    )
    assert [row.lang_pred for row in predictions] == languages
    assert all(0.5 < row.score <= 1 and not row.ambiguous for row in predictions)


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 'l1', 20_000)} {generate_text(rng, 'l4', 200_000)}"
    assert predict_languages(spark, model, [text])[0].lang_pred == "l4"


def test_evenly_mixed_bilingual_text_is_ambiguous(spark, model):
    rng = random.Random(5)
    word_counts = range(0, 1001, 50)
    mixed_texts = [
        f"{generate_text(rng, 'l1', n)} {generate_text(rng, 'l3', 1000 - n)}"
        for n in word_counts
    ]
    ambiguous_ids = [
        n
        for n, row in enumerate(predict_languages(spark, model, mixed_texts))
        if row.ambiguous
    ]
    assert ambiguous_ids and all(6 <= n <= 14 for n in ambiguous_ids)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(spark, model, [*BLANK_TEXTS, "12 + 3 😀 ²"])
    assert set(map(tuple, predictions)) == {("und", 0.0, True)}


def test_text_with_no_known_features_is_ambiguous(spark):
    codewords = build_codewords(4)
    zero_weight_model = LanguageModel(
        tuple("abcd"), codewords, np.zeros((1 << 16, 7)), np.ones_like(codewords)
    )
    assert tuple(predict_languages(spark, zero_weight_model, ["word"])[0]) == (
        "a",
        0.0,
        True,
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "word", "en")], "en")]
)
def test_fit_handles_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(spark.createDataFrame(rows, LABELLED_DOCS_SCHEMA))
    assert predict_languages(spark, model, ["anything"])[0].lang_pred == expected
    assert (
        filter_identified_languages(
            make_documents_df(spark, ["anything", "1"]), model
        ).count()
        == 1
    )


def test_filter_keeps_training_rows_with_one_example_per_language(spark):
    rng = random.Random(4)
    rows = [
        (n, generate_text(rng, lang, 20), lang)
        for n, lang in enumerate(SYLLABLES_BY_LANGUAGE)
    ]
    docs = spark.createDataFrame(rows, LABELLED_DOCS_SCHEMA)
    assert filter_identified_languages(docs, fit_language_model(docs)).count() == len(
        rows
    )


def test_filter_returns_identified_rows_unchanged(spark, model):
    docs = make_documents_df(
        spark, [generate_text(random.Random(3), "l2", 30), *BLANK_TEXTS]
    )
    duplicated_docs = with_conflicting_columns(
        docs.union(docs), "score", "ambiguous", "lang_pred"
    )
    assert (
        filter_identified_languages(duplicated_docs, model).collect()
        == duplicated_docs.filter("doc_id = 0").collect()
    )
    assert filter_identified_languages(duplicated_docs.limit(0), model).collect() == []


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    predictions = queries.predicted_languages(spark, sample_dir).filter("held_out")
    rows = predictions.join(
        queries.table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows) > 0
