"""Language identification using error-correcting output codes.

See Dietterich and Bakiri, "Solving Multiclass Learning Problems via Error-Correcting Output
Codes" (1995), and for loss-weighted decoding Escalera, Pujol and Radeva, "On the Decoding Process
in Ternary Error-Correcting Output Codes" (2010).

Each language has a codeword, and each bit has a logistic classifier over hashed byte n-grams.
A text is assigned to the codeword with the lowest loss, with each bit weighted by its classifier's
accuracy on that language. The classifiers are trained on a bounded sample. Prediction reads every
text in full and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    make_valid_utf8,
    pandas_udf,
    pmod,
    when,
    xxhash64,
)

from dealmart.errors import InvalidRequestError

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_LONGEST_NGRAM = 4
_HASH_MULTIPLIER = 0x9E3779B1
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))
# Score each text as if it had this many extra neutral n-grams, so short texts get low confidence.
_SMOOTHING_NGRAMS = 16
_EPOCHS = 6
# Small training sets need extra epochs, or the margins stay too small to classify confidently.
_MIN_STEPS = 3000
_NGRAMS_PER_STEP = 256
_LEARNING_RATE = 2.0
_MAX_EXHAUSTIVE_CODE_SIZE = 5
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language; any two differ in at least half of their bits.

    Uses an exhaustive code (one bit per binary split) for a small number of languages, and a
    Hadamard code otherwise.
    """
    language_ids = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE_CODE_SIZE:
        bits = np.arange(1, 2**n_languages // 2) >> language_ids
    else:
        bits = np.bitwise_count(
            np.arange(1, 2 ** (n_languages - 1).bit_length()) & language_ids
        )
    return 1.0 - 2.0 * (bits & 1)


def _extract_ngram_features(text: str) -> np.ndarray:
    """Hash each lowercased 1- to 4-byte n-gram, including word boundaries, to a feature index."""
    normalized = b" ".join(
        [b"", *text.lower().encode().translate(_TO_SPACES).split(), b""]
    )
    byte_values = np.frombuffer(normalized, np.uint8).astype(np.uint32)
    ngrams = [byte_values]
    for length in range(1, _LONGEST_NGRAM):
        ngrams.append(ngrams[-1][:-1] << 8 | byte_values[length:])
    return (np.concatenate(ngrams) * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS).astype(
        np.uint16
    )


def _compute_margins(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    feature_ids, counts = np.unique(features.astype(np.int32), return_counts=True)
    weighted_sum = counts.astype(np.float32) @ weights.take(feature_ids, axis=0)
    return weighted_sum / (len(features) + _SMOOTHING_NGRAMS)


def _null_if_no_letters(text: Column) -> Column:
    return when(text.rlike(r"\p{L}"), make_valid_utf8(text))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: languages, codewords, classifier weights and per-bit decoding weights."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Compute each codeword's weighted mean logistic loss from the classifier margins."""
        return (self.trust * np.logaddexp(0, -self.code * margins)).sum(axis=1)

    def identify(self, text: Column, min_score: float = 0.2) -> Column:
        """Predict the language of `text` as a struct of lang_pred, score and ambiguous.

        The score measures the gap between the two nearest codewords, from 0 for a tie towards 1,
        and `ambiguous` is true below `min_score`. Texts that are very short or evenly split between
        languages score low. Ties go to the language that sorts first. The result is `und` with
        score 0 if the text is null or has no letters, or if the model has no languages.
        """

        def predict(doc_text: str | None) -> tuple[str, float, bool]:
            if doc_text is None or not self.languages:
                return UNDETERMINED, 0.0, True
            distances = self.distances(
                _compute_margins(self.weights, _extract_ngram_features(doc_text))
            )
            nearest, second_nearest, *_ = sorted([*distances, np.inf])
            score = np.tanh((second_nearest - nearest) / 2)
            return self.languages[distances.argmin()], score, score < min_score

        @pandas_udf(_PREDICTION_SCHEMA)
        def predict_batch(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(
                map(predict, texts), columns=["lang_pred", "score", "ambiguous"]
            )

        return predict_batch(_null_if_no_letters(text))


def _sample_training_examples(
    labelled: DataFrame, max_examples: int, max_ngrams: int, seed: int
) -> tuple[list[str], list[np.ndarray]]:
    """Return the labels and features of a sample that is roughly balanced across languages."""
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > min(MAX_LANGUAGES, max_examples):
        raise InvalidRequestError(
            f"More than {min(MAX_LANGUAGES, max_examples)} languages."
        )
    if not counts:
        return [], []

    @pandas_udf("binary")
    def extract_features(texts: pd.Series) -> pd.Series:
        def sample_ngrams(text: str) -> bytes:
            return (
                np.random.default_rng(seed)
                .permutation(_extract_ngram_features(text))[:max_ngrams]
                .tobytes()
            )

        return texts.map(sample_ngrams)

    # A uniform hash times the language's row count approximates a random rank in that language.
    language_count = create_map(*(lit(value) for row in counts for value in row))[
        col("lang")
    ]
    uniform_hash = pmod(xxhash64(lit(seed), "doc_id", "text"), lit(1 << 52)) / (1 << 52)
    ranked = labelled.withColumn("place", uniform_hash * language_count).where(
        col("place") < max_examples
    )
    examples = ranked.select(
        "place", "lang", extract_features("text").alias("features")
    )
    rows = examples.orderBy(*examples.columns).limit(max_examples).collect()
    return [row.lang for row in rows], [
        np.frombuffer(row.features, np.uint16) for row in rows
    ]


def _fit_classifiers(
    examples: list[np.ndarray], target_bits: np.ndarray, seed: int
) -> np.ndarray:
    """Fit a logistic regression per bit with AdaGrad, sampling n-grams from one text per step."""
    rng = np.random.default_rng(seed)
    weights = np.zeros((1 << _FEATURE_BITS, target_bits.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-6)
    epochs = max(_EPOCHS, _MIN_STEPS // (len(examples) or 1))
    for example_index in rng.permutation(np.repeat(np.arange(len(examples)), epochs)):
        features = rng.permutation(examples[example_index])[:_NGRAMS_PER_STEP]
        target = target_bits[example_index]
        residual = target * np.exp(
            -np.logaddexp(0, target * _compute_margins(weights, features))
        )
        feature_ids, counts = np.unique(features, return_counts=True)
        gradient = np.outer(counts / (len(features) + _SMOOTHING_NGRAMS), residual)
        squared_grad_sum[feature_ids] += gradient**2
        weights[feature_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[feature_ids])
        )
    return weights


def fit_language_model(
    docs: DataFrame, *, max_examples: int = 4000, max_ngrams: int = 2048, seed: int = 0
) -> LanguageModel:
    """Train on the (`doc_id`, `text`, `lang`) rows that have a label and at least one letter.

    Training uses at most `max_examples` texts, sampled evenly across languages, and at most
    `max_ngrams` n-grams sampled from each full text. The id is only used for sampling and may be
    null or duplicated. Other columns are ignored, and empty input gives a model with no languages.
    """
    texts = docs.select(
        "doc_id", "lang", _null_if_no_letters(col("text")).alias("text")
    )
    labelled = texts.where("lang IS NOT NULL AND text IS NOT NULL")
    example_languages, examples = _sample_training_examples(
        labelled, max_examples, max_ngrams, seed
    )
    languages = tuple(sorted(set(example_languages)))
    labels = np.array(
        [languages.index(language) for language in example_languages], np.int64
    )
    codewords = build_codewords(len(languages))
    weights = _fit_classifiers(examples, codewords[labels], seed)

    n_correct = np.ones_like(codewords)
    for label, features in zip(labels, examples, strict=True):
        n_correct[label] += codewords[label] * _compute_margins(weights, features) > 0
    return LanguageModel(
        languages, codewords, weights, n_correct / n_correct.sum(axis=1, keepdims=True)
    )


def filter_identified_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return, unchanged, the rows whose `text` is unambiguously in one of the model's languages.

    If the model has no languages, only texts that are null or have no letters are dropped.
    """
    if not model.languages:
        return docs.where(_null_if_no_letters(col("text")).isNotNull())
    return docs.where(~model.identify(col("text"))["ambiguous"])
