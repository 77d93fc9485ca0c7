"""Queries that run each corpus operator on a full table in a data directory with production settings."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, size, transform, when

from dealmart.common import frames, joins
from dealmart.llm import (
    cross_entropy,
    jaccard_join,
    language_id,
    mixing,
    packing,
    passages,
    pseudonyms,
    quality,
    url_rules,
)
from dealmart.llm.tokenizing import Vocabulary, tokenize_into_pieces
from dealmart.llm.top_k import top_k

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    {"host": "org", "path": "/", "verdict": "allow"},
    {"host": "example.org", "path": "/es/", "verdict": "block"},
    {"host": "example.org", "path": "/en/1", "verdict": "block"},
    {"host": "com", "path": "/fr/", "verdict": "allow"},
    {"host": "com", "path": "/de/", "verdict": "block"},
)
SECRET_CONF = "spark.dealmart.pseudonyms.secret"
_INSECURE_DEFAULT_SECRET = "known to everyone"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's secret, or warn and fall back to an insecure default for trial runs."""
    secret = spark.conf.get(SECRET_CONF, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONF} is not set: anyone can undo the pseudonyms.", stacklevel=2
        )
    return secret or _INSECURE_DEFAULT_SECRET


def get_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the sequence packing vocabulary from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary(path, end_id=1, word_by_word=True)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = tokenize_into_pieces(
        docs, get_default_vocabulary(tokenizer_dir), packing.CAPACITY
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.place_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, quantised to steps of 1/64."""

    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(64 * value))

    embeddings = table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), transform("embedding", quantise).alias("vector")
    )
    neighbours = top_k(
        embeddings.filter("id % 20 = 0"), embeddings, 20, skip_own_id=True
    )
    return neighbours.withColumnRenamed("item_id", "vec_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return jaccard_join.find_similarity_groups(table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked `held_out` from training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit_language_model(docs.filter(~is_held_out))
    predictions = docs.withColumn("prediction", model.identify(col("text")))
    return predictions.select("doc_id", is_held_out.alias("held_out"), "prediction.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each document to sample for a mix the same size as the corpus."""
    docs = table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages from each document that already appear in earlier documents."""
    return passages.remove_repeated_passages(table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_manifest` on all documents."""
    return build_packing_manifest(table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document and report the types detected."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", pseudonyms.detect_pii_types(col("text")).alias("kinds")
    )
    pseudonymised_docs = pseudonyms.pseudonymise_documents(
        docs, get_pseudonym_secret(spark)
    )
    return pseudonymised_docs.withColumn("n_replaced", size("kinds"))


def quality_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the good, non-toxic subset and the corpus."""
    good_labels = table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    targets = joins.broadcast_if_small(
        good_labels.selectExpr("doc_id", "true AS is_target").distinct()
    )
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    flagged_docs = docs.join(targets, "doc_id", "left")
    return cross_entropy.cross_entropy_difference(flagged_docs, col("is_target"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched."""
    rules = frames.create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return url_rules.apply_url_rules(table(spark, data_dir, "pages"), rules)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and `kept` flag, using `source` as the host."""
    docs = table(spark, data_dir, "documents")
    return quality.evaluate_document_quality(docs, col("source")).drop("text")
