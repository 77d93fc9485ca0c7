"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns. Empty input produces empty output at every stage.

    spark-submit --properties-file secret.conf corpus_pipeline.py DATA_DIR TARGET
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from dealmart.common import files
from dealmart.common.scratch import materialize, workspace
from dealmart.errors import InvalidRequestError
from dealmart.llm import jaccard_join, language_id, mixing, packing, pseudonyms, queries
from dealmart.session import build_session


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are ambiguous between labelled languages."""
    return language_id.filter_identified_languages(
        docs, language_id.fit_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Drop rows with a null id."""
    return jaccard_join.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise PII, preserving all rows and the length of each text."""
    return pseudonyms.pseudonymise_documents(docs, queries.get_pseudonym_secret(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Drop texts with no words."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.apply_mix_plan(docs, mixing.plan_mix(docs, weights))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences, including every copy of a repeated document."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", drop_near_duplicates),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    with workspace(spark) as checkpoint:
        for _, stage in STAGES:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(docs)


def _build_token_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return packing.pack_documents(docs, queries.get_default_vocabulary())


def build_training_set(
    spark: SparkSession, data_dir: str, target: str
) -> dict[str, int]:
    """Write each stage's documents to `<target>/<stage>` and token ids to `<target>/sequences`.

    Returns the row count of each output. Outputs are published only when complete and are never
    overwritten, so an interrupted run resumes at the unfinished stage and new input needs a new
    target. Outputs before `pii` still contain personal data. Unlike `run`, this requires a secret.
    """
    if not spark.conf.get(queries.SECRET_CONF, None):
        raise InvalidRequestError(f"Set {queries.SECRET_CONF} to build a training set.")
    df = queries.table(spark, data_dir, "documents")
    row_counts = {}
    for name, stage in [*STAGES[:-1], ("sequences", _build_token_sequences)]:
        output_dir = f"{target}/{name}"
        if not files.exists(spark, output_dir):
            with files.temporary_folder(spark, target) as staging_dir:
                stage(spark, df, data_dir).write.parquet(f"{staging_dir}/{name}")
                files.move(spark, f"{staging_dir}/{name}", output_dir)
        df = spark.read.parquet(output_dir)
        row_counts[name] = df.count()
    return row_counts


def main() -> None:
    """Build a training set from the command-line arguments and print its row counts."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="the folder to write to, or to resume in")
    args = parser.parse_args()
    print(json.dumps(build_training_set(build_session(), args.data_dir, args.target)))


if __name__ == "__main__":
    main()
