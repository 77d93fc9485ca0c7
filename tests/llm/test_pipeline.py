import random
from collections import Counter

import pytest

import corpus_pipeline
from dealmart.errors import InvalidRequestError
from dealmart.llm import queries
from tests.llm.texts import (
    BLANK_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Dummy card number and secret, for tests only.
CARD = "4111111111111111"
SECRET = "a secret for tests"


@pytest.fixture(autouse=True)
def secret(configure):
    configure({queries.SECRET_CONF: SECRET})


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, 100)) for _ in range(30)]
    rows = [
        (n, text, "en", "a" if n < 24 else None, None) for n, text in enumerate(texts)
    ]
    rows += [
        (30, f"{texts[0]} more", None, "a", 1),
        (31, f"{texts[1][:99]} {CARD}", "en", "b", 1),
    ]
    rows += [
        (40 + n, text, "en", "a", 0) for n, text in enumerate([*BLANK_TEXTS, "1 2 3"])
    ]
    rows += [rows[5], (None, texts[2], "en", "a", 1)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, CORPUS_SCHEMA), "size", "offset", "score"
    )

    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert id_counts["language_id"] == Counter([*range(32), 5, None])
    assert id_counts["near_duplicates"] == id_counts["pii"] == Counter([*range(30), 31])
    assert not any(CARD in row.text for row in results["pii"])
    assert (
        id_counts["mixing"][31] == 3
        and 0 < sum(id_counts["mixing"][n] for n in range(24)) < 24
    )
    assert id_counts["packing"] == id_counts["mixing"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], CORPUS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.collect() == [] and "sequence_id" in packed.columns


def test_build_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    make_documents_df(spark, ["one", "two", "three"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_dir, calls = tmp_path / "built", Counter()

    def drop_first(spark, docs, sf_dir):
        calls["first"] += 1
        return docs.filter("doc_id > 0")

    def fail_once(spark, docs, sf_dir):
        calls["second"] += 1
        return docs.filter(
            f"assert_true(doc_id <= {calls['second']}, 'stopped') IS NULL"
        )

    stages = [("first", drop_first), ("second", fail_once), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.build_training_set(spark, str(tmp_path), str(output_dir))
    assert [path.name for path in output_dir.iterdir()] == ["first"]

    counts = corpus_pipeline.build_training_set(spark, str(tmp_path), str(output_dir))
    assert counts == {"first": 2, "second": 2, "sequences": 1}
    assert calls == {"first": 1, "second": 2}
    (sequence,) = spark.read.parquet(str(output_dir / "sequences")).collect()
    assert sequence.n_tokens == 4 and [piece.doc_id for piece in sequence.pieces] == [
        1,
        2,
    ]


def test_build_without_secret_fails_before_writing(spark, tmp_path, configure):
    configure({queries.SECRET_CONF: ""})
    with pytest.raises(InvalidRequestError):
        corpus_pipeline.build_training_set(
            spark, str(tmp_path), str(tmp_path / "built")
        )
    assert list(tmp_path.iterdir()) == []
