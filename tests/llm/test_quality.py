import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from dealmart.llm.quality import (
    QualityThresholds,
    evaluate_document_quality,
    text_measures,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    BLANK_TEXTS,
    make_documents_df,
    generate_words,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

SITE_DOCS_SCHEMA = "doc_id long, text string, site string"
LIMITS = QualityThresholds(
    min_words=3, max_line_documents=3, max_line_percent=50, min_line_documents=3
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def collect_quality_results(spark, rows, thresholds=LIMITS):
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SITE_DOCS_SCHEMA), "host", "kept", "document"
    )
    result = evaluate_document_quality(docs, col("site"), thresholds)
    assert not uses_python_udf(result)
    return sorted(result.collect(), key=lambda row: row.doc_id or 0)


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a", "A", "ab", "b", " ", " ", "\n", "\r\n", "#", "<é>", "😀"]
    texts = ["".join(rng.choices(parts, k=length)) for length in range(150)]
    texts += [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        " ".join(generate_words(rng, 200_000, 150)),
    ]
    texts += [*BLANK_TEXTS, *EDGE_CASE_TEXTS]
    rows = (
        make_documents_df(spark, texts)
        .select("doc_id", text_measures(col("text")))
        .collect()
    )
    assert [tuple(row[1]) for row in sorted(rows)] == list(map(brute_force, texts))


def test_removes_boilerplate_lines_above_per_host_thresholds(spark):
    rng = random.Random(1)
    bodies = [" ".join(generate_words(rng, 12)) for _ in range(24)]
    footers = ["Page 1 of 20", "PAGE 2  of 20\r", " page\t3 of 7", "Page 4 of 20"]
    extra_lines = [(line, "many") for line in footers] + [("Three times", "many")] * 3
    extra_lines += (
        [("", "many")] * 5
        + [(footers[0], "other")]
        + [("Menu\nMenu\nMenu\nMenu", "other")]
    )
    extra_lines += [("Most of a small host", None)] * 3 + [(" ", None)]
    extra_lines += [("Half of a host", "half")] * 3 + [("", "half")] * 3
    rows = [
        (n, f"{line}\n{bodies[n]}\n", site)
        for n, (line, site) in enumerate(extra_lines)
    ]
    result = collect_quality_results(spark, rows)
    cleaned_ids = [0, 1, 2, 3, 14, 15, 16]
    assert [row.doc_id for row in result if row.n_removed_lines] == cleaned_ids
    expected = [f"{bodies[n]}\n" if n in cleaned_ids else text for n, text, _ in rows]
    assert [row.text for row in result] == expected
    assert all(row.kept for row in result)


def test_document_is_flagged_depleted_when_over_half_is_removed(spark):
    suffixes = ["", "\nb c", "\nd e f", "\ng h i j"]
    result = collect_quality_results(
        spark, [(n, f"x y z{suffix}", "a") for n, suffix in enumerate(suffixes)]
    )
    assert [(row.base_failed, row.depleted, row.kept) for row in result] == [
        *[(False, True, False)] * 2,
        *[(False, False, True)] * 2,
    ]


def test_duplicate_rows_count_once_and_blank_texts_are_unchanged(spark):
    rows = [(None, "x y z", "a")] + [(1, "x y z", "a")] * 9
    result = collect_quality_results(
        spark, rows + [(2 + n, text, None) for n, text in enumerate(BLANK_TEXTS)]
    )
    expected = [("x y z", True)] * 10 + [(text, False) for text in BLANK_TEXTS]
    assert [(row.text, row.kept) for row in result] == expected


@pytest.mark.parametrize(
    ("fresh", "repeated", "failed"),
    [(49, 0, True), (50, 0, False), (30, 30, False), (29, 30, True)],
)
def test_base_rules_at_threshold_boundaries(spark, fresh, repeated, failed):
    text = " ".join(generate_words(random.Random(2), fresh) + ["again"] * repeated)
    (row,) = collect_quality_results(spark, [(1, text, "a")], QualityThresholds())
    assert (row.base_failed, row.kept) == (failed, not failed)


def test_empty_input_returns_no_rows(spark):
    assert collect_quality_results(spark, []) == []
