import random
from itertools import combinations

import pytest

from dealmart.errors import InvalidRequestError
from dealmart.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    find_similarity_groups,
)
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    BLANK_TEXTS,
    make_documents_df,
    apply_random_edits,
    folded_words,
    generate_words,
    with_conflicting_columns,
)


def brute_force_similarity_groups(docs, width=5, percent=80):
    shingles = {}
    for doc_id, text in docs.collect():
        words = folded_words(text)
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if groups[a] is not groups[b]:
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return sorted((n, len(shingles[n]), min(groups[n]), degrees[n]) for n in shingles)


def collect_similarity_groups(docs, **settings):
    return sorted(map(tuple, find_similarity_groups(docs, **settings).collect()))


@pytest.fixture(scope="module")
def crowded(spark):
    """Near-duplicates of varied lengths, a chain, dense and sparse clusters, and common phrases."""
    rng = random.Random(7)
    texts = [*BLANK_TEXTS, *EDGE_CASE_TEXTS] * 2
    for length in [*range(1, 30), 40, 60, 90, 150, 400]:
        original = generate_words(rng, length)
        texts += [
            original,
            original + generate_words(rng, 1),
            apply_random_edits(rng, original, 1),
        ]
        texts.append("\n ".join(original).upper())
    chain = generate_words(rng, 260)
    texts += [chain[start : start + 100] for start in range(0, 160, 8)]
    template = generate_words(rng, 110)
    texts += [apply_random_edits(rng, template, rng.randrange(4)) for _ in range(150)]
    texts += [template[:60] + generate_words(rng, rng.randrange(15)) for _ in range(40)]
    texts += [
        generate_words(rng, rng.randrange(5, 14), vocabulary=2) for _ in range(120)
    ]
    rng.shuffle(texts)
    return make_documents_df(spark, texts)


@pytest.mark.parametrize("boundary", [None, 1, 20, 500])
def test_groups_match_brute_force_for_any_size_boundary(crowded, boundary):
    settings = {"boundary": boundary, "block_shingles": 2000, "chunk_bytes": 20_000}
    assert collect_similarity_groups(
        crowded, **settings
    ) == brute_force_similarity_groups(crowded)


def test_single_shared_shingle_links_small_sets_at_low_threshold(spark):
    rng = random.Random(3)
    docs = make_documents_df(
        spark, [generate_words(rng, rng.randrange(1, 6), 60) for _ in range(90)]
    )
    assert collect_similarity_groups(
        docs, width=1, percent=40, boundary=4
    ) == brute_force_similarity_groups(docs, 1, 40)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(5)
    short = generate_words(rng, 104)
    long = generate_words(rng, 200_000)
    texts = [
        short,
        short[:84],
        short[21:],
        long,
        long[:150_000] + generate_words(rng, 50_000),
        long[9:],
    ]
    components = [
        row[2] for row in collect_similarity_groups(make_documents_df(spark, texts))
    ]
    assert components == [0, 0, 2, 3, 4, 3]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (-3, "A  b"),
        (-3, "A  b"),
        (None, "c"),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "kept_id", "place", "chunk"
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert sorted(row[:3] for row in deduplicated_docs.collect()) == [
        (-3, "A  b", "mine"),
        (8, None, "mine"),
        (9, None, "mine"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_similarity_groups(make_documents_df(spark, [])) == []


def test_size_boundary_prefers_subset_enumeration_when_cheaper_than_posting_list_scan(
    spark,
):
    def compute_boundary(posting_list_length):
        members = [
            (1, size, size // 5 + 1, posting_list_length * (size // 5 + 1))
            for size in (20, 200)
        ]
        fields = "copies: long, n_shingles: long, prefix: int, scan_cost: long"
        rows = [([member],) for member in members]
        blocks = spark.createDataFrame(rows, f"members array<struct<{fields}>>")
        return choose_size_boundary(blocks, 80)

    assert [compute_boundary(1), compute_boundary(10), compute_boundary(1000)] == [
        1,
        32,
        256,
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(InvalidRequestError):
        find_similarity_groups(make_documents_df(spark, []), percent=0)
