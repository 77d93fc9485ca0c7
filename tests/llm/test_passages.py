import random
from itertools import chain, product

import numpy as np
import pytest

from dealmart.llm.compact_windows import (
    MatchConfig,
    find_interval_overlaps,
    lowest_common_ancestors,
)
from dealmart.llm.passages import remove_repeated_passages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    BLANK_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    folded_words,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def get_removed_positions(row):
    return {
        pos for passage in row.passages for pos in range(passage.start, passage.end)
    }


def find_exact_duplicate_positions(texts, ngram_size):
    """Return each text's word positions covered by an n-gram that occurs in an earlier text."""
    seen, duplicate_positions = set(), []
    for words in map(folded_words, texts):
        ngrams = [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        starts = (start for start, ngram in enumerate(ngrams) if ngram in seen)
        duplicate_positions.append(
            {pos for start in starts for pos in range(start, start + ngram_size)}
        )
        seen.update(ngrams)
    return duplicate_positions


def near_repeats(texts, matching=MatchConfig()):
    """Return the near-duplicate positions to remove from each list of words.

    Compares every shingle window with all windows of earlier texts by brute force.
    """
    earlier_sets, duplicate_positions = [], []
    for words in texts:
        shingles = list(zip(*(words[offset:] for offset in range(matching.width))))
        windows = list(zip(*(shingles[offset:] for offset in range(matching.stretch))))
        shingle_sets, matched_positions = list(map(set, windows)), set()
        for (start, current), earlier in product(enumerate(shingle_sets), earlier_sets):
            if 100 * len(current & earlier) >= matching.percent * len(
                current | earlier
            ):
                shared_starts = [
                    n
                    for n, shingle in enumerate(windows[start], start)
                    if shingle in earlier
                ]
                matched_positions.update(
                    range(shared_starts[0], shared_starts[-1] + matching.width)
                )
        spans = (
            range(start, start + matching.min_words) for start in matched_positions
        )
        duplicate_positions.append(
            {
                pos
                for span in spans
                if matched_positions.issuperset(span)
                for pos in span
            }
        )
        earlier_sets += shingle_sets
    return duplicate_positions


def generate_passage_variants(rng, n_deleted, n_inserted, older_variants):
    """Return random variants of a passage (each twice), the passage, and a copy with one edit."""
    passage, variants = generate_words(rng, 60), []
    for _ in range(older_variants):
        edit_positions = range(rng.randrange(12), 60, 12)
        variants.append(
            [
                generate_words(rng, 1)[0] if n in edit_positions else passage[n]
                for n in range(60)
            ]
        )
    near_duplicate = [
        *passage[:30],
        *generate_words(rng, n_inserted),
        *passage[30 + n_deleted :],
    ]
    return [*variants * 2, passage, near_duplicate]


def get_actual_and_expected_removals(spark, variant_groups):
    rows = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, chain(*variant_groups)))
    )
    return [get_removed_positions(rows[n]) for n in range(len(rows))], [
        *chain(*map(near_repeats, variant_groups))
    ]


def test_window_lowest_common_ancestors_match_recursive_cartesian_tree():
    hashes = np.random.default_rng(0).integers(0, 40, 300, np.uint64) << 32
    length = 11
    expected = {}

    def visit_subtree(low, high):
        if high - low >= length:
            node = low + int(np.argmin(hashes[low:high]))
            starts = range(max(low, node - length + 1), min(node, high - length) + 1)
            expected.update(dict.fromkeys(starts, node))
            visit_subtree(low, node)
            visit_subtree(node + 1, high)

    visit_subtree(0, len(hashes))
    assert dict(enumerate(lowest_common_ancestors(hashes, length).tolist())) == expected


def test_interval_overlaps_are_computed_per_group():
    rng = np.random.default_rng(1)
    group = rng.integers(0, 4, 60)
    first = rng.integers(0, 40, 60)
    last = first + rng.integers(0, 6, 60)
    indices, begin, end = find_interval_overlaps([group], first, last, 2)
    actual = [
        (g, pos)
        for g, b, e in zip(group[indices], begin, end)
        for pos in range(b, e + 1)
    ]
    assert sorted(actual) == [
        (g, pos)
        for g in range(4)
        for pos in range(50)
        if ((group == g) & (first <= pos) & (pos <= last)).sum() >= 2
    ]


@pytest.fixture(scope="module")
def cases(spark):
    rng = random.Random(11)
    passage = generate_words(rng, 200)
    long_passage = generate_words(rng, 150_000)
    reworded = [*passage[:60], "changed", *passage[61:130], "added", *passage[130:]]
    repeated_passage = generate_words(rng, 70)

    def pad_with_random_words(words):
        return " ".join([*generate_words(rng, 30), *words, *generate_words(rng, 40)])

    texts = {
        "original": pad_with_random_words(passage),
        "copy": "Ünder\n" + "  ".join(passage).upper() + "\tend",
        "shortest": pad_with_random_words(passage[20:70]),
        "too short": pad_with_random_words(passage[100:149]),
        "reworded": pad_with_random_words(reworded),
        "unrelated": pad_with_random_words(generate_words(rng, 300)),
        "repeats itself": pad_with_random_words(repeated_passage * 3),
        "stutter": "again " * 120,
        "stutter copy": pad_with_random_words(["again"] * 55),
        "long": " ".join(long_passage),
        "end of long": pad_with_random_words(long_passage[-90_000:]),
        **{
            f"odd {i}": text
            for i, text in enumerate([*BLANK_TEXTS, *EDGE_CASE_TEXTS] * 2)
        },
    }
    docs = make_documents_df(spark, texts.values())
    duplicated_docs = docs.union(docs).union(docs.selectExpr("NULL", "text"))
    rows = collect_by_id(
        remove_repeated_passages(
            with_conflicting_columns(duplicated_docs, "spans", "pages", "chunk")
        )
    )
    assert len(rows) == len(texts)
    return {
        name: (text, rows[doc_id]) for doc_id, (name, text) in enumerate(texts.items())
    }


def test_removes_only_duplicated_words(cases):
    _, row = cases["copy"]
    assert (row.text, row.n_words, row.n_removed_words) == ("Ünder\n\tend", 202, 200)
    assert row.source_doc_ids == [0]


@pytest.mark.parametrize(
    ("name", "length"),
    [
        ("shortest", 50),
        ("reworded", 201),
        ("stutter copy", 55),
        ("end of long", 90_000),
    ],
)
def test_removes_entire_passage_from_later_document(cases, name, length):
    text, row = cases[name]
    assert get_removed_positions(row) == set(range(30, 30 + length))
    assert split_words(row.text) == split_words(text)[:30] + split_words(text)[-40:]


def test_texts_without_duplicate_passages_are_unchanged(cases):
    changed = {
        name for name, (text, row) in cases.items() if row.text != text or row.passages
    }
    assert changed == {"copy", "shortest", "reworded", "stutter copy", "end of long"}


def test_finds_all_exact_duplicates_in_texts_with_common_phrases(spark):
    rng = random.Random(2)
    phrases = [generate_words(rng, rng.randrange(3, 9), 12) for _ in range(9)]
    texts = [
        " ".join(w for p in rng.choices(phrases, k=8) for w in p) for _ in range(150)
    ]
    exact_config = MatchConfig(min_words=20, width=3, percent=100)
    rows = collect_by_id(
        remove_repeated_passages(
            make_documents_df(spark, texts), exact_config, chunk_bytes=5000
        )
    )
    required = find_exact_duplicate_positions(texts, 20)
    allowed = find_exact_duplicate_positions(texts, 3)
    assert sum(map(len, required)) > 500
    assert all(
        required[n] <= get_removed_positions(rows[n]) <= allowed[n]
        for n in range(len(texts))
    )


def test_removes_near_duplicate_when_older_variants_share_its_shingles(spark):
    rng = random.Random(3)
    actual, expected = get_actual_and_expected_removals(
        spark, [generate_passage_variants(rng, 1, 1, 3) for _ in range(60)]
    )
    assert expected[7::8] == [set(range(60))] * 60
    assert actual == expected


def test_large_variant_cluster_is_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("dealmart.llm.passages._WINDOWS_PER_BLOCK", 20)
    rng = random.Random(4)
    template = (
        generate_words(rng, 40) + generate_words(rng, 7) * 3 + generate_words(rng, 30)
    )
    actual, expected = get_actual_and_expected_removals(
        spark, [[apply_random_edits(rng, template, 3) for _ in range(60)]]
    )
    assert sum(map(bool, expected)) > 20
    assert actual == expected


def test_removes_short_near_duplicate_with_inserted_or_deleted_word(spark):
    rng = random.Random(5)
    variant_groups = [
        generate_passage_variants(rng, *edit, older_variants=0)
        for edit in [(0, 1), (1, 0)] * 60
    ]
    actual, expected = get_actual_and_expected_removals(spark, variant_groups)
    assert expected[1::2] == [set(range(61)), set(range(59))] * 60
    assert actual == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
