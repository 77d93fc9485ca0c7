import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dealmart.llm import tally
from dealmart.llm.words import hash_shingles, split_words, hash_words
from tests.llm.texts import EDGE_CASE_TEXTS, BLANK_TEXTS, folded_words, generate_words

TEXTS = st.lists(st.none() | st.text(" \t\naAbé\x00\u00a0", max_size=40), max_size=6)


def hashes_match_one_to_one(hashes, values):
    return (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_map_one_to_one_to_hashes(texts):
    actual = split_words(pa.array(texts, pa.string()))
    expected = [folded_words(text) for text in texts]
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    assert hashes_match_one_to_one(
        hash_words(actual).tolist(), [w for words in expected for w in words]
    )


def test_short_text_yields_single_shingle_distinct_from_longer_texts():
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, n, 2)) for n in range(12) for _ in range(9)]
    texts += EDGE_CASE_TEXTS + BLANK_TEXTS
    hashes, offsets = hash_shingles(pa.array(texts), 5)
    expected = [
        [
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        ]
        for words in map(folded_words, texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert hashes_match_one_to_one(
        hashes.tolist(), [shingle for shingles in expected for shingle in shingles]
    )


def test_each_chunk_receives_global_counts_for_its_keys():
    rng = np.random.default_rng(0)
    all_keys = rng.integers(0, 2**64, 500, np.uint64)
    chunks = [np.unique(rng.choice(all_keys, size)) for size in (0, 1, 300, 400)]
    counts = [10 ** rng.integers(0, 13, (len(keys), 2)) - 1 for keys in chunks]
    expected = Counter()
    for keys, chunk_counts in zip(chunks, counts):
        expected.update(dict(zip(keys, chunk_counts)))

    partial_counts = pa.concat_tables(
        tally._bucket_counts(n, chunks[n], counts[n], 7) for n in range(4)
    )
    buckets = (
        partial_counts.filter(partial_counts["bucket"].to_numpy() == bucket_id)
        for bucket_id in range(7)
    )
    global_counts = pa.concat_tables(map(tally._sum_bucket_counts, buckets))
    for chunk_id, keys in enumerate(chunks):
        chunk_counts = global_counts.filter(
            global_counts["chunk"].to_numpy() == chunk_id
        )
        totals = tally._unpack_counts(chunk_counts["totals"]).reshape(-1, 2)
        assert totals.tolist() == [expected[key].tolist() for key in keys]
