"""Synthetic test documents and reference tokenizers for computing expected results."""

import random
import re

DOCS_SCHEMA = "doc_id long, text string"
# Texts with no words, and edge cases such as words separated by Unicode-only whitespace.
BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c"]
EDGE_CASE_TEXTS = [
    "a\u00a0b c\u2003d\x1ce\x85f",
    "\x00 \x00\x00 😀 İ É e\u0301",
    "x" * 5000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded_words(text):
    return [word.encode().lower().decode() for word in split_words(text)]


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 50_000
) -> list[str]:
    """Sample alphabetic words uniformly from a vocabulary of the given size."""
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    edited = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        edited[index : index + num_deleted] = generate_words(rng, num_inserted)
    return edited


def make_documents_df(spark, texts):
    """Build a documents DataFrame from strings or word lists, with IDs starting at 0."""
    joined = (" ".join(text) if isinstance(text, list) else text for text in texts)
    return spark.createDataFrame(list(enumerate(joined)), DOCS_SCHEMA)


def with_conflicting_columns(df, *column_names):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def uses_python_udf(df) -> bool:
    return bool(re.search("Python|Pandas|Arrow", df._jdf.queryExecution().toString()))
