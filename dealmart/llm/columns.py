"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    row_number,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_doc_id(
    docs: DataFrame, content_cols: Sequence[str] = ("text",), within: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per `doc_id`, dropping rows where it is null.

    Ties are broken deterministically by a hash of `content_cols`. `within` lists columns that
    are functionally dependent on `doc_id` and that the input is already partitioned by.
    """
    rank_col = make_unique_column_name(docs, "place")
    window_spec = Window.partitionBy(*within, "doc_id").orderBy(xxhash64(*content_cols))
    ranked = docs.filter("doc_id IS NOT NULL").withColumn(
        rank_col, row_number().over(window_spec)
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)
