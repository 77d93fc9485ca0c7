"""DataFrame helpers shared across operators."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, inline, lit, row_number
from pyspark.sql.types import StructType

from dealmart.errors import InvalidRequestError

MAX_TOP_ROWS = 100_000


def create_empty_df(spark: SparkSession, columns: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in columns
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], columns: str
) -> DataFrame:
    """Create a small DataFrame from literal rows and a DDL schema, without a Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{columns}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def count_by(rows: DataFrame, *keys: str | Column, name: str) -> DataFrame:
    """Count rows per key, aliasing the count as `name`."""
    return rows.groupBy(*keys).agg(expr(f"count(*) AS {name}"))


def max_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key with the maximum of each non-key column."""
    value_cols = (column for column in rows.columns if column not in key)
    return rows.groupBy(*key).agg(
        *(expr(f"max({name}) AS {name}") for name in value_cols)
    )


def latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to `order`, with nulls sorting first.

    Unlike a window, this uses partial aggregation before the shuffle and supports streaming.
    """
    value_cols = [column for column in rows.columns if column not in (*key, *order)]
    latest_struct = expr(f"max(struct({', '.join([*order, *value_cols])})) AS last")
    return rows.groupBy(*key).agg(latest_struct).selectExpr(*key, "last.*")


def with_share(counts: DataFrame, column: str) -> DataFrame:
    """Add each row's `share` of the column total without moving all rows to one partition."""
    total = counts.agg(F.sum(column)).scalar()
    return counts.withColumn("share", col(column) / total)


def get_top_n(rows: DataFrame, n: int, *order: Column) -> DataFrame:
    """Return the top `n` rows, ranked in `place`. Each task emits only its local top `n`."""
    if not 0 <= n <= MAX_TOP_ROWS:
        raise InvalidRequestError(f"A ranking holds 0 to {MAX_TOP_ROWS} rows, not {n}.")
    rank = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(rank.alias("place"), "*")
