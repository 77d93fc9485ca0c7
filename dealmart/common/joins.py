"""Join helpers for size-based broadcasting and skewed join keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit, pmod

from dealmart.common.scratch import materialize

BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
# Per-row overhead in a broadcast hash table, excluding string data, which may be stored twice.
_BYTES_PER_ROW = 96
# Using many salts per partition distributes a hot key's rows evenly across all partitions.
_SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class Size:
    """A row count and estimated broadcast size in bytes."""

    rows: int = 0
    bytes: int = 0

    def __add__(self, other: "Size") -> "Size":
        return Size(self.rows + other.rows, self.bytes + other.bytes)

    @property
    def fits_broadcast(self) -> bool:
        """Whether this size is within the broadcast limit."""
        return self.bytes <= BROADCAST_LIMIT_BYTES

    def hinted(self, rows: DataFrame) -> DataFrame:
        """Add a broadcast hint if this size, an upper bound for `rows`, is within the limit."""
        return broadcast(rows) if self.fits_broadcast else rows


def estimate_row_bytes(*string_cols: str) -> Column:
    """Estimate a row's broadcast size in bytes from its string columns."""
    concat_args = ", ".join(["''", *string_cols])
    return expr(f"2L * octet_length(concat_ws({concat_args})) + {_BYTES_PER_ROW}")


def build_size_aggregates(*string_cols: str) -> list[Column]:
    """Build the row count and byte size aggregates used to construct a `Size`."""
    return [expr("count(*)"), coalesce(F.sum(estimate_row_bytes(*string_cols)), lit(0))]


def measure_size(rows: DataFrame) -> Size:
    """Measure a DataFrame's size. This triggers a Spark job, so pass only the required columns."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    (size_row,) = rows.select(*build_size_aggregates(*string_cols)).collect()
    return Size(*size_row)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit; larger inputs are shuffled."""
    return measure_size(rows).hinted(rows)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join to a lookup table that has one row per join key.

    A small lookup table is broadcast. Otherwise `rows` is salted by `spread_by`, and each lookup
    row is replicated only for the salts that occur with its key. This distributes hot keys across
    all tasks, while rare keys cost no more than in an unsalted join.
    """
    if measure_size(lookup_df).fits_broadcast:
        return rows.join(broadcast(lookup_df), key, "left")
    num_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = materialize(
        rows.withColumn("_salt", pmod(F.hash(spread_by), lit(num_salts)))
    )
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")
