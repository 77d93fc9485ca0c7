"""A keyed permutation of short integer arrays, as a Spark column expression.

Implements the alternating Feistel network of Bellare, Ristenpart, Rogaway and Stegers,
"Format-Preserving Encryption" (2009), with a separate domain for each position. Each round shifts
the values at either the even or the odd indices, modulo their domain size, by amounts derived from
the SHA-256 of the key and the other values. Running the rounds in reverse inverts the permutation.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from dealmart.llm.columns import let

ROUNDS = 10

# Maps a value and its array index to the value's domain (see `make_domain`).
DomainFn = Callable[[Column, Column], Column]


def make_domain(min_value: int, max_value: int) -> Column:
    """Build a domain struct for the integers from `min_value` to `max_value`, inclusive."""
    return struct(
        lit(min_value).alias("lowest"), lit(max_value - min_value + 1).alias("size")
    )


def permute(
    numbers: Column, span_of: DomainFn, key: Column, backwards: bool = False
) -> Column:
    """Apply a keyed bijection to an array, keeping each value within its domain."""

    def apply_round(state: Column, round_no: Column) -> Column:
        def is_active(index: Column) -> Column:
            return index % 2 == round_no % 2

        def shift_value(seed: Column, value: Column, index: Column) -> Column:
            domain = span_of(value, index)
            shift = pmod(xxhash64(seed, index), domain["size"])
            offset = value - domain["lowest"] + (-shift if backwards else shift)
            shifted = domain["lowest"] + pmod(offset, domain["size"])
            return when(is_active(index), shifted).otherwise(value)

        inactive_values = F.filter(state, lambda _, index: ~is_active(index)).cast(
            "array<string>"
        )
        digest = sha2(concat_ws(",", key, round_no, size(state), inactive_values), 256)
        return let(
            digest, lambda seed: transform(state, lambda x, i: shift_value(seed, x, i))
        )

    rounds = lit(sorted(range(ROUNDS), reverse=backwards))
    return aggregate(rounds, numbers.cast("array<long>"), apply_round)
