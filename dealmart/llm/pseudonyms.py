"""Replace PII with keyed, format-preserving pseudonyms using only built-in Spark functions.

A pseudonym depends only on the secret, the PII type and the value. Equal values therefore map
consistently across documents and runs, even with different separators, and distinct values remain
distinct, without a lookup table or a shuffle. Anyone with the secret can reverse the mapping.

The key is a literal in the query plan. Set `spark.sql.redaction.string.regex` to `key-[0-9a-f]+`
to redact it from plans and logs. This is pseudonymisation, not a certified cipher.
"""

from collections.abc import Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    transform,
    when,
)

from dealmart.errors import InvalidRequestError
from dealmart.llm import feistel
from dealmart.llm.pii_formats import FORMATS, PiiFormat, replace_matches


def _build_combined_pattern(formats: Sequence[PiiFormat]) -> str:
    """Build a regex matching any format at alphanumeric boundaries, allowing a time after a date."""
    alternatives = "|".join(fmt.pattern for fmt in formats)
    return rf"(?<![0-9A-Za-z])(?:{alternatives})(?:(?![0-9A-Za-z])|(?=T\d\d:))"


def _matches_format(value: Column, fmt: PiiFormat) -> Column:
    return when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(value))


def detect_pii_types(text: Column, formats: Sequence[PiiFormat] = FORMATS) -> Column:
    """Return the PII type of each valid match in order, or an empty array for null text."""

    def get_pii_type(value: Column) -> Column:
        return coalesce(
            *(when(_matches_format(value, fmt), fmt.kind) for fmt in formats)
        )

    matches = regexp_extract_all(
        coalesce(text, lit("")), lit(_build_combined_pattern(formats)), 0
    )
    return array_compact(transform(matches, get_pii_type))


def pseudonymise_text(
    text: Column,
    secret: str,
    formats: Sequence[PiiFormat] = FORMATS,
    *,
    undo: bool = False,
) -> Column:
    """Replace each valid PII value with a pseudonym, or restore the original if `undo` is set.

    Text length and all other characters are preserved, as are values that fail validation, such as
    a card number with a wrong check digit or 30 February. Null and empty text are unchanged.
    """
    if not secret:
        raise InvalidRequestError("Pseudonyms need a secret.")

    def rewrite_if_valid(value: Column, fmt: PiiFormat) -> Column:
        key = lit(f"key-{sha256(f'{fmt.kind}:{secret}'.encode()).hexdigest()}")
        cipher = partial(feistel.permute, key=key, backwards=undo)
        return when(_matches_format(value, fmt), fmt.rewrite(value, cipher))

    def pseudonymise_value(value: Column) -> Column:
        return coalesce(*(rewrite_if_valid(value, fmt) for fmt in formats), value)

    return replace_matches(
        text,
        _build_combined_pattern(formats),
        lambda matches: transform(matches, pseudonymise_value),
    )


def pseudonymise_documents(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Apply `pseudonymise_text` to `text`, preserving other columns and all rows, even duplicates."""
    return docs.withColumn("text", pseudonymise_text(col("text"), secret, formats))
