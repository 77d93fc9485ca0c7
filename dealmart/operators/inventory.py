"""Data profiling for stored modules, payloads and payload fields."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from dealmart.common import frames, joins
from dealmart.config import FIELDS_PER_REQUEST, MODULES
from dealmart.functions import documents, values
from dealmart.operators import payloads

_FIELD_KEY = ["module", "field"]

# 2^14 HyperLogLog registers give distinct count estimates with a standard error of 0.8%.
_SKETCH_REGISTER_BITS = 14

_IS_PARSEABLE = {
    "number": f"{values.as_number('value')} IS NOT NULL",
    "flag": f"{values.as_flag('value')} IS NOT NULL",
    "date": f"{values.as_instant('value')} IS NOT NULL",
    "time": f"{values.as_instant('value')} IS NOT NULL",
    "lookup": "is_object",
}


def module_counts(records: DataFrame) -> DataFrame:
    """Count live and soft-deleted records per module, with the latest live modification time."""
    known_modules = frames.create_literal_df(
        records.sparkSession,
        [{"module": module} for module in MODULES],
        "module string",
    )
    modified_at = values.as_instant("modified_time")
    return (
        frames.stack(
            records.select("module", "is_deleted", "modified_time"), known_modules
        )
        .groupBy("module")
        .agg(
            count("is_deleted").alias("records"),
            expr("count_if(is_deleted = 0) AS live"),
            expr("count_if(is_deleted != 0) AS deleted"),
            expr(f"max(IF(is_deleted = 0, {modified_at}, NULL)) AS last_modified"),
        )
    )


def last_ingestion_date(records: DataFrame) -> Column:
    """Return the latest extraction date as a scalar subquery."""
    timestamps = records.select("extracted_at").distinct()
    return timestamps.selectExpr(f"max({values.as_date('extracted_at')})").scalar()


def malformed_payloads(records: DataFrame, users: DataFrame) -> DataFrame:
    """Return stored records and users whose full payload is not a valid JSON object."""
    all_payloads = frames.stack(
        records.selectExpr(
            "'records' AS source", "module", "id", "is_deleted", "payload"
        ),
        users.selectExpr("'users' AS source", "id", "payload"),
    )
    return (
        payloads.with_document(
            all_payloads, "payload", documents.build_fields_schema({})
        )
        .filter("document IS NULL")
        .selectExpr(
            "source", "module", "id", "is_deleted", "length(payload) AS payload_chars"
        )
    )


def _explode_payload_fields(records: DataFrame) -> DataFrame:
    """Return one row per live record and top-level field, keeping the last of any duplicate keys.

    A nested object and a string containing the same JSON parse to the same value. Payloads with a
    string that starts with a brace are reparsed as variants to distinguish the two.
    """
    parsed = payloads.with_document(
        payloads.live(records), "payload", documents.ALL_FIELDS_SCHEMA
    )
    variant_map = "from_json(payload, 'map<string, variant>')"
    annotated = parsed.selectExpr(
        "module",
        "document",
        "size(array_distinct(map_keys(document))) < size(document) AS repeats_a_name",
        f"""IF(contains(payload, '"{{'), {variant_map}, NULL) AS typed""",
    )
    has_later_duplicate = (
        "array_contains(slice(map_keys(document), place + 2, size(document)), field)"
    )
    return (
        annotated.selectExpr("*", "posexplode_outer(document) AS (place, field, value)")
        .filter(f"field IS NOT NULL AND NOT (repeats_a_name AND {has_later_duplicate})")
        .selectExpr(
            *_FIELD_KEY,
            "value",
            "startswith(coalesce(to_json(typed[field]), value), '{') AS is_object",
        )
    )


def _select_declared_fields(catalog: DataFrame, data_types: Iterable[str]) -> DataFrame:
    matching_fields = catalog.filter(col("data_type").isin(*data_types))
    return matching_fields.selectExpr("module", "api_name AS field", "data_type")


def _extract_field_values(records: DataFrame, declared_fields: DataFrame) -> DataFrame:
    """Return the non-null values of the declared fields in live records."""
    non_null_values = _explode_payload_fields(records).filter("value IS NOT NULL")
    return non_null_values.join(joins.broadcast_if_small(declared_fields), _FIELD_KEY)


def field_inventory(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """List declared and observed fields with their fill rates and whether they are requested."""
    observed_fields = (
        _explode_payload_fields(records)
        .groupBy(*_FIELD_KEY)
        .agg(expr("count(*) AS present"), count("value").alias("filled"))
    )
    declared_fields = catalog.selectExpr("module", "api_name AS field", "field_no")
    record_counts = frames.count_by(payloads.live(records), "module", name="live")
    return (
        observed_fields.join(declared_fields, _FIELD_KEY, "full")
        .fillna(0, ["present", "filled"])
        .join(record_counts, "module", "left")
        .selectExpr(
            *_FIELD_KEY,
            "present",
            "filled",
            "filled / live AS fill_rate",
            "field_no IS NOT NULL AS declared",
            f"(field_no <= {FIELDS_PER_REQUEST}) IS TRUE AS requested",
        )
    )


def field_types(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the values that a typed view would parse as null, per declared non-text field."""
    declared_fields = _select_declared_fields(catalog, _IS_PARSEABLE)
    when_clauses = " ".join(
        f"WHEN '{data_type}' THEN {condition}"
        for data_type, condition in _IS_PARSEABLE.items()
    )
    counts = (
        _extract_field_values(records, declared_fields)
        .groupBy(*_FIELD_KEY)
        .agg(
            expr("count(*) AS filled"),
            expr(f"sum(IF(CASE data_type {when_clauses} END, 0, 1)) AS unreadable"),
        )
    )
    return declared_fields.join(counts, _FIELD_KEY, "left").fillna(
        0, ["filled", "unreadable"]
    )


def field_cardinality(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the cardinality of declared text fields, to distinguish pick lists from free text.

    Only one sketch per task and field is shuffled. Values are hashed first because the sketch
    would otherwise ignore empty strings.
    """
    declared_fields = _select_declared_fields(catalog, ["text"]).drop("data_type")
    sketch = hll_sketch_agg(xxhash64("value"), _SKETCH_REGISTER_BITS)
    counts = (
        _extract_field_values(records, declared_fields)
        .groupBy(*_FIELD_KEY)
        .agg(expr("count(*) AS filled"), hll_sketch_estimate(sketch).alias("estimate"))
        .selectExpr(*_FIELD_KEY, "filled", "least(estimate, filled) AS distinct_values")
    )
    return declared_fields.join(counts, _FIELD_KEY, "left").fillna(
        0, ["filled", "distinct_values"]
    )
