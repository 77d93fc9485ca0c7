"""Parse the page envelope of raw API responses and extract their records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from dealmart.functions import documents, spelling, values
from dealmart.functions.sql import literal
from dealmart.operators import merge, payloads

STATUS_OK = 200
STATUSES_NO_NEW_DATA = (204, 304)
STATUS_RATE_LIMITED = 429

LANDED_COLUMNS = [
    "response_id",
    "pos",
    "module",
    "id",
    "payload",
    "modified_time",
    "extracted_at",
]

# Read records as JSON strings to preserve all their fields, including undeclared ones.
_ENVELOPE = documents.build_fields_schema(
    {
        "data": "array<string>",
        "info": "struct<more_records: string, next_page_token: string>",
    }
)

# A string containing a JSON-encoded record parses the same as the record itself. Such strings only
# occur in bodies with an escaped id key, so the actual element types are checked only for those.
_ESCAPED_ID = literal('\\"id\\"')
_TYPED_ELEMENTS = f"IF(contains(body, {_ESCAPED_ID}), from_json(body, 'data array<variant>').data, NULL)"


def with_envelope(responses: DataFrame) -> DataFrame:
    """Add `document` with the page's `data` and `info`; null if the body is malformed."""
    return payloads.with_document(
        responses, "body", _ENVELOPE, ["info.next_page_token"]
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Drop `body` and add a rejection `reason`, which is null for responses with a valid page."""
    parsed = payloads.with_document(
        responses, "body", documents.build_fields_schema({})
    )
    reason = (
        when(col("http_status").isin(*STATUSES_NO_NEW_DATA), "nothing_new")
        .when(col("http_status") != STATUS_OK, "failed")
        .when(col("document").isNull(), "malformed")
    )
    return parsed.withColumn("reason", reason).drop("body", "document")


def api_health_metrics(responses: DataFrame) -> DataFrame:
    """Count requests, retries, errors and requests that never succeeded, per module and UTC day.

    A request is one page of one pull, including all its retries, and is attributed to the day of
    its first response.
    """
    requests = (
        validate_responses(responses)
        .groupBy("module", "pull_id", "page_token")
        .agg(
            expr(f"min_by({values.as_date('received_at')}, response_id) AS day"),
            expr("count(*) AS tries"),
            expr(f"count_if(http_status = {STATUS_RATE_LIMITED}) AS rate_limited"),
            expr("count_if(reason = 'failed') AS failed"),
            expr("count_if(reason = 'malformed') AS malformed"),
        )
    )
    return requests.groupBy("module", "day").agg(
        expr("count(*) AS requests"),
        expr("sum(tries - 1) AS retries"),
        F.sum("rate_limited").alias("rate_limited"),
        expr("sum(failed - rate_limited) AS other_errors"),
        F.sum("malformed").alias("malformed"),
        expr("count_if(failed + malformed = tries) AS never_answered"),
    )


def get_rejected_responses(validated: DataFrame) -> DataFrame:
    """Return the rejected responses from the output of `validate_responses`.

    These are the invalid responses, plus valid ones `superseded` by a later valid response to the
    same request.
    """
    accepted = (
        validated.filter("reason IS NULL")
        .groupBy("pull_id", "page_token")
        .agg(F.max("response_id").alias("response_id"))
    )
    return validated.join(accepted, "response_id", "left_anti").fillna(
        {"reason": "superseded"}
    )


def explode_page_data(pages: DataFrame) -> DataFrame:
    """Explode the `data` of valid pages into one row per element. Invalid records get a null `id`.

    Numbers keep their original text, regardless of length.
    """
    parsed = payloads.with_document(pages, spelling.mask_numbers("body"), _ENVELOPE)
    with_types = parsed.selectExpr("*", f"explode(array({_TYPED_ELEMENTS})) AS typed")
    exploded = with_types.selectExpr(
        "*", "posexplode_outer(document.data) AS (place, element)"
    )
    is_string = "startswith(to_json(get(typed, place)), '\"')"
    element = spelling.unmask_numbers("element")
    records = exploded.filter("place IS NOT NULL").selectExpr(
        "response_id",
        "place + 1 AS pos",
        "module",
        f"IF({is_string}, to_json(get(typed, place)), {element}) AS payload",
        "received_at AS extracted_at",
    )
    column_specs = {"id": payloads.text("id"), "modified_time": merge.MODIFIED_TIME}
    return payloads.project(records, column_specs, keep=records.columns).selectExpr(
        *LANDED_COLUMNS
    )
