"""Pagination validation: follow page tokens to detect pulls with missing pages or cycles.

Most pulls have only a few pages and are traversed within a single row. Backfills may have millions
of pages and are traversed by pointer doubling, in a logarithmic number of joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    min_by,
    nullif,
    posexplode,
    struct,
    when,
)

from dealmart.common import frames
from dealmart.common.scratch import iterate_until_converged, materialize
from dealmart.functions import values
from dealmart.operators import pages

SHORT_PULL_TOKENS = 256

# Sentinel for the first request, which has no token. Safe because empty tokens are never followed.
_FIRST_TOKEN = ""


def _latest_page_per_token(responses: DataFrame) -> DataFrame:
    """Return the latest valid response per pull and token as `page` (null if there is none)."""
    status = col("http_status")
    is_success = (status == pages.STATUS_OK) & col("document").isNotNull()
    is_valid = (is_success | status.isin(*pages.STATUSES_NO_NEW_DATA)) & ~expr(
        "page_token <=> ''"
    )
    record_count = when(is_success, expr("greatest(size(document.data), 0)")).otherwise(
        0
    )
    has_next_page = (record_count > 0) & expr("document.info.more_records = 'true'")
    page = struct(
        "response_id",
        record_count.alias("records"),
        when(has_next_page, expr("nullif(document.info.next_page_token, '')")).alias(
            "next_token"
        ),
    )
    # Map invalid responses to the first token so that pulls with no valid response are retained.
    token = coalesce(when(is_valid, col("page_token")), lit(_FIRST_TOKEN))
    return (
        pages.with_envelope(responses)
        .select("pull_id", token.alias("token"), when(is_valid, page).alias("page"))
        .groupBy("pull_id", "token")
        .agg(F.max("page").alias("page"))
    )


def _traverse_short_chains(tokens: DataFrame) -> DataFrame:
    """Traverse chains known to be short, returning (pull_id, step, token, page)."""
    pages_by_token = map_from_entries(collect_list(struct("token", "page")))

    def append_next_token(path: Column, _: Column) -> Column:
        next_token = col("by_token")[element_at(path, -1)]["next_token"]
        is_unvisited = ~array_contains(path, next_token)
        return when(is_unvisited, array_append(path, next_token)).otherwise(path)

    path = aggregate(map_keys("by_token"), array(lit(_FIRST_TOKEN)), append_next_token)
    return (
        tokens.groupBy("pull_id")
        .agg(pages_by_token.alias("by_token"))
        .select("*", posexplode(path).alias("step", "token"))
        .selectExpr(
            "pull_id", "bigint(step) AS step", "token", "by_token[token] AS page"
        )
    )


def _double_pointers(state: DataFrame, stride: int) -> DataFrame:
    """Advance the traversal by `stride` steps and double the distance of each `jump` pointer.

    Most pointers soon pass the end of their chain and become null. They are filtered out before
    the join to avoid skew on the null key.
    """
    active_pointers = state.filter("jump IS NOT NULL")
    next_pointers = active_pointers.selectExpr(
        "pull_id", "token AS jump", "jump AS further"
    )
    return _merge_token_rows(
        active_pointers.join(next_pointers, ["pull_id", "jump"]).selectExpr(
            "pull_id", "token", "further AS jump"
        ),
        state.selectExpr("pull_id", "token", "step").dropna(),
        active_pointers.selectExpr(
            "pull_id", "jump AS token", f"step + {stride} AS step"
        ).dropna(),
    )


def _merge_token_rows(pointers: DataFrame, *steps: DataFrame) -> DataFrame:
    return (
        frames.stack(pointers, *steps)
        .groupBy("pull_id", "token")
        .agg(F.max("jump").alias("jump"), F.min("step").alias("step"))
    )


def _traverse_by_pointer_doubling(tokens: DataFrame, pulls: DataFrame) -> DataFrame:
    """Traverse chains of any length, returning (pull_id, step, token, page).

    Invariant before each iteration: `step` is set for tokens fewer than `stride` steps from the
    start, and each token's `jump` points to the token `stride` steps ahead.
    """
    state = _merge_token_rows(
        tokens.selectExpr("pull_id", "token", "page.next_token AS jump"),
        pulls.select("pull_id", lit(_FIRST_TOKEN).alias("token"), expr("0L AS step")),
    )
    stride = 1

    def advance(df: DataFrame, _: object) -> DataFrame:
        nonlocal stride
        stride *= 2
        return _double_pointers(df, stride // 2)

    state = iterate_until_converged(
        state, advance, lambda df: df.filter(col("step") == stride - 1).isEmpty()
    )
    visited_tokens = state.filter("step IS NOT NULL").drop("jump")
    return visited_tokens.join(tokens, ["pull_id", "token"], "left")


def validate_pagination_chains(
    responses: DataFrame, short_pull_tokens: int = SHORT_PULL_TOKENS
) -> DataFrame:
    """Classify each pull as `complete`, `broken` or `loop`, and count its pages and records."""
    tokens = materialize(_latest_page_per_token(responses))
    token_counts = frames.count_by(tokens, "pull_id", name="tokens")
    long_pulls = token_counts.filter(col("tokens") > short_pull_tokens).select(
        "pull_id"
    )
    if long_pulls.isEmpty():
        visited_tokens = _traverse_short_chains(tokens)
    else:
        long_pulls = materialize(long_pulls)
        visited_tokens = frames.stack(
            _traverse_short_chains(tokens.join(long_pulls, "pull_id", "left_anti")),
            _traverse_by_pointer_doubling(
                tokens.join(long_pulls, "pull_id", "left_semi"), long_pulls
            ),
        )
    pull_summaries = visited_tokens.groupBy("pull_id").agg(
        expr("count_if(page.records > 0) AS pages"),
        expr("coalesce(sum(page.records), 0) AS records"),
        F.max(struct("step", "token", "page")).alias("last"),
    )
    outcome = (
        when(col("last.page").isNull(), "broken")
        .when(col("last.page.next_token").isNull(), "complete")
        .otherwise("loop")
    )
    last_token = nullif("last.token", lit(_FIRST_TOKEN))
    return pull_summaries.select(
        "pull_id",
        outcome.alias("outcome"),
        "pages",
        "records",
        last_token.alias("last_token"),
    )


def sync_state_from_complete_pulls(
    responses: DataFrame, requests: DataFrame, margin_seconds: int
) -> DataFrame:
    """Return one sync state row per complete pull.

    The watermark is the UTC time at which the first request was sent. If that is unknown, it falls
    back to `margin_seconds` before the first response. `run_id` is the id of the last response.
    """
    pull_summaries = responses.groupBy("pull_id").agg(
        min_by("module", "response_id").alias("module"),
        min_by("received_at", "response_id").alias("received_at"),
        max_by("received_at", "response_id").alias("last_run_at"),
        F.min("response_id").alias("response_id"),
        F.max("response_id").alias("run_id"),
    )
    sent_at, received_at = (
        values.as_instant(name) for name in ("sent_at", "received_at")
    )
    started_at = f"IF({sent_at} <= {received_at}, {sent_at}, {received_at} - INTERVAL {margin_seconds:d} SECONDS)"
    complete_pulls = validate_pagination_chains(responses).filter(
        "outcome = 'complete'"
    )
    return (
        pull_summaries.join(complete_pulls, "pull_id")
        .join(requests, "response_id", "left")
        .selectExpr(
            "module",
            "run_id",
            "last_run_at",
            f"{values.format_utc_timestamp(started_at)} AS watermark",
            "records AS records_seen",
        )
    )
