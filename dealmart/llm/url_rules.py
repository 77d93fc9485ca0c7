"""Allow and block URLs by host and path rules, using a sort-merge range join.

With host labels reversed, a domain and its subdomains share a key prefix and form a contiguous
range in sort order. The same holds for the paths under a rule's path. These ranges nest, so a sweep
over sorted rules and URLs needs only a stack of active rules. The first sweep finds the rule hosts
that match each URL, and the second finds the longest matching path prefix on each of those hosts.

Only built-in Spark functions are used. Neither side has to be small, so there can be as many rules
as URLs. Skew is not a problem: a host with a third of the URLs is still spread across tasks.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    explode_outer,
    expr,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from dealmart.common import frames
from dealmart.common.scratch import Materializer, materialize, workspace
from dealmart.errors import validate_choices

ALLOW, BLOCK = "allow", "block"
RUN_LENGTH = 128
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def build_host_key(host: Column) -> Column:
    """`www.example.org` as `org.example.www.`, which starts with the key of each parent domain."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _build_path_key(host_col: str, path_col: str) -> Column:
    return concat_ws("/", host_col, path_col).alias("key")


def _build_sorted_runs(
    points: DataFrame, prefixes: DataFrame, run_length: int
) -> DataFrame:
    """Merge both inputs by key and split into sorted runs. On equal keys, prefixes sort first."""
    max_prefix_length = prefixes.agg(F.max(F.length("key"))).first()[0] or 0
    # Truncate keys: characters beyond the longest prefix cannot affect which prefixes match.
    events = frames.stack(
        points.select(left("key", lit(max_prefix_length)).alias("key"), "point"),
        prefixes,
    )
    merged = events.repartitionByRange("key", "point").sortWithinPartitions(
        "key", "point"
    )
    numbered = merged.withColumn(
        "run", expr(f"monotonically_increasing_id() DIV {run_length}")
    )
    sorted_events = sort_array(collect_list(struct("key", "point", "entry")))
    runs = numbered.groupBy("run").agg(sorted_events.alias("events"))
    return runs.selectExpr(
        "*", "events[0].key AS first_key", "events[0].point IS NULL AS opens"
    )


def _compute_initial_stacks(runs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Compute each run's initial prefix stack so that runs can be swept independently."""
    lengths = sequence(lit(0), F.length("first_key"))
    prefix_keys = explode(transform(lengths, lambda length: left("first_key", length)))
    candidates = runs.withColumn("key", prefix_keys).filter(
        "key < first_key OR NOT opens"
    )
    stack = sort_array(collect_list(struct("key", "entry")))
    return candidates.join(prefixes, "key").groupBy("run").agg(stack.alias("stack"))


def _join_on_prefix(
    points: DataFrame, prefixes: DataFrame, run_length: int, persist: Materializer
) -> DataFrame:
    """Join each (key, point) row to the (key, entry) rows whose key is a prefix of its own.

    Returns (point, stack), where the stack lists the matches from shortest to longest prefix.
    """

    def append_next_stack(stacks: Column, event: Column) -> Column:
        active = F.filter(
            element_at(stacks, -1), lambda x: event["key"].startswith(x["key"])
        )
        new_prefix = struct(event["key"].alias("key"), event["entry"].alias("entry"))
        stack = when(event["point"].isNull(), array_append(active, new_prefix))
        return array_append(stacks, stack.otherwise(active))

    runs = persist(_build_sorted_runs(points, prefixes, run_length))
    seeded = runs.join(_compute_initial_stacks(runs, prefixes), "run", "left")
    stack_type = f"array<{prefixes.schema.simpleString()}>"
    initial_stacks = array(coalesce("stack", array()).cast(stack_type))
    stacks = F.slice(
        aggregate("events", initial_stacks, append_next_stack), 2, run_length
    )
    exploded = seeded.select(inline(arrays_zip("events.point", stacks.alias("stack"))))
    return exploded.filter("point IS NOT NULL")


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Return valid, deduplicated rules as (host, key, entry). Greater entries take precedence."""
    valid = rules.filter(col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
    deduped = valid.groupBy(
        _lower_ascii(col("host")).alias("host"), coalesce("path", lit("")).alias("path")
    ).agg(F.max("verdict").alias("verdict"))
    entry = struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.length("host").alias("host_length"),
        concat("host", "path").alias("rule"),
        "verdict",
    )
    keyed = deduped.select(
        build_host_key(col("host")).alias("host"), "path", entry.alias("entry")
    )
    return keyed.select("host", _build_path_key("host", "path"), "entry")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    run_length: int = RUN_LENGTH,
) -> DataFrame:
    """Apply the longest matching rule (`host`, `path`, `verdict`) to each (`page_id`, `url`).

    A URL's host runs from its first `://` up to `/`, `?` or `#`, with A-Z lower-cased; its path
    continues up to `?` or `#`. A rule matches URLs on its host and all subdomains whose path starts
    with the rule's path. Returns page_id, host, path, rule (its host and path, or null) and verdict
    (`default` if no rule matches). `run_length` affects performance only, never the result.

    A URL that is null or has no `://` has an empty host and path. Ties on rule length go to the
    longer host, and `block` takes precedence among duplicate rules. A null rule path is treated as
    empty; rules with a null host or an unknown verdict are ignored. Every page row gets a verdict,
    including duplicates and null ids. Other columns are ignored, and empty `pages` gives no rows.
    """
    validate_choices("verdict", [default], (ALLOW, BLOCK))
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    row_id = monotonically_increasing_id().alias("number")
    point = struct(
        "page_id", _lower_ascii(host).alias("host"), path.alias("path"), row_id
    )
    urls = pages.select(point.alias("point")).withColumn(
        "key", build_host_key(col("point.host"))
    )

    with workspace(pages.sparkSession) as persist:
        rules = persist(_normalise_rules(rules))
        rule_hosts = rules.selectExpr("host AS key", "true AS entry").distinct()
        host_matches = _join_on_prefix(urls, rule_hosts, run_length, persist)
        # Keep unmatched URLs by giving them an empty host, which cannot match any rule key.
        url_hosts = host_matches.select(
            "point", explode_outer("stack.key").alias("host")
        ).fillna("")
        paths = persist(
            url_hosts.select("point", _build_path_key("host", "point.path"))
        )
        path_matches = _join_on_prefix(paths, rules.drop("host"), run_length, persist)
        best_rule = F.max(try_element_at("stack.entry", lit(-1))).alias("entry")
        best_matches = path_matches.groupBy("point").agg(best_rule)
        verdict = coalesce("entry.verdict", lit(default)).alias("verdict")
        return materialize(
            best_matches.select("point.*", "entry.rule", verdict).drop("number")
        )
