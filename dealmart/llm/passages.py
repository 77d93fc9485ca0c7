"""Remove passages that are exact or near duplicates of a passage in an earlier document.

See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023).

1. For each hash function, a text's Cartesian tree groups the spans that share a min-hash into
   compact windows, about one per 24 words. Spans that share too few shingles with the rest of the
   corpus to match any other span need no window.
2. Each window is joined to the earliest window with the same min-hash, so even a passage shared by
   a third of the corpus costs only one row per copy.
3. An interval join finds the spans for which enough hashes point to the same earlier span.
4. The shingle sets of the two spans are compared, shuffling only the required source pages.

For a passage made of common phrases, the earliest window may belong to an unrelated text. Spans
where this can happen, and that step 4 did not confirm as identical, are grouped by a digest of all
their words. This guarantees that no exact duplicate is missed.

Windows that still have removable words are then compared, at every shift, with all distinct
earlier windows with the same min-hash. A near duplicate is therefore missed only if none of its
min-hashes match.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    sequence,
    sort_array,
    struct,
)

from dealmart.common import frames, settings
from dealmart.common.scratch import Materializer, materialize, workspace
from dealmart.errors import InvalidRequestError
from dealmart.llm import compact_windows as tasks
from dealmart.llm import window_search
from dealmart.llm.columns import deduplicate_by_doc_id
from dealmart.llm.compact_windows import PAGE_TOKENS, MatchConfig
from dealmart.llm.tally import CHUNK_BYTES, Tally

# Task memory usage scales with the size of the Arrow batches of texts and collisions.
_ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
_WINDOWS_PER_BLOCK = 2048


def _collect_per_document(df: DataFrame, name: str) -> DataFrame:
    """Collect each document's rows into an array, whose size is bounded by the document length."""
    fields = [column for column in df.columns if column != "doc_id"]
    return df.groupBy("doc_id").agg(collect_list(struct(*fields)).alias(name))


def _find_colliding_windows(tally: Tally, matching: MatchConfig) -> DataFrame:
    doc_frequencies = tally.count(
        "holders", partial(tasks.count_holders, matching=matching)
    )
    return doc_frequencies.apply(
        partial(tasks.colliding_windows, matching=matching), tasks.WINDOW_SCHEMA
    )


def _with_earliest(windows: DataFrame, persist: Materializer) -> DataFrame:
    earliest = F.min(struct("doc_id", "centre", "first", "last")).alias("source")
    # With both sides materialized, adaptive query execution can split the join on a skewed min-hash.
    return windows.join(persist(windows.groupBy("min_hash").agg(earliest)), "min_hash")


def _find_candidates(window_pairs: DataFrame, matching: MatchConfig) -> DataFrame:
    collisions = window_pairs.filter(
        "doc_id != source.doc_id OR centre != source.centre"
    ).selectExpr(
        "doc_id",
        "source.doc_id AS source_id",
        "source.centre - centre AS shift",
        "first",
        "last",
        "source.first AS source_first",
        "source.last AS source_last",
    )
    join_intervals = partial(tasks.join_intervals, matching=matching)
    return _collect_per_document(collisions, "collisions").mapInArrow(
        join_intervals, tasks.CANDIDATE_SCHEMA
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, matching: MatchConfig
) -> DataFrame:
    first_page = expr(f"(first + shift) DIV {PAGE_TOKENS}")
    last_page = expr(f"(last + shift + {matching.stretch - 1}) DIV {PAGE_TOKENS}")
    required_pages = candidates.filter("source_id IS NOT NULL").select(
        "doc_id", "source_id", explode(sequence(first_page, last_page)).alias("page")
    )
    sources = (
        required_pages.groupBy("source_id")
        .agg(collect_set("page"))
        .toDF("doc_id", "pages")
    )
    read_pages = partial(tasks.read_pages, matching=matching)
    pages = texts.join(sources, "doc_id").mapInArrow(read_pages, tasks.PAGE_SCHEMA)
    candidate_pages = required_pages.distinct().join(pages, ["source_id", "page"])
    return (
        texts.join(_collect_per_document(candidates, "candidates"), "doc_id")
        .join(_collect_per_document(candidate_pages, "pages"), "doc_id", "left")
        .mapInArrow(partial(tasks.verify, matching=matching), tasks.FINDING_SCHEMA)
    )


def _resolve_repeated_spans(findings: DataFrame, persist: Materializer) -> DataFrame:
    verified = findings.filter("source_id IS NOT NULL").drop("digest")
    unverified = findings.filter("source_id IS NULL").drop("source_id")
    doc_id_ranges = unverified.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("latest")
    )
    duplicates = unverified.join(
        persist(doc_id_ranges.filter("source_id < latest")), "digest"
    )
    return verified.union(
        duplicates.filter("source_id < doc_id").select(verified.columns)
    )


def _find_unresolved_windows(window_pairs: DataFrame, spans: DataFrame) -> DataFrame:
    later_windows = _collect_per_document(
        window_pairs.filter("source.doc_id < doc_id").drop("source"), "windows"
    )
    windows_with_spans = later_windows.join(
        _collect_per_document(spans, "spans"), "doc_id", "left"
    )
    return windows_with_spans.mapInArrow(
        window_search.unsettled_windows, tasks.WINDOW_SCHEMA
    )


def _group_into_blocks(
    windows: DataFrame, name: str, persist: Materializer
) -> DataFrame:
    """Group windows into sorted blocks by min-hash, salting hot keys across multiple blocks."""
    n_blocks = ceil(count("*") / _WINDOWS_PER_BLOCK).alias("n_blocks")
    hot_keys = persist(windows.groupBy("min_hash").agg(n_blocks).filter("n_blocks > 1"))
    salt = expr(
        f"pmod(xxhash64(doc_id, tokens), coalesce(n_blocks, 1)) AS {name}_block"
    )
    members = sort_array(collect_list(struct(*windows.drop("min_hash").columns)))
    with_block_counts = windows.join(hot_keys, "min_hash", "left")
    return with_block_counts.groupBy("min_hash", salt).agg(members.alias(name))


def _find_remaining_spans(
    texts: DataFrame,
    windows: DataFrame,
    unresolved: DataFrame,
    matching: MatchConfig,
    persist: Materializer,
) -> DataFrame:
    latest_doc_ids = persist(
        unresolved.groupBy("min_hash").agg(F.max("doc_id").alias("latest"))
    )
    earlier_windows = windows.join(latest_doc_ids, "min_hash").filter("doc_id < latest")
    # Null `start` and `end` (no removable words) distinguish source windows from unresolved ones.
    required_windows = frames.stack(
        unresolved, earlier_windows.drop("latest", "start", "end")
    )
    read_windows = partial(window_search.read_windows, matching=matching)
    texts_with_windows = texts.join(
        _collect_per_document(required_windows, "windows"), "doc_id"
    )
    window_tokens = persist(
        texts_with_windows.mapInArrow(read_windows, window_search.TOKENS_SCHEMA)
    )
    source_groups = window_tokens.filter("start IS NULL").groupBy("min_hash", "tokens")
    sources = source_groups.agg(F.min("doc_id").alias("doc_id")).select(
        "min_hash", "doc_id", "tokens"
    )
    return (
        _group_into_blocks(persist(sources), "sources", persist)
        .join(
            _group_into_blocks(
                window_tokens.filter("start IS NOT NULL"), "unsettled", persist
            ),
            "min_hash",
        )
        .repartition("min_hash", "sources_block", "unsettled_block")
        .mapInArrow(
            partial(window_search.search, matching=matching), window_search.SPAN_SCHEMA
        )
        .groupBy("doc_id", "start", "end")
        .agg(F.min("source_id").alias("source_id"))
    )


def remove_repeated_passages(
    docs: DataFrame,
    matching: MatchConfig = MatchConfig(),
    *,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Deduplicate passages across (`doc_id`, `text`) rows, keeping each in the lowest `doc_id`.

    Words are split on ASCII whitespace and ASCII-lowercased for comparison. Returns doc_id,
    n_words, n_removed_words, source_doc_ids (the documents that the removed words matched),
    passages (the removed word ranges, zero-based and end-exclusive) and the remaining text.

    Passages repeated only within one document are kept. A text that is null, empty or shorter than
    a passage is returned unchanged. Rows with a null id are dropped, and the rest are deduplicated
    by id. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < matching.width <= matching.min_words or not 0 < matching.percent <= 100:
        raise InvalidRequestError(
            "A shingle must fit a passage; a similarity is 1 to 100 percent."
        )
    if not 0 < matching.min_hashes <= matching.n_hashes:
        raise InvalidRequestError(
            "Between one and all of the hashes can be asked to agree."
        )
    input_docs = docs.select(col("doc_id").cast("long"), "text")
    texts = deduplicate_by_doc_id(input_docs)
    with workspace(docs.sparkSession) as persist, settings.temporarily(
        docs.sparkSession, *_ARROW_BATCH_CONF
    ):
        windows = persist(
            _find_colliding_windows(Tally.of(input_docs, chunk_bytes), matching)
        )
        window_pairs = _with_earliest(windows, persist)
        findings = persist(
            _verify_candidates(
                texts, persist(_find_candidates(window_pairs, matching)), matching
            )
        )
        resolved_spans = persist(_resolve_repeated_spans(findings, persist))
        unresolved = persist(_find_unresolved_windows(window_pairs, resolved_spans))
        remaining_spans = _find_remaining_spans(
            texts, windows, unresolved, matching, persist
        )
        spans = materialize(resolved_spans.union(remaining_spans))
    texts_with_spans = texts.join(
        _collect_per_document(spans, "spans"), "doc_id", "left"
    )
    return texts_with_spans.mapInArrow(
        partial(tasks.cut, matching=matching), tasks.REMOVAL_RESULT_SCHEMA
    )
