"""Document quality rules based on text metrics and per-host boilerplate detection.

Only built-in Spark functions are used. Lines are counted by hash, so the text is shuffled at most
once, and only if the cleaned text is selected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from dealmart.common import joins
from dealmart.common.scratch import materialize, workspace
from dealmart.llm.columns import WORD_PATTERN, let, extract_words

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is removed if it appears in more than this many of its host's documents,
    max_line_documents: int = 20
    # or in more than this percentage of them and in at least `min_line_documents`.
    max_line_percent: int = 30
    min_line_documents: int = 5
    # A document is marked `depleted` if removed lines exceed this percentage of its characters.
    max_removed_percent: int = 50


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _normalise_line(line: Column) -> Column:
    """Lowercase, collapse whitespace and replace numbers with 0 so that dated footers match."""
    collapsed = regexp_replace(line, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return lower(regexp_replace(trim(collapsed), "[0-9]+", "0"))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows, sorting by hash to make duplicates adjacent."""
    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)

    def get_positions(start: Column) -> list[Column]:
        return [start + offset for offset in range(_WINDOW_WORDS)]

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = get(sorted_windows, i - 1)
            next_window = get(sorted_windows, i + 1)
            return (window["hash"] == prev_window["hash"]) | (
                window["hash"] == next_window["hash"]
            )

        repeated_starts = F.filter(sorted_windows, is_duplicate)["start"]
        spans = transform(repeated_starts, lambda start: array(*get_positions(start)))
        return size(array_distinct(flatten(spans)))

    def count_repeated_words(hashes: Column) -> Column:
        sorted_windows = sort_array(
            arrays_zip(hashes.alias("hash"), starts.alias("start"))
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(let(sorted_windows, count_covered_words))

    hashes = transform(
        starts, lambda start: xxhash64(*(words[i] for i in get_positions(start)))
    )
    return when(
        size(words) > _WINDOW_WORDS, let(hashes, count_repeated_words)
    ).otherwise(0)


def text_measures(text: Column) -> Column:
    """Return a struct of text metrics, all 0 for null text.

    - n_words: number of words.
    - word_chars: total code points in those words.
    - n_symbols: occurrences of any character in `#*$%&|<>`.
    - n_dup_lines: lines that contain a word and duplicate an earlier line.
    - n_repeat_words: words covered by a trigram that occurs at least twice.
    """
    text = coalesce(text, lit(""))
    lines_with_words = F.filter(
        _split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                lines_with_words, lambda x: size(x) - size(array_distinct(x))
            ),
            "n_repeat_words": _count_words_in_repeated_windows(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(extract_words(text), build_metrics)


def _hash_lines(docs: DataFrame) -> DataFrame:
    def fingerprint_line(line: Column) -> Column:
        return struct(xxhash64(line).alias("line"), length(line).alias("chars"))

    fingerprints = transform(
        _split_lines(col("text")),
        lambda line: let(_normalise_line(line), fingerprint_line),
    )
    lines = docs.select(
        "document", "host", posexplode_outer(fingerprints).alias("line_no", "col")
    )
    return lines.select("document", "host", "line_no", "col.*").filter("chars > 0")


def _find_frequent_lines(lines: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("document").alias("holders")
    )
    host_counts = lines.groupBy("host").agg(
        count_distinct("document").alias("host_documents")
    )
    exceeds_count = col("holders") > thresholds.max_line_documents
    candidates = line_counts.filter(
        ~exceeds_count & (col("holders") >= thresholds.min_line_documents)
    )
    # Rebalance the host counts so their aggregation does not stop AQE from splitting a skewed host.
    high_share_lines = candidates.join(host_counts.hint("rebalance"), "host").filter(
        100 * col("holders") > thresholds.max_line_percent * col("host_documents")
    )
    return (
        line_counts.filter(exceeds_count)
        .select("host", "line")
        .union(high_share_lines.select("host", "line"))
    )


def _find_lines_to_remove(docs: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the line numbers to remove and the `depleted` flag for each affected document."""
    with workspace(docs.sparkSession) as materialize_temp:
        lines = materialize_temp(_hash_lines(docs))
        frequent_lines = materialize_temp(
            _find_frequent_lines(lines, thresholds)
        ).withColumn("goes", lit(True))
        flagged_lines = lines.join(
            joins.broadcast_if_small(frequent_lines), ["host", "line"], "left"
        )
        removed_chars = F.sum(when(col("goes"), col("chars")))
        removals = flagged_lines.groupBy("document").agg(
            collect_set(when(col("goes"), col("line_no"))).alias("removed"),
            (
                100 * removed_chars > thresholds.max_removed_percent * F.sum("chars")
            ).alias("depleted"),
        )
        return materialize(removals.filter("size(removed) > 0"))


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(removed_indices.isNull(), text).otherwise(
        let(_split_lines(text), join_remaining)
    )


def evaluate_document_quality(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove per-host boilerplate from (`doc_id`, `text`) rows and flag the documents to keep.

    Returns one row per input row: doc_id; the `text_measures` fields for the original text;
    base_failed (too short or too repetitive); kept (neither base_failed nor depleted); depleted
    (too much text removed); n_removed_lines; and the cleaned text.

    Blank lines are never counted or removed. Null or empty text is unchanged and fails as too
    short. Null hosts form their own group, and a null id is treated like any other id. Duplicate
    rows count as one document and get the same result. A line exactly at a maximum threshold is
    retained. Other columns are ignored, and empty input produces no rows.
    """
    keyed_docs = docs.select(
        "doc_id",
        "text",
        xxhash64(host).alias("host"),
        struct("doc_id", xxhash64(host, "text").alias("content")).alias("document"),
    )
    docs_with_metrics = keyed_docs.withColumn("measures", text_measures(col("text")))
    n_words = col("measures.n_words")
    n_repeated = col("measures.n_repeat_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * n_words
    )
    is_depleted = coalesce("depleted", lit(False))
    return docs_with_metrics.join(
        _find_lines_to_remove(keyed_docs, thresholds), "document", "left"
    ).select(
        "doc_id",
        "measures.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        is_depleted.alias("depleted"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed_lines"),
        _remove_lines(col("text"), col("removed")).alias("text"),
    )
