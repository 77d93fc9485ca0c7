"""Exact, size-aware self-join on the Jaccard similarity of word shingles.

Combines Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018), with
a prefix filter. With shingles sorted by ascending frequency, two similar sets share at least one
shingle in their prefixes, and at least two if the prefixes are extended by one. *Small* sets
therefore enumerate the 2-subsets of the extended prefix, which are numerous but selective, while
*large* sets scan the inverted lists of single shingles. The size boundary between small and large
is chosen to minimize the estimated cost.

Three optimizations prevent a pair explosion in large clusters:

* Identical sets are deduplicated before the join.
* Sets that share an inverted list are grouped into bounded-size blocks, and the lists reference
  blocks. Each pair of blocks is verified once and yields one row per set.
* Jaccard distance is a metric, so all sets within half the allowed distance of a cluster's
  consensus set are linked to each other. Links in this *core* are counted without comparisons.

Work on the non-core part of a cluster is still quadratic, because its links must be counted
individually. That work is distributed across tasks as block pairs.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from dealmart.common import frames, joins
from dealmart.common.components import connected_components
from dealmart.common.scratch import Materializer, materialize, workspace
from dealmart.errors import InvalidRequestError
from dealmart.llm import shingle_sets
from dealmart.llm.columns import deduplicate_by_doc_id, make_unique_column_name
from dealmart.llm.tally import CHUNK_BYTES, Tally

log = logging.getLogger(__name__)

BLOCK_SHINGLES = 1 << 16
# Each set counts as at least this many shingles, which bounds the number of sets per block.
_MIN_WEIGHT = 128
# Above the largest boundary, the subsets of a single block would be too large for one task.
_BOUNDARIES = (1, 2, 4, 8, 16, 32, 64, 128, 256)
_DIGESTS = ["digest", "check_digest"]
_CORE = -1


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return the distinct sets that could have a match, each keyed by its lowest `doc_id`."""
    profile_columns = ("n_shingles", "shared", "prefix", "home", "scan_cost")
    return (
        profiles.filter("prefix > 0")
        .groupBy(*_DIGESTS)
        .agg(
            F.min("doc_id").alias("set_id"),
            count("*").alias("copies"),
            *(F.first(name).alias(name) for name in profile_columns),
        )
    )


def _find_oversized_groups(
    sets: DataFrame, keys: list[str], block_shingles: int, persist: Materializer
) -> DataFrame:
    """Return the groups of sets that need multiple blocks, marked for broadcast if small."""
    weight = F.sum(greatest("n_shingles", lit(_MIN_WEIGHT)))
    groups = sets.groupBy(keys).agg(
        ceil(weight / block_shingles).alias("n_blocks"), count("*").alias("n_sets")
    )
    return joins.broadcast_if_small(persist(groups.filter("n_blocks > 1")))


def _with_core_flag(
    sets: DataFrame, clusters: DataFrame, percent: int, persist: Materializer
) -> DataFrame:
    """Add `in_core`, true for sets within half the allowed distance of their cluster's consensus.

    The consensus consists of the shingles that occur in a majority of the cluster's sets.
    """
    exploded = sets.join(clusters, "home").withColumn("shingle", explode("shared"))
    majority = (
        exploded.groupBy("home", "n_sets", "shingle")
        .count()
        .filter("2 * count > n_sets")
    )
    consensus = persist(
        majority.groupBy("home").agg(collect_list("shingle").alias("consensus"))
    )
    overlap = array_size(array_intersect("shared", "consensus")).cast("long")
    union_size = col("n_shingles") + array_size("consensus") - overlap
    in_core = coalesce(200 * overlap >= (100 + percent) * union_size, lit(False))
    with_consensus = sets.join(joins.broadcast_if_small(consensus), "home", "left")
    return with_consensus.withColumn("in_core", in_core)


def _build_blocks(
    sets: DataFrame, percent: int, block_shingles: int, persist: Materializer
) -> DataFrame:
    """Group sets into blocks of (unit, members).

    Inverted lists reference units. A unit is either an entire core or a single non-core block.
    """
    flagged = _with_core_flag(
        sets,
        _find_oversized_groups(sets, ["home"], block_shingles, persist),
        percent,
        persist,
    )
    group_keys = ["home", "in_core"]
    with_block_counts = flagged.join(
        _find_oversized_groups(flagged, group_keys, block_shingles, persist),
        group_keys,
        "left",
    )
    salt = pmod(xxhash64("set_id"), coalesce("n_blocks", lit(1)))
    unit = struct("home", when(col("in_core"), _CORE).otherwise(salt).alias("part"))
    member = struct("set_id", "copies", "n_shingles", "shared", "prefix", "scan_cost")
    blocks = with_block_counts.groupBy(unit.alias("unit"), salt.alias("part"))
    return blocks.agg(collect_list(member).alias("members")).drop("part")


def choose_size_boundary(blocks: DataFrame, percent: int) -> int:
    """Return the size at which a set counts as large, minimizing the list entries processed."""
    copies = expr("aggregate(members.copies, 0L, (sum, copies) -> sum + copies)")
    sets = blocks.select(
        (copies * F.size("members")).alias("sharing"), inline("members")
    )
    size = col("n_shingles")
    prefix_length = col("prefix").cast("double")
    enumeration_cost = prefix_length * (prefix_length + 1) / 2
    # The sets in a block share one inverted list entry and scan that list only once.
    scan_cost = prefix_length + col("scan_cost") / col("sharing")

    def estimate_cost(boundary: int) -> Column:
        small_set_cost = when(size < boundary, enumeration_cost).otherwise(0)
        large_set_cost = when(100 * size >= percent * boundary, scan_cost).otherwise(0)
        return coalesce(F.sum(small_set_cost + large_set_cost), lit(0))

    costs = sets.agg(*map(estimate_cost, _BOUNDARIES)).first()
    return min(zip(costs, _BOUNDARIES, strict=True))[1]


def _build_signatures(member: Column, boundary: int, percent: int) -> Column:
    """Build a set's join keys for candidate generation: 2-subsets, single shingles, or both."""
    size = member["n_shingles"]
    shared = member["shared"]
    prefix_length = member["prefix"]
    prefix = F.slice(shared, 1, prefix_length)

    def hash_pairs(first: Column, index: Column) -> Column:
        following = F.slice(shared, index + 2, prefix_length - index)
        return transform(following, lambda second: xxhash64(first, second))

    may_match_large = 100 * size >= percent * boundary
    may_match_on_one_shingle = percent * size <= 100
    return concat(
        when(size < boundary, flatten(transform(prefix, hash_pairs))).otherwise(
            array()
        ),
        when(may_match_large | may_match_on_one_shingle, prefix).otherwise(array()),
    )


def _find_verified_links(
    blocks: DataFrame, boundary: int, percent: int, persist: Materializer
) -> DataFrame:
    """Pair blocks that share a signature, then verify the candidates within and between blocks."""

    def with_signatures(member: Column) -> Column:
        return member.withField(
            "signatures", _build_signatures(member, boundary, percent)
        )

    signature_blocks = blocks.withColumn(
        "members", transform("members", with_signatures)
    )
    keys = explode(array_distinct(flatten("members.signatures")))
    entries = signature_blocks.select("unit", keys.alias("signature"))
    unit_pairs = entries.join(entries.toDF("other", "signature"), "signature").filter(
        "unit < other"
    )
    inter_block = (
        persist(unit_pairs.select("unit", "other").distinct())
        .join(signature_blocks, "unit")
        .join(signature_blocks.toDF("other", "other_members"), "other")
        .select("members", "other_members")
    )
    intra_block = blocks.filter(f"unit.part != {_CORE} AND size(members) > 1").select(
        transform("members", with_signatures).alias("members")
    )
    verify = partial(shingle_sets.link_blocks, percent=percent)
    return frames.stack(inter_block, intra_block).mapInArrow(
        verify, shingle_sets.LINK_SCHEMA
    )


def _infer_core_links(blocks: DataFrame, persist: Materializer) -> DataFrame:
    """Infer the links within each core from the triangle inequality."""
    members = blocks.filter(f"unit.part = {_CORE}").selectExpr(
        "unit.home", "inline(arrays_zip(members.set_id, members.copies))"
    )
    cores = members.groupBy("home").agg(
        F.min("set_id").alias("linked_to"), F.sum("copies").alias("n_documents")
    )
    return members.join(joins.broadcast_if_small(persist(cores)), "home").selectExpr(
        "set_id", "linked_to", "n_documents - copies AS n_links"
    )


def _expand_to_documents(
    profiles: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(links.select("set_id", "linked_to"))
    partial_results = frames.stack(
        sets.selectExpr(
            "set_id", *_DIGESTS, "set_id AS component_id", "copies - 1 AS n_links"
        ),
        components.toDF("set_id", "component_id"),
        links.select("set_id", "n_links"),
    )
    set_results = partial_results.groupBy("set_id").agg(
        *(F.min(name).alias(name) for name in (*_DIGESTS, "component_id")),
        F.sum("n_links").alias("n_links"),
    )
    singletons = profiles.filter("prefix = 0").selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id", "0L AS n_links"
    )
    return singletons.union(
        profiles.filter("prefix > 0")
        .join(set_results, _DIGESTS)
        .select(singletons.columns)
    )


def find_similarity_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    boundary: int | None = None,
    block_shingles: int = BLOCK_SHINGLES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Link (`doc_id`, `text`) documents whose Jaccard similarity is at least `percent`.

    A document's shingle set holds its distinct `width`-word n-grams, ASCII-lowercased and compared
    by 64-bit hash. A shorter text forms a single shingle. `boundary` (chosen by cost if None),
    `block_shingles` and `chunk_bytes` only affect performance, never the result.

    Returns doc_id, n_shingles, component_id (the lowest id in the connected component) and n_links
    (the number of other documents similar to this one). The threshold is inclusive. A text that is
    null or has no words has no shingles and no links. Rows with a null id are dropped, and the rest
    are deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    if width < 1 or not 0 < percent <= 100:
        raise InvalidRequestError(
            "Shingles have a word or more; a similarity is 1 to 100 percent."
        )
    tally = Tally.of(docs.select(col("doc_id").cast("long"), "text"), chunk_bytes)
    doc_frequencies = tally.count(
        "documents", partial(shingle_sets.count_documents, width=width)
    )
    build_profiles = partial(shingle_sets.profile, width=width, percent=percent)
    with workspace(docs.sparkSession) as persist:
        profiles = persist(
            doc_frequencies.apply(build_profiles, shingle_sets.PROFILE_SCHEMA)
        )
        sets = persist(_deduplicate_sets(profiles))
        blocks = persist(_build_blocks(sets, percent, block_shingles, persist))
        if boundary is None:
            boundary = choose_size_boundary(blocks, percent)
            log.info(
                "Sets of fewer than %d shingles enumerate their subsets.", boundary
            )
        verified_links = _find_verified_links(blocks, boundary, percent, persist)
        links = persist(verified_links.unionByName(_infer_core_links(blocks, persist)))
        return materialize(_expand_to_documents(profiles, sets, links))


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per `find_similarity_groups` group: the lowest `doc_id`, with all columns."""
    groups = find_similarity_groups(docs, width=width, percent=percent)
    id_column = make_unique_column_name(docs, "kept_id")
    canonical_ids = groups.filter("doc_id = component_id").select(
        col("doc_id").alias(id_column)
    )
    return deduplicate_by_doc_id(docs).join(
        canonical_ids, col("doc_id") == col(id_column), "left_semi"
    )
