"""Exact top-k maximum inner product search over vectors sorted by norm.

See Teflioudi, Gemulla and Mykytiuk, "LEMP" (2015), and Li, Chan, Yiu and Mamoulis, "FEXIPRO"
(2017). Items are sorted by descending norm and split into blocks. Scanning the first block gives
each query a threshold (the `floor` column), its k-th best score so far. By Cauchy-Schwarz, a later
item block is pruned for a query block if its maximum norm is too small to reach any threshold.

Within a task, both sides are rotated onto the items' right singular vectors, which concentrates
most of each inner product in the leading components. Their partial sum plus the product of the
residual norms is an upper bound on the score. Only pairs whose bound reaches the threshold are
scored, using the original vectors, so the rotation never affects the results.

A tile pairs a query block with an item block. A patch is a square grid of tiles, and a task holds
one patch in memory at a time. When norm pruning is ineffective, the tile count grows with queries
times items, so patches are bounded in size and each pass shuffles only a few copies of the input.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    nvl,
    pmod,
    sequence,
    sqrt,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from dealmart.common import frames
from dealmart.common.ordering import with_running_total
from dealmart.common.scratch import materialize, workspace
from dealmart.errors import InvalidRequestError
from dealmart.llm.arrays import flatten_lists, owners, concat_ranges, run_offsets

# Bounds are widened by this fraction of the product of the norms to allow for rounding error.
_TOLERANCE = 1e-9
# The partial sum uses the leading components that capture this fraction of the items' energy.
_HEAD_ENERGY = 0.9
_QUERIES_PER_BATCH = 1024
_ITEMS_PER_BATCH = 256
_PAIRS_PER_BATCH = 8192
# Maximum number of vector components per patch, unless a single tile already exceeds it.
_PATCH_COMPONENTS = 1 << 22
_PATCHES_PER_CORE = 4
# Approximate number of rows shuffled per input row in each pass.
_COPIES_PER_PASS = 4
_LONG_LIMIT = 2.0**63 * (1 - _TOLERANCE)


class _SearchParams(NamedTuple):
    k: int
    skip_own_id: bool
    rotation: np.ndarray
    head: int


class _Block(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    bounding: np.ndarray


class _Hits(NamedTuple):
    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    if len(values) == len(vectors) * width:
        return values.reshape(-1, width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[owners(offsets), concat_ranges(0, np.diff(offsets))] = values
    return matrix


def _compute_gram_cells(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    gram = None
    for batch in batches:
        vectors = _to_matrix(batch["vector"], width).astype(np.float64)
        gram = vectors.T @ vectors + (0 if gram is None else gram)
    if gram is not None:
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})


def _compute_principal_axes(items: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the items' right singular vectors and the number of leading components to use."""
    cells = items.mapInArrow(
        partial(_compute_gram_cells, width=width), "cell long, value double"
    )
    cell_sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(width * width)
    gram[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    axes, energy, _ = np.linalg.svd(gram.reshape(width, width), hermitian=True)
    return (
        axes,
        int(np.searchsorted(np.cumsum(energy), _HEAD_ENERGY * energy.sum())) + 1,
    )


def _unpack_block(table: pa.Table, params: _SearchParams) -> _Block:
    """Convert a table to a block. Inner products of `bounding` rows are upper bounds on scores."""
    vectors = _to_matrix(table["vector"].combine_chunks(), len(params.rotation))
    norms = table["norm"].to_numpy()
    head, tail = np.hsplit(vectors @ params.rotation, [params.head])
    bounding = np.column_stack(
        [head, np.linalg.norm(tail, axis=1), _TOLERANCE**0.5 * norms]
    )
    return _Block(table["id"].to_numpy(), vectors, norms, bounding)


def _compute_exact_scores(
    queries: _Block, items: _Block, rows: np.ndarray, columns: np.ndarray
) -> Iterator[np.ndarray]:
    for start in range(0, len(rows), _PAIRS_PER_BATCH):
        batch_slice = slice(start, start + _PAIRS_PER_BATCH)
        left = queries.vectors[rows[batch_slice]]
        right = items.vectors[columns[batch_slice]]
        may_overflow = (
            left.dtype.kind == "i" and queries.norms[0] * items.norms[0] >= _LONG_LIMIT
        )
        if (
            may_overflow
            and np.abs((left * right.astype(float)).sum(axis=1)).max() >= _LONG_LIMIT
        ):
            raise OverflowError("A score would overflow a long.")
        yield (left * right).sum(axis=1)


def _select_top_hits(hits: list[_Hits], thresholds: np.ndarray, k: int) -> _Hits:
    """Return the top `k` hits per query and raise `thresholds` in place to the k-th scores."""
    rows, ids, scores = map(np.concatenate, zip(*hits))
    order = np.lexsort([ids, -scores, rows])
    rank = concat_ranges(1, np.diff(run_offsets(rows[order])))
    kth_idx = order[rank == k]
    top_idx = order[rank <= k]
    np.maximum.at(thresholds, rows[kth_idx], scores[kth_idx])
    return _Hits(rows[top_idx], ids[top_idx], scores[top_idx])


def _scan_block(
    queries: _Block, thresholds: np.ndarray, items: _Block, params: _SearchParams
) -> pa.Table:
    """Return each query's top items that meet its threshold, raising it as the scan proceeds."""
    empty = _Hits(np.empty(0, np.int64), items.ids[:0], items.vectors[:0, 0])
    hits, n_buffered = [empty], 0
    for start in range(0, len(items.ids), _ITEMS_PER_BATCH):
        active = np.flatnonzero(
            queries.norms * items.norms[start] * (1 + _TOLERANCE) >= thresholds
        )
        if not len(active):
            break
        bounds = (
            queries.bounding[active]
            @ items.bounding[start : start + _ITEMS_PER_BATCH].T
        )
        rows, columns = np.divmod(
            np.flatnonzero(bounds >= thresholds[active, None]), bounds.shape[1]
        )
        rows, columns = active[rows], start + columns
        if params.skip_own_id:
            not_self_match = queries.ids[rows] != items.ids[columns]
            rows = rows[not_self_match]
            columns = columns[not_self_match]

        scores = np.concatenate(
            [empty.scores, *_compute_exact_scores(queries, items, rows, columns)]
        )
        is_hit = scores >= thresholds[rows]
        hits.append(_Hits(rows[is_hit], items.ids[columns[is_hit]], scores[is_hit]))
        n_buffered += is_hit.sum()
        if 4 * n_buffered >= params.k * len(thresholds):
            hits = [_select_top_hits(hits, thresholds, params.k)]
            n_buffered = 0
    rows, ids, scores = _select_top_hits(hits, thresholds, params.k)
    return pa.table({"query_id": queries.ids[rows], "item_id": ids, "score": scores})


def _scan_patch(queries: pa.Table, items: pa.Table, params: _SearchParams) -> pa.Table:
    """Return at most `k` hits per query, scanning both sides in descending norm order."""
    sort_keys = [("norm", "descending")]
    queries = queries.sort_by(sort_keys)
    sorted_items = _unpack_block(items.sort_by(sort_keys), params)
    hits = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = queries.slice(start, _QUERIES_PER_BATCH)
        thresholds = batch["floor"].to_numpy().copy()
        hits.append(
            _scan_block(_unpack_block(batch, params), thresholds, sorted_items, params)
        )
    return pa.concat_tables(hits)


def _prepare_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    """Return (id, vector, norm), dropping null ids and invalid vectors and deduplicating by id."""
    typed = vectors.select(
        col("id").cast("long"), col("vector").cast(f"array<{element_type}>")
    )
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    by_id = typed.filter(col("id").isNotNull() & is_finite).groupBy("id")
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return by_id.agg(F.max("vector").alias("vector")).withColumn(
        "norm", sqrt(squared_norm)
    )


def _limit_duplicate_vectors(items: DataFrame, limit: int) -> DataFrame:
    """Keep the `limit` lowest ids per vector, since duplicates always tie and lower ids win."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        items.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .drop("place")
    )


def _assign_blocks(rows: DataFrame, order: Column, size: int, name: str) -> DataFrame:
    keyed = rows.withColumns({"key": order, "whole": lit(0), "one": lit(1)})
    ranked = with_running_total(keyed, "whole", ["key", "id"], "one")
    return ranked.selectExpr(*rows.columns, f"(running_total - 1) DIV {size} AS {name}")


def _replicate_by_patch(
    rows: DataFrame, block_col: str, tiles: DataFrame, span: int
) -> GroupedData:
    """Replicate each row to every patch that needs its block, and group by patch.

    Only block numbers are broadcast. The planner underestimates the size of vectors, especially
    after replication, so without the hint it would collect them on the driver for a broadcast join.
    """
    bands = (
        f"query_block DIV {span} AS query_band",
        f"item_block DIV {span} AS item_band",
    )
    lookup = tiles.selectExpr(block_col, *bands).distinct()
    return (
        rows.join(broadcast(lookup), block_col)
        .drop(block_col)
        .groupBy("query_band", "item_band")
    )


def _scan_tiles(
    queries: DataFrame,
    items: DataFrame,
    tiles: DataFrame,
    span: int,
    params: _SearchParams,
) -> DataFrame:
    """Scan the (query_block, item_block) tiles in patches of `span` by `span`."""
    query_groups = _replicate_by_patch(queries, "query_block", tiles, span)
    item_groups = _replicate_by_patch(items, "item_block", tiles, span)
    element_type = items.schema["vector"].dataType.elementType.simpleString()
    return query_groups.cogroup(item_groups).applyInArrow(
        lambda query_table, item_table: _scan_patch(query_table, item_table, params),
        f"query_id long, item_id long, score {element_type}",
    )


def _span(n_tiles: int, tile_components: int, cores: int) -> int:
    """Return the largest patch side, in tiles, that fits in a task and keeps all cores busy."""
    max_parallel_span = math.isqrt(n_tiles // (_PATCHES_PER_CORE * cores))
    return max(min(max_parallel_span, _PATCH_COMPONENTS // tile_components), 1)


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "item_id")
    )
    return hits.select("query_id", rank.alias("rank"), "item_id", "score").filter(
        col("rank") <= k
    )


def _min_required_norm() -> Column:
    """Return the minimum item norm needed to reach a query's score threshold."""
    return coalesce(try_divide("floor", col("norm") * (1 + _TOLERANCE)), lit(0.0))


def _find_remaining_tiles(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Return the tiles beyond the first item block that could still improve a query's results."""
    max_norms = items.groupBy("item_block").agg(F.max("norm").alias("longest"))
    last_block = max_norms.agg(F.max("item_block")).first()[0] or 0
    required_norms = queries.groupBy("query_block").agg(
        F.min(_min_required_norm()).alias("needed")
    )
    return (
        required_norms.withColumn(
            "item_block", explode(sequence(lit(0), lit(last_block)))
        )
        .join(broadcast(max_norms), "item_block")
        .filter("item_block > 0 AND longest >= needed")
        .select("query_block", "item_block")
    )


def top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    query_block: int = 1024,
    item_block: int = 8192,
) -> DataFrame:
    """Return the `k` items with the highest inner product per query, or all if there are fewer.

    Both DataFrames need `id` and `vector` columns. Returns query_id, rank (1-based), item_id and
    score. The score is an exact long if both inputs have integer vectors, otherwise a double.
    Ties go to the lower item id.

    Shorter vectors are zero-padded. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. Other columns are ignored, and the result is empty if either input is. A score that
    overflows a long fails the job instead of wrapping around.
    """
    if min(k, query_block, item_block) < 1:
        raise InvalidRequestError("k and the block sizes must be positive.")
    dtypes = [df.schema["vector"].dataType.elementType for df in (queries, items)]
    element_type = (
        "long" if all(isinstance(dtype, IntegralType) for dtype in dtypes) else "double"
    )

    with workspace(items.sparkSession) as persist:
        queries = persist(_prepare_vectors(queries, element_type))
        candidates = persist(
            _limit_duplicate_vectors(_prepare_vectors(items, element_type), k + 1)
        )
        items = persist(
            _assign_blocks(candidates, -col("norm"), item_block, "item_block")
        )
        shape_aggs = (count("*"), F.max(F.size("vector")))
        n_queries, query_width = queries.agg(*shape_aggs).first()
        n_items, item_width = items.agg(*shape_aggs).first()
        width = max(query_width or 1, item_width or 1)
        params = _SearchParams(k, skip_own_id, *_compute_principal_axes(items, width))

        neg_inf = lit(float("-inf"))
        hash_bucket = pmod(xxhash64("id"), lit(n_queries // query_block + 1))
        seed_queries = queries.withColumns(
            {"floor": neg_inf, "query_block": hash_bucket}
        )
        seed_tiles = seed_queries.selectExpr(
            "query_block", "0L AS item_block"
        ).distinct()
        seed_hits = persist(
            _rank_hits(
                _scan_tiles(seed_queries, items, persist(seed_tiles), 1, params), k
            )
        )

        thresholds = seed_hits.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        bounded = queries.join(thresholds, "id", "left").withColumn(
            "floor", nvl("floor", neg_inf)
        )
        bounded = persist(
            _assign_blocks(bounded, _min_required_norm(), query_block, "query_block")
        )
        tiles = persist(_find_remaining_tiles(bounded, items))

        n_tiles = tiles.count()
        tile_rows = query_block + item_block
        span = _span(
            n_tiles,
            tile_rows * width,
            items.sparkSession.sparkContext.defaultParallelism,
        )
        rows_per_pass = _COPIES_PER_PASS * max(n_queries + n_items, tile_rows)
        n_passes = math.ceil(n_tiles * tile_rows / span / rows_per_pass)
        hits = [seed_hits]
        for pass_idx in range(n_passes):
            pass_tiles = tiles.filter(
                f"(query_block DIV {span}) % {n_passes} = {pass_idx}"
            )
            hits.append(
                persist(
                    _rank_hits(_scan_tiles(bounded, items, pass_tiles, span, params), k)
                )
            )
        return materialize(_rank_hits(frames.stack(*hits).drop("rank"), k))
