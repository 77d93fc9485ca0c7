"""Window computations over groups that may be too large for a single task.

A standard window sorts an entire group in one task. These helpers range-partition by the group
and sort columns, splitting large groups into evenly sized partitions. A window runs within each
partition, and only boundary rows are combined to propagate results across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from dealmart.common import joins

LARGE_GROUP_ROWS = 1 << 20
_PARTITION_ID_COL = "_slice"


def _range_partition(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    return df.repartitionByRange(group_col, *order_cols).withColumn(
        _PARTITION_ID_COL, spark_partition_id()
    )


def _build_boundary_window(
    group_col: str, order_cols: Sequence[str], is_boundary: Column
) -> WindowSpec:
    """Build a window over each group's boundary rows. Other rows stay split by partition id."""
    return Window.partitionBy(
        group_col, when(~is_boundary, col(_PARTITION_ID_COL))
    ).orderBy(*order_cols)


def _lag_across_partitions(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value: Column
) -> DataFrame:
    local_window = Window.partitionBy(group_col, _PARTITION_ID_COL).orderBy(*order_cols)
    lagged_df = _range_partition(df, group_col, order_cols).withColumns(
        {
            "_before": lag(value).over(local_window),
            "_last": lead(_PARTITION_ID_COL).over(local_window).isNull(),
        }
    )
    boundary_window = _build_boundary_window(
        group_col, [*order_cols, "_last"], col("_before").isNull() | col("_last")
    )
    previous = coalesce("_before", lag(value).over(boundary_window))
    return lagged_df.select(*df.columns, previous.alias("previous"))


def with_previous(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `value_cols` (null for a group's first row).

    Rows in a group that tie on `order_cols` must be duplicates; they are treated as consecutive.

    The range-partitioned path needs three shuffles, so it is used only for groups found by
    sampling one in `large_group_rows` rows. Other groups need one shuffle. Sampling affects only
    execution, never the result. `df` is read several times and should be materialized.
    """
    value = struct(*value_cols)
    sample_df = df.filter(
        pmod(xxhash64(group_col, *order_cols), lit(large_group_rows)) == 0
    )
    large_keys_df = joins.broadcast_if_small(
        sample_df.select(col(group_col).alias("_large"))
    )
    is_large = col(group_col).eqNullSafe(col("_large"))
    small_groups_df, large_groups_df = (
        df.join(large_keys_df, is_large, how) for how in ("left_anti", "left_semi")
    )
    group_window = Window.partitionBy(group_col).orderBy(*order_cols)
    lagged_df = small_groups_df.withColumn("previous", lag(value).over(group_window))
    return lagged_df.union(
        _lag_across_partitions(large_groups_df, group_col, order_cols, value)
    )


def with_running_total(
    df: DataFrame, group_col: str, order_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `count_col`, and `group_total`.

    `order_cols` must uniquely identify each row within a group.
    """
    partition_window = Window.partitionBy(group_col, _PARTITION_ID_COL)
    local_window = partition_window.orderBy(*order_cols)
    local_sums_df = _range_partition(df, group_col, order_cols).withColumns(
        {
            "_in_slice": F.sum(count_col).over(local_window),
            "_last": lead(_PARTITION_ID_COL).over(local_window).isNull(),
        }
    )
    boundary_window = _build_boundary_window(group_col, order_cols, col("_last"))
    full_boundary_window = boundary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = struct(
        (F.sum("_in_slice").over(boundary_window) - col("_in_slice")).alias("before"),
        F.sum("_in_slice").over(full_boundary_window).alias("overall"),
    )
    with_totals_df = local_sums_df.withColumn(
        "_totals", when(col("_last"), totals)
    ).withColumn("_totals", F.max("_totals").over(partition_window))
    return with_totals_df.selectExpr(
        *df.columns,
        "_totals.before + _in_slice AS running_total",
        "_totals.overall AS group_total",
    )
