"""Skew-tolerant running totals, row numbering and top-N selection within groups.

A plain window sends a whole group to one task. These operators either range-partition the rows or
apply a limit before the shuffle, so one very large race or model does not become a bottleneck.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from podium.session import broadcast_if_small, materialize

# Maximum group size to sort in a single task.
WINDOW_ROWS = 50_000

Order = Sequence[Column | str]


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add `{name}_before` (exclusive running sum) and `{name}_total` per group for each measure.

    `order_by` must be unique within a group. Rows are range-partitioned and summed per partition.
    Groups that span partitions are then adjusted by the sums from their other partitions.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    local_window = Window.partitionBy("_range", *group_cols).orderBy(*order_by)
    local_sums, global_sums = {}, {}
    for name, measure in measures.items():
        before_col = f"{name}_before"
        total_col = f"{name}_total"
        local_sums[before_col], local_sums[total_col] = _preceding_and_total_sums(
            measure, local_window
        )
        global_sums[before_col] = zeroifnull(before_col) + zeroifnull(f"_{before_col}")
        global_sums[total_col] = coalesce(f"_{total_col}", total_col)
    # Safe to broadcast: only a partition's first and last groups can cross a boundary, so there
    # are at most two rows per partition.
    offsets_df = broadcast(_cross_partition_sums(partitioned_df, group_cols, measures))
    return (
        partitioned_df.withColumns(local_sums)
        .withColumn("_piece", struct("_range", *group_cols))
        .join(offsets_df, "_piece", "left")
        .withColumns(global_sums)
        .select(*rows.columns, *global_sums)
    )


def with_position(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str,
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Add a 1-based row number within each group as `output_col`. Ties are broken arbitrarily."""
    return reduce(
        DataFrame.unionByName,
        number_rows_by_group_size(rows, group_cols, order_by, output_col, window_rows),
    )


def number_rows_by_group_size(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str,
    window_rows: int = WINDOW_ROWS,
) -> list[DataFrame]:
    """Number rows like `with_position`, returning small and large groups as separate DataFrames.

    Only groups larger than `window_rows` are range-partitioned. The rest use a window and stay
    partitioned by group, so downstream operations on them avoid a second shuffle.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("bigint")
    )
    sizes_df = rows.groupBy(*group_cols).agg(count("*").alias("_rows"))
    min_size, max_size = sizes_df.agg(F.min("_rows"), F.max("_rows")).first()
    if (max_size or 0) <= window_rows:
        return [rows.withColumn(output_col, row_number)]
    if min_size > window_rows:
        return [_number_rows_by_range_partition(rows, group_cols, order_by, output_col)]
    group_key = struct(*group_cols).alias("_group")
    hot_keys_df = broadcast_if_small(
        materialize(sizes_df.filter(col("_rows") > window_rows).select(group_key))
    )
    small_groups_df, large_groups_df = (
        rows.select("*", group_key).join(hot_keys_df, "_group", how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return [
        small_groups_df.withColumn(output_col, row_number),
        _number_rows_by_range_partition(
            large_groups_df, group_cols, order_by, output_col
        ),
    ]


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `output_col`.

    Spark pushes the limit down to each map task, so a group shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn(output_col, row_number).filter(col(output_col) <= n)


def newest_per_key(
    rows: DataFrame, key: Sequence[str], newest: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the latest row as ordered by the `newest` columns."""
    return top_n_per_group(rows, key, [desc(name) for name in newest], 1, "_age").drop(
        "_age"
    )


def _number_rows_by_range_partition(
    rows: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Number rows in each sorted partition, then add offsets to make each group consecutive."""
    sorted_df = rows.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    id_exprs = {
        "_range": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_exprs))
    segments_df = indexed_df.groupBy("_range", *group_cols).agg(
        F.min(output_col).alias("_first"), count("*").alias("_rows")
    )
    group_window = Window.partitionBy(struct(*group_cols)).orderBy("_range")
    preceding_count, _ = _preceding_and_total_sums(col("_rows"), group_window)
    segment_key = struct("_range", *group_cols).alias("_piece")
    offsets_df = segments_df.select(
        segment_key, (zeroifnull(preceding_count) + 1 - col("_first")).alias("_shift")
    )
    return (
        indexed_df.select("*", segment_key)
        .join(broadcast_if_small(materialize(offsets_df)), "_piece")
        .withColumn(output_col, col(output_col) + col("_shift"))
        .drop("_range", "_piece", "_shift")
    )


def _cross_partition_sums(
    partitioned_df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Return preceding-partition sums and totals for each partition of a multi-partition group."""
    partial_sums_df = partitioned_df.groupBy("_range", *group_cols).agg(
        *[F.sum(measure).alias(f"_{name}") for name, measure in measures.items()]
    )
    group_window = Window.partitionBy(struct(*group_cols)).orderBy("_range")
    _, partition_count = _preceding_and_total_sums(lit(1), group_window)
    columns = [
        struct("_range", *group_cols).alias("_piece"),
        partition_count.alias("_piece_count"),
    ]
    for name in measures:
        preceding_sum, total_sum = _preceding_and_total_sums(
            col(f"_{name}"), group_window
        )
        columns += [
            preceding_sum.alias(f"_{name}_before"),
            total_sum.alias(f"_{name}_total"),
        ]
    return partial_sums_df.select(*columns).filter(col("_piece_count") > 1)


def _preceding_and_total_sums(
    measure: Column, window: WindowSpec
) -> tuple[Column, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(measure).over(preceding_frame), F.sum(measure).over(full_frame)
