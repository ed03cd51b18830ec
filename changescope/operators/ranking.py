"""Exact row numbers, running totals and quantiles for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changescope.functions import ColumnOrName
from changescope.sources.scratch import checkpoint


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    within: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Assign 1-based row numbers in sort order for each ``within`` group. Ties are broken arbitrarily.

    ``row_number`` would sort a whole group in one task. Instead, this sorts across the cluster, numbers the rows in
    each partition, and offsets them by the group's row count in earlier partitions. Only those counts, one row per
    partition and group, pass through a window. If given, ``total`` names an extra column for the group's total
    row count.
    """
    # Range partitioning samples its boundaries, so checkpoint to keep the partitioning stable across both reads.
    sorted_df = checkpoint(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_group": F.struct(F.lit(0), *within),
                "_partition": F.spark_partition_id(),
                "_slot": F.monotonically_increasing_id(),
            }
        )
    )
    offsets = (
        sorted_df.groupBy("_group", "_partition")
        .agg(F.expr("count(*) AS size"), F.expr("max(_slot) AS last_slot"))
        .selectExpr(
            "_group",
            "_partition",
            "sum(size) OVER (PARTITION BY _group ORDER BY _partition) - last_slot AS _shift",
            *([f"sum(size) OVER (PARTITION BY _group) AS `{total}`"] if total else []),
        )
    )
    return (
        sorted_df.join(offsets, ["_group", "_partition"])
        .withColumn(output_col, F.expr("_slot + _shift"))
        .drop("_group", "_partition", "_slot", "_shift")
    )


def with_running_total(
    df: DataFrame,
    within: str,
    position_col: str,
    value_col: str,
    output_col: str,
    total: str,
    block_size: int = 65_536,
) -> DataFrame:
    """Add the inclusive running total of ``value_col`` for each ``within`` group, and the group's ``total``.

    ``position_col`` is an integer column that orders a group's rows without ties. Each task sums one block of
    positions, and only the block sums pass through a group-wide window. ``df`` is read twice and should be materialised.
    """
    blocked_df = df.withColumn("_block", F.expr(f"`{position_col}` div {block_size}"))
    group_window = Window.partitionBy(within)
    block_window = Window.partitionBy(within, "_block")
    block_sums = blocked_df.groupBy(within, "_block").agg(
        F.sum(value_col).alias("_sum")
    )
    prefix_sum = F.sum("_sum").over(group_window.orderBy("_block")) - F.col("_sum")
    offsets = block_sums.select(
        within,
        "_block",
        prefix_sum.alias("_before"),
        F.sum("_sum").over(group_window).alias(total),
    )
    return (
        blocked_df.join(offsets, [within, "_block"])
        .withColumn(
            output_col,
            F.col("_before")
            + F.sum(value_col).over(block_window.orderBy(position_col)),
        )
        .drop("_block", "_before")
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact percentiles per group using the nearest-rank method, ignoring nulls."""
    non_null_df = df.select(*group_cols, value_col).dropna(subset=[value_col])
    ranked_df = number_rows(
        non_null_df, [value_col], "_rank", within=group_cols, total="_size"
    )
    return ranked_df.groupBy(*group_cols).agg(
        *(
            F.max(
                F.when(
                    F.expr(f"_rank = (_size * {percentile} + 99) div 100"),
                    F.col(value_col),
                )
            ).alias(output_col)
            for output_col, percentile in percentiles.items()
        )
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of a low-cardinality integer column per group, ignoring nulls.

    Rows are aggregated into a histogram before the shuffle, so cost scales with the distinct values in each group.
    """
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        df.dropna(subset=[value_col])
        .groupBy(*group_cols, value_col)
        .agg(F.expr("count(*) AS _weight"))
    )
    return (
        histogram.withColumns(
            {
                "_through": F.sum("_weight").over(group_window.orderBy(value_col)),
                "_size": F.sum("_weight").over(group_window),
            }
        )
        .filter("2 * _through >= _size AND 2 * (_through - _weight) <= _size")
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias(output_col))
    )
