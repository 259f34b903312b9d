"""Exact ranks, percentiles and running totals over a global sort order.

An unpartitioned window would send every row to one task. Instead, rows are range-partitioned, each partition is
processed independently, and only one total per partition is exchanged. The partitions are materialized first
because their boundaries come from sampling and must stay the same for every later step.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    first,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillworks.execution import materialize
from tillworks.functions.columns import ColumnOrName
from tillworks.functions.numbers import zero_if_null
from tillworks.session import parallelism

# Up to this many distinct values, percentiles are computed from counts on the driver, in one job instead of five.
MAX_COUNTED_VALUES = 100_000


class RankSelection(NamedTuple):
    """A group's row count and its rows at the requested ranks."""

    size: int
    rows: list[Row]


def top(
    df: DataFrame, limit: int, *order_cols: ColumnOrName, rank: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Only each partition's local top rows are shuffled."""
    top_df = df.orderBy(*order_cols).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_cols)).alias(rank), "*"
    )


def find_rows_at_ranks(
    df: DataFrame,
    order_cols: Sequence[str],
    get_ranks: Callable[[int], Sequence[int]],
    by: str | None = None,
) -> dict[Any, RankSelection]:
    """Collect the rows at a few ranks, for use as boundaries when splitting the table by comparison.

    ``get_ranks`` maps a group's size to ranks from 1 to that size. ``by`` names a low-cardinality grouping column;
    without it the only group is ``None``. Ending ``order_cols`` with a unique column spreads ties across partitions.
    """
    sort_keys = [by, *order_cols] if by else list(order_cols)
    partitioned_df = (
        df.select(*sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # These ids increase with the global sort order and are consecutive within a partition.
    partitioned_df = materialize(
        partitioned_df.withColumns(
            {"_slab": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )

    id_ranges = defaultdict(list)
    partition_stats_df = partitioned_df.groupBy(
        (col(by) if by else lit(None)).alias("group"), "_slab"
    ).agg(F.min("_id"), F.count("*"))
    for group, _, first_id, length in partition_stats_df.collect():
        id_ranges[group].append((first_id, length))

    group_sizes = {
        group: sum(length for _, length in ranges)
        for group, ranges in id_ranges.items()
    }
    ids_by_group = {
        group: [_row_id_at_rank(rank, id_ranges[group]) for rank in get_ranks(size)]
        for group, size in group_sizes.items()
    }
    target_ids = sorted(
        {row_id for group_ids in ids_by_group.values() for row_id in group_ids}
    )
    rows_by_id = {
        row["_id"]: row
        for row in partitioned_df.filter(col("_id").isin(target_ids)).collect()
    }
    return {
        group: RankSelection(
            group_sizes[group], [rows_by_id[row_id] for row_id in ids_by_group[group]]
        )
        for group in ids_by_group
    }


def _row_id_at_rank(rank: int, id_ranges: list[tuple[int, int]]) -> int:
    remaining = rank
    for first_id, length in sorted(id_ranges):
        if 1 <= remaining <= length:
            return first_id + remaining - 1
        remaining -= length
    raise ValueError(f"rank {rank} lies outside its group")


def sorts_after(boundary_row: Row, **columns: ColumnOrName) -> Column:
    """Return whether a row sorts after ``boundary_row``. Keyword arguments map its fields to columns, in sort order."""
    return struct(*columns.values()) > struct(
        *[lit(boundary_row[field]) for field in columns]
    )


def exact_percentiles(
    df: DataFrame, value: str, key: str, percents: Sequence[int]
) -> list[float | None]:
    """Compute exact percentiles of the non-null values by linear interpolation. ``key`` is a unique column."""

    def get_fractional_ranks(size: int) -> list[Fraction]:
        return [1 + Fraction(percent * (size - 1), 100) for percent in percents]

    def get_bounding_ranks(size: int) -> list[int]:
        return [
            rank
            for position in get_fractional_ranks(size)
            for rank in (math.floor(position), math.ceil(position))
        ]

    non_null_df = df.filter(col(value).isNotNull())
    value_counts = (
        non_null_df.groupBy(value).count().orderBy(value).take(MAX_COUNTED_VALUES + 1)
    )
    if not value_counts:
        return [None] * len(percents)
    if len(value_counts) <= MAX_COUNTED_VALUES:
        cumulative_counts = list(accumulate(count for _, count in value_counts))
        size = cumulative_counts[-1]
        values = [
            value_counts[bisect_left(cumulative_counts, rank)][value]
            for rank in get_bounding_ranks(size)
        ]
    else:
        size, bounding_rows = find_rows_at_ranks(
            non_null_df, [value, key], get_bounding_ranks
        )[None]
        values = [row[value] for row in bounding_rows]
    bounds = zip(get_fractional_ranks(size), values[::2], values[1::2])
    return [low + float(position % 1) * (high - low) for position, low, high in bounds]


def running_totals(
    df: DataFrame, order_col: str, weights: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<weight>_before``, the cumulative sum of a group's preceding rows, and ``<weight>_total``, the group total.

    ``order_col`` must be unique within each group, as it is for value counts. Groups may be of any size and number.
    """
    group_key = struct(*by) if by else lit(0)
    partitioned_df = materialize(
        df.repartitionByRange(*by, order_col).withColumns(
            {"_slab": spark_partition_id(), "_group": group_key}
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_partitions = group_window.orderBy("_slab").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals_df = partitioned_df.groupBy("_group", "_slab").agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
    # Start each partition of a group with an offset row holding the sum of the preceding partitions.
    offsets_df = partition_totals_df.withColumns(
        {
            weight: zero_if_null(F.sum(weight).over(preceding_partitions))
            for weight in weights
        }
        | {f"{weight}_total": F.sum(weight).over(group_window) for weight in weights}
        | {"_opening": lit(True)}
    )
    with_offsets_df = partitioned_df.unionByName(offsets_df, allowMissingColumns=True)

    partition_window = Window.partitionBy("_slab", "_group").orderBy(
        asc_nulls_last("_opening"), order_col
    )
    preceding_rows = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    totals_df = with_offsets_df.repartitionById(
        parallelism(df.sparkSession), "_slab"
    ).withColumns(
        {f"{weight}_before": F.sum(weight).over(preceding_rows) for weight in weights}
        | {
            f"{weight}_total": first(f"{weight}_total").over(preceding_rows)
            for weight in weights
        }
    )
    return totals_df.filter(col("_opening").isNull()).drop(
        "_group", "_slab", "_opening"
    )


def percentile_from_counts(value: str, weight: str, percent: int) -> Column:
    """Return an aggregate expression for a linearly interpolated percentile over ``running_totals`` of value counts."""
    position = (col(f"{weight}_total") - 1) * percent / 100

    def get_value_at(index: Column) -> Column:
        return F.max(
            when((col(weight) > 0) & (col(f"{weight}_before") <= index), col(value))
        )

    low = get_value_at(floor(position))
    high = get_value_at(ceil(position))
    return low + F.max(position % 1) * (high - low)
