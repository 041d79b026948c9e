"""Ranking rows within groups without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperloom.functions.scores import to_millionths
from paperloom.settings import get_parallelism
from paperloom.sources.storage import materialize

Order = Sequence[Column | str]

# Spark's default window group limit threshold. Up to this k, each task keeps only k rows per group before the shuffle.
_MAX_GROUP_LIMIT = 1000


def top_k(
    df: DataFrame, by: Sequence[str], order: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top k rows of each group, ranked from 1. Each task emits at most k rows per group."""

    def limit_per_group(candidates: DataFrame, partition_cols: Order) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")

    if k > _MAX_GROUP_LIMIT:
        df = limit_per_group(
            df,
            [
                *by,
                F.pmod(
                    F.xxhash64(*df.columns), F.lit(get_parallelism(df.sparkSession))
                ),
            ],
        )
    return limit_per_group(df, by)


def first_per_group(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, by, order, 1, "_place").drop("_place")


def top_k_by_score(
    df: DataFrame, k: int, by: Sequence[str] = ("query_id",), tiebreaker: str = "id"
) -> DataFrame:
    """Return each group's top k rows by ``score`` at six decimal places, then by the ``tiebreaker`` column."""
    # Add the sort key as a column so it is computed once per row instead of once per comparison.
    with_sort_key = df.withColumn("_level", to_millionths("score"))
    return top_k(with_sort_key, by, [F.desc("_level"), tiebreaker], k).drop("_level")


def with_distributed_rank(
    df: DataFrame, by: Sequence[str], order: Order, n_tasks: int = 1
) -> DataFrame:
    """Add a per-group ``rank`` to every row, for groups that are too large for a window function.

    Rows are range-partitioned into at least ``n_tasks`` partitions and sorted. A row's rank is its position
    within its group and partition, plus the group's row count in all preceding partitions. The sorted rows
    are materialized because range boundaries are sampled and could change on recomputation.
    """
    sorted_df = materialize(
        df.repartitionByRange(
            max(n_tasks, get_parallelism(df.sparkSession)), *by, *order
        )
        .sortWithinPartitions(*by, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sorted_df.groupBy(*by, "_range")
        .agg(F.expr("min(_serial) AS _first"), F.expr("count(*) AS _size"))
        .withColumn("_before", F.sum("_size").over(preceding_window))
    )
    return sorted_df.join(offsets, [*by, "_range"]).selectExpr(
        *df.columns, "int(coalesce(_before, 0) + _serial - _first + 1) AS rank"
    )
