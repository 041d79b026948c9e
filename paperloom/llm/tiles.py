"""Pairwise comparison of rows within each hash bucket, tiled to bound task size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.llm.joins import join_key_counts
from paperloom.llm.scratch import Workspace

# Takes a tile's rows and two arrays of row indices. Must compare every pair where left < right.
PairComparator = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def compare_in_buckets(
    df: DataFrame,
    comparator: PairComparator,
    schema: str,
    block_rows: int,
    scratch: Workspace,
) -> DataFrame:
    """Apply ``comparator`` exactly once to each pair of rows in the same ``bucket``.

    Pairs are never materialized as Spark rows. A bucket with more than ``block_rows`` rows is hash-partitioned
    into blocks by ``node``, and each pair of blocks forms its own tile. This spreads skewed buckets across the
    cluster without missing any pairs.
    """
    bucket_counts = df.groupBy("bucket").agg(F.count("*").alias("n_rows"))
    skewed_buckets = scratch.keep(bucket_counts.filter(F.col("n_rows") > block_rows))
    n_blocks = F.coalesce(F.ceil(F.col("n_rows") / block_rows), F.lit(1)).cast("int")
    tiled = (
        join_key_counts(df, skewed_buckets, "bucket")
        .withColumn("share", F.pmod(F.hash("node"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {
                "first_share": F.least("share", "other"),
                "second_share": F.greatest("share", "other"),
            }
        )
        .drop("n_rows", "other")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("share")
        block_ids = tile["share"].to_numpy()
        left, right = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("first_share", "second_share")
        )
        return comparator(tile, left, right)

    return tiled.groupBy("bucket", "first_share", "second_share").applyInArrow(
        compare_tile, schema
    )
