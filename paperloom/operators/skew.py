"""Handling data skew with repartitioning, hot key detection and salted joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.settings import HOT_KEY_ROWS, TASK_ROWS, get_parallelism

# Only the most frequent keys are salted, which bounds the broadcast size. Any other key holds less than
# 1 / MAX_HOT_KEYS of the rows and is left unsalted.
MAX_HOT_KEYS = 10_000
MAX_SPLITS = 10_000


def repartition_small_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small table across all cores before expensive work. Larger tables are not shuffled.

    Use on table scans only: getting the partition count of a more complex plan would execute its shuffles.
    """
    n_cores = get_parallelism(scan.sparkSession)
    return (
        scan.repartition(n_cores, *keys)
        if scan.rdd.getNumPartitions() <= n_cores
        else scan
    )


def estimate_num_tasks(df: DataFrame, weight: int = 1) -> int:
    """Count the rows and estimate how many tasks are needed to sort and group each partition in memory.

    ``weight`` is the relative cost of one row.
    """
    return math.ceil(df.count() * weight / TASK_ROWS.get(df.sparkSession))


def repartition_by_key(df: DataFrame, n_tasks: int, *keys: str) -> DataFrame:
    """Repartition by key into at least ``n_tasks`` partitions. Return ``df`` unchanged if one task is enough.

    Spark sizes partitions by compressed bytes, which underestimates the cost of millions of narrow rows.
    """
    return (
        df.repartition(max(n_tasks, get_parallelism(df.sparkSession)), *keys)
        if n_tasks > 1
        else df
    )


@dataclass(frozen=True)
class HotKeys:
    """The values of a key column that have too many rows for one task. Falsy if there are none."""

    key: str
    splits: DataFrame | None = None

    @classmethod
    def find(cls, df: DataFrame, key: str, weight: int | str = 1) -> "HotKeys":
        """Detect hot keys by counting rows per key in one pass. ``weight`` is a row's cost, as a number or a column."""
        spark = df.sparkSession
        threshold = HOT_KEY_ROWS.get(spark)
        hot_keys = (
            df.groupBy(key)
            .agg(F.expr(f"sum({weight}) AS n_rows"))
            .filter(f"n_rows > {threshold}")
            .orderBy(F.desc("n_rows"))
            .limit(MAX_HOT_KEYS)
            .selectExpr(
                f"{key} AS _hot_key",
                f"int(least(ceil(n_rows / {threshold}), {MAX_SPLITS})) AS _splits",
            )
            .toArrow()
        )
        return cls(
            key,
            F.broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None,
        )

    def __bool__(self) -> bool:
        return self.splits is not None

    def cold_rows(self, df: DataFrame) -> DataFrame:
        return self._match(df, "left_anti") if self else df

    def hot_rows(self, df: DataFrame) -> DataFrame:
        return self._match(df, "left_semi") if self else df.limit(0)

    def join(
        self,
        skewed: DataFrame,
        other: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] = (),
        n_tasks: int = 1,
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join on the key, spreading each hot key across tasks.

        Hot rows of ``skewed`` are salted with a hash of ``spread_by`` (all columns by default), and matching
        rows of ``other`` are replicated for each salt value. ``n_tasks`` is passed to ``repartition_by_key``.
        """
        if not self:
            return repartition_by_key(skewed, n_tasks, self.key).join(
                repartition_by_key(other, n_tasks, self.key), self.key, how
            )
        salt = F.pmod(
            F.hash(*(spread_by or skewed.columns)), F.expr("coalesce(_splits, 1)")
        )
        all_salts = F.expr("explode(sequence(0, coalesce(_splits, 1) - 1))")
        left = (
            self._match(skewed, "left")
            .withColumn("_share", salt)
            .drop("_hot_key", "_splits")
        )
        right = (
            self._match(other, "left")
            .withColumn("_share", all_salts)
            .drop("_hot_key", "_splits")
        )
        join_keys = [self.key, "_share"]
        return (
            repartition_by_key(left, n_tasks, *join_keys)
            .join(repartition_by_key(right, n_tasks, *join_keys), join_keys, how)
            .drop("_share")
        )

    def with_share(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add the salt column ``_share``: a hash bucket of ``spread_by`` for hot keys, and 0 otherwise."""
        salt = F.expr(f"pmod(hash({spread_by}), coalesce(_splits, 1))")
        return (
            self._match(df, "left")
            .withColumn("_share", salt)
            .drop("_hot_key", "_splits")
        )

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self.splits, F.expr(f"{self.key} <=> _hot_key"), how)
