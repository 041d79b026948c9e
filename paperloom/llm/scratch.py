"""Intermediate tables written to shared storage so that they survive executor loss."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paperloom.sources.storage import save, staging_folder

# A step's shuffle files are never read after it is materialized, so cleanup limits disk usage to one step's files.
# Small Arrow batches limit the memory that Python workers use on top of the executor heap.
_SCRATCH_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@dataclass(frozen=True)
class Workspace:
    folder: str

    def keep(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize the DataFrame. The result is valid until the workspace is closed."""
        return save(df, f"{self.folder}/{uuid.uuid4().hex}", partition_by)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Provide scratch space for one operator. Any data its result depends on must be stored with ``materialize``."""
    original_conf = {name: spark.conf.get(name) for name in _SCRATCH_SPARK_CONF}
    for name, value in _SCRATCH_SPARK_CONF.items():
        spark.conf.set(name, value)
    try:
        with staging_folder(spark) as folder:
            yield Workspace(folder)
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class BucketSpec:
    """A bucketed, sorted Parquet layout that lets Spark join and group by ``keys`` without a shuffle."""

    count: int
    keys: tuple[str, ...]

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Overwrite the table at ``path`` and read it back. Each task writes one file per bucket it has rows for."""
        with _temp_table_name(df.sparkSession) as table_name:
            writer = df.write.bucketBy(self.count, *self.keys).sortBy(*self.keys)
            writer.saveAsTable(
                table_name, format="parquet", mode="overwrite", path=path
            )
            return df.sparkSession.table(table_name)

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        keys = ", ".join(self.keys)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema}) USING parquet
                CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS LOCATION '{location}'"""
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping the table is safe because a DataFrame
    retains that metadata and an external table's files are not deleted.
    """
    table_name = f"paperloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
