"""Helpers for writing tables and managing scratch storage shared by all executors."""

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Writes a DataFrame to storage and returns the materialized copy.
Materializer = Callable[[DataFrame], DataFrame]

# By default, Parquet may buffer thousands of rows between size checks, too many when rows hold whole documents.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 64,
}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def read_file(spark: SparkSession, path: str, max_bytes: int = 64 << 20) -> bytes:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} has more than {max_bytes} bytes")
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then uses ``$PAPERLOOM_LOCAL_SCRATCH``, or its warehouse.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return (
        root
        or os.environ.get("PAPERLOOM_LOCAL_SCRATCH")
        or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{get_shared_root(spark)}/paperloom/{prefix}-{uuid.uuid4().hex}"


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back, preserving the schema even if it is empty."""
    _get_overwrite_writer(rows).parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a ``save`` to this path has completed."""
    file_system, success_marker = resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    return file_system.exists(success_marker)


def table_path(folder: str, name: str) -> str:
    """Return the partition directory that ``save_split`` writes the named table to."""
    return f"{folder}/table={name}"


def save_split(
    rows: DataFrame, condition: str, folder: str, true_table: str, false_table: str
) -> list[DataFrame]:
    """Overwrite ``folder`` with two tables split on ``condition`` in a single pass, and read both back.

    This separates the successes of an expensive step from its failures without recomputing it or
    copying its output.
    """
    labelled = rows.selectExpr(
        "*", f"if({condition}, '{true_table}', '{false_table}') AS table"
    )
    _get_overwrite_writer(labelled).options(**_LARGE_ROW_WRITE_OPTIONS).partitionBy(
        "table"
    ).parquet(folder)
    paths = [table_path(folder, name) for name in (true_table, false_table)]
    for path in paths:
        file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
        file_system.mkdirs(hadoop_path)
    return [rows.sparkSession.read.schema(rows.schema).parquet(path) for path in paths]


def _get_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once by writing it to shared scratch storage and reading it back.

    The copy survives executor loss, and Spark plans joins with its actual size instead of an estimate.
    """
    return save(rows, new_scratch_path(rows.sparkSession, "step"))


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared scratch root and delete it on exit."""
    folder = new_scratch_path(spark, "staging")
    try:
        yield folder
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``Materializer`` whose output is deleted on exit, for jobs that save their results elsewhere."""
    with staging_folder(spark) as folder:
        yield lambda rows: save(rows, f"{folder}/{uuid.uuid4().hex}")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
