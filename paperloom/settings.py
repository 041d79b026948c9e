"""Session settings that control partitioning and batching. None of them affects exact results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Skew threshold: keys with more rows than this are split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.paperloom.hotKeyRows", 50_000)

# Target rows per partition when shuffling a large table of search hits.
TASK_ROWS = Setting("spark.paperloom.taskRows", 200_000)

# Maximum row count for broadcasting a query table.
BROADCAST_QUERIES = Setting("spark.paperloom.broadcastQueries", 4096)

# The number of documents or queries that a task scores at a time.
TILE_ROWS = Setting("spark.paperloom.tileRows", 32_768)

# The number of pages of a very long paper that a task chunks at a time.
BLOCK_PAGES = Setting("spark.paperloom.blockPages", 256)

# Maximum input bytes per micro-batch, so a stream commits incrementally while processing a backlog.
STREAM_BATCH_BYTES = Setting("spark.paperloom.streamBatchBytes", 256 << 30)


def get_parallelism(spark: SparkSession) -> int:
    """Estimate how many tasks can run at once. With dynamic allocation, use at least the shuffle partition count."""
    default_parallelism = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        return default_parallelism
    return max(default_parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
