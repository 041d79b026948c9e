"""Remove lines shared by many documents, using only built-in DataFrame operations.

Line hashes are stored in levelled sorted runs, as in a log-structured merge tree (O'Neil et al. 1996).
A run is a bucketed, sorted Parquet table, so merging with it shuffles only the new batch.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.llm.columns import WHITE_SPACE, let, hash_128
from paperloom.llm.joins import ROW_KEY, apply_findings, row_key, salted_join
from paperloom.llm.scratch import BucketSpec, get_shuffle_partitions, workspace
from paperloom.sources.storage import empty_table, resolve_hadoop_path, materialize

_HASH_COLUMNS = ("high", "low")
_RUN_SCHEMA = "high long, low long, n_documents long"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    batches: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines whose deduplication key appears in at least ``min_documents`` documents.

    Text is split on line feeds. The key is the line with whitespace trimmed and A-Z lowercased; lines
    with an empty key are kept. Adds ``n_lines`` (the count before removal) and ``n_dropped``. The input is
    loaded into a new ``LineCountStore`` in ``batches`` batches; the batch count does not affect the result.

    Null or empty text counts as one empty line and is left unchanged. Rows with the same id (including
    null) and text count as one document, but all are returned. Empty input returns no rows.
    """
    with workspace(documents.sparkSession) as scratch:
        store = LineCountStore(
            documents.sparkSession, f"{scratch.folder}/runs", min_documents
        )
        lines = scratch.keep(_hash_lines(documents, id_column, text_column))
        batched_lines = lines.withColumn(
            "batch", F.pmod(F.hash(*ROW_KEY), F.lit(batches))
        )
        counts = scratch.keep(_count_documents(batched_lines, "batch"), ["batch"])
        for batch_id in range(batches):
            store.add_counts(
                counts.filter(F.col("batch") == batch_id).drop("batch"), batch_id
            )
        return _remove_lines(documents, lines, store.common(), id_column, text_column)


class Run(NamedTuple):
    """A sorted run of document counts for batches ``first`` (inclusive) to ``stop`` (exclusive)."""

    level: int
    first: int
    stop: int
    buckets: int

    @property
    def name(self) -> str:
        return "-".join(map(str, ["run", *self]))


class LineCountStore:
    """Incremental document counts per line hash, persisted in ``folder`` for later jobs.

    Every ``fanout`` runs at one level are compacted into one run at the next, so the number of active runs
    grows logarithmically with the batch count. Runs are never modified or deleted, and incomplete runs are
    ignored. A folder supports one writer at a time and must always use the same ``min_documents``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_documents: int = 10, fanout: int = 4
    ):
        if min_documents < 1 or fanout < 2:
            raise ValueError("min_documents must be at least 1 and fanout at least 2")
        self.spark = spark
        self.folder = folder
        self.min_documents = min_documents
        self.fanout = fanout

    def add(
        self,
        documents: DataFrame,
        batch_id: int,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        """Add counts for a batch of new documents. Batch ids start at 0; replaying a batch is idempotent."""
        self.add_counts(
            _count_documents(_hash_lines(documents, id_column, text_column)), batch_id
        )

    def strip(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Remove common lines as in ``drop_common_lines``, using counts from the batches added so far."""
        with workspace(self.spark) as scratch:
            lines = scratch.keep(_hash_lines(documents, id_column, text_column))
            return _remove_lines(
                documents, lines, self.common(), id_column, text_column
            )

    def add_counts(self, counts: DataFrame, batch_id: int) -> None:
        """Write a batch's counts as a run, after a sort-merge anti join drops hashes already common in any run."""
        runs = self.runs()
        next_batch_id = runs[-1].stop if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(f"Batch {next_batch_id} must come before batch {batch_id}")
        if batch_id == next_batch_id:
            for run in runs:
                common_hashes = self._read(run).filter(
                    F.col("n_documents") >= self.min_documents
                )
                counts = counts.join(
                    common_hashes.hint("merge"), list(_HASH_COLUMNS), "left_anti"
                )
            n_buckets = runs[-1].buckets if runs else get_shuffle_partitions(self.spark)
            runs.append(self._write(counts, Run(0, batch_id, batch_id + 1, n_buckets)))
        while (
            len(tail := runs[-self.fanout :]) == self.fanout
            and tail[0].level == tail[-1].level
        ):
            compacted_run = Run(
                tail[0].level + 1, tail[0].first, tail[-1].stop, tail[0].buckets
            )
            runs[-self.fanout :] = [self._write(self._merge(tail), compacted_run)]

    def common(self) -> DataFrame:
        """Return the hashes of lines that appear in at least ``min_documents`` documents."""
        return (
            self._merge(self.runs())
            .filter(F.col("n_documents") >= self.min_documents)
            .select(*_HASH_COLUMNS)
        )

    def runs(self) -> list[Run]:
        """Return the committed runs not superseded by compaction, oldest first."""
        file_system, pattern = resolve_hadoop_path(
            self.spark, f"{self.folder}/run-*/_SUCCESS"
        )
        names = [
            marker.getPath().getParent().getName()
            for marker in file_system.globStatus(pattern) or []
        ]
        committed_runs = [Run(*map(int, name.split("-")[1:])) for name in names]
        active_runs = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.stop)):
            if not active_runs or run.first == active_runs[-1].stop:
                active_runs.append(run)
        return active_runs

    def _merge(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return empty_table(self.spark, _RUN_SCHEMA)
        return (
            self._read(*runs)
            .groupBy(*_HASH_COLUMNS)
            .agg(F.sum("n_documents").alias("n_documents"))
        )

    def _read(self, *runs: Run) -> DataFrame:
        """Read runs in one scan. In Spark 4.1, grouping a union of bucketed scans can fail to merge equal keys."""
        pattern = f"{self.folder}/{{{','.join(run.name for run in runs)}}}"
        return BucketSpec(runs[0].buckets, _HASH_COLUMNS).read(
            self.spark, pattern, _RUN_SCHEMA
        )

    def _write(self, counts: DataFrame, run: Run) -> Run:
        BucketSpec(run.buckets, _HASH_COLUMNS).write(
            counts.repartition(run.buckets, *_HASH_COLUMNS), f"{self.folder}/{run.name}"
        )
        return run


def _split_lines(text_column: str) -> Column:
    return F.split(F.coalesce(text_column, F.lit("")), "\n")


def _hash_lines(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = documents.select(
        *row_key(id_column, text_column), F.col(text_column).alias("text")
    )
    lines = texts.select(
        *ROW_KEY, F.posexplode(_split_lines("text")).alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    # On ASCII input, lower() is equivalent to translate() and many times faster.
    is_ascii = F.octet_length("line") == F.length("line")
    key = F.when(is_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    keyed_lines = lines.filter(F.col("line").rlike(f"[^{WHITE_SPACE}]")).withColumn(
        "key", key
    )
    return keyed_lines.select(*ROW_KEY, "line_no", *hash_128("key"))


def _count_documents(lines: DataFrame, *group_by: str) -> DataFrame:
    return (
        lines.drop("line_no")
        .distinct()
        .groupBy(*group_by, *_HASH_COLUMNS)
        .agg(F.count("*").alias("n_documents"))
    )


def _remove_lines(
    documents: DataFrame,
    lines: DataFrame,
    common_hashes: DataFrame,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Remove lines by hash and line number. Text is shuffled only once, to join with the line numbers to drop."""
    lines_to_drop = salted_join(lines, common_hashes, _HASH_COLUMNS, "left_semi")
    findings = materialize(
        lines_to_drop.groupBy(*ROW_KEY).agg(F.collect_set("line_no").alias("finding"))
    )

    def drop_lines(drop_indices: Column) -> Column:
        def build_result(text_lines: Column) -> Column:
            keep_indices = F.array_except(
                F.sequence(F.lit(0), F.size(text_lines) - 1), drop_indices
            )
            cleaned_text = F.array_join(
                F.transform(keep_indices, lambda line_no: text_lines[line_no]), "\n"
            )
            return F.struct(
                F.coalesce(cleaned_text, text_column).alias(text_column),
                F.size(text_lines).cast("long").alias("n_lines"),
                F.coalesce(F.array_size(drop_indices), F.lit(0))
                .cast("long")
                .alias("n_dropped"),
            )

        return let(_split_lines(text_column), build_result)

    return apply_findings(
        documents, row_key(id_column, text_column), findings, drop_lines
    )
