"""Streaming jobs over feed pages and harvested entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.times import utc_date
from paperloom.operators.metadata import with_paper_ids
from paperloom.operators.skew import repartition_small_scan
from paperloom.plans.ingest import METADATA_TABLES, STORED_COLUMNS
from paperloom.sources.feed import (
    FeedFormat,
    parse_pages,
    rejects,
    filter_valid_entries,
)
from paperloom.sources.storage import staging, run_concurrently
from paperloom.sources.store import TableSpec
from paperloom.streaming.job import StreamJob


def _deduplicate_deliveries(entries: DataFrame) -> DataFrame:
    payload = F.struct(*entries.drop("entry_id", "updated", "n_deliveries").columns)
    return (
        entries.groupBy("entry_id", "updated")
        .agg(
            F.min_by(payload, F.struct("fetched_at", "page_id", "entry_no")).alias(
                "first"
            ),
            F.expr("sum(n_deliveries) AS n_deliveries"),
        )
        .select("entry_id", "updated", "first.*", "n_deliveries")
    )


class FeedIngest(StreamJob):
    """Parses incoming feed pages and keeps the first delivery and a delivery count per (entry_id, updated)."""

    tables = {"entries": TableSpec(merge=_deduplicate_deliveries)}

    def __init__(
        self, spark: SparkSession, path: str, feed_format: FeedFormat = FeedFormat()
    ):
        super().__init__(spark, path)
        self.feed = feed_format

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with staging(self.store.spark) as materialize, self.store.commit(
            version
        ) as commit:
            parsed_df = materialize(
                parse_pages(repartition_small_scan(batch_df, "page_id"), self.feed)
            )
            run_concurrently(
                self.store.spark,
                lambda: commit.write(
                    "entries",
                    filter_valid_entries(parsed_df).selectExpr(
                        "*", "1 AS n_deliveries"
                    ),
                ),
                lambda: commit.write("rejects", rejects(parsed_df)),
            )

    def entries(self) -> DataFrame:
        return self.store.read("entries")

    def rejects(self) -> DataFrame:
        return self.store.read("rejects")


class PaperUpsert(StreamJob):
    """Upserts each paper's current entry. Late, stale and duplicate rows never overwrite a newer one."""

    tables = METADATA_TABLES

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with self.store.commit(version) as commit:
            commit.write("papers", with_paper_ids(batch_df).select(*STORED_COLUMNS))

    def papers(self) -> DataFrame:
        return self.store.read("papers")


def _sum_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (
        F.expr(f"sum({name}) AS {name}") for name in ("n_rows", "n_versions", "n_late")
    )
    return counts.groupBy("day", "category").agg(*sum_exprs)


class HarvestMonitor(StreamJob):
    """Counts deliveries, distinct versions and late deliveries per UTC day of ``updated`` and category."""

    tables = {
        "counts": TableSpec(merge=_sum_counts),
        # Distinct counts are not additive across batches, so track the versions already counted.
        "versions": TableSpec(arrange=lambda df: df.sortWithinPartitions("day")),
    }

    def __init__(self, spark: SparkSession, path: str, late_after_hours: int = 168):
        super().__init__(spark, path)
        self.late_after_hours = late_after_hours

    def apply(self, batch_df: DataFrame, version: int) -> None:
        is_late = f"unix_micros(harvested_at) - unix_micros(updated) > {self.late_after_hours * 3_600_000_000}"
        deliveries_df = batch_df.withColumn("day", utc_date("updated")).selectExpr(
            "day",
            "coalesce(primary_category, 'unknown') AS category",
            "entry_id",
            f"int({is_late}) AS n_late",
        )
        versions_df = deliveries_df.drop("n_late").distinct()
        seen_df = self.store.read(
            "versions",
            only=deliveries_df.select("day").distinct(),
            default=versions_df.schema,
        )
        with self.store.commit(version) as commit:
            new_versions_df = commit.write(
                "versions", versions_df.join(seen_df, seen_df.columns, "left_anti")
            )
            counts_df = deliveries_df.selectExpr(
                "day", "category", "1 AS n_rows", "0 AS n_versions", "n_late"
            )
            commit.write(
                "counts",
                counts_df.union(
                    new_versions_df.selectExpr("day", "category", "0", "1", "0")
                ),
            )

    def counts(self) -> DataFrame:
        return self.store.read("counts")
