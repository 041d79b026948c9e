"""Ingest raw feed pages into a paper metadata table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.operators.metadata import (
    get_latest_per_key,
    filter_entries,
    to_papers,
    with_paper_ids,
)
from paperloom.sources.feed import (
    ENTRY_FIELDS,
    FeedFormat,
    to_paper_entries,
    parse_pages,
    rejects,
    filter_valid_entries,
)
from paperloom.sources.files import save_json_lines
from paperloom.sources.storage import materialize, save, run_concurrently
from paperloom.sources.store import Store, TableSpec

# Ordering columns for deduplicating a paper's feed entries. The entry with the greatest values is kept.
FEED_REVISION_COLUMNS = ("version", "updated", "page_id", "entry_no")

STORED_COLUMNS = ("base_id", "paper_id", "version", *ENTRY_FIELDS, "harvested_at")
METADATA_TABLES = {
    "papers": TableSpec(merge=lambda papers: get_latest_per_key(papers, "base_id"))
}


def read_feed(
    pages: DataFrame, rejects_path: str, feed: FeedFormat = FeedFormat()
) -> DataFrame:
    """Parse feed pages and return the valid entries. Rejects are written to ``rejects_path`` with a reason."""
    parsed = materialize(parse_pages(pages, feed))
    save(rejects(parsed), rejects_path)
    return filter_valid_entries(parsed)


def get_latest_feed_entries(feed_entries: DataFrame) -> DataFrame:
    """Return the latest harvested entry for each paper from the output of ``read_feed``."""
    return get_latest_per_key(
        with_paper_ids(to_paper_entries(feed_entries)), "base_id", FEED_REVISION_COLUMNS
    )


def export(df: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write a DataFrame as ``jsonl`` and ``parquet``, and return both saved copies keyed by format."""
    saved_dfs = run_concurrently(
        df.sparkSession,
        lambda: save_json_lines(df, f"{out_dir}/jsonl"),
        lambda: save(df, f"{out_dir}/parquet"),
    )
    return dict(zip(("jsonl", "parquet"), saved_dfs))


def ingest_metadata(
    pages: DataFrame,
    out_dir: str,
    categories: Sequence[str] | None = None,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    feed: FeedFormat = FeedFormat(),
) -> DataFrame:
    """Save each paper's latest entry matching the filters, with its ``n_deliveries``, as Parquet and JSON Lines.

    The ``parquet``, ``jsonl`` and ``rejects`` directories are overwritten, so reruns are idempotent.
    """
    entries = to_paper_entries(read_feed(pages, f"{out_dir}/rejects", feed))
    filtered = with_paper_ids(filter_entries(entries, categories, start, end))
    latest = filtered.groupBy("base_id").agg(
        F.max_by(F.struct(*ENTRY_FIELDS), F.struct(*FEED_REVISION_COLUMNS)).alias(
            "entry"
        ),
        F.expr("count(*) AS n_deliveries"),
    )
    flattened = to_papers(
        latest.select("base_id", "entry.*", "n_deliveries"),
        also=["base_id", "n_deliveries"],
    )
    papers = save(flattened, f"{out_dir}/parquet")
    save_json_lines(papers, f"{out_dir}/jsonl")
    return papers


class MetadataStore:
    """A table of each paper's current entry, stored at ``path``. A merge writes only the changed papers."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = Store(spark, path, METADATA_TABLES)

    @classmethod
    def create(cls, entries: DataFrame, path: str) -> "MetadataStore":
        """Create or overwrite the store with each paper's current entry from the harvested ``entries``."""
        metadata_store = cls(entries.sparkSession, path)
        with metadata_store._store.commit(replace=True) as commit:
            commit.write("papers", with_paper_ids(entries).select(*STORED_COLUMNS))
        return metadata_store

    def papers(self) -> DataFrame:
        return self._store.read("papers")

    def merge(self, feed_entries: DataFrame) -> DataFrame:
        """Upsert the output of ``read_feed``, keeping the highest version and breaking ties by latest ``updated``.

        Returns, per incoming base_id, the ``action`` (inserted, replaced or ignored) and the ``old_paper_id``.
        """
        incoming = get_latest_feed_entries(feed_entries)
        existing = self.papers().selectExpr(
            "base_id", "paper_id AS old_paper_id", "struct(version, updated) AS old"
        )
        action_expr = """CASE WHEN old_paper_id IS NULL THEN 'inserted'
            WHEN struct(version, updated) > old THEN 'replaced' ELSE 'ignored' END AS action"""
        joined = incoming.join(existing, "base_id", "left")
        merge_actions = materialize(
            joined.selectExpr(*STORED_COLUMNS, "old_paper_id", action_expr)
        )
        with self._store.commit() as commit:
            commit.write(
                "papers",
                merge_actions.filter("action != 'ignored'").select(*STORED_COLUMNS),
            )
        return merge_actions.select("base_id", "action", "old_paper_id")
