"""Queries that parse, select, deduplicate and store paper metadata."""

from pyspark.sql import DataFrame, SparkSession

from paperloom.operators import metadata, reports
from paperloom.operators.paging import audit_harvests
from paperloom.operators.skew import repartition_small_scan
from paperloom.plans import ingest
from paperloom.sources.feed import ENTRY_FIELDS, parse_pages
from paperloom.sources.storage import materialize, new_scratch_path, run_concurrently
from paperloom.sources.tables import read_table

INGEST_FILTERS = {
    "categories": ("cs.AI", "cs.LG"),
    "start": "2023-01-01",
    "end": "2025-01-01",
}


def _read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "feed_pages"), "page_id")


def read_feed_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw XML pages into valid, typed entries. Malformed pages and entries are quarantined."""
    out_dir = out_dir or new_scratch_path(spark, "feed")
    entries = ingest.read_feed(_read_feed_pages(spark, data_dir), f"{out_dir}/rejects")
    return entries.select("page_id", "entry_no", *ENTRY_FIELDS)


def audit_feed_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed pages, duplicate entries, pagination gaps and the resume offset for each harvest."""
    parsed = parse_pages(_read_feed_pages(spark, data_dir))
    return audit_harvests(materialize(parsed.drop(*set(ENTRY_FIELDS) - {"entry_id"})))


def ingest_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full feed ingest and return the stored, deduplicated papers that match ``INGEST_FILTERS``."""
    papers = ingest.ingest_metadata(
        _read_feed_pages(spark, data_dir),
        out_dir or new_scratch_path(spark, "ingest"),
        **INGEST_FILTERS,
    )
    columns = "paper_id title abstract authors primary_category categories published updated pdf_url".split()
    return papers.select("base_id", *columns, "n_deliveries")


def merge_feed_into_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the harvested papers, upsert the feed entries, and return every stored paper with its merge action."""
    out_dir = out_dir or new_scratch_path(spark, "metadata")
    store, incoming = run_concurrently(
        spark,
        lambda: ingest.MetadataStore.create(
            read_table(spark, data_dir, "paper_entries"), f"{out_dir}/store"
        ),
        lambda: ingest.read_feed(
            _read_feed_pages(spark, data_dir), f"{out_dir}/rejects"
        ),
    )
    actions = store.merge(incoming)
    return (
        store.papers()
        .join(actions, "base_id", "left")
        .selectExpr(
            "base_id",
            "coalesce(action, 'untouched') AS action",
            "paper_id",
            "if(action IS NULL, paper_id, old_paper_id) AS old_paper_id",
            "title",
            "updated",
        )
    )


def select_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the harvested rows to the categories and submission date range in ``INGEST_FILTERS``."""
    selected = metadata.filter_entries(
        read_table(spark, data_dir, "paper_entries"), **INGEST_FILTERS
    )
    return selected.select(
        "entry_id", "title", "primary_category", "published", "harvested_at"
    )


def normalize_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each harvested row to the eleven-column paper schema."""
    return metadata.to_papers(read_table(spark, data_dir, "paper_entries"))


def dedupe_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one current record per paper, with counts of its versions and source rows."""
    columns = "paper_id version title primary_category updated harvested_at".split()
    deduplicated = metadata.deduplicate_with_counts(
        read_table(spark, data_dir, "paper_entries"), columns
    )
    return deduplicated.withColumn("version", deduplicated["version"].cast("int"))


def latest_papers(
    spark: SparkSession, data_dir: str, category: str = "cs.CL", limit: int = 1000
) -> DataFrame:
    """Return a category's most recently submitted papers, as a corpus build would select them."""
    current = metadata.current_entries(read_table(spark, data_dir, "paper_entries"))
    latest = metadata.get_most_recent(
        metadata.filter_entries(current, [category]), limit
    )
    return latest.select("paper_id", "title", "published", "pdf_url")


def latest_papers_per_category(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Return the most recently submitted papers in each category, ranked by recency."""
    current = metadata.current_entries(read_table(spark, data_dir, "paper_entries"))
    ranked = metadata.get_most_recent_per_category(current, limit)
    return ranked.select("category", "rank", "paper_id", "title", "published")


def export_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the harvested rows to JSON Lines and Parquet and read them back. Both round trips are lossless."""
    exports = ingest.export(
        read_table(spark, data_dir, "paper_entries"),
        out_dir or new_scratch_path(spark, "export"),
    )
    json_lines, parquet = (
        df.selectExpr(f"'{file_format}' AS format", "*")
        for file_format, df in exports.items()
    )
    return json_lines.union(parquet)


def category_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count harvested and searchable papers per category and month."""
    return reports.compute_coverage(
        read_table(spark, data_dir, "paper_entries"),
        read_table(spark, data_dir, "passages"),
    )
