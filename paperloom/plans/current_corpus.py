"""A corpus that is updated incrementally from new harvests, without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from paperloom.operators.metadata import (
    REVISION_COLUMNS,
    current_entries,
    get_latest_per_key,
    to_papers,
    with_base_id_and_version,
)
from paperloom.plans.cache import PaperCache
from paperloom.plans.corpus import Tools, process_papers
from paperloom.sources.storage import staging, run_concurrently
from paperloom.sources.store import Store, TableSpec

# Papers and chunks use different delete keys, so a paper's row can be replaced without deleting its chunks.
_TABLES = {
    "papers": TableSpec(removed_by="entry_id"),
    "chunks": TableSpec(removed_by="paper_id"),
    "errors": TableSpec(removed_by="paper_id"),
    "outcomes": TableSpec(removed_by="paper_id"),
    "revisions": TableSpec(
        merge=lambda revisions: get_latest_per_key(revisions, "base_id")
    ),
}


class CurrentCorpus:
    """The ``papers`` and ``chunks`` of every paper's current version, stored at ``path`` with their cache."""

    def __init__(self, spark: SparkSession, path: str, components: Tools):
        self._store = Store(spark, path, _TABLES)
        self._cache = PaperCache(spark, f"{path}/cache")
        self._tools = components

    def papers(self) -> DataFrame:
        return self._store.read("papers").drop("renewed")

    def chunks(self) -> DataFrame:
        return self._store.read("chunks")

    def errors(self) -> DataFrame:
        """Return the latest unresolved error for each paper version, with the stage that failed."""
        return self._store.read("errors")

    def update(self, entries: DataFrame) -> None:
        """Upsert harvested entries in one atomic commit, so an interrupted update changes no table.

        New papers and versions are downloaded, extracted and chunked, and previous failures are retried.
        Versions already stored get a metadata-only update. A superseded version is deleted even if its
        successor fails. Entries older than the latest revision seen are ignored.
        """
        with staging(self._store.spark) as persist, self._store.commit() as commit:
            changes = persist(self._changes(entries))
            # Invalidate the cache for failed papers whose URL changed, as the new URL may serve a readable document.
            self._cache.forget(
                changes.filter(
                    "old_paper_id IS NULL AND version = seen.version AND pdf_url != seen_url"
                )
            )
            metadata_updates = changes.filter("paper_id = old_paper_id")
            new_entries = changes.filter("NOT paper_id <=> old_paper_id")

            def write_table(name: str, df: DataFrame) -> DataFrame:
                if name != "papers":
                    return commit.write(name, df)
                existing = self._store.read(
                    "papers",
                    only=metadata_updates.select("paper_id"),
                    default=df.schema,
                )
                texts = existing.select("paper_id", "raw_text", "page_lengths")
                updated = to_papers(metadata_updates, self._tools.source).join(
                    texts, "paper_id"
                )
                upserts = df.selectExpr("*", "false AS renewed").unionByName(
                    updated.selectExpr("*", "true AS renewed")
                )
                return commit.write(name, upserts).filter("NOT renewed")

            delete_keys_expr = "explode(array(old_entry_id, nullif(old_paper_id, paper_id), nullif(paper_id, old_paper_id)))"
            run_concurrently(
                self._store.spark,
                lambda: process_papers(
                    new_entries, self._tools, self._cache, persist, write_table
                ),
                lambda: commit.remove(
                    changes.selectExpr(f"{delete_keys_expr} AS key").dropna()
                ),
                lambda: commit.write(
                    "revisions", changes.select("base_id", "pdf_url", *REVISION_COLUMNS)
                ),
            )

    def _changes(self, entries: DataFrame) -> DataFrame:
        """Return the current entries that are new, updated or need a retry, with the IDs of any stored version."""
        current = current_entries(entries)
        revision_expr = f"struct({', '.join(REVISION_COLUMNS)})"
        revisions = self._store.read("revisions", default=current.schema)
        seen_revisions = revisions.selectExpr(
            "base_id", f"{revision_expr} AS seen", "pdf_url AS seen_url"
        )
        existing = with_base_id_and_version(
            self._store.read("papers", default="paper_id string, entry_id string")
        )
        old_ids = existing.selectExpr(
            "base_id", "paper_id AS old_paper_id", "entry_id AS old_entry_id"
        )
        joined = current.join(seen_revisions, "base_id", "left").join(
            old_ids, "base_id", "left"
        )
        return joined.filter(
            f"seen IS NULL OR {revision_expr} > seen OR {revision_expr} = seen AND old_paper_id IS NULL"
        )
