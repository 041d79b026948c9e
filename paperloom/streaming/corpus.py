"""Streaming jobs that build a corpus incrementally."""

from pyspark.sql import DataFrame

from paperloom.operators.metadata import get_latest_per_key
from paperloom.operators.pages import assemble_complete, latest_pages
from paperloom.plans.cache import PaperCache
from paperloom.plans.corpus import (
    Tools,
    get_resolved_papers,
    look_up_requests,
    process_papers,
    get_unknown_id_errors,
)
from paperloom.sources.storage import staging
from paperloom.sources.store import TableSpec
from paperloom.streaming.job import StreamJob


class CorpusAppend(StreamJob):
    """Consumes lines of requested IDs and appends each new paper to the ``Corpus`` tables.

    A failed paper is retried when it is requested again; the new result replaces its error.
    """

    tables = {
        "outcomes": TableSpec(removed_by="paper_id"),
        "errors": TableSpec(removed_by="paper_id"),
    }

    def __init__(
        self, path: str, entries: DataFrame, components: Tools, cache_dir: str
    ):
        super().__init__(entries.sparkSession, path)
        self.entries, self.tools = entries, components
        self.cache = PaperCache(entries.sparkSession, cache_dir, compact=True)

    def apply(self, batch: DataFrame, version: int) -> None:
        existing_papers, previous_errors = (
            self.store.read(name, default="paper_id string")
            for name in ("papers", "errors")
        )
        with staging(self.store.spark) as materialize, self.store.commit(
            version
        ) as commit:
            requests = look_up_requests(batch, self.entries, materialize)
            new_papers = get_resolved_papers(requests).join(
                existing_papers, "paper_id", "left_anti"
            )
            process_papers(
                new_papers,
                self.tools,
                self.cache,
                materialize,
                commit.write,
                get_unknown_id_errors(requests),
            )
            if version:
                requested_ids = requests.selectExpr(
                    "coalesce(paper_id, request) AS paper_id"
                )
                commit.remove(
                    requested_ids.join(previous_errors, "paper_id", "left_semi")
                )

    def outcomes(self) -> DataFrame:
        return self.store.read("outcomes")


class TextAssembly(StreamJob):
    """Accumulates pages arriving in any order and publishes a paper's text while all of its pages are present."""

    tables = {
        "pages": TableSpec(
            merge=latest_pages,
            arrange=lambda pages: pages.sortWithinPartitions("paper_id"),
        ),
        "texts": TableSpec(
            merge=lambda texts: get_latest_per_key(texts, "paper_id", ["assembled_in"])
        ),
    }

    def apply(self, batch: DataFrame, version: int) -> None:
        with self.store.commit(version) as commit:
            batch_pages = commit.write("pages", batch)
            # Read stored pages only for previously seen papers, which are tracked in an ID-only table.
            batch_ids = commit.write(
                "arrivals", batch_pages.select("paper_id").distinct()
            )
            seen_ids = batch_ids.join(
                self.store.read("arrivals", default=batch_ids.schema),
                "paper_id",
                "left_semi",
            )
            existing_pages = self.store.read(
                "pages", only=seen_ids, default=batch_pages.schema
            )
            texts = assemble_complete(
                latest_pages(batch_pages.unionByName(existing_pages))
            )
            commit.write("texts", texts.selectExpr("*", f"{version}L AS assembled_in"))

    def texts(self) -> DataFrame:
        return self.store.read("texts").drop("assembled_in")
