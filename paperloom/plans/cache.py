"""A cache of documents and extracted texts that makes corpus builds resumable."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from paperloom.functions.text import decode_utf8
from paperloom.models.extractors import Extractor
from paperloom.operators.cache_files import DOCUMENTS, TEXTS, match_files
from paperloom.operators.documents import download, extract, join_pages
from paperloom.sources.files import read_cache_folder
from paperloom.sources.hosts import Host
from paperloom.sources.store import Store, TableSpec

_SCHEMAS = {
    "documents": "paper_id string, content binary, imported boolean",
    "texts": "paper_id string, raw_text string, page_lengths array<int>",
    "undecodable_texts": "paper_id string",
}


class PaperCache:
    """The ``documents`` and ``texts`` tables at ``path``, both keyed by paper_id.

    Only successful results are cached, in atomic commits, so no paper is duplicated or partially written.
    Failures are logged separately in ``failed_downloads`` and ``failed_extractions``. Enable
    ``compact`` if the cache receives many small appends, for example from a stream.
    """

    def __init__(self, spark: SparkSession, path: str, compact: bool = False):
        self._store = Store(
            spark,
            path,
            dict.fromkeys(_SCHEMAS, TableSpec(removed_by="paper_id")),
            compact,
        )

    def documents(self) -> DataFrame:
        return self._read("documents").select("paper_id", "content", "imported")

    def texts(self) -> DataFrame:
        return self._read("texts").select("paper_id", "raw_text", "page_lengths")

    def undecodable_texts(self) -> DataFrame:
        """Return papers whose imported text is not valid UTF-8. Builds report them instead of guessing the encoding."""
        return self._read("undecodable_texts").select("paper_id")

    def import_documents(self, files: DataFrame | str, entries: DataFrame) -> None:
        """Import documents that match exactly one paper, from a cache directory or a DataFrame of its files."""
        new_files = self._not_in(
            "documents",
            match_files(self._files(files), entries, DOCUMENTS).dropna(
                subset="paper_id"
            ),
        )
        with self._store.commit() as commit:
            commit.write(
                "documents",
                new_files.selectExpr("paper_id", "content", "true AS imported"),
            )

    def import_texts(self, files: DataFrame | str, entries: DataFrame) -> None:
        """Import text files verbatim, matching them to papers as in ``import_documents``."""
        new_files = self._not_in(
            "texts",
            match_files(self._files(files), entries, TEXTS).dropna(subset="paper_id"),
        )
        decoded = new_files.withColumn("raw_text", decode_utf8("content"))
        texts = decoded.selectExpr(
            "paper_id", "raw_text", "CAST(NULL AS array<int>) AS page_lengths"
        )
        with self._store.commit() as commit:
            commit.write_split(
                texts, "raw_text IS NOT NULL", "texts", "undecodable_texts"
            )

    def download_missing(self, papers: DataFrame, host: Host) -> DataFrame:
        """Download the distinct papers that have no cached document and return the persisted ``download`` results.

        Large inputs are processed in batches with one commit each, so an interrupted run loses at most
        one batch. ``papers`` is read several times and should be materialized.
        """
        missing = self._not_in("documents", papers).selectExpr("*", "false AS imported")
        n_batches = (
            max(1, math.ceil(missing.count() / host.wave_size)) if host.wave_size else 1
        )
        results = []
        for batch_index in range(n_batches):
            downloads = download(
                missing.filter(
                    f"pmod(xxhash64(paper_id), {n_batches}) = {batch_index}"
                ),
                host,
            )
            with self._store.commit() as commit:
                results += commit.write_split(
                    downloads, "ok", "documents", "failed_downloads"
                )
        return reduce(DataFrame.union, results).drop("imported")

    def extract_missing(
        self, documents: DataFrame, extractor: Extractor
    ) -> tuple[DataFrame, DataFrame]:
        """Extract and cache text from ``(paper_id, content)`` rows, returning the new texts and the failures.

        The input papers must not already have cached text.
        """
        with self._store.commit() as commit:
            extracted = join_pages(extract(documents, extractor))
            added, failed = commit.write_split(
                extracted, "error_class IS NULL", "texts", "failed_extractions"
            )
        return added.select("paper_id", "raw_text", "page_lengths"), failed

    def forget(self, papers: DataFrame) -> None:
        """Evict the documents and texts of these papers so that they are downloaded again."""
        if not papers.isEmpty():
            with self._store.commit() as commit:
                commit.remove(papers.select("paper_id"))

    def _read(self, table_name: str) -> DataFrame:
        return self._store.read(table_name, default=_SCHEMAS[table_name])

    def _not_in(self, table_name: str, df: DataFrame) -> DataFrame:
        return df.join(
            self._read(table_name).select("paper_id"), "paper_id", "left_anti"
        )

    def _files(self, files: DataFrame | str) -> DataFrame:
        return (
            read_cache_folder(self._store.spark, files)
            if isinstance(files, str)
            else files
        )
