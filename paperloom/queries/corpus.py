"""Queries that download, cache and extract documents and build corpora from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.text import decode_utf8, is_blank
from paperloom.functions.times import utc_timestamp_literal
from paperloom.models.extractors import Extractor, form_feed_pages
from paperloom.operators import documents, reports
from paperloom.operators.cache_files import DOCUMENTS, TEXTS, match_files, plan_jobs
from paperloom.operators.metadata import (
    PAPER_COLUMNS,
    get_latest_entries,
    with_base_id_and_version,
)
from paperloom.plans.cache import PaperCache
from paperloom.plans.corpus import (
    Tools,
    build_corpus,
    save_extracted_corpus,
    extract_and_quarantine,
)
from paperloom.plans.current_corpus import CurrentCorpus
from paperloom.queries.inputs import load_recorded_host
from paperloom.sources.files import read_cache_folder
from paperloom.sources.hosts import Host
from paperloom.sources.storage import (
    materialize,
    new_scratch_path,
    save_split,
    run_concurrently,
)
from paperloom.sources.tables import read_table

_FINGERPRINT_EXPRS = (
    "bigint(length(content)) AS n_bytes",
    "sha2(content, 256) AS sha256",
)


def _read_cache_files(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    return (
        read_cache_folder(spark, folder)
        if folder
        else read_table(spark, data_dir, "cache_files")
    )


def build_corpus_by_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: str = "cs.CL",
    limit: int = 1000,
) -> DataFrame:
    """Build a corpus of a category's latest papers and return each saved paper with its text and chunk count."""
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    entries = read_table(spark, data_dir, "paper_entries")
    components = Tools(load_recorded_host(spark, data_dir))
    corpus = build_corpus(
        entries, components, f"{out_dir}/cache", out_dir, category, limit
    )
    return corpus.papers.join(corpus.outcomes, "paper_id").select(
        *PAPER_COLUMNS, "raw_text", "n_chunks"
    )


def resume_corpus_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted build of all papers from its cache folder and report the work each paper required."""
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    entries = read_table(spark, data_dir, "paper_entries")
    files = read_table(spark, data_dir, "cache_files")
    cache = PaperCache(spark, f"{out_dir}/cache")
    cache.import_documents(files, entries)
    cache.import_texts(files, entries)
    corpus = build_corpus(
        entries, Tools(load_recorded_host(spark, data_dir)), f"{out_dir}/cache", out_dir
    )
    return corpus.outcomes.join(corpus.papers, "paper_id", "left").select(
        "paper_id", "needed_fetch", "outcome", "text_from", "raw_text", "n_chunks"
    )


def update_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    built_at: str = "2024-07-01",
) -> DataFrame:
    """Load the papers harvested before ``built_at``, update with all entries, and report the action per paper."""
    entries = read_table(spark, data_dir, "paper_entries")
    corpus = CurrentCorpus(
        spark,
        out_dir or new_scratch_path(spark, "corpus"),
        Tools(load_recorded_host(spark, data_dir)),
    )
    corpus.update(
        entries.filter(F.col("harvested_at") < utc_timestamp_literal(built_at))
    )
    papers_before = with_base_id_and_version(corpus.papers()).selectExpr(
        "base_id", "paper_id AS old_paper_id"
    )
    corpus.update(entries)
    papers_after = with_base_id_and_version(corpus.papers()).selectExpr(
        "base_id", "paper_id", "title", "length(raw_text) AS n_chars"
    )
    chunks_by_paper = with_base_id_and_version(corpus.chunks()).groupBy("base_id")
    chunk_stats = chunks_by_paper.agg(
        F.expr("count(*) AS n_chunks"), F.expr("sum(length(text)) AS chunk_chars")
    )
    action_expr = """CASE WHEN old_paper_id IS NULL THEN 'added' WHEN paper_id IS NULL THEN 'removed'
        WHEN paper_id = old_paper_id THEN 'kept' ELSE 'replaced' END AS action"""
    comparison = papers_before.join(papers_after, "base_id", "full").join(
        chunk_stats, "base_id", "left"
    )
    return comparison.fillna(0, ["n_chunks", "chunk_chars"]).selectExpr(
        "base_id",
        action_expr,
        "old_paper_id",
        "paper_id",
        "title",
        "bigint(n_chars) AS n_chars",
        "n_chunks",
        "chunk_chars",
    )


def plan_fetch_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper version's cache paths and whether it still needs to be downloaded or extracted."""
    return plan_jobs(
        read_table(spark, data_dir, "paper_entries"),
        read_table(spark, data_dir, "cache_files"),
    )


def import_cached_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Import documents from a cache ``folder`` or the ``cache_files`` table, and report each file's status."""
    files = _read_cache_files(spark, data_dir, folder)
    entries = read_table(spark, data_dir, "paper_entries")
    PaperCache(spark, out_dir or new_scratch_path(spark, "cache")).import_documents(
        files, entries
    )
    readable_expr = "length(content) > 0 AND is_valid_utf8(string(content)) AS readable"
    file_matches = match_files(
        files.selectExpr("file_path", *_FINGERPRINT_EXPRS, readable_expr),
        entries,
        DOCUMENTS,
    )
    return file_matches.select(
        "file_path", "status", "paper_id", "n_bytes", "sha256", "readable"
    )


def import_cached_texts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Import texts from a cache ``folder`` or the ``cache_files`` table, and report each file's status."""
    files = _read_cache_files(spark, data_dir, folder)
    entries = read_table(spark, data_dir, "paper_entries")
    PaperCache(spark, out_dir or new_scratch_path(spark, "cache")).import_texts(
        files, entries
    )
    file_matches = match_files(files, entries, TEXTS).withColumn(
        "raw_text", decode_utf8("content")
    )
    return file_matches.selectExpr(
        "file_path",
        "status",
        "paper_id",
        "raw_text",
        "bigint(length(raw_text)) AS n_chars",
    )


def fetch_with_retries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    host: Host | None = None,
) -> DataFrame:
    """Download each distinct URL, save successful responses, and report attempts and wait time per URL."""
    urls = (
        read_table(spark, data_dir, "paper_entries")
        .select("pdf_url")
        .dropna()
        .distinct()
    )
    downloads = documents.download(urls, host or load_recorded_host(spark, data_dir))
    downloads_dir = f"{out_dir or new_scratch_path(spark, 'fetch')}/downloads"
    succeeded, failed = save_split(
        downloads, "ok", downloads_dir, "documents", "errors"
    )
    wait_seconds_expr = "int(wait_seconds) AS wait_seconds"
    return succeeded.union(failed).selectExpr(
        "pdf_url", "ok", "attempts", *_FINGERPRINT_EXPRS, wait_seconds_expr
    )


def append_document_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Download the paper versions missing from the cache folder and list the updated document cache."""
    entries = read_table(spark, data_dir, "paper_entries")
    cache = PaperCache(spark, out_dir or new_scratch_path(spark, "cache"))
    _, papers = run_concurrently(
        spark,
        lambda: cache.import_documents(
            read_table(spark, data_dir, "cache_files"), entries
        ),
        lambda: materialize(get_latest_entries(entries).select("paper_id", "pdf_url")),
    )
    cache.download_missing(papers, load_recorded_host(spark, data_dir))
    return cache.documents().selectExpr(
        "paper_id", "if(imported, 'earlier', 'added') AS origin", *_FINGERPRINT_EXPRS
    )


def extract_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extractor: Extractor = form_feed_pages,
) -> DataFrame:
    """Return one row per page of each downloadable document. Unreadable documents are written to ``errors``."""
    extracted = documents.extract(
        load_recorded_host(spark, data_dir).documents(), extractor
    )
    extracted_dir = f"{out_dir or new_scratch_path(spark, 'extract')}/extracted"
    readable_documents, _ = save_split(
        extracted, "error_class IS NULL", extracted_dir, "documents", "errors"
    )
    return documents.explode_pages(readable_documents, "pdf_url")


def quarantine_failed_papers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return paper versions that fail download or extraction, with stage and cause. Save the rest separately."""
    latest_entries = get_latest_entries(read_table(spark, data_dir, "paper_entries"))
    components = Tools(load_recorded_host(spark, data_dir))
    _, errors = extract_and_quarantine(
        latest_entries, components, out_dir or new_scratch_path(spark, "quarantine")
    )
    return errors


def paper_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document size, page count, text size and chunk count for each paper version."""
    return reports.compute_paper_sizes(
        *(
            read_table(spark, data_dir, name)
            for name in ("paper_entries", "cache_files", "passages")
        )
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a corpus run as a single row of entry, job, paper and chunk counts."""
    return reports.summarize_run(
        *(
            read_table(spark, data_dir, name)
            for name in ("paper_entries", "page_texts", "chunker_pieces")
        )
    )


def save_corpus_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the papers and chunks tables from external tool output, and summarize each paper from the saved data."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("paper_entries", "page_texts", "chunker_pieces")
    )
    papers, chunks = save_extracted_corpus(
        *inputs, out_dir or new_scratch_path(spark, "corpus")
    )
    # Chunk numbers can exceed the zero-padded width, so compare IDs by length first.
    chunk_stats = chunks.groupBy("paper_id").agg(
        F.expr("count(*) AS n_chunks"),
        F.expr("max(struct(length(chunk_id), chunk_id)).chunk_id AS last_chunk_id"),
    )
    paper_stats = papers.withColumn("is_blank", is_blank("raw_text")).selectExpr(
        "paper_id", "title", "bigint(length(raw_text)) AS n_chars", "is_blank"
    )
    return paper_stats.join(chunk_stats, "paper_id", "left").fillna(0, ["n_chunks"])
