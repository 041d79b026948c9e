"""Corpus build pipeline: select papers, download and extract them, chunk the text and save the tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.text import is_blank
from paperloom.models.extractors import Extractor, form_feed_pages
from paperloom.operators import metadata
from paperloom.operators.chunking import (
    Chunker,
    as_chunk_table,
    chunk_texts,
    chunks_from_pieces,
)
from paperloom.operators.documents import download, extract, select_errors, join_pages
from paperloom.operators.metadata import DEFAULT_SOURCE, PAPER_COLUMNS
from paperloom.operators.pages import assemble_pages, latest_pages
from paperloom.operators.skew import HotKeys, repartition_small_scan
from paperloom.plans.cache import PaperCache
from paperloom.sources.files import read_lines
from paperloom.sources.hosts import Host
from paperloom.sources.storage import Materializer, save, staging, run_concurrently

_log = logging.getLogger(__name__)

# Writes a DataFrame to the named table and returns the saved copy.
TableWriter = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class Tools:
    """Pluggable components of a corpus build, and the value of the papers' ``source`` column."""

    host: Host
    extractor: Extractor = form_feed_pages
    chunker: Chunker = Chunker()
    source: str = DEFAULT_SOURCE


@dataclass(frozen=True)
class Corpus:
    """Output tables of a corpus build.

    papers: metadata, raw_text and page_lengths of every paper whose text was obtained.
    chunks: chunks of the papers with non-blank text.
    errors: paper_id, stage (lookup, fetch, extract or chunk), error_class and message.
    outcomes: one row per selected paper, with its processing outcome and the source of its text.
    counts: number of entries selected (n_entries) and of papers and chunks saved (n_papers, n_chunks).
    requests: for a build from an ID file, each distinct request with its n_lines and its paper's outcome.
    """

    papers: DataFrame
    chunks: DataFrame
    errors: DataFrame
    outcomes: DataFrame
    counts: dict[str, int]
    requests: DataFrame | None = None


def build_corpus(
    entries: DataFrame,
    components: Tools,
    cache_dir: str,
    out_dir: str,
    category: str | None = None,
    limit: int | None = None,
    id_file: str | None = None,
) -> Corpus:
    """Build a corpus from the ``limit`` most recent papers in a ``category``; None means no restriction.

    An ``id_file`` overrides both filters and adds a ``requests`` table with the outcome of each request.
    The tables in ``out_dir`` are overwritten. Anything cached in ``cache_dir`` is not downloaded or
    extracted again, so rerunning an interrupted build resumes it.
    """
    spark = entries.sparkSession
    cache = PaperCache(spark, cache_dir)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return save(df, f"{out_dir}/{name}")

    with staging(spark) as persist:
        if id_file is None:
            selected = metadata.filter_entries(
                metadata.current_entries(entries), [category] if category else None
            )
            selected = (
                selected
                if limit is None
                else persist(metadata.get_most_recent(selected, limit))
            )
            return process_papers(selected, components, cache, persist, write_table)

        requests = look_up_requests(read_lines(spark, id_file), entries, persist)
        corpus = process_papers(
            get_resolved_papers(requests),
            components,
            cache,
            persist,
            write_table,
            get_unknown_id_errors(requests),
        )
        matched = requests.select("request", "n_lines", "paper_id").join(
            corpus.outcomes, "paper_id"
        )
        unmatched = requests.filter("paper_id IS NULL").selectExpr(
            "request", "n_lines", "'unknown' AS outcome"
        )
        return replace(
            corpus,
            requests=write_table(
                "requests", matched.unionByName(unmatched, allowMissingColumns=True)
            ),
        )


def resolve_id_file(id_file: str, entries: DataFrame) -> DataFrame:
    """Validate an ID file before a build, returning each ``request`` with a ``found`` flag and its entry."""
    requests = metadata.parse_requests(read_lines(entries.sparkSession, id_file))
    resolved = metadata.resolve_requests(
        requests, entries, HotKeys.find(requests, "request")
    )
    return resolved.selectExpr("*", "paper_id IS NOT NULL AS found")


def look_up_requests(
    lines: DataFrame, entries: DataFrame, persist: Materializer
) -> DataFrame:
    """Materialize each distinct request with its ``n_lines`` and matching entry (nulls if unmatched)."""
    requests = persist(
        metadata.parse_requests(lines)
        .groupBy("request")
        .agg(F.expr("count(*) AS n_lines"))
    )
    return persist(metadata.resolve_requests(requests, entries))


def get_resolved_papers(requests: DataFrame) -> DataFrame:
    return requests.filter("paper_id IS NOT NULL").dropDuplicates(["paper_id"])


def get_unknown_id_errors(requests: DataFrame) -> DataFrame:
    return requests.filter("paper_id IS NULL").selectExpr(
        "request AS paper_id",
        "'lookup' AS stage",
        "'unknown_id' AS error_class",
        "'no entry has this ID' AS message",
    )


def process_papers(
    entries: DataFrame,
    components: Tools,
    cache: PaperCache,
    persist: Materializer,
    write_table: TableWriter,
    lookup_errors: DataFrame | None = None,
) -> Corpus:
    """Run all pipeline stages on one entry per paper, saving each ``Corpus`` table with ``write_table``."""
    spark = entries.sparkSession
    jobs = persist(
        _with_cache_state(metadata.to_papers(entries, components.source), cache)
    )
    texts, errors = _load_or_extract_texts(jobs, components, cache)
    # Materialize the errors because they come from several tables and feed both papers and outcomes.
    errors = persist(errors)

    successful_jobs = jobs.join(errors, "paper_id", "left_anti").select(*PAPER_COLUMNS)
    papers = write_table("papers", successful_jobs.join(texts, "paper_id"))
    to_chunk = repartition_small_scan(
        papers.select("paper_id", "raw_text", "page_lengths"), "paper_id"
    )
    raw_chunks = chunk_texts(
        to_chunk, "paper_id", "raw_text", components.chunker, skip_failures=True
    )
    chunks = write_table("chunks", as_chunk_table(raw_chunks))

    outcomes = write_table("outcomes", _get_job_outcomes(jobs, errors, papers, chunks))
    errors = outcomes.filter("stage IS NOT NULL").select(*errors.columns)
    totals = outcomes.selectExpr(
        "count(*) AS n_entries",
        "count(n_chars) AS n_papers",
        "coalesce(sum(n_chunks), 0) AS n_chunks",
    )
    saved_errors, counts = run_concurrently(
        spark,
        lambda: write_table(
            "errors",
            errors if lookup_errors is None else errors.unionByName(lookup_errors),
        ),
        lambda: totals.first().asDict(),
    )
    _log.info(
        "%(n_entries)d entries gave %(n_papers)d papers and %(n_chunks)d chunks", counts
    )
    return Corpus(papers, chunks, saved_errors, outcomes, counts)


def extract_and_quarantine(
    entries: DataFrame, components: Tools, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Download and extract one entry per paper without a cache, writing each to ``papers`` or ``errors``."""
    downloads = download(
        metadata.to_papers(entries, components.source), components.host
    )
    downloads = downloads.withColumnsRenamed(
        {"error_class": "fetch_error", "message": "fetch_message"}
    )
    results = join_pages(extract(downloads, components.extractor)).selectExpr(
        *PAPER_COLUMNS,
        "raw_text",
        "if(ok, 'extract', 'fetch') AS stage",
        "coalesce(fetch_error, error_class) AS error_class",
        "coalesce(fetch_message, message) AS message",
    )
    with staging(entries.sparkSession) as persist:
        results = persist(results)
        succeeded = results.filter("error_class IS NULL")
        failed = results.filter("error_class IS NOT NULL")
        papers, errors = run_concurrently(
            entries.sparkSession,
            lambda: save(
                succeeded.select(*PAPER_COLUMNS, "raw_text"), f"{out_dir}/papers"
            ),
            lambda: save(
                failed.select("paper_id", "stage", "error_class", "message"),
                f"{out_dir}/errors",
            ),
        )
    return papers, errors


def save_extracted_corpus(
    entries: DataFrame,
    page_texts: DataFrame,
    raw_chunks: DataFrame,
    out_dir: str,
    source: str = DEFAULT_SOURCE,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``papers`` and ``chunks`` with the output of an external extractor and chunker.

    Only papers with both metadata and pages are saved. Papers with blank text are saved without chunks.
    """
    texts = assemble_pages(latest_pages(page_texts)).select("paper_id", "raw_text")
    paper_metadata = metadata.to_papers(metadata.get_latest_entries(entries), source)
    papers = save(paper_metadata.join(texts, "paper_id"), f"{out_dir}/papers")
    non_blank_ids = papers.filter(~is_blank("raw_text")).select("paper_id")
    chunks = save(
        chunks_from_pieces(raw_chunks, only=non_blank_ids), f"{out_dir}/chunks"
    )
    return papers, chunks


def _with_cache_state(papers: DataFrame, cache: PaperCache) -> DataFrame:
    text_files = (
        cache.texts()
        .selectExpr("paper_id", "true AS decodable")
        .union(cache.undecodable_texts().selectExpr("paper_id", "false"))
        .groupBy("paper_id")
        .agg(F.expr("any(decodable) AS decodable"))
    )
    return (
        papers.join(
            cache.documents().select("paper_id", "imported"), "paper_id", "left"
        )
        .join(text_files, "paper_id", "left")
        .selectExpr(
            *papers.columns,
            "imported IS NULL AS needed_fetch",
            "decodable IS NULL AS need_extract",
            "decodable",
        )
    )


def _load_or_extract_texts(
    jobs: DataFrame, components: Tools, cache: PaperCache
) -> tuple[DataFrame, DataFrame]:
    """Update the cache for the jobs and return their texts and errors. The texts may include other papers.

    Cached documents and texts are read only if a job needs one, so a batch of new papers avoids scanning them.
    """
    pending_condition = "need_extract AND NOT needed_fetch"
    cached_documents = cache.documents()
    cached_texts = cache.texts()
    (n_pending, n_cached_texts, n_undecodable), downloads = run_concurrently(
        jobs.sparkSession,
        jobs.selectExpr(
            f"count_if({pending_condition})",
            "count_if(NOT need_extract)",
            "count_if(NOT decodable)",
        ).first,
        lambda: cache.download_missing(
            jobs.select("paper_id", "pdf_url", "need_extract"), components.host
        ),
    )

    # Extract new documents directly from the saved downloads to avoid shuffling their binary content.
    documents = downloads.filter("ok AND need_extract").select("paper_id", "content")
    if n_pending:
        pending_documents = cached_documents.join(
            jobs.filter(pending_condition), "paper_id", "left_semi"
        )
        documents = documents.union(pending_documents.select(*documents.columns))
    new_texts, extract_failures = cache.extract_missing(documents, components.extractor)
    texts = new_texts.union(cached_texts) if n_cached_texts else new_texts

    fetch_errors = select_errors(downloads, "paper_id", "fetch")
    errors = fetch_errors.union(select_errors(extract_failures, "paper_id", "extract"))
    if not n_undecodable:
        return texts, errors
    encoding_errors = (
        jobs.filter("NOT decodable")
        .join(fetch_errors, "paper_id", "left_anti")
        .selectExpr(
            "paper_id",
            "'extract'",
            "'bad_encoding'",
            "'the cached text is not valid UTF-8'",
        )
    )
    return texts, errors.union(encoding_errors)


def _get_job_outcomes(
    jobs: DataFrame, errors: DataFrame, papers: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Derive each job's outcome from the saved tables. Non-blank text with no chunks means chunking failed."""
    paper_stats = papers.withColumn("blank", is_blank("raw_text")).selectExpr(
        "paper_id",
        "blank",
        "array_size(page_lengths) AS n_pages",
        "bigint(length(raw_text)) AS n_chars",
    )
    chunk_stats = chunks.groupBy("paper_id").agg(
        F.expr("count(*) AS n_chunks"), F.expr("sum(length(text)) AS chunk_chars")
    )
    chunking_failed = "NOT blank AND n_chunks IS NULL"
    return (
        jobs.select("paper_id", "needed_fetch", "need_extract")
        .join(errors, "paper_id", "left")
        .join(paper_stats, "paper_id", "left")
        .join(chunk_stats, "paper_id", "left")
        .selectExpr(
            "paper_id",
            f"""CASE WHEN stage IS NOT NULL THEN concat(stage, '_failed') WHEN {chunking_failed} THEN 'chunk_failed'
                WHEN blank THEN 'blank' ELSE 'chunked' END AS outcome""",
            "needed_fetch",
            """CASE WHEN stage IS NOT NULL THEN NULL WHEN NOT need_extract THEN 'text_cache'
                WHEN needed_fetch THEN 'download' ELSE 'document_cache' END AS text_from""",
            "n_pages",
            "n_chars",
            "if(stage IS NULL, coalesce(n_chunks, 0), NULL) AS n_chunks",
            "if(stage IS NULL, coalesce(chunk_chars, 0), NULL) AS chunk_chars",
            f"if({chunking_failed}, 'chunk', stage) AS stage",
            f"if({chunking_failed}, 'encoder_error', error_class) AS error_class",
            f"if({chunking_failed}, 'the encoder failed; the executor log has the details', message) AS message",
        )
    )
