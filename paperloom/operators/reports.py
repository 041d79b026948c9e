"""Corpus statistics and data quality reports. Large tables are aggregated per paper before they are joined."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions import ids
from paperloom.functions.text import decode_utf8, format_byte_size, is_blank, tokens
from paperloom.functions.times import utc_date
from paperloom.functions.vectors import EMBEDDING_WIDTH, is_valid_vector
from paperloom.models.extractors import Extractor, form_feed_pages
from paperloom.operators.cache_files import DOCUMENTS, TEXTS, match_files
from paperloom.operators.documents import extract
from paperloom.operators.metadata import (
    current_entries,
    get_latest_entries,
    with_paper_ids,
    with_search_text,
)
from paperloom.operators.skew import HotKeys

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_coverage(entries: DataFrame, passages: DataFrame) -> DataFrame:
    """Count total and indexed papers by primary category and submission month.

    A paper is stale if it has passages, but none for its current version.
    """
    passage_counts = passages.groupBy("paper_id").agg(F.expr("count(*) AS n_passages"))
    indexed_base_ids = passage_counts.select(
        ids.base_id("paper_id").alias("base_id")
    ).distinct()
    month = F.coalesce(
        F.date_format(utc_date("published"), "yyyy-MM"), F.lit("unknown")
    )
    return (
        current_entries(entries.withColumn("has_abstract", ~is_blank("summary")))
        .join(
            indexed_base_ids.selectExpr("base_id", "true AS has_passages"),
            "base_id",
            "left",
        )
        .join(passage_counts, "paper_id", "left")
        .groupBy(
            F.expr("coalesce(primary_category, 'unknown') AS category"),
            month.alias("month"),
        )
        .agg(
            F.expr("count(*) AS n_papers"),
            F.expr("count_if(has_abstract) AS n_with_abstract"),
            F.expr("count(n_passages) AS n_indexed"),
            F.expr("count_if(has_passages AND n_passages IS NULL) AS n_stale"),
            F.expr("coalesce(sum(n_passages), 0) AS n_passages"),
        )
    )


def compute_paper_sizes(
    entries: DataFrame,
    files: DataFrame,
    passages: DataFrame,
    extractor: Extractor = form_feed_pages,
) -> DataFrame:
    """Return the cached document size, cached text size and chunk count for each paper_id."""
    files_with_size = files.selectExpr(
        "file_path", "content", "bigint(length(content)) AS n_bytes"
    )
    document_sizes = extract(DOCUMENTS.files(files_with_size), extractor).selectExpr(
        "file_path", "n_bytes AS doc_bytes", "array_size(pages) AS n_pages"
    )
    text_sizes = files_with_size.withColumn("text", decode_utf8("content")).selectExpr(
        "file_path", "n_bytes AS text_bytes", "bigint(length(text)) AS n_chars"
    )
    papers = with_paper_ids(entries).select("paper_id").distinct()
    for file_sizes, kind in ((document_sizes, DOCUMENTS), (text_sizes, TEXTS)):
        matched = (
            match_files(file_sizes, entries, kind)
            .filter("paper_id IS NOT NULL")
            .drop("file_path", "status")
        )
        papers = papers.join(matched, "paper_id", "left")
    return (
        papers.join(passages.groupBy("paper_id").count(), "paper_id", "left")
        .withColumns(
            {
                "doc_size": format_byte_size(F.col("doc_bytes")),
                "n_chunks": F.expr("coalesce(count, 0)"),
            }
        )
        .select(
            "paper_id",
            "doc_bytes",
            "doc_size",
            "n_pages",
            "text_bytes",
            "n_chars",
            "n_chunks",
        )
    )


def summarize_run(
    entries: DataFrame, page_texts: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return one row counting a run's entries, jobs, extracted papers, blank and chunked papers, and chunks."""
    latest_pages = (
        page_texts.withColumn("blank", is_blank("text"))
        .groupBy("paper_id", "page_no")
        .agg(F.expr("max_by(blank, extracted_at) AS blank"))
    )
    metric_inputs = (
        with_paper_ids(entries).selectExpr("paper_id", "1 AS entry"),
        latest_pages.select("paper_id", "blank"),
        chunks.selectExpr("paper_id", "array_size(pieces.start_page) AS n_pieces"),
    )
    jobs = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_inputs)
        .groupBy("paper_id")
        .agg(
            F.expr("count(entry) AS n_entries"),
            F.expr("every(blank) AS blank"),
            F.expr("max(n_pieces) AS n_pieces"),
        )
        .filter("n_entries > 0")
    )
    return jobs.selectExpr(
        "coalesce(sum(n_entries), 0) AS n_entries",
        "count(*) AS n_jobs",
        "count(blank) AS n_papers",
        "count_if(blank) AS n_blank",
        "count_if(NOT blank AND n_pieces > 0) AS n_chunked",
        "coalesce(sum(n_pieces) FILTER (WHERE NOT blank), 0) AS n_chunks",
    )


def audit_chunks(
    passages: DataFrame, entries: DataFrame, embedding_dim: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Return the metadata status and counts of missing and invalid chunks for each paper_id in the chunk store."""
    quality_metrics = (
        passages.withColumns(
            {
                "blank": is_blank("text"),
                "usable": is_valid_vector("embedding", embedding_dim),
            }
        )
        .groupBy("paper_id")
        .agg(
            F.expr("count(*) AS n_chunks"),
            F.expr("bigint(max(chunk_no)) + 1 - count(*) AS n_missing"),
            F.expr("count_if(blank) AS n_blank"),
            F.expr("count_if(end_page < start_page) AS n_bad_pages"),
            F.expr("count_if(NOT usable) AS n_unusable"),
        )
    )
    current_papers = current_entries(entries).selectExpr(
        "paper_id", "'current' AS if_current"
    )
    known_papers = (
        with_paper_ids(entries)
        .selectExpr("paper_id", "'superseded' AS if_known")
        .distinct()
    )
    return (
        quality_metrics.join(current_papers, "paper_id", "left")
        .join(known_papers, "paper_id", "left")
        .selectExpr(
            "paper_id",
            "coalesce(if_current, if_known, 'unknown') AS status",
            *quality_metrics.columns[1:],
        )
    )


def estimate_chunk_length_quantiles(
    passages: DataFrame, entries: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return n_chunks, max_chars and the named length quantiles (from a mergeable sketch) for each category."""
    lengths = passages.selectExpr("paper_id", "chunk_no", "length(text) AS n_chars")
    categories = get_latest_entries(entries).select("paper_id", "primary_category")
    return (
        HotKeys.find(passages, "paper_id")
        .join(lengths, categories, "left")
        .groupBy(F.expr("coalesce(primary_category, 'unknown') AS category"))
        .agg(
            F.expr("count(*) AS n_chunks"),
            F.expr("max(n_chars) AS max_chars"),
            F.percentile_approx("n_chars", list(quantiles.values())).alias("found"),
        )
        .selectExpr(
            "category",
            "n_chunks",
            "max_chars",
            *(f"found[{i}] AS {name}" for i, name in enumerate(quantiles)),
        )
    )


def estimate_vocabulary_sizes(entries: DataFrame) -> DataFrame:
    """Count papers, tokens and approximate distinct terms (HyperLogLog) for each category and for ``(all)``."""
    occurrences = with_search_text(current_entries(entries)).select(
        F.expr("coalesce(primary_category, 'unknown') AS category"),
        F.posexplode_outer(tokens("text")).alias("position", "token"),
    )
    per_category = occurrences.groupBy("category").agg(
        F.expr("count_if(coalesce(position, 0) = 0) AS n_papers"),
        F.expr("count(token) AS n_tokens"),
        F.expr(f"hll_sketch_agg(token, {_SKETCH_BITS}) AS sketch"),
    )
    overall = per_category.selectExpr(
        "'(all)'",
        "coalesce(sum(n_papers), 0)",
        "coalesce(sum(n_tokens), 0)",
        "hll_union_agg(sketch)",
    )
    return per_category.union(overall).selectExpr(
        "category", "n_papers", "n_tokens", "hll_sketch_estimate(sketch) AS n_terms"
    )
