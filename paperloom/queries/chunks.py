"""Queries for text assembly, chunking and chunk store audits."""

from pyspark.sql import DataFrame, SparkSession

from paperloom.functions.ids import chunk_id
from paperloom.operators import reports
from paperloom.operators.chunking import (
    Chunker,
    chunk_page_texts,
    chunk_texts,
    chunks_from_pieces,
)
from paperloom.operators.pages import assemble_pages, latest_pages
from paperloom.operators.skew import repartition_small_scan
from paperloom.sources.tables import read_table


def assemble_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each paper's text from its extracted pages, with page start offsets and a completeness flag."""
    return assemble_pages(
        latest_pages(read_table(spark, data_dir, "page_texts"))
    ).selectExpr(
        "paper_id",
        "raw_text",
        "size(page_nos) AS n_pages",
        "page_starts",
        "size(page_nos) = page_count AND array_max(page_nos) = page_count AS complete",
    )


def semantic_chunks(
    spark: SparkSession, data_dir: str, chunker: Chunker = Chunker()
) -> DataFrame:
    """Split long documents into chunks at topic boundaries."""
    texts = repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")
    return chunk_texts(texts, "doc_id", "text", chunker).drop("start_page", "end_page")


def chunk_with_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split papers into sentence-aligned chunks of bounded size, with page ranges for citations."""
    return chunk_page_texts(read_table(spark, data_dir, "page_texts")).select(
        "paper_id",
        chunk_id("paper_id", "chunk_no").alias("chunk_id"),
        "start_char",
        "end_char",
        "start_page",
        "end_page",
        "text",
    )


def normalize_chunk_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize an external chunker's raw output into numbered rows matching the chunks table schema."""
    return chunks_from_pieces(read_table(spark, data_dir, "chunker_pieces"))


def audit_chunk_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issues to fix before indexing, per stored paper: missing or blank chunks, invalid pages and embeddings."""
    return reports.audit_chunks(
        read_table(spark, data_dir, "passages"),
        read_table(spark, data_dir, "paper_entries"),
    )


def approx_chunk_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate chunk length quantiles per category, for sizing encoder inputs and answer contexts."""
    passages = read_table(spark, data_dir, "passages")
    entries = read_table(spark, data_dir, "paper_entries")
    return reports.estimate_chunk_length_quantiles(
        passages, entries, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
