"""Queries with external dependencies: PDF files, a model or a live service."""

from pyspark.sql import DataFrame, SparkSession

from paperloom.models.answerers import Answerer
from paperloom.models.extractors import Extractor, pdf_pages
from paperloom.models.neural import OnnxCrossEncoder, OnnxEncoder
from paperloom.models.scorers import TextPairModel
from paperloom.operators.chunking import Chunker, as_chunk_table, chunk_texts
from paperloom.operators.dense import embed_with_tokens
from paperloom.operators.documents import extract, explode_pages
from paperloom.operators.pages import assemble_pages, latest_pages
from paperloom.operators.skew import repartition_small_scan
from paperloom.plans.answering import write_answers
from paperloom.plans.harvest import MetadataService, harvest_documents, harvest_ids
from paperloom.queries import logged_hits
from paperloom.queries.inputs import read_passage_texts
from paperloom.sources.files import read_cache_folder
from paperloom.sources.hosts import Host, HttpHost
from paperloom.sources.storage import (
    materialize,
    new_scratch_path,
    save,
    save_split,
    run_concurrently,
)
from paperloom.sources.tables import read_table


def harvest_live_service(
    spark: SparkSession,
    data_dir: str,
    service: MetadataService,
    host: Host = HttpHost(connections=1),
    out_dir: str | None = None,
) -> DataFrame:
    """Look up the requested IDs in a metadata service and download their documents into a cache."""
    out_dir = out_dir or new_scratch_path(spark, "harvest")
    entries = harvest_ids(read_table(spark, data_dir, "id_lines"), service, out_dir)
    return harvest_documents(entries, host, f"{out_dir}/cache")


def extract_pdf_pages(
    spark: SparkSession,
    pdf_dir: str,
    out_dir: str | None = None,
    extractor: Extractor = pdf_pages,
) -> DataFrame:
    """Return one row per page of each PDF under ``pdf_dir``. Unreadable files are written to ``errors``."""
    files = read_cache_folder(spark, pdf_dir).filter(
        "endswith(lower(file_path), '.pdf')"
    )
    extracted_dir = f"{out_dir or new_scratch_path(spark, 'extract')}/extracted"
    readable_documents, _ = save_split(
        extract(files, extractor),
        "error_class IS NULL",
        extracted_dir,
        "documents",
        "errors",
    )
    return explode_pages(readable_documents, "file_path")


def neural_semantic_chunks(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    out_dir: str | None = None,
    threshold: float = 0.3,
) -> DataFrame:
    """Chunk each paper's full text at topic boundaries detected by a sentence encoder, and include page ranges."""
    texts = repartition_small_scan(
        materialize(
            assemble_pages(latest_pages(read_table(spark, data_dir, "page_texts")))
        ),
        "paper_id",
    )
    chunker = Chunker(OnnxEncoder(spark, model_dir), threshold=threshold)
    chunks = chunk_texts(texts, "paper_id", "raw_text", chunker)
    return save(
        as_chunk_table(chunks), f"{out_dir or new_scratch_path(spark, 'chunks')}/chunks"
    )


def embed_with_neural_model(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and save sentence and token embeddings for all passages and test questions."""
    out_dir, encoder = out_dir or new_scratch_path(spark, "embeddings"), OnnxEncoder(
        spark, model_dir
    )
    topics = read_table(spark, data_dir, "eval_topics").select("query_id", "text")
    passages, questions = run_concurrently(
        spark,
        lambda: save(
            embed_with_tokens(read_passage_texts(spark, data_dir), encoder),
            f"{out_dir}/passages",
        ),
        lambda: save(embed_with_tokens(topics, encoder), f"{out_dir}/questions"),
    )
    return passages.selectExpr("'passage' AS kind", "*").union(
        questions.selectExpr(
            "'question'", "string(query_id)", "embedding", "token_vectors"
        )
    )


def rerank_cross_encoder(
    spark: SparkSession, data_dir: str, model_dir: str, k: int = 10
) -> DataFrame:
    """Rerank each question's logged candidates with a cross-encoder."""
    return logged_hits.rerank_pair_scorer(
        spark, data_dir, TextPairModel(OnnxCrossEncoder(spark, model_dir)), k
    )


def generate_answers(
    spark: SparkSession, data_dir: str, answerer: Answerer, out_dir: str | None = None
) -> DataFrame:
    """Answer each logged question from its top passages using a language model, such as a ``CompletionService``."""
    contexts = logged_hits.pack_answer_context(spark, data_dir)
    return write_answers(
        contexts, answerer, out_dir or new_scratch_path(spark, "answers")
    )
