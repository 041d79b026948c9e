"""Queries for evaluating search quality and extending the test set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paperloom.models.scorers import LateInteraction
from paperloom.operators.dense import usable
from paperloom.operators.hits import compute_retriever_overlap, unjudged_pool
from paperloom.operators.metrics import get_relevant_grades, with_ndcg, with_recall
from paperloom.operators.skew import HotKeys, repartition_small_scan
from paperloom.plans import evaluation
from paperloom.plans.search import Retriever
from paperloom.queries.inputs import (
    read_with_document_id,
    load_current_papers,
    read_passage_paper_mapping,
    read_passage_texts,
)
from paperloom.sources.storage import new_scratch_path
from paperloom.sources.tables import read_table


def _read_test_set(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the test questions and relevance judgments."""
    return read_table(spark, data_dir, "eval_topics"), read_with_document_id(
        spark, data_dir, "judgments"
    )


def _read_search_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the logged hits, logged questions and relevance judgments."""
    queries = read_table(spark, data_dir, "search_queries")
    return (
        read_with_document_id(spark, data_dir, "retrieval_hits"),
        queries,
        read_with_document_id(spark, data_dir, "judgments"),
    )


def evaluate_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute mean nDCG@10 and Recall@50 for lexical, dense and hybrid search on the test questions."""
    retriever = Retriever.scanning(
        repartition_small_scan(read_with_document_id(spark, data_dir, "passages"), "id")
    )
    topics, judgments = _read_test_set(spark, data_dir)
    return evaluation.evaluate_search(
        retriever, topics, judgments, out_dir or new_scratch_path(spark, "evaluation")
    )


def generate_eval_queries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Generate a reproducible test set by sampling sentences as questions and marking their passages relevant."""
    return evaluation.write_test_set(
        read_passage_texts(spark, data_dir),
        out_dir or new_scratch_path(spark, "test-set"),
        n,
        seed,
    )


def evaluate_synthetic_queries(
    spark: SparkSession, data_dir: str, n: int = 200, seed: int = 42
) -> DataFrame:
    """Evaluate search without labels by checking whether sampled titles retrieve their own abstracts."""
    return evaluation.evaluate_title_retrieval(
        load_current_papers(spark, data_dir, "paper_id", "title", "summary"), n, seed
    )


def tune_bm25_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean nDCG@10 for BM25 over a grid of ``k1`` and ``b`` values."""
    scores = evaluation.tune_bm25(
        read_passage_texts(spark, data_dir),
        *_read_test_set(spark, data_dir),
        k1s=(0.9, 1.2, 2.0),
        bs=(0.4, 0.75, 1.0)
    )
    return scores.selectExpr(
        "CAST(k1 AS decimal(3,2)) AS k1",
        "CAST(b AS decimal(3,2)) AS b",
        "n_queries",
        "ndcg",
    )


def tune_chunk_size(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (250, 500, 1000, 2000)
) -> DataFrame:
    """Rechunk the stored papers at each size and compute paper-level mean nDCG@10 and Recall@50."""
    return evaluation.compare_chunk_sizes(
        read_with_document_id(spark, data_dir, "passages"),
        *_read_test_set(spark, data_dir),
        sizes
    )


def embedding_width_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how truncating embeddings affects retrieval quality for each test question."""
    topics, judgments = _read_test_set(spark, data_dir)
    passages = read_with_document_id(spark, data_dir, "passages")
    return evaluation.compare_widths(
        usable(passages), usable(topics), judgments, widths=(8, 16, 32, 64)
    )


def ndcg_at_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nDCG@10 of each retriever's logged ranking for each judged question."""
    graded_rankings = evaluation.grade_logged_lists(
        *_read_search_log(spark, data_dir), depth=10
    )
    return with_ndcg(graded_rankings, 10).select(
        "query_id", "retriever", "dcg", "ideal_dcg", "ndcg"
    )


def recall_at_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Recall@50 of each retriever's logged ranking for each judged question."""
    graded_rankings = evaluation.grade_logged_lists(
        *_read_search_log(spark, data_dir), depth=50
    )
    return with_recall(graded_rankings, 50).select(
        "query_id", "retriever", "n_relevant", "n_found", "recall"
    )


def paper_level_metric_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retriever's mean nDCG and recall at several cutoffs, at paper rather than passage level."""
    passage_to_paper = read_passage_paper_mapping(spark, data_dir)
    return evaluation.compute_paper_level_curves(
        *_read_search_log(spark, data_dir), passage_to_paper, cutoffs=(1, 5, 10, 20, 50)
    )


def sweep_fusion_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean nDCG@10 for fusion weights ranging from fully lexical to fully dense."""
    return evaluation.sweep_dense_weight(
        *_read_search_log(spark, data_dir), percents=range(0, 101, 10)
    )


def rerank_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each judged question's nDCG@10 before and after late-interaction reranking of its hybrid top 50."""
    hits, queries, judgments = _read_search_log(spark, data_dir)
    return evaluation.compute_rerank_gains(
        hits,
        queries,
        read_with_document_id(spark, data_dir, "passages"),
        judgments,
        LateInteraction(),
    )


def retriever_overlap(spark: SparkSession, data_dir: str, depth: int = 50) -> DataFrame:
    """Count, per question, the hits shared by both retrievers and the relevant passages found by only one."""
    hits, queries, judgments = _read_search_log(spark, data_dir)
    return compute_retriever_overlap(
        hits, get_relevant_grades(judgments), queries, depth
    )


def compare_retrievers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hybrid search with each retriever: mean nDCG@10 gain, its standard error, wins and losses."""
    return evaluation.compute_hybrid_gains(*_read_search_log(spark, data_dir))


def pool_unjudged_hits(
    spark: SparkSession, data_dir: str, depth: int = 10
) -> DataFrame:
    """Return unjudged top hits with the question and passage text needed for relevance assessment."""
    hits, queries, judgments = _read_search_log(spark, data_dir)
    pool = unjudged_pool(hits, judgments, depth).join(
        queries.selectExpr("query_id", "text AS question"), "query_id"
    )
    passages = read_with_document_id(spark, data_dir, "passages").selectExpr(
        "id", "text AS passage"
    )
    enriched_pool = HotKeys.find(hits, "id").join(
        pool, passages, spread_by=["query_id"]
    )
    return enriched_pool.selectExpr(
        "query_id", "id AS chunk_id", "best_rank", "n_lists", "question", "passage"
    )
