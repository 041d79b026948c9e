"""Queries that fuse, rerank and build answer contexts from the hits logged by two external retrievers."""

from pyspark.sql import DataFrame, SparkSession

from paperloom.models.scorers import LateInteraction, PairScorer, TokenOverlap
from paperloom.operators import fusion
from paperloom.operators.hits import (
    candidates_from_hits,
    get_retrieved_pairs,
    top_papers,
)
from paperloom.operators.learned_fusion import FusionRanker
from paperloom.operators.metadata import current_entries
from paperloom.operators.metrics import get_relevant_grades
from paperloom.operators.rerank import rerank
from paperloom.operators.skew import HotKeys
from paperloom.plans.answering import build_logged_contexts
from paperloom.queries.inputs import read_with_document_id, read_passage_paper_mapping
from paperloom.sources.storage import materialize, new_scratch_path
from paperloom.sources.tables import read_table

_RUN_COLUMNS = ("query_id", "rank", "id AS chunk_id", "score")


def _read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_document_id(spark, data_dir, "retrieval_hits")


def union_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of each query's lexical and dense hits, with both retrievers' scores and ranks."""
    return candidates_from_hits(_read_hits(spark, data_dir)).withColumnRenamed(
        "id", "chunk_id"
    )


def fuse_reciprocal_rank(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Combine the two retrievers' rankings for each query using reciprocal rank fusion."""
    fused = candidates_from_hits(
        _read_hits(spark, data_dir),
        fuse=lambda candidates: fusion.fuse_by_rank(candidates, k),
    )
    return fused.selectExpr(
        *_RUN_COLUMNS,
        "int(lexical_rank IS NOT NULL) + int(dense_rank IS NOT NULL) AS n_lists",
    )


def fuse_weighted_scores(
    spark: SparkSession, data_dir: str, k: int = 50, dense_weight: float = 0.5
) -> DataFrame:
    """Rank each query's hits by a weighted sum of the two retrievers' scores, each min-max scaled to [0, 1]."""
    fused = candidates_from_hits(
        _read_hits(spark, data_dir),
        ranks=False,
        scaled=True,
        fuse=lambda candidates: fusion.fuse_by_score(candidates, k, dense_weight),
    )
    return fused.selectExpr(
        *_RUN_COLUMNS, "lexical_scaled AS lexical", "dense_scaled AS dense"
    )


def learn_fusion_ranker(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_filter: str = "query_id % 5 = 0",
    k: int = 10,
) -> DataFrame:
    """Train a fusion ranker on judgments outside the holdout set, save it, and rank the holdout queries' hits."""
    candidates = candidates_from_hits(_read_hits(spark, data_dir), scaled=True)
    grades = get_relevant_grades(read_with_document_id(spark, data_dir, "judgments"))
    ranker = FusionRanker.train(
        candidates.filter(f"NOT ({holdout_filter})"),
        grades.filter(f"NOT ({holdout_filter})"),
    )
    ranker.save(spark, f"{out_dir or new_scratch_path(spark, 'ranker')}/model")
    return ranker.rank(candidates.filter(holdout_filter), k).selectExpr(*_RUN_COLUMNS)


def collapse_hits_to_papers(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Aggregate passage hits into the top papers per query and retriever, with title and best passage."""
    ranked = materialize(
        top_papers(
            _read_hits(spark, data_dir), read_passage_paper_mapping(spark, data_dir), k
        )
    )
    titles = current_entries(read_table(spark, data_dir, "paper_entries")).select(
        "base_id", "title"
    )
    with_titles = HotKeys.find(ranked, "base_id").join(
        ranked, titles, "left", spread_by=["query_id"]
    )
    return with_titles.selectExpr(
        "query_id",
        "retriever",
        "rank",
        "base_id",
        "title",
        "score",
        "best_id AS best_chunk_id",
        "n_hits AS n_chunks",
    )


def rerank_pair_scorer(
    spark: SparkSession, data_dir: str, scorer: PairScorer = TokenOverlap(), k: int = 10
) -> DataFrame:
    """Rerank each query's logged candidates by scoring query-passage pairs."""
    hits = _read_hits(spark, data_dir)
    queries = read_table(spark, data_dir, "search_queries")
    passages = read_with_document_id(spark, data_dir, "passages")
    return rerank(get_retrieved_pairs(hits), queries, passages, scorer, k).selectExpr(
        *_RUN_COLUMNS
    )


def rerank_late_interaction(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Rerank each query's logged candidates by late interaction between token vectors."""
    return rerank_pair_scorer(spark, data_dir, LateInteraction(), k)


def pack_answer_context(
    spark: SparkSession, data_dir: str, k: int = 5, max_chars: int = 2000
) -> DataFrame:
    """Pack each logged query's top passages into a size-limited context for a question-answering model."""
    queries = read_table(spark, data_dir, "search_queries")
    passages = read_with_document_id(spark, data_dir, "passages")
    return build_logged_contexts(
        _read_hits(spark, data_dir), queries, passages, k, max_chars
    )
