"""Test metrics, fusion, reranking and context packing against hand-calculated values."""

import pytest

from paperloom.models.scorers import LateInteraction
from paperloom.operators.fusion import fuse_by_rank, fuse_by_score
from paperloom.operators.hits import candidates_from_hits
from paperloom.operators.metrics import with_ndcg, with_recall
from paperloom.operators.rerank import rerank
from paperloom.plans.answering import build_logged_contexts
from paperloom.plans.evaluation import grade_logged_lists


def make_hits(spark, hit_lists):
    rows = [
        (*list_key, doc_id, float(score))
        for list_key, hits in hit_lists.items()
        for doc_id, score in hits
    ]
    return spark.createDataFrame(
        rows, "query_id long, retriever string, id string, score double"
    )


def questions(spark, count):
    return spark.range(1, count + 1).selectExpr("id AS query_id", "'why' AS text")


def collect_ranked_results(ranked_df):
    return [
        (row.query_id, row.id, round(row.score, 6))
        for row in ranked_df.orderBy("query_id", "rank").collect()
    ]


def test_ndcg_and_recall(spark):
    # a and b tie, so the lexical ranking is x, a, b; c is outside the top 3. Duplicate judgments use the highest grade.
    hits_df = make_hits(
        spark, {(1, "lexical"): zip("xbac", [9, 5, 5, 1]), (2, "dense"): [("a", 1)]}
    )
    grades = [
        (1, "a", 2),
        (1, "a", 0),
        (1, "b", 1),
        (1, "c", 1),
        (1, "x", None),
        (2, "a", 0),
    ]
    judgments_df = spark.createDataFrame(grades, "query_id long, id string, grade int")
    metrics_df = with_recall(
        with_ndcg(grade_logged_lists(hits_df, questions(spark, 2), judgments_df, 3), 3),
        3,
    )
    rows = (
        metrics_df.orderBy("retriever")
        .select("query_id", "dcg", "ideal_dcg", "ndcg", "recall")
        .collect()
    )
    assert [[round(value, 6) for value in row] for row in rows] == [
        [1, 0, 4.13093, 0, 0],
        [1, 2.392789, 4.13093, 0.579237, 0.666667],
    ]


HIT_LISTS = {
    (1, "lexical"): [("a", 10), ("b", 4), ("c", 2), ("c", 1)],
    (1, "dense"): [("c", 0.9), ("a", 0.5), ("d", 0.1)],
    (2, "dense"): [("f", 0.3), ("e", 0.3)],
}


def test_rank_fusion(spark):
    assert collect_ranked_results(
        fuse_by_rank(candidates_from_hits(make_hits(spark, HIT_LISTS)), 4)
    ) == [
        (1, "a", 0.032522),
        (1, "c", 0.032266),
        (1, "b", 0.016129),
        (1, "d", 0.015873),
        (2, "e", 0.016393),
        (2, "f", 0.016129),
    ]


def test_weighted_fusion(spark):
    # Min-max scaling gives lexical scores 1, 0.25, 0 and dense scores 1, 0.5, 0. A list of equal scores scales to 1.
    fused_df = fuse_by_score(
        candidates_from_hits(make_hits(spark, HIT_LISTS), scaled=True),
        3,
        dense_weight=0.8,
    )
    assert collect_ranked_results(fused_df) == [
        (1, "c", 0.8),
        (1, "a", 0.6),
        (1, "b", 0.05),
        (2, "e", 0.8),
        (2, "f", 0.8),
    ]


def test_late_interaction(spark):
    token_vectors = {
        "a": [[1.0, 0.0], [3.0, 4.0]],
        "b": [[-3.0, -4.0]],
        "c": [],
        "d": None,
        "e": [[0.0, 0.0], [0.0, 2.0]],
    }
    documents_df = spark.createDataFrame(
        token_vectors.items(), "id string, token_vectors array<array<float>>"
    )
    queries_df = spark.sql(
        "SELECT 1 AS query_id, array(array(2f, 0f), array(0f, 1f)) AS token_vectors"
    )
    candidates_df = spark.createDataFrame(
        [(1, doc_id) for doc_id in [*token_vectors, "purged"]],
        "query_id int, id string",
    )
    expected = [(1, "a", 1.8), (1, "e", 1), (1, "c", 0), (1, "d", 0), (1, "b", -1.4)]
    assert (
        collect_ranked_results(
            rerank(candidates_df, queries_df, documents_df, LateInteraction(), 10)
        )
        == expected
    )


@pytest.mark.parametrize(
    "max_chars, context",
    [(3, ""), (9, "aaaa"), (10, "aaaa\n\nbbbb"), (13, "aaaa\n\nbbbb\n\nc")],
)
def test_context_packing(spark, max_chars, context):
    hits_df = make_hits(
        spark, {(1, "dense"): [("purged", 9), ("a", 3), ("b", 2), ("c", 2)]}
    )
    documents_df = spark.createDataFrame(
        [("a", "aaaa"), ("b", "bbbb"), ("c", "c")], "id string, text string"
    )
    contexts_df = build_logged_contexts(
        hits_df, questions(spark, 2), documents_df, k=3, max_chars=max_chars
    ).orderBy("query_id")
    expected_chunk_ids = [text[0] for text in context.split()]
    assert [(row.context, row.chunk_ids) for row in contexts_df.collect()] == [
        (context, expected_chunk_ids),
        ("", []),
    ]
