"""Fuse lexical and dense search results into a single ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.operators.ranking import top_k_by_score

RETRIEVERS = ("lexical", "dense")
RANK_CONSTANT = 60


def candidates(
    results: DataFrame, value_cols: Sequence[str] = ("score", "rank")
) -> DataFrame:
    """Pivot results on ``retriever`` into one row per query and document, with columns such as ``lexical_rank``.

    A retriever's columns are null if it did not return the document.
    """
    pivot_exprs = (
        F.expr(
            f"max({value_col}) FILTER (WHERE retriever = '{retriever}') AS {retriever}_{value_col}"
        )
        for retriever in RETRIEVERS
        for value_col in value_cols
    )
    return results.groupBy("query_id", "id").agg(*pivot_exprs)


def merge_candidates(lexical: DataFrame, dense: DataFrame) -> DataFrame:
    """Union lexical and dense search results and pivot them with ``candidates``."""
    lexical, dense = (
        run.selectExpr("query_id", f"'{retriever}' AS retriever", "id", "score", "rank")
        for retriever, run in zip(RETRIEVERS, (lexical, dense))
    )
    # Search results are bounded per query, so one shuffle can serve this step and the final ranking.
    return candidates(lexical.union(dense).repartition("query_id"))


def found_by() -> Column:
    return F.expr(
        "CASE WHEN dense_rank IS NULL THEN 'lexical' WHEN lexical_rank IS NULL THEN 'dense' ELSE 'both' END"
    )


def fuse_by_rank(
    candidates_df: DataFrame, k: int, rank_constant: int = RANK_CONSTANT
) -> DataFrame:
    """Return the top k by reciprocal rank fusion (Cormack et al. 2009), which ignores score magnitudes."""
    return top_k_by_score(
        candidates_df.withColumn("score", F.expr(_rrf_score_sql(rank_constant))), k
    )


def rank_hybrid_and_baselines(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the top k for each ``retriever`` and for ``fuse_by_rank`` (as retriever "hybrid") in one pass."""
    baselines_sql = ", ".join(
        f"'{retriever}', -double({retriever}_rank)" for retriever in RETRIEVERS
    )
    unpivot_sql = f"stack(3, {baselines_sql}, 'hybrid', {_rrf_score_sql(RANK_CONSTANT)}) AS (retriever, score)"
    scored = candidates_df.selectExpr("query_id", "id", unpivot_sql).filter(
        f"score >= -{k}"
    )
    return top_k_by_score(scored, k, ["query_id", "retriever"]).drop("score")


def fuse_by_score(
    candidates_df: DataFrame, k: int, dense_weight: float = 0.5
) -> DataFrame:
    """Return the top k by a weighted sum of scaled scores (Fox and Shaw 1994). Missing scores default to 0."""
    score = F.expr(
        f"{dense_weight}d * dense_scaled + (1 - {dense_weight}d) * lexical_scaled"
    )
    return top_k_by_score(
        _fill_missing_scores(candidates_df).withColumn("score", score), k
    )


def fuse_by_weight_grid(
    candidates_df: DataFrame, k: int, dense_percents: Sequence[int]
) -> DataFrame:
    """Compute the ``fuse_by_score`` ranking for every ``dense_percent`` in one pass."""
    weight_grid = _fill_missing_scores(candidates_df).withColumn(
        "dense_percent", F.explode(F.lit(list(dense_percents)))
    )
    score = F.expr(
        "(dense_percent * dense_scaled + (100 - dense_percent) * lexical_scaled) / 100"
    )
    return top_k_by_score(
        weight_grid.withColumn("score", score), k, ["query_id", "dense_percent"]
    )


def _rrf_score_sql(rank_constant: int) -> str:
    return " + ".join(
        f"coalesce(1d / ({rank_constant} + {retriever}_rank), 0d)"
        for retriever in RETRIEVERS
    )


def _fill_missing_scores(candidates_df: DataFrame) -> DataFrame:
    return candidates_df.fillna(
        0.0, [f"{retriever}_scaled" for retriever in RETRIEVERS]
    )
