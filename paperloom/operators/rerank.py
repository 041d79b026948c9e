"""Reranking candidates with a scorer that is too expensive to run on the whole corpus."""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperloom.models.scorers import LateInteraction, PairScorer
from paperloom.operators.matching import collect_if_small
from paperloom.operators.ranking import top_k_by_score
from paperloom.operators.skew import HotKeys, repartition_by_key, estimate_num_tasks
from paperloom.settings import TASK_ROWS, get_parallelism
from paperloom.sources.storage import materialize, run_concurrently

# A task that sorts only scores can handle this many times more pairs than one that sorts pairs with their matrices.
_STREAMED_PAIRS = 4
# Number of matrix elements that use about as much memory as one pair without features.
_VALUES_PER_ROW = 24


def rerank(
    candidates: DataFrame,
    queries: DataFrame,
    documents: DataFrame,
    scorer: PairScorer,
    k: int,
    keep_unknown: bool = False,
) -> DataFrame:
    """Recompute ``score`` for distinct ``(query_id, id)`` candidates and return the top k per query.

    Candidates with no matching query are dropped. Candidates with no matching document are also
    dropped, unless ``keep_unknown`` is set, in which case they score 0.
    """
    query_features = queries.select("query_id", scorer.features().alias("_question"))
    doc_features = documents.select("id", scorer.features().alias("_passage"))
    how = "left" if keep_unknown else "inner"
    spark = candidates.sparkSession
    if collect_if_small(query_features) is not None:
        # Pairs are shuffled without features. Skew is bounded: queries are few, and a document has at most one pair each.
        pairs = candidates.join(doc_features, "id", how).join(
            F.broadcast(query_features), "query_id"
        )
    else:
        candidates = materialize(candidates)
        hot_queries, hot_docs = run_concurrently(
            spark,
            *(partial(HotKeys.find, candidates, key) for key in ("query_id", "id"))
        )
        n_tasks = estimate_num_tasks(candidates)
        # One side's features must be shuffled with the pairs, so join the smaller query features first.
        with_query = hot_queries.join(
            candidates, query_features, spread_by=["id"], n_tasks=n_tasks
        )
        # Check the exact type, because a subclass may only support scoring Spark columns.
        if n_tasks > 1 and type(scorer) is LateInteraction:
            pairs = _join_passage_matrices(
                hot_docs.cold_rows(with_query), documents, scorer, how, n_tasks
            )
            if hot_docs:
                hot_pairs = hot_docs.hot_rows(with_query)
                hot_doc_features = hot_docs.hot_rows(doc_features)
                pairs = pairs.unionByName(
                    hot_docs.join(
                        hot_pairs, hot_doc_features, how, ["query_id"], n_tasks
                    )
                )
            return top_k_by_score(_score_in_batches(pairs.drop("score"), scorer), k)
        pairs = hot_docs.join(with_query, doc_features, how, ["query_id"], n_tasks)
    if scorer.costly:
        pairs = pairs.repartition(get_parallelism(spark))
    score = scorer.score(F.col("_question"), F.col("_passage"))
    if keep_unknown:
        score = F.when(F.isnull("_passage"), 0.0).otherwise(score)
    return top_k_by_score(
        pairs.withColumn("score", score).drop("_question", "_passage"), k
    )


def _join_passage_matrices(
    pairs: DataFrame,
    documents: DataFrame,
    scorer: LateInteraction,
    how: str,
    n_tasks: int,
) -> DataFrame:
    """Add ``_passage`` to the pairs using a shuffle hash join with a bounded build side per task.

    ``n_tasks`` is the number of tasks needed to sort the pairs. A hash join streams them unsorted, so fewer
    tasks suffice. That matters because a query's matrix is shuffled to every task that has one of its
    candidates, whereas duplicates within a task compress well.
    """
    spark = pairs.sparkSession
    matrix = scorer.features()
    n_elements = F.coalesce(F.size(matrix) * F.size(F.get(matrix, 0)), F.lit(0))
    # Each hash table entry has an overhead of two rows on top of its matrix elements.
    n_rows = documents.agg(F.sum(2 + n_elements / _VALUES_PER_ROW)).first()[0] or 0
    n_tasks = math.ceil(
        max(
            n_tasks / _STREAMED_PAIRS,
            n_rows / TASK_ROWS.get(spark),
            get_parallelism(spark),
        )
    )
    # Project after the shuffle: when two shuffles feed a join directly, Spark raises the partition count to its default.
    lookup = repartition_by_key(documents, n_tasks, "id").select(
        "id", matrix.alias("_passage")
    )
    return repartition_by_key(pairs, n_tasks, "id").join(
        lookup.hint("shuffle_hash"), "id", how
    )


def _score_in_batches(pairs: DataFrame, scorer: LateInteraction) -> DataFrame:
    """Replace both matrix columns with their ``score``. With a UDF, Spark would buffer them while awaiting results."""
    feature_cols = ["_question", "_passage"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns(feature_cols).append_column(
                "score", scorer.score(*(batch[col] for col in feature_cols))
            )

    return pairs.mapInArrow(
        score_batches,
        StructType(list(pairs.drop(*feature_cols).schema)).add("score", "double"),
    )
