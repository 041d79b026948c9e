"""Build ranked result lists from hits logged by external search engines.

A result list holds one retriever's hits for one query. Hits with a null score are ignored, and duplicate
documents keep only their highest score. A recurring query can account for a large fraction of the log,
so large lists are always split across tasks. The task count scales with the log to keep partition sizes bounded.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperloom.operators.fusion import RETRIEVERS, candidates
from paperloom.operators.ranking import with_distributed_rank, top_k
from paperloom.operators.skew import HotKeys, repartition_by_key, estimate_num_tasks
from paperloom.settings import get_parallelism

RESULT_LIST_KEY = ["query_id", "retriever"]


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Return one ``(query_id, retriever, id, score)`` row per document in each list, with its highest score."""
    return (
        hits.filter("score IS NOT NULL")
        .groupBy(*RESULT_LIST_KEY, "id")
        .agg(F.expr("max(score) AS score"))
    )


def get_retrieved_pairs(hits: DataFrame) -> DataFrame:
    """Return the distinct ``(query_id, id)`` pairs across all retrievers."""
    return hits.filter("score IS NOT NULL").select("query_id", "id").distinct()


def top_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top k documents in each result list, with their ``rank``."""

    def select_top_k(df: DataFrame) -> DataFrame:
        return top_k(deduplicate_hits(df), RESULT_LIST_KEY, _ranking_order(), k)

    hits, n_tasks = hits.select(*RESULT_LIST_KEY, "id", "score"), estimate_num_tasks(
        hits
    )
    if n_tasks > 1 and (hot_queries := HotKeys.find(hits, "query_id")):
        hot_hits = hot_queries.hot_rows(hits)
        hot_top_k = select_top_k(
            repartition_by_key(hot_hits, estimate_num_tasks(hot_hits), "query_id", "id")
        )
        hits = hot_queries.cold_rows(hits).unionByName(hot_top_k.drop("rank"))
    return select_top_k(repartition_by_key(hits, n_tasks, "query_id"))


def candidates_from_hits(
    hits: DataFrame,
    ranks: bool = True,
    scaled: bool = False,
    fuse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build ``fusion.candidates`` from the full lists, with each retriever's ranks, min-max scaled scores, or both.

    Non-skewed queries need only one shuffle. Hot queries are split across tasks.
    ``fuse`` transforms the candidates into the result and must process each query independently. It runs before
    the union of hot and cold queries, since afterwards Spark would reshuffle all rows into a few partitions.
    """
    value_cols = [
        "score",
        *(["rank"] if ranks else []),
        *(["scaled"] if scaled else []),
    ]
    hot_queries = HotKeys.find(hits, "query_id")
    n_tasks = max(estimate_num_tasks(hits), get_parallelism(hits.sparkSession))

    list_window = Window.partitionBy(*RESULT_LIST_KEY)
    cold_hits = deduplicate_hits(
        hot_queries.cold_rows(hits).repartition(n_tasks, "query_id")
    ).withColumns(
        {
            "rank": F.row_number().over(list_window.orderBy(*_ranking_order())),
            "scaled": _scaled(
                lambda agg_name: f"{agg_name}(score) OVER (PARTITION BY query_id, retriever)"
            ),
        }
    )
    if not hot_queries:
        return fuse(candidates(cold_hits, value_cols))

    n_hot_tasks = estimate_num_tasks(hot_queries.hot_rows(hits))
    hot_hits = deduplicate_hits(
        repartition_by_key(hot_queries.hot_rows(hits), n_hot_tasks, "query_id", "id")
    )
    if ranks:
        hot_hits = with_distributed_rank(
            hot_hits, RESULT_LIST_KEY, _ranking_order(), n_hot_tasks
        )
    if scaled:
        # Safe to broadcast: one row per hot query and retriever, and the number of hot queries is bounded.
        bounds = hot_hits.groupBy(*RESULT_LIST_KEY).agg(
            F.expr("min(score) AS min_score"), F.expr("max(score) AS max_score")
        )
        hot_hits = hot_hits.join(F.broadcast(bounds), RESULT_LIST_KEY).withColumn(
            "scaled", _scaled("{}_score".format)
        )
    hot_hits = repartition_by_key(hot_hits, n_hot_tasks, "query_id", "id")
    return fuse(candidates(cold_hits, value_cols)).unionByName(
        fuse(candidates(hot_hits, value_cols))
    )


def top_papers(hits: DataFrame, paper_mapping: DataFrame, k: int) -> DataFrame:
    """Return the top k papers per result list, given an ``(id, base_id)`` mapping. Unmapped documents are dropped.

    A paper takes the score of its best document, ``best_id``; ``n_hits`` counts its documents in the list.
    A large log is shuffled twice: by document to deduplicate and join the papers, then by query to rank them.
    """
    # After each shuffle, a task buffers its rows in two operators.
    n_tasks = estimate_num_tasks(hits, weight=2)
    order = [F.desc("score"), "base_id"]

    def select_top_papers(df: DataFrame, *salt_cols: str) -> DataFrame:
        paper_scores = (
            repartition_by_key(df, n_tasks, "query_id", *salt_cols)
            .groupBy(*RESULT_LIST_KEY, *salt_cols, "base_id")
            .agg(
                F.expr("min(struct(-score AS cost, id)) AS best"),
                F.expr("count(*) AS n_hits"),
            )
            .selectExpr(
                *RESULT_LIST_KEY,
                *salt_cols,
                "base_id",
                "-best.cost AS score",
                "best.id AS best_id",
                "n_hits",
            )
        )
        return top_k(paper_scores, [*RESULT_LIST_KEY, *salt_cols], order, k)

    paper_hits = _join_paper_ids(hits, paper_mapping, n_tasks)
    if n_tasks > 1 and (hot_queries := HotKeys.find(hits, "query_id")):
        # Hot queries are salted by paper, so a list's top k papers are among the top k of its salt buckets.
        partial_top_k = select_top_papers(
            hot_queries.with_share(paper_hits, "base_id"), "_share"
        )
        return top_k(partial_top_k.drop("_share", "rank"), RESULT_LIST_KEY, order, k)
    return select_top_papers(paper_hits)


def unjudged_pool(hits: DataFrame, judgments: DataFrame, depth: int) -> DataFrame:
    """Return ungraded query-document pairs in the top ``depth`` of either list, with best_rank and n_lists."""
    pooled = (
        top_hits(hits, depth)
        .groupBy("query_id", "id")
        .agg(F.expr("min(rank) AS best_rank"), F.expr("int(count(*)) AS n_lists"))
    )
    graded = judgments.filter("grade IS NOT NULL").select("query_id", "id").distinct()
    return pooled.join(graded, ["query_id", "id"], "left_anti")


def compute_retriever_overlap(
    hits: DataFrame, relevant: DataFrame, queries: DataFrame, depth: int
) -> DataFrame:
    """Return each query's list sizes, overlap and relevant document counts by retriever, at cutoff ``depth``."""
    retrieved = top_hits(hits, depth).selectExpr(
        "query_id", "id", "retriever AS seen_in"
    )
    membership = (
        repartition_by_key(
            retrieved.union(relevant.selectExpr("query_id", "id", "'relevant'")),
            estimate_num_tasks(hits),
            "query_id",
            "id",
        )
        .groupBy("query_id", "id")
        .agg(
            *(
                F.expr(f"any(seen_in = '{source}') AS {source}")
                for source in (*RETRIEVERS, "relevant")
            )
        )
    )
    conditions = {
        "n_lexical": "lexical",
        "n_dense": "dense",
        "n_both": "lexical AND dense",
        "relevant_lexical_only": "relevant AND lexical AND NOT dense",
        "relevant_dense_only": "relevant AND dense AND NOT lexical",
        "relevant_both": "relevant AND lexical AND dense",
        "relevant_missed": "relevant AND NOT lexical AND NOT dense",
    }
    counts = membership.groupBy("query_id").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
    return (
        queries.select("query_id")
        .join(counts, "query_id", "left")
        .fillna(0, list(conditions))
    )


def _join_paper_ids(
    hits: DataFrame, paper_mapping: DataFrame, n_tasks: int
) -> DataFrame:
    """Apply ``deduplicate_hits`` and add each hit's ``base_id``. For a large log, both steps run in the same task."""
    hot_documents = HotKeys.find(hits, "id")
    if n_tasks <= 1:
        return hot_documents.join(
            deduplicate_hits(hits), paper_mapping, spread_by=["query_id"]
        )
    # The hash join holds a partition of ``paper_mapping`` in memory, so its size must be bounded too.
    n_tasks = max(n_tasks, estimate_num_tasks(paper_mapping))
    lookup = repartition_by_key(paper_mapping, n_tasks, "id").hint("shuffle_hash")
    cold_hits = deduplicate_hits(
        repartition_by_key(hot_documents.cold_rows(hits), n_tasks, "id")
    ).join(lookup, "id")
    if not hot_documents:
        return cold_hits
    # Deduplicate hot documents before the shuffle, since all their hits may belong to one result list.
    hot_hits = deduplicate_hits(hot_documents.hot_rows(hits))
    return cold_hits.unionByName(
        hot_documents.join(
            hot_hits, hot_documents.hot_rows(paper_mapping), spread_by=["query_id"]
        )
    )


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.asc("id")]


def _scaled(bound_sql: Callable[[str], str]) -> Column:
    """Min-max scale the score to [0, 1] within its result list. Return 1 if the minimum equals the maximum."""
    return F.expr(
        f"coalesce(try_divide(score - {bound_sql('min')}, {bound_sql('max')} - {bound_sql('min')}), 1d)"
    )
