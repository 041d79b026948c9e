"""Search evaluation: end-to-end metrics on test questions, and parameter tuning."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import product
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.ids import chunk_id
from paperloom.models.scorers import PairScorer
from paperloom.operators.chunking import Chunker, chunk_texts
from paperloom.operators.dense import search_by_widths
from paperloom.operators.fusion import (
    RETRIEVERS,
    fuse_by_weight_grid,
    fuse_by_rank,
    rank_hybrid_and_baselines,
    merge_candidates,
)
from paperloom.operators.hits import candidates_from_hits, top_hits, top_papers
from paperloom.operators.lexical_index import Bm25
from paperloom.operators.lexical_search import search_grid, search_texts
from paperloom.operators.matching import Ranking
from paperloom.operators.metadata import with_base_id_and_version
from paperloom.operators.metrics import (
    expand_variants,
    grade_run,
    compute_mean_metrics,
    compute_paired_gains,
    get_relevant_grades,
    pivot_by_variant,
    with_ndcg,
    with_recall,
)
from paperloom.operators.question_sets import (
    sample_sentence_questions,
    sample_title_questions,
)
from paperloom.operators.rerank import rerank
from paperloom.operators.skew import (
    repartition_by_key,
    repartition_small_scan,
    estimate_num_tasks,
)
from paperloom.plans.search import Retriever
from paperloom.sources.storage import materialize, save, run_concurrently

NDCG_K = 10
RECALL_K = 50


def evaluate_search(
    retriever: Retriever,
    questions: DataFrame,
    judgments: DataFrame,
    out_dir: str,
    ndcg_k: int = NDCG_K,
    recall_k: int = RECALL_K,
) -> DataFrame:
    """Compute mean nDCG and recall for lexical, dense and hybrid search.

    Each system's results are written to ``runs/<system>``, and per-question metrics to ``metrics``.
    """
    depth = max(ndcg_k, recall_k)
    named_runs = zip(RETRIEVERS, retriever.retrieve(questions, depth))
    saved_runs = run_concurrently(
        questions.sparkSession,
        *(partial(save, run, f"{out_dir}/runs/{name}") for name, run in named_runs),
    )
    runs = dict(zip(RETRIEVERS, saved_runs))
    runs["hybrid"] = save(
        fuse_by_rank(merge_candidates(*saved_runs), depth).select(
            *saved_runs[0].columns
        ),
        f"{out_dir}/runs/hybrid",
    )

    systems = {"system": list(runs)}
    graded = grade_run(
        _union_runs(runs, "system"),
        get_relevant_grades(judgments),
        questions,
        systems,
        depth,
    )
    query_metrics = with_recall(with_ndcg(graded, ndcg_k), recall_k).select(
        "query_id", "system", "ndcg", "recall"
    )
    return compute_mean_metrics(
        save(query_metrics, f"{out_dir}/metrics"), systems, ["ndcg", "recall"]
    )


def write_test_set(
    documents: DataFrame, out_dir: str, n: int = 1000, seed: int = 42
) -> DataFrame:
    """Write sampled sentences as ``questions``, with ``judgments`` marking each source document as relevant."""
    questions = save(
        sample_sentence_questions(documents, n, seed).withColumnRenamed(
            "id", "chunk_id"
        ),
        f"{out_dir}/questions",
    )
    graded = questions.selectExpr("*", "1 AS grade")
    save(
        graded.selectExpr("query_id", "chunk_id", "'synthetic' AS assessor", "grade"),
        f"{out_dir}/judgments",
    )
    return graded


def evaluate_title_retrieval(
    papers: DataFrame, n: int = 200, seed: int = 42
) -> DataFrame:
    """Search all abstracts with n sampled titles, and return each source paper's ``own_rank``, nDCG and recall."""
    questions = materialize(sample_title_questions(papers, n, seed))
    run = search_texts(
        papers.selectExpr("paper_id AS id", "summary AS text"),
        questions,
        Ranking(RECALL_K),
    )
    return questions.join(run.filter("id = query_id"), "query_id", "left").selectExpr(
        "query_id AS paper_id",
        "rank AS own_rank",
        f"if(rank <= {NDCG_K}, 1 / log2(rank + 1), 0d) AS ndcg",
        "if(rank IS NULL, 0d, 1d) AS recall",
    )


def tune_bm25(
    documents: DataFrame,
    questions: DataFrame,
    judgments: DataFrame,
    k1s: Sequence[float],
    bs: Sequence[float],
) -> DataFrame:
    """Compute mean nDCG for every combination of k1 and b."""
    grid = {"k1": k1s, "b": bs}
    run = search_grid(
        documents, questions, NDCG_K, [Bm25(k1, b) for k1, b in product(k1s, bs)]
    )
    return compute_mean_metrics(
        _compute_ndcg_per_query(run, judgments, questions, grid), grid, ["ndcg"]
    )


def compare_chunk_sizes(
    passages: DataFrame,
    questions: DataFrame,
    judgments: DataFrame,
    sizes: Sequence[int],
) -> DataFrame:
    """Rechunk the stored papers at each ``chunk_size``, and return n_chunks and paper-level BM25 nDCG and recall.

    Each paper takes its maximum chunk score and the maximum grade of its stored passages, across all versions.
    """
    full_text_expr = (
        "array_join(sort_array(collect_list(struct(chunk_no, text))).text, '') AS text"
    )
    texts = repartition_small_scan(
        materialize(passages.groupBy("paper_id").agg(F.expr(full_text_expr))),
        "paper_id",
    )

    def run_trial(size: int) -> tuple[DataFrame, DataFrame]:
        raw_chunks = with_base_id_and_version(
            chunk_texts(texts, "paper_id", "text", Chunker(None, target_chars=size))
        )
        chunks = materialize(
            raw_chunks.select(
                chunk_id("paper_id", "chunk_no").alias("id"), "base_id", "text"
            )
        )
        run = search_texts(chunks, questions, Ranking(RECALL_K, best_per="base_id"))
        size_expr = f"{size} AS chunk_size"
        chunk_count = chunks.selectExpr(size_expr, "count(*) AS n_chunks")
        return (
            run.selectExpr("query_id", size_expr, "base_id AS id", "rank"),
            chunk_count,
        )

    trials = run_concurrently(
        passages.sparkSession, *(partial(run_trial, size) for size in sizes)
    )
    runs, chunk_counts = (reduce(DataFrame.union, dfs) for dfs in zip(*trials))
    variants = {"chunk_size": sizes}
    graded = grade_run(
        runs,
        _get_paper_grades(judgments, with_base_id_and_version(passages)),
        questions,
        variants,
        RECALL_K,
    )
    query_metrics = with_recall(with_ndcg(graded, NDCG_K), RECALL_K)
    return chunk_counts.join(
        compute_mean_metrics(query_metrics, variants, ["ndcg", "recall"]), "chunk_size"
    )


def compare_widths(
    documents: DataFrame,
    questions: DataFrame,
    judgments: DataFrame,
    widths: Sequence[int],
) -> DataFrame:
    """Compute nDCG and hit overlap with the largest width (``n_shared``) per question and embedding width."""
    variants = {"width": widths}
    run = materialize(search_by_widths(documents, questions, widths, NDCG_K))
    shared_hits = run.join(
        run.filter(f"width = {max(widths)}"), ["query_id", "id"], "left_semi"
    )
    return (
        expand_variants(questions.select("query_id"), variants)
        .join(
            shared_hits.groupBy("query_id", "width").count(),
            ["query_id", "width"],
            "left",
        )
        .join(
            _compute_ndcg_per_query(run, judgments, questions, variants),
            ["query_id", "width"],
            "left",
        )
        .selectExpr("query_id", "width", "int(coalesce(count, 0)) AS n_shared", "ndcg")
    )


def grade_logged_lists(
    hits: DataFrame, queries: DataFrame, judgments: DataFrame, depth: int
) -> DataFrame:
    """Apply ``grade_run`` to each retriever's logged result lists."""
    return _grade_run_partitioned(
        top_hits(hits, depth), judgments, queries, {"retriever": RETRIEVERS}, depth
    )


def compute_paper_level_curves(
    hits: DataFrame,
    queries: DataFrame,
    judgments: DataFrame,
    doc_to_paper: DataFrame,
    cutoffs: Sequence[int],
) -> DataFrame:
    """Compute mean nDCG and recall per retriever and cutoff ``k``, using each paper's top document score and grade."""
    run = top_papers(hits, doc_to_paper, max(cutoffs)).withColumnRenamed(
        "base_id", "id"
    )
    graded = grade_run(
        run,
        _get_paper_grades(judgments, doc_to_paper),
        queries,
        {"retriever": RETRIEVERS},
        max(cutoffs),
    )
    query_metrics = with_recall(
        with_ndcg(expand_variants(graded, {"k": cutoffs}), "k"), "k"
    )
    return compute_mean_metrics(
        query_metrics, {"retriever": RETRIEVERS, "k": cutoffs}, ["ndcg", "recall"]
    )


def sweep_dense_weight(
    hits: DataFrame, queries: DataFrame, judgments: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute the mean nDCG of score fusion for every ``dense_percent``."""
    variants = {"dense_percent": percents}
    run = candidates_from_hits(
        hits,
        ranks=False,
        scaled=True,
        fuse=lambda candidates: fuse_by_weight_grid(candidates, NDCG_K, percents),
    )
    return compute_mean_metrics(
        _compute_ndcg_per_query(run, judgments, queries, variants), variants, ["ndcg"]
    )


def compute_hybrid_gains(
    hits: DataFrame, queries: DataFrame, judgments: DataFrame
) -> DataFrame:
    """Compute the nDCG gain of rank fusion over each individual retriever, paired by query."""
    run = candidates_from_hits(
        hits, fuse=lambda candidates: rank_hybrid_and_baselines(candidates, NDCG_K)
    )
    query_metrics = _compute_ndcg_per_query(
        run, judgments, queries, {"retriever": [*RETRIEVERS, "hybrid"]}
    )
    return compute_paired_gains(
        repartition_by_key(query_metrics, estimate_num_tasks(queries), "query_id"),
        "retriever",
        "hybrid",
        RETRIEVERS,
        "ndcg",
    )


def compute_rerank_gains(
    hits: DataFrame,
    queries: DataFrame,
    documents: DataFrame,
    judgments: DataFrame,
    scorer: PairScorer,
    depth: int = 50,
) -> DataFrame:
    """Rerank each query's top ``depth`` fused hits, and return its ``ndcg_before`` and ``ndcg_after``."""
    top_candidates = candidates_from_hits(
        hits, fuse=lambda candidates: fuse_by_rank(candidates, depth)
    )
    fused = top_candidates.selectExpr("query_id", "id", "rank AS fused_rank")
    reranked = rerank(fused, queries, documents, scorer, depth, keep_unknown=True)
    run = reranked.selectExpr(
        "query_id",
        "id",
        "stack(2, 'before', fused_rank, 'after', rank) AS (moment, rank)",
    )
    phases = ["before", "after"]
    return pivot_by_variant(
        _compute_ndcg_per_query(run, judgments, queries, {"moment": phases}),
        "moment",
        phases,
        "ndcg",
    )


def _get_paper_grades(judgments: DataFrame, doc_to_paper: DataFrame) -> DataFrame:
    document_grades = get_relevant_grades(judgments).join(doc_to_paper, "id")
    return get_relevant_grades(
        document_grades.selectExpr("query_id", "base_id AS id", "grade")
    )


def _grade_run_partitioned(
    run: DataFrame,
    judgments: DataFrame,
    queries: DataFrame,
    variants: Mapping,
    depth: int,
) -> DataFrame:
    """Apply ``grade_run`` in tasks of bounded size. The run's size is estimated from its queries to avoid computing it."""
    n_tasks = max(
        estimate_num_tasks(judgments),
        estimate_num_tasks(queries, weight=depth * prod(map(len, variants.values()))),
    )
    return grade_run(
        run, get_relevant_grades(judgments, n_tasks), queries, variants, depth, n_tasks
    )


def _compute_ndcg_per_query(
    run: DataFrame, judgments: DataFrame, queries: DataFrame, variants: Mapping
) -> DataFrame:
    return with_ndcg(
        _grade_run_partitioned(run, judgments, queries, variants, NDCG_K), NDCG_K
    )


def _union_runs(runs: Mapping[str, DataFrame], variant_col: str) -> DataFrame:
    labelled_runs = (
        run.selectExpr("query_id", f"'{name}' AS {variant_col}", "id", "rank")
        for name, run in runs.items()
    )
    return reduce(DataFrame.union, labelled_runs)
