"""Check that per-task memory usage stays bounded as the input tables grow."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paperloom.functions.matrices import batches_to_tables
from paperloom.operators import encoder_training
from paperloom.operators.matching import (
    Ranking,
    make_exhaustive_matcher,
    match_broadcast,
)
from paperloom.queries import evaluation, evaluation_sql, logged_hits, logged_hits_sql
from tests import awkward_tables
from tests.helpers import assert_same_rows, configured, collect_rows, run_sql


def test_large_model_is_trained_in_bounded_blocks(spark, monkeypatch):
    text_expr = "array_join(transform(sequence(0, 999 + id), i -> concat('w', id * 900 + i)), ' ') AS text"
    texts = spark.range(100).selectExpr(text_expr)
    block_sizes = []
    original_sum = encoder_training.sum_over_batches

    def recording_sum(df, add_batch, shape):
        block_sizes.append(np.prod(shape))
        return original_sum(df, add_batch, shape)

    monkeypatch.setattr(encoder_training, "sum_over_batches", recording_sum)
    encoder = encoder_training.train_term_encoder(texts, min_df=1, passes=1)
    assert max(block_sizes) <= 1 << 21 < encoder.vectors.size == sum(block_sizes)
    monkeypatch.setattr(encoder_training, "_NUMBERS_PER_TASK", 1 << 25)
    assert np.allclose(
        encoder.vectors,
        encoder_training.train_term_encoder(texts, min_df=1, passes=1).vectors,
        atol=1e-6,
    )


def test_oversized_arrow_batch_is_split_into_small_tables():
    batch = pa.record_batch({"id": range(3000), "text": ["word " * 2000] * 3000})
    tables = list(batches_to_tables([batch], 32_768))
    assert max(table.nbytes for table in tables) < 11 << 20
    assert pa.concat_tables(tables).equals(pa.table(batch))


def test_documents_with_many_tokens_are_scored_in_small_blocks(spark):
    def make_block_size_scorer(block):
        return lambda queries: np.full(
            (queries.num_rows, block.num_rows), float(block.nbytes)
        )

    documents = spark.range(30_000, numPartitions=1).selectExpr(
        "id", "array_repeat('word', 100) AS tokens"
    )
    query_df = spark.sql("SELECT 1 AS query_id")
    top_hit = match_broadcast(
        documents,
        query_df.toArrow(),
        query_df.schema,
        make_exhaustive_matcher(make_block_size_scorer),
        Ranking(1),
    )
    assert top_hit.first().score < 11 << 20


@pytest.fixture(scope="module")
def long_log(spark, tmp_path_factory):
    """Write a skewed log of 24,000 hits for ten queries, one of which accounts for half of the hits."""
    data_dir = awkward_tables.write(tmp_path_factory.mktemp("long_log"), {})
    key_exprs = (
        "if(id < 12000, 0, 1 + id % 9) AS query_id",
        "string(id div 2 % 6000) AS chunk_id",
    )
    retriever_expr = "if(id % 2 = 0, 'lexical', 'dense') AS retriever"
    content_exprs = (
        "concat('text ', id) AS text",
        "array(array(float(1 + id % 5), float(id % 3))) AS token_vectors",
    )
    tables = {
        "retrieval_hits": spark.range(24_000).selectExpr(
            *key_exprs, retriever_expr, "double(hash(id) % 500) AS score"
        ),
        "judgments": spark.range(0, 24_000, 13).selectExpr(
            *key_exprs, "int(id % 4) AS grade"
        ),
        "passages": spark.range(5000).selectExpr(
            "string(id) AS chunk_id", *content_exprs
        ),
        "search_queries": spark.range(10).selectExpr("id AS query_id", *content_exprs),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), f"{data_dir}/{name}.parquet")
    return data_dir


def get_max_task_shuffle_records(spark, job_group):
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    task_lists = [context.statusStore().taskList(stage, 0, 1000) for stage in stages]
    task_metrics = (
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    )
    return max(
        metrics.get().shuffleReadMetrics().recordsRead()
        for metrics in task_metrics
        if metrics.isDefined()
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (evaluation.sweep_fusion_weight, evaluation_sql.SWEEP_FUSION_WEIGHT),
        (evaluation.compare_retrievers, evaluation_sql.COMPARE_RETRIEVERS),
        (logged_hits.fuse_reciprocal_rank, logged_hits_sql.FUSE_RECIPROCAL_RANK),
        (logged_hits.fuse_weighted_scores, logged_hits_sql.FUSE_WEIGHTED_SCORES),
        (logged_hits.union_candidates, logged_hits_sql.UNION_CANDIDATES),
        (evaluation.rerank_gain, evaluation_sql.RERANK_GAIN),
        (evaluation.retriever_overlap, evaluation_sql.RETRIEVER_OVERLAP),
        (logged_hits.pack_answer_context, logged_hits_sql.PACK_ANSWER_CONTEXT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_shuffle_read_per_task_is_bounded_for_skewed_log(spark, long_log, query, sql):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", query.__name__)
    try:
        with configured(
            spark,
            {"spark.paperloom.taskRows": 2000, "spark.paperloom.hotKeyRows": 2000},
        ):
            actual = collect_rows(query(spark, long_log))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_max_task_shuffle_records(spark, query.__name__) <= 8000
    assert_same_rows(actual, run_sql(long_log, sql).to_pylist())


@pytest.fixture(scope="module")
def wide_log(spark, tmp_path_factory):
    """Write 24,000 judged hits: 3,000 for one query, and too few for each other query for a top-k limit to drop any."""
    data_dir = awkward_tables.write(tmp_path_factory.mktemp("wide_log"), {})
    key_exprs = (
        "if(id < 3000, 0, id div 10) AS query_id",
        "string(id * 3 div 4) AS chunk_id",
    )
    retriever_expr = "if(id % 2 = 0, 'lexical', 'dense') AS retriever"
    tables = {
        "retrieval_hits": spark.range(24_000).selectExpr(
            *key_exprs, retriever_expr, "double(hash(id) % 500) AS score"
        ),
        "judgments": spark.range(24_000).selectExpr(
            *key_exprs, "pmod(hash(id, 1), 4) AS grade"
        ),
        "search_queries": spark.range(2390).selectExpr("id AS query_id"),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), f"{data_dir}/{name}.parquet")
    return data_dir


@pytest.mark.parametrize(
    "query, sql",
    [
        (evaluation.compare_retrievers, evaluation_sql.COMPARE_RETRIEVERS),
        (evaluation.ndcg_at_10, evaluation_sql.NDCG_AT_10),
        (logged_hits.fuse_reciprocal_rank, logged_hits_sql.FUSE_RECIPROCAL_RANK),
        (logged_hits.fuse_weighted_scores, logged_hits_sql.FUSE_WEIGHTED_SCORES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_shuffle_read_per_task_is_bounded_for_many_queries(spark, wide_log, query, sql):
    job_group = f"{query.__name__} of many questions"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with configured(
            spark,
            {"spark.paperloom.taskRows": 2000, "spark.paperloom.hotKeyRows": 2000},
        ):
            actual = collect_rows(query(spark, wide_log))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_max_task_shuffle_records(spark, job_group) <= 4000
    assert_same_rows(actual, run_sql(wide_log, sql).to_pylist())
