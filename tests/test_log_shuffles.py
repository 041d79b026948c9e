"""Test that large hit logs are processed with limited shuffling and give the same results as the small-input path."""

import pytest

from paperloom.models.scorers import LateInteraction
from paperloom.operators.hits import get_retrieved_pairs, top_papers
from paperloom.operators.rerank import rerank
from paperloom.settings import (
    BROADCAST_QUERIES,
    HOT_KEY_ROWS,
    TASK_ROWS,
    get_parallelism,
)
from tests.helpers import assert_same_rows, configured, collect_rows, stages_run

N_HITS = 24_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_TASKS_CONF = {**NO_BROADCAST_CONF, TASK_ROWS.name: 4000, HOT_KEY_ROWS.name: 1000}
NO_QUERY_BROADCAST_CONF = {**SMALL_TASKS_CONF, BROADCAST_QUERIES.name: 1}


def get_max_task_shuffle_records(spark, stages):
    status_store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = [status_store.taskList(stage.stageId(), 0, 1000) for stage in stages]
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


def make_hit_log(spark, query_expr="id div 200", document_expr="pmod(hash(id), 600)"):
    return spark.range(N_HITS, numPartitions=2).selectExpr(
        f"{query_expr} AS query_id",
        "'dense' AS retriever",
        f"bigint({document_expr}) AS id",
        "double(hash(id, 1)) AS score",
    )


@pytest.mark.parametrize(
    "query, document",
    [
        ("id div 200", "pmod(hash(id), 600)"),
        ("if(id % 3 = 0, 0, id div 200)", "pmod(hash(id), 600)"),
        ("id div 200", "if(id % 3 = 0, 0, pmod(hash(id), 600))"),
        ("if(id % 3 = 0, 0, id div 200)", "if(id % 3 = 0, 0, pmod(hash(id), 600))"),
    ],
    ids=["even", "hot_query", "hot_document", "hot_pair"],
)
def test_top_papers_shuffles_hits_at_most_twice(spark, query, document):
    hits = make_hit_log(spark, query, document)
    passage_to_paper = spark.range(600).selectExpr("id", "id div 2 AS base_id")
    with configured(spark, SMALL_TASKS_CONF), stages_run(spark) as stages:
        actual = top_papers(hits, passage_to_paper, 10).collect()
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.1 * N_HITS
    assert get_max_task_shuffle_records(spark, stages) < 5000
    assert sorted(actual) == sorted(top_papers(hits, passage_to_paper, 10).collect())


def test_large_passage_table_is_joined_in_small_partitions(spark):
    passage_to_paper = spark.range(100_000).selectExpr("id", "id div 2 AS base_id")
    with configured(spark, SMALL_TASKS_CONF), stages_run(spark) as stages:
        top_papers(make_hit_log(spark), passage_to_paper, 10).collect()
    assert get_max_task_shuffle_records(spark, stages) < 6500


@pytest.mark.parametrize("task_rows, hot_rows", [(1000, 1000), (4, 1000), (4, 2)])
def test_top_papers_edge_cases_match_across_execution_paths(spark, task_rows, hot_rows):
    hit_rows = [
        (1, "dense", "a1", 0.2),
        (1, "dense", "a1", 0.9),
        (1, "dense", "a2", 0.9),
        (1, "dense", "twice", 0.5),
        (1, "dense", "twice", 0.5),
        (1, "dense", "orphan", 0.4),
        (1, "dense", "unknown", 1.0),
        (1, "dense", None, 1.0),
        (1, None, "a1", 0.3),
        (2, "dense", "a2", None),
        *[(None, "dense", "a2", 0.1)] * 3,
    ]
    hits = spark.createDataFrame(
        hit_rows, "query_id long, retriever string, id string, score double"
    )
    passage_rows = [
        ("a1", "a"),
        ("a2", "a"),
        ("twice", "b"),
        ("twice", "b"),
        ("orphan", None),
        (None, "c"),
    ]
    passage_to_paper = spark.createDataFrame(passage_rows, "id string, base_id string")
    with configured(
        spark,
        {**NO_BROADCAST_CONF, TASK_ROWS.name: task_rows, HOT_KEY_ROWS.name: hot_rows},
    ):
        assert top_papers(hits.limit(0), passage_to_paper, 3).isEmpty()
        actual = top_papers(hits, passage_to_paper, 3).collect()
    assert sorted(map(tuple, actual), key=str) == [
        (1, "dense", "a", 0.9, "a1", 2, 1),
        (1, "dense", "b", 0.5, "twice", 2, 2),
        (1, "dense", None, 0.4, "orphan", 1, 3),
        (1, None, "a", 0.3, "a1", 1, 1),
        (None, "dense", "a", 0.1, "a2", 1, 1),
    ]


def make_token_vectors(spark, key_column, n_rows, n_tokens):
    vectors_expr = f"transform(sequence(1, {n_tokens}), t -> transform(sequence(1, 16), i -> float(hash(id, t, i))))"
    return spark.range(n_rows, numPartitions=2).selectExpr(
        f"id AS {key_column}", f"{vectors_expr} AS token_vectors"
    )


def test_rerank_limits_query_replication_in_shuffle(spark):
    queries = make_token_vectors(spark, "query_id", 120, 8)
    passages = make_token_vectors(spark, "id", 600, 2)
    pairs = get_retrieved_pairs(make_hit_log(spark))
    with configured(
        spark, {**NO_QUERY_BROADCAST_CONF, TASK_ROWS.name: 250}
    ), stages_run(spark) as stages:
        actual = collect_rows(rerank(pairs, queries, passages, LateInteraction(), 10))
    matrix_bytes = 8 * 16 * 4
    n_copies = max(30, get_parallelism(spark))
    assert (
        max(stage.shuffleWriteBytes() for stage in stages)
        < 120 * n_copies * matrix_bytes + 20 * N_HITS
    )
    assert_same_rows(
        actual, collect_rows(rerank(pairs, queries, passages, LateInteraction(), 10))
    )


def test_rerank_plan_uses_shuffled_hash_join_without_arrow_eval(spark, capsys):
    queries = make_token_vectors(spark, "query_id", 120, 2)
    passages = make_token_vectors(spark, "id", 600, 2)
    with configured(spark, NO_QUERY_BROADCAST_CONF):
        rerank(
            get_retrieved_pairs(make_hit_log(spark)),
            queries,
            passages,
            LateInteraction(),
            10,
        ).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [id" in plan and "ArrowEvalPython" not in plan


def test_long_passages_are_joined_in_small_partitions(spark):
    queries = make_token_vectors(spark, "query_id", 120, 2)
    passages = make_token_vectors(spark, "id", 600, 400)
    with configured(spark, NO_QUERY_BROADCAST_CONF), stages_run(spark) as stages:
        rerank(
            get_retrieved_pairs(make_hit_log(spark)),
            queries,
            passages,
            LateInteraction(),
            10,
        ).collect()
    assert max(stage.numTasks() for stage in stages) >= 600 * 400 * 16 * 4 / (
        100 * 4000
    )


def test_skewed_passage_key_is_spread_across_tasks(spark):
    queries = make_token_vectors(spark, "query_id", 8000, 2)
    passages = make_token_vectors(spark, "id", 600, 2)
    pairs = get_retrieved_pairs(
        make_hit_log(spark, "id div 3", "if(id % 3 = 0, 0, pmod(hash(id), 600))")
    )
    with configured(spark, NO_QUERY_BROADCAST_CONF), stages_run(spark) as stages:
        actual = collect_rows(rerank(pairs, queries, passages, LateInteraction(), 2))
    scoring_stages = [
        stage
        for stage in stages
        if stage.shuffleReadRecords() > 20_000 and stage.shuffleWriteRecords()
    ][-1:]
    assert get_max_task_shuffle_records(spark, scoring_stages) < 8000
    assert_same_rows(
        actual, collect_rows(rerank(pairs, queries, passages, LateInteraction(), 2))
    )


@pytest.mark.parametrize("keep_unknown", [False, True])
@pytest.mark.parametrize(
    "settings", [{}, {TASK_ROWS.name: 4}, {TASK_ROWS.name: 4, HOT_KEY_ROWS.name: 1}]
)
def test_rerank_edge_cases_match_across_execution_paths(spark, settings, keep_unknown):
    vectors_ddl = "token_vectors array<array<float>>"
    query_rows = [(1, [[1.0, 0.0]]), (2, None), (None, [[1.0, 0.0]])]
    passage_rows = [
        *[("twice", [[2.0, 0.0]])] * 2,
        ("opposite", [[-1.0, 0.0]]),
        ("empty", []),
        ("null", None),
        (None, []),
    ]
    pair_rows = [
        (1, passage_id)
        for passage_id in ("twice", "opposite", "empty", "null", "unknown", None)
    ]
    pairs = spark.createDataFrame(
        [*pair_rows, (2, "twice"), (3, "twice"), (None, "empty")],
        "query_id long, id string",
    )
    queries = spark.createDataFrame(query_rows, f"query_id long, {vectors_ddl}")
    passages = spark.createDataFrame(passage_rows, f"id string, {vectors_ddl}")
    with configured(spark, {**NO_QUERY_BROADCAST_CONF, **settings}):
        actual = rerank(
            pairs, queries, passages, LateInteraction(), 10, keep_unknown
        ).sort("query_id", "rank")
        without_passages = rerank(
            pairs, queries, passages.limit(0), LateInteraction(), 10, keep_unknown
        )
        assert without_passages.count() == (7 if keep_unknown else 0)
        zero_score_ids = (
            [None, "empty", "null", "unknown"] if keep_unknown else ["empty", "null"]
        )
        assert [(row.query_id, row.id, row.score) for row in actual.collect()] == [
            *[(1, "twice", 1.0)] * 2,
            *((1, passage_id, 0.0) for passage_id in zero_score_ids),
            (1, "opposite", -1.0),
            *[(2, "twice", 0.0)] * 2,
        ]
