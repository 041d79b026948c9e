import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paperloom.models.scorers import TokenOverlap
from paperloom.operators.ranking import with_distributed_rank, top_k
from paperloom.operators.rerank import rerank
from paperloom.operators.skew import HotKeys
from paperloom.queries import chunks, evaluation, metadata, vectors
from tests.helpers import AT_SCALE_CONF, assert_same_rows, configured, collect_rows


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame: half the rows share one key, a quarter have a null key, and most scores are tied."""
    with configured(spark, {**AT_SCALE_CONF, "spark.sql.shuffle.partitions": 8}):
        yield spark.range(4000).selectExpr(
            "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key",
            "id",
            "greatest(id % 10, 8) AS score",
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, skewed, how):
    right_df = spark.range(600).selectExpr("id div 2 AS key", "id AS detail")
    joined = HotKeys.find(skewed, "key").join(skewed, right_df, how)
    assert_same_rows(
        collect_rows(joined), collect_rows(skewed.join(right_df, "key", how))
    )


def test_skew_join_spreads_hot_key_across_partitions(spark, skewed):
    joined = HotKeys.find(skewed, "key").join(
        skewed, spark.range(4000).selectExpr("id AS key", "1 AS detail"), "left"
    )
    assert (
        max(
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1000
    )


def test_rerank_spreads_hot_passage_across_partitions(spark, skewed):
    class PartitionIdScorer(TokenOverlap):
        def score(self, question, passage):
            return F.spark_partition_id()

    texts = skewed.selectExpr("id", "'words' AS text")
    candidates = texts.selectExpr("id AS query_id", "0L AS id")
    scored = rerank(
        candidates,
        texts.withColumnRenamed("id", "query_id"),
        texts,
        PartitionIdScorer(),
        k=1,
    )
    partition_sizes = [
        row["count"] for row in scored.groupBy("score").count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000


@pytest.mark.parametrize("k", [None, 3, 1500])
def test_ranks_match_window_row_number(skewed, k):
    df = skewed.dropna()
    order_by = [F.desc("score"), "id"]
    expected = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    ranked = (
        top_k(df, ["key"], order_by, k)
        if k
        else with_distributed_rank(df, ["key"], order_by)
    )
    assert_same_rows(
        collect_rows(ranked), collect_rows(expected.filter(f"rank <= {k or 4000}"))
    )


@pytest.mark.parametrize(
    "query, wanted, unwanted",
    [
        (metadata.select_papers, "GreaterThanOrEqual(published", "Exchange"),
        (metadata.latest_papers_per_category, "row_number(), 1000, Partial", "summary"),
        (evaluation.ndcg_at_10, "row_number(), 10, Partial", "logged_at"),
        (vectors.dense_search, "row_number(), 50, Partial", "Join"),
        (chunks.semantic_chunks, "MapInArrow", "Window"),
    ],
)
def test_plans_push_down_filters_and_limits_and_prune_columns(
    spark, sample_dir, capsys, query, wanted, unwanted
):
    query(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert wanted in plan and unwanted not in plan
