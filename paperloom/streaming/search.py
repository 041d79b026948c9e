"""Streaming jobs that incrementally update indexes and search results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.ids import base_id
from paperloom.functions.times import utc_date
from paperloom.functions.vectors import EMBEDDING_WIDTH
from paperloom.operators.dense import exact_search, usable
from paperloom.operators.fusion import RETRIEVERS
from paperloom.operators.lexical_index import LexicalIndex
from paperloom.operators.matching import Ranking
from paperloom.operators.skew import repartition_small_scan
from paperloom.sources.store import TableSpec
from paperloom.streaming.job import StreamJob


class PassageIndexing(StreamJob):
    """Adds passages to an inverted index, which remains searchable during updates."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.index = LexicalIndex(spark, path)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.index.update(
            repartition_small_scan(
                batch_df.selectExpr("chunk_id AS id", "text", "stored_at"), "id"
            ),
            version=version,
        )


class TopicMonitor(StreamJob):
    """Maintains the top k papers for each standing query, each represented by its highest-scoring passage.

    A paper in the global top k is also in the top k of the micro-batch that contained its best
    passage, so only each batch's top k rows are stored.
    """

    def __init__(
        self, path: str, topics_df: DataFrame, k: int = 10, width: int = EMBEDDING_WIDTH
    ):
        self.topics = usable(topics_df, width)
        self.width = width
        self.ranking = Ranking(k, best_per="base_id")
        self.tables = {"matches": TableSpec(merge=self.ranking.cut)}
        super().__init__(topics_df.sparkSession, path)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        passages_df = usable(batch_df, self.width).withColumn(
            "base_id", base_id("paper_id")
        )
        top_k_df = exact_search(
            passages_df.withColumnRenamed("chunk_id", "id"), self.topics, self.ranking
        )
        with self.store.commit(version) as commit:
            commit.write("matches", top_k_df)

    def matches(self) -> DataFrame:
        return self.store.read("matches")


def _aggregate_daily_max_scores(hits: DataFrame) -> DataFrame:
    max_exprs = (
        F.expr(f"max({name}) AS {name}")
        for name in ("lexical_score", "dense_score", "last_logged_at")
    )
    return hits.groupBy("query_id", "day", "chunk_id").agg(*max_exprs)


class HitMerge(StreamJob):
    """Merges logged hits from the lexical and dense retrievers into candidates per query and UTC day."""

    tables = {"candidates": TableSpec(merge=_aggregate_daily_max_scores)}

    def apply(self, batch_df: DataFrame, version: int) -> None:
        score_exprs = (
            f"if(retriever = '{retriever}', score, NULL) AS {retriever}_score"
            for retriever in RETRIEVERS
        )
        scored_df = batch_df.filter("score IS NOT NULL").withColumn(
            "day", utc_date("logged_at")
        )
        hits_df = scored_df.selectExpr(
            "query_id", "day", "chunk_id", *score_exprs, "logged_at AS last_logged_at"
        )
        with self.store.commit(version) as commit:
            commit.write("candidates", hits_df)

    def candidates(self) -> DataFrame:
        return self.store.read("candidates")
