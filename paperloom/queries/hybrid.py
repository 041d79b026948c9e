"""Hybrid (lexical and dense) search queries, from indexing to question answering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.ids import paper_id_from_chunk_id
from paperloom.functions.scores import to_millionths
from paperloom.models.answerers import Answerer, quote_best_sentence
from paperloom.models.encoders import Encoder, HashingEncoder
from paperloom.operators.skew import repartition_small_scan
from paperloom.plans import answering, search
from paperloom.plans.corpus import Tools
from paperloom.plans.indexing import AbstractIndexes
from paperloom.queries.inputs import (
    read_with_document_id,
    load_current_papers,
    load_recorded_host,
)
from paperloom.sources.storage import new_scratch_path
from paperloom.sources.tables import read_table


def _read_passages_and_topics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return repartition_small_scan(
        read_with_document_id(spark, data_dir, "passages"), "id"
    ), read_table(spark, data_dir, "eval_topics")


def build_search_indexes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Write lexical and vector indexes over titles and abstracts, and return per-paper index statistics."""
    entries = read_table(spark, data_dir, "paper_entries")
    indexes = AbstractIndexes(
        spark, out_dir or new_scratch_path(spark, "indexes"), encoder
    ).build(entries)
    paper_stats = (
        indexes.lexical.weights()
        .withColumn("level", to_millionths("weight"))
        .groupBy("id")
        .agg(
            F.expr("sum(tf) AS n_tokens"),
            F.expr("count(*) AS n_terms"),
            F.expr("min(struct(-level, term, weight)) AS top"),
        )
    )
    return (
        indexes.lexical.documents()
        .join(paper_stats, "id", "left")
        .join(indexes.vectors.vectors().select("id", "cell"), "id", "left")
        .fillna(0, ["n_tokens", "n_terms"])
        .selectExpr(
            "id AS paper_id",
            "n_tokens",
            "n_terms",
            "top.term AS top_term",
            "top.weight AS top_weight",
            "cell",
        )
    )


def update_search_indexes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed pages to both abstract indexes and return each paper's updated index state."""
    indexes = AbstractIndexes(
        spark, out_dir or new_scratch_path(spark, "indexes"), fill_zero_vectors=False
    )
    indexes.build(read_table(spark, data_dir, "paper_entries"))
    previous_cells = indexes.vectors.vectors().selectExpr("id", "cell AS cell_before")
    changes = indexes.apply_feed(read_table(spark, data_dir, "feed_pages"))
    paper_stats = (
        indexes.lexical.weights()
        .groupBy("id")
        .agg(F.expr("sum(tf) AS tf"), F.expr("sum(weight) AS weight"))
    )
    return (
        indexes.lexical.documents()
        .join(changes, "id", "left")
        .join(paper_stats, "id", "left")
        .join(previous_cells, "id", "left")
        .join(indexes.vectors.vectors().select("id", "embedding", "cell"), "id", "left")
        .selectExpr(
            "id AS paper_id",
            "coalesce(action, 'kept') AS action",
            "coalesce(tf, 0) AS n_tokens",
            "coalesce(weight, 0) AS weight_sum",
            "embedding",
            "if(action IS NULL, cell_before, NULL) AS cell_before",
            "cell AS cell_after",
        )
    )


def search_stored_indexes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    n_probe: int | None = None,
) -> DataFrame:
    """Run hybrid search on the abstract indexes in ``out_dir``, applying each evaluation query's filters.

    The harvested entries are read only if the indexes do not exist yet.
    """
    indexes = AbstractIndexes(spark, out_dir or new_scratch_path(spark, "indexes"))
    if not indexes.exists():
        indexes.build(read_table(spark, data_dir, "paper_entries"))
    results = indexes.search(
        read_table(spark, data_dir, "eval_topics"), k, filtered=True, n_probe=n_probe
    )
    return results.selectExpr(
        "query_id", "rank", "id AS paper_id", "score", "lexical_rank", "dense_rank"
    )


def hybrid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = 50,
    k: int = 10,
) -> DataFrame:
    """Build lexical and vector passage indexes, and fuse each evaluation query's BM25 and dense hits by rank."""
    out_dir = out_dir or new_scratch_path(spark, "search")
    passages, topics = _read_passages_and_topics(spark, data_dir)
    results = search.hybrid_search(
        passages, topics, out_dir, depth, k, index_dir=f"{out_dir}/index"
    )
    return results.withColumn("paper_id", paper_id_from_chunk_id("id")).selectExpr(
        "query_id",
        "rank",
        "id AS chunk_id",
        "paper_id",
        "score",
        "lexical_rank",
        "dense_rank",
    )


def hybrid_search_query_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = 50,
    k: int = 10,
    search_config: search.ApproxSearchConfig = search.ApproxSearchConfig(),
) -> DataFrame:
    """Run approximate hybrid search for the whole query log using stored passage indexes. May miss a few hits."""
    passages = repartition_small_scan(
        read_with_document_id(spark, data_dir, "passages"), "id"
    )
    queries = read_table(spark, data_dir, "search_queries")
    results = search.search_question_log(
        passages,
        queries,
        out_dir or new_scratch_path(spark, "search"),
        depth,
        k,
        search_config,
    )
    return results.withColumnRenamed("id", "chunk_id")


def search_built_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Build and index the corpus, and return each evaluation query's top chunks with their page ranges."""
    entries, topics = (
        read_table(spark, data_dir, name) for name in ("paper_entries", "eval_topics")
    )
    components = Tools(load_recorded_host(spark, data_dir))
    return search.search_corpus(
        entries,
        components,
        topics,
        out_dir or new_scratch_path(spark, "corpus"),
        encoder,
    )


def hybrid_search_reranked(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reranker: str | None = "late_interaction",
) -> DataFrame:
    """Retrieve BM25 and dense hits for each evaluation query, then rerank them."""
    out_dir = out_dir or new_scratch_path(spark, "search")
    results = search.hybrid_search(
        *_read_passages_and_topics(spark, data_dir), out_dir, reranker=reranker
    )
    return results.selectExpr("query_id", "rank", "id AS chunk_id", "score", "found_by")


def hybrid_search_abstracts(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Run hybrid search over titles and abstracts, embedding papers and queries from their text."""
    topics = read_table(spark, data_dir, "eval_topics")
    results = search.hybrid_text_search(
        load_current_papers(spark, data_dir, "id", "text"), topics, encoder
    )
    return results.selectExpr("query_id", "rank", "id AS paper_id", "score")


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    answerer: Answerer | None = quote_best_sentence,
) -> DataFrame:
    """Build a context from each evaluation query's retrieved passages and pass it to the answerer."""
    out_dir = out_dir or new_scratch_path(spark, "answers")
    return answering.answer_questions(
        *_read_passages_and_topics(spark, data_dir), out_dir, answerer
    ).drop("question")
