"""Queries for embedding generation, compression, indexing and vector search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.text import terms
from paperloom.functions.times import utc_timestamp_literal
from paperloom.models.encoders import Encoder, HashingEncoder
from paperloom.operators import dense
from paperloom.operators.encoder_training import (
    TERM_BUCKETS,
    SharedEncoder,
    save_encoder,
    train_term_encoder,
)
from paperloom.operators.matching import Ranking
from paperloom.operators.metadata import current_entries, with_search_text
from paperloom.operators.quantization import CompressedVectors
from paperloom.operators.skew import HotKeys
from paperloom.operators.vector_index import Calibration, VectorIndex
from paperloom.plans import indexing
from paperloom.queries.inputs import read_with_document_id, load_current_papers
from paperloom.sources.storage import new_scratch_path, save, run_concurrently
from paperloom.sources.tables import read_table


def _read_passage_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense.usable(
        read_with_document_id(spark, data_dir, "passages").select("id", "embedding")
    )


def _read_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense.usable(read_table(spark, data_dir, "eval_topics"))


def _build_passage_index(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> VectorIndex:
    return VectorIndex.build(
        _read_passage_vectors(spark, data_dir),
        out_dir or new_scratch_path(spark, "vector-index"),
    )


def embed_abstracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Compute and save a normalized embedding of each paper's title and abstract."""
    papers = with_search_text(
        current_entries(read_table(spark, data_dir, "paper_entries"))
    )
    vectors = papers.select(
        "paper_id",
        F.size(terms("text")).alias("n_terms"),
        dense.embed("text", encoder).alias("embedding"),
    )
    return save(vectors, f"{out_dir or new_scratch_path(spark, 'embeddings')}/vectors")


def train_text_encoder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_buckets: int = TERM_BUCKETS,
) -> DataFrame:
    """Train an encoder on the abstracts alone, save it for query encoding, and embed every paper."""
    out_dir = out_dir or new_scratch_path(spark, "encoder")
    papers = load_current_papers(spark, data_dir, "paper_id", "text")
    encoder = train_term_encoder(papers, n_buckets=n_buckets)
    vectors = papers.select(
        "paper_id",
        dense.embed("text", SharedEncoder(spark, encoder)).alias("embedding"),
    )
    saved_vectors, _ = run_concurrently(
        spark,
        lambda: save(vectors, f"{out_dir}/vectors"),
        lambda: save_encoder(spark, encoder, f"{out_dir}/encoder"),
    )
    return saved_vectors


def truncate_embeddings(
    spark: SparkSession, data_dir: str, n_dims: int = 16
) -> DataFrame:
    """Truncate passage embeddings to ``n_dims`` dimensions and report the fraction of squared norm retained."""
    return dense.truncate(
        _read_passage_vectors(spark, data_dir), n_dims
    ).withColumnRenamed("id", "chunk_id")


def pool_paper_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool passage embeddings into one unit vector per paper version for paper-level search."""
    return dense.pool(
        dense.usable(read_table(spark, data_dir, "passages")), ["paper_id"]
    )


def dense_search(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the top-k passages for each evaluation query by exact cosine similarity."""
    hits = dense.exact_search(
        _read_passage_vectors(spark, data_dir),
        _read_topics(spark, data_dir),
        Ranking(k),
    )
    return hits.withColumnRenamed("id", "chunk_id")


def dense_search_filtered(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k passages from current paper versions matching each query's category and date filters."""
    passages = read_with_document_id(spark, data_dir, "passages").select(
        "id", "paper_id", "embedding"
    )
    papers = current_entries(read_table(spark, data_dir, "paper_entries"))
    candidates = HotKeys.find(passages, "paper_id").join(
        dense.usable(passages), papers, spread_by=["id"]
    )
    ranking = Ranking(k, carry=("paper_id", "title"), filtered=True)
    return dense.exact_search(
        candidates, _read_topics(spark, data_dir), ranking
    ).withColumnRenamed("id", "chunk_id")


def prefix_shortlist_search(
    spark: SparkSession,
    data_dir: str,
    n_dims: int = 16,
    shortlist_size: int = 100,
    k: int = 10,
) -> DataFrame:
    """Retrieve a shortlist with truncated embeddings, then rerank it with the full embeddings."""
    hits = dense.shortlist_search(
        _read_passage_vectors(spark, data_dir),
        _read_topics(spark, data_dir),
        n_dims,
        shortlist_size,
        k,
    )
    return hits.withColumnRenamed("id", "chunk_id")


def train_vector_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save an inverted file (IVF) index of the passage vectors, and return their cell assignments."""
    passages = read_table(spark, data_dir, "passages")
    index = indexing.index_passage_vectors(
        passages, out_dir or new_scratch_path(spark, "vector-index")
    )
    return index.vectors().selectExpr("id AS chunk_id", "cell", "similarity")


def ann_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    n_probe: int | None = None,
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Return the approximate top-k passages for each logged query. If omitted, ``n_probe`` is tuned and saved."""
    queries = dense.usable(read_table(spark, data_dir, "search_queries"))
    index = _build_passage_index(spark, data_dir, out_dir)
    hits = index.search(
        queries, Ranking(k), n_probe or index.tune(queries, k, calibration)
    )
    return hits.withColumnRenamed("id", "chunk_id")


def ann_probe_tradeoff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Measure recall and search cost as a function of the number of index cells probed."""
    return _build_passage_index(spark, data_dir, out_dir).probe_curve(
        _read_topics(spark, data_dir), k
    )


def upsert_vector_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    built_at: str = "2024-07-01",
) -> DataFrame:
    """Index passages stored before ``built_at``, upsert the rest, and label each chunk kept, added or removed."""
    passages = read_table(spark, data_dir, "passages")
    is_initial_load = F.col("stored_at") < utc_timestamp_literal(built_at)
    index = indexing.index_latest_passages(
        passages.filter(is_initial_load),
        out_dir or new_scratch_path(spark, "vector-index"),
    )
    before = index.vectors().selectExpr("id", "paper_id", "cell AS cell_before")
    indexing.upsert_passages(index, passages.filter(~is_initial_load))
    after = index.vectors().selectExpr("id", "paper_id", "cell AS cell_after")
    return before.join(after, ["id", "paper_id"], "full").selectExpr(
        "id AS chunk_id",
        "paper_id",
        "CASE WHEN cell_before IS NULL THEN 'added' WHEN cell_after IS NULL THEN 'removed' ELSE 'kept' END AS action",
        "cell_before",
        "cell_after",
    )


def compress_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quantize each passage vector to eight bytes, save the codes, and return them with the decoded vectors."""
    compressed = CompressedVectors.build(
        _read_passage_vectors(spark, data_dir),
        out_dir or new_scratch_path(spark, "codes"),
    )
    return compressed.decoded().toDF("chunk_id", "codes", "decoded")


def related_papers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Return each paper's approximate nearest neighbors, excluding the paper itself."""
    passages = read_table(spark, data_dir, "passages")
    related = indexing.find_related_papers(
        passages, out_dir or new_scratch_path(spark, "paper-index"), k, calibration
    )
    return related.selectExpr(
        "query_id AS paper_id", "rank", "id AS related_id", "score"
    )
