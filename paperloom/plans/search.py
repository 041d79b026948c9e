"""Batch hybrid search over a table of questions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paperloom.functions.vectors import EMBEDDING_WIDTH
from paperloom.models.encoders import Encoder, HashingEncoder
from paperloom.models.scorers import LateInteraction, PairScorer, TokenOverlap
from paperloom.operators.chunking import SIZE_CHUNKER, Chunker, chunk_texts
from paperloom.operators.dense import embed, exact_search, usable, get_embedding_width
from paperloom.operators.fusion import found_by, fuse_by_rank, merge_candidates
from paperloom.operators.lexical_index import LexicalIndex
from paperloom.operators.lexical_search import search_index, search_texts
from paperloom.operators.matching import Ranking
from paperloom.operators.pruned_search import search_pruned
from paperloom.operators.rerank import rerank
from paperloom.operators.skew import HotKeys, repartition_small_scan
from paperloom.operators.vector_index import Calibration, VectorIndex
from paperloom.plans.corpus import Tools, build_corpus
from paperloom.sources.storage import is_saved, materialize, save, run_concurrently

RERANKERS: dict[str, PairScorer] = {
    "late_interaction": LateInteraction(),
    "pair_scorer": TokenOverlap(),
}


@dataclass(frozen=True)
class ApproxSearchConfig:
    """Recall/cost trade-off for approximate search. See ``search_pruned`` and ``Calibration``."""

    lexical: float = 0.6
    dense: Calibration = Calibration(recall=0.98)


@dataclass(frozen=True)
class Retriever:
    """Exact lexical and dense search over ``(id, text, embedding)`` documents."""

    search_lexical: Callable[[DataFrame, Ranking], DataFrame]
    vectors: DataFrame
    width: int

    @classmethod
    def scanning(
        cls, documents: DataFrame, width: int = EMBEDDING_WIDTH
    ) -> "Retriever":
        """Create a retriever that scans documents without an index. Cheapest for a single batch of questions."""
        return cls(partial(search_texts, documents), usable(documents, width), width)

    @classmethod
    def build(
        cls, documents: DataFrame, index_dir: str, width: int = EMBEDDING_WIDTH
    ) -> "Retriever":
        """Write an inverted index and the valid embeddings, and return a retriever backed by them."""
        run_concurrently(
            documents.sparkSession,
            lambda: LexicalIndex.build(
                documents.select("id", "text"), f"{index_dir}/lexical"
            ),
            lambda: save(
                usable(documents, width).select("id", "embedding"),
                f"{index_dir}/vectors",
            ),
        )
        return cls.open(documents.sparkSession, index_dir, width)

    @classmethod
    def open(
        cls, spark: SparkSession, index_dir: str, width: int = EMBEDDING_WIDTH
    ) -> "Retriever":
        lexical_index = LexicalIndex(spark, f"{index_dir}/lexical")
        return cls(
            partial(search_index, lexical_index),
            spark.read.parquet(f"{index_dir}/vectors"),
            width,
        )

    @staticmethod
    def is_built(spark: SparkSession, index_dir: str) -> bool:
        lexical_index = LexicalIndex(spark, f"{index_dir}/lexical")
        return lexical_index.store.version >= 0 and is_saved(
            spark, f"{index_dir}/vectors"
        )

    def retrieve(self, questions: DataFrame, depth: int) -> list[DataFrame]:
        """Return the lexical and dense rankings for ``(query_id, text, embedding)`` questions."""
        return run_concurrently(
            questions.sparkSession,
            lambda: self.search_lexical(questions, Ranking(depth)),
            lambda: exact_search(
                self.vectors, usable(questions, self.width), Ranking(depth)
            ),
        )


def hybrid_search(
    documents: DataFrame,
    questions: DataFrame,
    out_dir: str,
    depth: int = 50,
    k: int = 10,
    reranker: str | PairScorer | None = None,
    index_dir: str | None = None,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Retrieve each question's top ``depth`` lexical and dense hits, and write the top k to ``results``.

    reranker: a name in RERANKERS, or any pair scorer, used to rerank the union of both lists.
        If None, the lists are combined by rank fusion.
    index_dir: directory in which to build and search both indexes; reuse them with ``Retriever.open``.
    """
    retriever = (
        Retriever.build(documents, index_dir, width)
        if index_dir
        else Retriever.scanning(documents, width)
    )
    candidates = merge_candidates(*retriever.retrieve(questions, depth)).withColumn(
        "found_by", found_by()
    )
    if reranker is None:
        top_hits = fuse_by_rank(candidates, k)
    else:
        scorer = RERANKERS[reranker] if isinstance(reranker, str) else reranker
        # Materialize so Spark knows the candidate set is small and can semi-join without shuffling all documents.
        candidates = materialize(candidates)
        top_hits = rerank(
            candidates,
            questions,
            documents.join(candidates.select("id"), "id", "left_semi"),
            scorer,
            k,
        )
    results = top_hits.select(
        "query_id", "rank", "id", "score", "lexical_rank", "dense_rank", "found_by"
    )
    return save(results, f"{out_dir}/results")


def search_question_log(
    documents: DataFrame,
    questions: DataFrame,
    out_dir: str,
    depth: int = 50,
    k: int = 10,
    config: ApproxSearchConfig = ApproxSearchConfig(),
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Run approximate hybrid search at scale. A few hits may be missed, but lexical and dense scores are exact.

    Builds the ``lexical`` and ``vectors`` indexes, joins the questions to them, and writes ``results``.
    """
    ranking = Ranking(depth)
    valid_questions = usable(questions, width)

    def run_lexical_search() -> DataFrame:
        index = LexicalIndex.build(documents.select("id", "text"), f"{out_dir}/lexical")
        return search_pruned(index, questions, ranking, effort=config.lexical)

    def run_dense_search() -> DataFrame:
        index = VectorIndex.build(
            materialize(usable(documents, width).select("id", "embedding")),
            f"{out_dir}/vectors",
        )
        return index.search(
            valid_questions, ranking, index.tune(valid_questions, depth, config.dense)
        )

    top_hits = fuse_by_rank(
        merge_candidates(
            *run_concurrently(
                questions.sparkSession, run_lexical_search, run_dense_search
            )
        ),
        k,
    )
    retriever_columns = ["lexical_rank", "lexical_score", "dense_rank", "dense_score"]
    return save(
        top_hits.select("query_id", "rank", "id", "score", *retriever_columns),
        f"{out_dir}/results",
    )


def hybrid_text_search(
    documents: DataFrame,
    questions: DataFrame,
    encoder: Encoder = HashingEncoder(),
    depth: int = 50,
    k: int = 10,
    index_dir: str | None = None,
) -> DataFrame:
    """Embed the ``text`` of both documents and questions, then run hybrid search.

    If ``index_dir`` is set, documents are embedded and indexed there once; later calls do not read ``documents``.
    """
    # Skip normalization: cosine similarity does not need it, and float32 rounding could make tied scores differ.
    embedding = embed("text", encoder, normalize=False)
    width = get_embedding_width(encoder)
    spark = questions.sparkSession
    embedded_documents = documents.withColumn("embedding", embedding)
    if index_dir is None:
        retriever = Retriever.scanning(embedded_documents, width)
    elif Retriever.is_built(spark, index_dir):
        retriever = Retriever.open(spark, index_dir, width)
    else:
        retriever = Retriever.build(embedded_documents, index_dir, width)
    return fuse_by_rank(
        merge_candidates(
            *retriever.retrieve(questions.withColumn("embedding", embedding), depth)
        ),
        k,
    )


def search_corpus(
    entries: DataFrame,
    components: Tools,
    questions: DataFrame,
    out_dir: str,
    encoder: Encoder = HashingEncoder(),
    depth: int = 50,
    k: int = 10,
) -> DataFrame:
    """Write each question's top chunks to ``results``, with title, text and page range.

    The first call builds the corpus from ``entries`` in ``out_dir`` and indexes its chunks. Later calls only search.
    """
    spark = questions.sparkSession
    index_dir = f"{out_dir}/index"
    if not Retriever.is_built(spark, index_dir):
        build_corpus(entries, components, f"{out_dir}/cache", out_dir)
    chunks = spark.read.parquet(f"{out_dir}/chunks").withColumnRenamed("chunk_id", "id")
    titles = spark.read.parquet(f"{out_dir}/papers").select("paper_id", "title")
    top_hits = materialize(
        hybrid_text_search(
            repartition_small_scan(chunks, "id"),
            questions,
            encoder,
            depth,
            k,
            index_dir,
        )
    )
    enriched_hits = (
        HotKeys.find(top_hits, "id").join(top_hits, chunks).join(titles, "paper_id")
    )
    output_columns = "query_id rank id paper_id title text start_page end_page score lexical_rank dense_rank".split()
    return save(
        enriched_hits.select(*output_columns).withColumnRenamed("id", "chunk_id"),
        f"{out_dir}/results",
    )


def search_long_texts(
    texts: DataFrame,
    key: str,
    questions: DataFrame,
    k: int = 10,
    chunker: Chunker = SIZE_CHUNKER,
) -> DataFrame:
    """Chunk each ``text`` and return the top k chunks per question by BM25, including their text."""
    chunks = materialize(
        chunk_texts(texts, key, "text", chunker).select(key, "chunk_no", "text")
    )
    documents = chunks.selectExpr(
        f"struct({key}, chunk_no) AS id", "text", "text AS passage"
    )
    hits = search_texts(documents, questions, Ranking(k, carry=("passage",)))
    return hits.selectExpr("query_id", "rank", "id.*", "score", "passage AS text")
