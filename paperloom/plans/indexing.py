"""Build search indexes and update them incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.text import TOKEN_PATTERN
from paperloom.functions.vectors import EMBEDDING_WIDTH, is_valid_vector
from paperloom.models.encoders import Encoder, HashingEncoder
from paperloom.operators.dense import (
    embed,
    exact_search,
    pool,
    usable,
    get_embedding_width,
)
from paperloom.operators.fusion import fuse_by_rank, merge_candidates
from paperloom.operators.lexical_index import LEXICAL_TABLES, LexicalIndex
from paperloom.operators.lexical_search import search_index
from paperloom.operators.matching import FILTERED_FIELDS, Ranking
from paperloom.operators.metadata import (
    REVISION_COLUMNS,
    current_entries,
    get_latest_per_key,
    with_search_text,
    with_base_id_and_version,
)
from paperloom.operators.ranking import top_k_by_score
from paperloom.operators.skew import HotKeys, repartition_small_scan
from paperloom.operators.vector_index import VECTOR_TABLES, Calibration, VectorIndex
from paperloom.plans.ingest import get_latest_feed_entries, read_feed
from paperloom.sources.feed import FeedFormat
from paperloom.sources.storage import materialize, save, staging, run_concurrently
from paperloom.sources.store import Store

_ABSTRACT_COLUMNS = ("id", "text", "base_id", *REVISION_COLUMNS, *FILTERED_FIELDS)
_PASSAGE_COLUMNS = ("chunk_id AS id", "paper_id", "base_id", "version", "embedding")


class AbstractIndexes:
    """The ``lexical`` and ``vectors`` indexes over titles and abstracts in ``index_dir``.

    They can be searched and updated without the source table, given the settings that they were built with.
    Both are written in one atomic commit, so an interrupted job leaves them intact and consistent.

    A paper's embedding is zero if its tokens cancel out or are out of vocabulary. With ``fill_zero_vectors``
    it gets a uniform unit vector, and otherwise no vector. Papers without tokens never get a vector.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        encoder: Encoder = HashingEncoder(),
        fill_zero_vectors: bool = True,
    ):
        self._store = Store(spark, index_dir, LEXICAL_TABLES | VECTOR_TABLES)
        self.lexical = LexicalIndex(spark, index_dir, self._store)
        self.encoder = encoder
        self.fill_zero_vectors = fill_zero_vectors

    @property
    def vectors(self) -> VectorIndex:
        return VectorIndex(self._store.spark, self._store.path, self._store)

    def exists(self) -> bool:
        return self._store.version >= 0

    def build(self, entries: DataFrame) -> "AbstractIndexes":
        """Build both indexes from every paper's current entry, overwriting any existing data."""
        with staging(self._store.spark) as persist, self._store.commit(
            replace=True
        ) as commit:
            papers = repartition_small_scan(
                persist(to_abstract_documents(entries)), "id"
            )
            run_concurrently(
                self._store.spark,
                lambda: self.lexical.write_changes(commit, papers),
                lambda: self.vectors.write_new(commit, persist(self._embed(papers))),
            )
        return self

    def update(
        self, entries: DataFrame, revision: Sequence[str] = REVISION_COLUMNS
    ) -> DataFrame:
        """Upsert papers that are new, or newer according to the ``revision`` columns. Others are not reprocessed.

        Returns the ``id`` of each changed paper with its ``action``, inserted or replaced.
        """
        changed = materialize(_get_changed_abstracts(self.lexical, entries, revision))
        papers = repartition_small_scan(changed.select(*_ABSTRACT_COLUMNS), "id")
        with staging(self._store.spark) as persist, self._store.commit() as commit:
            removed_ids = commit.remove(changed.selectExpr("old_id AS id").dropna())
            run_concurrently(
                self._store.spark,
                lambda: self.lexical.write_changes(commit, papers, removed_ids),
                lambda: self.vectors.write_changes(
                    commit, persist(self._embed(papers)), removed_ids
                ),
            )
        return changed.selectExpr(
            "id", "if(old_id IS NULL, 'inserted', 'replaced') AS action"
        )

    def apply_feed(
        self, pages: DataFrame, feed: FeedFormat = FeedFormat()
    ) -> DataFrame:
        """Run ``update`` on raw feed pages. Invalid pages and entries are written to ``rejects`` with a reason."""
        entries = read_feed(pages, f"{self._store.path}/rejects", feed)
        return self.update(
            get_latest_feed_entries(entries), revision=("version", "updated")
        )

    def search(
        self,
        questions: DataFrame,
        k: int = 10,
        depth: int = 50,
        filtered: bool = False,
        n_probe: int | None = None,
        approximate: bool = False,
    ) -> DataFrame:
        """Run a hybrid search that fuses each question's exact BM25 hits with its nearest neighbors.

        Vector search is exact by default for any number of questions, so it costs O(questions * papers).
        To trade some recall for speed, pass ``n_probe``, the number of nearest cells to search, or set
        ``approximate`` to calibrate it on the questions.
        """
        ranking = Ranking(depth, filtered=filtered)

        def run_dense_search() -> DataFrame:
            embedded = materialize(
                questions.withColumn("embedding", embed("text", self.encoder))
            )
            query_vectors = usable(embedded, get_embedding_width(self.encoder))
            if n_probe is None and not approximate:
                return exact_search(self.vectors.vectors(), query_vectors, ranking)
            return self.vectors.search(query_vectors, ranking, n_probe)

        runs = run_concurrently(
            self._store.spark,
            lambda: search_index(self.lexical, questions, ranking),
            run_dense_search,
        )
        return fuse_by_rank(merge_candidates(*runs), k)

    def _embed(self, papers: DataFrame) -> DataFrame:
        width = get_embedding_width(self.encoder)
        papers_with_tokens = papers.filter(F.lower("text").rlike(TOKEN_PATTERN))
        vectors = papers_with_tokens.select(
            "id", *FILTERED_FIELDS, embed("text", self.encoder).alias("embedding")
        )
        if not self.fill_zero_vectors:
            return usable(vectors, width)
        uniform_vector = F.expr(f"array_repeat(float(1 / sqrt({width})), {width})")
        filled_embedding = F.when(
            is_valid_vector("embedding", width), F.col("embedding")
        ).otherwise(uniform_vector)
        return vectors.withColumn("embedding", filled_embedding)


def to_abstract_documents(entries: DataFrame) -> DataFrame:
    """Convert every paper's current entry to a search document, with the columns needed for updates and filters."""
    return with_search_text(current_entries(entries)).select(*_ABSTRACT_COLUMNS)


def update_abstract_index(index: LexicalIndex, entries: DataFrame) -> None:
    """Upsert new and updated papers into an index built from ``to_abstract_documents``.

    Stale and duplicate entries are ignored, and the text of unchanged papers is not read again.
    """
    with staging(entries.sparkSession) as persist:
        changed = persist(_get_changed_abstracts(index, entries, REVISION_COLUMNS))
        index.update(
            repartition_small_scan(changed.select(*_ABSTRACT_COLUMNS), "id"),
            changed.selectExpr("old_id AS id").dropna(),
        )


def index_passage_vectors(
    passages: DataFrame, index_dir: str, width: int = EMBEDDING_WIDTH
) -> VectorIndex:
    """Index all valid embeddings, clustering until convergence. IDs of invalid ones are written to ``unusable``."""
    vectors = passages.selectExpr("chunk_id AS id", "embedding")
    reason_expr = f"""CASE WHEN embedding IS NULL THEN 'missing' WHEN size(embedding) != {width} THEN 'wrong_width'
        WHEN forall(embedding, x -> x <=> 0) THEN 'zero' ELSE 'not_finite' END AS reason"""
    invalid_vectors = vectors.filter(~is_valid_vector("embedding", width)).selectExpr(
        "id", reason_expr
    )
    index, _ = run_concurrently(
        passages.sparkSession,
        lambda: VectorIndex.build(usable(vectors, width), index_dir),
        lambda: save(invalid_vectors, f"{index_dir}/unusable"),
    )
    return index


def index_latest_passages(
    passages: DataFrame, index_dir: str, width: int = EMBEDDING_WIDTH
) -> VectorIndex:
    """Build a vector index of each paper's latest version with valid embeddings, for use with ``upsert_passages``."""
    valid_passages = with_base_id_and_version(usable(passages, width)).selectExpr(
        *_PASSAGE_COLUMNS
    )
    with_max_version = HotKeys.find(valid_passages, "base_id").join(
        valid_passages, _get_max_versions(valid_passages), spread_by=["id"]
    )
    with staging(passages.sparkSession) as persist:
        vectors = persist(
            with_max_version.filter("version = highest").select(*valid_passages.columns)
        )
        return VectorIndex.build(vectors, index_dir)


def upsert_passages(
    index: VectorIndex, passages: DataFrame, width: int = EMBEDDING_WIDTH
) -> None:
    """Insert new passages and delete the versions they supersede. Already indexed and stale passages are ignored."""
    incoming = with_base_id_and_version(usable(passages, width)).selectExpr(
        *_PASSAGE_COLUMNS
    )
    with staging(passages.sparkSession) as persist:
        existing = persist(index.vectors().select("id", "base_id", "version"))
        combined = existing.unionByName(incoming.select(*existing.columns))
        hot_keys = HotKeys.find(combined, "base_id")
        max_versions = _get_max_versions(combined)
        latest = hot_keys.join(incoming, max_versions, spread_by=["id"]).filter(
            "version = highest"
        )
        index.update(
            added=persist(
                latest.join(existing, "id", "left_anti").select(*incoming.columns)
            ),
            removed=hot_keys.join(existing, max_versions).filter("version < highest"),
        )


def find_related_papers(
    passages: DataFrame,
    index_dir: str,
    k: int = 10,
    calibration: Calibration = Calibration(),
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Find the approximate k nearest neighbors of each paper (``query_id``) using a vector index, excluding itself.

    Each paper is represented by the pooled passages of its latest version with valid embeddings.
    """
    latest = get_latest_per_key(
        with_base_id_and_version(pool(usable(passages, width), ["paper_id"], width)),
        "base_id",
        ["version"],
    )
    papers = usable(
        materialize(latest.selectExpr("paper_id AS id", "embedding")), width
    )
    index = VectorIndex.build(papers, index_dir)
    query_vectors = papers.withColumnRenamed("id", "query_id")
    ranking = Ranking(k + 1)
    neighbors_with_self = index.search(
        query_vectors, ranking, index.calibrate(query_vectors, ranking, calibration)
    )
    return top_k_by_score(neighbors_with_self.filter("id != query_id"), k)


def _get_max_versions(df: DataFrame) -> DataFrame:
    return df.groupBy("base_id").agg(F.expr("max(version) AS highest"))


def _get_changed_abstracts(
    index: LexicalIndex, entries: DataFrame, revision: Sequence[str]
) -> DataFrame:
    """Return the abstract documents that are new or newer than the indexed ones, with the ``old_id`` they replace."""
    revision_expr = f"struct({', '.join(revision)})"
    indexed = index.documents().selectExpr(
        "base_id", "id AS old_id", f"{revision_expr} AS old"
    )
    return (
        to_abstract_documents(entries)
        .join(indexed, "base_id", "left")
        .filter(f"old_id IS NULL OR {revision_expr} > old")
    )
