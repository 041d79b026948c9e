"""An incrementally updatable, persisted inverted index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.text import tokens
from paperloom.operators.bm25 import Bm25, CorpusStats
from paperloom.operators.skew import HotKeys
from paperloom.settings import HOT_KEY_ROWS
from paperloom.sources.storage import run_concurrently
from paperloom.sources.store import Commit, Store, TableSpec


def count_terms(tokenized_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each row's ``tokens`` into one row per distinct ``term``, with its ``tf`` and ``passthrough_cols``.

    Term frequencies are computed by run-length encoding the sorted tokens, which avoids a shuffle.
    """
    run_ends_expr = (
        "filter(sequence(1, size(bag), 1), i -> NOT get(bag, i - 1) <=> get(bag, i))"
    )
    runs_expr = "transform(ends, (e, j) -> struct(get(bag, e - 1) AS term, e - coalesce(get(ends, j - 1), 0) AS tf))"
    return (
        tokenized_df.selectExpr(*passthrough_cols, "sort_array(tokens) AS bag")
        .selectExpr("*", f"if(size(bag) > 0, {run_ends_expr}, NULL) AS ends")
        .selectExpr(f"inline({runs_expr})", *passthrough_cols)
    )


def _build_postings(documents: DataFrame) -> DataFrame:
    stored_at = (
        "stored_at"
        if "stored_at" in documents.columns
        else "timestamp(NULL) AS stored_at"
    )
    tokenized = documents.withColumn("tokens", tokens("text")).selectExpr(
        "id", "size(tokens) AS dl", stored_at, "tokens"
    )
    return count_terms(tokenized, "id", "dl", "stored_at")


def _aggregate_term_stats(changes: DataFrame) -> DataFrame:
    return changes.groupBy("term").agg(
        F.expr("sum(df) AS df"),
        F.expr("sum(total_tf) AS total_tf"),
        F.expr("min(first_stored_at) AS first_stored_at"),
    )


def _aggregate_corpus_stats(changes: DataFrame) -> DataFrame:
    totals = changes.selectExpr(
        "coalesce(sum(n_docs), 0) AS n_docs", "coalesce(sum(n_tokens), 0) AS n_tokens"
    )
    return totals.selectExpr("*", "try_divide(n_tokens, n_docs) AS avgdl")


LEXICAL_TABLES = {
    # Postings are partitioned by document to avoid term skew, and sorted by term so that filters can skip pages.
    "postings": TableSpec(
        removed_by="id", arrange=lambda postings: postings.sortWithinPartitions("term")
    ),
    "documents": TableSpec(removed_by="id"),
    "terms": TableSpec(merge=_aggregate_term_stats),
    "corpus_stats": TableSpec(merge=_aggregate_corpus_stats),
}


class LexicalIndex:
    """Inverted index stored at ``path``. Each update writes new postings, deleted ids and count deltas.

    Pass a ``store`` that includes LEXICAL_TABLES to keep the index consistent with other tables.
    """

    def __init__(self, spark: SparkSession, path: str, store: Store | None = None):
        self.store = store or Store(spark, path, LEXICAL_TABLES)

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> "LexicalIndex":
        """Build or overwrite the index from ``(id, text)`` rows, storing extra columns in the ``documents`` table."""
        index = cls(documents.sparkSession, path)
        index.update(documents, replace=True)
        return index

    def update(
        self,
        added: DataFrame,
        removed: DataFrame | None = None,
        version: int | None = None,
        replace: bool = False,
    ) -> None:
        """Delete the ``removed`` ids, then insert the ``added`` documents, in one commit. Added ids must be new."""
        with self.store.commit(version, replace) as commit:
            self.write_changes(
                commit,
                added,
                None if removed is None else commit.remove(removed.select("id")),
            )

    def write_changes(
        self, commit: Commit, added: DataFrame, removed_ids: DataFrame | None = None
    ) -> None:
        """Write new postings, documents and count deltas to a commit that has already deleted ``removed_ids``."""
        postings, documents = run_concurrently(
            self.store.spark,
            lambda: commit.write("postings", _build_postings(added)),
            lambda: commit.write("documents", added.drop("text")),
        )
        term_deltas = postings.selectExpr(
            "term", "1 AS df", "tf AS total_tf", "stored_at AS first_stored_at"
        )
        corpus_deltas = documents.selectExpr("1 AS n_docs", "0 AS n_tokens")
        if removed_ids is not None:
            term_deltas = term_deltas.union(
                self.store.read("postings", only=removed_ids).selectExpr(
                    "term", "-1", "-tf", "NULL"
                )
            )
            corpus_deltas = corpus_deltas.union(
                self.store.read("documents", only=removed_ids).selectExpr("-1", "0")
            )
        # Derive the token count from the stored per-term totals to avoid rescanning the postings.
        term_totals = commit.write("terms", term_deltas)
        commit.write(
            "corpus_stats", corpus_deltas.union(term_totals.selectExpr("0", "total_tf"))
        )

    def postings(self) -> DataFrame:
        return self.store.read("postings")

    def documents(self) -> DataFrame:
        return self.store.read("documents")

    def terms(self) -> DataFrame:
        """Return each term's ``df``, ``total_tf`` and ``first_stored_at`` (null if documents lack ``stored_at``)."""
        return self.store.read("terms").filter("df > 0")

    def stats(self) -> CorpusStats:
        return CorpusStats(
            *self.store.read("corpus_stats").select("n_docs", "n_tokens").first()
        )

    def weights(self, bm25: Bm25 = Bm25()) -> DataFrame:
        """Return the postings with their term's document frequency ``df`` and their BM25 ``weight``."""
        stats = self.stats()
        terms = self.terms().select("term", "df")
        may_have_hot_keys = stats.n_docs > HOT_KEY_ROWS.get(self.store.spark)
        hot_keys = (
            HotKeys.find(terms, "term", weight="df")
            if may_have_hot_keys
            else HotKeys("term")
        )
        weight = stats.idf() * bm25.saturation(F.col("tf"), F.col("dl") / stats.avgdl)
        return hot_keys.join(self.postings(), terms, spread_by=["id"]).withColumn(
            "weight", weight
        )
