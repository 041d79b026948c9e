"""BM25 search. Documents are ``(id, text)`` rows and queries are ``(query_id, text)`` rows.

Small query sets are broadcast to the documents or postings. Large ones are joined to the postings on term.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.text import terms, tokens
from paperloom.operators.bm25 import Bm25, CorpusStats, bm25_scorer
from paperloom.operators.lexical_index import LexicalIndex
from paperloom.operators.matching import (
    FILTER_PREDICATE,
    Ranking,
    collect_if_small,
    make_exhaustive_matcher,
    match_broadcast,
)
from paperloom.operators.pruned_search import search_pruned
from paperloom.operators.skew import HotKeys
from paperloom.settings import get_parallelism
from paperloom.sources.storage import new_scratch_path, run_concurrently

# Maximum number of terms to inline as literals, which enables Parquet predicate pushdown.
_MAX_LITERAL_TERMS = 1000


def search_texts(
    documents: DataFrame, queries: DataFrame, ranking: Ranking, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Run an exact search. Small query sets scan the texts twice without shuffling them; large ones build an index."""
    return _search_texts(documents, queries, ranking, [bm25])


def search_grid(
    documents: DataFrame, queries: DataFrame, k: int, grid: Sequence[Bm25]
) -> DataFrame:
    """Run ``search_texts`` over a parameter grid, sharing the scans. Results are also keyed by ``k1`` and ``b``."""
    return _search_texts(
        documents, queries, Ranking(k, keys=("query_id", "k1", "b")), grid
    )


def search_index(
    index: LexicalIndex, queries: DataFrame, ranking: Ranking, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Run an exact search on a stored index, entirely in the JVM. Small query sets read only their terms' postings."""
    parsed_queries = _with_query_terms(queries, ranking, [bm25])
    local_queries, stats = run_concurrently(
        queries.sparkSession, lambda: collect_if_small(parsed_queries), index.stats
    )
    if local_queries is None:
        return _search_many(index, queries, ranking, [bm25])
    spark = queries.sparkSession
    query_term_stats = F.broadcast(_explode_terms(parsed_queries)).join(
        _filter_by_query_terms(index.terms(), local_queries).select("term", "df"),
        "term",
    )
    # Partition by document id so that scores are summed and pruned before any query-document pairs are shuffled.
    n_partitions = max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    postings = _filter_by_query_terms(index.postings(), local_queries).repartition(
        n_partitions, "id"
    )
    return _rank_matches(
        postings.join(F.broadcast(query_term_stats), "term"), index, stats, ranking
    )


def _search_texts(
    documents: DataFrame, queries: DataFrame, ranking: Ranking, grid: Sequence[Bm25]
) -> DataFrame:
    parsed_queries = _with_query_terms(queries, ranking, grid)
    local_queries = collect_if_small(parsed_queries)
    if local_queries is not None:
        return _scan(documents, local_queries, parsed_queries, ranking)
    texts = documents.select(*ranking.document_columns, "text")
    return _search_many(
        LexicalIndex.build(texts, new_scratch_path(queries.sparkSession, "index")),
        queries,
        ranking,
        grid,
    )


def _scan(
    documents: DataFrame,
    local_queries: pa.Table,
    parsed_queries: DataFrame,
    ranking: Ranking,
) -> DataFrame:
    tokenized = documents.select(
        *ranking.document_columns, tokens("text").alias("tokens")
    )
    tokenized = tokenized.withColumn("dl", F.size("tokens"))
    # Add an empty sentinel term to every document so that the same pass also computes the corpus statistics.
    occurrences = tokenized.selectExpr(
        "explode(array_append(array_distinct(tokens), '')) AS term", "dl"
    )
    vocabulary = (
        _filter_by_query_terms(occurrences, local_queries)
        .groupBy("term")
        .agg(F.expr("count(*) AS df"), F.expr("sum(dl) AS n_tokens"))
        .toArrow()
        .sort_by("term")
    )
    stats = CorpusStats(
        *(sum(vocabulary[name][:1].to_pylist()) for name in ("df", "n_tokens"))
    )
    return match_broadcast(
        tokenized,
        local_queries,
        parsed_queries.schema,
        make_exhaustive_matcher(bm25_scorer(vocabulary, stats)),
        ranking,
    )


def _search_many(
    index: LexicalIndex, queries: DataFrame, ranking: Ranking, grid: Sequence[Bm25]
) -> DataFrame:
    if not (ranking.filtered or ranking.best_per or "k1" in ranking.keys):
        return search_pruned(index, queries, ranking, grid[0])
    # Pruning bounds do not hold with filters, grouping or a parameter grid, so read every posting of each query term.
    query_terms = _explode_terms(_with_query_terms(queries, ranking, grid))
    doc_freqs = index.terms().select("term", "df")
    query_term_stats = HotKeys.find(query_terms, "term").join(query_terms, doc_freqs)
    hot_terms = HotKeys.find(
        query_term_stats.select("term", "df").union(doc_freqs), "term", weight="df"
    )
    return _rank_matches(
        hot_terms.join(index.postings(), query_term_stats, spread_by=["id"]),
        index,
        index.stats(),
        ranking,
    )


def _rank_matches(
    matches: DataFrame, index: LexicalIndex, stats: CorpusStats, ranking: Ranking
) -> DataFrame:
    """Rank documents by their summed BM25 weights. ``matches`` holds postings joined to queries on term."""
    weight = stats.idf() * Bm25(F.col("k1"), F.col("b")).saturation(
        F.col("tf"), F.col("dl") / stats.avgdl
    )
    scored = matches.groupBy(*ranking.query_columns, "id").agg(
        F.sum(weight).alias("score")
    )
    if ranking.document_columns != ["id"]:
        scored = scored.join(index.documents().select(*ranking.document_columns), "id")
    return ranking.cut(scored.filter(FILTER_PREDICATE) if ranking.filtered else scored)


def _with_query_terms(
    queries: DataFrame, ranking: Ranking, grid: Sequence[Bm25]
) -> DataFrame:
    params_sql = ", ".join(f"struct({bm25.k1}d AS k1, {bm25.b}d AS b)" for bm25 in grid)
    input_columns = [name for name in ranking.query_columns if name not in ("k1", "b")]
    return queries.select(
        *input_columns,
        F.sort_array(terms("text")).alias("terms"),
        F.expr(f"inline(array({params_sql}))"),
    )


def _explode_terms(parsed_queries: DataFrame) -> DataFrame:
    return parsed_queries.withColumn("term", F.explode("terms")).drop("terms")


def _filter_by_query_terms(df: DataFrame, local_queries: pa.Table) -> DataFrame:
    """Keep rows whose ``term`` is empty or occurs in the queries returned by ``collect_if_small``."""
    vocabulary = ["", *pc.unique(pc.list_flatten(local_queries["terms"])).to_pylist()]
    if len(vocabulary) <= _MAX_LITERAL_TERMS:
        # Terms are alphanumeric, so they need no escaping.
        return df.filter(
            "term IN ({})".format(", ".join(f"'{term}'" for term in vocabulary))
        )
    vocabulary_df = df.sparkSession.createDataFrame(pa.table({"term": vocabulary}))
    return df.join(F.broadcast(vocabulary_df), "term", "left_semi")
