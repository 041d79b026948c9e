"""DuckDB reference SQL for the queries in ``evaluation``."""

from paperloom.queries.inputs_sql import (
    ENTRIES,
    GRADES,
    LOGGED_LISTS,
    PASSAGE_TEXTS,
    SEARCHED_LISTS,
    SENTENCE,
    VECTORS,
    base_id,
    bm25,
    cosine,
    late_interaction,
    metrics,
    sentences,
    strip,
    tokens,
    top,
)

_SYSTEMS = "['lexical', 'dense', 'hybrid']"
_SYSTEM_RUNS = f"""{GRADES},
    runs AS (
        SELECT query_id, retriever AS variant, id, rank FROM lists
        UNION ALL SELECT query_id, 'hybrid', id, rank FROM ({top("fused", 50)}))"""
_LOGGED_METRICS = (
    f"{LOGGED_LISTS}, {_SYSTEM_RUNS}, {metrics('runs', 'search_queries', _SYSTEMS)}"
)

_BM25_PARAM_GRID = [(k1, b) for k1 in (0.9, 1.2, 2.0) for b in (0.4, 0.75, 1.0)]
_CURVE_POINTS = str(
    [
        {"retriever": name, "k": k}
        for name in ("lexical", "dense")
        for k in (1, 5, 10, 20, 50)
    ]
)

EVALUATE_SEARCH = f"""
WITH {SEARCHED_LISTS}, {_SYSTEM_RUNS}, {metrics("runs", "eval_topics", _SYSTEMS)}
SELECT variant AS system, n_queries, ndcg, recall FROM mean_metrics"""

GENERATE_EVAL_QUERIES = f"""
WITH sentences AS (
        SELECT chunk_id, unnest(found) AS text, generate_subscripts(found, 1)::INT - 1 AS sentence_no
        FROM (SELECT chunk_id, regexp_extract_all(text, '{SENTENCE}') AS found FROM passages)),
    offers AS (
        SELECT DISTINCT ON (chunk_id) *, md5('42:' || chunk_id || ':' || sentence_no) AS ticket
        FROM sentences WHERE len({tokens("text")}) >= 5 ORDER BY chunk_id, ticket)
SELECT row_number() OVER (ORDER BY ticket, chunk_id) AS query_id, {strip("text")} AS text, chunk_id, sentence_no,
    1 AS grade
FROM offers QUALIFY query_id <= 1000"""

EVALUATE_SYNTHETIC_QUERIES = f"""
WITH {ENTRIES},
    titles AS (
        SELECT paper_id AS query_id, title AS text FROM current_entries
        WHERE len({tokens("title")}) > 0 AND len({tokens("summary")}) > 0 ORDER BY md5('42:' || paper_id) LIMIT 200),
    {bm25("(SELECT paper_id AS id, summary AS text FROM current_entries)", "titles")}
SELECT query_id AS paper_id, rank AS own_rank, if(rank <= 10, 1 / log2(rank + 1), 0) AS ndcg,
    (rank IS NOT NULL)::DOUBLE AS recall
FROM titles LEFT JOIN (SELECT * FROM ({top("bm25", 50)}) WHERE id = query_id) USING (query_id)"""

TUNE_BM25_PARAMETERS = f"""
WITH {bm25(PASSAGE_TEXTS, "eval_topics", ", ".join(map(str, _BM25_PARAM_GRID)))}, {GRADES},
    runs AS (SELECT query_id, [k1, b] AS variant, id, rank FROM ({top("bm25", 10, "query_id, k1, b")})),
    {metrics("runs", "eval_topics", str(list(map(list, _BM25_PARAM_GRID))))}
SELECT variant[1]::DECIMAL(3, 2) AS k1, variant[2]::DECIMAL(3, 2) AS b, n_queries, ndcg FROM mean_metrics"""

EMBEDDING_WIDTH_TRADEOFF = f"""
WITH {VECTORS}, {GRADES},
    asked AS (SELECT query_id, wanted, unnest([8, 16, 32, 64]) AS variant FROM topics),
    shortened AS (SELECT query_id, variant, id, {cosine("wanted[:variant]", "vector[:variant]")} AS score
        FROM asked, vectors),
    runs AS ({top("shortened", 10, "query_id, variant")}),
    shared AS (
        SELECT query_id, variant, count(*) AS n
        FROM runs SEMI JOIN (SELECT query_id, id FROM runs WHERE variant = 64) USING (query_id, id) GROUP BY ALL),
    {metrics("runs", "topics", "[8, 16, 32, 64]")}
SELECT query_id, variant AS width, coalesce(n, 0)::INT AS n_shared, ndcg
FROM asked LEFT JOIN shared USING (query_id, variant) LEFT JOIN metrics USING (query_id, variant)"""

NDCG_AT_10 = f"""
WITH {_LOGGED_METRICS}
SELECT query_id, variant AS retriever, dcg, ideal_dcg, ndcg FROM metrics WHERE variant != 'hybrid'"""

RECALL_AT_50 = f"""
WITH {_LOGGED_METRICS}
SELECT query_id, variant AS retriever, n_relevant, n_found, recall FROM metrics WHERE variant != 'hybrid'"""

PAPER_LEVEL_METRIC_CURVES = f"""
WITH papers AS (SELECT chunk_id, {base_id("paper_id")} AS id FROM passages),
    grades AS (SELECT query_id, id, max(grade) AS grade FROM judgments JOIN papers USING (chunk_id) WHERE grade > 0
        GROUP BY ALL),
    ranked AS (
        SELECT query_id, retriever, id,
            row_number() OVER (PARTITION BY query_id, retriever ORDER BY max(score) DESC, id) AS rank
        FROM retrieval_hits JOIN papers USING (chunk_id) WHERE score IS NOT NULL GROUP BY query_id, retriever, id),
    runs AS (SELECT * FROM (SELECT *, unnest({_CURVE_POINTS}) AS variant FROM ranked)
        WHERE retriever = variant.retriever),
    {metrics("runs", "search_queries", _CURVE_POINTS, "variant.k", "variant.k")}
SELECT variant.retriever, variant.k, n_queries, ndcg, recall FROM mean_metrics"""

SWEEP_FUSION_WEIGHT = f"""
WITH {LOGGED_LISTS}, {GRADES},
    blends AS (
        SELECT query_id, id, variant, (variant * dense + (100 - variant) * lexical) / 100 AS score
        FROM scaled, range(0, 101, 10) percents(variant)),
    runs AS ({top("blends", 10, "query_id, variant")}),
    {metrics("runs", "search_queries", "range(0, 101, 10)")}
SELECT variant::INT AS dense_percent, n_queries, ndcg FROM mean_metrics"""

RERANK_GAIN = f"""
WITH {LOGGED_LISTS}, {GRADES},
    first_stage AS ({top("fused", 50)}),
    rescored AS (
        SELECT query_id, id, {late_interaction("q.token_vectors", "p.token_vectors")} AS score
        FROM first_stage JOIN search_queries q USING (query_id) LEFT JOIN passages p ON id = chunk_id),
    runs AS (
        SELECT query_id, 'before' AS variant, id, rank FROM first_stage
        UNION ALL SELECT query_id, 'after', id, rank FROM ({top("rescored", 10)})),
    {metrics("runs", "search_queries", "['before', 'after']")}
SELECT query_id, max(ndcg) FILTER (variant = 'before') AS ndcg_before,
    max(ndcg) FILTER (variant = 'after') AS ndcg_after
FROM metrics GROUP BY query_id"""

RETRIEVER_OVERLAP = f"""
WITH {LOGGED_LISTS}, {GRADES},
    seen AS (
        SELECT query_id, coalesce(lexical_rank <= 50, false) AS l, coalesce(dense_rank <= 50, false) AS d,
            grade > 0 AS relevant
        FROM fused FULL JOIN grades USING (query_id, id))
SELECT query_id, count(*) FILTER (l) AS n_lexical, count(*) FILTER (d) AS n_dense, count(*) FILTER (l AND d) AS n_both,
    count(*) FILTER (relevant AND l AND NOT d) AS relevant_lexical_only,
    count(*) FILTER (relevant AND d AND NOT l) AS relevant_dense_only,
    count(*) FILTER (relevant AND l AND d) AS relevant_both,
    count(*) FILTER (relevant AND NOT l AND NOT d) AS relevant_missed
FROM search_queries LEFT JOIN seen USING (query_id) GROUP BY query_id"""

COMPARE_RETRIEVERS = f"""
WITH {_LOGGED_METRICS},
    gains AS (
        SELECT other.variant AS baseline, hybrid.ndcg - other.ndcg AS gain
        FROM metrics other JOIN metrics hybrid USING (query_id) WHERE hybrid.variant = 'hybrid')
SELECT baseline, count(gain) AS n_queries, count(*) FILTER (gain > 1e-6) AS wins,
    count(*) FILTER (gain < -1e-6) AS losses,
    avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(count(gain)) AS std_error
FROM (SELECT unnest(['lexical', 'dense']) AS baseline) LEFT JOIN gains USING (baseline) GROUP BY baseline"""

POOL_UNJUDGED_HITS = f"""
WITH {LOGGED_LISTS}
SELECT query_id, chunk_id, best_rank, n_lists, q.text AS question, p.text AS passage
FROM (SELECT query_id, id AS chunk_id, min(rank) AS best_rank, count(*)::INT AS n_lists FROM lists WHERE rank <= 10
    GROUP BY ALL)
ANTI JOIN (SELECT query_id, chunk_id FROM judgments WHERE grade IS NOT NULL) USING (query_id, chunk_id)
JOIN search_queries q USING (query_id) JOIN passages p USING (chunk_id)"""


def _build_chunk_size_trial_sql(size: int) -> str:
    return f"""(
WITH papers AS (SELECT paper_id AS id, string_agg(text, '' ORDER BY chunk_no) AS text FROM passages GROUP BY ALL),
    chunks AS (
        SELECT [id, (start // {size})::TEXT] AS id, string_agg(text, '' ORDER BY number) AS text
        FROM ({sentences("papers", size)}) GROUP BY ALL),
    {bm25("chunks", "eval_topics")},
    best AS (SELECT query_id, {base_id("id[1]")} AS id, max(score) AS score FROM bm25 GROUP BY ALL),
    runs AS (SELECT *, {size} AS variant FROM ({top("best", 50)})),
    grades AS (
        SELECT query_id, {base_id("paper_id")} AS id, max(grade) AS grade
        FROM judgments JOIN passages USING (chunk_id) WHERE grade > 0 GROUP BY ALL),
    {metrics("runs", "eval_topics", str([size]))}
SELECT variant AS chunk_size, (SELECT count(*) FROM chunks) AS n_chunks, n_queries, ndcg, recall FROM mean_metrics)"""


TUNE_CHUNK_SIZE = " UNION ALL ".join(
    map(_build_chunk_size_trial_sql, (250, 500, 1000, 2000))
)
