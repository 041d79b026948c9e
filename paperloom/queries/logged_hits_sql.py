"""DuckDB reference SQL for the queries in ``logged_hits``."""

from paperloom.queries.inputs_sql import (
    ENTRIES,
    LOGGED_LISTS,
    base_id,
    late_interaction,
    tokens,
    top,
)

UNION_CANDIDATES = f"""
WITH {LOGGED_LISTS}
SELECT query_id, id AS chunk_id, l.score AS lexical_score, l.rank AS lexical_rank, d.score AS dense_score,
    d.rank AS dense_rank
FROM (SELECT * FROM lists WHERE retriever = 'lexical') l
FULL JOIN (SELECT * FROM lists WHERE retriever = 'dense') d USING (query_id, id)"""

FUSE_RECIPROCAL_RANK = f"""
WITH {LOGGED_LISTS}
SELECT query_id, rank, id AS chunk_id, score, n_lists FROM ({top("fused", 50)})"""

FUSE_WEIGHTED_SCORES = f"""
WITH {LOGGED_LISTS}, blended AS (SELECT *, 0.5 * dense + 0.5 * lexical AS score FROM scaled)
SELECT query_id, rank, id AS chunk_id, score, lexical, dense FROM ({top("blended", 50)})"""

COLLAPSE_HITS_TO_PAPERS = f"""
WITH {ENTRIES}, {LOGGED_LISTS},
    papers AS (
        SELECT query_id, retriever, {base_id("paper_id")} AS base_id, max(score) AS score,
            arg_min(id, rank) AS best_chunk_id, count(*) AS n_chunks
        FROM lists JOIN passages ON id = chunk_id GROUP BY ALL)
SELECT query_id, retriever,
    row_number() OVER (PARTITION BY query_id, retriever ORDER BY score DESC, base_id)::INT AS rank,
    base_id, title, score, best_chunk_id, n_chunks
FROM papers LEFT JOIN current_entries USING (base_id) QUALIFY rank <= 10"""

RERANK_LATE_INTERACTION = f"""
WITH {LOGGED_LISTS},
    rescored AS (
        SELECT query_id, id, {late_interaction("q.token_vectors", "p.token_vectors")} AS score
        FROM fused JOIN search_queries q USING (query_id) JOIN passages p ON id = chunk_id)
SELECT query_id, rank, id AS chunk_id, score FROM ({top("rescored", 10)})"""

RERANK_PAIR_SCORER = f"""
WITH {LOGGED_LISTS},
    rescored AS (
        SELECT query_id, id,
            len(list_intersect(asked, offered)) / greatest(len(list_distinct(asked || offered)), 1) AS score
        FROM fused JOIN (SELECT query_id, {tokens("text")} AS asked FROM search_queries) USING (query_id)
        JOIN (SELECT chunk_id AS id, {tokens("text")} AS offered FROM passages) USING (id))
SELECT query_id, rank, id AS chunk_id, score FROM ({top("rescored", 10)})"""

PACK_ANSWER_CONTEXT = f"""
WITH {LOGGED_LISTS},
    available AS (SELECT query_id, id, score, text FROM fused JOIN passages ON id = chunk_id),
    fitting AS (
        SELECT * FROM ({top("available", 5)})
        QUALIFY sum(length(text) + 2) OVER (PARTITION BY query_id ORDER BY rank) <= 2002)
SELECT query_id, q.text AS question,
    coalesce(string_agg(fitting.text, chr(10) || chr(10) ORDER BY rank), '') AS context,
    coalesce(list(id ORDER BY rank) FILTER (id IS NOT NULL), []) AS chunk_ids
FROM search_queries q LEFT JOIN fitting USING (query_id) GROUP BY query_id, q.text"""
