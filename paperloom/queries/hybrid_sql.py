"""DuckDB reference SQL for the queries in ``hybrid``."""

from paperloom.queries.inputs_sql import (
    DOWNLOADS,
    ENTRIES,
    FUSED_LISTS,
    SEARCHED_LISTS,
    bm25,
    build_hashed_vectors_sql,
    late_interaction,
    build_semantic_chunks_sql,
    top,
)


def _build_text_fusion_sql(texts: str) -> str:
    """Build CTEs ending in ``fused``: hybrid scores of ``(id, text)`` rows for the evaluation queries.

    Both documents and queries are embedded with the hashing encoder.
    """
    return f"""{bm25(texts, "eval_topics")},
    offered AS ({build_hashed_vectors_sql(texts, "id")}),
    asked AS ({build_hashed_vectors_sql("eval_topics", "query_id")}),
    dots AS (SELECT query_id, id, sum(asked.value * offered.value) AS dot FROM asked JOIN offered USING (component)
        GROUP BY ALL),
    cosines AS (
        SELECT query_id, id, coalesce(dot, 0) / sqrt(q.squares * p.squares) AS score
        FROM (SELECT query_id, sum(value * value) AS squares FROM asked GROUP BY ALL) q
        JOIN (SELECT id, sum(value * value) AS squares FROM offered GROUP BY ALL) p ON true
        LEFT JOIN dots USING (query_id, id)),
    lists AS (
        SELECT query_id, 'lexical' AS retriever, id, rank FROM ({top("bm25", 50)})
        UNION ALL SELECT query_id, 'dense', id, rank FROM ({top("cosines", 50)})), {FUSED_LISTS}"""


HYBRID_SEARCH = f"""
WITH {SEARCHED_LISTS}
SELECT query_id, rank, chunk_id, paper_id, score, lexical_rank, dense_rank
FROM ({top("fused", 10)}) JOIN passages ON id = chunk_id"""

HYBRID_SEARCH_RERANKED = f"""
WITH {SEARCHED_LISTS},
    rescored AS (
        SELECT query_id, id, {late_interaction("q.token_vectors", "p.token_vectors")} AS score,
            CASE WHEN n_lists = 2 THEN 'both' WHEN dense_rank IS NULL THEN 'lexical' ELSE 'dense' END AS found_by
        FROM fused JOIN eval_topics q USING (query_id) JOIN passages p ON id = chunk_id)
SELECT query_id, rank, id AS chunk_id, score, found_by FROM ({top("rescored", 10)})"""

HYBRID_SEARCH_ABSTRACTS = f"""
WITH {ENTRIES}, {_build_text_fusion_sql("abstracts")}
SELECT query_id, rank, id AS paper_id, score FROM ({top("fused", 10)})"""

SEARCH_BUILT_CORPUS = f"""
WITH {ENTRIES}, {DOWNLOADS},
    papers AS (
        SELECT paper_id AS id, title, try(decode(body)) AS paged, replace(paged, chr(12), chr(10)) AS text
        FROM current_entries JOIN downloads USING (pdf_url)),
    chunks AS (
        SELECT printf('%s::chunk_%04d', papers.id, chunk_no) AS id, papers.id AS paper_id, title, pieces.text,
            len(string_split(left(paged, start_char), chr(12)))::INT AS start_page,
            len(string_split(left(paged, end_char - 1), chr(12)))::INT AS end_page
        FROM ({build_semantic_chunks_sql("papers")}) pieces JOIN papers USING (id)),
    {_build_text_fusion_sql("chunks")}
SELECT query_id, rank, id AS chunk_id, paper_id, title, text, start_page, end_page, score, lexical_rank, dense_rank
FROM ({top("fused", 10)}) JOIN chunks USING (id)"""

# The contexts that ``answer_questions`` passes to the answerer.
ANSWER_CONTEXTS = f"""
WITH {SEARCHED_LISTS},
    fitting AS (
        SELECT query_id, rank, id, text FROM ({top("fused", 5)}) JOIN passages ON id = chunk_id
        QUALIFY sum(length(text) + 2) OVER (PARTITION BY query_id ORDER BY rank) <= 2002)
SELECT query_id, coalesce(string_agg(fitting.text, chr(10) || chr(10) ORDER BY rank), '') AS context,
    coalesce(list(id ORDER BY rank) FILTER (id IS NOT NULL), []) AS chunk_ids
FROM eval_topics LEFT JOIN fitting USING (query_id) GROUP BY query_id"""
