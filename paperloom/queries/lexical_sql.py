"""DuckDB reference SQL for the queries in ``lexical``."""

from paperloom.queries.inputs_sql import (
    ENTRIES,
    PASSAGE_TEXTS,
    PASSES_FILTERS,
    bm25,
    sentences,
    tokens,
    top,
)

BM25_INDEX = f"""
WITH {bm25(PASSAGE_TEXTS, "eval_topics")}
SELECT term, id AS chunk_id, tf, dl, df, weight FROM weights"""

UPDATE_BM25_INDEX = f"""
WITH {ENTRIES},
    early AS (
        SELECT DISTINCT ON (base_id) paper_id, concat(title, ' ', summary) AS text FROM entries
        WHERE harvested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
        ORDER BY base_id, version DESC, updated DESC, harvested_at DESC),
    counts AS (
        SELECT term, count(DISTINCT paper_id) FILTER (is_early) AS df_before,
            count(DISTINCT paper_id) FILTER (NOT is_early) AS df_after, count(*) FILTER (NOT is_early) AS tf_after
        FROM (SELECT paper_id, true AS is_early, unnest({tokens("text")}) AS term FROM early
            UNION ALL SELECT paper_id, false, unnest({tokens("text")}) FROM abstracts)
        GROUP BY term)
SELECT *,
    if(df_after > 0, ln(1 + ((SELECT count(*) FROM abstracts) - df_after + 0.5) / (df_after + 0.5)), NULL) AS idf_after
FROM counts"""

BM25_SEARCH = f"""
WITH {bm25(PASSAGE_TEXTS, "eval_topics")}
SELECT query_id, rank, id AS chunk_id, score FROM ({top("bm25", 50)})"""

BM25_SEARCH_ABSTRACTS_FILTERED = f"""
WITH {ENTRIES}, {bm25("abstracts", "eval_topics")},
    qualifying AS (
        SELECT query_id, id, title, score FROM bm25 JOIN abstracts USING (id) JOIN eval_topics USING (query_id)
        WHERE {PASSES_FILTERS})
SELECT query_id, rank, id AS paper_id, title, score FROM ({top("qualifying", 10)})"""

SEARCH_FULL_TEXTS = f"""
WITH chunks AS (
        SELECT [doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY stretch) - 1] AS id, text
        FROM (
            SELECT id AS doc_id, start // 500 AS stretch, string_agg(text, '' ORDER BY number) AS text
            FROM ({sentences("(SELECT doc_id AS id, text FROM documents)")}) GROUP BY ALL)),
    {bm25("chunks", "(SELECT item_id AS query_id, text FROM benchmark)")}
SELECT query_id, rank, id[1] AS doc_id, id[2]::INT AS chunk_no, score, text FROM ({top("bm25", 10)})
    JOIN chunks USING (id)"""
