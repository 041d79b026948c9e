"""DuckDB reference SQL for the final results of the queries in ``streams``."""

from paperloom.queries.inputs_sql import ENTRIES, PAGES, VECTORS, base_id, tokens, top

STREAM_UPSERT_PAPERS = f"""
WITH {ENTRIES}
SELECT base_id, paper_id, title, summary, primary_category, updated, harvested_at FROM current_entries"""

STREAM_DAILY_HARVEST = """
SELECT make_timestamp(epoch_us(updated))::DATE AS day, coalesce(primary_category, 'unknown') AS category,
    count(*) AS n_rows, count(DISTINCT entry_id) AS n_versions,
    count(*) FILTER (epoch_us(harvested_at) - epoch_us(updated) > 168 * 3600000000) AS n_late
FROM paper_entries GROUP BY ALL"""

STREAM_ASSEMBLE_TEXTS = f"""
WITH {PAGES}
SELECT paper_id, n_expected, count(*) FILTER (page_no <= n_expected)::INT AS n_received,
    if(n_received = n_expected, string_agg(text, chr(10) ORDER BY page_no) FILTER (page_no <= n_expected),
        NULL) AS raw_text
FROM last_pages GROUP BY paper_id, n_expected"""

STREAM_INDEX_PASSAGES = f"""
SELECT term, df, total_tf, ln(1 + ((SELECT count(*) FROM passages) - df + 0.5) / (df + 0.5)) AS idf, first_stored_at
FROM (
    SELECT term, count(DISTINCT chunk_id) AS df, count(*) AS total_tf, min(stored_at) AS first_stored_at
    FROM (SELECT chunk_id, stored_at, unnest({tokens("text")}) AS term FROM passages) GROUP BY term)"""

STREAM_TOPIC_MATCHES = f"""
WITH {VECTORS},
    scored AS (SELECT query_id, {base_id("paper_id")} AS base_id, id, score FROM cosines),
    papers AS (SELECT * EXCLUDE (rank) FROM ({top("scored", 1, "query_id, base_id")}))
SELECT query_id, rank, base_id, id AS chunk_id, score FROM ({top("papers", 10, tie="base_id")})"""

STREAM_MERGE_HITS = """
SELECT query_id, make_timestamp(epoch_us(logged_at))::DATE AS day, chunk_id,
    max(score) FILTER (retriever = 'lexical') AS lexical_score, max(score) FILTER (retriever = 'dense') AS dense_score,
    max(logged_at) AS last_logged_at
FROM retrieval_hits WHERE score IS NOT NULL GROUP BY ALL"""
