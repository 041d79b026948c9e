"""DuckDB reference SQL for the queries in ``chunks``."""

from paperloom.queries.inputs_sql import (
    ENTRIES,
    PAGES,
    IS_USABLE_EMBEDDING,
    is_blank,
    build_semantic_chunks_sql,
    sentences,
)

ASSEMBLE_TEXTS = f"""
WITH {PAGES}
SELECT paper_id, string_agg(text, chr(10) ORDER BY page_no) AS raw_text, count(*)::INT AS n_pages,
    list(start ORDER BY page_no) AS page_starts,
        list(page_no ORDER BY page_no) = range(1, max(n_expected) + 1) AS complete
FROM placed_pages GROUP BY paper_id"""

SEMANTIC_CHUNKS = f"""
SELECT id AS doc_id, * EXCLUDE id FROM ({build_semantic_chunks_sql("(SELECT doc_id AS id, text FROM documents)")})"""

CHUNK_WITH_PAGE_RANGES = f"""
WITH {PAGES},
    chunks AS (
        SELECT id, row_number() OVER (PARTITION BY id ORDER BY min(start)) - 1 AS chunk_no, min(start) AS start_char,
            max(start + length(text))::INT AS end_char, string_agg(text, '' ORDER BY number) AS text
        FROM ({sentences("full_texts")}) GROUP BY id, start // 500)
SELECT id AS paper_id, printf('%s::chunk_%04d', id, chunk_no) AS chunk_id, start_char, end_char,
    (SELECT max(page_no) FROM placed_pages WHERE paper_id = id AND start <= start_char) AS start_page,
    (SELECT max(page_no) FROM placed_pages WHERE paper_id = id AND start < end_char) AS end_page,
    text
FROM chunks"""

NORMALIZE_CHUNK_PIECES = """
SELECT DISTINCT paper_id, printf('%s::chunk_%04d', paper_id, j) AS chunk_id,
    coalesce(nullif(piece.title, ''), nullif(piece.section_title, ''), 'Chunk ' || j) AS section_title,
    coalesce(nullif(piece.text, ''), piece.chunk, '') AS text, piece.start_page, piece.end_page
FROM (SELECT paper_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) - 1 AS j FROM chunker_pieces)"""

AUDIT_CHUNK_STORE = f"""
WITH {ENTRIES}
SELECT paper_id,
    CASE WHEN paper_id IN (SELECT paper_id FROM current_entries) THEN 'current'
        WHEN paper_id IN (SELECT paper_id FROM entries) THEN 'superseded' ELSE 'unknown' END AS status,
    count(*) AS n_chunks,
    max(chunk_no) + 1 - count(DISTINCT chunk_no) AS n_missing,
    count(*) FILTER ({is_blank("text")}) AS n_blank,
    count(*) FILTER (end_page < start_page) AS n_bad_pages,
    count(*) FILTER (NOT {IS_USABLE_EMBEDDING}) AS n_unusable
FROM passages GROUP BY paper_id"""
