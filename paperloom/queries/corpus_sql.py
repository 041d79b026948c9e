"""DuckDB reference SQL for the queries in ``corpus``."""

from paperloom.queries.inputs_sql import DOWNLOADS, ENTRIES, PAGES, is_blank

_FILE_STEMS = f"""{ENTRIES},
    stems AS (
        SELECT paper_id, pdf_url, regexp_replace(paper_id, '[^a-zA-Z0-9._-]+', '_', 'g') AS stem,
            count(*) OVER (PARTITION BY stem) > 1 AS ambiguous,
            'pdfs/' || stem || '.pdf' AS pdf_path, 'texts/' || stem || '.txt' AS txt_path
        FROM latest),
    files AS (
        SELECT DISTINCT file_path, content, try(decode(content)) AS text, octet_length(content) AS n_bytes,
            CASE WHEN ambiguous THEN 'ambiguous' WHEN NOT ambiguous THEN 'matched' ELSE 'orphan' END AS status,
            if(ambiguous, NULL, paper_id) AS paper_id
        FROM cache_files LEFT JOIN (SELECT *, unnest([pdf_path, txt_path]) AS file_path FROM stems) USING (file_path)),
    document_files AS (SELECT * FROM files WHERE regexp_full_match(file_path, 'pdfs/[^/]+[.]pdf')),
    text_files AS (SELECT * FROM files WHERE regexp_full_match(file_path, 'texts/[^/]+[.]txt'))"""

_SAVED_PAPERS = f"""{ENTRIES}, {PAGES},
    saved AS (
        SELECT paper_id, title, length(text) AS n_chars, {is_blank("text")} AS is_blank,
            if(is_blank, 0, coalesce(n_pieces, 0)) AS n_chunks
        FROM latest JOIN full_texts ON paper_id = id
        LEFT JOIN (SELECT DISTINCT paper_id, len(pieces) AS n_pieces FROM chunker_pieces) USING (paper_id))"""

PLAN_FETCH_JOBS = f"""
WITH {_FILE_STEMS}
SELECT paper_id, pdf_url, pdf_path, txt_path, ambiguous,
    ambiguous OR pdf_path NOT IN (SELECT file_path FROM cache_files) AS need_fetch,
    ambiguous OR txt_path NOT IN (SELECT file_path FROM cache_files) AS need_extract
FROM stems"""

IMPORT_CACHED_DOCUMENTS = f"""
WITH {_FILE_STEMS}
SELECT file_path, status, paper_id, n_bytes, sha256(content) AS sha256, coalesce(text != '', false) AS readable
FROM document_files"""

IMPORT_CACHED_TEXTS = f"""
WITH {_FILE_STEMS}
SELECT file_path, status, paper_id, text AS raw_text, length(text) AS n_chars FROM text_files"""

FETCH_WITH_RETRIES = f"""
WITH {DOWNLOADS}
SELECT pdf_url, attempt IS NOT NULL AS ok, coalesce(attempt, 3) AS attempts, octet_length(body) AS n_bytes,
    sha256(body) AS sha256, coalesce([3, 5, 9][attempt], 6) AS wait_seconds
FROM (SELECT DISTINCT pdf_url FROM paper_entries WHERE pdf_url IS NOT NULL) LEFT JOIN downloads USING (pdf_url)"""

APPEND_DOCUMENT_CACHE = f"""
WITH {_FILE_STEMS}, {DOWNLOADS}
SELECT paper_id, if(content IS NULL, 'added', 'earlier') AS origin,
    octet_length(coalesce(content, body)) AS n_bytes, sha256(coalesce(content, body)) AS sha256
FROM latest LEFT JOIN document_files USING (paper_id) LEFT JOIN downloads USING (pdf_url)
WHERE coalesce(content, body) IS NOT NULL"""

EXTRACT_PAGES = f"""
WITH {DOWNLOADS}
SELECT pdf_url, generate_subscripts(split, 1)::INT AS page_no, len(split)::INT AS n_pages, unnest(split) AS text
FROM (SELECT pdf_url, string_split(nullif(try(decode(body)), ''), chr(12)) AS split FROM downloads)"""

PAPER_SIZE_STATS = f"""
WITH {_FILE_STEMS},
    measured AS (
        SELECT paper_id, n_bytes AS doc_bytes, len(string_split(nullif(text, ''), chr(12)))::INT AS n_pages,
            len(list_filter([1, 2, 3, 4], lambda p: n_bytes >= 1024 ** p)) AS unit,
            printf('%.1f', n_bytes / 1024 ** unit) || ['B', 'KB', 'MB', 'GB', 'TB'][unit + 1] AS doc_size
        FROM document_files)
SELECT paper_id, doc_bytes, doc_size, n_pages, n_bytes AS text_bytes, length(text) AS n_chars,
    coalesce(n, 0) AS n_chunks
FROM latest LEFT JOIN measured USING (paper_id) LEFT JOIN text_files USING (paper_id)
LEFT JOIN (SELECT paper_id, count(*) AS n FROM passages GROUP BY ALL) USING (paper_id)"""

RUN_SUMMARY = f"""
WITH {_SAVED_PAPERS}
SELECT (SELECT count(*) FROM entries) AS n_entries, (SELECT count(*) FROM latest) AS n_jobs, count(*) AS n_papers,
    count(*) FILTER (is_blank) AS n_blank, count(*) FILTER (n_chunks > 0) AS n_chunked,
    coalesce(sum(n_chunks), 0)::BIGINT AS n_chunks
FROM saved"""

SAVE_CORPUS_TABLES = f"""
WITH {_SAVED_PAPERS}
SELECT *, if(n_chunks > 0, printf('%s::chunk_%04d', paper_id, n_chunks - 1), NULL) AS last_chunk_id FROM saved"""
