"""DuckDB reference SQL for the queries in ``metadata``."""

from paperloom.queries.inputs_sql import ENTRIES, base_id, is_blank

SELECT_PAPERS = """
SELECT entry_id, title, primary_category, published, harvested_at FROM paper_entries
WHERE list_has_any(categories, ['cs.AI', 'cs.LG'])
    AND published >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND published < TIMESTAMPTZ '2025-01-01 00:00:00+00'"""

NORMALIZE_PAPERS = f"""
WITH {ENTRIES}
SELECT paper_id, title,
    coalesce(list_aggregate(list_transform(authors, lambda author: author.name), 'string_agg', ', '), '') AS authors,
    summary AS abstract, primary_category, coalesce(list_aggregate(categories, 'string_agg', ', '), '') AS categories,
    published, updated, pdf_url, entry_id, 'preprints' AS source
FROM entries"""

DEDUPE_PAPERS = f"""
WITH {ENTRIES}
SELECT base_id, paper_id, version, title, primary_category, updated, harvested_at, n_versions, n_rows
FROM current_entries
JOIN (SELECT base_id, count(DISTINCT version) AS n_versions, count(*) AS n_rows FROM entries
    GROUP BY ALL) USING (base_id)"""

LATEST_PAPERS = f"""
WITH {ENTRIES}
SELECT paper_id, title, published, pdf_url FROM current_entries WHERE list_contains(categories, 'cs.CL')
ORDER BY published DESC NULLS LAST, entry_id LIMIT 1000"""

LATEST_PAPERS_PER_CATEGORY = f"""
WITH {ENTRIES}
SELECT category, row_number() OVER (PARTITION BY category ORDER BY published DESC NULLS LAST, entry_id)::INT AS rank,
    paper_id, title, published
FROM (SELECT *, unnest(list_distinct(categories)) AS category FROM current_entries)
WHERE category IS NOT NULL QUALIFY rank <= 1000"""

EXPORT_METADATA = "SELECT unnest(['jsonl', 'parquet']) AS format, * FROM paper_entries"

CATEGORY_MONTH_COVERAGE = f"""
WITH {ENTRIES}
SELECT coalesce(primary_category, 'unknown') AS category,
    coalesce(strftime(make_timestamp(epoch_us(published)), '%Y-%m'), 'unknown') AS month,
    count(*) AS n_papers,
    count(*) FILTER (NOT {is_blank("summary")}) AS n_with_abstract,
    count(n) AS n_indexed,
    count(*) FILTER (n IS NULL AND base_id IN (SELECT {base_id("paper_id")} FROM passages)) AS n_stale,
    coalesce(sum(n), 0)::BIGINT AS n_passages
FROM current_entries LEFT JOIN (SELECT paper_id, count(*) AS n FROM passages GROUP BY ALL) USING (paper_id)
GROUP BY 1, 2"""
