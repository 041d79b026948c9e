"""DuckDB SQL fragments, mostly CTE definitions, shared by the reference queries."""

# Unicode White_Space plus the four information separators.
WHITE_SPACE = r"\t-\r\x1c-\x20\x{85}\p{Z}"
SENTENCE = r"(?s).+?(?:[.!?] +|\n+|\z)"


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}]+')"


def is_blank(text: str) -> str:
    return f"(NOT regexp_matches(coalesce({text}, ''), '[^{WHITE_SPACE}]'))"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def base_id(paper_id: str) -> str:
    return f"regexp_replace({paper_id}, 'v[0-9]+$', '')"


def cosine(left: str, right: str) -> str:
    norm_product = (
        f"sqrt(list_dot_product({left}, {left}) * list_dot_product({right}, {right}))"
    )
    return f"coalesce(list_dot_product({left}, {right}) / nullif({norm_product}, 0), 0)"


def late_interaction(query_vectors: str, passage_vectors: str) -> str:
    max_sim = f"list_max(list_transform({passage_vectors}::DOUBLE[][], lambda offered: {cosine('asked', 'offered')}))"
    return f"coalesce(list_sum(list_transform({query_vectors}::DOUBLE[][], lambda asked: {max_sim})), 0)"


def top(scored: str, k: int, partition_by: str = "query_id", tie: str = "id") -> str:
    rank = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY round(score, 6) DESC, {tie})::INT"
    return f"SELECT *, {rank} AS rank FROM {scored} QUALIFY rank <= {k}"


def build_hashed_vectors_sql(texts: str, key: str) -> str:
    """Build SQL that returns the non-zero components of the hashing encoder's vectors."""
    return f"""
    SELECT {key}, ('0x' || md5(term)[:8])::BIGINT % 256 AS component,
        sum(if(md5(term)[9] < '8', 1, -1))::DOUBLE AS value
    FROM (SELECT {key}, unnest(list_distinct({tokens("text")})) AS term FROM {texts})
    GROUP BY ALL HAVING value != 0"""


def sentences(texts: str, max_chars: int = 500) -> str:
    """Build SQL that splits ``(id, text)`` rows into numbered sentences with start offsets.

    Long sentences are split every ``max_chars`` characters.
    """
    return f"""
    SELECT *, (sum(length(text)) OVER (PARTITION BY id ORDER BY number) - length(text))::INT AS start
    FROM (
        SELECT id, unnest(pieces) AS text, generate_subscripts(pieces, 1) AS number
        FROM (
            SELECT id, flatten(list_transform(regexp_extract_all(text, '{SENTENCE}'), lambda whole:
                list_transform(range(1, length(whole) + 1, {max_chars}), lambda i: substr(whole, i, {max_chars})))) AS pieces
            FROM {texts} WHERE NOT {is_blank("text")}))"""


def build_semantic_chunks_sql(texts: str) -> str:
    """Build SQL that splits ``(id, text)`` rows into the same chunks as the default chunker."""
    return f"""
WITH pieces AS ({sentences(texts)}),
    own AS ({build_hashed_vectors_sql("pieces", "id, number")}),
    paired AS (
        SELECT id, number + ahead AS number, component, sum(if(ahead = 0, value, 0)) AS own,
            sum(if(ahead > 0, value, 0)) AS context
        FROM own, range(4) distances(ahead) GROUP BY ALL),
    similarities AS (
        SELECT id, number, sum(own * context) / nullif(sqrt(sum(own * own) * sum(context * context)), 0) AS cosine
        FROM paired GROUP BY ALL),
    proposed AS (
        SELECT *,
            max(if(round(coalesce(cosine, 0), 6) < 0.05, start, 0)) OVER (PARTITION BY id ORDER BY number) AS opening
        FROM pieces LEFT JOIN similarities USING (id, number)),
    segments AS (
        SELECT *, max(if(n_chars >= 100, opening, 0)) OVER (PARTITION BY id ORDER BY number) AS segment
        FROM (SELECT *, sum(length(text)) OVER (PARTITION BY id, opening) AS n_chars FROM proposed))
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY min(start)) - 1)::INT AS chunk_no,
    min(start) AS start_char, max(start + length(text))::INT AS end_char, string_agg(text, '' ORDER BY number) AS text
FROM segments GROUP BY id, segment, (start - segment) // 500"""


def bm25(documents: str, queries: str, settings: str = "(1.2, 0.75)") -> str:
    """Build CTEs for ``(id, text)`` documents' term ``weights`` and ``bm25`` scores for ``(query_id, text)`` queries."""
    return f"""
    bags AS (SELECT id, {tokens("text")} AS bag FROM {documents}),
    postings AS (
        SELECT id, term, dl, count(*) AS tf
        FROM (SELECT id, len(bag) AS dl, unnest(bag) AS term FROM bags) GROUP BY ALL),
    weights AS (
        SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl)) AS weight
        FROM (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM postings),
            (SELECT count(*) AS n, avg(len(bag)) AS avgdl FROM bags), (VALUES {settings}) settings(k1, b)),
    bm25 AS (
        SELECT query_id, id, k1, b, sum(weight) AS score
        FROM (SELECT query_id, unnest(list_distinct({tokens("text")})) AS term FROM {queries})
        JOIN weights USING (term)
        GROUP BY ALL)"""


def metrics(
    run: str, queries: str, variants: str, ndcg_k: str = "10", recall_k: str = "50"
) -> str:
    """Build CTEs that evaluate a run against ``grades``, with ``metrics`` per judged query and variant.

    The run must have a ``variant`` column.
    """
    return f"""
    metrics AS (
        SELECT query_id, variant, count(*) AS n_relevant, count(*) FILTER (rank <= {recall_k}) AS n_found,
            coalesce(sum((2 ** grade - 1) / log2(rank + 1)) FILTER (rank <= {ndcg_k}), 0) AS dcg,
            sum((2 ** grade - 1) / log2(place + 1)) FILTER (place <= {ndcg_k}) AS ideal_dcg,
            dcg / ideal_dcg AS ndcg, n_found / n_relevant AS recall
        FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS place,
            unnest({variants}) AS variant FROM grades)
        LEFT JOIN {run} USING (query_id, id, variant)
        WHERE query_id IN (SELECT query_id FROM {queries})
        GROUP BY query_id, variant),
    mean_metrics AS (
        SELECT variant, count(query_id) AS n_queries, avg(ndcg) AS ndcg, avg(recall) AS recall
        FROM (SELECT unnest({variants}) AS variant) LEFT JOIN metrics USING (variant) GROUP BY variant)"""


ENTRIES = f"""
    entries AS (
        SELECT *, regexp_extract(entry_id, '/abs/(.*)', 1) AS paper_id, {base_id("paper_id")} AS base_id,
            regexp_extract(paper_id, '[0-9]+$')::INT AS version
        FROM paper_entries),
    latest AS (SELECT DISTINCT ON (paper_id) * FROM entries ORDER BY paper_id, updated DESC, harvested_at DESC),
    current_entries AS (SELECT DISTINCT ON (base_id) * FROM latest ORDER BY base_id, version DESC),
    abstracts AS (SELECT *, paper_id AS id, concat(title, ' ', summary) AS text FROM current_entries)"""

PAGES = """
    last_pages AS (
        SELECT DISTINCT ON (paper_id, page_no) paper_id, page_no, coalesce(text, '') AS text,
            max(page_count) OVER (PARTITION BY paper_id) AS n_expected
        FROM page_texts ORDER BY paper_id, page_no, extracted_at DESC),
    placed_pages AS (
        SELECT *, (sum(length(text) + 1) OVER (PARTITION BY paper_id ORDER BY page_no) - length(text) - 1)::INT AS start
        FROM last_pages),
    full_texts AS (
        SELECT paper_id AS id, string_agg(text, chr(10) ORDER BY page_no) AS text FROM last_pages GROUP BY ALL)"""

DOWNLOADS = """
    downloads AS (
        SELECT DISTINCT ON (pdf_url) pdf_url, attempt, body FROM fetch_responses
        WHERE attempt <= 3 AND http_status = 200 AND fault IS NULL AND body IS NOT NULL ORDER BY pdf_url, attempt)"""

PASSAGE_TEXTS = "(SELECT chunk_id AS id, text FROM passages)"

IS_USABLE_EMBEDDING = """coalesce(len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    AND len(list_filter(embedding, lambda x: x != 0)) > 0, false)"""

VECTORS = f"""
    vectors AS (SELECT chunk_id AS id, paper_id, embedding::DOUBLE[] AS vector FROM passages WHERE {IS_USABLE_EMBEDDING}),
    topics AS (
        SELECT query_id, category, published_from, embedding::DOUBLE[] AS wanted FROM eval_topics WHERE {IS_USABLE_EMBEDDING}),
    cosines AS (SELECT *, {cosine("wanted", "vector")} AS score FROM topics, vectors)"""

PASSES_FILTERS = """(category IS NULL OR list_contains(categories, category))
    AND (published_from IS NULL OR published >= published_from)"""

FUSED_LISTS = """
    fused AS (
        SELECT query_id, id, sum(1 / (60 + rank)) AS score, count(*)::INT AS n_lists,
            max(rank) FILTER (retriever = 'lexical') AS lexical_rank,
            max(rank) FILTER (retriever = 'dense') AS dense_rank
        FROM lists GROUP BY ALL)"""

SEARCHED_LISTS = f"""{bm25(PASSAGE_TEXTS, "eval_topics")}, {VECTORS},
    lists AS (
        SELECT query_id, 'lexical' AS retriever, id, rank FROM ({top("bm25", 50)})
        UNION ALL SELECT query_id, 'dense', id, rank FROM ({top("cosines", 50)})), {FUSED_LISTS}"""

LOGGED_LISTS = f"""
    lists AS (
        SELECT *, row_number() OVER (whole ORDER BY score DESC, id)::INT AS rank,
            min(score) OVER whole AS lowest, max(score) OVER whole AS highest,
            if(highest = lowest, 1, (score - lowest) / (highest - lowest)) AS scaled
        FROM (SELECT query_id, retriever, chunk_id AS id, max(score) AS score FROM retrieval_hits
            WHERE score IS NOT NULL GROUP BY ALL)
        WINDOW whole AS (PARTITION BY query_id, retriever)),
    scaled AS (
        SELECT query_id, id, sum(if(retriever = 'lexical', scaled, 0)) AS lexical,
            sum(if(retriever = 'dense', scaled, 0)) AS dense
        FROM lists GROUP BY ALL), {FUSED_LISTS}"""

GRADES = "grades AS (SELECT query_id, chunk_id AS id, max(grade) AS grade FROM judgments WHERE grade > 0 GROUP BY ALL)"
