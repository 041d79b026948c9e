"""DuckDB SQL equivalents of the queries in ``vectors``."""

from paperloom.queries.inputs_sql import (
    ENTRIES,
    PASSES_FILTERS,
    VECTORS,
    cosine,
    build_hashed_vectors_sql,
    tokens,
    top,
)

EMBED_ABSTRACTS = f"""
WITH {ENTRIES},
    sparse AS (
        SELECT id, map(list(component), list(value)) AS parts, sqrt(sum(value * value)) AS norm
        FROM ({build_hashed_vectors_sql("abstracts", "id")}) GROUP BY id)
SELECT paper_id, len(list_distinct({tokens("text")}))::INT AS n_terms,
    list_transform(range(256), lambda i: coalesce(parts[i] / norm, 0))::FLOAT[] AS embedding
FROM abstracts LEFT JOIN sparse USING (id)"""

TRUNCATE_EMBEDDINGS = f"""
WITH {VECTORS}
SELECT id AS chunk_id, list_transform(vector[:16], lambda x: if(kept > 0, x / sqrt(kept), 0))::FLOAT[] AS embedding,
    kept / list_dot_product(vector, vector) AS kept_share
FROM (SELECT *, list_dot_product(vector[:16], vector[:16]) AS kept FROM vectors)"""

POOL_PAPER_VECTORS = f"""
WITH {VECTORS},
    sums AS (
        SELECT paper_id, i, count(*) AS n_vectors, sum(vector[i] / sqrt(list_dot_product(vector, vector))) AS total
        FROM vectors, range(1, 65) components(i) GROUP BY ALL)
SELECT paper_id, n_vectors, list(if(norm > 0, total / norm, 0) ORDER BY i) AS embedding
FROM (SELECT *, sqrt(sum(total * total) OVER (PARTITION BY paper_id)) AS norm FROM sums) GROUP BY ALL"""

DENSE_SEARCH = f"""
WITH {VECTORS}
SELECT query_id, rank, id AS chunk_id, score FROM ({top("cosines", 50)})"""

DENSE_SEARCH_FILTERED = f"""
WITH {ENTRIES}, {VECTORS},
    qualifying AS (SELECT * FROM cosines JOIN current_entries USING (paper_id) WHERE {PASSES_FILTERS})
SELECT query_id, rank, id AS chunk_id, paper_id, title, score FROM ({top("qualifying", 10)})"""

PREFIX_SHORTLIST_SEARCH = f"""
WITH {VECTORS},
    first_pass AS (SELECT query_id, id, score AS full_score, {cosine("wanted[:16]", "vector[:16]")} AS score
        FROM cosines),
    shortlist AS (SELECT query_id, id, full_score AS score, rank AS shortlist_rank FROM ({top("first_pass", 100)}))
SELECT query_id, rank, id AS chunk_id, score, shortlist_rank FROM ({top("shortlist", 10)})"""
