"""Embedding generation, truncation, pooling and exact nearest-neighbor search.

Search functions take documents as ``(id, embedding)`` and queries as ``(query_id, embedding)``.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperloom.functions.matrices import (
    list_lengths,
    iter_slices,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from paperloom.functions.vectors import (
    EMBEDDING_WIDTH,
    cosine,
    dot,
    is_valid_vector,
    l2_normalize,
    vector_sum,
)
from paperloom.models.encoders import Encoder, TokenEncoder
from paperloom.operators.matching import (
    Ranking,
    collect_if_small,
    make_exhaustive_matcher,
    match_broadcast,
    match_within_cells,
)
from paperloom.operators.ranking import top_k_by_score
from paperloom.sources.storage import materialize

_ENCODE_BATCH_SIZE = 1024


def usable(df: DataFrame, width: int = EMBEDDING_WIDTH) -> DataFrame:
    """Filter to rows with a valid embedding: finite, non-zero and of the expected width."""
    return df.filter(is_valid_vector("embedding", width))


def embed(text: Column | str, encoder: Encoder, normalize: bool = True) -> Column:
    """Return the text's embedding, L2-normalized by default. Null is treated as an empty string."""

    def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.fill_null("").to_pylist()
            vectors = np.concatenate(
                [
                    encoder.encode(texts[batch_slice])
                    for batch_slice in iter_slices(len(texts), _ENCODE_BATCH_SIZE)
                ]
            )
            yield to_list_array(
                (normalize_rows(vectors) if normalize else vectors).astype(np.float32)
            )

    # Declared non-deterministic only so that a filter on the result cannot run the encoder twice.
    return F.arrow_udf(embed_batches, "array<float>").asNondeterministic()(text)


def embed_with_tokens(df: DataFrame, encoder: TokenEncoder) -> DataFrame:
    """Replace ``text`` with L2-normalized ``embedding`` and ``token_vectors`` columns in one inference pass."""

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch.num_rows, _ENCODE_BATCH_SIZE // 4):
                token_matrices = encoder.encode_tokens(
                    batch["text"][batch_slice].fill_null("").to_pylist()
                )
                offsets = np.cumsum([0, *map(len, token_matrices)], dtype=np.int32)
                token_vectors = to_list_array(
                    normalize_rows(np.concatenate(token_matrices)).astype(np.float32)
                )
                yield (
                    batch[batch_slice]
                    .drop_columns("text")
                    .append_column(
                        "embedding",
                        to_list_array(
                            normalize_rows(encoder.pool(token_matrices)).astype(
                                np.float32
                            )
                        ),
                    )
                    .append_column(
                        "token_vectors",
                        pa.ListArray.from_arrays(offsets, token_vectors),
                    )
                )

    embedding_schema = StructType.fromDDL(
        "embedding array<float>, token_vectors array<array<float>>"
    )
    return df.mapInArrow(
        embed_batches, StructType([*df.drop("text").schema, *embedding_schema])
    )


def get_embedding_width(encoder: Encoder) -> int:
    return encoder.encode(["width"]).shape[1]


def truncate_embeddings(df: DataFrame, width: Column | int) -> DataFrame:
    """Keep only the first ``width`` dimensions of each embedding."""
    return df.withColumn("embedding", F.slice("embedding", 1, width))


def truncate(df: DataFrame, width: int) -> DataFrame:
    """Truncate Matryoshka embeddings (Kusupati et al. 2022) and renormalize them to unit length.

    ``kept_share`` is the fraction of the squared norm in the retained dimensions.
    """
    prefix = F.slice("embedding", 1, width)
    retained_fraction = F.try_divide(dot(prefix, prefix), dot("embedding", "embedding"))
    return df.withColumns(
        {
            "embedding": l2_normalize(prefix).cast("array<float>"),
            "kept_share": retained_fraction,
        }
    )


def pool(
    df: DataFrame, group_cols: Sequence[str], width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Pool each group's ``n_vectors`` embeddings into one unit vector, weighting them equally."""
    sums = (
        df.withColumn("direction", l2_normalize("embedding"))
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_vectors"),
            vector_sum("direction", width).alias("total"),
        )
    )
    return sums.select(
        *group_cols, "n_vectors", l2_normalize("total").alias("embedding")
    )


def cosine_scorer(documents: pa.Table) -> Callable[[pa.Table], np.ndarray]:
    """Build a double-precision cosine similarity scorer. Document embeddings are truncated to match shorter queries."""
    vectors = to_matrix(documents["embedding"])
    normalized_by_width = {}

    def score_at_width(width: int, embeddings: pa.ChunkedArray) -> np.ndarray:
        if width not in normalized_by_width:
            normalized_by_width[width] = normalize_rows(vectors[:, :width]).T
        return normalize_rows(to_matrix(embeddings)) @ normalized_by_width[width]

    def score_queries(queries: pa.Table) -> np.ndarray:
        embeddings = queries["embedding"]
        widths = list_lengths(embeddings)
        if (widths == widths[0]).all():
            return score_at_width(widths[0], embeddings)
        scores = np.empty((len(widths), len(vectors)))
        for width in np.unique(widths):
            scores[widths == width] = score_at_width(
                width, embeddings.filter(widths == width)
            )
        return scores

    return score_queries


COSINE_MATCHER = make_exhaustive_matcher(cosine_scorer)


def exact_search(
    documents: DataFrame, queries: DataFrame, ranking: Ranking
) -> DataFrame:
    """Return each query's nearest documents by exact cosine similarity.

    The cost is O(queries * documents); when both are large, prefer ``VectorIndex``.
    """
    documents = documents.select(*ranking.document_columns, "embedding")
    queries = queries.select(*ranking.query_columns, "embedding")
    collected_queries = collect_if_small(queries)
    if collected_queries is not None:
        return match_broadcast(
            documents, collected_queries, queries.schema, COSINE_MATCHER, ranking
        )
    single_cell = F.lit(0)
    return match_within_cells(
        documents.withColumn("cell", single_cell),
        queries.withColumn("cell", single_cell),
        COSINE_MATCHER,
        ranking,
    )


def search_by_widths(
    documents: DataFrame, queries: DataFrame, widths: Sequence[int], k: int
) -> DataFrame:
    """Run ``exact_search`` at each truncation ``width`` in a single pass over the documents."""
    truncated_queries = truncate_embeddings(
        queries.withColumn("width", F.explode(F.lit(list(widths)))), F.col("width")
    )
    return exact_search(
        documents, truncated_queries, Ranking(k, keys=("query_id", "width"))
    )


def shortlist_search(
    documents: DataFrame, queries: DataFrame, width: int, shortlist_size: int, k: int
) -> DataFrame:
    """Retrieve a shortlist using truncated embeddings, then rerank it using the full embeddings."""
    shortlist = materialize(
        exact_search(
            truncate_embeddings(documents, width),
            truncate_embeddings(queries, width),
            Ranking(shortlist_size),
        )
    )
    scored = (
        shortlist.selectExpr("query_id", "id", "rank AS shortlist_rank")
        .join(documents.select("id", "embedding"), "id")
        .join(queries.selectExpr("query_id", "embedding AS wanted"), "query_id")
        .withColumn("score", cosine("wanted", "embedding"))
    )
    return top_k_by_score(scored, k).select(
        "query_id", "rank", "id", "score", "shortlist_rank"
    )
