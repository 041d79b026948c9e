"""Train an unsupervised text encoder using latent semantic analysis (Deerwester et al. 1990)."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.matrices import (
    lookup_term_indices,
    iter_slices,
    to_list_array,
    to_matrix,
)
from paperloom.functions.text import terms
from paperloom.models.encoders import Encoder, TermVectorEncoder
from paperloom.operators.summation import MAX_MODEL_VALUES, sum_over_batches
from paperloom.sources.storage import save, staging, run_concurrently

TERM_BUCKETS = 1 << 19

_READS_PER_SENT_ROW = 8
# Tasks process the model in column blocks of at most this many values.
_NUMBERS_PER_TASK = 1 << 21


def train_term_encoder(
    texts: DataFrame,
    width: int = 64,
    n_buckets: int = TERM_BUCKETS,
    min_df: int = 2,
    passes: int = 3,
    seed: int = 42,
) -> TermVectorEncoder:
    """Compute the top singular vectors of the TF-IDF matrix by subspace iteration (Halko et al. 2011).

    Terms are hashed into ``n_buckets``, which bounds the model size regardless of vocabulary size. Every
    bucket that occurs in at least ``min_df`` texts gets a vector, so terms may collide but none is dropped
    to fit the size limit. ``texts`` is read once and its hashed terms are staged for reuse across passes.
    The matrix is never materialized.
    """
    if n_buckets * width > MAX_MODEL_VALUES:
        raise ValueError(
            f"{n_buckets} buckets of width {width} are too many to send to every task"
        )
    hashed_terms = texts.select(
        F.transform(terms("text"), lambda term: F.crc32(term) % n_buckets).alias(
            "terms"
        )
    )
    with staging(texts.sparkSession) as stage:
        vocabulary, vectors = _learn_vectors(
            stage(hashed_terms), width, min_df, passes, seed
        )
    return TermVectorEncoder(n_buckets, vocabulary, vectors)


def _learn_vectors(
    hashed_terms: DataFrame, width: int, min_df: int, passes: int, seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the buckets in ``terms`` that meet the minimum document frequency, and a vector for each."""
    counts = (
        hashed_terms.selectExpr("explode_outer(terms) AS bucket")
        .groupBy("bucket")
        .agg(F.expr("count(bucket) AS df"))
    )
    doc_freqs, n_texts = run_concurrently(
        hashed_terms.sparkSession,
        counts.filter(f"df >= {max(min_df, 1)}").toArrow,
        hashed_terms.count,
    )
    doc_freqs = doc_freqs.sort_by("bucket")
    vocabulary = doc_freqs["bucket"].combine_chunks()
    idf = np.log((n_texts + 1) / doc_freqs["df"].to_numpy())

    vectors = np.zeros((len(vocabulary), width), np.float32)
    if rank := min(width, len(vocabulary), n_texts):
        # Each task emits one row per term, so coalesce until it reads several times that many.
        hashed_terms = hashed_terms.coalesce(
            math.ceil(doc_freqs["df"].to_numpy().mean() / _READS_PER_SENT_ROW)
        )
        basis = np.random.default_rng(seed).standard_normal((len(vocabulary), rank))
        for _ in range(passes):
            for columns in iter_slices(rank, _NUMBERS_PER_TASK // len(vocabulary)):
                basis[:, columns] = _multiply_by_gram_matrix(
                    hashed_terms, vocabulary, idf, basis[:, columns]
                )
            basis, _, _ = np.linalg.svd(basis, full_matrices=False)
        vectors[:, :rank] = basis * idf[:, None]
    return vocabulary, vectors


class SharedEncoder:
    """A broadcast encoder, loaded once per worker. Closure capture would also keep a serialized copy on the worker."""

    def __init__(self, spark: SparkSession, encoder: Encoder):
        self._shared = spark.sparkContext.broadcast(encoder)

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        return self._shared.value.encode(texts)


def save_encoder(spark: SparkSession, encoder: TermVectorEncoder, path: str) -> None:
    table = pa.table(
        {"bucket": encoder.buckets, "vector": to_list_array(encoder.vectors)}
    )
    save(
        spark.createDataFrame(table).withColumn("n_buckets", F.lit(encoder.n_buckets)),
        path,
    )


def load_encoder(spark: SparkSession, path: str) -> TermVectorEncoder:
    table = (
        spark.read.schema("bucket long, vector array<float>, n_buckets int")
        .parquet(path)
        .toArrow()
    )
    n_buckets = max(table["n_buckets"][:1].to_pylist(), default=1)
    return TermVectorEncoder(
        n_buckets,
        table["bucket"].combine_chunks(),
        to_matrix(table["vector"]).astype(np.float32),
    )


def _multiply_by_gram_matrix(
    hashed_terms: DataFrame, vocabulary: pa.Array, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where A has one L2-normalized row of IDF weights per text."""
    basis_vectors = np.ascontiguousarray(basis.T)

    def add_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        text_idx, term_idx = lookup_term_indices(batch["terms"], vocabulary)
        weights = (
            idf[term_idx] / np.sqrt(np.bincount(text_idx, idf[term_idx] ** 2))[text_idx]
        )
        for column, basis_vector in enumerate(basis_vectors):
            projected = np.bincount(text_idx, weights * basis_vector[term_idx])
            total[:, column] += np.bincount(
                term_idx, weights * projected[text_idx], len(vocabulary)
            )

    return sum_over_batches(hashed_terms, add_batch, basis.shape)
