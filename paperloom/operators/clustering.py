"""k-means clustering of L2-normalized embeddings, on full vectors or per block.

MLlib's KMeans tests convergence by centroid movement and fits one space per run. An index needs to know
how many vectors would still be reassigned, and a product quantizer fits all its blocks in the same passes.
"""

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.matrices import (
    MATRIX_CELLS,
    iter_slices,
    sum_rows_by_label,
    to_matrix,
    normalize_rows,
)
from paperloom.operators.summation import MAX_MODEL_VALUES, sum_over_batches

# Floating-point rounding in matrix products varies between batches, so scores within this tolerance are ties.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class Codebook:
    """Centroids of shape (blocks, centroids per block, dimensions per block). Spherical centroids have unit norm."""

    centres: np.ndarray
    spherical: bool

    def encode(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each point and block, breaking ties by lowest index."""
        n_blocks, n_centroids, _ = self.centres.shape
        codes = np.empty((len(points), n_blocks), np.int32)
        for block, (centroids, subvectors) in enumerate(
            zip(self.centres, np.hsplit(points, n_blocks))
        ):
            half_sq_norms = np.einsum("ij,ij->i", centroids, centroids) / 2
            for rows in iter_slices(len(points), MATRIX_CELLS // 8 // n_centroids):
                scores = subvectors[rows] @ centroids.T
                scores -= half_sq_norms
                codes[rows, block] = (
                    scores >= scores.max(axis=1, keepdims=True) - _TIE_TOLERANCE
                ).argmax(axis=1)
        return codes

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.hstack(
            [centroids[codes[:, block]] for block, centroids in enumerate(self.centres)]
        )

    def tally(
        self, points: np.ndarray, previous: "Codebook | None" = None
    ) -> np.ndarray:
        """Return each cluster's vector sum, point count and number of points reassigned since ``previous``."""
        n_blocks, n_centroids, _ = self.centres.shape
        codes = self.encode(points)
        reassigned = codes != (previous.encode(points) if previous else codes)
        return np.stack(
            [
                sum_rows_by_label(
                    codes[:, block],
                    np.column_stack(
                        [subvectors, np.ones(len(subvectors)), reassigned[:, block]]
                    ),
                    n_centroids,
                )
                for block, subvectors in enumerate(np.hsplit(points, n_blocks))
            ]
        )

    def refit(self, cluster_stats: np.ndarray, spares: np.ndarray) -> "Codebook":
        """Recompute each centroid from its assigned points. Empty clusters are reinitialized from ``spares``."""
        sums = cluster_stats[..., :-2]
        counts = cluster_stats[..., -2:-1]
        if self.spherical:
            centroids = np.where(
                sums.any(axis=2, keepdims=True), normalize_rows(sums), spares
            )
        else:
            centroids = np.where(counts > 0, sums / np.maximum(counts, 1), spares)
        return replace(self, centres=centroids)


def get_normalized_embeddings(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return normalize_rows(to_matrix(batch["embedding"]))


def train_codebook(
    vectors: DataFrame,
    n_centroids: int,
    n_blocks: int = 1,
    max_passes: int = 100,
    tolerance: float = 0.045,
    seed: int = 42,
) -> Codebook:
    """Run Lloyd's algorithm on all embeddings, initialized from a random sample of distinct embeddings.

    Training converges when the fraction of vectors that another pass would reassign is at most ``tolerance``.
    A single block is clustered by cosine similarity, multiple blocks by Euclidean distance.
    ``vectors`` must not be empty. Raises ValueError if there are too many centroids to send to every task.
    """
    width = vectors.selectExpr("size(embedding)").first()[0]
    if n_centroids * (width + 2 * n_blocks) > MAX_MODEL_VALUES:
        raise ValueError(
            f"{n_centroids} centres of width {width} are too many to send to every task"
        )
    samples = _sample_distinct_embeddings(vectors, 2 * n_centroids, seed)
    rng = np.random.default_rng(seed)

    def to_centroids(points: np.ndarray) -> np.ndarray:
        return np.stack(np.hsplit(np.resize(points, (n_centroids, width)), n_blocks))

    codebook = Codebook(to_centroids(samples), spherical=n_blocks == 1)
    previous = None
    for _ in range(max_passes):
        cluster_stats = _aggregate_cluster_stats(vectors, codebook, previous)
        if (
            previous
            and cluster_stats[..., -1].sum() <= tolerance * cluster_stats[..., -2].sum()
        ):
            return previous
        fallback_centroids = (
            to_centroids(rng.permutation(samples))
            if len(samples) > n_centroids
            else codebook.centres
        )
        codebook, previous = codebook.refit(cluster_stats, fallback_centroids), codebook
    logging.getLogger(__name__).warning(
        "Clustering has not settled after %d passes", max_passes
    )
    return codebook


def _aggregate_cluster_stats(
    vectors: DataFrame, codebook: Codebook, previous: Codebook | None
) -> np.ndarray:
    def add_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        total += codebook.tally(get_normalized_embeddings(batch), previous)

    n_blocks, n_centroids, width = codebook.centres.shape
    return sum_over_batches(
        vectors.select("embedding"), add_batch, (n_blocks, n_centroids, width + 2)
    )


def _sample_distinct_embeddings(
    vectors: DataFrame, n_samples: int, seed: int
) -> np.ndarray:
    """Return the ``n_samples`` distinct embeddings with the smallest hashes, normalized. Only hashes are shuffled."""
    hashed = vectors.select(
        F.xxhash64(F.lit(seed), "embedding").alias("draw"), "embedding"
    )
    smallest_hashes = hashed.select("draw").distinct().orderBy("draw").limit(n_samples)
    return get_normalized_embeddings(
        hashed.join(F.broadcast(smallest_hashes), "draw", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
