"""Embedding deduplication: random-hyperplane LSH (Charikar 2002), exact cosine similarity and connected components."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.llm.columns import hash_128
from paperloom.llm.components import label_components, find_local_roots
from paperloom.llm.joins import salted_join
from paperloom.llm.scratch import workspace
from paperloom.llm.tiles import PairComparator, compare_in_buckets
from paperloom.sources.storage import materialize


@dataclass(frozen=True)
class HyperplaneTables:
    """``tables`` LSH tables, each keyed by the signs of a vector's ``bits`` random projections."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        bucket_rows: int,
        seed: int = 0,
    ) -> "HyperplaneTables":
        """Choose enough bits for about ``bucket_rows`` per bucket and enough tables for ``recall`` at the threshold."""
        bits = math.ceil(math.log2(max(2.0, n_vectors / bucket_rows)))
        miss_probability = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            bits,
            (
                math.ceil(math.log(1 - recall, miss_probability))
                if miss_probability
                else 1
            ),
            seed,
        )

    def keys(self, vector_column: str) -> Column:
        """Return an array column with the vector's bucket key in each table."""

        @F.arrow_udf("array<long>")
        def compute_lsh_keys(vectors: pa.Array) -> pa.Array:
            dims = pc.list_value_length(vectors).to_numpy()
            keys = np.zeros((len(vectors), self.tables), np.int64)
            for dim in np.unique(dims):
                matrix = _to_scaled_matrix(vectors.filter(dims == dim))
                planes = np.random.default_rng([self.seed, dim]).standard_normal(
                    (self.tables, dim, self.bits)
                )
                for table_idx, normals in enumerate(planes):
                    keys[dims == dim, table_idx] = (matrix @ normals > 0) @ (
                        1 << np.arange(self.bits)
                    )
            return pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * self.tables, keys.ravel()
            )

        return compute_lsh_keys(vector_column)


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    bucket_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors and return each one's id, ``n_links``, ``component_id`` and ``kept``.

    Vectors in the same bucket are linked if their double-precision cosine similarity is at least ``threshold``.
    A pair at the threshold is found with probability ``recall``, more similar pairs with higher probability, and
    exact duplicates always. ``n_links`` counts the other directly linked rows. ``component_id`` is the minimum
    id in the connected component, and that row is marked ``kept``.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked. Neither
    are vectors of different dimensions. Duplicate rows are linked to each other. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = F.coalesce(
        is_finite & F.exists("vector", lambda x: x != 0), F.lit(False)
    )

    with workspace(vectors.sparkSession) as scratch:
        hashed = materialize(
            rows.select("id", is_valid.alias("usable"), *hash_128("vector"))
        )
        tables = HyperplaneTables.sized_for(
            hashed.filter("usable").count(), threshold, recall, bucket_rows, seed
        )
        distinct_vectors = scratch.keep(
            rows.filter(is_valid)
            .groupBy(*hash_128("vector"))
            .agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
            .withColumns(
                {"node": F.monotonically_increasing_id(), "keys": tables.keys("vector")}
            )
        )
        postings = distinct_vectors.select(
            "*", F.posexplode("keys").alias("table_no", "key")
        ).select(
            F.struct("table_no", "key", F.size("vector").alias("width")).alias(
                "bucket"
            ),
            F.slice("keys", 1, F.col("table_no")).alias("earlier_keys"),
            "node",
            "copies",
            "vector",
        )
        schema = "node long, link long, n_links long"
        edges = scratch.keep(
            compare_in_buckets(
                postings,
                _make_cosine_verifier(threshold),
                schema,
                2 * bucket_rows,
                scratch,
            )
        )

        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes = distinct_vectors.join(degrees, "node", "left").selectExpr(
            "high", "low", "node", "copies - 1 + coalesce(n_links, 0) AS n_links"
        )
        counts = distinct_vectors.withColumnRenamed("copies", "n_rows")
        members = scratch.keep(
            salted_join(hashed.filter("usable"), nodes, ["high", "low"], counts=counts)
        )
        components = label_components(
            members.select("id", "node", "n_links"), edges, scratch
        ).drop("node")
    invalid_rows = hashed.filter("NOT usable").selectExpr(
        "id", "0L", "id AS component_id", "true"
    )
    return components.union(invalid_rows).withColumnRenamed("id", id_column)


def _make_cosine_verifier(threshold: float) -> PairComparator:
    """Build a comparator that returns each linked vector's new link count and a spanning forest of the links."""

    def verify(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        matrix = _to_scaled_matrix(tile["vector"])
        norms = np.linalg.norm(matrix, axis=1)
        cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        rows, columns = np.nonzero((cosines >= threshold) & (left[:, None] < right))
        src, dst = left[rows], right[columns]
        # Count each pair only in the first table where it collides, to avoid double counting.
        for key in (
            pc.list_flatten(tile["earlier_keys"]).to_numpy().reshape(len(tile), -1).T
        ):
            is_new = key[src] != key[dst]
            src, dst = src[is_new], dst[is_new]
        n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        roots = nodes[find_local_roots(len(tile), src, dst)]
        return pa.table(
            {"node": nodes, "link": roots, "n_links": n_links.astype(np.int64)}
        ).filter(n_links > 0)

    return verify


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two to prevent overflow without rounding."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
