"""Product quantisation (Jégou et al. 2011): encode a unit vector as one byte per subvector."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paperloom.functions.matrices import to_list_array, to_matrix
from paperloom.operators.clustering import (
    Codebook,
    get_normalized_embeddings,
    train_codebook,
)
from paperloom.sources.storage import run_concurrently
from paperloom.sources.store import Store

_CODES_PER_BLOCK = 256


class CompressedVectors:
    """Product-quantised vectors, stored in the ``codebooks`` and ``codes`` tables at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = Store(spark, path)

    @classmethod
    def build(
        cls, vectors: DataFrame, path: str, n_blocks: int = 8
    ) -> "CompressedVectors":
        """Train the codebooks on valid ``(id, embedding)`` rows and store each row's codes."""
        spark = vectors.sparkSession
        centroids = np.zeros((n_blocks, 0, 0), np.float32)
        if not vectors.isEmpty():
            centroids = train_codebook(vectors, _CODES_PER_BLOCK, n_blocks).centres
        # Round to float32 first so that encoding uses exactly the centroid values that are stored.
        centroids = centroids.astype(np.float32)
        codebook = Codebook(centroids.astype(np.float64), spherical=False)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                packed = pa.py_buffer(
                    codebook.encode(get_normalized_embeddings(batch))
                    .astype(np.uint8)
                    .tobytes()
                )
                codes = pa.Array.from_buffers(
                    pa.binary(n_blocks), batch.num_rows, [None, packed]
                )
                yield pa.record_batch(
                    {"id": batch["id"], "codes": codes.cast(pa.binary())}
                )

        block_ids, code_ids = np.indices(centroids.shape[:2], np.int32).reshape(2, -1)
        codebooks = pa.table(
            {
                "block": block_ids,
                "code": code_ids,
                "representative": to_list_array(np.vstack(centroids)),
            }
        )
        codes = vectors.select("id", "embedding").mapInArrow(
            encode, vectors.selectExpr("id", "X'' AS codes").schema
        )
        compressed = cls(spark, path)
        with compressed._store.commit(replace=True) as commit:
            run_concurrently(
                spark,
                lambda: commit.write(
                    "codebooks", spark.createDataFrame(codebooks).coalesce(1)
                ),
                lambda: commit.write("codes", codes),
            )
        return compressed

    def decoded(self) -> DataFrame:
        """Return each id with its integer ``codes`` and reconstructed ``embedding``."""
        codebooks = (
            self._store.read("codebooks")
            .toArrow()
            .sort_by([("block", "ascending"), ("code", "ascending")])
        )
        centroids = to_matrix(codebooks["representative"]).astype(np.float32)

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                packed = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8)
                codes = packed.reshape(batch.num_rows, -1).astype(np.int32)
                codebook = Codebook(
                    centroids.reshape(codes.shape[1], _CODES_PER_BLOCK, -1),
                    spherical=False,
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "codes": to_list_array(codes),
                        "embedding": to_list_array(codebook.decode(codes)),
                    }
                )

        codes = self._store.read("codes")
        id_type = codes.schema["id"].dataType.simpleString()
        return codes.mapInArrow(
            decode, f"id {id_type}, codes array<int>, embedding array<float>"
        )
