"""An inverted-file (IVF) vector index (Jégou et al. 2011), partitioned into cells by nearest centroid."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperloom.functions.matrices import (
    MATRIX_CELLS,
    list_lengths,
    list_parent_indices,
    iter_slices,
    sum_rows_by_label,
    batches_to_tables,
    to_list_array,
    to_matrix,
)
from paperloom.functions.scores import top_k_indices, to_millionths_array
from paperloom.operators.block_join import BLOCK_SCHEMA, match_blocks, serialize_block
from paperloom.operators.clustering import (
    Codebook,
    get_normalized_embeddings,
    train_codebook,
)
from paperloom.operators.dense import COSINE_MATCHER, exact_search
from paperloom.operators.matching import (
    Matches,
    Ranking,
    match_broadcast,
    match_within_cells,
)
from paperloom.operators.ranking import top_k
from paperloom.operators.skew import HotKeys
from paperloom.settings import BROADCAST_QUERIES, TILE_ROWS, get_parallelism
from paperloom.sources.storage import materialize, run_concurrently
from paperloom.sources.store import Commit, Store, TableSpec

# When detecting hot cells, one vector is weighted as this many ordinary rows.
_ROWS_PER_VECTOR = 10


def _repartition_by_cell(vectors: DataFrame) -> DataFrame:
    """Range-partition by cell and id, which writes few files per cell but still splits hot cells across tasks."""
    return vectors.repartitionByRange(
        get_parallelism(vectors.sparkSession), "cell", "id"
    )


def _sum_cell_sizes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("cell").agg(F.expr("sum(n_vectors) AS n_vectors"))


VECTOR_TABLES = {
    "vectors": TableSpec(
        removed_by="id", arrange=_repartition_by_cell, partition_by=("cell",)
    ),
    "cell_sizes": TableSpec(merge=_sum_cell_sizes),
}
_TUNING_SCHEMA = "k int, n_probe int, version long"


@dataclass(frozen=True)
class Calibration:
    """Settings for choosing n_probe: the target ``recall`` against exact search, measured on ``sample`` queries."""

    recall: float = 0.96
    sample: int = 256


class VectorIndex:
    """An IVF index stored at ``path`` as ``centres``, ``cell_sizes`` and ``vectors`` (partitioned by cell).

    Pass a ``store`` that includes VECTOR_TABLES to keep the index in sync with other tables.
    """

    def __init__(self, spark: SparkSession, path: str, store: Store | None = None):
        self._store = store or Store(spark, path, VECTOR_TABLES)
        self._centres: np.ndarray | None = None

    @classmethod
    def build(
        cls, vectors: DataFrame, path: str, n_cells: int | None = None
    ) -> "VectorIndex":
        """Cluster valid ``(id, embedding)`` rows, into sqrt(n) cells by default, and overwrite the index.

        Additional columns are stored too. ``vectors`` is read on every pass, so it should be materialized.
        """
        index = cls(vectors.sparkSession, path)
        with index._store.commit(replace=True) as commit:
            index.write_new(commit, vectors, n_cells)
        return index

    def write_new(
        self, commit: Commit, vectors: DataFrame, n_cells: int | None = None
    ) -> None:
        """Build the index within the caller's commit. See ``build``."""
        spark = vectors.sparkSession
        n_vectors = vectors.count()
        self._centres = np.zeros((0, 0))
        if n_vectors:
            self._centres = train_codebook(
                vectors, n_cells or math.isqrt(n_vectors - 1) + 1
            ).centres[0]
        centroids = pa.table(
            {
                "cell": np.arange(self.n_cells, dtype=np.int32),
                "centre": to_list_array(self.centres),
            }
        )
        run_concurrently(
            spark,
            lambda: commit.write(
                "centres", spark.createDataFrame(centroids).coalesce(1)
            ),
            lambda: self._write_vectors(commit, vectors),
        )

    @property
    def centres(self) -> np.ndarray:
        """The centroid matrix, with one row per cell. Training bounds its size, so it is safe to collect."""
        if self._centres is None:
            self._centres = to_matrix(
                self._store.read("centres").toArrow().sort_by("cell")["centre"]
            )
        return self._centres

    @property
    def n_cells(self) -> int:
        return len(self.centres)

    def vectors(self) -> DataFrame:
        """Return the indexed rows, with their ``cell`` and their ``similarity`` to its centroid."""
        return self._store.read("vectors")

    def cell_sizes(self) -> DataFrame:
        """Return ``n_vectors`` for each ``cell`` that has ever been populated."""
        return self._store.read("cell_sizes")

    def update(self, added: DataFrame, removed: DataFrame) -> None:
        """Atomically delete the ``removed`` ids and add vectors to their nearest cells, without retraining centroids."""
        with self._store.commit() as commit:
            self.write_changes(commit, added, commit.remove(removed.select("id")))

    def write_changes(
        self, commit: Commit, added: DataFrame, removed_ids: DataFrame
    ) -> None:
        """Update the index within a commit that has already deleted ``removed_ids``. See ``update``."""
        if self.n_cells:
            self._write_vectors(commit, added, removed_ids)
        else:
            self.write_new(commit, added)

    def tune(
        self, queries: DataFrame, k: int, calibration: Calibration = Calibration()
    ) -> int:
        """Run ``calibrate`` and save the result as the default n_probe for unfiltered searches with this k."""
        n_probe = self.calibrate(queries, Ranking(k), calibration)
        tuning_sql = (
            f"SELECT {k} AS k, {n_probe} AS n_probe, {self._store.version}L AS version"
        )
        with self._store.commit() as commit:
            commit.write("tunings", self._store.spark.sql(tuning_sql))
        return n_probe

    def calibrate(
        self,
        queries: DataFrame,
        ranking: Ranking,
        calibration: Calibration = Calibration(),
    ) -> int:
        """Return the smallest n_probe that reaches the target recall. This scans the whole index once."""
        query_vectors = queries.select(*ranking.query_columns, "embedding")
        sample = (
            query_vectors.orderBy(F.xxhash64(*ranking.keys))
            .limit(calibration.sample)
            .toArrow()
        )
        numbered_sample = sample.append_column(
            "sample_no", pa.array(np.arange(sample.num_rows))
        )
        sample_ranking = replace(ranking, keys=("sample_no",), carry=("cell",))
        schema = StructType().add("sample_no", "long")
        nearest = match_broadcast(
            self.vectors(), numbered_sample, schema, COSINE_MATCHER, sample_ranking
        ).toArrow()
        if not nearest.num_rows:
            return 1
        probe_ranks = _compute_probe_ranks(self.centres, sample)[
            nearest["sample_no"].to_numpy(), nearest["cell"].to_numpy()
        ]
        return int(np.quantile(probe_ranks, calibration.recall, method="higher")) + 1

    def search(
        self, queries: DataFrame, ranking: Ranking, n_probe: int | None = None
    ) -> DataFrame:
        """Return each query's nearest neighbours in its ``n_probe`` nearest cells, with exact cosine similarities.

        ``n_probe`` defaults to the value saved by ``tune``, or is calibrated on the fly if none applies.
        """
        stored = self.vectors().select(*ranking.document_columns, "embedding", "cell")
        queries = queries.select(*ranking.query_columns, "embedding")
        if not self.n_cells:
            return exact_search(stored, queries, ranking)
        spark = self._store.spark
        centroids = self.centres
        sizes = self.cell_sizes()
        queries, candidates = run_concurrently(
            spark,
            partial(materialize, queries),
            partial(_prune_duplicate_vectors, stored, sizes, ranking),
        )
        n_probe = (
            n_probe or self._tuned_probes(ranking) or self.calibrate(queries, ranking)
        )
        if (n_queries := queries.count()) > BROADCAST_QUERIES.get(spark):
            return _search_blocks(
                candidates, queries, n_queries, centroids, n_probe, ranking
            )

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, len(centroids)):
                rows, cells = top_k_indices(
                    get_normalized_embeddings(batch) @ centroids.T, n_probe
                )
                yield batch.take(rows).append_column(
                    "cell", pa.array(cells, pa.int32())
                )

        probes = materialize(
            queries.mapInArrow(
                generate_probes, StructType(list(queries.schema)).add("cell", "integer")
            )
        )
        return match_within_cells(candidates, probes, COSINE_MATCHER, ranking, sizes)

    def probe_curve(
        self, queries: DataFrame, k: int, n_probes: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the mean ``recall`` at k and the mean fraction of vectors ``scanned`` for each n_probe.

        A true neighbour is found if and only if its cell is probed, so one exact search gives the
        whole curve. By default n_probe doubles until it covers all cells.
        """
        centroids, stored = self.centres, self.vectors()
        default_probes = {
            min(1 << power, self.n_cells)
            for power in range(self.n_cells.bit_length() + 1)
        }
        probe_counts = np.array(sorted(n_probes or default_probes), np.int32)
        sizes_table = self.cell_sizes().toArrow()
        sizes = np.bincount(
            sizes_table["cell"].to_numpy(),
            sizes_table["n_vectors"].to_numpy(),
            self.n_cells,
        )

        def compute_metrics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, len(centroids)):
                probe_ranks, query_indices = _compute_probe_ranks(
                    centroids, batch
                ), list_parent_indices(batch["cells"])
                is_probed = (
                    probe_ranks[query_indices, batch["cells"].flatten().to_numpy()][
                        :, None
                    ]
                    < probe_counts
                )
                recall = (
                    sum_rows_by_label(query_indices, is_probed, batch.num_rows)
                    / list_lengths(batch["cells"])[:, None]
                )
                scanned = (
                    np.column_stack(
                        [(probe_ranks < n_probe) @ sizes for n_probe in probe_counts]
                    )
                    / sizes.sum()
                )
                yield pa.record_batch(
                    {
                        "n_probe": np.tile(probe_counts, batch.num_rows),
                        "recall": recall.ravel(),
                        "scanned": scanned.ravel(),
                    }
                )

        neighbours = exact_search(
            stored.withColumnRenamed("cell", "home"),
            queries,
            Ranking(k, carry=("home",)),
        )
        return (
            neighbours.groupBy("query_id")
            .agg(F.expr("collect_list(home) AS cells"))
            .join(queries.select("query_id", "embedding"), "query_id")
            .mapInArrow(compute_metrics, "n_probe int, recall double, scanned double")
            .groupBy("n_probe")
            .agg(F.expr("avg(recall) AS recall"), F.expr("avg(scanned) AS scanned"))
        )

    def _tuned_probes(self, ranking: Ranking) -> int | None:
        tunings = self._store.read("tunings", default=_TUNING_SCHEMA).filter(
            f"k = {ranking.k}"
        )
        return (
            None
            if ranking.filtered or ranking.best_per
            else tunings.agg(F.max_by("n_probe", "version")).first()[0]
        )

    def _write_vectors(
        self, commit: Commit, added: DataFrame, removed_ids: DataFrame | None = None
    ) -> None:
        changes = commit.write("vectors", self._assign(added)).selectExpr(
            "cell", "1L AS n_vectors"
        )
        if removed_ids is not None:
            changes = changes.union(
                self._store.read("vectors", only=removed_ids).selectExpr("cell", "-1L")
            )
        commit.write("cell_sizes", changes)

    def _assign(self, vectors: DataFrame) -> DataFrame:
        codebook = Codebook(self.centres[None], spherical=True)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                embeddings = get_normalized_embeddings(batch)
                codes = codebook.encode(embeddings)
                similarity = pa.array(
                    np.einsum("ij,ij->i", embeddings, codebook.decode(codes))
                )
                yield batch.append_column("similarity", similarity).append_column(
                    "cell", pa.array(codes[:, 0])
                )

        schema = (
            StructType(list(vectors.schema))
            .add("similarity", "double")
            .add("cell", "integer")
        )
        return vectors.mapInArrow(assign_cells, schema)


def _search_blocks(
    stored: DataFrame,
    queries: DataFrame,
    n_queries: int,
    centroids: np.ndarray,
    n_probe: int,
    ranking: Ranking,
) -> DataFrame:
    """Search with a block join, which avoids replicating a query and its hits for every cell it probes."""
    tile_rows = TILE_ROWS.get(stored.sparkSession)
    sort_keys = [
        (name, "ascending") for name in filter(None, ["cell", ranking.best_per, "id"])
    ]

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            serialize_block(block.sort_by(sort_keys))
            for block in batches_to_tables(batches, tile_rows)
        )

    def build_matcher(
        query_table: pa.Table,
    ) -> Callable[[Sequence[pa.Table], np.ndarray], Iterator[Matches]]:
        probes = []
        for row_slice in iter_slices(
            query_table.num_rows, MATRIX_CELLS // len(centroids)
        ):
            rows, cells = top_k_indices(
                get_normalized_embeddings(query_table[row_slice]) @ centroids.T, n_probe
            )
            probes.append(cells << 32 | rows + row_slice.start)
        probes = np.concatenate(probes)
        probes.sort()
        cell_offsets = np.searchsorted(probes, np.arange(len(centroids) + 1) << 32)

        def match_block(
            block: Sequence[pa.Table], min_scores: np.ndarray
        ) -> Iterator[Matches]:
            (vectors,) = block
            for cell, start, size in zip(
                *np.unique(
                    vectors["cell"].to_numpy(), return_index=True, return_counts=True
                )
            ):
                query_indices = (
                    probes[cell_offsets[cell] : cell_offsets[cell + 1]] & 0xFFFFFFFF
                )
                if len(query_indices):
                    matches = COSINE_MATCHER(
                        query_table.take(query_indices),
                        vectors.slice(start, size),
                        ranking,
                        min_scores[query_indices],
                    )
                    yield from (
                        (query_indices[rows], columns + start, scores)
                        for rows, columns, scores in matches
                    )

        return match_block

    blocks = materialize(stored.mapInArrow(serialize_blocks, BLOCK_SCHEMA))
    return ranking.cut(
        match_blocks(blocks, stored.schema, queries, n_queries, build_matcher, ranking)
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch.num_rows, MATRIX_CELLS // n_cells)
    )


def _compute_probe_ranks(
    centroids: np.ndarray, queries: pa.RecordBatch | pa.Table
) -> np.ndarray:
    """Return the zero-based rank of every cell in each query's probe order."""
    order = np.argsort(
        -to_millionths_array(get_normalized_embeddings(queries) @ centroids.T),
        axis=1,
        kind="stable",
    )
    return np.argsort(order, axis=1)


def _prune_duplicate_vectors(
    stored: DataFrame, sizes: DataFrame, ranking: Ranking
) -> DataFrame:
    """Keep only the k lowest ids among identical vectors in hot cells, since the rest can never reach the top k."""
    if ranking.filtered or ranking.best_per:
        return stored
    hot_cells = HotKeys.find(sizes, "cell", weight=f"n_vectors * {_ROWS_PER_VECTOR}")
    if not hot_cells:
        return stored
    fingerprinted = hot_cells.hot_rows(stored).withColumn(
        "fingerprint", F.xxhash64("embedding")
    )
    pruned = top_k(fingerprinted, ["fingerprint", "embedding"], ["id"], ranking.k)
    return hot_cells.cold_rows(stored).unionByName(pruned.select(*stored.columns))
