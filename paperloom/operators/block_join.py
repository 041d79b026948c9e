"""Block nested loop join of queries and documents. Disk usage scales with the sum of their sizes, not the product.

Both sides are serialized into blocks, one per row, and Spark cross joins those rows without shuffling them. Each task
holds one query block with its running top-k results, and streams one partition of document blocks.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperloom.functions.matrices import positions_within_runs
from paperloom.functions.scores import TIE_MARGIN, to_millionths_array
from paperloom.operators.matching import Matches, Ranking, result_schema
from paperloom.settings import TILE_ROWS, get_parallelism

BLOCK_SCHEMA = "block array<binary>"

# Takes a query block and returns a function that matches it against a document block's tables, the first of which
# lists the documents. That function also receives each query's current score threshold and may prune lower scores.
BlockMatcher = Callable[
    [pa.Table], Callable[[Sequence[pa.Table], np.ndarray], Iterator[Matches]]
]

# Query blocks are sized to produce at most this many result rows.
_RESULT_ROWS = 1 << 19
# To increase parallelism, add document partitions rather than shrinking query blocks below this size.
_SMALL_QUERY_COUNT = 1024
# Kept low because each document partition emits up to k rows per query.
_MIN_SPLITS = 2


def serialize_block(*tables: pa.Table) -> pa.RecordBatch:
    """Serialize the tables into a single row of BLOCK_SCHEMA."""

    def serialize_table(table: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(table.combine_chunks())
        return sink.getvalue().to_pybytes()

    return pa.record_batch(
        {"block": pa.array([list(map(serialize_table, tables))], pa.list_(pa.binary()))}
    )


def deserialize_block(block: pa.ListScalar) -> list[pa.Table]:
    return [pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in block]


def match_blocks(
    blocks_df: DataFrame,
    document_schema: StructType,
    queries_df: DataFrame,
    n_queries: int,
    matcher: BlockMatcher,
    ranking: Ranking,
) -> DataFrame:
    """Return each query's top k documents per coalesced partition of the stored blocks, for ``Ranking.cut``."""
    spark = queries_df.sparkSession
    queries_per_block = max(
        min(TILE_ROWS.get(spark), _RESULT_ROWS // max(ranking.k, 1)), 1
    )
    blocks_per_wave = math.ceil(get_parallelism(spark) / _MIN_SPLITS)
    n_blocks_rounded = blocks_per_wave * math.ceil(
        n_queries / queries_per_block / blocks_per_wave
    )
    n_blocks = max(
        min(
            n_blocks_rounded,
            math.ceil(n_queries / min(queries_per_block, _SMALL_QUERY_COUNT)),
        ),
        1,
    )
    schema = result_schema(document_schema, queries_df.schema, ranking)
    arrow_schema = to_arrow_schema(schema)

    def serialize_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            yield serialize_block(pa.Table.from_batches(non_empty_batches))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search_states = {}
        for batch in batches:
            for block_id, query_block, doc_block in zip(
                batch["number"].to_pylist(), batch["asked"], batch["block"]
            ):
                if block_id not in search_states:
                    (query_table,) = deserialize_block(query_block)
                    search_states[block_id] = matcher(query_table), _TopKAccumulator(
                        query_table, ranking
                    )
                match, top_k = search_states[block_id]
                doc_tables = deserialize_block(doc_block)
                for matches in match(doc_tables, top_k.floors):
                    top_k.add(doc_tables[0], *matches)
        for _, top_k in search_states.values():
            yield from top_k.result(arrow_schema).to_batches(1 << 16)

    query_blocks_df = (
        queries_df.repartition(n_blocks)
        .mapInArrow(serialize_queries, BLOCK_SCHEMA)
        .selectExpr("spark_partition_id() AS number", "block AS asked")
        .repartitionById(n_blocks, "number")
    )
    doc_blocks_df = blocks_df.coalesce(
        max(get_parallelism(spark) // n_blocks, _MIN_SPLITS)
    )
    return (
        doc_blocks_df.hint("shuffle_replicate_nl")
        .crossJoin(query_blocks_df)
        .mapInArrow(match_partition, schema)
    )


class _TopKAccumulator:
    """Running top-k candidates for a query block. ``floors`` holds the minimum score to enter each query's top k."""

    def __init__(self, queries: pa.Table, ranking: Ranking):
        self._keys = queries.select(ranking.keys)
        self._ranking = ranking
        self._parts = []
        self._n_held = 0
        self.floors = np.full(queries.num_rows, -np.inf)

    def add(
        self,
        documents: pa.Table,
        query_idx: np.ndarray,
        doc_idx: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        if len(query_idx):
            matched = documents.select(self._ranking.returned).take(doc_idx)
            self._parts.append(
                matched.append_column("score", pa.array(scores)).append_column(
                    "_row", pa.array(query_idx)
                )
            )
            self._n_held += len(query_idx)
            if self._n_held > 2 * self._ranking.k * len(self.floors):
                self._cut()

    def result(self, schema: pa.Schema) -> pa.Table:
        if not self._parts:
            return schema.empty_table()
        top_k = self._cut()
        return pa.table(
            [
                *self._keys.take(top_k["_row"]).columns,
                *top_k.drop_columns("_row").columns,
            ],
            schema=schema,
        )

    def _cut(self) -> pa.Table:
        candidates = pa.concat_tables(self._parts).combine_chunks()
        k = self._ranking.k
        best_per = self._ranking.best_per
        self._parts.clear()
        query_idx = candidates["_row"].to_numpy()
        scores = candidates["score"].to_numpy()
        sort_keys = [
            (name, "ascending")
            for name in filter(None, ["_row", "_cost", best_per, "id"])
        ]
        order = pc.sort_indices(
            candidates.append_column("_cost", pa.array(-to_millionths_array(scores))),
            sort_keys,
        ).to_numpy()
        if best_per:
            group_ids = (
                pc.rank(candidates[best_per], tiebreaker="dense")
                .to_numpy()
                .astype(np.int64)
            )
            order = order[
                np.sort(
                    np.unique((query_idx << 32 | group_ids)[order], return_index=True)[
                        1
                    ]
                )
            ]
        ranks = positions_within_runs(query_idx[order])
        kth_idx = order[ranks == k - 1]
        self.floors[query_idx[kth_idx]] = scores[kth_idx] - TIE_MARGIN
        top_k = candidates.take(order[ranks < k])
        self._parts, self._n_held = [top_k], top_k.num_rows
        return top_k
