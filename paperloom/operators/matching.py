"""Top-k document retrieval with any scoring function that NumPy can vectorise over blocks.

Scores are held only in small task-local matrices. Each task emits k rows per query and document
block, so the full set of query-document pairs is never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from paperloom.functions.matrices import (
    MATRIX_CELLS,
    list_parent_indices,
    iter_slices,
    batches_to_tables,
)
from paperloom.functions.scores import top_k_indices, top_k_indices_above_threshold
from paperloom.operators.ranking import top_k_by_score
from paperloom.settings import BROADCAST_QUERIES, TILE_ROWS

# Prepares a block of documents and returns a function that maps queries to a score matrix, with one row
# per query and one column per document. Negative infinity means no match.
BlockScorer = Callable[[pa.Table], Callable[[pa.Table], np.ndarray]]

# Parallel arrays of query indices, document indices and scores. Indices are relative to their blocks.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
# Yields the top documents per query. Input documents are sorted, so ties are broken by the lower index.
Matcher = Callable[[pa.Table, pa.Table, "Ranking"], Iterator[Matches]]

QUERY_FILTERS = ("category", "published_from")
FILTERED_FIELDS = ("categories", "published")
FILTER_PREDICATE = """(category IS NULL OR array_contains(categories, category))
    AND (published_from IS NULL OR published >= published_from)"""

_MAX_BROADCAST_BYTES = 128 << 20
_MAX_LITERAL_CELLS = 10_000


@dataclass(frozen=True)
class Ranking:
    """Search result specification: the top k documents per query, ordered by score and then by ``id``.

    keys: the columns that identify a query.
    carry: document columns to pass through to the results, which avoids joining back to the documents.
    filtered: whether to apply each query's QUERY_FILTERS before selecting the top k.
    best_per: a document column to deduplicate results by, keeping the top-scoring document per value.
    """

    k: int
    keys: tuple[str, ...] = ("query_id",)
    carry: tuple[str, ...] = ()
    filtered: bool = False
    best_per: str | None = None

    @property
    def returned(self) -> list[str]:
        return [*filter(None, [self.best_per]), "id", *self.carry]

    @property
    def query_columns(self) -> list[str]:
        return [*self.keys, *(QUERY_FILTERS if self.filtered else ())]

    @property
    def document_columns(self) -> list[str]:
        return list(
            dict.fromkeys([*self.returned, *(FILTERED_FIELDS if self.filtered else ())])
        )

    def cut(self, scored: DataFrame) -> DataFrame:
        """Rank scored rows and keep the top k per query."""
        if self.best_per:
            scored = top_k_by_score(scored, 1, [*self.keys, self.best_per])
        ranked = top_k_by_score(scored, self.k, self.keys, self.best_per or "id")
        return ranked.select(*self.keys, "rank", *self.returned, "score")


def collect_if_small(queries: DataFrame) -> pa.Table | None:
    """Collect the queries to the driver if they are small enough to broadcast, otherwise return None."""
    max_rows = BROADCAST_QUERIES.get(queries.sparkSession)
    head = queries.limit(max_rows + 1).toArrow()
    return (
        head
        if head.num_rows <= max_rows and head.nbytes <= _MAX_BROADCAST_BYTES
        else None
    )


def match_broadcast(
    documents: DataFrame,
    queries: pa.Table,
    query_schema: StructType,
    matcher: Matcher,
    ranking: Ranking,
) -> DataFrame:
    """Score the queries from ``collect_if_small`` in one pass, without shuffling the documents."""
    tile_rows = TILE_ROWS.get(documents.sparkSession)
    schema = result_schema(documents.schema, query_schema, ranking)
    arrow_schema = to_arrow_schema(schema)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for document_block in batches_to_tables(batches, tile_rows):
            yield from _match_batch(
                queries, document_block, matcher, ranking, arrow_schema
            ).to_batches()

    return ranking.cut(documents.mapInArrow(match_partition, schema))


def match_within_cells(
    documents: DataFrame,
    queries: DataFrame,
    matcher: Matcher,
    ranking: Ranking,
    cell_sizes: DataFrame | None = None,
) -> DataFrame:
    """Score each query row against the documents in the same ``cell``. Both sides may be large.

    Each cell is split into a grid of tiles with a bounded number of rows from each side, so a skewed
    cell is spread across many tasks. The per-cell grid is broadcast, so callers must limit the number of cells.
    Pass ``cell_sizes`` as ``(cell, n_vectors)`` rows to avoid an extra pass over the documents.
    """
    tile_rows = TILE_ROWS.get(documents.sparkSession)
    document_counts = cell_sizes or documents.selectExpr("cell", "1L AS n_vectors")
    row_counts = document_counts.selectExpr(
        "cell", "n_vectors", "0 AS n_queries"
    ).union(queries.selectExpr("cell", "0", "1"))
    grid_sizes = (
        row_counts.groupBy("cell")
        .agg(
            F.expr(f"int(ceil(sum(n_vectors) / {tile_rows})) AS _columns"),
            F.expr(f"int(ceil(sum(n_queries) / {tile_rows})) AS _rows"),
        )
        .where("_columns > 0")
        .toArrow()
    )
    probed_cells = grid_sizes.filter(pc.greater(grid_sizes["_rows"], 0))
    grid = F.broadcast(documents.sparkSession.createDataFrame(probed_cells))
    if 0 < probed_cells.num_rows < min(grid_sizes.num_rows, _MAX_LITERAL_CELLS):
        # A literal filter lets the scan prune unprobed cells when storage is partitioned or clustered by cell.
        documents = documents.where(
            f"cell IN ({', '.join(map(str, probed_cells['cell'].to_pylist()))})"
        )
    tile_keys = ["_cell", "_row", "_column"]
    tiled_documents = documents.join(grid, "cell").selectExpr(
        "cell AS _cell",
        "explode(sequence(0, _rows - 1)) AS _row",
        "int(pmod(xxhash64(id), _columns)) AS _column",
        *documents.drop("cell").columns,
    )
    tiled_queries = queries.join(grid, "cell").selectExpr(
        "cell AS _cell",
        f"int(pmod(xxhash64({', '.join(ranking.keys)}), _rows)) AS _row",
        "explode(sequence(0, _columns - 1)) AS _column",
        *queries.drop("cell").columns,
    )
    schema = result_schema(documents.schema, queries.schema, ranking)
    arrow_schema = to_arrow_schema(schema)

    def match_tile(query_block: pa.Table, document_block: pa.Table) -> pa.Table:
        return _match_batch(query_block, document_block, matcher, ranking, arrow_schema)

    tiles = tiled_queries.groupBy(*tile_keys).cogroup(
        tiled_documents.groupBy(*tile_keys)
    )
    return ranking.cut(tiles.applyInArrow(match_tile, schema))


def make_exhaustive_matcher(scorer: BlockScorer) -> Matcher:
    """Build a matcher that scores every document in a block, batching queries to bound the score matrix size.

    The matcher also accepts ``min_scores``, an optional minimum score for each query.
    """

    def match(
        queries: pa.Table,
        documents: pa.Table,
        ranking: Ranking,
        min_scores: np.ndarray | None = None,
    ) -> Iterator[Matches]:
        group_ids = (
            pc.rank(documents[ranking.best_per], tiebreaker="dense").to_numpy()
            if ranking.best_per
            else None
        )
        score_queries = (_with_query_filters(scorer) if ranking.filtered else scorer)(
            documents
        )
        for query_slice in iter_slices(
            queries.num_rows, MATRIX_CELLS // documents.num_rows
        ):
            scores = score_queries(queries[query_slice])
            if min_scores is None:
                rows, columns = top_k_indices(scores, ranking.k, group_ids)
            else:
                rows, columns = top_k_indices_above_threshold(
                    scores, min_scores[query_slice], ranking.k, group_ids
                )
            yield rows + query_slice.start, columns, scores[rows, columns]

    return match


def _with_query_filters(scorer: BlockScorer) -> BlockScorer:
    """Wrap a scorer to apply each query's category and date filters. Null document values fail an active filter."""

    def prepare(documents: pa.Table) -> Callable[[pa.Table], np.ndarray]:
        score_queries = scorer(documents)
        categories = pc.list_flatten(documents["categories"])
        doc_indices = list_parent_indices(documents["categories"])
        published = documents["published"].to_numpy()
        exclusion_masks = {}

        def score_with_filters(queries: pa.Table) -> np.ndarray:
            scores = score_queries(queries)
            filters = zip(
                queries["category"].to_pylist(), queries["published_from"].to_numpy()
            )
            for row, (category, published_from) in zip(scores, filters):
                if category is not None:
                    if category not in exclusion_masks:
                        matching_indices = doc_indices[
                            pc.equal(categories, category).fill_null(False).to_numpy()
                        ]
                        exclusion_masks[category] = (
                            np.bincount(matching_indices, minlength=len(row)) == 0
                        )
                    row[exclusion_masks[category]] = -np.inf
                if not np.isnat(published_from):
                    row[~(published >= published_from)] = -np.inf
            return scores

        return score_with_filters

    return prepare


def result_schema(
    document_schema: StructType, query_schema: StructType, ranking: Ranking
) -> StructType:
    fields = [query_schema[name] for name in ranking.keys] + [
        document_schema[name] for name in ranking.returned
    ]
    return StructType(fields).add("score", DoubleType()).toNullable()


def _match_batch(
    queries: pa.Table,
    documents: pa.Table,
    matcher: Matcher,
    ranking: Ranking,
    schema: pa.Schema,
) -> pa.Table:
    if not queries.num_rows or not documents.num_rows:
        return schema.empty_table()
    documents = documents.sort_by(
        [(name, "ascending") for name in filter(None, [ranking.best_per, "id"])]
    )
    query_indices, doc_indices, scores = map(
        np.concatenate, zip(*matcher(queries, documents, ranking))
    )
    matched_queries = queries.select(ranking.keys).take(query_indices)
    matched_docs = documents.select(ranking.returned).take(doc_indices)
    return pa.table(
        [*matched_queries.columns, *matched_docs.columns, scores], schema=schema
    )
