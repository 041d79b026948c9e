"""Check that batch search of a query log does not write a shuffle row for every candidate pair."""

import numpy as np
import pyarrow as pa
import pytest

from paperloom.functions.matrices import to_list_array
from paperloom.operators.matching import Ranking
from paperloom.operators.vector_index import VectorIndex
from paperloom.settings import BROADCAST_QUERIES, TILE_ROWS
from tests.helpers import assert_same_rows, configured, collect_rows


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def make_random_texts(spark, id_col, n_rows, n_words):
    words_expr = f"transform(sequence(1, {n_words}), i -> concat('w', pmod(hash(id, i, '{id_col}'), 60)))"
    return spark.range(n_rows).selectExpr(
        f"id AS {id_col}", f"array_join({words_expr}, ' ') AS text"
    )


def make_random_vectors(spark, id_col, n_rows):
    vectors = np.random.default_rng(n_rows).standard_normal((n_rows, 16), np.float32)
    return spark.createDataFrame(
        pa.table({id_col: np.arange(n_rows), "embedding": to_list_array(vectors)})
    )


def test_queries_are_not_shuffled_once_per_probed_cell(spark, out):
    index = VectorIndex.build(make_random_vectors(spark, "id", 500), out, n_cells=32)
    bytes_before = get_shuffle_write_bytes(spark)
    assert (
        len(
            collect_rows(
                index.search(
                    make_random_vectors(spark, "query_id", 8000), Ranking(3), n_probe=24
                )
            )
        )
        == 24_000
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 6e6


@pytest.mark.parametrize(
    "ranking", [Ranking(3, carry=("paper",)), Ranking(3, best_per="paper")]
)
def test_neighbours_are_unchanged_above_broadcast_threshold(spark, out, ranking):
    duplicates = make_random_vectors(spark, "n", 60).selectExpr(
        "explode(sequence(n, 299, 60)) AS id", "embedding"
    )
    index = VectorIndex.build(
        duplicates.selectExpr("*", "id % 7 AS paper"), out, n_cells=6
    )
    queries = make_random_vectors(spark, "query_id", 50)
    expected = collect_rows(index.search(queries, ranking, n_probe=4))
    with configured(spark, {BROADCAST_QUERIES.name: 3, TILE_ROWS.name: 16}):
        assert_same_rows(
            collect_rows(index.search(queries, ranking, n_probe=4)), expected
        )
