import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paperloom.llm import joins
from paperloom.llm.components import connected_components
from paperloom.llm.scratch import workspace
from paperloom.llm.tiles import compare_in_buckets
from tests.helpers import configured, collect_rows
from tests.llm.corpora import compute_component_labels, table

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 2000), 1000)
    edges = [(node, node + 1) for node in range(999)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2999, node) for node in range(2000, 2999)]
    edges += [
        (rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(600)
    ] + [(4000, 4000), (1, 0)]
    with workspace(spark) as scratch:
        actual = collect_rows(
            connected_components(
                table(spark, edges, "node long, link long"), scratch, part_edges=300
            )
        )
    roots = compute_component_labels(4001, edges)
    linked_nodes = {
        node for left, right in edges if left != right for node in (left, right)
    }
    assert sorted((row["node"], row["component"]) for row in actual) == [
        (node, roots[node]) for node in sorted(linked_nodes)
    ]


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")
    lookup_df = (
        skewed_df.select("key")
        .distinct()
        .filter("key % 3 != 0")
        .selectExpr("key", "key * 2 AS twice")
    )
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        joined = collect_rows(
            joins.salted_join(skewed_df, lookup_df, ["key"], "left").withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert sorted(row["id"] for row in joined) == list(range(30_000))
    assert all(
        row["twice"] == (row["key"] * 2 if row["key"] % 3 else None) for row in joined
    )
    assert max(Counter(row["task"] for row in joined).values()) < 7500


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_skewed_bucket_is_tiled_and_each_pair_compared_once(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)

    def count_pairs(tile, left, right):
        return pa.table(
            {"n_rows": [len(tile)], "n_pairs": [int((left[:, None] < right).sum())]}
        )

    skewed_df = spark.range(510).selectExpr(
        "id AS node", "if(id < 500, 0, 1) AS bucket"
    )
    with workspace(spark) as scratch:
        tiles = collect_rows(
            compare_in_buckets(
                skewed_df, count_pairs, "n_rows long, n_pairs long", 50, scratch
            )
        )
    assert sum(tile["n_pairs"] for tile in tiles) == 500 * 499 // 2 + 45
    assert max(tile["n_rows"] for tile in tiles) < 150


def test_workspace_leaves_session_conf_unchanged_on_error(spark):
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    with pytest.raises(ZeroDivisionError), workspace(spark):
        raise ZeroDivisionError
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec
