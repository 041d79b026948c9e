"""Test clustering, approximate search and compression against exact NumPy results."""

import math
import re

import numpy as np
import pytest

from paperloom.operators.clustering import Codebook
from paperloom.operators.dense import exact_search, usable
from paperloom.operators.matching import Ranking
from paperloom.operators.vector_index import VectorIndex
from paperloom.plans.indexing import upsert_passages
from paperloom.queries import vectors as queries
from paperloom.queries.inputs import read_with_document_id
from paperloom.sources.tables import read_table
from tests.awkward_tables import BOUNDARY_DATES
from tests.helpers import (
    assert_same_rows,
    group_rows_by,
    collect_rows,
    check_ranking_and_get_recall,
    split_id,
    read_table_rows,
    get_unit_vectors,
)


def cosines(query_vectors, document_vectors):
    return {
        query_id: {
            doc_id: float(query_vector @ doc_vector)
            for doc_id, doc_vector in document_vectors.items()
        }
        for query_id, query_vector in query_vectors.items()
    }


def get_latest_version_passages(passages):
    """Return passages with usable embeddings from the latest version of each paper that has any."""
    usable_vectors = get_unit_vectors(passages, "chunk_id")
    rows_by_base_id = group_rows_by(
        (row for row in passages if row["chunk_id"] in usable_vectors),
        lambda row: split_id(row["paper_id"])[0],
    )
    latest_paper_ids = {
        max((row["paper_id"] for row in rows), key=split_id)
        for rows in rows_by_base_id.values()
    }
    return [
        row
        for rows in rows_by_base_id.values()
        for row in rows
        if row["paper_id"] in latest_paper_ids
    ]


def compute_paper_vectors(passages):
    pooled = [
        {
            "paper_id": paper_id,
            "embedding": list(sum(get_unit_vectors(rows, "chunk_id").values())),
        }
        for paper_id, rows in group_rows_by(
            get_latest_version_passages(passages), "paper_id"
        ).items()
    ]
    return get_unit_vectors(pooled, "paper_id")


def test_clustering_converges(spark, any_dir, out):
    passages = read_table_rows(any_dir, "passages")
    vectors = get_unit_vectors(passages, "chunk_id")
    rows = collect_rows(queries.train_vector_cells(spark, any_dir, out))
    assert sorted(row["chunk_id"] for row in rows) == sorted(vectors)
    assert spark.read.parquet(f"{out}/unusable").count() == len(passages) - len(vectors)
    if not rows:
        return
    points = np.array([vectors[row["chunk_id"]] for row in rows])
    cells = np.array([row["cell"] for row in rows])
    centroids = VectorIndex(spark, out).centres
    assert len(centroids) == math.ceil(math.sqrt(len(rows)))
    assert (np.round(points @ centroids.T, 12).argmax(axis=1) == cells).all()
    assert [row["similarity"] for row in rows] == pytest.approx(
        (points @ centroids.T).max(axis=1)
    )
    nonempty_cells = np.unique(cells)
    cell_sums = np.array([points[cells == cell].sum(axis=0) for cell in nonempty_cells])
    assert len(nonempty_cells) >= 0.8 * len(centroids)
    assert (
        np.mean(
            nonempty_cells[
                (points @ cell_sums.T / np.linalg.norm(cell_sums, axis=1)).argmax(
                    axis=1
                )
            ]
            == cells
        )
        >= 0.95
    )


def test_index_reads_prune_cell_partitions(spark, sample_dir, out, capsys):
    queries.train_vector_cells(spark, sample_dir, out)
    index = VectorIndex(spark, out)
    topic_df = usable(read_table(spark, sample_dir, "eval_topics")).limit(1)
    index.vectors().filter("cell = 3").explain("formatted")
    assert "PartitionFilters: [isnotnull(cell" in capsys.readouterr().out
    index.search(topic_df, Ranking(10), n_probe=2).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*cell#\d+ IN \(\d+,\d+\)", capsys.readouterr().out
    )


def test_more_cells_than_distinct_vectors(spark, out):
    vectors_df = spark.createDataFrame(
        [(str(n), [1.0, n % 2.0]) for n in range(30)],
        "id string, embedding array<float>",
    )
    index = VectorIndex.build(vectors_df, out)
    assert index.n_cells == 6
    assert sorted(
        row["count"] for row in index.vectors().groupBy("cell").count().collect()
    ) == [15, 15]


def test_most_cells_are_populated_despite_duplicate_vectors(spark, out):
    component_expr = "float(hash(if(id < 900, id, -1), i) / pow(2, 31))"
    vectors_df = spark.range(90_000).selectExpr(
        "string(id) AS id",
        f"transform(sequence(1, 16), i -> {component_expr}) embedding",
    )
    index = VectorIndex.build(vectors_df, out)
    assert index.n_cells == 300 and index.cell_sizes().count() >= 240
    with pytest.raises(ValueError, match="too many"):
        VectorIndex.build(vectors_df, out, n_cells=10**7)


def test_empty_cluster_centroid_is_reinitialised():
    codebook = Codebook(np.array([[[1.0, 0.0], [-1.0, 0.0]]]), spherical=True)
    refitted = codebook.refit(
        codebook.tally(np.array([[0.6, 0.8]])),
        spares=np.array([[[0.0, -1.0], [0.0, 1.0]]]),
    )
    assert refitted.centres.tolist() == [[[0.6, 0.8], [0.0, 1.0]]]


def test_recall_meets_target_on_large_tables(spark, large_dir, out):
    def compute_recall(rows, query_key, query_vectors, document_vectors, k):
        similarities = (
            np.array(list(query_vectors.values()))
            @ np.array(list(document_vectors.values())).T
        )
        kth_scores = dict(
            zip(query_vectors, np.partition(similarities, -k, axis=1)[:, -k])
        )
        return sum(
            row["score"] >= kth_scores[row[query_key]] - 1e-6 for row in rows
        ) / (10 * len(query_vectors))

    passages = read_table_rows(large_dir, "passages")
    search_vectors = get_unit_vectors(
        read_table_rows(large_dir, "search_queries"), "query_id"
    )
    paper_vectors = compute_paper_vectors(passages)
    results = collect_rows(queries.ann_search(spark, large_dir, out))
    assert (
        compute_recall(
            results,
            "query_id",
            search_vectors,
            get_unit_vectors(passages, "chunk_id"),
            10,
        )
        >= 0.9
    )
    assert (
        compute_recall(
            collect_rows(queries.related_papers(spark, large_dir)),
            "paper_id",
            paper_vectors,
            paper_vectors,
            11,
        )
        >= 0.9
    )

    reloaded_index = VectorIndex(spark, out)
    reloaded_index.calibrate = None
    rerun_df = reloaded_index.search(
        usable(read_table(spark, large_dir, "search_queries")), Ranking(10)
    )
    assert_same_rows(
        collect_rows(rerun_df.withColumnRenamed("id", "chunk_id")), results
    )


def test_approximate_search_finds_most_neighbours(spark, any_dir):
    exact_scores = cosines(
        get_unit_vectors(read_table_rows(any_dir, "search_queries"), "query_id"),
        get_unit_vectors(read_table_rows(any_dir, "passages"), "chunk_id"),
    )
    assert (
        check_ranking_and_get_recall(
            collect_rows(queries.ann_search(spark, any_dir)), exact_scores
        )
        >= 0.9
    )


def test_probing_all_cells_matches_exact_search(spark, any_dir):
    queries_df = usable(read_table(spark, any_dir, "search_queries"))
    exact_df = exact_search(
        usable(read_with_document_id(spark, any_dir, "passages")),
        queries_df,
        Ranking(10),
    )
    ann_df = queries.ann_search(spark, any_dir, n_probe=1000)
    assert_same_rows(
        collect_rows(ann_df), collect_rows(exact_df.withColumnRenamed("id", "chunk_id"))
    )


def test_calibration_handles_unclustered_vectors(spark, out):
    points = np.random.default_rng(1).standard_normal((2600, 64), np.float32)
    rows = [
        {"id": str(n), "embedding": point.tolist()} for n, point in enumerate(points)
    ]
    documents_df, queries_df = (
        spark.createDataFrame(subset, "id string, embedding array<float>")
        for subset in (rows[600:], rows[:600])
    )
    ann_df = VectorIndex.build(documents_df, out).search(
        queries_df.toDF("query_id", "embedding"), Ranking(10)
    )
    exact_scores = cosines(
        get_unit_vectors(rows[:600], "id"), get_unit_vectors(rows[600:], "id")
    )
    assert (
        check_ranking_and_get_recall(collect_rows(ann_df), exact_scores, document="id")
        >= 0.9
    )


def test_probe_curve_matches_search_results(spark, data_dir, out):
    curve = sorted(
        collect_rows(queries.ann_probe_tradeoff(spark, data_dir, out)),
        key=lambda row: row["n_probe"],
    )
    index = VectorIndex(spark, out)
    topics_df = usable(read_table(spark, data_dir, "eval_topics"))
    assert [row["n_probe"] for row in curve] == [
        n for n in (1, 2, 4, 8, 16) if n < index.n_cells
    ] + [index.n_cells]
    assert (curve[-1]["recall"], curve[-1]["scanned"]) == (1, 1)
    assert all(row["recall"] >= row["scanned"] for row in curve)

    exact_hits, ann_hits = (
        set(index.search(topics_df, Ranking(10), n).select("query_id", "id").collect())
        for n in (1000, 2)
    )
    assert curve[1]["recall"] == pytest.approx(
        len(exact_hits & ann_hits) / len(exact_hits)
    )
    query_vectors = np.array(
        list(get_unit_vectors(collect_rows(topics_df), "query_id").values())
    )
    cell_sizes = np.bincount(
        [row["cell"] for row in collect_rows(index.vectors())], minlength=index.n_cells
    )
    nearest_cells = np.argsort(-query_vectors @ index.centres.T, axis=1)[:, :2]
    assert curve[1]["scanned"] == pytest.approx(
        cell_sizes[nearest_cells].sum(axis=1).mean() / cell_sizes.sum()
    )


def test_upsert(spark, any_dir, out):
    passages = read_table_rows(any_dir, "passages")
    ids_before = {
        row["chunk_id"]
        for row in get_latest_version_passages(
            [row for row in passages if row["stored_at"] < BOUNDARY_DATES[1]]
        )
    }
    ids_after = {row["chunk_id"] for row in get_latest_version_passages(passages)}
    actual = collect_rows(queries.upsert_vector_index(spark, any_dir, out))

    index = VectorIndex(spark, out)
    vectors = get_unit_vectors(passages, "chunk_id")
    expected = []
    for chunk_id in ids_before | ids_after:
        cell = int(np.round(index.centres @ vectors[chunk_id], 12).argmax())
        expected.append(
            {
                "chunk_id": chunk_id,
                "paper_id": chunk_id.partition("::")[0],
                "action": (
                    "added"
                    if chunk_id not in ids_before
                    else "kept" if chunk_id in ids_after else "removed"
                ),
                "cell_before": cell if chunk_id in ids_before else None,
                "cell_after": cell if chunk_id in ids_after else None,
            }
        )
    assert_same_rows(actual, expected)
    indexed_rows = collect_rows(index.vectors())
    upsert_passages(index, read_table(spark, any_dir, "passages"))
    assert_same_rows(collect_rows(index.vectors()), indexed_rows)
    cell_sizes = {
        cell: len(rows) for cell, rows in group_rows_by(indexed_rows, "cell").items()
    }
    assert dict(index.cell_sizes().filter("n_vectors != 0").collect()) == cell_sizes


def test_upsert_into_an_empty_index(spark, awkward_dir):
    rows = collect_rows(
        queries.upsert_vector_index(spark, awkward_dir, built_at="1990-01-01")
    )
    assert [row["action"] for row in rows] == ["added"] * len(
        get_latest_version_passages(read_table_rows(awkward_dir, "passages"))
    )


def test_related_papers(spark, any_dir):
    exact_scores = cosines(
        *[compute_paper_vectors(read_table_rows(any_dir, "passages"))] * 2
    )
    for paper_id, similarities in exact_scores.items():
        del similarities[paper_id]
    assert (
        check_ranking_and_get_recall(
            collect_rows(queries.related_papers(spark, any_dir)),
            exact_scores,
            "paper_id",
            "related_id",
        )
        >= 0.9
    )


def test_compression(spark, any_dir, out):
    vectors = get_unit_vectors(read_table_rows(any_dir, "passages"), "chunk_id")
    rows = collect_rows(queries.compress_vectors(spark, any_dir, out))
    assert sorted(row["chunk_id"] for row in rows) == sorted(vectors)
    if not rows:
        return
    codebook_rows = (
        spark.read.parquet(f"{out}/*/table=codebooks")
        .orderBy("block", "code")
        .collect()
    )
    codebooks = np.array([row.representative for row in codebook_rows]).reshape(
        8, 256, 8
    )
    for row in rows:
        distances = ((codebooks - vectors[row["chunk_id"]].reshape(8, 1, 8)) ** 2).sum(
            axis=2
        )
        assert row["codes"] == distances.argmin(axis=1).tolist()
        assert row["decoded"] == codebooks[np.arange(8), row["codes"]].ravel().tolist()
    assert (
        np.mean(
            [((vectors[row["chunk_id"]] - row["decoded"]) ** 2).sum() for row in rows]
        )
        <= 0.3
    )
