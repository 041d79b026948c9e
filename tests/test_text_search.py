"""Check text indexes, trained models and approximate quantiles against plain Python references."""

import math
import re
import shutil
from collections import Counter

import numpy as np
import pytest

from paperloom.models.encoders import HashingEncoder
from paperloom.operators.encoder_training import load_encoder, train_term_encoder
from paperloom.operators.hits import top_hits
from paperloom.operators.learned_fusion import FusionRanker
from paperloom.operators.lexical_index import LexicalIndex
from paperloom.operators.lexical_search import search_index, search_texts
from paperloom.operators.matching import Ranking
from paperloom.plans.indexing import AbstractIndexes
from paperloom.queries import chunks, hybrid, logged_hits, vectors
from paperloom.queries.inputs import read_with_document_id
from paperloom.settings import BROADCAST_QUERIES
from paperloom.sources.tables import read_table
from tests import awkward_tables
from tests.helpers import (
    assert_same_rows,
    configured,
    current,
    group_rows_by,
    latest,
    collect_rows,
    build_search_text,
    read_table_rows,
)


def tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def compute_bm25_weights(texts):
    term_freqs = {key: Counter(tokens(text)) for key, text in texts.items()}
    doc_freq = Counter(term for tf in term_freqs.values() for term in tf)
    n_tokens = sum(tf.total() for tf in term_freqs.values())

    def compute_weight(term, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() * len(term_freqs) / n_tokens))
        )

    return {
        key: {term: compute_weight(term, tf) for term in tf}
        for key, tf in term_freqs.items()
    }


def test_bm25_scores_match_known_values(spark):
    texts = ["spark spark sql", "spark search", "dense vector search index"]
    documents = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    hits = search_texts(
        documents,
        spark.sql("SELECT 1 AS query_id, 'Search, spark, SPARK' AS text"),
        Ranking(5),
    )
    scores = [(row.id, round(row.score, 6)) for row in hits.orderBy("rank").collect()]
    assert scores == [(1, 1.088429), (0, 0.646255), (2, 0.413603)]


def test_stored_postings_are_scored_in_the_jvm(spark, sample_dir, out, capsys):
    index = LexicalIndex.build(
        read_with_document_id(spark, sample_dir, "passages").select("id", "text"), out
    )
    search_index(
        index, read_table(spark, sample_dir, "eval_topics"), Ranking(10)
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "row_number(), 10, Partial" in plan and not re.search(
        "collect_list|Arrow|Python", plan
    )


def test_lexical_and_vector_indexes_cover_all_papers(spark, any_dir, out):
    texts = {
        paper: build_search_text(entry)
        for paper, entry in current(read_table_rows(any_dir, "paper_entries")).items()
    }
    actual = collect_rows(hybrid.build_search_indexes(spark, any_dir, out))
    vector_rows = collect_rows(AbstractIndexes(spark, out).vectors.vectors())
    assert sorted(row["id"] for row in vector_rows) == sorted(
        paper for paper, text in texts.items() if tokens(text)
    )
    assert all(
        np.linalg.norm(row["embedding"]) == pytest.approx(1) for row in vector_rows
    )

    cell_by_text = {texts[row["id"]]: row["cell"] for row in vector_rows}
    expected = []
    for paper, weights in compute_bm25_weights(texts).items():
        top = min(
            weights.items(),
            key=lambda item: (-round(item[1], 6), item[0]),
            default=(None, None),
        )
        counts = {"n_tokens": len(tokens(texts[paper])), "n_terms": len(weights)}
        cell = cell_by_text.get(texts[paper])
        expected.append(
            {
                "paper_id": paper,
                **counts,
                "top_term": top[0],
                "top_weight": top[1],
                "cell": cell,
            }
        )
    assert_same_rows(actual, expected)


def test_paper_is_assigned_a_cell_when_hashed_terms_cancel_out(spark, awkward_dir):
    papers = hybrid.build_search_indexes(
        spark, awkward_dir, encoder=HashingEncoder(width=1)
    )
    assert papers.filter("(n_tokens > 0) != (cell IS NOT NULL)").isEmpty()


def test_stored_index_search_matches_brute_force_search(spark, any_dir, out, tmp_path):
    papers = current(read_table_rows(any_dir, "paper_entries"))
    weights = compute_bm25_weights(
        {paper: build_search_text(entry) for paper, entry in papers.items()}
    )
    embeddings = {
        paper: HashingEncoder().encode([build_search_text(entry)])[0]
        for paper, entry in papers.items()
    }

    def rank_by_score(scores, k):
        return {
            key: n
            for n, key in enumerate(
                sorted(scores, key=lambda key: (-round(scores[key], 6), key))[:k], 1
            )
        }

    expected = []
    for topic in read_table_rows(any_dir, "eval_topics"):
        candidates = [
            paper
            for paper, entry in papers.items()
            if topic["category"] in (None, *(entry["categories"] or []))
            and (
                not topic["published_from"]
                or entry["published"]
                and entry["published"] >= topic["published_from"]
            )
        ]
        query_terms, query_vector = (
            set(tokens(topic["text"])),
            HashingEncoder().encode([topic["text"]])[0],
        )
        bm25_scores = {
            paper: sum(weights[paper].get(term, 0) for term in query_terms)
            for paper in candidates
        }
        norms = {
            paper: np.linalg.norm(embeddings[paper]) * np.linalg.norm(query_vector)
            for paper in candidates
        }
        lexical_ranks = rank_by_score(
            {paper: score for paper, score in bm25_scores.items() if score}, 50
        )
        dense_ranks = rank_by_score(
            {
                paper: embeddings[paper] @ query_vector / norm
                for paper, norm in norms.items()
                if norm
            },
            50,
        )
        fused = {
            paper: sum(
                1 / (60 + run[paper])
                for run in (lexical_ranks, dense_ranks)
                if paper in run
            )
            for paper in lexical_ranks | dense_ranks
        }
        for paper, rank in rank_by_score(fused, 10).items():
            retriever_ranks = {
                "lexical_rank": lexical_ranks.get(paper),
                "dense_rank": dense_ranks.get(paper),
            }
            expected.append(
                {
                    "query_id": topic["query_id"],
                    "rank": rank,
                    "paper_id": paper,
                    "score": fused[paper],
                    **retriever_ranks,
                }
            )
    assert_same_rows(
        collect_rows(hybrid.search_stored_indexes(spark, any_dir, out, n_probe=1000)),
        expected,
    )
    # Simulate a later job that uses default settings and has the queries but not the source entries.
    shutil.copy(f"{any_dir}/eval_topics.parquet", tmp_path)
    assert_same_rows(
        collect_rows(hybrid.search_stored_indexes(spark, str(tmp_path), out)), expected
    )


def test_approximate_index_search_is_opt_in(spark, large_dir, out):
    indexes = AbstractIndexes(spark, out).build(
        read_table(spark, large_dir, "paper_entries")
    )
    topics = read_table(spark, large_dir, "eval_topics")
    exact = collect_rows(indexes.search(topics, filtered=True))
    with configured(spark, {BROADCAST_QUERIES.name: 3}):
        assert_same_rows(collect_rows(indexes.search(topics, filtered=True)), exact)
    approximate = collect_rows(indexes.search(topics, filtered=True, approximate=True))
    exact_pairs, approx_pairs = (
        {(row["query_id"], row["id"]) for row in rows} for rows in (exact, approximate)
    )
    assert 0.9 * len(exact_pairs) <= len(exact_pairs & approx_pairs) < len(exact_pairs)


def test_saved_encoder_reproduces_embeddings(spark, any_dir, out):
    texts = {
        paper: build_search_text(entry)
        for paper, entry in current(read_table_rows(any_dir, "paper_entries")).items()
    }
    rows = collect_rows(vectors.train_text_encoder(spark, any_dir, out))
    assert sorted(row["paper_id"] for row in rows) == sorted(texts)
    encoder = load_encoder(spark, f"{out}/encoder")
    for row in rows:
        reencoded = encoder.encode([texts[row["paper_id"]]])[0]
        assert len(reencoded) == 64 and (
            tokens(texts[row["paper_id"]]) or not reencoded.any()
        )
        assert row["embedding"] == pytest.approx(
            reencoded / (np.linalg.norm(reencoded) or 1), abs=1e-6
        )


def test_large_vocabulary_retains_all_repeated_terms(spark):
    text_expr = "array_join(transform(sequence(0, 99), i -> concat('é', id div 2 * 100 + i)), ' ') AS text"
    encoder = train_term_encoder(
        spark.range(2600).selectExpr(text_expr), width=4, passes=1
    )
    assert encoder.encode([f"é{number}" for number in range(130_000)]).any(axis=1).all()


def test_trained_encoder_clusters_papers_by_category(spark, large_dir):
    papers = current(read_table_rows(large_dir, "paper_entries"))
    embedded = collect_rows(vectors.train_text_encoder(spark, large_dir))
    rows = [row for row in embedded if papers[row["paper_id"]]["primary_category"]]
    categories = np.array([papers[row["paper_id"]]["primary_category"] for row in rows])
    embeddings = np.array([row["embedding"] for row in rows])
    nearest = (embeddings @ embeddings.T - 3 * np.eye(len(embeddings))).argmax(axis=1)
    assert np.mean((categories[nearest] == categories) & embeddings.any(axis=1)) >= 0.5


def test_learned_fusion_outperforms_both_retrievers_on_held_out_queries(
    spark, large_dir
):
    grades = {}
    for row in read_table_rows(large_dir, "judgments"):
        if row["grade"] and row["query_id"] % 5 == 0:
            query_grades = grades.setdefault(row["query_id"], {})
            query_grades[row["chunk_id"]] = max(
                row["grade"], query_grades.get(row["chunk_id"], 0)
            )

    def sum_ndcg(run):
        total = 0
        for query, hits in group_rows_by(run, "query_id").items():
            if query in grades:
                ideal_grades = sorted(grades[query].values(), reverse=True)[:10]
                dcg = sum(
                    (2 ** grades[query].get(hit["chunk_id"], 0) - 1)
                    / math.log2(hit["rank"] + 1)
                    for hit in hits
                )
                total += dcg / sum(
                    (2**grade - 1) / math.log2(i + 2)
                    for i, grade in enumerate(ideal_grades)
                )
        return total

    fused = collect_rows(logged_hits.learn_fusion_ranker(spark, large_dir))
    baselines = collect_rows(
        top_hits(
            read_with_document_id(spark, large_dir, "retrieval_hits"), 10
        ).withColumnRenamed("id", "chunk_id")
    )
    assert {row["query_id"] for row in fused} == {
        row["query_id"] for row in baselines if row["query_id"] % 5 == 0
    }
    assert all(
        sum_ndcg(fused) > sum_ndcg(run)
        for run in group_rows_by(baselines, "retriever").values()
    )


def test_held_out_judgments_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    tables = awkward_tables.build()
    tables["judgments"] = [
        (*row[:3], 3) if row[0] % 5 == 0 else row for row in tables["judgments"]
    ]
    data_dirs = {"a": awkward_dir, "b": awkward_tables.write(tmp_path, tables)}
    runs = [
        collect_rows(
            logged_hits.learn_fusion_ranker(spark, data_dir, f"{tmp_path}/{name}")
        )
        for name, data_dir in data_dirs.items()
    ]
    assert_same_rows(*runs)
    model_a, model_b = (
        FusionRanker.load(spark, f"{tmp_path}/{name}/model") for name in data_dirs
    )
    assert model_a.weights == pytest.approx(model_b.weights)


@pytest.mark.parametrize("judgments", [[], [(101, "never returned", "rater", 2)]])
def test_learned_fusion_ranks_hits_without_usable_judgments(spark, tmp_path, judgments):
    data_dir = awkward_tables.write(
        tmp_path, {**awkward_tables.build(), "judgments": judgments}
    )
    hits_by_query = group_rows_by(
        collect_rows(logged_hits.learn_fusion_ranker(spark, data_dir)), "query_id"
    )
    assert hits_by_query
    for hits in hits_by_query.values():
        hits.sort(key=lambda hit: (-hit["score"], hit["chunk_id"]))
        assert [hit["rank"] for hit in hits] == list(range(1, len(hits) + 1))


def test_approx_chunk_length_quantiles_are_within_tolerance(spark, any_dir):
    entries = latest(read_table_rows(any_dir, "paper_entries"))
    passages = read_table_rows(any_dir, "passages")
    groups = group_rows_by(
        passages,
        lambda row: entries.get(row["paper_id"], {}).get("primary_category")
        or "unknown",
    )
    rows = collect_rows(chunks.approx_chunk_length_quantiles(spark, any_dir))
    assert sorted(row["category"] for row in rows) == sorted(groups)
    for row in rows:
        lengths = np.array(
            [len(passage["text"]) for passage in groups[row["category"]]]
        )
        assert (row["n_chunks"], row["max_chars"]) == (len(lengths), lengths.max())
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[column] in lengths
            assert (
                np.mean(lengths < row[column]) - 0.01
                <= quantile
                <= np.mean(lengths <= row[column]) + 0.01
            )
