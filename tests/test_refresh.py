"""Check incremental index and corpus updates, and batch search of a query log, against plain Python references."""

import numpy as np
import pytest

from paperloom.models.encoders import HashingEncoder
from paperloom.operators.chunking import Chunker
from paperloom.operators.metadata import current_entries
from paperloom.plans.cache import PaperCache
from paperloom.plans.corpus import Tools, look_up_requests, process_papers
from paperloom.plans.current_corpus import CurrentCorpus
from paperloom.plans.indexing import AbstractIndexes
from paperloom.queries import corpus, hybrid
from paperloom.queries.inputs import load_recorded_host
from paperloom.sources.storage import materialize
from paperloom.sources.tables import read_table
from tests.awkward_tables import BOUNDARY_DATES
from tests.helpers import (
    assert_same_rows,
    current,
    group_rows_by,
    paper_id,
    collect_rows,
    build_search_text,
    split_id,
    read_table_rows,
    get_unit_vectors,
)
from tests.test_corpus import ExpectedOutcomes, RecordingHost
from tests.test_feed import read_valid_entries, get_latest_by_base_id, get_version_key
from tests.test_text_search import compute_bm25_weights, tokens


def make_failing_encoder():
    class FailingEncoder:
        def encode(self, texts):
            if texts != ["width"]:
                raise InterruptedError
            return np.ones((1, 256))

    return FailingEncoder()


def test_feed_updates_lexical_and_vector_indexes(spark, any_dir):
    papers = {
        split_id(key)[0]: ("kept", entry)
        for key, entry in current(read_table_rows(any_dir, "paper_entries")).items()
    }
    for base_id, entry, _ in get_latest_by_base_id(read_valid_entries(any_dir)):
        if base_id not in papers or get_version_key(entry) > get_version_key(
            papers[base_id][1]
        ):
            papers[base_id] = "replaced" if base_id in papers else "inserted", entry
    texts = {paper_id(entry): build_search_text(entry) for _, entry in papers.values()}
    weights = compute_bm25_weights(texts)
    rows = collect_rows(hybrid.update_search_indexes(spark, any_dir))
    assert sorted(row["paper_id"] for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row["paper_id"]]
        action = papers[split_id(row["paper_id"])[0]][0]
        vector = HashingEncoder().encode([text])[0]
        assert (row["action"], row["n_tokens"]) == (action, len(tokens(text)))
        assert row["weight_sum"] == pytest.approx(
            sum(weights[row["paper_id"]].values())
        )
        assert row["embedding"] == (
            pytest.approx(list(vector / np.linalg.norm(vector)))
            if vector.any()
            else None
        )
        assert (row["cell_after"] is None) == (row["embedding"] is None)
        assert row["cell_before"] == (row["cell_after"] if action == "kept" else None)
    embedding_groups = group_rows_by(rows, lambda row: str(row["embedding"])).values()
    assert all(
        len({row["cell_after"] for row in group}) == 1 for group in embedding_groups
    )


def test_index_updates_are_atomic_and_idempotent(spark, sample_dir, out):
    def snapshot_indexes():
        return [
            collect_rows(df)
            for df in (indexes.lexical.weights(), indexes.vectors.vectors())
        ]

    entries, pages = (
        read_table(spark, sample_dir, name) for name in ("paper_entries", "feed_pages")
    )
    indexes = AbstractIndexes(spark, out).build(entries)
    before = snapshot_indexes()
    with pytest.raises(Exception, match="InterruptedError"):
        AbstractIndexes(spark, out, make_failing_encoder()).apply_feed(pages)
    for pair in zip(snapshot_indexes(), before):
        assert_same_rows(*pair)

    assert not indexes.apply_feed(pages).isEmpty()
    after = snapshot_indexes()
    assert indexes.apply_feed(pages).isEmpty()
    for pair in zip(snapshot_indexes(), after):
        assert_same_rows(*pair)
    superseded_ids = {row["id"] for row in before[0]} - {row["id"] for row in after[0]}
    old_titles = current_entries(entries).selectExpr(
        "paper_id AS query_id", "title AS text"
    )
    hits = indexes.search(old_titles.filter(old_titles.query_id.isin(*superseded_ids)))
    assert superseded_ids and not superseded_ids & {
        row["id"] for row in collect_rows(hits)
    }


def test_corpus_update_applies_later_harvests(spark, any_dir):
    entries = read_table_rows(any_dir, "paper_entries")
    reference = ExpectedOutcomes(any_dir)

    def get_expected_text(paper, entry):
        reference.latest[paper] = entry
        return reference.fate(paper)["raw_text"]

    early_entries = current(
        [entry for entry in entries if entry["harvested_at"] < BOUNDARY_DATES[1]]
    )
    attempted = {
        split_id(paper)[0]: (paper, get_expected_text(paper, entry))
        for paper, entry in early_entries.items()
    }
    saved = {
        base_id: outcome
        for base_id, outcome in attempted.items()
        if outcome[1] is not None
    }
    expected = []
    for paper, entry in current(entries).items():
        old_id, old_text = saved.get(split_id(paper)[0], (None, None))
        text = old_text if old_id == paper else get_expected_text(paper, entry)
        chunk_chars = len(text) if (text or "").strip() else 0
        row = {
            "base_id": split_id(paper)[0],
            "old_paper_id": old_id,
            "chunk_chars": chunk_chars,
        }
        if text is not None:
            action = "kept" if old_id == paper else "replaced" if old_id else "added"
            expected.append(
                row
                | {
                    "action": action,
                    "paper_id": paper,
                    "title": entry["title"],
                    "n_chars": len(text),
                }
            )
        elif old_id:
            expected.append(
                row
                | {
                    "action": "removed",
                    "paper_id": None,
                    "title": None,
                    "n_chars": None,
                }
            )
    actual = collect_rows(corpus.update_corpus(spark, any_dir))
    assert all((row.pop("n_chunks") > 0) == (row["chunk_chars"] > 0) for row in actual)
    assert_same_rows(actual, expected)


def test_interrupted_repeated_and_stale_corpus_updates_are_noops(
    spark, sample_dir, out
):
    def assert_unchanged(snapshot):
        assert_same_rows(collect_rows(target.papers()), snapshot[0])
        assert_same_rows(collect_rows(target.chunks()), snapshot[1])

    entries = read_table(spark, sample_dir, "paper_entries")
    host = RecordingHost(load_recorded_host(spark, sample_dir))
    early_entries = entries.filter(entries.harvested_at < BOUNDARY_DATES[1])
    target = CurrentCorpus(spark, out, Tools(host))
    target.update(early_entries)
    before = collect_rows(target.papers()), collect_rows(target.chunks())
    with pytest.raises(Exception, match="InterruptedError"):
        CurrentCorpus(
            spark, out, Tools(host, chunker=Chunker(make_failing_encoder()))
        ).update(entries)
    assert_unchanged(before)

    target.update(entries)
    after = collect_rows(target.papers()), collect_rows(target.chunks())
    target.update(entries)
    target.update(early_entries)
    assert_unchanged(after)
    assert not {row["paper_id"] for row in after[0]} & {
        paper for batch in host.waves[2:] for paper in batch
    }
    failed_ids = [row["paper_id"] for row in collect_rows(target.errors())]
    assert failed_ids and len(failed_ids) == len(set(failed_ids))


def test_new_batch_skips_cached_text_files_and_filters_entries_before_ranking(
    spark, sample_dir, out
):
    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    def record_inputs(name, df):
        input_files.update(df.inputFiles())
        return materialize(df)

    entries, plans, input_files = (
        read_table(spark, sample_dir, "paper_entries"),
        [],
        set(),
    )
    cache = PaperCache(spark, out)
    components = Tools(load_recorded_host(spark, sample_dir))
    process_papers(
        current_entries(entries).filter("hash(base_id) < 0"),
        components,
        cache,
        materialize,
        record_inputs,
    )
    cached_files, input_files = set(cache.texts().inputFiles()), set()
    process_papers(
        current_entries(entries).filter("hash(base_id) >= 0"),
        components,
        cache,
        materialize,
        record_inputs,
    )
    assert cached_files and input_files and not cached_files & input_files

    look_up_requests(read_table(spark, sample_dir, "id_lines"), entries, record_plan)
    assert plans[-1].rindex("WindowGroupLimit") < plans[-1].index(
        "LeftSemi, BuildRight"
    )


def test_hybrid_search_of_query_log_has_high_recall(spark, any_dir):
    def rank_by_score(scores):
        return {
            key: n
            for n, key in enumerate(
                sorted(scores, key=lambda key: (-round(scores[key], 6), key))[:50], 1
            )
        }

    passages = read_table_rows(any_dir, "passages")
    query_log = read_table_rows(any_dir, "search_queries")
    weights = compute_bm25_weights({row["chunk_id"]: row["text"] for row in passages})
    doc_vectors = get_unit_vectors(passages, "chunk_id")
    query_vectors = get_unit_vectors(query_log, "query_id")
    hits_by_query = group_rows_by(
        collect_rows(hybrid.hybrid_search_query_log(spark, any_dir)), "query_id"
    )
    n_correct = 0
    n_expected = 0
    for query in query_log:
        terms, query_vector = set(tokens(query["text"])), query_vectors.get(
            query["query_id"]
        )
        bm25_scores = {
            key: sum(doc_weights.get(term, 0) for term in terms)
            for key, doc_weights in weights.items()
        }
        exact = {
            "lexical": {key: score for key, score in bm25_scores.items() if score},
            "dense": {
                key: query_vector @ vector
                for key, vector in doc_vectors.items()
                if query_vector is not None
            },
        }
        runs = list(map(rank_by_score, exact.values()))
        fused = {
            key: sum(1 / (60 + run[key]) for run in runs if key in run)
            for key in runs[0] | runs[1]
        }
        top_scores = sorted(fused.values(), reverse=True)[:10]
        hits = hits_by_query[query["query_id"]]
        assert {hit["chunk_id"]: hit["rank"] for hit in hits} == rank_by_score(
            {hit["chunk_id"]: hit["score"] for hit in hits}
        )
        for hit in hits:
            retrievers = [name for name in exact if hit[f"{name}_rank"]]
            assert hit["score"] == pytest.approx(
                sum(1 / (60 + hit[f"{name}_rank"]) for name in retrievers)
            )
            assert all(
                hit[f"{name}_score"] == pytest.approx(exact[name][hit["chunk_id"]])
                for name in retrievers
            )
        n_correct += sum(
            fused.get(hit["chunk_id"], 0) >= top_scores[-1] - 1e-6 for hit in hits
        )
        n_expected += len(top_scores)
    assert n_correct >= 0.9 * n_expected
