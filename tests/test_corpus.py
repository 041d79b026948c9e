"""Test corpus builds against a pure-Python reference implementation of downloading, caching and extraction."""

import os
from collections import Counter
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark import TaskContext

from paperloom.models.encoders import HashingEncoder
from paperloom.models.extractors import python_extractor
from paperloom.operators.chunking import CHUNK_COLUMNS, Chunker
from paperloom.operators.metadata import PAPER_COLUMNS, get_latest_entries, to_papers
from paperloom.plans.cache import PaperCache
from paperloom.plans.corpus import Tools, build_corpus, resolve_id_file
from paperloom.queries import corpus as queries
from paperloom.queries import corpus_sql, streams
from paperloom.queries.inputs import load_recorded_host
from paperloom.sources.hosts import Host, RetryPolicy
from paperloom.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    current,
    group_rows_by,
    latest,
    collect_rows,
    split_id,
    read_table_rows,
)


def decoded(content):
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None


class ExpectedOutcomes:
    """Reference implementation that computes the expected build outcome for each paper."""

    def __init__(self, data_dir, use_cache=False):
        entries = read_table_rows(data_dir, "paper_entries")
        self.latest = latest(entries)
        self.current = current(entries)
        self.tries = {
            (row["pdf_url"], row["attempt"]): row
            for row in read_table_rows(data_dir, "fetch_responses")
        }
        self.files = {
            row["file_path"]: row["content"]
            for row in read_table_rows(data_dir, "cache_files")
            if use_cache
        }
        self.requests = Counter(
            filter(
                None,
                (row["line"].strip() for row in read_table_rows(data_dir, "id_lines")),
            )
        )
        self.names = {split_id(paper_id)[0]: paper_id for paper_id in self.current} | {
            paper_id: paper_id for paper_id in self.latest
        }
        self.stems = Counter(map(self.stem, self.latest))

    @staticmethod
    def stem(paper_id):
        return "_".join(
            "".join(
                c if c.isascii() and (c.isalnum() or c in "._-") else " "
                for c in paper_id
            ).split()
        )

    def cached(self, paper_id, path_template):
        return (
            self.files.get(path_template.format(self.stem(paper_id)))
            if self.stems[self.stem(paper_id)] == 1
            else None
        )

    def download(self, paper_id):
        responses = [
            self.tries.get((self.latest[paper_id]["pdf_url"], attempt), {})
            for attempt in (1, 2, 3)
        ]
        bodies = (
            response["body"]
            for response in responses
            if response.get("http_status") == 200 and not response["fault"]
        )
        return next((body for body in bodies if body is not None), None)

    def fate(self, paper_id):
        document = self.cached(paper_id, "pdfs/{}.pdf")
        text_file = self.cached(paper_id, "texts/{}.txt")
        result = {
            "paper_id": paper_id,
            "needed_fetch": document is None,
            "text_from": None,
            "raw_text": None,
        }
        source, document = (
            ("download", self.download(paper_id))
            if document is None
            else ("document_cache", document)
        )
        if document is None:
            return {**result, "outcome": "fetch_failed"}
        if text_file is not None:
            source, text = "text_cache", decoded(text_file)
        else:
            text = decoded(document).replace("\f", "\n") if decoded(document) else None
        if text is None:
            return {**result, "outcome": "extract_failed"}
        return {
            **result,
            "outcome": "chunked" if text.strip() else "blank",
            "text_from": source,
            "raw_text": text,
        }

    def sizes(self, paper_id):
        result = (
            self.fate(paper_id)
            if paper_id
            else {"outcome": "unknown", "raw_text": None}
        )
        n_chars = None if result["raw_text"] is None else len(result["raw_text"])
        chunk_chars = 0 if result["outcome"] == "blank" else n_chars
        return {
            "paper_id": paper_id,
            "outcome": result["outcome"],
            "n_chars": n_chars,
            "chunk_chars": chunk_chars,
        }


@dataclass
class RecordingHost:
    """Host wrapper that records the paper IDs in each download batch and can raise before a given batch."""

    host: Host
    wave_size: int | None = None
    stop_at_wave: int | None = None
    policy: RetryPolicy = RetryPolicy()
    waves: list = field(default_factory=list)

    def answer(self, requests):
        if len(self.waves) == self.stop_at_wave:
            raise InterruptedError
        self.waves.append([row.paper_id for row in requests.collect()])
        return self.host.answer(requests)


def check_and_count_saved_chunks(spark, out_dir):
    """Assert that saved chunks are numbered sequentially and reconstruct the text; return chunk counts per paper."""
    chunks_df = spark.read.parquet(f"{out_dir}/chunks")
    assert tuple(chunks_df.columns) == CHUNK_COLUMNS
    chunks_by_paper = group_rows_by(collect_rows(chunks_df), "paper_id")
    chunk_counts = {}
    for paper in collect_rows(spark.read.parquet(f"{out_dir}/papers")):
        chunks = sorted(
            chunks_by_paper.pop(paper["paper_id"], []),
            key=lambda chunk: chunk["chunk_id"],
        )
        expected_labels = [
            (f"{paper['paper_id']}::chunk_{j:04d}", f"Chunk {j}")
            for j in range(len(chunks))
        ]
        assert [
            (chunk["chunk_id"], chunk["section_title"]) for chunk in chunks
        ] == expected_labels
        assert "".join(chunk["text"] for chunk in chunks) == (
            paper["raw_text"].strip() and paper["raw_text"]
        )
        chunk_counts[paper["paper_id"]] = len(chunks)
    assert not chunks_by_paper
    return chunk_counts


def write_id_file(data_dir, tmp_path):
    path = tmp_path / "wanted.txt"
    path.write_text(
        "".join(row["line"] + "\n" for row in read_table_rows(data_dir, "id_lines")),
        encoding="utf-8",
    )
    return str(path)


def test_build_by_category(spark, any_dir, out):
    reference = ExpectedOutcomes(any_dir)
    in_category = {
        paper_id: entry
        for paper_id, entry in reference.current.items()
        if "cs.CL" in (entry["categories"] or [])
    }
    sort_keys = {
        paper_id: -entry["published"].timestamp() if entry["published"] else 0
        for paper_id, entry in in_category.items()
    }
    outcomes = [
        reference.fate(paper_id)
        for paper_id in sorted(
            in_category, key=lambda paper_id: (sort_keys[paper_id], paper_id)
        )[:12]
    ]

    actual = collect_rows(
        queries.build_corpus_by_category(spark, any_dir, out, limit=12)
    )
    chunk_counts = check_and_count_saved_chunks(spark, out)
    papers_by_id = group_rows_by(
        collect_rows(
            to_papers(get_latest_entries(read_table(spark, any_dir, "paper_entries")))
        ),
        "paper_id",
    )
    expected = [
        {
            **papers_by_id[row["paper_id"]][0],
            "raw_text": row["raw_text"],
            "n_chunks": chunk_counts[row["paper_id"]],
        }
        for row in outcomes
        if row["raw_text"] is not None
    ]
    assert_same_rows(actual, expected)
    errors = {
        (row["paper_id"], f"{row['stage']}_failed")
        for row in collect_rows(spark.read.parquet(f"{out}/errors"))
    }
    assert errors == {
        (row["paper_id"], row["outcome"]) for row in outcomes if row["raw_text"] is None
    }


def test_build_by_id_file(spark, any_dir, out, tmp_path):
    reference = ExpectedOutcomes(any_dir)
    entries = read_table(spark, any_dir, "paper_entries")
    id_file = write_id_file(any_dir, tmp_path)
    components = Tools(load_recorded_host(spark, any_dir))
    corpus = build_corpus(
        entries,
        components,
        f"{out}/cache",
        out,
        category="overridden",
        limit=1,
        id_file=id_file,
    )
    chunk_counts = check_and_count_saved_chunks(spark, out)
    expected = []
    for request, n_lines in reference.requests.items():
        paper_id = reference.names.get(request)
        n_pages = (
            reference.download(paper_id).count(b"\f") + 1
            if paper_id in chunk_counts
            else None
        )
        metrics = {
            "n_lines": n_lines,
            "n_pages": n_pages,
            "n_chunks": chunk_counts.get(paper_id),
        }
        expected.append({"request": request, **metrics, **reference.sizes(paper_id)})
    columns = (
        "request n_lines paper_id outcome n_pages n_chars n_chunks chunk_chars".split()
    )
    assert_same_rows(collect_rows(corpus.requests.select(*columns)), expected)

    resolved_ids = {
        reference.names[request]
        for request in reference.requests
        if request in reference.names
    }
    assert corpus.counts == {
        "n_entries": len(resolved_ids),
        "n_papers": len(chunk_counts),
        "n_chunks": sum(chunk_counts.values()),
    }
    unknown_ids = {
        row["paper_id"]
        for row in collect_rows(corpus.errors.filter("stage = 'lookup'"))
    }
    assert unknown_ids == reference.requests.keys() - reference.names.keys()
    assert_same_rows(
        collect_rows(resolve_id_file(id_file, entries).select("request", "paper_id")),
        [
            {"request": request, "paper_id": reference.names.get(request)}
            for request in reference.requests.elements()
        ],
    )


def test_resume_build(spark, any_dir, out):
    reference = ExpectedOutcomes(any_dir, use_cache=True)
    actual = collect_rows(queries.resume_corpus_build(spark, any_dir, out))
    chunk_counts = check_and_count_saved_chunks(spark, out)
    assert_same_rows(
        actual,
        [
            {**reference.fate(paper_id), "n_chunks": chunk_counts.get(paper_id)}
            for paper_id in reference.current
        ],
    )


def test_rerun_retries_only_failed_downloads_and_is_idempotent(spark, awkward_dir, out):
    first_run = collect_rows(queries.resume_corpus_build(spark, awkward_dir, out))
    before = {
        name: collect_rows(spark.read.parquet(f"{out}/{name}"))
        for name in ("papers", "chunks", "errors")
    }
    host = RecordingHost(load_recorded_host(spark, awkward_dir))
    rerun = build_corpus(
        read_table(spark, awkward_dir, "paper_entries"),
        Tools(host),
        f"{out}/cache",
        out,
    )
    assert sorted(*host.waves) == sorted(
        row["paper_id"] for row in first_run if row["outcome"] == "fetch_failed"
    )
    assert rerun.outcomes.filter("text_from != 'text_cache'").isEmpty()
    for name, rows in before.items():
        assert_same_rows(collect_rows(getattr(rerun, name)), rows)


def test_interrupted_download_keeps_completed_batches(spark, awkward_dir, out):
    reference = ExpectedOutcomes(awkward_dir)
    cache = PaperCache(spark, out)
    papers = get_latest_entries(read_table(spark, awkward_dir, "paper_entries")).select(
        "paper_id", "pdf_url"
    )
    with pytest.raises(InterruptedError):
        cache.download_missing(
            papers,
            RecordingHost(
                load_recorded_host(spark, awkward_dir), wave_size=30, stop_at_wave=1
            ),
        )
    cached_ids = {row["paper_id"] for row in collect_rows(cache.documents())}
    host = RecordingHost(load_recorded_host(spark, awkward_dir), wave_size=30)
    cache.download_missing(papers, host)
    assert cached_ids and cached_ids.isdisjoint(sum(host.waves, []))
    expected = [
        {"paper_id": paper_id, "content": reference.download(paper_id)}
        for paper_id in reference.latest
    ]
    assert_same_rows(
        collect_rows(cache.documents().drop("imported")),
        [row for row in expected if row["content"] is not None],
    )


def test_worker_crashes_do_not_drop_or_duplicate_rows(spark, awkward_dir, out):
    def crash_on_first_attempt(content):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return content.decode().split("\f")

    reference = ExpectedOutcomes(awkward_dir)
    components = Tools(
        load_recorded_host(spark, awkward_dir), python_extractor(crash_on_first_attempt)
    )
    corpus = build_corpus(
        read_table(spark, awkward_dir, "paper_entries"), components, f"{out}/cache", out
    )
    sizes = corpus.outcomes.select("paper_id", "outcome", "n_chars", "chunk_chars")
    assert_same_rows(collect_rows(sizes), list(map(reference.sizes, reference.current)))


def test_rebuild_with_smaller_selection_overwrites_tables(spark, awkward_dir, out):
    queries.build_corpus_by_category(spark, awkward_dir, out)
    assert queries.build_corpus_by_category(
        spark, awkward_dir, out, category="none"
    ).isEmpty()
    assert check_and_count_saved_chunks(spark, out) == {}
    assert tuple(spark.read.parquet(f"{out}/papers").columns[:12]) == (
        *PAPER_COLUMNS,
        "raw_text",
    )


def test_encoder_failure_keeps_paper_without_chunks(spark, awkward_dir, out):
    class FailingEncoder:
        def encode(self, texts):
            if any("森波 " in text for text in texts):
                raise ValueError("cannot read this")
            return HashingEncoder().encode(texts)

    components = Tools(
        load_recorded_host(spark, awkward_dir), chunker=Chunker(FailingEncoder())
    )
    corpus = build_corpus(
        read_table(spark, awkward_dir, "paper_entries"), components, f"{out}/cache", out
    )
    texts = {
        row["paper_id"]: row["raw_text"]
        for row in collect_rows(corpus.papers)
        if row["raw_text"].strip()
    }
    failed_ids = {paper_id for paper_id, text in texts.items() if "森波 " in text}
    assert (
        failed_ids
        and {
            row["paper_id"]
            for row in collect_rows(corpus.errors.filter("stage = 'chunk'"))
        }
        == failed_ids
    )
    assert {
        row["paper_id"] for row in collect_rows(corpus.chunks)
    } == texts.keys() - failed_ids


def test_quarantine_failed_papers(spark, any_dir, out):
    reference = ExpectedOutcomes(any_dir)
    expected_errors = []
    expected_papers = []
    for paper_id, entry in reference.latest.items():
        result = reference.fate(paper_id)
        last_response = reference.tries.get((entry["pdf_url"], 3), {})
        if result["outcome"] == "fetch_failed":
            status_error = {None: "no_answer", 200: "no_body"}.get(
                last_response.get("http_status"),
                f"http_{last_response.get('http_status')}",
            )
            error_class = (
                (last_response.get("fault") or status_error)
                if entry["pdf_url"]
                else "no_url"
            )
            expected_errors.append(
                {"paper_id": paper_id, "stage": "fetch", "error_class": error_class}
            )
        elif result["outcome"] == "extract_failed":
            error_class = (
                "bad_encoding" if reference.download(paper_id) else "empty_document"
            )
            expected_errors.append(
                {"paper_id": paper_id, "stage": "extract", "error_class": error_class}
            )
        else:
            expected_papers.append(
                {"paper_id": paper_id, "raw_text": result["raw_text"]}
            )
    errors_with_message = queries.quarantine_failed_papers(spark, any_dir, out).filter(
        "message != ''"
    )
    assert_same_rows(collect_rows(errors_with_message.drop("message")), expected_errors)
    assert_same_rows(
        collect_rows(
            spark.read.parquet(f"{out}/papers").select("paper_id", "raw_text")
        ),
        expected_papers,
    )


def test_streaming_build(spark, any_dir):
    reference = ExpectedOutcomes(any_dir)
    resolved_ids = {
        reference.names[request]
        for request in reference.requests
        if request in reference.names
    }
    assert_same_rows(
        collect_rows(streams.stream_build_corpus(spark, any_dir).drop("n_chunks")),
        list(map(reference.sizes, resolved_ids)),
    )


def test_cache_directory_import_matches_table_import(spark, awkward_dir, out, tmp_path):
    cache_dir = tmp_path / "old cache+1"
    for row in read_table_rows(awkward_dir, "cache_files"):
        os.makedirs(Path(cache_dir, row["file_path"]).parent, exist_ok=True)
        Path(cache_dir, row["file_path"]).write_bytes(row["content"])
    for _ in range(2):
        documents = queries.import_cached_documents(
            spark, awkward_dir, out, str(cache_dir)
        )
        texts = queries.import_cached_texts(spark, awkward_dir, out, str(cache_dir))
    assert_matches_sql(documents, awkward_dir, corpus_sql.IMPORT_CACHED_DOCUMENTS)
    assert_matches_sql(texts, awkward_dir, corpus_sql.IMPORT_CACHED_TEXTS)

    reference = ExpectedOutcomes(awkward_dir, use_cache=True)
    cache = PaperCache(spark, out)
    expected = [
        {"paper_id": paper_id, "content": reference.cached(paper_id, "pdfs/{}.pdf")}
        for paper_id in reference.latest
    ]
    assert_same_rows(
        collect_rows(cache.documents().drop("imported")),
        [row for row in expected if row["content"] is not None],
    )
    assert_same_rows(
        collect_rows(cache.texts().drop("page_lengths")),
        collect_rows(texts.select("paper_id", "raw_text").dropna()),
    )
