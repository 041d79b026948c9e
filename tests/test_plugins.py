"""Test hosts, extractors, scorers and answerers. HTTP sessions and models are faked, so no test opens a port."""

import sys
from contextlib import nullcontext
from importlib.machinery import ModuleSpec
from types import SimpleNamespace
from urllib.parse import parse_qs, urlparse

import numpy as np
import pyarrow as pa
import pytest
import requests

from paperloom.models.answerers import CompletionService, quote_best_sentence
from paperloom.models.extractors import python_extractor, read_pdf
from paperloom.models.neural import OnnxCrossEncoder, OnnxEncoder
from paperloom.models.scorers import TextPairModel
from paperloom.operators.documents import download, extract
from paperloom.plans.harvest import (
    MetadataService,
    harvest_documents,
    harvest_ids,
    harvest_query,
)
from paperloom.queries import external, hybrid, hybrid_sql, logged_hits
from paperloom.sources.hosts import HttpHost, RetryPolicy
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)

NO_DELAY_RETRY_POLICY = RetryPolicy(backoff=0, delay=0)


def make_session_factory(**methods):
    class FakeSession(SimpleNamespace):
        def __enter__(self):
            return self

        def __exit__(self, *_):
            pass

    return lambda: FakeSession(**methods)


def test_http_host_retries_with_backoff_and_rate_limit():
    responses_by_url = {
        "late": [requests.ReadTimeout(), 503, 200],
        "never": [404, 404, requests.exceptions.ChunkedEncodingError()],
        "at once": [200],
    }
    delays = []

    def fake_get(url, headers, timeout):
        assert timeout == 60 and "User-Agent" in headers
        status_or_error = responses_by_url[url].pop(0)
        if isinstance(status_or_error, Exception):
            raise status_or_error
        return SimpleNamespace(status_code=status_or_error, content=b"body")

    host = HttpHost(new_session=make_session_factory(get=fake_get), sleep=delays.append)
    responses = pa.Table.from_batches(
        host._answer_batches(
            [pa.record_batch({"url": [*responses_by_url, "at once", None]})]
        )
    )
    assert [tuple(row.values()) for row in responses.to_pylist()] == [
        ("late", 3, 200, None, b"body"),
        ("never", 3, None, "reset", None),
        ("at once", 1, 200, None, b"body"),
        ("at once", 1, 200, None, b"body"),
        (None, None, None, None, None),
    ]
    # Requests are at least three seconds apart, even after the final attempt for a URL fails.
    assert delays == [3, 4, 3, 3, 4, 3, 3]


def test_invalid_urls_produce_row_level_errors(spark):
    urls = spark.createDataFrame([("not a url",), (None,)], "pdf_url string")
    assert {
        row.error_class
        for row in download(urls, HttpHost(NO_DELAY_RETRY_POLICY, 2)).collect()
    } == {"bad_url", "no_url"}


def make_fake_service():
    """Create a fake service with 230 papers that returns HTTP 400 for the second page or a list with a malformed ID."""

    def fake_get(url, **_):
        params = {
            name: values[0] for name, values in parse_qs(urlparse(url).query).items()
        }
        if not params:
            return SimpleNamespace(status_code=200, content=b"Text of " + url.encode())
        if params.get("start") == "100" or "#" in params.get("id_list", ""):
            return SimpleNamespace(status_code=400, content=b"")
        start = int(params.get("start", 0))
        paper_numbers = (
            params["id_list"].split(",")
            if "id_list" in params
            else range(start, start + int(params["max_results"]))
        )
        entries = "".join(
            f"""<entry><id>http://papers.example/abs/{n}v1</id><updated>2024-01-01T00:00:00Z</updated>
            <link title="pdf" href="http://docs.example/{n}"/></entry>"""
            for n in paper_numbers
            if int(n) < 230
        )
        page = f"<feed><x:totalResults>230</x:totalResults>{entries}</feed>"
        return SimpleNamespace(status_code=200, content=page.encode())

    return MetadataService(
        "http://papers.example/query",
        HttpHost(
            NO_DELAY_RETRY_POLICY, 1, new_session=make_session_factory(get=fake_get)
        ),
    )


def collect_paper_numbers(entries):
    return sorted(int(row.pdf_url.rpartition("/")[2]) for row in entries.collect())


@pytest.mark.parametrize(
    "limit, expected", [(7, range(7)), (1000, [*range(100), *range(200, 230)])]
)
def test_harvest_query_paginates_to_limit_and_records_failed_pages(
    spark, out, limit, expected
):
    assert collect_paper_numbers(
        harvest_query(spark, make_fake_service(), "cat:a b", limit, out)
    ) == list(expected)
    failed_pages = (
        spark.read.parquet(f"{out}/feed_pages")
        .filter("body IS NULL")
        .select("start_index", "error_class")
    )
    assert failed_pages.collect() == ([(100, "http_400")] if limit > 100 else [])


def test_harvest_ids_batches_requests_and_tolerates_malformed_id(spark, out):
    lines = spark.createDataFrame(
        [(f" {n}",) for n in [*range(60), 3, 999, "# a note", ""]], "line string"
    )
    entries = harvest_ids(lines, make_fake_service(), out)
    assert collect_paper_numbers(entries) == list(range(60))
    assert spark.read.parquet(f"{out}/feed_pages").count() == 3 + 25
    assert (
        harvest_documents(entries, make_fake_service().host, f"{out}/cache")
        .filter("ok")
        .count()
        == 60
    )
    assert harvest_documents(
        entries, make_fake_service().host, f"{out}/cache"
    ).isEmpty()


def test_python_extractor_discards_partial_output_on_error(spark):
    def read_pages(content):
        for page in content.split(b"|"):
            yield page.decode("ascii") + "\ud800"

    documents = spark.createDataFrame(
        [(1, b"a|b"), (2, b"a|\xff"), (3, b"")], "key int, content binary"
    )
    extracted = (
        extract(documents, python_extractor(read_pages))
        .orderBy("key")
        .select("pages", "error_class")
    )
    assert extracted.collect() == [
        (["a?", "b?"], None),
        (None, "UnicodeDecodeError"),
        (None, "empty_document"),
    ]


def test_extract_pdf_pages_returns_one_row_per_page(spark, out, tmp_path):
    (tmp_path / "files").mkdir()
    for name, content in {
        "a.pdf": b"one|two",
        "bad.PDF": b"\xff",
        "empty.pdf": b"",
        "notes.txt": b"no",
    }.items():
        (tmp_path / "files" / name).write_bytes(content)
    extractor = python_extractor(lambda content: content.decode().split("|"))
    pages = external.extract_pdf_pages(spark, f"{tmp_path}/files", out, extractor)
    assert sorted(pages.collect()) == [("a.pdf", 1, 2, "one"), ("a.pdf", 2, 2, "two")]
    errors = spark.read.parquet(f"{out}/extracted/table=errors")
    assert sorted(row.file_path for row in errors.collect()) == ["bad.PDF", "empty.pdf"]


def test_read_pdf_prefers_pymupdf_and_falls_back_to_pypdf(monkeypatch):
    page = SimpleNamespace(
        get_text=lambda: "first choice", extract_text=lambda: "second choice"
    )
    monkeypatch.setitem(sys.modules, "pymupdf", None)
    monkeypatch.setitem(
        sys.modules,
        "pypdf",
        SimpleNamespace(PdfReader=lambda stream: SimpleNamespace(pages=[page])),
    )
    assert read_pdf(b"%PDF") == ["second choice"]
    fake_pymupdf = SimpleNamespace(
        __spec__=ModuleSpec("pymupdf", None), open=lambda **_: nullcontext([page, page])
    )
    monkeypatch.setitem(sys.modules, "pymupdf", fake_pymupdf)
    assert read_pdf(b"%PDF") == ["first choice"] * 2


def test_pair_scorer_is_pluggable(spark, awkward_dir):
    scorer = TextPairModel(
        lambda query_texts, passage_texts: [
            len(q) - len(p) for q, p in zip(query_texts, passage_texts)
        ],
        batch_size=50,
    )
    queries = {
        row["query_id"]: row["text"] or ""
        for row in read_table_rows(awkward_dir, "search_queries")
    }
    passages = {
        row["chunk_id"]: row["text"] for row in read_table_rows(awkward_dir, "passages")
    }
    rows = collect_rows(logged_hits.rerank_pair_scorer(spark, awkward_dir, scorer))
    assert rows and all(
        row["score"] == len(queries[row["query_id"]]) - len(passages[row["chunk_id"]])
        for row in rows
    )


def test_reranker_is_configurable(spark, awkward_dir):
    baseline = hybrid.hybrid_search(spark, awkward_dir).select(
        "query_id", "rank", "chunk_id", "score"
    )
    without_reranker = hybrid.hybrid_search_reranked(spark, awkward_dir, reranker=None)
    assert_same_rows(
        collect_rows(without_reranker.drop("found_by")), collect_rows(baseline)
    )
    reranked_rows = collect_rows(
        hybrid.hybrid_search_reranked(spark, awkward_dir, reranker="pair_scorer")
    )
    assert (
        len(reranked_rows) == baseline.count()
        and 0.1 < max(row["score"] for row in reranked_rows) <= 1
    )


def test_answerer_receives_each_question_with_its_context(spark, any_dir):
    answers = hybrid.answer_questions(
        spark,
        any_dir,
        answerer=lambda question_texts, contexts: list(
            map(str.__add__, question_texts, contexts)
        ),
    )
    assert_matches_sql(answers.drop("answer"), any_dir, hybrid_sql.ANSWER_CONTEXTS)
    questions = {
        row["query_id"]: row["text"] for row in read_table_rows(any_dir, "eval_topics")
    }
    assert all(
        row["answer"] == questions[row["query_id"]] + row["context"]
        for row in collect_rows(answers)
    )


def test_answers_are_null_without_an_answerer(spark, awkward_dir):
    assert {
        row.answer
        for row in hybrid.answer_questions(spark, awkward_dir, answerer=None).collect()
    } == {None}


def test_every_logged_question_is_answered(spark, awkward_dir):
    rows = collect_rows(
        external.generate_answers(spark, awkward_dir, quote_best_sentence)
    )
    assert len(rows) == len(read_table_rows(awkward_dir, "search_queries"))
    assert all(row["answer"] in row["context"] for row in rows)
    assert quote_best_sentence(
        ["do cats purr?"], ["Spark sorts. Cats purr.\n\nCats nap"]
    ) == ["Cats purr."]


def test_completion_service_batches_prompts_and_retries():
    failures = [requests.ConnectionError()] * 5
    delays = []

    def fake_post(url, json, **_):
        if failures:
            raise failures.pop()
        choices = [
            {"index": n, "text": f" {prompt}"}
            for n, prompt in enumerate(json["prompt"])
        ]
        return SimpleNamespace(
            raise_for_status=lambda: None, json=lambda: {"choices": choices[::-1]}
        )

    service = CompletionService(
        "url",
        "model",
        prompt="{question}/{context}",
        new_session=make_session_factory(post=fake_post),
        sleep=delays.append,
    )
    with pytest.raises(requests.ConnectionError):
        service(["a"], ["1"])
    assert service(["a", "b"], ["{1}", "2"]) == ["a/{1}", "b/2"]
    assert delays == [2, 4, 2, 4]


@pytest.fixture
def model_dir(tmp_path, monkeypatch):
    """Create a model directory with a real tokenizer and stub ONNX Runtime to return one-hot token embeddings."""
    tokenizers = pytest.importorskip("tokenizers")
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(
            {"?": 0, "<": 1, ">": 2, "hay": 3, "needle": 4}, "?"
        )
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing((">", 2), ("<", 1))
    tokenizer.enable_truncation(4)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(b"")

    def fake_run(_, input_feed):
        assert input_feed["input_ids"].shape[1] <= 11
        if input_feed["token_type_ids"].any():
            return [
                ((input_feed["input_ids"] == 4) * input_feed["token_type_ids"]).sum(
                    axis=1, keepdims=True
                )
            ]
        return [np.eye(5)[input_feed["input_ids"]]]

    inputs = [SimpleNamespace(name=name) for name in ("input_ids", "token_type_ids")]
    monkeypatch.setattr(
        onnxruntime,
        "InferenceSession",
        lambda *_: SimpleNamespace(run=fake_run, get_inputs=lambda: inputs),
    )
    return str(tmp_path)


def test_onnx_encoder_does_not_truncate_long_texts(spark, model_dir):
    encoder = OnnxEncoder(spark, model_dir, max_tokens=11, batch_size=2)
    long_vectors, empty_vectors, short_vectors = encoder.encode_tokens(
        ["hay " * 30 + "needle", "", "needle"]
    )
    assert [
        vectors.sum(axis=0).tolist()
        for vectors in (long_vectors, empty_vectors, short_vectors)
    ] == [
        [0, 4, 4, 30, 1],
        [0, 1, 1, 0, 0],
        [0, 1, 1, 0, 1],
    ]
    assert encoder.encode(["needle"])[0] == pytest.approx([0, 1 / 3, 1 / 3, 0, 1 / 3])


def test_cross_encoder_returns_max_score_across_windows(spark, model_dir):
    passages = ["hay " * 30 + "needle needle", "hay " * 30, ""]
    model = OnnxCrossEncoder(spark, model_dir, max_tokens=11, batch_size=2)
    assert model(["needle hay hay"] * 3, passages).tolist() == [2, 0, 0]
