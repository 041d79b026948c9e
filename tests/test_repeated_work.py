"""Check that persisted results are reused rather than recomputed from larger tables."""

import pytest

from paperloom.operators.bm25 import CorpusStats
from paperloom.operators.lexical_index import LexicalIndex
from paperloom.plans.cache import PaperCache
from paperloom.plans.corpus import Tools, process_papers
from paperloom.sources.hosts import RecordedHost
from paperloom.sources.storage import materialize, save
from paperloom.sources.tables import SCHEMAS
from tests.helpers import stages_run


def test_index_build_scans_postings_once(spark, out):
    text_expr = "array_join(transform(sequence(1, 50), i -> concat('w', (id + i) % 80)), ' ') AS text"
    with stages_run(spark) as stages:
        index = LexicalIndex.build(spark.range(400).selectExpr("id", text_expr), out)
    assert index.stats() == CorpusStats(n_docs=400, n_tokens=20_000)
    assert (
        sum(stage.inputRecords() for stage in stages) < 1.5 * index.postings().count()
    )


def test_index_stats_count_edge_case_documents_and_reflect_deletes(spark, out):
    rows = [(1, "a b a"), (1, "a b a"), (2, None), (3, ""), (None, "c"), (4, "d d b")]
    documents = spark.createDataFrame(rows, "id int, text string")
    index = LexicalIndex.build(documents.limit(0), out)
    assert index.stats() == CorpusStats(0, 0)
    index.update(documents)
    assert index.stats() == CorpusStats(6, 10)
    index.update(
        spark.sql("SELECT 5 AS id, 'd d' AS text"),
        removed=documents.filter("id IN (2, 4)"),
    )
    assert index.stats() == CorpusStats(5, 9)


@pytest.fixture
def build(spark, out):
    """Provide a function that builds an edge-case corpus and returns per-paper errors and each table's input files."""

    def create_df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    # The papers, HTTP responses and corrupted bytes are synthetic test data.
    urls = {
        "good": "good",
        "twin": "good",
        "no_url": None,
        "lost": "lost",
        "empty": "empty",
    }
    entries = create_df(
        "paper_entries",
        [{"entry_id": f"/abs/{name}", "pdf_url": url} for name, url in urls.items()],
    )
    responses = [
        *[("good", 1, 200, None, b"Some words.")] * 2,
        ("empty", 1, 200, None, b""),
    ]
    components = Tools(RecordedHost(create_df("fetch_responses", responses)))
    cache = PaperCache(spark, f"{out}/cache")
    input_files = {}

    def write_table(name, df):
        input_files[name] = " ".join(df.inputFiles())
        return save(df, f"{out}/{name}")

    def run_build(corrupted=()):
        files = [
            {"file_path": f"texts/{name}.txt", "content": b"\xff"} for name in corrupted
        ]
        cache.import_texts(create_df("cache_files", files), entries)
        errors = process_papers(
            entries, components, cache, materialize, write_table
        ).errors
        return (
            sorted((row.paper_id, row.error_class) for row in errors.collect()),
            input_files,
        )

    return run_build


def test_build_does_not_rescan_failure_tables(build):
    _, input_files = build()
    assert "table=failed_" not in input_files["papers"] + input_files["outcomes"]


@pytest.mark.parametrize("corrupted", [[], ["twin", "lost"]])
def test_build_reports_each_failed_paper_once(build, corrupted):
    expected_errors = [
        ("empty", "empty_document"),
        ("lost", "no_answer"),
        ("no_url", "no_url"),
    ]
    assert build(corrupted)[0] == expected_errors + [("twin", "bad_encoding")] * bool(
        corrupted
    )
