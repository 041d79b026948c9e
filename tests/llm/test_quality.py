import base64
import random

from paperloom.llm import queries, queries_sql
from paperloom.llm.quality import evaluate_quality, filter_by_quality
from tests.helpers import assert_matches_sql, collect_rows, read_table_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def make_random_text(n_bytes):
    # Synthetic test data: Base64-encoded random bytes, not a real key or file.
    return base64.encodebytes(random.Random(0).randbytes(n_bytes)).decode()


def make_padding(n_lines):
    return "".join(f"{'-' * 60}{i}\n" for i in range(n_lines))


def test_quality_counts_match_sql(spark, sample_dir):
    report_df = queries.quality_report(spark, sample_dir).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_matches_sql(report_df, sample_dir, queries_sql.QUALITY_COUNTS)


def test_compression_bounds_accept_documents_labeled_high_quality(spark, large_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(large_dir, "labels") if row["quality"]
    }
    results = [
        row
        for row in collect_rows(queries.quality_report(spark, large_dir))
        if row["doc_id"] in high_quality_ids
    ]
    assert all(row["kept"] != row["base_failed"] for row in results)


def test_compression_bounds_reject_long_documents_labeled_low_quality(spark, large_dir):
    low_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(large_dir, "labels")
        if not row["quality"]
    }
    low_quality_ids &= {
        row["doc_id"]
        for row in read_table_rows(large_dir, "documents")
        if len(row["text"].encode()) >= 4096
    }
    results = [
        row
        for row in collect_rows(queries.quality_report(spark, large_dir))
        if row["doc_id"] in low_quality_ids
    ]
    assert any(not row["base_failed"] for row in results) and not any(
        row["kept"] for row in results
    )


def test_compression_bounds_fit_corpus_regardless_of_duplicates_and_partitioning(spark):
    clean_texts = [prose(seed, 300 + 3 * seed) for seed in range(400)]
    # Synthetic test data: prose corrupted by appending symbols to each word.
    noisy_texts = [prose(seed, seed).replace(" ", "### ") for seed in (400, 800, 2000)]
    bounds = []
    for texts, n_partitions in (
        (noisy_texts + clean_texts, 1),
        (noisy_texts + clean_texts + noisy_texts[:1] * 1000, 5),
    ):
        results = collect_rows(
            evaluate_quality(
                documents(spark, enumerate(texts)).repartition(n_partitions)
            )
        )
        assert {
            row["text"]: row["reason"] for row in results if not row["kept"]
        } == dict.fromkeys(noisy_texts, "repetitive")
        bounds.append(
            {row["text"]: (row["min_ratio"], row["max_ratio"]) for row in results}
        )
    assert bounds[0] == bounds[1]


def test_quality_counts_match_hand_computed_values(spark):
    texts = [
        None,
        "",
        "é😀 <a> \n \n \né😀 <a> \né😀  <a>",
        "a b c x a b c d",
        "a a a a",
        "a a a",
    ]
    results = sorted(
        collect_rows(evaluate_quality(documents(spark, enumerate(texts)))),
        key=lambda row: row["doc_id"],
    )
    expected = [
        [0] * 5,
        [0] * 5,
        [6, 17, 6, 1, 5],
        [8, 8, 0, 0, 6],
        [4, 4, 0, 0, 4],
        [3, 3, 0, 0, 0],
    ]
    assert [[row[name] for name in COUNT_COLUMNS] for row in results] == expected
    assert all(row["base_failed"] and not row["kept"] for row in results)


def test_reports_rejection_reasons_and_filters_rejected_rows(spark):
    cases = [
        (None, prose(1, 50)),
        (None, prose(2, 300_000)),
        (None, f"{prose(3, 3000)} {make_random_text(1500)}"),
        ("too_short", prose(1, 49)),
        ("repeated_words", f"{prose(4, 40)} " * 2),
        ("repetitive", make_padding(200)),
        ("incompressible", make_random_text(6000)),
        ("odd_chunks", make_padding(130) + make_random_text(6000)),
    ]
    docs_df = with_clashing_columns(
        documents(spark, enumerate(text for _, text in cases))
    ).selectExpr("*", "7 AS kept")
    results = sorted(
        collect_rows(evaluate_quality(docs_df)), key=lambda row: row["doc_id"]
    )
    assert [(row["reason"], row["kept"]) for row in results] == [
        (reason, not reason) for reason, _ in cases
    ]
    assert_clashing_columns_preserved(results)

    filtered_df = filter_by_quality(docs_df.union(docs_df))
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(filtered_df)
    )
    assert sorted(
        (row["doc_id"], row["kept"]) for row in collect_rows(filtered_df)
    ) == [(i // 2, 7) for i in range(6)]


def test_handles_empty_input(spark):
    assert collect_rows(evaluate_quality(documents(spark, []))) == []
