import re
from collections import Counter

import pytest

from paperloom.llm import queries, queries_sql
from paperloom.llm.line_dedup import LineCountStore, drop_common_lines
from tests.helpers import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    get_executed_plan,
    with_clashing_columns,
)

ROWS = [
    (1, "Menu\nfirst body\n\nÉté\nthrice\nthrice\nthrice"),
    (2, " \tMENU\r\nsecond body\n\néTé\nCafé OK"),
    (3, "menu\x0b\n\nété\ncafé ok\n"),
    (None, "menu\nCAFé Ok"),
    (None, " menu"),
    (4, "twice\nrepeated row"),
    (4, "twice\nrepeated row"),
    (4, "twice\nmenu"),
    (5, None),
    (6, ""),
    (7, "\n".join(f"line {i}\nmenu" for i in range(30_000))),
]


def key_of(line):
    return line.encode().strip().lower()


def without(text, common_keys):
    lines = (text or "").split("\n")
    retained_lines = [line for line in lines if key_of(line) not in common_keys]
    return {
        "text": text and "\n".join(retained_lines),
        "n_lines": len(lines),
        "n_dropped": len(lines) - len(retained_lines),
    }


def find_common_line_keys(rows, min_documents):
    doc_counts = Counter(
        key
        for _, text in set(rows)
        for key in set(map(key_of, (text or "").split("\n")))
    )
    return {key for key, count in doc_counts.items() if key and count >= min_documents}


def test_sample_report_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.line_dedup_report(spark, sample_dir),
        sample_dir,
        queries_sql.LINE_DEDUP_REPORT,
    )


def test_duplicate_rows_do_not_inflate_dropped_line_count(spark):
    rows = [(1, "menu\nfirst"), (2, "menu\nsecond")] + [(3, "menu\nthird\nMenu")] * 500
    cleaned_df = drop_common_lines(documents(spark, rows), min_documents=3, batches=1)
    row_counts = (
        cleaned_df.groupBy("doc_id", "text", "n_lines", "n_dropped").count().collect()
    )
    assert sorted(row_counts) == [
        (1, "first", 2, 1, 1),
        (2, "second", 2, 1, 1),
        (3, "third", 3, 2, 500),
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_handles_edge_case_rows(spark, batches):
    cleaned_df = drop_common_lines(
        with_clashing_columns(documents(spark, ROWS)), min_documents=3, batches=batches
    )
    common_keys = find_common_line_keys(ROWS, 3)
    assert common_keys == {b"menu", "café ok".encode()}
    expected = [
        {"doc_id": doc_id} | without(text, common_keys) for doc_id, text in ROWS
    ]
    assert_same_rows(collect_rows(cleaned_df.select(*expected[0])), expected)
    assert_clashing_columns_preserved(collect_rows(cleaned_df))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(cleaned_df))


def test_runs_are_compacted_and_reused_across_jobs(spark, out):
    rows = [(i, f"own {i}\neverywhere\npair {i // 2}\nslow {i % 2}") for i in range(5)]
    for batch_no in (0, 1, 1, 2, 3, 0, 4):
        LineCountStore(spark, out, min_documents=3, fanout=2).add(
            documents(spark, [rows[batch_no]]), batch_no
        )
    store = LineCountStore(spark, out, min_documents=3, fanout=2)
    assert [run[:3] for run in store.runs()] == [(2, 0, 4), (0, 4, 5)]
    # The last batch omits the line that already reached min_documents in the older run.
    assert spark.read.parquet(f"{out}/run-0-4-5-*").count() == 3
    assert "Exchange" not in get_executed_plan(store.common())
    expected = [without(text, {b"everywhere", b"slow 0"}) for _, text in rows]
    assert_same_rows(
        collect_rows(store.strip(documents(spark, rows)).select(*expected[0])), expected
    )
    assert spark.catalog.listTables() == []
    with pytest.raises(ValueError, match="Batch 5"):
        store.add(documents(spark, rows), 7)


def test_incomplete_run_is_overwritten_on_retry(spark, tmp_path):
    store = LineCountStore(spark, str(tmp_path), min_documents=1)
    assert store.common().count() == 0
    store.add(documents(spark, [(1, "lost\nlost too")]), 0)
    next(tmp_path.glob("run-*/_SUCCESS")).unlink()
    store.add(documents(spark, [(1, "kept")]), 0)
    assert [
        row["text"]
        for row in collect_rows(store.strip(documents(spark, [(2, "lost\nkept")])))
    ] == ["lost"]


def test_handles_empty_input(spark):
    assert collect_rows(drop_common_lines(documents(spark, []))) == []
