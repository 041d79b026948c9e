from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from paperloom.llm import queries
from tests.helpers import collect_rows
from tests.llm.corpora import documents, prose, with_clashing_columns
from tests.llm.test_line_dedup import find_common_line_keys, without
from tests.llm.test_simhash import reference_components


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, out):
    tokenized = collect_rows(corpus_pipeline.run(spark, sample_dir, out))
    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == queries.read_table(spark, sample_dir, "documents").dtypes
        for df in stage_dfs
    )
    assert not stage_dfs[1].filter("n_chars != length(text)").count()
    filtered, cleaned, deduped, mixed = (
        sorted(map(tuple, df.select("doc_id", "text").collect())) for df in stage_dfs
    )

    quality_rows = collect_rows(queries.quality_report(spark, sample_dir))
    assert [doc_id for doc_id, _ in filtered] == sorted(
        row["doc_id"] for row in quality_rows if row["kept"]
    )
    common_keys = find_common_line_keys(filtered, 10)
    assert common_keys and cleaned == [
        (doc_id, without(text, common_keys)["text"]) for doc_id, text in filtered
    ]
    canonical_ids = {row["component_id"] for row in reference_components(cleaned)}
    assert deduped == [row for row in cleaned if row[0] in canonical_ids] and len(
        deduped
    ) < len(cleaned)
    assert set(mixed) < set(deduped) and set(Counter(mixed).values()) == {1, 2}
    processor = SentencePieceProcessor(model_proto=queries.load_vocabulary(spark).model)
    assert (
        sorted((row["doc_id"], processor.decode(row["token_ids"])) for row in tokenized)
        == mixed
    )


@pytest.mark.parametrize(
    "stage_no, n_rows", [(0, [4]), (1, [6]), (2, [4]), (3, range(5, 13)), (4, [6])]
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, stage_no, n_rows):
    _, stage = corpus_pipeline.STAGES[stage_no]
    rows = [
        (1, None, None),
        (2, ""),
        (None, prose(1, 80)),
        (3, prose(2, 80)),
        (3, prose(2, 80)),
        (4, prose(3, 50_000)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    docs_df = docs_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in ("kept", "n_dropped", "size", "copies"))
    )
    result_df = stage(spark, docs_df, "")
    assert result_df.count() in n_rows
    assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.tokenize
    assert stage(spark, documents(spark, []), "").count() == 0
