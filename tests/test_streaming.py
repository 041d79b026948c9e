"""Check that streaming jobs give the same result for any arrival order and batch size, and recover from failures."""

import glob
import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paperloom.plans.corpus import Tools
from paperloom.queries import streams
from paperloom.settings import STREAM_BATCH_BYTES
from paperloom.sources.hosts import RecordedHost
from paperloom.sources.store import Store
from paperloom.sources.tables import read_table
from paperloom.streaming.corpus import CorpusAppend
from tests.helpers import assert_same_rows, configured, collect_rows

STREAMED_TABLES = {
    streams.stream_ingest_feed: "feed_pages",
    streams.stream_upsert_papers: "paper_entries",
    streams.stream_daily_harvest: "paper_entries",
    streams.stream_build_corpus: "id_lines",
    streams.stream_assemble_texts: "page_texts",
    streams.stream_index_passages: "passages",
    streams.stream_topic_matches: "passages",
    streams.stream_merge_hits: "retrieval_hits",
}


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_out_of_order_batches_with_restarts_match_single_batch(
    spark, awkward_dir, out, tmp_path, monkeypatch, query
):
    name = f"{STREAMED_TABLES[query]}.parquet"
    landing_dir = str(
        shutil.copytree(
            awkward_dir, tmp_path / "landing", ignore=shutil.ignore_patterns(name)
        )
    )
    os.mkdir(f"{landing_dir}/{name}")
    table = pq.read_table(f"{awkward_dir}/{name}")
    batches = np.array_split(np.random.default_rng(5).permutation(table.num_rows), 4)
    original_publish = Store._publish
    monkeypatch.setattr("paperloom.sources.store.FAN_IN", 2)

    def make_failing_publish(fail_after_publish):
        def failing_publish(store, manifest):
            is_stream_store = os.path.exists(f"{store.path}/_checkpoint")
            if fail_after_publish or not is_stream_store:
                original_publish(store, manifest)
            if is_stream_store:
                raise InterruptedError

        return failing_publish

    with configured(spark, {STREAM_BATCH_BYTES.name: 1}):
        for fail_after_publish, batch_ids in ((False, (0, 1)), (True, (2, 3))):
            for batch_id in batch_ids:
                pq.write_table(
                    table.take(batches[batch_id]),
                    f"{landing_dir}/{name}/{batch_id}.parquet",
                )
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(
                    Store, "_publish", make_failing_publish(fail_after_publish)
                )
                query(spark, landing_dir, out)
            result = query(spark, landing_dir, out)
    assert len(glob.glob(f"{out}/**/_checkpoint/commits/[0-9]", recursive=True)) == len(
        batches
    )
    assert_same_rows(collect_rows(result), collect_rows(query(spark, awkward_dir)))


def test_failed_paper_is_retried_on_next_request(spark, awkward_dir, out, tmp_path):
    entries = (
        read_table(spark, awkward_dir, "paper_entries")
        .filter("pdf_url IS NOT NULL")
        .limit(1)
    )
    requests_dir = tmp_path / "wanted"
    requests_dir.mkdir()
    for batch_id, (status, outcome) in enumerate(
        [(503, "fetch_failed"), (200, "chunked"), (503, "chunked")]
    ):
        responses = entries.selectExpr(
            "pdf_url",
            "1 AS attempt",
            f"{status} AS http_status",
            "string(NULL) AS fault",
            "binary('Text.') AS body",
        )
        (requests_dir / f"{batch_id}.txt").write_text(
            entries.first().entry_id.partition("/abs/")[2] + "\nno such paper"
        )
        job = CorpusAppend(
            f"{out}/corpus", entries, Tools(RecordedHost(responses)), f"{out}/cache"
        )
        job.catch_up(spark.readStream.text(str(requests_dir)).toDF("line"))
        assert [row.outcome for row in job.outcomes().collect()] == [outcome]
    assert [job.store.read(name).count() for name in ("papers", "chunks")] == [1, 1]
    assert job.store.read("errors").select("paper_id", "stage").collect() == [
        ("no such paper", "lookup")
    ]
