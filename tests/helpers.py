"""Result comparison helpers and plain Python reference implementations of the core logic."""

import math
import uuid
from collections import defaultdict
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from paperloom import settings
from paperloom.sources.tables import SCHEMAS

# These settings force small test tables through the large-table code paths.
AT_SCALE_CONF = {
    settings.HOT_KEY_ROWS.name: 12,
    settings.BROADCAST_QUERIES.name: 3,
    settings.TILE_ROWS.name: 32,
    settings.BLOCK_PAGES.name: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.shuffle.partitions": 3,
}


@contextmanager
def configured(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage that ran in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages += [
        stage
        for stage in map(status_store.lastStageAttempt, sorted(stage_ids))
        if stage.numCompleteTasks()
    ]


def collect_rows(df):
    return df.toArrow().to_pylist()


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that the rows match within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def group_rows_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def split_id(paper_id):
    base, _, version = paper_id.rpartition("v")
    return base, int(version)


def paper_id(entry):
    return entry["entry_id"].split("/abs/", 1)[1]


def latest(entries):
    return {
        key: max(rows, key=lambda e: (e["updated"], e["harvested_at"]))
        for key, rows in group_rows_by(entries, paper_id).items()
    }


def current(entries):
    versions = group_rows_by(latest(entries).items(), lambda item: split_id(item[0])[0])
    return dict(
        max(items, key=lambda item: split_id(item[0])[1]) for items in versions.values()
    )


def build_search_text(entry):
    return f"{entry['title'] or ''} {entry['summary'] or ''}"


def get_unit_vectors(rows, key):
    """Return the valid embeddings by key, L2-normalized."""
    vectors = {row[key]: np.array(row["embedding"] or [], float) for row in rows}
    return {
        k: v / np.linalg.norm(v)
        for k, v in vectors.items()
        if len(v) == 64 and np.isfinite(v).all() and v.any()
    }


def check_ranking_and_get_recall(
    rows, exact_scores, query="query_id", document="chunk_id", k=10
):
    """Validate scores and ranks against ``exact_scores[query][document]`` and return recall@k."""
    n_correct = 0
    for key, hits in group_rows_by(rows, query).items():
        hits.sort(key=lambda hit: (-round(hit["score"], 6), hit[document]))
        assert [hit["rank"] for hit in hits] == list(range(1, len(hits) + 1))
        assert len({hit[document] for hit in hits}) == len(hits) <= k
        assert all(
            _is_close(hit["score"], exact_scores[key][hit[document]]) for hit in hits
        )
        cutoff_score = min(sorted(exact_scores[key].values(), reverse=True)[:k])
        n_correct += sum(hit["score"] >= cutoff_score - 1e-6 for hit in hits)
    n_expected = sum(min(k, len(scores)) for scores in exact_scores.values())
    return n_correct / n_expected if n_expected else 1.0


def _type_name(kind):
    if pa.types.is_list(kind):
        return [_type_name(kind.value_type)]
    return "timestamp" if pa.types.is_timestamp(kind) else str(kind)


def _sort_key(row):
    return [str(value) for _, value in sorted(row.items()) if not _has_floats(value)]


def _has_floats(value):
    return (
        isinstance(value, float)
        or isinstance(value, list)
        and any(map(_has_floats, value))
    )


def _is_close(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[name], right[name]) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
