import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paperloom.sources.storage import get_shared_root, staging
from paperloom.sources.store import FAN_IN, Store, TableSpec

TABLES = {
    "totals": TableSpec(merge=lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))),
    "items": TableSpec(removed_by="key", partition_by=("odd",)),
}


def test_compaction_preserves_merges_and_deletes(spark, out):
    store = Store(spark, out, TABLES)
    expected = {}
    n_commits = 2 * FAN_IN + 2
    for version in range(n_commits):
        upserted_key = version % 11
        deleted_key = version * 7 % 11
        with store.commit() as commit:
            commit.remove(
                spark.sql(
                    f"SELECT explode(array({upserted_key}, {deleted_key})) AS key"
                )
            )
            commit.write(
                "items",
                spark.sql(
                    f"SELECT {upserted_key} AS key, {version} AS version, {version % 2} AS odd"
                ),
            )
            commit.write("totals", spark.sql(f"SELECT {version % 2} AS key, 1 AS n"))
        expected.pop(deleted_key, None)
        expected[upserted_key] = version
        if version % FAN_IN in (1, FAN_IN - 1):
            assert sorted(
                store.read("items").select("key", "version").collect()
            ) == sorted(expected.items())

    reopened = Store(spark, out, TABLES)
    assert dict(reopened.read("totals").collect()) == {
        0: n_commits / 2,
        1: n_commits / 2,
    }
    assert reopened.read("totals", only=spark.sql("SELECT 1 AS key")).count() == 1
    unused_folders = reopened.unused_folders()
    assert len(unused_folders) == 2 * FAN_IN
    assert not any(
        folder in path
        for folder in unused_folders
        for path in reopened.read("items").inputFiles()
    )


def test_interrupted_commit_is_not_visible(spark, out):
    store = Store(spark, out)
    with store.commit() as commit:
        commit.write("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.commit(replace=True) as commit:
        commit.write("numbers", spark.range(50))
        raise InterruptedError
    assert (store.version, store.read("numbers").count()) == (0, 2)
    with store.commit(replace=True) as commit:
        commit.write("numbers", spark.range(3))
    assert (store.version, store.read("numbers").count()) == (1, 3)


def test_second_concurrent_commit_fails(spark, out):
    with pytest.raises(RuntimeError, match="Another writer"), Store(
        spark, out
    ).commit():
        with Store(spark, out).commit() as commit:
            commit.write("numbers", spark.range(1))
    assert Store(spark, out).read("numbers").count() == 1


def test_store_resolves_latest_version(spark, out):
    for version in (7, 999, 1000, 12_345):
        with Store(spark, out).commit(version):
            pass
        assert Store(spark, out).version == version


def test_reading_missing_table_uses_default_schema_or_raises(spark, out):
    assert Store(spark, out).read("missing", default="key int").columns == ["key"]
    with pytest.raises(FileNotFoundError):
        Store(spark, out).read("missing")


def test_staging_writes_under_shared_root_and_cleans_up_on_exit(spark):
    with staging(spark) as stage:
        path = stage(spark.range(1)).inputFiles()[0].removeprefix("file://")
        assert os.path.exists(path) and path.startswith(
            get_shared_root(spark).removeprefix("file:")
        )
    assert not os.path.exists(path)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/a/"}
            )
        )
        == "hdfs:/a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
