"""Parquet tables with atomic multi-table commits, for upserts, index updates and streaming sinks.

Plain Parquet cannot be updated in place, so each commit writes only its changes to a new folder
and then publishes a small manifest listing the active folders, which are merged on read. The cost
of a commit is proportional to its changes, and partial commits are never visible.

A store supports one writer at a time. It never deletes files; see ``Store.unused_folders``.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperloom.sources.storage import (
    empty_table,
    resolve_hadoop_path,
    read_file,
    save,
    save_split,
    table_path,
    write_file,
)

# Number of same-level folders that are compacted into one folder at the next level.
FAN_IN = 8

_REMOVED = "removed"
_MAX_LITERAL_KEYS = 1000


@dataclass(frozen=True)
class TableSpec:
    """Storage configuration for one table in a store.

    merge: merges rows with the same key into one. Must be commutative and associative across commits.
    removed_by: the key column that ``Commit.remove`` matches to delete rows.
    arrange, partition_by: control the file layout.
    """

    merge: Callable[[DataFrame], DataFrame] | None = None
    removed_by: str | None = None
    arrange: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()


@dataclass
class _Folder:
    name: str
    level: int = 0
    tables: list[str] = field(default_factory=list)


@dataclass
class _Manifest:
    version: int = -1
    folders: list[_Folder] = field(default_factory=list)
    schemas: dict[str, dict] = field(default_factory=dict)


class Commit:
    """The pending changes for one store version."""

    def __init__(self, store: "Store", manifest: _Manifest, level: int = 0):
        self._store, self._manifest = store, manifest
        self.folder = _Folder(f"v{manifest.version:08d}-{uuid.uuid4().hex[:8]}", level)
        self._path = f"{store.path}/{self.folder.name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a table and return them as written. Call at most once per table per commit."""
        spec = self._store.tables.get(name, TableSpec())
        for transform in (spec.merge, spec.arrange):
            df = transform(df) if transform else df
        return self._record(
            name, save(df, table_path(self._path, name), spec.partition_by)
        )

    def write_split(
        self, df: DataFrame, condition: str, true_table: str, false_table: str
    ) -> list[DataFrame]:
        """Append to two tables in one pass, like ``save_split``. Must be the commit's first write."""
        splits = save_split(df, condition, self._path, true_table, false_table)
        return list(map(self._record, (true_table, false_table), splits))

    def remove(self, keys: DataFrame) -> DataFrame:
        """Write tombstones that delete matching rows from earlier commits, and return the distinct keys."""
        return self.write(_REMOVED, keys.distinct())

    def _record(self, name: str, written: DataFrame) -> DataFrame:
        self.folder.tables.append(name)
        self._manifest.schemas[name] = written.schema.jsonValue()
        self._store._last_scans[name] = [self.folder.name], written
        return written


class Store:
    """A set of versioned tables under ``path``. Tables without a spec in ``tables`` are append-only.

    Disable ``compact`` when commits are few and too large to be worth rewriting.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, TableSpec] | None = None,
        compact: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.tables = dict(tables or {})
        self.compact = compact
        # Folders are immutable, so a table's file listing is cached until its set of folders changes.
        self._last_scans: dict[str, tuple[list[str], DataFrame]] = {}

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there are no commits."""
        return self._load().version

    def read(
        self,
        name: str,
        only: DataFrame | None = None,
        default: StructType | str | None = None,
    ) -> DataFrame:
        """Read the table as of the latest commit.

        only: a single-column DataFrame of distinct keys used to filter rows before merging.
        default: the schema of the empty result for a table that was never written.
        """
        manifest = self._load()
        if any(name in folder.tables for folder in manifest.folders):
            df = self._scan(name, manifest.folders, manifest)
        elif default is not None:
            return empty_table(self.spark, default)
        else:
            raise FileNotFoundError(
                f"No table {name!r} has been committed to {self.path}"
            )
        if only is not None:
            df = _push_down_key_filter(df, only)
        merge = self.tables.get(name, TableSpec()).merge
        is_merged = sum(name in folder.tables for folder in manifest.folders) == 1
        return df if is_merged or not merge else merge(df)

    @contextmanager
    def commit(
        self, version: int | None = None, replace: bool = False
    ) -> Iterator[Commit]:
        """Atomically publish the block's writes, or nothing if it fails. ``replace`` drops all earlier rows."""
        manifest = self._load()
        if version is not None and version <= manifest.version:
            raise ValueError(f"{self.path} is already at version {manifest.version}")
        manifest.version = manifest.version + 1 if version is None else version
        commit = Commit(self, manifest)
        yield commit
        manifest.folders = (
            [commit.folder] if replace else [*manifest.folders, commit.folder]
        )
        if self.compact:
            self._compact(manifest)
        self._publish(manifest)

    def unused_folders(self) -> list[str]:
        """List folders from aborted, replaced or compacted commits, safe to delete while no job uses the store."""
        active_names = {folder.name for folder in self._load().folders}
        file_system, pattern = resolve_hadoop_path(self.spark, f"{self.path}/v[0-9]*-*")
        names = (
            status.getPath().getName()
            for status in file_system.globStatus(pattern) or ()
        )
        return [f"{self.path}/{name}" for name in names if name not in active_names]

    def _scan(
        self, name: str, folders: list[_Folder], manifest: _Manifest
    ) -> DataFrame:
        """Read the table from ``folders``, excluding rows deleted by a tombstone in a later folder."""
        spec = self.tables.get(name, TableSpec())
        delete_key = (
            spec.removed_by
            if any(_REMOVED in folder.tables for folder in folders[1:])
            else None
        )
        if not delete_key and not spec.partition_by:
            return self._files(
                name, [folder for folder in folders if name in folder.tables], manifest
            )

        def read_with_commit_age(table_name: str) -> DataFrame:
            scans = [
                self._files(table_name, [folder], manifest).withColumn(
                    "_age", F.lit(age)
                )
                for age, folder in enumerate(reversed(folders))
                if table_name in folder.tables
            ]
            return reduce(DataFrame.unionByName, scans)

        df = read_with_commit_age(name)
        if delete_key:
            tombstones = read_with_commit_age(_REMOVED).toDF("_key", "_removal_age")
            df = df.join(
                tombstones,
                F.expr(f"{delete_key} = _key AND _age > _removal_age"),
                "left_anti",
            )
        return df.drop("_age")

    def _files(
        self, name: str, folders: list[_Folder], manifest: _Manifest
    ) -> DataFrame:
        folder_names = [folder.name for folder in folders]
        cached_folder_names, scan = self._last_scans.get(name, (None, None))
        if cached_folder_names != folder_names:
            reader = self.spark.read.schema(StructType.fromJson(manifest.schemas[name]))
            scan = reader.parquet(
                *(table_path(f"{self.path}/{folder}", name) for folder in folder_names)
            )
            self._last_scans[name] = folder_names, scan
        return scan

    def _compact(self, manifest: _Manifest) -> None:
        """Run tiered compaction, keeping active folders and write amplification logarithmic in the commit count."""
        while (
            len(tail := manifest.folders[-FAN_IN:]) == FAN_IN
            and tail[0].level == tail[-1].level
        ):
            older_folders = manifest.folders[:-FAN_IN]
            compaction = Commit(self, manifest, tail[0].level + 1)
            for name in sorted({name for folder in tail for name in folder.tables}):
                if older_folders or name != _REMOVED:
                    compaction.write(name, self._scan(name, tail, manifest))
            manifest.folders = [*older_folders, compaction.folder]

    def _load(self) -> _Manifest:
        file_system, pattern = resolve_hadoop_path(
            self.spark, f"{self.path}/_manifests/*"
        )
        for shard_dir in reversed(list(file_system.globStatus(pattern) or ())):
            if manifest_files := file_system.globStatus(
                shard_dir.getPath().suffix("/*.json")
            ):
                payload = json.loads(
                    read_file(
                        self.spark,
                        manifest_files[len(manifest_files) - 1].getPath().toString(),
                    )
                )
                return _Manifest(
                    payload["version"],
                    [_Folder(**folder) for folder in payload["folders"]],
                    payload["schemas"],
                )
        return _Manifest()

    def _publish(self, manifest: _Manifest) -> None:
        # Shard manifests into directories of 1,000 so that finding the latest does not list a stream's full history.
        shard_dir = f"{self.path}/_manifests/{manifest.version // 1000:09d}"
        file_system, temp_path = resolve_hadoop_path(
            self.spark, f"{shard_dir}/{uuid.uuid4().hex}.draft"
        )
        _, final_path = resolve_hadoop_path(
            self.spark, f"{shard_dir}/{manifest.version:012d}.json"
        )
        write_file(
            self.spark, temp_path.toString(), json.dumps(asdict(manifest)).encode()
        )
        if file_system.exists(final_path) or not file_system.rename(
            temp_path, final_path
        ):
            raise RuntimeError(
                f"Another writer has committed version {manifest.version} of {self.path}"
            )


def _push_down_key_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter by key. Small key sets use IN for Parquet data skipping on key-sorted tables; others use a semi join."""
    (key_col,) = keys.columns
    key_values = [row[key_col] for row in keys.take(_MAX_LITERAL_KEYS + 1)]
    return (
        df.filter(F.col(key_col).isin(key_values))
        if len(key_values) <= _MAX_LITERAL_KEYS
        else df.join(keys, key_col, "left_semi")
    )
