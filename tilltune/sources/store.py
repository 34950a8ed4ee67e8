"""Parquet tables that a job updates incrementally, with one atomic commit per batch.

Overwriting a Parquet folder in place destroys it if the job fails midway. Instead, a batch only adds
files, then publishes a small manifest that lists the current files of all the job's tables and records
the job's progress. Readers use the latest manifest. A store supports only one writer at a time.
"""

import json
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tilltune.operators.joins import semi_join, keyed_join, prefilter_by_range
from tilltune.sources.files import (
    ManagedFolder,
    exists,
    list_names,
    publish_text,
    read_text,
    get_folder_size,
)
from tilltune.sources.scratch import resolve_output_folder

# Number of writes in a table at which `accumulate` starts compacting them.
UNMERGED_WRITES = 8


class Revision:
    """A snapshot of a store's tables. Changes are not visible to readers until the store publishes them."""

    def __init__(self, spark: SparkSession, folder: str, manifest: dict):
        self._spark = spark
        self._folder = folder
        self.number: int = manifest.get("number", 0)
        self.progress: int | dict | None = manifest.get("progress")
        self.files: dict[str, list[str]] = manifest.get("files", {})
        self.schemas: dict[str, dict] = manifest.get("schemas", {})
        self.written: list[ManagedFolder] = []

    def __contains__(self, name: str) -> bool:
        return name in self.files

    def manifest(self) -> dict:
        """Return the metadata needed to reload this revision."""
        return {
            field: getattr(self, field)
            for field in ("number", "progress", "files", "schemas")
        }

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. If it does not exist, return an empty DataFrame with the schema of `like`, if given."""
        if name in self:
            return self._scan(name, self.files[name])
        if like is None:
            raise KeyError(f"{self._folder} has no table {name!r} yet")
        return like.limit(0)

    def lookup(
        self, name: str, keys_df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return the stored rows whose key is in `keys_df`, or an empty `keys_df` if the table does not exist."""
        if name not in self:
            return keys_df.limit(0)
        return semi_join(
            prefilter_by_range(self.read(name), keys_df, key_columns[0]),
            keys_df,
            key_columns,
        )

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return it, read back from storage."""
        self.files[name] = self._write(name, df)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the new rows, read back from storage."""
        new_files = self._write(name, df)
        self._swap(name, [], new_files)
        return self._scan(name, new_files)

    def accumulate(
        self,
        name: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append to a log table, or one that readers reduce with `merge_fn`, compacting small files as needed.

        Compaction finds the first write that is no larger than all later writes combined and merges it with
        them. Each merge thus doubles the size of a row's write, and small batches do not rewrite a large one.
        """
        write_dirs = sorted({dirname(file) for file in self.files.get(name, ())})
        if len(write_dirs) >= UNMERGED_WRITES:
            sizes = [
                get_folder_size(self._spark, f"{self._folder}/{name}/{write_dir}")
                for write_dir in write_dirs
            ]
            dirs_to_compact = next(
                (
                    write_dirs[i:]
                    for i, size in enumerate(sizes)
                    if size <= sum(sizes[i + 1 :])
                ),
                (),
            )
            if files := [
                file for file in self.files[name] if dirname(file) in dirs_to_compact
            ]:
                self._swap(
                    name, files, self._write(name, merge_fn(self._scan(name, files)))
                )
        return self.append(name, df)

    def remove(self, name: str, keys_df: DataFrame) -> None:
        """Delete the rows that match `keys_df`, which must be distinct, rewriting only the affected files."""
        if affected_files := self._files_holding(name, keys_df):
            retained_df = keyed_join(
                self._scan(name, affected_files), keys_df, keys_df.columns, "left_anti"
            )
            self._swap(name, affected_files, self._write(name, retained_df))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Upsert `df`, which must have one row per key, and return it as materialized before the merge.

        If given, `merge_fn` reduces the incoming rows and the matching stored rows to one row per key.
        Only the files that contain a matching row are rewritten.
        """
        new_files = self._write(name, df)
        source_df = self._scan(name, new_files)
        keys_df = source_df.select(*key_columns)
        if affected_files := self._files_holding(name, keys_df):
            target_df = self._scan(name, affected_files)
            retained_df, matched_df = (
                keyed_join(target_df, keys_df, key_columns, how)
                for how in ("left_anti", "left_semi")
            )
            merged_df = (
                merge_fn(matched_df.unionByName(source_df)) if merge_fn else source_df
            )
            new_files = self._write(name, retained_df.unionByName(merged_df))
        self._swap(name, affected_files, new_files)
        return source_df

    def _files_holding(self, name: str, keys_df: DataFrame) -> list[str]:
        if name not in self:
            return []
        file_keys_df = self.read(name).select(*keys_df.columns, "_metadata.file_name")
        matched_df = keyed_join(
            prefilter_by_range(file_keys_df, keys_df, keys_df.columns[0]),
            keys_df,
            keys_df.columns,
            "left_semi",
        )
        file_names = {
            row.file_name for row in matched_df.select("file_name").distinct().collect()
        }
        return [file for file in self.files[name] if basename(file) in file_names]

    def _swap(
        self, name: str, old_files: Sequence[str], new_files: Sequence[str]
    ) -> None:
        self.files[name] = sorted(
            set(self.files.get(name, ())).difference(old_files).union(new_files)
        )

    def _write(self, name: str, df: DataFrame) -> list[str]:
        folder = ManagedFolder(
            self._spark,
            f"{self._folder}/{name}",
            f"{self.number:08d}-{len(self.written):03d}",
        )
        self.written.append(folder)
        df.write.mode("append").parquet(folder.path)
        self.schemas[name] = df.schema.jsonValue()
        return [
            f"{folder.name}/{file}" for file in list_names(self._spark, folder.path)
        ]

    def _scan(self, name: str, files: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(self.schemas[name]))
        return reader.parquet(*(f"{self._folder}/{name}/{file}" for file in files))


class TableStore:
    """A versioned store for one job's tables, backed by a folder.

    The last `kept_revisions` revisions are retained for readers that started before a batch was published.
    Older data is deleted only if this instance wrote it; data from earlier runs is never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, kept_revisions: int = 100):
        self.spark = spark
        self.folder = folder
        self._published = max(
            map(int, list_names(spark, f"{folder}/manifests")), default=0
        )
        self._written: list[ManagedFolder] = []
        self._in_use: deque[set[str]] = deque(maxlen=max(kept_revisions, 1))

    def current(self) -> Revision:
        """Return the latest published revision, or an empty revision for a new store."""
        while exists(self.spark, self._manifest_path(self._published + 1)):
            self._published += 1
        manifest = (
            read_text(self.spark, self._manifest_path(self._published))
            if self._published
            else "{}"
        )
        return Revision(self.spark, self.folder, json.loads(manifest))

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest published revision."""
        return self.current().read(name)

    @contextmanager
    def revise(self) -> Iterator[Revision]:
        """Yield the next revision, and publish it if the block exits without an exception."""
        revision = self.current()
        revision.number += 1
        yield revision
        publish_text(
            self.spark,
            self._manifest_path(revision.number),
            json.dumps(revision.manifest()),
        )
        self._discard_unused(revision)

    def compact(self, name: str, *range_columns: str) -> None:
        """Compact a fragmented table into files range-partitioned by `range_columns`. Call this between runs."""
        with self.revise() as revision:
            revision.overwrite(
                name, revision.read(name).repartitionByRange(*range_columns)
            )

    def _manifest_path(self, revision_number: int) -> str:
        return f"{self.folder}/manifests/{revision_number:012d}"

    def _discard_unused(self, revision: Revision) -> None:
        self._in_use.append(
            {dirname(file) for files in revision.files.values() for file in files}
        )
        referenced_dirs = set().union(*self._in_use)
        written_folders = self._written + revision.written
        self._written = [
            folder for folder in written_folders if folder.name in referenced_dirs
        ]
        for folder in written_folders:
            if folder.name not in referenced_dirs:
                folder.discard()


def open_store(spark: SparkSession, folder: str | None = None) -> TableStore:
    """Open the store in `folder`, or by default a temporary store that lasts until the application exits."""
    return TableStore(spark, resolve_output_folder(spark, folder))
