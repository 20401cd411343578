"""A versioned store of Parquet tables with atomic multi-table commits.

Spark cannot overwrite a table it is reading or run two writes in one transaction. Jobs therefore
write only to new folders, then commit a small manifest that lists each table's current folders.
Readers use the latest manifest, so they never see uncommitted output::

    <root>/_versions/0000000007.json
    <root>/journals/<unique id>/part-*.parquet

Tables maintained by a stream have one folder per partition, so that each micro-batch reads and
replaces only the affected partitions.

Nothing is overwritten or deleted. A table that no job has published yet is read from
``<inputs>/<name>.parquet``, so any folder of Parquet tables can be opened as a store.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import groupby
from pathlib import PurePosixPath
from typing import TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from masthead import partitions, scratch
from masthead.errors import ConcurrentChange, MastheadError, MissingTable
from masthead.operators import merge
from masthead.operators.frames import empty_dataframe, union_all
from masthead.schemas import DERIVED_TABLES, TABLES
from masthead.session import configure
from masthead.sources import named_tables
from masthead.sources.files import FileSystem

log = logging.getLogger(__name__)

_INPUT_SUFFIX = ".parquet"


class TableFiles(TypedDict):
    """A table's data folders. ``buckets`` is 0 unless each folder is a partition."""

    folders: list[str]
    buckets: int


@dataclass(frozen=True)
class Manifest:
    """Metadata for one store version. ``forked_from`` holds a branch's initial tables."""

    inputs: str
    version: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    forked_from: Mapping[str, TableFiles] = field(default_factory=dict)
    marks: Mapping[str, str] = field(default_factory=dict)


class TableStore:
    """A consistent snapshot of the tables under ``root``.

    The snapshot advances only when this instance commits. Use ``reopened`` to get the latest one.

    Args:
        spark: The session used for reads and writes.
        root: Folder of the published tables, on any file system that Spark can access.
        inputs: Folder of ``<name>.parquet`` tables, the fallback for unpublished tables. Defaults
            to the folder used by the last commit, or else to ``root``.
        name_prefix: Prefix for table names registered in the Spark catalog. It may include a
            database, as in ``"serials."``.
        after_write: Called with a table's name after its files are written, before the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inputs: str | None = None,
        *,
        name_prefix: str = "",
        after_write: Callable[[str], None] | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.name_prefix = name_prefix
        self.after_write = after_write
        self._files = FileSystem(spark, root)
        self.root = self._files.qualify(root)
        self._inputs = inputs and FileSystem(spark, inputs).qualify(inputs)
        self._is_trial = False
        latest_path = self._files.last_match(f"{self.root}/_versions/*.json")
        # Shared by all snapshots of this store as the starting point for finding newer versions.
        self._seen = {
            "version": int(PurePosixPath(latest_path).stem) if latest_path else 0
        }
        self.manifest = self._newest_manifest()

    @classmethod
    def for_trial(cls, spark: SparkSession, location: str) -> TableStore:
        """Open a scratch branch of the tables at ``location`` for a dry run."""
        store = cls(spark, location, name_prefix=f"trial_{uuid.uuid4().hex[:8]}_")
        store._is_trial = True
        return store.branch()

    def reopened(self) -> TableStore:
        """Return a new snapshot of this store at its latest version."""
        store = copy.copy(self)
        store.manifest = self._newest_manifest()
        return store

    def branch(self, root: str | None = None) -> TableStore:
        """Create a branch at ``root`` or in scratch space, or resume the existing one there."""
        root = root or scratch.new_folder(self.spark, "branch")
        base_manifest = Manifest(
            self.manifest.inputs, 0, self.manifest.tables, self.manifest.tables
        )
        _create_manifest(FileSystem(self.spark, root), root, base_manifest)
        settings = {"name_prefix": self.name_prefix, "after_write": self.after_write}
        branch = TableStore(self.spark, root, **settings)
        branch._is_trial = self._is_trial
        return branch

    def mark(self, name: str) -> str | None:
        """Return the progress marker committed under ``name``, if any."""
        return self.manifest.marks.get(name)

    def has(self, name: str) -> bool:
        """Return whether a table or export is available to read."""
        if name in self.manifest.tables or name in DERIVED_TABLES:
            return True
        path = self._input_path(name)
        return FileSystem(self.spark, path).exists(path)

    def require(self, *names: str) -> None:
        """Raise ``MissingTable`` if any of the named tables is unavailable."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingTable(
                f"no table {', '.join(missing)} in {self.manifest.inputs}"
            )

    def files(self, name: str) -> TableFiles:
        """Return the folders and bucket count of a table or export."""
        if name in self.manifest.tables:
            return self.manifest.tables[name]
        self.require(name)
        folders = [] if name in DERIVED_TABLES else [self._input_path(name)]
        return TableFiles(folders=folders, buckets=0)

    def folder(self, name: str) -> str:
        """Return the folder of a table or export, or a glob pattern for its partition folders."""
        files = self.files(name)
        if len(files["folders"]) == 1:
            return files["folders"][0]
        if not files["buckets"]:
            raise MastheadError(f"{name} is not stored as one folder; compact it first")
        return partitions.build_glob_pattern(files["folders"])

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read a table with its declared schema, optionally selecting only ``columns``."""
        df = _scan(self.spark, name, self.files(name)["folders"])
        return df.select(*columns) if columns else df

    def read_near(self, name: str, keys: DataFrame) -> DataFrame:
        """Read only the partitions that ``keys`` map to.

        ``keys`` must be stored or materialized and include the table's partition key column.
        Unpartitioned tables are read in full.
        """
        return _scan_partitions_for_keys(name, self.files(name), keys)

    def expose(self, name: str) -> None:
        """Register a table's current files in the Spark catalog. This is a no-op in a dry run."""
        if not self._is_trial:
            self._register(name)

    @contextmanager
    def exposed(self, name: str) -> Iterator[str]:
        """Register a table and yield its catalog name. It is dropped on exit only in a dry run."""
        try:
            yield self._register(name)
        finally:
            if self._is_trial:
                named_tables.unregister(self.spark, self.name_prefix + name)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes if the block exits without an error.

        Raises:
            ConcurrentChange: Another writer concurrently modified one of the same tables.
        """
        txn = Transaction(self)
        yield txn
        self._commit(txn.tables, txn.marks, expected=self.manifest.tables)

    def change_once(
        self, marker: str, value: str, apply: Callable[[Transaction], None]
    ) -> bool:
        """Run ``apply`` on the latest version and set ``marker``, unless it already has ``value``.

        On a write conflict, ``apply`` is retried on top of the other writer's commit. Its scratch
        files are deleted afterwards. Returns whether a transaction was committed.
        """
        while (snapshot := self.reopened()).mark(marker) != value:
            try:
                with scratch.scope(self.spark), snapshot.change() as txn:
                    apply(txn)
                    txn.set_mark(marker, value)
                return True
            except ConcurrentChange as conflict:
                log.info("%s; applying %s again", conflict, marker)
        return False

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table in its own transaction and return the written rows."""
        with self.change() as txn:
            return txn.replace(name, df)

    def partition(self, *names: str) -> None:
        """Partition the named tables if not already partitioned. Later writes keep the layout."""
        for name in names:
            if not self.reopened().files(name)["buckets"]:
                partition_table = partial(Transaction.lay_out, name=name)
                self.change_once(f"layout {name}", "partitioned", partition_table)

    def compact(self, name: str) -> None:
        """Rewrite a table as one folder or, if partitioned, repartition it for its current size."""
        with self.change() as txn:
            if self.files(name)["buckets"]:
                txn.lay_out(name)
            else:
                txn.replace(name, self.read(name))

    def adopt(
        self, branch: TableStore, names: Sequence[str], marks: Mapping[str, str]
    ) -> None:
        """Publish the tables in ``names`` that changed on ``branch``, without copying files."""
        head = branch.manifest.tables
        base = branch.manifest.forked_from
        changed_tables = {
            name: head[name] for name in names if head.get(name) != base.get(name)
        }
        self._commit(changed_tables, marks, expected=base)

    def superseded_folders(self) -> list[str]:
        """Return the store-managed folders that are referenced only by earlier versions.

        They are left in place for an operator to expire once those versions have no readers.
        """
        paths = self._files.matches(f"{self.root}/_versions/*.json")
        versions = [
            json.loads(self._files.read_text(path))["tables"].values() for path in paths
        ]
        used = [
            {folder for files in tables for folder in files["folders"]}
            for tables in versions
        ]
        superseded = set().union(*used[:-1]).difference(*used[-1:])
        managed = (
            folder for folder in superseded if folder.startswith(f"{self.root}/")
        )
        return sorted(
            folder for folder in managed if not folder.endswith(_INPUT_SUFFIX)
        )

    def _register(self, name: str) -> str:
        catalog_name = self.name_prefix + name
        named_tables.register(
            self.spark, catalog_name, self.folder(name), TABLES[name].columns
        )
        return catalog_name

    def _commit(
        self,
        tables: Mapping[str, TableFiles],
        marks: Mapping[str, str],
        expected: Mapping[str, TableFiles],
    ) -> None:
        while True:
            latest = self._newest_manifest()
            conflicts = [
                name for name in tables if latest.tables.get(name) != expected.get(name)
            ]
            if conflicts:
                raise ConcurrentChange(
                    f"another writer has changed {', '.join(conflicts)}"
                )
            manifest = replace(
                latest,
                version=latest.version + 1,
                tables={**latest.tables, **tables},
                marks={**latest.marks, **marks},
            )
            if _create_manifest(self._files, self.root, manifest):
                self.manifest = manifest
                log.info("published version %d of %s", manifest.version, self.root)
                return

    def _newest_manifest(self) -> Manifest:
        version = self._seen["version"]
        while self._files.exists(_manifest_path(self.root, version + 1)):
            version = self._seen["version"] = version + 1
        path = _manifest_path(self.root, version)
        fields = {"inputs": self.root}
        if self._files.exists(path):
            fields = json.loads(self._files.read_text(path))
        return Manifest(**{**fields, "inputs": self._inputs or fields["inputs"]})

    def _input_path(self, name: str) -> str:
        return f"{self.manifest.inputs}/{name}{_INPUT_SUFFIX}"


class Transaction:
    """A set of writes committed atomically. Use ``TableStore.change`` to open and commit one.

    Each write returns a DataFrame read back from the written files, to avoid recomputation
    downstream. Columns outside the declared schema, such as lineage metadata, are kept in the
    files and the returned DataFrame, but ``TableStore.read`` omits them.
    """

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.tables: dict[str, TableFiles] = {}
        self.marks: dict[str, str] = {}

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the entire contents of a table with ``df``."""
        if buckets := self.buckets(name):
            return self._write_partitions(name, df, buckets, others=[])
        folder, written_df = self._write(name, df, partition_by)
        self.tables[name] = TableFiles(folders=[folder], buckets=0)
        return written_df

    def replace_without(
        self, name: str, df: DataFrame, delete_condition: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Like ``replace``, but exclude rows that match ``delete_condition``.

        Returns the new table and all input rows. Deleted rows are written alongside the table, so
        both results come from a single pass over ``df``.
        """
        if self.buckets(name):
            full_df = scratch.materialize(df)
            return (
                self.replace(name, merge.delete_where(full_df, delete_condition)),
                full_df,
            )
        flagged_df = df.withColumn("deleted", delete_condition.eqNullSafe(True))
        folder, full_df = self._write(name, flagged_df, partition_by="deleted")
        FileSystem(self.store.spark, folder).make_folder(f"{folder}/deleted=false")
        self.tables[name] = TableFiles(folders=[f"{folder}/deleted=false"], buckets=0)
        return merge.delete_where(full_df, F.col("deleted")).drop("deleted"), full_df

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table."""
        files = self.files(name)
        if files["buckets"]:
            new_df = scratch.materialize(df)
            target_df = _scan_partitions_for_keys(name, files, new_df)
            self.replace_partitions(
                name, target_df.unionByName(new_df.select(*target_df.columns))
            )
            return new_df
        folder, written_df = self._write(name, df)
        self.tables[name] = TableFiles(folders=[*files["folders"], folder], buckets=0)
        return written_df

    def upsert(self, name: str, df: DataFrame) -> bool:
        """Upsert whole rows into a partitioned table by key. Return whether ``df`` had any rows.

        ``df`` must be stored or materialized. Only the affected partitions are read and rewritten.
        """
        affected_partitions = partitions.get_affected_partitions(
            df, name, self.buckets(name) or 1
        )
        if affected_partitions:
            folders = partitions.select_folders(
                self.files(name)["folders"], affected_partitions
            )
            target_df = _scan(df.sparkSession, name, folders)
            merged_df = merge.upsert(
                target_df, df.select(*target_df.columns), TABLES[name].key
            )
            self.replace_partitions(name, merged_df)
        return bool(affected_partitions)

    def replace_partitions(self, name: str, df: DataFrame) -> DataFrame:
        """Replace only the partitions that have rows in ``df`` (dynamic partition overwrite)."""
        files = self.files(name)
        if not files["buckets"]:
            raise ValueError(
                f"{name} is not partitioned; call TableStore.partition first"
            )
        return self._write_partitions(name, df, files["buckets"], files["folders"])

    def lay_out(
        self, name: str, df: DataFrame | None = None, buckets: int | None = None
    ) -> None:
        """Write a partitioned table, defaulting to its stored rows and a size-based bucket count."""
        df = self.store.read(name) if df is None else df
        self._write_partitions(
            name, df, buckets or partitions.choose_bucket_count(df), others=[]
        )

    def export(self, name: str, write: Callable[[str], None]) -> str:
        """Call ``write`` to populate a new folder that supersedes the previous ``name`` export."""
        folder = self._fill_folder(name, write)
        self.tables[name] = TableFiles(folders=[folder], buckets=0)
        return folder

    def export_partitions(
        self,
        name: str,
        write: Callable[[str], None],
        buckets: int,
        *,
        keep_others: bool,
    ) -> str:
        """Like ``export``, but ``write`` creates a subfolder for each partition to replace."""
        existing_folders = self.files(name)["folders"] if keep_others else []
        folder = self._fill_folder(name, write)
        self._set_partitions(name, folder, buckets, existing_folders)
        return folder

    def set_mark(self, name: str, value: str) -> None:
        """Set a progress marker to be committed with the tables."""
        self.marks[name] = value

    def files(self, name: str) -> TableFiles:
        """Return where a table or export will be stored once this transaction commits."""
        return self.tables.get(name) or self.store.files(name)

    def read(self, name: str, *, new_only: bool = False) -> DataFrame:
        """Read a table including uncommitted writes, or only its new folders if ``new_only``."""
        excluded = set(self.store.files(name)["folders"] if new_only else [])
        folders = [
            folder for folder in self.files(name)["folders"] if folder not in excluded
        ]
        return _scan(self.store.spark, name, folders)

    def buckets(self, name: str) -> int:
        """Return the bucket count of a table or export, or 0 if it is unpartitioned or missing."""
        is_published = name in self.tables or name in self.store.manifest.tables
        return self.files(name)["buckets"] if is_published else 0

    def _write_partitions(
        self, name: str, df: DataFrame, buckets: int, others: Sequence[str]
    ) -> DataFrame:
        column = partitions.PARTITION_COLUMN
        partitioned_df = df.withColumn(
            column, partitions.partition_id_expr(name, buckets)
        )
        folder, written_df = self._write(
            name, partitioned_df.hint("rebalance", column), column
        )
        self._set_partitions(name, folder, buckets, others)
        return written_df.drop(column)

    def _set_partitions(
        self, name: str, folder: str, buckets: int, others: Sequence[str]
    ) -> None:
        new_folders = FileSystem(self.store.spark, folder).matches(
            f"{folder}/{partitions.PARTITION_COLUMN}=*"
        )
        folders = partitions.merge_folders(others, new_folders)
        self.tables[name] = TableFiles(folders=folders or [folder], buckets=buckets)

    def _fill_folder(self, name: str, write: Callable[[str], None]) -> str:
        folder = f"{self.store.root}/{name}/{uuid.uuid4().hex}"
        write(folder)
        log.info("wrote %s to %s", name, folder)
        if self.store.after_write:
            self.store.after_write(name)
        return folder

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> tuple[str, DataFrame]:
        expected_schema = StructType.fromDDL(TABLES[name].columns)
        missing = {(c.name, c.dataType.simpleString()) for c in expected_schema} - set(
            df.dtypes
        )
        if missing:
            raise ValueError(f"rows for {name} lack the columns {sorted(missing)}")
        folder = self._fill_folder(
            name, partial(df.write.parquet, partitionBy=partition_by)
        )
        return folder, self.store.spark.read.schema(df.schema).parquet(folder)


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/_versions/{version:010d}.json"


def _create_manifest(fs: FileSystem, root: str, manifest: Manifest) -> bool:
    path = _manifest_path(root, manifest.version)
    return fs.create_text(path, json.dumps(asdict(manifest), indent=1))


def _scan_partitions_for_keys(
    name: str, files: TableFiles, keys: DataFrame
) -> DataFrame:
    folders = files["folders"]
    if files["buckets"]:
        folders = partitions.select_folders(
            folders, partitions.get_affected_partitions(keys, name, files["buckets"])
        )
    return _scan(keys.sparkSession, name, folders)


def _scan(spark: SparkSession, name: str, folders: Sequence[str]) -> DataFrame:
    schema = TABLES[name].columns
    if not folders:
        return empty_dataframe(spark, schema)
    # Inputs may be partitioned, and Spark cannot scan those together with unpartitioned folders.
    groups = groupby(folders, key=lambda folder: folder.endswith(_INPUT_SUFFIX))
    return union_all(spark.read.schema(schema).parquet(*group) for _, group in groups)
