"""Atomic overwrite and upsert on plain Parquet.

Spark's built-in overwrite deletes before it writes, and Parquet has no MERGE. Each write therefore
goes to a new directory and is committed by a versioned JSON manifest listing the table's files. A
failure before the commit leaves the table unchanged. Concurrent writers are not supported.

Upserts are copy-on-write and rewrite only files with matching keys, so reads are always plain scans.
"""

import json
from bisect import bisect_left
from collections.abc import Container, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from math import ceil
from posixpath import basename, dirname
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.folders import Folder
from tillhouse.operators import excluding, matching, materialize, scratch_scope
from tillhouse.warehouse import catalog

# Upserts produce small files, which are compacted once their count exceeds this threshold.
MAX_SMALL_FILES = 24
SMALL_FILE_BYTES = 8 * 2**20

_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 2 * 2**20,
}


@dataclass(frozen=True)
class Version:
    """A table snapshot listing its data files and their sizes. Empty `columns` means the table doesn't exist."""

    number: int = 0
    drops: int = 0
    columns: str = ""
    files: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def exchanging(self, removed: Container[str], added: dict[str, int]) -> "Version":
        return replace(
            self,
            files={
                path: size for path, size in self.files.items() if path not in removed
            }
            | added,
        )


class StoredTable:
    """A versioned Parquet table stored in `folder` and registered in the catalog as `name`.

    Writes accept commit metadata as `notes`, such as the last load or batch applied. It is committed
    atomically with the data, so a restarted job knows exactly where to resume.

    Args:
        lookup_keys: Columns used to look up rows; required for upserts. Files have Bloom filters on
            those present in the table and contain runs sorted by the first. A table with lookup keys
            is always published as a view over its files, so writes never drop its catalog entry.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        lookup_keys: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.name = name
        self.folder = folder
        self._probed_by = lookup_keys
        self._versions = Folder(spark, f"{folder}/_versions")

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there are no commits."""

        def is_missing(version_number: int) -> bool:
            return not self._versions.has(f"{version_number}.json")

        # Version numbers are contiguous, so an exponential search finds the latest without a directory listing.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def exists(self) -> bool:
        return bool(self._current().columns)

    def note(self, name: str, default: Any = None) -> Any:
        return self._current().notes.get(name, default)

    def notes(self) -> dict[str, Any]:
        return self._current().notes

    def stream_checkpoint(self) -> str:
        """Return the checkpoint location for the stream that writes this table. Dropping the table resets it."""
        return f"{self.folder}/_stream-{self._current().drops}"

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        version = self._built()
        return self._read(version.columns, version.files)

    def rewritten_since(self, version_number: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows in files removed since the given version, and the rows in files added since."""
        previous = self._at(version_number)
        current = self._built()
        removed_rows = self._read(
            previous.columns or current.columns, previous.files.keys() - current.files
        )
        return removed_rows, self._read(
            current.columns, current.files.keys() - previous.files
        )

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table and its commit metadata, and return the stored rows."""
        schema_ddl = rows.schema.toNullable().toDDL()
        files = self._write(self._sorted(rows))
        self._commit(
            replace(self._current(), columns=schema_ddl, files=files, notes=notes)
        )
        return self._read(schema_ddl, files)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        remove: Column | None = None,
        **notes: Any,
    ) -> None:
        """Upsert `rows`, which must be unique on `keys`. Key comparison is null-safe.

        Rows for which `remove` is true delete their key from the table instead.
        """
        if not self._probed_by:
            raise ValueError(f"{self.name} takes no upserts")
        is_delete = F.lit(False) if remove is None else remove.eqNullSafe(True)
        version = self._current()
        if not version.columns:
            self.replace(rows.filter(~is_delete), **notes)
            return
        if rows.schema.toNullable().toDDL() != version.columns:
            raise ValueError(
                f"{self.name} has columns ({version.columns}), not ({rows.schema.toDDL()})"
            )
        with scratch_scope():
            changes = materialize(rows)
            row_count = changes.count()
            affected_files = self._files_holding(version, changes, keys, row_count)
            unchanged_rows = excluding(
                self._read(version.columns, affected_files), changes, keys, row_count
            )
            # Unchanged rows keep their stored order, so they are copied without being buffered for a sort.
            new_files = self._write(
                unchanged_rows.union(self._sorted(changes.filter(~is_delete)))
            )
        self._commit(
            replace(
                version.exchanging(affected_files, new_files),
                notes=version.notes | notes,
            )
        )
        self.compact(MAX_SMALL_FILES)

    def annotate(self, **notes: Any) -> None:
        """Make a metadata-only commit. The table need not exist."""
        version = self._current()
        self._commit(replace(version, notes=version.notes | notes))

    def compact(self, max_small_files: int = 1) -> None:
        """Compact small files if there are more than `max_small_files`."""
        version = self._current()
        files = {
            path: size
            for path, size in version.files.items()
            if size < SMALL_FILE_BYTES
        }
        if self._probed_by and len(files) > max_small_files:
            compacted = self._read(version.columns, files).coalesce(
                ceil(sum(files.values()) / (8 * SMALL_FILE_BYTES))
            )
            self._commit(
                version.exchanging(files, self._write(self._sorted(compacted)))
            )

    def drop(self) -> None:
        """Mark the table as dropped and remove it from the catalog. No files are deleted."""
        version = self._current()
        self._commit(Version(version.number, version.drops + 1))

    def publish(self) -> None:
        """Point the catalog at the current snapshot, for example after a restart without a metastore."""
        self._publish(self._current())

    def unused_paths(self) -> list[str]:
        """Return data paths left by superseded versions and incomplete writes, for a retention job to delete."""
        active_files = self._current().files
        data_dirs = {dirname(path) for path in active_files}
        unused = [
            name
            for name in Folder(self.spark, self.folder).names()
            if name not in data_dirs
        ]
        unused += [
            path
            for subdir in sorted(data_dirs)
            for path in self._files_of(subdir)
            if path not in active_files
        ]
        return [f"{self.folder}/{path}" for path in unused]

    def _at(self, number: int) -> Version:
        return (
            Version(**json.loads(self._versions.read_text(f"{number}.json")))
            if number
            else Version()
        )

    def _current(self) -> Version:
        return self._at(self.version())

    def _built(self) -> Version:
        version = self._current()
        if not version.columns:
            raise LookupError(f"{self.name} has not been built in {self.folder}")
        return version

    def _commit(self, snapshot: Version) -> None:
        version = replace(snapshot, number=snapshot.number + 1)
        self._versions.create_text(
            f"{version.number}.json", json.dumps(asdict(version))
        )
        self._publish(version)

    def _publish(self, version: Version) -> None:
        if not version.columns:
            catalog.drop(self.spark, self.name)
        elif self._probed_by:
            file_glob = f"{self.folder}/{{{','.join(version.files)}}}"
            catalog.publish_view(
                self.spark, self.name, f"SELECT * FROM parquet.`{file_glob}`"
            )
        else:
            (subdir,) = {dirname(path) for path in version.files}
            catalog.publish_table(
                self.spark,
                self.name,
                StructType.fromDDL(version.columns),
                f"{self.folder}/{subdir}",
            )

    def _files_holding(
        self, version: Version, rows: DataFrame, keys: Sequence[str], row_count: int
    ) -> set[str]:
        stored = self._read(version.columns, version.files).select(
            *keys, F.col("_metadata.file_name").alias("_file")
        )
        file_names = {
            name
            for (name,) in matching(stored, rows, keys, row_count)
            .select("_file")
            .distinct()
            .collect()
        }
        return {path for path in version.files if basename(path) in file_names}

    def _sorted(self, rows: DataFrame) -> DataFrame:
        sort_key = next(
            (column for column in self._probed_by if column in rows.columns), None
        )
        return rows.sortWithinPartitions(sort_key) if sort_key else rows

    def _write(self, rows: DataFrame) -> dict[str, int]:
        subdir = f"data-{uuid4().hex}"
        lookup_keys = [column for column in self._probed_by if column in rows.columns]
        options = {
            f"parquet.bloom.filter.enabled#{column}": True for column in lookup_keys
        }
        rows.write.options(**_BLOOM_FILTER_OPTIONS, **options).parquet(
            f"{self.folder}/{subdir}", compression="zstd"
        )
        return self._files_of(subdir)

    def _files_of(self, subdir: str) -> dict[str, int]:
        sizes = Folder(self.spark, f"{self.folder}/{subdir}").sizes()
        return {f"{subdir}/{name}": size for name, size in sizes.items()}

    def _read(self, schema_ddl: str, files: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema_ddl).parquet(
            *(f"{self.folder}/{path}" for path in sorted(files))
        )
