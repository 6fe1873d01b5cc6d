"""Versioned Parquet tables under one root directory, updated by writing new files and then committing a manifest.

Overwriting a Parquet directory in place exposes partial data to readers and loses the table if the job fails. Instead,
each write goes to a new directory, and a small JSON manifest (pointer file) lists the directories in the table::

    <root>/<name>/data/<id>/             immutable data files written by Spark
    <root>/<name>/pointers/00000002.json the latest manifest defines the table

A manifest also stores ``progress`` metadata on the work it includes, such as a month or a streaming batch. Data and
progress are committed together, so a restarted job can skip completed work. Each table supports one writer at a time.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_extract, trunc
from pyspark.sql.types import StructType

from gridspill.errors import (
    ConcurrentWriteError,
    SchemaMismatchError,
    TableNotFoundError,
    UnknownWriteModeError,
)
from gridspill.functions.clock import utc_date
from gridspill.session import new_scratch_path
from gridspill.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

WRITE_MODES = ("replace", "append")

_UNPARTITIONED = "all"
_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

Progress = Mapping[str, Any]


class WriteResult(NamedTuple):
    """The number of rows written, and the table's total row count after the write."""

    written_rows: int
    stored_rows: int


class ExpiryResult(NamedTuple):
    """Superseded directories past retention: ``removed`` were deleted, ``left`` belong to earlier runs and remain."""

    removed: list[str]
    left: list[str]


@dataclass(frozen=True)
class _TableManifest:
    version: int = 0
    schema: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    @property
    def all_folders(self) -> set[str]:
        return {folder for folders in self.folders.values() for folder in folders}


def week_of(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week. Incrementally updated tables are partitioned by week."""
    return trunc(date_col, "week")


def utc_week(timestamp_col: Column | str = "timestamp") -> Column:
    """Return the Monday of a timestamp's UTC week, the partition key of the hourly tables."""
    return week_of(utc_date(timestamp_col))


def write_id() -> Column:
    """Extract the ID of the write that produced each row of a stored table from its file path."""
    return regexp_extract(
        "_metadata.file_path", r"/data/(\w+)/(?:week=[^/]+/)?[^/]+$", 1
    )


def collect_distinct_weeks(rows: DataFrame, week: Column) -> list[date]:
    """Collect the distinct weeks in ``rows``, oldest first. The result is bounded by date range, not data volume."""
    return sorted(row[0] for row in rows.select(week).distinct().collect())


class Warehouse:
    """Storage for tables, exports and models under ``root``, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            new_scratch_path(spark, "warehouse")
            if root is None
            else str(root).rstrip("/")
        )
        self._files = FileSystem(spark, self.root)
        self._own_folders: set[str] = set()

    def exists(self, name: str) -> bool:
        return self._pointer(name).version > 0

    def progress(self, name: str) -> dict[str, Any]:
        """Return the progress metadata committed since the table was last replaced."""
        return self._pointer(name).progress

    def weeks(self, name: str) -> list[date]:
        """List the partitions of a week-partitioned table."""
        return sorted(
            date.fromisoformat(week)
            for week in self._weekly(name, self._pointer(name)).folders
        )

    def parts_by_week(self, name: str) -> dict[date, int]:
        """Count the writes that make up each partition of a week-partitioned table."""
        folders = self._weekly(name, self._published(name)).folders
        return {date.fromisoformat(week): len(parts) for week, parts in folders.items()}

    def read(self, name: str, weeks: Iterable[date] | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally limited to ``weeks``. Later writes do not affect the result."""
        manifest = self._published(name)
        if weeks is None:
            return self._scan(name, manifest.schema, manifest.folders.values())
        folders = self._weekly(name, manifest).folders
        return self._scan(
            name,
            manifest.schema,
            [folders.get(str(week), []) for week in sorted(set(weeks))],
        )

    def write(
        self,
        name: str,
        rows: DataFrame,
        mode: str = "replace",
        week: Column | None = None,
    ) -> WriteResult:
        """Write ``rows`` in ``replace`` or ``append`` mode and return the written and total row counts."""
        if mode not in WRITE_MODES:
            raise UnknownWriteModeError(
                f"write mode must be one of {WRITE_MODES}, not {mode!r}"
            )
        previous_count = (
            self.read(name).count() if mode == "append" and self.exists(name) else 0
        )
        write_fn = self.append if mode == "append" else self.replace
        total_count = write_fn(name, rows, week).count()
        result = WriteResult(
            written_rows=total_count - previous_count, stored_rows=total_count
        )
        log.info("table %s: %d rows written, %d rows now stored", name, *result)
        return result

    def replace(
        self,
        name: str,
        rows: DataFrame,
        week: Column | None = None,
        progress: Progress | None = None,
    ) -> DataFrame:
        """Overwrite the table's data and schema with ``rows`` and return the stored table."""
        version = self._pointer(name).version
        folders = self._write_files(name, rows, week)
        self._publish(
            name, _TableManifest(version, rows.schema.json(), folders), progress
        )
        return self.read(name)

    def append(
        self,
        name: str,
        rows: DataFrame,
        week: Column | None = None,
        progress: Progress | None = None,
        before_publish: Callable[[], None] | None = None,
    ) -> DataFrame:
        """Append ``rows`` without deduplicating, creating the table if needed, and return the stored table.

        Columns are matched by name. ``before_publish`` runs once the files are written; if it raises, they are deleted.
        """
        manifest, rows = self._fit(name, rows)
        folders = dict(manifest.folders)
        for partition, new_folders in self._write_files(
            name, rows, week, before_publish
        ).items():
            folders[partition] = folders.get(partition, []) + new_folders
        self._publish(name, replace(manifest, folders=folders), progress)
        return self.read(name)

    def replace_weeks(
        self,
        name: str,
        rows: DataFrame,
        week: Column,
        weeks: Iterable[date],
        progress: Progress | None = None,
    ) -> None:
        """Overwrite only the partitions in ``weeks`` with ``rows``, dropping those that receive no rows."""
        manifest, rows = self._fit(name, rows)
        target_weeks = {str(week) for week in weeks}
        retained = {
            key: folders
            for key, folders in self._weekly(name, manifest).folders.items()
            if key not in target_weeks
        }
        written = self._write_files(name, rows, week)
        if unexpected_weeks := sorted(written.keys() - target_weeks):
            raise ValueError(
                f"rows for table '{name}' lie in weeks that are not being replaced: {unexpected_weeks}"
            )
        self._publish(name, replace(manifest, folders=retained | written), progress)

    def save(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write an artifact, such as a model or export, with ``write_fn`` and commit it as the latest version."""
        version = self._pointer(name).version
        folder = self._fill_new_folder(name, write_fn)
        self._publish(name, _TableManifest(version, folders={_UNPARTITIONED: [folder]}))
        return self._path(name, folder)

    def save_json(self, name: str, rows: DataFrame) -> DataFrame:
        """Save ``rows`` as JSON Lines for inspection and dashboards, and return the stored rows."""
        self.save(
            name,
            rows.write.options(
                ignoreNullFields=False,
                timeZone="UTC",
                timestampFormat=_JSON_TIMESTAMP_FORMAT,
            ).json,
        )
        return self.load_json(name, rows.schema)

    def load_json(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the rows last committed by ``save_json``, or return an empty DataFrame if nothing has been saved."""
        paths = [self.location(name)] if self.exists(name) else []
        return self.spark.read.schema(schema).json(
            paths, timestampFormat=_JSON_TIMESTAMP_FORMAT
        )

    def location(self, name: str) -> str:
        """Return the path of the directory last committed by ``save``."""
        return self._path(name, self._published(name).folders[_UNPARTITIONED][-1])

    def usage(self, name: str) -> tuple[int, int]:
        """Return the count and total size in bytes of a table's data files, including superseded ones."""
        self._published(name)
        files_df = self.spark.read.load(
            self._path(name, "data"), "binaryFile", recursiveFileLookup=True
        )
        file_count, total_bytes = files_df.agg(count("*"), F.sum("length")).first()
        return file_count, total_bytes or 0

    def superseded_folders(
        self, name: str, retention: timedelta = timedelta(0)
    ) -> list[str]:
        """List the directories not referenced by any version that was current during the ``retention`` period."""
        latest_manifest = self._published(name)
        cutoff = datetime.now(UTC) - retention
        referenced = latest_manifest.all_folders
        for version in range(latest_manifest.version, 1, -1):
            if (
                not retention
                or self._files.modified_at(self._pointer_path(name, version)) <= cutoff
            ):
                break
            referenced |= self._read_pointer(name, version - 1).all_folders

        superseded, referenced_parents = [], {
            folder.rpartition("/")[0] for folder in referenced
        }
        for write_folder in self._children(name, "data"):
            if write_folder in referenced_parents:
                superseded += [
                    week
                    for week in self._children(name, write_folder, "week=")
                    if week not in referenced
                ]
            elif write_folder not in referenced:
                superseded.append(write_folder)
        return [self._path(name, folder) for folder in superseded]

    def expire(self, name: str, retention: timedelta) -> ExpiryResult:
        """Delete the ``superseded_folders`` written by this instance and report the rest.

        Nothing is deleted just because it is under ``root``. Cleaning up data from earlier runs is left to the
        storage owner.
        """
        result = ExpiryResult([], [])
        for folder in self.superseded_folders(name, retention):
            if {folder, folder.rpartition("/")[0]} & self._own_folders:
                self._files.delete(folder)
                result.removed.append(folder)
            else:
                result.left.append(folder)
        return result

    def _fit(self, name: str, rows: DataFrame) -> tuple[_TableManifest, DataFrame]:
        """Validate ``rows`` against the table schema and return the manifest and the rows in table column order."""
        manifest = self._pointer(name)
        if manifest.schema is None:
            return replace(manifest, schema=rows.schema.json()), rows
        expected = {
            column.name: column.dataType.simpleString()
            for column in _parse_schema(manifest.schema)
        }
        if sorted(rows.dtypes) != sorted(expected.items()):
            raise SchemaMismatchError(
                f"table '{name}' has columns {expected}, but the rows have {dict(rows.dtypes)}"
            )
        return manifest, rows.select(*expected)

    def _write_files(
        self,
        name: str,
        rows: DataFrame,
        week: Column | None,
        after_write: Callable[[], None] | None = None,
    ) -> dict[str, list[str]]:
        def write_parquet(path: str) -> None:
            if week is None:
                rows.write.parquet(path)
            else:
                # Rebalancing writes a small partition as one file and splits a large one across tasks.
                rows.withColumn("week", week).hint(
                    "rebalance", "week"
                ).write.partitionBy("week").parquet(path)
            if after_write is not None:
                after_write()

        folder = self._fill_new_folder(name, write_parquet)
        if week is None:
            return {_UNPARTITIONED: [folder]}
        return {
            child.rpartition("=")[2]: [child]
            for child in self._children(name, folder, "week=")
        }

    def _fill_new_folder(self, name: str, write_fn: Callable[[str], None]) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        try:
            write_fn(self._path(name, folder))
        except Exception:
            self._files.delete(self._path(name, folder))
            raise
        self._own_folders.add(self._path(name, folder))
        return folder

    def _publish(
        self, name: str, manifest: _TableManifest, progress: Progress | None = None
    ) -> None:
        manifest = replace(
            manifest,
            version=manifest.version + 1,
            progress={**manifest.progress, **(progress or {})},
        )
        temp_path = self._path(name, f"pointers/_{uuid.uuid4().hex}.draft")
        self._files.write_text(temp_path, json.dumps(asdict(manifest)))
        if not self._files.rename_if_absent(
            temp_path, self._pointer_path(name, manifest.version)
        ):
            raise ConcurrentWriteError(
                f"another job has published version {manifest.version} of '{name}'"
            )

    def _scan(
        self, name: str, schema_json: str, folder_groups: Iterable[list[str]]
    ) -> DataFrame:
        paths = [
            self._path(name, folder) for group in folder_groups for folder in group
        ]
        return self.spark.read.schema(_parse_schema(schema_json)).parquet(*paths)

    def _pointer(self, name: str) -> _TableManifest:
        """Return the latest manifest. Versions are contiguous, so a binary search avoids listing them all."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._pointer_path(name, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            self._read_pointer(name, latest_version)
            if latest_version
            else _TableManifest()
        )

    def _read_pointer(self, name: str, version: int) -> _TableManifest:
        return _TableManifest(
            **json.loads(self._files.read_text(self._pointer_path(name, version)))
        )

    def _pointer_path(self, name: str, version: int) -> str:
        return self._path(name, f"pointers/{version:08d}.json")

    def _published(self, name: str) -> _TableManifest:
        manifest = self._pointer(name)
        if manifest.version == 0:
            raise TableNotFoundError(f"'{name}' does not exist in {self.root}")
        return manifest

    @staticmethod
    def _weekly(name: str, manifest: _TableManifest) -> _TableManifest:
        if _UNPARTITIONED in manifest.folders:
            raise SchemaMismatchError(f"table '{name}' is not laid out by week")
        return manifest

    def _children(self, name: str, folder: str, prefix: str = "") -> list[str]:
        children = self._files.names(self._path(name, folder))
        return [f"{folder}/{child}" for child in children if child.startswith(prefix)]

    def _path(self, name: str, relative_path: str) -> str:
        return f"{self.root}/{name}/{relative_path}"


def _parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))
