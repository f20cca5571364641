"""Versioned Parquet tables with atomic multi-table commits.

Spark writes every change to new directories. A numbered manifest then lists the directories that
make up each table, and readers use the latest version::

    <root>/<table>/<write id>/period=2025-07-18/part-....parquet
    <root>/_versions/0000000042/manifest.json

Files are never overwritten. An interrupted run commits no manifest, so the tables are unchanged.
Partitions that a run does not modify are referenced by path instead of being copied.
"""

import json
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.times import DAY
from gaugehouse.session import apply_required_settings, literal_frame, run_concurrently
from gaugehouse.sources.activity import get_session_state
from gaugehouse.sources.files import Location
from gaugehouse.sources.periods import period_bounds, write_partitioned
from gaugehouse.tables import Table

_MANIFEST = "manifest.json"


class ConcurrentCommitError(RuntimeError):
    """Raised when another job commits first. Reopen the store and retry."""


class Part(NamedTuple):
    """A file or directory of a table, with inclusive date bounds for its rows."""

    path: str
    first_day: date = date.min
    last_day: date = date.max

    @property
    def is_filed(self) -> bool:
        return self != Part(self.path)

    def holds_any(self, days: Iterable[date]) -> bool:
        return any(self.first_day <= day <= self.last_day for day in days)


def table_like(name: str, df: DataFrame) -> Table:
    """Build a table definition for a job's output from the DataFrame's schema."""
    return Table(name, ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes))


class Tables(ABC):
    """A fixed set of Parquet tables, read with their declared schemas."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def parts(self, table: Table) -> list[Part]:
        """Return the files and directories that make up the table."""

    def read(self, table: Table) -> DataFrame:
        return self.read_parts(table, self.parts(table))

    def read_days(
        self, table: Table, first: date = date.min, last: date = date.max
    ) -> DataFrame:
        """Read days ``first`` to ``last`` inclusive, pruning partitions before listing files."""

        def start_of_day(day: date) -> Column:
            return F.lit(day if table.is_dated else datetime.combine(day, time(), UTC))

        parts = [
            p for p in self.parts(table) if p.first_day <= last and p.last_day >= first
        ]
        df = self.read_parts(table, parts)
        time_col = F.col(table.time_column)
        if first > date.min:
            df = df.filter(time_col >= start_of_day(first))
        if last < date.max:
            df = df.filter(time_col < start_of_day(last + DAY))
        return df

    def read_parts(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return literal_frame(self.spark, [], table.schema)
        df = self.spark.read.schema(table.schema).parquet(
            *(part.path for part in parts)
        )
        return df.drop("period")


class Folder(Tables):
    """An unversioned directory that stores each table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = str(Location(spark, root))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def parts(self, table: Table) -> list[Part]:
        return [Part(self.path(table))]


class Store(Tables):
    """A snapshot of the tables under ``root`` at a given version, by default the latest."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        super().__init__(spark)
        self.root = str(Location(spark, root))
        self.version = self._newest_version() if version is None else version
        self.listed = self._read_manifest() if self.version else {}

    def has(self, table: Table) -> bool:
        return table.name in self.listed

    def parts(self, table: Table) -> list[Part]:
        return self.listed.get(table.name, [])

    def draft(self) -> "Draft":
        """Start a transaction for the next version."""
        return Draft(self)

    def replace(self, contents: dict[Table, DataFrame]) -> "Store":
        """Replace the contents of the given tables in a single commit."""
        draft = self.draft()
        run_concurrently(
            self.spark, *(partial(draft.write, *entry) for entry in contents.items())
        )
        return draft.commit()

    def unused_folders(self, keep_versions: int) -> list[str]:
        """Return store directories referenced only by versions before the last ``keep_versions``.

        The library does not delete data written by earlier runs; pass this list to a storage
        cleanup process.
        """
        if keep_versions < 1:
            raise ValueError("At least the current version must be kept")

        def get_paths(versions: range) -> set[str]:
            manifests = (
                Store(self.spark, self.root, version).listed for version in versions
            )
            return {
                p.path
                for manifest in manifests
                for parts in manifest.values()
                for p in parts
            }

        versions = range(1, self._newest_version() + 1)
        unused = get_paths(versions[:-keep_versions]) - get_paths(
            versions[-keep_versions:]
        )
        return sorted(path for path in unused if path.startswith(f"{self.root}/"))

    def _newest_version(self) -> int:
        """Find the latest version by binary search over contiguous versions, avoiding a listing."""

        def is_missing(version: int) -> bool:
            return not Location(
                self.spark, _version_folder(self.root, version)
            ).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _read_manifest(self) -> dict[str, list[Part]]:
        def parse_part(path: str, first_day: str, last_day: str) -> Part:
            absolute_path = self.root + path[1:] if path.startswith("./") else path
            return Part(
                absolute_path,
                date.fromisoformat(first_day),
                date.fromisoformat(last_day),
            )

        manifest = Location(
            self.spark, f"{_version_folder(self.root, self.version)}/{_MANIFEST}"
        )
        tables = json.loads(manifest.read_text())["tables"]
        return {
            name: [parse_part(*entry) for entry in parts]
            for name, parts in tables.items()
        }


class Draft(Tables):
    """An open transaction on a store. Its writes are visible only to itself until ``commit``."""

    def __init__(self, base: Store):
        super().__init__(base.spark)
        apply_required_settings(base.spark)
        self.base = base
        self._listed = dict(base.listed)
        self._written: list[Part] = []

    def parts(self, table: Table) -> list[Part]:
        return self._listed.get(table.name, [])

    def set_parts(self, table: Table, parts: Iterable[Part]) -> None:
        """Point the table at existing files without writing any data."""
        self._listed[table.name] = list(parts)

    def write(
        self, table: Table, df: DataFrame, keep: Iterable[Part] = ()
    ) -> list[Part]:
        """Replace the table with the parts in ``keep`` plus ``df``; return the new parts."""
        output_dir = f"{self.base.root}/{table.name}/{uuid4().hex}"
        df = df.select(
            *(F.col(name).cast(dtype) for name, dtype in table.types.items())
        )
        if table.period:
            new_parts = self._write_periods(table, df, output_dir)
        else:
            df.write.parquet(output_dir)
            new_parts = [Part(output_dir)]
        self.set_parts(table, [*keep, *new_parts])
        self._written += new_parts
        return new_parts

    def append(self, table: Table, df: DataFrame) -> list[Part]:
        """Append rows to the table without rewriting existing files; return the new parts."""
        return self.write(table, df, keep=self.parts(table))

    def commit(self) -> Store:
        """Commit all writes atomically, failing if another job committed since the draft began.

        The manifest is published by renaming its directory. A rename never replaces a non-empty
        directory, so exactly one of two concurrent writers reads back its own manifest.
        """
        root = self.base.root
        version = self.base.version + 1
        commit_id = uuid4().hex
        tables = {
            name: [
                part._replace(path=part.path.replace(f"{root}/", "./", 1))
                for part in parts
            ]
            for name, parts in self._listed.items()
        }
        manifest = json.dumps(
            {"id": commit_id, "tables": tables}, default=date.isoformat
        )
        pending = Location(self.spark, f"{root}/_versions/pending-{commit_id}")
        target = Location(self.spark, _version_folder(root, version))
        if not target.exists():
            Location(self.spark, f"{pending}/{_MANIFEST}").create_text(manifest)
            pending.rename(target)
        if Location(self.spark, f"{target}/{_MANIFEST}").read_text() != manifest:
            raise ConcurrentCommitError(
                f"Version {version} of {root} was committed by another job"
            )
        get_session_state(self.spark).committed(
            root, version, [part.path for part in self._written]
        )
        return Store(self.spark, root, version)

    def _write_periods(
        self, table: Table, df: DataFrame, output_dir: str
    ) -> list[Part]:
        write_partitioned(table, df, output_dir)
        entries = Location(self.spark, output_dir).names()
        names = (name for name in entries if name.startswith("period="))
        return [
            Part(f"{output_dir}/{name}", *period_bounds(name.removeprefix("period=")))
            for name in names
        ]


def save(root: str, **dfs: DataFrame) -> list[DataFrame]:
    """Save each DataFrame as a named table under ``root`` and read them back in order."""
    contents = {table_like(name, df): df for name, df in dfs.items()}
    store = Store(next(iter(dfs.values())).sparkSession, root).replace(contents)
    return list(map(store.read, contents))


def _version_folder(root: str, version: int) -> str:
    return f"{root}/_versions/{version:010d}"
