"""Versioned output tables with atomic writes.

Each write goes to a new numbered folder under the table's folder and is committed once its
`_SUCCESS` marker exists:

    state_monthly/00000001-full/      full snapshot; supersedes all earlier versions
    state_monthly/00000002-changes/   delta of appended or upserted rows
    state_monthly/_key=state,date     upsert key, stored so readers need not specify it

An interrupted job therefore never exposes a partial write. Nothing is deleted;
`StoredTable.superseded` lists what a retention policy may remove. Each table supports only one
writer at a time.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, substring, substring_index
from pyspark.sql.types import StructType

from wattledger.errors import InputError
from wattledger.sources.folders import Folder

log = logging.getLogger(__name__)

FULL = "full"
CHANGES = "changes"
COMPLETE = "_SUCCESS"
KEY_MARKER = "_key="
# Tombstone column: upserting a row with this set to true deletes its key from the table.
WITHDRAWN = "_withdrawn"
VERSION_DIGITS = 8
# Maximum number of versions to merge on read before the next upsert compacts them.
MAX_LIVE_VERSIONS = 32


class StoredTable:
    """A table stored as a folder of numbered versions. Upserts require a `key`."""

    def __init__(self, folder: Folder, key: Sequence[str] = ()) -> None:
        self.folder = folder
        self.key = list(key)
        self._schema: StructType | None = None
        self._known_complete: set[str] = set()

    def _versions(self) -> list[str]:
        return [
            name
            for name in self.folder.names()
            if name.endswith((f"-{FULL}", f"-{CHANGES}"))
        ]

    def _live_versions(self) -> list[str]:
        live = []
        for name in reversed(self._versions()):
            if name in self._known_complete or (self.folder / name / COMPLETE).exists():
                self._known_complete.add(name)
                live.append(name)
                if name.endswith(FULL):
                    break
        return live

    def locations(self) -> list[str]:
        """Return the paths of the versions that make up the current table, newest first."""
        return [(self.folder / name).path for name in self._live_versions()]

    def superseded(self) -> list[str]:
        """Return the paths of superseded and aborted versions, which new readers no longer scan."""
        live = self._live_versions()
        stale = [
            name
            for name in self._versions()
            if live and name < live[0] and name not in live
        ]
        return [(self.folder / name).path for name in stale]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def commit(self, write_fn: Callable[[str], None], kind: str = FULL) -> str:
        """Write the next version with `write_fn`, mark it as committed and return its path."""
        number = (
            max((int(name[:VERSION_DIGITS]) for name in self._versions()), default=0)
            + 1
        )
        version_folder = self.folder / f"{number:0{VERSION_DIGITS}d}-{kind}"
        write_fn(version_folder.path)
        version_folder.mark(COMPLETE)
        log.info("stored %s", version_folder.path)
        return version_folder.path

    def _write(self, rows: DataFrame, kind: str) -> DataFrame:
        path = self.commit(rows.write.parquet, kind)
        self._schema = rows.schema
        return self._scan([path])

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.folder.spark.read
        return (reader.schema(self._schema) if self._schema else reader).parquet(*paths)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return a DataFrame that reads the new version."""
        return self._write(rows, FULL)

    def append(self, rows: DataFrame, label: str = "added") -> None:
        """Append `rows` to a table without a key."""
        self._write(rows, f"{label}-{CHANGES}")

    def append_once(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless the latest committed version has the same batch ID."""
        if not any(f"-batch{batch_id}-" in name for name in self._live_versions()[:1]):
            self.append(rows, f"batch{batch_id}")

    def _stored_key(self) -> list[str]:
        markers = [name for name in self.folder.names() if name.startswith(KEY_MARKER)]
        return markers[0].removeprefix(KEY_MARKER).split(",") if markers else self.key

    def upsert(self, rows: DataFrame) -> None:
        """Idempotently upsert `rows`, which must contain at most one row per key."""
        if not self.key or self.key != self._stored_key():
            raise ValueError(
                f"upserting into {self.folder.path} needs its key, not {self.key}"
            )
        self.folder.mark(KEY_MARKER + ",".join(self.key))
        if len(self._live_versions()) >= MAX_LIVE_VERSIONS:
            self.replace(self._merged())
        self._write(rows, CHANGES)

    def _newest_rows(self, paths: list[str], key: list[str]) -> DataFrame:
        if len(paths) == 1 or not key:
            return self._scan(paths)
        version = substring(
            substring_index("_metadata.file_path", "/", -2), 1, VERSION_DIGITS
        )
        newest_first = Window.partitionBy(*key).orderBy(desc("_version"))
        return (
            self._scan(paths)
            .withColumn("_version", version)
            .withColumn("_age", row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_version", "_age")
        )

    def _merged(self) -> DataFrame:
        paths, key = self.locations(), self._stored_key()
        if not paths:
            raise InputError(f"no finished table in {self.folder.path}")
        *delta_paths, base_path = paths
        if not (key and delta_paths and base_path.endswith(FULL)):
            return self._newest_rows(paths, key)
        # The anti join avoids shuffling the snapshot as long as the delta keys can be broadcast.
        base_df = self._scan([base_path])
        delta_df = self._scan(delta_paths)
        join_condition = [base_df[name].eqNullSafe(delta_df[name]) for name in key]
        return base_df.join(delta_df, join_condition, "left_anti").unionByName(
            self._newest_rows(delta_paths, key)
        )

    def read(self) -> DataFrame:
        """Read the table as of its latest commit, excluding tombstones."""
        df = self._merged()
        return (
            df.filter(~col(WITHDRAWN)).drop(WITHDRAWN)
            if WITHDRAWN in df.columns
            else df
        )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently so small jobs do not wait for large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class Store:
    """A folder of stored tables, addressed by name."""

    folder: Folder

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Store":
        """Return the store rooted at `path`."""
        return cls(Folder(spark, str(path)))

    def __truediv__(self, name: str) -> "Store":
        return Store(self.folder / name)

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.folder / name, key)

    def read(self, name: str) -> DataFrame:
        """Load a table by name."""
        return self.table(name).read()

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the new version."""
        return self.table(name).replace(rows)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return their new versions by table name."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(
            zip(tables, run_concurrently(self.folder.spark, writes), strict=True)
        )

    def require(self, names: Iterable[str]) -> None:
        """Raise `InputError` if any of the named tables has no committed version."""
        missing = [name for name in names if not self.table(name).exists()]
        if missing:
            raise InputError(
                f"{self.folder.path} lacks finished tables: {', '.join(missing)}"
            )
