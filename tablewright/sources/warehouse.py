"""Named Parquet tables with atomic multi-table commits.

Spark cannot overwrite a table while reading it, or commit two writes atomically. Every write
therefore goes to a new folder, and a small JSON manifest, written last, lists each table's
folders::

    <root>/data/<table>-<random>/part-*.parquet
    <root>/_versions/0000000007.json

Readers use the latest version. Published files are never modified or deleted, so a reader sees a
consistent snapshot for as long as it runs.
"""

from __future__ import annotations

import json
import re
import threading
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.errors import (
    ConcurrentWriteError,
    ConstraintError,
    TableExistsError,
    TableNotFoundError,
)
from tablewright.functions.columns import quote_identifiers, struct_of, union_all
from tablewright.operators.screening import anti_join
from tablewright.operators.skew import estimate_task_count
from tablewright.schema import TableSpec
from tablewright.session import CONCURRENT_JOBS, submit
from tablewright.sources.filesystem import Folder, UniqueFolder, literal_path

# Catalog table with the ``name``, ``header`` and ``path`` of each bulk-imported table. Listing them
# here means that their number is not limited by the size of the manifest.
IMPORT_CATALOG = "_imported_tables"

# Archive folder for exports that a rerun has replaced.
REPLACED_EXPORTS_DIR = "_replaced"

_EMPTY_STATE = json.dumps({"tables": {}, "views": {}, "exports": {}, "marks": {}})

# Matches {table} placeholders in view SQL. String literals, quoted identifiers and comments are
# also matched so that they can be left unchanged.
_VIEW_TOKEN_PATTERN = re.compile(
    r"""(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|\{([^{}]+)\}"""
)

# A placeholder that expands to a REPARTITION hint on the given columns. The partition count is
# estimated from the table's size at read time.
_REPARTITION_HINT_PATTERN = re.compile(r"deal (?P<table>.+) by (?P<columns>.+)")


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: storage locations and the requirements for every write.

    In addition to the table's ``columns``, ``schema`` may contain lineage columns, such as the file
    or change that wrote a row. ``highest_id`` and ``unique_on`` let later writes skip a scan; a
    write that cannot guarantee them clears them. ``rules`` holds the constraints, and ``audit``
    names the audit ``key`` and ``log``.

    ``ranges`` pairs the lower bound of each range of the ``ranged_by`` column with its folder.
    ``packed_path`` stores each row as a single array of fields. ``removals`` lists deferred
    deletes, oldest first. Each has the ``folders`` that still contain the deleted rows, the ``key``
    columns, the key ``count`` and the ``path`` of the deleted keys.
    """

    paths: list[str]
    schema: StructType
    columns: list[str]
    highest_id: int | None = None
    unique_on: list[str] | None = None
    rules: dict[str, Any] | None = None
    audit: dict[str, str] | None = None
    ranged_by: str | None = None
    ranges: list[tuple[Any, str | None]] | None = None
    packed_path: str | None = None
    removals: list[dict[str, Any]] | None = None

    @property
    def loose_paths(self) -> list[str]:
        """The folders that are not range partitions, oldest first."""
        range_paths = {folder for _, folder in self.ranges or ()}
        return [path for path in self.paths if path not in range_paths]

    def first_removal(self, path: str) -> int | None:
        """Return the index of the oldest deferred delete still pending for a folder, if any."""
        pending = enumerate(self.removals or ())
        return next(
            (index for index, removal in pending if path in removal["folders"]), None
        )

    def to_json(self) -> dict[str, Any]:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> StoredTable:
        return cls(**{**entry, "schema": StructType.fromJson(entry["schema"])})

    def widened(self, schema: StructType) -> StructType:
        """Return the stored schema merged with ``schema``, treating new columns as lineage."""
        types = {field.name: field.dataType.simpleString() for field in self.schema}
        for field in schema:
            new_type = field.dataType.simpleString()
            if types.get(field.name, new_type) != new_type:
                raise ConstraintError(
                    f"{field.name} is {types[field.name]}, not {new_type}."
                )
        return StructType(
            [*self.schema, *(field for field in schema if field.name not in types)]
        )


class Snapshot:
    """A single version of a warehouse.

    In addition to tables, it holds ``views`` (SQL queries), ``exports`` (folders of CSV files) and
    ``marks`` (job progress markers).
    """

    def __init__(self, spark: SparkSession, state: str = _EMPTY_STATE) -> None:
        parsed = json.loads(state)
        self.spark = spark
        self.tables = {
            name: StoredTable.from_json(meta) for name, meta in parsed["tables"].items()
        }
        self.views: dict[str, str] = parsed["views"]
        self.exports: dict[str, str] = parsed["exports"]
        self.marks: dict[str, Any] = parsed["marks"]

    def to_json(self) -> str:
        tables = {name: table.to_json() for name, table in self.tables.items()}
        return json.dumps(
            {
                "tables": tables,
                "views": self.views,
                "exports": self.exports,
                "marks": self.marks,
            }
        )

    def read(self, name: str, lineage: bool = False) -> DataFrame:
        """Read a table or view. Set ``lineage`` to include a table's lineage columns."""
        if name in self.views:
            return self._run_view(self.views[name])
        table = self.stored(name)
        df = self.read_files(name, table.paths)
        return df if lineage else df.select(*quote_identifiers(table.columns))

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read the given folders of a table with lineage columns, applying deferred deletes."""
        table = self.stored(name)
        paths_by_removal = defaultdict(list)
        if not table.removals or not paths:
            return self.read_as_written(name, paths)
        for path in paths:
            paths_by_removal[table.first_removal(path)].append(path)
        key = struct_of(table.removals[0]["key"]).alias("_removed_key")

        def read_live_rows(start: int | None, folders: list[str]) -> DataFrame:
            df = self.read_as_written(name, folders)
            if start is None:
                return df
            deleted = self.scan(
                table.schema, [entry["path"] for entry in table.removals[start:]]
            )
            return anti_join(df.select("*", key), deleted.select(key)).drop(
                "_removed_key"
            )

        return union_all(read_live_rows(*group) for group in paths_by_removal.items())

    def read_as_written(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Like `read_files`, but without applying deferred deletes."""
        table = self.stored(name)
        df = self.scan(
            table.schema, [path for path in paths if path != table.packed_path]
        )
        if table.packed_path not in paths:
            return df
        fields = (
            F.get("fields", index).alias(name)
            for index, name in enumerate(table.columns)
        )
        unpacked = self.scan("fields array<string>", [table.packed_path]).select(
            *fields
        )
        return df.unionByName(unpacked, allowMissingColumns=True)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        if name not in self.tables and (imported := self._imported(name)):
            self.tables[name] = imported
        return name in self.tables

    def stored(self, name: str) -> StoredTable:
        if not self.has(name):
            raise TableNotFoundError(f'Table "{name}" does not exist.')
        return self.tables[name]

    def spec(self, name: str) -> TableSpec:
        """Return a spec with the table's columns and stored constraints."""
        table = Snapshot.stored(self, name)
        data_schema = StructType([table.schema[column] for column in table.columns])
        return TableSpec.like(name, data_schema).with_rules(table.rules)

    def children(self, name: str) -> list[str]:
        """Return the tables that have a stored foreign key to this table."""
        return [
            child
            for child, table in list(self.tables.items())
            if table.rules
            and any(fk["parent"] == name for fk in table.rules["references"])
        ]

    def scan(self, schema: StructType | str, paths: Sequence[str]) -> DataFrame:
        """Read the Parquet files in zero or more folders."""
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        df = reader.parquet(*map(literal_path, paths))
        return df if paths else df.filter("false")

    def _imported(self, name: str) -> StoredTable | None:
        if IMPORT_CATALOG not in self.tables:
            return None
        entry = self.read(IMPORT_CATALOG).filter(F.col("name") == name).first()
        if entry is None:
            return None
        schema = TableSpec.of_text(name, entry.header).schema
        paths = filter(None, [entry.path])
        return StoredTable(list(paths), schema, entry.header, packed_path=entry.path)

    def _run_view(self, query: str) -> DataFrame:
        sources: dict[str, DataFrame] = {}

        def substitute_token(match: re.Match) -> str:
            if match[1] is None:
                return match[0].replace("{", "{{").replace("}", "}}")
            if hint := _REPARTITION_HINT_PATTERN.fullmatch(match[1]):
                num_tasks = estimate_task_count(self.read(hint["table"]))
                return (
                    f"/*+ REPARTITION({num_tasks}, {hint['columns']}) */"
                    if num_tasks
                    else ""
                )
            sources[alias := f"source_{len(sources)}"] = self.read(match[1])
            return f"{{{alias}}}"

        template = _VIEW_TOKEN_PATTERN.sub(substitute_token, query)
        return self.spark.sql(template, **sources) if sources else self.spark.sql(query)


class Publication(Snapshot):
    """A transaction that builds the next warehouse version, invisible to others until committed.

    Writes start immediately and run concurrently. Reading a table blocks on its pending writes.
    These methods do not validate rows, so they reject appends to a constrained or audited table
    unless the caller marks the write as ``vetted``, as `tablewright.operators.writes` does.
    If ``defers_removals`` is set, a small keyed write to a large table does not rewrite its files.
    """

    def __init__(self, spark: SparkSession, state: str, root: str) -> None:
        super().__init__(spark, state)
        self.root = root
        self.defers_removals = False
        self._pool = ThreadPoolExecutor(CONCURRENT_JOBS)
        self._writes: dict[str, list[Future]] = defaultdict(list)
        self._checks: list[Future] = []
        self._last_checks: list[Callable[[], None]] = []
        self._new_paths: dict[str, list[str]] = defaultdict(list)
        self._new_folders: list[UniqueFolder] = []

    def declare(self, spec: TableSpec) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(spec.name):
            self.tables[spec.name] = StoredTable([], spec.schema, spec.columns)

    def attach(self, name: str, paths: Sequence[str], schema: StructType) -> None:
        """Register existing Parquet files as the table without copying them."""
        self.require_unreferenced(name)
        self.tables[name] = StoredTable(list(paths), schema, schema.fieldNames())
        self._new_paths[name] = list(paths)

    def store(
        self,
        name: str,
        df: DataFrame,
        if_exists: Literal["fail", "keep", "replace"] = "fail",
    ) -> str:
        """Write ``df`` as a new table and return ``created``, ``kept`` or ``replaced``."""
        if if_exists not in ("fail", "keep", "replace"):
            raise ValueError(
                f"if_exists must be fail, keep or replace, not {if_exists!r}."
            )
        exists = self.has(name)
        if name in self.views or (exists and if_exists == "fail"):
            raise TableExistsError(f'"{name}" already exists.')
        if exists and if_exists == "keep":
            return "kept"
        self.attach(name, [self._write(name, df)], df.schema)
        return "replaced" if exists else "created"

    def replace(self, name: str, df: DataFrame) -> None:
        self.store(name, df, if_exists="replace")

    def append(
        self,
        name: str,
        df: DataFrame,
        highest_id: int | None = None,
        vetted: bool = False,
    ) -> str:
        """Append rows in a new folder and return its path, creating the table if needed."""
        path = self._write(name, df)
        self.append_files(name, [path], df.schema, vetted)
        self.amend(name, highest_id=highest_id)
        return path

    def append_files(
        self, name: str, paths: Sequence[str], schema: StructType, vetted: bool = False
    ) -> None:
        """Append existing Parquet files to the table."""
        self.declare(TableSpec.like(name, schema))
        table = self.tables[name]
        if (table.rules or table.audit) and not vetted:
            raise ConstraintError(
                f'"{name}" has constraints or a log; use operators.writes.'
            )
        updates = {"paths": [*table.paths, *paths], "schema": table.widened(schema)}
        self.tables[name] = replace(table, **updates, highest_id=None, unique_on=None)
        self._new_paths[name] += paths

    def retain_files(self, name: str, paths: Sequence[str]) -> None:
        """Keep only ``paths`` in the table and clear its range partitioning metadata."""
        pending = self.stored(name).removals or ()
        removals = [
            entry for entry in pending if not set(entry["folders"]).isdisjoint(paths)
        ]
        self.amend(
            name, paths=list(paths), highest_id=None, ranged_by=None, ranges=None
        )
        self.amend(name, removals=removals or None)
        self._new_paths[name] = []

    def record_removal(
        self, name: str, keys: DataFrame, count: int, paths: Sequence[str]
    ) -> None:
        """Record a merge-on-read delete of ``count`` keys, whose rows must all be in ``paths``."""
        removal = {"key": keys.columns, "count": count, "folders": list(paths)}
        pending = self.stored(name).removals or ()
        removal["path"] = self._write(name, keys)
        self.amend(name, removals=[*pending, removal], highest_id=None)

    def amend(self, name: str, **updates: Any) -> None:
        """Update fields of the table's `StoredTable` metadata."""
        self.tables[name] = replace(self.tables[name], **updates)

    def drop(self, name: str, missing_ok: bool = False) -> bool:
        """Drop a table or view and return whether it existed."""
        self.require_unreferenced(name)
        if imported := self._imported(name):
            self.replace(
                IMPORT_CATALOG, self.read(IMPORT_CATALOG).filter(F.col("name") != name)
            )
        dropped = self.tables.pop(name, None) or self.views.pop(name, None) or imported
        if not dropped and not missing_ok:
            raise TableNotFoundError(f'"{name}" does not exist.')
        return bool(dropped)

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view from Spark SQL with ``{table}`` placeholders, run on each read.

        ``SELECT {deal table by a, b} ...`` repartitions the query's rows by columns ``a`` and
        ``b``, with a partition count that scales with the table's size.
        """
        if self.has(name):
            raise TableExistsError(f'"{name}" is a table.')
        self.views[name] = query
        self.read(name)

    def require_unreferenced(self, name: str) -> None:
        for child in self.children(name):
            if child != name:
                raise ConstraintError(
                    f'"{name}" cannot go, because "{child}" refers to it.'
                )

    def require(self, check: Callable[[], None]) -> None:
        """Run a check concurrently with the writes. If it raises, the publication fails."""
        self._checks.append(submit(self.spark, self._pool, check))

    def require_at_end(self, check: Callable[[], None]) -> None:
        """Defer a check until all writes finish, for violations that later writes may resolve."""
        self._last_checks.append(check)

    def written_tables(self) -> list[str]:
        return [
            name
            for name, paths in self._new_paths.items()
            if paths and name in self.tables
        ]

    def added(self, name: str) -> DataFrame:
        """Return the rows that this publication wrote to a table, including lineage columns."""
        return self.read_files(name, self._new_paths[name])

    def new_folder(self, label: str) -> UniqueFolder:
        """Allocate a data folder that is deleted if this publication fails."""
        folder = UniqueFolder(self.spark, f"{self.root}/data", label)
        self._new_folders.append(folder)
        return folder

    def write_groups(
        self, label: str, df: DataFrame, partition_col: str
    ) -> dict[str, str]:
        """Write all partitions in one pass and map each value, as a string, to its folder."""
        folder = self.new_folder(label)
        df.write.partitionBy(partition_col).parquet(folder.path)
        return list_partition_folders(folder, partition_col)

    def stored(self, name: str) -> StoredTable:
        for future in self._writes[name]:
            future.result()
        return super().stored(name)

    def finish(self) -> None:
        """Wait for all checks and writes, and raise the first failure."""
        self._pool.shutdown()
        for futures in (self._checks, *self._writes.values()):
            for future in futures:
                future.result()
        for check in self._last_checks:
            check()

    def abandon(self) -> None:
        """Roll back by deleting everything that this publication wrote."""
        self._pool.shutdown(cancel_futures=True)
        for folder in self._new_folders:
            folder.remove()

    def _write(self, name: str, df: DataFrame) -> str:
        path = self.new_folder(name).path
        self._writes[name].append(
            submit(self.spark, self._pool, lambda: df.write.parquet(path))
        )
        return path


class Warehouse:
    """A folder of named tables that supports concurrent readers and one writer at a time.

    A lock serializes publications from threads and streams that share this instance.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._versions = Folder(spark, f"{root}/_versions")
        self.root = self._versions.path.removesuffix("/_versions")
        self._seen_version = 0
        self._turn = threading.RLock()

    def version(self) -> int:
        """Return the latest version number, using exponential search to avoid listing manifests."""
        version, step = self._seen_version, 1
        while step:
            if self._versions.has(_version_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._seen_version = version
        return version

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self._state(self.version()))

    def read(self, name: str, lineage: bool = False) -> DataFrame:
        """Read the current table or view. Use `snapshot` for consistent reads across tables."""
        return self.snapshot().read(name, lineage)

    @contextmanager
    def publish(self) -> Iterator[Publication]:
        """Open a multi-table transaction that commits atomically on exit or rolls back on error."""
        with self._turn:
            version = self.version()
            old_state = self._state(version)
            publication = Publication(self.spark, old_state, self.root)
            try:
                yield publication
                publication.finish()
            except BaseException:
                publication.abandon()
                raise
            new_state = publication.to_json()
            file_name = _version_file_name(version + 1)
            if new_state != old_state and not self._versions.create_text(
                file_name, new_state
            ):
                publication.abandon()
                raise ConcurrentWriteError(
                    f"Another writer changed {self.root} in the meantime."
                )

    def unused_folders(self) -> list[str]:
        """List the folders that the current version does not reference, for a retention job.

        Readers of earlier versions or an in-progress publication may still need them.
        """
        state = self.snapshot()
        data_dir = Folder(self.spark, f"{self.root}/data")
        paths = [path for meta in state.tables.values() for path in meta.paths]
        paths += [
            entry["path"]
            for meta in state.tables.values()
            for entry in meta.removals or ()
        ]
        if IMPORT_CATALOG in state.tables:
            imports = state.read(IMPORT_CATALOG).select(
                F.regexp_replace("path", "/[^/]*$", "")
            )
            paths += [path for (path,) in imports.dropna().distinct().collect()]
        used = {
            path.removeprefix(f"{data_dir.path}/").partition("/")[0] for path in paths
        }
        replaced_dir = Folder(self.spark, f"{self.root}/{REPLACED_EXPORTS_DIR}")
        unused = [
            data_dir.path_of(name) for name in data_dir.names() if name not in used
        ]
        return [*unused, *map(replaced_dir.path_of, replaced_dir.names())]

    def _state(self, version: int) -> str:
        return (
            self._versions.read_text(_version_file_name(version))
            if version
            else _EMPTY_STATE
        )


def list_partition_folders(folder: Folder, partition_col: str) -> dict[str, str]:
    """Map each value of ``partition_col``, as a string, to the path of its partition folder."""
    prefix = f"{partition_col}="
    return {
        unquote(name.removeprefix(prefix)): folder.path_of(name)
        for name in folder.names()
        if name.startswith(prefix)
    }


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"
