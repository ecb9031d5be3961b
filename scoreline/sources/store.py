"""Tables kept in the Spark catalog, replaced atomically and appended to safely.

Plain Parquet folders have no transactions, so readers never read a folder
directly.  Each table ``<db>.<name>`` is a catalog *view* over the external
Parquet tables holding its current rows:

* ``publish`` writes the new rows as a new external table in a fresh folder,
  runs an optional check on the staged rows and only then replaces the view
  (``CREATE OR REPLACE VIEW``, one catalog operation).  Until then, and if the
  check fails, readers see the previous rows in full; nothing is removed first.
* ``append`` inserts into the table's writable part through Spark's write
  commit protocol, so appended rows appear at job commit, all at once; an
  executor lost mid-write leaves only uncommitted task output.
* ``adopt`` points the view at an existing folder without copying it; that
  folder is only ever read, and appends go to a second table beside it.
* ``alter_add_column`` is ``ALTER TABLE ... ADD COLUMNS``, a schema change
  with no rewrite; old files read the new column as NULL.

Partitioned tables use catalog partitions, so a repair can replace single ones
(``replace_partitions``): their new rows are written in full to a new folder, and
only then does the catalog point the partitions there.  A table may be
partitioned by columns that readers of the view do not see.  The store assumes
one writer per table at a time.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PROP_VERSION = "scoreline.version"
PROP_BASE = "scoreline.base"
PROP_EXTRA = "scoreline.extra"
PROP_PARTITIONS = "scoreline.partition_by"


class CheckFailed(RuntimeError):
    """A staged version did not pass its check and was not published."""


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


class TableStore:
    """The tables of one catalog database whose files live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # The name follows from the folder, so a store opened again finds its tables.
        self.db = database or f"scoreline_{hashlib.md5(self.root.encode()).hexdigest()[:12]}"
        # Tables that this object has written and replaced since, with their folders.
        self._superseded: list[tuple[str, str]] = []
        self._written: dict[str, str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db} LOCATION '{_quote(self.root)}/_catalog'")

    # --- catalog state --------------------------------------------------------------

    def _view(self, name: str) -> str:
        return f"{self.db}.{name}"

    def _props(self, name: str) -> dict:
        if not self.exists(name):
            return {}
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self._view(name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._view(name))

    def version(self, name: str):
        """Current version number, or None when the table does not exist."""
        props = self._props(name)
        return int(props[PROP_VERSION]) if props else None

    def partition_by(self, name: str) -> tuple:
        spec = self._props(name).get(PROP_PARTITIONS, "")
        return tuple(c for c in spec.split(",") if c)

    def schema(self, name: str) -> StructType:
        return self.spark.table(self._view(name)).schema

    def _parts(self, name: str) -> list[str]:
        props = self._props(name)
        return [t for t in (props.get(PROP_BASE), props.get(PROP_EXTRA)) if t]

    def is_adopted(self, name: str) -> bool:
        """Whether part of ``name`` is still a folder this store only reads."""
        return any("__adopted_" in t for t in self._parts(name))

    def _point(self, name: str, version: int, base: str, extra: str | None, columns, partition_by) -> None:
        """Create or replace the view ``name`` over its backing tables, in ``columns`` order."""
        cols = ", ".join(f"`{c}`" for c in columns)
        body = " UNION ALL ".join(f"SELECT {cols} FROM {t}" for t in (base, extra) if t)
        props = {
            PROP_VERSION: str(version),
            PROP_BASE: base,
            PROP_EXTRA: extra or "",
            PROP_PARTITIONS: ",".join(partition_by),
        }
        prop_sql = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._view(name)} TBLPROPERTIES ({prop_sql}) AS {body}")

    # --- reading --------------------------------------------------------------------

    def read(self, name: str) -> DataFrame:
        """The current rows of ``name``."""
        if not self.exists(name):
            raise KeyError(f"table {name!r} does not exist in {self.db}")
        return self.spark.table(self._view(name))

    def read_partitions(self, name: str, partitions: list[tuple]) -> DataFrame:
        """The rows of the listed partitions, with all partition columns; no other partition is read."""
        keys = self.partition_by(name)
        wanted = F.lit(False)
        for first in sorted({p[0] for p in partitions}):
            of_first = F.col(keys[0]) == first
            for place, key in enumerate(keys[1:], 1):
                of_first &= F.col(key).isin(sorted({p[place] for p in partitions if p[0] == first}))
            wanted |= of_first
        return self.spark.table(self._own_table(name)).where(wanted)

    def is_laid_out(self, name: str, partition_by: tuple) -> bool:
        """Whether all rows of ``name`` lie in one table of this store with these partitions."""
        return self.partition_by(name) == partition_by and len(self._parts(name)) == 1 and not self.is_adopted(name)

    def _own_table(self, name: str) -> str:
        parts = [t for t in self._parts(name) if "__adopted_" not in t]
        if len(parts) != 1 or not self.partition_by(name):
            raise ValueError(f"{name!r} must be one partitioned table of this store")
        return parts[0]

    # --- writing --------------------------------------------------------------------

    def _new_table(self, name: str, kind: str) -> tuple[str, str]:
        tag = f"{kind}_{uuid.uuid4().hex[:12]}"
        return f"{self.db}.{name}__{tag}", f"{self.root}/{name}/{tag}"

    def _save(self, df: DataFrame, table: str, path: str, partition_by, mode: str = "errorifexists") -> None:
        writer = df
        if partition_by:
            # One writer task per partition value: one file per partition and load.
            writer = df.repartition(*partition_by)
        elif "game_date" in df.columns:
            # Sorted files let date filters skip row groups by their statistics.
            writer = writer.sortWithinPartitions("game_date")
        w = writer.write.mode(mode).format("parquet").option("path", path)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.saveAsTable(table)
        self._written[table] = path

    def adopt(self, name: str, path: str, schema: StructType, partition_by=()) -> None:
        """Make ``name`` read the existing folder ``path`` (read-only, not copied)."""
        if self.exists(name):
            raise ValueError(f"table {name!r} already exists")
        table, _ = self._new_table(name, "adopted")
        self.spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
        self._point(name, 0, table, None, schema.fieldNames(), partition_by)

    def create(self, name: str, df: DataFrame, partition_by=()) -> bool:
        """Create ``name`` from ``df`` if absent; returns whether it was created."""
        if self.exists(name):
            return False
        table, path = self._new_table(name, "v0")
        self._save(df, table, path, partition_by)
        self._point(name, 0, table, None, df.columns, partition_by)
        return True

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to ``name``; they become visible when the write commits."""
        props = self._props(name)
        if not props:
            raise KeyError(name)
        columns = self.schema(name).fieldNames()
        rows = df.select(*dict.fromkeys([*columns, *self.partition_by(name)]))
        partition_by = self.partition_by(name)
        base, extra = props[PROP_BASE], props.get(PROP_EXTRA) or None
        writable = extra or (None if "__adopted_" in base else base)
        if writable is not None:
            target = self.spark.table(writable)
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields])
            if partition_by:
                rows = rows.repartition(*partition_by)
            rows.write.insertInto(writable)
            # Rows of a stream are written by a session of their own, which leaves this one's file list as it was.
            self.spark.catalog.refreshTable(writable)
            return
        extra, path = self._new_table(name, f"v{props[PROP_VERSION]}_appends")
        self._save(rows, extra, path, partition_by)
        self._point(name, int(props[PROP_VERSION]), base, extra, columns, partition_by)

    def publish(self, name: str, df: DataFrame, check=None, partition_by=None, hidden=()) -> int:
        """Replace ``name`` with ``df``: stage, check, then switch readers to it.

        ``check`` receives the staged rows (read back from the new table) and
        must return True; otherwise :class:`CheckFailed` is raised and the
        current rows stay visible.  ``hidden`` columns are stored, but not
        among those that readers see.  Returns the new version number.
        """
        version = self.version(name)
        next_version = 0 if version is None else version + 1
        if partition_by is None:
            partition_by = self.partition_by(name) if version is not None else ()
        table, path = self._new_table(name, f"v{next_version}")
        self._save(df, table, path, partition_by)
        staged = self.spark.table(table).select(*df.columns)
        if check is not None and not check(staged):
            raise CheckFailed(f"staged version {next_version} of {name!r} failed its check")
        replaced = self._parts(name)
        self._point(name, next_version, table, None, [c for c in df.columns if c not in hidden], partition_by)
        self._superseded += [(t, self._written.pop(t)) for t in replaced if t in self._written]
        return next_version

    def remove_superseded(self) -> int:
        """Delete the versions that this object has written and replaced; returns how many.

        DataFrames read before they were replaced stop working.
        """
        count = len(self._superseded)
        while self._superseded:
            table, path = self._superseded.pop()
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return count

    def replace_partitions(self, name: str, df: DataFrame, emptied: list[dict] = (), check=None) -> None:
        """Replace the partitions ``df`` holds rows for, and empty the ``emptied`` ones.

        The new rows are written and checked in a folder of their own.  Then the
        catalog points their partitions there, one after another; every other
        partition keeps its files.  A failure while writing changes nothing.
        """
        table, keys = self._own_table(name), self.partition_by(name)
        target = self.spark.table(table)
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields])
        fresh = f"{self.root}/{name}/partitions_{uuid.uuid4().hex[:12]}"
        rows.repartition(*keys).write.partitionBy(*keys).parquet(fresh)
        staged = self.spark.read.schema(target.schema).parquet(fresh)
        if check is not None and not check(staged):
            raise CheckFailed(f"new partitions of {name!r} failed their check")
        # One row for each replaced partition, with a file in it, whose folder tells how the value is written.
        files = staged.groupBy(*[F.col(k).cast("string").alias(k) for k in keys]).agg(F.min("_metadata.file_path").alias("_file"))
        moves = [({k: row[k] for k in keys}, row["_file"].rsplit("/", 1)[0]) for row in files.collect()]
        moves += [(spec, f"{fresh}/_emptied_{i}") for i, spec in enumerate(emptied)]
        for spec, folder in moves:
            part = ", ".join(f"`{k}` = '{_quote(str(v))}'" for k, v in spec.items())
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({part}) LOCATION '{_quote(folder)}'")
            self.spark.sql(f"ALTER TABLE {table} PARTITION ({part}) SET LOCATION '{_quote(folder)}'")
        self.spark.catalog.refreshTable(table)

    def alter_add_column(self, name: str, column: str, kind: str = "string") -> bool:
        """Add a nullable column if absent (schema only); returns whether it was added."""
        props = self._props(name)
        if not props:
            raise KeyError(name)
        if column in self.schema(name).fieldNames():
            return False
        for table in self._parts(name):
            if column not in self.spark.table(table).columns:
                self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{column}` {kind})")
        columns = [*self.schema(name).fieldNames(), column]
        base, extra = props[PROP_BASE], props.get(PROP_EXTRA) or None
        self._point(name, int(props[PROP_VERSION]) + 1, base, extra, columns, self.partition_by(name))
        return True
