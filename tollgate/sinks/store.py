"""Published tables under one root folder, replaced together or appended.

Parquet has no transaction log, so an overwrite in place is neither atomic
nor able to read its own target.  Tables here are therefore written as new
versions (``<root>/<table>/v=<version>-<unique>``), never replacing a folder,
and made current by appending one
small commit file to ``<root>/_commits`` that names every table of the
publication.  Spark's job commit makes that append all-or-nothing, so a stage
that stops before its commit leaves the previous versions current, and a
stage that publishes several tables (Silver, rejected rows, metrics) makes
them visible together.  Each commit row also carries the table's schema, so
an empty partitioned table reads back with its columns.

Append-only tables (the ingestion audit log) are plain appends under
``<root>/<table>/log``; each append is one Spark job whose files appear
together at job commit.

A partitioned table can also be renewed in part: the new version then lists
the folders of its partitions, old ones and newly written ones, and the old
data files stay where they are.

A store with a ``database`` also gives its tables names in the session
catalog, so that other sessions can query them without knowing the folder.  A
name is a view of one version and moves to the next in a single catalog call,
so it can always be read.  Earlier versions stay in the catalog under
names of their own (``<table>__<version>_<unique>``).
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow.fs as pafs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgate.session import write_unsorted
from tollgate.sources.landing import filesystem

COMMIT_SCHEMA = (
    "table_name string, version string, path string, partition_by string, schema_json string, committed_at_ns bigint, "
    "folders array<string>, sources map<string, string>"
)
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its folder does not exist (yet)."""
    return error.getCondition() == "PATH_NOT_FOUND"


class Version(NamedTuple):
    """One written version of a table.

    ``folders`` lists the partition folders that belong to it; without them, all of ``path`` does.  ``sources`` may say which
    files it was made from, with their checksums.
    """

    name: str
    version: str
    path: str
    partition_by: Sequence[str]
    schema: StructType
    folders: Sequence[str] | None = None
    sources: Mapping[str, str] | None = None


class TableStore:
    """Tables under ``root``, written in ``format`` (any file format Spark reads and writes).

    With a ``database``, which is created if absent, each publication and append is also readable as ``database.table``.
    """

    def __init__(self, spark: SparkSession, root: str, format: str = "parquet", database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.format = format
        self.database = database
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        # INT64 microsecond timestamps carry min/max statistics, so range
        # predicates on pickup times can skip row groups (INT96 cannot).
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        write_unsorted(spark)

    # -- versioned tables -------------------------------------------------
    def version_path(self, name: str, version: str) -> str:
        """A fresh folder for one write of a version; nothing existing is replaced."""
        return f"{self.root}/{name}/v={version}-{uuid.uuid4().hex[:12]}"

    def write_version(
        self, df: DataFrame, name: str, version: str, partition_by: Sequence[str] = (), sources: Mapping[str, str] | None = None
    ) -> Version:
        """Write ``df`` as a new, not yet visible version of table ``name``.

        Every write goes to its own new folder, so rerunning a version after a
        failure never deletes or mixes with the earlier attempt's files.
        Partition columns whose names begin with ``_`` only order the files; readers of the table don't see them.
        """
        path = self.version_path(name, version)
        w = df.write.mode("errorifexists").format(self.format)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
        shown = StructType([f for f in df.schema if f.name not in partition_by or not f.name.startswith("_")])
        return Version(name, version, path, tuple(partition_by), shown, sources=sources)

    def write_partitions(
        self, df: DataFrame, name: str, version: str, replaced: Iterable[Sequence], sources: Mapping[str, str] | None = None
    ) -> Version:
        """A new version of ``name`` in which ``df`` takes the place of the ``replaced`` partitions (tuples of their values).

        All other partitions keep their data files.  ``df`` must hold rows of the replaced partitions only.
        """
        now = self.current(name)
        gone = {"/".join(f"{c}={NO_VALUE if v is None else v}" for c, v in zip(now.partition_by, values)) for values in replaced}
        depth = len(now.partition_by)
        new = self.write_version(df, name, version, now.partition_by, sources)
        kept = [f for f in self._folders(now) if unquote("/".join(f.split("/")[-depth:])) not in gone]
        return new._replace(folders=kept + self._folders(new), schema=now.schema)

    def _folders(self, version: Version) -> list[str]:
        """The partition folders of a version. Only folders are listed, not the files in them."""
        if version.folders is not None:
            return list(version.folders)
        found = [version.path]
        for _ in version.partition_by:
            deeper = []
            for folder in found:
                fs, path = filesystem(folder)
                inside = fs.get_file_info(pafs.FileSelector(path))
                deeper += [f"{folder}/{i.base_name}" for i in inside if i.type == pafs.FileType.Directory and "=" in i.base_name]
            found = sorted(deeper)
        return found

    def commit(self, entries: Sequence[Version]) -> None:
        """Make written versions current, all in one append.

        Whatever can fail about their names is done before; afterwards each name moves on by itself.
        Should that stop midway, the names left behind still show the version before, and :meth:`renew_names` moves them.
        """
        tables = [self._catalog_table(e) for e in entries] if self.database else []
        now = time.time_ns()
        rows = [
            (e.name, e.version, e.path, ",".join(e.partition_by), e.schema.json(), now, e.folders, dict(e.sources) if e.sources is not None else None)
            for e in entries
        ]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        for entry, table in zip(entries, tables):
            self._show(entry, table)

    def _catalog_table(self, entry: Version) -> str:
        """Enter a version's files into the catalog, under a name that no other version has."""
        name = f"`{self.database}`.`{entry.name}`"
        if self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType != "VIEW":
            raise ValueError(f"{name} exists and is not a view; choose another database")
        table = f"`{self.database}`.`{entry.name}__{re.sub('[^0-9A-Za-z]', '_', entry.version)}_{uuid.uuid4().hex[:12]}`"
        hidden = [c for c in entry.partition_by if c not in entry.schema.names]
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in entry.schema] + [f"`{c}` string" for c in hidden]
        by = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in entry.partition_by)})" if entry.partition_by else ""
        self.spark.sql(f"CREATE TABLE {table} ({', '.join(columns)}) USING {self.format}{by} LOCATION '{entry.path}'")
        if entry.partition_by:
            self.spark.catalog.recoverPartitions(table)
            elsewhere = [f for f in entry.folders or () if not f.startswith(entry.path + "/")]
            if elsewhere:
                self.spark.sql(f"ALTER TABLE {table} ADD " + " ".join(self._partition(f, len(entry.partition_by)) for f in elsewhere))
        return table

    @staticmethod
    def _partition(folder: str, depth: int) -> str:
        pairs = [part.split("=", 1) for part in folder.split("/")[-depth:]]
        values = ["null" if v == NO_VALUE else "'" + unquote(v).replace("\\", "\\\\").replace("'", "\\'") + "'" for _, v in pairs]
        return f"PARTITION ({', '.join(f'`{c}`={v}' for (c, _), v in zip(pairs, values))}) LOCATION '{folder}'"

    def _show(self, entry: Version, table: str) -> None:
        """Let the table's name stand for this version from now on."""
        shown = ",".join(c for c in entry.partition_by if c in entry.schema.names)
        columns = ", ".join(f"`{c}`" for c in entry.schema.names)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{self.database}`.`{entry.name}` TBLPROPERTIES ('partitioned_by' = '{shown}') AS SELECT {columns} FROM {table}"
        )

    def renew_names(self) -> None:
        """Let every name stand for its table's current version."""
        for row in self.tables().collect():
            entry = self.current(row["table_name"])
            self._show(entry, self._catalog_table(entry))

    def publish(self, tables: Mapping[str, tuple[DataFrame, Sequence[str]]], version: str) -> None:
        """Write every table as ``version`` and make them current together."""
        self.commit([self.write_version(df, name, version, parts) for name, (df, parts) in tables.items()])

    def _log(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")

    def current(self, name: str, until_ns: int | None = None) -> Version:
        """The latest committed version of ``name``, or the latest as of a commit time."""
        log = self._log().where(F.col("table_name") == name)
        if until_ns is not None:
            log = log.where(F.col("committed_at_ns") <= until_ns)
        row = log.orderBy(F.desc("committed_at_ns"), F.desc("version")).first()
        if row is None:
            raise LookupError(f"table {name!r} has not been published under {self.root}")
        parts = tuple(row["partition_by"].split(",")) if row["partition_by"] else ()
        schema = StructType.fromJson(json.loads(row["schema_json"]))
        return Version(name, row["version"], row["path"], parts, schema, row["folders"], row["sources"])

    def commit_times(self, name: str) -> list[int]:
        """When ``name`` was published, oldest first."""
        return sorted(r[0] for r in self._log().where(F.col("table_name") == name).select("committed_at_ns").collect())

    def restore(self, names: Sequence[str], until_ns: int) -> None:
        """Make the versions that were current at a commit time current again, all together. No data is copied."""
        self.commit([self.current(name, until_ns) for name in names])

    def exists(self, name: str) -> bool:
        try:
            self.current(name)
            return True
        except LookupError:
            return False
        except AnalysisException as e:
            if not is_missing(e):
                raise
            return False

    def current_version(self, name: str) -> str:
        return self.current(name).version

    def read(self, name: str) -> DataFrame:
        """The current version of ``name``; partition columns come last."""
        return self.read_written(self.current(name))

    def read_written(self, entry: Version) -> DataFrame:
        """A version from :meth:`write_version`, whether or not it is current yet."""
        data = [f for f in entry.schema if f.name not in entry.partition_by]
        ordered = StructType(data + [entry.schema[p] for p in entry.partition_by if p in entry.schema.names])
        reader = self.spark.read.format(self.format).schema(ordered)
        if entry.folders:
            rows = reader.option("basePath", f"{self.root}/{entry.name}").load(list(entry.folders))
        else:
            rows = reader.option("basePath", entry.path).load(entry.path)
        return rows.select(*entry.schema.names)

    def tables(self) -> DataFrame:
        """Every published table with its current version and commit time."""
        latest = self._log().groupBy("table_name").agg(F.max(F.struct("committed_at_ns", "version", "path")).alias("c"))
        return latest.select(
            "table_name", F.col("c.version").alias("version"), F.col("c.path").alias("path"),
            F.timestamp_micros(F.floor(F.col("c.committed_at_ns") / 1000).cast("bigint")).alias("committed_at"),
        ).orderBy("table_name")

    # -- append-only tables -----------------------------------------------
    def append(self, df: DataFrame, name: str) -> None:
        path = f"{self.root}/{name}/log"
        df.write.mode("append").format(self.format).save(path)
        if self.database:
            full = f"`{self.database}`.`{name}`"
            if self.spark.catalog.tableExists(full):
                self.spark.catalog.refreshTable(full)
            else:
                log = Version(name, "log", path, (), df.schema)
                self._show(log, self._catalog_table(log))

    def exists_appended(self, name: str) -> bool:
        try:
            self.read_appended(name, "x string")
            return True
        except AnalysisException as e:
            if not is_missing(e):
                raise
            return False

    def read_appended(self, name: str, schema: str | StructType) -> DataFrame:
        return self.spark.read.format(self.format).schema(schema).load(f"{self.root}/{name}/log")

    def register_views(self, names: Sequence[str]) -> None:
        """Expose current versions as temporary views for plain SQL."""
        for n in names:
            self.read(n).createOrReplaceTempView(n)
