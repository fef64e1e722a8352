"""Parquet tables under one root folder, laid out as ``<root>/<layer>/<table>``.

Two kinds of table:

* **Replaced tables** (bronze, silver, gold, reports). Each write goes to a new version folder
  ``v000001``, ``v000002``, ...; Spark's job commit writes ``_SUCCESS`` last, and readers take the
  newest version that has it. A write that fails part-way therefore never becomes visible and the
  previous contents stay readable: stage, then swap. Readers and a writer of the same table never
  touch the same files, so a job may read a table and write its next version in one plan.
  Older versions stay until :meth:`Warehouse.remove_old_versions` deletes those written in this run;
  what earlier runs left is for the owner of the root to delete.
* **Appended tables** (quarantine, run log). Rows are added and never rewritten, except that a
  partition written again by the same load (same partition values) replaces itself, which makes
  a retried write idempotent.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{6,})$")
# The partition column of tables that are updated bucket by bucket; see staylake.sources.buckets.
BUCKET = "bucket"
# Names the folders of rows that were added to a bucket without rewriting it.
ADDED = "added"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()
        # The buckets in each committed version; a version never gains any after its commit.
        self._committed: dict[str, list[tuple[str, int]]] = {}

    # -- file system helpers (driver-side metadata only) -------------------------------------
    def _path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs, p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]

    def _names(self, path: str) -> list[str]:
        """Names of all files and folders in a folder, brought over in one call however many there are."""
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(p))
        if len(paths) == 0:
            return []
        joined = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)  # {folder/name,folder/name}
        return f",{joined[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]

    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def tables(self, layer: str) -> list[str]:
        return sorted(self._children(f"{self.root}/{layer}"))

    # -- replaced tables ---------------------------------------------------------------------
    def _versions(self, layer: str, table: str) -> list[int]:
        return sorted(int(m.group(1)) for m in map(_VERSION.match, self._names(self.table_path(layer, table))) if m)

    def current_version_path(self, layer: str, table: str) -> str | None:
        """Folder of the newest committed version, or None when the table has none."""
        base = self.table_path(layer, table)
        for v in reversed(self._versions(layer, table)):
            path = f"{base}/v{v:06d}"
            if self.exists(f"{path}/_SUCCESS"):
                return path
        return None

    def current_version(self, layer: str, table: str) -> int | None:
        """Number of the newest committed version, or None."""
        path = self.current_version_path(layer, table)
        return None if path is None else int(_VERSION.match(path.rsplit("/", 1)[1]).group(1))

    def read_version(self, layer: str, table: str, version: int | None, schema: T.StructType) -> DataFrame:
        """The table as of a committed version (None: before its first write, i.e. empty)."""
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.table_path(layer, table)}/v{version:06d}")

    def has(self, layer: str, table: str) -> bool:
        return self.current_version_path(layer, table) is not None

    def replace(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the table's next version; it becomes current only once committed."""
        versions = self._versions(layer, table)
        nxt = (versions[-1] + 1) if versions else 1
        path = f"{self.table_path(layer, table)}/v{nxt:06d}"
        self._written.add(path)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def folder_bytes(self, path: str) -> int:
        fs, p = self._path(path)
        return int(fs.getContentSummary(p).getLength())

    def stored_bytes(self, layer: str, table: str) -> int:
        """Size of all data stored for a table, old versions included."""
        fs, p = self._path(self.table_path(layer, table))
        return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0

    def remove_old_versions(self, layer: str, table: str) -> None:
        """Delete the table's versions that this object wrote, failed ones included, except the current one.

        Of a table in buckets, each bucket's newest folder stays. Frames read from an old version can't be used
        any more, so call it when no job reads or writes the table.
        """
        parts = self.bucket_parts(layer, table).values()
        current = {self.current_version_path(layer, table), *(path for folders in parts for path in folders)}
        self._committed.clear()
        base = self.table_path(layer, table)
        for version in sorted(p for p in self._written if p.rsplit("/", 1)[0] == base):
            buckets = [f"{version}/{name}" for name in self._children(version) if name.startswith((f"{BUCKET}=", f"{ADDED}="))]
            for path in buckets or [version]:
                if path not in current:
                    fs, p = self._path(path)
                    fs.delete(p, True)

    def bucket_folders(self, layer: str, table: str, version: int | None = None) -> dict[int, str]:
        """The newest committed folder of each bucket, now or as of a version, without what was added to it since."""
        return {b: paths[0] for b, paths in self.bucket_parts(layer, table, version).items() if f"/{BUCKET}=" in paths[0]}

    def bucket_parts(self, layer: str, table: str, version: int | None = None) -> dict[int, list[str]]:
        """The folders that hold each bucket: the newest rewritten one, if any, and those added since, oldest first."""
        found: dict[int, list[str]] = {}
        for v in self._versions(layer, table):
            path = f"{self.table_path(layer, table)}/v{v:06d}"
            if version is None or v <= version:
                for kind, bucket in self._buckets_of(path):
                    earlier = found.get(bucket, []) if kind == ADDED else []
                    found[bucket] = [*earlier, f"{path}/{kind}={bucket}"]
        return found

    def _buckets_of(self, path: str) -> list[tuple[str, int]]:
        """The buckets that a version wrote or added to; none before its commit."""
        if path not in self._committed:
            names = self._names(path)
            if "_SUCCESS" not in names:
                return []
            parts = (name.partition("=") for name in names)
            self._committed[path] = [(kind, int(bucket)) for kind, _, bucket in parts if kind in (BUCKET, ADDED)]
        return self._committed[path]

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version; an empty frame with ``schema`` when the table was never written."""
        path = self.current_version_path(layer, table)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {layer}.{table} has no committed version")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def declare(self, layer: str, table: str, schema: T.StructType, reset: bool = True) -> None:
        """Create a replaced table as an empty version with ``schema``.

        With ``reset`` the table gets a new empty version even if it has contents (a bronze
        table before a reload); without it, an existing table is left as it is.
        """
        if reset or not self.has(layer, table):
            self.replace(self.spark.createDataFrame([], schema), layer, table)

    # -- appended tables ---------------------------------------------------------------------
    def append(self, df: DataFrame, layer: str, table: str) -> None:
        """Add rows; creates the table on first use."""
        df.write.mode("append").parquet(self.table_path(layer, table))

    def write_partitions(self, df: DataFrame, layer: str, table: str, partition_by: list[str]) -> None:
        """Add the partitions present in ``df``; a partition written before is replaced, others stay."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.table_path(layer, table))
        )

    def read_appended(self, layer: str, table: str, schema: T.StructType) -> DataFrame:
        """All rows of an appended table with its declared schema; empty when never written."""
        path = self.table_path(layer, table)
        if not self.exists(path) or not self._has_files(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read_partition(self, layer: str, table: str, schema: T.StructType, partition: str) -> DataFrame:
        """The rows of one partition ``column=value`` of an appended table, without a look at the others."""
        path = f"{self.table_path(layer, table)}/{partition}"
        return self.spark.read.schema(schema).parquet(path) if self.exists(path) else self.spark.createDataFrame([], schema)

    def _has_files(self, path: str) -> bool:
        fs, p = self._path(path)
        it = fs.listFiles(p, True)
        while it.hasNext():
            name = it.next().getPath().getName()
            if name.endswith(".parquet"):
                return True
        return False
