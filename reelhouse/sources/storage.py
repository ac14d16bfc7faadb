"""Stored warehouse versions on a shared file system.

A warehouse is stored as versions: ``<root>/v-<time>-<id>/<table>`` holds one
Parquet table per warehouse table. A version becomes visible only when its
``_PUBLISHED`` marker is created, after every table is written, so readers
always see one complete set of tables and never a mix of two loads. The
newest published version is the live warehouse. Staged loads write a new
version, audit it, and publish it only when the audit is clean; a failed or
rejected load leaves the live version untouched.

File-system calls go through Hadoop's ``FileSystem`` of the session, so the
same code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_dir
from pyspark.sql import types as T

from reelhouse.sources.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES

MARKER = "_PUBLISHED"
#: In a fact's folder: where each month is stored, if some months belong to earlier versions.
MONTHS = "_MONTHS"

# Facts are stored partitioned by the month of their event, so time-bounded
# reads prune whole months and late updates rewrite only the months they touch.
PARTITION_COLUMNS: dict[str, tuple[str, str]] = {
    "fact_rental": ("rental_month", "rental_date_key"),
    "fact_payment": ("payment_month", "payment_date_key"),
}


class FileSystem:
    """Thin access to the Hadoop file system of a session."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        p = self._path(path)
        return bool(self._fs.exists(p) and self._fs.getFileStatus(p).isDirectory())

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._path(path)) if s.isDirectory())

    def touch(self, path: str, content: str = "") -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(content.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def rename(self, path: str, to: str) -> None:
        """Move a file or folder; ``to`` must not exist, its parent is created."""
        target = self._path(to)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._path(path), target):
            raise OSError(f"could not move {path} to {to}")

    def delete_tree(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def fingerprint(self, paths: Iterable[str]) -> str:
        """A digest of the names, sizes and modification times of all files under paths."""
        digest = hashlib.sha256()
        for path in paths:
            p = self._path(path)
            digest.update(path.encode())
            if not self._fs.exists(p):
                digest.update(b"<missing>")
                continue
            files = self._fs.listFiles(p, True)
            entries = []
            while files.hasNext():
                st = files.next()
                entries.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
            for entry in sorted(entries):
                digest.update(entry.encode())
        return digest.hexdigest()[:24]


def write_table(df: DataFrame, path: str, table: str) -> None:
    """Write one warehouse table, facts partitioned by month."""
    if table in PARTITION_COLUMNS:
        part_col, key_col = PARTITION_COLUMNS[table]
        # Range-partition on the event date, then the fact's id: each task holds
        # a contiguous span of days or a part of one, so it writes one or two
        # month folders instead of one file per month, tasks stay balanced
        # (bounds come from a sample) however many rows a day has, and the
        # files are date-sorted for min/max skipping.
        out = df.repartitionByRange(F.col(key_col), F.col(df.columns[0])).withColumn(part_col, F.floor(F.col(key_col) / 100).cast("int"))
        out.sortWithinPartitions(key_col).write.mode("overwrite").partitionBy(part_col).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def stored_schema(table: str) -> T.StructType | None:
    """Declared schema of a stored warehouse table, partition column included."""
    schema = WAREHOUSE_SCHEMAS.get(table)
    if schema is None:
        return None
    if table in PARTITION_COLUMNS:
        schema = T.StructType([*schema.fields, T.StructField(PARTITION_COLUMNS[table][0], T.IntegerType(), True)])
    return schema


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a stored table with its declared schema (no footer inference)."""
    if table in PARTITION_COLUMNS and FileSystem(spark, path).exists(f"{path}/{MONTHS}"):
        folders = month_folders(spark, path, table).values()
        schema = WAREHOUSE_SCHEMAS[table]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    schema = stored_schema(table)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    if table in PARTITION_COLUMNS:
        df = df.drop(PARTITION_COLUMNS[table][0])
    return df


def month_folders(spark: SparkSession, path: str, table: str) -> dict[str, str]:
    """The folder of each month (``rental_month=202405``) of a stored fact."""
    fs = FileSystem(spark, path)
    if fs.exists(f"{path}/{MONTHS}"):
        return json.loads(fs.read_text(f"{path}/{MONTHS}"))
    return {name: f"{path}/{name}" for name in fs.list_dirs(path) if name.startswith(f"{PARTITION_COLUMNS[table][0]}=")}


# Published versions never change, so the DataFrames read from one (and the
# file listings they hold) are reused for later reads in the same session.
_OPENED: dict[tuple[str, str], dict[str, DataFrame]] = {}


class WarehouseStore:
    """Versions of the warehouse under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    @classmethod
    def default(cls, spark: SparkSession, name: str = "live") -> "WarehouseStore":
        """The store named ``name`` under the session's shared checkpoint folder."""
        return cls(spark, f"{checkpoint_dir(spark).rstrip('/')}/reelhouse/warehouse/{name}")

    def _version_path(self, version: str) -> str:
        return f"{self.root}/{version}"

    def new_version(self) -> str:
        # names sort in creation order: nanosecond clock, then a random suffix
        return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"

    def published_versions(self) -> list[str]:
        return [v for v in self.fs.list_dirs(self.root) if self.fs.exists(f"{self._version_path(v)}/{MARKER}")]

    def live_version(self) -> str | None:
        versions = self.published_versions()
        return versions[-1] if versions else None

    def write_version(self, tables: Mapping[str, DataFrame], version: str | None = None) -> str:
        """Write all tables into a new, unpublished version; returns its name."""
        version = version or self.new_version()
        for name, df in tables.items():
            self.write_table(version, name, df)
        return version

    def write_table(self, version: str, name: str, df: DataFrame) -> DataFrame:
        """Write one table into a version and return it read back from storage."""
        path = f"{self._version_path(version)}/{name}"
        write_table(df, path, name)
        return read_table(self.spark, path, name)

    def replace_months(
        self, earlier: str, name: str, months: list[int], rows: DataFrame, version: str | None = None
    ) -> str:
        """An unpublished version (by default a new one) of a fact, of which only some months are written.

        ``rows`` are all its rows in ``months``; the files of other months are
        those of the version ``earlier``. A month left without rows goes.
        """
        version = version or self.new_version()
        before, path = (f"{self._version_path(v)}/{name}" for v in (earlier, version))
        folders = month_folders(self.spark, before, name)
        for month in months:
            folders.pop(f"{PARTITION_COLUMNS[name][0]}={month}", None)
        if months:
            write_table(rows, path, name)
            folders |= month_folders(self.spark, path, name)
        self.fs.touch(f"{path}/{MONTHS}", json.dumps(folders, sort_keys=True))
        return version

    def publish(self, version: str) -> None:
        """Make a written version the live warehouse (one atomic file create)."""
        self.fs.touch(f"{self._version_path(version)}/{MARKER}", version)

    def discard(self, version: str) -> None:
        """Remove an unpublished version this process wrote."""
        if self.fs.exists(f"{self._version_path(version)}/{MARKER}"):
            raise ValueError(f"version {version} is published and cannot be discarded")
        self.fs.delete_tree(self._version_path(version))

    def read_version(self, version: str, tables: Iterable[str] = WAREHOUSE_TABLES) -> dict[str, DataFrame]:
        base = self._version_path(version)
        published = self.fs.exists(f"{base}/{MARKER}")
        opened = _OPENED.setdefault((self.spark.sparkContext.applicationId, base), {}) if published else {}
        out = {}
        for name in tables:
            if name not in opened:
                opened[name] = read_table(self.spark, f"{base}/{name}", name)
            out[name] = opened[name]
        return out

    def read_live(self, tables: Iterable[str] = WAREHOUSE_TABLES) -> dict[str, DataFrame] | None:
        version = self.live_version()
        return None if version is None else self.read_version(version, tables)
