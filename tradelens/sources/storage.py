"""Shared working folders for jobs that write intermediate tables or exports.

On a cluster every executor must see these folders, so they live under the
session's ``spark.checkpoint.dir`` (the shared folder the cluster names for
checkpoints) or the context's checkpoint folder. Only a local session without
either uses its warehouse folder. Each call returns a fresh, unique sub-folder, so concurrent
runs never overwrite each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for job scratch data."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder ``<shared root>/tradelens/<name>-<uuid>``."""
    return f"{shared_root(spark)}/tradelens/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str):
    """``df`` computed once and read back from the shared folder, cutting its lineage.

    Uses the context's reliable checkpoint folder when one is set, else writes
    a Parquet table under :func:`fresh_dir`. Branches of a plan that read the
    result no longer recompute it, and a lost executor re-reads files instead
    of recomputing the lineage.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into a new folder that all executors share, and read back.

    What follows starts from these files: a lost executor costs no recomputation,
    and generated values (row numbers) stay the same however often they are read.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A Parquet table kept as immutable, numbered versions under one folder.

    Plain Parquet cannot be updated in place, so a job that patches or upserts
    stored rows writes the merged result as a new version in a folder of its
    own (``<base>/v<n>-<unique>``) and then appends ``(n, folder)`` to the
    version log ``<base>/_versions``. Readers open the newest logged version.
    Nothing is ever overwritten or deleted: a write that fails before it is
    logged leaves an unused folder, and rewriting version ``n`` from version
    ``n - 1`` gives the same rows, so a replayed batch is harmless. A plan
    never writes to a folder it reads.

    A partitioned write is rebalanced on the partition columns first, so each
    partition value is written by few tasks (AQE splits a large one and merges
    small ones) instead of every task writing a small file for every value.
    """

    def __init__(self, spark: SparkSession, base: str, partition_by: list[str] | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.partition_by = partition_by

    def _log(self):
        try:
            return self.spark.read.schema("version bigint, folder string").parquet(f"{self.base}/_versions")
        except AnalysisException:
            return None

    def _newest(self):
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max("version").alias("v"), F.max_by("folder", "version").alias("f")).first()
        return None if row is None or row["v"] is None else (row["v"], row["f"])

    def current_version(self) -> int | None:
        """The newest logged version, or ``None`` before the first write."""
        newest = self._newest()
        return None if newest is None else newest[0]

    def read(self, schema=None):
        """The newest version's rows (an empty frame of ``schema`` before the first write)."""
        newest = self._newest()
        if newest is None:
            if schema is None:
                raise FileNotFoundError(f"no version of {self.base} has been written")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(newest[1])

    def write(self, df, version: int) -> None:
        """Store ``df`` as ``version`` in a new folder and log it as the newest version."""
        folder = f"{self.base}/v{version}-{uuid.uuid4().hex}"
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(folder)
        self.spark.createDataFrame([(version, folder)], "version bigint, folder string").coalesce(1) \
            .write.mode("append").parquet(f"{self.base}/_versions")


class KeyedTable:
    """A stored table that a run changes by appending only the rows that changed.

    Rows lie in hash buckets of ``bucket_by``, so grouping or joining them by it needs
    no shuffle. ``merge`` reduces all rows appended so far to the current ones; it
    must give the same for repeated rows, so an append that is run again after a stop
    changes nothing. :meth:`compact` writes the reduced rows to a new folder and only
    then logs it: a compaction that stops leaves an unused folder and loses nothing.
    One job at a time may write.

    Bucketed files need a catalogue entry. It is made when needed and only names the
    folder, so the files can be read by any session.
    """

    def __init__(self, spark: SparkSession, base: str, schema: StructType, bucket_by: str,
                 merge: Callable[[DataFrame], DataFrame], buckets: int | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.bucket_by = bucket_by
        self.merge = merge
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _current(self) -> tuple[str, int] | None:
        """The newest logged folder and its number of buckets."""
        try:
            log = self.spark.read.schema("version bigint, folder string, buckets int").parquet(f"{self.base}/_folders")
        except AnalysisException:
            return None
        return log.agg(F.max(F.struct("version", "folder", "buckets")).alias("m")).select("m.folder", "m.buckets").first()

    def exists(self) -> bool:
        """Whether anything has been stored."""
        return self._current() is not None

    def _table(self, folder: str, buckets: int) -> str:
        name = f"keyed_{folder.rsplit('-', 1)[1]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                       f"CLUSTERED BY ({self.bucket_by}) INTO {buckets} BUCKETS LOCATION '{folder}'")
        return name

    def _insert(self, rows: DataFrame, folder: str, buckets: int) -> None:
        rows.select(*self.schema.names).repartition(buckets, self.bucket_by).write.insertInto(self._table(folder, buckets))

    def _start(self, rows: DataFrame) -> None:
        """Write ``rows`` to a new folder, then log it as the newest."""
        folder = f"{self.base}/rows-{uuid.uuid4().hex}"
        self._insert(rows, folder, self.buckets)
        try:
            version = self.spark.read.schema("version bigint").parquet(f"{self.base}/_folders").agg(F.max("version")).first()[0] + 1
        except AnalysisException:
            version = 0
        self.spark.createDataFrame([(version, folder, self.buckets)], "version bigint, folder string, buckets int").coalesce(1) \
            .write.mode("append").parquet(f"{self.base}/_folders")

    def append(self, rows: DataFrame) -> None:
        """Store changed rows."""
        current = self._current()
        if current is None:
            self._start(rows)
        else:
            self._insert(rows, *current)

    def changes(self) -> DataFrame:
        """All rows as they were appended since the last compaction, for reading a cursor."""
        current = self._current()
        if current is None:
            return self.spark.createDataFrame([], self.schema)
        name = self._table(*current)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def read(self) -> DataFrame:
        """The current rows."""
        return self.merge(self.changes())

    def compact(self) -> None:
        """Keep only the current rows from now on."""
        self._start(self.read())
