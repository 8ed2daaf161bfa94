"""File sources and sinks: delimited exports, visitor documents and access logs.

Exports are UTF-8 comma-separated text with a header. Fields holding the
delimiter, a quote or a line break are quoted with inner quotes doubled, and
leading or trailing spaces are kept, so reading an export back with
:func:`read_csv` returns exactly the rows written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.sources.storage import VersionedTable

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as delimited text with a header, one folder per ``partition_by`` value.

    Rows are rebalanced on the partition columns first, so each folder gets few
    files rather than one from every task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).options(**_CSV_OPTIONS).option("quoteAll", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`write_csv` with a declared schema (partition folders included)."""
    # A quoted empty field is an empty string and an unquoted one is NULL: the NULL marker used
    # here never occurs in text, so the reader does not turn empty strings into NULLs.
    opts = dict(_CSV_OPTIONS, multiLine="true", mode="FAILFAST", nullValue="\u0000")
    opts.pop("emptyValue")
    return spark.read.options(**opts).schema(schema).csv(path)


def read_documents(spark: SparkSession, path: str, schema: StructType, where: Column | None = None,
                   fmt: str = "json") -> DataFrame:
    """Documents read with a declared schema and an optional filter pushed to the scan."""
    df = spark.read.schema(schema).format(fmt).load(path)
    return df if where is None else df.where(where)


def write_documents(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON document per row (nested structs and maps kept)."""
    df.write.mode(mode).json(path)


def scan_logs(spark: SparkSession, root: str, day: str, pattern: str | None = None, dirs: str = "*") -> DataFrame:
    """Lines of ``access-<day>.log`` in every folder under ``root`` matching ``dirs``.

    Returns ``path`` (the file each line came from) and ``line``; ``pattern``
    is a regular expression the line must contain.
    """
    df = spark.read.text(f"{root.rstrip('/')}/{dirs}/access-{day}.log").select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )
    if pattern:
        df = df.where(F.col("line").rlike(pattern))
    return df


def sink_append(df: DataFrame, path: str, as_of=None, stamp_column: str = "sync_at", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Append rows to the table at ``path``, stamped with the run time when ``as_of`` is given."""
    if as_of is not None:
        df = df.withColumn(stamp_column, F.lit(str(as_of)).cast("timestamp_ntz"))
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace the snapshot table at ``path`` with ``df`` and return the stored snapshot.

    The snapshot is kept as versions (:class:`VersionedTable`): the new rows
    become the newest version and readers see only it; older versions stay
    untouched, so nothing is deleted and a failed run leaves the last snapshot
    in place. An empty ``df`` stores an empty snapshot.
    """
    table = VersionedTable(df.sparkSession, path)
    current = table.current_version()
    table.write(df, 0 if current is None else current + 1)
    return table.read(df.schema)
