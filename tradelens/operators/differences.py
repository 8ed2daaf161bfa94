"""Differences between two large versions of a table, found by reading only the parts that differ.

A version is stored in sections of neighbouring keys, and beside it a row count and a
checksum of each section. Comparing two versions reads the checksums first, and then
only the folders of the sections whose checksums differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: The folder column that holds a row's section.
SECTION = "__section"


def _read_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema, StructField(SECTION, IntegerType())])).parquet(f"{path}/rows")


def store_sections(rows: DataFrame, path: str, key: str, keys_in_a_run: int = 10_000, sections: int = 1000) -> None:
    """Write ``rows`` to the new folder ``path`` so that :func:`differences` can compare them.

    ``key`` is an integer column without nulls. Runs of ``keys_in_a_run`` keys are dealt to ``sections``
    in turn; versions to be compared need the same two numbers. However large the table,
    there are no more checksums than sections.
    """
    section = F.pmod(F.floor(F.col(key) / keys_in_a_run), F.lit(sections)).cast("int")
    rows.withColumn(SECTION, section).hint("rebalance", SECTION).write.partitionBy(SECTION).parquet(f"{path}/rows")
    # Hashes skip nulls, so where they are counts too.
    written = _read_rows(rows.sparkSession, path, rows.schema)
    values = [F.col(f"`{c}`") for c in rows.columns]
    digest = F.sum(F.xxhash64(*values, *[v.isNull() for v in values]).cast("decimal(38,0)"))
    written.groupBy(SECTION).agg(F.count(F.lit(1)).alias("n"), digest.alias("digest")).coalesce(1).write.parquet(f"{path}/checksums")


def differences(spark: SparkSession, old_path: str, new_path: str, key: str, schema: StructType) -> DataFrame:
    """Keys that were ``added``, ``removed`` or ``changed`` between two stored versions, and which columns changed.

    Returns ``key, change, columns``. Keys are unique in each version; both have the columns of ``schema``.
    """
    sums = "n bigint, digest decimal(38,0)"
    old, new = (
        spark.read.schema(f"{SECTION} int, {sums}").parquet(f"{path}/checksums").select(SECTION, F.struct("n", "digest").alias(side))
        for path, side in ((old_path, "old"), (new_path, "new"))
    )
    apart = [r[0] for r in old.join(new, SECTION, "full").where("not old <=> new").select(SECTION).collect()]

    def side(path: str, name: str) -> DataFrame:
        rows = _read_rows(spark, path, schema).where(F.col(SECTION).isin(apart))
        return rows.select(key, F.struct(*[F.col(f"`{c}`") for c in schema.names if c != key]).alias(name))

    old, new = side(old_path, "old"), side(new_path, "new")

    def changed(column: str) -> Column:
        return F.when(~F.col("old")[column].eqNullSafe(F.col("new")[column]), F.lit(column))

    columns = F.array_compact(F.array(*[changed(c) for c in schema.names if c != key]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        old.join(new, key, "full")
        .where("not old <=> new")
        .select(key, change.alias("change"), F.when(change == "changed", columns).otherwise(F.array().cast("array<string>")).alias("columns"))
    )
