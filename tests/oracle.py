"""Compare a Spark DataFrame with a DuckDB statement over the same extracts."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, DecimalType, MapType, StructType


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    """Run ``sql`` with every ``<root>/*.parquet`` registered as a view of its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value, kind: DataType):
    if value is None:
        return None
    if isinstance(kind, StructType):
        items = list(value.values()) if isinstance(value, dict) else list(value)
        return tuple(_norm(v, f.dataType) for v, f in zip(items, kind.fields))
    if isinstance(kind, MapType):
        pairs = value.items() if isinstance(value, dict) else value
        return frozenset((_norm(k, kind.keyType), _norm(v, kind.valueType)) for k, v in pairs)
    if isinstance(kind, ArrayType):
        return tuple(_norm(v, kind.elementType) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(kind, DecimalType) and isinstance(value, (int, float, Decimal)):
        exact = Decimal(repr(value)) if isinstance(value, float) else Decimal(value)
        return exact.quantize(Decimal(1).scaleb(-kind.scale)).normalize()
    if isinstance(value, (int, Decimal)):
        return Decimal(value).normalize() if isinstance(value, Decimal) else Decimal(value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows, schema: StructType) -> Counter:
    return Counter(tuple(_norm(v, f.dataType) for v, f in zip(row, schema.fields)) for row in rows)


def assert_same_rows(df: DataFrame, root: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert ``df`` and ``sql`` hold the same multiset of rows; returns the row count."""
    if columns is not None:
        assert df.columns == columns, f"columns {df.columns} != {columns}"
    got = df.collect()
    want = duckdb_rows(root, sql)
    g, w = normalise(got, df.schema), normalise(want, df.schema)
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} duckdb {len(want)}\n only in duckdb: {missing}\n only in spark: {extra}"
        )
    return len(got)
