"""Merging a batch into a stored table: insert-ignore, upsert and column update.

Plain Parquet tables cannot be updated in place, so each operator returns the
merged table as a DataFrame; the caller writes it to a new location (never
over a path the same plan reads) and swaps it in. Every operator is a keyed
anti-join or left join plus a per-key reduction; per-key reductions use
``max``/``min`` over structs, which combine map-side, so a key repeated many
times in a batch never gathers its rows into one task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _latest(df: DataFrame, keys: list[str], order_by: list[str] | None, newest: bool) -> DataFrame:
    """One row per key: the greatest (or least) by ``order_by`` then by every other column."""
    values = [c for c in df.columns if c not in keys]
    if not values:
        return df.select(*keys).distinct()
    order = list(order_by or [])
    packed = F.struct(*(F.col(c).alias(f"_o{i}") for i, c in enumerate(order)), *(F.col(c) for c in values))
    pick = F.max(packed) if newest else F.min(packed)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *(F.col(f"_row.{c}").alias(c) for c in values))


def newest_rows(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the newest by ``order_by``."""
    return _latest(df, keys, order_by, newest=True).select(*df.columns)


def insert_ignore(target: DataFrame, batch: DataFrame, keys: list[str], order_by: list[str] | None = None,
                  origin: str | None = None) -> DataFrame:
    """Stored rows unchanged plus each unseen key of ``batch`` once (the earliest by ``order_by``).

    With ``origin`` set, a column of that name tells ``stored`` from ``new`` rows.
    """
    batch = batch.select(*target.columns)
    fresh = _latest(batch, keys, order_by, newest=False).join(target.select(*keys), keys, "left_anti")
    fresh = fresh.select(*target.columns)
    if origin is None:
        return target.unionByName(fresh)
    return target.withColumn(origin, F.lit("stored")).unionByName(fresh.withColumn(origin, F.lit("new")))


def upsert(target: DataFrame, incoming: DataFrame, keys: list[str], order_by: list[str],
           origin: str | None = None) -> DataFrame:
    """Insert new keys and replace every non-key column of existing ones with the newest incoming row.

    NULLs in the incoming row replace stored values. With ``origin`` set, a
    column tells ``stored``, ``replaced`` and ``inserted`` rows apart.
    """
    latest = _latest(incoming.select(*target.columns), keys, order_by, newest=True)
    kept = target.join(latest.select(*keys), keys, "left_anti")
    if origin is None:
        return kept.unionByName(latest)
    known = target.select(*keys).distinct().withColumn("_known", F.lit(True))
    tagged = latest.join(known, keys, "left").select(
        *target.columns,
        F.when(F.col("_known"), F.lit("replaced")).otherwise(F.lit("inserted")).alias(origin),
    )
    return kept.withColumn(origin, F.lit("stored")).unionByName(tagged)


def update_columns(target: DataFrame, patch: DataFrame, keys: list[str], columns: list[str],
                   guard: Column | None = None, flag: str | None = None) -> DataFrame:
    """Overwrite ``columns`` of stored rows whose keys match ``patch`` (NULLs included); never insert.

    ``guard`` (over the stored columns) limits which stored rows may change.
    ``patch`` must hold at most one row per key. With ``flag`` set, a boolean
    column marks the rows that changed.
    """
    p = patch.select(*keys, *(F.col(c).alias(f"_new_{c}") for c in columns)).withColumn("_hit", F.lit(True))
    joined = target.join(p, keys, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    if guard is not None:
        hit = hit & F.coalesce(guard, F.lit(False))
    out = [F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c in target.columns]
    if flag is not None:
        out.append(hit.alias(flag))
    return joined.select(*out)
