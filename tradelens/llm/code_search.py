"""Exact nearest neighbours of binary codes by Hamming distance, with a multi-index that grows its search.

A 64-bit code is cut into four segments, each with an index of its own. A code that
differs from a query in at most ``s`` bits differs in some segment in few: once the
segments have been searched up to radii ``r1`` to ``r4``, all codes within
``r1 + r2 + r3 + r4 + 3`` bits have been seen. The search grows the radii step by
step, and a query is done when its k-th verified distance lies within that bound.
Several searches reach the same code; only the first of them counts it. Once a query
has k neighbours, only codes at least as near as the last of them are passed on.

Defined results for odd rows: rows without a code are neither searched nor found;
equal distances go by id; a row is not its own neighbour, but others with its code
are; a row that occurs again with the same id and code counts once; with fewer than
k others, all are returned.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.sources.storage import stored

SEGMENTS = 4
BITS = 64 // SEGMENTS
#: Segment searches (segment, radius) in each round. The first rounds search all segments, later ones grow one at a time.
ROUNDS = [
    [(s, r) for r in (0, 1) for s in range(SEGMENTS)],
    [(s, r) for r in (2, 3) for s in range(SEGMENTS)],
    *[[(s, r) for s in half] for r in range(4, BITS + 1) for half in ((0, 1), (2, 3))],
]
#: The place of each segment search in the order of all.
PLACES = {search: i for i, search in enumerate(search for searches in ROUNDS for search in searches)}


def sign_code(vector_column: str) -> Column:
    """The signs of a vector's components as a code; null if the vector or a component is null or not a number.

    A vector of more than 64 components is folded: each bit is the sign of the sum of every 64th component.
    """
    v = vector_column
    total = f"aggregate(sequence(i + 1, size({v}), 64), 0D, (a, k) -> a + element_at({v}, k))"
    return F.expr(
        f"if(forall({v}, x -> x is not null and not isnan(x)),"
        f" aggregate(slice(sequence(0, 63), 1, size({v})), 0L, (code, i) -> code | if({total} > 0, shiftleft(1L, i), 0L)), null)"
    )


def _masks(radius: int) -> Column:
    """All segment values with ``radius`` bits set, as an array that Spark computes once."""
    values = ",".join(str(v) for v in range(1 << BITS) if v.bit_count() == radius)
    return F.expr(f"cast(split('{values}', ',') as array<int>)")


def _segment(code: str, segment: int) -> str:
    return f"cast(shiftrightunsigned({code}, {BITS * segment}) & {(1 << BITS) - 1} as int)"


def _first_search() -> Column:
    """The place of the first search that reaches ``code`` from ``query``."""
    apart = [f"bit_count({_segment('(query ^ code)', s)})" for s in range(SEGMENTS)]
    places = [",".join(str(PLACES[s, r]) for r in range(BITS + 1)) for s in range(SEGMENTS)]
    return F.least(*[F.expr(f"element_at(array({p}), {bits} + 1)") for p, bits in zip(places, apart)])


def nearest(queries: DataFrame, table: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``table`` for each row of ``queries``: ``query_id, rank, id, distance``.

    Both have columns ``id`` (unique among the queries) and ``code`` (bigint).
    """
    by_id = Window.partitionBy("code").orderBy("id")
    # Of the rows with one code only the first k + 1 can be among the nearest of another row or of one of them.
    codes = (
        table.where("code is not null")
        .select("id", "code")
        .distinct()
        .withColumn("place", F.row_number().over(by_id))
        .where(F.col("place") <= k + 1)
        .groupBy("code")
        .agg(F.collect_list("id").alias("ids"))
    )
    index = stored(
        codes.select("code", "ids", F.explode(F.array(*[
            F.struct(F.lit(s).alias("segment"), F.expr(_segment("code", s)).alias("value")) for s in range(SEGMENTS)
        ])).alias("at")).select("code", "ids", "at.*"),
        "index",
    )
    active = queries.where("code is not null").select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct()
    active = stored(active.withColumn("far", F.lit(64)), "queries")  # far: the distance of the k-th neighbour so far
    best = None
    done = []
    bounds = list(accumulate(len(r) for r in ROUNDS))
    for searches, bound in zip(ROUNDS, bounds):
        probes = None
        for segment, radius in searches:
            value = F.expr(_segment("query", segment)).bitwiseXOR(F.col("mask"))
            some = active.select("query_id", "query", "far", F.explode(_masks(radius)).alias("mask"))
            some = some.select("query_id", "query", "far", F.lit(segment).alias("segment"), value.alias("value"),
                               F.lit(PLACES[segment, radius]).alias("search"))
            probes = some if probes is None else probes.unionByName(some)
        # Spark takes the probes for as small as the queries they come from and would broadcast them; the hint prevents that.
        found = (
            probes.join(index.hint("merge"), ["segment", "value"])
            .where((F.col("search") == _first_search()) & F.expr("bit_count(query ^ code) <= far"))
            .select("query_id", "query", "ids", F.expr("bit_count(query ^ code)").alias("distance"))
            .select("query_id", "query", F.explode("ids").alias("id"), "distance")
            .where("id != query_id")
        )
        if best is not None:
            found = found.unionByName(best)
        order = Window.partitionBy("query_id").orderBy("distance", "id")
        best = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "nearest")
        # The number of searches so far is one more than the distance within which all codes have been seen.
        last = best.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("far"))
        last = stored(last.select("query_id", F.when(F.col("n") == k, F.col("far")).otherwise(64).alias("far")), "farthest")
        proven = last.where(F.col("far") < bound).select("query_id")
        if bound == bounds[-1]:
            done.append(best)
            break
        done.append(best.join(proven, "query_id", "left_semi"))
        active = active.drop("far").join(last, "query_id", "left").withColumn("far", F.coalesce("far", F.lit(64)))
        active = stored(active.where(F.col("far") >= bound), "queries")
        best = best.join(proven, "query_id", "left_anti").drop("rank")
        if active.isEmpty():
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select("query_id", "rank", "id", "distance")
