"""A Merkle manifest of a table: one digest for the whole, and for each row a proof that it belongs to it.

The rows of a group, in their order, are the leaves of a tree; the groups' roots
are the leaves of a top tree. Every node is labelled with the interval of leaf
ranks that it covers. Its parent is the interval one level up that contains it,
found by a join on the interval's place in that level, and its siblings are what
the parent's interval holds beside its own. A node has at most ``FANOUT``
children, so no task gathers more, however large a group is.

Defined results for odd rows: a null is a value of its own, also as a group;
repeated rows are leaves of their own; an empty table has no proofs; a group of
one row has the row's digest as its root. Columns named like the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.sources.storage import stored

FANOUT = 16


def record_digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of the values: ``-`` for a null, else the length in UTF-8 bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of its proof."""
    return F.aggregate(steps, leaf, lambda done, s: F.sha2(F.concat(s["left"], done, s["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf's to the root's, each level from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def prove(rows: DataFrame, group_column: str, order_columns: Sequence[str], digest_column: str) -> DataFrame:
    """``rows`` with the root of their group's tree (``subroot``), the ``root`` of all, and the ``steps`` of their proof.

    A step holds the digests ``left`` and ``right`` of a node on the way up, each joined to one text.
    """
    others = [c for c in rows.columns if c not in (digest_column, "subroot", "root", "steps")]
    leaves = stored(
        rows.select(
            F.col(group_column).alias("group"), F.struct(*others).alias("row"), F.col(digest_column).alias("digest"),
        ),
        "leaves",
    )
    trees = _grow(_ranked(leaves, [f"row.{c}" for c in order_columns]))
    subroots = stored(_tops(trees), "subroots")
    top = _grow(_ranked(subroots.select(F.lit(0).alias("group"), F.struct("tree").alias("row"), "digest"), ["row.tree"]))
    whole = _tops(top).select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("steps"))
    above = _descend(top, whole).select("row.tree", F.col("digest").alias("subroot"), "root", "steps")
    return _descend(trees, stored(above, "subroot-proofs")).select(
        "row.*", F.col("digest").alias(digest_column), "subroot", "root", "steps"
    )


def _ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Leaves with their ``tree`` (numbered in the order of groups), its ``size``, and their rank interval ``low`` to ``high``.

    Rows are sorted over all tasks and counted for each task and group, so a large group is ranked in many tasks.
    """
    keys = ["group", *order, "digest"]
    placed = stored(
        leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "ranked"
    ).withColumn("task", F.shiftright("place", 33))
    runs = placed.groupBy("group", "task").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("group").alias("of"), F.col("task").alias("by"), "first",
        F.min("first").over(whole).alias("tree"), F.sum("rows").over(whole).alias("size"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
    )
    rank = F.col("before") + F.col("place") - F.col("first")
    return placed.join(runs, F.col("group").eqNullSafe(F.col("of")) & (F.col("task") == F.col("by"))).select(
        "tree", "size", rank.alias("low"), (rank + 1).alias("high"), "digest", "row"
    )


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of each level above the leaves, each with its interval, digest and children."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, levels = leaves, []
    while not levels or FANOUT ** len(levels) < largest:
        child = [c for c in nodes.columns if c in ("low", "high", "digest", "row")]
        joined = F.array_join(F.transform("children", lambda c: c["digest"]), "")
        nodes = nodes.groupBy("tree", "size", _place(len(levels) + 1).alias("place")).agg(
            F.array_sort(F.collect_list(F.struct(*child))).alias("children")
        ).select(
            "tree", "size", F.col("children")[0]["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
            F.when(F.col("size") == 1, F.col("children")[0]["digest"]).otherwise(F.sha2(joined, 256)).alias("digest"), "children",
        )
        levels.append(stored(nodes, "nodes"))
        nodes = levels[-1].where("high - low < size").drop("children")
    return levels


def _place(level: int, low: str = "low") -> Column:
    """Which of a level's intervals a leaf rank falls in."""
    return F.expr(f"{low} div {FANOUT**level}")


def _tops(levels: Sequence[DataFrame]) -> DataFrame:
    """Each tree's highest node, the one that covers all its leaves."""
    tops = [nodes.where("high - low = size").select("tree", "digest") for nodes in levels]
    for more in tops[1:]:
        tops[0] = tops[0].unionByName(more)
    return tops[0]


def _step(children: Column, low: Column, high: Column) -> Column:
    """The siblings of the interval from ``low`` to ``high`` within its parent."""
    def digests(nodes: Column) -> Column:
        return F.array_join(F.transform(nodes, lambda c: c["digest"]), "")

    return F.struct(
        digests(F.filter(children, lambda c: c["high"] <= low)).alias("left"),
        digests(F.filter(children, lambda c: c["low"] >= high)).alias("right"),
    )


def _descend(levels: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """Each leaf's ``row`` and ``digest``, what ``above`` says of its tree, and its ``steps`` followed by those above the tree."""
    said = [c for c in above.columns if c not in ("tree", "steps")]
    parents = None
    for level, nodes in reversed(list(enumerate(levels, 1))):
        found = nodes.where("high - low = size").join(above, "tree")
        if parents is not None:
            inside = nodes.where("high - low < size").withColumn("place", _place(level + 1)).join(
                parents.select(
                    "tree", _place(level + 1).alias("place"), F.col("low").alias("from"), F.col("high").alias("to"),
                    F.col("children").alias("siblings"), "steps", *said,
                ),
                ["tree", "place"],
            ).where("from <= low and high <= to")
            step = _step(F.col("siblings"), F.col("low"), F.col("high"))
            found = found.unionByName(
                inside.withColumn("steps", F.concat(F.array(step), "steps")).select(*found.columns)
            )
        parents = found
    step = _step(F.col("children"), F.col("leaf.low"), F.col("leaf.high"))
    return parents.select("*", F.explode("children").alias("leaf")).select(
        "leaf.row", "leaf.digest", *said,
        F.when(F.col("size") == 1, F.col("steps")).otherwise(F.concat(F.array(step), "steps")).alias("steps"),
    )
