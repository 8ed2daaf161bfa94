"""Near-duplicate vectors, found by a forest of random-projection trees.

Each tree splits all vectors again and again by the side of a random hyperplane they
lie on, until about ``leaf_size`` share a leaf; groups of near vectors are kept
together, so theirs may be larger. Vectors close to a split go to both sides.
Vectors are compared, by cosine in double precision, within leaves only; with enough
trees a pair above the threshold meets in one with the wanted probability.

All nodes of a level share one hyperplane, so a vector's leaves in a tree follow
from one code: a bit for each level, or both sides. Two codes tell whether two
vectors meet in a tree, so every pair is counted in the first leaf where it meets
and nowhere else. Leaves give counts and as many links as connect their vectors,
never the pairs. A leaf that is larger than planned is compared block by block in
tasks of their own.

Defined results for odd rows: vectors that are null, zero, or hold null or
non-finite components link with nothing, nor do those of another length than the
most frequent one in the sample. Equal vectors are linked with each other, compared
once, and counted each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import let_workers_import
from tradelens.operators.graphs import components, join_hot
from tradelens.sources.storage import stored


@dataclass(frozen=True)
class Forest:
    """Per tree and level: the hyperplane's direction and offset, and how near to it a vector counts on both sides."""

    directions: np.ndarray
    offsets: np.ndarray
    margins: np.ndarray

    def codes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector and tree, the sides it lies on and the levels where it goes to both, as bits."""
        sides = np.einsum("nd,tld->ntl", vectors, self.directions) - self.offsets
        bits = 1 << np.arange(self.offsets.shape[1])
        return (sides > 0) @ bits, (np.abs(sides) < self.margins) @ bits


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _splits(sides: np.ndarray, threshold: float, spill: float) -> tuple[np.ndarray, np.ndarray]:
    """Per hyperplane (the columns of ``sides``), where it splits the sample and how near to it a vector counts on both sides.

    A split near the median is preferred, but one that cuts through a dense group
    moves to where fewer vectors lie, so that the group stays together.
    """
    ordered = np.sort(sides, axis=0)
    reach = ((1 - threshold) / 2) ** 0.5  # how far from their middle two vectors at the threshold lie, typically
    offsets, least = np.median(sides, axis=0), np.inf
    for share in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65, 0.3, 0.7):
        at = ordered[int(share * len(ordered))] if share != 0.5 else offsets
        cut = (np.abs(sides - at) < reach).mean(0) * (2 * share**2 + 2 * (1 - share) ** 2) ** 2
        offsets, least = np.where(cut < least, at, offsets), np.minimum(cut, least)
    return offsets, np.quantile(np.abs(sides - offsets), spill, axis=0)


def _near_pairs(sample: np.ndarray, threshold: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that are hard to keep together: each vector with its farthest near one in the sample, and with a made-up one at the threshold.

    The made-up ones stand for groups of which the sample holds a single vector.
    """
    aside = rng.normal(size=sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(1e-12, np.linalg.norm(aside, axis=1, keepdims=True))
    one, other = [sample], [threshold * sample + (1 - threshold**2) ** 0.5 * aside]
    for start in range(0, len(sample), 500):
        part = sample[start : start + 500]
        cosines = part @ sample.T
        cosines[(cosines < threshold) | (np.arange(len(sample)) == start + np.arange(len(part))[:, None])] = np.inf
        paired = np.flatnonzero(np.isfinite(cosines.min(1)))
        one.append(part[paired])
        other.append(sample[cosines[paired].argmin(1)])
    return np.concatenate(one), np.concatenate(other)


def grow(sample: np.ndarray, count: int, threshold: float, leaf_size: int, recall: float, spill: float = 0.1, seed: int = 3) -> Forest:
    """A forest for ``count`` vectors like those of ``sample``, which sets where the levels split.

    The number of trees is such that a pair at the threshold meets with probability
    ``recall`` even where the splits part most pairs. That is measured on pairs near
    the sample's vectors: half of the trial hyperplanes find the pairs that are
    parted most often, the other half tell how often.
    """
    rng = np.random.default_rng(seed)
    levels = max(0, ceil(log2(max(1, count) / leaf_size)))
    trial = rng.normal(size=(sample.shape[1], 1000))
    offsets, margins = _splits(sample @ trial, threshold, spill)
    one, other = (pair @ trial - offsets for pair in _near_pairs(sample, threshold, rng))
    parted = ((one > 0) != (other > 0)) & (np.abs(one) >= margins) & (np.abs(other) >= margins)
    worst = np.argsort(parted[:, ::2].mean(1))[-20:]
    meet = (1 - parted[worst, 1::2].mean()) ** levels
    trees = 1 if meet >= recall else ceil(log(1 - recall) / log(1 - meet))
    directions = rng.normal(size=(trees, levels, sample.shape[1]))
    offsets, margins = _splits(sample @ directions.reshape(-1, sample.shape[1]).T, threshold, spill)
    return Forest(directions, offsets.reshape(trees, levels), margins.reshape(trees, levels))


def compare(group: pd.DataFrame, tree: int, leaf: int, across: bool, threshold: float) -> pd.DataFrame:
    """For each class in a leaf: vectors linked with it that it meets here first, and a class that it is tied to."""
    vectors = unit(np.stack(group["vector"]))
    codes, both = np.stack(group["codes"]), np.stack(group["both"])
    near = np.triu(vectors @ vectors.T >= threshold, 1)
    if across:
        block = group["block"].to_numpy()
        near &= block[:, None] != block
    a, b = np.nonzero(near)
    apart = (codes[a, : tree + 1] ^ codes[b, : tree + 1]) & ~(both[a, : tree + 1] | both[b, : tree + 1])
    # Where both vectors go to both sides they meet twice; the first leaf counts.
    first = (apart[:, :tree] != 0).all(1) & (leaf & both[a, tree] & both[b, tree] == 0)
    a, b = a[first], b[first]
    sizes, n = group["n"].to_numpy(), len(group)
    links = np.bincount(a, sizes[b], n) + np.bincount(b, sizes[a], n)
    tied = np.arange(n)
    while True:  # every vector takes the smallest label among its neighbours until none changes
        label = tied.copy()
        np.minimum.at(label, a, tied[b])
        np.minimum.at(label, b, tied[a])
        label = label[label]
        if (label == tied).all():
            break
        tied = label
    ids = group["id"].to_numpy()
    out = pd.DataFrame({"a": ids, "b": ids[tied], "links": links.astype("int64")})
    return out[out["links"] > 0]


def link(
    table: DataFrame,
    id_column: str,
    vector_column: str,
    threshold: float = 0.9,
    leaf_size: int = 500,
    recall: float = 0.99,
    sample_rows: int = 4000,
) -> DataFrame:
    """One row for each row of ``table``: ``id``, ``n_links`` (other rows at or above the threshold), ``component_id``.

    The forest is fitted to at most ``sample_rows`` vectors; all are indexed.
    """
    rows = table.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    usable = F.expr(
        "vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(vector, x -> x != 0)"
    )
    rows = stored(rows.select("id", F.when(usable, F.col("vector")).alias("vector"), F.xxhash64("vector").alias("key")), "vectors")
    classes = rows.where("vector is not null").groupBy("key", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    classes = stored(classes, "classes")
    sample = [r[0] for r in classes.orderBy("key").limit(sample_rows).select("vector").collect()]
    if not sample:
        return rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    length = Counter(map(len, sample)).most_common(1)[0][0]
    fitting = classes.where(F.size("vector") == length)
    forest = grow(unit(np.array([v for v in sample if len(v) == length])), fitting.count(), threshold, leaf_size, recall)
    let_workers_import(table.sparkSession)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.iloc[start : start + 2000]
                codes, both = forest.codes(unit(np.stack(part["vector"])))
                row, tree = (x.ravel() for x in np.indices(codes.shape))
                leaf, free = codes[row, tree] & ~both[row, tree], both[row, tree]
                for level in range(forest.offsets.shape[1]):  # a vector near a split is in the leaves of both sides
                    twice = np.flatnonzero(free >> level & 1)
                    row, tree, free = (np.append(x, x[twice]) for x in (row, tree, free))
                    leaf = np.append(leaf, leaf[twice] | 1 << level)
                # Levels where the vector lies on one side only keep that side's bit.
                yield part.iloc[row].assign(codes=list(codes[row]), both=list(both[row]), leaf=tree.astype("int64") << 40 | leaf)

    kind = classes.schema["vector"].dataType.simpleString()
    placed = fitting.select("id", "n", "vector").mapInPandas(
        place, f"id {classes.schema['id'].dataType.simpleString()}, n bigint, vector {kind}, codes array<bigint>, both array<bigint>, leaf bigint"
    )
    placed = stored(placed, "leaves")
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / (4 * leaf_size)).alias("blocks"))
    # Each block of a large leaf meets itself and every other: one cell for each two blocks.
    cells = (
        join_hot(placed.withColumn("own", F.col("leaf")), blocks, "leaf")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("own", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "id", "n", "vector", "codes", "both")
    )

    def meet(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        leaf, low, high = map(int, key)
        return compare(group, leaf >> 40, leaf & (1 << 40) - 1, low != high, threshold)

    met = stored(cells.groupBy("own", "low", "high").applyInPandas(meet, "a bigint, b bigint, links bigint"), "met")
    totals = met.groupBy("a").agg(F.sum("links").alias("links"))
    roots = components(met.select("a", "b"))
    found = (
        classes.join(totals, F.col("id") == F.col("a"), "left")
        .join(roots, F.col("id") == F.col("node"), "left")
        .select("key", F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    linked = join_hot(rows.where("vector is not null"), found, "key").where("vector = same")
    alone = rows.where("vector is null").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return linked.select("id", "n_links", "component_id").unionByName(alone)
