"""Near-duplicate texts by SimHash, found through the anchors of a covering code.

Fingerprints have 64 bits. Their lower 63 bits are compared through the code words
of the perfect Hamming code of that length: every 63-bit word is a code word or
one bit away from exactly one. Fingerprints at most two bits apart have a word
between them that is at most one bit from either, and the anchor covering that
word is at most two bits from either. So each fingerprint goes to every anchor
within two bits, 32 at most, and only fingerprints with a common anchor are
compared. No anchor can gather more than 4034 different fingerprints, whatever
the data, and no near pair is missed.

Defined results for odd rows: null texts count as empty; a text without words has
fingerprint 0; rows with equal texts, repeated rows included, have equal
fingerprints and so one component; a null id is kept and never names a component
unless it has no other id.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tradelens.llm.common import let_workers_import, with_text_columns
from tradelens.operators.graphs import components, join_hot
from tradelens.sources.storage import stored

HASH_SEED = 42
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's SimHash as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A bit is 1 if it is set in over half of the XXH64 hashes of the shingles.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)), np.uint64, len(last))
    # Bit j of each of the eight bytes is summed in a byte of its own, 255 hashes at a time.
    blocks = np.arange(0, len(hashes), 255)
    counts = np.empty((8, 8), np.int64)
    for j in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(j)) & _LANES, blocks)
        counts[:, j] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    bits = (counts.reshape(64) * 2 > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(
    docs: DataFrame, keep: Sequence[str], text_column: str = "text", shingle_words: int = 3, name: str = "fingerprint"
) -> DataFrame:
    """The columns ``keep`` of every row, then its text's fingerprint under ``name``."""
    return with_text_columns(
        docs, text_column, keep, lambda texts: [[fingerprint(t, shingle_words) for t in texts]],
        [StructField(name, LongType())],
    )


def with_anchors(fingerprints: DataFrame) -> DataFrame:
    """One row for each fingerprint and code word within two bits of its lower 63 bits."""
    # Bit i - 1 of a word stands at place i. The places of a code word's ones, combined by XOR, give 0;
    # those of another word give the place of the one bit that separates it from its code word.
    masks = [sum(1 << (i - 1) for i in range(1, 64) if i >> k & 1) for k in range(6)]
    place = " + ".join(f"shiftleft(bit_count(word & {mask}L) & 1, {k})" for k, mask in enumerate(masks))
    nearest = "if(place = 0, word, word ^ shiftleft(1L, place - 1))"
    second = (
        "transform(filter(sequence(1, 63), i -> i < (i ^ place)),"
        " i -> word ^ shiftleft(1L, i - 1) ^ shiftleft(1L, (i ^ place) - 1))"
    )
    return (
        fingerprints.select("fingerprint", F.expr(f"fingerprint & {2**63 - 1}L").alias("word"))
        .withColumn("place", F.expr(place))
        .select("fingerprint", F.expr(f"explode(concat(array({nearest}), {second}))").alias("anchor"))
    )


def spanning_links(values: np.ndarray, distance: int) -> np.ndarray:
    """Pairs of values at most ``distance`` bits apart that connect all those connected by such pairs."""
    values = np.asarray(values, np.int64).view(np.uint64)
    links, left, frontier = [], values, []
    while frontier or len(left):
        if not frontier:
            frontier, left = [left[0]], left[1:]
        one = frontier.pop()
        near = np.bitwise_count(left ^ one) <= distance
        found, left = left[near], left[~near]
        links.append(np.stack([np.full(len(found), one), found], 1))
        frontier += list(found)
    return np.concatenate(links).view(np.int64) if links else np.zeros((0, 2), np.int64)


def near_duplicates(docs: DataFrame, id_column: str, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` with ``component_id``, the smallest id reachable by links.

    Rows are linked if their values in ``fingerprint`` differ in at most
    ``max_distance`` (0 to 2) bits. ``docs`` is read more than once and should be stored.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("anchors are shared by all fingerprints up to two bits apart, not more")
    classes = stored(docs.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "fingerprints")
    met = (
        with_anchors(classes)
        .groupBy("anchor")
        .agg(F.collect_list("fingerprint").alias("fingerprints"))
        .where(F.size("fingerprints") > 1)
        .select("fingerprints")
    )
    let_workers_import(docs.sparkSession)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for values in batch["fingerprints"]:
                yield pd.DataFrame(spanning_links(values, max_distance), columns=["a", "b"])

    roots = components(met.mapInPandas(compare, "a bigint, b bigint")).withColumnRenamed("node", "fingerprint")
    rooted = classes.join(roots, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    rooted = stored(rooted, "components")
    named = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = join_hot(rooted, named, "component").select("fingerprint", "component_id")
    return join_hot(docs, named, "fingerprint")
