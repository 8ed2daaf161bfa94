"""Packing of tokenized documents into as few fixed-length sequences as possible.

Only lengths matter for packing, and there are at most as many as a sequence has
tokens. So the plan is made from the count of pieces of each length, however many
documents there are. First, pairs that provably belong together are fixed: no other
way to fill a sequence that holds the one can be better (Martello and Toth's
dominance). What remains is packed best-fit, longest first. Then every piece takes
the place that the plan gives to its length and its rank among pieces of that length.

Defined results for odd rows: a null or empty text is a document of the end token
alone; repeated rows are packed each; a null id is kept; no rows give no pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tradelens.llm.common import chunks, let_workers_import, slices
from tradelens.llm.word_tokens import word_tokenizer
from tradelens.sources.storage import stored

END_TOKEN = 1


def pieces(docs: DataFrame, id_column: str, text_column: str, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """Each document's tokens and the end token, cut every ``capacity`` tokens.

    ``start`` counts the document's tokens before a piece. ``task`` and ``rank``
    number the pieces of one length: ``rank`` counts them within a task.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    numbers = ("piece", "start", "length", "ids_crc32", "task", "rank")
    schema = StructType([source.schema["id"], *[StructField(n, LongType()) for n in numbers]])
    let_workers_import(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path).encode
        end = np.array([END_TOKEN], "<u4").tobytes()
        task = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in slices(batches):
            rows, found = [], []
            for row, ids in enumerate(ids for group in chunks(batch.column(1).to_pylist()) for ids in encode(group)):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start : 4 * (start + capacity)]
                    length = len(own) // 4
                    rows.append(row)
                    found.append((piece, start, length, zlib.crc32(own), task, seen[length]))
                    seen[length] += 1
            columns = np.array(found, np.int64).reshape(-1, len(numbers)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns)], names=schema.names
            )

    return source.mapInArrow(run, schema)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to fill sequences: (number of sequences, [(length, pieces of that length in each)]) for each pattern."""
    left = {size: n for size, n in counts.items() if n}
    patterns = _fixed_pairs(left, capacity)
    open_patterns: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    rooms: list[int] = []

    def put(number: int, filled: list[tuple[int, int]], room: int) -> None:
        if number and room not in open_patterns:
            insort(rooms, room)
        if number:
            open_patterns.setdefault(room, []).append((number, filled))

    for size in sorted(left, reverse=True):
        count = left[size]
        while count:
            at = bisect_left(rooms, size)
            room, number, filled = capacity, count, []
            if at < len(rooms):
                room = rooms[at]
                number, filled = open_patterns[room].pop()
                if not open_patterns[room]:
                    del open_patterns[room], rooms[at]
            # The tightest sequence stays the tightest until nothing more of this length fits.
            each = room // size
            full = min(number, count // each)
            rest = min(count - full * each, each) if full < number else 0
            put(full, [*filled, (size, each)], room - each * size)
            put(int(rest > 0), [*filled, (size, rest)], room - rest * size)
            if filled:
                put(number - full - (rest > 0), filled, room)
            count -= full * each + rest
    return patterns + [p for group in open_patterns.values() for p in group]


def _fixed_pairs(left: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Take pieces out of ``left`` that can be fixed without losing the best packing, as patterns.

    For the longest piece left, a partner that fills its sequence exactly is at
    least as good as any other content. So is the longest partner that fits, if no
    two pieces fit in its stead, and so is no partner, if none fits.
    """
    patterns = []
    sizes = sorted(left)

    def take(size: int, number: int) -> None:
        left[size] -= number
        if not left[size]:
            del left[size]
            sizes.pop(bisect_left(sizes, size))

    for size in sorted(left, reverse=True):
        while left.get(size):
            room = capacity - size
            at = bisect_right(sizes, room) - 1
            partner = sizes[at] if at >= 0 else 0
            if partner == size and left[size] == 1:
                partner = sizes[at - 1] if at else 0
            if not partner:
                number = left[size] if sizes[0] > room else 1
                patterns.append((number, [(size, 1)]))
                take(size, number)
                continue
            two_least = 2 * sizes[0] if left[sizes[0]] > 1 else sizes[0] + (sizes[1] if len(sizes) > 1 else capacity)
            if partner != room and two_least <= room:
                break
            if partner == size:
                number = left[size] // 2
                patterns.append((number, [(size, 2)]))
                take(size, 2 * number)
            else:
                number = min(left[size], left[partner])
                patterns.append((number, [(size, 1), (partner, 1)]))
                take(size, number)
                take(partner, number)
    return patterns


def _places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Columns length, first rank, first sequence, pieces in each sequence, offset; ordered by length and first rank."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for number, filled in patterns:
        offset = 0
        for size, each in filled:
            rows.append((size, ranks.get(size, 0), sequence, each, offset))
            ranks[size] = ranks.get(size, 0) + number * each
            offset += size * each
        sequence += number
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def pack(docs: DataFrame, id_column: str, text_column: str, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """One row for each piece: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``."""
    cut = stored(pieces(docs, id_column, text_column, tokenizer_path, capacity), "pieces")
    counts = cut.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    key = (F.col("task") * (capacity + 1) + F.col("length")).alias("key")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select(key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    lengths, ranks, sequences, each, offsets = _places(plan(histogram, capacity))
    order = lengths << 44 | ranks
    ranked = cut.withColumn("key", key).join(earlier, "key").withColumn("rank", F.col("rank") + F.col("earlier"))
    ranked = ranked.select("id", "piece", "start", "length", "ids_crc32", "rank")
    schema = StructType(
        [*ranked.schema.fields[:-1], StructField("sequence_id", LongType()), StructField("offset", LongType())]
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            at = np.searchsorted(order, length << 44 | rank, "right") - 1
            own = rank - ranks[at]
            sequence = sequences[at] + own // each[at]
            offset = offsets[at] + own % each[at] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=schema.names)

    return ranked.mapInArrow(place, schema)
