"""Helpers shared by the text operators: Arrow batches of texts, letter n-grams."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Texts are handled in groups of about so many characters, which bounds the
#: memory of the numpy arrays made from them. One longer text is a group of its own.
CHUNK_CHARS = 200_000
#: Rows of an Arrow batch whose texts a worker turns into Python strings at once.
SLICE_ROWS = 1000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether CRC-32 of the id as text leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.col(id_column).cast("string")) % folds == fold


def sample(rows: DataFrame, condition: Column, order_column: str, size: int) -> DataFrame:
    """At most ``size`` rows that meet ``condition``, those whose ``order_column`` hashes lowest; the same in every run.

    Only the expected share of those that meet it is taken from each task, so what the
    tasks send doesn't grow with their number.
    """
    place = F.xxhash64(order_column)
    rows = rows.where(condition)
    share = 1.2 * size / max(1, rows.count())
    if share < 1:
        rows = rows.where(place < int((share * 2 - 1) * 2**63))
    return rows.orderBy(place).limit(size)


def excerpts(text_column: str, chars: int, parts: int = 20) -> Column:
    """A text of at most ``chars`` characters whole, of a longer one the beginnings of ``parts`` equal sections."""
    text = F.col(text_column)
    begin = [F.substring(text, (F.length(text) * i / parts).cast("int") + 1, F.lit(chars // parts)) for i in range(parts)]
    return F.when(F.length(text) > chars, F.concat_ws(" ", *begin)).otherwise(text)


def let_workers_import(spark: SparkSession) -> None:
    """Let Python workers on this machine import the library from where the driver has it.

    On a cluster the library is installed or sent with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([*filter(None, paths), root])


def chunks(texts: Sequence[str | None], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts in order, in groups of about ``chars`` characters; a null text is empty."""
    group: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, at most ``SLICE_ROWS`` at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def with_text_columns(
    docs: DataFrame,
    text_column: str,
    keep: Sequence[str],
    compute: Callable[[list[str | None]], Sequence],
    fields: Sequence[StructField],
) -> DataFrame:
    """The columns ``keep`` of every row, then those that ``compute`` makes of up to ``SLICE_ROWS`` texts.

    A kept column with the name of a new one is left out.
    """
    new = {f.name for f in fields}
    keep = [c for c in keep if c not in new]
    sent = keep if text_column in keep else [*keep, text_column]
    source = docs.select(*[F.col(f"`{c}`") for c in sent])
    schema = StructType([source.schema[c] for c in keep] + list(fields))
    text_at = sent.index(text_column)
    let_workers_import(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = compute(batch.column(text_at).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *[c if isinstance(c, pa.Array) else pa.array(c) for c in columns]], names=schema.names
            )

    return source.mapInArrow(run, schema)


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_stream(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters of all texts, each word led and followed by one 0, and where each text begins.

    The second array has one entry more than there are texts. What lies between two
    entries depends on that text alone.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    kept = codes != 0
    kept[:-1] |= kept[1:]
    kept[-1] = True
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1)])
    before = np.concatenate([[0], np.cumsum(kept)])
    return codes[kept], before[starts]


def ngram_hashes(stream: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the letter n-grams inside words, ends of words included, and where they begin."""
    count = max(0, len(stream) - n + 1)
    whole = np.ones(count, bool)
    for i in range(1, n - 1):
        whole &= stream[i : i + count] != 0
    at = np.flatnonzero(whole)
    mixed = np.full(len(at), n, np.uint64)
    for i in range(n):
        mixed = (mixed ^ stream[at + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed, at
