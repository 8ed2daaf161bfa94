"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Well-formed data is found by pattern and check digits. A character tagger, trained on
texts labelled so, adds what is written in other ways. It reads overlapping windows;
each character takes its tag from the window where it stands nearest the middle, and
spans are read from a text's tags as a whole. All kinds have a digit or an ``@``, so
only windows with one are read.

Any text has a defined result: null and empty texts hold nothing. Positions count
characters, ends are exclusive, and an added span never overlaps a well-formed one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from tradelens.llm.common import chunks, sample, with_text_columns
from tradelens.llm.tagger import Tagger, train

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
STEP = WINDOW // 2
#: Characters with a symbol of their own; then come digits, lower and upper case, other letters, and the rest.
MARKS = "@.-+()_% \n:=\"'/,#"
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPANS = ArrayType(StructType([
    StructField("kind", IntegerType()), StructField("start", LongType()), StructField("end", LongType()),
    StructField("well_formed", BooleanType()),
]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("well_formed", pa.bool_())]))


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all data with a valid form, by kind and start."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _symbol_table() -> np.ndarray:
    """The symbol of every code point below 0x250; higher ones count as letters."""
    def symbol(c: str) -> int:
        kinds = (c in MARKS, "0" <= c <= "9", "a" <= c <= "z", "A" <= c <= "Z", c.isalpha())
        return MARKS.index(c) if kinds[0] else len(MARKS) + (kinds.index(True) - 1 if True in kinds else 4)
    return np.array([symbol(chr(i)) for i in range(0x250)])


SYMBOLS = _symbol_table()
ALPHABET = len(MARKS) + 5
_TELLING = np.isin(np.arange(ALPHABET), [MARKS.index("@"), len(MARKS)])


def _windows(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts, each after ``WINDOW`` spaces; where texts begin; which windows to read, as starts; their symbols."""
    gap = " " * WINDOW
    codes = np.frombuffer((gap + gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = SYMBOLS[np.minimum(codes, len(SYMBOLS) - 1)]
    begins = np.cumsum([WINDOW, *(len(t) + WINDOW for t in texts[:-1])])
    # Windows start at fixed places of each text, so a text's result doesn't depend on its neighbours.
    counts = np.array([(len(t) + STEP - 1) // STEP for t in texts])
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(begins, counts) + inside * STEP - STEP // 2
    told = np.concatenate([[0], np.cumsum(_TELLING[symbols])])
    starts = starts[told[starts + WINDOW] > told[starts]]
    return symbols, begins, starts, symbols[starts[:, None] + np.arange(WINDOW)]


def fit(
    docs: DataFrame, text_column: str = "text", order_column: str = "doc_id", sample_rows: int = 4000, sample_chars: int = 8000
) -> Tagger:
    """A tagger trained on well-formed data in at most ``sample_rows`` texts.

    The sample is the texts with a digit or ``@`` whose ``order_column`` hashes lowest. Of
    one longer than ``sample_chars`` characters it has as many, from shortly before the first of these.
    """
    text = F.col(text_column)
    start = F.greatest(F.lit(1), F.length(F.regexp_extract(text, "^[^0-9@]*", 0)) - WINDOW)
    rows = (
        sample(docs, text.rlike("[0-9@]"), order_column, sample_rows)
        .select(F.when(F.length(text) <= sample_chars, text).otherwise(F.substring(text, start, F.lit(sample_chars))))
        .collect()
    )
    return fit_texts([r[0] for r in rows])


def fit_texts(texts: Sequence[str]) -> Tagger:
    """A tagger trained on the well-formed data in ``texts``."""
    if not texts:
        return train(np.zeros((0, WINDOW), int), np.zeros((0, WINDOW), int), ALPHABET, 1 + 2 * len(KINDS))
    symbols, begins, starts, windows = _windows(texts)
    tags = np.zeros(len(symbols), int)
    for begin, text in zip(begins, texts):
        for kind, start, end in well_formed(text):
            tags[begin + start : begin + end] = 2 + 2 * kind
            tags[begin + start] = 1 + 2 * kind
    return train(windows, tags[starts[:, None] + np.arange(WINDOW)], ALPHABET, 1 + 2 * len(KINDS))


def find(texts: Sequence[str | None], tagger: Tagger) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, well-formed) of all personal data in each text, by kind and start."""
    found = []
    middle = slice(STEP // 2, STEP // 2 + STEP)
    for group in chunks(texts):
        symbols, begins, starts, windows = _windows(group)
        tags = np.zeros(len(symbols), np.int8)
        for a in range(0, len(starts), 4096):
            best = tagger.decode(windows[a : a + 4096])[:, middle]
            tags[starts[a : a + 4096, None] + np.arange(WINDOW)[middle]] = best
        own = [[(*span, True) for span in well_formed(text)] for text in group]
        kind = (tags + 1) // 2
        first = (kind > 0) & ((tags % 2 == 1) | (kind != np.concatenate([[0], kind[:-1]])))
        heads = np.flatnonzero(first)
        tails = np.flatnonzero((kind > 0) & np.concatenate([(kind[1:] != kind[:-1]) | first[1:], [True]])) + 1
        for text, head, tail in zip(np.searchsorted(begins, heads, "right") - 1, heads, tails):
            start, end = int(head - begins[text]), int(min(tail - begins[text], len(group[text])))
            telling = _TELLING[symbols[head:tail]].any()
            if telling and end - start >= 6 and all(end <= s or start >= e for _, s, e, _ in own[text]):
                own[text].append((int(kind[head]) - 1, start, end, False))
        found += [sorted(spans) for spans in own]
    return found


def scan(docs: DataFrame, tagger: Tagger, keep: Sequence[str], text_column: str = "text", name: str = "spans") -> DataFrame:
    """The columns ``keep`` of every row, then the personal data in its text under ``name``."""
    names = ("kind", "start", "end", "well_formed")

    def compute(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([[dict(zip(names, s)) for s in spans] for spans in find(texts, tagger)], _ARROW_SPANS)]

    return with_text_columns(docs, text_column, keep, compute, [StructField(name, SPANS)])
