"""Language identification with bit-sliced Bloom filters of letter n-grams.

One filter serves all languages: a cell holds one bit for each language, in as many
64-bit words as they need, so the cells that an n-gram hashes to, combined by AND, are the set of languages that
contain it. A text's n-grams are counted for each language, the counts are
corrected for the filter's false positives, and the highest count decides.

Any text has a defined result: null texts and texts without letters are
``und`` with score 0; equal counts go to the alphabetically first language.
Labelled rows with a null text or language teach nothing; without any labelled
row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from tradelens.llm.common import chunks, excerpts, letter_stream, ngram_hashes, sample, with_text_columns

UNDETERMINED = "und"
NGRAMS = (3, 4)


@dataclass(frozen=True)
class LanguageFilters:
    """``cells[k // 64, i]`` has bit ``k % 64`` set if an n-gram of ``languages[k]`` hashes to ``i``."""

    languages: tuple[str, ...]
    cells: np.ndarray

    def false_positives(self) -> np.ndarray:
        """Per language, the share of foreign n-grams that the filter takes for its own."""
        fill = np.array([_bits(self.cells, k).mean() for k in range(len(self.languages))])
        return fill**2


def _bits(cells: np.ndarray, language: int) -> np.ndarray:
    """One language's bit of each cell."""
    return cells[language // 64] >> np.uint64(language % 64) & np.uint64(1)


def _cells(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of each n-gram in a filter of ``size`` (a power of two) cells."""
    mask = np.uint64(size - 1)
    return hashes & mask, (hashes >> np.uint64(32)) & mask


def train(texts: Sequence[str], languages: Sequence[str], cells: int = 1 << 20, least_share: float = 0.05) -> LanguageFilters:
    """Filters of the n-grams found in at least ``least_share`` of a language's texts (and in two, if it has two)."""
    names = tuple(sorted(set(languages)))
    table = np.zeros((-(-len(names) // 64), cells), np.uint64)
    for k, name in enumerate(names):
        own = [t for t, lang in zip(texts, languages) if lang == name]
        found = []
        for group in chunks(own):
            stream, starts = letter_stream(group)
            for n in NGRAMS:
                hashes, at = ngram_hashes(stream, n)
                text = np.searchsorted(starts, at, "right").astype(np.uint64)
                order = np.lexsort((text, hashes))
                hashes, text = hashes[order], text[order]
                first = np.ones(len(hashes), bool)
                first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                found.append(hashes[first])
        hashes, counts = np.unique(np.concatenate(found), return_counts=True)
        for cell in _cells(hashes[counts >= max(min(2, len(own)), least_share * len(own))], cells):
            np.bitwise_or.at(table[k // 64], cell, np.uint64(1 << k % 64))
    return LanguageFilters(names, table)


def fit(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    order_column: str = "doc_id",
    sample_rows: int = 4000,
    sample_chars: int = 20_000,
) -> LanguageFilters:
    """Filters learnt from at most ``sample_rows`` labelled texts, of longer ones from ``sample_chars`` characters drawn from all over them.

    The sample is the rows whose ``order_column`` hashes lowest, so it is the same in every run.
    """
    usable = F.col(language_column).isNotNull() & F.col(text_column).isNotNull()
    rows = (
        sample(labelled, usable, order_column, sample_rows)
        .select(excerpts(text_column, sample_chars), F.col(language_column))
        .collect()
    )
    return train([r[0] for r in rows], [r[1] for r in rows])


def classify(texts: Sequence[str | None], filters: LanguageFilters) -> tuple[list[str], np.ndarray]:
    """Each text's language and, as its score, that language's share of all corrected counts."""
    wrong = filters.false_positives()
    names, scores = [], []
    for group in chunks(texts):
        stream, starts = letter_stream(group)
        counts = np.zeros((len(group), len(filters.languages)))
        total = np.zeros(len(group))
        for n in NGRAMS:
            hashes, at = ngram_hashes(stream, n)
            ends = np.searchsorted(at, starts)
            total += np.diff(ends)
            one, two = _cells(hashes, filters.cells.shape[1])
            found = filters.cells[:, one] & filters.cells[:, two]
            for k in range(len(filters.languages)):
                sums = np.concatenate([[0], np.cumsum(_bits(found, k), dtype=np.int64)])
                counts[:, k] += np.diff(sums[ends])
        if not filters.languages:
            names += [UNDETERMINED] * len(group)
            scores.append(np.zeros(len(group)))
            continue
        corrected = np.maximum(0, (counts - total[:, None] * wrong) / np.maximum(1e-9, 1 - wrong)) + 1e-9
        best = corrected.argmax(1)
        names += [filters.languages[b] if t else UNDETERMINED for b, t in zip(best, total)]
        scores.append(np.where(total > 0, corrected.max(1) / corrected.sum(1), 0.0))
    return names, np.concatenate(scores) if scores else np.zeros(0)


def identify(
    docs: DataFrame,
    filters: LanguageFilters,
    keep: Sequence[str],
    text_column: str = "text",
    names: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """The columns ``keep`` of every row, then its language and score under ``names``."""
    return with_text_columns(
        docs, text_column, keep, lambda texts: classify(texts, filters),
        [StructField(names[0], StringType()), StructField(names[1], DoubleType())],
    )
