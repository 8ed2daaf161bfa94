"""Toxicity scores from subword-bag embeddings and a linear softmax.

A text is cut into stretches of equal length. The vectors of a stretch's letter
n-grams are averaged and a linear softmax gives the probability that it is toxic;
the worst stretch gives the text's score, so one insult weighs the same in a
short and in a long text. An n-gram that repeats within a stretch is added once, so
a word written over and over weighs no more than beside others. Vectors and softmax
are trained jointly. A misspelt word shares most n-grams, and so most of its vector,
with the word it stands for.

Any text has a defined result: a null text or one without letters has the score
of an empty bag, which is the model's bias alone. Labelled rows with a null text
or label teach nothing; without any labelled row every score is 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tradelens.llm.common import chunks, excerpts, letter_stream, ngram_hashes, sample, with_text_columns

NGRAMS = (3, 4, 5)
#: Letters and word ends in a stretch of text.
STRETCH = 30


@dataclass(frozen=True)
class ToxicityModel:
    """``weights[i]``: what n-gram bucket ``i`` adds to a bag's log-odds before averaging; ``bias``: an empty bag's."""

    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class Stretches:
    """The distinct n-gram buckets of every stretch, one stretch after another.

    ``ends`` are the stretches' bounds in ``buckets``, ``sizes`` their numbers of
    n-grams with repeats, and ``first`` each text's first stretch.
    """

    buckets: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray
    first: np.ndarray


def _stretches(texts: Sequence[str], buckets: int) -> Stretches:
    stream, starts = letter_stream(texts)
    lengths = np.diff(starts)
    parts = np.maximum(1, lengths // STRETCH)
    first = np.concatenate([[0], np.cumsum(parts)])
    text = np.repeat(np.arange(len(texts)), parts)
    place = np.arange(first[-1]) - first[text]
    bounds = np.append(starts[text] + place * lengths[text] // parts[text], starts[-1])
    keys, sizes = [], np.zeros(first[-1], np.int64)
    for n in NGRAMS:
        hashes, at = ngram_hashes(stream, n)
        found = np.diff(np.searchsorted(at, bounds))
        keys.append(np.repeat(np.arange(first[-1]) * buckets, found) | ((hashes >> np.uint64(20)).astype(np.int64) & (buckets - 1)))
        sizes += found
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return Stretches((keys & (buckets - 1)).astype(np.int32), np.searchsorted(keys, np.arange(first[-1] + 1) * buckets), np.maximum(sizes, 1), first)


def _all_stretches(texts: Sequence[str], buckets: int) -> Stretches:
    """The stretches of all texts, made of a group of texts at a time to save memory."""
    parts = [_stretches(group, buckets) for group in chunks(texts)]

    def bounds(of: str) -> np.ndarray:
        each = [getattr(p, of) for p in parts]
        before = np.cumsum([0, *(e[-1] for e in each)])
        return np.concatenate([*(e[:-1] + b for e, b in zip(each, before)), before[-1:]])

    return Stretches(np.concatenate([p.buckets for p in parts]), bounds("ends"), np.concatenate([p.sizes for p in parts]), bounds("first"))


def _log_odds(stretches: Stretches, weights: np.ndarray, bias: float, block: int = 20_000) -> np.ndarray:
    """The log-odds of each stretch."""
    odds = np.full(len(stretches.sizes), bias)
    for start in range(0, len(odds), block):
        ends = stretches.ends[start : start + block + 1]
        sums = np.concatenate([[0.0], np.cumsum(weights[stretches.buckets[ends[0] : ends[-1]]])])
        odds[start : start + block] += np.diff(sums[ends - ends[0]]) / stretches.sizes[start : start + block]
    return odds


def train(
    texts: Sequence[str], toxic: Sequence[int], buckets: int = 1 << 17, width: int = 8, steps: int = 50, rate: float = 0.01, seed: int = 7
) -> ToxicityModel:
    """Vectors and softmax fitted to labelled texts by full-batch gradient steps with momentum.

    Which stretch makes a text toxic isn't labelled. The first steps see every
    stretch of a toxic text as toxic and the first of each other text as clean,
    later ones see the worst stretch of either. A step is scaled for
    all n-grams alike, so those that many texts share are learnt first.
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(toxic, float)
    if not len(labels):
        return ToxicityModel(np.zeros(buckets), -np.inf)
    stretches = _all_stretches(texts, buckets)
    first = stretches.first
    text = np.repeat(np.arange(len(labels)), np.diff(first))
    # The two classes' softmax has one free direction, the difference of their rows.
    vectors = rng.normal(0, 0.1, (buckets, width))
    softmax = rng.normal(0, 0.5, width)
    bias = np.array(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    parameters = [vectors, softmax, bias]
    moves = [np.zeros_like(p) for p in parameters]
    for step in range(steps):
        if step % 10 == 0:
            if step < 20:
                chosen = np.flatnonzero((labels[text] > 0) | (np.arange(len(text)) == first[text]))
            else:
                odds = _log_odds(stretches, vectors @ softmax, float(bias))
                chosen = np.lexsort((odds, text))[first[1:] - 1]
            bucket, bag = _take(stretches, chosen)
            share = 1 / stretches.sizes[chosen]
            each = labels[text[chosen]]
            weight = 1 / np.bincount(text[chosen], minlength=len(labels))[text[chosen]] / len(labels)
        mean = np.stack([np.bincount(bag, vectors[bucket, i], len(chosen)) for i in range(width)], 1) * share[:, None]
        slope = (1 / (1 + np.exp(-(mean @ softmax + bias))) - each) * weight
        pull = np.bincount(bucket, (slope * share)[bag], buckets)
        slopes = [pull[:, None] * softmax, mean.T @ slope, slope.sum()]
        for p, g, move in zip(parameters, slopes, moves):
            move *= 0.8
            move += g / (np.sqrt(np.mean(g * g)) + 1e-12)
            p -= rate * move
    return ToxicityModel(vectors @ softmax, float(bias))


def _take(stretches: Stretches, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the chosen stretches, and for each its stretch's place among the chosen."""
    counts = np.diff(stretches.ends)[chosen]
    bag = np.repeat(np.arange(len(chosen)), counts)
    inside = np.arange(len(bag)) - np.repeat(np.cumsum(counts) - counts, counts)
    return stretches.buckets[stretches.ends[chosen][bag] + inside], bag


def fit(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    order_column: str = "doc_id",
    sample_rows: int = 4000,
    sample_chars: int = 20_000,
) -> ToxicityModel:
    """A model learnt from at most ``sample_rows`` labelled texts, of longer ones from ``sample_chars`` characters drawn from all over them.

    The sample is the rows whose ``order_column`` hashes lowest, so it is the same in every run.
    """
    usable = F.col(label_column).isNotNull() & F.col(text_column).isNotNull()
    rows = (
        sample(labelled, usable, order_column, sample_rows)
        .select(excerpts(text_column, sample_chars), F.col(label_column))
        .collect()
    )
    return train([r[0] for r in rows], [r[1] for r in rows])


def scores(texts: Sequence[str | None], model: ToxicityModel) -> np.ndarray:
    """The probability that each text is toxic."""
    found = []
    for group in chunks(texts):
        stretches = _stretches(group, len(model.weights))
        worst = np.maximum.reduceat(_log_odds(stretches, model.weights, model.bias), stretches.first[:-1])
        found.append(1 / (1 + np.exp(np.clip(-worst, -700, 700))))
    return np.concatenate(found) if found else np.zeros(0)


def score(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str], text_column: str = "text", name: str = "score"
) -> DataFrame:
    """The columns ``keep`` of every row, then the probability that its text is toxic under ``name``."""
    return with_text_columns(
        docs, text_column, keep, lambda texts: [scores(texts, model)], [StructField(name, DoubleType())]
    )
