"""Learnt models: held-out accuracy, misspelt and odd texts, and the tagger's slopes. All texts are made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tradelens.llm import language_id, personal_data, toxicity
from tradelens.llm.common import excerpts
from tradelens.llm.tagger import Tagger

ENGLISH = "the report that was written about this house and its garden shows which people were there with them".split()
GERMAN = "der bericht der über dieses haus und seinen garten geschrieben wurde zeigt welche leute nicht dort waren".split()


def sentences(words, count, seed, extra=()):
    rng = np.random.default_rng(seed)
    return [" ".join([*rng.choice(words, 30), *extra, *rng.choice(words, 30)]) for _ in range(count)]


def test_languages_of_unseen_texts():
    filters = language_id.train(sentences(ENGLISH, 40, 1) + sentences(GERMAN, 40, 2), ["en"] * 40 + ["de"] * 40)
    names, scores = language_id.classify(sentences(ENGLISH, 5, 3) + sentences(GERMAN, 5, 4) + ["THE REPORT!"], filters)
    assert names == ["en"] * 5 + ["de"] * 5 + ["en"]
    assert ((scores > 0) & (scores <= 1)).all()


def test_texts_without_letters_have_no_language():
    filters = language_id.train(["the house"], ["en"])
    assert language_id.classify([None, "", " 12 !?", "x" * 3_000_000], filters)[0][:3] == ["und"] * 3
    assert language_id.classify(["the house"], language_id.train([], []))[0] == ["und"]


def test_a_text_is_judged_alone():
    filters = language_id.train(sentences(ENGLISH, 9, 1) + sentences(GERMAN, 9, 2), ["en"] * 9 + ["de"] * 9)
    texts = ['"the house', "", "der", "garden.", "-", "und so"]
    together = language_id.classify(texts, filters)
    alone = [language_id.classify([t], filters) for t in texts]
    assert together[0] == [a[0][0] for a in alone]
    assert np.allclose(together[1], [a[1][0] for a in alone])


def test_toxic_words_count_in_short_and_long_texts():
    clean, toxic = sentences(ENGLISH, 300, 1), sentences(ENGLISH, 100, 2, ["nincompoop"])
    model = toxicity.train(clean + toxic, [0] * 300 + [1] * 100)
    long = " ".join(sentences(ENGLISH, 50, 3))
    found = toxicity.scores(["which nincompoop was there", f"{long} nincompoop {long}", "the nincompooop was there", long, "", None], model)
    assert (found[:3] >= 0.5).all() and (found[3:] < 0.5).all()


def test_a_repeated_clean_word_is_not_toxic():
    clean, toxic = sentences(ENGLISH, 300, 1), sentences(ENGLISH, 100, 2, ["nincompoop"])
    model = toxicity.train(clean + toxic, [0] * 300 + [1] * 100)
    assert (toxicity.scores([" ".join([word] * 50) for word in ENGLISH], model) < 0.5).all()
    assert toxicity.scores(["nincompoop " * 50], model)[0] >= 0.5


def test_texts_that_turn_toxic_late_teach_that_their_end_is_toxic(spark):
    # Made-up labelled texts: the insults begin after 12,000 clean characters.
    clean = sentences(ENGLISH, 120, 1)
    late = [" ".join(sentences(ENGLISH, 40, n) + sentences(ENGLISH, 20, n, ["nincompoop"])) for n in range(40)]
    rows = [(n, text, int(n >= 120)) for n, text in enumerate(clean + late)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    assert toxicity.scores(["the nincompoop was there"], model)[0] >= 0.5
    assert (toxicity.scores(sentences(ENGLISH, 20, 99), model) < 0.5).all()


def test_excerpts_cover_a_long_text(spark):
    rows = spark.createDataFrame([(None,), ("",), ("short",), ("a" * 900 + "b" * 100,)], "text string")
    found = [r[0] for r in rows.select(excerpts("text", 100)).collect()]
    assert found[:3] == [None, "", "short"]
    assert found[3].count("a") == 90 and found[3].count("b") == 10


def test_more_than_64_languages():
    # Each made-up language writes with a word of its own.
    words = ["".join(chr(97 + n // 9) * 3 + chr(97 + n % 9) * 3) for n in range(130)]
    texts = [f"{w} {w}" for w in words for _ in range(2)]
    filters = language_id.train(texts, [f"l{n:03}" for n in range(130) for _ in range(2)])
    assert language_id.classify(words, filters)[0] == [f"l{n:03}" for n in range(130)]


def test_no_labels_no_toxicity():
    assert toxicity.scores(["any text"], toxicity.train([], []))[0] == pytest.approx(0)


def test_tagger_slopes_match_differences():
    rng = np.random.default_rng(0)
    model = Tagger([rng.normal(0, 0.5, s) for s in [(4, 8), (2, 8), (4, 8), (2, 8), (4, 3), (3,), (3, 3)]])
    symbols, tags = rng.integers(0, 4, (2, 4)), rng.integers(0, 3, (2, 4))

    def loss():
        scores, moves, total = model._scores(symbols)[0], model.weights[-1], 0.0
        for n in range(2):
            path = lambda p: sum(scores[t, n, k] for t, k in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))
            total += np.log(sum(np.exp(path(p)) for p in itertools.product(range(3), repeat=4))) - path(tags[n])
        return total / 2

    for weight, slope in zip(model.weights, model.gradient(symbols, tags)):
        at = tuple(rng.integers(0, s) for s in weight.shape)
        kept = weight[at]
        weight[at] = kept + 1e-5
        above = loss()
        weight[at] = kept - 1e-5
        below = loss()
        weight[at] = kept
        assert (above - below) / 2e-5 == pytest.approx(slope[at], abs=1e-6)


def test_well_formed_personal_data():
    text = "a@b.com_c@d.org 300.1.1.1, 10.0.0.1.9, 4111 1111-1111 1111, 4111111111111112, +1 (168) 555-5254, +12 x@y @z.com"
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.well_formed(text)]
    assert found == [
        ("email", "a@b.com"),
        ("email", "_c@d.org"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (168) 555-5254"),
    ]
    assert personal_data.well_formed("") == []


def test_added_spans_keep_clear_of_well_formed_ones():
    texts = [f"{a} write to p{n}@mail.example or +49 30 {n}{n} {b}" for n, (a, b) in enumerate(zip(sentences(ENGLISH, 200, 1), sentences(ENGLISH, 200, 2)), 1000)]
    tagger = personal_data.fit_texts(texts)
    for text, spans in zip(texts[:20], personal_data.find(texts[:20], tagger)):
        assert [s[:3] for s in spans if s[3]] == sorted(personal_data.well_formed(text))
        ordered = sorted((s[1], s[2]) for s in spans)
        assert all(a[1] <= b[0] for a, b in zip(ordered, ordered[1:]))
    assert personal_data.find([None, "", "9" * 200_000, "@" * 1000], tagger)[:2] == [[], []]
