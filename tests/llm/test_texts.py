"""Tokens, packing plans, fingerprints and page texts against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import time
import re

import numpy as np
import pytest
import xxhash

from tradelens.llm.html_text import main_text
from tradelens.llm.packing import plan
from tradelens.llm.piece_tokens import piece_codec
from tradelens.llm.simhash import fingerprint, spanning_links
from tradelens.llm.word_tokens import word_tokenizer

ALPHABET = "ab  \n\t▁éñ你😀\0\x01\x1cΑΣσİſ́ﬁ½aaa...,,1122's"


def odd_texts(count):
    rng = random.Random(1)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 60))) for _ in range(count)]
    return [*texts, "", "a" * 500, "<|endoftext|> it's", "Don't STOP now"]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR names no tokenizers")


def test_word_ids_equal_the_tokenizers_library(tokenizers):
    codec = word_tokenizer(os.path.join(tokenizers, "word_bpe_49k.json"))
    texts = odd_texts(2000)
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == codec.exact.encode(text, add_special_tokens=False).ids, repr(text)


def test_piece_ids_equal_sentencepiece_and_decode_back(tokenizers):
    import sentencepiece

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model, codec = sentencepiece.SentencePieceProcessor(model_file=path), piece_codec(path)
    texts = odd_texts(2000)
    for text, data in zip(texts, codec.encode(texts)):
        ids = np.frombuffer(data, "<u4").tolist()
        assert ids == model.encode(text), repr(text)
        assert codec.decode(ids) == text.replace("▁", " ")


@pytest.mark.parametrize("seed", range(40))
def test_plans_pack_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 50, 4096])
    counts = {}
    for _ in range(rng.choice([0, 1, 5, 50, 5000])):
        size = rng.randint(1, capacity) if seed % 2 else min(capacity, int(rng.expovariate(5 / capacity)) + 1)
        counts[size] = counts.get(size, 0) + 1
    packed, sequences = {}, 0
    for number, filled in plan(counts, capacity):
        assert sum(size * each for size, each in filled) <= capacity
        sequences += number
        for size, each in filled:
            packed[size] = packed.get(size, 0) + number * each
    assert packed == counts
    least = -(-sum(s * n for s, n in counts.items()) // capacity)
    assert least <= sequences <= least * 1.25 + 1


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    rng = random.Random(2)
    texts = [None, "", " ", "One", "one TWO", "É x y", *[" ".join(rng.choices("abcdefg", k=n)) for n in (3, 300, 800)]]
    assert [fingerprint(t) % 2**64 for t in texts] == [plain_fingerprint(t) for t in texts]


def test_spanning_links_connect_what_is_near():
    values = np.array([0, 1, 3, 7, 31, -1, -2, 1 << 62], np.int64)
    links = {tuple(sorted(x)) for x in spanning_links(values, 2).tolist()}
    assert len(links) == 6
    assert all(bin((a ^ b) % 2**64).count("1") <= 2 for a, b in links)


def test_main_text_leaves_out_what_surrounds_it():
    page = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><header>Site</header><nav><ul><li>Home</ul></nav>"
        "<div class='cookie-notice'>We use cookies for everything that you can think of, and more.</div>"
        "<article><h1>Title</h1><p>A <b>long</b>er paragraph &amp; its\n many&nbsp;words, which go on and on.<br>Next<p>End.</article>"
        "<div id=comments><p>First! I have so much to say about this article that it is longer.</div><footer>&copy; us</footer>"
    )
    assert main_text(page) == "Title A longer paragraph & its many words, which go on and on. Next End."
    assert main_text(page.replace("article", "div")) == main_text(page)


def test_main_text_spread_over_sections():
    long, short = "Many words. " * 70, "A short section that ends the article."
    for part in ("section", "div"):
        page = f"<div><{part}><p>{long}</p></{part}><{part}><p>{short}</p></{part}></div>"
        assert main_text(page) == f"{long}{short}"
        menu = "<div><ul><li><a href=/>Home</a><li><a href=/news>News</a></ul></div>"
        assert main_text(page + menu) == f"{long}{short}"
    assert main_text(f"<main><h1>Title</h1><article><p>{long}</p></article></main>") == f"Title {long}".strip()


def test_main_text_leaves_out_what_lies_beside_it():
    text = "Many words of the story, one after the other. " * 20
    note = "The writer of this has a long past, of which much could be told here and is. " * 3
    rail = "<div class=left-rail><p>Weather: it may rain in the afternoon, or later.</p></div>"
    trail = "<p>Home / News / Story</p>"
    assert main_text(f"{trail}<article><h1>Title</h1><p>{text}</article><div class=bio><p>{note}</div>{rail}") == f"Title {text}".strip()
    page = f"<body><div class=strip>Only today: all of it for less!</div>{rail}<div class=story><h1>Title</h1><p>{text}</div>{rail}"
    assert main_text(page) == f"Title {text}".strip()


@pytest.mark.parametrize("tag", ["<div>", "<p><button><div>", "<b>", "<a><li>", "<table><td>", "</div><i>"])
def test_main_text_takes_time_in_proportion(tag):
    start = time.process_time()
    assert main_text(tag * 100_000 + "text") in ("text", "")
    assert time.process_time() - start < 20


@pytest.mark.parametrize(
    "page",
    [
        "<article><h2 id=related-work>Title</h2><p>Text.</article>",
        "<article><h2 class=related>Title</h2><section id=discussion>Text.</section></article>",
        "<article class='post category-social'><h1>Title</h1>Text.</article>",
        "<div class='layout with-sidebar'><h1>Title</h1><p>Text.</p><div class='sidebar'>More</div></div>",
        "<div><p class=notice>Note<p>Title<p>Text.</div>",
        "<div><ul><li class=ad>Buy<li>Title<li>Text.</ul></div>",
        "<table><tr><td class=ad>Buy<td>Title<tr class=promo><td>Buy<tr><td>Text.</table>",
        "<dl><dt class=ad>Buy<dd>Title<dd>Text.</dl>",
        "<article>Title<p>Text.</article><div id=comments><ol><li class=comment><article class=comment-body>First!</article></ol></div>",
    ],
)
def test_main_text_keeps_what_only_seems_marked(page):
    assert main_text(page) == "Title Text."


@pytest.mark.parametrize("page, text", [(None, ""), ("", ""), ("<p>", ""), ("just text", "just text"), ("<article>cut <b", "cut")])
def test_main_text_of_odd_pages(page, text):
    assert main_text(page).startswith(text)
