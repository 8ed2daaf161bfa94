"""Fast token ids for word-level BPE tokenizers with a word-end suffix.

The tokenizer file splits a text at white space and into words, so the ids of a
text are the ids of its words in order. Words repeat, so their ids are kept and a
text costs little more than looking its words up. New words are merged by
tiktoken, which takes a token's id as its rank and a control character for the
word end. The ids equal those of the ``tokenizers`` library, which still encodes
the few texts that hold the control characters or special tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

WORD_END = "\x01"
#: Words kept by a process, about 60 MB. Frequent words come early; later ones are merged each time.
KEPT_WORDS = 300_000


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write bytes as: printable Latin-1 as itself, others from 256 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Encodes texts by the tokenizer file at ``path`` (normalised to NFC and lower case, byte-level, ``</w>`` suffix)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.exact = Tokenizer.from_file(path)
        special = [t["content"] for t in spec["added_tokens"]]
        self.unusual = [WORD_END, *"\x1c\x1d\x1e\x1f", *special]
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        suffix = spec["model"]["end_of_word_suffix"]
        byte = _byte_alphabet()
        ranks = {}
        self.ends_word = np.zeros(len(spec["model"]["vocab"]) + len(special), bool)
        for token, number in spec["model"]["vocab"].items():
            if token not in special:
                stem = token.removesuffix(suffix)
                ranks[bytes(byte[c] for c in stem) + WORD_END.encode() * (stem != token)] = number
                self.ends_word[number] = stem != token
        self.merge = tiktoken.Encoding(
            "words", pat_str=f"[^{WORD_END}]*{WORD_END}", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.known: dict[str, bytes] = {}

    def _merged(self, words: Sequence[str]) -> dict[str, bytes]:
        """The ids of each word, all merged in one call."""
        pieces, counts = [], [0]
        for word in words:
            # Lower case is taken character by character, so a final sigma is like any other.
            plain = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
            found = [plain] if plain.isalpha() else self.pieces(plain)
            pieces += found
            counts.append(len(found))
        ids = np.array(self.merge(WORD_END.join([*pieces, ""])), "<u4")
        ends = np.concatenate([[0], np.flatnonzero(self.ends_word[ids]) + 1]) * ids.itemsize
        bounds = ends[np.cumsum(counts)].tolist()
        data = ids.tobytes()
        return {word: data[a:b] for word, a, b in zip(words, bounds, bounds[1:])}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers, without special tokens."""
        plain = [() if any(x in t for x in self.unusual) else t.split() for t in texts]
        new = self._merged(list(set().union(*plain).difference(self.known)))
        self.known |= new
        encoded = [
            b"".join(map(self.known.__getitem__, words)) if isinstance(words, list)
            else np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            for text, words in zip(texts, plain)
        ]
        if len(self.known) > KEPT_WORDS:
            for word in new:
                del self.known[word]
        return encoded


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for ``path``."""
    return WordTokenizer(path)
