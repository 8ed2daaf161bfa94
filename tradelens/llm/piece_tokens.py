"""SentencePiece encoding and decoding by suffix-array matching.

The words of a batch of texts are joined into one string and its suffixes sorted.
Binary search then gives, for all pieces of the vocabulary at once, the range of
suffixes that begin with a piece. Each is an edge over the characters it covers.
Edges are sorted by position and relaxed from left to right: a position keeps the
one piece that ends there and that merging would leave beside the piece before it.
This gives exactly the pieces of a byte-pair model, since a sequence of pieces is
what merging makes of a text if and only if that holds for every two neighbours.

Any text has a defined result: null and empty texts have no ids; characters without a
piece become the pieces of their bytes. Decoding gives the text back, except that the
word mark U+2581 in a text is read as a space, which it stands for.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from functools import cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField

from tradelens.llm.common import chunks, with_text_columns

MARK = "▁"
#: No piece reaches from a letter over a following word mark, so these parts are encoded on their own.
#: So is U+0000, which separates words in the joined string.
_WORD = re.compile(f"\0|{MARK}*[^{MARK}\0]+|{MARK}+")
#: Words and neighbouring pieces that a process keeps, about 100 MB together.
KEPT_WORDS = 400_000
#: Characters of text that are matched against the vocabulary at once.
MATCHED_CHARS = 4_000_000


class PieceCodec:
    """Encodes and decodes texts with the byte-pair model at ``path``, which has byte pieces and adds a leading space."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in numbers]
        self.byte = {int(self.pieces[i][1:-1], 16): i for i in numbers if model.is_byte(i)}
        self.number = {
            self.pieces[i]: i for i in numbers if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        self.score = {piece: model.get_score(i) for piece, i in self.number.items()}
        #: What each id stands for, control ids for nothing.
        self.bytes = [b""] * len(self.pieces)
        for piece, i in self.number.items():
            self.bytes[i] = piece.encode()
        for byte, i in self.byte.items():
            self.bytes[i] = bytes([byte])
        # Pairs of pieces looked up so far, in order, and whether merging leaves them apart.
        self.pairs, self.apart = np.array([-1]), np.array([False])
        self.known = {"\0": np.array([self.byte[0]], "<u4").tobytes()}
        own = [p for p in self.score if len(p) == 1 or self._merged(p) == [p]]
        self.longest = max(map(len, own))
        keys = self._keys("\0".join(own) + "\0", np.cumsum([0, *(len(p) + 1 for p in own[:-1])]), np.array(list(map(len, own))))
        order = np.argsort(keys, kind="stable")
        self.sorted_pieces = [own[i] for i in order]
        self.piece_keys = keys[order]
        self.piece_sizes = np.array(list(map(len, self.sorted_pieces)))
        self.piece_numbers = np.array([self.number[p] for p in self.sorted_pieces])

    def _merged(self, text: str) -> list[str]:
        """The text's pieces by merging: the neighbours with the best joint piece first, from the left."""
        parts = list(text)
        while True:
            joint = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joint, default=-np.inf)
            if best == -np.inf:
                return parts
            at = joint.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _stay(self, pairs: np.ndarray) -> np.ndarray:
        """Whether merging leaves two neighbouring pieces as they are; a pair is two places among the sorted pieces."""
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        new = np.unique(pairs[self.pairs[at] != pairs])
        if len(new):
            names = self.sorted_pieces
            split = [(names[p // len(names)], names[p % len(names)]) for p in new.tolist()]
            apart = np.array([self._merged(one + other) == [one, other] for one, other in split])
            if len(self.pairs) > KEPT_WORDS:
                self.pairs, self.apart = self.pairs[:1], self.apart[:1]
            places = np.searchsorted(self.pairs, new)
            self.pairs, self.apart = np.insert(self.pairs, places, new), np.insert(self.apart, places, apart)
            return self._stay(pairs)
        return self.apart[at]

    def _keys(self, text: str, starts: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
        """The characters from each start on, as many as the longest piece has, as byte strings that sort like them."""
        width = self.longest
        codes = np.frombuffer((text + "\0" * width).encode("utf-32-be", "surrogatepass"), ">u4")
        windows = np.lib.stride_tricks.sliding_window_view(codes, width)[starts]
        if sizes is not None:
            windows = np.where(np.arange(width) < sizes[:, None], windows, 0).astype(">u4")
        return np.ascontiguousarray(windows).view(f"S{4 * width}").ravel()

    def _edges(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece occurs in ``text``: start, end and place among the sorted pieces."""
        keys = self._keys(text, np.arange(len(text)))
        suffixes = np.argsort(keys, kind="stable")
        keys = keys[suffixes]
        low = np.searchsorted(keys, self.piece_keys)
        # What begins with a piece ends before the piece with its last character raised by one.
        above = self.piece_keys.view(">u4").reshape(-1, self.longest).copy()
        above[np.arange(len(above)), self.piece_sizes - 1] += 1
        counts = np.searchsorted(keys, above.view(f"S{4 * self.longest}").ravel()) - low
        piece = np.repeat(np.arange(len(low)), counts)
        start = suffixes[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(piece))]
        return start, start + self.piece_sizes[piece], piece

    def _encode_words(self, words: list[str]) -> None:
        """Encode words into ``known``, all words at once, one character after another."""
        text = "\0".join(words) + "\0"
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(sizes + 1) - sizes - 1
        start, end, piece = self._edges(text)
        first = begins[np.searchsorted(begins, start, "right") - 1]
        order = np.argsort(end - first, kind="stable")
        start, end, piece, first = start[order], end[order], piece[order], first[order]
        steps = np.searchsorted(end - first, np.arange(1, sizes.max() + 2))
        last = np.full(len(text) + 1, -1)  # the piece that ends at a position; -1: a character without a piece
        for a, b in zip(steps, steps[1:]):
            before = last[start[a:b]]
            free = (start[a:b] == first[a:b]) | (before < 0)
            free[~free] = self._stay(before[~free] * len(self.sorted_pieces) + piece[a:b][~free])
            last[end[a:b][free]] = piece[a:b][free]
        # From the ends of the words back to their beginnings.
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        word, at = np.arange(len(words)), begins + sizes
        owners, numbers = [], []
        while len(word):
            found = last[at]
            owners.append(word)
            numbers.append(np.where(found < 0, -1 - codes[at - 1], self.piece_numbers[found]))
            at = at - np.where(found < 0, 1, self.piece_sizes[found])
            word, at = word[at > begins[word]], at[at > begins[word]]
        owner, number = np.concatenate(owners[::-1]), np.concatenate(numbers[::-1])
        number = number[np.argsort(owner, kind="stable")]
        bounds = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        missing = number < 0
        ascii_bytes = np.array([self.byte[i] for i in range(128)])
        short = missing & (number >= -128)
        number[short] = ascii_bytes[-1 - number[short]]
        wide = np.concatenate([[0], np.cumsum(number < 0)])[[0, *bounds]]
        data = number.astype("<u4").tobytes()
        for name, a, b, some in zip(words, [0, *bounds], bounds, np.diff(wide).tolist()):
            if some:
                ids = [i for n in number[a:b].tolist() for i in ([n] if n >= 0 else self._bytes_of(-1 - n))]
                self.known[name] = np.array(ids, "<u4").tobytes()
            else:
                self.known[name] = data[4 * a : 4 * b]

    def _bytes_of(self, code: int) -> list[int]:
        return [self.byte[b] for b in chr(code).encode("utf-8", "surrogatepass")]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        words = [_WORD.findall((MARK + t).replace(" ", MARK)) if t else [] for t in texts]
        new = list(set().union(*words).difference(self.known))
        if new:
            self._encode_words(new)
        encoded = [b"".join(map(self.known.__getitem__, found)) for found in words]
        if len(self.known) > KEPT_WORDS:
            for word in new:
                del self.known[word]
        return encoded

    def decode(self, ids: Sequence[int]) -> str:
        """The text that ids stand for; bytes that are no character become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ").removeprefix(" ")


@cache
def piece_codec(path: str) -> PieceCodec:
    """The process's codec for ``path``."""
    return PieceCodec(path)


def _digests(texts: Sequence[str | None], codec: PieceCodec) -> list[list]:
    rows = []
    for group in chunks(texts, MATCHED_CHARS):
        for text, data in zip(group, codec.encode(group)):
            ids = np.frombuffer(data, "<u4")
            rows.append((len(ids), zlib.crc32(data), codec.decode(ids.tolist()) == text))
    return list(map(list, zip(*rows))) or [[], [], []]


def measure(docs: DataFrame, keep: Sequence[str], model_path: str, text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, then its text's ``n_ids``, ``ids_crc32`` and whether decoding gives it back."""
    return with_text_columns(
        docs, text_column, keep, lambda texts: _digests(texts, piece_codec(model_path)),
        [StructField("n_ids", LongType()), StructField("ids_crc32", LongType()), StructField("round_trip", BooleanType())],
    )
