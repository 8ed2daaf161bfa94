"""Conversations as token ids with a loss mask, and the way back.

Each turn is assembled from segments that are encoded separately: its text is never
merged with a marker, and markers are reserved ids that no text can produce. The
mask of what a model learns comes from +1 and -1 marks at the segments' ends, summed
from left to right. Control strings inside a text are escaped as well, so the ids
written out as text can be read back without them.

A turn is ``<s>[INST]text[/INST]`` for a user and ``text</s>`` for an assistant; any
other role has its name in ``[ROLE]name[TEXT]text[/ROLE]``. Turns follow one another
without anything between, so each row is formatted on its own and a conversation of
any length is the sequence of its rows.

Defined results for odd rows: a null text or role is empty; repeated turns are kept,
in the order of role and text; turns without a number come first; an empty table
gives none. Very long texts are encoded in stretches.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import let_workers_import

#: Markers, in the order of their ids, which follow those of the vocabulary.
CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "[/ROLE]"]
#: How the byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH = 100_000
LEARNED_ROLE = "assistant"

_REST = "|".join(re.escape(c[1:]) for c in CONTROLS)
_ESCAPE = re.compile(rf"([<\[]\\*+)(?={_REST})")
_UNESCAPE = re.compile(rf"([<\[]\\*)\\(?={_REST})")
_TURN = re.compile(
    r"<s>\[INST\](?P<user>.*?)\[/INST\]|\[ROLE\](?P<role>.*?)\[TEXT\](?P<other>.*?)\[/ROLE\]|(?P<learned>.*?)</s>", re.DOTALL
)


def escape(text: str) -> str:
    """``text`` with one more backslash after the first character of every control string, escaped ones included."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return _UNESCAPE.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted text."""
    turns = []
    for found in _TURN.finditer(formatted):
        if found["user"] is not None:
            turns.append(("user", unescape(found["user"])))
        elif found["role"] is not None:
            turns.append((unescape(found["role"]), unescape(found["other"])))
        else:
            turns.append((LEARNED_ROLE, unescape(found["learned"])))
    return turns


class ChatTokenizer:
    """A byte-level vocabulary (a file of ranks) with the control strings as reserved ids behind it."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.ids = {control: max(ranks.values()) + 1 + i for i, control in enumerate(CONTROLS)}
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.ids)

    def encode(self, text: str) -> list[int]:
        """Ids of an escaped text; none is reserved."""
        text = escape(text)
        if len(text) <= STRETCH:
            return self.encoding.encode_ordinary(text)
        return [i for at in range(0, len(text), STRETCH) for i in self.encoding.encode_ordinary(text[at : at + STRETCH])]

    def decode(self, ids: Sequence[int]) -> str:
        """The ids as text, markers included."""
        return self.encoding.decode_bytes(ids).decode("utf-8")

    def assemble(self, roles: Sequence[str | None], texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and loss mask of all turns in one row, and where each turn begins; the last entry is the end."""
        start, end, user, user_end, role_start, role_text, role_end = self.ids.values()
        ids: list[int] = []
        starts, learned = [0], []
        for role, text in zip(roles, texts):
            body = self.encode(text or "")
            if role == LEARNED_ROLE:
                learned += [len(ids), len(ids) + len(body)]
                ids += [*body, end]
            elif role == "user":
                ids += [start, user, *body, user_end]
            else:
                ids += [role_start, *self.encode(role or ""), role_text, *body, role_end]
            starts.append(len(ids))
        marks = np.zeros(len(ids) + 1, np.int32)
        np.add.at(marks, learned[::2], 1)
        np.add.at(marks, learned[1::2], -1)
        return np.array(ids, np.int32), np.cumsum(marks[:-1]) > 0, np.array(starts, np.int32)


@cache
def chat_tokenizer(path: str) -> ChatTokenizer:
    """The process's tokenizer for ``path``."""
    return ChatTokenizer(path)


def format_turns(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """``conv_id, turn`` and the turn's token ``ids`` with their ``loss_mask``, for every row.

    The ids of a conversation are those of its turns in order. Texts of assistants are learned.
    """
    rows = conversations.select("conv_id", "turn", "role", "text")
    let_workers_import(conversations.sparkSession)
    schema = "conv_id bigint, turn bigint, ids array<int>, loss_mask array<boolean>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_path)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids, mask, starts = tokenizer.assemble(batch.column(2).to_pylist(), batch.column(3).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.ListArray.from_arrays(starts, ids), pa.ListArray.from_arrays(starts, mask)],
                    names=["conv_id", "turn", "ids", "loss_mask"],
                )

    return rows.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text").mapInArrow(run, schema)


def read_back(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """What :func:`format_turns` made, as text again: ``conv_id, turn, role, text, learned, chars``.

    ``learned`` is the text under the loss mask and ``chars`` the length of the turn written out with its markers.
    """
    let_workers_import(formatted.sparkSession)
    schema = "conv_id bigint, turn bigint, role string, text string, learned string, chars bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_path)
        for batch in batches:
            found = []
            for ids, mask in zip(batch.column(2), batch.column(3)):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                written = tokenizer.decode(ids.tolist())
                [(role, text)] = read_turns(written)
                found.append((role, text, unescape(tokenizer.decode(ids[mask].tolist())), len(written)))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), [pa.string()] * 3 + [pa.int64()])]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns],
                                                 names=["conv_id", "turn", "role", "text", "learned", "chars"])

    return formatted.select("conv_id", "turn", "ids", "loss_mask").mapInArrow(run, schema)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Counts and digests of each conversation that :func:`read_back` gives.

    A digest depends on all text before it, so one task reads a conversation from its
    first turn to its last; it keeps a turn at a time, and all other work is spread.
    """
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    # A learned text is sent once: as ``learned``, with no ``text``.
    rows = turns.withColumn("text", F.nullif("text", "learned")).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "learned", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            values = [conversation, count, said.hexdigest(), learned_chars, learned.hexdigest(), chars]
            return pa.RecordBatch.from_pylist([dict(zip(columns.names, values))], columns)

        columns = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                             ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        count = 0
        for batch in batches:
            for conv_id, role, text, loss, length in zip(*(c.to_pylist() for c in batch.columns)):
                if count and conv_id != conversation:
                    yield row()
                    count = 0
                if not count:
                    conversation, said, learned, learned_chars, chars = conv_id, hashlib.sha256(), hashlib.sha256(), 0, 0
                count += 1
                said.update(f"{role}\n{loss if text is None else text}\n".encode())
                learned.update(loss.encode())
                learned_chars += len(loss)
                chars += length
        if count:
            yield row()

    return rows.select("conv_id", "role", "text", "learned", "chars").mapInArrow(run, schema)
