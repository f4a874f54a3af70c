"""Format conversations for training, with a loss mask aligned to tokens.

A conversation becomes one text, in which control strings mark where each turn, its
role and its content begin and end. It is encoded once, with the character offsets of
every token; the sorted spans of the assistant's texts are then intersected with the
sorted token spans by binary search. Control strings are tokens of their own, so no
token reaches across the edge of a text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sifter.llm.common import as_batch

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
SEGMENT_CHARACTERS = 1_000_000  # a longer conversation is encoded in segments of whole turns; the tokens are the same

_FORMATTED = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("formatted", pa.string()), ("token_ids", pa.list_(pa.int32())),
                        ("token_start", pa.list_(pa.int32())), ("token_end", pa.list_(pa.int32())), ("in_loss", pa.list_(pa.bool_()))])
_FORMATTED_SQL = ("conv_id long, segment long, formatted string, token_ids array<int>, token_start array<int>, token_end array<int>, "
                  "in_loss array<boolean>")
_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    """Break up what could read as a control string: one backslash more between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], learnt: str = "assistant") -> tuple[str, np.ndarray]:
    """The text of some turns (role, text), and the character spans of those texts whose role is ``learnt``."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{CONTENT}", escape(text)
        if role == learnt:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, dtype=np.int64).reshape(-1, 2)


def loss_mask(start: np.ndarray, end: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens (sorted character spans) lie in any of the sorted ``spans``."""
    change = np.zeros(len(start) + 1, dtype=np.int64)
    filled = spans[spans[:, 0] < spans[:, 1]]
    np.add.at(change, np.searchsorted(end, filled[:, 0], side="right"), 1)
    np.add.at(change, np.searchsorted(start, filled[:, 1], side="left"), -1)
    return np.cumsum(change[:-1]) > 0


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON definition, with the control strings as tokens of their own."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([TURN, CONTENT, END])
    return tokenizer


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, list[tuple[str, str]]]]:
    """Turns of rows in order, cut where the conversation changes or a segment is full."""
    current, segment, turns, size = None, 0, [], 0
    for batch in batches:
        for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if turns and (conversation != current or size > SEGMENT_CHARACTERS):
                yield current, segment, turns
                segment, turns, size = (segment + 1 if conversation == current else 0), [], 0
            current = conversation
            turns.append((role or "", text or ""))
            size += len(text or "")
    if turns:
        yield current, segment, turns


def format_conversations(rows: DataFrame, tokenizer_file: str | None = None, learnt: str = "assistant") -> DataFrame:
    """Render and encode conversations: a row per conversation, or per segment of a very long one, in order.

    ``rows``: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored. Turns are ordered by
    ``turn`` (null first), ties by role and text; repeated rows are turns like any other. Null texts and roles
    are empty; rows without a conversation id are one conversation. Returns ``conv_id``, ``segment`` (from 0),
    ``formatted``, ``token_ids``, ``token_start``, ``token_end`` (character offsets in ``formatted``) and
    ``in_loss``, true for the tokens of texts whose role is ``learnt``. A conversation's segments follow one
    another in one partition. ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    definition = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        tokenizer = load_tokenizer(definition)
        for conversation, segment, turns in _segments(batches):
            text, spans = render(turns, learnt)
            encoded = tokenizer.encode(text, add_special_tokens=False)
            offsets = np.array(encoded.offsets, dtype=np.int32).reshape(-1, 2)
            start, end = np.ascontiguousarray(offsets[:, 0]), np.ascontiguousarray(offsets[:, 1])
            yield as_batch({"conv_id": [conversation], "segment": [segment], "formatted": [text], "token_ids": [encoded.ids],
                            "token_start": [start], "token_end": [end], "in_loss": [loss_mask(start, end, spans)]}, _FORMATTED)

    ordered = (rows.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role").cast("string").alias("role"),
                           F.col("text").cast("string").alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(formatted, _FORMATTED_SQL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) that a formatted text holds."""
    pattern = "(.*?)".join(map(re.escape, (TURN, CONTENT, END)))
    return [(unescape(role), unescape(text)) for role, text in re.findall(pattern, formatted, re.DOTALL)]


def read_loss(formatted: str, start: np.ndarray, end: np.ndarray, in_loss: np.ndarray) -> list[str]:
    """The texts that the loss mask covers, each character once, cut where the mask has a gap."""
    start, end = start[in_loss], end[in_loss]
    if not len(start):
        return []
    first = np.concatenate([[True], start[1:] > end[:-1]])
    last = np.append(np.flatnonzero(first)[1:] - 1, len(start) - 1)
    return [unescape(formatted[s:e]) for s, e in zip(start[first].tolist(), end[last].tolist())]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from text and mask: a row per conversation.

    ``turns_sha256`` is over role, line feed, text, line feed of every turn; ``loss_chars`` and ``loss_sha256``
    are over all text under the loss mask. Takes the rows of :func:`format_conversations` as they come.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row: dict | None = None

        def done() -> pa.RecordBatch:
            return as_batch({k: [v.hexdigest() if k.endswith("sha256") else v] for k, v in row.items()}, _DIGEST)

        for batch in batches:
            for conversation, segment, text, start, end, in_loss in zip(*(batch.column(c) for c in (
                    "conv_id", "segment", "formatted", "token_start", "token_end", "in_loss"))):
                if segment.as_py() == 0:
                    if row:
                        yield done()
                    row = {"conv_id": conversation.as_py(), "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                           "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                text = text.as_py()
                turns = read_turns(text)
                learnt = "".join(read_loss(text, *(v.values.to_numpy(zero_copy_only=False) for v in (start, end, in_loss))))
                row["turns_sha256"].update("".join(f"{role}\n{own}\n" for role, own in turns).encode())
                row["loss_sha256"].update(learnt.encode())
                row["n_turns"] += len(turns)
                row["loss_chars"] += len(learnt)
                row["formatted_chars"] += len(text)
        if row:
            yield done()

    return formatted.select("conv_id", "segment", "formatted", "token_start", "token_end", "in_loss").mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
