"""Conversations formatted as training windows of a bounded number of tokens.

Turns are marked by a template. Running sums of their tokens cut a conversation
into windows of whole turns. Each window begins with the conversation's system
turn and as many of the turns before it as a part of the budget allows. Only
assistant texts that no earlier window has carry loss, so each is learned once.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import text_split_count
from .token_ids import word_tokenizer

START, END = "<|im_start|>", "<|im_end|>\n"

_WINDOW = "conv_id long, window int, n_tokens long, n_repeated int, text string, loss array<struct<start:int,stop:int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
_DIGEST = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(text: str) -> str:
    """Take control strings apart: each ``<|``, with any backslashes inside, gets one backslash more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turn(role: str | None, text: str | None) -> tuple[str, int]:
    """The turn in the template, and where its text begins. A null role or text is empty."""
    name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
    head = f"{START}{name}\n"
    return f"{head}{escape(text or '')}{END}", len(head)


def read_turns(window: str) -> Iterator[tuple[str, str]]:
    """Roles and texts of a formatted window, as they were."""
    for turn in window.split(START)[1:]:
        role, _, text = turn.partition("\n")
        name = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        yield name, unescape(text.removesuffix(END))


@dataclass
class _Turn:
    text: str
    tokens: int
    loss: tuple[int, int] | None


@dataclass
class Windows:
    """Collects the turns of one conversation and gives out its windows."""

    conv_id: int | None
    budget: int
    history: int
    system: _Turn | None = None
    past: deque[_Turn] = field(default_factory=deque)
    new: list[_Turn] = field(default_factory=list)
    tokens: int = 0
    number: int = 0

    def _repeated(self) -> list[_Turn]:
        return ([self.system] if self.system else []) + list(self.past)

    def add(self, turn: _Turn, is_system: bool) -> tuple | None:
        """Add a turn; returns the window that was full before it, if any."""
        done = self.close() if self.new and self.tokens + turn.tokens > self.budget else None
        while self.past and self.tokens + turn.tokens > self.budget:
            self.tokens -= self.past.popleft().tokens
        self.new.append(turn)
        self.tokens += turn.tokens
        if is_system and self.number == 0 and len(self.new) == 1:
            self.system = turn
        return done

    def close(self) -> tuple:
        """The window of the turns held; later windows repeat the last of them."""
        repeated = self._repeated() if self.number else []
        text, loss, at = [], [], 0
        for place, turn in enumerate(repeated + self.new):
            if turn.loss and place >= len(repeated):
                loss.append({"start": at + turn.loss[0], "stop": at + turn.loss[1]})
            text.append(turn.text)
            at += len(turn.text)
        window = (self.conv_id, self.number, self.tokens, len(repeated), "".join(text), loss)
        held, size = deque(), 0
        for turn in reversed([*self.past, *self.new]):
            size += turn.tokens
            if turn is self.system or size > self.history:
                break
            held.appendleft(turn)
        self.past, self.new, self.number = held, [], self.number + 1
        self.tokens = sum(turn.tokens for turn in self._repeated())
        return window


def chat_windows(turns: DataFrame, tokenizer: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as windows of at most ``budget`` tokens.

    Returns per window ``conv_id, window`` (from 0), ``n_tokens, n_repeated`` (turns at
    its start that an earlier window has), ``text`` and ``loss``: spans of ``text``, in
    code points, that are trained on. Turns are never cut: one longer than the
    budget has a window of its own, after the system turn. Turns come in the order
    of ``turn``, nulls first, equal ones by role and text; repeated rows are turns
    of their own. Null roles and texts are empty, and rows without conv_id form one
    conversation. Other columns are ignored. Conversations are read as sorted
    streams, so that a task holds one window at a time however long they are.
    """

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, current = word_tokenizer(tokenizer), None
        for batch in batches:
            conv_ids, roles, texts = (batch.column(i).to_pylist() for i in range(3))
            formatted = [format_turn(role, text) for role, text in zip(roles, texts, strict=True)]
            ids = encoder.encode([text for text, _ in formatted])
            done = []
            for conv_id, role, (text, begin), own in zip(conv_ids, roles, formatted, ids, strict=True):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.close())
                    current = Windows(conv_id, budget, history)
                loss = (begin, len(text) - len(END)) if role == "assistant" else None
                done.append(current.add(_Turn(text, len(own) // 4, loss), role == "system"))
            yield _batch([window for window in done if window])
        if current is not None:
            yield _batch([current.close()])

    order = ["conv_id", "turn", "role", "text"]
    columns = [F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text"]
    return (turns.select(*columns).repartition(text_split_count(turns), "conv_id").sortWithinPartitions(*order)
            .select("conv_id", "role", "text").mapInArrow(form, _WINDOW))


def _batch(windows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "window": pa.int32(), "n_tokens": pa.int64(), "n_repeated": pa.int32(),
             "text": pa.string(), "loss": _SPANS}
    return pa.RecordBatch.from_arrays([pa.array([w[i] for w in windows], kind) for i, kind in enumerate(kinds.values())],
                                      list(kinds))


def digest_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows and digest their turns and trained texts.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line feed of each
    turn), ``loss_chars, loss_sha256`` (all text under the loss mask, unescaped) and
    ``formatted_chars``, the length of all windows.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list | None = None

        def row() -> pa.RecordBatch:
            conv_id, n_turns, turns, loss_chars, loss, chars = held
            return pa.RecordBatch.from_arrays(
                [pa.array([conv_id], pa.int64()), pa.array([n_turns]), pa.array([turns.hexdigest()]),
                 pa.array([loss_chars]), pa.array([loss.hexdigest()]), pa.array([chars])],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        done = []
        for batch in batches:
            for window in batch.to_pylist():
                if held is None or held[0] != window["conv_id"]:
                    if held is not None:
                        done.append(row())
                    held = [window["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for place, (role, text) in enumerate(read_turns(window["text"])):
                    if place >= window["n_repeated"]:
                        held[1] += 1
                        held[2].update(f"{role}\n{text}\n".encode())
                for span in window["loss"]:
                    text = unescape(window["text"][span["start"]:span["stop"]])
                    held[3] += len(text)
                    held[4].update(text.encode())
                held[5] += len(window["text"])
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                done = []
        if held is not None:
            yield row()

    return (windows.repartition(text_split_count(windows), "conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(digest, _DIGEST))
