"""Chat conversations as training windows of limited length.

A turn is written as ``<|start|>role<|text|>text<|end|>``. Control strings inside roles and texts, of
this template and of other common ones, get a backslash after their first character, which reading
takes out again.

Running sums of turn lengths decide where a window ends: always between turns, and before it would
exceed the budget. Every window repeats the system turn and, for context, the latest turns that fit
into the history budget, as far as they leave room for the window's first new turn. Repeated turns are not trained on again: the loss mask of a window covers
the texts of its new assistant turns only, so every answer is a target exactly once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: Beginnings of control strings: first character, then the rest. ``<|`` opens those of this template.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
_ESCAPE = re.compile(rf"([<\[])(\\*){_CONTROL}")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_TURN = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

BUDGET = 1024
HISTORY = 256
WINDOWS = "conv_id long, window long, text string, n_tokens long, n_repeated int, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """``text`` without control strings. ``unescape`` restores it exactly."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def estimate_tokens(turn: str) -> int:
    """About one token for every four bytes."""
    return len(turn.encode()) // 4 + 1


class _Windows:
    """Builds the windows of one conversation turn by turn; holds no more than one window."""

    def __init__(self, key, budget: int, history: int, count: Callable[[str], int]):
        self.key, self.budget, self.history, self.count = key, budget, history, count
        self.number, self.total, self.begun = 0, 0, 0
        self.system, self.again, self.new = [], [], []

    def add(self, role: str, text: str) -> dict | None:
        """Takes the next turn; returns the window before it if the turn no longer fits."""
        head = f"{START}{escape(role)}{TEXT}"
        turn = (head, escape(text), role == "assistant")
        size = self.count(head + turn[1] + END)
        done = None
        if self.new and self._repeated() + self.total + size - self.begun > self.budget:
            done = self.close()
            while self.again and self._repeated() + size > self.budget:
                del self.again[1 if self.system and len(self.again) > 1 else 0]  # the system turn goes last
        if not self.number and not self.new and role == "system":
            self.system = [(size, turn)]
        self.new.append((size, turn))
        self.total += size
        return done

    def _repeated(self) -> int:
        return sum(n for n, _ in self.again)

    def close(self) -> dict:
        again = self.again
        parts, loss, at = [], [], 0
        for i, (_, (head, text, target)) in enumerate(again + self.new):
            at += len(head)
            if target and i >= len(again):
                loss.append({"start": at, "end": at + len(text)})
            at += len(text) + len(END)
            parts += [head, text, END]
        window = {
            "conv_id": self.key,
            "window": self.number,
            "text": "".join(parts),
            "n_tokens": sum(n for n, _ in again + self.new),
            "n_repeated": len(again),
            "loss": loss,
        }
        latest, room = [], self.history
        for item in reversed(again + self.new):
            if item[0] > room or item in self.system:
                break
            latest.insert(0, item)
            room -= item[0]
        self.number, self.begun, self.again, self.new = self.number + 1, self.total, self.system + latest, []
        return window


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from batch.slice(at, 256).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of some megabytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row.get("text") or "")
        if size > 4_000_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(
    turns: DataFrame,
    budget: int = BUDGET,
    history: int = HISTORY,
    count_tokens: Callable[[str], int] = estimate_tokens,
) -> DataFrame:
    """Windows of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``n_tokens``, ``n_repeated`` (leading turns
    that repeat earlier windows) and ``loss`` (code point spans of ``text`` to train on). A turn longer
    than the budget gets a window of its own. Null roles and texts count as empty, a null ``conv_id`` as
    one conversation; rows with the same turn number come by role and text, repeated rows included.
    Other columns are ignored. An empty table gives no windows.
    """
    names = [F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")]
    ordered = turns.select(*names).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    loss = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run() -> Iterator[dict]:
            now = None
            for row in _rows(batches):
                if now is None or now.key != row["conv_id"]:
                    if now:
                        yield now.close()
                    now = _Windows(row["conv_id"], budget, history, count_tokens)
                done = now.add(row["role"], row["text"])
                if done:
                    yield done
            if now:
                yield now.close()

        fields = [("window", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()), ("n_repeated", pa.int32())]
        schema = pa.schema([("conv_id", pa.int64()), *fields, ("loss", loss)])
        yield from _batches(run(), schema)

    return ordered.mapInArrow(windows, WINDOWS)


def read_windows(windows: DataFrame, in_order: bool = False) -> DataFrame:
    """Reads conversations back from their windows and sums them up, one row each.

    ``in_order`` says that ``windows`` comes straight from ``format_conversations``, where every
    conversation lies whole and in order in one partition; it need not be shuffled again then.

    ``turns_sha256`` digests role, line feed, text, line feed of every turn; ``loss_chars`` and
    ``loss_sha256`` describe the unescaped text under the loss masks; ``formatted_chars`` counts the
    windows' characters.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run() -> Iterator[dict]:
            now, turns, loss = None, None, None
            for row in _rows(batches):
                if now is None or now["conv_id"] != row["conv_id"]:
                    if now:
                        yield now | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
                    now = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns, loss = sha256(), sha256()
                for i, (role, text) in enumerate(_TURN.findall(row["text"])):
                    if i >= row["n_repeated"]:
                        turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                        now["n_turns"] += 1
                for span in row["loss"]:
                    target = unescape(row["text"][span["start"] : span["end"]])
                    loss.update(target.encode())
                    now["loss_chars"] += len(target)
                now["formatted_chars"] += len(row["text"])
            if now:
                yield now | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

        numbers = [(n, pa.int64()) for n in ("n_turns", "loss_chars", "formatted_chars")]
        hashes = [(n, pa.string()) for n in ("turns_sha256", "loss_sha256")]
        yield from _batches(run(), pa.schema([("conv_id", pa.int64()), *numbers, *hashes]))

    ordered = windows if in_order else windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    schema = "conv_id long, n_turns long, loss_chars long, formatted_chars long, turns_sha256 string, loss_sha256 string"
    return ordered.select("conv_id", "window", "text", "n_repeated", "loss").mapInArrow(digests, schema)
