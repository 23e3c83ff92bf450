"""Chat formatting from event logs.

A conversation is kept as events: messages, streamed deltas, edits and regenerations.
Events are brought together by conversation, sorted by sequence and folded into the final
messages, which are then rendered with a template whose control strings cannot occur in
a message. The loss mask covers what the assistant wrote.

Very long conversations are rendered in parts of ``PART_TURNS`` turns, so one conversation
never has to fit in one task or one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.session import ship_package

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART_TURNS = 512
LAST_TURN = (1 << 63) - 1
#: Places inside control strings of chat templates (<|..|>, <s>, </s>, [INST], <<SYS>> and
#: their closing forms), with any backslashes that are there already.
_INSIDE = r"(?:(?<=<)(?=\\*(?:\||/?s>|/?SYS>>))|(?<=\[)(?=\\*/?INST\])|(?<=\|)(?=\\*>))"
_ESCAPE, _UNESCAPE = re.compile(_INSIDE), re.compile(_INSIDE + r"\\")
_RENDERED = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
FORMATTED = "conv_id long, part long, n_turns long, formatted string, loss_spans array<struct<start:long,length:long>>"


def escape(text: str) -> str:
    """Break every control string with a backslash."""
    return _ESCAPE.sub(r"\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE.sub("", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _RENDERED.findall(formatted)]


def fold(events: list[tuple[str, str | None, str | None]]) -> list[tuple[str, str]]:
    """Final (role, text) messages of one turn from its ordered (event, role, text) rows.

    ``message`` starts a message; ``delta`` adds to the latest one; ``edit`` replaces its
    text; ``regenerate`` empties it for the deltas that follow. An event without a
    message before it starts one. Null texts and roles are empty.
    """
    messages: list[tuple[str, list[str]]] = []
    for event, role, text in events:
        if event == "message" or not messages:
            messages.append((role or "", [text or ""]))
        elif event == "delta":
            messages[-1][1].append(text or "")
        elif event == "edit":
            messages[-1][1][:] = [text or ""]
        elif event == "regenerate":
            messages[-1][1].clear()
        else:
            raise ValueError(f"unknown event {event!r}")
    return [(role, "".join(parts)) for role, parts in messages]


class _Part:
    """One part of a conversation while its turns come in."""

    def __init__(self, conv_id: int, part: int):
        self.row = [conv_id, part]
        self.turns, self.pieces, self.spans, self.at = 0, [], [], 0

    def add(self, role: str, text: str) -> None:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            self.spans.append((self.at + len(head), len(body)))
        self.pieces += [head, body, END]
        self.at += len(head) + len(body) + len(END)
        self.turns += 1

    def finish(self) -> list:
        return [*self.row, self.turns, "".join(self.pieces), self.spans]


def _render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, turn, events, key = None, None, [], None
    for batch in batches:
        done = []
        for conv_id, number, at, event, role, text in batch.itertuples(index=False, name=None):
            if (conv_id, number, at) != turn:
                for message in fold(events):
                    part.add(*message)
                turn, events = (conv_id, number, at), []
                if (conv_id, number) != key:
                    if part:
                        done.append(part.finish())
                    part, key = _Part(conv_id, number), (conv_id, number)
            events.append((event, role, text))
        yield pd.DataFrame(done, columns=["conv_id", "part", "n_turns", "formatted", "loss_spans"])
    if part:
        for message in fold(events):
            part.add(*message)
        yield pd.DataFrame([part.finish()], columns=["conv_id", "part", "n_turns", "formatted", "loss_spans"])


def format_events(events: DataFrame) -> DataFrame:
    """Render an event log as formatted conversations.

    ``events`` has conv_id, turn, seq, event, role and text; other columns are ignored.
    Returns conv_id, ``part`` (0 for all but very long conversations), ``n_turns``,
    ``formatted`` and ``loss_spans``: where the assistant's escaped texts lie in
    ``formatted``, in code points. Parts of a conversation follow each other by ``part``.

    Turns come in order of ``turn``, those without a number last, in a part of their own.
    Events of a turn come in order of ``seq``, ties by role and text; repeated messages
    of a turn are kept, one after another. An empty log gives no row.
    """
    ship_package(events.sparkSession)
    turn = F.coalesce("turn", F.lit(LAST_TURN))
    return (
        events.select("conv_id", F.floor(turn / PART_TURNS).alias("part"), turn.alias("turn"), "seq", "event", "role", "text")
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", "turn", "seq", "role", "text")
        .select("conv_id", "part", "turn", "event", "role", "text")
        .mapInPandas(_render, FORMATTED)
    )


def message_events(turns: DataFrame) -> DataFrame:
    """The event log of finished turns (conv_id, turn, role, text): one message each."""
    return turns.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("event"), "role", "text")
