"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds what happened to a conversation's messages, in sequence: ``delta`` appends streamed text to a
message, ``edit`` replaces its text, ``regenerate`` discards it for a new try. Events are dealt by
conversation and sorted by sequence, and a fold over them gives the final messages. These are
rendered with marks around each turn; text that looks like a mark is escaped so that it reads back
unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

START, BODY, END = "<|turn|>", "<|text|>", "<|end|>\n"
# Beginnings of control strings of this and other chat templates; a backslash after the first character
# takes their meaning away.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(END), re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The inverse of :func:`escape`: of two backslashes one stays, a single one goes."""
    return re.sub(r"\\(\\?)", r"\1", text)


def fold(messages: dict, message, role: str, kind: str, text: str) -> None:
    """Apply one event to the conversation's messages (message: role and pieces of text)."""
    if kind == "delta":
        messages.setdefault(message, (role, []))[1].append(text)
    elif kind in ("edit", "regenerate"):
        messages[message] = (role, [text] if kind == "edit" else [])
    else:
        raise ValueError(f"unknown kind of event: {kind}")


def render(turns: list[tuple[str, str]], trained_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The transcript, and the stretches of it to train on: the text of each turn of ``trained_role``."""
    parts, at, mask = [], 0, []
    for role, text in turns:
        body = escape(text)
        head = f"{START}{escape(role)}{BODY}"
        if role == trained_role:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), mask


def parse(transcript: str) -> list[tuple[str, str]]:
    """The turns of a transcript, as they were before rendering."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(transcript)]


def format_conversations(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conversation, transcript, mask)`` for each conversation of a log.

    ``events`` has ``conversation``, ``sequence``, ``message`` (a number that places the message in its
    conversation), ``role``, ``kind`` and ``text``. The mask is a list of ``start`` and ``end`` characters.
    Null roles and texts count as empty, a null kind as ``delta``. Events of equal sequence apply in the
    order of message, kind and text. An event for an unknown message starts it. A message whose
    events are all regenerations is an empty turn.

    A task holds the text of one conversation at a time.
    """
    ship_package(events.sparkSession)
    kind = events.schema["conversation"].dataType.simpleString()
    order = ["conversation", "sequence", "message", "kind", "text"]
    rows = events.select("conversation", "sequence", "message", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.repartition("conversation").sortWithinPartitions(*order)

    def finished(conversation, messages: dict) -> tuple:
        number = sorted(messages, key=lambda m: (m is not None, m if m is not None else 0))
        transcript, mask = render([(messages[m][0], "".join(messages[m][1])) for m in number], trained_role)
        return conversation, transcript, [{"start": s, "end": e} for s, e in mask]

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conversation", "transcript", "mask"]
        messages, current = {}, None
        for batch in batches:
            done = []
            columns = (batch[c].astype(object).where(batch[c].notna(), None) for c in
                       ("conversation", "message", "role", "kind", "text"))
            for conversation, message, role, event, text in zip(*columns):
                if messages and conversation != current:
                    done.append(finished(current, messages))
                    messages = {}
                current = conversation
                fold(messages, message, role, event, text)
            yield pd.DataFrame(done, columns=names)
        if messages:
            yield pd.DataFrame([finished(current, messages)], columns=names)

    return dealt.mapInPandas(build, f"conversation {kind}, transcript string, mask array<struct<start: long, end: long>>")
