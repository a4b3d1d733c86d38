"""Transcripts: exact round trip, the stretches to train on, and the fold over events."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from quarry.llm.chat import CONTROL, escape, format_conversations, parse, render, unescape

# Made up for the tests: texts full of control strings and of the pieces they are made of.
TEXTS = st.lists(st.sampled_from([*CONTROL, "\\", "<", "|", "|>", "<|end|>\n", "<|turn|>", "[", "INST]", "/", "s>", "a", "\n"])).map("".join)


@given(TEXTS)
def test_escaped_text_has_no_control_string_and_reads_back(text):
    assert not any(c in escape(text) for c in CONTROL)
    assert unescape(escape(text)) == text


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|turn|>"]), TEXTS)))
def test_transcripts_read_back(turns):
    transcript, mask = render(turns)
    assert parse(transcript) == turns
    assert [unescape(transcript[s:e]) for s, e in mask] == [t for r, t in turns if r == "assistant"]


def test_events_fold_into_final_messages(spark):
    # made-up log: streamed text, a correction of an earlier message, a second try, and odd rows
    events = [
        (1, 1, 1, "user", "delta", "Hel"), (1, 2, 1, "user", "delta", "lo"), (1, 3, 2, "assistant", "delta", "wrong"),
        (1, 4, 2, "assistant", "regenerate", None), (1, 5, 2, "assistant", "delta", "right"), (1, 6, 1, "user", "edit", "Hi"),
        (1, 7, 1, "user", "delta", "!"), (2, 1, 1, None, None, None), (None, 1, 1, "user", "delta", "no id"), (3, 1, 5, "user", "regenerate", ""),
    ]
    schema = "conversation long, sequence long, message long, role string, kind string, text string"
    found = {r.conversation: parse(r.transcript) for r in format_conversations(spark.createDataFrame(events[::-1], schema)).collect()}
    assert found == {1: [("user", "Hi!"), ("assistant", "right")], 2: [("", "")], None: [("user", "no id")], 3: [("user", "")]}
    assert format_conversations(spark.createDataFrame([], schema)).count() == 0
