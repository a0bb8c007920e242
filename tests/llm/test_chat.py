"""Formatted conversations read back exactly; spans cover the learned texts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.chat import format_conversations, marked_turns, place_turns, read_back, read_turns, unescape

# Made-up turns, with the template's own control strings in roles and texts.
TEXT = st.lists(st.sampled_from(["###", "### user: ", "#", "\\", "</turn>", "<", "/", ":", "\n", "é😀", "a", " "]), max_size=8).map("".join)
TURNS = st.lists(st.tuples(st.one_of(st.just("assistant"), TEXT), TEXT), max_size=6)


@settings(max_examples=400)
@given(TURNS)
def test_round_trip(turns):
    text, spans, rewrites = place_turns(turns, marked_turns)
    assert text == marked_turns(turns) and read_turns(text) == turns and not rewrites
    assert [unescape(text[a:b]) for a, b in spans] == [t for _, t in turns]


def test_long_conversations_and_other_templates():
    turns = [("user" if i % 2 else "assistant", f"text {i}") for i in range(150)]
    headed = lambda ts: "<start>" + "".join(f"[{r}]{t}|" for r, t in ts)
    text, spans, rewrites = place_turns(turns, headed)
    assert text == headed(turns) and [text[a:b] for a, b in spans] == [t for _, t in turns] and not rewrites
    forgetful = lambda ts: "".join(f"[{r}]{t if i == len(ts) - 1 else '...'}|" for i, (r, t) in enumerate(ts))
    assert place_turns(turns, forgetful)[2]


def strict(turns):
    """A template that numbers turns and insists on a system turn, then users and assistants in turn."""
    assert [r for r, _ in turns] == ["system", *["user", "assistant"] * len(turns)][: len(turns)]
    return "".join(f"[{i} {r}]{t}|" for i, (r, t) in enumerate(turns))


def recalls_the_first(turns):
    """A template that changes its first turn when the fortieth comes."""
    return "".join(f"[{r}]{'...' if i == 0 and len(turns) >= 40 else t}|" for i, (r, t) in enumerate(turns))


def test_templates_see_the_whole_conversation():
    # Made-up turns.
    turns = [("system", "be brief")] + [("assistant" if i % 2 else "user", f"text {i}") for i in range(99)]
    text, spans, rewrites = place_turns(turns, strict)
    assert text == strict(turns) and [text[a:b] for a, b in spans] == [t for _, t in turns] and not rewrites
    assert place_turns(turns, recalls_the_first)[2]


@pytest.mark.parametrize("each_alone", [False, True])
def test_the_standard_template_needs_no_whole_conversation(each_alone):
    turns = [("assistant" if i % 2 else "user", f"text {i}") for i in range(99)]
    text, spans, rewrites = place_turns(turns, marked_turns, each_alone)
    assert text == marked_turns(turns) and [text[a:b] for a, b in spans] == [t for _, t in turns] and not rewrites


def test_odd_rows(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, None, None, "first"), (None, 0, "assistant", "x" * 1_000_000), (2, 0, "assistant", "</turn>"), (2, 1, "assistant", "é")]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id bigint, turn bigint, role string, text string, formatted string")
    out = {r.conv_id: r for r in format_conversations(turns).collect()}
    assert read_turns(out[1].formatted) == [("", "first"), ("user", "hi"), ("user", "hi"), ("assistant", "")]
    back = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    assert (back[1].n_turns, back[1].loss_chars, back[2].loss_chars, back[None].loss_chars) == (4, 0, 8, 1_000_000)
    assert read_back(format_conversations(turns.limit(0))).count() == 0
