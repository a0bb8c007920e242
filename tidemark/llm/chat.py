"""Formatting conversations for training, with the spans a model learns from.

A template is a black box that turns a list of (role, text) turns into one
string.  Rendering one turn more each time and comparing with the output
before shows where that turn landed; two probe renderings, whose text differs
in its only character, show where in there the text itself stands.  A template
whose output changes before the new turn rewrites history, which would make
the spans wrong, and is reported.

Each turn is rendered after all turns before it, as templates may number turns,
insist on an order of roles or change earlier ones; so the work grows with the
square of a conversation's length.  Where a template formats each turn alone, a
sliding context of turns is enough, and the work grows with the length.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns rendered at once at most if each is formatted alone; when reached, the older half is left out.
CONTEXT_TURNS = 32
LEARNED_ROLE = "assistant"
PIECE = re.compile(r"### ((?:[^:\\]|\\.)*): (.*?)</turn>\n", re.DOTALL)

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Text without any control string of the template: no `##`, no `</turn`."""
    return re.sub(r"#(?=#)|<(?=/)", r"\g<0>\\", text.replace("\\", r"\\"))


def unescape(text: str) -> str:
    """The original text; a doubled backslash stands for one, a single one is dropped."""
    return re.sub(r"\\(\\?)", r"\1", text)


def marked_turns(turns: list[Turn]) -> str:
    """The standard template: `### role: text</turn>` and a line end for each turn."""
    return "".join(f"### {escape(role).replace(':', chr(92) + ':')}: {escape(text)}</turn>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns back from the standard template's output."""
    return [(unescape(m[1]), unescape(m[2])) for m in PIECE.finditer(formatted)]


def place_turns(turns: list[Turn], render: Callable[[list[Turn]], str], each_alone: bool = False) -> tuple[str, list[tuple[int, int]], bool]:
    """Formatted text, each text's (start, end) in it, and whether the template rewrote history.

    `each_alone` states that what `render` makes of a turn does not depend on the others.
    """
    context: list[Turn] = []
    before = render([])
    out, at, spans, rewrites = [before], len(before), [], False
    for role, text in turns:
        if each_alone and len(context) == CONTEXT_TURNS:
            context = context[CONTEXT_TURNS // 2 :]
            before = render(context)
        now, a, b = (render([*context, (role, t)]) for t in (text, "a", "b"))
        rewrites |= not (now.startswith(before) and a.startswith(before))
        start = next((i for i in range(len(before), min(len(a), len(b))) if a[i] != b[i]), len(a))
        piece = now[len(before) :]
        spans.append((at + start - len(before), at + len(piece) - max(len(a) - start - 1, 0)))
        out.append(piece)
        at += len(piece)
        context.append((role, text))
        before = now
    return "".join(out), spans, rewrites


def format_conversations(turns: DataFrame, render: Callable[[list[Turn]], str] = marked_turns, learned_role: str = LEARNED_ROLE, each_alone: bool | None = None) -> DataFrame:
    """(conv_id, formatted, loss_spans, rewrites_history), one row per conversation.

    `turns` has conv_id, turn, role and text.  Turns are ordered by `turn`,
    nulls first, then by role and text; repeated rows are turns of their own.
    Null roles and texts count as empty.  `loss_spans` are the (start, end)
    code points of the learned role's texts.  `each_alone` states that `render`
    formats each turn alone, as the standard template does.  One conversation, being one
    training example, has to fit into a task's memory.
    """
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    alone = render is marked_turns if each_alone is None else each_alone
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))

    def run(column: pa.Array) -> pa.Array:
        out = []
        for conversation in column:
            said = [(t["role"], t["text"]) for t in conversation.as_py()]
            formatted, spans, rewrites = place_turns(said, render, alone)
            loss = [{"start": s, "end": e} for (role, _), (s, e) in zip(said, spans) if role == learned_role]
            out.append({"formatted": formatted, "loss_spans": loss, "rewrites_history": rewrites})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(span)), ("rewrites_history", pa.bool_())]))

    place = F.arrow_udf(run, "formatted string, loss_spans array<struct<start:bigint,end:bigint>>, rewrites_history boolean")
    return rows.select("conv_id", place.asNondeterministic()("turns").alias("out")).select("conv_id", "out.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests per conversation, taken from the formatted text and its loss spans alone."""

    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        import hashlib

        digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        out = []
        for text, marks in zip(texts.to_pylist(), spans.to_pylist()):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"] : s["end"]]) for s in marks)
            out.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(text)))
        columns = zip(*out) if out else [[]] * 5
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    check = F.arrow_udf(run, "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint").asNondeterministic()
    return formatted.select("conv_id", check("formatted", "loss_spans").alias("out")).select("conv_id", "out.*")
