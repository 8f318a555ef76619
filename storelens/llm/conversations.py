"""Chat formatting from an event log: deltas, edits and regenerations fold into messages, which are then rendered.

A rendered turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control
strings of common chat templates inside a role or text get a backslash after
their first character (one more if they have some), so that marks occur only
where a turn begins or ends, and removing one backslash restores the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What may follow the first character of a control string: <s>, </s>, [INST], [/INST], <|any_name|>.
_REST = r"(?=/?s>|/?INST\]|\|[A-Za-z0-9_]+\|>)"
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _REST)
_TURN = re.compile("(.*?)".join(map(re.escape, (START, SEPARATOR, END))), re.DOTALL)
#: Characters after which a conversation goes on in a further part.
PART_CHARS = 16_000_000
FORMATTED = "conv_id long, part int, text string, loss array<struct<start:int,end:int>>"


def escaped(text: Column) -> Column:
    """``text`` with its control strings broken up by a backslash."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``message``, ``role`` and ``text`` of every message, folded from its events by ``seq``.

    A ``delta`` appends its text, an ``edit`` replaces the message by its text,
    and a ``regenerate`` drops what was written so far. Any other kind counts as
    ``delta``, a null text as empty. Events of equal ``seq`` come by kind, then role, then text.
    The role is that of the last event that names one, or else empty.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("delta")).alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    logs = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    anew = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i).otherwise(0))
    logs = logs.withColumn("text", F.slice("log", F.array_max(anew) + 1, F.size("log")))
    written = F.transform("text", lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"]))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return logs.select(
        "conv_id", "message", F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"), F.array_join(written, "").alias("text")
    )


def format_conversations(events: DataFrame, learn_from: str = "assistant", part_chars: int = PART_CHARS) -> DataFrame:
    """Training texts from a log with ``conv_id``, ``message``, ``seq``, ``kind``, ``role`` and ``text``.

    ``message`` can be of any type that sorts, and orders the turns. Returns ``conv_id``,
    ``part`` (from 0), ``text`` and ``loss``, the places in ``text`` (code points, end
    exclusive) whose tokens count for the loss: the texts of ``learn_from``. A
    conversation is one row unless it exceeds ``part_chars``; its rows then
    follow each other, cut between turns, so no task holds a long conversation whole.
    Messages are folded and rendered wherever their own events meet; other columns are ignored.
    """
    role, text = escaped(F.col("role")), escaped(F.col("text"))
    head = F.concat(F.lit(START), role, F.lit(SEPARATOR))
    turns = final_messages(events).select(
        F.col("conv_id").cast("long"), "message", F.concat(head, text, F.lit(END)).alias("turn"),
        F.when(F.col("role") == learn_from, F.length(head)).alias("start"),
    )
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "message").select("conv_id", "turn", "start")

    def joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, pieces, loss, length = None, 0, [], [], 0
        for conv, turn, start in _rows(batches):
            if pieces and (conv != own or length > part_chars):
                yield _one_row(own, part, pieces, loss)
                part, pieces, loss, length = part + 1 if conv == own else 0, [], [], 0
            own = conv
            if start is not None:
                loss.append({"start": length + start, "end": length + len(turn) - len(END)})
            pieces.append(turn)
            length += len(turn)
        if pieces:
            yield _one_row(own, part, pieces, loss)

    return turns.mapInArrow(joined_up, FORMATTED)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(k, 1000).columns), strict=True)


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _one_row(conv: int, part: int, pieces: list[str], loss: list[dict[str, int]]) -> pa.RecordBatch:
    columns = [pa.array([conv], pa.int64()), pa.array([part], pa.int32()), pa.array(["".join(pieces)]), pa.array([loss], _SPANS)]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "text", "loss"])


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted text holds."""
    return [(unescaped(role), unescaped(said)) for role, said in _TURN.findall(text)]
