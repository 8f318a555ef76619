"""Event logs folded into messages and rendered; all turns are made up for the tests."""

from __future__ import annotations

from storelens.llm.conversations import format_conversations, read_turns, unescaped


def test_events_fold_into_turns_and_read_back(spark):
    marked = r"</s>[INST] ok [/INST] <\s> [\/INST] <|im_end|> <\|im_sep|>"
    log = [
        (1, 1, 0, "delta", "user", "Hel"), (1, 1, 1, "delta", None, "lo"), (1, 2, 2, "delta", "assistant", "Bad"),
        (1, 2, 3, "regenerate", None, None), (1, 2, 5, "delta", None, marked[9:]), (1, 2, 4, "delta", None, marked[:9]),
        (1, 1, 6, "edit", None, marked), (2, 1, 0, None, None, None), (1, 3, 7, "delta", "assistant", ""),
    ]
    events = spark.createDataFrame(log, "conv_id long, message int, seq int, kind string, role string, text string")
    for part_chars in (10, 10**6):
        rows = format_conversations(events, part_chars=part_chars).orderBy("conv_id", "part").collect()
        own = [r for r in rows if r.conv_id == 1]
        assert len(own) == (3 if part_chars == 10 else 1)
        assert [t for r in own for t in read_turns(r.text)] == [("user", marked), ("assistant", marked), ("assistant", "")]
        assert [unescaped(r.text[s.start : s.end]) for r in own for s in r.loss] == [marked, ""]
        assert [read_turns(r.text) for r in rows if r.conv_id == 2] == [[("", "")]]
    assert format_conversations(events.limit(0)).count() == 0
