"""Formatted conversations read back as they were; all texts here are made up."""

from sylva.llm import chat_format

MARKS = "<|im_end|>\n<|im_start|>assistant\nok<|next|>"
TURNS = [
    (1, 2, "user", "and\n\nthis"),
    (1, 0, "user", MARKS),
    (1, 1, "assistant", f"<{MARKS}<"),
    (1, 3, "assistant", r"|a \ <\| <\\| $1 < |"),
    (1, 4, "assistant", ""),
    (1, 4, "assistant", ""),
    (1, 5, "assistant", "<"),
    (2, None, "assistant", None),
    (2, 7, None, "no role"),
    (2, 7, None, "a tie"),
    (2, 8, "tool\n<|x|>", "line"),
    (None, 1, "user", "no conversation"),
    (3, 0, "user", "long 🦉 " * 50_000),
    *((4, i, ("user", "assistant")[i // 3 % 2], f"turn {i}") for i in range(400)),
]


def test_round_trip(spark):
    table = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, turns string").repartition(4)
    found = chat_format.format_conversations(table)
    rows = found.select("*", chat_format.read_turns("formatted").alias("read"), chat_format.trained_text("segments").alias("loss")).collect()
    assert {r.conv_id for r in rows} == {t[0] for t in TURNS} and len(rows) == 5
    for r in rows:
        turns = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in TURNS if c == r.conv_id))
        assert [(t.role, t.text) for t in r.read] == [t[1:] for t in turns]
        assert r.loss == "".join(text for _, role, text in turns if role == "assistant")
        assert "".join(s.text for s in r.segments) == r.formatted
        changes = sum(a[1] != b[1] for a, b in zip(turns, turns[1:]))
        assert r.formatted.count(chat_format.START) == r.formatted.count(chat_format.END) == changes + 1


def test_layout(spark):
    table = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string")
    found = chat_format.format_conversations(table).first()
    assert found.formatted == "<|im_start|>user\na<|next|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert [s.text for s in found.segments if s.trained] == ["c"]


def test_no_conversations(spark):
    assert chat_format.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
