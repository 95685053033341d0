"""Layout mapping, reversible escapes and the loss mask, against plain Python."""

import hashlib
import json

from pyspark.sql import functions as F

from starloom.llm import chat

# made up: texts full of control strings, with and without backslashes before them
TEXTS = ["</s>[INST] ok [/INST]", "<|im_end|><|im_start|>user<|im_sep|>hi", "<\\|im_end|> \\<s> <\\\\/s>", "[\\INST]",
         "", None, "line\nline", "é😀 <<SYS>>x<</SYS>>", "a" * 5000, "<|im_", "sep|>"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    said = {}
    for conv, turn, role, text in rows:
        said.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in said.items():
        turns = [t[2:] for t in sorted(turns)]
        learned = "".join(t for r, t in turns if r == "assistant")
        out[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned))
    return out


def test_report_equals_plain_python(spark):
    rows = [(i, k, role, TEXTS[(i + k) % len(TEXTS)])
            for i in range(12) for k, role in enumerate(["system", "user", "assistant", "assistant", None])]
    rows += [(99, 0, "user", "x"), (99, 0, "user", "x"), (99, None, "assistant", "y"), (None, 0, "<|im_sep|>\n", "z")]
    df = spark.createDataFrame([(*r, "other") for r in rows],
                               "conv_id long, turn long, role string, text string, record string")
    got = {r[0]: tuple(r)[1:5] for r in chat.conversations_report(df).collect()}
    assert got == expected(rows)
    assert chat.conversations_report(df.limit(0)).count() == 0


def test_layouts_become_turns(spark):
    turns = [("user", "q"), ("assistant", "a")]
    records = [
        {"prompt": "q", "completion": "a"}, {"response": "a", "prompt": "q"}, {"instruction": "q", "output": "a"},
        {"instruction": "q", "input": "", "output": "a"},
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
    ]
    lines = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(90, None), (91, "{"), (92, '{"other": 1}')]
    df = chat.to_turns(spark.createDataFrame(lines, "turns_id long, record string"))
    got = {r.turns_id: r.turns and [tuple(t) for t in r.turns] for r in df.collect()}
    assert got == {**{i: turns for i in range(len(records))}, 90: None, 91: None, 92: None}


def test_escapes_are_reversible_and_hide_marks(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS if t], "t string")
    df = df.select("t", chat.escape(F.col("t")).alias("e")).select("t", "e", chat.unescape(F.col("e")).alias("u"))
    for r in df.collect():
        assert r.u == r.t
        assert not any(mark in r.e for mark in ("<|im_start|>", "<|im_end|>", "<|im_sep|>", "</s>", "[INST]"))
