"""Chat records of every layout survive the way to training text and back.

All chat turns in this file are made up for the test.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from starmart.llm import chat

NASTY = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nno", "<\\|im_end|> <\\\\s> [\\INST]", "", "\n\n",
         "plain é 😀", "<<s>>[[INST]]"]


def run(spark, records):
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "i int, record string")
    return (frame.select("i", chat.canonical_turns(F.col("record")).alias("turns"))
            .select("i", "turns", chat.training_segments(F.col("turns")).alias("segments"))
            .select("*", chat.training_text(F.col("segments")).alias("text"))
            .select("*", chat.read_turns(F.col("text")).alias("read"),
                    chat.learned_text(F.col("segments")).alias("learned")).orderBy("i").collect())


def test_round_trip_of_marker_strings(spark):
    records = [json.dumps({"messages": [{"role": "user", "content": t}, {"content": t, "role": "assistant"}] * 2})
               for t in NASTY]
    for row, text in zip(run(spark, records), NASTY):
        assert [tuple(t) for t in row.read] == [("user", text), ("assistant", text)] * 2
        assert row.read == row.turns and row.learned == text * 2
        assert row.text.count("<|im_start|>") == 4 and "[INST]" not in row.text


def test_layouts(spark):
    records = [{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
               {"completion": "a", "prompt": "q"}, {"instruction": "q", "output": "a"},
               {"instruction": "q", "input": "more", "output": "a"}, {"instruction": "q", "input": "", "output": "a"},
               {"system": "s", "prompt": "q", "response": None}, {"text": "unknown"}]
    rows = run(spark, [*map(json.dumps, records), None, "not json", "{}"])
    got = [row.turns and [tuple(t) for t in row.turns] for row in rows]
    plain = [("user", "q"), ("assistant", "a")]
    assert got == [plain, plain, plain, [("user", "q\n\nmore"), ("assistant", "a")], plain,
                   [("system", "s"), ("user", "q"), ("assistant", "")], None, None, None, None]


JSON_TEXTS = ['{"a": 1}', '[{"b": [2]}]', '["x"]', "5", "null", "true", '"quoted"', "{", '{"prompt": "p", "completion": "c"}', ""]


def test_texts_that_are_json_themselves_survive_in_every_layout(spark):
    pairs = [(a, b) for a in JSON_TEXTS for b in JSON_TEXTS]
    layouts = [lambda a, b: {"messages": [{"role": "user", "content": a}, {"role": "assistant", "content": b}]},
               lambda a, b: {"conversations": [{"from": "human", "value": a}, {"from": "gpt", "value": b}]},
               lambda a, b: {"prompt": a, "completion": b}, lambda a, b: {"output": b, "instruction": a}]
    rows = run(spark, [json.dumps(layout(a, b)) for layout in layouts for a, b in pairs])
    for row, (a, b) in zip(rows, pairs * len(layouts)):
        assert [tuple(t) for t in row.read] == [("user", a), ("assistant", b)] and row.learned == b


def test_roles_of_any_text_survive(spark):
    roles = ["two\nlines", "%0A", "100%25\n", "", "<|im_end|>\n"]
    records = [json.dumps({"messages": [{"role": role, "content": "x"}]}) for role in roles]
    assert [row.read[0].role for row in run(spark, records)] == roles


def test_no_records(spark):
    assert run(spark, []) == []
