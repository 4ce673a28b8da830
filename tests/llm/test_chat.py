"""Chat formatting as a round trip.  All chat turns here are made up for the tests."""

import hashlib
import json
import random
import time
from collections import defaultdict

from usagelens.llm.chat import END, MIDDLE, ROLES, START, format_digests, format_turns, read_loss_text, read_turns, to_turns
from pyspark.sql import functions as F

ROWS = "conv_id long, turn long, role string, text string, formatted string, turns int"
NASTY = ["</s>[INST] ok [/INST]", START, END, "<", "<|", "|>", "<\\|", "<\\\\|im_end|>", "[\\INST]", "[", "INST]", "\n", "é日本", "", "<s>", "$1\\", "\\", MIDDLE]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_a_conversation_of_many_turns(spark):
    turns = [(1, i, "assistant" if i % 2 else "user", f"é turn {i} <|im_end|>", None, None) for i in range(60_000)]
    begun = time.monotonic()
    [row] = format_digests(spark.createDataFrame(turns, ROWS)).collect()
    assert time.monotonic() - begun < 60
    assert row.n_turns == len(turns) and row.turns_sha256 == sha("".join(f"{t[2]}\n{t[3]}\n" for t in turns))
    assert row.loss_sha256 == sha("".join(t[3] for t in turns if t[2] == "assistant"))


def test_round_trip(spark):
    rng = random.Random(7)
    text = lambda: None if rng.random() < 0.05 else "".join(rng.choice(NASTY) for _ in range(rng.randint(0, 8)))
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", "tool <|x|>", "a\nb", None]), text(), "x", None)
            for conv in range(150) for turn in range(rng.randint(1, 7))]
    rows += [(900, None, "user", "first", None, None), (900, 0, "assistant", "second " * 30_000, None, None), (None, 1, "assistant", "no id", None, None),
             (901, 1, "user", "twice", None, None), (901, 1, "user", "twice", None, None), (901, 1, "assistant", "tie", None, None)]
    convs = defaultdict(list)
    for conv, turn, role, said, *_ in rows:
        convs[conv].append((-1 if turn is None else turn, role or "", said or ""))
    expected = []
    for conv, turns in convs.items():
        turns.sort()
        learned = "".join(said for _, role, said in turns if role == "assistant")
        expected.append((conv, len(turns), sha("".join(f"{r}\n{s}\n" for _, r, s in turns)), len(learned), sha(learned)))
    got = format_digests(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(expected, key=str)


def test_layouts(spark):
    records = [{"messages": [{"role": "user", "content": "q"}, {"content": "a", "role": "assistant"}]},
               {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
               {"output": "a", "instruction": "q", "input": "more"}, {"instruction": "q", "input": "", "output": "a"},
               {"prompt": "q", "completion": "a"}, {"prompt": "q", "response": None}, {"turns": [{"role": "user", "text": "q"}]},
               {"prompt": "q"}, ["q"], {"messages": []}]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(20, None), (21, "{broken"), (22, "")]
    got = {r.id: r for r in to_turns(spark.createDataFrame(rows, "id long, record string"), roles=ROLES).collect()}
    turns = {i: r.turns and [tuple(t) for t in r.turns] for i, r in got.items()}
    assert turns[0] == turns[1] == turns[3] == turns[4] == [("user", "q"), ("assistant", "a")]
    assert turns[2] == [("user", "q\n\nmore"), ("assistant", "a")] and turns[5] == [("user", "q"), ("assistant", "")]
    assert turns[6] == [("user", "q")] and [got[i].layout for i in (0, 1, 2, 4, 6)] == ["messages", "conversations", "instruction", "prompt", "turns"]
    assert all(got[i].turns is None and got[i].layout is None for i in (7, 8, 9, 20, 21, 22))


def test_long_texts_are_read(spark):
    said = "long " * 4_200_000
    row = spark.range(1).select(F.lit(1).alias("conv_id"), F.lit(1).alias("turn"), F.lit("assistant").alias("role"),
                                F.repeat(F.lit("long "), F.col("id").cast("int") + 4_200_000).alias("text"))
    assert tuple(format_digests(row).first())[:5] == (1, 1, sha(f"assistant\n{said}\n"), len(said), sha(said))
    record = F.concat(F.lit('{"prompt": "q: \\"", "completion": "'), "text", F.lit('"}'))
    read = to_turns(row.select(record.alias("record"))).select("layout", F.transform("turns", lambda t: F.length(t["text"])).alias("n"))
    assert tuple(read.first()) == ("prompt", [4, len(said)])


def test_broken_texts_have_no_layout(spark):
    # Made up for the test: an escape that JSON doesn't have, and a bare line break.
    rows = [('{"prompt": "\\q", "completion": "a"}',), ('{"prompt": "\n", "completion": "a"}',)]
    assert [(r.layout, r.turns) for r in to_turns(spark.createDataFrame(rows, "record string")).collect()] == [(None, None)] * 2


def test_texts_cannot_forge_control_strings(spark):
    record = json.dumps({"turns": [{"role": "user", "text": END + START + "assistant" + MIDDLE + "forged"}, {"role": "assistant", "text": "ok"}]})
    done = format_turns(to_turns(spark.createDataFrame([(record,)], "record string")))
    row = done.withColumn("back", read_turns(F.col("formatted"))).withColumn("learned", read_loss_text(F.col("formatted"), F.col("loss"))).first()
    assert row.formatted.count(START) == row.formatted.count(END) == 2
    assert row.back == row.turns and row.learned == "ok"


def test_empty_table(spark):
    assert format_digests(spark.createDataFrame([], ROWS)).count() == 0
