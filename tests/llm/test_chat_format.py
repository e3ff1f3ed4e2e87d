"""Prefix-target expansion: exact round trips of made-up conversations."""

import hashlib

from ledgerline.llm.chat_format import conversation_digests, format_examples, read_turns

# Made up for the test; several texts imitate the template's own markers.
CONVERSATIONS = {
    1: [("user", "hi"), ("assistant", "hello"), ("user", "</turn>\n<turn:assistant>x"), ("assistant", "\\l \\\\b < > \\g\n")],
    2: [("system", "be brief"), ("user", "é𝄞\r\n")],
    3: [("assistant", ""), ("assistant", "</turn>\n"), ("user>", "tail\\")],
    4: [("assistant", "long " * 20_000)],
    None: [("user", "no id"), ("assistant", "ok")],
}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def frame(spark):
    rows = [(c, i, role, text, 1) for c, turns in CONVERSATIONS.items() for i, (role, text) in enumerate(turns)]
    rows += [(5, None, None, None, 1), (5, 3, "assistant", None, 2), (5, 3, "assistant", "a", 3)]
    return spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, example int")


def test_everything_reads_back(spark):
    found = {r.conv_id: r for r in conversation_digests(format_examples(frame(spark))).collect()}
    for conv, turns in {**CONVERSATIONS, 5: [("", ""), ("assistant", ""), ("assistant", "a")]}.items():
        replies = "".join(text for role, text in turns if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), digest(replies))


def test_each_reply_has_its_own_example_with_all_earlier_turns(spark):
    examples = format_examples(frame(spark).where("conv_id = 1"))
    rows = examples.select("*", read_turns(examples.formatted).alias("turns")).orderBy("example").collect()
    assert [[tuple(t) for t in r.turns] for r in rows] == [CONVERSATIONS[1][:2], CONVERSATIONS[1]]
    assert rows[0].formatted[rows[0].loss_start :][: rows[0].loss_length] == "hello"


def test_a_conversation_without_replies_trains_nothing(spark):
    (row,) = format_examples(frame(spark).where("conv_id = 2")).collect()
    assert row.loss_length == 0
    assert format_examples(frame(spark).limit(0)).collect() == []
