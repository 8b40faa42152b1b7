"""Conversations survive formatting, and the tree holds shared turns once."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from pricepulse.llm.chat import chat_tree, conversation_turns, escaped, formatted_conversations, unescaped

# Chat turns made up for the test.
HELLO, MARK = "Hello <|end|> there", "<\\|turn|><|turn|>\\<|"
CHATS = {
    1: [("system", "Be brief"), ("user", HELLO), ("assistant", "Hi."), ("user", "Bye"), ("assistant", MARK)],
    2: [("system", "Be brief"), ("user", HELLO), ("assistant", "Hi."), ("user", "More"), ("assistant", "")],
    3: [("system", "Be brief"), ("user", HELLO), ("assistant", "Hi.")],
    4: [("user", None), ("assistant", "né\n")],
    5: [("assistant", "Hi."), ("assistant", "Hi.")],
    6: [("system", "Be brief"), ("user", HELLO), ("assistant", "Hi.")],
    7: [(None, "x")],
}


@given(st.text(alphabet="<|\\a>", max_size=12))
def test_escaping_can_be_undone(text):
    assert "<|" not in escaped(text)
    assert unescaped(escaped(text)) == text


def chats(spark):
    rows = [(i, turn, role, text, "x") for i, turns in CHATS.items() for turn, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, path string")


def test_read_back(spark):
    rows = {r["conv_id"]: r for r in formatted_conversations(chats(spark)).collect()}
    assert rows.keys() == CHATS.keys()
    for i, turns in CHATS.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert rows[i]["n_turns"] == len(turns)
        assert rows[i]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert rows[i]["loss_chars"] == len(learned)
        assert rows[i]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_tree_is_depth_first_and_shares_turns(spark):
    turns = conversation_turns(chats(spark))
    tree, runs = chat_tree(turns)
    rows, attends = sorted(tree.collect(), key=lambda r: r["start"]), {r["run"]: r["attends"] for r in runs.collect()}
    assert len(rows) == 3 + 2 + 2 + 2 + 2 + 1
    parents = {r["node"]: r["parent"] for r in turns.collect()}
    by_node = {r["node"]: r for r in rows}
    end = 0
    for row in rows:
        assert row["start"] == end
        end += len(row["text"])
        above, node = [], parents[row["node"]]
        while node:
            above.insert(0, by_node[node])
            node = parents[node]
        seen = [i for s in attends[row["run"]] for i in range(s["start"], s["stop"])] + list(range(row["run"], row["start"]))
        assert seen == [i for r in above for i in range(r["start"], r["start"] + len(r["text"]))]
        assert row["position"] == sum(len(r["text"]) for r in above)
        assert all(r["start"] < row["start"] for r in above)
    assert len(attends) == 1 + 2 + 1 + 1 + 1


def test_long_conversations_take_room_by_branches(spark):
    # Chat turns made up for the test; the conversation without an id and another share their first half.
    rows = [(i, turn, "assistant", f"{turn} {i if turn >= 10_000 else ''}") for i in (None, 1) for turn in range(20_000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in formatted_conversations(df).collect()}
    for i in (None, 1):
        learned = "".join(text for conv_id, _, _, text in rows if conv_id == i)
        assert (found[i]["n_turns"], found[i]["loss_sha256"]) == (20_000, hashlib.sha256(learned.encode()).hexdigest())
    assert sorted(len(r["attends"]) for r in chat_tree(conversation_turns(df))[1].collect()) == [0, 1, 1]


def test_empty_table(spark):
    assert formatted_conversations(chats(spark).limit(0)).count() == 0
