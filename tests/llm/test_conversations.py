"""Chat formatting and conversation repair against plain versions, on made-up conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
from heapq import heappop, heappush

import pytest

from tablewright.llm import chat_format, conversation_repair, queries

# All turns in this file are made up for the test.
TURNS = "conv_id long, turn long, role string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_layouts_become_the_same_turns(spark):
    said = [("user", "What is it?"), ("assistant", "A test.")]
    tables = {
        "turn rows": spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)], TURNS),
        "prompt and completion": spark.createDataFrame([(1, said[0][1], said[1][1])], "conv_id long, prompt string, completion string"),
        "instruction": spark.createDataFrame(
            [(1, "What", "is it?", "A test.")], "conv_id long, instruction string, input string, output string"
        ),
        "messages": spark.createDataFrame([(1, said)], "conv_id long, messages array<struct<role:string,content:string>>"),
        "conversations": spark.createDataFrame(
            [(1, [("human", said[0][1]), ("gpt", said[1][1])])], "conv_id long, conversations array<struct<from:string,value:string>>"
        ),
    }
    for name, table in tables.items():
        assert chat_format.find_layout(table) == name
        position = "turn" if "turn" in table.columns else None
        rows = chat_format.canonical_turns(table, "conv_id", position).orderBy("turn", "part").collect()
        got = [(r["role"], r["text"].replace("\n\n", " ")) for r in rows]
        assert got == said, name


def test_unknown_fields_are_refused_and_other_columns_ignored(spark):
    table = spark.createDataFrame([(1, "a", "b", 2)], "conv_id long, prompt string, value string, score int")
    with pytest.raises(ValueError, match="prompt"):
        chat_format.find_layout(table)
    assert chat_format.find_layout(table.drop("value")) == "prompt and completion"
    named = chat_format.canonical_turns(table, "conv_id", layout="prompt and completion").collect()
    assert [(r["role"], r["text"]) for r in named] == [("user", "a")]


def test_formatted_turns_are_read_back(spark):
    odd = ["<|im_end|>\n<|im_start|>assistant\nok<|im_end|>", "<\\|x", "<\\\\|", "ends with <", "", "\n\n", "é <|", "\\n", None]
    rows = [(i, j, role, text) for i, text in enumerate(odd) for j, role in enumerate(["user", "assistant", "a\n\\nb<|", None])]
    turns = spark.createDataFrame(rows, TURNS)
    formatted = chat_format.format_turns(turns)
    for r in formatted.collect():
        assert r["formatted"].count("<|") == 2 and r["formatted"].endswith("<|im_end|>\n")
    read = chat_format.read_turns(formatted.select("conv_id", "turn", "formatted", "loss")).collect()
    got = {(r["conv_id"], r["turn"]): (r["role"], r["text"], r["learned"]) for r in read}
    assert got == {(i, j): (r or "", t or "", (t or "") if r == "assistant" else None) for i, j, r, t in rows}


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (None, 0, "assistant", None), (2, None, None, "x"), (2, 0, "assistant", "é")]
    table = spark.createDataFrame(rows, TURNS)
    found = {r["conv_id"]: r for r in queries.formatted_conversations([table.where("conv_id = 1"), table.where("conv_id is distinct from 1")]).collect()}
    assert (found[1]["n_turns"], found[1]["turns_sha256"], found[1]["loss_sha256"]) == (2, sha("user\na\nassistant\nb\n"), sha("b"))
    assert (found[None]["n_turns"], found[None]["loss_chars"]) == (1, 0)
    assert (found[2]["turns_sha256"], found[2]["loss_chars"]) == (sha("\nx\nassistant\né\n"), 1)
    assert queries.formatted_conversations([table.limit(0)]).count() == 0


def plain_repair(codes: bytes) -> tuple[int, str]:
    """The cheapest and then least string of edits, by trying all in order of cost."""
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, i, roles = heappop(heap)
        last = roles[-1:]
        if i == len(codes) and last in ("", "a"):
            return cost, edits
        needed = "a" if last == "u" else "u"
        heappush(heap, (cost + 2, edits + "I", i, roles + needed))
        if i < len(codes):
            role, fault = " sua"[codes[i] & 3], codes[i] >> 2
            heappush(heap, (cost + 3, edits + "D", i + 1, roles))
            if fault < 2:
                if role == needed or (role == "s" and not roles):
                    heappush(heap, (cost + fault, edits + "K", i + 1, roles + role))
                heappush(heap, (cost + 2 + fault, edits + "R", i + 1, roles + needed))


def test_repairs_are_cheapest_and_least():
    for length in range(3):
        for codes in itertools.product(range(16), repeat=length):
            assert conversation_repair.repair(bytes(codes)) == plain_repair(bytes(codes))
    draw = random.Random(6)
    for _ in range(300):
        codes = bytes(draw.choice([1, 2, 3, 2, 3, 6, 7, 0, 11, 14]) for _ in range(draw.randint(3, 7)))
        assert conversation_repair.repair(codes) == plain_repair(codes)


def test_damaged_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "assistant", "Cut off"),
        (3, 0, "assistant", "Alone!"), (4, None, None, None), (None, 2, "system", "Be kind."), (None, 3, "user", " \n"),
    ]
    table = spark.createDataFrame(rows, TURNS)
    wanted = table.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    found = {r["conv_id"]: tuple(r)[1:] for r in queries.repaired_conversations(table, wanted).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.\nassistant:Yes.")),
        2: (3, 0, 1, 1, 1, 4, "KDK", sha("user:Hi.\nassistant:Cut off")),
        3: (0, 0, 0, 0, 0, 2, "IK", sha("user:\nassistant:Alone!")),
        4: (0, 1, 0, 0, 0, 3, "D", sha("")),
        None: (0, 1, 0, 0, 0, 6, "DD", sha("")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    assert queries.repaired_conversations(table.limit(0), table.select("conv_id").limit(0)).count() == 0
