"""Conversation repair against a search through all edits."""

import hashlib
import heapq
import itertools
import random

from cinelake.llm import conversations
from cinelake.llm.conversations import cheapest_edits, repair_conversations

NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}


def every_edit(turns):
    """Cheapest edits, of equal ones the least, by trying all in the order of cost and letters."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, state = heapq.heappop(queue)
        if at == len(turns) and state in ("", "a"):
            return cost, edits
        heapq.heappush(queue, (cost + 5, edits + "I", at, NEXT_ROLE[state]))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, state))
            if fault != "gone":
                extra = 5 * (fault == "cut")
                heapq.heappush(queue, (cost + extra + 1, edits + "R", at + 1, NEXT_ROLE[state]))
                if initial == NEXT_ROLE[state] or (initial, state) == ("s", ""):
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, initial))


def marks(turns):
    return "".join("-" if f == "gone" else i.upper() if f == "cut" else i for i, f in turns)


def test_cheapest_edits_of_all_short_conversations():
    kinds = [("u", "gone"), *itertools.product("suao", ["", "cut"])]
    for length in range(4):
        for turns in itertools.product(kinds, repeat=length):
            assert cheapest_edits(marks(turns)) == every_edit(turns), turns


def test_stretches_give_the_same_edits(monkeypatch):
    chance = random.Random(5)
    texts = {"gone": " \t", "cut": "half a", "": "Whole."}
    for _ in range(150):
        turns = [(chance.choice("suuaaao"), chance.choice(["", "", "", "cut", "gone"])) for _ in range(chance.randint(1, 7))]
        monkeypatch.setattr(conversations, "STRETCH", chance.randint(1, 3))
        whole = conversations._Conversation(1)
        for i, (initial, fault) in enumerate(turns):
            whole.add(i, initial, (str(i) if fault != "gone" else "") + texts[fault], False)
        row = whole.finished()
        assert row[6:8] == every_edit(turns), turns
        left = conversations.repaired_turns([(i, (str(n) if f != "gone" else "") + texts[f]) for n, (i, f) in enumerate(turns)], row[7])
        assert row[8] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()


def test_faults_and_odd_rows(spark):
    # Made up for the test.
    rows = [
        (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"), (1, 4, "user", "And now"), (1, 4, "assistant", "Hello!"),
        (2, None, None, None), (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (2, 5, "assistant", "So."),
        (None, 7, "system", "Be kind."), (None, 8, "tool", "x."),
    ]
    turns = spark.createDataFrame([(*r, "y") for r in rows], "conv_id long, turn long, role string, text string, key string")
    asked = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(turns, asked).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKDD", digest("user:Hi there.\nassistant:Hello!")),
        2: (1, 1, 1, 0, 2, 4, "DKDK", digest("user:Why?\nassistant:So.")),
        3: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 1, 2, "RR", digest("user:Be kind.\nassistant:x.")),
    }
    assert repair_conversations(turns.limit(0)).collect() == []


def test_a_long_conversation_is_repaired_in_order(spark):
    turns = spark.range(3000).selectExpr(
        "1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, if(id = 1501, '', '.')) as text"
    )
    row = repair_conversations(turns).first()
    assert (row["truncated"], row["cost"], row["gaps"], row["illegal"]) == (1, 4, 0, 0)
    assert row["audit"] == "K" * 1500 + "DD" + "K" * 1498
