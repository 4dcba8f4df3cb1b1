"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import random

import pytest

from campuslens.llm import conversations
from campuslens.llm.conversations import ASSISTANT, COMPLETE, OPENED, START, USER

NEXT = {START: [("s", OPENED), ("u", ASSISTANT)], OPENED: [("u", ASSISTANT)],
        USER: [("u", ASSISTANT)], ASSISTANT: [("a", USER)]}


def cheapest(turns):
    """The cheapest edits by uniform-cost search; ties by the edits' initials."""
    settled, queue = {}, [(0, "", 0, START)]
    while queue:
        cost, audit, at, state = heapq.heappop(queue)
        if (at, state) in settled:
            continue
        settled[at, state] = (cost, audit)
        if at < len(turns):
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, state))
        for role, after in NEXT[state]:
            if role != "s":
                heapq.heappush(queue, (cost + 5, audit + "I", at, after))
            if at < len(turns) and turns[at] != "x":
                cut = 5 if turns[at].isupper() else 0
                if turns[at].lower() == role:
                    heapq.heappush(queue, (cost + cut, audit + "K", at + 1, after))
                if role != "s":
                    heapq.heappush(queue, (cost + cut + 1, audit + "R", at + 1, after))
    return min(settled[len(turns), state] for state in COMPLETE if (len(turns), state) in settled)


@pytest.mark.parametrize("block", [2, 5, 16])
def test_edits_match_search_over_all_edits(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    draw = random.Random(block)
    for _ in range(600):
        turns = "".join(draw.choice("suaUASxoO" if draw.random() < 0.4 else "ua")
                        for _ in range(draw.randint(1, 12)))
        paths = conversations.stretch_paths(turns, (START,))
        assert min(path for (_, end), path in paths.items() if end in COMPLETE) == cheapest(turns)


# Invented chat turns, some of them broken on purpose.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 2, "user", "Two."),
    (2, 5, "assistant", "and then"),
    (3, None, None, None), (3, 1, "user", " \n"),
    (4, 7, "assistant", "Only me."),
    (None, 1, "user", "No id."), (None, 2, "assistant", "Still here.")]
EXPECTED = {
    1: (0, 0, 0, 0, 0, 0, "KKK", ["system:Be brief.", "user:Hello?", "assistant:Hi!"]),
    2: (3, 0, 1, 1, 2, 5, "KDRD", ["user:One.", "assistant:Two."]),
    3: (0, 2, 0, 0, 1, 4, "DD", []),
    4: (0, 0, 0, 0, 0, 2, "D", []),
    None: (0, 0, 0, 0, 0, 0, "KK", ["user:No id.", "assistant:Still here."]),
    9: (0, 0, 0, 0, 0, 0, "", [])}


def test_report_names_faults_and_repaired_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(*turn, "x") for turn in TURNS], schema + ", audit string")
    ids = spark.createDataFrame([(conv,) for conv in EXPECTED], "conv_id long")
    rows = conversations.repair_report(turns.repartition(4), ids).collect()
    got = {row["conv_id"]: tuple(row)[1:] for row in rows}
    assert len(rows) == len(EXPECTED)
    for conv, (*counts, lines) in EXPECTED.items():
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert got[conv] == (*counts, digest), conv


def test_long_conversation_spans_tasks(spark):
    """A conversation spread over many tasks is repaired like one read at once."""
    draw = random.Random(1)
    roles = [draw.choice(["user", "assistant"]) for _ in range(900)]
    turns = spark.createDataFrame([(5, k, role, f"Turn {k}.") for k, role in enumerate(roles)],
                                  "conv_id long, turn long, role string, text string")
    row = conversations.audit_conversations(turns).first()
    assert (row["cost"], row["audit"]) == cheapest("".join(role[0] for role in roles))


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.audit_conversations(turns).count() == 0
    report = conversations.repair_report(turns, turns.select("conv_id"))
    assert report.count() == 0
