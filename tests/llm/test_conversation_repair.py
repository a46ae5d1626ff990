"""Repair of small conversations made up for these tests."""

from __future__ import annotations

import random

from eventrank.llm import conversation_repair as repair
from eventrank.session import session_conf

SCHEMA = "conv_id long, turn long, role string, text string, part string, audit string"


def audits(spark, conversations: dict[int, list[tuple]]) -> dict[int, tuple]:
    rows = [(conv, turn, role, text, "x", "y") for conv, turns in conversations.items() for turn, role, text in turns]
    found = repair.repair_report(repair.repaired_parts(spark.createDataFrame(rows, SCHEMA))).collect()
    return {r.conv_id: (r.audit, r.cost) for r in found}


def test_edits(spark):
    cases = {
        1: ([(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello.")], ("KKK", 0)),
        2: ([(0, "user", "Hi?"), (2, "user", "Hello.")], ("KR", 1)),
        3: ([(0, "user", "Hi?"), (0, "user", "Hi?"), (1, "assistant", " \n")], ("DDD", 6)),
        4: ([(None, None, None), (None, "assistant", "Yes.")], ("DD", 4)),
        5: ([(0, "user", "Hi?"), (1, "assistant", "I was cu")], ("DD", 4)),
        6: ([(0, "tool", "Hi?"), (1, "assistant", "Hello! ")], ("RK", 1)),
    }
    assert audits(spark, {k: turns for k, (turns, _) in cases.items()}) == {k: want for k, (_, want) in cases.items()}


def test_a_conversation_in_several_tasks(spark):
    """A long conversation, dealt out over many tasks, is repaired as it is in one."""
    rng = random.Random(6)
    turns = [(k, rng.choice(["user", "assistant"]), rng.choice([f"Turn {k}.", f"turn {k}", "Yes.", ""])) for k in range(3000) if k % 11]
    conversations = {1: turns[:2], 2: turns, 3: turns[5:9]}
    with session_conf(spark, "spark.sql.adaptive.enabled", "false"), session_conf(spark, "spark.sql.shuffle.partitions", "7"):
        dealt = audits(spark, conversations)
    with session_conf(spark, "spark.sql.shuffle.partitions", "1"):
        assert dealt == audits(spark, conversations)


def test_repaired_turns(spark):
    rows = [(7, 1, "assistant", "Hello."), (7, 0, "assistant", "Hi?"), (7, 2, "user", "Bye.")]
    parts = repair.repaired_parts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = repair.repaired_turns(parts).orderBy("conv_id", "part", "place").collect()
    assert [(r.role, r.text) for r in found] == [("user", "Hi?"), ("assistant", "Hello.")]
    assert parts.agg({"illegal": "sum"}).first()[0] == 1


def test_an_empty_table(spark):
    parts = repair.repaired_parts(spark.createDataFrame([], SCHEMA))
    assert repair.repair_report(parts).count() == 0 and repair.repaired_turns(parts).count() == 0
