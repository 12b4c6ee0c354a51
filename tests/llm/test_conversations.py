"""Conversation repair against a shortest-path search over all edits."""

from __future__ import annotations

import heapq
import random
import re
import time

from ledgerloom.llm.conversations import apply_repairs, plan_repairs, repair

SOUND = re.compile(r"(s?(ua)+)?")


def brute_repair(messages):
    """Dijkstra over (messages handled, roles so far), with the edits as the second key."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, roles = heapq.heappop(queue)
        if i == len(messages) and SOUND.fullmatch(roles):
            return cost, edits
        if (i, roles) in done or len(roles) > len(messages) + 2:
            continue
        done.add((i, roles))
        steps = [(2, "I", i, "u"), (2, "I", i, "a")]
        if i < len(messages):
            m = messages[i]
            steps.append((3, "D", i + 1, ""))
            if m != "-":
                cut = m.isupper()
                steps += [(cut, "K", i + 1, m.lower()), (2 + cut, "R", i + 1, "u"), (2 + cut, "R", i + 1, "a")]
        for price, edit, j, role in steps:
            heapq.heappush(queue, (cost + price, edits + edit, j, roles + role))


def test_repairs_equal_brute_force():
    rng = random.Random(4)
    for _ in range(1500):
        messages = "".join(rng.choice("suauauaxSUA-") for _ in range(rng.randint(0, 7)))
        assert repair(messages) == brute_repair(messages), messages


def test_long_conversations_take_linear_memory_and_little_time():
    rng = random.Random(1)
    messages = "".join(rng.choice("ua-") for _ in range(50_000))
    began = time.time()
    cost, edits = repair(messages)
    assert time.time() - began < 60
    assert len(edits) - edits.count("I") == len(messages)
    assert cost == 2 * edits.count("I") + 2 * edits.count("R") + 3 * edits.count("D")


def test_odd_rows(spark):
    # made-up chat turns
    rows = [
        ("a", 0, "system", "Be kind."), ("a", 1, "user", "Hello?"), ("a", 2, "assistant", "Hello!"),
        ("b", 5, "user", "One."), ("b", 5, "user", "One."), ("b", 7, "assistant", "cut of"), ("b", None, None, None),
        ("c", None, "tool", "Text."), (None, 1, "user", "  \n"), (None, 1, "user", "\t"),
        ("d", 3, "assistant", "Yes. \n"),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id string, turn int, role string, text string, audit string")
    plans = plan_repairs(df)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        "a": (0, 0, 0, 0, 0, 0, "KKK"),
        "b": (1, 1, 1, 1, 2, 7, "DKDK"),
        "c": (0, 0, 0, 0, 0, 3, "D"),
        None: (0, 2, 0, 0, 1, 6, "DD"),
        "d": (0, 0, 0, 0, 0, 2, "IK"),
    }
    repaired = sorted(tuple(r) for r in apply_repairs(df, plans).collect())
    assert repaired == [
        ("a", 0, "system", "Be kind."), ("a", 1, "user", "Hello?"), ("a", 2, "assistant", "Hello!"),
        ("b", 0, "user", "One."), ("b", 1, "assistant", "cut of"), ("d", 0, "user", ""), ("d", 1, "assistant", "Yes. \n")]
    assert plan_repairs(df.limit(0)).count() == 0 and apply_repairs(df.limit(0), plans.limit(0)).count() == 0
