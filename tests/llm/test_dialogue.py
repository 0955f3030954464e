"""Conversation repair against a search through all sequences of edits. All turns are made up."""

from __future__ import annotations

import heapq
import random

import pytest

from snaplog.llm.dialogue import repair_dialogues

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLE = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, audit and result of the best repair of ``role, text, fault``, by uniform-cost search."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, state, out = heapq.heappop(queue)
        if i == len(turns) and state in ("", "a"):
            return cost, audit, list(out)
        if (i, state) in done:
            continue
        done.add((i, state))
        for role in NEXT[state]:
            if role in ROLE:
                heapq.heappush(queue, (cost + 2, audit + "I", i, role, (*out, (ROLE[role], ""))))
            if i < len(turns) and turns[i][2] in (None, "truncated"):
                name, text, fault = turns[i]
                kept = cost + (fault == "truncated")
                if name[:1] == role:
                    heapq.heappush(queue, (kept, audit + "K", i + 1, role, (*out, (name, text))))
                elif role in ROLE:
                    heapq.heappush(queue, (kept + 2, audit + "R", i + 1, role, (*out, (ROLE[role], text))))
        if i < len(turns):
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, state, out))
    raise AssertionError("no repair")


def with_faults(turns: list[tuple[str, str]]) -> list[tuple[str, str, str | None]]:
    seen, found = set(), []
    for role, text in turns:
        end = text.strip(" \n")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        found.append((role, text, fault))
    return found


@pytest.mark.parametrize("stretch", [3, 64])
def test_repairs_equal_a_search_of_all_edits(spark, stretch):
    rng = random.Random(5)
    conversations = {}
    for conv in range(150):
        roles = rng.choice([["user", "assistant"], ["user", "assistant", "system", "tool"]])
        conversations[conv or None] = [(rng.choice(roles), rng.choice([f"{i}.", f"{i}! \n", f"{i}", "same.", " \n", ""])) for i in range(rng.randint(1, 12))]
    rows = [(conv, i, role, text, "other") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, stretch string")
    found: dict = {}
    for r in repair_dialogues(table, stretch).orderBy("stretch").collect():
        counts, audit, turns = found.get(r.conv_id, ([0] * 5, "", []))
        counts = [a + b for a, b in zip(counts, (r.blank, r.duplicate, r.truncated, r.illegal, r.cost), strict=True)]
        found[r.conv_id] = counts, audit + r.audit, turns + [tuple(t) for t in r.turns]
    assert found.keys() == conversations.keys()
    for conv, turns in conversations.items():
        faulty = with_faults(turns)
        cost, audit, repaired = cheapest(faulty)
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        counts = [sum(t[2] == f for t in faulty) for f in ("blank", "duplicate", "truncated")]
        assert found[conv] == ([*counts, illegal, cost], audit, repaired)


def test_missing_values_and_an_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, "Hello."), (1, 2, "assistant", None), (1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes.")]
    row = repair_dialogues(spark.createDataFrame(rows, schema)).first()
    assert (row.blank, row.duplicate, row.audit, row.turns) == (1, 1, "RDKD", [("user", "Hello."), ("assistant", "Yes.")])
    assert repair_dialogues(spark.createDataFrame([], schema)).isEmpty()
