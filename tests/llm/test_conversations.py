"""Conversation repair against Dijkstra's search. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from logsift.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, audit string"


def cheapest(turns: str) -> tuple[int, str]:
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(waiting)
        if i == len(turns) and last in conversations.ENDS:
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        new = conversations.NEXT[last][0]
        heapq.heappush(waiting, (cost + 3, audit + "I", i, new))
        if i < len(turns):
            heapq.heappush(waiting, (cost + 4, audit + "D", i + 1, last))
        if i < len(turns) and turns[i] != conversations.MUST_GO:
            spoken = cost + 3 * turns[i].isupper()
            heapq.heappush(waiting, (spoken + 3, audit + "R", i + 1, new))
            if turns[i].lower() in conversations.NEXT[last]:
                heapq.heappush(waiting, (spoken, audit + "K", i + 1, turns[i].lower()))


@pytest.mark.parametrize("longest", [9, 40])
def test_search_finds_cheapest_and_first(longest):
    rng = random.Random(longest)
    for _ in range(600):
        turns = "".join(rng.choice("suaSUAxX-uaua") for _ in range(rng.randrange(longest)))
        assert conversations.cheapest_edits(turns) == cheapest(turns)


def expected(rows: list[tuple]) -> dict[int, tuple]:
    out = {}
    for conv_id in {r[0] for r in rows}:
        turns = [(t, r or " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv_id]
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(f"{len(r[1])}:{r[1]}{r[2]}".encode()).hexdigest()))
        counts, code, seen = dict.fromkeys(("blank", "duplicate", "truncated"), 0), "", set()
        for _, role, text in turns:
            end = text.rstrip(conversations.WHITE_SPACE)[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
            seen.add((role, text))
            initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
            code += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
            counts |= {fault: counts[fault] + 1} if fault else {}
        cost, audit = cheapest(code)
        repaired, last, left = [], "", iter(turns)
        for letter in audit:
            _, role, text = next(left) if letter != "I" else (None, "", "")
            if letter != "D":
                role = role if letter == "K" else {"u": "user", "a": "assistant"}[conversations.NEXT[last][0]]
                repaired, last = [*repaired, f"{role}:{text}"], role[0]
        numbers = [t for t, *_ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum((a[1][:1], b[1][:1]) not in {("s", "u"), ("u", "a"), ("a", "u")} for a, b in zip(turns, turns[1:]))
        out[conv_id] = (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest())
    return out


def test_equals_plain_repair(spark):
    rng = random.Random(5)
    texts = ["Hello there.", "And\nthen? ", "cut off", "", " \t\n", None, "Ça va!", "no ", "x" * 100_000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", ""]
    rows = [(c, rng.choice([None, *range(0, 9_000, 700), 1, 2, 3]) if c % 3 else t, roles[t % 2] if rng.random() < 0.7 else rng.choice(roles[:-1]),
             rng.choice(texts) if rng.random() < 0.5 else f"Line {t}.") for c in range(40) for t in range(rng.randrange(1, 12))]
    rows += rows[:9]
    found = conversations.repair_conversations(spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA).repartition(5))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected(rows)


def test_empty_table(spark):
    assert conversations.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
