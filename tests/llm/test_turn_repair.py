"""Conversation repair against a plain search from the end, over made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cohortlens.llm import turn_repair as tr

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the best edits for (role initial, fault), found backwards."""
    after = {"": (0, ""), "a": (0, "")}
    for turn in [*turns[::-1], None]:
        for _ in range(4):  # new turns before what follows
            for state in NEXT:
                to = "a" if state == "u" else "u"
                if to in after:
                    way = after[to][0] + 5, "I" + after[to][1]
                    after[state] = min(after.get(state, way), way)
        if turn is None:
            return after[""]
        role, fault = turn
        now = {}
        for state in NEXT:
            ways = [(2 + after[state][0], "D" + after[state][1])]
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                if role and role in NEXT[state]:
                    ways.append((more + after[role][0], "K" + after[role][1]))
                to = "a" if state == "u" else "u"
                ways.append((more + 1 + after[to][0], "R" + after[to][1]))
            now[state] = min(ways)
        after = now


def random_turns(r: random.Random, n: int) -> list[tuple[str, str | None]]:
    faults = r.choice([[None], [None, None, "truncated"], [None, "blank", "duplicate", "truncated"], ["blank", "blank", "blank", None]])
    return [(r.choice(r.choice(["uasx", "ua"])), r.choice(faults)) for _ in range(n)]


@pytest.mark.parametrize("seed", range(40))
def test_edits_are_the_cheapest_and_first_in_the_alphabet(seed):
    r = random.Random(seed)
    for _ in range(60):
        turns = random_turns(r, r.randrange(1, r.choice([4, 12, 90])))
        made = list(tr.edits((i, role, "text", fault) for i, (role, fault) in enumerate(turns)))
        assert (sum(e[1] for e in made), "".join(e[0] for e in made)) == cheapest(turns), turns
        assert [e[2][0] for e in made if e[2]] == list(range(len(turns)))


def test_only_the_open_part_is_held():
    search, given = tr.Search(), 0
    for i in range(20_000):
        given += len(list(search.take((i, "user" if i % 2 == 0 else "assistant", "text", "blank" if i % 50 > 30 else None))))
        assert i - given < 100


def plain_report(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, turns, numbers = set(), [], {r[0] for r in rows} - {None}
    for _, role, text in rows:
        role, said = role or "", (text or "").rstrip(tr.SPACE)
        turns.append((role[:1], "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    cost, audit = cheapest(turns)
    initials = [t[0] for t in turns]
    out, state, left = [], "", iter(rows)
    for letter in audit:
        _, role, text = next(left) if letter != "I" else (None, None, "")
        if letter != "D":
            role = role if letter == "K" else "assistant" if state == "u" else "user"
            state = role[0]
            out.append(f"{role}:{text}")
    count = [f for _, f in turns].count
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, count("blank"), count("duplicate"), count("truncated"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_reports_equal_a_plain_version(spark):
    """The conversations are made up of odd roles, repeated turns, missing values and white space."""
    r = random.Random(8)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Hi.", "why?", "cut off", " \n", "", None, "日本!\x0b\n", "same.", "x" * 500]
    rows = [(c, r.choice([None, *range(-2, 12)]), r.choice(roles[: r.choice([2, 6])]), r.choice(texts)) for c in range(60) for _ in range(r.randrange(1, 25))]
    rows += [(None, 1, "user", "Hi."), (77, None, None, None)]
    df = spark.createDataFrame([(*x, "own") for x in rows], "conv_id long, turn long, role string, text string, fault string")
    own = defaultdict(list)
    for c, *rest in rows:
        own[c].append(tuple(rest))
    found = {x.conv_id: tuple(x)[1:] for x in tr.summarise(tr.repair(df)).collect()}
    assert found == {c: plain_report(x) for c, x in own.items()}
    ids = spark.createDataFrame([(77,), (500,), (77,)], "conv_id long")
    empty = hashlib.sha256().hexdigest()
    assert {tuple(x) for x in tr.repair_report(df, ids).collect()} == {(77, 0, 1, 0, 0, 0, 2, "D", empty), (500, 0, 0, 0, 0, 0, 0, "", empty)}
    assert tr.summarise(tr.repair(df.limit(0))).count() == 0
