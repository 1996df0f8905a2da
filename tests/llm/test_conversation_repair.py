"""Conversation repair against all edit scripts, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from functools import cache

import pytest

from deluge.llm import conversation_repair
from deluge.llm.conversation_repair import Edit, Repair, earlier, first_difference, repair_report, repaired


@cache
def cheapest(turns: tuple[tuple[str, str], ...]) -> tuple[int, str, list[str]]:
    """Cost, audit and repaired turns, by trying all edits with up to two insertions in each gap."""
    seen, faults = set(), []
    for turn in turns:
        body = turn[1].strip(" \t\n\x0b\f\r")
        faults.append("out" if not body or turn in seen else "cut" if body[-1] not in ".!?" else "")
        seen.add(turn)
    best = None
    gaps = [[(), ("u",), ("a",), ("u", "a"), ("a", "u")]] * (len(turns) + 1)
    choices = [["D"] if f == "out" else ["D", "K", "Ru", "Ra"] for f in faults]
    for edits in itertools.product(*choices):
        for added in itertools.product(*gaps):
            roles, audit, cost, lines = "", "", 0, []
            for i in range(len(turns) + 1):
                for role in added[i]:
                    roles, audit, cost = roles + role, audit + "I", cost + 3
                    lines.append({"u": "user:", "a": "assistant:"}[role])
                if i == len(turns):
                    break
                audit += edits[i][0]
                if edits[i] == "D":
                    cost += 4
                    continue
                cost += 3 * (edits[i] != "K") + 3 * (faults[i] == "cut")
                role = turns[i][0] if edits[i] == "K" else {"u": "user", "a": "assistant"}[edits[i][1]]
                roles += role[:1] or "?"
                lines.append(f"{role}:{turns[i][1]}")
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, lines
    return best


@pytest.fixture(scope="module")
def talks() -> dict[int | None, tuple[tuple[str, str], ...]]:
    rng = random.Random(3)
    texts = ["Yes.", "No!", "and then", " \n", "", "Why?  ", "Ünd.\x0b"]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", ""]
    talks = {i: tuple((rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 3))) for i in range(80)}
    talks[None] = ("user", "Made up."), ("assistant", "For this test.")
    return talks


@pytest.mark.parametrize("every", [1, 2, 256])
def test_search_finds_the_cheapest_edits(talks, monkeypatch, every):
    monkeypatch.setattr(conversation_repair, "SETTLE_EVERY", every)
    for turns in talks.values():
        work = Repair()
        out = [edit for i, turn in enumerate(turns) for edit in work.add(i, *turn)] + work.finish()
        _, audit, lines = cheapest(turns)
        assert "".join(e[1] for e in out) == audit
        assert [f"{e[5]}:{e[6]}" for e in out if e[5] is not None] == lines
        assert [e[0] for e in out] == list(range(1, len(out) + 1))


def test_report_equals_all_edit_scripts(spark, talks):
    rows = [(i, n, *turn, "x") for i, turns in talks.items() for n, turn in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edit string")
    lone = spark.createDataFrame([(-1,), (-1,)], "conv_id long")
    found = {r.conv_id: r for r in repair_report(frame, frame.select("conv_id").union(lone)).collect()}
    assert found.keys() == talks.keys() | {-1}
    assert found[-1][1:8] == (0, 0, 0, 0, 0, 0, "") and found[-1].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    for i, turns in talks.items():
        cost, audit, lines = cheapest(turns)
        assert (found[i].cost, found[i].audit) == (cost, audit)
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_nulls_gaps_and_repeats(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Made up."), (1, 3, "user", "Made up."), (1, 7, "assistant", "Yes")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = repair_report(frame, frame).first()
    assert row[:8] == (1, 3, 1, 1, 1, 2, 11, "DKDK")
    assert repaired(frame.where("conv_id = 2")).count() == 0


def test_long_histories_differ_where_their_letters_do():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ("".join(rng.choice("KD") for _ in range(rng.randint(1, 40))) for _ in range(2))
        b = a[:rng.randint(0, len(a))] + b
        x = y = Edit(None)
        for letter in a:
            x = Edit(x, letter)
        for letter in b:
            y = Edit(y, letter)
        at = next((i + 1 for i, (p, q) in enumerate(zip(a, b)) if p != q), None)
        assert (first_difference(x, y) or (None,))[0] is None if at is None else first_difference(x, y)[0].depth == at
        assert earlier(x, y) == (a < b)


def test_a_long_conversation_keeps_few_turns_waiting():
    work, most, edits = Repair(), 0, 0
    for i in range(20_000):
        edits += len(work.add(i, ("user", "assistant")[i % 2], f"Made up {i}{'.' * (i % 11 > 0)}"))
        most = max(most, len(work._waiting))
    assert most <= conversation_repair.SETTLE_EVERY and edits + len(work.finish()) == 20_000
