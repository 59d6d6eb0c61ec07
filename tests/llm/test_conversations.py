"""Repairs against a plain search over all edits of small made-up conversations."""

from __future__ import annotations

import hashlib
import re
from functools import cache

import numpy as np
import pytest

from cartwheel.llm import conversations

SPACE = " \t\n\x0b\f\r"


def plain_repair(turns):
    """Faults, cost, letters and text of the repair, by recursion over roles."""
    order = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    rows = [(role or "", text or "") for _, role, text in order]
    faults = []
    for i, (role, text) in enumerate(rows):
        said = text.rstrip(SPACE)
        faults.append("blank" if not said else "duplicate" if (role, text) in rows[:i] else "truncated" if said[-1] not in ".!?" else None)

    @cache
    def best(i, last):
        """Least cost and letters for the turns from i on, after a role with this initial."""
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        new = "a" if last == "u" else "u"
        options = []
        if i == len(rows):
            if last in ("", "a"):
                return 0, "", ()
        else:
            role, text = rows[i]
            cost, letters, rest = best(i + 1, last)
            options.append((cost + 2, "D" + letters, rest))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                if role[:1] and role[0] in follow:
                    cost, letters, rest = best(i + 1, role[0])
                    options.append((cost + extra, "K" + letters, (f"{role}:{text}", *rest)))
                cost, letters, rest = best(i + 1, new)
                name = {"u": "user", "a": "assistant"}[new]
                options.append((cost + 1 + extra, "R" + letters, (f"{name}:{text}", *rest)))
        options += inserted(i, last, options)
        return min(options)

    def inserted(i, last, known):
        """One or two new turns before turn i."""
        found, made = [], ()
        for n in (1, 2):
            new = "a" if last == "u" else "u"
            made, last = (*made, {"u": "user:", "a": "assistant:"}[new]), new
            for cost, letters, rest in direct(i, last):
                found.append((cost + 5 * n, "I" * n + letters, (*made, *rest)))
        return found

    def direct(i, last):
        """Everything that can come next without another new turn."""
        if i == len(rows):
            return [(0, "", ())] if last in ("", "a") else []
        role, text = rows[i]
        found = [(2 + best(i + 1, last)[0], "D" + best(i + 1, last)[1], best(i + 1, last)[2])]
        if faults[i] in ("blank", "duplicate"):
            return found
        extra, new = 5 * (faults[i] == "truncated"), "a" if last == "u" else "u"
        if role[:1] and role[0] in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
            cost, letters, rest = best(i + 1, role[0])
            found.append((cost + extra, "K" + letters, (f"{role}:{text}", *rest)))
        cost, letters, rest = best(i + 1, new)
        found.append((cost + 1 + extra, "R" + letters, ({"u": "user", "a": "assistant"}[new] + f":{text}", *rest)))
        return found

    cost, letters, repaired = best(0, "")
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in repaired))
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(repaired).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest


def made_conversations():
    """Made-up turns with missing numbers, repeated rows, nulls and foreign roles."""
    draw, found = np.random.default_rng(5), {}
    roles, texts = ["system", "user", "assistant", "assistant", "user", "tool", "", None], ["Yes.", "No!", "cut off", " \n", "", None, "é?  ", "Why?", "So:"]
    for conv in range(120):
        n = int(draw.integers(1, 14))
        numbers = np.sort(draw.integers(0, 2 * n, n)).tolist()
        turns = [(None if draw.random() < 0.1 else t, roles[draw.integers(8)], f"{conv} {texts[k]}" if (k := draw.integers(9)) in (0, 2, 7) else texts[k]) for t in numbers]
        found[conv] = turns + turns[: int(draw.integers(0, 3))]
    # Long stretches that are deleted as a whole settle no state.
    found[500] = [(i, "user", "cut off") for i in range(60)] + [(60 + i, "assistant", f"{i}.") for i in range(5)]
    found[501] = [(i, "ua"[i % 2] + "x", f"{i}.") for i in range(61)]
    found[None] = [(1, "assistant", "Hi.")]
    return found


@pytest.mark.parametrize("bits", [2, 12])
def test_repairs_are_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "CHUNK_BITS", bits)
    made = made_conversations()
    rows = [(conv, *turn, "clash") for conv, turns in made.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, place string")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_digest(turns).collect()}
    assert found == {conv: plain_repair(turns) for conv, turns in made.items()}


def test_no_turns_need_no_repair(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversations.repair_digest(turns).isEmpty()
