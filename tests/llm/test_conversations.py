"""Conversation repair against a search of all edits.  All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256
from itertools import count

import pytest

from recontab.llm.conversations import cheapest, parse, repair, repair_reports

SPACE = " \t\n\v\f\r"


def _search(codes: list[str]) -> tuple[int, str]:
    """The cheapest (cost, audit) by trying edits in the order of cost and letters."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        steps = [(3, "I", at, r) for r in "ua"]
        if at < len(codes):
            role, fault = codes[at]
            steps.append((4, "D", at + 1, ""))
            if fault != "d":
                extra = 3 * (fault == "t")
                steps += [(extra, "K", at + 1, role)] + [(3 + extra, "R", at + 1, r) for r in "ua"]
        for more, letter, after, r in steps:
            heapq.heappush(heap, (cost + more, audit + letter, after, roles + r))
    raise AssertionError


def test_parse_equals_search_of_all_edits():
    rng = random.Random(4)
    for n in [1, 2, 3, 4, 5, 6, 7] * 12:
        codes = [rng.choice("suax") + rng.choice("---td") for _ in range(n)]
        assert cheapest(parse("".join(codes))) == _search(codes), codes


def _report(rows: list[tuple]) -> tuple:
    """Faults and repaired lines of one conversation, whose turns are in order."""
    seen, codes, faults = set(), [], []
    for _, role, text in rows:
        body = (text or "").strip(SPACE)
        fault = ("blank" if not body else "duplicate" if (role, text) in seen
                 else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
        faults.append(fault)
        initial = (role or "")[:1]
        codes.append((initial if initial and initial in "sua" else "x") + {"truncated": "t", None: "-"}.get(fault, "d"))
    cost, audit = cheapest(parse("".join(codes)))
    lines, left, new = [], iter(rows), "user"
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        role = role if edit == "K" else new
        lines.append(f"{role}:{text}")
        new = "assistant" if role.startswith("u") else "user"
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations() -> dict:
    rng, number = random.Random(6), count()
    line = lambda: rng.choice(["Good.", "Well", "\t ", None, "", f"Yes {next(number)}!", f"No {next(number)}? \n"])
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    found = {}
    for conv in [None, *range(1, 40)]:
        turns = sorted(rng.sample(range(30), rng.randrange(1, 9)))
        found[conv] = [(None if conv == 5 else t, rng.choice(roles), line()) for t in (turns[:1] if conv == 5 else turns)]
    found[3] = [(t, ["user", "assistant"][t % 2], f"Turn {t}.") for t in range(9_000)]  # several blocks
    return found


def test_reports_equal_plain_version(spark, conversations):
    rows = [(c, *t, "x") for c, turns in conversations.items() for t in turns]
    random.Random(1).shuffle(rows)
    got = repair_reports(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string")).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == {c: _report(t) for c, t in conversations.items()}


def test_repaired_turns_and_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    empty = spark.createDataFrame([], schema)
    assert repair_reports(empty).count() == 0 and repair(empty)[0].count() == 0
    rows = [(1, 2, "assistant", "Late answer."), (1, 0, "system", "Be kind."), (1, 2, "assistant", "Late answer.")]
    repaired, reports = repair(spark.createDataFrame(rows, schema))
    assert [(r.role, r.text, r.edit) for r in repaired.orderBy("row", "part").collect()] == [
        ("system", "Be kind.", "K"), ("user", "", "I"), ("assistant", "Late answer.", "K")]
    assert reports.select("gaps", "duplicate", "cost", "audit").first()[:] == (1, 1, 7, "KIKD")
