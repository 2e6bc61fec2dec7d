"""Conversation repair against a plain search for the cheapest edits."""

import hashlib
import heapq
import random
import re
from collections import Counter
from itertools import groupby

import pytest

from agora.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, part int, n string, edits string"
WHOLE = re.compile("(s?(ua)+)?")


def cheapest(turns, prune):
    """Cost, audit and turns of the cheapest repair, by trying edits in order of cost and audit.

    ``turns``: role, text, must be deleted, is truncated. ``prune``: drop ways to a point
    that was reached in the same state before.
    """
    heap, met = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, said = heapq.heappop(heap)
        roles = "".join(r[:1] for r, _ in said)
        state = (at, roles[:1] == "s" and len(roles) == 1, roles[-1:])
        if prune and state in met:
            continue
        met.add(state)
        if at == len(turns) and WHOLE.fullmatch(roles):
            return cost, audit, said
        ways = [(3, "I", at, (r, "")) for r in ("user", "assistant")]
        if at < len(turns):
            role, text, deleted, truncated = turns[at]
            ways.append((4, "D", at + 1, None))
            if not deleted:
                extra = 3 if truncated else 0
                ways.append((extra, "K", at + 1, (role, text)))
                ways += [(3 + extra, "R", at + 1, (r, text)) for r in ("user", "assistant")]
        for more, letter, then, turn in ways:
            longer = said if turn is None else (*said, turn)
            if re.fullmatch("(s?(ua)*u?)?", "".join(r[:1] or "-" for r, _ in longer)):
                heapq.heappush(heap, (cost + more, audit + letter, then, longer))


def expected(rows):
    report = {}
    rows = [(c, t, role or "", text or "") for c, t, role, text in rows]
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2], hashlib.md5(r[3].encode()).digest()))
    for conv_id, own in groupby(order, lambda r: r[0]):
        own, seen, faults, turns = list(own), set(), Counter(), []
        for _, _, role, text in own:
            blank = not text.strip(" \t\n\x0b\x0c\r")
            again = (role, text) in seen
            cut = text.strip(" \t\n\x0b\x0c\r")[-1:] not in tuple(".!?")
            seen.add((role, text))
            faults["blank" if blank else "duplicate" if again else "truncated" if cut else ""] += 1
            turns.append((role, text, blank or again, cut))
        cost, audit, said = cheapest(turns, prune=len(turns) > 4)
        known = [t for _, t, _, _ in own if t is not None]
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        illegal = sum((a[2][:1] + b[2][:1]) not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest()
        counts = (faults["blank"], faults["duplicate"], faults["truncated"])
        report[conv_id] = ((gaps, *counts, illegal, cost, audit, digest), said)
    return report


@pytest.fixture(scope="module")
def rows():
    """Made-up conversations with every fault: null ids, turns, roles and texts, equal turn numbers and copies."""
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Well", "Go on?  \n", "", " \t", None, "Ünï.", "last\x0b"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    made = []
    for conv_id in [None, *range(60)]:
        for turn in range(rng.randrange(1, 5 if conv_id else 9)):
            made.append((conv_id, rng.choice([turn, turn, turn + 3, None]), rng.choice(roles), rng.choice(texts)))
    made += made[::9]
    made += [(99, k, rng.choice(roles[:4]), f"Turn {k % 900}{rng.choice('..,')}") for k in range(1000)]
    made.append((100, 0, "user", "long text " * 100_000 + "."))
    return made


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", "KuKa") for r in rows], SCHEMA)


def test_reports_match_a_plain_search(spark, rows):
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    got = {r["conv_id"]: tuple(r[n] for n in names) for r in turn_repair.repair_report(frame(spark, rows)).collect()}
    assert got == {k: v[0] for k, v in expected(rows).items()}


def test_repaired_turns_match_a_plain_search(spark, rows):
    got = {}
    for r in sorted(turn_repair.repair(frame(spark, rows)).collect(), key=lambda r: r["place"]):
        got.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert got == {k: list(v[1]) for k, v in expected(rows).items() if v[1]}


def test_one_conversation_may_be_spread_over_tasks(spark):
    rows = [(1, k, "user" if k % 2 else "assistant", f"Turn {k}.") for k in range(5000)]
    faults = turn_repair.find_faults(frame(spark, rows)).repartition(16)
    edits = turn_repair.cheapest_edits(faults).collect()
    # The first turn is an assistant's and the last one a user's: cheapest is a question before and an answer after.
    assert [(r["cost"], r["illegal"], r["edits"][::2]) for r in edits] == [(6, 0, "I" + "K" * 5000 + "I")]


def test_no_turns_give_no_rows(spark):
    empty = frame(spark, [])
    assert turn_repair.repair(empty).count() == 0
    assert turn_repair.repair_report(empty).count() == 0
