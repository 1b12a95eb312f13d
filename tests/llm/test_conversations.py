"""Repairs of small conversations against a search over all edits."""

import heapq
import random
from hashlib import sha256

from loglatency.llm.conversations import Repair, repair_edits, repair_report

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def faults(turns):
    """Each turn's first fault, for turns (role, text) in order."""
    found, seen = [], set()
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest_repair(turns):
    """Cost, edits and repaired lines, by trying edits in order of their cost."""
    wrong, heap, done = faults(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if at == len(turns) and state in ("", "a"):
            return cost, audit, "\n".join(lines)
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in ("user", "assistant"):
            if (state, role[0]) in NEXT:
                heapq.heappush(heap, (cost + 3, audit + "I", at, NEXT[state, role[0]], (*lines, role + ":")))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state, lines))
            if wrong[at] in (None, "truncated"):
                cost += 3 if wrong[at] else 0
                if (state, role[:1]) in NEXT:
                    heapq.heappush(heap, (cost, audit + "K", at + 1, NEXT[state, role[:1]], (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    if (state, other[0]) in NEXT:
                        heapq.heappush(heap, (cost + 3, audit + "R", at + 1, NEXT[state, other[0]], (*lines, f"{other}:{text}")))


def test_random_conversations(spark):
    rng = random.Random(3)  # made-up turns, many of them faulty
    conversations = {
        number: [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]),
                  rng.choice([f"Text {i}.", f"Text {i}.", f"Text {i}", "Same.", " \n", "Yes! \t"])) for i in range(rng.randint(1, 12))]
        for number in range(400)}
    rows = [(number, turn, role, text) for number, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    report = repair_report(repair_edits(spark.createDataFrame(rows, "conv_id LONG, turn LONG, role STRING, text STRING")))
    found = {r.conv_id: (r.cost, r.audit, r.repaired_sha256, r.blank, r.duplicate, r.truncated) for r in report.collect()}
    want = {}
    for number, turns in conversations.items():
        cost, audit, text = cheapest_repair(turns)
        want[number] = (cost, audit, sha256(text.encode()).hexdigest(), *map(faults(turns).count, ("blank", "duplicate", "truncated")))
    assert found == want


def test_odd_turns(spark):
    rows = [(1, None, "user", "Hi."), (1, 5, "assistant", None), (1, 5, None, "Ho."), (None, 1, "user", "Hi."), (None, 4, "assistant", "Ho!"),
            (2, 1, "system", "Be kind."), (3, 0, "assistant", "x" * 3_000_000 + ".")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id LONG, turn INT, role STRING, text STRING, cost INT")
    edits = repair_edits(turns)
    assert {(r.conv_id, r.edit, r.new_role) for r in edits.where("conv_id IN (1, 2)").collect()} == {
        (1, "K", "user"), (1, "R", "assistant"), (1, "D", None), (2, "D", None)}
    assert {(r.conv_id, r.gaps, r.illegal, r.cost, r.audit) for r in repair_report(edits).collect()} == {
        (1, 0, 2, 7, "KRD"), (None, 2, 0, 0, "KK"), (2, 0, 0, 4, "D"), (3, 0, 0, 3, "IK")}
    assert repair_report(repair_edits(turns.limit(0))).collect() == []


def test_a_long_conversation_needs_little_memory():
    repair, most, edits = Repair(), 0, []
    for turn in range(50_000):
        role = ("user", "assistant")[turn % 2 if turn % 1000 else 1 - turn % 2]
        edits += repair.add(turn, role, f"{turn}.", None)
        most = max(most, repair.open)
    edits += repair.finish()
    assert most <= 2 * Repair.LOOK_AFTER
    roles = [new_role for *_, new_role, _ in edits if new_role]
    assert roles == ["user", "assistant"] * (len(roles) // 2) and sum(cost for *_, cost in edits) == 3 * 50
