"""Repair of conversations against a search through all edits.  All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tickroute.llm import turn_repair

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, letters and result by a search that always extends the cheapest, then first, letters."""
    due = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    seen, heap = set(), [(0, "", 0, "", ())]
    while True:
        cost, letters, i, last, out = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and SOUND.fullmatch("".join(line[0] for line in out)):
            return cost, letters, list(out)
        new = due[last]
        heapq.heappush(heap, (cost + 2, letters + "I", i, new, (*out, names[new] + ":")))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 3, letters + "D", i + 1, last, out))
            if text.strip(" \t\n\v\f\r") and turns[i] not in turns[:i]:
                cut = text.rstrip(" \t\n\v\f\r")[-1] not in ".!?"
                heapq.heappush(heap, (cost + 2 + cut, letters + "R", i + 1, new, (*out, f"{names[new]}:{text}")))
                if role[:1] == new or (role[:1] == "s" and last == ""):
                    heapq.heappush(heap, (cost + cut, letters + "K", i + 1, role[0], (*out, f"{role}:{text}")))


def test_repairs_equal_a_search_through_all_edits(spark):
    chance = random.Random(5)
    rows, want = [], {}
    for conv in range(300):
        said = ["", " \t", "one.", "two!", "three", "four? \n", "five", "six.", *map("{} more.".format, range(conv % 9))]
        turns = [(chance.choice(["system", "user", "assistant", "assistant", "user", "tool", ""]), chance.choice(said)) for _ in range(conv % 13)]
        numbers = sorted(chance.sample(range(30), len(turns)))
        rows += [(conv, n, role, text, "x") for n, (role, text) in zip(numbers, turns)]
        if turns:
            want[conv] = numbers[-1] - numbers[0] + 1 - len(numbers), *cheapest(turns)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    got = {r.conv_id: r for r in turn_repair.repair_report(df).collect()}
    assert got.keys() == want.keys()
    for conv, (gaps, cost, letters, lines) in want.items():
        r = got[conv]
        assert (r.gaps, r.cost, r.audit) == (gaps, cost, letters)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_are_counted_once_each(spark):
    rows = [("c", None, None, None), ("c", None, "user", "hi."), ("c", 3, "user", "hi."), ("c", 5, "user", "cut"), ("c", 5, "assistant", "ok."), (None, 1, "system", "s.")]
    df = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    got = {r.conv_id: r for r in turn_repair.conversation_faults(df).collect()}
    c = got["c"]
    assert (c.gaps, c.blank, c.duplicate, c.truncated, c.illegal) == (1, 1, 1, 1, 2)
    assert (got[None].cost, got[None].audit) == (3, "D")
    assert turn_repair.conversation_faults(df.where("false")).count() == 0


def test_long_conversations_are_repaired_block_by_block(monkeypatch):
    chance = random.Random(1)
    codes = bytes(chance.choice([0, 1, 2, 2, 3, 3, 6, 7, 8]) for _ in range(5000))
    whole = turn_repair.cheapest_edits(codes)
    monkeypatch.setattr(turn_repair, "BLOCK", 7)
    assert turn_repair.cheapest_edits(codes) == whole
