"""Repair of chat transcripts against trying every edit. All turns are made up."""

import hashlib
import random
import re

from arremate.llm.conversations import repair_report, with_faults

WELL_FORMED = re.compile("(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def every_repair(turns):
    """(cost, audit, repaired lines) of every sequence of edits with at most two insertions in a row."""
    def go(i, inserted):
        if i == len(turns):
            yield 0, "", []
        if inserted < 2:
            for name in NAMES.values():
                for cost, audit, lines in go(i, inserted + 1):
                    yield cost + 2, "I" + audit, [name + ":", *lines]
        if i < len(turns):
            role, text, fault = turns[i]
            later = list(go(i + 1, 0))
            for cost, audit, lines in later:
                yield cost + 3, "D" + audit, lines
                if fault in (None, "truncated"):
                    extra = fault is not None
                    yield cost + extra, "K" + audit, [f"{role}:{text}", *lines]
                    for name in NAMES.values():
                        yield cost + 2 + extra, "R" + audit, [f"{name}:{text}", *lines]

    for cost, audit, lines in go(0, 0):
        if WELL_FORMED.fullmatch("".join(line[:1] for line in lines)):
            yield cost, audit, lines


def test_cheapest_repair_of_every_conversation(spark):
    rng = random.Random(4)
    rows = []
    for conversation in range(60):
        for turn in range(rng.randint(1, 3)):
            rows.append((conversation, rng.choice([turn, turn, turn + 2, None]),
                         rng.choice(["user", "assistant", "system", "tool", None]),
                         rng.choice(["Fine.", "Fine.", "Broken off", " \t", None, "é!"]), "clash"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    everyone = spark.createDataFrame([(i,) for i in range(61)], "conv_id long")
    got = {r.conv_id: r for r in repair_report(table, everyone).collect()}
    assert len(got) == 61
    faults = {}
    for r in with_faults(table).orderBy("conv_id", "position").collect():
        faults.setdefault(r.conv_id, []).append((r.role, r.text, r.fault))
    for conversation, turns in faults.items():
        cost, audit, lines = min(every_repair(turns))
        r = got[conversation]
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(got[60])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_faults_are_counted_once_each(spark):
    rows = [(1, 1, "user", "Hello?"), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."), (1, 4, "user", ""),
            (1, 7, "assistant", "and then"), (2, None, "user", "One."), (2, 5, "assistant", "Two.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    first, second = repair_report(table, table).orderBy("conv_id").collect()
    assert tuple(first)[:6] == (1, 3, 1, 1, 1, 1) and (first.cost, first.audit) == (9, "KKDDD")
    assert tuple(second)[:8] == (2, 0, 0, 0, 0, 0, 0, "KK")


def test_long_and_missing_conversations(spark):
    rows = [(1, t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(1, 5001)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (only,) = repair_report(table, table).collect()
    assert (only.cost, only.audit) == (0, "K" * 5000)
    assert repair_report(table.limit(0), table.limit(0)).count() == 0
