"""Repair of damaged chat transcripts by the cheapest edits.

A transcript is well formed when it is empty or its roles read: at most one
system turn, then user and assistant in turn, ending with the assistant. Every
turn is reduced to one sign for its role and fault, so a conversation becomes a
short signature. Signatures are read from the end: suffixes after which every
continuation costs the same share one node of an automaton, and each node knows,
for each point of the role order, what the rest costs and which edit comes
next. Nodes are worked out once, however many conversations run through them.

Edits, with their letters in the audit: ``K`` keep (0), ``R`` give the turn the role
user or assistant (2), ``D`` delete (3), ``I`` insert an empty turn of user or
assistant (2). Keeping a turn whose text breaks off, under any role, costs 1 more.
Blank turns and repeats of an earlier turn are always deleted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arremate.llm.common import stage

WHITE = " \t\n\x0b\x0c\r"
KEEP, RENAME, DELETE, INSERT, BROKEN_OFF = 0, 2, 3, 2, 1

#: Points of the role order: before any turn, then after a turn of system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn of each role leads from each point.
ALLOWED = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The role that may be inserted or given at each point.
NEXT_ROLE = ("u", "u", "a", "u")
ROLE_NAMES = {"u": "user", "a": "assistant"}


def _with_inserts(best: list[tuple[int, str]]) -> tuple[int, tuple[int, ...], str]:
    """Let inserted turns lead to cheaper points; return lowest cost, costs above it, and first edits."""
    changed = True
    while changed:
        changed = False
        for point in range(4):
            inserted = (INSERT + best[ALLOWED[point][NEXT_ROLE[point]]][0], "I")
            if inserted < best[point]:
                best[point], changed = inserted, True
    lowest = min(cost for cost, _ in best)
    return lowest, tuple(cost - lowest for cost, _ in best), "".join(edit for _, edit in best)


@lru_cache(maxsize=None)  # costs differ by a few edits at most, so there are few nodes
def _node(sign: str, later: tuple[int, ...]) -> tuple[int, tuple[int, ...], str]:
    """The node for a turn in front of a node whose costs are ``later``.

    Equally cheap edits are told apart by their letter, which differs between any two.
    """
    best = []
    for point in range(4):
        options = [(DELETE + later[point], "D")]
        if sign != "d":
            extra, role = BROKEN_OFF * sign.isupper(), sign.lower()
            if role in ALLOWED[point]:
                options.append((KEEP + extra + later[ALLOWED[point][role]], "K"))
            options.append((RENAME + extra + later[ALLOWED[point][NEXT_ROLE[point]]], "R"))
        best.append(min(options))
    return _with_inserts(best)


END = _with_inserts([(0, "."), (99, "."), (99, "."), (0, ".")])


class Repairs:
    """Cheapest edits of signatures; consecutive ones share the nodes of their common ending."""

    def __init__(self) -> None:
        self.signature, self.nodes, self.costs = "", [END], [0]
        self.found: tuple[int, str, str] | None = None

    def cheapest(self, signature: str) -> tuple[int, str, str]:
        """Cost, audit and new role initials (``-`` where deleted) of a signature given from its last turn to its first."""
        if self.found and signature == self.signature:
            return self.found
        shared = 0
        for a, b in zip(signature, self.signature, strict=False):
            if a != b:
                break
            shared += 1
        del self.nodes[shared + 1:], self.costs[shared + 1:]
        for sign in signature[shared:]:
            self.nodes.append(_node(sign, self.nodes[-1][1]))
            self.costs.append(self.costs[-1] + self.nodes[-1][0])
        audit, roles, point, at = [], [], START, len(signature)
        while (edit := self.nodes[at][2][point]) != ".":
            audit.append(edit)
            roles.append("-" if edit == "D" else signature[at - 1].lower() if edit == "K" else NEXT_ROLE[point])
            point = ALLOWED[point].get(roles[-1], point)
            at -= edit != "I"
        self.signature = signature
        self.found = self.costs[-1] + self.nodes[-1][1][START], "".join(audit), "".join(roles)
        return self.found


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns in order, with ``position`` from 1, their ``fault`` and the ``sign`` that stands for both.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. A missing role or text
    counts as one space. Turns with equal numbers follow by role and text, those without a number come
    first. The first fault counts: ``blank``, ``duplicate`` (same role and text earlier in the
    conversation), ``truncated`` (the text does not end in ``.``, ``!`` or ``?``).
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(order)
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (turns.withColumns({
                "position": F.row_number().over(order),
                "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)),
                "illegal": F.coalesce(~F.concat(before, initial).isin("su", "ua", "au"), F.lit(False))})
            .withColumn("fault", fault)
            .withColumn("sign", F.when(F.col("fault").isin("blank", "duplicate"), "d")
                        .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)))


def _id_type(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of :func:`with_faults`: counts of its faults, the ``cost`` and ``audit`` of its repair.

    Conversations are dealt out by the ending of their signatures, those with one signature by their id,
    so that common endings meet in a task and a very common signature is spread over many.
    """
    per_conversation = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "sign")), asc=False),
                                 lambda t: t["sign"]), "").alias("ending"))

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repairs = Repairs()
        for rows in batches:
            found = [repairs.cheapest(s) for s in rows.pop("ending")]
            rows["cost"], rows["audit"], rows["roles"] = map(list, zip(*found, strict=True)) if found else ([], [], [])
            yield rows

    schema = (f"conv_id {_id_type(turns)}, gaps long, blank long, duplicate long, truncated long, illegal long, "
              "cost long, audit string, roles string")
    return (per_conversation.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending")
            .mapInPandas(repair, schema))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``step``, ``edit``, ``role``, ``text``.

    ``turns`` come from :func:`with_faults`, ``repairs`` from :func:`plan_repairs`. ``step`` is the place
    of the edit in the audit. Edits meet their turns by conversation and position, so a long conversation
    is spread over many tasks.
    """
    letters = F.arrays_zip(F.split("audit", "").alias("edit"), F.split("roles", "").alias("role"))
    edits = repairs.where("audit <> ''").select("conv_id", F.posexplode(letters).alias("step", "_e")) \
        .select("conv_id", "step", "_e.edit", "_e.role")
    in_order = Window.partitionBy("conv_id").orderBy("step")
    edits = edits.withColumn("position", F.count_if(F.col("edit") != "I").over(in_order).cast("int"))
    old = turns.select("conv_id", "position", F.col("role").alias("old_role"), "text")
    inserted = edits.where("edit = 'I'").withColumns({"old_role": F.lit(None).cast("string"), "text": F.lit("")})
    kept = edits.where("edit in ('K', 'R')").join(old, ["conv_id", "position"]).select(*inserted.columns)
    given = F.when(F.col("role") == "u", ROLE_NAMES["u"]).otherwise(ROLE_NAMES["a"])
    return kept.unionByName(inserted).select(
        "conv_id", "step", "edit", F.when(F.col("edit") == "K", F.col("old_role")).otherwise(given).alias("role"), "text")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each run of rows of one conversation, read turn by turn."""
    current, digest = None, None
    for rows in batches:
        done = []
        for conversation, role, text in zip(rows["conv_id"], rows["role"], rows["text"], strict=True):
            if digest is None or conversation != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if digest is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: what was wrong with it and how it was repaired.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``, ``duplicate`` and
    ``truncated`` the faulty turns, ``illegal`` the neighbours whose roles may not follow each other.
    ``repaired_sha256`` is the digest of the repaired turns as ``role:text`` lines. A conversation without
    turns counts zeros and has an empty audit; a table without conversations gives no rows.
    """
    turns = stage(with_faults(turns), "conversation-turns")
    repairs = stage(plan_repairs(turns), "conversation-repairs")
    digests = (repaired_turns(turns, repairs).repartition("conv_id").sortWithinPartitions("conv_id", "step")
               .select("conv_id", "role", "text").mapInPandas(_digests, f"conv_id {_id_type(turns)}, repaired_sha256 string"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select("conv_id").distinct().join(repairs.drop("roles"), "conv_id", "left")
            .join(digests, "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))
