"""Repair of conversations that lost, repeated or mixed up turns, with the fewest edits.

A sound conversation has an optional system turn and then pairs of a user and an assistant
turn; an empty one is sound, too. The cheapest edits that lead there are found turn by turn
with the Viterbi algorithm: for each role that may come next (a state), the best way so far
survives. Survivors are the leaves of a tree of edits. Edits are given out as soon as all
survivors share them, so a task holds only what is still undecided, however long the
conversation is, and it never holds texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.tables import shuffle_partitions, store
from reelflow.operators.ordering import number_rows

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn that breaks off costs more unless it is deleted.
TRUNCATED_COST = 3

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: BRIDGE[a][b]: most extra cost of going on from ``a`` as one would best go on from ``b``.
BRIDGE = {USER: {START: 7, SYSTEM: 3, ASSISTANT: 3}, ASSISTANT: {START: 4, SYSTEM: 0, USER: 3}}


def spoken(state: int) -> int:
    """The state after a new user or assistant turn, whichever may follow ``state``."""
    return ASSISTANT if state == USER else USER


def kept(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role; None if that role may not follow ``state``."""
    after = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(initial)
    allowed = after == SYSTEM and state == START or after is not None and after != SYSTEM and after == spoken(state)
    return after if allowed else None


def moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(state, next state, cost, edits) of all useful ways past one turn, insertions before it included."""
    found = []
    for state, inserts in product(range(4), range(3)):
        at, edits = state, INSERT * inserts
        for _ in edits:
            at = spoken(at)
        cost = COST[INSERT] * inserts
        found.append((state, at, cost + COST[DELETE], edits + DELETE))
        if fault in (None, "truncated"):
            cost += TRUNCATED_COST * (fault == "truncated")
            found.append((state, spoken(at), cost + COST[REROLE], edits + REROLE))
            if (after := kept(at, initial)) is not None:
                found.append((state, after, cost + COST[KEEP], edits + KEEP))
    return found


class Edits:
    """A node of the tree: the edits at one turn, how often it is referred to, and by which nodes."""

    __slots__ = ("edits", "place", "before", "next", "survivors")

    def __init__(self, edits: str, place: int, before: Edits | None):
        self.edits, self.place, self.before = edits, place, before
        self.next, self.survivors = set(), 0
        if before is not None:
            before.next.add(self)

    def release(self) -> None:
        """Take away one survivor, and with it every node that leads nowhere else."""
        node = self
        node.survivors -= 1
        while node.before is not None and not node.survivors and not node.next:
            node.before.next.discard(node)
            node = node.before


class Repair:
    """The edits of one conversation, given its turns one by one."""

    def __init__(self):
        self.root = Edits("", 0, None)
        self.root.survivors = 1
        # state: (cost, rank among the survivors' edits in ASCII order, last edits). Survivors
        # end in an edit of the same turn, so none continues another, and the ranks settle
        # every later tie between them as a comparison of all undecided edits would.
        self.survivors = {START: (0, 0, self.root)}
        self.place = 0
        self.known = {}

    def add(self, initial: str, fault: str | None) -> Iterator[tuple[int, str]]:
        """Take in the next turn; yields (place, edits) of turns decided by now."""
        self.place += 1
        ways = self.known.get((initial, fault)) or self.known.setdefault((initial, fault), moves(initial, fault))
        best = {}
        for state, after, cost, edits in ways:
            if state in self.survivors:
                so_far, rank, _ = self.survivors[state]
                way = (so_far + cost, rank, edits, state)
                best[after] = min(way, best.get(after, way))
        worth = lambda state: not any(best[a][0] + extra.get(state, 0) < best[state][0] for a, extra in BRIDGE.items() if a in best and a != state)
        chosen = sorted((way[1:3], way[0], state, self.survivors[way[3]][2]) for state, way in best.items() if worth(state))
        before, self.survivors = self.survivors, {}
        for rank, ((_, edits), cost, state, parent) in enumerate(chosen):
            node = Edits(edits, self.place, parent)
            node.survivors = 1
            self.survivors[state] = (cost, rank, node)
        for _, _, node in before.values():
            node.release()
        yield from self._decided()

    def _decided(self) -> Iterator[tuple[int, str]]:
        while len(self.root.next) == 1 and not self.root.survivors:
            (node,) = self.root.next
            self.root.next.clear()
            node.before, self.root = None, node
            yield node.place, node.edits

    def finish(self) -> Iterator[tuple[int, str]]:
        """Decide all turns left; closing insertions come at the place after the last turn."""
        ends = []
        for state, (cost, rank, node) in self.survivors.items():
            inserts = 0
            while state not in ENDS:
                state, inserts = spoken(state), inserts + 1
            ends.append((cost + COST[INSERT] * inserts, rank, INSERT * inserts, node))
        _, _, inserts, best = min(ends, key=lambda x: x[:3])
        for _, _, _, node in ends:
            if node is not best:
                node.release()
        best.survivors = 0
        yield from self._decided()
        if inserts:
            yield self.place + 1, inserts


def _edit_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit, from turns sorted by conversation and place."""
    names = ["conv_id", "step", "place", "edit", "role"]
    rows: list[tuple] = []
    conversation, repair, step, state, initials = None, None, 0, START, {}

    def give_out(decided: Iterator[tuple[int, str]]) -> None:
        nonlocal step, state
        for place, edits in decided:
            initial = initials.pop(place, "")
            for edit in edits:
                role = None
                if edit == KEEP:
                    state = kept(state, initial)
                elif edit != DELETE:
                    state = spoken(state)
                    role = "user" if state == USER else "assistant"
                step += 1
                rows.append((conversation, step, place, edit, role))

    def batch() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)

    for turns in batches:
        for key, initial, fault in zip(*(turns[c].to_pylist() for c in ("conv_id", "initial", "fault"))):
            if key != conversation:
                if repair:
                    give_out(repair.finish())
                conversation, repair, step, state, initials = key, Repair(), 0, START, {}
            initials[repair.place + 1] = initial
            give_out(repair.add(initial, fault))
        yield batch()
        rows.clear()
    if repair:
        give_out(repair.finish())
        yield batch()


def _initial(role: str = "role") -> Column:
    return F.coalesce(F.substring(role, 1, 1), F.lit(""))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row per edit.

    ``turns`` holds conv_id, turn, role and text. Turns are taken by their number, nulls
    first, then by role and text. A turn's first fault counts: ``blank`` (nothing but white
    space, or null), ``duplicate`` (role and text came earlier in the conversation) or
    ``truncated`` (the last visible character is none of ``.!?``). Blank and duplicate turns
    are deleted. Of equally cheap repairs the one whose edits' initials come first in ASCII
    order is taken. Roles are told by their first letter. Rows without conv_id are left out;
    an empty table gives an empty result.

    Returns conv_id, step (order in the conversation, from 1), edit (K keep, R other role,
    D delete, I insert), cost, turn, fault, illegal (the role couldn't follow the one
    before), and role and text after the edit (null if deleted).
    """
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    # the first characters alone order most turns, and only they are sampled to deal out rows
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.substring("text", 1, 32).asc_nulls_first(), F.col("text").asc_nulls_first()]
    placed = number_rows(turns, order, within=["conv_id"], name="place", range_keys=3)
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    seen = placed.groupBy("conv_id", "role", F.sha2(F.col("text").cast("binary"), 256)).agg(F.min("place").alias("place"))
    first = seen.select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"))
    facts = placed.select("conv_id", "place", _initial().alias("initial"), F.coalesce(last, F.lit("")).alias("last"))
    facts = facts.join(first, (F.col("conv_id") == F.col("_conv")) & (F.col("place") == F.col("_place")), "left")
    fault = F.when(F.col("last") == "", "blank").when(F.col("_place").isNull(), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    facts = store(facts.select("conv_id", "place", "initial", fault.alias("fault")), "turn-faults")

    in_order = facts.repartition(shuffle_partitions(turns), "conv_id").sortWithinPartitions("conv_id", "place")
    steps = in_order.mapInArrow(_edit_steps, "conv_id long, step long, place long, edit string, role string")
    steps = store(steps.withColumnRenamed("role", "new_role"), "edits")

    follower = facts.select("conv_id", (F.col("place") + 1).alias("place"), F.col("initial").alias("before"))
    facts = facts.join(follower, ["conv_id", "place"], "left")
    pair = F.concat("before", "initial")
    facts = facts.select("conv_id", "place", "fault", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))
    known = placed.join(facts, ["conv_id", "place"]).withColumn("inserted", F.lit(False))
    joined = steps.withColumn("inserted", F.col("edit") == INSERT).join(known, ["conv_id", "place", "inserted"], "left")
    cost = F.element_at(F.create_map(*[F.lit(x) for pair in COST.items() for x in pair]), F.col("edit"))
    cost += F.when((F.col("fault") == "truncated") & (F.col("edit") != DELETE), TRUNCATED_COST).otherwise(0)
    gone = F.col("edit") == DELETE
    return joined.select(
        "conv_id", "step", "edit", cost.cast("long").alias("cost"), "turn", "fault", F.coalesce("illegal", F.lit(False)).alias("illegal"),
        F.when(~gone, F.coalesce("new_role", "role")).alias("role"), F.when(~gone, F.coalesce("text", F.lit(""))).alias("text"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation, all edits and the digest of the turns left, from rows in order."""
    conversation, audit, digest, separator = None, [], None, b""
    result = lambda: pa.RecordBatch.from_pydict({"conv_id": [conversation], "audit": ["".join(audit)], "repaired_sha256": [digest.hexdigest()]})
    for rows in batches:
        for key, edit, role, text in zip(*(rows[c].to_pylist() for c in ("conv_id", "edit", "role", "text"))):
            if key != conversation:
                if digest:
                    yield result()
                conversation, audit, digest, separator = key, [], sha256(), b""
            audit.append(edit)
            if edit != DELETE:
                digest.update(separator + f"{role}:{text}".encode())
                separator = b"\n"
    if digest:
        yield result()


def conversation_report(repaired: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, cost, the edits' initials and a digest.

    ``repaired`` comes from :func:`repair_conversations`. ``gaps`` counts the numbers between
    the first and the last turn that no turn has. ``repaired_sha256`` is the digest of the
    repaired turns, written ``role:text``, one per line.
    """
    turn, count = F.col("turn"), lambda condition: F.count_if(condition).cast("long")
    counts = repaired.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count(F.col("illegal")).alias("illegal"),
        F.sum("cost").alias("cost"),
    )
    in_order = repaired.select("conv_id", "step", "edit", "role", "text").repartition(shuffle_partitions(repaired), "conv_id")
    digests = in_order.sortWithinPartitions("conv_id", "step").mapInArrow(_digests, "conv_id long, audit string, repaired_sha256 string")
    return counts.join(digests, "conv_id")
