"""Repair the turn structure of chat conversations with the cheapest edits.

A sound conversation has the role initials ``(s?(ua)+)?``: an optional system turn, then
user and assistant in turn, an assistant last. Turns may be kept, given the role that is
due (``R``), deleted (``D``), and empty turns may be inserted (``I``); blank and repeated
turns must go, and a truncated turn that stays costs extra. The edits are found by
iterative-deepening A*: a depth-first search tries ``D``, ``I``, ``K``, ``R`` in this order
under a growing cost bound, and a table remembers with which budget a state has failed.
So the first accepting path is both the cheapest and, among equals, the first in ASCII order.

Turns are read in order as a sorted stream. A conversation is held as a few characters and
one digest per turn, never as its texts. Long ones are searched in blocks from the last to
the first; what each role state costs to finish is known when the block before it is searched,
so the blocks together give the same edits as one search, in linear time.

Null roles and texts count as one space. Turns are ordered by number (null first), then role
and text digest. A null ``conv_id`` is a conversation of its own. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlens.session import store

DELETE_COST, INSERT_COST, ROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Turns that one search covers.
BLOCK = 8
#: What follows each state: the role initials that may come next, and the state after them.
#: States: 0 nothing yet, 1 after the system turn, 2 after a user, 3 after an assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that an inserted or renamed turn takes in each state.
DUE = ("u", "u", "a", "u")
ROLES = {"u": "user", "a": "assistant"}
#: The inserts that complete a conversation ending in each state.
TAIL = ("", "II", "I", "")
SOUND_PAIRS = {"su", "ua", "au"}

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
SORT = ("turn", "role", "digest")
OUTPUT_CHARS = 1 << 20


def cheapest_edits(turns: list[tuple[str, str]], state: int, finish: list[float]) -> tuple[int, str, int]:
    """Cost, edits and final state of the cheapest way through ``turns`` from ``state``.

    Each turn is its role initial and its fault: ``x`` (must go), ``t`` (truncated) or empty.
    ``finish`` is the cost of completing the conversation from each state after these turns.
    """
    at_least = [0] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):
        at_least[i] = at_least[i + 1] + {"x": DELETE_COST, "t": TRUNCATED_COST}.get(turns[i][1], 0)
    lowest = min(finish)
    bound = at_least[0] + lowest
    while True:
        failed: dict[tuple[int, int], float] = {}
        beyond = float("inf")
        path: list[str] = []

        def search(i: int, state: int, budget: float) -> int | None:
            """The final state, if the turns from ``i`` on can be done within ``budget``."""
            nonlocal beyond
            needed = at_least[i] + (finish[state] if i == len(turns) else lowest)
            if needed > budget:
                beyond = min(beyond, bound + needed - budget)
                return None
            if i == len(turns):
                return state
            if failed.get((i, state), -1) >= budget:
                return None
            failed[i, state] = budget  # set first: coming back here by inserts alone is no use
            initial, fault = turns[i]
            after = NEXT[state][DUE[state]]
            moves = [("D", i + 1, state, DELETE_COST), ("I", i, after, INSERT_COST)]
            if fault != "x":
                extra = TRUNCATED_COST if fault == "t" else 0
                if initial in NEXT[state]:
                    moves.append(("K", i + 1, NEXT[state][initial], extra))
                moves.append(("R", i + 1, after, ROLE_COST + extra))
            for edit, there, then, cost in moves:
                path.append(edit)
                last = search(there, then, budget - cost)
                if last is not None:
                    return last
                path.pop()
            return None

        last = search(0, state, bound)
        if last is not None:
            return int(bound - finish[last]), "".join(path), last
        bound = beyond


def repair_turns(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation."""
    finish: list[float] = [INSERT_COST * len(t) for t in TAIL]
    found = []
    for start in range((len(turns) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        states = range(4) if start else (0,)
        best = {s: cheapest_edits(turns[start:start + BLOCK], s, finish) for s in states}
        finish = [best[s][0] + finish[best[s][2]] if s in best else 0 for s in range(4)]
        found.append(best)
    state, edits = 0, []
    for best in reversed(found):
        _, part, state = best[state]
        edits.append(part)
    return int(finish[0]), "".join(edits) + TAIL[state]


class Conversation:
    """What is known of one conversation while its turns pass by."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.turns: list[tuple[str, str]] = []
        self.seen: set[bytes] = set()
        self.count = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.distinct = 0
        self.first = self.last = None

    def add(self, turn: int | None, initial: str, digest: bytes, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.distinct += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        if fault != "blank" and digest in self.seen:
            fault = "duplicate"
        self.seen.add(digest)
        if fault:
            self.count[fault] += 1
        if self.turns:
            self.illegal += self.turns[-1][0] + initial not in SOUND_PAIRS
        self.turns.append((initial, {None: "", "truncated": "t"}.get(fault, "x")))

    def report(self) -> tuple:
        cost, audit = repair_turns(self.turns)
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.count.values(), self.illegal, cost, audit)


def _reports(schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    current, done = None, []
    for batch in batches:
        for conv_id, *turn in zip(*[c.to_pylist() for c in batch.columns]):
            if current is None or conv_id != current.conv_id:
                if current:
                    done.append(current.report())
                current = Conversation(conv_id)
            current.add(*turn)
        if done:
            yield batch_of(done)
            done = []
    if current:
        yield batch_of([current.report()])


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with nulls as one space and a digest of role and text."""
    role, text = [F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text")]
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.md5(F.concat_ws("\0", role, text))).alias("digest"))


def _key_type(turns: DataFrame) -> str:
    return f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost and edits (``audit``) of its repair."""
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    coded = (_ordered(turns).withColumn("fault", fault).drop("text").repartition("conv_id")
             .sortWithinPartitions("conv_id", *SORT)
             .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "digest", "fault"))
    schema = StructType.fromDDL(f"{_key_type(turns)}, {REPORT}")
    return coded.mapInArrow(partial(_reports, to_arrow_schema(schema)), schema)


def _repaired(schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    conv_id, edits, state, position, size = None, iter(""), 0, 0, 0

    def emit(role: str, text: str) -> None:
        nonlocal state, position, size
        out.append((conv_id, position, role, text))
        state, position, size = NEXT[state][role[0]], position + 1, size + len(text)

    def up_to_turn() -> str | None:
        """Insert what comes before the next turn; returns the edit of that turn."""
        edit = next(edits, None)
        while edit == "I":
            emit(ROLES[DUE[state]], "")
            edit = next(edits, None)
        return edit

    def flush() -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*out), schema)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for batch in batches:
        for key, audit, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if audit is not None:
                up_to_turn()
                conv_id, edits, state, position = key, iter(audit), 0, 0
                continue
            edit = up_to_turn()
            if edit != "D":
                emit(role if edit == "K" else ROLES[DUE[state]], text)
            if size > OUTPUT_CHARS:
                yield flush()
                size = 0
    up_to_turn()
    if out:
        yield flush()


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position`` from 0, ``role``, ``text``.

    A conversation's turns follow each other in one partition, in order.
    """
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    first = repairs.select("conv_id", "audit")
    schema = StructType.fromDDL(f"{_key_type(turns)}, position long, role string, text string")
    return (rows.unionByName(first, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *SORT)
            .select("conv_id", "audit", "role", "text").mapInArrow(partial(_repaired, to_arrow_schema(schema)), schema))


def _digests(schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[tuple] = []
    current, digest = None, None
    for batch in batches:
        for conv_id, position, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if position == 0:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
            done = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((current, digest.hexdigest()), schema)],
                                         schema=schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for the output of :func:`apply_repairs`."""
    schema = StructType.fromDDL(f"{_key_type(repaired)}, repaired_sha256 string")
    return repaired.mapInArrow(partial(_digests, to_arrow_schema(schema)), schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, edits and digest of the repaired turns for every ``conv_id`` of ``conversations``.

    A conversation without turns has zeros, no edits and the digest of an empty text.
    """
    repairs = store(find_repairs(turns), "conversation-repairs")
    digests = conversation_digests(apply_repairs(turns, repairs))
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    found = repairs.join(digests.withColumnRenamed("conv_id", "_of"), F.col("conv_id").eqNullSafe(F.col("_of")), "left")
    joined = ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    empty = hashlib.sha256(b"").hexdigest()
    return joined.select(F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"))
