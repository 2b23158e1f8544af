"""Repairing the turns of chat conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given another role or deleted, and empty ones inserted. The
cheapest edits are found by iterative-deepening A*: a depth-first search in the order of the
edits' letters, under a cost bound that rises until a path is accepted. States that failed are
remembered with what they need at least, so no bound searches them twice for the same.

Long conversations are searched in stretches. Between two stretches only the cheapest way to
each of four states is carried on, so memory does not grow with their texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.llm.rows import bounded_batches

#: Edits in the order in which ties are decided, and what they cost.
DELETE, INSERT, KEEP, RELABEL = "D", "I", "K", "R"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, RELABEL: 1}
#: Extra cost of a turn that stays though its text breaks off.
TRUNCATED = 5
#: Turns that are searched at a time.
STRETCH = 32

#: A conversation's state is the initial of its last role; these may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
LEGAL = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
#: White space; a turn of nothing else is blank.
SPACE = " \t\n\v\f\r"

#: How a turn is written for the search: one that must go, or its role's initial ("o" for
#: others), in capitals if its text breaks off.
GONE = "-"

FIELDS = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def _unavoidable(turn: str) -> int:
    """The least that any edit of this turn costs."""
    if turn == GONE or turn.isupper():
        return COST[DELETE]
    return COST[RELABEL] if turn == "o" else COST[KEEP]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, start: str = "", goal: str | None = None) -> tuple[float, str]:
    """Cost and letters of the cheapest edits of ``turns``, of equal ones the least in ASCII.

    ``start`` is the state before them. They end in the state ``goal`` with an edit of the
    last turn, or without ``goal`` complete the conversation. The cost is infinite if no
    edits do.
    """
    ahead = [0]
    for turn in reversed(turns):
        ahead.append(ahead[-1] + _unavoidable(turn))
    ahead.reverse()
    needed: dict[tuple[int, str], float] = {}

    def moves(at: int, state: str) -> Iterator[tuple[str, int, int, str]]:
        turn = turns[at : at + 1]
        following = FOLLOWS[state][-1]
        if turn:
            yield DELETE, COST[DELETE], at + 1, state
        if turn or goal is None:
            yield INSERT, COST[INSERT], at, following
        if turn and turn != GONE:
            extra = TRUNCATED if turn.isupper() else 0
            if turn.lower() in FOLLOWS[state]:
                yield KEEP, COST[KEEP] + extra, at + 1, turn.lower()
            yield RELABEL, COST[RELABEL] + extra, at + 1, following

    def descend(at: int, state: str, left: float) -> str | None:
        if (at, state) not in needed:
            lost = goal in ("", "s") and state not in ("", goal)
            needed[at, state] = math.inf if lost else ahead[at]
        if left < needed[at, state]:
            return None
        if at == len(turns) and (state == goal if goal is not None else state in ("", "a")):
            return ""
        least = math.inf
        for edit, cost, then, reached in moves(at, state):
            rest = descend(then, reached, left - cost)
            if rest is not None:
                return edit + rest
            least = min(least, cost + needed[then, reached])
        needed[at, state] = least
        return None

    bound: float = ahead[0]
    while bound < math.inf:
        edits = descend(0, start, bound)
        if edits is not None:
            return bound, edits
        bound = needed[0, start]
    return math.inf, ""


def repaired_turns(turns: list[tuple[str, str]], edits: str, state: str = "") -> list[tuple[str, str]]:
    """Role and text of each turn after ``edits``, which begin in ``state``."""
    rows, repaired = iter(turns), []
    for edit in edits:
        role, text = next(rows) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES[FOLLOWS[state][-1]]
        state = role[:1]
        repaired.append((role, text))
    return repaired


class _Way:
    """The cheapest edits so far that lead to a state, and the digest of what they leave."""

    def __init__(self, cost=0, before=None, edits="", digest=None, empty=True):
        self.cost, self.before, self.edits, self.empty = cost, before, edits, empty
        self.digest = digest or hashlib.sha256()

    def extended(self, cost: float, edits: str, turns: list[tuple[str, str]], state: str) -> _Way:
        digest, empty = self.digest.copy(), self.empty
        for role, text in repaired_turns(turns, edits, state):
            digest.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
            empty = False
        return _Way(self.cost + cost, self, edits, digest, empty)

    def audit(self) -> str:
        way, pieces = self, []
        while way:
            pieces.append(way.edits)
            way = way.before
        return "".join(reversed(pieces))


class _Conversation:
    """Faults and repair of one conversation whose turns come in order."""

    def __init__(self, key):
        self.key = key
        self.first = self.last = None
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.initial: str | None = None
        self.turns: list[tuple[str, str]] = []
        self.marks = ""
        # Ways in the order of their letters, by the state that they reach.
        self.ways = {"": _Way()}

    def add(self, turn, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in LEGAL
        self.initial = initial
        mark = initial if initial in ("s", "u", "a") else "o"
        end = text.rstrip(SPACE)[-1:]
        if not end:
            self.blank, mark = self.blank + 1, GONE
        elif repeated:
            self.duplicate, mark = self.duplicate + 1, GONE
        elif end not in ".!?":
            self.truncated, mark = self.truncated + 1, mark.upper()
        if len(self.turns) == STRETCH:
            self._advance(["", "s", "u", "a"])
        self.turns.append((role, text))
        self.marks += mark

    def _advance(self, goals: list[str | None]) -> None:
        """Searches the turns at hand from every state reached to each of ``goals``."""
        found = []
        for goal in goals:
            options = [(*cheapest_edits(self.marks, state, goal), state) for state in self.ways]
            # Ways to different states never begin alike, so their order decides before the new edits.
            order = list(self.ways)
            cost, edits, state = min(options, key=lambda o: (self.ways[o[2]].cost + o[0], order.index(o[2]), o[1]))
            if cost < math.inf:
                way = self.ways[state].extended(cost, edits, self.turns, state)
                found.append((order.index(state), edits, goal, way))
        self.ways = {goal: way for *_, goal, way in sorted(found, key=lambda f: f[:2])}
        self.turns, self.marks = [], ""

    def finished(self) -> tuple:
        self._advance([None])
        way = self.ways[None]
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.key, gaps, self.blank, self.duplicate, self.truncated, self.illegal, int(way.cost), way.audit(),
                way.digest.hexdigest())


def _repair(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; its turns follow each other in order."""
    current, key_type = None, None

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
        types = [key_type, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        key_type, rows = batch.schema.field("key").type, []
        for key, turn, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or current.key != key:
                if current:
                    rows.append(current.finished())
                current = _Conversation(key)
            current.add(turn, role, text, repeated)
        yield made(rows)
    if current:
        yield made([current.finished()])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """Faults, cheapest repair and its digest for each conversation of ``turns``.

    ``turns`` has ``key``, ``turn`` (a whole number), ``role`` and ``text``; other columns
    are left out. Turns are taken by number, null ones first and equal ones by role and text. A
    null role or text counts as one space; turns with a null key are one conversation.

    A turn's first fault counts: blank, duplicate (role and text seen before in the
    conversation) or truncated (not ending in ``.``, ``!`` or ``?``). ``gaps`` counts missing
    turn numbers and ``illegal`` neighbours that no sound conversation has. ``audit`` holds the
    edits' letters, and ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    Keys in ``conversations`` without any turn get a row of zeros.
    """
    spark = turns.sparkSession
    bounded_batches(spark)
    filled = turns.select(
        F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    # Both windows and the search need a conversation's turns together, so they are dealt out once.
    alike = Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ordered = (
        filled.repartition("key").withColumn("repeated", F.row_number().over(alike) > 1)
        .sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text", "repeated")
    )
    schema = StructType([filled.schema["key"], *StructType.fromDDL(FIELDS)])
    names = schema.names
    repaired = ordered.mapInArrow(lambda batches: _repair(batches, names), schema)
    if conversations is not None:
        asked = conversations.select(F.col(key).alias("asked")).distinct()
        nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        repaired = asked.join(repaired, F.col("asked").eqNullSafe(F.col("key")), "left").select(
            F.col("asked").alias("key"), *(F.coalesce(F.col(c), F.lit(nothing.get(c, 0))).alias(c) for c in names[1:])
        )
    return repaired.withColumnRenamed("key", key)
