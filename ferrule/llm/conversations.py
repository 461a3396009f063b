"""Repair of conversations whose turns were lost, repeated, emptied or given the wrong role.

A repaired conversation is empty, or an optional system turn followed by pairs of user and
assistant. Every turn is kept (K), given another role (R) or deleted (D), and empty turns can
be inserted (I); the cheapest edits win, and among equally cheap ones the least by letter.

The least cost from each point on is a shortest path with four states, computed from the last
turn backwards. Turns are sorted once. A conversation that lies within one partition is repaired
there. One that is cut, however long, is worked on in parts at the same time: each part starts
from a guessed cost vector, and is run again from its successor's until the two differ only by a
constant. Then edits are traced forwards, and the parts' texts are hashed in order as they stream by.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ferrule import storage

#: A part of a conversation holds at most this many turns, and ends after this many characters.
PART_TURNS, PART_CHARACTERS = 4096, 1 << 20
BLANKS = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: What came last: nothing, a system turn, a user turn, an assistant turn. NEXT is the state after an ordinary turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
#: Least cost after the last turn: a user turn needs an answer, a system turn a whole pair.
END = (0, 2 * INSERT, INSERT, 0)

RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_TURNS = "array<struct<turn: long, role: string, text: string>>"


class Kind(NamedTuple):
    """What the costs of a turn depend on: its role's first letter, and its fault if it has one."""

    initial: str
    fault: str


def kind(role: str, text: str, seen: bool) -> Kind:
    end = text.rstrip(BLANKS)[-1:]
    fault = "blank" if not end else "duplicate" if seen else "truncated" if end not in ".!?" else ""
    return Kind(role[:1] if role[:1] in ("s", "u", "a") else "", fault)


def _after(state: int, initial: str) -> int | None:
    """The state after a kept turn, or None where it may not stand."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial == ("a" if state == USER else "u") else None


def _choices(state: int, turn: Kind, after: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """(letter, next state, cost up to the end) of every way to use up a turn, least letter first."""
    out = [("D", state, DELETE + after[state])]
    if turn.fault not in ("blank", "duplicate"):
        extra = TRUNCATED * (turn.fault == "truncated")
        kept = _after(state, turn.initial)
        if kept is not None:
            out.append(("K", kept, extra + after[kept]))
        out.append(("R", NEXT[state], REROLE + extra + after[NEXT[state]]))
    return out


@functools.cache
def before(turn: Kind, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs per state ahead of a turn, given those behind it. The smallest is taken off, so few vectors ever occur."""
    costs = [min(cost for _, _, cost in _choices(state, turn, after)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(cost - min(costs) for cost in costs)


@functools.cache
def edit(state: int, turn: Kind, after: tuple[int, ...]) -> tuple[str, int]:
    """The least letters among the cheapest edits that use up a turn, and the state they lead to."""
    ways = []
    for inserted in range(3):
        ways += [(INSERT * inserted + cost, "I" * inserted + letter, to) for letter, to, cost in _choices(state, turn, after)]
        state = NEXT[state]
    return min(ways)[1:]


def costs_ahead(turns: list[Kind], end: tuple[int, ...]) -> tuple[int, ...]:
    for turn in reversed(turns):
        end = before(turn, end)
    return end


def rerun(turns: list[Kind], ahead: tuple[int, ...], guessed: tuple[int, ...], real: tuple[int, ...]) -> tuple[int, ...]:
    """Costs ahead of ``turns`` for the ``real`` vector behind them, given those found for the ``guessed`` one.
    The two runs usually meet after a few turns, and the rest of the first one holds."""
    for turn in reversed(turns):
        if guessed == real:
            return ahead
        guessed, real = before(turn, guessed), before(turn, real)
    return real


class Repair:
    """The result of one conversation, from its parts in order."""

    def __init__(self) -> None:
        self.state, self.cost, self.audit, self.hash, self.empty = START, 0, [], hashlib.sha256(), True
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.last = 0, None
        self.low = self.high = None
        self.distinct = 0

    def add(self, rows: list[tuple], turns: list[Kind], end: tuple[int, ...]) -> None:
        """Take (turn, role, text) rows whose following costs are ``end``."""
        ends = [end]
        for turn in reversed(turns[1:]):
            ends.append(before(turn, ends[-1]))
        for (number, role, text), turn, after in zip(rows, turns, reversed(ends), strict=True):
            if number is not None and number != self.high:
                self.low, self.high, self.distinct = number if self.low is None else self.low, number, self.distinct + 1
            self.illegal += self.last is not None and self.last + turn.initial not in ("su", "ua", "au")
            self.last = turn.initial or "?"
            if turn.fault:
                self.faults[turn.fault] += 1
            letters, to = edit(self.state, turn, after)
            self.insert(len(letters) - 1)
            self.audit.append(letters[-1])
            if letters[-1] == "D":
                self.cost += DELETE
                continue
            self.state = to
            self.cost += REROLE * (letters[-1] == "R") + TRUNCATED * (turn.fault == "truncated")
            self.write(role if letters[-1] == "K" else ("assistant" if to == ASSISTANT else "user"), text)

    def insert(self, count: int) -> None:
        for _ in range(count):
            self.state = NEXT[self.state]
            self.cost += INSERT
            self.audit.append("I")
            self.write("assistant" if self.state == ASSISTANT else "user", "")

    def write(self, role: str, text: str) -> None:
        self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def result(self) -> dict:
        self.insert(END[self.state] // INSERT)
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.distinct
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.hash.hexdigest()}


def kinds(rows: list[tuple], first: set[int] | None = None) -> list[Kind]:
    """The kind of every row; ``first`` are the places of rows that nothing equals earlier in the conversation, if known."""
    seen, out = set(), []
    for place, (_, role, text) in enumerate(rows):
        out.append(kind(role, text, (role, text) in seen if first is None else place not in first))
        if first is None:
            seen.add((role, text))
    return out


def _rows(cells: list[dict]) -> list[tuple]:
    return [(cell["turn"], cell["role"], cell["text"]) for cell in cells]


def repair(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): the faults found, and its cheapest repair.

    Turns follow by number, null first; those of one number by role, then text. Each row counts for
    its first fault: ``blank``, ``duplicate`` (role and text stood earlier), ``truncated`` (no closing mark).
    ``gaps`` are numbers missing between the first and the last, ``illegal`` neighbours whose roles do not
    follow each other. ``repaired_sha256`` is over the lines ``role:text`` of the repaired conversation.

    A null role or text counts as empty, a null conv_id as a conversation of its own. Repeated rows
    are duplicates. An empty table gives no rows; further columns are ignored.
    """
    spark = turns.sparkSession
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    key = rows.schema["conv_id"]
    # The order keys are sampled to the driver, so long texts are represented by their beginning and a hash.
    # Equal rows get different ids, so that Spark can split very many of them.
    marked = rows.select("*", F.left("role", F.lit(20)).alias("r"), F.left("text", F.lit(40)).alias("t"), F.xxhash64("role", "text").alias("h"), F.monotonically_increasing_id().alias("i"))
    ordered = marked.orderBy(F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "r", "t", "h", "i").select(*rows.columns)
    cut_schema = StructType([key, *StructType.fromDDL(f"part long, turns {_TURNS}, result struct<{RESULT}>")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Results of conversations that begin and end in this partition, parts of all others."""
        part = TaskContext.get().partitionId() << 33
        held: list[tuple] = []
        current, size, whole, out = None, 0, False, []

        def close(whole: bool) -> None:
            nonlocal part, held, size
            if whole:
                found = Repair()
                found.add(held, kinds(held), END)
                out.append((current, None, None, found.result()))
            elif held:
                out.append((current, part, [dict(zip(("turn", "role", "text"), row, strict=True)) for row in held], None))
                part += 1
            held, size = [], 0

        def flush() -> pa.RecordBatch:
            rows = [dict(zip(cut_schema.names, row, strict=True)) for row in out]
            out.clear()
            return _batch(cut_schema, rows)

        for batch in batches:
            for conversation, *row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")], strict=True):
                if held and conversation != current:
                    close(whole)
                    whole = True
                elif len(held) == part_turns or size > PART_CHARACTERS:
                    close(False)
                    whole = False
                current = conversation
                held.append(tuple(row))
                size += len(row[2])
                if len(out) == 1000 or (out and out[-1][1] is not None):
                    yield flush()
        close(False)
        if out:
            yield flush()

    placed = storage.materialize(ordered.mapInArrow(cut, cut_schema), spark, "conversations")
    parts = placed.where("part is not null").select("conv_id", "part", "turns")
    return placed.where("part is null").select("conv_id", "result.*").unionByName(_stitch(parts))


def _stitch(parts: DataFrame) -> DataFrame:
    """Results of conversations given in ``parts`` (conv_id, part, turns)."""
    spark = parts.sparkSession
    key = parts.schema["conv_id"]
    own = F.col("conv_id").eqNullSafe(F.col("id"))

    # The place where a role and text first stand, gathered per part.
    places = parts.select("conv_id", "part", F.posexplode("turns").alias("place", "row"))
    firsts = places.groupBy("conv_id", F.md5(F.concat_ws(":", F.length("row.role"), "row.role", "row.text")).alias("content")).agg(F.min(F.struct("part", "place")).alias("at"))
    firsts = firsts.groupBy(F.col("conv_id").alias("id"), F.col("at.part").alias("of")).agg(F.collect_list("at.place").alias("first"))
    follow = Window.partitionBy("conv_id").orderBy("part")
    following = parts.select("conv_id", "part").withColumn("next", F.lead("part").over(follow)).select(F.col("conv_id").alias("whose"), F.col("part").alias("at"), "next")
    joined = parts.join(firsts, own & (F.col("part") == F.col("of")), "left").join(following, F.col("conv_id").eqNullSafe(F.col("whose")) & (F.col("part") == F.col("at")))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = kinds(_rows(row["turns"]), set(row["first"] or ()))
                yield _batch(coded, [{**row, "kinds": [tuple(k) for k in found], "behind": END, "ahead": costs_ahead(found, END)}])

    coded = StructType([key, *StructType.fromDDL("part long, next long, kinds array<struct<initial: string, fault: string>>, behind array<int>, ahead array<int>")])
    costs = storage.materialize(joined.select("conv_id", "part", "next", "turns", "first").mapInArrow(classify, coded), spark, "part-costs")

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                real = tuple(row["real"])
                ahead = rerun([Kind(**k) for k in row["kinds"]], tuple(row["ahead"]), tuple(row["behind"]), real)
                yield _batch(coded, [{**row, "behind": real, "ahead": ahead}])

    while True:
        successor = costs.select(F.col("conv_id").alias("id"), F.col("part").alias("of"), F.col("ahead").alias("real"))
        linked = costs.join(successor, own & (F.col("next") == F.col("of")), "left").withColumn("real", F.coalesce("real", "behind"))
        if linked.where("real <> behind").isEmpty():
            break
        new = storage.materialize(linked.select(*costs.columns, "real").mapInArrow(again, coded), spark, "part-costs")
        storage.discard(costs)
        costs = new

    known = costs.select(F.col("conv_id").alias("id"), F.col("part").alias("of"), "kinds", "behind")
    ready = parts.join(known, own & (F.col("part") == F.col("of"))).select("conv_id", "part", "turns", "kinds", "behind")
    result = StructType([key, *StructType.fromDDL(RESULT)])

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, None
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                if found and row["conv_id"] != current:
                    yield _batch(result, [{"conv_id": current, **found.result()}])
                    found = None
                current, found = row["conv_id"], found or Repair()
                found.add(_rows(row["turns"]), [Kind(**k) for k in row["kinds"]], tuple(row["behind"]))
        if found:
            yield _batch(result, [{"conv_id": current, **found.result()}])

    return ready.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(trace, result)


def _batch(schema: StructType, rows: list[dict]) -> pa.RecordBatch:
    arrow = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array([row[f.name] for row in rows], f.type) for f in arrow], schema=arrow)
