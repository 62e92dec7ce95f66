"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

Rows are dealt by conversation and sorted by turn, so a task reads each conversation as a stream.
For every row it keeps the cheapest way to reach each state of a well-formed conversation: an
optional system turn, then user and assistant in turn.  How each state was reached is stored in
four bytes a row.  They and the texts go to the task's scratch space when a conversation is
large, so one of any length fits; the way back through them gives the edits.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lendscope.llm.storage import small_batches

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: States: nothing yet, after system, after user, after assistant.  Where a further turn leads:
NEXT = (2, 2, 3, 2)
ENDS = (0, 2, 1, 0)
#: A state that costs this much more than the cheapest can't win any more: two insertions reach a good end.
LEAD = 2 * INSERT_COST
#: Held in memory of one conversation before it goes to disk.
HELD_BYTES = 8_000_000
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
SPACE = " \t\n\x0b\x0c\r"

#: Per state the cost above the cheapest and the place of its edits in ASCII order; None can't win.
States = tuple[tuple[int, int] | None, ...]
SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def kept_state(state: int, initial: str) -> int | None:
    """The state after a turn of this role, if the role fits."""
    if initial == "s":
        return 1 if state == 0 else None
    return NEXT[state] if initial == ("a" if state == 2 else "u") else None


class Automaton:
    """Steps from row to row, each worked out once: there are few distinct ones."""

    def __init__(self) -> None:
        self.steps: dict[tuple, tuple[int, int, States]] = {}
        #: By step and state: the state before and the edits that lead here.
        self.back: list[list[tuple[int, str] | None]] = []

    def step(self, states: States, initial: str, fault: int) -> tuple[int, int, States]:
        """Number of the step, by how much the cheapest cost rises, and the states after the row."""
        key = (states, initial, fault)
        if key not in self.steps:
            self.steps[key] = self._new_step(*key)
        return self.steps[key]

    def _new_step(self, states: States, initial: str, fault: int) -> tuple[int, int, States]:
        best: list[tuple[int, int, str, int] | None] = [None] * 4

        def reach(state: int | None, cost: int, order: int, edits: str, before: int) -> None:
            if state is not None and (best[state] is None or (cost, order, edits, before) < best[state]):
                best[state] = (cost, order, edits, before)

        for before, known in enumerate(states):
            if known is None:
                continue
            cost, order = known
            reach(before, cost + DELETE_COST, order, DELETE, before)
            if fault in (BLANK, DUPLICATE):
                continue
            cost += TRUNCATED_COST * (fault == TRUNCATED)
            state = before
            for inserted in range(3):
                edits = INSERT * inserted
                reach(kept_state(state, initial), cost, order, edits + KEEP, before)
                reach(NEXT[state], cost + REROLE_COST, order, edits + REROLE, before)
                state, cost = NEXT[state], cost + INSERT_COST
        least = min(b[0] for b in best if b)
        alive = [b if b and b[0] - least <= LEAD else None for b in best]
        # No state's edits begin another's, so the first difference orders them for good.
        places = {b[1:3]: place for place, b in enumerate(sorted(filter(None, alive), key=lambda b: b[1:3]))}
        self.back.append([(b[3], b[2]) if b else None for b in alive])
        return len(self.back) - 1, least, tuple((b[0] - least, places[b[1:3]]) if b else None for b in alive)


class Conversation:
    """One conversation, added to row by row."""

    def __init__(self, automaton: Automaton) -> None:
        self.automaton = automaton
        self.states: States = ((0, 0), None, None, None)
        self.cost = self.gaps = self.illegal = 0
        self.faults = [0, 0, 0, 0]
        self.first = self.last = None
        self.initial: str | None = None
        self.steps, self.rows = SpooledTemporaryFile(HELD_BYTES), SpooledTemporaryFile(HELD_BYTES)

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.gaps += turn - self.last - 1 if self.last is not None else 0
            self.last = turn
        self.faults[fault] += 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        step, more, self.states = self.automaton.step(self.states, initial, fault)
        self.cost += more
        self.steps.write(step.to_bytes(4, "little"))
        for part in (role.encode(), text.encode()):
            self.rows.write(len(part).to_bytes(8, "little") + part)

    def audit(self) -> str:
        """The cheapest edits in order; of equally cheap ones the first in ASCII order."""
        ends = [(known[0] + INSERT_COST * ENDS[state], known[1], INSERT * ENDS[state], state) for state, known in enumerate(self.states) if known]
        more, _, edits, state = min(ends)
        self.cost += more
        done = [edits]
        end = self.steps.tell()
        while end:
            start = max(0, end - 4 * 65536)
            self.steps.seek(start)
            steps = array("I", self.steps.read(end - start))
            for step in reversed(steps):
                state, edits = self.automaton.back[step][state]
                done.append(edits)
            end = start
        return "".join(reversed(done))

    def repaired(self, audit: str) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of every turn that the repaired conversation has."""
        self.rows.seek(0)
        part = lambda: self.rows.read(int.from_bytes(self.rows.read(8), "little")).decode()
        state = 0
        for edit in audit:
            role, text = ("", "") if edit == INSERT else (part(), part())
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = "assistant" if state == 2 else "user"
            state = kept_state(state, role[:1])
            yield edit, role, text

    def close(self) -> None:
        self.steps.close()
        self.rows.close()


def _streamed(turns: DataFrame, conversations: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Rows with their fault, dealt by conversation and in order."""
    text, trimmed = F.coalesce(F.col(text_col), F.lit("")), F.rtrim(F.col("body"), F.lit(SPACE))
    rows = turns.select(F.col(conv_col).alias("conv"), F.lit(1).alias("real"), F.col(turn_col).cast("long").alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), text.alias("body"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_col).alias("conv"), F.lit(0).alias("real"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("body")).distinct())
    rows = rows.repartition("conv").withColumn("digest", F.md5("body"))
    # The rows are already dealt by conversation, so this moves none.
    seen = F.row_number().over(Window.partitionBy("conv", "real", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(trimmed == "", BLANK).when(F.col("seen"), DUPLICATE).when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    ordered = rows.withColumn("seen", seen).sortWithinPartitions("conv", "real", F.asc_nulls_first("turn"), "role", "digest")
    return ordered.select("conv", "real", "turn", "role", "body", fault.alias("fault"))


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Conversation]]:
    automaton, current, held = Automaton(), None, None
    for batch in batches:
        for conv, real, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if held is None or conv != current:
                if held is not None:
                    yield current, held
                    held.close()
                current, held = conv, Conversation(automaton)
            if real:
                held.add(*row)
    if held is not None:
        yield current, held
        held.close()


def _repaired(rows: DataFrame, conv_col: str, columns: str, answer: Callable[[object, Conversation], Iterator[tuple]]) -> DataFrame:
    """Rows that ``answer`` gives for each conversation, sent on in batches of bounded size."""
    out = T.StructType([T.StructField(conv_col, rows.schema["conv"].dataType), *T.StructType.fromDDL(columns)])
    schema = to_arrow_schema(out)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for row in (row for conv, turns in _each(batches) for row in answer(conv, turns)):
            held.append(row)
            size += 100 + len(row[-1]) + len(row[-2])
            if size > HELD_BYTES:
                yield sent(held)
                held, size = [], 0
        if held:
            yield sent(held)

    def sent(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema.names)

    return rows.mapInArrow(stream, out)


def repair_summary(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    Rows are taken by turn (null first, equal turns by role and text).  The first fault of a row
    counts: blank, duplicate (role and text came before) or truncated (doesn't end in . ! or ?).
    ``audit`` has one letter per edit: K keeps a row, R gives it the role that fits, D deletes it
    and I inserts an empty turn.  Blank and duplicate rows are always deleted.

    Returns per conversation its id, gaps (turn numbers that are missing), blank, duplicate,
    truncated, illegal (neighbours whose roles can't follow each other), cost, audit, and
    repaired_sha256 of the mended turns as role:text lines.  Null roles and texts count as empty.
    Ids in ``conversations`` without any turn get a row of zeros; a null id is one conversation.
    An empty table gives no rows.
    """

    def summed(conv: object, held: Conversation) -> Iterator[tuple]:
        audit, digest = held.audit(), hashlib.sha256()
        for i, (_, role, text) in enumerate(held.repaired(audit)):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield conv, held.gaps, *held.faults[1:], held.illegal, held.cost, audit, digest.hexdigest()

    return _repaired(_streamed(turns, conversations, conv_col, turn_col, role_col, text_col), conv_col, SUMMARY, summed)


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The mended conversations of :func:`repair_summary`: id, position from 0, edit, role and text."""

    def mended(conv: object, held: Conversation) -> Iterator[tuple]:
        for i, row in enumerate(held.repaired(held.audit())):
            yield conv, i, *row

    return _repaired(_streamed(turns, None, conv_col, turn_col, role_col, text_col), conv_col, "position long, edit string, role string, text string", mended)
