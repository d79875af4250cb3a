"""Cheapest repair of chat turns into an optional system turn and pairs of user and assistant turns.

All turns of a conversation go to one partition. A first pass reads them from last
to first and carries only the cheapest cost from each of four states; what to do
next from each state is four letters per turn, which travel with it. Spark sorts the
partition again, spilling where it must, and a second pass follows those letters
from the first turn on. So the length of a conversation costs disk, not memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What each edit costs, and an undeleted truncated turn besides.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
KEEP_LETTER, DELETE_LETTER, INSERT_LETTER, REROLE_LETTER = "K", "D", "I", "R"

#: States: nothing yet, after system, after user, after assistant. Each has its next state by initial, and one missing role.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_MISSING = ("user", "user", "assistant", "user")
_AFTER_MISSING = (2, 2, 3, 2)
#: Cost of the end from each state: turns still to be inserted.
_END = (0, 2 * INSERT, INSERT, 0)

_SPACE = " \t\n\x0b\x0c\r"
_ENDINGS = (".", "!", "?")


def fault_of(text: Column, copy: Column) -> Column:
    """The first fault of a turn: blank, duplicate (``copy`` above 1) or truncated; null if it has none."""
    ending = F.rtrim(text, F.lit(_SPACE))
    return (F.when(ending == "", "blank").when(copy > 1, "duplicate")
            .when(~F.substring(ending, -1, 1).isin(*_ENDINGS), "truncated"))


@lru_cache(maxsize=None)
def _before(costs: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], str]:
    """Costs from each state before a turn, less their minimum, and the first edit there; ties go to the smaller letter."""
    best = []
    for state in range(4):
        options = [(DELETE + costs[state], DELETE_LETTER)]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault else 0
            options.append((REROLE + extra + costs[_AFTER_MISSING[state]], REROLE_LETTER))
            if initial in _NEXT[state]:
                options.append((extra + costs[_NEXT[state][initial]], KEEP_LETTER))
        best.append(min(options))
    for _ in range(2):
        best = [min(own, (INSERT + best[_AFTER_MISSING[state]][0], INSERT_LETTER)) for state, own in enumerate(best)]
    least = min(cost for cost, _ in best)
    return tuple(cost - least for cost, _ in best), "".join(letter for _, letter in best)


def _plan_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the letters of each turn; turns come from last to first."""
    current: object = batches  # no conversation's id
    costs = _END
    for batch in batches:
        letters = []
        for conversation, role, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "fault"))):
            if conversation != current:
                current, costs = conversation, _END
            costs, choice = _before(costs, (role or "")[:1], fault)
            letters.append(choice)
        yield batch.append_column("letters", pa.array(letters, pa.string()))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the letters; turns come from first to last."""
    current, state, position, started = None, 0, 0, False

    def missing(conversation: object) -> tuple:
        nonlocal state, position
        row = (conversation, position, None, _MISSING[state], INSERT_LETTER, None, None)
        state, position = _AFTER_MISSING[state], position + 1
        return row

    def result(rows: list[tuple], text: pa.Array) -> pa.RecordBatch:
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], kind), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.string()),
             text, pa.array(columns[4], pa.string()), pa.array(columns[5], pa.string()), pa.array([r[6] for r in rows], pa.string())],
            names=["conv_id", "position", "turn", "role", "text", "edit", "fault", "old_role"])

    kind = None
    for batch in batches:
        kind, rows, source = batch["conv_id"].type, [], []
        for i, (conversation, turn, role, fault, letters) in enumerate(zip(*(
                batch[c].to_pylist() for c in ("conv_id", "turn", "role", "fault", "letters")))):
            if not started or conversation != current:
                while started and _END[state]:
                    rows.append(missing(current))
                    source.append(None)
                current, state, position, started = conversation, 0, 0, True
            while letters[state] == INSERT_LETTER:
                rows.append(missing(conversation))
                source.append(None)
            edit, new_role = letters[state], role
            if edit == REROLE_LETTER:
                new_role, state = _MISSING[state], _AFTER_MISSING[state]
            elif edit == KEEP_LETTER:
                state = _NEXT[state][role[:1]]
            rows.append((conversation, position, turn, new_role, edit, fault, role))
            source.append(i)
            position += 1
        if rows:
            yield result(rows, batch["text"].take(pa.array(source, pa.int64())).fill_null(""))
    if started and _END[state]:
        rows = []
        while _END[state]:
            rows.append(missing(current))
        yield result(rows, pa.array([""] * len(rows), pa.string()))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Return the turns of each conversation with the cheapest edits that mend its structure.

    ``turns`` needs conv_id, turn (a number), role and text; other columns are ignored. A
    conversation's turns are read by number, nulls first, then role and text. Null roles
    and texts count as one space, and turns without conv_id as one conversation.
    A turn's first fault is ``blank`` (white space only), ``duplicate`` (role and
    text stood earlier in the conversation) or ``truncated`` (no final ``.``, ``!`` or ``?``).

    Returned are conv_id, position (from 0), turn, role, text, edit, fault and
    old_role. edit is ``K`` for kept, ``R`` for a new role, ``I`` for an inserted
    turn (empty text, no number) and ``D`` for one to leave out; blank and duplicate turns
    always are. Of equally cheap edits, those whose letters sort first are taken.
    The rows of a conversation follow each other in one partition, in order.
    """
    known = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = known.repartition("conv_id").withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault_of(F.col("text"), F.col("copy")))
    order = ("turn", "role", "text", "copy")
    kind = turns.schema["conv_id"].dataType.simpleString()
    fields = f"conv_id {kind}, turn bigint, role string, text string, copy int, fault string"
    planned = rows.sortWithinPartitions("conv_id", *[F.desc_nulls_last(c) for c in order]).mapInArrow(_plan_edits, f"{fields}, letters string")
    return planned.sortWithinPartitions("conv_id", *[F.asc_nulls_first(c) for c in order]).mapInArrow(
        _edited, f"conv_id {kind}, position bigint, turn bigint, role string, text string, edit string, fault string, old_role string")


class _Report:
    """Counts over one conversation's turns, taken one by one."""

    def __init__(self, conversation: object):
        self.conversation, self.edits, self.digest, self.lines = conversation, [], sha256(), 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.distinct = 0
        self.first = self.last = self.initial = None

    def add(self, turn: int | None, role: str, text: str, edit: str, fault: str | None, old_role: str | None) -> None:
        self.edits.append(edit)
        self.cost += {KEEP_LETTER: 0, REROLE_LETTER: REROLE, INSERT_LETTER: INSERT, DELETE_LETTER: DELETE}[edit]
        if edit != DELETE_LETTER:
            self.cost += TRUNCATED if fault else 0
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1
        if edit == INSERT_LETTER:
            return
        if fault:
            self.faults[fault] += 1
        if self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = old_role[:1]
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


_REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report, kind = None, None

    def result(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done))
        types = [kind, *[pa.int64()] * len(_REPORT), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", *_REPORT, "audit", "repaired_sha256"])

    for batch in batches:
        kind, done = batch["conv_id"].type, []
        for conversation, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "edit", "fault", "old_role"))):
            if report is None or report.conversation != conversation:
                if report:
                    done.append(report.row())
                report = _Report(conversation)
            report.add(*turn)
        if done:
            yield result(done)
    if report:
        yield result([report.row()])


def conversation_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation on what ``repair_conversations`` finds and does.

    gaps are missing turn numbers; blank, duplicate and truncated count first faults;
    illegal counts neighbouring turns whose roles don't follow each other; cost
    is that of all edits, audit their letters in order, and repaired_sha256 the
    digest of the repaired ``role:text`` lines.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in _REPORT)
    return repair_conversations(turns).mapInArrow(_reports, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")
