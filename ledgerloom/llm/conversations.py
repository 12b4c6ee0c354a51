"""Repair of conversations that lost, repeated or mislabelled messages.

A sound conversation is empty, or an optional system message followed by pairs of a user's and
an assistant's message. Messages are kept, given another role, deleted or inserted at the
least total cost. What may come next depends on four states only, so a stretch of messages
is described by the cost from each state to each other one.

The edits are found by divide and conquer: cost vectors from the front and from the back meet
in the middle, which tells in which state the best repair crosses it; both halves are then
solved alone. So the memory is a few bytes per message, not a table of all of them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.support import map_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: States: nothing yet, after the system message, after a user's, after an assistant's. For
#: each the role that an inserted or relabelled message takes, and what may be kept.
ROLES = ("user", "user", "assistant", "user")
KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
FOLLOWING = (2, 2, 3, 2)

#: What ends a conversation in each state: cost and edits.
ENDINGS = ((0, ""), (2 * INSERT_COST, INSERT * 2), (INSERT_COST, INSERT), (0, ""))

NEVER = 1 << 60

#: Messages as one character each: the role's initial where the message is sound (``x`` for
#: other roles), in upper case where it is truncated, and ``GONE`` where it has to be deleted.
GONE = "-"


@lru_cache(maxsize=None)
def _step(message: str) -> tuple[tuple[tuple[int, str], ...], ...]:
    """Cost and edits for one message, from each state to each other one. Insertions come
    before the message; of equal costs the first edits in the alphabet count."""
    table = [[(NEVER, "")] * 4 for _ in range(4)]
    for before in range(4):
        state, cost, edits = before, 0, ""
        for _ in range(3):
            options = [(state, DELETE_COST, DELETE)]
            if message != GONE:
                extra = TRUNCATED_COST * message.isupper()
                options.append((FOLLOWING[state], REROLE_COST + extra, REROLE))
                if message.lower() in KEPT[state]:
                    options.append((KEPT[state][message.lower()], extra, KEEP))
            for after, price, edit in options:
                table[before][after] = min(table[before][after], (cost + price, edits + edit))
            state, cost, edits = FOLLOWING[state], cost + INSERT_COST, edits + INSERT
    return tuple(map(tuple, table))


def _forward(messages: str, start: int) -> list[int]:
    """The least cost from state ``start`` before the messages to each state after them."""
    costs = [0 if state == start else NEVER for state in range(4)]
    for message in messages:
        table = _step(message)
        costs = [min(costs[s] + table[s][t][0] for s in range(4)) for t in range(4)]
    return costs


def _backward(messages: str, end: int) -> list[int]:
    """The least cost from each state before the messages to state ``end`` after them."""
    costs = [0 if state == end else NEVER for state in range(4)]
    for message in reversed(messages):
        costs = [min(to[0] + costs[t] for t, to in enumerate(row)) for row in _step(message)]
    return costs


def _edits(messages: str, wanted: set[tuple[int, int]]) -> dict[tuple[int, int], str]:
    """The first in the alphabet of the cheapest edits between the ``wanted`` pairs of states.

    Where several states in the middle allow the least cost, the edits of the front half
    decide: they handle the same messages and end with one, so none continues another."""
    if len(messages) == 1:
        return {(s, t): _step(messages)[s][t][1] for s, t in wanted}
    middle = len(messages) // 2
    front, back = messages[:middle], messages[middle:]
    forward = {s: _forward(front, s) for s in {s for s, _ in wanted}}
    backward = {t: _backward(back, t) for t in {t for _, t in wanted}}
    crossings = {}
    for s, t in wanted:
        costs = [x + y for x, y in zip(forward[s], backward[t])]
        crossings[s, t] = [state for state in range(4) if costs[state] == min(costs)]
    first = _edits(front, {(s, state) for (s, _), states in crossings.items() for state in states})
    chosen = {(s, t): min(states, key=lambda state: first[s, state]) for (s, t), states in crossings.items()}
    second = _edits(back, {(state, t) for (_, t), state in chosen.items()})
    return {(s, t): first[s, state] + second[state, t] for (s, t), state in chosen.items()}


@lru_cache(maxsize=10_000)
def _short_repair(messages: str) -> tuple[int, str]:
    return _repair(messages)


def _repair(messages: str) -> tuple[int, str]:
    if not messages:
        return 0, ""
    costs = [cost + ending for cost, (ending, _) in zip(_forward(messages, 0), ENDINGS)]
    ends = [state for state in range(4) if costs[state] == min(costs)]
    edits = _edits(messages, {(0, state) for state in ends})
    return min(costs), min(edits[0, state] + ENDINGS[state][1] for state in ends)


def repair(messages: str) -> tuple[int, str]:
    """The least cost of a repair and its edits, in order: K(eep), R(erole), D(elete) and
    I(nsert). Of several cheapest repairs the first in the alphabet counts."""
    return _short_repair(messages) if len(messages) <= 32 else _repair(messages)


def _ordered(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, by turn (null first), role and text."""
    return rows.repartition("conv").sortWithinPartitions("conv", *first, F.asc_nulls_first("turn"), "role", "text")


def _messages(rows: DataFrame, id_col: str) -> DataFrame:
    return rows.select(F.col(id_col).alias("conv"), F.col("turn").cast("long").alias("turn"),
                       F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most 4,096 rows and about 8 million characters."""
    found, size = [], 0
    for row in rows:
        found.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(found) >= 4096 or size >= 8_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
            found, size = [], 0
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def plan_repairs(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Find the faults and the cheapest repair of every conversation.

    ``rows`` are messages with an id, ``turn``, ``role`` and ``text``; other columns are
    ignored. They count in the order of turn (null first), role and text; a null role or text
    is empty. One row per conversation: ``gaps`` in its turns; messages that are ``blank``, a
    ``duplicate`` (role and text occurred before) or ``truncated`` (no full stop, exclamation
    or question mark at the end), each counted by its first fault; ``illegal`` neighbours,
    whose roles may not follow each other; the ``cost`` of the repair and its edits as ``audit``.

    Blank and duplicate messages are always deleted. The task of a conversation holds a
    digest of each different message, not their texts.
    """
    visible = r"[^\x20\x09-\x0D]"
    codes = _ordered(_messages(rows, id_col)).select(
        "conv", "turn", F.substring("role", 1, 1).alias("initial"),
        F.unhex(F.md5(F.concat_ws("\0", "role", "text"))).alias("digest"),
        (~F.col("text").rlike(visible)).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))

    def plans(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, group in itertools.groupby(_rows(batches), key=lambda row: row[0]):
            seen: set[bytes] = set()
            blank = duplicate = truncated = illegal = turns = 0
            first_turn = last_turn = last = None
            messages = []
            for _, turn, initial, digest, is_blank, is_truncated in group:
                if turn is not None and turn != last_turn:
                    first_turn = turn if first_turn is None else first_turn
                    last_turn, turns = turn, turns + 1
                illegal += last is not None and last + initial not in ("su", "ua", "au")
                last, known = initial, initial if initial in ("s", "u", "a") else "x"
                if is_blank or digest in seen:
                    blank, duplicate, known = blank + is_blank, duplicate + (not is_blank), GONE
                elif is_truncated:
                    truncated, known = truncated + 1, known.upper()
                seen.add(digest)
                messages.append(known)
            gaps = last_turn - first_turn + 1 - turns if turns else 0
            yield conv, gaps, blank, duplicate, truncated, illegal, *repair("".join(messages))

    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return _mapped(codes, plans, [(id_col, None), *[(name, pa.int64()) for name in names], ("audit", pa.string())])


def _mapped(df: DataFrame, work, columns: list[tuple[str, pa.DataType | None]]) -> DataFrame:
    """Apply a function of row tuples; a column without a type has that of the conversation."""
    spark_types = {pa.int64(): "long", pa.string(): "string"}
    kind = df.schema["conv"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        if (first := next(batches, None)) is not None:
            schema = pa.schema([(name, t or first.schema.field(0).type) for name, t in columns])
            yield from _batches(work(itertools.chain([first], batches)), schema)

    return map_batches(df, ", ".join(f"`{name}` {spark_types[t] if t else kind}" for name, t in columns), run)


def apply_repairs(rows: DataFrame, plans: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The messages of the repaired conversations: id, ``position`` from 0, ``role``, ``text``.

    ``plans`` has the ``audit`` of each conversation, see :func:`plan_repairs`. Inserted
    messages have an empty text. Every conversation comes in order and inside one partition,
    and a task reads it as a stream."""
    edits = plans.select(F.col(id_col).alias("conv"), F.lit(None).cast("long").alias("turn"),
                         F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("kind"))
    both = _ordered(edits.unionByName(_messages(rows, id_col).withColumn("kind", F.lit(1))), "kind")

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, group in itertools.groupby(_rows(batches), key=lambda row: row[0]):
            audit = next(group)[3]
            state = position = 0
            for edit in audit:
                role, text = (ROLES[state], "") if edit == INSERT else next(group)[2:4]
                if edit == DELETE:
                    continue
                if edit == KEEP:
                    state = KEPT[state][role[:1]]
                else:
                    role, state = ROLES[state], FOLLOWING[state]
                yield conv, position, role, text
                position += 1

    return _mapped(both, repaired, [(id_col, None), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
