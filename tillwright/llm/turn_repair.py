"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then pairs of a user's and an
assistant's turn. Every turn is kept, given another role or deleted, and missing turns are
inserted. What the rest of a conversation costs depends only on where the repair stands: at the
start, or after a turn of the system, the user or the assistant. Less their least entry, the four
costs form one of a few vectors. Tables say for each vector and each block of turns which vector
stands before the block. So costs run backward through a conversation by one lookup per block,
and a forward pass expands the blocks and takes the first of the equally cheap edits at each turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright.llm.ordering import in_order
from tillwright.session import materialize

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: Turns in a block of the lookup tables.
BLOCK = 4
#: Turns that one task puts together before a conversation is joined from such stretches.
STRETCH = 4096

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that a new turn takes after each state, and the state that follows.
_FOLLOWS = (_USER, _USER, _ASSISTANT, _USER)
_ROLE_NAMES = {_USER: "user", _ASSISTANT: "assistant"}

#: A turn as one letter: its role's initial, or o for other roles; in upper case if it is truncated,
#: and x if it must go.
TURNS = "suaoSUAOx"
_ROLES = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}


def _kept(state: int, turn: str) -> int | None:
    """The state after keeping a turn with its role, if that is allowed."""
    role = _ROLES.get(turn.lower())
    return role if role == _FOLLOWS[state] or (role == _SYSTEM and state == _START) else None


def _with_inserts(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs if turns may first be inserted; two in a row lead back to the same state."""
    for _ in range(2):
        costs = tuple(min(c, INSERT + costs[_FOLLOWS[state]]) for state, c in enumerate(costs))
    return costs


def _edits(after: tuple[int, ...], state: int, turn: str) -> Iterator[tuple[int, str, int]]:
    """``(cost to the end, edit, next state)`` of every way to deal with a turn, by edit."""
    yield DELETE + after[state], "D", state
    if turn != "x":
        cost = TRUNCATED if turn.isupper() else 0
        if (kept := _kept(state, turn)) is not None:
            yield cost + after[kept], "K", kept
        yield cost + REROLE + after[_FOLLOWS[state]], "R", _FOLLOWS[state]


@cache
def _before(after: tuple[int, ...], turn: str) -> tuple[int, ...]:
    """What a turn and all after it cost from each state."""
    return _with_inserts(tuple(min(_edits(after, state, turn))[0] for state in range(4)))


AT_END = _with_inserts((0, 4 * INSERT, 4 * INSERT, 0))


def _less_least(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


@cache
def block_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All vectors of costs, and for each vector and block, as a number with :data:`TURNS` as digits,
    the vector before the block and what that adds to the least cost."""
    vectors = [_less_least(AT_END)]
    for vector in vectors:
        vectors += dict.fromkeys(v for t in TURNS if (v := _less_least(_before(vector, t))) not in vectors)
    place = {v: k for k, v in enumerate(vectors)}
    steps = [[_before(v, t) for t in TURNS] for v in vectors]
    one = np.array([[place[_less_least(c)] for c in row] for row in steps])
    added = np.array([[min(c) for c in row] for row in steps])
    blocks, sums = one, added
    for _ in range(BLOCK - 1):
        # The new first turn of a block comes last on the way backward.
        blocks, sums = (
            np.concatenate([one[blocks, t] for t in range(len(TURNS))], axis=1),
            np.concatenate([sums + added[blocks, t] for t in range(len(TURNS))], axis=1),
        )
    return vectors, blocks, sums


@cache
def _traced(after: tuple[int, ...], state: int, turns: str) -> tuple[str, int]:
    """The cheapest edits of a few turns and the state they end in; of equally cheap ones the first
    in the order of their letters."""
    costs = [after]
    for turn in reversed(turns):
        costs.append(_before(costs[-1], turn))
    costs.reverse()
    audit = ""
    for at, turn in enumerate(turns):
        while True:
            ways = [*_edits(costs[at + 1], state, turn), (INSERT + costs[at][_FOLLOWS[state]], "I", _FOLLOWS[state])]
            _, edit, state = min(w for w in ways if w[0] == costs[at][state])
            audit += edit
            if edit != "I":
                break
    return audit, state


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost to repair a conversation, given as letters of :data:`TURNS`, and its edits:
    K keep, R give another role, D delete, I insert."""
    vectors, blocks, sums = block_tables()
    whole = len(turns) // BLOCK * BLOCK
    costs = AT_END
    for turn in reversed(turns[whole:]):
        costs = _before(costs, turn)
    vector, total = vectors.index(_less_least(costs)), min(costs)
    digits = np.frombuffer(turns[:whole].translate(_DIGITS).encode(), np.uint8).reshape(-1, BLOCK).astype(np.int64)
    numbers = digits @ len(TURNS) ** np.arange(BLOCK - 1, -1, -1)
    after = np.empty(len(numbers), np.int16)
    for k in range(len(numbers) - 1, -1, -1):
        after[k] = vector
        total += int(sums[vector, numbers[k]])
        vector = int(blocks[vector, numbers[k]])
    total += vectors[vector][_START] if len(numbers) else costs[_START] - min(costs)
    parts, state = [], _START
    for k, v in enumerate(after):
        part, state = _traced(vectors[v], state, turns[k * BLOCK : (k + 1) * BLOCK])
        parts.append(part)
    part, state = _traced(AT_END, state, turns[whole:])
    return total, "".join(parts) + part + "I" * (AT_END[state] // INSERT)


_DIGITS = {ord(t): k for k, t in enumerate(TURNS)}


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [cheapest_edits(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())],
            ["first_row", "turns", "cost", "audit"],
        )


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that repaired conversations have, in order, with the row each comes from."""
    names = ["first_row", "step", "row_no", "new_role"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        rows: list[tuple] = []
        for first_row, turns, _, audit in zip(*(c.to_pylist() for c in batch.columns)):
            at, state = 0, _START
            for step, edit in enumerate(audit):
                if edit != "D":
                    state = _kept(state, turns[at]) if edit == "K" else _FOLLOWS[state]
                    rows.append((first_row, step, None if edit == "I" else first_row + at, None if edit == "K" else _ROLE_NAMES[state]))
                at += edit != "I"
                if len(rows) == 1 << 16:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _last_visible(text: Column) -> Column:
    """The last character other than space and 0x09-0x0D; empty if there is none."""
    return F.right(F.rtrim(text, F.lit(" \t\n\v\f\r")), F.lit(1))


def repair_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of every conversation in ``turns(conv_id, turn, role, text)``.

    The first result has a row per ``conv_id``: ``gaps`` (missing turn numbers between the least and
    the greatest), ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours, the ``cost`` and
    the ``audit``, a letter per edit. The second has the repaired turns ``(conv_id, step, role, text)``.

    Turns are taken by number, missing numbers first, then by role and text. A turn's first fault
    counts: blank (no visible character), duplicate (role and text occur earlier), truncated (its last
    visible character is not ``.``, ``!`` or ``?``). Null roles and texts count as one space, so such a
    text is blank and such a role must change. Blank and duplicate turns are deleted. Other columns
    are not read. A conversation of any length is put together from bounded stretches, as one letter per turn.
    """
    space = F.lit(" ")
    given = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    last = _last_visible(F.col("text"))
    rows = materialize(in_order(given, order).withColumn("last", last), "turns_in_order")
    # Joined by row number, so a message repeated very often costs no task more than others.
    first = rows.where("last <> ''").groupBy("conv_id", "role", "text").agg(F.min("row_no").alias("row_no")).select("row_no", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    marked = rows.join(first, "row_no", "left").select("conv_id", "turn", "row_no", fault.alias("fault"), letter.alias("role"))
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("role")).otherwise(F.col("role"))

    def joined(part: str, order: str) -> Column:
        pairs = F.array_sort(F.collect_list(F.struct(order, part)))
        return F.array_join(F.transform(pairs, lambda p: p[part]), "")

    def number(fault: str) -> Column:
        return F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault)

    stretches = marked.withColumn("code", code).groupBy("conv_id", F.expr(f"row_no div {STRETCH}").alias("stretch")).agg(
        F.min("row_no").alias("first_row"), joined("code", "row_no").alias("turns"), joined("role", "row_no").alias("roles"),
        *map(number, ("blank", "duplicate", "truncated")),
    )
    numbers = marked.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    # A letter that stands for two neighbours in order is left out of each count of bad ones.
    neighbours = F.length("roles") - 1 - F.regexp_count("roles", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    conversations = materialize(
        stretches.groupBy("conv_id").agg(
            F.min("first_row").alias("first_row"), joined("turns", "first_row").alias("turns"), joined("roles", "first_row").alias("roles"),
            *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        ).withColumn("illegal", neighbours.cast("long")).drop("roles"),
        "conversations",
    )
    repairs = materialize(
        conversations.select("first_row", "turns").mapInArrow(_repaired, "first_row long, turns string, cost long, audit string"), "repairs"
    )
    summary = conversations.join(numbers.withColumnRenamed("conv_id", "_conv_id"), F.col("conv_id").eqNullSafe(F.col("_conv_id"))).join(repairs.drop("turns"), "first_row").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    steps = repairs.mapInArrow(_steps, "first_row long, step long, row_no long, new_role string")
    repaired = steps.join(conversations.select("first_row", "conv_id"), "first_row").join(rows.select("row_no", "role", "text"), "row_no", "left").select(
        "conv_id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return summary, repaired


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "repaired_sha256"]
    current, digest = None, None
    for batch in batches:
        done: list[tuple] = []
        for conv_id, role, text in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
            if digest is None or conv_id != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], batch.schema.field(0).type), pa.array([h for _, h in done])], names)
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([digest.hexdigest()])], names)


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)``: SHA-256 of each conversation's ``role:text`` lines, read in
    order of ``step`` without holding them."""
    schema = T.StructType([turns.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    dealt = turns.select("conv_id", "step", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return dealt.mapInArrow(_hashed, schema)
