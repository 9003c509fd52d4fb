"""Repair the structure of conversations at the lowest cost.

A sound conversation is empty or has a system message at most, then user and assistant in turn, ending
with the assistant. Messages are kept (free), given the role of user or assistant (2) or deleted (3), and
empty ones of either role are inserted (2). Blank and repeated messages must go; a truncated one that stays
costs 1. Roles count by their first letter.

The least cost from every message to the end depends on the part of the pattern that was reached before it,
so it is a short vector of costs, and only a few such vectors differ by more than a constant. What a block
of ``BLOCK`` messages does to each of them is looked up in a table that is computed once. To list the edits,
blocks are expanded one by one; among the cheapest repairs the first in ASCII order of its edits is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.llm.arrow_words import worker_cache
from keyflux.plans.common import write_and_read
from keyflux.session import ship_package

BLOCK = 4
SPACE = " \t\n\x0b\x0c\r"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWING = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)  # where a user or assistant message leads that fits
ROLE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
AT_END = (0, 4, 2, 0)  # costs of completing the pattern by inserted messages
# A message as a symbol: 2 * the place of its role's first letter here, 1 more if truncated; DELETE if it must go.
LETTERS, DELETE, SYMBOLS = "sua", 8, 9
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def kept_state(state: int, symbol: int) -> int | None:
    """Where a message leads that keeps its role, or None if it does not fit."""
    after = (AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, None)[symbol // 2]
    return after if after == FOLLOWING[state] or (state, after) == (START, AFTER_SYSTEM) else None


def before(symbol: int, costs: tuple) -> tuple:
    """The costs in front of a message from those behind it."""
    out = [3 + c for c in costs]
    if symbol != DELETE:
        for state, following in enumerate(FOLLOWING):
            out[state] = min(out[state], 2 + symbol % 2 + costs[following])
            if (kept := kept_state(state, symbol)) is not None:
                out[state] = min(out[state], symbol % 2 + costs[kept])
    for _ in FOLLOWING:  # insertions, one after another
        out = [min(c, 2 + out[following]) for c, following in zip(out, FOLLOWING)]
    return tuple(out)


def tables() -> tuple[list[tuple], list[list[tuple]], list[list[int]], list[list[int]]]:
    """The cost vectors less their minimum; per vector and symbol the vector before it and what the minimum
    gains; and both again, as two tables, per vector and block of symbols."""
    if "tables" in (known := worker_cache("conversation_repair")):
        return known["tables"]
    vectors, steps = {AT_END: 0}, []
    for costs in vectors_seen(vectors):
        steps.append([])
        for symbol in range(SYMBOLS):
            new = before(symbol, costs)
            gain = min(new)
            steps[-1].append((vectors.setdefault(tuple(c - gain for c in new), len(vectors)), gain))
    to, gain = (np.array([[s[k] for s in row] for row in steps]) for k in (0, 1))
    block_to, block_gain = to, gain
    for _ in range(BLOCK - 1):  # one more symbol in front
        block_gain = (block_gain[:, None, :] + gain[block_to].transpose(0, 2, 1)).reshape(len(to), -1)
        block_to = to[block_to].transpose(0, 2, 1).reshape(len(to), -1)
    known["tables"] = list(vectors), steps, block_to.tolist(), block_gain.tolist()
    return known["tables"]


def vectors_seen(vectors: dict) -> Iterator[tuple]:
    """The keys of a dict that grows meanwhile, in order."""
    at = 0
    while at < len(vectors):
        yield list(vectors)[at]
        at += 1


def cheapest_repair(symbols: bytes) -> tuple[int, str]:
    """The least cost of a repair and its edits: K(eep), R(ole), D(elete), I(nsert)."""
    vectors, steps, block_to, block_gain = tables()
    head = len(symbols) % BLOCK
    behind, cost = [0], 0  # the vector behind each block, last block first
    for at in range(len(symbols) - BLOCK, head - 1, -BLOCK):
        block = 0
        for symbol in symbols[at:at + BLOCK]:
            block = block * SYMBOLS + symbol
        cost += block_gain[behind[-1]][block]
        behind.append(block_to[behind[-1]][block])
    edits, state = [], START
    for start, end in [(0, head), *((at, at + BLOCK) for at in range(head, len(symbols), BLOCK))]:
        part = symbols[start:end]
        costs, gains = [behind.pop()], []
        for symbol in reversed(part):
            vector, gain = steps[costs[-1]][symbol]
            costs.append(vector)
            gains.append(gain)
        if end == head:
            cost += sum(gains) + vectors[costs[-1]][START]
        for symbol in part:
            here, after, gain = vectors[costs.pop()], vectors[costs[-1]], gains.pop()
            while True:
                left = here[state] + gain
                if 3 + after[state] == left:
                    edits.append("D")
                    break
                if 2 + here[FOLLOWING[state]] == here[state]:
                    edits.append("I")
                    state = FOLLOWING[state]
                    continue
                kept = kept_state(state, symbol)
                keep = kept is not None and symbol % 2 + after[kept] == left
                edits.append("K" if keep else "R")
                state = kept if keep else FOLLOWING[state]
                break
    while AT_END[state]:
        edits.append("I")
        state = FOLLOWING[state]
    return cost, "".join(edits)


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its messages in order; holds one byte a message."""
    none, known = object(), {}
    current, out = none, []

    def finish() -> None:
        text = bytes(symbols)
        if text not in known:
            if len(known) >= 100_000:  # short conversations are often alike
                known.clear()
            known[text] = cheapest_repair(text)
        cost, audit = known[text]
        gaps = last - first + 1 - distinct if distinct else 0
        out.append((current, gaps, *faults, illegal, cost, audit))

    schema = None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field(0), *(pa.field(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                                      pa.field("audit", pa.string())])
        for conv, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns[:4])):
            if current is none or conv != current:
                if current is not none:
                    finish()
                current, symbols, faults, illegal, distinct, first, last, previous = conv, bytearray(), [0, 0, 0], 0, 0, None, None, None
            if fault is None:  # names the conversation only
                continue
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            if previous is not None and previous + initial not in ("su", "ua", "au"):
                illegal += 1
            previous = initial
            if fault:
                faults[fault - 1] += 1
            place = LETTERS.find(initial) if initial else 3
            symbols.append(DELETE if fault in (1, 2) else 2 * (place if place >= 0 else 3) + (fault == 3))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
            out.clear()
    if current is not none:
        finish()
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired messages; each conversation's edits come before its messages."""
    conv, edits, at, state, place, out = None, "", 0, START, 0, []

    def add(role: str, text: str) -> None:
        nonlocal place
        out.append((conv, place, role, text))
        place += 1

    def insert() -> None:
        nonlocal at, state
        while edits[at:at + 1] == "I":
            state, at = FOLLOWING[state], at + 1
            add(ROLE[state], "")

    for batch in batches:
        for own, audit, role, text in zip(*(c.to_pylist() for c in batch.columns[:4])):
            if audit is not None:
                insert()
                conv, edits, at, state, place = own, audit, 0, START, 0
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit == "K":
                state = AFTER_SYSTEM if role[0] == "s" else FOLLOWING[state]
                add(role, text)
            elif edit == "R":
                state = FOLLOWING[state]
                add(ROLE[state], text)
        if out:
            yield _rows(out, batch.schema.field(0).type)
            out.clear()
    insert()
    if out:
        yield _rows(out, batch.schema.field(0).type)


def _rows(out: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (id_type, pa.int64(), pa.string(), pa.string()))],
                                      ["conv_id", "place", "role", "text"])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, conv = None, None
    for batch in batches:
        done = []
        for own, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                digest, conv = hashlib.sha256(), own
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (batch.schema.field(0).type, pa.string()))], ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv], batch.schema.field(0).type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def repair(messages: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """What is wrong with every conversation, and the repaired conversations.

    ``messages`` has conv_id, turn, role and text; further columns are left aside. ``conversations`` (conv_id) names
    conversations that must be reported even if no message of theirs is left. Messages go by turn, null first; equal
    turns by role and the start of the text. Null roles and texts count as empty.

    The report has one row per conversation: gaps in its turns, blank messages, duplicates of earlier ones, truncated
    ones (no ``.``, ``!`` or ``?`` at the end) by each message's first fault, neighbours that must not follow each
    other (illegal), the cost, and the edits (audit). The repaired messages (conv_id, place, role, text) come in order,
    each conversation whole within a partition. Tasks stream them, so a conversation of any length needs little memory.
    """
    ship_package(messages.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    last = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                           F.left(text, F.lit(64)).alias("head"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("same"), last.alias("last"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "head", "same"]
    id_type = messages.schema["conv_id"].dataType.simpleString()

    flags = rows.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "role", "head", "same", "last")
    if conversations is not None:
        flags = flags.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    nth = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy("turn"))
    fault = (F.when(F.col("last").isNull(), F.lit(None)).when(F.col("last") == "", 1).when(nth > 1, 2)
             .when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0))
    # One exchange: it also serves the window.
    flags = flags.repartition("conv_id").withColumns({"fault": fault, "nth": nth}).sortWithinPartitions(*order, "nth").select("conv_id", "turn", "initial", "fault")
    report = write_and_read(flags.mapInArrow(_reports, f"conv_id {id_type}, {REPORT}"), "conversation_reports")

    edits = report.select("conv_id", "audit", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("role", "text", "turn", "head", "same")))
    work = edits.unionByName(rows.drop("last"), allowMissingColumns=True).repartition("conv_id")
    work = work.sortWithinPartitions("conv_id", F.col("audit").isNull(), *order[1:]).select("conv_id", "audit", "role", "text")
    return report, work.mapInArrow(_apply, f"conv_id {id_type}, place long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, from repaired messages in the order that ``repair`` gives."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"conv_id {id_type}, sha256 string")
