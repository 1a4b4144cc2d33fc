"""Repairing the order of chat roles at least cost, and rendering the result.

A legal conversation is an optional system turn, then user and assistant in turn, ending with
the assistant. A turn may keep its role, take another, or join the turn before it; empty turns
may come before it. Dynamic programming over the legal orders finds the cheapest repair.

Conversations of any length are worked on in blocks of turns. A block is summed up by its least
cost from each role before it to each role after it. Those small tables give the role at every
border, and each block is then repaired by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.corpus import read_text_table, stored
from darkstore.operators.running import skew_safe_running_sum

#: What the last turn was: nothing yet, or one of the roles.
STATES = ("", "system", "user", "assistant")
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
FINAL = 3
#: Costs of a repair. A turn without a known role takes one at the cost of NAME.
MERGE, RELABEL, NAME, INSERT = 1.0, 2.0, 0.5, 2.5
#: Turns in a block.
BLOCK = 4096


def inserted(state: int, role: int) -> tuple[int, ...] | None:
    """The fewest empty turns that make ``role`` legal after ``state``; None if none do."""
    if role in NEXT[state]:
        return ()
    return next(((x,) for x in NEXT[state] if role in NEXT[x]), None)


def step_costs() -> np.ndarray:
    """Cost by the turn's own role (0: unknown), the state before it and the role it takes."""
    costs = np.full((4, 4, 4), np.inf)
    for own in range(4):
        for state in range(4):
            for role in range(1, 4):
                change = 0 if own == role else RELABEL if own else NAME
                empty = inserted(state, role)
                ways = [MERGE] * (state == role) + ([INSERT * len(empty)] if empty is not None else [])
                if ways:
                    costs[own, state, role] = change + min(ways)
    return costs


COSTS = step_costs()
#: Cost of ending after each state: a last user turn needs an empty answer.
ENDING = np.array([0, 2 * INSERT, INSERT, 0])


def block_costs(roles: list[int]) -> np.ndarray:
    """Least cost from each state before the turns to each state after them."""
    costs = np.where(np.eye(4, dtype=bool), 0, np.inf)
    for own in roles:
        costs = (costs[:, :, None] + COSTS[own]).min(axis=1)
    return costs


def border_states(blocks: list[np.ndarray]) -> tuple[list[int], float]:
    """The state before each block and after the last one on the cheapest way, and its cost."""
    costs = [np.array([0, np.inf, np.inf, np.inf])]
    for block in blocks:
        costs.append((costs[-1][:, None] + block).min(axis=0))
    states = [int((costs[-1] + ENDING).argmin())]
    total = float(costs[-1][states[0]] + ENDING[states[0]])
    for before, block in zip(reversed(costs[:-1]), reversed(blocks)):
        states.append(int((before + block[:, states[-1]]).argmin()))
    return states[::-1], total


def chosen_roles(roles: list[int], before: int, after: int) -> list[int]:
    """The role that each turn takes on the cheapest way between two states."""
    costs = [np.where(np.arange(4) == before, 0, np.inf)]
    for own in roles:
        costs.append((costs[-1][:, None] + COSTS[own]).min(axis=0))
    states = [after]
    for own, cost in zip(reversed(roles), reversed(costs[:-1])):
        states.append(int((cost + COSTS[own][:, states[-1]]).argmin()))
    return states[::-1][1:]


def render(turns: list[tuple[int, str]], before: int, after: int, last: bool) -> dict:
    """A block as text, with the number of merged, relabelled and inserted turns.

    A turn reads ``<|role|>``, its text and ``<|end|>``. The end of a turn is written by what
    follows, so that the blocks of a conversation can be joined as they are.
    """
    text, state = [], before
    counts = {"merged": 0, "relabelled": 0, "inserted": 0}

    def start(role: int, said: str) -> None:
        text.append(("\n<|end|>\n" if state else "") + f"<|{STATES[role]}|>\n{said}")

    for (own, said), role in zip(turns, chosen_roles([own for own, _ in turns], before, after)):
        counts["relabelled"] += own != role
        empty = inserted(state, role)
        if state == role and (empty is None or MERGE <= INSERT * len(empty)):
            text.append("\n" + said)
            counts["merged"] += 1
        else:
            for x in empty:
                start(x, "")
                state = x
                counts["inserted"] += 1
            start(role, said)
        state = role
    if last:
        while state not in (0, FINAL):
            role = NEXT[state][0]
            start(role, "")
            state = role
            counts["inserted"] += 1
        text.append("\n<|end|>\n" if state else "")
    return {"rendered": "".join(text)} | counts


def runs(batches: Iterator[pa.RecordBatch], *key: str) -> Iterator[tuple[tuple, list[dict]]]:
    """Rows of a sorted partition by key, each run by itself."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for value, run in groupby(rows, key=lambda row: tuple(row[k] for k in key)):
        yield value, list(run)


def own_role(role: str | None) -> int:
    """The state of a role's name; 0 if it isn't known."""
    name = (role or "").strip().lower()
    return STATES.index(name) if name in STATES else 0


def conversation_blocks(turns: DataFrame) -> DataFrame:
    """The turns with the block and part of their conversation that one task repairs.

    A block has BLOCK turn numbers. Where many turns share them, as in rows without conv_id,
    the block is cut into parts of BLOCK different turns.
    """
    key = ["conv_id", "block"]
    blocks = turns.select("conv_id", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(0)).alias("block"),
                          "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    crowded = stored(blocks.groupBy(*key).count().where(F.col("count") > 2 * BLOCK).select(*key), "crowded_blocks").alias("c")
    same = [F.col(f"b.{k}").eqNullSafe(F.col(f"c.{k}")) for k in key]
    ranked = skew_safe_running_sum(blocks.alias("b").join(crowded, same, "left_semi").distinct(), key,
                                   [F.asc("turn"), F.asc("role"), F.asc("text")], F.lit(1), "place")
    return (blocks.alias("b").join(crowded, same, "left_anti").withColumn("part", F.lit(0).cast("long"))
            .unionByName(ranked.withColumn("part", F.floor((F.col("place") - 1) / BLOCK)).drop("place")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair and render conversations (conv_id, turn, role, text).

    Returns conv_id, block, part, rendered, merged, relabelled, inserted, and cost (of the whole
    conversation). A conversation has a row for each part of each block (see
    ``conversation_blocks``); joined in order they are its text. Turns are taken by number, then role and text; a row that repeats another is
    dropped, a null text is empty, and rows without conv_id form one conversation.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    blocks, key = conversation_blocks(turns), ["conv_id", "block", "part"]

    def in_order(frame: DataFrame) -> DataFrame:
        return frame.repartition(*key).sortWithinPartitions(*key, "turn", "role", "text")

    def once(run: list[dict]) -> list[dict]:
        return [row for row, before in zip(run, [None, *run]) if row != before]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(*k, block_costs([own_role(r["role"]) for r in once(run)]).ravel().tolist())
                for k, run in runs(batches, *key)]
        yield pa.RecordBatch.from_pylist([dict(zip([*key, "costs"], row)) for row in rows], schema=SUMMED)

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for _, run in runs(batches, "conv_id"):
            states, cost = border_states([np.array(r["costs"]).reshape(4, 4) for r in run])
            rows += [{k: r[k] for k in key} | {"before": a, "after": b, "last": r is run[-1], "cost": cost}
                     for r, a, b in zip(run, states, states[1:])]
        yield pa.RecordBatch.from_pylist(rows, schema=BORDERS)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, run in runs(batches, *key):
            at, said = run[0], [(own_role(r["role"]), r["text"]) for r in once(run)]
            row = dict(zip(key, k)) | render(said, at["before"], at["after"], at["last"]) | {"cost": at["cost"]}
            yield pa.RecordBatch.from_pylist([row], schema=REPAIRED)

    ids = [pa.field("conv_id", pa.string() if kind == "string" else pa.int64()), *(pa.field(x, pa.int64()) for x in key[1:])]
    SUMMED = pa.schema([*ids, pa.field("costs", pa.list_(pa.float64()))])
    BORDERS = pa.schema([*ids, *(pa.field(x, pa.int64()) for x in ("before", "after")),
                         pa.field("last", pa.bool_()), pa.field("cost", pa.float64())])
    REPAIRED = pa.schema([*ids, pa.field("rendered", pa.string()), *(
        pa.field(x, pa.int64()) for x in ("merged", "relabelled", "inserted")), pa.field("cost", pa.float64())])
    summed = in_order(blocks).mapInArrow(sum_up, f"conv_id {kind}, block long, part long, costs array<double>")
    found = stored(summed.repartition("conv_id").sortWithinPartitions(*key).mapInArrow(
        borders, f"conv_id {kind}, block long, part long, before long, after long, last boolean, cost double"), "chat_borders")
    found = found.withColumnsRenamed({k: f"own_{k}" for k in key})
    known = blocks.join(found, [F.col(k).eqNullSafe(F.col(f"own_{k}")) for k in key]).drop(*[f"own_{k}" for k in key])
    return in_order(known).mapInArrow(
        repair, f"conv_id {kind}, block long, part long, rendered string, merged long, relabelled long, inserted long, cost double")


def repair_conversations_query(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, repaired and rendered."""
    return repair_conversations(read_text_table(spark, folder, "conversations"))
