"""Chat formatting: the cheapest repair of a conversation's roles, then one template.

A model is trained on an optional system turn and then user and assistant in turn.
Dynamic programming over that automaton finds, for a whole conversation, the cheapest
mix of joining turns, giving them another role and inserting empty ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sequence import running_count
from ..session import shared_dir

#: States of the automaton: nothing yet, or the role of the last turn.
STATES = ("", "system", "user", "assistant")
#: Roles that may follow each state.
FOLLOWS = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, INSERT, NAME, RELABEL = 1, 2, 1, 3
#: Turns in one stretch of a conversation; a stretch is repaired by one task.
STRETCH = 1024
#: Characters by which turns with the same number and role are ordered, before a hash of the text.
START = 32
#: Conversations up to this number are sent to every task.
BROADCAST_CONVERSATIONS = 500_000


def _step(state: str, role: str) -> tuple[float, str]:
    """Cost and means of a turn of ``role`` after ``state``: nothing, a merge, or the role of an empty turn between."""
    if role in FOLLOWS[state]:
        return 0, ""
    if role == state:
        return MERGE, "merge"
    between = [r for r in FOLLOWS[state] if role in FOLLOWS[r]]
    return (INSERT, between[-1]) if between else (np.inf, "")


STEPS = [[_step(s, r) for r in STATES[1:]] for s in STATES]
_STEP_COST = np.array([[np.inf, *(c for c, _ in row)] for row in STEPS])


def _costs(role: str | None) -> np.ndarray:
    """Cost of each state after a turn, by the state before it."""
    as_role = [0, *(0 if role == r else RELABEL if role in STATES[1:] else NAME for r in STATES[1:])]
    return _STEP_COST + as_role


def cheapest(steps: Sequence[np.ndarray], start: int = 0, end: int | None = None) -> list[int]:
    """The states after each step of the cheapest way from ``start`` to ``end``, or to any state."""
    cost, back = np.full(len(STATES), np.inf), []
    cost[start] = 0
    for step in steps:
        total = cost[:, None] + step
        back.append(total.argmin(axis=0))
        cost = total.min(axis=0)
    state, states = int(cost.argmin()) if end is None else end, []
    for choice in reversed(back):
        states.append(state)
        state = int(choice[state])
    return states[::-1]


def combined(steps: Iterable[np.ndarray]) -> np.ndarray:
    """Cheapest cost from each state to each over all steps."""
    total = np.where(np.eye(len(STATES), dtype=bool), 0.0, np.inf)
    for step in steps:
        total = (total[:, :, None] + step).min(axis=1)
    return total


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _summary(roles: pd.Series) -> pd.Series:
    """The combined costs of a stretch, row by row."""
    return roles.map(lambda r: combined(map(_costs, r)).ravel())


@F.pandas_udf(T.ArrayType(T.StructType().add("start", "integer").add("end", "integer")))
def _joints(summaries: pd.Series) -> pd.Series:
    """The states in which the cheapest repair enters and leaves each stretch of a long conversation."""

    def path(costs: Sequence[np.ndarray]) -> list[tuple[int, int]]:
        states = [0, *cheapest([np.asarray(c).reshape(len(STATES), -1) for c in costs])]
        return list(zip(states, states[1:], strict=False))

    return summaries.map(path)


@F.pandas_udf(T.ArrayType(T.StructType().add("role", "string").add("change", "string")))
def _repaired(roles: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    """Each turn's role, and ``merge`` or the role of the empty turn before it."""

    def repair(roles: Sequence[str | None], start: float, end: float) -> list[tuple[str, str]]:
        first = 0 if pd.isna(start) else int(start)
        states = cheapest([_costs(r) for r in roles], first, None if pd.isna(end) else int(end))
        return [(STATES[now], STEPS[before][now - 1][1]) for before, now in zip([first, *states], states, strict=False)]

    return pd.Series([repair(*x) for x in zip(roles, start, end, strict=True)], dtype=object)


def _stretches(rows: DataFrame, stretch: int) -> DataFrame:
    """Conversations cut after every ``stretch`` turns in order, each with the states between which it is repaired.

    Turns are numbered without their texts and without gathering a conversation, so
    that neither missing or repeated turn numbers nor a missing ``conv_id`` fill a task.
    """
    key = ["conv_id", "turn", "role", "_hash"]
    hashed = rows.distinct().withColumn("_hash", F.xxhash64("text"))
    light = rows.select("conv_id", F.col("turn").isNull().alias("_last"), "turn", "role", F.substring("text", 1, START).alias("_start"), F.xxhash64("text").alias("_hash"))
    numbered = running_count(light.distinct(), "conv_id", ["_last", "turn", "role", "_start", "_hash"], F.lit(True), "_n", window_group_limit=stretch).select(
        *[F.col(c).alias(f"_of_{c}") for c in key], F.col("_n").alias("number"), F.floor((F.col("_n") - 1) / stretch).alias("stretch"))

    summaries = numbered.groupBy("_of_conv_id", "stretch").agg(F.sort_array(F.collect_list(F.struct("number", F.col("_of_role").alias("role")))).alias("turns")).select(
        "_of_conv_id", F.struct("stretch", _summary("turns.role").alias("costs")).alias("part"))
    joints = summaries.groupBy("_of_conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        F.col("_of_conv_id").alias("_conv"), F.explode(F.arrays_zip(F.col("parts.stretch").alias("stretch"), _joints("parts.costs").alias("joint"))).alias("_part"))

    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in key])
    whole = hashed.join(numbered, same).groupBy("conv_id", "stretch").agg(
        F.sort_array(F.collect_list(F.struct("number", "role", "text"))).alias("turns"))
    return whole.join(joints, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("stretch") == F.col("_part.stretch"))).select(
        "conv_id", "stretch", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
        F.col("_part.joint.start").alias("start"), F.col("_part.joint.end").alias("end"))


def format_chats(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Repair and render conversations given as rows ``conv_id, turn, role, text``.

    Returns ``conv_id, stretch, n_turns, n_changes, chat``, a row for each conversation;
    one of more than ``stretch`` turns has a row for every so many, numbered from 0, and
    its chat is theirs in order, repaired as a whole. In ``chat`` each turn is a line
    with its role, as ``<|user|>``, and its text. Turns go by number, then role and the start
    of the text; those without a number come last.
    Null texts are empty, unknown and null roles are given the role that fits best, rows
    without ``conv_id`` form a conversation, and repeated rows count once. Other columns
    are ignored.
    """
    rows = turns.select("conv_id", "turn", F.lower(F.trim("role")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    shared_dir(turns.sparkSession)
    long = rows.groupBy("conv_id").count().where(F.col("count") > stretch).select(F.col("conv_id").alias("_long")).checkpoint()
    n_long = long.count()
    long = F.broadcast(long) if n_long <= BROADCAST_CONVERSATIONS else long
    is_long = F.col("conv_id").eqNullSafe(F.col("_long"))
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", F.substring("text", 1, START).alias("start"), F.xxhash64("text").alias("hash"), "text")
    fitted = rows.join(long, is_long, "left_anti").groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias("turns")).select(
        "conv_id", F.lit(0).cast("long").alias("stretch"), F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
        F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("end"))
    if n_long:
        fitted = fitted.unionByName(_stretches(rows.join(long, is_long, "left_semi"), stretch))
    repaired = fitted.select("conv_id", "stretch", "turns", _repaired("turns.role", "start", "end").alias("roles"))

    def rendered(turn: Column, i: Column) -> Column:
        repair = F.get("roles", i)
        head = F.concat(F.lit("<|"), repair["role"], F.lit("|>\n"))
        empty = F.concat(F.lit("<|"), repair["change"], F.lit("|>\n\n"))
        before = F.when(repair["change"] == "merge", "").when(repair["change"] == "", head).otherwise(F.concat(empty, head))
        return F.concat(before, turn["text"], F.lit("\n"))

    changed = F.filter("roles", lambda r, i: (r["change"] != "") | ~r["role"].eqNullSafe(F.get("turns", i)["role"]))
    return repaired.select(
        "conv_id", "stretch", F.size("turns").alias("n_turns"), F.size(changed).alias("n_changes"),
        F.array_join(F.transform("turns", rendered), "").alias("chat"))
