"""Conversation structure repair: the cheapest edits that make the roles of a conversation alternate.

A sound conversation is an optional system turn, then pairs of a user's and an assistant's
turn. For every length that such a conversation can have, its turns are aligned with the one
string of roles of that length (Wagner and Fischer). The cheapest repair so far bounds how far
an alignment may stray from the diagonal (Ukkonen) and which lengths are tried at all. Equally
cheap repairs are told apart by their audits, the initials of their edits in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sequence import running_count
from .text import SPACE

ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: States between turns, by the initial of the last role, and how roles go on from them.
STATES = ("", "s", "u", "a")
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: States in which a conversation may end.
ENDS = ("", "a")
INSERT, RELABEL, DELETE, TRUNCATED = 2, 2, 3, 1
NEVER = 1 << 40
#: Turns in one stretch of a conversation; a stretch is aligned at a time.
STRETCH = 64

DROPPED = "x"  # stands for a turn that must go; capitals are roles of truncated turns


def _targets(start: str, end: str, length: int) -> set[str]:
    """The strings of ``length`` roles that lead from one state to another."""
    found = set()
    for role in NEXT[start]:
        roles = (role + (NEXT[role] + NEXT[NEXT[role]]) * length)[:length]
        if (roles[-1:] or start) == end:
            found.add(roles)
    return found


def _match(turn: str, role: str) -> tuple[int, str]:
    """Cost and initial of making a turn one of ``role``."""
    extra = TRUNCATED if turn.isupper() else 0
    if turn.lower() == role:
        return extra, "K"
    return (NEVER, "") if DROPPED == turn or role == "s" else (RELABEL + extra, "R")


MATCHES = {(t, r): _match(t, r) for t in "suaoSUAOx" for r in ROLES}


def _shift(more: int) -> int:
    """The least cost of ending up with so many more turns, or fewer."""
    return INSERT * more if more > 0 else -DELETE * more


def align(turns: str, roles: str, last: bool, bound: int) -> tuple[int, str] | None:
    """Cost and least audit of turning ``turns`` into ``roles``, or None if that costs more than ``bound``.

    Only the ``last`` stretch of a conversation may end with an inserted turn.
    """
    n, m = len(turns), len(roles)
    # Each step away from the diagonals between both ends costs an insertion and a deletion.
    stray = (bound - _shift(m - n)) // (INSERT + DELETE)
    low, high = min(0, m - n) - stray, max(0, m - n) + stray

    def edits(i: int, j: int) -> Iterator[tuple[int, str, int, int]]:
        if i < n:
            yield table[i + 1].get(j, NEVER) + DELETE, "D", i + 1, j
        if j < m and roles[j] != "s" and (i < n or last):
            yield table[i].get(j + 1, NEVER) + INSERT, "I", i, j + 1
        if i < n and j < m:
            cost, initial = MATCHES[turns[i], roles[j]]
            yield table[i + 1].get(j + 1, NEVER) + cost, initial, i + 1, j + 1

    # The cheapest way from each cell to the end, so that audits can be read from the start.
    table: list[dict[int, int]] = [{} for _ in range(n + 1)]
    for i in range(n, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            table[i][j] = 0 if (i, j) == (n, m) else min((e[0] for e in edits(i, j)), default=NEVER)
    total = table[0].get(0, NEVER)
    if total > bound:
        return None
    audit, i, j = "", 0, 0
    while (i, j) != (n, m):
        _, initial, i, j = min((e for e in edits(i, j) if e[0] == table[i][j]), key=lambda e: e[1])
        audit += initial
    return total, audit


@lru_cache(100_000)
def repair(turns: str, start: str, end: str, last: bool) -> tuple[int, str] | None:
    """The cheapest repair of a stretch that leads from one state to another, with the least audit of these."""
    n, best = len(turns), None
    bound = (RELABEL + TRUNCATED) * n + 2 * INSERT
    for length in sorted(range(n + bound // INSERT + 1), key=lambda m: _shift(m - n)):
        if _shift(length - n) > bound:
            break
        for roles in _targets(start, end, length):
            found = align(turns, roles, last, bound)
            if found and (best is None or found < best):
                best, bound = found, found[0]
    return best


@F.pandas_udf(T.ArrayType(T.ArrayType(T.LongType())))
def _costs(turns: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
    """For each state before and after a stretch, its cost and the place of its audit among those from the same state."""

    def between(turns: str, first: bool, last: bool) -> list[list[int]]:
        costs = []
        for start in STATES[:1] if first else STATES:
            ways = [repair(turns, start, end, last) if end in ENDS or not last else None for end in STATES]
            audits = sorted(w[1] for w in ways if w)
            costs += [[w[0], audits.index(w[1])] if w else [NEVER, 0] for w in ways]
        return costs

    return pd.Series([sum(between(*row), []) for row in zip(turns, first, last, strict=True)], dtype=object).map(lambda flat: [flat[::2], flat[1::2]])


@F.pandas_udf(T.ArrayType(T.StructType().add("start", "string").add("end", "string")))
def _way(stretches: pd.Series) -> pd.Series:
    """The states before and after each stretch on the cheapest way through a conversation."""

    def way(stretches: Sequence[Sequence[Sequence[int]]]) -> list[tuple[str, str]]:
        ahead, options = [0] * len(STATES), []
        for costs, places in reversed([[list(part) for part in s] for s in stretches]):
            choices = []
            for at in range(0, len(costs), len(STATES)):
                choices.append(min((costs[at + end] + ahead[end], places[at + end], end) for end in range(len(STATES))))
            options.append(choices)
            ahead = [c[0] for c in choices]
        states = [0]
        for choices in reversed(options):
            states.append(choices[states[-1]][2])
        return [(STATES[a], STATES[b]) for a, b in pairwise(states)]

    return stretches.map(way)


REPAIRED = (T.StructType().add("cost", "long").add("audit", "string")
            .add("turns", T.ArrayType(T.StructType().add("role", "string").add("text", "string"))))


@F.pandas_udf(REPAIRED)
def _repaired(letters: pd.Series, roles: pd.Series, texts: pd.Series, start: pd.Series, end: pd.Series, last: pd.Series) -> pd.DataFrame:
    """Cost, audit and resulting turns of each stretch."""

    def result(letters: str, roles: Sequence[str], texts: Sequence[str], start: str, end: str, last: bool) -> tuple:
        cost, audit = repair(letters, start, end, last)
        turns, given, state = [], zip(roles, texts, strict=True), start
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(given)
            if edit != "D":
                state = role[:1] if edit == "K" else NEXT[state][-1]
                turns.append((role if edit == "K" else ROLES[state], text))
        return cost, audit, turns

    return pd.DataFrame([result(*row) for row in zip(letters, roles, texts, start, end, last, strict=True)], columns=["cost", "audit", "turns"])


def _faults(rows: DataFrame) -> DataFrame:
    """Numbered turns with their ``fault``: blank, duplicate, truncated or null."""
    same = ["conv_id", "role", "_hash"]
    hashed = rows.withColumn("_hash", F.md5("text"))
    again = hashed.groupBy(same).agg(F.min("number").alias("_first"), F.count("*").alias("_n")).where("_n > 1").withColumnsRenamed({c: f"_of{c}" for c in same})
    joined = hashed.join(again, (F.col("role") == F.col("_ofrole")) & (F.col("_hash") == F.col("_of_hash")) & F.col("conv_id").eqNullSafe(F.col("_ofconv_id")), "left")
    fault = F.when(F.regexp_replace("text", SPACE, "") == "", "blank").when(F.col("number") > F.col("_first"), "duplicate").when(
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    return joined.select("conv_id", "number", "role", "text", fault.alias("fault"))


def repair_dialogues(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Find the faults of conversations given as rows ``conv_id, turn, role, text``, and repair them.

    Returns ``conv_id, stretch, blank, duplicate, truncated, illegal, cost, audit, turns``: a row
    for every ``stretch`` turns of a conversation, numbered from 0, whose counts add up and whose
    audits and repaired ``turns`` (``role, text``) follow each other.

    Turns go by number, those without one first, then by role and text. A turn is *blank*
    without a character that isn't ASCII white space, *duplicate* if an earlier one has its role
    and text, *truncated* if its text doesn't end with ``.``, ``!`` or ``?``; the first of
    these counts. *illegal* counts neighbours that may not follow each other. Edits: keep a turn
    (K), relabel it as user or assistant (R, costs 2), delete it (D, 3), insert an empty one of
    these roles (I, 2). Blank and duplicate turns are always deleted; a truncated turn that stays
    costs 1. Among the cheapest repairs the one with the alphabetically least audit is taken.
    Null roles and texts are empty, rows without ``conv_id`` form a conversation, and other
    columns are ignored. Roles count by their first letter.
    """
    rows = turns.select("conv_id", F.col("turn").isNotNull().alias("_later"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    numbered = running_count(rows, "conv_id", ["_later", "turn", "role", "text"], F.lit(True), "number")
    initial = F.when(F.substring("role", 1, 1).isin(*ROLES), F.substring("role", 1, 1)).otherwise("o")
    letter = F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNull(), initial).otherwise(DROPPED)
    turn = F.struct("number", letter.alias("letter"), initial.alias("initial"), "role", "text")
    at = F.floor((F.col("number") - 1) / stretch)
    # The first turn of a stretch is shown to the one before, too.
    places = F.array(F.struct(at.alias("stretch"), turn.alias("turn"), F.lit(None).cast("string").alias("next")),
                     F.struct((at - 1).alias("stretch"), F.lit(None).alias("turn"), initial.alias("next")))
    placed = _faults(numbered).select("conv_id", "fault", F.inline(F.when((F.col("number") - 1) % stretch == 0, places).otherwise(F.slice(places, 1, 1))))
    count = lambda fault: F.count_if((F.col("fault") == fault) & F.col("turn").isNotNull()).alias(fault)
    stretches = placed.where("stretch >= 0").groupBy("conv_id", "stretch").agg(
        F.sort_array(F.collect_list("turn")).alias("given"), F.max("next").alias("next"), *map(count, ("blank", "duplicate", "truncated"))).select(
        "*", F.array_join("given.letter", "").alias("letters"), F.col("next").isNull().alias("last")).checkpoint()

    summed = stretches.select("conv_id", F.struct("stretch", _costs("letters", F.col("stretch") == 0, "last").alias("costs")).alias("part"))
    ways = summed.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        F.col("conv_id").alias("_conv"), F.inline(F.arrays_zip(F.col("parts.stretch").alias("_stretch"), _way("parts.costs").alias("way"))))
    initials = F.concat(F.array_join("given.initial", ""), F.coalesce("next", F.lit("")))
    pairs = F.transform(F.sequence(F.lit(1), F.length(initials)), lambda i: F.substring(initials, i, F.lit(2)))
    illegal = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au")))
    return stretches.join(ways, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("stretch") == F.col("_stretch"))).select(
        "conv_id", "stretch", "blank", "duplicate", "truncated", illegal.cast("long").alias("illegal"),
        _repaired("letters", "given.role", "given.text", "way.start", "way.end", "last").alias("_r")).select("*", "_r.*").drop("_r")
