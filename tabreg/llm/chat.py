"""Repairing the roles of conversations and rendering them for training.

A legal conversation may open with one system turn; then user and assistant alternate, the user
first. Each turn can be kept, merged into the turn before it, given another role, or preceded by an
empty turn; the cheapest combination of such repairs is found by dynamic programming over the
states of this grammar. A conversation of any length is worked on in blocks: each block is
summed up by the cost of getting from any state to any other, which fixes the states between the blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.llm.text import checkpointed
from tabreg.operators.ranking import join_on_keys, rank_within
from tabreg.sources.tables import read_table

# States: before the first turn, or after a turn of a role. Any other role is number 4.
STATES = ["start", "system", "user", "assistant"]
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, RELABEL, INSERT = 1, 2, 3
BLOCK = 4096
NEVER = 1 << 40


def _steps() -> tuple[np.ndarray, dict[tuple[int, int, int], tuple[str, int]]]:
    """Cheapest way to get from state to state over a turn of each role: costs, and (action, inserted)."""
    costs = np.full((5, 4, 4), NEVER, dtype=np.int64)
    how: dict[tuple[int, int, int], tuple[str, int]] = {}
    for role in range(1, 5):
        for before in range(4):
            ways = [(0, after, "keep", 0) for after in NEXT[before]]
            ways += [(INSERT, after, "insert", empty) for empty in NEXT[before] for after in NEXT[empty]]
            if before:
                ways.append((MERGE, before, "merge", 0))
            for cost, after, action, empty in ways:
                if after != role:
                    cost, action = cost + RELABEL, "relabel" if action == "keep" else f"{action}+relabel"
                if cost < costs[role, before, after]:
                    costs[role, before, after] = cost
                    how[role, before, after] = (action, empty)
    return costs, how


COSTS, HOW = _steps()


def block_costs(roles: list[int]) -> np.ndarray:
    """Least cost from each state before the turns to each state after them."""
    total = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for role in roles:
        total = np.minimum((total[:, :, None] + COSTS[role][None]).min(axis=1), NEVER)
    return total


def best_states(steps: list[np.ndarray], first: int, last: int | None = None) -> list[int]:
    """The states after each step on a cheapest way from ``first`` (to ``last``, if given).

    Of equally cheap ways, the one with the lower state wins, from the last step backwards.
    """
    cost = np.where(np.arange(4) == first, 0, NEVER)
    behind = []
    for step in steps:
        through = cost[:, None] + step
        behind.append(through.argmin(axis=0))
        cost = through.min(axis=0)
    state = int(cost.argmin()) if last is None else last
    states = []
    for back in reversed(behind):
        states.append(state)
        state = int(back[state])
    return states[::-1]


REPAIR = T.StructType([
    T.StructField("after", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("inserted", T.IntegerType()),
])


@F.pandas_udf(T.ArrayType(T.LongType()))
def _costs_of(roles: pd.Series) -> pd.Series:
    return pd.Series([block_costs(r).ravel() for r in roles])


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _states_between(blocks: pd.Series) -> pd.Series:
    return pd.Series([best_states([np.array(b).reshape(4, 4) for b in own], 0) for own in blocks])


@F.pandas_udf(T.ArrayType(REPAIR))
def _repairs_of(roles: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
    out = []
    for own, start, end in zip(roles, first, last):
        after = best_states([COSTS[r] for r in own], start, end)
        before = [start, *after[:-1]]
        out.append([
            {"after": a, "action": HOW[r, b, a][0], "inserted": HOW[r, b, a][1]}
            for r, b, a in zip(own, before, after)
        ])
    return pd.Series(out)


def repair_conversations(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """Repair and render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per turn: ``conv_id``, ``position`` (from 0, by ``turn``; a null turn comes last, equal ones in an
    order fixed by their content), ``role`` (repaired), ``action`` (``keep``, ``merge``, ``relabel``, ``insert``, or two
    of them), ``rendered``. The rendered texts of a conversation, joined in order, are the
    repaired conversation. A null ``conv_id`` is a conversation of its own; unknown and null roles
    take whatever role is cheapest, and null texts are empty. Other columns are left out.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    placed = checkpointed(rank_within(turns, ["conv_id"], "turn", keep=["role", "text"]))
    number = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in STATES[1:]]), F.lower("role")), F.lit(0))
    number = F.when(number == 0, 4).otherwise(number).cast("int")
    part = F.floor(F.col("position") / block)
    own = F.sort_array(F.collect_list(F.struct("position", number.alias("role"))))
    blocks = checkpointed(
        placed.groupBy("conv_id", part.alias("part")).agg(own.alias("own"))
        .select("conv_id", "part", F.transform("own", lambda x: x["role"]).alias("roles"))
    )
    summed = blocks.select("conv_id", F.struct("part", _costs_of("roles").alias("costs")).alias("block"))
    whole = summed.groupBy("conv_id").agg(F.sort_array(F.collect_list("block")).alias("blocks"))
    ends = whole.select("conv_id", _states_between(F.transform("blocks", lambda b: b["costs"])).alias("ends"))
    bounds = ends.select("conv_id", F.posexplode("ends").alias("part", "last"), F.col("ends")).select(
        "conv_id", F.col("part").cast("long").alias("part"), "last",
        F.when(F.col("part") == 0, 0).otherwise(F.get("ends", F.col("part") - 1)).alias("first"),
    )
    repairs = join_on_keys(blocks, bounds, ["conv_id", "part"]).select(
        "conv_id", "part", F.posexplode(_repairs_of("roles", "first", "last")).alias("i", "repair")
    ).select("conv_id", (F.col("part") * block + F.col("i")).alias("position"), "repair.*")

    states = F.array(*[F.lit(s) for s in STATES])

    def heading(state: str) -> Column:
        return F.concat(F.lit("<|"), states[F.col(state)], F.lit("|>\n"))

    text = F.concat(F.coalesce("text", F.lit("")), F.lit("\n"))
    empty = F.when(F.col("inserted") > 0, F.concat(heading("inserted"), F.lit("\n"))).otherwise(F.lit(""))
    return join_on_keys(placed.select("conv_id", "position", "text"), repairs, ["conv_id", "position"]).select(
        "conv_id", "position", states[F.col("after")].alias("role"), "action",
        F.when(F.col("action").startswith("merge"), text)
        .otherwise(F.concat(empty, heading("after"), text)).alias("rendered"),
    )


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair and render all conversations."""
    return repair_conversations(read_table(spark, tables_dir, "conversations"))
