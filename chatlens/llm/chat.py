"""Repair the roles of chat turns at least cost, and render the repaired conversation.

A legal conversation may open with a system turn, then user and assistant take
turns, the user first.  Each turn can be kept, given another role, merged into
the turn before, or preceded by an empty turn.  The cheapest way is found by
dynamic programming over the automaton of legal turns.  A turn acts on the
automaton's states like a small matrix, and products of these matrices stand for
whole stretches of turns, so a conversation of any length is repaired in blocks:
first one matrix per block, then the states at the borders, then the turns inside.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.common import in_small_batches, read, saved

STATES = ["start", "system", "user", "assistant"]
NEXT = {"start": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]}
MERGE, MERGE_OTHER, RELABEL, RELABEL_UNKNOWN, INSERT = 1.0, 4.0, 3.0, 1.0, 2.0
BLOCK_TURNS = 2000
OPEN, CLOSE = "<|{}|>\n", "\n<|end|>\n"
FIELDS = "conv_id long, turn long, role string, text string"
RESULT = FIELDS + ", new_role string, action string, inserted string, cost double, rendered string"


def _choices(role: str) -> dict[tuple[int, int], tuple[float, str, str]]:
    """For a turn of ``role``: (state before, state after) to its cheapest (cost, action, inserted role)."""
    found: dict[tuple[int, int], tuple[float, str, str]] = {}

    def offer(before: str, after: str, cost: float, action: str, inserted: str = "") -> None:
        key = STATES.index(before), STATES.index(after)
        if key not in found or cost < found[key][0]:
            found[key] = cost, action, inserted

    def relabel(new: str) -> float:
        return 0.0 if new == role else RELABEL if role in STATES[1:] else RELABEL_UNKNOWN

    for before in STATES:
        for after in NEXT[before]:
            offer(before, after, relabel(after), "keep" if after == role else "relabel")
            for further in NEXT[after]:
                offer(before, further, INSERT + relabel(further), "keep" if further == role else "relabel", after)
        if before != "start":
            offer(before, before, MERGE if before == role else MERGE_OTHER, "merge")
    return found


CHOICES = {role: _choices(role) for role in [*STATES[1:], "other"]}


def _known(role: str | None) -> str:
    name = (role or "").strip().lower()
    return name if name in STATES[1:] else "other"


def _matrix(roles: list[str]) -> np.ndarray:
    """Least cost from each state to each other over a stretch of turns."""
    total = np.where(np.eye(len(STATES)) > 0, 0.0, np.inf)
    for role in roles:
        step = np.full((len(STATES), len(STATES)), np.inf)
        for key, (cost, _, _) in CHOICES[role].items():
            step[key] = cost
        total = (total[:, :, None] + step[None]).min(axis=1)
    return total


def repair(roles: list[str], first: int = 0, last: int | None = None) -> list[tuple[int, float, str, str]]:
    """State after each turn, cost, action and inserted role, at least total cost.

    ``first`` and ``last``: states before and after the stretch; any end is legal
    where ``last`` is None.  Ties go to the earlier state in ``STATES``.
    """
    cost, back = {first: 0.0}, []
    for role in roles:
        new: dict[int, tuple[float, int]] = {}
        for (a, b), (c, _, _) in sorted(CHOICES[role].items()):
            if a in cost and (b not in new or cost[a] + c < new[b][0]):
                new[b] = cost[a] + c, a
        back.append({b: a for b, (_, a) in new.items()})
        cost = {b: c for b, (c, _) in new.items()}
    state = min(sorted(cost), key=cost.get) if last is None else last
    path = []
    for role, came in zip(reversed(roles), reversed(back), strict=True):
        path.append((state, *CHOICES[role][came[state], state]))
        state = came[state]
    return path[::-1]


def _in_blocks(turns: DataFrame) -> DataFrame:
    """Number blocks of at most ``BLOCK_TURNS`` turns, in the order of conversation and turn."""
    fields = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text"]
    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(*fields).distinct().repartitionByRange(*order).sortWithinPartitions(*order)

    def number(batches):
        seen = 0
        for batch in batches:
            place = np.arange(seen, seen + len(batch))
            seen += len(batch)
            yield batch.assign(place=place, block=batch["part"] * (1 << 32) + place // BLOCK_TURNS)

    return in_small_batches(ordered).withColumn("part", F.spark_partition_id().cast("long")).mapInPandas(
        number, FIELDS + ", part long, place long, block long").drop("part")


def _borders(parts: pd.DataFrame) -> pd.DataFrame:
    """States before and after each block of one long conversation, from the blocks' matrices."""
    parts = parts.sort_values("block")
    steps = [np.array(m).reshape(len(STATES), -1) for m in parts["matrix"]]
    reach = [np.array([0.0] + [np.inf] * (len(STATES) - 1))]
    for step in steps:
        reach.append((reach[-1][:, None] + step).min(axis=0))
    states = [int(reach[-1].argmin())]
    for k in range(len(steps) - 1, -1, -1):
        states.append(int((reach[k] + steps[k][:, states[-1]]).argmin()))
    states = states[::-1]
    return pd.DataFrame({"conv_id": parts["conv_id"], "block": parts["block"], "first": states[:-1],
                         "last": states[1:], "ends": [False] * (len(steps) - 1) + [True]})


def _repair_block(block: pd.DataFrame) -> pd.DataFrame:
    """Repair and render all conversations, or parts of them, in one block."""
    out = []
    for _, own in block.sort_values("place").groupby("conv_id", sort=False, dropna=False):
        one = own.iloc[0]
        alone = pd.isna(one["first"])
        path = repair([_known(r) for r in own["role"]], 0 if alone else int(one["first"]),
                      None if alone else int(one["last"]))
        opened = bool(not alone and one["first"] > 0)
        pieces = []
        for text, (state, _, action, inserted) in zip(own["text"], path, strict=True):
            piece = "\n" if action == "merge" else CLOSE * opened + (
                OPEN.format(inserted) + CLOSE if inserted else "") + OPEN.format(STATES[state])
            pieces.append(piece + (text or ""))
            opened = True
        if alone or one["ends"]:
            pieces[-1] += CLOSE
        out.append(own[["conv_id", "turn", "role", "text"]].assign(
            new_role=[STATES[s] for s, _, _, _ in path], action=[a for _, _, a, _ in path],
            inserted=[i or None for _, _, _, i in path], cost=[c for _, c, _, _ in path], rendered=pieces))
    return pd.concat(out)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair ``conv_id``, ``turn``, ``role``, ``text``: one row per turn, with its piece of the rendered chat.

    Joined in the order of turns, the pieces of ``rendered`` are the repaired
    conversation.  ``action`` is keep, relabel or merge; ``inserted`` is the role of an
    empty turn put before this one.  Exactly repeated rows are one turn; different
    turns of the same number follow each other by role and text.  Null and
    unknown roles get the role that fits; a null text is empty; rows without a
    conv_id form one conversation.  Other columns are dropped.
    """
    blocks = saved(_in_blocks(turns), "turn-blocks")
    # Conversations that cross a border between blocks; there are no more of them than blocks.
    split = blocks.select("conv_id", "block").distinct().groupBy("conv_id").count().where("count > 1").select(
        F.col("conv_id").alias("_split"))
    crossing = blocks.join(saved(split, "split-conversations"), F.col("conv_id").eqNullSafe(F.col("_split")), "left_semi")

    def summarise(part: pd.DataFrame) -> pd.DataFrame:
        roles = [_known(r) for r in part.sort_values("place")["role"]]
        return pd.DataFrame({"conv_id": part["conv_id"].iloc[:1], "block": part["block"].iloc[:1],
                             "matrix": [_matrix(roles).ravel().tolist()]})

    states = saved(crossing.select("conv_id", "block", "place", "role").groupBy("conv_id", "block")
                   .applyInPandas(summarise, "conv_id long, block long, matrix array<double>").groupBy("conv_id")
                   .applyInPandas(_borders, "conv_id long, block long, first long, last long, ends boolean"), "borders")
    states = states.withColumnsRenamed({"conv_id": "_conv", "block": "_block"})
    known = blocks.join(states, (F.col("block") == F.col("_block")) & F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    return known.drop("_conv", "_block").groupBy("block").applyInPandas(_repair_block, RESULT)


def repaired_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All conversations, repaired and rendered turn by turn."""
    return repair_conversations(read(spark, base_dir, "conversations")).drop("text")
