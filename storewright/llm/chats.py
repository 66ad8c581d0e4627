"""Conversations repaired to legal turns at least cost, and rendered as training text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewright.llm.storage import arrow_type
from storewright.sources.files import stored

#: States of the automaton: nothing yet, or the role of the last turn. Legal are an optional system turn,
#: then user and assistant in turn, the assistant last.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
NEVER = 1e9
#: Turns that are repaired together, and the bytes of text after which a chunk takes no further turn.
CHUNK_TURNS, CHUNK_BYTES = 4_096, 64 << 20


class Costs(NamedTuple):
    """What each repair costs."""

    merge: float = 1.0
    name: float = 1.0  # give a turn without a known role one
    relabel: float = 2.0
    insert: float = 3.0


class Repair:
    """Least-cost repair of role sequences, by dynamic programming over the automaton."""

    def __init__(self, costs: Costs) -> None:
        self.inserts = {(a, b): self._inserts(a, b) for a in range(4) for b in (SYSTEM, USER, ASSISTANT)}
        self.cost = np.full((4, 4, 4), NEVER)  # role (0: unknown), state before, state after
        self.merged = np.zeros((4, 4, 4), bool)
        for role in range(4):
            for before in range(4):
                for after in (SYSTEM, USER, ASSISTANT):
                    label = 0 if role == after else costs.relabel if role else costs.name
                    path = self.inserts[before, after]
                    place = NEVER if path is None else label + costs.insert * len(path)
                    merge = label + costs.merge if before == after else NEVER
                    self.cost[role, before, after] = min(place, merge)
                    self.merged[role, before, after] = merge < place
        self.ending = np.array([0.0, 2 * costs.insert, costs.insert, 0.0])

    @staticmethod
    def _inserts(before: int, after: int) -> tuple[int, ...] | None:
        """The fewest empty turns that make ``after`` legal, or None."""
        paths = [((), before)]
        for path, state in paths:
            if after in LEGAL[state]:
                return path
            if len(path) < 2:
                paths += [((*path, step), step) for step in LEGAL[state] if step != SYSTEM]
        return None

    def whole(self, roles: list[int]) -> np.ndarray:
        """Least costs of a run of turns from each state before it to each state after it."""
        total = np.where(np.eye(4, dtype=bool), 0.0, NEVER)
        for role in roles:
            total = (total[:, :, None] + self.cost[role][None]).min(1)
        return np.minimum(total, NEVER)

    def path(self, steps: list[np.ndarray], before: int, after: int | None) -> list[int]:
        """The states after each step of a cheapest path; without ``after``, the conversation ends here."""
        totals, back = np.where(np.arange(4) == before, 0.0, NEVER), []
        for step in steps:
            ways = totals[:, None] + step
            back.append(ways.argmin(0))
            totals = ways.min(0)
        state = int((totals + self.ending).argmin()) if after is None else after
        states = []
        for origin in reversed(back):
            states.append(state)
            state = int(origin[state])
        return states[::-1]


def _role(column: str) -> Column:
    """Role names and their usual synonyms as states; anything else is 0."""
    name = F.lower(F.trim(F.col(column).cast("string")))
    return (
        F.when(name.isin("system", "developer"), SYSTEM).when(name.isin("user", "human", "prompter"), USER)
        .when(name.isin("assistant", "gpt", "bot", "model", "ai"), ASSISTANT).otherwise(START)
    )


def _plain(text: str | None) -> str:
    """Text in which nothing reads as one of the format's own marks."""
    return (text or "").replace("<|", "< |")


def repair_and_render(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", costs: Costs = Costs()
) -> DataFrame:
    """Make every conversation a legal sequence of turns at least total cost, and render it.

    Repairs merge a turn into the one before, change its role or insert an empty
    turn. No text is lost. Turns are taken by number, ties by role and text; null
    numbers come first. Turns with a null or unknown role are given one; null
    texts are empty; repeated rows are turns of their own; rows with a null
    conversation form one conversation. An empty table gives an empty result.

    Returns ``(conv_id, first_turn, turns, merged, relabelled, inserted, text)``:
    one row per conversation with ``first_turn`` 0. A very long one has several
    rows, whose texts make up its rendering in the order of ``first_turn``.

    Turns are sorted over the whole cluster and cut into chunks of at most 4096
    turns and, but for a single longer turn, 64 MB of text. A chunk is first summed up as the least costs between its states; from these,
    the states at which a long conversation crosses chunks are chosen, and then
    all chunks are repaired on their own. So no task holds a whole conversation,
    and the result is the same least cost.
    """
    repair = Repair(costs)
    rows = turns.select(
        F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("turn"), _role(role_col).alias("role"), F.col(text_col).cast("string").alias("text")
    )
    order = ["conv_id", "turn", "role", "text"]
    ordered = rows.repartitionByRange(*order[:3], F.xxhash64("text")).sortWithinPartitions(*order[:3], F.xxhash64("text"))
    limit = CHUNK_BYTES
    # Every turn weighs at least its share of a full chunk, so one limit bounds turns and bytes.
    weight = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + -(-limit // CHUNK_TURNS)

    @F.pandas_udf("long")
    def full_chunks(weights: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """How many chunks the turns before each one fill, within one sorted partition."""
        total = 0
        for batch in weights:
            ends = total + batch.cumsum()
            yield (ends - batch) // limit
            total = int(ends.iloc[-1]) if len(ends) else total

    # The id numbers the sorted rows, its upper bits the partition; it is stored, so all later steps see the same chunks.
    ordered = stored(ordered.select("*", F.monotonically_increasing_id().alias("at"), full_chunks(weight).alias("full")), "turns")
    ordered = ordered.withColumn("chunk", F.shiftleft(F.shiftright("at", 33), 33) + F.col("full")).drop("full")
    kind, id_type = rows.schema["conv_id"].dataType.simpleString(), arrow_type(rows, "conv_id")

    def runs(table: pa.Table) -> Iterator[tuple[object, int, int]]:
        """(conversation, first row, row after the last) in a sorted chunk."""
        keys, start = table["conv_id"].to_pylist(), 0
        for end in range(1, len(keys) + 1):
            if end == len(keys) or keys[end] != keys[start]:
                yield keys[start], start, end
                start = end

    def summed(table: pa.Table) -> pa.Table:
        """The chunk's first and last conversation: only these can go on elsewhere."""
        table = table.sort_by("at")
        found, roles = list(runs(table)), table["role"].to_pylist()
        edges = [run for i, run in enumerate(found) if i in (0, len(found) - 1)]
        columns = [
            pa.array([key for key, _, _ in edges], id_type), pa.array([table["at"][start].as_py() for _, start, _ in edges], pa.int64()),
            pa.array([end - start for _, start, end in edges], pa.int64()),
            pa.array([repair.whole(roles[start:end]).ravel().tolist() for _, start, end in edges], pa.list_(pa.float64())),
            table["chunk"][: len(edges)],
        ]
        return pa.table(columns, names=["conv_id", "at", "turns", "costs", "chunk"])

    def joined(table: pa.Table) -> pa.Table:
        """The states at which each part of a conversation begins and ends, and the turns before it."""
        table = table.sort_by("at")
        steps = [np.array(costs).reshape(4, 4) for costs in table["costs"].to_pylist()]
        after = repair.path(steps, START, None)
        before = np.cumsum([0, *table["turns"].to_pylist()[:-1]])
        last = [i == len(steps) - 1 for i in range(len(steps))]
        columns = [table["at"], pa.array([START, *after[:-1]], pa.int32()), pa.array(after, pa.int32()), pa.array(before, pa.int64()), pa.array(last), table["chunk"]]
        return pa.table(columns, names=["at", "enters", "leaves", "before", "last", "chunk"])

    def rendered(table: pa.Table, edges: pa.Table) -> pa.Table:
        table, out = table.sort_by("at"), []
        known = {row["at"]: row for row in edges.to_pylist()}
        places, roles, texts = (table[name].to_pylist() for name in ("at", "role", "text"))
        for key, start, end in runs(table):
            edge = known.get(places[start], {"enters": START, "leaves": None, "before": 0, "last": True})
            states = repair.path([repair.cost[role] for role in roles[start:end]], edge["enters"], edge["leaves"])
            state, parts, merged, relabelled, inserted = edge["enters"], [], 0, 0, 0

            def opened(role: int) -> str:
                return ("<|im_end|>\n" if state else "") + f"<|im_start|>{ROLES[role]}\n"

            for after, role, text in zip(states, roles[start:end], texts[start:end]):
                relabelled += role != after
                if repair.merged[role, state, after]:
                    merged += 1
                    parts.append("\n\n" + _plain(text))
                else:
                    for extra in repair.inserts[state, after]:
                        inserted += 1
                        parts.append(opened(extra))
                        state = extra
                    parts.append(opened(after) + _plain(text))
                state = after
            if edge["last"]:
                while state != ASSISTANT:
                    inserted += 1
                    step = USER if state == SYSTEM else ASSISTANT
                    parts.append(opened(step))
                    state = step
                parts.append("<|im_end|>\n")
            out.append((key, edge["before"], end - start, merged, relabelled, inserted, "".join(parts)))
        long = pa.int64()
        columns = zip(*out) if out else [()] * 7
        return pa.table([pa.array(c, t) for c, t in zip(columns, (id_type, long, long, long, long, long, pa.string()))], names=names)

    names = ["conv_id", "first_turn", "turns", "merged", "relabelled", "inserted", "text"]
    narrow = ordered.select("conv_id", "role", "at", "chunk")
    ends = narrow.groupBy("chunk").applyInArrow(summed, f"conv_id {kind}, at long, turns long, costs array<double>, chunk long")
    edges = ends.groupBy("conv_id").applyInArrow(joined, "at long, enters int, leaves int, before long, last boolean, chunk long")
    return ordered.groupBy("chunk").cogroup(edges.groupBy("chunk")).applyInArrow(
        rendered, f"conv_id {kind}, first_turn long, turns long, merged long, relabelled long, inserted long, text string"
    )
