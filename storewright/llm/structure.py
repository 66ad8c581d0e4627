"""Conversations whose turns are blank, repeated or out of turn, repaired by the cheapest edits.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns in alternation, the assistant last. Roles count by their first
letter.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.llm.storage import arrow_type, slices
from storewright.sources.files import stored

#: States of a conversation: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The turn that can follow each state, apart from a system turn at the start.
NEXT = (USER, USER, ASSISTANT, USER)
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
UNFINISHED = 1  # what a truncated turn costs if it stays
#: What is left to pay at the end of a conversation in each state: turns are inserted up to an assistant's.
CLOSING = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
NEVER = 1 << 40
#: Faults, in the order in which they count. The first two force a deletion.
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: Turns that are searched together.
CHUNK_TURNS = 1_024
PIECE = re.compile(f"{INSERT}*[{DELETE}{KEEP}{REROLE}]")
#: White space: what a turn must hold more of than this, and what may follow its last sentence.
SPACE = " \t\n\x0b\x0c\r"

Turn = tuple[int, str | None]


def row_edits(turn: Turn, state: int) -> Iterator[tuple[str, int, int]]:
    """``(edit, cost, next state)`` of what can happen to a turn in a state, in the order of the letters."""
    role, fault = turn
    yield DELETE, COSTS[DELETE], state
    if fault not in (BLANK, DUPLICATE):
        extra = UNFINISHED if fault == TRUNCATED else 0
        if role == NEXT[state] or (role == SYSTEM and state == START):
            yield KEEP, COSTS[KEEP] + extra, role
        yield REROLE, COSTS[REROLE] + extra, NEXT[state]


def suffix_bounds(turns: list[Turn], ending: tuple[int, ...]) -> list[list[int]]:
    """Per turn and state, what the turns from there on cost at least; ``ending`` is what each last state costs."""
    bounds = [list(ending)]
    for turn in reversed(turns):
        after = bounds[-1]
        least = [min(cost + after[then] for _, cost, then in row_edits(turn, state)) for state in range(4)]
        for _ in range(2):  # up to two turns are worth inserting before another
            least = [min(least[state], COSTS[INSERT] + least[NEXT[state]]) for state in range(4)]
        bounds.append(least)
    return bounds[::-1]


def cheapest_edits(turns: list[Turn], state: int, ending: tuple[int, ...]) -> tuple[int, str, int]:
    """``(cost, audit, last state)`` of the cheapest edits, of equally cheap ones those with the smallest audit.

    Depth-first branch and bound. The stack holds prefixes of edits; one is cut
    if, with the least that its remaining turns cost, it can't beat the best
    whole repair found so far, or if another prefix led to the same turn and
    state at a smaller (cost, audit). That order is kept by whatever follows:
    of two prefixes of equal cost at one turn neither begins with the other.
    The search ends when the stack is empty, so the result is proved best.
    """
    bounds, best = suffix_bounds(turns, ending), (NEVER, "", state)
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, state, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        least = cost + bounds[at][state]
        if least > best[0] or (least == best[0] and audit > best[1]) or reached.get((at, state), (NEVER, "")) <= (cost, audit):
            continue
        reached[at, state] = cost, audit
        if at == len(turns):
            best = min(best, (least, audit, state))
            continue
        branches = [(at + 1, then, cost + more, audit + edit) for edit, more, then in row_edits(turns[at], state)]
        branches.append((at, NEXT[state], cost + COSTS[INSERT], audit + INSERT))
        # The most promising branch goes on top of the stack.
        stack += sorted(branches, key=lambda b: (b[2] + bounds[b[0]][b[1]], b[3]), reverse=True)
    return best


def repair_turns(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Each turn with its fault, the edits that repair its conversation and the turns that result.

    Returns ``(conv_id, place, turn, role, text, fault, edits, repaired)``, one row
    for every input row. ``place`` gives their order: by conversation and turn
    number, null numbers first, ties by role and text. ``fault`` is ``blank`` (no
    visible character), ``duplicate`` (role and text stood earlier in the
    conversation), ``truncated`` (the last visible character doesn't end a
    sentence) or null. ``edits`` holds one letter for the turn (Delete, Keep,
    Rerole), with an I for each empty turn inserted before it or, at the end of a
    conversation, behind it. ``repaired`` lists the resulting ``(role, text)``.

    Null roles and texts are empty, and no legal turn starts with an empty or
    unknown role; repeated rows are duplicates; rows with a null conversation
    form one conversation; an empty table gives an empty result.

    Turns are sorted over the whole cluster and cut into chunks of 1024. The
    search reads only roles and faults, never texts. A conversation in several
    chunks is first summed up, per chunk, as the cheapest edits between any two
    states; then one pass over these sums fixes the states at which it crosses
    chunks. So no task holds a whole conversation and the edits are still the best.
    """
    rows = turns.select(
        F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))),
    )
    order = ["conv_id", "turn", "role", "text"]
    spread = rows.repartitionByRange(*order[:3], F.substring("text", 1, 64)).sortWithinPartitions(*order)
    # The id numbers the sorted rows; it is stored, so all later steps see the same places.
    ordered = stored(spread.withColumn("place", F.monotonically_increasing_id()), "turns")
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    look = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED)
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    seen = ordered.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), look.alias("look")).join(first, "place", "left")
    fault = F.when((F.col("look") == BLANK) | F.col("first"), F.col("look")).otherwise(DUPLICATE)
    coded = seen.select("conv_id", "place", "initial", fault.alias("fault"), F.floor(F.col("place") / CHUNK_TURNS).alias("chunk"))
    coded = stored(coded, "faults")
    edits = _edits(coded).select("place", "fault", "edits", "roles", "own")
    kept = F.transform("roles", lambda role, i: F.struct(F.coalesce(role, "role").alias("role"), F.when(i == F.col("own"), F.col("text")).otherwise("").alias("text")))
    return ordered.join(edits, "place").select("conv_id", "place", "turn", "role", "text", "fault", "edits", kept.alias("repaired"))


def _edits(coded: DataFrame) -> DataFrame:
    """``(place, fault, edits, roles, own)`` of coded turns.

    ``roles`` holds the role of each resulting turn, null where the turn keeps its
    own; ``own`` is the turn's index among them, null if it was deleted.
    """
    kind, id_type = coded.schema["conv_id"].dataType.simpleString(), arrow_type(coded, "conv_id")

    def runs(chunk: pa.Table) -> list[tuple[object, list[int], list[Turn]]]:
        """(conversation, places, turns) of each conversation in a chunk."""
        found = []
        for row in chunk.sort_by("place").to_pylist():
            if not found or found[-1][0] != row["conv_id"]:
                found.append((row["conv_id"], [], []))
            found[-1][1].append(row["place"])
            found[-1][2].append((INITIALS.get(row["initial"]), row["fault"]))
        return found

    def summed(chunk: pa.Table) -> pa.Table:
        """Cost and rank of the cheapest edits between any two states, for the chunk's first and last conversation."""
        found = runs(chunk)
        ends = found if len(found) < 2 else [found[0], found[-1]]
        costs, ranks = [], []
        for _, _, turns in ends:
            ways = [[cheapest_edits(turns, start, tuple(0 if end == state else NEVER for state in range(4)))[:2] for end in range(4)] for start in range(4)]
            costs.append([cost for row in ways for cost, _ in row])
            ranks.append([sorted(audit for _, audit in row).index(audit) for row in ways for _, audit in row])
        columns = [pa.array([run[0] for run in ends], id_type), pa.array([run[1][0] for run in ends], pa.int64())]
        return pa.table([*columns, *(pa.array(x, pa.list_(pa.int64())) for x in (costs, ranks))], names=["conv_id", "place", "costs", "ranks"])

    def crossed(parts: pa.Table) -> pa.Table:
        """The states at which the best repair of a conversation enters and leaves each of its parts."""
        parts = parts.sort_by("place")
        costs, ranks = (np.array(parts[name].to_pylist()).reshape(-1, 4, 4) for name in ("costs", "ranks"))
        left = [np.array(CLOSING)]
        for cost in costs[::-1]:
            left.append((cost + left[-1]).min(1))
        left, state, enters, leaves = left[::-1], START, [], []
        for cost, rank, after in zip(costs, ranks, left[1:]):
            enters.append(state)
            state = min(range(4), key=lambda end: (cost[state, end] + after[end], rank[state, end]))
            leaves.append(state)
        ends = [i == len(enters) - 1 for i in range(len(enters))]
        return pa.table([parts["place"], pa.array(enters, pa.int32()), pa.array(leaves, pa.int32()), pa.array(ends)], names=["place", "enters", "leaves", "ends"])

    def edited(chunk: pa.Table, crossings: pa.Table) -> pa.Table:
        known, out = {row["place"]: row for row in crossings.to_pylist()}, []
        for _, places, turns in runs(chunk):
            crossing, state, ending = known.get(places[0]), START, CLOSING
            if crossing and not (crossing["enters"] == START and crossing["ends"]):
                state, ending = crossing["enters"], tuple(0 if end == crossing["leaves"] else NEVER for end in range(4))
            _, audit, last = cheapest_edits(turns, state, ending)
            pieces = PIECE.findall(audit)
            if crossing is None or crossing["ends"]:
                pieces[-1] += INSERT * (CLOSING[last] // COSTS[INSERT])
            for place, (role, fault), piece in zip(places, turns, pieces):
                roles, own = [], None
                for edit in piece:
                    if edit == DELETE:
                        continue
                    own = own if edit == INSERT else len(roles)
                    state = role if edit == KEEP else NEXT[state]
                    roles.append(None if edit == KEEP else "user" if state == USER else "assistant")
                out.append((place, fault, piece, roles, own))
        types = (pa.int64(), pa.string(), pa.string(), pa.list_(pa.string()), pa.int32())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, types)], names=["place", "fault", "edits", "roles", "own"])

    sums = coded.groupBy("chunk").applyInArrow(summed, f"conv_id {kind}, place long, costs array<long>, ranks array<long>")
    crossings = sums.groupBy("conv_id").applyInArrow(crossed, "place long, enters int, leaves int, ends boolean")
    crossings = crossings.withColumn("chunk", F.floor(F.col("place") / CHUNK_TURNS))
    return coded.groupBy("chunk").cogroup(crossings.groupBy("chunk")).applyInArrow(
        edited, "place long, fault string, edits string, roles array<string>, own int"
    )


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair_turns`` returns.

    Columns: ``conv_id``; ``gaps``, the turn numbers missing between the smallest
    and the largest; ``blank``, ``duplicate`` and ``truncated``, the turns with
    that fault; ``illegal``, the neighbouring turns whose roles can't follow each
    other; ``cost`` and ``audit``, the price and the letters of all edits; and
    ``repaired_sha256``, the digest of the repaired ``role:text`` lines.

    A digest can only be taken in order, so the rows of a conversation stream
    through one task; they are sorted on disk and never held together.
    """
    lines = F.transform("repaired", lambda turn: F.concat_ws(":", turn["role"], turn["text"]))
    rows = repaired.select(
        "conv_id", "place", F.col("turn").cast("long").alias("turn"), F.substring("role", 1, 1).alias("initial"), "fault", "edits",
        F.when(F.size("repaired") > 0, F.concat_ws("\n", lines)).alias("lines"),
    ).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    kind, id_type = rows.schema["conv_id"].dataType.simpleString(), arrow_type(rows, "conv_id")
    names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]

    def summary(rows: Iterator[dict]) -> Iterator[tuple]:
        for key, own in groupby(rows, key=lambda row: row["conv_id"]):
            faults, audit, digest, illegal, unfinished = Counter(), [], hashlib.sha256(), 0, 0
            lowest = highest = before = None
            numbers, opened = 0, False
            for row in own:
                if row["turn"] is not None and row["turn"] != highest:
                    lowest, highest, numbers = row["turn"] if lowest is None else lowest, row["turn"], numbers + 1
                illegal += before is not None and before + row["initial"] not in ("su", "ua", "au")
                before = row["initial"]
                faults[row["fault"]] += 1
                audit.append(row["edits"])
                unfinished += row["fault"] == TRUNCATED and DELETE not in row["edits"]
                if row["lines"] is not None:
                    digest.update(("\n" * opened + row["lines"]).encode())
                    opened = True
            letters = "".join(audit)
            cost = sum(letters.count(edit) * price for edit, price in COSTS.items()) + unfinished * UNFINISHED
            gaps = highest - lowest + 1 - numbers if numbers else 0
            yield key, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, letters, digest.hexdigest()

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = summary(row for part in slices(batches) for row in part.to_pylist())
        types = (id_type, *[pa.int64()] * 6, pa.string(), pa.string())
        while some := list(islice(found, 256)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names)

    return rows.mapInArrow(summarised, f"conv_id {kind}, {', '.join(f'{name} long' for name in names[1:7])}, audit string, repaired_sha256 string")
