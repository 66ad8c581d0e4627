"""Conversation repair: the search against trying every edit, and chunks against whole conversations."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from storewright.llm import structure


def every_repair(turns, most_inserted=2):
    """(cost, audit) of all edits of short conversations, by the rules alone."""
    ways = [(0, "", "")]
    for role, fault in turns:
        grown = []
        for cost, audit, roles in ways:
            for n in range(most_inserted + 1):
                for extra in product("ua", repeat=n):
                    start, price, letters = roles + "".join(extra), cost + 2 * n, audit + "I" * n
                    grown.append((price + 3, letters + "D", start))
                    if fault not in ("blank", "duplicate"):
                        late = fault == "truncated"
                        grown.append((price + late, letters + "K", start + role))
                        grown += [(price + 2 + late, letters + "R", start + other) for other in "ua"]
        ways = grown
    return min((cost + 2 * n, audit + "I" * n) for cost, audit, roles in ways for n in range(3) for end in product("ua", repeat=n) if legal(roles + "".join(end)))


def legal(initials):
    rest = initials.removeprefix("s")
    return not initials or (rest and rest == "ua" * (len(rest) // 2))


def test_search_finds_the_cheapest_edits_and_the_smallest_audit():
    kinds = [("s", None), ("u", None), ("a", None), ("u", "truncated"), ("a", "duplicate"), ("x", None)]
    for turns in [t for n in (1, 2, 3) for t in product(kinds, repeat=n)]:
        coded = [(structure.INITIALS.get(role), fault) for role, fault in turns]
        cost, audit, state = structure.cheapest_edits(coded, structure.START, structure.CLOSING)
        assert (cost, audit + "I" * (structure.CLOSING[state] // 2)) == every_repair(turns, 1 if len(turns) == 3 else 2), turns


def rows_of(spark):
    # Made-up turns, many of them out of order, empty or repeated.
    talks = {i: roles for i, roles in enumerate(product(["system", "user", "assistant", None], repeat=3))}
    talks[100] = ["user", "user", "assistant", "system", "assistant", "assistant", "user"] * 6
    rows = [(c, t, role, f"Line {t % 11}{'.' if t % 3 else ''}", "x") for c, roles in talks.items() for t, role in enumerate(roles)]
    rows += [(200, None, "user", None, "x"), (200, 5, "", " \t", "x"), (200, 9, "user", "Well? \n", "x"), (None, 1, "user", "No id.", "x"), (None, 1, "user", "No id.", "x")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")


def test_chunks_give_the_same_repairs_as_whole_conversations(spark, monkeypatch):
    frame = rows_of(spark)
    whole = {tuple(row) for row in structure.summarise_repairs(structure.repair_turns(frame)).collect()}
    monkeypatch.setattr(structure, "CHUNK_TURNS", 5)
    parts = {tuple(row) for row in structure.summarise_repairs(structure.repair_turns(frame)).collect()}
    assert whole == parts and len(whole) == 67


def test_repaired_turns_hold_their_texts_in_legal_order(spark):
    repaired = structure.repair_turns(rows_of(spark)).orderBy("place").collect()
    talks = {}
    for row in repaired:
        talks.setdefault(row.conv_id, []).extend(row.repaired)
        own = [turn.text for turn in row.repaired if turn.text]
        assert own == ([] if "D" in row.edits else [row.text])
    assert all(legal("".join(turn.role[0] for turn in turns)) for turns in talks.values())
    odd = {row.turn: (row.fault, row.edits) for row in repaired if row.conv_id == 200}
    assert odd == {None: ("blank", "D"), 5: ("blank", "D"), 9: (None, "KI")}
    copies = sorted(row.edits for row in repaired if row.conv_id is None)
    assert copies == ["DI", "K"]
    empty = structure.repair_turns(rows_of(spark).where(F.lit(False)))
    assert empty.collect() == [] and structure.summarise_repairs(empty).collect() == []
