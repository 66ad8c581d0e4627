"""Company spellings, merged games, range audits, sales and subtotals against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

import storewright.queries as Q
from storewright.operators.rows import conform_columns
from storewright.plans import companies, jobs, silver
from storewright.schemas import LANDING
from storewright.sources.landing import read_landing


def form(name):
    words = ["".join(c for c in word if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd") for word in name.lower().split()]
    words = [word for word in words if word]
    return "".join(words[:-1] if len(words) > 1 and words[-1] in ("ltd", "inc", "llc", "gmbh", "sa") else words)


def match(a, b):
    if a == b:
        return a != ""
    if min(len(a), len(b)) < 8:
        return False
    short, long = sorted((a, b), key=len)
    if len(long) == len(short) + 1:
        return any(long[i].isalpha() and long[:i] + long[i + 1 :] == short for i in range(len(long)))
    swaps = (i for i in range(len(a) - 1) if a[i].isalpha() and a[i + 1].isalpha())
    return len(a) == len(b) and any(a[:i] + a[i + 1] + a[i] + a[i + 2 :] == b for i in swaps)


def expected_companies(used):
    """Names grouped by comparing each with every other."""
    leader = {name: name for name in used}

    def find(name):
        while leader[name] != name:
            name = leader[name]
        return name

    for a, b in combinations(used, 2):
        if match(form(a), form(b)):
            leader[find(a)] = find(b)
    groups = defaultdict(list)
    for name in used:
        groups[find(name)].append(name)
    best = {key: min(names, key=lambda n: (-len(used[n]), n)) for key, names in groups.items()}
    return {name: (best[find(name)], len(apps)) for name, apps in used.items()}


def test_spellings_of_a_company_are_found_and_others_kept_apart(spark):
    # Made-up companies; the third letter group tests digits, accents and short names.
    names = [
        "Northwind Games", "NORTHWIND  GAMES, Inc.", "Northwnid Games", "Northwind Gamess Ltd", "Northwind Game", "Southwind Games",
        "Studio 12345", "Studio 12354", "Studio 123456", "Café Lumière", "Cafe Lumiere", "Abcd", "Abdc", "Inc", "inc.", "***", "!!", "GmbH SA", "Gmbh", "İzmir Oyunları", "Aab Bcc Dee", "Aabb Cc Dee",
    ]
    games = [(i, [name, None, " "], [names[(i * 7) % len(names)]]) for i, name in enumerate(names * 2)] + [(999, None, [])]
    frame = spark.createDataFrame(games, "appid long, developers array<string>, publishers array<string>")
    used = defaultdict(set)
    for appid, *lists in games:
        for name in (name for some in lists for name in some or [] if name and name.strip()):
            used[name].add(appid)
    rows = companies.match_companies(frame).collect()
    assert {row.name: (row.company_name, row.games) for row in rows} == expected_companies(used) and len(rows) == len(used)
    assert companies.match_companies(frame.limit(0)).collect() == []


def test_only_changed_games_get_new_technical_columns(spark, scratch, data_root):
    details = read_landing(spark, f"{data_root}/sf0.001", "app_details")
    merged = {row.appid: row for row in jobs.merge_game_snapshots(spark, details, f"{scratch}/games").collect()}
    table, days = {}, sorted(row[0] for row in details.select("snapshot_date").distinct().collect())
    for number, day in enumerate(days, 1):
        midnight = dt.datetime.combine(day, dt.time())
        for row in silver.silver_games(details.where(F.col("snapshot_date") == day)).collect():
            old = table.get(row.appid)
            if old is None or old[0] != row:
                table[row.appid] = (row, old[1] if old else midnight, midnight, number)
    stamps = ("dwh_load_timestamp", "dwh_last_updated", "dwh_batch_id")
    assert {key: (tuple(row)[:-4], *(row[c] for c in stamps)) for key, row in merged.items()} == {k: (tuple(v[0]), *v[1:]) for k, v in table.items()}
    again = jobs.merge_game_snapshots(spark, details, f"{scratch}/games")
    assert {row.appid: row for row in again.collect()} == merged
    # Snapshots that arrive over several runs give the same table as all at once.
    for day in (days[0], days[len(days) // 2], days[-1]):
        grown = jobs.merge_game_snapshots(spark, details.where(F.col("snapshot_date") <= day), f"{scratch}/grown")
    assert {row.appid: row for row in grown.collect()} == merged


def test_merged_games_compare_lists_and_nulls(spark, scratch):
    # Made-up snapshots: game 1 gets its genres reordered and back, 2 stays null, 3 is missing on a day, 4 comes late.
    schema = "snapshot_date date, source_appid long, name string, type string, genres array<struct<id:string,description:string>>, ingest_seq long"
    day = lambda n: dt.date(2025, 3, n)
    a, b = ("1", "Action"), ("2", None)
    rows = [
        (day(1), 1, "A", [a, b]), (day(1), 2, None, None), (day(1), 3, "C", []), (day(2), 1, "A", [b, a]), (day(2), 2, None, None),
        (day(3), 1, "A", [a, b]), (day(3), 2, None, None), (day(3), 3, "C", []), (day(3), 4, "D", [b]), (day(4), 4, "D", [b]),
    ]
    frame = spark.createDataFrame([(d, app, name, "game", genres, i) for i, (d, app, name, genres) in enumerate(rows)], schema)
    details = conform_columns(frame, LANDING["app_details"])
    table = jobs.merge_game_snapshots(spark, details, f"{scratch}/games").collect()
    assert {row.appid: (row.dwh_load_timestamp.day, row.dwh_last_updated.day, row.dwh_batch_id) for row in table} == {
        1: (1, 3, 3), 2: (1, 1, 1), 3: (1, 1, 1), 4: (3, 3, 3)
    }
    assert jobs.merge_game_snapshots(spark, details.limit(0), f"{scratch}/none").collect() == []


def test_range_audit_stays_within_its_error(spark, data_root):
    root = f"{data_root}/sf0.01"
    facts = {name: getattr(Q, name)(spark, root).collect() for name in ("fact_player_count", "fact_achievements")}
    rows = {(r.table_name, r.first_date_id, r.last_date_id): r for r in Q.fact_range_audit(spark, root).collect()}
    for name, fact in facts.items():
        days = sorted({row.date_id for row in fact})
        assert sum(key[0] == name for key in rows) == len(days) * (len(days) + 1) // 2
        for first, last in ((days[0], days[0]), (days[3], days[20]), (days[0], days[-1])):
            inside, found = [row for row in fact if first <= row.date_id <= last], rows[name, first, last]
            assert (found.rows, found.timestamps) == (len(inside), len({row.fetched_at for row in inside}))
            exact = len({row.appid for row in inside})
            assert abs(found.games - exact) <= max(1, exact / 10)
            if name == "fact_achievements":
                exact = len({(row.appid, row.achievement_name) for row in inside})
                assert abs(found.achievements - exact) <= max(1, exact / 10)
            else:
                assert found.achievements is None


def test_cube_counts_each_game_once_in_every_row(spark, data_root):
    root = f"{data_root}/odd"
    metrics = {row.appid: row for row in Q.fact_game_metrics(spark, root).collect()}
    genres = defaultdict(set)
    for row in Q.game_genre(spark, root).collect():
        genres[row.appid] |= {row.genre_id} - {None}
    cells = defaultdict(set)
    for game in Q.dim_game(spark, root).collect():
        year = game.release_date.year if game.release_date else None
        for mask in range(8):
            by = tuple(bool(mask & bit) for bit in (4, 2, 1))
            for genre in (genres[game.appid] or {None}) if by[0] else {None}:
                cells[(*by, genre, year if by[1] else None, game.is_free if by[2] else None)].add(game.appid)
    rows = {tuple(row)[:6]: row for row in Q.report_game_cube(spark, root).collect()}
    assert rows.keys() == cells.keys()
    for key, games in cells.items():
        own, row = [metrics[game] for game in games], rows[key]
        rated = [m for m in own if (m.latest_total_reviews or 0) > 0]
        total = sum(m.latest_total_reviews for m in rated)
        assert (row.games, row.players, row.reviews) == (len(own), sum(m.peak_players or 0 for m in own), sum(m.latest_total_reviews or 0 for m in own))
        assert row.positive_ratio is None if not total else abs(row.positive_ratio - sum(m.latest_total_positive for m in rated) / total) < 1e-12


def test_publisher_sales_multiply_owners_by_prices(spark, data_root):
    root = f"{data_root}/sf0.01"
    newest = {}
    for row in Q.owner_estimate_ranges(spark, root).collect():
        if row.owners_low is not None and row.owners_high is not None and row.snapshot_date >= newest.get(row.requested_appid, (dt.date.min,))[0]:
            newest[row.requested_appid] = (row.snapshot_date, row.owners_low, row.owners_high)
    games = {row.appid: row for row in Q.dim_game(spark, root).collect() if row.price_final is not None and row.appid in newest}
    sums = defaultdict(lambda: [0, 0, 0, 0.0, 0.0])
    for pair in Q.game_publisher(spark, root).collect():
        if game := games.get(pair.appid):
            _, low, high = newest[pair.appid]
            cell = sums[pair.publisher_id, game.currency]
            for i, value in enumerate((1, low, high, low * game.price_final, high * game.price_final)):
                cell[i] += value
    found = {(row.publisher_id, row.currency): [row.games, row.owners_min, row.owners_max, round(row.sales_min, 3), round(row.sales_max, 3)] for row in Q.report_publisher_sales(spark, root).collect()}
    assert found == {key: [*cell[:3], round(cell[3], 3), round(cell[4], 3)] for key, cell in sums.items()} != {}
