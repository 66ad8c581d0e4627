"""The price in force at each observation, against a search through the snapshots of a game."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storewright.operators.rows import conform_columns
from storewright.plans import history
from storewright.schemas import APP_DETAILS
from storewright.session import use_utc

UTC = dt.timezone.utc


def snapshot(spark, rows):
    """Made-up details (appid, day, cents, discount, type), one fetch each."""
    schema = "source_appid long, day int, cents long, discount long, type string, ingest_seq long"
    df = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], schema)
    price = F.when(F.col("cents").isNotNull(), F.struct(F.lit("EUR").alias("currency"), F.lit(None).cast("long").alias("initial"), F.col("cents").alias("final"),
                                                        F.col("discount").alias("discount_percent"), F.lit("").alias("final_formatted")))
    dated = df.withColumn("snapshot_date", F.date_add(F.lit(dt.date(2026, 3, 1)), F.col("day"))).withColumn("price_overview", price)
    return conform_columns(dated.withColumn("extracted_timestamp", F.lit("2026-03-01T00:00:00Z")).drop("day", "cents", "discount"), APP_DETAILS)


def test_each_observation_gets_the_price_of_its_day(spark):
    use_utc(spark)
    rows = [(1, 0, 1000, 0, "game"), (1, 7, 500, 50, "game"), (1, 40, None, None, "game"), (1, 41, 900, 10, "dlc"), (1, 200, 700, 0, "game"), (2, 30, 300, 0, "game")]
    hours = [-1, 0, 7 * 24 - 1, 7 * 24, 39 * 24, 40 * 24, 41 * 24, 199 * 24 + 23, 200 * 24, 900 * 24]
    seen = [(app, dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(hours=h), h) for app in (1, 2, 3) for h in hours]
    players = spark.createDataFrame(seen, "appid long, fetched_at timestamp, player_count long")
    found = {(r.appid, r.player_count): (r.price_final, r.discount_percent, r.price_date) for r in history.player_prices(players, snapshot(spark, rows)).collect()}
    assert len(found) == len(seen)
    for app, _, hour in seen:
        known = [row for row in rows if row[0] == app and row[4] == "game" and row[1] * 24 <= hour]
        _, day, cents, discount, _ = max(known, key=lambda row: row[1]) if known else (None,) * 5
        date = None if day is None else dt.date(2026, 3, 1) + dt.timedelta(days=day)
        assert found[app, hour] == (None if cents is None else cents / 100, discount, date)
